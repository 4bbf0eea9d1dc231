"""Jobs over the daily outbreak panel (``outbreak_daily``).

The panel keeps rows whose date text is exactly a valid ``YYYY-MM-DD``
calendar date and, per (iso_code, date), the latest published revision.
Total rows (World and continents) have an ``iso_code`` starting ``AGG_``.
"Latest date" parameters are resolved to a literal first, so the date filter
is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.exprs import ISO_DATE_PATTERN, date_days, ratio, strict_iso_date, whole_days
from quarry.operators.dedup import latest_per_key
from quarry.operators.distributions import box_stats, histogram, outlier_rows
from quarry.operators.profiling import describe, null_profile
from quarry.operators.ranking import smallest_nonzero, top_k, top_k_per_group
from quarry.operators.series import log10_positive, log_slope, long_series, ordinal_series
from quarry.operators.stats import approx_quantiles, fences_from, iqr_fences, pearson, quantile_rows
from quarry.session import new_run_dir
from quarry.sources.commits import replace_table
from quarry.sources.tables import read_table

TOTAL_PREFIX = "AGG_"
PANEL_KEY = ["iso_code", "date"]


def raw_outbreak(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outbreak_daily")


def is_total_row() -> F.Column:
    return F.col("iso_code").startswith(TOTAL_PREFIX)


def with_parsed_date(raw: DataFrame) -> DataFrame:
    """Replace the date text with a parsed date (NULL when not exactly YYYY-MM-DD)."""
    return raw.withColumn("date", strict_iso_date("date"))


def panel_view(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid-date rows, one per (iso_code, date): the latest revision; repeats once.

    With ``columns``, only those (plus the keys) are read, so the scan prunes
    every other column before the dedup aggregate.
    """
    if columns is not None:
        raw = raw.select(*dict.fromkeys([*PANEL_KEY, "reported_at", *columns]))
    valid = with_parsed_date(raw).filter(F.col("date").isNotNull())
    return latest_per_key(valid, PANEL_KEY, "reported_at")


def _panel(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return panel_view(raw_outbreak(spark, folder), list(columns) if columns else None)


def latest_date(raw: DataFrame):
    """The greatest valid date of the raw rows, as a value (one aggregate over one column)."""
    return raw.select(strict_iso_date("date").alias("d")).agg(F.max("d")).first()[0]


def _at_latest(spark: SparkSession, folder: str, at=None, columns: list[str] | None = None) -> DataFrame:
    """The panel rows of one date (default: the latest).

    Valid dates are exactly their ISO text, so the date is matched as text
    before parsing, which lets the filter reach the Parquet scan.
    """
    raw = raw_outbreak(spark, folder)
    at = at or latest_date(raw)
    text = at.isoformat() if hasattr(at, "isoformat") else str(at)
    return panel_view(raw.filter(F.col("date") == F.lit(text)), columns)


# --- load and clean ----------------------------------------------------------------

def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Rows whose date cannot be parsed, with the reason."""
    text = F.col("date")
    reason = (F.when(text.isNull(), F.lit("missing_date"))
              .when(~text.rlike(ISO_DATE_PATTERN), F.lit("not_iso_layout"))
              .otherwise(F.lit("invalid_calendar_date")))
    return raw.filter(strict_iso_date("date").isNull()).withColumn("reason", reason)


LOAD_COLUMNS = ["iso_code", "continent", "location", "date", "total_cases", "new_cases",
                "total_deaths", "new_deaths", "new_tests", "population", "reported_at"]


def clean_panel(raw: DataFrame) -> DataFrame:
    """The panel with all source columns plus ``revisions`` (distinct revisions - 1).

    Two chained aggregates: exact repeats collapse per (location, day,
    revision) first (rows equal in those keys are copies), then each
    location-day keeps its latest revision and counts the revisions it had.
    """
    valid = with_parsed_date(raw).filter(F.col("date").isNotNull())
    rest = [c for c in LOAD_COLUMNS if c not in (*PANEL_KEY, "reported_at")]
    per_revision = valid.groupBy(*PANEL_KEY, "reported_at").agg(
        F.any_value(F.struct(*rest)).alias("_row"))
    per_day = per_revision.groupBy(*PANEL_KEY).agg(
        F.max_by(F.struct(F.col("_row"), F.col("reported_at")), "reported_at").alias("_latest"),
        (F.count(F.lit(1)) - 1).cast("bigint").alias("revisions"))
    return per_day.select(
        *PANEL_KEY, *[F.col(f"_latest._row.{c}").alias(c) for c in rest],
        F.col("_latest.reported_at").alias("reported_at"), "revisions").select(*LOAD_COLUMNS, "revisions")


def daily_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean panel and the quarantine of malformed dates; read the panel back."""
    raw = raw_outbreak(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "outbreak_daily")
    replace_table(quarantine_reasons(raw), f"{out_dir}/quarantine")
    return replace_table(clean_panel(raw), f"{out_dir}/panel")


def negative_deaths() -> F.Column:
    """True only where new_deaths is known and negative (missing values stay)."""
    return F.coalesce(F.col("new_deaths") < 0, F.lit(False))


CLEAN_COLUMNS = ["iso_code", "date", "location", "new_cases", "new_deaths", "total_cases",
                 "total_deaths"]


def clean_negative_deaths(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the panel without negative new deaths (missing kept) and read it back.

    The row counts before and after are written beside it (``row_counts``).
    """
    cleaned = _panel(spark, folder, *CLEAN_COLUMNS).filter(~negative_deaths()).select(*CLEAN_COLUMNS)
    out_dir = out_dir or new_run_dir(spark, "outbreak_clean")
    replace_table(cleaning_audit(spark, folder), f"{out_dir}/row_counts")
    return replace_table(cleaned, f"{out_dir}/panel")


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after removing negative new deaths, and the missing values kept."""
    return _panel(spark, folder, "new_deaths").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_before"),
        F.count_if(negative_deaths()).cast("bigint").alias("rows_removed"),
        F.count_if(F.col("new_deaths").isNull()).cast("bigint").alias("null_kept"),
    ).select("rows_before", "rows_removed",
             (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"), "null_kept")


def revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: rows, exact repeats, revised days and the longest revision delay.

    Rows equal in (iso_code, date, reported_at) are exact copies, so distinct
    rows are distinct revisions: two chained aggregates on those keys.
    """
    raw = raw_outbreak(spark, folder).select("iso_code", "date", "reported_at")
    revisions = raw.groupBy("iso_code", "date", "reported_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_day = revisions.groupBy("iso_code", "date").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_revs"),
        F.min("reported_at").alias("_first"), F.max("reported_at").alias("_last"))
    revised = F.col("_revs") > 1
    return per_day.groupBy("iso_code").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        (F.sum("_rows") - F.sum("_revs")).cast("bigint").alias("exact_repeats"),
        F.count_if(revised).cast("bigint").alias("revised_days"),
        F.max(F.when(revised, whole_days("_first", "_last"))).cast("bigint").alias("max_delay_days"))


# --- snapshots at the latest date ---------------------------------------------------------

def latest_top_k(spark: SparkSession, folder: str, k: int = 5, at=None) -> DataFrame:
    """The k locations with the most total cases on the latest date, totals excluded."""
    rows = _at_latest(spark, folder, at, ["location", "total_cases", "total_deaths"])
    rows = rows.filter(~is_total_row())
    return top_k(rows, [("total_cases", False), ("iso_code", True)], k).select(
        "rank", "iso_code", "location", "total_cases", "total_deaths")


def deaths_ranked_slice(spark: SparkSession, folder: str, start: int = 1, stop: int = 6,
                        at=None) -> DataFrame:
    """Positions start+1..stop by total deaths on the latest date, totals included."""
    rows = _at_latest(spark, folder, at, ["location", "total_deaths"])
    return top_k(rows, [("total_deaths", False), ("iso_code", True)], stop - start,
                 rank="position", offset=start).select("position", "iso_code", "location",
                                                        "total_deaths")


def world_row(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """The World total row on one date (default: the latest)."""
    rows = _at_latest(spark, folder, at, ["location", "total_cases", "new_cases"])
    return rows.filter(F.col("location") == F.lit("World")).select(
        "iso_code", "location", "total_cases", "new_cases")


def case_fatality_snapshot(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """Deaths as a percentage of cases per location on the latest date."""
    rows = _at_latest(spark, folder, at, ["location", "total_cases", "total_deaths"])
    rows = rows.filter(~is_total_row())
    return rows.select("iso_code", "location", "total_cases", "total_deaths",
                       ratio("total_deaths", "total_cases", percent=True).alias("fatality_pct"))


def continent_top_k(spark: SparkSession, folder: str, k: int = 3, at=None) -> DataFrame:
    """Per continent, the k locations with the most total deaths on the latest date."""
    rows = _at_latest(spark, folder, at, ["continent", "location", "total_deaths"]).filter(
        F.col("continent").isNotNull())
    ranked = top_k_per_group(rows, ["continent"], [("total_deaths", False), ("iso_code", True)], k)
    return ranked.select("continent", "rank", "iso_code", "location", "total_deaths")


# --- onset ----------------------------------------------------------------------------------

def onset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: first day with a case, first day with a death, days between."""
    panel = _panel(spark, folder, "location", "new_cases", "new_deaths")
    out = panel.groupBy("iso_code").agg(
        F.max_by("location", "date").alias("location"),
        F.min(F.when(F.col("new_cases") > 0, F.col("date"))).alias("first_case_date"),
        F.min(F.when(F.col("new_deaths") > 0, F.col("date"))).alias("first_death_date"))
    return out.withColumn("lag_days", date_days("first_case_date", "first_death_date"))


def smallest_nonzero_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, the row with the smallest non-zero new deaths (missing sort last)."""
    panel = _panel(spark, folder, "new_deaths").select("iso_code", "date", "new_deaths")
    return smallest_nonzero(panel, "new_deaths", ["iso_code"], "date")


def smallest_nonzero_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, the row with the smallest non-zero new cases (missing sort last)."""
    panel = _panel(spark, folder, "new_cases").select("iso_code", "date", "new_cases")
    return smallest_nonzero(panel, "new_cases", ["iso_code"], "date")


def smoothed_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean new cases and deaths of each location's last seven calendar days, also per million people."""
    week = Window.partitionBy("iso_code").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    panel = _panel(spark, folder, "new_cases", "new_deaths", "population").select(
        "iso_code", "date", "population", F.avg("new_cases").over(week).alias("cases_7d"),
        F.avg("new_deaths").over(week).alias("deaths_7d"))
    return panel.select("iso_code", "date", "cases_7d", "deaths_7d", *[
        F.when(F.col("population") > 0, F.col(f"{c}_7d") * 1_000_000 / F.col("population")).alias(f"{c}_per_million")
        for c in ("cases", "deaths")])


NUMERIC_COLUMNS = ["total_cases", "new_cases", "total_deaths", "new_deaths", "new_tests", "population"]


def outbreak_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric column of the panel, one decimal."""
    return describe(_panel(spark, folder, *NUMERIC_COLUMNS), NUMERIC_COLUMNS, digits=1)


def outbreak_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of missing values in every column of the table as published, largest first."""
    return null_profile(raw_outbreak(spark, folder), percent=True)


# --- distribution of new deaths ---------------------------------------------------------------

def new_deaths_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of daily new deaths over the whole panel."""
    return quantile_rows(_panel(spark, folder, "new_deaths"), "new_deaths", [0.25, 0.5, 0.75])


def new_deaths_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile range and Tukey fences of daily new deaths."""
    return iqr_fences(_panel(spark, folder, "new_deaths"), "new_deaths", keep_empty=True).select(
        "q1", "q3", "iqr", "lower", "upper")


def new_deaths_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of new deaths before and after removing negative values."""
    panel = _panel(spark, folder, "new_deaths").select("new_deaths")
    stages = panel.select(F.lit("before").alias("stage"), "new_deaths").unionByName(
        panel.filter(~negative_deaths()).select(F.lit("after").alias("stage"), "new_deaths"))
    return box_stats(stages, "new_deaths", by=["stage"])


def new_deaths_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows whose new deaths fall outside the panel-wide Tukey fences."""
    panel = _panel(spark, folder, "new_deaths").select("iso_code", "date", "new_deaths")
    return outlier_rows(panel, "new_deaths").select("iso_code", "date", "new_deaths")


def new_deaths_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of daily new deaths."""
    return histogram(_panel(spark, folder, "new_deaths"), "new_deaths", bins)


def cleaned_deaths_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of daily new deaths without the negative ones."""
    return histogram(_panel(spark, folder, "new_deaths").filter(~negative_deaths()), "new_deaths", bins)


def approx_box_stats(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Box statistics of new deaths from approximate quartiles; outliers counted exactly."""
    panel = _panel(spark, folder, "new_deaths").select("new_deaths").withColumn("_g", F.lit(0))
    q = approx_quantiles(panel, "new_deaths", [0.25, 0.5, 0.75], by=["_g"], accuracy=accuracy)
    _, lower, upper = fences_from(F.col("q")[0], F.col("q")[2])
    stats = q.select("_g", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                     F.col("q")[2].alias("q3"), lower.alias("lower"), upper.alias("upper"))
    # ``stats`` is one row.
    joined = panel.join(F.broadcast(stats), "_g")
    x = F.col("new_deaths")
    outliers = joined.groupBy("_g").agg(
        F.count_if((x < F.col("lower")) | (x > F.col("upper"))).cast("bigint").alias("outlier_count"))
    return stats.join(outliers, "_g", "left").select(
        "n", "q1", "median", "q3", "lower", "upper",
        F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"))


def location_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: Tukey fences of daily new cases and the outliers outside them."""
    panel = _panel(spark, folder, "new_cases").select("iso_code", "new_cases")
    fences = iqr_fences(panel, "new_cases", by=["iso_code"], keep_empty=True)
    x = F.col("new_cases")
    counts = panel.join(fences.select("iso_code", "lower", "upper"), "iso_code").groupBy("iso_code").agg(
        F.count_if((x < F.col("lower")) | (x > F.col("upper"))).cast("bigint").alias("outlier_count"))
    return fences.join(counts, "iso_code", "left").select(
        "iso_code", "n", "q1", "q3", "lower", "upper",
        F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"))


# --- series -------------------------------------------------------------------------------------

def _stepped(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return ordinal_series(_panel(spark, folder, *columns), ["iso_code"], ["date"])


def ordinal_deaths_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's total deaths against a 0-based day step."""
    return _stepped(spark, folder, "total_deaths").select("iso_code", "step", "date", "total_deaths")


def log_series(spark: SparkSession, folder: str) -> DataFrame:
    """Total cases and deaths by day step on linear and base-10 log scales."""
    return _stepped(spark, folder, "total_cases", "total_deaths").select(
        "iso_code", "step", "total_cases", "total_deaths",
        log10_positive("total_cases").alias("log_cases"),
        log10_positive("total_deaths").alias("log_deaths"))


def aligned_series(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and total deaths on one day-step axis, in long form."""
    stepped = _stepped(spark, folder, "new_cases", "total_deaths")
    return long_series(stepped, ["iso_code", "step"], ["new_cases", "total_deaths"])


def growth_rate(spark: SparkSession, folder: str, window_days: int = 14) -> DataFrame:
    """Per location, the log-linear growth of total cases over its last days, and doubling time."""
    panel = _panel(spark, folder, "total_cases").filter(~is_total_row()).select(
        "iso_code", "date", "total_cases")
    last = panel.groupBy("iso_code").agg(F.max("date").alias("last_date"))
    recent = panel.join(last, "iso_code").filter(
        F.col("date") >= F.date_sub(F.col("last_date"), window_days - 1)) \
        .withColumn("_day", F.unix_date(F.col("date")))
    fit = log_slope(recent, ["iso_code", "last_date"], "_day", "total_cases")
    doubling = F.when(F.col("slope") > 0, F.log10(F.lit(2.0)) / F.col("slope"))
    return last.join(fit, ["iso_code", "last_date"], "left").select(
        "iso_code", "last_date", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        "slope", doubling.alias("doubling_days"))


def case_forecast(spark: SparkSession, folder: str, horizon_days: int = 14) -> DataFrame:
    """Forecast each location's daily new cases for the next ``horizon_days`` days."""
    return forecast(_panel(spark, folder, "new_cases"), horizon_days)


def forecast(panel: DataFrame, horizon_days: int = 14, half_life: float = 14.0) -> DataFrame:
    """Extend the trend of each location's new cases, fitted to its whole history.

    A weighted least-squares line goes through log(1 + new_cases) of all its
    days; a day counts half as much as one ``half_life`` days later. Negative
    corrections count as 0. A location with fewer than two known days repeats
    its last value. Output: iso_code, date, horizon (1..horizon_days),
    forecast_new_cases (>= 0), fit_points.
    """
    last = panel.groupBy("iso_code").agg(F.max("date").alias("_last"), F.max_by("new_cases", "date").alias("_last_value"))
    known = panel.join(last, "iso_code").withColumn("_x", F.date_diff("date", "_last").cast("double")).withColumn(
        "_y", F.log1p(F.greatest("new_cases", F.lit(0.0))))
    w = F.when(F.col("_y").isNotNull(), F.pow(F.lit(2.0), F.col("_x") / half_life))
    x, y = F.col("_x"), F.col("_y")
    sums = known.groupBy("iso_code", "_last", "_last_value").agg(
        F.count("_y").alias("fit_points"), F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * y).alias("wy"),
        F.sum(w * x * x).alias("wxx"), F.sum(w * x * y).alias("wxy"))
    slope = F.expr("try_divide(w * wxy - wx * wy, w * wxx - wx * wx)")
    fit = sums.withColumn("_slope", slope).withColumn("_level", F.expr("(wy - _slope * wx) / w"))
    ahead = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    value = F.when(F.col("fit_points") >= 2, F.expm1(F.col("_level") + F.col("_slope") * F.col("horizon"))).otherwise(
        F.col("_last_value"))
    return ahead.select("iso_code", F.date_add("_last", F.col("horizon")).alias("date"), "horizon",
                        F.greatest(value, F.lit(0.0)).alias("forecast_new_cases"), "fit_points")


def total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose running total differs by more than 0.5 from the day before's total plus the new count."""
    panel = _panel(spark, folder, "total_cases", "new_cases", "total_deaths", "new_deaths")
    long = panel.select("iso_code", "date", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"total_{m}").alias("published"), F.col(f"new_{m}").alias("_new"))
        for m in ("cases", "deaths")])))
    own = Window.partitionBy("iso_code", "measure").orderBy("date")
    day_before = F.lag("date").over(own) == F.date_sub("date", 1)
    expected = F.when(day_before, F.lag("published").over(own)) + F.col("_new")
    return long.withColumn("expected", expected).withColumn("gap", F.col("published") - F.col("expected")).filter(
        F.abs("gap") > 0.5).select("iso_code", "date", "measure", "published", "expected", "gap")


def case_death_lag(spark: SparkSession, folder: str, longest: int = 42, least_pairs: int = 30) -> DataFrame:
    """Per location, the lag in days at which daily deaths correlate best with daily cases.

    Each day's cases meet the deaths of every day up to ``longest`` days later.
    A lag needs ``least_pairs`` pairs and values that vary; coefficients are
    compared at 6 decimals, and the shortest lag wins a tie. A location
    without such a lag has only NULLs.
    """
    panel = _panel(spark, folder, "new_cases", "new_deaths")
    cases = panel.filter("new_cases is not null").select(
        "iso_code", "new_cases", "date", F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lag_days"))
    deaths = panel.filter("new_deaths is not null").select("iso_code", "new_deaths", "date")
    pairs = cases.withColumn("date", F.date_add("date", F.col("lag_days"))).join(deaths, ["iso_code", "date"])
    lags = pairs.groupBy("iso_code", "lag_days").agg(
        F.count(F.lit(1)).alias("pairs"), F.round(pearson("new_cases", "new_deaths"), 6).alias("corr"))
    best = lags.filter((F.col("pairs") >= least_pairs) & F.col("corr").isNotNull()).groupBy("iso_code").agg(
        F.max_by(F.struct("lag_days", "corr", "pairs"), F.struct("corr", -F.col("lag_days"))).alias("_best"))
    return panel.select("iso_code").distinct().join(best, "iso_code", "left").select("iso_code", "_best.*")


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and ISO week (starting Monday): days reported and summed new cases and deaths.

    Sums skip missing days and are NULL when every day of the week is missing;
    negative corrections are kept, so a week's sum is the net change.
    """
    panel = _panel(spark, folder, "new_cases", "new_deaths")
    week = F.date_trunc("week", F.col("date")).cast("date")
    return panel.groupBy("iso_code", week.alias("week_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"))


def continent_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly new cases per continent: the sum over its detail locations next to its total row.

    Detail rows carry their continent; total rows are matched by location name
    (a continent's total row is named after it). drift = published total minus
    the detail sum, NULL when either side is missing.
    """
    panel = _panel(spark, folder, "continent", "location", "new_cases")
    week = F.date_trunc("week", F.col("date")).cast("date").alias("week_start")
    detail = panel.filter(~is_total_row() & F.col("continent").isNotNull()).groupBy(
        F.col("continent"), week).agg(F.sum("new_cases").alias("detail_new_cases"),
                                      F.count_distinct("iso_code").cast("bigint").alias("locations"))
    totals = panel.filter(is_total_row()).groupBy(F.col("location").alias("continent"), week).agg(
        F.sum("new_cases").alias("published_new_cases"))
    joined = detail.join(totals, ["continent", "week_start"], "left")
    return joined.select("continent", "week_start", "locations", "detail_new_cases",
                         "published_new_cases",
                         (F.col("published_new_cases") - F.col("detail_new_cases")).alias("drift"))

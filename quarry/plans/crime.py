"""Jobs over monthly crime counts per police area (``crime_monthly``).

The monthly view keeps one row per (cisp, vano, mes): the final (fase 3) row
when it has arrived, else the provisional (fase 2) row. The state series sums
the monthly view over police areas per month; it has one row per month (a few
hundred rows), so everything computed on it after the first aggregate is
small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.exprs import ratio, round_half_even
from quarry.operators.aggregates import column_range, extreme_rows, period_share, sum_or_zero
from quarry.operators.dedup import latest_per_key
from quarry.operators.distributions import histogram
from quarry.operators.gaps import fill_gaps
from quarry.operators.pairs import nearest_rows
from quarry.operators.profiling import describe, null_census, null_profile
from quarry.operators.series import ordinal_series
from quarry.operators.stats import corr_matrix
from quarry.session import new_run_dir
from quarry.sources.commits import read_newest, replace_table
from quarry.sources.tables import read_table

#: The 23 monthly counts, in table order.
MEASURES = ["hom_doloso", "lesao_corp_morte", "latrocinio", "hom_por_interv_policial", "tentat_hom",
            "lesao_corp_dolosa", "estupro", "hom_culposo", "lesao_corp_culposa", "roubo_transeunte",
            "roubo_celular", "roubo_em_coletivo", "roubo_veiculo", "roubo_carga", "roubo_comercio",
            "furto_veiculos", "furto_celular", "furto_transeunte", "recuperacao_veiculos",
            "apreensao_drogas", "pessoas_desaparecidas", "encontro_cadaver", "registro_ocorrencias"]

KEY = ["cisp", "vano", "mes"]

#: Measures correlated with year and month for the heatmap.
CORR_COLUMNS = ["hom_por_interv_policial", "hom_culposo", "hom_doloso", "mes", "vano"]

FINAL, PROVISIONAL = 3, 2


def raw_crime(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crime_monthly")


def monthly_view(raw: DataFrame) -> DataFrame:
    """One row per (cisp, vano, mes): final figures over provisional; repeats once."""
    return latest_per_key(raw, KEY, "fase")


def state_series(monthly: DataFrame) -> DataFrame:
    """Per (vano, mes): areas reporting and every measure present summed (NULL when all NULL)."""
    present = [m for m in MEASURES if m in monthly.columns]
    return monthly.groupBy("vano", "mes").agg(
        F.count(F.lit(1)).cast("bigint").alias("areas"),
        *[F.sum(m).cast("bigint").alias(m) for m in present])


def _state(spark: SparkSession, folder: str, *measures: str) -> DataFrame:
    """The state series of ``measures`` (default: all), reading only those columns."""
    return state_series(_monthly(spark, folder, *(measures or MEASURES)))


def _monthly(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The monthly view; with ``columns`` only those (plus the keys) are read."""
    raw = raw_crime(spark, folder)
    if columns:
        raw = raw.select(*dict.fromkeys([*KEY, "fase", *columns]))
    return monthly_view(raw)


# --- load -------------------------------------------------------------------------

def apply_delivery(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into the monthly table: final rows replace provisional ones.

    Keys untouched by the delivery keep their row; a provisional row never
    replaces a final one; applying the same delivery twice changes nothing.
    """
    return monthly_view(current.unionByName(delivery.select(*current.columns)))


def monthly_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the delivered rows into the clean monthly table, partitioned by year, and return it.

    A later delivery into the same ``out_dir`` updates exactly its keys.
    """
    raw = raw_crime(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "crime_monthly")
    current = read_newest(spark, out_dir, raw.schema)
    monthly = monthly_view(raw) if current is None else apply_delivery(current.select(*raw.columns), raw)
    return replace_table(monthly.select(*raw.columns), out_dir, ["vano"])


# --- state-wide series --------------------------------------------------------------

def state_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """State-wide monthly series: every measure summed over areas."""
    return _state(spark, folder)


def homicide_share_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's homicides as a percentage of the year's state-wide total."""
    state = _state(spark, folder, "hom_doloso").select("vano", "mes", "hom_doloso")
    return period_share(state, "hom_doloso", ["vano"], "year_total")


def homicide_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Months with the fewest and the most homicides, ties included, with share of year."""
    shares = homicide_share_of_year(spark, folder)
    return extreme_rows(shares, "hom_doloso").select(
        "which", "vano", "mes", "hom_doloso", "year_total", "share_pct")


def year_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Homicides per year from the first to the last year, missing years as zero."""
    state = _state(spark, folder, "hom_doloso")
    per_year = state.groupBy("vano").agg(F.count(F.lit(1)).alias("_months"),
                                         sum_or_zero("hom_doloso").alias("_total"))
    years = per_year.agg(F.min("vano").alias("_lo"), F.max("vano").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("vano"))
    return years.join(per_year, "vano", "left").select(
        "vano", F.coalesce("_months", F.lit(0)).cast("bigint").alias("months"),
        F.coalesce("_total", F.lit(0)).cast("bigint").alias("hom_doloso_total"))


def vehicle_recovery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Recovered vehicles as a percentage of robbed plus stolen, from monthly means."""
    state = _state(spark, folder, "recuperacao_veiculos", "roubo_veiculo", "furto_veiculos")
    means = state.agg(
        round_half_even(F.avg("recuperacao_veiculos"), 3).alias("mean_recovered"),
        round_half_even(F.avg("roubo_veiculo"), 3).alias("mean_robbed"),
        round_half_even(F.avg("furto_veiculos"), 3).alias("mean_stolen"))
    # recovered / (robbed + stolen) * 100, in that order.
    rate = ratio("mean_recovered", F.col("mean_robbed") + F.col("mean_stolen")) * F.lit(100.0)
    return means.withColumn("rate_pct", round_half_even(rate, 2))


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean state-wide count per calendar month of homicide and robbery measures."""
    return (_state(spark, folder, "hom_doloso", "roubo_veiculo", "roubo_em_coletivo").groupBy("mes").agg(
        F.count(F.lit(1)).cast("bigint").alias("years"),
        F.avg("hom_doloso").alias("mean_hom_doloso"),
        F.avg("roubo_veiculo").alias("mean_roubo_veiculo"),
        F.avg("roubo_em_coletivo").alias("mean_roubo_em_coletivo")).orderBy("mes"))


def crime_corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of homicide measures with year and month (heatmap data)."""
    return corr_matrix(_state(spark, folder, "hom_por_interv_policial", "hom_culposo", "hom_doloso"),
                       CORR_COLUMNS)


def homicide_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of state-wide monthly homicides."""
    return histogram(_state(spark, folder, "hom_doloso"), "hom_doloso", bins)


def month_lookup(spark: SparkSession, folder: str, year: int | None = None,
                 month: int | None = None) -> DataFrame:
    """State-wide homicide figures of one month (default: the latest maximum month)."""
    state = _state(spark, folder, "hom_doloso", "hom_culposo", "hom_por_interv_policial")
    if year is None or month is None:
        top = state.orderBy(F.col("hom_doloso").desc_nulls_last(), F.col("vano").desc(),
                            F.col("mes").desc()).select("vano", "mes").first()
        year, month = (top["vano"], top["mes"]) if top else (None, None)
    return state.filter((F.col("vano") == F.lit(year)) & (F.col("mes") == F.lit(month))).select(
        "vano", "mes", "hom_doloso", "hom_culposo", "hom_por_interv_policial")


# --- per area -------------------------------------------------------------------------

def measure_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per (area, measure): months with a value, minimum and maximum."""
    return column_range(_monthly(spark, folder, *MEASURES), MEASURES, by=["cisp"])


def area_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, every month holding its highest and its lowest homicide count."""
    monthly = _monthly(spark, folder, "hom_doloso").select("cisp", "vano", "mes", "hom_doloso")
    return extreme_rows(monthly, "hom_doloso", by=["cisp"]).select(
        "cisp", "which", "vano", "mes", "hom_doloso")


def area_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's homicides and transit robberies against a 0-based month step."""
    monthly = _monthly(spark, folder, "hom_doloso", "roubo_em_coletivo").select(
        "cisp", "vano", "mes", "hom_doloso", "roubo_em_coletivo")
    return ordinal_series(monthly, ["cisp"], ["vano", "mes"]).select(
        "cisp", "step", "vano", "mes", "hom_doloso", "roubo_em_coletivo")


# --- raw-table profiles -------------------------------------------------------------------

def crime_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of missing values in every column of the raw table, largest first."""
    return null_profile(raw_crime(spark, folder), percent=True)


def crime_null_census(spark: SparkSession, folder: str) -> DataFrame:
    """How many columns of the raw table have missing values, and how many are complete."""
    return null_census(raw_crime(spark, folder))


def crime_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric column of the monthly view, one decimal."""
    monthly = _monthly(spark, folder)
    cols = ["cisp", "vano", "mes", *MEASURES, "fase"]
    return describe(monthly, cols, digits=1)


def rolling_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each measure's total over twelve months per area, and its change from the twelve before.

    A total needs a value in each of its months.
    """
    values = _monthly(spark, folder).select(
        "cisp", (F.col("vano") * 12 + F.col("mes")).alias("month"), "vano", "mes",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])))
    months = Window.partitionBy("cisp", "measure").orderBy("month")

    def total(first: int, last: int) -> F.Column:
        year = months.rangeBetween(first, last)
        return F.when(F.count("value").over(year) == 12, F.sum("value").over(year))

    out = values.select("cisp", "measure", "vano", "mes", total(-11, 0).alias("total_12m"),
                        total(-23, -12).alias("previous_12m")).filter("total_12m is not null")
    change = 100 * (F.col("total_12m") - F.col("previous_12m")) / F.nullif(F.col("previous_12m"), F.lit(0))
    return out.withColumn("change_pct", change)


def provisional_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Final minus provisional homicide count for every month that has both."""
    raw = raw_crime(spark, folder).select(*KEY, "fase", "hom_doloso")
    per_key = raw.groupBy(*KEY).agg(
        F.max(F.when(F.col("fase") == PROVISIONAL, F.col("hom_doloso"))).alias("hom_doloso_provisional"),
        F.max(F.when(F.col("fase") == FINAL, F.col("hom_doloso"))).alias("hom_doloso_final"),
        F.count_if(F.col("fase") == PROVISIONAL).alias("_p"),
        F.count_if(F.col("fase") == FINAL).alias("_f"))
    both = per_key.filter((F.col("_p") > 0) & (F.col("_f") > 0))
    return both.select(*KEY, "hom_doloso_provisional", "hom_doloso_final",
                       (F.col("hom_doloso_final") - F.col("hom_doloso_provisional")).alias("delta"))


# --- imputation ----------------------------------------------------------------------------

def gap_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Missing monthly counts estimated from the area's own history and from its other measures of that month."""
    return fill_gaps(_monthly(spark, folder), "cisp", MEASURES, "vano", "mes")


def area_share_of_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's intentional homicides as a percentage of the state-wide total of that month.

    The state total is the month's sum over areas (joined back on the month,
    one row per month); the share is rounded to 2 decimals, half to even, and
    NULL when the month's total is 0.
    """
    monthly = _monthly(spark, folder, "hom_doloso").select("cisp", "vano", "mes", "hom_doloso")
    totals = monthly.groupBy("vano", "mes").agg(sum_or_zero("hom_doloso").cast("bigint").alias("state_total"))
    joined = monthly.join(totals, ["vano", "mes"])
    return joined.select("cisp", "vano", "mes", "hom_doloso", "state_total",
                         round_half_even(ratio("hom_doloso", "state_total", percent=True), 2)
                         .alias("share_pct"))


def municipality_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure of the monthly view summed per municipality and month.

    Sits between the police-area and the state levels: areas = police areas of
    the municipality reporting that month; a measure is NULL only where every
    area of the municipality is NULL.
    """
    monthly = _monthly(spark, folder, "munic", *MEASURES)
    return monthly.groupBy("munic", "vano", "mes").agg(
        F.count(F.lit(1)).cast("bigint").alias("areas"),
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES])


def similar_areas(spark: SparkSession, folder: str, months: int = 12, nearest: int = 5) -> DataFrame:
    """For each police area, those most like it in amount and mix of crime over the last year.

    A measure's mean is taken on a log scale and set against all areas, so that
    frequent offences don't outweigh rare ones. Areas are compared in the
    measures that both report.
    """
    monthly = _monthly(spark, folder, *MEASURES).withColumn("_month", F.col("vano") * 12 + F.col("mes"))
    recent = monthly.join(F.broadcast(raw_crime(spark, folder).agg(F.max(F.col("vano") * 12 + F.col("mes")).alias("_last"))),
                          F.col("_month") > F.col("_last") - months)
    means = recent.groupBy("cisp").agg(*[F.avg(m).alias(m) for m in MEASURES])
    levels = means.select("cisp", *[F.log1p(m).alias(m) for m in MEASURES])
    usual = levels.agg(*[f(m).alias(f"_{f.__name__}_{m}") for m in MEASURES for f in (F.avg, F.stddev_samp)])
    scores = levels.filter("cisp is not null").join(F.broadcast(usual)).select("cisp", F.array(*[
        F.when(F.col(f"_stddev_samp_{m}") > 0, (F.col(m) - F.col(f"_avg_{m}")) / F.col(f"_stddev_samp_{m}"))
        for m in MEASURES]).alias("scores"))
    return nearest_rows(scores, "cisp", "scores", nearest).select(
        F.col("key").alias("cisp"), "rank", F.col("other").alias("similar_cisp"), "distance",
        F.col("compared").alias("measures"))

"""Jobs over rental listing scrapes (``listing_snapshots`` and ``neighbourhoods``).

Most questions are asked of one snapshot: the rows of one ``snapshot_date``
reduced to one row per listing (the latest scrape wins; exact repeats count
once). The snapshot date is resolved to a literal before the plan is built,
so the filter reaches the Parquet scan (row-group and partition pruning)
instead of running after a full read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.exprs import ratio, whole_days
from quarry.operators.aggregates import column_means, group_mean, value_counts, value_shares
from quarry.operators.dedup import latest_per_key
from quarry.operators.distributions import box_stats, geo_grid, histogram_all, outlier_rows
from quarry.operators.profiling import describe, null_counts, null_profile
from quarry.operators.ranking import global_position, top_groups
from quarry.operators.sketches import heavy_hitters
from quarry.operators.stats import approx_quantiles, corr_matrix, exact_quantiles
from quarry.session import new_run_dir, read_written, tasks_by_rows
from quarry.sources.commits import write_attempt
from quarry.sources.tables import read_table

#: Numeric columns of a listing, in table order.
NUMERIC_COLUMNS = ["id", "host_id", "latitude", "longitude", "price", "minimum_nights",
                   "number_of_reviews", "reviews_per_month", "calculated_host_listings_count",
                   "availability_365"]

#: Measures correlated for the heatmap.
CORR_COLUMNS = ["price", "minimum_nights", "number_of_reviews", "reviews_per_month",
                "calculated_host_listings_count", "availability_365"]

#: Percentiles reported by the approximate price summary.
PRICE_PERCENTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_snapshots")


def latest_snapshot_date(raw: DataFrame) -> str | None:
    """The greatest snapshot_date (a one-value aggregate over one column)."""
    return raw.agg(F.max("snapshot_date")).first()[0]


def _needed(raw: DataFrame, columns, keys: list[str]) -> DataFrame:
    """Keep only the columns a job reads (plus the keys), before any aggregate.

    Columns packed into the dedup aggregate cannot be pruned by the optimizer
    afterwards, so each job names what it reads and the scan reads only that.
    """
    if columns is None:
        return raw
    return raw.select(*dict.fromkeys([*keys, *columns]))


def per_listing_snapshot(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (id, snapshot_date): the latest scrape; exact repeats once."""
    keys = ["id", "snapshot_date", "scraped_at"]
    return latest_per_key(_needed(raw, columns, keys), ["id", "snapshot_date"], "scraped_at")


def snapshot_view(raw: DataFrame, snapshot: str | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Rows of one snapshot (default: the latest), one per listing, latest scrape wins."""
    snapshot = snapshot or latest_snapshot_date(raw)
    rows = _needed(raw, columns, ["id", "snapshot_date", "scraped_at"]).filter(
        F.col("snapshot_date") == F.lit(snapshot))
    return latest_per_key(rows, ["id"], "scraped_at")


def _view(spark: SparkSession, folder: str, snapshot: str | None, *columns: str) -> DataFrame:
    return snapshot_view(raw_listings(spark, folder), snapshot, list(columns) if columns else None)


# --- rankings and group means -------------------------------------------------

def expensive_neighbourhoods(spark: SparkSession, folder: str, snapshot: str | None = None,
                             k: int = 10, min_count: int = 1) -> DataFrame:
    """Top k neighbourhoods by mean nightly price, with listing counts."""
    view = _view(spark, folder, snapshot, "neighbourhood", "price")
    return top_groups(view, "neighbourhood", "price", k, min_count)


def borough_mean_price(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Mean nightly price and listing count per borough, boroughs in order."""
    view = _view(spark, folder, snapshot, "neighbourhood_group", "price")
    return group_mean(view, ["neighbourhood_group"], "price")


def neighbourhood_listing_count(spark: SparkSession, folder: str, snapshot: str | None = None,
                                neighbourhood: str | None = None) -> DataFrame:
    """Listings of one neighbourhood (default: the one with the top mean price)."""
    view = _view(spark, folder, snapshot, "neighbourhood", "price")
    if neighbourhood is None:
        top = top_groups(view, "neighbourhood", "price", 1).first()
        neighbourhood = top["neighbourhood"] if top else None
    return view.agg(F.count_if(F.col("neighbourhood") == F.lit(neighbourhood)).alias("listing_count")) \
        .select(F.lit(neighbourhood).cast("string").alias("neighbourhood"),
                F.col("listing_count").cast("bigint"))


def neighbourhood_listings(spark: SparkSession, folder: str, snapshot: str | None = None,
                           neighbourhood: str | None = None) -> DataFrame:
    """Full rows of one neighbourhood's listings (default: the one with the top mean price)."""
    view = _view(spark, folder, snapshot)
    if neighbourhood is None:
        top = top_groups(view, "neighbourhood", "price", 1).first()
        neighbourhood = top["neighbourhood"] if top else None
    return view.filter(F.col("neighbourhood") == F.lit(neighbourhood))


def neighbourhood_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and mean price of every neighbourhood in every snapshot."""
    view = per_listing_snapshot(raw_listings(spark, folder), ["neighbourhood", "price"])
    return view.groupBy("neighbourhood", "snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"), F.avg("price").alias("mean_price"))


def column_means_of_snapshot(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Mean price and mean minimum nights of a snapshot, skipping missing values."""
    view = _view(spark, folder, snapshot, "price", "minimum_nights")
    return column_means(view, ["price", "minimum_nights"], ["mean_price", "mean_minimum_nights"])


# --- categories -----------------------------------------------------------------

def room_type_counts(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Listings per room type, most frequent first (the bar chart data)."""
    return value_counts(_view(spark, folder, snapshot, "room_type"), "room_type", "listing_count")


def room_type_shares(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Each room type's share of all listings; missing room types count in the total."""
    shares = value_shares(_view(spark, folder, snapshot, "room_type"), "room_type")
    return shares.orderBy(F.col("share").desc(), F.col("room_type"))


def room_type_by_borough_shares(spark: SparkSession, folder: str,
                                snapshot: str | None = None) -> DataFrame:
    """Share of each room type within its borough (missing room types in the denominator)."""
    view = _view(spark, folder, snapshot, "neighbourhood_group", "room_type").filter(
        F.col("neighbourhood_group").isNotNull())
    return value_shares(view, "room_type", by=["neighbourhood_group"], count_name="listings")


# --- profiles and statistics ------------------------------------------------------

def listings_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share of every column over all scraped rows, largest first."""
    return null_profile(raw_listings(spark, folder))


def snapshot_null_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share of every column in every snapshot (all rows, repeats included)."""
    counts = null_counts(raw_listings(spark, folder), by=["snapshot_date"])
    return counts.select("snapshot_date", "column_name", "rows", "null_count",
                         ratio("null_count", "rows").alias("null_fraction"))


def listings_describe(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric column of a snapshot."""
    return describe(_view(spark, folder, snapshot, *NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def listings_corr_matrix(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Pearson matrix of six measures over pairwise-complete rows (heatmap data)."""
    return corr_matrix(_view(spark, folder, snapshot, *CORR_COLUMNS), CORR_COLUMNS)


def listings_histograms(spark: SparkSession, folder: str, snapshot: str | None = None,
                        bins: int = 15) -> DataFrame:
    """Equal-width histograms of every numeric column of a snapshot."""
    return histogram_all(_view(spark, folder, snapshot, *NUMERIC_COLUMNS), NUMERIC_COLUMNS, bins)


def listings_geo_grid(spark: SparkSession, folder: str, snapshot: str | None = None,
                      cell_degrees: float = 0.01) -> DataFrame:
    """Listing count and mean price per square map cell (the price map)."""
    view = _view(spark, folder, snapshot, "longitude", "latitude", "price")
    return geo_grid(view, "longitude", "latitude", "price", cell_degrees)


def price_approx_quantiles(spark: SparkSession, folder: str, snapshot: str | None = None,
                           accuracy: int = 10_000) -> DataFrame:
    """Price percentiles within rank error n/accuracy, each an actual price of the snapshot."""
    q = approx_quantiles(_view(spark, folder, snapshot, "price"), "price", PRICE_PERCENTILES,
                         accuracy=accuracy)
    probs = F.array(*[F.lit(p) for p in PRICE_PERCENTILES])
    return q.select("n", F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("value")))) \
        .select("p", F.col("value").cast("bigint"), "n")


def box_stats_by_borough(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Box-plot statistics of nightly price per borough."""
    view = _view(spark, folder, snapshot, "neighbourhood_group", "price").filter(
        F.col("neighbourhood_group").isNotNull())
    return box_stats(view, "price", by=["neighbourhood_group"])


def price_outliers_by_borough(spark: SparkSession, folder: str,
                              snapshot: str | None = None) -> DataFrame:
    """Listings priced outside their borough's Tukey fences."""
    view = _view(spark, folder, snapshot, "neighbourhood_group", "price").filter(
        F.col("neighbourhood_group").isNotNull())
    return outlier_rows(view.select("id", "neighbourhood_group", "price"), "price",
                        by=["neighbourhood_group"]).select(
        "id", "neighbourhood_group", "price", "lower", "upper")


# --- row listings -------------------------------------------------------------------

def listings_preview(spark: SparkSession, folder: str, snapshot: str | None = None,
                     n: int = 5) -> DataFrame:
    """The first n listings of a snapshot in id order, values as stored."""
    view = _view(spark, folder, snapshot, "name", "host_name", "neighbourhood", "room_type", "price")
    return view.select("id", "name", "host_name", "neighbourhood", "room_type", "price") \
        .orderBy("id").limit(n)


def sorted_by_review_rate(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Every listing of a snapshot by reviews per month (highest first, none last), numbered."""
    view = _view(spark, folder, snapshot, "reviews_per_month").select("id", "reviews_per_month")
    ranked = global_position(view, [("reviews_per_month", False), ("id", True)])
    return ranked.select("position", "id", "reviews_per_month")


# --- hosts ----------------------------------------------------------------------------

def host_portfolio_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per host in every snapshot and the host's share of the snapshot."""
    view = per_listing_snapshot(raw_listings(spark, folder), ["host_id"]).select(
        "snapshot_date", "host_id", "id")
    per_host = view.groupBy("snapshot_date", "host_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"))
    totals = per_host.groupBy("snapshot_date").agg(F.sum("listings").alias("_total"))
    # One row per snapshot, so the hosts stay where they are.
    return per_host.join(F.broadcast(totals), "snapshot_date").select(
        "snapshot_date", "host_id", "listings", ratio("listings", "_total").alias("share"))


def host_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts whose published listing count differs from the listings present."""
    view = per_listing_snapshot(raw_listings(spark, folder),
                                ["host_id", "calculated_host_listings_count"])
    per_host = view.groupBy("snapshot_date", "host_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("counted"),
        F.min("calculated_host_listings_count").alias("reported_min"),
        F.max("calculated_host_listings_count").alias("reported_max"))
    differs = (F.col("reported_min") != F.col("counted")) | (F.col("reported_max") != F.col("counted"))
    return per_host.filter(differs)


def heavy_hitter_hosts(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Hosts holding at least 1% of all scraped rows, from one bounded-memory pass."""
    return heavy_hitters(raw_listings(spark, folder), "host_id", support=support)


def distinct_hosts_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per snapshot: exact rows, approximate distinct hosts and listings (HyperLogLog++)."""
    return raw_listings(spark, folder).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("host_id", rsd).cast("bigint").alias("hosts"),
        F.approx_count_distinct("id", rsd).cast("bigint").alias("listings"))


# --- data quality ---------------------------------------------------------------------

def duplicate_audit(spark: SparkSession, folder: str, late_days: int = 7) -> DataFrame:
    """Per snapshot: exact repeats, re-scraped listings and late scrapes.

    Rows equal in (id, scraped_at) are exact copies, so distinct rows are
    distinct (id, scraped_at) pairs: the audit is three chained aggregates
    on three key columns instead of a distinct over every column.
    """
    raw = raw_listings(spark, folder).select("snapshot_date", "id", "scraped_at")
    scrapes = raw.groupBy("snapshot_date", "id", "scraped_at").agg(F.count(F.lit(1)).alias("_copies"))
    midnight = F.to_timestamp_ntz(F.col("snapshot_date"))
    late = whole_days(midnight, F.col("scraped_at")) >= F.lit(late_days)
    per_id = scrapes.groupBy("snapshot_date", "id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_scrapes"),
        F.count_if(late).alias("_late"))
    per_snapshot = per_id.groupBy("snapshot_date").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.sum("_scrapes").alias("_distinct"),
        F.count_if(F.col("_scrapes") > 1).cast("bigint").alias("rescraped_ids"),
        F.sum("_late").cast("bigint").alias("late_rows"))
    return per_snapshot.select(
        "snapshot_date", "rows",
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("exact_repeats"),
        "rescraped_ids", "late_rows")


#: Validity rules checked on every listing row, by name.
VALIDATION_RULES = ["price_not_positive", "availability_range", "zero_position",
                    "unknown_neighbourhood", "group_mismatch", "review_gap",
                    "review_after_snapshot"]


def flag_violations(view: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Add ``rules`` = names of the validity rules each row breaks (empty when clean).

    ``neighbourhoods`` has one row per neighbourhood.
    """
    ref = neighbourhoods.select(F.col("neighbourhood").alias("_ref_name"),
                                F.col("neighbourhood_group").alias("_ref_group"))
    joined = view.join(ref, view["neighbourhood"] == ref["_ref_name"], "left")
    known = F.col("_ref_name").isNotNull()
    reviews = F.col("number_of_reviews")
    checks = {
        "price_not_positive": F.col("price") <= 0,
        "availability_range": (F.col("availability_365") < 0) | (F.col("availability_365") > 365),
        "zero_position": (F.col("latitude") == 0) & (F.col("longitude") == 0),
        "unknown_neighbourhood": ~known,
        "group_mismatch": known & F.col("neighbourhood_group").isNotNull()
                          & (F.col("neighbourhood_group") != F.col("_ref_group")),
        "review_gap": ((reviews > 0) & F.col("last_review").isNull())
                      | ((reviews == 0) & F.col("last_review").isNotNull()),
        "review_after_snapshot": F.col("last_review") > F.col("snapshot_date"),
    }
    flags = [F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in VALIDATION_RULES]
    return joined.withColumn("rules", F.array_compact(F.array(*flags))).drop("_ref_name", "_ref_group")


#: Columns the validity rules read.
VALIDATION_COLUMNS = ["price", "availability_365", "latitude", "longitude", "neighbourhood",
                      "neighbourhood_group", "number_of_reviews", "last_review"]


def violation_counts(flagged: DataFrame) -> DataFrame:
    """Violations per (snapshot, rule) of rows carrying their broken ``rules``."""
    return (flagged.select("snapshot_date", F.explode("rules").alias("rule"))
            .groupBy("snapshot_date", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("violations")))


def validation_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Split listing rows into clean rows and a quarantine, and count violations per rule.

    Per (listing, snapshot) the latest scrape is checked. Clean rows are
    written unchanged (partitioned by snapshot) and violating rows with their
    rules to the quarantine, under a fresh folder unless ``out_dir`` is given;
    the counts are read from the written quarantine.
    """
    out_dir = write_validated(spark, folder, out_dir or new_run_dir(spark, "listings_validation"))
    return violation_counts(quarantined_rows(spark, out_dir))


def write_validated(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Check every (listing, snapshot) row once and write it under ``out_dir``.

    One pass writes all rows partitioned by ``valid``: clean rows under
    valid=true, quarantined rows (with their rules) under valid=false. Returns
    the path of this attempt; read it with ``clean_rows`` and ``quarantined_rows``.
    """
    view = per_listing_snapshot(raw_listings(spark, folder))
    flagged = flag_violations(view, read_table(spark, folder, "neighbourhoods"))
    return write_attempt(flagged.withColumn("valid", F.size("rules") == 0), out_dir, ["valid"])


def _validated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The validated table with its partition column typed as written."""
    data = [f for f in spark.read.parquet(out_dir).schema.fields if f.name != "valid"]
    schema = T.StructType([*data, T.StructField("valid", T.BooleanType())])
    return read_written(spark, out_dir, schema)


def clean_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that broke no rule, with their columns unchanged."""
    return _validated(spark, out_dir).filter(F.col("valid")).drop("rules", "valid")


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that broke at least one rule, with the names of the rules."""
    return _validated(spark, out_dir).filter(~F.col("valid")).drop("valid")


def host_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts entering, leaving and staying between consecutive snapshots.

    Per snapshot after the first: hosts = distinct hosts with a listing in it,
    new_hosts = those absent from the previous snapshot, gone_hosts = hosts of
    the previous snapshot absent from this one, kept_hosts = hosts in both.
    Snapshots are numbered in order of date, so a host's neighbouring rows tell
    whether it was there the time before and the time after.
    """
    hosts = raw_listings(spark, folder).select("snapshot_date", "host_id").distinct()
    dates = hosts.select("snapshot_date").distinct()
    # One row per snapshot.
    order = dates.select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("_no"),
                         F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("previous"))
    own = Window.partitionBy("host_id").orderBy("_no")
    seen = hosts.join(F.broadcast(order), "snapshot_date").select(
        "_no", (F.lag("_no").over(own) == F.col("_no") - 1).alias("_kept"),
        (F.lead("_no").over(own) == F.col("_no") + 1).alias("_stays"))
    counts = seen.groupBy("_no").agg(F.count(F.lit(1)).alias("hosts"), F.count_if("_kept").alias("kept_hosts"),
                                     F.count_if(~F.coalesce("_stays", F.lit(False))).alias("_leave"))
    gone = F.lag("_leave").over(Window.orderBy("_no"))
    return counts.withColumn("gone_hosts", gone).join(F.broadcast(order), "_no").filter("previous is not null").select(
        "snapshot_date", "previous", "hosts", (F.col("hosts") - F.col("kept_hosts")).alias("new_hosts"),
        "gone_hosts", "kept_hosts")


def exact_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price at every whole percentile, of all listed prices and of all quoted ones.

    Listed prices count once per listing and snapshot, quoted ones once per
    quote. NULL and NaN are left out; a series without prices has NULL values.
    """
    raw, quotes = raw_listings(spark, folder), read_table(spark, folder, "listing_quotes")
    listed = per_listing_snapshot(raw, ["price"]).select(F.lit("listed").alias("series"), "price")
    quoted = quotes.select("quote_id", "price").distinct().select(F.lit("quoted").alias("series"), "price")
    prices = listed.withColumn("price", F.col("price").cast("double")).unionByName(quoted)
    # Repeats are removed and prices counted in here; what is left to do afterwards is small.
    with tasks_by_rows(spark, raw.count() + quotes.count()):
        q = exact_quantiles(prices.filter(~F.isnan("price")), "price", [p / 100 for p in range(101)], ["series"])
    every = spark.createDataFrame([("listed",), ("quoted",)], "series string").join(q, "series", "left")
    return every.select("series", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("pct"),
                        F.coalesce("n", F.lit(0)).alias("n"), "q").select("series", "pct", "n", F.col("q")[F.col("pct")].alias("value"))

"""What listing prices go with: words in titles, a moving year of scrapes, and neighbourhoods of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.dedup import latest_per_key
from quarry.plans.listings import per_listing_snapshot, raw_listings, snapshot_view
from quarry.session import new_run_dir
from quarry.sources.commits import committed, write_attempt

#: The longest runs of letters and numbers in any script.
WORD = r"[\p{L}\p{N}]+"


def words(text: F.Column) -> F.Column:
    """The different words of a text in lower case; all but letters and numbers separates them. NULL has none."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower))


def title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, how many listings have it in their latest title and their mean latest price."""
    rows = raw_listings(spark, folder).select("id", "snapshot_date", "scraped_at", "name", "price")
    latest = latest_per_key(rows, ["id"], F.struct("snapshot_date", "scraped_at"))
    return latest.select(F.explode(words(F.col("name"))).alias("word"), "price").groupBy("word").agg(
        F.count("*").alias("listings"), F.avg("price").alias("mean_price"))


# --- percentiles over the last scrapes ------------------------------------------------------

PERCENTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
SKETCHES = "snapshot_date string, room_type string, sketch binary, added int"
#: Size of a quantile sketch. Ranks are then off by about 0.2 % of the rows; fewer rows than this are exact.
SKETCH_SIZE = 1600


def stored_sketches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest sketch of every snapshot and room type."""
    paths = committed(spark, table_dir)
    rows = spark.read.schema(SKETCHES).parquet(*paths) if paths else spark.createDataFrame([], SKETCHES)
    newest = rows.groupBy("snapshot_date").agg(F.max("added").alias("added"))
    return rows.join(newest, ["snapshot_date", "added"], "left_semi")


def add_snapshots(raw: DataFrame, table_dir: str, snapshots: list[str] | None = None) -> list[str]:
    """Store a price sketch per room type of these snapshots, reading only their rows; returns the snapshots added.

    By default these are the ones without a sketch. Name a snapshot that got
    late scrapes to replace its sketches.
    """
    spark = raw.sparkSession
    if snapshots is None:
        done = {r[0] for r in stored_sketches(spark, table_dir).select("snapshot_date").distinct().collect()}
        snapshots = sorted({r[0] for r in raw.select("snapshot_date").distinct().collect()} - done)
    if snapshots:
        rows = per_listing_snapshot(raw.filter(F.col("snapshot_date").isin(snapshots)), ["room_type", "price"])
        sketches = rows.groupBy("snapshot_date", "room_type").agg(
            F.kll_sketch_agg_bigint("price", SKETCH_SIZE).alias("sketch"))
        write_attempt(sketches.withColumn("added", F.lit(len(committed(spark, table_dir)))), table_dir)
    return snapshots


def trailing_quantiles(sketches: DataFrame, scrapes: int = 12) -> DataFrame:
    """Price percentiles per snapshot and room type over its last ``scrapes`` snapshots, from their sketches alone."""
    dates = sorted(r[0] for r in sketches.select("snapshot_date").distinct().collect())
    periods = [(end, start) for i, end in enumerate(dates) for start in dates[max(0, i - scrapes + 1):i + 1]]
    periods = sketches.sparkSession.createDataFrame(periods, "period string, snapshot_date string")
    merged = sketches.join(F.broadcast(periods), "snapshot_date").groupBy("period", "room_type").agg(
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select(
        F.col("period").alias("snapshot_date"), "room_type", F.kll_sketch_get_n_bigint("sketch").alias("n"),
        F.inline(F.array(*[F.struct(F.lit(p).alias("p"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(
            "value")) for p in PERCENTILES]))).select("snapshot_date", "room_type", "p", "n", "value")


def price_trailing_quantiles(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Price percentiles per room type over the last twelve scrapes, at every scrape.

    Sketches are kept in ``table_dir``, if given, so a later call reads only
    the snapshots that are new.
    """
    table_dir = table_dir or new_run_dir(spark, "price_sketches")
    add_snapshots(raw_listings(spark, folder), table_dir)
    return trailing_quantiles(stored_sketches(spark, table_dir))


# --- groups of very different size --------------------------------------------------------------

def shrunken_means(rows: DataFrame, by: str, value: str) -> DataFrame:
    """Per group, its size, its mean and ``fair``: the mean drawn to that of all rows, the more the fewer rows it has.

    How much depends on how far the groups really differ, next to how much the
    rows within them do. Only four sums over the groups reach the driver.
    """
    groups = rows.groupBy(by).agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                                  (F.var_pop(value) * F.count(value)).alias("_scatter")).filter("n > 0")
    n, mean = F.col("n"), F.col("mean")
    s = groups.agg(F.sum("n").alias("rows"), F.count("*").alias("groups"), F.sum("_scatter").alias("scatter"),
                   F.sum(n * n).alias("squares"), (F.sum(n * mean) / F.sum("n")).alias("mean")).first()
    if not s["rows"]:
        return groups.select(by, "n", "mean", F.col("mean").alias("fair"))
    within = s["scatter"] / (s["rows"] - s["groups"]) if s["rows"] > s["groups"] else None
    apart = groups.agg(F.sum(n * (mean - s["mean"]) ** 2)).first()[0]
    divisor = s["rows"] - s["squares"] / s["rows"]
    between = max(0.0, (apart - (s["groups"] - 1) * within) / divisor) if within is not None and divisor else None
    if between is None or between + within == 0:
        return groups.select(by, "n", "mean", F.col("mean").alias("fair"))
    return groups.select(by, "n", "mean", (s["mean"] + (mean - s["mean"]) * n * between / (n * between + within)).alias("fair"))


def neighbourhood_fair_ranking(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    """Neighbourhoods by nightly price, where one or two unusual listings can't put a tiny one on top."""
    view = snapshot_view(raw_listings(spark, folder), snapshot, ["neighbourhood", "price"])
    order = Window.orderBy(F.desc("fair"), "neighbourhood")  # one row per neighbourhood
    return shrunken_means(view, "neighbourhood", "price").select(
        F.row_number().over(order).cast("bigint").alias("rank"), "neighbourhood", F.col("n").alias("listings"),
        F.col("mean").alias("mean_price"), F.col("fair").alias("fair_price"))

"""Streaming jobs: monthly crime deliveries, outbreak revisions and listing scrapes.

Each job streams its source into a table with one row per key, where the
newest revision stays however late it comes. Calling a job again with the same
``run_dir`` goes on from its checkpoint: only new input is merged, into the
buckets of the table that it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.exprs import strict_iso_date
from quarry.session import new_run_dir
from quarry.streaming.ingest import read_stream
from quarry.streaming.keyed import KeyedTable

CRIME_COLUMNS = ["cisp", "vano", "mes", "hom_doloso", "fase"]
OUTBREAK_COLUMNS = ["iso_code", "date", "new_cases", "new_deaths", "total_cases", "total_deaths",
                    "reported_at"]


# --- crime -----------------------------------------------------------------------------

def crime_stream_load(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream monthly crime deliveries; final figures replace provisional ones."""
    run_dir = run_dir or new_run_dir(spark, "crime_stream")
    table = KeyedTable(f"{run_dir}/table", ("cisp", "vano", "mes"), "fase", near=("vano", "mes"))
    return table.follow(read_stream(spark, folder, "crime_monthly").select(*CRIME_COLUMNS), f"{run_dir}/checkpoint")


# --- outbreak --------------------------------------------------------------------------

def valid_outbreak_rows(stream: DataFrame) -> DataFrame:
    """Rows with an exact ISO date, date parsed (stateless, so it runs per micro-batch)."""
    parsed = stream.withColumn("date", strict_iso_date("date"))
    return parsed.filter(F.col("date").isNotNull()).select(*OUTBREAK_COLUMNS)


def outbreak_stream_upsert(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream outbreak rows and keep the latest revision per location and day."""
    run_dir = run_dir or new_run_dir(spark, "outbreak_stream")
    table = KeyedTable(f"{run_dir}/table", ("iso_code", "date"), "reported_at", near=("date",))
    return table.follow(valid_outbreak_rows(read_stream(spark, folder, "outbreak_daily")), f"{run_dir}/checkpoint")


def daily_totals(current: DataFrame) -> DataFrame:
    """Per date: detail locations reporting and their summed new cases (NULL when all NULL)."""
    detail = current.filter(~F.col("iso_code").startswith("AGG_"))
    return detail.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("locations"), F.sum("new_cases").alias("new_cases"))


def outbreak_stream_daily_totals(spark: SparkSession, folder: str,
                                 run_dir: str | None = None) -> DataFrame:
    """Streaming daily sum of new cases over detail locations, corrected by late revisions."""
    run_dir = run_dir or new_run_dir(spark, "outbreak_totals")
    return daily_totals(outbreak_stream_upsert(spark, folder, run_dir))


# --- listings ------------------------------------------------------------------------------

def snapshot_counts(latest: DataFrame) -> DataFrame:
    """Distinct listings per (snapshot, borough), from one row per listing and snapshot."""
    return latest.groupBy("snapshot_date", "neighbourhood_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"))


def listings_stream_counts(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Streaming count of distinct listings per snapshot and borough; late scrapes keep their snapshot."""
    run_dir = run_dir or new_run_dir(spark, "listings_stream")
    scrapes = read_stream(spark, folder, "listing_snapshots").select(
        "snapshot_date", "id", "scraped_at", "neighbourhood_group")
    table = KeyedTable(f"{run_dir}/table", ("snapshot_date", "id"), "scraped_at", near=("snapshot_date",))
    return snapshot_counts(table.follow(scrapes, f"{run_dir}/checkpoint"))

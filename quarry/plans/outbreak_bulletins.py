"""The daily report of the most affected locations, as it read on each day of publication.

Figures are revised later, so a report can't be made again from the newest
rows. Here every bulletin knows only what was published by its day. The table
also says what became of its figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.dedup import latest_per_key
from quarry.plans.outbreak import is_total_row, raw_outbreak, with_parsed_date
from quarry.session import new_run_dir
from quarry.sources.commits import read_newest, replace_table

BULLETIN = ["bulletin_date", "data_date", "rank", "iso_code", "location", "total_cases"]


def bulletins(rows: DataFrame, since: dt.date | None = None, places: int = 5) -> DataFrame:
    """The bulletins of all publication days from ``since`` on, without later revisions.

    ``rows`` are published rows with a valid date and their day in ``published``.
    """
    days = rows.groupBy("published").agg(F.max("date").alias("newest"))
    # One row per publication day.
    known = F.max("newest").over(Window.orderBy("published").rowsBetween(Window.unboundedPreceding, 0))
    days = days.select(F.col("published").alias("bulletin_date"), known.alias("data_date"))
    if since is not None:
        days = days.filter(F.col("bulletin_date") >= F.lit(since))
    seen = (rows.filter(~is_total_row()).withColumnRenamed("date", "data_date").join(days, "data_date")
            .filter("published <= bulletin_date"))
    seen = latest_per_key(seen, ["bulletin_date", "data_date", "iso_code"], "reported_at")
    order = Window.partitionBy("bulletin_date").orderBy(F.desc_nulls_last("total_cases"), "iso_code")
    return seen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= places).select(*BULLETIN)


def write_bulletins(raw: DataFrame, table_dir: str, since: dt.date | None = None) -> DataFrame:
    """Write the bulletins with their revised figures as the table's new content, and read them back.

    After a delivery, name its first day of publication as ``since``: bulletins
    before that day are taken from the table, and only their revised figures
    are looked up again. ``raw`` holds all rows published so far.
    """
    spark = raw.sparkSession
    rows = with_parsed_date(raw.select("iso_code", "location", "date", "total_cases", "reported_at")).filter(
        "date is not null").withColumn("published", F.col("reported_at").cast("date"))
    written = read_newest(spark, table_dir) if since is not None else None
    reports = bulletins(rows, since if written is not None else None)
    if written is not None:
        reports = written.filter(F.col("bulletin_date") < F.lit(since)).select(*BULLETIN).unionByName(reports)
    newest = latest_per_key(rows.select("iso_code", F.col("date").alias("data_date"), "reported_at",
                                        F.col("total_cases").alias("revised_total_cases")),
                            ["iso_code", "data_date"], "reported_at").drop("reported_at")
    return replace_table(reports.join(newest, ["iso_code", "data_date"], "left").select(*BULLETIN, "revised_total_cases"),
                         table_dir)


def bulletin_history(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Every day's five most affected locations as published then, and their figures as revised since."""
    return write_bulletins(raw_outbreak(spark, folder), table_dir or new_run_dir(spark, "outbreak_bulletins"))

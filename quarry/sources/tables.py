"""Readers for the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import table_path

#: Tables of the analysis domain: rental listings, crime, outbreak and prices.
DOMAIN_TABLES = ["listing_snapshots", "neighbourhoods", "crime_monthly", "outbreak_daily",
                 "price_bars", "landed_csv"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder`` (``folder/name.parquet``)."""
    return spark.read.parquet(table_path(folder, name))

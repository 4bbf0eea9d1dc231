"""Load jobs after a killed write, later deliveries, and CSV text that is not well formed."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from quarry.plans import crime, listing_tables, listings, outbreak, outbreak_bulletins
from quarry.sources import commits


def test_late_scrape_of_a_merged_snapshot_is_taken_in(spark, sf0001):
    raw = listings.raw_listings(spark, sf0001)
    table_dir = tempfile.mkdtemp(prefix="late-")
    listing_tables.upsert_snapshots(spark, raw, table_dir, one_at_a_time=False)
    last = raw.orderBy(F.desc("snapshot_date"), F.desc("scraped_at")).limit(1)
    late = last.withColumns({"price": F.lit(987654).cast("bigint"),
                             "scraped_at": F.expr("scraped_at + interval 9 days")}).cache()
    both = raw.unionByName(late)
    wanted = late.first()["id"]
    for _ in range(2):
        now = listing_tables.upsert_snapshots(spark, both, table_dir, one_at_a_time=False)
        assert now.filter(F.col("id") == wanted).first()["price"] == 987654


def test_second_crime_delivery_updates_exactly_its_keys(spark, sf0001):
    raw = crime.raw_crime(spark, sf0001)
    before = crime.monthly_view(raw.filter("fase = 2 or vano < 2019"))
    after = crime.apply_delivery(before, raw.filter("fase = 3 and vano >= 2019"))
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, crime.monthly_view(raw).collect()))


def test_new_version_is_read_after_old_ones_were_cleaned_up(spark):
    """Only a later attempt is left, as after a clean-up; the next one must still be the newest."""
    table_dir = tempfile.mkdtemp(prefix="versions-")
    frame = lambda value: spark.createDataFrame([(value,)], "value string")
    frame("old").write.parquet(os.path.join(table_dir, "attempt-000000005-kept"))
    commits.write_attempt(frame("new"), table_dir)
    assert [r.value for r in commits.read_newest(spark, table_dir).collect()] == ["new"]


def test_bulletins_after_a_delivery_equal_a_rebuild(spark, sf0001, tmp_path):
    raw = outbreak.raw_outbreak(spark, sf0001)
    day = raw.agg(F.percentile_approx(F.unix_date(F.col("reported_at").cast("date")), 0.6)).first()[0]
    since = datetime.date(1970, 1, 1) + datetime.timedelta(days=day)
    before = raw.filter(F.col("reported_at") < F.lit(str(since)).cast("timestamp_ntz"))
    outbreak_bulletins.write_bulletins(before, str(tmp_path / "grown"))
    grown = outbreak_bulletins.write_bulletins(raw, str(tmp_path / "grown"), since)
    whole = outbreak_bulletins.write_bulletins(raw, str(tmp_path / "whole"))
    assert 0 < before.count() < raw.count() and sorted(grown.collect()) == sorted(whole.collect())

"""Words in titles, and price percentiles from stored sketches."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry import session
from quarry.operators import stats
from quarry.plans import listing_prices, listings


def test_words_are_runs_of_letters_and_numbers(spark):
    titles = {"Cozy🏠LOFT, 2½ rooms": ["cozy", "loft", "2½", "rooms"], "Ünï-x ünï": ["ünï", "x"], "👍 -- ": [], None: None,
              "東京 Ⅻ\t٣": ["東京", "ⅻ", "٣"], "éte": ["e", "te"], "ΟΔΟΣ οδος": None}
    df = spark.createDataFrame([(t,) for t in titles], "t string").select("t", listing_prices.words(F.col("t")).alias("w"))
    found = {r.t: r.w for r in df.collect()}
    assert len(found.pop("ΟΔΟΣ οδος")) == 1  # a capital at the end of a word has its own small letter
    titles.pop("ΟΔΟΣ οδος")
    assert found == titles


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_trailing_percentiles_are_within_their_rank_error(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    rows = listings.per_listing_snapshot(listings.raw_listings(spark, folder), ["room_type", "price"]).toPandas()
    dates = sorted(rows.snapshot_date.unique())
    got = listing_prices.price_trailing_quantiles(spark, folder).toPandas()
    want = 0
    for i, date in enumerate(dates):
        period = rows[rows.snapshot_date.isin(dates[max(0, i - 11):i + 1])]
        for room_type, prices in period.groupby("room_type").price:
            found = got[(got.snapshot_date == date) & (got.room_type == room_type)].sort_values("p")
            assert list(found.p) == listing_prices.PERCENTILES and found.value.is_monotonic_increasing
            for r in found.itertuples():
                wanted = math.ceil(r.p * len(prices))
                low, high = (prices < r.value).sum() + 1, (prices <= r.value).sum()
                assert r.n == len(prices) and low <= high
                assert low - 0.01 * r.n <= wanted <= high + 0.01 * r.n
            want += len(found)
    assert want == len(got)


def test_a_new_snapshot_reads_only_its_own_rows(spark):
    """Older rows are gone when the last snapshot arrives; its percentiles still count them."""
    raw = listings.raw_listings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    last = listings.latest_snapshot_date(raw)
    table, whole = (tempfile.mkdtemp(prefix="sketches-") for _ in range(2))
    first = listing_prices.add_snapshots(raw.filter(F.col("snapshot_date") < last), table)
    assert last not in first and listing_prices.add_snapshots(raw.filter(F.col("snapshot_date") == last), table) == [last]
    listing_prices.add_snapshots(raw, whole)
    rows = lambda t: sorted(map(tuple, listing_prices.trailing_quantiles(
        listing_prices.stored_sketches(spark, t)).collect()))
    before = rows(table)
    assert before == rows(whole)
    # The same snapshot again, with other prices, replaces its sketches.
    listing_prices.add_snapshots(raw.withColumn("price", F.lit(7).cast("long")), table, [last])
    after = rows(table)
    assert [r for r in after if r[0] < last] == [r for r in before if r[0] < last] and after != before


def test_price_percentiles_hold_no_more_rows_in_a_task_on_larger_tables(spark, tmp_path, monkeypatch):
    n, folder = 5001, str(tmp_path)
    ids = spark.range(n).withColumn("price", F.col("id") * 7 % n)
    first = ids.select("id", F.lit("2024-01-01").alias("snapshot_date"), F.lit(1).alias("scraped_at"), F.lit(-5).cast("long").alias("price"))
    ids.select("id", F.lit("2024-01-01").alias("snapshot_date"), F.lit(2).alias("scraped_at"), "price").union(first).write.parquet(
        f"{folder}/listing_snapshots.parquet")
    quotes = ids.select(F.col("id").alias("quote_id"), (F.col("price") / 2).alias("price"))
    quotes.union(quotes).write.parquet(f"{folder}/listing_quotes.parquet")
    counted, settings = [], dict(spark.conf.getAll)
    monkeypatch.setattr(session, "TASK_ROWS", 200, raising=False)
    monkeypatch.setattr(stats, "quantiles_of_counts", lambda counts, *rest, found=stats.quantiles_of_counts: (
        counted.append(counts) or found(counts, *rest)))
    rows = listings.exact_price_percentiles(spark, folder).collect()
    assert {r.n for r in rows} == {n}
    assert {(r.series, r.pct): r.value for r in rows} == pytest.approx(
        {(series, pct): pct * step for series, step in [("listed", 50), ("quoted", 25)] for pct in range(101)})
    tasks = counted[0].groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) < 1000
    assert {k: v for k, v in spark.conf.getAll.items() if k in settings} == settings

"""Jobs that SQL cannot state exactly, checked by brute force, round trips or accuracy."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import math
import os
import re
import tempfile
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from quarry.operators.gaps import fill_gaps, first_estimates
from quarry.operators.sketches import heavy_hitters
from quarry.plans import crime, listing_tables, listings, outbreak, price_model, streams
from quarry.streaming.keyed import KeyedTable

FOLDERS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    return folder


def _pandas(folder: str, table: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pandas()


def _snapshot_view(folder: str) -> pd.DataFrame:
    raw = _pandas(folder, "listing_snapshots")
    snap = raw[raw.snapshot_date == raw.snapshot_date.max()]
    return snap.sort_values("scraped_at").drop_duplicates("id", keep="last")


# --- sketches and approximations ------------------------------------------------------------

@pytest.mark.parametrize("name", FOLDERS)
def test_heavy_hitters_meet_their_bounds(spark, name):
    folder = _folder(name)
    raw = _pandas(folder, "listing_snapshots")
    exact = raw.host_id.value_counts()
    n = len(raw)
    got = {r.host_id: r.est_rows for r in listings.heavy_hitter_hosts(spark, folder).collect()}
    for host, count in exact.items():
        if count >= 0.01 * n:
            assert host in got
        if count < 0.009 * n:
            assert host not in got
    for host, est in got.items():
        assert abs(est - exact[host]) <= 0.001 * n


def test_heavy_hitters_on_adversarial_stream(spark):
    # Made-up keys: one hot key, a few warm ones and a long tail of singletons.
    keys = [1] * 3000 + [2] * 150 + [3] * 95 + list(range(100, 6855))
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = {r.k: r.est_rows for r in heavy_hitters(df, "k", support=0.01, counters=200).collect()}
    n = len(keys)
    assert 1 in got and 2 in got and 3 not in got
    assert abs(got[1] - 3000) <= n / 201 and abs(got[2] - 150) <= n / 201


@pytest.mark.parametrize("name", FOLDERS)
def test_price_approx_quantiles_within_rank_error(spark, name):
    folder = _folder(name)
    prices = np.sort(_snapshot_view(folder).price.dropna().to_numpy())
    n = len(prices)
    for r in listings.price_approx_quantiles(spark, folder).collect():
        assert r.n == n
        target = math.ceil(r.p * n)
        ranks = np.nonzero(prices == r.value)[0] + 1
        assert len(ranks) > 0
        assert min(abs(ranks - target)) <= 0.01 * n


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_hosts_within_five_percent(spark, name):
    folder = _folder(name)
    raw = _pandas(folder, "listing_snapshots")
    exact = raw.groupby("snapshot_date").agg(rows=("id", "size"), hosts=("host_id", "nunique"),
                                             listings=("id", "nunique"))
    for r in listings.distinct_hosts_approx(spark, folder).collect():
        e = exact.loc[r.snapshot_date]
        assert r.rows == e.rows
        assert abs(r.hosts - e.hosts) <= 0.05 * e.hosts
        assert abs(r.listings - e.listings) <= 0.05 * e.listings


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_box_stats_within_rank_error(spark, name):
    folder = _folder(name)
    panel = outbreak.panel_view(outbreak.raw_outbreak(spark, folder)).select("new_deaths").toPandas()
    values = np.sort(panel.new_deaths.dropna().to_numpy())
    n = len(values)
    r = outbreak.approx_box_stats(spark, folder).collect()[0]
    assert r.n == n
    for p, v in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
        ranks = np.nonzero(values == v)[0] + 1
        assert len(ranks) > 0 and min(abs(ranks - math.ceil(p * n))) <= 0.001 * n
    assert r.lower == r.q1 - 1.5 * (r.q3 - r.q1) and r.upper == r.q3 + 1.5 * (r.q3 - r.q1)
    assert r.outlier_count == int(((values < r.lower) | (values > r.upper)).sum())


# --- delivered CSV files ------------------------------------------------------------------------

def _python_records(folder: str):
    files = _pandas(folder, "landed_csv")
    out = {}
    for fid, body in zip(files.file_id, files.body):
        if body.startswith("﻿"):
            body = body[1:]
        recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r != []]
        for i, rec in enumerate(recs[1:], 1):
            out[(fid, i)] = (recs[0], rec)
    return files, out


# --- streaming restarts --------------------------------------------------------------------

def _files(run_dir):
    return sorted(glob.glob(f"{run_dir}/table/rows/**/*.parquet", recursive=True))


def test_crime_stream_restart_changes_nothing(spark):
    folder = _folder("sf0.01")
    run_dir = tempfile.mkdtemp(prefix="crime-stream-")
    first = sorted(tuple(r) for r in streams.crime_stream_load(spark, folder, run_dir).collect())
    files = _files(run_dir)
    again = sorted(tuple(r) for r in streams.crime_stream_load(spark, folder, run_dir).collect())
    assert first == again
    assert _files(run_dir) == files


def test_keyed_table_rewrites_only_the_buckets_of_a_delivery(spark):
    """Made-up readings: the greatest version wins whenever it comes, and a repeated delivery is not merged twice."""
    table = KeyedTable(os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t"), ("day", "place"), "version", near=("day",))
    schema = "day int, place string, version int, value string"
    frame = lambda rows: spark.createDataFrame(rows, schema)
    rows = [(day, place, 2, f"{day}{place}") for day in range(100) for place in "abc"] + [(None, None, 2, "no key")]
    assert len(table.merge(frame(rows), "one")) > 32
    before = table.places(spark)
    late = [(7, "a", 1, "older"), (7, "b", 3, "newer"), (7, "d", 1, "added"), (None, None, 3, "still no key")]
    written = table.merge(frame(late), "two")
    after = table.places(spark)
    assert 0 < len(written) <= 4
    assert {b for b in after if after[b] != before.get(b)} == set(written)
    assert table.merge(frame(late), "two") == [] and table.merge(frame([]), "three") == []
    assert table.places(spark) == after
    want = {(r[0], r[1]): r for r in rows} | {(r[0], r[1]): r for r in late[1:]}
    found = table.read(spark, frame([]).schema).select("day", "place", "version", "value")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want.values(), key=str)
    with pytest.raises(ValueError):
        replace(table, groups=5).places(spark)


def test_outbreak_totals_count_reporting_locations(spark):
    rows = [("AAA", 3.0), ("BBB", None), ("AGG_X", 9.0)]
    df = spark.createDataFrame(rows, "iso_code string, new_cases double").withColumn("date", F.lit("2020-01-05"))
    assert [(r.locations, r.new_cases) for r in streams.daily_totals(df).collect()] == [(2, 3.0)]


# --- listing tables ---------------------------------------------------------------------------

def test_incremental_upsert_equals_one_batch_and_replay_is_noop(spark):
    folder = _folder("sf0.001")
    raw = listings.raw_listings(spark, folder)
    table_dir = os.path.join(tempfile.mkdtemp(prefix="current-"), "current")
    dates = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    listing_tables.upsert_snapshots(spark, raw, table_dir, dates[:3])
    incremental = listing_tables.upsert_snapshots(spark, raw, table_dir)
    batch = listing_tables.current_state(spark, folder)
    assert sorted(map(tuple, incremental.collect())) == sorted(map(tuple, batch.collect()))
    replay = listing_tables.upsert_snapshots(spark, raw, table_dir, dates[-1:])
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, batch.collect()))


# --- models -----------------------------------------------------------------------------------------

def test_price_model_beats_the_mean_on_held_out_listings(spark):
    folder = _folder("sf0.1") if os.path.isdir(os.path.join(data_root(), "sf0.1")) else _folder("sf0.01")
    view = price_model.ever_seen(listings.raw_listings(spark, folder)).checkpoint()
    train, test = view.randomSplit([0.8, 0.2], seed=11)
    model = price_model.fit(train)
    scored = price_model.predict(model, test).toPandas()
    log_true = np.log1p(scored.price.clip(lower=0))
    model_err = np.mean(np.abs(np.log1p(scored.predicted_price) - log_true))
    baseline = np.log1p(train.select("price").toPandas().price.clip(lower=0)).mean()
    mean_err = np.mean(np.abs(baseline - log_true))
    assert model_err < 0.9 * mean_err


def test_case_forecast_beats_the_last_week_on_held_out_days(spark):
    panel = outbreak.panel_view(outbreak.raw_outbreak(spark, _folder("sf0.01")), ["new_cases"]).toPandas()
    cut = panel.date.max() - pd.Timedelta(days=14)
    past, future = panel[panel.date <= cut], panel[(panel.date > cut) & (panel.new_cases >= 0)]
    week = past[past.date > cut - pd.Timedelta(days=7)].groupby("iso_code").new_cases.mean().clip(lower=0).rename("week")
    known = spark.createDataFrame(past[["iso_code", "date", "new_cases"]])
    both = future.merge(outbreak.forecast(known).toPandas(), on=["iso_code", "date"]).merge(week, on="iso_code")
    true = np.log1p(both.new_cases)
    assert len(both) > 50
    assert (np.log1p(both.forecast_new_cases) - true).abs().mean() < 0.8 * (np.log1p(both.week) - true).abs().mean()


def test_case_forecast_of_a_steady_trend_and_of_short_histories(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = [("UP", d, float(np.expm1(0.1 * i))) for i, d in enumerate(days)]
    rows += [("ONE", days[0], 5.0), ("NONE", days[0], None), ("FLAT", days[0], 3.0), ("FLAT", days[1], 3.0)]
    got = {(r.iso_code, r.horizon): r for r in outbreak.forecast(
        spark.createDataFrame(rows, "iso_code string, date date, new_cases double")).collect()}
    assert got["UP", 14].forecast_new_cases == pytest.approx(np.expm1(0.1 * 73)) and got["UP", 1].fit_points == 60
    assert got["ONE", 3].forecast_new_cases == 5.0 and got["FLAT", 14].forecast_new_cases == pytest.approx(3.0)
    assert ("NONE", 1) in got


def test_offer_history_extended_by_snapshots_equals_a_rebuild(spark):
    raw = listings.raw_listings(spark, _folder("sf0.001"))
    dates = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    landing, table = tempfile.mkdtemp(prefix="offers-"), tempfile.mkdtemp(prefix="offers-table-")
    path = os.path.join(landing, "listing_snapshots.parquet")
    late = (F.col("snapshot_date") == dates[2]) & (F.col("id") % 5 == 0)
    first, second = F.col("snapshot_date") <= dates[5], F.col("snapshot_date") <= dates[9]
    # Two deliveries of later snapshots, then late scrapes of a snapshot that the table holds already.
    for part in (first & ~late, ~first & second, late):
        raw.filter(part).write.mode("append").parquet(path)
        got = listing_tables.offer_history(spark, landing, table)
        whole = listing_tables.offer_history(spark, landing)
        assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))


def test_gap_imputation_keeps_what_was_observed(spark):
    folder = _folder("odd")
    got = crime.gap_imputation(spark, folder).toPandas()
    monthly = crime.monthly_view(crime.raw_crime(spark, folder)).toPandas()
    truth = monthly.melt(["cisp", "vano", "mes"], crime.MEASURES, "measure", "truth")
    both = got.merge(truth, on=["cisp", "vano", "mes", "measure"], how="outer", validate="one_to_one")
    seen = both.truth.notna()
    assert (both[seen].value == both[seen].truth).all() and (both[seen].method == "observed").all()
    assert (both.imputed == (both.method == "estimated")).all() and set(both[~seen].method) <= {"estimated", "not_started"}
    assert both[both.imputed].value.ge(0).all() and both[both.method == "not_started"].value.isna().all()


def test_gap_windows_read_a_series_once(spark):
    df = spark.createDataFrame([(1, 2000, 1, None), (1, 2000, 2, 4.0)], "cisp long, vano long, mes long, n double")
    first = first_estimates(df, "cisp", ["n"], "vano", "mes")
    assert "unboundedfollowing" not in first._jdf.queryExecution().toString().lower()
    assert {(r.mes, r.between) for r in first.collect()} == {(1, 2.0), (2, None)}


def test_hidden_counts_are_estimated_better_than_by_interpolation(spark):
    monthly = crime.monthly_view(crime.raw_crime(spark, _folder("sf0.01"))).toPandas()
    monthly["t"] = monthly.vano * 12 + monthly.mes
    monthly = monthly.sort_values(["cisp", "t"]).reset_index(drop=True)
    truth = monthly[crime.MEASURES].astype(float)
    hidden = truth.mask(np.random.default_rng(4).random(truth.shape) < 0.05)
    table = pd.concat([monthly[["cisp", "vano", "mes"]], hidden], axis=1).astype(object)
    schema = ", ".join(["cisp long, vano long, mes long", *(f"{m} double" for m in crime.MEASURES)])
    df = spark.createDataFrame(table.where(table.notna(), None).values.tolist(), schema)
    got = fill_gaps(df, "cisp", crime.MEASURES, "vano", "mes").filter("imputed").toPandas()
    got = got.pivot(index=["cisp", "vano", "mes"], columns="measure", values="value")
    got = got.reindex(pd.MultiIndex.from_frame(monthly[["cisp", "vano", "mes"]]))[crime.MEASURES].to_numpy()
    line = hidden.groupby(monthly.cisp).transform(lambda x: x.interpolate(limit_area="inside")).to_numpy()
    judged = hidden.isna().to_numpy() & truth.notna().to_numpy() & ~np.isnan(line) & ~np.isnan(got)
    error = lambda estimate: np.nanmean(np.where(judged, np.abs(estimate - truth.to_numpy()), np.nan), axis=0)
    better = error(got) / error(line)
    assert judged.sum() > 1000 and better.mean() < 0.9 and (better < 1.05).all()


def test_crime_stream_picks_up_a_later_delivery_without_duplicates(spark):
    folder = _folder("sf0.01")
    raw = crime.raw_crime(spark, folder)
    landing = tempfile.mkdtemp(prefix="crime-landing-")
    table = os.path.join(landing, "crime_monthly.parquet")
    first, later = raw.filter(F.col("vano") < 2005), raw.filter(F.col("vano") >= 2005)
    first.write.mode("errorifexists").parquet(table)
    run_dir = tempfile.mkdtemp(prefix="crime-stream-")
    before = streams.crime_stream_load(spark, landing, run_dir).count()
    assert before == crime.monthly_view(first).count()
    later.write.mode("append").parquet(table)
    after = sorted(tuple(r) for r in streams.crime_stream_load(spark, landing, run_dir).collect())
    expected = sorted(tuple(r) for r in crime.monthly_view(raw).select(
        "cisp", "vano", "mes", "hom_doloso", "fase").collect())
    assert after == expected


def test_validation_splits_rows_into_clean_and_quarantine(spark):
    folder = _folder("odd")
    out = listings.write_validated(spark, folder, os.path.join(tempfile.mkdtemp(prefix="valid-"), "t"))
    clean = listings.clean_rows(spark, out)
    bad = listings.quarantined_rows(spark, out)
    total = listings.per_listing_snapshot(listings.raw_listings(spark, folder)).count()
    assert clean.count() + bad.count() == total
    assert bad.filter(F.size("rules") == 0).count() == 0
    assert "rules" not in clean.columns


def test_outbreak_stream_applies_late_revisions_across_restarts(spark):
    folder = _folder("odd")
    raw = outbreak.raw_outbreak(spark, folder)
    landing = tempfile.mkdtemp(prefix="outbreak-landing-")
    table = os.path.join(landing, "outbreak_daily.parquet")
    # Deliver the rows published up to a cut-off first, the later revisions afterwards.
    cutoff = raw.agg(F.percentile_approx("reported_at", 0.7)).first()[0]
    raw.filter(F.col("reported_at") <= F.lit(cutoff)).write.mode("errorifexists").parquet(table)
    run_dir = tempfile.mkdtemp(prefix="outbreak-stream-")
    streams.outbreak_stream_daily_totals(spark, landing, run_dir).count()
    raw.filter(F.col("reported_at") > F.lit(cutoff)).write.mode("append").parquet(table)
    got = sorted(tuple(r) for r in streams.outbreak_stream_daily_totals(spark, landing, run_dir).collect())
    panel = outbreak.panel_view(raw)
    expected = sorted(tuple(r) for r in streams.daily_totals(panel.select(*streams.OUTBREAK_COLUMNS)).collect())
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:2] == b[:2] and (a[2] == b[2] or abs(a[2] - b[2]) <= 1e-6 * max(1.0, abs(b[2])))


def test_listing_stream_counts_late_scrapes_in_their_own_snapshot(spark):
    folder = _folder("odd")
    raw = listings.raw_listings(spark, folder)
    landing = tempfile.mkdtemp(prefix="listing-landing-")
    table = os.path.join(landing, "listing_snapshots.parquet")
    # Scrapes after a cut-off arrive in a second delivery, some of them for old snapshots.
    cutoff = raw.agg(F.percentile_approx("scraped_at", 0.8)).first()[0]
    raw.filter(F.col("scraped_at") <= F.lit(cutoff)).write.mode("errorifexists").parquet(table)
    run_dir = tempfile.mkdtemp(prefix="listing-stream-")
    streams.listings_stream_counts(spark, landing, run_dir).count()
    raw.filter(F.col("scraped_at") > F.lit(cutoff)).write.mode("append").parquet(table)
    got = {(r.snapshot_date, r.neighbourhood_group): r.listings
           for r in streams.listings_stream_counts(spark, landing, run_dir).collect()}
    view = listings.per_listing_snapshot(raw, ["neighbourhood_group"])
    expected = {(r.snapshot_date, r.neighbourhood_group): r["count"]
                for r in view.groupBy("snapshot_date", "neighbourhood_group").count().collect()}
    assert got == expected

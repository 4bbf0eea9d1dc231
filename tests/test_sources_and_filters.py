"""CSV reading with inferred types, and the filter operators, on small inputs built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from quarry.operators.aggregates import ratio_of_means
from quarry.operators.filters import (cleaning_audit, count_where, drop_where, filter_all, filter_equal,
                                      filter_not_equal, lookup, preview, select_columns, sum_where)
from quarry.operators.series import onset_lag
from quarry.sources.csv_files import normalize_missing, read_csv

# Made-up price rows in the layout of a daily quotes file: a column name with a
# space, the literal token null in every measure, NA in one field, a doubled
# quote and a quoted line break.
PRICES_CSV = (
    'Date,Open,Adj Close,Volume,Note\n'
    '2019-06-10,27.1,25.5,1200,plain\n'
    '2019-06-11,null,null,null,"said ""hi"""\n'
    '2019-06-12,27.5,NA,1300,"two\nlines"\n'
)


def test_read_csv_infers_types_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "prices.csv")
    with open(path, "w") as fh:
        fh.write(PRICES_CSV)
    df = read_csv(spark, path, multiline=True)
    types = dict(df.dtypes)
    assert types == {"Date": "string", "Open": "double", "Adj Close": "double", "Volume": "bigint",
                     "Note": "string"}
    rows = df.orderBy("Date").collect()
    assert len(rows) == 3
    assert rows[1]["Open"] is None and rows[1]["Note"] == 'said "hi"'
    assert rows[2]["Adj Close"] is None and rows[2]["Note"] == "two\nlines"
    typed = read_csv(spark, path, schema="Date string, Open double, Volume bigint", multiline=True)
    assert typed.columns == ["Date", "Open", "Volume"]


def test_normalize_missing_turns_tokens_and_nan_into_null(spark):
    df = spark.createDataFrame([("NA", float("nan")), ("x", 1.0), ("", 2.0)], "s string, d double")
    got = [tuple(r) for r in normalize_missing(df).collect()]
    assert got == [(None, None), ("x", 1.0), (None, 2.0)]


def test_filters_keep_or_drop_missing_rows_as_documented(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 0.0), (3, -1.0), (4, None)], "id long, v double")
    assert [r.id for r in filter_equal(df, "v", 0.0).collect()] == [2]
    assert sorted(r.id for r in filter_not_equal(df, "v", 0.0).collect()) == [1, 3, 4]
    assert sorted(r.id for r in drop_where(df, F.col("v") < 0).collect()) == [1, 2, 4]
    assert count_where(df, F.col("v") < 0).collect()[0].rows == 1
    audit = cleaning_audit(df, F.col("v") < 0).collect()[0]
    assert (audit.rows_before, audit.rows_removed, audit.rows_after) == (4, 1, 3)
    assert [tuple(r) for r in lookup(df, {"id": 3}, ["v"]).collect()] == [(-1.0,)]
    assert sum_where(df, "v", F.col("v") > 5).collect()[0].total == 0
    assert [r.id for r in filter_all(df, [F.col("id") > 1, F.col("v") <= 0], ["id"]).collect()] == [2, 3]
    assert select_columns(df, ["v"]).columns == ["v"]
    assert [r.id for r in preview(df, ["v", "id"], 2).collect()] == [3, 2]


def test_ratio_of_means_skips_each_columns_own_nulls(spark):
    df = spark.createDataFrame([(10.0, 20.0, 5.0), (None, 40.0, 15.0), (20.0, None, None)],
                               "rec double, rob double, stol double")
    r = ratio_of_means(df, "rec", ["rob", "stol"]).collect()[0]
    assert (r.mean_rec, r.mean_rob, r.mean_stol) == (15.0, 30.0, 10.0)
    assert r.rate_pct == 37.5


def test_onset_lag_floors_and_signs(spark):
    d = dt.date
    df = spark.createDataFrame([("a", d(2020, 1, 1), 0.0, 0.0), ("a", d(2020, 1, 3), 2.0, 0.0),
                                ("a", d(2020, 1, 9), 1.0, 1.0), ("b", d(2020, 1, 2), 0.0, 3.0),
                                ("b", d(2020, 1, 5), 4.0, 0.0), ("c", d(2020, 1, 1), 1.0, 0.0)],
                               "k string, day date, cases double, deaths double")
    got = {r.k: r.lag_days for r in onset_lag(df, "day", "cases", "deaths", ["k"]).collect()}
    assert got == {"a": 6, "b": -3, "c": None}


def test_snapshot_top_k_and_ranked_slice(spark):
    from quarry.operators.ranking import ranked_slice, snapshot_top_k
    rows = [("W", 1, 100.0), ("a", 1, 5.0), ("b", 1, 7.0), ("a", 2, 9.0), ("b", 2, 8.0),
            ("c", 2, None), ("W", 2, 200.0)]
    df = spark.createDataFrame(rows, "e string, t int, v double")
    got = [(r["rank"], r.e) for r in snapshot_top_k(df, "t", "e", "v", 2, exclude=["W"]).collect()]
    assert got == [(1, "a"), (2, "b")]
    latest = df.filter("t = 2")
    sliced = [(r.position, r.e) for r in ranked_slice(latest, [("v", False), ("e", True)], 1, 4).collect()]
    assert sliced == [(2, "a"), (3, "b"), (4, "c")]


def test_log_and_aligned_series(spark):
    from quarry.operators.series import aligned_series, log_series
    df = spark.createDataFrame([("x", 3, 100.0), ("x", 1, 0.0), ("x", 2, None)], "k string, t int, v double")
    got = [(r.step, r.v, r.log_v) for r in log_series(df, "t", ["v"], ["k"]).orderBy("step").collect()]
    assert got == [(0, 0.0, None), (1, None, None), (2, 100.0, 2.0)]
    long = aligned_series(df, "t", ["v"], ["k"]).orderBy("step").collect()
    assert [(r.step, r.series, r.value) for r in long] == [(0, "v", 0.0), (1, "v", None), (2, "v", 100.0)]


def test_parse_timestamp_and_quantiles_switch(spark):
    from quarry.functions.exprs import parse_timestamp
    from quarry.operators.stats import quantiles
    df = spark.createDataFrame([("2020-01-02 03:04:05", 1.0), ("2020-01-03 00:00:00", 2.0)], "s string, x double")
    ts = [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()]
    assert ts[0] == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert list(quantiles(df, "x", [0.5]).collect()[0].q) == [1.5]
    assert list(quantiles(df, "x", [0.5], approx=True).collect()[0].q)[0] in (1.0, 2.0)

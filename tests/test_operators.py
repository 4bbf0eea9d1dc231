"""Edge cases of the operators on small tables built here (null, NaN, ties, constants)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.exprs import ratio, round_half_even, strict_iso_date, whole_days
from quarry.operators.aggregates import extreme_rows, sum_or_zero, value_counts, value_shares
from quarry.operators.dedup import latest_per_key
from quarry.operators.distributions import box_stats, histogram, outlier_rows
from quarry.operators.profiling import describe, null_profile
from quarry.operators.ranking import (first_occurrence, global_position, smallest_nonzero, sort_rows,
                                      top_k)
from quarry.operators.stats import corr_matrix, exact_quantiles, iqr_fences, ranged_counts


def test_sort_puts_nulls_last_both_ways(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "x long")
    assert [r.x for r in sort_rows(df, [("x", True)]).collect()] == [1, 2, None]
    assert [r.x for r in sort_rows(df, [("x", False)]).collect()] == [2, 1, None]


def test_nan_counts_as_missing_in_null_profile(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    row = null_profile(df).collect()[0]
    assert row.null_count == 1 and row.null_fraction == 0.5


def test_negated_predicates_keep_missing(spark):
    df = spark.createDataFrame([(1,), (0,), (-1,), (None,)], "x long")
    not_zero = [r.x for r in df.filter(~F.col("x").eqNullSafe(0)).collect()]
    assert sorted(not_zero, key=lambda v: (v is None, v)) == [-1, 1, None]
    kept = [r.x for r in df.filter(~F.coalesce(F.col("x") < 0, F.lit(False))).collect()]
    assert sorted(kept, key=lambda v: (v is None, v)) == [0, 1, None]


def test_counts_and_shares_skip_null_keys_but_count_them_in_totals(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    assert [(r.c, r.listing_count) for r in value_counts(df, "c").collect()] == [("a", 2), ("b", 1)]
    shares = {r.c: r.share for r in value_shares(df, "c").collect()}
    assert shares == {"a": 0.5, "b": 0.25}


def test_sum_over_no_rows_is_zero(spark):
    df = spark.createDataFrame([], "x long")
    assert df.agg(sum_or_zero("x").alias("s")).collect()[0].s == 0


def test_quartiles_and_fences_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75]).collect()[0]
    assert list(q.q) == [1.75, 2.5, 3.25] and q.n == 4
    f = iqr_fences(df, "x").collect()[0]
    assert (f.lower, f.upper) == (-0.5, 5.5)


def test_quantiles_with_repeated_values_match_unweighted(spark):
    values = [5, 1, 1, 1, 9, 9, 2, 7, 7, 7, 7, 3]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = list(exact_quantiles(df, "x", [0.1, 0.25, 0.5, 0.9]).collect()[0].q)
    ref = df.agg(F.percentile("x", [0.1, 0.25, 0.5, 0.9]).alias("q")).collect()[0].q
    assert got == pytest.approx(ref)


def test_correlation_is_pairwise_and_null_on_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0), (4.0, None, 5.0)],
                               "x double, y double, k double")
    m = {(r.col_x, r.col_y): (r.corr, r.n) for r in corr_matrix(df, ["x", "y", "k"]).collect()}
    assert m[("x", "y")][0] == pytest.approx(1.0) and m[("x", "y")][1] == 3
    assert m[("x", "k")][0] is None and m[("k", "k")][0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert corr_matrix(one, ["x", "y"]).filter("col_x = 'x' AND col_y = 'y'").collect()[0].corr is None


def test_histogram_bins_follow_interior_edges(spark):
    df = spark.createDataFrame([(v,) for v in range(11)], "x long")
    counts = [r["count"] for r in histogram(df, "x", 5).orderBy("bin").collect()]
    assert counts == [2, 2, 2, 2, 3]


def test_histogram_of_constant_column_widens_by_half(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    rows = histogram(df, "x", 10).orderBy("bin").collect()
    assert rows[0].lower == 4.5 and rows[-1].upper == pytest.approx(5.5)
    assert [r["count"] for r in rows] == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]


def test_histogram_counts_sum_to_non_null_count(spark):
    df = spark.createDataFrame([(0.03,), (0.06,), (0.09,), (0.0,), (0.1,), (None,)], "x double")
    rows = histogram(df, "x", 10).collect()
    assert sum(r["count"] for r in rows) == 5 and len(rows) == 10


def test_rounding_is_half_even_on_the_decimal_value(spark):
    df = spark.createDataFrame([(0.125, 2.5, 3.5, 2.675)], "a double, b double, c double, d double")
    r = df.select(round_half_even("a", 2).alias("a"), round_half_even("b", 0).alias("b"),
                  round_half_even("c", 0).alias("c"), round_half_even("d", 2).alias("d")).collect()[0]
    assert (r.a, r.b, r.c, r.d) == (0.12, 2.0, 4.0, 2.68)


def test_whole_days_floor_elapsed_time(spark):
    a, b = dt.datetime(2020, 1, 1, 23, 0), dt.datetime(2020, 1, 2, 1, 0)
    df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(whole_days("a", "b").alias("f"), whole_days("b", "a").alias("r")).collect()[0]
    assert (r.f, r.r) == (0, -1)


def test_ratio_with_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0)], "a double, b double")
    assert df.select(ratio("a", "b").alias("r")).collect()[0].r is None


def test_box_stats_whiskers_stay_inside_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "x double")
    r = box_stats(df, "x").collect()[0]
    assert (r.lower_whisker, r.upper_whisker, r.outlier_count) == (1.0, 4.0, 1)
    fences = iqr_fences(df, "x").collect()[0]
    assert (fences.lower, fences.upper) == (-1.0, 7.0)
    assert [x.x for x in outlier_rows(df, "x").collect()] == [100.0]


def test_first_occurrence_and_smallest_nonzero_differ(spark):
    df = spark.createDataFrame([("e", 1, 0.0), ("e", 2, 3.0), ("e", 3, 1.0), ("e", 4, -2.0)],
                               "k string, day int, v double")
    assert first_occurrence(df, "day", "v", ["k"]).collect()[0].first_time == 2
    assert smallest_nonzero(df, "v", ["k"], "day").collect()[0].day == 4


def test_smallest_nonzero_takes_missing_last_and_skips_all_zero_groups(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5.0), ("b", 1, 0.0), ("c", 1, None)],
                               "k string, day int, v double")
    got = {r.k: (r.day, r.v) for r in smallest_nonzero(df, "v", ["k"], "day").collect()}
    assert got == {"a": (2, 5.0), "c": (1, None)}


def test_extreme_rows_keep_ties_and_constant_groups_twice(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("b", 7)], "g string, x long")
    rows = sorted((r.g, r.which, r.x) for r in extreme_rows(df, "x", by=["g"]).collect())
    assert rows == [("a", "max", 3), ("a", "max", 3), ("a", "min", 1), ("b", "max", 7), ("b", "min", 7)]


def test_latest_per_key_keeps_greatest_order_and_null_keys(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 2, "new"), (1, 2, "new"), (None, 1, "n")],
                               "k long, t long, v string")
    got = sorted(((r.k if r.k is not None else -1), r.v) for r in latest_per_key(df, ["k"], "t").collect())
    assert got == [(-1, "n"), (1, "new")]


def test_global_position_matches_a_plain_sort(spark):
    rows = [(i, float((i * 37) % 11) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    got = [(r.position, r.id) for r in global_position(df, [("v", False), ("id", True)]).orderBy("position").collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_top_k_with_offset_skips_leading_rows(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(10)], "id long, v double")
    got = [(r.position, r.id) for r in top_k(df, [("v", False), ("id", True)], 5, "position", offset=1).collect()]
    assert got == [(2, 8), (3, 7), (4, 6), (5, 5), (6, 4)]


def test_describe_matches_pandas(spark):
    import pandas as pd
    values = [3.0, 1.0, None, 8.0, 2.0, 2.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = describe(df, ["x"]).collect()[0]
    s = pd.Series(values, dtype="float64")
    assert r["count"] == s.count() and r.mean == pytest.approx(s.mean())
    assert r["std"] == pytest.approx(s.std()) and r.q25 == pytest.approx(s.quantile(0.25))
    assert r.q75 == pytest.approx(s.quantile(0.75)) and r["max"] == 8.0


def test_strict_iso_date_rejects_malformed_text(spark):
    texts = ["2021-12-31", "31/12/2021", "2020-13-01", " 2020-01-01", "2020-1-5", "2021-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.p for r in df.select(strict_iso_date("d").alias("p")).collect()]
    assert got == [dt.date(2021, 12, 31), None, None, None, None, None]


def test_describe_of_single_value_has_null_std(spark):
    df = spark.createDataFrame([(4.0,)], "x double")
    r = describe(df, ["x"]).collect()[0]
    assert r["std"] is None and r.q50 == 4.0
    empty = spark.createDataFrame([(None,)], "x double")
    e = describe(empty, ["x"]).collect()[0]
    assert e["count"] == 0 and e.mean is None and e.q25 is None and not math.isnan(e["count"])


def test_exact_quantiles_equal_percentile_with_hot_and_null_groups(spark):
    import random
    rng = random.Random(3)
    rows = [(f"g{i % 4 if i % 10 else 0}", float(rng.randint(0, 50000)) if i % 7 else float(i % 3))
            for i in range(20000)]
    rows += [("tiny", 1.0), ("tiny", 5.0), ("one", 2.0), ("nulls", None), (None, 4.0), (None, 8.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    spark_own = F.percentile("x", F.array(*map(F.lit, probs))).alias("q")
    got = {r.g: (r.n, r.q) for r in exact_quantiles(df, "x", probs, ["g"], keep_empty=True).collect()}
    assert got == {r.g: (r.n, r.q) for r in df.groupBy("g").agg(F.count("x").alias("n"), spark_own).collect()}
    assert exact_quantiles(df, "x", probs).first().q == df.agg(spark_own).first().q
    assert tuple(exact_quantiles(df.limit(0), "x", probs).first()) == (0, None)


def test_ranges_of_values_stay_short_and_in_order(spark):
    df = spark.range(50_000).select((F.col("id") * 7919 % 50_000).cast("double").alias("x"))
    ranges = ranged_counts(df, "x").groupBy("_range").agg(
        F.sum("_w").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high")).orderBy("_range").collect()
    assert sum(r.n for r in ranges) == 50_000 and max(r.n for r in ranges) <= 4096
    assert all(a.high < b.low for a, b in zip(ranges, ranges[1:]))


def test_box_stats_do_not_move_rows_to_their_group(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), (F.col("id") % 50).cast("double").alias("x"))
    plan = box_stats(df, "x", by=["g"])._jdf.queryExecution().executedPlan().toString()
    # The counts of values were written before; no row of the table is read after that.
    assert "Range (" not in plan and "ExistingRDD" in plan


def test_range_positions_equal_window_positions_with_a_hot_group(spark):
    from quarry.operators.series import ordinal_series
    import random
    rng = random.Random(9)
    # A hot group holding most rows, a few small groups and a NULL group.
    rows = [("hot" if i % 4 else rng.choice(["a", "b", None]), i, rng.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, t long, v double").repartition(6)
    by_window = sorted((tuple(r) for r in ordinal_series(df, ["g"], ["t"]).collect()),
                       key=lambda r: (r[0] or "", r[1]))
    by_range = sorted((tuple(r) for r in ordinal_series(df, ["g"], ["t"], method="range").collect()),
                      key=lambda r: (r[0] or "", r[1]))
    assert by_range == by_window

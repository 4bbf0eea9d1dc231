"""Differential and invariant tests on generated tables (Hypothesis), against pandas and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.aggregates import value_counts, value_shares
from quarry.operators.distributions import histogram
from quarry.operators.filters import drop_where
from quarry.operators.profiling import describe, null_profile
from quarry.operators.stats import corr_matrix, exact_quantiles

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float),
                            st.floats(-1e6, 1e6, allow_nan=False, width=32)), min_size=1, max_size=60)
keys = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), min_size=1, max_size=60)


def _frame(spark, xs):
    return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs], "x double")


@SETTINGS
@given(xs=values)
def test_describe_matches_pandas(spark, xs):
    r = describe(_frame(spark, xs), ["x"]).collect()[0]
    s = pd.Series(xs, dtype="float64")
    assert r["count"] == s.count()
    if s.count() == 0:
        assert r.mean is None and r.q50 is None
        return
    assert r.mean == pytest.approx(s.mean(), rel=1e-9, abs=1e-6)
    assert r["min"] == s.min() and r["max"] == s.max()
    for got, p in [(r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)]:
        assert got == pytest.approx(s.quantile(p), rel=1e-9, abs=1e-6)
    if s.count() >= 2:
        assert r["std"] == pytest.approx(s.std(), rel=1e-6, abs=1e-6)
    else:
        assert r["std"] is None


@SETTINGS
@given(xs=values, bins=st.integers(1, 12))
def test_histogram_counts_sum_to_non_null_and_match_numpy(spark, xs, bins):
    rows = histogram(_frame(spark, xs), "x", bins).orderBy("bin").collect()
    finite = np.array([x for x in xs if x is not None], dtype=float)
    if finite.size == 0:
        assert rows == []
        return
    assert len(rows) == bins and sum(r["count"] for r in rows) == finite.size
    lo, hi = finite.min(), finite.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    expected = np.zeros(bins, dtype=int)
    for v in finite:
        expected[sum(1 for i in range(1, bins) if lo + i * width <= v)] += 1
    assert [r["count"] for r in rows] == list(expected)


@SETTINGS
@given(ks=keys)
def test_value_counts_and_shares_match_pandas(spark, ks):
    df = spark.createDataFrame([(k,) for k in ks], "c string")
    s = pd.Series(ks, dtype="object")
    counts = {r.c: r.listing_count for r in value_counts(df, "c").collect()}
    assert counts == s.value_counts().to_dict()
    shares = {r.c: r.share for r in value_shares(df, "c").collect()}
    assert shares == pytest.approx((s.value_counts() / len(s)).to_dict())


@SETTINGS
@given(xs=values)
def test_null_profile_counts_missing(spark, xs):
    r = null_profile(_frame(spark, xs)).collect()[0]
    assert r.null_count == sum(1 for x in xs if x is None)
    assert r.null_fraction == pytest.approx(r.null_count / len(xs))


@SETTINGS
@given(pairs=st.lists(st.tuples(st.one_of(st.none(), st.integers(-20, 20).map(float)),
                                st.one_of(st.none(), st.integers(-20, 20).map(float))),
                      min_size=1, max_size=40))
def test_corr_matrix_is_symmetric_and_matches_numpy(spark, pairs):
    df = spark.createDataFrame(pairs, "x double, y double")
    m = {(r.col_x, r.col_y): (r.corr, r.n) for r in corr_matrix(df, ["x", "y"]).collect()}
    assert m[("x", "y")] == m[("y", "x")]
    both = np.array([(a, b) for a, b in pairs if a is not None and b is not None], dtype=float)
    corr, n = m[("x", "y")]
    assert n == len(both)
    if n < 2 or np.ptp(both[:, 0]) == 0 or np.ptp(both[:, 1]) == 0:
        assert corr is None
    else:
        assert corr == pytest.approx(np.corrcoef(both[:, 0], both[:, 1])[0, 1], abs=1e-9)


@SETTINGS
@given(xs=values)
def test_kept_plus_dropped_rows_equal_the_input(spark, xs):
    df = _frame(spark, xs)
    kept = drop_where(df, F.col("x") < 0).count()
    dropped = df.filter(F.coalesce(F.col("x") < 0, F.lit(False))).count()
    assert kept + dropped == len(xs)


@SETTINGS
@given(xs=values, parts=st.integers(1, 6))
def test_quantiles_do_not_depend_on_partitioning(spark, xs, parts):
    df = _frame(spark, xs)
    a = exact_quantiles(df, "x", [0.1, 0.5, 0.9]).collect()
    b = exact_quantiles(df.repartition(parts), "x", [0.1, 0.5, 0.9]).collect()
    qa = list(a[0].q) if a and a[0].q is not None else None
    qb = list(b[0].q) if b and b[0].q is not None else None
    assert qa == qb or all(math.isclose(u, v) for u, v in zip(qa, qb))

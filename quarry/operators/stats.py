"""Quantiles, Tukey fences and Pearson correlation.

Exact quantiles interpolate linearly at position p*(n-1) of the sorted
non-null values. There is one method for every size of group: each distinct
value is counted, the counts are sorted and split into short ranges of values,
and ranks follow from the sizes of the ranges before. So neither a hot group nor
a column of almost only different values is ever gathered in one task. The approximate
variants use ``percentile_approx`` (a mergeable Greenwald-Khanna summary) whose
rank error is 1/accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir

#: Each range of sorted values holds at most 2 to this power of them.
RANGE_BITS = 12


def _probs(probs: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(p)) for p in probs])


def match_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                 few: bool = False) -> DataFrame:
    """Join on group keys of which NULL is one; ``few`` states that ``right`` is small at any size of table."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = F.lit(True)
    for k in keys:
        on = on & left[k].eqNullSafe(right[f"_right_{k}"])
    return left.join(F.broadcast(right) if few else right, on, how).drop(*[f"_right_{k}" for k in keys])


def ranged_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., _v, _w, _range): how often each non-null value occurs, split into ranges of (by..., value).

    Ranges are numbered in order, with gaps, and stay short however many values there are.
    The split is written once to the shared folder, since all ranks depend on it.
    """
    shared_dir(df.sparkSession)
    values = df.select(*by, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = values.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_w"))
    place = F.monotonically_increasing_id()
    return counts.orderBy(*by, "_v").withColumn("_range", F.shiftright(place, RANGE_BITS)).checkpoint()


def quantiles_of_counts(counts: DataFrame, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``ranged_counts``: n and ``q`` = array of exact quantiles.

    Only ranges that hold a wanted rank are looked through value by value.
    """
    by = list(by)
    group = by or [F.lit(0)]
    sizes = counts.groupBy("_range", *by).agg(F.sum("_w").alias("_size"))
    so_far = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.select("*", (F.sum("_size").over(so_far) - F.col("_size")).alias("_before"),
                         F.sum("_size").over(Window.partitionBy(*group)).alias("_n"))

    def position(p: Column) -> Column:
        return (F.col("_n") - 1).cast("double") * p

    ranks = F.array_distinct(F.flatten(F.transform(
        _probs(probs), lambda p: F.array(F.floor(position(p)), F.ceil(position(p))))))
    wanted = sizes.withColumn("_ranks", F.filter(ranks, lambda r: (r >= F.col("_before")) & (
        r < F.col("_before") + F.col("_size")))).filter(F.size("_ranks") > 0).drop("_size")
    within = Window.partitionBy("_range", *by).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = match_groups(counts, wanted, ["_range", *by]).withColumn("_end", F.col("_before") + F.sum("_w").over(within))
    found = placed.select(*by, "_n", "_v", F.explode(F.filter("_ranks", lambda r: (
        r >= F.col("_end") - F.col("_w")) & (r < F.col("_end")))).alias("_rank"))
    at = found.groupBy(*by).agg(F.coalesce(F.max("_n"), F.lit(0)).alias("_n"),
                                F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))

    def value(p: Column) -> Column:
        x, below, above = position(p), F.floor(position(p)), F.ceil(position(p))
        low, high = F.col("_at")[below], F.col("_at")[above]
        return F.when(low == high, low).otherwise((above - x) * low + (x - below) * high)

    return at.select(*by, F.col("_n").cast("bigint").alias("n"),
                     F.when(F.col("_n") > 0, F.transform(_probs(probs), value)).alias("q"))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    by: Sequence[str] = (), keep_empty: bool = False) -> DataFrame:
    """Per group: n (non-null count) and ``q`` = array of exact quantiles.

    Groups whose values are all NULL appear with n = 0 and NULL quantiles when
    ``keep_empty`` is set; otherwise only groups with a value appear. Without
    groups there is always one row.
    """
    q = quantiles_of_counts(ranged_counts(df, col, by), probs, by)
    if not (keep_empty and by):
        return q
    return match_groups(df.select(*by).distinct(), q, by, "left").withColumn("n", F.coalesce("n", F.lit(0)))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     by: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Per group: exact n and ``q`` = values of the data within rank error n/accuracy."""
    by = list(by)
    x = F.col(col)
    aggs = [F.count(x).cast("bigint").alias("n"),
            F.percentile_approx(x, _probs(probs), accuracy).alias("q")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (),
              approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per group: n and ``q``, exact (interpolated) or, with ``approx``, within rank error n/accuracy."""
    return approx_quantiles(df, col, probs, by, accuracy) if approx else exact_quantiles(df, col, probs, by)


def quantile_rows(df: DataFrame, col: str, probs: Sequence[float],
                  by: Sequence[str] = ()) -> DataFrame:
    """Long form of exact quantiles: one row per (by..., p) with ``value``."""
    q = exact_quantiles(df, col, probs, by)
    pairs = F.arrays_zip(_probs(probs).alias("p"), F.col("q").alias("value"))
    return q.select(*by, F.inline(pairs)).select(*by, "p", "value")


def fences_from(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column, Column]:
    """(iqr, lower, upper) Tukey fences from the first and third quartiles."""
    iqr = q3 - q1
    return iqr, q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def iqr_fences(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5,
               keep_empty: bool = False) -> DataFrame:
    """Per group: n, q1, median, q3, iqr, lower and upper fences (exact quartiles)."""
    q = exact_quantiles(df, col, [0.25, 0.5, 0.75], by, keep_empty=keep_empty)
    iqr, lower, upper = fences_from(F.col("q")[0], F.col("q")[2], k)
    return q.select(*by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"), iqr.alias("iqr"), lower.alias("lower"),
                    upper.alias("upper"))


def pearson(x: str, y: str) -> Column:
    """Aggregate: Pearson coefficient of two columns without NULLs; NULL where either is constant."""
    vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson matrix over pairwise-complete rows, in long form.

    One row per ordered pair (col_x, col_y), diagonal included: n is the
    number of rows where both are non-null, corr the coefficient over exactly
    those rows, NULL when n < 2 or either column is constant there.

    Each row is unpivoted to one (pair, x, y) row per pair of the upper
    triangle and aggregated by pair. The unpivot and the partial aggregate run
    in the same task, so only one small buffer per pair reaches the shuffle,
    and the aggregate stays narrow enough for whole-stage code generation
    (one wide aggregate of every pair is not). The lower half mirrors it.
    """
    cols = list(cols)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(j).alias("_j"),
                 F.col(cols[i]).cast("double").alias("_x"), F.col(cols[j]).cast("double").alias("_y"))
        for i, j in pairs])))
    both = F.col("_x").isNotNull() & F.col("_y").isNotNull()
    xs, ys = F.when(both, F.col("_x")), F.when(both, F.col("_y"))
    stats = long.groupBy("_i", "_j").agg(
        F.count_if(both).cast("bigint").alias("n"), F.covar_samp(xs, ys).alias("_cv"),
        F.stddev_samp(xs).alias("_sx"), F.stddev_samp(ys).alias("_sy"))
    r = F.when(F.col("n") >= 2, F.try_divide(F.col("_cv"), F.col("_sx") * F.col("_sy")))
    # Rounding can push |r| a hair past 1; clamp to the valid range.
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    names = F.array(*[F.lit(c) for c in cols])
    upper = stats.select("_i", "_j", r.alias("corr"), "n")
    lower = upper.filter(F.col("_i") != F.col("_j")).select(
        F.col("_j").alias("_i"), F.col("_i").alias("_j"), "corr", "n")
    both_halves = upper.unionByName(lower)
    return both_halves.select(F.element_at(names, F.col("_i") + 1).alias("col_x"),
                              F.element_at(names, F.col("_j") + 1).alias("col_y"), "corr", "n")

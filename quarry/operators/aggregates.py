"""Aggregations: means, ranges, frequencies, shares and extremes.

All operators are single ``groupBy``/``agg`` plans (partial aggregation
before the shuffle); shares divide by totals joined back on the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.exprs import ratio, round_half_even


def column_means(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None,
                 digits: int | None = None) -> DataFrame:
    """One row of means, each skipping its own NULLs (NULL when no value)."""
    names = list(names or [f"mean_{c}" for c in cols])
    out = []
    for c, n in zip(cols, names):
        m = F.avg(F.col(c).cast("double"))
        out.append((round_half_even(m, digits) if digits is not None else m).alias(n))
    return df.agg(*out)


def column_range(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                 label: str = "measure") -> DataFrame:
    """Per (by..., column): months (non-null count), min_value and max_value."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"n{i}"), F.min(F.col(c)).alias(f"lo{i}"),
                 F.max(F.col(c)).alias(f"hi{i}")]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias(label), F.col(f"n{i}").cast("bigint").alias("months"),
                                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
                        for i, c in enumerate(cols)])
    return wide.select(*[F.col(b) for b in by], F.inline(entries))


def sum_or_zero(c: str | Column) -> Column:
    """Sum that is 0, not NULL, over no rows or only NULLs."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def value_counts(df: DataFrame, col: str, name: str = "listing_count") -> DataFrame:
    """Frequency of each non-null value, most frequent first, then by value."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).cast("bigint").alias(name))
            .orderBy(F.col(name).desc(), F.col(col).asc()))


def value_shares(df: DataFrame, col: str, by: Sequence[str] = (), count_name: str | None = None,
                 name: str = "share") -> DataFrame:
    """Each non-null value's share of all rows of its group (NULL values count in the total)."""
    by = list(by)
    counts = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    if by:
        # A window per group over the already-aggregated (group, value) counts.
        shares = counts.withColumn("_total", F.sum("_n").over(Window.partitionBy(*by)))
    else:
        # The total is one row, joined to every value without a single-task window.
        total = counts.agg(F.sum("_n").alias("_total")).withColumn("_g", F.lit(0))
        shares = counts.withColumn("_g", F.lit(0)).join(F.broadcast(total), "_g").drop("_g")
    shares = shares.filter(F.col(col).isNotNull())
    cols = [*by, col]
    if count_name:
        cols.append(F.col("_n").cast("bigint").alias(count_name))
    cols.append(ratio("_n", "_total").alias(name))
    return shares.select(*cols)


def group_mean(df: DataFrame, keys: Sequence[str], col: str, mean_name: str = "mean_price",
               count_name: str = "listing_count") -> DataFrame:
    """Mean and row count per group; rows with a NULL key are left out; key order."""
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return (kept.groupBy(*keys)
            .agg(F.avg(F.col(col)).alias(mean_name),
                 F.count(F.lit(1)).cast("bigint").alias(count_name))
            .orderBy(*keys))


def period_share(df: DataFrame, col: str, period: Sequence[str], total_name: str,
                 share_name: str = "share_pct", digits: int = 2) -> DataFrame:
    """Each row's percentage of its period total, rounded half to even.

    The period total is a window sum over rows already reduced to one per
    period step (for example, months within a year), so each window holds a
    handful of rows.
    """
    w = Window.partitionBy(*period)
    total = F.coalesce(F.sum(F.col(col)).over(w), F.lit(0))
    return (df.withColumn(total_name, total.cast("bigint"))
            .withColumn(share_name, round_half_even(ratio(col, total_name, percent=True), digits)))


def extreme_rows(df: DataFrame, col: str, by: Sequence[str] = (),
                 which_name: str = "which") -> DataFrame:
    """All rows holding the minimum or the maximum of ``col`` per group, ties included.

    Output rows carry ``which`` = 'min' or 'max'; a row holding both (a
    constant group) appears once per value of ``which``.
    """
    by = list(by)
    ext = (df.groupBy(*by).agg(F.min(col).alias("_min"), F.max(col).alias("_max")) if by
           else df.agg(F.min(col).alias("_min"), F.max(col).alias("_max")))
    ext = ext.select(*by, F.inline(F.array(
        F.struct(F.lit("min").alias(which_name), F.col("_min").alias("_target")),
        F.struct(F.lit("max").alias(which_name), F.col("_max").alias("_target")))))
    keys = by + ["_target"]
    target = df.withColumn("_target", F.col(col))
    # The extremes table has at most two rows per group.
    right = F.broadcast(ext) if not by else ext
    return target.join(right, keys, "inner").drop("_target")


def ratio_of_means(df: DataFrame, numerator: str, denominators: Sequence[str],
                   mean_digits: int = 3, digits: int = 2, name: str = "rate_pct") -> DataFrame:
    """One mean as a percentage of a sum of means, each mean over its own non-null rows.

    Means are rounded to ``mean_digits`` first and the percentage to
    ``digits``, half to even; NULL when the denominator is 0 or NULL.
    """
    cols = [numerator, *denominators]
    means = df.agg(*[round_half_even(F.avg(F.col(c)), mean_digits).alias(f"mean_{c}") for c in cols])
    denominator = F.lit(0.0)
    for c in denominators:
        denominator = denominator + F.col(f"mean_{c}")
    rate = ratio(f"mean_{numerator}", denominator) * F.lit(100.0)
    return means.withColumn(name, round_half_even(rate, digits))

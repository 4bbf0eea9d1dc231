"""Series against ordinal steps, log scales, long form and growth.

Steps are ``row_number`` windows partitioned by entity, so each task sorts
only its entities' rows; for entities that may hold a large share of all
rows, ``group_position`` numbers them across many tasks instead. A
single-task global numbering is deliberately not offered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir


def ordinal_series(df: DataFrame, by: Sequence[str], order: Sequence[str],
                   step: str = "step", method: str = "window") -> DataFrame:
    """Add ``step`` = 0-based position of each row within its entity, by ``order``.

    ``method='window'`` numbers each entity in one task (right when an entity
    has a bounded number of rows, such as one per day). ``method='range'``
    splits entities across tasks (see ``group_position``) for entities that
    may hold a large share of all rows. ``order`` should make positions
    unique within an entity.
    """
    if method == "range":
        return group_position(df, by, order, step)
    w = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(step, (F.row_number().over(w) - 1).cast("bigint"))


_LOCAL_BITS = 33


def group_position(df: DataFrame, by: Sequence[str], order: Sequence[str],
                   step: str = "step") -> DataFrame:
    """0-based position of each row within its group, without holding a group in one task.

    Rows are range-partitioned and sorted by (group, order), so a hot group
    spreads over many partitions. Each row's position is the number of the
    group's rows in earlier partitions (a running sum over one count per
    (partition, group), at most partitions + groups rows) plus its place
    among the group's rows in its own partition. The numbering is
    materialized once with ``checkpoint()`` in the shared folder, so every use
    reads the same values.
    """
    shared_dir(df.sparkSession)
    spec = [F.col(c).asc_nulls_last() for c in [*by, *order]]
    ranked = df.orderBy(*spec).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono")).checkpoint(eager=True)
    local = F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    pieces = ranked.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_size"),
                                              F.min(local).alias("_first"))
    running = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    offsets = pieces.select(
        F.col("_part").alias("_opart"), *[F.col(c).alias(f"_key{i}") for i, c in enumerate(by)],
        "_first", (F.sum("_size").over(running) - F.col("_size")).alias("_before"))
    # Group keys may be NULL: join them null-safely.
    cond = F.col("_part") == F.col("_opart")
    for i, c in enumerate(by):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_key{i}"))
    joined = ranked.join(offsets, cond, "inner")
    return joined.select(*df.columns,
                         (F.col("_before") + local - F.col("_first")).cast("bigint").alias(step))


def log10_positive(c: str | Column) -> Column:
    """Base-10 logarithm where the value is > 0, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c > 0, F.log10(c))


def long_series(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                series: str = "series", value: str = "value") -> DataFrame:
    """Unpivot measures to (ids..., series, value); NULL values stay as rows."""
    return df.select(*ids, F.inline(F.array(*[
        F.struct(F.lit(c).alias(series), F.col(c).cast("double").alias(value)) for c in cols])))


def log_slope(df: DataFrame, by: Sequence[str], day: str, value: str) -> DataFrame:
    """Per entity, least-squares slope of log10(value) on the day number over rows with value > 0.

    Returns points (rows used), distinct days and the slope (NULL with fewer
    than two distinct days). Runs as one aggregate (``regr_slope``).
    """
    x = F.when(F.col(value) > 0, F.col(day).cast("double"))
    y = F.when(F.col(value) > 0, F.log10(F.col(value)))
    out = df.groupBy(*by).agg(
        F.count(y).cast("bigint").alias("points"),
        F.count_distinct(x).alias("_days"),
        F.regr_slope(y, x).alias("_slope"))
    return out.withColumn("slope", F.when(F.col("_days") >= 2, F.col("_slope"))).drop("_slope")


def onset_lag(df: DataFrame, time: str, start_col: str, end_col: str, by: Sequence[str]) -> DataFrame:
    """Per entity: first time ``start_col`` > 0, first time ``end_col`` > 0, whole days between.

    Both first occurrences come from one aggregate pass; the lag floors the
    elapsed time, so it is negative when the end comes first and NULL when
    either never happens.
    """
    out = df.groupBy(*by).agg(
        F.min(F.when(F.col(start_col) > 0, F.col(time))).alias("first_start"),
        F.min(F.when(F.col(end_col) > 0, F.col(time))).alias("first_end"))
    start = F.col("first_start").cast("timestamp_ntz")
    end = F.col("first_end").cast("timestamp_ntz")
    lag = F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000)).cast("bigint")
    return out.withColumn("lag_days", lag)


def log_series(df: DataFrame, time: str, cols: Sequence[str], by: Sequence[str],
               step: str = "step") -> DataFrame:
    """Each entity's measures against a 0-based step, with base-10 logs (NULL unless > 0)."""
    stepped = ordinal_series(df, by, [time], step)
    return stepped.select(*by, step, *cols, *[log10_positive(c).alias(f"log_{c}") for c in cols])


def aligned_series(df: DataFrame, time: str, cols: Sequence[str], by: Sequence[str],
                   step: str = "step") -> DataFrame:
    """Several measures of each entity on one step axis, long form (by..., step, series, value)."""
    return long_series(ordinal_series(df, by, [time], step), [*by, step], cols)

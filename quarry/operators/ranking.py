"""Sorting, top-k, ranked slices and first occurrences.

Every limit takes a unique tiebreak so that results do not depend on file
order. Global top-k plans as ``TakeOrderedAndProject`` (each task keeps its
own k best); per-group top-k filters ``row_number`` so Spark can insert a
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shared_dir


def order_spec(order: Sequence[tuple[str, bool]]) -> list[Column]:
    """(column, ascending) pairs as sort expressions, NULLs last either way."""
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def sort_rows(df: DataFrame, order: Sequence[tuple[str, bool]], position: str | None = None,
              ) -> DataFrame:
    """Sort with NULLs last in both directions, optionally numbering rows 1..n.

    The numbering uses ``global_position``, so no task holds all rows.
    """
    spec = order_spec(order)
    if position is None:
        return df.orderBy(*spec)
    return global_position(df, order, position)


_LOCAL_BITS = 33


def global_position(df: DataFrame, order: Sequence[tuple[str, bool]],
                    position: str = "position") -> DataFrame:
    """Number every row 1..n in a total ordering without moving rows to one task.

    The rows are range-partitioned and sorted once. Each row's place is the
    number of rows in earlier range partitions (a prefix sum over one count per
    partition, a table with as many rows as partitions) plus its place within
    its own partition. ``order`` should be total (end with a unique column) so
    the numbering is reproducible from run to run.
    """
    spec = order_spec(order)
    # The partition id and in-partition index are materialized once in the
    # shared checkpoint folder, so the sizes and the rows read the same
    # numbering however often either is recomputed.
    shared_dir(df.sparkSession)
    ranked = df.orderBy(*spec).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono")).checkpoint(eager=True)
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    local = F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One offset row per shuffle partition: bounded by the partition count.
    joined = ranked.join(F.broadcast(offsets), "_part", "inner")
    return joined.withColumn(position, (F.col("_before") + local + 1).cast("bigint")).drop(
        "_part", "_mono", "_before")


def top_k(df: DataFrame, order: Sequence[tuple[str, bool]], k: int, rank: str = "rank",
          offset: int = 0) -> DataFrame:
    """The rows at positions offset+1 .. offset+k of the ordering, numbered from offset+1."""
    spec = order_spec(order)
    head = df.orderBy(*spec).limit(offset + k)
    # The numbering window sees only the offset + k rows kept by the limit.
    numbered = head.withColumn(rank, F.row_number().over(Window.orderBy(*spec)).cast("int"))
    return numbered.filter(F.col(rank) > offset) if offset else numbered


def top_groups(df: DataFrame, key: str, col: str, k: int = 10, min_count: int = 1) -> DataFrame:
    """Top k groups by mean of ``col``, with their sizes so tiny groups stand out.

    Groups are compared exactly as written (NULL keys are a group of their own
    only if the caller keeps them). Ties on the mean go to the smaller key.
    """
    groups = (df.groupBy(key)
              .agg(F.avg(F.col(col)).alias("mean_price"),
                   F.count(F.lit(1)).cast("bigint").alias("listing_count"))
              .filter(F.col("listing_count") >= min_count))
    return top_k(groups, [("mean_price", False), (key, True)], k).select(
        "rank", key, "mean_price", "listing_count")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]],
                    k: int, rank: str = "rank") -> DataFrame:
    """Per group, the first k rows of the ordering, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order_spec(order))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def first_per_group(df: DataFrame, group: Sequence[str],
                    order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Per group, the first row of the ordering (NULLs last)."""
    return top_k_per_group(df, group, order, 1, rank="_rank").drop("_rank")


def smallest_nonzero(df: DataFrame, col: str, by: Sequence[str], tiebreak: str) -> DataFrame:
    """Per group, the row with the smallest value not equal to 0.

    Missing values are "not equal to 0" and sort last, so they are chosen only
    when a group has nothing else. Groups holding only zeros give no row.
    """
    kept = df.filter(~F.col(col).eqNullSafe(F.lit(0)))
    return first_per_group(kept, by, [(col, True), (tiebreak, True)])


def first_occurrence(df: DataFrame, time: str, col: str, by: Sequence[str],
                     name: str = "first_time") -> DataFrame:
    """Per group, the earliest ``time`` with ``col`` > 0 (NULL when none)."""
    return df.groupBy(*by).agg(F.min(F.when(F.col(col) > 0, F.col(time))).alias(name))


def ranked_slice(df: DataFrame, order: Sequence[tuple[str, bool]], start: int, stop: int,
                 position: str = "position") -> DataFrame:
    """Rows at 0-based positions start..stop-1 of the ordering, numbered start+1..stop.

    Skipping leading rows by position (for example a total row that sorts
    first) is a ``TakeOrderedAndProject`` with an offset: each task keeps only
    its best ``stop`` rows.
    """
    return top_k(df, order, stop - start, rank=position, offset=start)


def snapshot_top_k(df: DataFrame, time: str, entity: str, col: str, k: int, at=None,
                   exclude: Sequence = (), rank: str = "rank") -> DataFrame:
    """The k entities with the largest ``col`` at one time (default: the latest), ties by entity.

    ``exclude`` lists entity values left out (such as total rows). The latest
    time is found first as a single value, so the time filter reaches the scan.
    """
    if at is None:
        at = df.agg(F.max(time)).first()[0]
    rows = df.filter(F.col(time) == F.lit(at))
    if exclude:
        rows = rows.filter(~F.col(entity).isin(*exclude))
    return top_k(rows, [(col, False), (entity, True)], k, rank=rank)

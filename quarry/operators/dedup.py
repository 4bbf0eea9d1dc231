"""Resolving repeats and revisions: one row per business key.

Sources deliver exact repeats and later revisions of the same key. These
operators keep one row per key with an aggregate (``max_by`` over a struct
of the remaining columns). Spark plans it as a sort-based aggregate with a
partial aggregate before the shuffle, so a key's copies and stale revisions
collapse in the task that read them: a key with a huge number of copies never
reaches one task whole, which a ``row_number`` window would send there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str | Column,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order`` value.

    Rows that tie on ``order`` within a key must be exact copies (the sources
    promise this), so the result is deterministic. Output columns keep the
    input order (or ``columns``); keys are never NULL-collapsed away: a NULL
    key is its own group.
    """
    columns = list(columns or df.columns)
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest]) if rest else F.lit(True)
    picked = (df.groupBy(*keys)
              .agg(F.max_by(packed, order_col).alias("_row")))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats counted once."""
    return df.dropDuplicates()

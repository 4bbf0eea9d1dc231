"""Projections, filters and predicates with explicit missing-value rules.

A plain ``c != v`` or ``c >= 0`` drops rows where ``c`` is missing. The
negated forms here keep them, which is what "remove the rows that match"
means for a table with gaps. All are plain ``filter``/``agg`` plans, so the
predicates reach the Parquet scan where they can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project columns by name (names may hold spaces or dots)."""
    return df.select(*[F.col(f"`{c}`") for c in cols])


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` (a string, number or date)."""
    return df.filter(F.col(col) == F.lit(value))


def filter_all(df: DataFrame, predicates: Sequence[Column], cols: Sequence[str] | None = None) -> DataFrame:
    """Rows matching every predicate, optionally projected."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    out = df.filter(cond)
    return select_columns(out, cols) if cols else out


def filter_not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` is not ``value``, rows with a missing ``col`` included."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(value)))


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is unknown stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def count_where(df: DataFrame, predicate: Column, name: str = "rows") -> DataFrame:
    """One row: the number of rows where ``predicate`` is true."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).cast("bigint").alias(name))


def cleaning_audit(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: rows before, rows removed by ``drop_where(predicate)`` and rows after."""
    removed = F.count_if(F.coalesce(predicate, F.lit(False))).cast("bigint")
    out = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_before"), removed.alias("rows_removed"))
    return out.withColumn("rows_after", F.col("rows_before") - F.col("rows_removed"))


def lookup(df: DataFrame, key: dict, cols: Sequence[str]) -> DataFrame:
    """The ``cols`` of the rows identified by the business key ``{column: value}``."""
    cond = F.lit(True)
    for c, v in key.items():
        cond = cond & (F.col(c) == F.lit(v))
    return select_columns(df.filter(cond), cols)


def sum_where(df: DataFrame, col: str, predicate: Column, name: str = "total") -> DataFrame:
    """One row: the sum of ``col`` over rows matching ``predicate``; 0 over none."""
    matched = F.when(F.coalesce(predicate, F.lit(False)), F.col(col))
    return df.agg(F.coalesce(F.sum(matched), F.lit(0)).alias(name))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (give a unique key as the last column)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)

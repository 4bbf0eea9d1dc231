"""Profiling: shape, schema, missing values and summary statistics.

Each profile is one aggregate pass over the input (one ``agg`` holding every
column's statistics), unpivoted afterwards to a row per column, so a wide
table costs one scan and one small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.exprs import round_half_even
from quarry.operators.stats import exact_quantiles, match_groups

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)

QUARTILES = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _missing(df: DataFrame, name: str, nan_as_null: bool) -> Column:
    c = _q(name)
    dtype = df.schema[name].dataType
    if nan_as_null and isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, rows (all rows, repeats included), columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), F.col("rows").cast("bigint"),
        F.lit(len(df.columns)).cast("bigint").alias("columns"))


def schema_report(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, 1-based position, column_name, data_type."""
    spark = df.sparkSession
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString())
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def null_counts(df: DataFrame, by: Sequence[str] = (), nan_as_null: bool = True) -> DataFrame:
    """Long table of (by..., position, column_name, rows, null_count) in one pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(df, c, nan_as_null)).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                 F.col(f"_n{i}").cast("bigint").alias("null_count"))
                        for i, c in enumerate(cols)])
    return wide.select(*[F.col(b) for b in by], F.col("_rows").cast("bigint").alias("rows"),
                       F.inline(entries))


def null_profile(df: DataFrame, percent: bool = False, nan_as_null: bool = True) -> DataFrame:
    """Missing share of every column, largest first, then by position.

    The share divides by all rows. With ``percent`` the column is ``null_pct``
    (0-100), else ``null_fraction`` (0-1). NaN counts as missing by default.
    """
    name = "null_pct" if percent else "null_fraction"
    scale = 100.0 if percent else 1.0
    counts = null_counts(df, nan_as_null=nan_as_null)
    share = F.try_divide(F.col("null_count") * F.lit(scale), F.col("rows").cast("double"))
    return (counts.select("column_name", F.col("position").cast("int"), "null_count",
                          share.alias(name))
            .orderBy(F.col(name).desc_nulls_last(), F.col("position")))


def null_census(df: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """One row: columns_total, columns_with_nulls, columns_complete."""
    counts = null_counts(df, nan_as_null=nan_as_null)
    return counts.agg(
        F.count(F.lit(1)).cast("bigint").alias("columns_total"),
        F.count_if(F.col("null_count") > 0).cast("bigint").alias("columns_with_nulls"),
    ).withColumn("columns_complete", F.col("columns_total") - F.col("columns_with_nulls"))


def describe(df: DataFrame, cols: Sequence[str] | None = None, digits: int | None = None,
             by: Sequence[str] = (), column_label: str = "column_name") -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75 and max of numeric columns.

    Quartiles are exact, linearly interpolated at position p*(n-1). ``digits``
    rounds every statistic half to even. The columns are unpivoted to
    (by..., column, value) rows inside the scan's tasks and aggregated per
    (by..., column): a narrow aggregate whatever the number of columns.
    """
    cols = list(cols or numeric_columns(df))
    by = list(by)
    long = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_col"), _q(c).cast("double").alias("_x"))
        for i, c in enumerate(cols)])))
    x = F.col("_x")
    aggs = [F.count(x).alias("_n"), F.avg(x).alias("_mean"), F.stddev_samp(x).alias("_std"),
            F.min(x).alias("_min"), F.max(x).alias("_max")]
    keys = [*by, "_col"]
    q = exact_quantiles(long, "_x", QUARTILES, by=keys).select(*keys, F.col("q").alias("_q"))
    # Without ``by`` there is one group per column: a bounded, small table.
    stats = match_groups(long.groupBy(*keys).agg(*aggs), q, keys, "left", few=not by)

    def stat(e: Column) -> Column:
        e = e.cast("double")
        return round_half_even(e, digits) if digits is not None else e

    names = F.array(*[F.lit(c) for c in cols])
    return stats.select(
        *[F.col(b) for b in by],
        F.element_at(names, F.col("_col") + 1).alias(column_label),
        F.col("_n").cast("bigint").alias("count"),
        stat(F.col("_mean")).alias("mean"), stat(F.col("_std")).alias("std"),
        stat(F.col("_min")).alias("min"),
        stat(F.col("_q")[0]).alias("q25"), stat(F.col("_q")[1]).alias("q50"),
        stat(F.col("_q")[2]).alias("q75"), stat(F.col("_max")).alias("max"))

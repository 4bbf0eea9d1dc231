"""Reading CSV files with a header and inferred column types.

Spark's CSV reader takes a single ``nullValue``, so a column holding two
different missing-value tokens would be inferred as text. Instead the files
are read as text, every missing-value token becomes NULL, and each column's
type (bigint, double or string) is chosen from one aggregate pass that counts
the values each type can hold. A caller-supplied schema skips that pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.exprs import DECIMAL_PATTERN, INTEGER_PATTERN, MISSING_TOKENS


def normalize_missing(df: DataFrame, tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Missing-value tokens in text columns and NaN in floating columns become NULL."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(~c.isin(*tokens), c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Per text column, 'bigint', 'double' or 'string', from one aggregate pass.

    A column is bigint when every non-null value is a signed integer fitting
    64 bits, double when every value is a decimal number, else string. An
    all-null column stays string.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        v = F.col(f"`{name}`")
        aggs += [F.count(v).alias(f"n{i}"),
                 F.count_if(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()).alias(f"i{i}"),
                 F.count_if(v.rlike(DECIMAL_PATTERN)).alias(f"d{i}")]
    counts = df.agg(*aggs).first()
    types = {}
    for i, name in enumerate(df.columns):
        n, ints, decimals = counts[f"n{i}"], counts[f"i{i}"], counts[f"d{i}"]
        types[name] = ("string" if n == 0 else "bigint" if ints == n
                       else "double" if decimals == n else "string")
    return types


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multiline: bool = False, tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Read CSV files with a header into typed columns, missing-value tokens as NULL.

    Quoted fields may hold doubled quotes; with ``multiline`` they may also
    hold line breaks (such files cannot be split across tasks, so it is
    opt-in). With ``schema`` given, values that do not fit their type become
    NULL and no inference pass runs.
    """
    reader = (spark.read.option("header", "true").option("escape", '"').option("quote", '"')
              .option("multiLine", str(multiline).lower()).option("inferSchema", "false"))
    text = normalize_missing(reader.csv(path), tokens)
    if schema is not None:
        struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
        return text.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
                             for f in struct.fields])
    types = infer_column_types(text)
    return text.select(*[F.col(f"`{c}`").try_cast(t).alias(c) if t != "string" else F.col(f"`{c}`")
                         for c, t in types.items()])

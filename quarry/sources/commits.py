"""Tables written in attempts, so that a job that was stopped can simply run again.

Each write goes to a folder of its own below the table's folder and counts
once Spark has marked it complete. Readers take complete attempts only.
Nothing is overwritten or deleted, and what a killed write left is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def committed(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of the table's complete attempts, oldest first."""
    return [path for path, done in _attempts(spark, table_dir) if done]


def _attempts(spark: SparkSession, table_dir: str) -> list[tuple[str, bool]]:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(root)) if fs.exists(root) else []
    return [(f"{table_dir}/{name}", fs.exists(hadoop.Path(f"{table_dir}/{name}/_SUCCESS")))
            for name in names if name.startswith("attempt-")]


def write_attempt(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the newest attempt and return its path."""
    # One more than the newest, whose number is not their count once old attempts have been cleaned up.
    number = max((int(path.rsplit("/", 1)[1].split("-")[1]) + 1 for path, _ in _attempts(df.sparkSession, table_dir)),
                 default=0)
    path = f"{table_dir}/attempt-{number:09d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(path)
    return path


def replace_table(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the table's new content and read it back with the same types and column order."""
    path = write_attempt(df, table_dir, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_newest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The table's newest complete content, or None if there is none."""
    paths = committed(spark, table_dir)
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(paths[-1])

"""Reading a table as a stream of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder`` (its schema taken from the table).

    The table is either a folder of Parquet files, to which new files are
    added as deliveries arrive, or a single file ``name.parquet`` inside
    ``folder``. ``max_files`` bounds the files per micro-batch.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)

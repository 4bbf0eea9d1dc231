"""Tables with one row per key, kept up to date by a stream.

A table is dealt into buckets, so that rows which arrive together, such as
those of one day, lie in few of them. Each micro-batch reads and writes again
only the buckets that its rows fall into, and then records which folder holds
the newest content of every bucket. That record is what readers and the next
batch go by, so a merge that was killed leaves the table as it was and simply
runs again. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.dedup import latest_per_key
from quarry.sources.commits import read_newest, write_attempt

PLACES = "bucket int, layout string, path string, merged_by string"


@dataclass(frozen=True)
class KeyedTable:
    """A table in ``folder`` that keeps, per key, the row with the greatest ``order``, whenever it comes.

    Rows are dealt to ``groups`` by ``near``, the part of the key that rows of
    one delivery have in common, and within each to ``spread`` buckets by the
    whole key. A bucket is merged in one task: raise ``spread`` where a single
    value of ``near`` has more rows than that can take. One writer at a time.
    """

    folder: str
    keys: tuple[str, ...]
    order: str
    near: tuple[str, ...]
    groups: int = 32
    spread: int = 2

    def bucket(self) -> Column:
        group, part = F.pmod(F.xxhash64(*self.near), self.groups), F.pmod(F.xxhash64(*self.keys), self.spread)
        return (group * self.spread + part).cast("int")

    def places(self, spark: SparkSession) -> dict[int, tuple[str, str]]:
        """Per bucket with rows, its folder and the batch that wrote it last."""
        rows = read_newest(spark, f"{self.folder}/places", PLACES)
        rows = rows.collect() if rows is not None else []
        if any(row["layout"] != self.layout() for row in rows):
            raise ValueError(f"{self.folder} was written with other keys or buckets")
        return {row["bucket"]: (row["path"], row["merged_by"]) for row in rows}

    def layout(self) -> str:
        return f"{','.join(self.keys)}/{','.join(self.near)}/{self.groups}x{self.spread}"

    def merge(self, rows: DataFrame, batch: str) -> list[int]:
        """Take rows into the table; returns the buckets that were written.

        ``batch`` names this delivery. If it was the last one merged, nothing
        is done, since a stream delivers it again when it was stopped before
        it could note the success.
        """
        spark, places = rows.sparkSession, self.places(rows.sparkSession)
        if any(merged_by == batch for _, merged_by in places.values()):
            return []
        new = latest_per_key(rows, self.keys, self.order).persist()
        try:
            touched = sorted(row["b"] for row in new.select(self.bucket().alias("b")).distinct().collect())
            if not touched:
                return []
            old = [places[b][0] for b in touched if b in places]
            merged = new if not old else latest_per_key(
                new.unionByName(spark.read.schema(new.schema).parquet(*old)), self.keys, self.order)
            path = f"{self.folder}/rows/merge-{uuid.uuid4().hex[:12]}"
            merged.withColumn("_bucket", self.bucket()).repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        finally:
            new.unpersist()
        places |= {b: (f"{path}/_bucket={b}", batch) for b in touched}
        table = [(b, self.layout(), *place) for b, place in places.items()]
        write_attempt(spark.createDataFrame(table, PLACES).coalesce(1), f"{self.folder}/places")
        return touched

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The table's rows, one per key; nothing is left to merge."""
        paths = [path for path, _ in self.places(spark).values()]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def follow(self, stream: DataFrame, checkpoint_dir: str) -> DataFrame:
        """Merge all that has arrived in ``stream``, stop, and read the table; the checkpoint goes on from there."""
        def merge(rows: DataFrame, number: int) -> None:
            self.merge(rows, f"{checkpoint_dir}/{number}")

        (stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
         .foreachBatch(merge).start().awaitTermination())
        return self.read(stream.sparkSession, stream.schema)

"""Shards of nearly equal size, whose documents are close in their metadata.

A k-d tree is grown over the documents: the part to split is cut along its
widest dimension at the weighted median, until each leaf has the target bytes.
Medians are found exactly, with a few passes of histograms over all parts of a
level at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.series import group_position
from quarry.session import shared_dir, table_path

#: Bins of a histogram pass, per part.
BINS = 4096


def weighted_cut(cells: DataFrame, parts: dict[int, tuple[int, int]], shares: dict[int, float],
                 weight: str) -> dict[int, int]:
    """For each part, the value of ``_key`` up to which lies the given share of its weight.

    ``parts`` holds each part's smallest and largest key. A pass counts the
    weight in equal bins between them and goes on in the bin that holds the
    cut, until that holds one value.
    """
    below = {p: 0 for p in parts}
    total = {r["_part"]: r["w"] for r in cells.groupBy("_part").agg(F.sum(weight).alias("w")).collect()}
    cuts, bounds = {}, dict(parts)
    while bounds:
        low = F.create_map(*[F.lit(x) for p, (a, _) in bounds.items() for x in (p, a)])[F.col("_part")]
        step = F.create_map(*[F.lit(x) for p, (a, b) in bounds.items() for x in (p, (b - a) // BINS + 1)])[F.col("_part")]
        high = F.create_map(*[F.lit(x) for p, (_, b) in bounds.items() for x in (p, b)])[F.col("_part")]
        bins = (cells.filter(F.col("_part").isin(list(bounds)) & F.col("_key").between(low, high))
                .groupBy("_part", F.floor((F.col("_key") - low) / step).alias("bin"))
                .agg(F.sum(weight).alias("w"), F.min("_key").alias("low"), F.max("_key").alias("high"))
                .orderBy("_part", "low").collect())
        for part in list(bounds):
            own = [r for r in bins if r["_part"] == part]
            goal = total[part] * shares[part]
            for r in own:
                if below[part] + r["w"] >= goal or r is own[-1]:
                    if r["low"] == r["high"]:
                        # The cut value goes to the side that leaves less over.
                        over = below[part] + r["w"] - goal
                        cuts[part] = r["low"] if over <= goal - below[part] else r["low"] - 1
                        del bounds[part]
                    else:
                        bounds[part] = (r["low"], r["high"])
                    break
                below[part] += r["w"]
    return cuts


def kd_shards(docs: DataFrame, dimensions: Sequence[str], target_bytes: int, size: str = "size",
              tie: str = "text_crc32") -> DataFrame:
    """Add ``shard``, numbered from 0, such that each shard has about ``target_bytes`` or less.

    ``dimensions`` are whole numbers from 0 up to 2**32; ``size`` is a row's
    bytes. ``tie``, a whole number below 2**32, orders rows that are equal in
    a dimension (by its upper 30 bits). Rows equal in all these columns stay together, so a group of
    them larger than the target makes a larger shard. Nulls count as 0. An
    empty table stays empty. A column called shard is replaced, others stay.
    """
    shared_dir(docs.sparkSession)
    names = {d: f"_key_{d}" for d in dimensions}
    keyed = docs.withColumns({
        names[d]: F.coalesce(F.col(d), F.lit(0)).cast("bigint") * F.lit(1 << 30) + F.coalesce(F.shiftright(tie, 2), F.lit(0))
        for d in dimensions})
    # Copies collapse here, however many there are.
    cells = (keyed.groupBy(*names.values()).agg(F.sum(F.coalesce(F.col(size), F.lit(0))).alias("_bytes")).checkpoint())
    total = cells.agg(F.sum("_bytes")).first()[0] or 0
    # A part is named by its first shard, and holds so many.
    parts, part, whole = {0: max(1, -(-total // target_bytes))}, F.lit(0), None
    while split := {p: n for p, n in parts.items() if n > 1}:
        placed = cells.withColumn("_part", part).filter(F.col("_part").isin(list(split)))
        ranges = {r["_part"]: {k: (r[f"low{k}"], r[f"high{k}"]) for k in names.values()} for r in placed.groupBy(
            "_part").agg(*[f(k).alias(f"{name}{k}") for k in names.values()
                           for name, f in (("low", F.min), ("high", F.max))]).collect()}
        whole = whole or ranges[0]
        split = {p: n for p, n in split.items() if p in ranges}

        def width(p: int, k: str) -> float:
            return (ranges[p][k][1] - ranges[p][k][0]) / max(1, whole[k][1] - whole[k][0])

        widest = {p: max(names.values(), key=lambda k: width(p, k)) for p in split}
        key = F.coalesce(*[F.when(F.col("_part").isin([p for p in split if widest[p] == k]), F.col(k))
                           for k in names.values()])
        cuts = weighted_cut(placed.withColumn("_key", key), {p: ranges[p][k] for p, k in widest.items()},
                            {p: (n // 2) / n for p, n in split.items()}, "_bytes")
        upper = F.lit(None).cast("int")
        for p, cut in cuts.items():
            upper = F.when((part == p) & (F.col(widest[p]) > cut), F.lit(p + split[p] // 2)).otherwise(upper)
        part = F.coalesce(upper, part)
        parts = {q: m for p, n in parts.items()
                 for q, m in ([(p, n // 2), (p + n // 2, n - n // 2)] if p in split else [(p, 1)])}
    return keyed.withColumn("shard", part).drop(*names.values())


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard and its place there, with shards of nearly equal bytes.

    The dimensions are the length of the text and its checksum, so copies of a
    text share a shard.
    """
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")).checkpoint()
    total = docs.agg(F.sum("size")).first()[0] or 0
    placed = kd_shards(docs, ["size", "text_crc32"], max(1, -(-total // shards)))
    return group_position(placed, ["shard"], ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

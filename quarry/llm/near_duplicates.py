"""Exact Jaccard join of documents on their word shingles, and the groups that its links form.

No link is missed, at any size of group:

1. Documents with equal shingle sets become one set.
2. Two sets that are alike enough differ in few shingles. If shingles are
   dealt by hash into more parts than that, some parts are the same in both.
   So sets are grouped by the content of a part. How many parts there are
   depends on a band of sizes, and each set takes part in its own band and the
   one below.
3. Sets that meet in any part form a cluster. A cluster is cut, in order of
   size, into blocks of bounded length, and each pair of blocks that holds
   comparable sizes is a tile.
4. In a tile, hashed bitmaps of the sets bound each overlap from above by
   counting bits. Only pairs that pass are intersected, as sorted arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import wordhash
from quarry.llm.components import connected_components
from quarry.operators.series import group_position
from quarry.session import shared_dir, shuffles_released, table_path

#: Sets in a block of a tile.
BLOCK = 512
#: Share of all documents from which on a shingle counts as common. It decides how much work is done, never a link.
COMMON = 0.001
#: Parts, by hash, in which sets are brought together one after the other, to keep shuffles small; a power of two.
ROUNDS = 2


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    data, offsets = wordhash.text_bytes(column)
    for low, high in wordhash.slices(offsets):
        text, words, _, _ = wordhash.hash_words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low],
                                                wordhash.blank_classes(), wordhash.lower_table())
        text, shingles = wordhash.hash_shingles(text, words, width)
        edges = wordhash.bounds(text, high - low)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield np.unique(shingles[a:b])


def set_id(shingles: np.ndarray) -> int:
    """Signed 64-bit identity of a set."""
    return int(wordhash.mix(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64))


def set_table(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_id and check (a second identity) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([(len(s), set_id(s), set_id(~s)) for s in shingle_sets(batch.column(1), width)],
                            dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)],
                                             names=["doc_id", "n_shingles", "set_id", "check"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_id bigint, check bigint")


def common_shingles(docs: DataFrame, width: int, n: int) -> np.ndarray:
    """Sorted shingles that about COMMON of the n documents have, as passages that many documents share.

    There are at most 1/COMMON times as many as an average document has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = np.unique(np.concatenate(list(shingle_sets(batch.column(0), width)) or [np.empty(0, np.uint64)]), return_counts=True)
            often = counts >= max(3, len(batch) * COMMON / 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])],
                                             names=["shingle", "n"])

    counts = docs.select("text").mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.filter(F.col("n") >= max(3, n * COMMON)).select("shingle").toArrow()
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def part_keys(shingles: np.ndarray, percent: int, common: np.ndarray) -> list[np.ndarray]:
    """Hashes of a set's parts, of which two sets alike by ``percent`` share one at least.

    In band k sizes lie from r**k up to r**(k+1), with r = 100/percent. Sets of
    bands k and k+1 with similarity percent/100 differ in at most ``most``
    shingles, so of most + 1 + spare parts, spare + 1 are equal. Parts with
    none but common shingles say little: a set leaves them out if it has no
    more of them than ``spare``, and then one equal part still remains.
    """
    ratio, keys = 100 / percent, []
    telling = ~np.isin(shingles, common, kind="sort") if len(common) < len(shingles) else (
        common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles)
    own = math.floor(math.log(len(shingles)) / math.log(ratio) + 1e-9)
    for band in (own, own - 1):
        most = math.floor((ratio - 1) * ratio ** (band + 1) + 1e-6)
        if band < 0 or not most:
            continue
        spare = most // (20 if percent >= 90 else 4)
        parts = most + 1 + spare
        part = (wordhash.mix(shingles ^ np.uint64(band + 1)) % np.uint64(parts)).astype(np.int64)
        content = np.zeros(parts, dtype=np.uint64)
        np.add.at(content, part, shingles)
        weak = np.bincount(part[telling], minlength=parts) == 0
        content = wordhash.mix(content + wordhash.mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        keys.append(content[~weak] if weak.sum() <= spare else content)
    return keys


def meeting_sets(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Edges (a, b) between set ids that meet in a part, enough to connect all that do."""
    def run(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, ids, sizes = [], [], []
            for shingles in shingle_sets(batch.column(0), width):
                if len(shingles) and (name := set_id(shingles)) not in seen:
                    seen.add(name)
                    found = [k[k & np.uint64(ROUNDS - 1) == turn] for k in part_keys(shingles, percent, common)]
                    keys += found
                    ids.append(name)
                    sizes.append(sum(map(len, found)))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.repeat(np.array(ids, dtype=np.int64), sizes))], names=["key", "set_id"])

    texts = docs.select("text").filter("text is not null")
    previous = F.lag("set_id").over(Window.partitionBy("key").orderBy("set_id"))
    edges = [texts.mapInArrow(lambda rows, turn=turn: run(rows, turn), "key bigint, set_id bigint")
             .withColumn("a", previous).filter("a <> set_id").select("a", F.col("set_id").alias("b")).distinct().checkpoint()
             for turn in range(ROUNDS)]
    return reduce(DataFrame.union, edges)


def tiles(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, tile, side) for sets (doc_id, cluster, n_shingles): each set in each tile it belongs to.

    ``side`` is 0 or 1 for the two blocks of a tile, or 2 where a block meets itself.
    """
    placed = group_position(sets, ["cluster"], ["n_shingles", "doc_id"], "_place").withColumn(
        "block", F.floor(F.col("_place") / BLOCK))
    blocks = placed.groupBy("cluster", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = blocks.select("cluster", F.col("block").alias("block2"), F.col("low").alias("low2"))
    pairs = blocks.join(other, "cluster").filter(
        (F.col("block2") >= F.col("block")) & (F.col("low2") * percent <= F.col("high") * 100))
    tile = F.struct("cluster", "block", "block2").alias("tile")
    sides = pairs.select("cluster", F.inline(F.when(
        F.col("block") == F.col("block2"), F.array(F.struct(F.col("block").alias("b"), tile, F.lit(2).alias("side"))))
        .otherwise(F.array(F.struct(F.col("block").alias("b"), tile, F.lit(0).alias("side")),
                           F.struct(F.col("block2").alias("b"), tile, F.lit(1).alias("side"))))))
    return (placed.withColumnRenamed("block", "b").join(sides, ["cluster", "b"])
            .select("doc_id", "tile", "side"))


def links_in_tile(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets of the tile that are linked, by links that hold."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, side = [sets[i] for i in order], side[order]
    sizes = np.array([len(s) for s in sets])
    bits = min(1 << 15, max(512, 1 << int(2 * sizes.max()).bit_length()))
    maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
    for row, s in zip(maps, sets, strict=True):
        flags = np.zeros(bits, dtype=bool)
        flags[(s % np.uint64(bits)).astype(np.int64)] = True
        row[:] = np.packbits(flags)
    maps = maps.view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        later = np.arange(i + 1, end)
        later = later[(group[later] != group[i]) & ((side[later] == 2) | (side[later] != side[i]))]
        if not len(later):
            continue
        needed = -(-percent * (sizes[i] + sizes[later]) // (100 + percent))
        # A bit that only one set has stands for a shingle that only this set has.
        only = np.bitwise_count(maps[i] & ~maps[later]).sum(axis=1, dtype=np.int64)
        theirs = np.bitwise_count(~maps[i] & maps[later]).sum(axis=1, dtype=np.int64)
        possible = np.minimum(sizes[i] - only, sizes[later] - theirs) >= needed
        for j, least in zip(later[possible], needed[possible], strict=True):
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            if (sets[j][np.minimum(at, sizes[j] - 1)] == sets[i]).sum() >= least:
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return links


def duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents link when 100 * |intersection| >= percent * |union| of their sets
    of ``width``-word shingles; words are what blanks separate, with A-Z in
    lower case, and a text of fewer words is one shingle. ``component_id`` is
    the smallest doc_id that links lead to. A null, empty or blank text has no
    shingles and links with nothing. Repeated rows stay; other columns are not
    read.
    """
    shared_dir(docs.sparkSession)
    with shuffles_released(docs.sparkSession):
        return linked_groups(docs, width, percent)


def linked_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    rows = set_table(docs, width).checkpoint()
    sets = (rows.filter("n_shingles > 0").groupBy("set_id", "check", "n_shingles")
            .agg(F.min("doc_id").alias("first_id")))
    common = common_shingles(docs, width, rows.count())
    clusters = connected_components(meeting_sets(docs, width, percent, common)).withColumnRenamed("node", "set_id")
    members = sets.join(clusters, "set_id").select(
        F.col("first_id").alias("doc_id"), F.col("component").alias("cluster"), "n_shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).combine_chunks()
        found = [s for chunk in table["text"].chunks for s in shingle_sets(chunk, width)]
        ids = table["doc_id"].to_numpy()
        pairs = np.array(links_in_tile(found, table["side"].to_numpy(), percent), dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], names=["a", "b"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(tiles(members, percent), "doc_id")
    links = texts.groupBy("tile").applyInArrow(run, "a bigint, b bigint")
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    named = sets.join(groups, "first_id", "left").select(
        "set_id", "check", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return rows.join(named, ["set_id", "check", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more on three-word shingles."""
    return duplicate_groups(spark.read.parquet(table_path(folder, "documents")), width=3, percent=90)

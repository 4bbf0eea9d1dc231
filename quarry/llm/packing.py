"""Pack documents into token sequences of a fixed length, with next to no padding.

Only lengths matter for packing, and there are at most as many different
lengths as a sequence has tokens. So the corpus is reduced to a count per
length, combinations of lengths that fill a sequence exactly are found on
those counts, and the documents are then dealt to the places by their rank
within their length. The plan stays small whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import Encoder, read_definition
from quarry.operators.series import group_position
from quarry.session import shared_dir, table_path

CAPACITY = 2048
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = f"{PIECES}, sequence_id bigint, offset bigint"


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    The first piece of a cut document takes the remainder, all others are
    full. A null or empty text is just its end token.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(definition), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column(1)):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(k, p, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for p, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                 *(pa.array(table[:, c]) for c in (2, 3, 4))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(run, PIECES)


def exact_fill(counts: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first; None if there are none."""
    if counts[gap]:
        return [gap]

    def pair(total: int, most: int) -> list[int] | None:
        large = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        found = np.flatnonzero((counts[large] > 0) & (counts[total - large] > (large * 2 == total)))
        return [int(large[found[0]]), total - int(large[found[0]])] if len(found) else None

    if found := pair(gap, gap):
        return found
    for most in range(gap - 2, (gap - 1) // 3, -1):
        if counts[most]:
            counts[most] -= 1
            rest = pair(gap - most, most)
            counts[most] += 1
            if rest:
                return [most, *rest]
    return None


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """(count of each length in a sequence, number of such sequences) for the whole corpus.

    Each sequence starts with the longest piece left. Its gap is closed
    exactly by one, two or three pieces if their lengths are available;
    otherwise the longest piece that fits goes in and the rest of the gap is
    tried again. A combination is used as often as the counts allow.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in lengths.items():
        counts[length] = n
    plan = []
    while counts.any():
        left, gap, parts = counts.copy(), capacity, []
        while gap:
            chosen = exact_fill(left, gap) if parts else None
            if not chosen:
                fits = np.flatnonzero(left[:gap + 1])
                if not len(fits):
                    break
                chosen = [int(fits[-1])]
            for length in chosen:
                left[length] -= 1
                gap -= length
            parts += chosen
        need = Counter(parts)
        times = min(int(counts[length]) // n for length, n in need.items())
        for length, n in need.items():
            counts[length] -= n * times
        plan.append((need, times))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and an offset there; offsets of a sequence have no gaps.

    Needs columns doc_id, piece and length (1 to ``capacity``); repeated rows
    are separate pieces. The lengths' counts (at most ``capacity`` rows) and
    the plan made from them are the only data on the driver.
    """
    shared_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()  # the encoding runs once
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    blocks, used, sequence = [], Counter(), 0
    for need, times in plan_sequences(lengths, capacity):
        offset = 0
        for length, n in need.items():
            blocks.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    blocks.sort()
    table = np.array(blocks, dtype=np.int64).reshape(-1, 5)
    names = [f.name for f in pieces.schema.fields]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            _, first, n, base, offset = table[np.searchsorted(begins, (length << 48) + rank, side="right") - 1].T
            turn, place = np.divmod(rank - first, n)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(base + turn), pa.array(offset + place * length)],
                names=[*names, "sequence_id", "offset"])

    ranked = group_position(pieces, ["length"], ["doc_id", "piece"], "_rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place in the packed sequences.

    Null and empty texts are packed as their end token alone, repeated
    documents are packed as often as they occur, and an empty table gives an
    empty result. Columns other than doc_id and text are not read.
    """
    return pack_pieces(token_pieces(docs, definition, capacity, end_id), capacity)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")), read_definition())

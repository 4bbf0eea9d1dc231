"""Fingerprints of documents that don't depend on paragraph order and can be updated.

Each line of a text is hashed to a wide vector, and the vectors are summed
modulo a power of two. So texts with the same lines in any order have the same
fingerprint, and a line is inserted or deleted by adding or subtracting its
vector. The first lanes hash the line as a whole and settle equality. The
others count hashed word triples with random signs: the angle between two such
vectors tells how much the texts share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import wordhash

#: 64-bit lanes that identify, one of which counts line breaks; 32-bit lanes that compare.
IDENTITY, LIKENESS = 8, 256
SHINGLE = 3


def line_classes() -> np.ndarray:
    table = np.ones(256, dtype=np.uint8)
    table[10] = 0
    return table


def vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Summed vectors of each text: (n, IDENTITY) modulo 2**64 and (n, LIKENESS) modulo 2**32."""
    data, offsets = wordhash.text_bytes(column)
    identity = np.zeros((len(column), IDENTITY), dtype=np.uint64)
    likeness = np.zeros((len(column), LIKENESS), dtype=np.int32)
    for low, high in wordhash.slices(offsets):
        part, at = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        text, lines, starts, _ = wordhash.hash_words(part, at, line_classes())
        edges = wordhash.bounds(text, high - low)
        for lane in range(1, IDENTITY):
            sums = np.concatenate(([np.uint64(0)], np.cumsum(wordhash.mix(lines + np.uint64(lane)))))
            identity[low:high, lane] = sums[edges[1:]] - sums[edges[:-1]]
        breaks = np.concatenate(([0], np.cumsum(part == 10)))
        identity[low:high, 0] = breaks[at[1:]] - breaks[at[:-1]]
        _, words, begins, _ = wordhash.hash_words(part, at, wordhash.blank_classes())
        line, shingles = wordhash.hash_shingles(np.searchsorted(starts, begins, side="right") - 1, words, SHINGLE)
        lanes = text[line] * LIKENESS + (shingles % np.uint64(LIKENESS)).astype(np.int64)
        signs = np.where(shingles >> np.uint64(63), 1, -1)
        sums = np.bincount(lanes, weights=signs, minlength=(high - low) * LIKENESS).astype(np.int64)
        likeness[low:high] = sums.astype(np.int32).reshape(-1, LIKENESS)
    return identity, likeness


def pack(identity: np.ndarray, likeness: np.ndarray) -> list[str]:
    """Vectors as base64 text."""
    rows = np.concatenate((identity.view(np.uint8), likeness.view(np.uint8)), axis=1)
    return [base64.b64encode(row).decode() for row in rows]


def unpack(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """The two vectors of one fingerprint."""
    data = base64.b64decode(fingerprint)
    return np.frombuffer(data[:8 * IDENTITY], np.uint64), np.frombuffer(data[8 * IDENTITY:], np.int32)


def update(fingerprint: str, inserted: Sequence[str] = (), deleted: Sequence[str] = ()) -> str:
    """The fingerprint after lines were inserted in or deleted from a text that keeps one line at least."""
    identity, likeness = (x.copy() for x in unpack(fingerprint))
    for lines, sign in ((inserted, 1), (deleted, -1)):
        if lines:
            more, counts = vectors(pa.array(lines, type=pa.string()))
            more[:, 0] = 1
            identity += np.uint64(sign % (1 << 64)) * more.sum(axis=0, dtype=np.uint64)
            likeness += np.int32(sign) * counts.sum(axis=0, dtype=np.int32)
    return pack(identity[None], likeness[None])[0]


def alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Likeness of paired vectors from 0 to 1: the cosine of their shared word triples, 1 for equal texts."""
    x, y = a[1].astype(np.float64), b[1].astype(np.float64)
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.divide((x * y).sum(axis=1), size, out=np.zeros(len(x)), where=size > 0)
    return np.where((a[0] == b[0]).all(axis=1), 1.0, np.clip(cosine, 0, 1))


def add_fingerprints(df: DataFrame, texts: dict[str, str], compare: dict[str, tuple[str, str]] | None = None,
                     keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, then fingerprints of text columns and likenesses of pairs of them.

    ``texts`` maps each text column to the name of its fingerprint column, and
    ``compare`` maps each new likeness column to two text columns. A null text
    counts as empty. An empty text is like another empty one and unlike all
    others. Every row gives a row; other columns are dropped.
    """
    compare = compare or {}
    columns = list(dict.fromkeys([*texts, *(c for pair in compare.values() for c in pair)]))
    kept = df.select(*[F.col(c) for c in keep])
    names = [*keep, *texts.values(), *compare]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c: vectors(batch.column(len(keep) + i)) for i, c in enumerate(columns)}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *(pa.array(pack(*found[c]), type=pa.string()) for c in texts),
                 *(pa.array(alike(found[a], found[b])) for a, b in compare.values())], names=names)

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields]
    schema += [f"`{name}` string" for name in texts.values()] + [f"`{name}` double" for name in compare]
    return df.select(*keep, *[F.col(c).alias(f"_text{i}") for i, c in enumerate(columns)]).mapInArrow(
        run, ", ".join(schema))

"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Both token rows of a text are read side by side by their byte lengths. Where a
token of each ends at the same byte, the two are linked and the text is cut;
between two cuts lies a group of tokens that only match as a whole. All texts
of a batch are read at once: one array holds every text's two places, and each
step moves them all.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import Encoder, read_definition
from quarry.session import new_run_dir, table_path

#: White space as the byte-level split pattern sees it, without and with the plain space.
_BREAKS = r"\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANKS = f" {_BREAKS}"
#: A text in parts that each begin at a space after something else and aren't blank, unless the text is. No token of
#: either tokenizer goes across.
UNITS = re.compile(rf"[{_BLANKS}]*[^{_BLANKS}]+(?:[{_BREAKS}][{_BLANKS}]*[^{_BLANKS}]*)*(?: [{_BLANKS}]*\Z)?"
                   rf"|[{_BLANKS}]+")
#: Parts of a text that are read as one row of tokens.
UNITS_A_ROW = 128
#: So many parts, and as many older ones, are remembered with their ids, if they are no longer than this.
MOST_REMEMBERED, LONGEST_REMEMBERED = 1 << 16, 64
#: Tokens of the first tokenizer that are aligned at once, unless one text has more.
BATCH_IDS = 1 << 19
#: Rows of aligned tokens that are counted or measured at once.
ROWS_AT_ONCE = 1 << 10

ALIGNED = ("doc_id bigint, text_no bigint, part int, a_ids array<int>, a_last array<boolean>, b_ids array<int>, "
           "b_last array<boolean>, groups_sha256 string")
MEASURED = "doc_id bigint, text_no bigint, n_a bigint, n_b bigint, n_groups bigint, n_best bigint, count_sum bigint"


def read_pieces(path: str | None = None) -> bytes:
    """A sentencepiece model; the default is piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class TokenPair:
    """Both tokenizers, and the bytes that their tokens stand for."""

    def __init__(self, definition: str, model: bytes):
        self.first = Encoder(definition)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("\u2581" in piece.lstrip("\u2581") for piece in pieces):
            raise ValueError("a piece goes on after a space, so texts can't be encoded in parts")
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i)
                       else piece.replace("\u2581", " ").encode() for i, piece in enumerate(pieces)]
        self.a_sizes = self.first.sizes
        self.b_sizes = np.array([len(piece) for piece in self.pieces], dtype=np.int64)
        #: Ids of parts that were met lately, and of those met before them.
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.older: dict[str, tuple[bytes, bytes]] = {}

    def encode(self, units: list[str]) -> dict[str, tuple[bytes, bytes]] | None:
        """Ids of different parts of a text by both tokenizers, as little-endian 32-bit numbers; none if one isn't kept.

        The parts are encoded as one text, and the ids dealt back by their byte lengths.
        """
        found: dict[str, tuple[bytes, bytes]] = {}
        # Other scripts take a slower way, so they don't go together with the common ones.
        split: tuple[list[str], list[str]] = ([], [])
        for unit in units:
            split[unit.isascii() or self.first.common.fullmatch(unit) is not None].append(unit)
        for some in filter(None, split):
            text = "".join(some)
            b = self.second.encode(text[1:])  # which puts a space in front itself
            if b"".join(map(self.pieces.__getitem__, b)) != text.encode():
                return None
            ends = np.cumsum([len(unit.encode()) for unit in some])
            sides = []
            for ids, sizes in ((self.first.encode(text), self.a_sizes), (bytes(array("I", b)), self.b_sizes)):
                cuts = 4 * np.searchsorted(np.cumsum(sizes[np.frombuffer(ids, dtype="<u4")]), ends) + 4
                sides.append([ids[start:end] for start, end in pairwise([0, *cuts.tolist()])])
            found |= zip(some, zip(*sides))
        return found

    def rows(self, text: str | None) -> list[tuple[bytes, bytes]]:
        """Ids by both tokenizers of a space and the text, in rows that begin and end at the same byte.

        Empty if the text is null, empty or not kept by the tokenizers.
        """
        units = UNITS.findall(f" {text}") if text else []
        # In their order, as only the last part of a text can end in a blank.
        new = [unit for unit in dict.fromkeys(units) if unit not in self.known]
        self.known |= {unit: self.older[unit] for unit in new if unit in self.older}
        new = [unit for unit in new if unit not in self.known]
        found = self.encode(new)
        if found is None:  # not remembered, so it is found again
            return []
        self.known |= found
        ids = list(map(self.known.__getitem__, units))
        for unit in new:
            if len(unit) > LONGEST_REMEMBERED:
                del self.known[unit]
        if len(self.known) > MOST_REMEMBERED:
            self.known, self.older = {}, self.known
        return [tuple(map(b"".join, zip(*ids[i:i + UNITS_A_ROW]))) for i in range(0, len(ids), UNITS_A_ROW)]


def last_in_groups(a_sizes: np.ndarray, a_edges: np.ndarray, b_sizes: np.ndarray,
                   b_edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each token of either side ends at the same byte as one of the other side.

    Row k holds the tokens from edges[k] to edges[k + 1] of each side, with
    byte sizes of the same total above 0. Every step moves the side that is
    behind in each row, or both where they meet, and drops rows at their end.
    """
    a_last, b_last = np.zeros(len(a_sizes), dtype=bool), np.zeros(len(b_sizes), dtype=bool)
    a, stop, b = a_edges[:-1].copy(), a_edges[1:], b_edges[:-1].copy()
    ahead = a_sizes[a] - b_sizes[b]  # how many bytes the token of a ends after that of b
    while len(a):
        meet = ahead == 0
        a_last[a[meet]] = b_last[b[meet]] = True
        move_a, move_b = ahead <= 0, ahead >= 0
        a += move_a
        b += move_b
        going = a < stop
        if not going.all():
            a, stop, b, ahead, move_a, move_b = (x[going] for x in (a, stop, b, ahead, move_a, move_b))
        ahead += a_sizes[a] * move_a - b_sizes[b] * move_b
    return a_last, b_last


@dataclass
class Side:
    """One tokenizer's ids in a batch, which of them are the last of their group, and where each row begins."""

    ids: np.ndarray
    last: np.ndarray
    edges: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, name: str) -> Side:
        ids, last = batch.column(f"{name}_ids"), batch.column(f"{name}_last")
        return cls(ids.flatten().to_numpy(), last.flatten().to_numpy(zero_copy_only=False),
                   np.cumsum([0, *ids.value_lengths().to_numpy()]))

    def linked(self) -> np.ndarray:
        return self.ids[self.last].astype(np.int64)

    def columns(self) -> list[pa.Array]:
        edges = pa.array(self.edges.astype(np.int32))
        return [pa.ListArray.from_arrays(edges, pa.array(x)) for x in (self.ids, self.last)]


def group_texts(a: Side, b: Side, texts: np.ndarray) -> Iterator[str]:
    """The groups of each text as "a1,a2|b1;a3|b2,b3"; text k has the rows from texts[k] to texts[k + 1]."""
    marked = np.empty(len(a.ids) + len(b.ids), dtype=object)
    for side, other, marks in ((a, b, ",|"), (b, a, ",;")):
        # A group's tokens of the first side come before those of the second.
        starts = np.concatenate(([0], np.flatnonzero(other.last) + 1))
        places = np.arange(len(side.ids)) + starts[np.cumsum(side.last) - side.last + (side is b)]
        ids, which = np.unique(side.ids * 2 + side.last, return_inverse=True)
        marked[places] = np.array([f"{i // 2}{marks[i % 2]}" for i in ids.tolist()], dtype=object)[which]
    for start, end in pairwise((a.edges + b.edges)[texts].tolist()):
        yield "".join(marked[start:end])[:-1]


def align_texts(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Token ids of every whole text by both tokenizers, and which tokens are the last of their group.

    The texts are encoded with a space in front and without special tokens. A
    text has one row per part of some hundred tokens: ``text_no`` is its own
    number, ``part`` counts from 0. The k-th token marked in ``a_last`` and the
    k-th in ``b_last`` end at the same byte. Part 0 also has a digest of the
    text's groups, written as "a1,a2|b1;a3|b2,b3", or an empty one.

    Null and empty texts have one part without tokens, and so have texts whose
    tokens don't stand for exactly their bytes. Repeated documents are separate
    texts, an empty table gives no rows, and other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(definition, model)

        def aligned(keys: pa.RecordBatch, texts: list[list[tuple[bytes, bytes]]]) -> pa.RecordBatch:
            parts = [max(len(rows), 1) for rows in texts]
            edges = np.cumsum([0, *parts])
            # A text without tokens has a row without tokens, which takes no part in the alignment.
            sides = [[row[side] for rows in texts for row in rows or [(b"", b"")]] for side in (0, 1)]
            (a, a_edges), (b, b_edges) = [(np.frombuffer(b"".join(rows), dtype="<i4"),
                                           np.cumsum([0, *(len(row) // 4 for row in rows)])) for rows in sides]
            a_last, b_last = last_in_groups(pair.a_sizes[a], np.unique(a_edges), pair.b_sizes[b], np.unique(b_edges))
            a, b = Side(a, a_last, a_edges), Side(b, b_last, b_edges)
            digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in group_texts(a, b, edges)]
            text = np.repeat(np.arange(len(texts)), parts)
            part = np.arange(len(text)) - edges[text]
            return pa.RecordBatch.from_arrays(
                [*(column.take(pa.array(text)) for column in keys.columns[:2]), pa.array(part.astype(np.int32)),
                 *a.columns(), *b.columns(),
                 pa.array([None if p else digests[t] for t, p in zip(text, part)], type=pa.string())],
                names=["doc_id", "text_no", "part", "a_ids", "a_last", "b_ids", "b_last", "groups_sha256"])

        for batch in batches:
            first, held, texts = 0, 0, []
            for k, text in enumerate(batch.column(2), 1):
                texts.append(pair.rows(text.as_py()))
                held += sum(len(a) // 4 for a, _ in texts[-1])
                if held >= BATCH_IDS or k == len(batch):
                    yield aligned(batch.slice(first, len(texts)), texts)
                    first, held, texts = k, 0, []

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.monotonically_increasing_id().alias("text_no"),
                       F.col(text_col).alias("text")).mapInArrow(run, ALIGNED)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, since a row of tokens takes several times its size while it is measured."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each pair of ids, as a_id, b_id, links.

    The table is bounded by the vocabularies, not by the texts: of two linked
    tokens one ends with the whole of the other, so a token has no more partners
    that are shorter than it has bytes (twice that with byte tokens).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            a, b = Side.read(batch, "a"), Side.read(batch, "b")
            codes, counts = np.unique(a.linked() << 32 | b.linked(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((codes >> 32).astype(np.int32)),
                                              pa.array((codes & 0xFFFFFFFF).astype(np.int32)), pa.array(counts)],
                                             names=["a_id", "b_id", "links"])

    found = aligned.select("a_ids", "a_last", "b_ids", "b_last").mapInArrow(run, "a_id int, b_id int, links bigint")
    return found.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def measure_alignments(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per text, how many tokens, groups and links it has, and how its links compare with those of all texts.

    ``n_best`` counts the links whose pair is the most frequent one of its
    second id, ties included; ``count_sum`` adds up the pairs' counts. These
    (see ``link_counts``) are sent to all tasks.
    """
    table = counts.toPandas()
    codes = (table["a_id"].to_numpy(np.int64) << 32) | table["b_id"].to_numpy(np.int64)
    order = np.argsort(codes)
    codes, links = codes[order], table["links"].to_numpy(np.int64)[order]
    most = np.zeros(int(table["b_id"].max() if len(table) else 0) + 1, dtype=np.int64)
    np.maximum.at(most, codes & 0xFFFFFFFF, links)
    shared = aligned.sparkSession.sparkContext.broadcast((codes, links, most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, links, most = shared.value
        for batch in in_slices(batches):
            a, b = Side.read(batch, "a"), Side.read(batch, "b")
            groups = np.concatenate(([0], np.cumsum(a.last)))[a.edges]
            second = b.linked()
            count = links[np.searchsorted(codes, a.linked() << 32 | second)]
            per_row = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[groups])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_no"), *(pa.array(x.astype(np.int64)) for x in (
                    np.diff(a.edges), np.diff(b.edges), np.diff(groups), per_row(count == most[second]),
                    per_row(count))), batch.column("groups_sha256")],
                names=["doc_id", "text_no", "n_a", "n_b", "n_groups", "n_best", "count_sum", "groups_sha256"])

    rows = aligned.drop("part").mapInArrow(run, f"{MEASURED}, groups_sha256 string")
    return rows.groupBy("doc_id", "text_no").agg(
        *(F.sum(x).alias(x) for x in ("n_a", "n_b", "n_groups")), F.sum("n_groups").alias("n_links"),
        *(F.sum(x).alias(x) for x in ("n_best", "count_sum")), F.max("groups_sha256").alias("groups_sha256"),
    ).drop("text_no")


def corpus_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a piece tokenizer on all documents; the aligned texts are written once."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    path = f"{new_run_dir(spark, 'alignment')}/aligned"
    align_texts(docs, read_definition(), read_pieces()).write.parquet(path)
    aligned = spark.read.schema(ALIGNED).parquet(path)
    return measure_alignments(aligned, link_counts(aligned))

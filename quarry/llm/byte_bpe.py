"""Byte-level BPE from a table of ranks, found by matching whole tokens instead of replaying merges.

A row of tokens is what the merges produce exactly if every two neighbours
could stand side by side, that is, if no merge would ever have joined them
across their border. So a piece of text is read from the left with the longest
token that matches; where it doesn't fit its neighbour, or leads nowhere, a
shorter one is tried. Each border is ruled out once at most, which keeps the
work in proportion to the length, also for a piece without any break.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import PATTERN
from quarry.session import table_path

#: Longer pieces are not remembered, and no more than so many are.
LONGEST_REMEMBERED = 64
MOST_REMEMBERED = 1 << 20
#: Token ids in one Arrow batch of results, unless one text has more.
BATCH_IDS = 1 << 22


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to rank; the default file is byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_parts(piece: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """The parts of a piece after all merges of a rank under ``below``, lowest first, leftmost among equals."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= below:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Vocabulary:
    """The tables that encoding needs; built once and sent to the tasks.

    ``left`` and ``right`` are the two tokens whose merge makes a token, or -1
    for single bytes; ``shorter`` is the longest other token that it starts
    with. Tokens that no merge can make match whole pieces only.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if missing := {bytes([b]) for b in range(256)} - ranks.keys():
            raise ValueError(f"{len(missing)} bytes have no token")
        self.ranks = ranks
        size = max(ranks.values()) + 1
        self.tokens = [b""] * size
        self.left, self.right, self.shorter = [-1] * size, [-1] * size, [-1] * size
        made = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            self.tokens[rank] = token
            if len(token) > 1:
                parts = merge_parts(token, ranks, rank)
                if len(parts) != 2:
                    continue
                self.left[rank], self.right[rank] = (ranks[part] for part in parts)
            made[token] = rank
        for token, rank in made.items():
            starts = (made.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((s for s in starts if s is not None), -1)
        self.made = made
        self.stand_ins = stand_ins()


def stand_ins() -> dict[int, str]:
    """Characters that the two splitting libraries class differently, to one that both class as ``tiktoken`` does.

    They follow different versions of Unicode, in which some characters are not yet letters or numbers.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}

    def members(pattern: str) -> tuple[set[str], set[str]]:
        found = tiktoken.Encoding("characters", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        return set(bytes(found.encode_ordinary(every)).decode()), set(regex.findall(pattern, every))

    (letters, own_letters), (numbers, own_numbers) = members(r"\p{L}"), members(r"\p{N}")
    return {ord(c): "a" if c in letters else "1" if c in numbers else "\x01"
            for c in (letters ^ own_letters) | (numbers ^ own_numbers)}


class Matcher(dict):
    """Encodes texts; as a dict, it remembers the ids of short pieces, as little-endian 32-bit numbers."""

    def __init__(self, words: Vocabulary, pattern: str = PATTERN):
        super().__init__()
        self.words = words
        self.split = regex.compile(pattern)
        self.common = regex.compile(r"[\x00-\u024f]*")
        self.pairs: dict[tuple[int, int], bool] = {}
        # Bytes as the characters of the same number, since the automaton takes text.
        self.automaton = ahocorasick.Automaton()
        for token, rank in words.made.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()

    def compatible(self, a: int, b: int) -> bool:
        """Whether the merges leave tokens a and b side by side.

        Goes back in time through the tokens that stood at both sides of the
        border. They were joined if their merge ranks before the one that
        replaced them; among equal ranks the leftmost merge comes first.
        """
        w, until = self.words, len(self.words.tokens)
        while w.ranks.get(w.tokens[a] + w.tokens[b], until) >= until:
            if a > b and w.right[a] >= 0:
                until, a = a, w.right[a]
            elif w.left[b] >= 0:
                until, b = b + 1, w.left[b]
            else:
                return True
        return False

    def match(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        if (whole := self.words.ranks.get(piece)) is not None:
            return [whole]
        longest = [0] * len(piece)
        for end, (before, rank) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - before] = rank  # matches end ever later, so the longest stays
        tokens, shorter, pairs = self.words.tokens, self.words.shorter, self.pairs
        dead = bytearray(len(piece) + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while True:
            end = at + len(tokens[token])
            fits = not dead[end]
            if fits and ids:
                pair = ids[-1], token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= MOST_REMEMBERED:
                        pairs.clear()
                    fits = pairs[pair] = self.compatible(*pair)
            if fits:
                ids.append(token)
                if end == len(piece):
                    return ids
                at, token = end, longest[end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:  # nothing starts here, so the token before must be another
                dead[at] = 1
                token = ids.pop()
                at -= len(tokens[token])

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.match(piece.encode()), dtype="<i4").tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def pieces(self, text: str) -> Iterable[str]:
        """The matches of the split pattern, with characters classed as ``tiktoken`` does."""
        if self.common.fullmatch(text) or (classed := text.translate(self.words.stand_ins)) == text:
            return self.split.findall(text)
        return (text[m.start():m.end()] for m in self.split.finditer(classed))

    def encode(self, text: str) -> bytes:
        """All token ids of the text, as little-endian 32-bit numbers."""
        return b"".join(map(self.__getitem__, self.pieces(text)))


def id_lists(parts: list[bytes]) -> pa.ListArray:
    """Texts' ids, as bytes of 32-bit numbers, as a column of lists."""
    offsets = np.cumsum([0, *(len(x) // 4 for x in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id and ids (array<int>) of every whole text, as merging by rank gives them; control strings are plain text.

    A null or empty text has an empty list. Repeated documents give repeated
    rows, an empty table gives no rows, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(shared.value)
        for batch in batches:
            first, held, parts = 0, 0, []
            for k, text in enumerate(batch.column(1), 1):
                parts.append(matcher.encode(text.as_py() or ""))
                held += len(parts[-1]) // 4
                if held >= BATCH_IDS or k == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(parts)), id_lists(parts)], names=["doc_id", "ids"])
                    first, held, parts = k, 0, []

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; a null list has none, an unknown id is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(shared.value.__getitem__, ids.values.to_numpy())) if ids.is_valid else b""
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, type=pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, f"{columns_of(encoded)}, decoded binary")


def columns_of(df: DataFrame) -> str:
    """The columns and types of a table, as Spark reads them in a schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; both sides as digests, to compare them with another tokenizer's."""
    vocabulary = Vocabulary(read_ranks())
    decoded = decode_ids(encode_texts(spark.read.parquet(table_path(folder, "documents")), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Score texts with a probabilistic suffix tree over words.

The tree's nodes are the contexts of one or two words whose next-word
distribution differs enough from that of the shorter context. Each word is
scored in the longest context that the tree holds, smoothed with the shorter
ones down to the plain word frequencies.

A string of words joins the tree from LEAST_COUNT occurrences on, however large
the corpus is, so the tree grows with it and stays in a table. The log
probability of a text is a sum with one term for each string in it: what the
string's last word gains over the shorter context, and what the string leaves
to shorter contexts when it is one itself. Texts are therefore scored by
joining their strings to the table. Only the common strings, which are few by
definition, are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import wordhash
from quarry.llm.language import held_out
from quarry.session import shared_dir, shuffles_released, table_path

#: Least count of a string of words that the tree holds.
LEAST_COUNT = 5
#: Share of all tokens from which a string is common. At most 1/COMMON strings of each length are.
COMMON = 1e-5
#: Most symbols in a string: a context of two and the word after it.
LONGEST = 3
#: Bits of the filters that spare most rare strings a shuffle; a power of two, 32 MB.
FILTER_BITS = 1 << 28
#: A context stays if its count times its divergence (in nats) from the shorter context is more than this.
DIVERGENCE = 10.0
#: Taken off each count of a continuation and given to the shorter context.
DISCOUNT = 0.75
#: Strings that a task counts together before it passes them on.
HELD_STRINGS = 1 << 21
#: Parts, by hash, in which rare strings are looked up one after the other, to keep shuffles small; a power of two.
ROUNDS = 2
#: Stands for the end of a text.
END = np.uint64(0x656E64)


def token_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, text number, hash) of all words and one end per text, in slices."""
    data, offsets = wordhash.text_bytes(column)
    for low, high in wordhash.slices(offsets):
        text, words, _, _ = wordhash.hash_words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low],
                                                wordhash.blank_classes(), wordhash.lower_table())
        ends = wordhash.bounds(text, high - low)[1:]
        yield low, high, np.insert(text, ends, np.arange(high - low)), np.insert(words, ends, END)


def counted(values: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    found, n = np.unique(np.concatenate(values), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=names)


def word_counts(docs: DataFrame) -> DataFrame:
    """word (its hash) and n over all tokens of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield counted([words for *_, words in token_hashes(batch.column(0))], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted table, -1 if absent."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def turn(length: int) -> int:
    """Bits by which the first part of a string is rotated; one number for all lengths would cancel the middle word."""
    return 5 * length


def longer(text: np.ndarray, strings: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text number, hash, first part, last part) of the strings one symbol longer than these of ``length``.

    The parts are the strings without the last and without the first symbol.
    """
    together = text[1:] == text[:-1]
    before, last = strings[:-1][together], strings[1:][together]
    up, down = np.uint64(turn(length)), np.uint64(64 - turn(length))
    return text[1:][together], (before << up | before >> down) ^ last, before, last


def string_filter(strings: DataFrame) -> np.ndarray:
    """A bit for each hash in the column ``string``, in words of 64 bits."""
    bit = F.col("string").bitwiseAND(F.lit(FILTER_BITS - 1))
    found = strings.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int))) as mask")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[found["at"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Whether each string's bit is set: true for all strings in the filter and few others."""
    return bits[(strings % np.uint64(FILTER_BITS) >> np.uint64(6)).astype(np.int64)] >> (
        strings & np.uint64(63)) & np.uint64(1) == 1


def string_counts(docs: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """before, last (the parts) and n of the strings one symbol longer than ``shorter`` that occur LEAST_COUNT times.

    Both parts of such a string occur as often, so they are in ``shorter``.
    """
    bits = string_filter(shorter)

    def together(kept: list[np.ndarray]) -> pa.RecordBatch:
        strings, before, last = np.concatenate(kept, axis=1)
        _, at, n = np.unique(strings, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(before[at].view(np.int64)), pa.array(last[at].view(np.int64)), pa.array(n)],
            names=["before", "last", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, held = [], 0
        for batch in batches:
            for _, _, text, strings in token_hashes(batch.column(0)):
                for k in range(1, length + 1):
                    text, strings, before, last = longer(text, strings, k)
                both = passes(bits, before)
                both[both] = passes(bits, last[both])
                kept.append(np.stack((strings[both], before[both], last[both])))
                held += kept[-1].shape[1]
                if held >= HELD_STRINGS:
                    yield together(kept)
                    kept, held = [], 0
        if kept:
            yield together(kept)

    return (docs.select("text").mapInArrow(run, "before bigint, last bigint, n bigint")
            .groupBy("before", "last").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT))


def grow(shorter: DataFrame, counts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The counted strings (string, n, chance, gain) and the contexts among ``shorter`` (before, rest).

    ``chance`` is the smoothed probability of a string's last symbol after the
    others, ``gain`` its log10 ratio to what the shorter context gives, and
    ``rest`` what a context leaves to the shorter one. A context whose
    continuations say nothing new is left out and leaves all to the shorter.
    """
    rows = (counts.join(shorter.select(F.col("string").alias("before"), F.col("n").alias("size")), "before")
            .join(shorter.select(F.col("string").alias("last"), F.col("chance").alias("expected")), "last")
            .withColumn("raw", F.col("n") / F.col("size")))
    least = F.lit(1e-12)
    left = F.greatest(1 - F.sum("raw"), least)
    left_before = F.greatest(1 - F.sum("expected"), least)
    apart = F.sum(F.col("raw") * F.log(F.col("raw") / F.col("expected"))) + left * F.log(left / left_before)
    contexts = (rows.groupBy("before").agg((F.max("size") * apart).alias("apart"),
                                           (1 - F.sum((F.col("n") - DISCOUNT) / F.col("size"))).alias("rest"))
                .filter(F.col("apart") > DIVERGENCE).select("before", "rest").checkpoint())
    passed_on = F.col("rest") * F.col("expected")
    chance = F.coalesce((F.col("n") - DISCOUNT) / F.col("size") + passed_on, "expected")
    string = F.shiftleft("before", turn(length)).bitwiseOR(
        F.shiftrightunsigned("before", 64 - turn(length))).bitwiseXOR(F.col("last"))
    strings = rows.join(contexts, "before", "left").select(
        string.alias("string"), "n", chance.alias("chance"),
        F.coalesce(F.log10(chance / passed_on), F.lit(0.0)).alias("gain"))
    return strings.checkpoint(), contexts


class Model(NamedTuple):
    #: string, n, known (1 for a single word), base and gain: what each occurrence adds to a text's sums.
    terms: DataFrame
    tokens: int
    words: int

    def chance(self, n: F.Column | int) -> F.Column | float:
        """Plain probability of a word that occurs n times; n = 0 stands for all unknown words."""
        return (n + 0.5) / (self.tokens + 0.5 * (self.words + 1))


def fit(docs: DataFrame) -> Model:
    """Count all words and the strings of two and three words, and keep the contexts that tell."""
    shared_dir(docs.sparkSession)
    with shuffles_released(docs.sparkSession):
        return grow_tree(docs)


def grow_tree(docs: DataFrame) -> Model:
    counts = word_counts(docs).checkpoint()
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = Model(counts, tokens, words)
    over_unknown = F.log10(model.chance(F.col("n")) / model.chance(0))
    singles = counts.select(F.col("word").alias("string"), "n", F.lit(1).cast("bigint").alias("known"),
                            over_unknown.alias("base"), over_unknown.alias("gain"))
    nothing = [F.lit(0).cast("bigint").alias("known"), F.lit(0.0).alias("base")]
    shorter = counts.filter(F.col("n") >= LEAST_COUNT).select(
        F.col("word").alias("string"), "n", model.chance(F.col("n")).alias("chance"))
    terms = singles.filter(F.col("n") >= LEAST_COUNT)
    for length in range(1, LONGEST):
        shorter, contexts = grow(shorter, string_counts(docs, shorter, length).checkpoint(), length)
        terms = terms.union(shorter.filter("gain != 0").select("string", "n", *nothing, "gain")).union(
            contexts.select(F.col("before").alias("string"), F.lit(0).cast("bigint"), *nothing, F.log10("rest")))
    terms = terms.groupBy("string").agg(F.max("n").alias("n"), *[F.sum(c).alias(c) for c in ("known", "base", "gain")])
    return model._replace(terms=terms.checkpoint().union(singles.filter(F.col("n") < LEAST_COUNT)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: n_tokens, n_known, base_score (plain word frequencies) and score (the tree).

    Scores are log10 probabilities of the whole text and its end. A null text
    counts as empty. Repeated rows with one doc_id are not told apart, so
    doc_id must be unique. Other columns are not read.
    """
    is_common = F.col("n") >= max(LEAST_COUNT, COMMON * model.tokens)
    table = model.terms.filter(is_common).toArrow()
    hashes = table["string"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    common, terms = hashes[order], [table[c].to_numpy()[order] for c in ("known", "base", "gain")]
    rare = model.terms.filter(~is_common)
    bits = string_filter(rare.filter("known = 0"))
    unknown = float(np.log10(model.chance(0)))

    def strings_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        for low, high, text, strings in token_hashes(batch.column(1)):
            for length in range(1, LONGEST + 1):
                yield low, high, length, text, strings, find(common, strings)
                text, strings, *_ = longer(text, strings, length)

    def of_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sums = np.zeros(len(batch), dtype=np.int64), np.zeros((3, len(batch)))
            for low, high, length, text, _, found in strings_of(batch):
                if length == 1:
                    tokens[low:high] = np.bincount(text, minlength=high - low)
                text, found = text[found >= 0], found[found >= 0]
                for row, values in zip(sums, terms, strict=True):
                    row[low:high] += np.bincount(text, values[found], high - low)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens), pa.array(sums[0].astype(np.int64)),
                 *(pa.array(x + unknown * tokens) for x in sums[1:])],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    def others(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, length, text, strings, found in strings_of(batch):
                keep = (found < 0) & (strings & np.uint64(ROUNDS - 1) == part)
                if length > 1:
                    keep[keep] = passes(bits, strings[keep])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(low + text[keep])), pa.array(strings[keep].view(np.int64))],
                    names=["doc_id", "string"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sums = texts.mapInArrow(of_common,
                            "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    columns = ["n_tokens", "n_known", "base_score", "score"]
    with shuffles_released(docs.sparkSession):
        for part in range(ROUNDS):
            # Strings in this join are rare by definition, so no key is hot.
            found = texts.mapInArrow(lambda rows, part=part: others(rows, part), "doc_id bigint, string bigint").join(
                rare.filter(F.col("string").bitwiseAND(F.lit(ROUNDS - 1)) == part), "string")
            sums = sums.union(found.groupBy("doc_id").agg(
                F.lit(0).cast("bigint").alias("n_tokens"), F.sum("known").alias("n_known"),
                F.sum("base").alias("base_score"), F.sum("gain").alias("score")).checkpoint())
    return sums.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in columns])


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the tree; a fifth of them is held out from learning."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = fit(docs.filter(~held_out(5)))
    return score(docs, model).select(
        "doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")

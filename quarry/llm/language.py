"""Language identification with a string kernel.

Two texts are as similar as the byte n-grams (one to three bytes) that occur
in both, each counted once, relative to the numbers in each. One-versus-rest
kernel ridge regression learns the languages from labelled documents. Its
kernel matrix is approximated from landmark documents (Nyström), and since the
kernel is a product of presence vectors, the landmarks and their coefficients
fold into one matrix with a column per language. Scoring a batch of documents
is then one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import wordhash
from quarry.session import table_path

#: Buckets for n-grams of one, two and three bytes.
BUCKETS = (256, 1 << 13, 1 << 15)
#: Most documents of one language that are learned from, and most landmarks among them.
ROWS_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 500, 50
RIDGE = 1e-2
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    #: One row per bucket, one column per language.
    weights: np.ndarray


def presence(column: pa.Array, most: int = 128) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first text, end text, 0/1 matrix of texts by buckets) for slices of the batch."""
    data, offsets = wordhash.text_bytes(column)
    fold = wordhash.lower_table()
    for first, end in wordhash.slices(offsets):
        for low in range(first, end, most):
            high = min(end, low + most)
            part = fold[data[offsets[low]:offsets[high]]].astype(np.uint32)
            at = np.repeat(np.arange(high - low), np.diff(offsets[low:high + 1]))
            found = np.zeros((high - low, sum(BUCKETS)), dtype=np.uint8)
            code, base = part, 0
            for n, size in enumerate(BUCKETS):
                if n:
                    code = code[:-1] * np.uint32(257) + part[n:]
                inside = at[n:] == at[:len(at) - n]
                bucket = (code * np.uint32(2654435761) >> np.uint32(33 - size.bit_length())) if n else code
                found[at[n:][inside], base + bucket[inside].astype(np.int64)] = 1
                base += size
            yield low, high, found


def training_rows(docs: DataFrame) -> DataFrame:
    """doc_id and lang of up to ROWS_PER_LANGUAGE documents of each language, chosen by hash."""
    window = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    return (docs.select("doc_id", "lang").filter("lang is not null and doc_id is not null")
            .withColumn("_n", F.row_number().over(window)).filter(F.col("_n") <= ROWS_PER_LANGUAGE).drop("_n"))


def fit(docs: DataFrame) -> Model:
    """Learn from the documents with a non-null lang.

    The driver receives one presence vector (5 KB) for each training row.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, found in presence(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low),
                     pa.array([x.tobytes() for x in np.packbits(found, axis=1)], type=pa.binary())],
                    names=["lang", "grams"])

    chosen = F.broadcast(training_rows(docs).select("doc_id", F.col("lang").alias("_lang")))
    rows = (docs.select("doc_id", "text").filter("text is not null").join(chosen, "doc_id").select("_lang", "text")
            .mapInArrow(pack, "lang string, grams binary").collect())
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return Model([], np.zeros((sum(BUCKETS), 0), dtype=np.float32))
    rows.sort(key=lambda r: (r["lang"], r["grams"]))
    packed = np.frombuffer(b"".join(r["grams"] for r in rows), np.uint8).reshape(len(rows), -1)

    def unit(rows: np.ndarray) -> np.ndarray:
        x = np.unpackbits(rows, axis=1, count=sum(BUCKETS)).astype(np.float32)
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    lang = np.array([r["lang"] for r in rows])
    y = np.where(lang[:, None] == np.array(languages), 1.0, -1.0)
    spread = [np.flatnonzero(lang == name) for name in languages]
    chosen = np.concatenate([i[np.linspace(0, len(i) - 1, min(len(i), LANDMARKS_PER_LANGUAGE)).astype(int)]
                             for i in spread])
    marks = unit(packed[chosen])
    # In slices, since an unpacked row is 32 times as large.
    between = np.concatenate([unit(packed[i:i + 64]) @ marks.T for i in range(0, len(packed), 64)]).astype(np.float64)
    balance = 1 / np.array([len(spread[languages.index(name)]) for name in lang])[:, None]
    system = between.T @ (balance * between) + RIDGE * between[chosen] + 1e-6 * np.eye(len(marks))
    coefficients = np.linalg.solve(system, between.T @ (balance * y)).astype(np.float32)
    return Model(languages, marks.T @ coefficients)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its whole text alone.

    A text that is null or has no letter gets ``und`` and score 0, and so does
    every text if nothing was learned. The score is 1 where the regression
    returns the value of a training document of that language, and 0.5 on the
    border. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            if model.languages:
                for low, high, found in presence(batch.column(1)):
                    values = found.astype(np.float32) @ model.weights
                    values /= np.sqrt(np.maximum(found.sum(axis=1, dtype=np.int64), 1))[:, None]
                    best[low:high], score[low:high] = values.argmax(axis=1), values.max(axis=1) / 2 + 0.5
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best[~letters], score[~letters] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], type=pa.string()), pa.array(np.clip(score, 0, 1))],
                names=["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select(F.col("doc_id").cast("bigint"), "text", letters).mapInArrow(
        run, "doc_id bigint, lang_pred string, score double")


def held_out(parts: int) -> F.Column:
    """Whether a document is kept from learning: its id's CRC-32 leaves 1 when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 1, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = predict(docs, fit(docs.filter(~held_out(3))))
    return found.select("doc_id", held_out(3).alias("held_out"), "lang_pred", "score")

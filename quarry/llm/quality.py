"""Choose documents that read like a target corpus, by importance resampling.

Two bag-of-n-grams models, one of target documents and one of all documents,
are counted in the same hashed buckets. A document's weight comes from the
ratio of its likelihoods under the two, taken per n-gram so that length has no
say. Documents are then drawn without replacement with chances in proportion
to their weights: each log weight gets Gumbel noise and the largest sums win.

The target documents count with weights that give them the corpus's mix of
languages and sources, since a text is not better for being in a language that
is frequent among them. A third of them is left out of the model and shows how
documents like the target score that the model has not seen: their median and
the spread below it set the scale of the log weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm import wordhash
from quarry.operators.ranking import global_position
from quarry.session import table_path

#: Hash buckets of the n-gram models.
BUCKETS = 10_000
#: Most labelled documents that the target model is counted on.
TARGET_ROWS = 20_000
#: N-grams that the target model is taken to have seen beforehand, spread like the raw model's.
PRIOR = 5 * BUCKETS
#: Columns whose mix in the target is made that of the corpus, where the documents have them.
MIX = ("lang", "source")
#: Log weight of the median document left out of the model, and of one at the lower 5 % of them.
MEDIAN, LOWER = 4.0, 2.0
#: Least distance between those two, in nats per n-gram, for targets that hardly differ.
LEAST_SPREAD = 0.005


def ngram_buckets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end text, text number, bucket) of all words, marks and pairs of them, in slices."""
    data, offsets = wordhash.text_bytes(column)
    for low, high in wordhash.slices(offsets):
        text, words, _, _ = wordhash.hash_words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low],
                                                wordhash.word_and_mark_classes(), wordhash.lower_table())
        together = text[1:] == text[:-1]
        pairs = wordhash.mix(words[:-1] * np.uint64(3) + words[1:])[together]
        grams = np.concatenate((words, pairs)) % np.uint64(BUCKETS)
        yield low, high, np.concatenate((text, text[1:][together])), grams.astype(np.int64)


def balanced(marked: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``weight``: 0 outside the target, and in it such that each column's values have the corpus's shares of text.

    Only groups with target documents come to the driver, TARGET_ROWS of each kind at most.
    """
    size = F.octet_length("text").cast("double")
    rows = marked.cube(*columns).agg(F.grouping_id().alias("_kind"), F.sum(size).alias("_all"),
                                     F.sum(F.when(F.col("wanted"), size)).alias("_target")).filter("_target > 0").collect()
    cells = [r for r in rows if r["_kind"] == 0]
    if not cells:
        return marked.withColumn("weight", F.col("wanted").cast("double"))
    own = np.array([r["_target"] for r in cells])
    weight = np.ones(len(cells))
    groups = []
    for i, name in enumerate(columns):
        whole = {r[name]: r["_all"] for r in rows if r["_kind"] == (1 << len(columns)) - 1 - (1 << len(columns) - 1 - i)}
        number = {value: n for n, value in enumerate(whole)}
        groups.append((np.array([number[r[name]] for r in cells]), np.array(list(whole.values()))))
    for _ in range(20):
        for group, wanted in groups:
            weight *= (wanted / wanted.sum() * own.sum() / np.bincount(group, weight * own))[group]
    # Multiples of 1/1024 add up to the same sum in any order.
    weight = np.maximum(np.round(weight * 1024), 1) / 1024
    schema = StructType([*(marked.schema[c] for c in columns), StructField("weight", DoubleType())])
    table = marked.sparkSession.createDataFrame(
        [(*(r[c] for c in columns), float(w)) for r, w in zip(cells, weight, strict=True)], schema)
    table = table.select(*[F.col(c).alias(f"_{c}") for c in columns], "weight")
    same = F.col("wanted")
    for c in columns:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return marked.join(F.broadcast(table), same, "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))


def bucket_weights(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of the target model's to the whole corpus's probability, per bucket.

    ``target`` holds doc_id of the target documents, TARGET_ROWS at most,
    which is why it may be broadcast.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS))
        for batch in batches:
            weight = batch.column(1).to_numpy()
            for low, _, text, grams in ngram_buckets(batch.column(0)):
                total[0] += np.bincount(grams, minlength=BUCKETS)
                total[1] += np.bincount(grams, weight[low:][text], BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])], names=["bucket", "raw", "target"])

    columns = [c for c in MIX if c in docs.columns]
    marked = docs.select("doc_id", "text", *columns).join(
        F.broadcast(target.select("doc_id", F.lit(True).alias("wanted"))), "doc_id", "left").withColumn(
        "wanted", F.coalesce("wanted", F.lit(False)))
    marked = balanced(marked, columns) if columns else marked.withColumn("weight", F.col("wanted").cast("double"))
    rows = (marked.select("text", "weight").mapInArrow(count, "bucket bigint, raw double, target double")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect())
    counts = np.zeros((2, BUCKETS))
    for r in rows:
        counts[:, r["bucket"]] = r["raw"], r["target"]
    raw = (counts[0] + 0.5) / (counts[0] + 0.5).sum()
    return np.log((counts[1] + PRIOR * raw) / (counts[1].sum() + PRIOR) / raw)


def mean_ratios(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and ``ratio`` of every document: the mean log ratio of its n-grams, null without any."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n = np.zeros((2, len(batch)))
            for low, high, text, grams in ngram_buckets(batch.column(1)):
                total[low:high] = np.bincount(text, weights=weights[grams], minlength=high - low)
                n[low:high] = np.bincount(text, minlength=high - low)
            mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), mean], names=["doc_id", "ratio"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, ratio double")


def gumbel(seed: int) -> F.Column:
    """Standard Gumbel noise that depends on doc_id and the seed alone."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def target_likeness(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and log_weight of every document, above 0 for those like the ones with quality 1 in ``labels``.

    Of the good documents, the TARGET_ROWS with the smallest hashes are used:
    two thirds for the target model, the rest to set the scale. A single one
    serves for both; without any, and for texts without n-grams, log weights are 0.
    """
    good = (labels.filter("quality = 1").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS)
            .withColumn("out", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0))
    parts = good.groupBy("out").count().collect()
    if not parts:
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(0.0).alias("log_weight"))
    model, left_out = (good.filter(~F.col("out")), good.filter("out")) if len(parts) == 2 else (good, good)
    weights = bucket_weights(docs, model.select("doc_id"))
    seen = docs.join(F.broadcast(left_out.select("doc_id")), "doc_id", "left_semi")
    lower, median = (mean_ratios(seen, weights).agg(F.percentile("ratio", F.array(F.lit(0.05), F.lit(0.5)))).first()[0]
                     or (0.0, 0.0))
    scale = (MEDIAN - LOWER) / max(median - lower, LEAST_SPREAD)
    return mean_ratios(docs, weights).select(
        "doc_id", F.coalesce(MEDIAN + (F.col("ratio") - median) * scale, F.lit(0.0)).alias("log_weight"))


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 7) -> DataFrame:
    """Draw k documents by importance: doc_id, log_weight and sample_rank (1 for the first drawn).

    ``labels`` (doc_id, quality) names good documents with quality 1. By default
    k is the expected number of target-like documents, the sum of
    min(1, weight) over all documents.

    A null text counts as empty, whose weight is 1. Rows with the same doc_id
    and text share weight and noise; ties go by doc_id. Without any good label
    all weights are 1 and all documents are drawn. Of the other columns
    only those in MIX are read.
    """
    scored = target_likeness(docs, labels)
    ranked = global_position(scored.withColumn("_key", F.col("log_weight") + gumbel(seed)),
                             [("_key", False), ("doc_id", True)], "sample_rank").drop("_key")
    if k is None:
        k = round(ranked.agg(F.sum(F.least(F.lit(1.0), F.exp("log_weight")))).first()[0] or 0)
    return ranked.filter(F.col("sample_rank") <= k)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn from the whole corpus as being like those labelled good."""
    return resample(spark.read.parquet(table_path(folder, "documents")),
                    spark.read.parquet(table_path(folder, "labels")))

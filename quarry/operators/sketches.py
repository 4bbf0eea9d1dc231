"""Bounded-memory sketches that Spark has no built-in aggregate for.

Heavy hitters use the mergeable Misra-Gries summary: each task folds its
Arrow batches into at most ``k`` counters (subtracting the (k+1)-th largest
count whenever the summary overflows), emits the summary and its row count,
and the summaries are summed by a regular distributed aggregate. The summed
estimate of every key is a lower bound within N/(k+1) of its true count
(Agarwal et al., "Mergeable Summaries", 2012).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's task code by value, so Python workers need only pandas,
# not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(summary: pd.Series, counts: pd.Series, k: int) -> pd.Series:
    merged = summary.add(counts, fill_value=0)
    if len(merged) > k:
        cut = merged.nlargest(k + 1).iloc[-1]
        merged = merged[merged > cut] - cut
    return merged


def _summaries(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf["key"].value_counts(dropna=True)
            summary = _fold(summary, counts, k)
        keys = pd.array(list(summary.index) + [None], dtype="Int64")
        ests = list(summary.astype("int64").values) + [rows]
        yield pd.DataFrame({"key": keys, "est": pd.array(ests, dtype="int64"),
                            "is_total": [False] * len(summary) + [True]})
    return run


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, slack: float = 0.0005,
                  counters: int | None = None) -> DataFrame:
    """Keys holding at least ``support`` of all rows, with lower-bound estimates.

    With ``counters`` = ceil(1/slack) the estimate of every key is within
    slack*N below its true count, so every key with support*N rows is reported
    and none with fewer than (support - slack)*N rows. One pass over ``key``
    (a bigint column); memory per task is O(counters + batch size).
    """
    k = counters or int(round(1.0 / slack))
    summaries = df.select(F.col(key).cast("bigint").alias("key")).mapInPandas(
        _summaries(k), "key bigint, est bigint, is_total boolean")
    totals = summaries.groupBy("is_total", "key").agg(F.sum("est").alias("est"))
    n = totals.filter(F.col("is_total")).agg(F.sum("est").alias("_n")).withColumn("_g", F.lit(0))
    cands = totals.filter(~F.col("is_total")).withColumn("_g", F.lit(0))
    # ``n`` is a single row.
    joined = cands.join(F.broadcast(n), "_g", "inner")
    keep = F.col("est") >= F.lit(support - slack) * F.col("_n")
    return joined.filter(keep).select(F.col("key").alias(key), F.col("est").cast("bigint").alias("est_rows"))

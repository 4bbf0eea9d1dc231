"""Filling gaps in many monthly series from their own course and from related series.

An area's missing count is estimated in two steps. Its own history gives a
first value: between its neighbours, corrected towards the months around and
the same month of other years. Then the other series of the area and month are
asked: where they lie above or below their own first values, this one likely
does too. How much each correction counts is learned from all observed values
by ridge regression. Its sums of products are plain aggregates, so only tables
as large as the number of series squared reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Months before and after that count as near, and years for the same month.
NEAR_MONTHS, NEAR_YEARS = 6, 3


def _mean_of_others(window, value: str) -> Column:
    """Mean over a window without the row itself; NULL if there is no other value."""
    n = F.count(value).over(window) - F.col(value).isNotNull().cast("int")
    return (F.sum(value).over(window) - F.coalesce(value, F.lit(0.0))) / F.nullif(n, F.lit(0))


def _ridge(products: np.ndarray, targets: np.ndarray, penalty: float) -> list[float]:
    return np.linalg.solve(products + penalty * np.eye(len(products)), targets).tolist()


def first_estimates(df: DataFrame, entity: str, measures: Sequence[str], year: str, month: str) -> DataFrame:
    """One row per entity, month and measure, with what the measure's other months say about it.

    All values are square roots of the counts, whose noise hardly depends on
    their size. ``between`` lies on the line between the neighbouring values,
    ``around`` and ``season`` are how far the means of the near months and of
    the same month in near years are from that.
    """
    long = df.repartition(entity).select(entity, year, month, (F.col(year) * 12 + F.col(month)).alias("_t"), F.inline(
        F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(m).alias("measure"), F.col(m).cast("double").alias("observed"))
                  for i, m in enumerate(measures)]))).withColumn("_y", F.sqrt("observed"))
    series = Window.partitionBy(entity, "_i")
    rows, seen = series.orderBy("_t"), F.when(F.col("_y").isNotNull(), F.struct("_t", "_y"))
    # The next value is the last one seen on the way back: a frame that only grows is not read again for each row.
    back = series.orderBy(F.desc("_t"))
    same_month = Window.partitionBy(entity, "_i", month).orderBy(year).rangeBetween(-NEAR_YEARS, NEAR_YEARS)
    long = long.select(
        "*", F.last(seen, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, -1)).alias("_a"),
        F.last(seen, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("_b"),
        _mean_of_others(rows.rangeBetween(-NEAR_MONTHS, NEAR_MONTHS), "_y").alias("_near"),
        _mean_of_others(same_month, "_y").alias("_same"))
    a, b = F.col("_a"), F.col("_b")
    line = a["_y"] + (b["_y"] - a["_y"]) * (F.col("_t") - a["_t"]) / (b["_t"] - a["_t"])
    between = F.coalesce(line, a["_y"], b["_y"])
    return long.select(
        entity, year, month, "_i", "measure", "observed", "_y", a.isNotNull().alias("_started"),
        between.alias("between"), F.coalesce(F.col("_near") - between, F.lit(0.0)).alias("around"),
        F.coalesce(F.col("_same") - between, F.lit(0.0)).alias("season"))


def fill_gaps(df: DataFrame, entity: str, measures: Sequence[str], year: str = "year", month: str = "month",
              penalty: float = 10.0) -> DataFrame:
    """Every measure of every row in long form, with missing values estimated.

    Needs one row per entity and month. Returns entity, year, month, measure,
    value, imputed and method: 'observed', 'estimated', or 'not_started' with a
    NULL value, since a series that has no value yet has no gap either.
    """
    first = first_estimates(df, entity, measures, year, month)
    known = first.filter("_y is not null and between is not null").withColumn("rest", F.expr("_y - between"))
    pairs = [("around", "around"), ("around", "season"), ("season", "season"), ("around", "rest"), ("season", "rest")]
    sums = {r["_i"]: r[1:] for r in known.groupBy("_i").agg(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).collect()}
    own = [_ridge(np.array([[s[0], s[1]], [s[1], s[2]]]), np.array(s[3:]), penalty)
           for s in (sums.get(i, (0.0,) * 5) for i in range(len(measures)))]
    weight = F.get(F.lit(own), F.col("_i"))
    expected = F.col("between") + weight[0] * F.col("around") + weight[1] * F.col("season")

    # One row per entity and month: how far each measure is from its own estimate, 0 where unknown.
    months = first.withColumn("_own", expected).groupBy(entity, year, month).agg(F.sort_array(F.collect_list(F.struct(
        "_i", "measure", "observed", "_started", "_own",
        F.coalesce(F.col("_y") - F.col("_own"), F.lit(0.0)).alias("off")))).alias("all")).withColumn(
        "off", F.col("all.off"))
    products = np.zeros((len(measures), len(measures)))
    for row in months.select("off", F.posexplode("off").alias("_i", "x")).groupBy("_i").agg(
            *[F.sum(F.col("x") * F.col("off")[j]) for j in range(len(measures))]).collect():
        products[row["_i"]] = row[1:]
    related = np.zeros_like(products)
    for i in range(len(measures)):
        others = np.arange(len(measures)) != i
        related[i, others] = _ridge(products[others][:, others], products[i, others], penalty)
    from_others = F.aggregate(F.zip_with("off", F.get(F.lit(related.tolist()), F.col("_i")), lambda x, w: x * w),
                              F.lit(0.0), lambda total, x: total + x)
    missing = F.col("observed").isNull()
    estimate = F.when(F.col("_started"), F.pow(F.greatest(F.col("_own") + from_others, F.lit(0.0)), 2))
    return months.select(entity, year, month, "off", F.inline(F.transform("all", lambda x: x.dropFields("off")))).select(
        entity, year, month, "measure", F.coalesce("observed", estimate).alias("value"),
        (missing & F.col("_started")).alias("imputed"),
        F.when(~missing, "observed").when(F.col("_started"), "estimated").otherwise("not_started").alias("method"))

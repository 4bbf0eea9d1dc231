"""The shape of each location's curves: days that don't fit in, phases of growth, and points enough for a chart."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.outbreak import panel_view, raw_outbreak

# --- unusual days -----------------------------------------------------------------------

#: A day is compared with the same weekday of so many weeks before and after, if at least LEAST of them have a value.
WEEKS, LEAST = (-3, -2, -1, 1, 2, 3), 4
#: How many times the usual spread a value must be off.
TOLERANCE = 5


def array_median(values: Column) -> Column:
    """Median of an array without NULLs; of an even number, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2)) + F.get(ordered, F.floor(n / 2))) / 2


def _values(spark: SparkSession, folder: str, measures: list[str], name: str = "measure") -> DataFrame:
    """One row per location, day and measure with a value."""
    return panel_view(raw_outbreak(spark, folder), measures).select("iso_code", "date", F.inline(F.array(*[
        F.struct(F.lit(m).alias(name), F.col(m).alias("value")) for m in measures]))).filter("value is not null")


def unusual_values(values: DataFrame, by: list[str]) -> DataFrame:
    """Rows of ``by``, date and value that don't fit the same weekday of the weeks around them.

    ``expected`` is the median of these values and ``spread`` the median of how
    far they are from it. Counts scatter by about their square root, so that
    much is never unusual.
    """
    days = Window.partitionBy(*by).orderBy(F.unix_date("date"))
    around = F.array_compact(F.array(*[F.max("value").over(days.rangeBetween(7 * w, 7 * w)) for w in WEEKS]))
    judged = values.withColumn("_around", around).filter(F.size("_around") >= LEAST)
    judged = judged.withColumn("expected", array_median(F.col("_around")))
    judged = judged.withColumn("spread", array_median(F.transform("_around", lambda x: F.abs(x - F.col("expected")))))
    usual = F.greatest(F.lit(1.0), F.col("spread"), F.sqrt(F.greatest(F.col("expected"), F.lit(0.0))))
    return judged.filter(F.abs(F.col("value") - F.col("expected")) > TOLERANCE * usual).drop("_around")


def unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose new cases or deaths don't fit the weeks around them, such as backlogs and corrections."""
    values = _values(spark, folder, ["new_cases", "new_deaths"])
    return unusual_values(values, ["iso_code", "measure"]).select(
        "iso_code", "date", "measure", "value", "expected", "spread")


# --- phases of growth ---------------------------------------------------------------------

#: Fewest rows of a phase, and what each phase costs in squared residuals, so that noise doesn't split a line.
LEAST_ROWS, PHASE_COST = 14, 0.2
PHASES = "iso_code string, phase int, first_date date, last_date date, days bigint, daily_growth_pct double"


def split_lines(x: np.ndarray, y: np.ndarray, least: int = LEAST_ROWS, cost: float = PHASE_COST) -> list[tuple[int, int, float]]:
    """The cheapest split of points into straight pieces, as (start, end, slope), ends excluded.

    A piece has at least ``least`` points and costs the squared residuals of
    its least-squares line plus ``cost``. The best split up to each point is
    found from the best ones before it, so all splits are compared.
    """
    n = len(x)
    x, y = x - x.mean() if n else x, y - y.mean() if n else y
    sums = np.concatenate((np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)), axis=1)

    def lines(starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared residuals and slopes of the lines from each start to the end."""
        size = end - starts
        sx, sy, sxx, sxy, syy = sums[:, [end]] - sums[:, starts]
        xx, xy, yy = sxx - sx * sx / size, sxy - sx * sy / size, syy - sy * sy / size
        slope = np.divide(xy, xx, out=np.zeros_like(xx), where=xx > 0)
        return np.maximum(yy - slope * xy, 0), slope

    best, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = 0
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        total = best[starts] + lines(starts, end)[0] + cost
        before[end] = total.argmin()
        best[end] = total[before[end]]
    pieces, end = [], n if np.isfinite(best[n]) else 0
    while end:
        start = int(before[end])
        pieces.append((start, end, float(lines(np.array([start]), end)[1][0])))
        end = start
    return pieces[::-1]


def phases_of(rows: pd.DataFrame) -> pd.DataFrame:
    """The phases of one location, from its days with cases."""
    rows = rows.sort_values("date")
    days = pd.to_datetime(rows["date"]).to_numpy().astype("datetime64[D]").astype(float)
    dates = rows["date"].to_numpy()
    return pd.DataFrame([
        (rows["iso_code"].iloc[0], i, dates[start], dates[end - 1], end - start, round(100 * (10 ** slope - 1), 6))
        for i, (start, end, slope) in enumerate(split_lines(days, np.log10(rows["total_cases"].to_numpy())), 1)],
        columns=["iso_code", "phase", "first_date", "last_date", "days", "daily_growth_pct"])


def growth_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's outbreak in phases of steady growth, the straight pieces of its log-scale curve.

    A location has at most one row per day, so each is split in one task.
    """
    panel = panel_view(raw_outbreak(spark, folder), ["total_cases"])
    rows = panel.select("iso_code", "date", "total_cases").filter(
        ~F.col("iso_code").startswith("AGG_") & (F.col("total_cases") > 0))
    return rows.groupBy("iso_code").applyInPandas(phases_of, PHASES)


# --- points for charts ---------------------------------------------------------------------

#: Parts of a series' time span that keep up to four points each.
SLOTS = 100


def chart_points(values: DataFrame, by: list[str]) -> DataFrame:
    """Up to four points for each hundredth of a series: its first, last, smallest and largest, the earliest of equals."""
    series = Window.partitionBy(*by)
    first, last = F.min("date").over(series), F.max("date").over(series)
    slot = F.floor(SLOTS * F.datediff("date", first) / (F.datediff(last, first) + 1))
    kept = values.withColumn("_slot", slot).groupBy(*by, "_slot").agg(F.array_distinct(F.array(
        F.min(F.struct("date", "value")), F.max(F.struct("date", "value")),
        F.min_by(F.struct("date", "value"), F.struct("value", "date")),
        F.max_by(F.struct("date", "value"), F.struct("value", -F.unix_date("date"))))).alias("points"))
    return kept.select(*by, F.inline("points"))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every location's curves reduced to the points that a line chart can show, with all ends, peaks and lows."""
    measures = ["total_cases", "new_cases", "total_deaths", "new_deaths"]
    return chart_points(_values(spark, folder, measures, "series"), ["iso_code", "series"])

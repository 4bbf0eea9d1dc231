"""Phases of growth against every possible split, and days made unusual on purpose."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest

from quarry.plans import outbreak_curves as curves


def cost_of(x, y, edges, cost):
    return sum(cost + (np.polyfit(x[a:b], y[a:b], 1, full=True)[1].sum() if b - a > 2 else 0) for a, b in zip(edges, edges[1:]))


@pytest.mark.parametrize("seed", range(6))
def test_split_is_the_cheapest_of_all(seed):
    r = np.random.default_rng(seed)
    x = np.cumsum(r.integers(1, 4, 13)).astype(float)
    y = np.cumsum(r.normal(0, 0.4, 13))
    pieces = curves.split_lines(x, y, least=3, cost=0.2)
    splits = [(0, *inner, 13) for k in range(4) for inner in combinations(range(1, 13), k)]
    best = min(cost_of(x, y, e, 0.2) for e in splits if min(np.diff(e)) >= 3)
    edges = [0, *(end for _, end, _ in pieces)]
    assert min(np.diff(edges)) >= 3 and cost_of(x, y, edges, 0.2) == pytest.approx(best)


def test_planted_changes_of_growth_are_found():
    """Made-up growth of 10 %, then none, then 3 % a day, with a little noise."""
    slopes = np.log10(np.repeat([1.10, 1.0, 1.03], [60, 40, 80]))
    y = np.cumsum(slopes) + np.random.default_rng(1).normal(0, 0.01, 180)
    pieces = curves.split_lines(np.arange(180.0), y)
    assert [end for _, end, _ in pieces] == pytest.approx([60, 100, 180], abs=3)
    assert [10 ** slope for *_, slope in pieces] == pytest.approx([1.10, 1.0, 1.03], abs=0.002)
    assert curves.split_lines(np.arange(13.0), np.arange(13.0)) == []


def test_phases_follow_each_other_and_cover_all_days(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    phases = curves.growth_phases(spark, folder).toPandas().sort_values(["iso_code", "phase"])
    assert len(phases) and phases.days.min() >= curves.LEAST_ROWS
    for _, own in phases.groupby("iso_code"):
        assert list(own.phase) == list(range(1, len(own) + 1))
        assert (own.first_date.iloc[1:].to_numpy() > own.last_date.iloc[:-1].to_numpy()).all()


def test_backlog_day_is_found_in_a_growing_wave(spark):
    """Made-up wave with fewer cases on Sundays; one day in its quiet start gets a backlog, far below the later peak."""
    day = lambda i: dt.date(2021, 1, 1) + dt.timedelta(i)
    values = {i: float(int(2000 * np.exp(-((i - 90) / 25) ** 2) * (0.4 if day(i).weekday() == 6 else 1))) for i in range(180)}
    values[35] += 300
    df = spark.createDataFrame([("AAA", day(i), v) for i, v in values.items()], "iso_code string, date date, value double")
    assert [r.date for r in curves.unusual_values(df, ["iso_code"]).collect()] == [day(35)]
    q1, q3 = np.quantile(list(values.values()), [0.25, 0.75])
    assert values[35] < q3 + 1.5 * (q3 - q1)  # the plain fences miss it

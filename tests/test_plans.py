"""Plan checks: filters reach the scan, scans read only needed columns, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from conftest import data_root
from quarry.plans import crime, listings, outbreak


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_snapshot_filter_and_columns_reach_the_scan(spark, folder):
    plan = _plan(listings.expensive_neighbourhoods(spark, folder))
    assert "EqualTo(snapshot_date," in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert "neighbourhood:string" in schema and "price:bigint" in schema
    assert "host_name" not in schema and "latitude" not in schema


def test_latest_date_filter_reaches_the_outbreak_scan(spark, folder):
    plan = _plan(outbreak.latest_top_k(spark, folder))
    assert "EqualTo(date," in plan and "StringStartsWith(iso_code,AGG_)" in plan


def test_crime_series_reads_only_its_measures(spark, folder):
    plan = _plan(crime.homicide_share_of_year(spark, folder))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert "roubo_veiculo" not in scan and "hom_doloso" in scan


@pytest.mark.parametrize("job", [listings.listings_describe, listings.box_stats_by_borough,
                                 listings.sorted_by_review_rate, outbreak.onset_report,
                                 outbreak.ordinal_deaths_series, crime.gap_imputation])
def test_no_python_evaluation_in_plans(spark, folder, job):
    plan = _plan(job(spark, folder))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan


def test_no_single_partition_window_over_rows(spark, folder):
    plan = _plan(listings.sorted_by_review_rate(spark, folder))
    window_lines = [line for line in plan.splitlines() if line.startswith("Arguments: [")
                    and "windowspecdefinition" in line]
    # The only window runs over the per-partition size table (one row per partition).
    assert window_lines and all("_size" in line for line in window_lines)

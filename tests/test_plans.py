"""Physical-plan properties the operators rely on at scale: filters reach
the Parquet scan, scans read only the columns they need, aggregations are
partial before their shuffle, and no query plans a cartesian product."""

from __future__ import annotations

import pytest

from burstlens import entrypoints as ep


@pytest.fixture(autouse=True, scope="module")
def fresh_plans(spark):
    """Plans here must read the files, not tables other tests cached."""
    spark.catalog.clearCache()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_officer_filter_reaches_the_scan(spark, small_folder):
    text = plan(ep.filter_incidents(spark, small_folder))
    assert "EqualTo(officer_name,Tamsin Quenby)" in text


def test_summaries_read_only_their_columns(spark, small_folder):
    text = plan(ep.officer_summary(spark, small_folder))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "burst_date" not in scan and "burst_location" not in scan and "repair_cost" not in scan


@pytest.mark.parametrize("name", ["officer_summary", "region_summary", "overview", "repeated_incidents", "file_quality_profile"])
def test_aggregations_are_partial_before_the_shuffle(spark, small_folder, name):
    text = plan(getattr(ep, name)(spark, small_folder))
    assert "partial_" in text


@pytest.mark.parametrize(
    "name",
    [
        "clean_incidents", "overview", "missing_data", "officer_summary", "region_summary", "pipe_size_summary",
        "officer_report", "pipe_size_report", "region_share", "officer_breakdowns", "rank_by_count", "top_officers",
        "summary_report", "display_table", "read_records", "scan_workbooks", "ingest_manifest", "map_headers",
        "file_quality_trend", "arrival_lag",
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, small_folder, name):
    text = plan(getattr(ep, name)(spark, small_folder))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text

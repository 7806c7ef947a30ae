"""Every operator on a table with no rows: zeros, empty tables, or a clear
error where a report needs rows."""

from __future__ import annotations

import pytest

from burstlens.operators import approx, clean, profile, ranking, summaries, trends
from burstlens.plans import bundles, reports
from burstlens.schema import BURST_LOG_SCHEMA


@pytest.fixture(scope="module")
def empty(spark):
    return clean.clean_incidents(spark.createDataFrame([], BURST_LOG_SCHEMA), keep_extra=False)


def test_headline_figures_are_zero(empty):
    assert tuple(profile.overview(empty).first()) == (0, 0, 0, 0, 0)
    assert tuple(profile.date_range(empty).first()) == ("Unknown", "Unknown")
    assert {tuple(r)[1:] for r in profile.missing_data(empty).collect()} == {(0, 0)}
    assert approx.approx_overview(empty).first().total_bursts == 0


@pytest.mark.parametrize(
    "op",
    [
        summaries.officer_summary, summaries.region_summary, summaries.pipe_size_summary,
        summaries.officer_report, summaries.region_report, summaries.pipe_size_report,
        summaries.officer_breakdowns, summaries.officer_records, summaries.pipe_size_share,
        summaries.region_share, trends.monthly_trend, trends.daily_trend, ranking.sort_incidents,
        ranking.top_officers, ranking.rank_by_count, profile.distinct_values, profile.repeated_incidents,
        approx.approx_top_officers, reports.display_table,
    ],
)
def test_grouped_outputs_are_empty(empty, op):
    assert op(empty).count() == 0


def test_reports_refuse_empty_input(empty):
    with pytest.raises(reports.ReportError):
        reports.build_report(empty, "all")


def test_bundle_counts_on_empty_input(empty):
    counts = dict(tuple(r) for r in bundles.table_row_counts(bundles.summary_bundle(empty)).collect())
    assert counts["raw_data"] == 0 and counts["overview"] == 1 and counts["missing_data"] == 5


def test_no_dated_rows(spark):
    raw = spark.createDataFrame(
        [(1, "f", 2, "Ada", "TBC", "100", "North", "x", 1.0, None), (2, "f", 3, "Ben", None, "50", "South", "y", 2.0, None)],
        BURST_LOG_SCHEMA.simpleString().replace("struct<", "").rstrip(">").replace(":", " "),
    )
    undated = clean.clean_incidents(raw, keep_extra=False)
    assert tuple(profile.date_range(undated).first()) == ("Unknown", "Unknown")
    assert trends.monthly_trend(undated).count() == 0 and trends.daily_trend(undated).count() == 0
    shares = summaries.pipe_size_share(undated).collect()
    assert [(r.total_bursts, r.percentage) for r in shares] == [(0, None), (0, None)]
    assert {r.officer_name: r.total_bursts for r in summaries.officer_performance(undated).collect()} == {"Ada": 0, "Ben": 0}

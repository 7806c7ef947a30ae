"""A small made-up incident table whose expected results tell apart the
two meanings of total_bursts (all rows vs dated rows), the two tie rules
(smallest value vs first seen) and missing vs 'Unknown' officers."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from burstlens.operators import clean, profile, ranking, summaries, trends
from burstlens.operators.grouping import count_by
from burstlens.plans import reports

GOLDEN = [
    (1, "Ada", "2024-01-05 08:00:00", "50", "South", "Mill Rd"),
    (2, "Ada", "2024-01-20 09:30:00", "100", "North", "High St"),
    (3, "Ben", "2024-01-05 17:45:00", "50", "North", 'Dock "A", Pier 2'),
    (4, "Ben", None, "100", "South", None),
    (5, "Ben", "not a date", "100", "East", "Elm Ave"),
    (6, "Cy", "2024-03-02 00:00:00", None, None, "Park Ln"),
    (7, None, "2024-03-02 12:00:00", "150", "East", "Quay"),
    (8, "Dee", None, "75", "West", "Hill Rd"),
]
RAW_SCHEMA = "row_id bigint, officer_name string, burst_date string, pipe_size string, region string, burst_location string"


@pytest.fixture(scope="module")
def golden(spark):
    return clean.clean_incidents(spark.createDataFrame(GOLDEN, RAW_SCHEMA)).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overview_and_date_range(golden):
    assert rows(profile.overview(golden)) == [(8, 8, 5, 5, 5)]
    assert rows(profile.date_range(golden)) == [("2024-01-05", "2024-03-02")]


def test_missing_data_keeps_both_counts(golden):
    assert rows(profile.missing_data(golden)) == sorted(
        [("officer_name", 0, 1), ("burst_date", 3, 3), ("pipe_size", 1, 1), ("region", 1, 1), ("burst_location", 1, 1)]
    )


def test_officer_counts_and_summary(golden):
    assert rows(count_by(golden, "officer_name")) == sorted(
        [("Ben", 3), ("Ada", 2), ("Cy", 1), ("Dee", 1), ("Unknown", 1)]
    )
    assert rows(summaries.officer_summary(golden)) == sorted(
        [("Ada", 2, 2, "100"), ("Ben", 3, 3, "100"), ("Cy", 1, 1, "Unknown"), ("Dee", 1, 1, "75"), ("Unknown", 1, 1, "150")]
    )


def test_region_and_size_summaries(golden):
    assert rows(summaries.region_summary(golden)) == sorted(
        [("East", 2, "Ben", "100", 2), ("North", 2, "Ada", "100", 2), ("South", 2, "Ada", "100", 2),
         ("Unknown", 1, "Cy", "Unknown", 1), ("West", 1, "Dee", "75", 1)]
    )
    assert rows(summaries.pipe_size_summary(golden)) == sorted(
        [("100", 3, "North", "Ben"), ("150", 1, "East", "Unknown"), ("50", 2, "South", "Ada"),
         ("75", 1, "West", "Dee"), ("Unknown", 1, "Unknown", "Cy")]
    )


def test_trends(golden):
    assert rows(trends.monthly_trend(golden)) == [("2024-01", 3), ("2024-03", 2)]
    assert rows(trends.daily_trend(golden)) == [(date(2024, 1, 5), 2), (date(2024, 1, 20), 1), (date(2024, 3, 2), 2)]


def test_dated_counts_keep_undated_groups(golden):
    assert rows(summaries.officer_performance(golden)) == sorted(
        [("Ada", 2, "100"), ("Ben", 1, "100"), ("Cy", 1, "Unknown"), ("Unknown", 1, "150"), ("Dee", 0, "75")]
    )
    assert rows(summaries.region_report(golden)) == sorted(
        [("North", 2, 2, "100"), ("East", 1, 2, "100"), ("South", 1, 2, "100"), ("Unknown", 1, 1, "Unknown"), ("West", 0, 1, "75")]
    )


def test_first_seen_differs_from_mode(golden):
    assert rows(summaries.officer_report(golden)) == sorted(
        [("Ben", 3, 3, "100"), ("Ada", 2, 2, "50"), ("Cy", 1, 1, "Unknown"), ("Dee", 1, 1, "75"), ("Unknown", 1, 1, "150")]
    )


def test_pipe_size_report_shares(golden):
    assert rows(summaries.pipe_size_report(golden)) == sorted(
        [("50", 2, 40.0, "Ada"), ("100", 1, 20.0, "Ben"), ("150", 1, 20.0, "Unknown"), ("Unknown", 1, 20.0, "Cy"), ("75", 0, 0.0, "Dee")]
    )


def test_sort_incidents_orders_undated_last(golden):
    ordered = ranking.sort_incidents(golden).orderBy("position").select("position", "row_id").collect()
    assert [r.row_id for r in ordered] == [1, 2, 3, 4, 5, 6, 8, 7]
    assert [r.position for r in ordered] == list(range(1, 9))


def test_officer_records_in_date_order(golden):
    ben = summaries.officer_records(golden).where("officer_name = 'Ben'").collect()[0]
    assert [r.row_id for r in ben.records] == [3, 4, 5]
    assert ben.records[0].burst_date == datetime(2024, 1, 5, 17, 45)


def test_officer_detail_and_unknown_officer(golden):
    assert rows(summaries.officer_detail(golden, "Ben")) == [("Ben", 3, 3, "100", 2)]
    assert summaries.officer_detail(golden, "ben").count() == 0


def test_summary_report_lines(golden):
    lines = {(r.section, r.position): (r.label, r.value) for r in reports.summary_report(golden).collect()}
    assert lines[("OVERVIEW", 5)] == ("Date Range", "2024-01-05 to 2024-03-02")
    assert lines[("MISSING DATA", 2)] == ("Burst Date", "3")
    assert lines[("TOP OFFICERS", 1)] == ("Ben", "3")
    assert lines[("TOP OFFICERS", 5)] == ("Unknown", "1")


def test_build_report_rejects_bad_type_and_empty_input(golden, spark):
    with pytest.raises(reports.ReportError):
        reports.build_report(golden, "other")
    with pytest.raises(reports.ReportError):
        reports.build_report(golden.limit(0), "all")
    assert list(reports.build_report(golden, "all")) == list(reports.REPORT_SHEETS["all"])


def test_display_table_adds_unit_to_numeric_sizes(golden):
    cells = {(r.view, r.row_key, r.field): r.value for r in reports.display_table(golden).collect()}
    assert cells[("officers", "Ada", "most_common_pipe_size")] == "100mm"
    assert cells[("officers", "Cy", "most_common_pipe_size")] == "Unknown"
    assert cells[("pipes", "100", "top_region")] == "North"


def test_cleaning_is_idempotent_on_labels(spark):
    raw = spark.createDataFrame(
        [(1, "100"), (2, "100.0"), (3, "12.5"), (4, "100mm"), (5, " 100"), (6, "NaN"), (7, ""), (8, None)],
        "row_id bigint, pipe_size string",
    )
    once = clean.label_pipe_size(raw)
    twice = clean.label_pipe_size(once)
    expected = [(1, "100"), (2, "100"), (3, "12.5"), (4, "100mm"), (5, " 100"), (6, "Unknown"), (7, "Unknown"), (8, "Unknown")]
    assert rows(once) == expected
    assert rows(twice) == expected


def test_date_layouts(spark):
    raw = spark.createDataFrame(
        [(1, "2024-01-05"), (2, "03/04/2024"), (3, "2024-02-30"), (4, "45296"), (5, " 2024-01-05 08:00 "),
         (6, "2024-01-05T08:00"), (7, "12/31/2023"), (8, "2024-01-05 24:00:00")],
        "row_id bigint, burst_date string",
    )
    month_first = dict(rows(clean.parse_dates(raw)))
    day_first = dict(rows(clean.parse_dates(raw, day_first=True)))
    assert month_first[1] == datetime(2024, 1, 5)
    assert month_first[2] == datetime(2024, 3, 4) and day_first[2] == datetime(2024, 4, 3)
    assert month_first[3] is None and month_first[4] is None and month_first[8] is None
    assert month_first[5] == datetime(2024, 1, 5, 8, 0) and month_first[6] == datetime(2024, 1, 5, 8, 0)
    assert month_first[7] == datetime(2023, 12, 31) and day_first[7] is None


def test_share_rounds_half_to_even(spark):
    from pyspark.sql import functions as F

    from burstlens.functions import percent_of

    df = spark.createDataFrame([(23, 4000)], "n bigint, total bigint")
    assert df.select(percent_of(F.col("n"), F.col("total"), 2)).first()[0] == 0.57


def test_results_survive_repartitioning(golden):
    assert rows(summaries.officer_report(golden.repartition(7))) == rows(summaries.officer_report(golden.coalesce(1)))
    assert rows(summaries.pipe_size_summary(golden.repartition(5, "row_id"))) == rows(summaries.pipe_size_summary(golden))


def test_first_seen_breaks_full_ties_by_source_file_and_row(spark):
    from burstlens.operators.grouping import first_seen

    # Made-up rows: sizes 50 and 75 tie on count, first officer and first
    # timestamp for Ada, so the earliest source file decides; Ben's 100 wins
    # on count.
    raw = spark.createDataFrame(
        [
            (1, "b.xlsx", "Ada", "2024-01-05", "50", "N", "x"),
            (2, "a.xlsx", "Ada", "2024-01-05", "75", "N", "x"),
            (3, "c.xlsx", "Ada", "2024-02-01", "50", "N", "x"),
            (4, "c.xlsx", "Ada", "2024-02-01", "75", "N", "x"),
            (5, "a.xlsx", "Ben", None, "100", "S", "y"),
            (6, "a.xlsx", "Ben", "2024-03-01", "100", "S", "y"),
            (7, "a.xlsx", "Ben", "2024-03-01", "50", "S", "y"),
        ],
        "row_id bigint, source_file string, officer_name string, burst_date string, pipe_size string, region string, burst_location string",
    )
    df = clean.clean_incidents(raw)
    assert rows(first_seen(df, ["officer_name"], "pipe_size", "top")) == [("Ada", "75"), ("Ben", "100")]
    assert rows(first_seen(df, ["region"], "pipe_size", "top")) == [("N", "75"), ("S", "100")]


def test_null_non_finite_at_any_depth(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame(
        [(1, nan, [1.0, inf, None], {"a": -inf, "b": 2.0}, (nan,)), (2, 3.0, [], {}, None)],
        "id bigint, x double, xs array<double>, m map<string, double>, s struct<x: double>",
    )
    got = {r.id: r for r in clean.null_non_finite(df).collect()}
    assert got[1].x is None and got[1].xs == [1.0, None, None]
    assert got[1].m == {"a": None, "b": 2.0} and got[1].s.x is None
    assert got[2].x == 3.0 and got[2].xs == [] and got[2].s is None

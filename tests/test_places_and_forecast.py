"""Places worded in several ways, forecasts, and incidents brought together.  All rows are made up."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest

from burstlens import entrypoints as ep
from burstlens.operators.forecast import burst_forecast
from burstlens.operators.places import address, match_places
from burstlens.plans.consolidation import INCIDENT, consolidated_incidents
from tests.conftest import data_root

INCIDENTS = "officer_name string, burst_date timestamp_ntz, pipe_size string, region string, burst_location string"
MONTHLY = "region string, month string, total_bursts long"


@pytest.mark.parametrize("wording", [
    "12 Mill Road", "12 mill rd", " 12  MILL Rd.", "12 Mill Road by the bus shelter", "12 Mill Rd\nopp. bus shelter",
    "12 Mill Rd (Café corner)", "12 Mill Ŕd", "12 Mill Rd - valve closed at night", "12 Mill Road, outside the school",
])
def test_one_place_in_other_words(wording):
    assert address(wording) == "12 mill road"


def test_different_places_stay_apart():
    texts = ["12 Mill Rd", "12 Mill St", "112 Mill Rd", "12 Hill Rd", "Mill Rd", "12a Mill Rd", "12 St Mary Rd", "by the old mill", "?", " "]
    assert len({address(t) for t in texts}) == len(texts)
    assert address("St Mary St") == "st mary street"


def test_places(spark):
    day = lambda d: datetime(2024, 3, d, 8)
    rows = [
        ("Ada", day(1), "50", "North", "12 Mill Rd"),
        ("Ada", day(1), "50", "North", "12 Mill Rd"),
        ("Ben", day(1), "50", "North", "12 Mill Road by the bus shelter"),
        ("Ben", day(9), "50", "North", "12 Mill Road (gate)"),
        ("Ben", None, "50", "North", "12 Mill Road (gate)"),
        ("Ben", day(2), "50", "South", "12 Mill Road"),
        ("Ben", day(2), "50", "Unknown", "12 Mill Road"),
        ("Ben", day(2), "50", "North", "Unknown"),
    ]
    found = sorted(map(tuple, match_places(spark.createDataFrame(rows, INCIDENTS)).collect()))
    assert found == [
        ("North", "12 Mill Rd", 2, "12 Mill Rd", 3, 5, 2),
        ("North", "12 Mill Road (gate)", 2, "12 Mill Rd", 3, 5, 2),
        ("North", "12 Mill Road by the bus shelter", 1, "12 Mill Rd", 3, 5, 2),
        ("South", "12 Mill Road", 1, "12 Mill Road", 1, 1, 1),
    ]


def test_forecast_of_a_steady_season(spark):
    """Twice as many bursts each January; later months and regions must not count."""
    months = [f"{y}-{m:02d}" for y in (2021, 2022, 2023) for m in range(1, 13)]
    rows = [(r, m, n * (2 if m.endswith("-01") else 1)) for r, n in (("North", 10), ("South", 30)) for m in months]
    rows += [("North", "2024-01", 999), ("New", "2024-02", 5), ("Closed", "2015-06", 4)]
    found = {(r.region, r.month): r.expected_bursts for r in burst_forecast(spark.createDataFrame(rows, MONTHLY), "2024-01").collect()}
    ahead = [f"2024-{m:02d}" for m in range(1, 13)]
    assert found == {
        (r, m): pytest.approx(n * (2 if m == "2024-01" else 1))
        for r, n in (("North", 10), ("South", 30), ("Closed", 0)) for m in ahead
    }


def test_forecast_of_short_histories(spark):
    df = spark.createDataFrame([("North", "2023-11", 4), ("North", "2023-12", 8)], MONTHLY)
    assert [r.expected_bursts for r in burst_forecast(df, "2024-01").collect()] == [6.0] * 12
    assert burst_forecast(df, "2023-11").count() == 0


@pytest.mark.parametrize("first_month", ["2022-07", "2023-01", "2024-01"])
def test_forecast_beats_last_year(spark, first_month):
    """Held-out error against repeating each region's figures of a year earlier."""
    folder = os.path.join(data_root(), "sf0.01")
    actual = {(r.region, r.month): r.total_bursts for r in ep.region_monthly_trend(spark, folder).collect()}
    found = ep.burst_forecast(spark, folder, first_month).collect()
    year_before = lambda month: f"{int(month[:4]) - 1}{month[4:]}"
    error = sum(abs(r.expected_bursts - actual.get((r.region, r.month), 0)) for r in found)
    repeated = sum(abs(actual.get((r.region, year_before(r.month)), 0) - actual.get((r.region, r.month), 0)) for r in found)
    assert error <= 0.9 * repeated


def test_incidents_from_all_sources(spark):
    day = datetime(2024, 3, 1)
    log = [("Ada", day, "50", "North", "Mill"), ("Ada", day, "50", "North", "Mill"), ("ada ", None, "50 mm", "North", "Mill")]
    workbook = [(" ADA", day, "50", "NORTH", "Mill"), ("Ada", None, "50", "North", "Mill"), ("Ada", day, "50", "North", "mill")]
    tables = {"log": spark.createDataFrame(log, INCIDENTS), "workbook": spark.createDataFrame(workbook, INCIDENTS),
              "posted": spark.createDataFrame([], INCIDENTS)}
    found = consolidated_incidents(tables)
    assert found.columns == [*INCIDENT, "log_rows", "workbook_rows", "posted_rows"]
    assert {tuple(r) for r in found.collect()} == {
        ("Ada", day, "50", "North", "Mill", 2, 1, 0),
        ("Ada", None, "50", "North", "Mill", 1, 1, 0),
        ("Ada", day, "50", "North", "mill", 0, 1, 0),
    }


def test_consolidation_loses_no_row(spark, small_folder):
    found = ep.consolidated_incidents(spark, small_folder).collect()
    inputs = (ep.clean_incidents, ep.workbook_upload_summary, ep.read_records)
    assert [sum(r[c] for r in found) for c in ("log_rows", "workbook_rows", "posted_rows")] == [
        f(spark, small_folder).count() for f in inputs
    ]
    assert max(Counter(tuple(r)[:5] for r in found).values()) == 1

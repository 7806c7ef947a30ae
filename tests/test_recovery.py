"""Dates recovered from text that cleaning can't read, and days with unusually many bursts.  All rows are made up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from burstlens.operators.recovery import clean_with_recovered_dates, recovered_dates

#: Raw text, the date found for it and how; None where the row must not be listed.
DATES = {
    "45296": (datetime(2024, 1, 5), "serial"),
    " 45296.75 ": (datetime(2024, 1, 5, 18), "serial"),
    "45296.999999": (datetime(2024, 1, 6), "serial"),
    "45296.": (None, None),
    "4529": (None, None),
    "452966": (None, None),
    "45296\n": (None, None),
    "99999": (None, None),
    "25/12/2023": (datetime(2023, 12, 25), "day_first"),
    "25/12/2024": (None, None),
    "32/12/2023": (None, None),
    "TBC": (None, None),
    "12/25/2023": None,
    "2023-12-25": None,
    "  ": None,
    "": None,
    None: None,
}


def test_recovered_dates(spark):
    raw = spark.createDataFrame([*enumerate(DATES)], "row_id long, burst_date string").withColumn(
        "loaded_at", F.lit("2024-06-01 00:00:00").cast("timestamp")
    )
    found = {r.burst_date_text: (r.burst_date, r.read_as) for r in recovered_dates(raw).collect()}
    assert found == {text: read for text, read in DATES.items() if read is not None}
    cleaned = {r.row_id: (r.burst_date, r.month) for r in clean_with_recovered_dates(raw).collect()}
    for k, (text, read) in enumerate(DATES.items()):
        expected = (read or (datetime(2023, 12, 25) if text in ("12/25/2023", "2023-12-25") else None,))[0]
        assert cleaned[k] == (expected, expected and f"{expected:%Y-%m}"), text

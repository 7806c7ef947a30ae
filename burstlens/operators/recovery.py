"""Burst dates that cleaning can't read, read in other ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.functions import parse_burst_date, to_month
from burstlens.operators.clean import clean_incidents

DAY_ZERO = "1899-12-30"


def _read_again() -> Column:
    """``burst_date`` and ``read_as`` for raw date text that is present but
    unreadable; null for all other text.

    ``serial``: five digits, with a fraction or not, count days from
    ``DAY_ZERO`` as spreadsheets do.  ``day_first``: a slash date whose day comes
    first.  A burst can't follow its own report, so dates after ``loaded_at`` (in
    the session time zone) are not accepted.
    """
    text = F.trim("burst_date")
    unread = (text != "") & parse_burst_date(F.col("burst_date")).isNull()
    days = F.when(text.rlike(r"^[0-9]{5}(\.[0-9]+)?\z"), text).cast("double")
    seconds = F.round(days * 86400).cast("decimal(18,6)")
    serial = F.lit(DAY_ZERO).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    day_first = parse_burst_date(F.col("burst_date"), day_first=True)
    read = F.coalesce(serial, day_first)
    way = F.when(serial.isNotNull(), "serial").otherwise("day_first")
    accepted = unread & (read <= F.col("loaded_at").cast("timestamp_ntz"))
    return F.when(accepted, F.struct(read.alias("burst_date"), way.alias("read_as")))


def recovered_dates(raw: DataFrame) -> DataFrame:
    """Every row whose date text is present but unreadable, with the date found
    for it and how it was read; both are null where no way fits."""
    text = F.col("burst_date")
    unread = text.isNotNull() & (F.trim(text) != "") & parse_burst_date(text).isNull()
    found = raw.where(unread).select("row_id", text.alias("burst_date_text"), _read_again().alias("found"))
    return found.select("row_id", "burst_date_text", "found.burst_date", "found.read_as")


def clean_with_recovered_dates(raw: DataFrame) -> DataFrame:
    """``clean_incidents`` with recovered dates, and their months, filled in."""
    cleaned = clean_incidents(raw.withColumn("recovered", _read_again()["burst_date"]))
    dated = cleaned.withColumn("burst_date", F.coalesce("burst_date", "recovered"))
    return dated.withColumn("month", to_month("burst_date")).drop("recovered")

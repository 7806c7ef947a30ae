"""Burst date parsing and calendar buckets.

Raw dates arrive as text in several layouts.  Parsing is a fixed, ordered set
of layouts so the result of a row never depends on other rows:

* ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd HH:mm``, ``yyyy-MM-ddTHH:mm`` and
  ``yyyy-MM-dd`` (midnight);
* ``MM/dd/yyyy`` (midnight), or ``dd/MM/yyyy`` with ``day_first=True``.

Anything else - impossible calendar dates, bare numbers such as spreadsheet
day serials, blanks, words - gives null and the row is kept.  Everything is a
built-in expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-like layouts; hours 00-23 and minutes/seconds 00-59 so no engine rolls
# "24:00" or ":60" over into the next day.  Patterns end in \z: $ would also
# match before a final newline.
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]"
ISO_DATE_PATTERN = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( {_TIME}(:[0-5][0-9])?|T{_TIME})?\z"
SLASH_DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def parse_burst_date(raw: Column | str, day_first: bool = False) -> Column:
    """Parse raw burst date text into a zone-less timestamp, or null."""
    text = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    slash_as_iso = F.regexp_replace(text, SLASH_DATE_PATTERN, "$3-$2-$1" if day_first else "$3-$1-$2")
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))
        .when(text.rlike(SLASH_DATE_PATTERN), slash_as_iso.try_cast("timestamp_ntz"))
        .cast("timestamp_ntz")
    )


def to_month(ts: Column | str) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM``; null stays null."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def to_day(ts: Column | str) -> Column:
    """Date part of a zone-less timestamp; null stays null."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("date")

"""Posted JSON records: rebuild incident rows, rejecting bad postings whole.

A posting (``batch_id``) is rejected if any of its records is not exactly one
valid JSON object (``NaN`` tokens and truncated text are invalid) or carries a
``burst_date`` that is neither null nor ``yyyy-MM-dd HH:mm:ss`` /
``yyyy-MM-dd``.  Text fields keep the JSON text of numbers (``75`` becomes
``'75'``); values are not otherwise cleaned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


RECORD_COLUMNS = (
    "batch_id",
    "seq",
    "officer_name",
    "burst_date",
    "pipe_size",
    "region",
    "burst_location",
    "month",
    "repair_cost",
)

_TEXT_FIELDS = ("officer_name", "burst_date", "pipe_size", "region", "burst_location", "month", "repair_cost")
_PARSE_SCHEMA = ", ".join(f"{f} string" for f in _TEXT_FIELDS) + ", _corrupt string"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _strict_date(text: Column) -> Column:
    return F.when(text.rlike(STRICT_DATE_PATTERN), text.try_cast("timestamp_ntz")).cast("timestamp_ntz")


def _is_one_object(record: Column) -> Column:
    """True for the text of exactly one JSON object.

    The parser stops at the end of the first value it finds.  Text that goes
    on after an object can be closed as a list of one element or as the value
    of a key, but not as both.
    """
    parse = lambda before, after, kind: F.from_json(F.concat(F.lit(before), record, F.lit(after)), kind, _PARSE_OPTIONS)
    as_list = parse("[", "]", "array<string>")
    as_value = parse('{"value":', "}", "value string, _corrupt string")
    starts_well = record.rlike(r"^[ \t\r\n]*\{")
    return starts_well & F.coalesce((F.size(as_list) == 1) & as_value["_corrupt"].isNull(), F.lit(False))


def _own_text(name: str) -> Column:
    """A field as text.  The parser reprints numbers (100.50 as 100.5), so a
    number's text is taken from the record itself."""
    parsed = F.col(f"_r.{name}")
    written = F.regexp_extract("record", rf'"{name}"[ \t\r\n]*:[ \t\r\n]*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(written.try_cast("double") == parsed.try_cast("double"), written).otherwise(parsed).alias(name)


def parse_records(posted: DataFrame) -> DataFrame:
    """One row per record with the typed fields and a ``problem`` column
    naming what is wrong with the record, if anything.  Rows without a
    posting id belong to no posting and are left out."""
    parsed = posted.where(F.col("batch_id").isNotNull()).select(
        "batch_id", "seq", "record", F.from_json("record", _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_r")
    )
    date_text = F.col("_r.burst_date")
    burst_date = _strict_date(date_text)
    problem = (
        F.when(
            F.col("_r").isNull() | F.col("_r._corrupt").isNotNull() | ~_is_one_object(F.col("record")),
            F.lit("invalid JSON object"),
        )
        .when(date_text.isNotNull() & burst_date.isNull(), F.lit("burst_date not yyyy-MM-dd[ HH:mm:ss]"))
    )
    return parsed.select(
        "batch_id",
        "seq",
        _own_text("officer_name"),
        burst_date.alias("burst_date"),
        *map(_own_text, ("pipe_size", "region", "burst_location", "month")),
        F.col("_r.repair_cost").try_cast("double").alias("repair_cost"),
        problem.alias("problem"),
    )


def rejected_postings(posted: DataFrame) -> DataFrame:
    """Postings holding at least one bad record, with the first bad record's
    position and reason."""
    bad = parse_records(posted).where(F.col("problem").isNotNull())
    first = F.min(F.struct("seq", "problem"))
    return bad.groupBy("batch_id").agg(F.count(F.lit(1)).alias("bad_records"), first.alias("_f")).select(
        "batch_id", "bad_records", F.col("_f.seq").alias("first_bad_seq"), F.col("_f.problem").alias("reason")
    )


def read_records(posted: DataFrame) -> DataFrame:
    """Incident rows of every accepted posting (rejected postings give none)."""
    records = parse_records(posted)
    bad = records.where(F.col("problem").isNotNull()).select("batch_id").distinct()
    return records.join(bad, "batch_id", "left_anti").select(*RECORD_COLUMNS)


# Reference SQL (DuckDB dialect).  FLAGGED_RECORDS_SQL is a chain of CTEs
# ending in ``flagged``: one row per distinct record with ``bad`` set when
# read_records rejects it.  DuckDB's JSON check accepts NaN and Infinity
# tokens, so they are rejected by pattern.
FLAGGED_RECORDS_SQL = f"""
r AS (
  SELECT DISTINCT batch_id, seq, record,
         CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' AND ends_with(trim(record), '}}')
           AND NOT regexp_matches(record, '[:,\\[]\\s*-?(NaN|Infinity)') ELSE false END AS ok_json
  FROM posted_records WHERE batch_id IS NOT NULL
), p AS (
  SELECT *, CASE WHEN ok_json THEN json_extract_string(record, '$.burst_date') END AS date_text FROM r
), flagged AS (
  SELECT *, NOT ok_json OR (date_text IS NOT NULL AND (NOT regexp_matches(date_text, '{STRICT_DATE_PATTERN}')
            OR TRY_CAST(date_text AS TIMESTAMP) IS NULL)) AS bad
  FROM p
)"""

ACCEPTED_RECORDS_SELECT = """
SELECT batch_id, seq,
       json_extract_string(record, '$.officer_name') AS officer_name,
       TRY_CAST(date_text AS TIMESTAMP) AS burst_date,
       json_extract_string(record, '$.pipe_size') AS pipe_size,
       json_extract_string(record, '$.region') AS region,
       json_extract_string(record, '$.burst_location') AS burst_location,
       json_extract_string(record, '$.month') AS month,
       TRY_CAST(json_extract_string(record, '$.repair_cost') AS DOUBLE) AS repair_cost
FROM flagged
WHERE batch_id NOT IN (SELECT batch_id FROM flagged WHERE bad)
"""

READ_RECORDS_SQL = f"WITH {FLAGGED_RECORDS_SQL}\n{ACCEPTED_RECORDS_SELECT}"

REJECTED_POSTINGS_SQL = f"""
WITH {FLAGGED_RECORDS_SQL},
bad AS (
  SELECT batch_id, seq,
         CASE WHEN NOT ok_json THEN 'invalid JSON object' ELSE 'burst_date not yyyy-MM-dd[ HH:mm:ss]' END AS reason
  FROM flagged WHERE bad
)
SELECT batch_id, count(*) AS bad_records, min(seq) AS first_bad_seq, arg_min(reason, seq) AS reason
FROM bad GROUP BY batch_id
"""

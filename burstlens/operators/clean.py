"""Cleaning: conform raw incident rows to the canonical schema.

Every function here is a narrow, row-local projection: no shuffle, no row is
dropped or merged, and filters on the output can still reach the Parquet
scan for the columns that pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.functions.headers import EXEMPT_COLUMNS
from burstlens.functions import (
    blank_to_unknown,
    map_header,
    normalize_header,
    null_non_finite_column,
    parse_burst_date,
    pipe_size_label,
    to_day,
    to_month,
)
from burstlens.schema import CANONICAL_FIELDS, CLEAN_COLUMNS, FILLED_TEXT_FIELDS, UNKNOWN

_CANONICAL_TYPES = {
    "officer_name": "string",
    "burst_date": "string",
    "pipe_size": "string",
    "region": "string",
    "burst_location": "string",
}


class HeaderCollision(ValueError):
    """Two columns would get the same name under the header rules."""


def conform_headers(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Rename any table's columns onto the canonical fields: normalise each
    name, then apply the header rules (``overrides`` first).  ``source_file``
    and ``row_id`` are kept as they are.  Raises ``HeaderCollision`` naming
    both columns when two would get the same name."""
    names: dict[str, str] = {}
    mapped = F.array(*[map_header(normalize_header(F.lit(c)), overrides) for c in df.columns])
    targets = df.sparkSession.range(1).select(mapped).first()[0]
    for original, target in zip(df.columns, targets, strict=True):
        target = original if original in EXEMPT_COLUMNS else target
        if target in names.values():
            other = next(k for k, v in names.items() if v == target)
            raise HeaderCollision(f"columns {other!r} and {original!r} both map to {target!r}; pass an override")
        names[original] = target
    return df.select(*[F.col(f"`{c}`").alias(t) for c, t in names.items()])


def ensure_columns(df: DataFrame, fields: Mapping[str, str] | None = None) -> DataFrame:
    """Add every absent canonical field as an all-null column."""
    fields = dict(_CANONICAL_TYPES if fields is None else fields)
    missing = {name: F.lit(None).cast(dtype) for name, dtype in fields.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def parse_dates(df: DataFrame, column: str = "burst_date", day_first: bool = False) -> DataFrame:
    """Replace raw date text with a zone-less timestamp; unreadable gives null."""
    return df.withColumn(column, parse_burst_date(F.col(column), day_first=day_first))


def fill_unknown(df: DataFrame, columns: tuple[str, ...] = FILLED_TEXT_FIELDS) -> DataFrame:
    """Null or empty officer, region and location become ``'Unknown'``."""
    return df.withColumns({c: blank_to_unknown(c) for c in columns})


def label_pipe_size(df: DataFrame, column: str = "pipe_size") -> DataFrame:
    """Turn raw size cells into stable labels (see ``pipe_size_label``)."""
    return df.withColumn(column, pipe_size_label(column))


def with_month(df: DataFrame) -> DataFrame:
    """Attach ``month`` (``yyyy-MM``) from ``burst_date``."""
    return df.withColumn("month", to_month("burst_date"))


def with_day(df: DataFrame) -> DataFrame:
    """Attach ``day``, the date part of ``burst_date``."""
    return df.withColumn("day", to_day("burst_date"))


def null_non_finite(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null out NaN and infinities in the chosen (default: all) columns,
    at any nesting depth, so the rows can be written as valid JSON."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(types) if columns is None else columns
    return df.withColumns({n: null_non_finite_column(F.col(f"`{n}`"), types[n]) for n in names})


def clean_columns(day_first: bool = False) -> dict[str, Column]:
    """The cleaning of the five canonical fields plus ``month`` as expressions
    over the raw columns of the same names."""
    burst_date = parse_burst_date(F.col("burst_date"), day_first=day_first)
    return {
        "officer_name": blank_to_unknown("officer_name"),
        "burst_date": burst_date,
        "pipe_size": pipe_size_label("pipe_size"),
        "region": blank_to_unknown("region"),
        "burst_location": blank_to_unknown("burst_location"),
        "month": to_month(burst_date),
    }


def clean_incidents(raw: DataFrame, day_first: bool = False, keep_extra: bool = True) -> DataFrame:
    """Clean raw burst rows into the canonical incident schema.

    Absent canonical fields are added as nulls, dates are parsed, missing text
    becomes ``'Unknown'`` and sizes get stable labels.  ``row_id`` and
    ``source_file`` identify rows (``source_file`` defaults to ``''`` for
    table input without one); ``repair_cost`` and, with ``keep_extra``, any
    other column pass through.  One output row per input row.
    """
    df = ensure_columns(raw)
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.lit(""))
    if "repair_cost" not in df.columns:
        df = df.withColumn("repair_cost", F.lit(None).cast("double"))
    exprs = clean_columns(day_first)
    out = [exprs[c].alias(c) if c in exprs else F.col(c) for c in CLEAN_COLUMNS]
    if keep_extra:
        out += [F.col(c) for c in df.columns if c not in CLEAN_COLUMNS]
    return df.select(*out)


def filter_incidents(df: DataFrame, field: str = "officer_name", value: str = "") -> DataFrame:
    """Keep the rows whose ``field`` equals ``value`` exactly."""
    if field not in ("officer_name", "region", "pipe_size"):
        raise ValueError(f"cannot filter incidents on {field!r}; use officer_name, region or pipe_size")
    return df.where(F.col(field) == F.lit(value))


def raw_prefilter(field: str, value: str) -> Column | None:
    """A condition on the raw column that every row whose cleaned ``field``
    equals ``value`` satisfies, simple enough for the Parquet scan to skip
    row groups with; ``None`` when no such condition is cheaper than
    reading everything (for ``'Unknown'``, which also stands for nulls).

    Apply it to the raw rows before cleaning and keep the exact filter on
    the cleaned value after it.
    """
    if value == UNKNOWN or value == "":
        return None
    if field in ("officer_name", "region"):
        return F.col(field) == F.lit(value)
    if field == "pipe_size":
        if value.isdigit():
            return F.col(field).isin(value, value + ".0")
        return F.col(field) == F.lit(value)
    return None


def unparsed_dates(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Rows whose date text is present but unreadable (a quarantine list)."""
    text = F.col("burst_date")
    return raw.where(
        text.isNotNull() & (F.trim(text) != "") & parse_burst_date(text, day_first=day_first).isNull()
    ).select("row_id", "source_file", "sheet_row", text.alias("burst_date_text"))


__all__ = [
    "CANONICAL_FIELDS",
    "HeaderCollision",
    "clean_columns",
    "conform_headers",
    "clean_incidents",
    "ensure_columns",
    "fill_unknown",
    "filter_incidents",
    "label_pipe_size",
    "null_non_finite",
    "parse_dates",
    "raw_prefilter",
    "unparsed_dates",
    "with_day",
    "with_month",
]


# Reference SQL (DuckDB dialect) over the raw ``burst_log`` table, stating
# what the cleaning above returns.  The other reference queries build on it.
_SQL_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?|T([01][0-9]|2[0-3]):[0-5][0-9])?$'"
_SQL_SLASH = "'^([0-9]{2})/([0-9]{2})/([0-9]{4})$'"


def burst_date_sql(column: str, day_first: bool = False) -> str:
    """DuckDB expression parsing raw date text like ``parse_burst_date``."""
    t = f"trim({column})"
    swap = r"'\3-\2-\1'" if day_first else r"'\3-\1-\2'"
    return (
        f"CASE WHEN regexp_matches({t}, {_SQL_ISO}) THEN TRY_CAST({t} AS TIMESTAMP) "
        f"WHEN regexp_matches({t}, {_SQL_SLASH}) THEN TRY_CAST(regexp_replace({t}, {_SQL_SLASH}, {swap}) AS TIMESTAMP) END"
    )


def unknown_sql(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR {column} = '' THEN 'Unknown' ELSE {column} END"


PIPE_SIZE_SQL = (
    "CASE WHEN pipe_size IS NULL OR pipe_size = '' OR lower(pipe_size) = 'nan' THEN 'Unknown' "
    "WHEN regexp_matches(pipe_size, '^[0-9]+\\.0$') THEN substr(pipe_size, 1, length(pipe_size) - 2) "
    "ELSE pipe_size END"
)

CLEANED_INCIDENTS_SQL = f"""
SELECT row_id, source_file, officer_name, burst_date, pipe_size, region, burst_location,
       strftime(burst_date, '%Y-%m') AS month, repair_cost
FROM (
  SELECT row_id, source_file,
         {unknown_sql('officer_name')} AS officer_name,
         {burst_date_sql('burst_date')} AS burst_date,
         {PIPE_SIZE_SQL} AS pipe_size,
         {unknown_sql('region')} AS region,
         {unknown_sql('burst_location')} AS burst_location,
         repair_cost
  FROM burst_log
)
"""


def with_clean(select: str) -> str:
    """A reference query over the cleaned incidents, named ``clean``."""
    return f"WITH clean AS ({CLEANED_INCIDENTS_SQL})\n{select}"


PARSE_DATES_SQL = f"SELECT row_id, {burst_date_sql('burst_date')} AS burst_date FROM burst_log"
PARSE_DATES_DAY_FIRST_SQL = f"SELECT row_id, {burst_date_sql('burst_date', True)} AS burst_date FROM burst_log"
FILL_UNKNOWN_SQL = (
    f"SELECT row_id, {unknown_sql('officer_name')} AS officer_name, {unknown_sql('region')} AS region, "
    f"{unknown_sql('burst_location')} AS burst_location FROM burst_log"
)
LABEL_PIPE_SIZE_SQL = f"SELECT row_id, {PIPE_SIZE_SQL} AS pipe_size FROM burst_log"
WITH_MONTH_SQL = with_clean("SELECT row_id, month FROM clean")
WITH_DAY_SQL = with_clean("SELECT row_id, CAST(burst_date AS DATE) AS day FROM clean")
NULL_NON_FINITE_SQL = (
    "SELECT row_id, CASE WHEN isnan(repair_cost) OR isinf(repair_cost) THEN NULL ELSE repair_cost END AS repair_cost "
    "FROM burst_log"
)
FILTER_INCIDENTS_SQL = with_clean("SELECT * FROM clean WHERE officer_name = 'Tamsin Quenby'")
UNPARSED_DATES_SQL = (
    "SELECT row_id, source_file, sheet_row, burst_date AS burst_date_text FROM burst_log "
    f"WHERE burst_date IS NOT NULL AND trim(burst_date) <> '' AND ({burst_date_sql('burst_date')}) IS NULL"
)

"""Headline figures and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.functions import blank_to_unknown, parse_burst_date, percent_of, pipe_size_label
from burstlens.operators.clean import PIPE_SIZE_SQL, burst_date_sql, unknown_sql, with_clean
from burstlens.operators.grouping import (
    FIRST_BURST,
    LAST_BURST,
    TALLIED_DATES,
    TALLIED_ROWS,
    UNKNOWN_LOCATIONS,
    rows,
    tally,
)
from burstlens.schema import UNKNOWN


def headline_figures(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every headline figure in one aggregation pass (one row, or one per
    ``by`` group): rows, distinct officers/regions/sizes, first and last
    burst, and the missing-value counts.  ``overview``, ``date_range`` and
    ``missing_data`` can all be read off this row.

    The incidents, or a tally of them, are first counted per officer, region
    and size; distinct values are found among those counts.
    """
    officer = F.col("officer_name")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(TALLIED_ROWS))), F.lit(0))

    total = F.coalesce(F.sum(TALLIED_ROWS), F.lit(0))
    return tally(df, *by, "officer_name", "region", "pipe_size").groupBy(*by).agg(
        total.alias("total"),
        F.count_distinct("officer_name").alias("officers"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("pipe_size").alias("sizes"),
        F.min(FIRST_BURST).alias("lo"),
        F.max(LAST_BURST).alias("hi"),
        rows_where(officer.isNull()).alias("officer_null"),
        rows_where(officer.isNull() | (officer == UNKNOWN)).alias("officer_unknown"),
        (total - F.coalesce(F.sum(TALLIED_DATES), F.lit(0))).alias("date_null"),
        rows_where(F.col("pipe_size") == UNKNOWN).alias("size_unknown"),
        rows_where(F.col("region") == UNKNOWN).alias("region_unknown"),
        F.coalesce(F.sum(UNKNOWN_LOCATIONS), F.lit(0)).alias("location_unknown"),
    )


def overview_from_headline(headline: DataFrame) -> DataFrame:
    return headline.select(
        F.col("total").alias("total_bursts"),
        F.col("total").alias("total_records"),
        F.col("officers").alias("unique_officers"),
        F.col("regions").alias("unique_regions"),
        F.col("sizes").alias("unique_pipe_sizes"),
    )


def date_range_from_headline(headline: DataFrame) -> DataFrame:
    return headline.select(
        F.coalesce(F.date_format("lo", "yyyy-MM-dd"), F.lit(UNKNOWN)).alias("start_date"),
        F.coalesce(F.date_format("hi", "yyyy-MM-dd"), F.lit(UNKNOWN)).alias("end_date"),
    )


def missing_data_from_headline(headline: DataFrame) -> DataFrame:
    return headline.select(
        F.stack(
            F.lit(5),
            F.lit("officer_name"), "officer_null", "officer_unknown",
            F.lit("burst_date"), "date_null", "date_null",
            F.lit("pipe_size"), "size_unknown", "size_unknown",
            F.lit("region"), "region_unknown", "region_unknown",
            F.lit("burst_location"), "location_unknown", "location_unknown",
        ).alias("field", "missing_count", "null_or_unknown_count")
    )


def overview(df: DataFrame) -> DataFrame:
    """One row: total rows and exact distinct officers, regions and sizes.

    Figures that include new loads need only the tallies of both: see ``tally``.
    """
    return overview_from_headline(headline_figures(df))


def date_range(df: DataFrame) -> DataFrame:
    """One row: first and last burst date as ``yyyy-MM-dd``, or ``'Unknown'``."""
    return df.agg(F.min("burst_date").alias("_lo"), F.max("burst_date").alias("_hi")).select(
        F.coalesce(F.date_format("_lo", "yyyy-MM-dd"), F.lit(UNKNOWN)).alias("start_date"),
        F.coalesce(F.date_format("_hi", "yyyy-MM-dd"), F.lit(UNKNOWN)).alias("end_date"),
    )


def missing_data(df: DataFrame) -> DataFrame:
    """Five rows ``(field, missing_count, null_or_unknown_count)``.

    ``missing_count`` counts null officers (always 0 after cleaning, as the
    upload view reports it), null dates, and ``'Unknown'`` for the other
    three; ``null_or_unknown_count`` counts the officer's ``'Unknown'`` too.
    """
    officer, date = F.col("officer_name"), F.col("burst_date")
    counts = df.agg(
        F.count_if(officer.isNull()).alias("officer_null"),
        F.count_if(officer.isNull() | (officer == UNKNOWN)).alias("officer_unknown"),
        F.count_if(date.isNull()).alias("date_null"),
        F.count_if(F.col("pipe_size") == UNKNOWN).alias("size_unknown"),
        F.count_if(F.col("region") == UNKNOWN).alias("region_unknown"),
        F.count_if(F.col("burst_location") == UNKNOWN).alias("location_unknown"),
    )
    return counts.select(
        F.stack(
            F.lit(5),
            F.lit("officer_name"), "officer_null", "officer_unknown",
            F.lit("burst_date"), "date_null", "date_null",
            F.lit("pipe_size"), "size_unknown", "size_unknown",
            F.lit("region"), "region_unknown", "region_unknown",
            F.lit("burst_location"), "location_unknown", "location_unknown",
        ).alias("field", "missing_count", "null_or_unknown_count")
    )


def leading_column_cardinality(df: DataFrame, n: int = 3) -> DataFrame:
    """Row count and distinct non-null values of the first ``n`` columns of
    any table, whatever they are called (a fallback profile)."""
    names = df.columns[:n]
    if not names:
        return df.sparkSession.createDataFrame(
            [], "position bigint, column_name string, distinct_values bigint, total_records bigint"
        )
    counts = df.agg(
        rows().alias("_total"),
        *[F.count_distinct(F.col(f"`{c}`")).alias(f"_d{i}") for i, c in enumerate(names)],
    )
    stacked = []
    for i, c in enumerate(names):
        stacked += [F.lit(i).cast("bigint"), F.lit(c), F.col(f"_d{i}")]
    return counts.select(
        F.stack(F.lit(len(names)), *stacked).alias("position", "column_name", "distinct_values"),
        F.col("_total").alias("total_records"),
    )


def distinct_values(df: DataFrame, fields: tuple[str, ...] = ("officer_name", "region", "pipe_size")) -> DataFrame:
    """``(field, value)`` for every distinct value of each field, in one pass."""
    pairs = []
    for f in fields:
        pairs += [F.lit(f), F.col(f)]
    return df.select(F.stack(F.lit(len(fields)), *pairs).alias("field", "value")).distinct()


def file_quality_profile(raw: DataFrame) -> DataFrame:
    """Per upload (``source_file``): rows, undated rows, unreadable dates and
    rows whose officer, size, region or location is ``'Unknown'``.

    Reads the raw feed so that unreadable date text can be told apart from a
    missing date; one shuffle on ``source_file`` with map-side partial counts.
    """
    text = F.col("burst_date")
    parsed = parse_burst_date(text)
    return raw.groupBy("source_file").agg(
        rows().alias("total_rows"),
        F.count_if(parsed.isNull()).alias("undated_rows"),
        F.count_if(text.isNotNull() & (F.trim(text) != "") & parsed.isNull()).alias("unparsed_dates"),
        F.count_if(blank_to_unknown("officer_name") == UNKNOWN).alias("unknown_officer"),
        F.count_if(pipe_size_label("pipe_size") == UNKNOWN).alias("unknown_pipe_size"),
        F.count_if(blank_to_unknown("region") == UNKNOWN).alias("unknown_region"),
        F.count_if(blank_to_unknown("burst_location") == UNKNOWN).alias("unknown_location"),
    )


def file_quality_trend(raw: DataFrame) -> DataFrame:
    """Per load month (``yyyy-MM`` of ``loaded_at`` in the session time
    zone): rows loaded, rows without a readable date, rows whose date text
    was present but unreadable, and the undated share in percent (2
    decimals, half-to-even) - to watch the feed's quality over time."""
    text = F.col("burst_date")
    parsed = parse_burst_date(text)
    per_month = raw.groupBy(F.date_format("loaded_at", "yyyy-MM").alias("load_month")).agg(
        rows().alias("total_rows"),
        F.count_if(parsed.isNull()).alias("undated_rows"),
        F.count_if(text.isNotNull() & (F.trim(text) != "") & parsed.isNull()).alias("unparsed_dates"),
    )
    return per_month.withColumn("undated_share", percent_of(F.col("undated_rows"), F.col("total_rows"), 2))


def arrival_lag(raw: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per load month (``yyyy-MM`` of ``loaded_at`` in the session time
    zone): rows loaded, rows with a readable burst date, rows loaded more
    than ``late_after_days`` days after their burst, and the longest delay in
    days - to watch the feed for late uploads.  Late rows are counted, never
    dropped, everywhere else."""
    lag = F.datediff(F.to_date("loaded_at"), F.to_date(parse_burst_date(F.col("burst_date"))))
    return raw.groupBy(F.date_format("loaded_at", "yyyy-MM").alias("load_month")).agg(
        rows().alias("total_rows"),
        F.count(lag).alias("dated_rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.max(lag).cast("bigint").alias("max_lag_days"),
    )


def repeated_incidents(df: DataFrame) -> DataFrame:
    """Sets of rows alike in all five canonical fields (null date equal to
    null date) that hold two or more rows; nothing is removed."""
    fields = ["officer_name", "burst_date", "pipe_size", "region", "burst_location"]
    return (
        df.groupBy(*fields)
        .agg(rows().alias("copies"), F.min("row_id").alias("first_row_id"))
        .where(F.col("copies") >= 2)
    )


# Reference SQL (DuckDB dialect) stating what the profiles above return.

OVERVIEW_SQL = with_clean(
    "SELECT count(*) AS total_bursts, count(*) AS total_records, count(DISTINCT officer_name) AS unique_officers, "
    "count(DISTINCT region) AS unique_regions, count(DISTINCT pipe_size) AS unique_pipe_sizes FROM clean"
)
DATE_RANGE_SQL = with_clean(
    "SELECT coalesce(strftime(min(burst_date), '%Y-%m-%d'), 'Unknown') AS start_date, "
    "coalesce(strftime(max(burst_date), '%Y-%m-%d'), 'Unknown') AS end_date FROM clean"
)
MISSING_DATA_SQL = with_clean(
    """SELECT * FROM (
  SELECT 'officer_name' AS field, CAST(count(*) FILTER (WHERE officer_name IS NULL) AS BIGINT) AS missing_count,
         CAST(count(*) FILTER (WHERE officer_name IS NULL OR officer_name = 'Unknown') AS BIGINT) AS null_or_unknown_count FROM clean
  UNION ALL SELECT 'burst_date', count(*) FILTER (WHERE burst_date IS NULL), count(*) FILTER (WHERE burst_date IS NULL) FROM clean
  UNION ALL SELECT 'pipe_size', count(*) FILTER (WHERE pipe_size = 'Unknown'), count(*) FILTER (WHERE pipe_size = 'Unknown') FROM clean
  UNION ALL SELECT 'region', count(*) FILTER (WHERE region = 'Unknown'), count(*) FILTER (WHERE region = 'Unknown') FROM clean
  UNION ALL SELECT 'burst_location', count(*) FILTER (WHERE burst_location = 'Unknown'),
                   count(*) FILTER (WHERE burst_location = 'Unknown') FROM clean)"""
)
LEADING_COLUMN_CARDINALITY_SQL = """
SELECT CAST(0 AS BIGINT) AS position, 'row_id' AS column_name, count(DISTINCT row_id) AS distinct_values, count(*) AS total_records FROM burst_log
UNION ALL SELECT 1, 'source_file', count(DISTINCT source_file), count(*) FROM burst_log
UNION ALL SELECT 2, 'sheet_row', count(DISTINCT sheet_row), count(*) FROM burst_log
"""
DISTINCT_VALUES_SQL = with_clean(
    "SELECT DISTINCT 'officer_name' AS field, officer_name AS value FROM clean "
    "UNION SELECT DISTINCT 'region', region FROM clean UNION SELECT DISTINCT 'pipe_size', pipe_size FROM clean"
)
FILE_QUALITY_PROFILE_SQL = f"""
SELECT source_file, count(*) AS total_rows,
       count(*) FILTER (WHERE parsed IS NULL) AS undated_rows,
       count(*) FILTER (WHERE burst_date IS NOT NULL AND trim(burst_date) <> '' AND parsed IS NULL) AS unparsed_dates,
       count(*) FILTER (WHERE {unknown_sql('officer_name')} = 'Unknown') AS unknown_officer,
       count(*) FILTER (WHERE ({PIPE_SIZE_SQL}) = 'Unknown') AS unknown_pipe_size,
       count(*) FILTER (WHERE {unknown_sql('region')} = 'Unknown') AS unknown_region,
       count(*) FILTER (WHERE {unknown_sql('burst_location')} = 'Unknown') AS unknown_location
FROM (SELECT *, {burst_date_sql('burst_date')} AS parsed FROM burst_log)
GROUP BY source_file
"""
REPEATED_INCIDENTS_SQL = with_clean(
    "SELECT officer_name, burst_date, pipe_size, region, burst_location, count(*) AS copies, min(row_id) AS first_row_id "
    "FROM clean GROUP BY officer_name, burst_date, pipe_size, region, burst_location HAVING count(*) >= 2"
)

"""Per-officer, per-region and per-size summaries.

Two meanings of ``total_bursts`` are kept on purpose: summaries count all of
a group's rows, while the analytics and report views (``officer_performance``,
``regional_analysis``, ``region_report``, ``pipe_size_report``) count only
dated rows.  Their modes and distinct counts still see every row, and a
wholly undated group appears with 0.

Every function takes ``by``: extra leading grouping columns (for example
``batch_id``) so that many independent inputs are summarised in one job
without mixing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstlens.functions import percent_of
from burstlens.operators.clean import filter_incidents, with_clean
from burstlens.operators.numbering import number_rows
from burstlens.operators.grouping import (
    TOTAL,
    count_by,
    dated_rows,
    distinct_values,
    first_seen,
    rows,
    top_value,
    top_with_count,
    total,
    value_counts,
)

RECORD_FIELDS = ("row_id", "source_file", "burst_date", "pipe_size", "region", "burst_location", "month")


def officer_summary(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per officer: rows, distinct regions and most common size (mode)."""
    keys = [*by, "officer_name"]
    return value_counts(df, keys, ["region", "pipe_size"]).groupBy(*keys).agg(
        total("region").alias(TOTAL),
        distinct_values("region").alias("unique_regions"),
        top_value("pipe_size")["value"].alias("most_common_pipe_size"),
    )


def officer_pipe_size_counts(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per (officer, size) pair that occurs."""
    return count_by(df, *by, "officer_name", "pipe_size")


def officer_records(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each officer's rows as one array in order of date (nulls last),
    source file and row id.

    One officer's array is necessarily built in one task, so this serves
    drill-down on bounded officers; ``sort_incidents`` gives the same order
    as flat, numbered rows at any size.
    """
    elem = F.struct(
        F.col("burst_date").isNull().alias("_undated"),
        F.col("burst_date").alias("_date"),
        F.col("source_file").alias("_source"),
        F.col("row_id").alias("_row"),
        *[F.col(c).alias(c) for c in RECORD_FIELDS],
    )
    collected = df.groupBy(*by, "officer_name").agg(F.sort_array(F.collect_list(elem)).alias("_sorted"))
    return collected.select(
        *by,
        "officer_name",
        F.transform("_sorted", lambda x: F.struct(*[x.getField(c).alias(c) for c in RECORD_FIELDS])).alias("records"),
    )


def officer_records_flat(df: DataFrame) -> DataFrame:
    """Each officer's rows as flat rows numbered 1..n in drill-down order
    (date with nulls last, source file, row id): the same content as
    ``officer_records`` without building any officer's rows in one task."""
    order = [F.col("burst_date").asc_nulls_last(), F.col("source_file").asc(), F.col("row_id").asc()]
    rows_ = df.select("officer_name", *RECORD_FIELDS)
    return number_rows(rows_, order, by=("officer_name",)).select("officer_name", "position", *RECORD_FIELDS)


def region_summary(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per region: rows, top officer, most common size, distinct officers."""
    return _region_figures(df, by).drop("most_common_pipe_count")


def _region_figures(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    keys = [*by, "region"]
    return value_counts(df, keys, ["officer_name", "pipe_size"]).groupBy(*keys).agg(
        total("officer_name").alias(TOTAL),
        top_value("officer_name")["value"].alias("top_officer"),
        top_value("pipe_size")["value"].alias("most_common_pipe_size"),
        distinct_values("officer_name").alias("unique_officers"),
        top_value("pipe_size")["n"].alias("most_common_pipe_count"),
    )


def region_detail(df: DataFrame, region: str) -> DataFrame:
    """Drill-down for one region; no rows if the region never occurs."""
    return _region_figures(filter_incidents(df, "region", region)).select(
        "region", TOTAL, "unique_officers", "top_officer", "most_common_pipe_size", "most_common_pipe_count"
    )


def pipe_size_summary(df: DataFrame, by: tuple[str, ...] = (), counts: DataFrame | None = None) -> DataFrame:
    """Per size: rows, top region (first-seen ties) and top officer (mode).
    With ``counts``, a tally of the same incidents, only ties read the incidents."""
    keys = [*by, "pipe_size"]
    base = value_counts(df if counts is None else counts, keys, ["officer_name"]).groupBy(*keys).agg(
        total("officer_name").alias(TOTAL), top_value("officer_name")["value"].alias("top_officer")
    )
    regions = first_seen(df, keys, "region", "top_region", counts)
    return base.join(regions, keys).select(*keys, TOTAL, "top_region", "top_officer")


def officer_performance(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per officer: dated rows and the most common size over all rows."""
    keys = [*by, "officer_name"]
    return value_counts(df, keys, ["pipe_size"]).groupBy(*keys).agg(
        total("pipe_size", "dated").alias(TOTAL),
        top_value("pipe_size")["value"].alias("most_common_pipe_size"),
    )


def regional_analysis(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per region: dated rows and distinct officers over all rows."""
    return df.groupBy(*by, "region").agg(
        dated_rows().alias(TOTAL),
        F.count_distinct("officer_name").alias("unique_officers"),
    )


def officer_report(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Officer Analysis sheet: rows, regions covered, main size (first-seen)."""
    keys = [*by, "officer_name"]
    base = df.groupBy(*keys).agg(rows().alias(TOTAL), F.count_distinct("region").alias("regions_covered"))
    sizes = first_seen(df, keys, "pipe_size", "most_common_pipe_size")
    return base.join(sizes, keys).select(*keys, TOTAL, "regions_covered", "most_common_pipe_size")


def region_report(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Regional Analysis sheet: dated rows, officers, main size (mode)."""
    keys = [*by, "region"]
    return value_counts(df, keys, ["officer_name", "pipe_size"]).groupBy(*keys).agg(
        total("officer_name", "dated").alias(TOTAL),
        distinct_values("officer_name").alias("unique_officers"),
        top_value("pipe_size")["value"].alias("most_common_pipe_size"),
    )


def with_share(counts: DataFrame, decimals: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``percentage``: each row's share of the summed ``total_bursts``
    (per ``by`` group).  The window runs over aggregated rows only."""
    whole = F.sum(TOTAL).over(Window.partitionBy(*by))
    return counts.withColumn("percentage", percent_of(F.col(TOTAL), whole, decimals))


def pipe_size_report(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pipe Size Analysis sheet: dated rows, share of dated rows (2
    decimals) and most active officer (mode)."""
    per_size = value_counts(df, [*by, "pipe_size"], ["officer_name"]).groupBy(*by, "pipe_size").agg(
        total("officer_name", "dated").alias(TOTAL), top_value("officer_name")["value"].alias("most_active_officer")
    )
    return with_share(per_size, 2, by).select(*by, "pipe_size", TOTAL, "percentage", "most_active_officer")


def officer_detail(df: DataFrame, officer: str) -> DataFrame:
    """Drill-down for one officer; no rows if the officer never occurs."""
    mine = filter_incidents(df, "officer_name", officer)
    base = mine.groupBy("officer_name").agg(rows().alias(TOTAL), F.count_distinct("region").alias("unique_regions"))
    top = top_with_count(mine, ["officer_name"], "pipe_size", "most_common_pipe_size", "most_common_pipe_count")
    return base.join(top, "officer_name").select(
        "officer_name", TOTAL, "unique_regions", "most_common_pipe_size", "most_common_pipe_count"
    )


def officer_breakdowns(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each officer's rows by day, by size and by region in one long table.

    Undated rows give no ``day`` row but count in the other two.
    """
    day = F.date_format(F.col("burst_date").cast("date"), "yyyy-MM-dd")
    long = df.select(
        *by,
        "officer_name",
        F.stack(
            F.lit(3),
            F.lit("day"), day,
            F.lit("pipe_size"), F.col("pipe_size"),
            F.lit("region"), F.col("region"),
        ).alias("dimension", "value"),
    ).where(F.col("value").isNotNull())
    return count_by(long, *by, "officer_name", "dimension", "value")


def pipe_size_share(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each size's percentage of all dated rows, 2 decimals, half-to-even."""
    return with_share(df.groupBy(*by, "pipe_size").agg(dated_rows().alias(TOTAL)), 2, by)


def region_share(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each region's percentage of all rows, 1 decimal, half-to-even."""
    return with_share(count_by(df, *by, "region"), 1, by)


# Reference SQL (DuckDB dialect) stating what the summaries above return.
# Most-frequent values are spelled out with ORDER BY so the tie rules are
# explicit: smallest value for "mode", earliest canonical row for
# "first-seen".


def _mode_sql(key: str, value: str, alias: str) -> str:
    return (
        f"SELECT {key}, {value} AS {alias} FROM (SELECT {key}, {value}, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY count(*) DESC, {value}) AS rn FROM clean GROUP BY {key}, {value}) WHERE rn = 1"
    )


def _first_seen_sql(key: str, value: str, alias: str) -> str:
    ordered = (
        "SELECT *, row_number() OVER (ORDER BY officer_name, burst_date NULLS LAST, source_file, row_id) AS ord FROM clean"
    )
    per_value = f"SELECT {key}, {value}, count(*) AS n, min(ord) AS first FROM ({ordered}) GROUP BY {key}, {value}"
    return (
        f"SELECT {key}, {value} AS {alias} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY n DESC, first) AS rn FROM ({per_value})) WHERE rn = 1"
    )


def _share_sql(n: str, total: str, decimals: int) -> str:
    scale = 10**decimals
    return f"round_even(CAST({n} AS DOUBLE) / NULLIF(CAST({total} AS DOUBLE), 0) * 100 * {scale}, 0) / {scale}"


OFFICER_SUMMARY_SQL = with_clean(
    f"""SELECT g.officer_name, g.total_bursts, g.unique_regions, m.most_common_pipe_size
FROM (SELECT officer_name, count(*) AS total_bursts, count(DISTINCT region) AS unique_regions FROM clean GROUP BY 1) g
JOIN ({_mode_sql('officer_name', 'pipe_size', 'most_common_pipe_size')}) m USING (officer_name)"""
)
OFFICER_PIPE_SIZE_COUNTS_SQL = with_clean(
    "SELECT officer_name, pipe_size, count(*) AS total_bursts FROM clean GROUP BY 1, 2"
)
REGION_SUMMARY_SQL = with_clean(
    f"""SELECT g.region, g.total_bursts, o.top_officer, s.most_common_pipe_size, g.unique_officers
FROM (SELECT region, count(*) AS total_bursts, count(DISTINCT officer_name) AS unique_officers FROM clean GROUP BY 1) g
JOIN ({_mode_sql('region', 'officer_name', 'top_officer')}) o USING (region)
JOIN ({_mode_sql('region', 'pipe_size', 'most_common_pipe_size')}) s USING (region)"""
)
PIPE_SIZE_SUMMARY_SQL = with_clean(
    f"""SELECT g.pipe_size, g.total_bursts, r.top_region, o.top_officer
FROM (SELECT pipe_size, count(*) AS total_bursts FROM clean GROUP BY 1) g
JOIN ({_first_seen_sql('pipe_size', 'region', 'top_region')}) r USING (pipe_size)
JOIN ({_mode_sql('pipe_size', 'officer_name', 'top_officer')}) o USING (pipe_size)"""
)
OFFICER_PERFORMANCE_SQL = with_clean(
    f"""SELECT g.officer_name, g.total_bursts, m.most_common_pipe_size
FROM (SELECT officer_name, count(burst_date) AS total_bursts FROM clean GROUP BY 1) g
JOIN ({_mode_sql('officer_name', 'pipe_size', 'most_common_pipe_size')}) m USING (officer_name)"""
)
REGIONAL_ANALYSIS_SQL = with_clean(
    "SELECT region, count(burst_date) AS total_bursts, count(DISTINCT officer_name) AS unique_officers FROM clean GROUP BY 1"
)
OFFICER_REPORT_SQL = with_clean(
    f"""SELECT g.officer_name, g.total_bursts, g.regions_covered, f.most_common_pipe_size
FROM (SELECT officer_name, count(*) AS total_bursts, count(DISTINCT region) AS regions_covered FROM clean GROUP BY 1) g
JOIN ({_first_seen_sql('officer_name', 'pipe_size', 'most_common_pipe_size')}) f USING (officer_name)"""
)
REGION_REPORT_SQL = with_clean(
    f"""SELECT g.region, g.total_bursts, g.unique_officers, m.most_common_pipe_size
FROM (SELECT region, count(burst_date) AS total_bursts, count(DISTINCT officer_name) AS unique_officers FROM clean GROUP BY 1) g
JOIN ({_mode_sql('region', 'pipe_size', 'most_common_pipe_size')}) m USING (region)"""
)
PIPE_SIZE_REPORT_SQL = with_clean(
    f"""SELECT g.pipe_size, g.total_bursts, {_share_sql('g.total_bursts', 'sum(g.total_bursts) OVER ()', 2)} AS percentage,
       m.most_active_officer
FROM (SELECT pipe_size, count(burst_date) AS total_bursts FROM clean GROUP BY 1) g
JOIN ({_mode_sql('pipe_size', 'officer_name', 'most_active_officer')}) m USING (pipe_size)"""
)
OFFICER_DETAIL_SQL = with_clean(
    """SELECT u.officer_name, u.total AS total_bursts, u.unique_regions,
       t.pipe_size AS most_common_pipe_size, t.n AS most_common_pipe_count
FROM (SELECT officer_name, count(*) AS total, count(DISTINCT region) AS unique_regions
      FROM clean WHERE officer_name = 'Tamsin Quenby' GROUP BY 1) u
JOIN (SELECT officer_name, pipe_size, count(*) AS n,
             row_number() OVER (PARTITION BY officer_name ORDER BY count(*) DESC, pipe_size) AS rn
      FROM clean WHERE officer_name = 'Tamsin Quenby' GROUP BY 1, 2) t USING (officer_name)
WHERE t.rn = 1"""
)
REGION_DETAIL_SQL = with_clean(
    """SELECT region, count(*) AS total_bursts, count(DISTINCT officer_name) AS unique_officers,
       (SELECT officer_name FROM clean WHERE region = 'Northgate Basin' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_officer,
       (SELECT pipe_size FROM clean WHERE region = 'Northgate Basin' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
         AS most_common_pipe_size,
       (SELECT count(*) FROM clean WHERE region = 'Northgate Basin' GROUP BY pipe_size ORDER BY 1 DESC LIMIT 1)
         AS most_common_pipe_count
FROM clean WHERE region = 'Northgate Basin' GROUP BY region"""
)
OFFICER_BREAKDOWNS_SQL = with_clean(
    """SELECT officer_name, 'day' AS dimension, strftime(burst_date, '%Y-%m-%d') AS value, count(*) AS total_bursts
FROM clean WHERE burst_date IS NOT NULL GROUP BY 1, 3
UNION ALL SELECT officer_name, 'pipe_size', pipe_size, count(*) FROM clean GROUP BY 1, 3
UNION ALL SELECT officer_name, 'region', region, count(*) FROM clean GROUP BY 1, 3"""
)
PIPE_SIZE_SHARE_SQL = with_clean(
    f"""SELECT pipe_size, total_bursts, {_share_sql('total_bursts', 'sum(total_bursts) OVER ()', 2)} AS percentage
FROM (SELECT pipe_size, count(burst_date) AS total_bursts FROM clean GROUP BY 1)"""
)
REGION_SHARE_SQL = with_clean(
    f"""SELECT region, total_bursts, {_share_sql('total_bursts', 'sum(total_bursts) OVER ()', 1)} AS percentage
FROM (SELECT region, count(*) AS total_bursts FROM clean GROUP BY 1)"""
)
OFFICER_RECORDS_FLAT_SQL = with_clean(
    """SELECT officer_name,
       row_number() OVER (PARTITION BY officer_name ORDER BY burst_date NULLS LAST, source_file, row_id) AS position,
       row_id, source_file, burst_date, pipe_size, region, burst_location, month
FROM clean"""
)
OFFICER_COUNTS_SQL = with_clean("SELECT officer_name, count(*) AS total_bursts FROM clean GROUP BY 1")
REGION_COUNTS_SQL = with_clean("SELECT region, count(*) AS total_bursts FROM clean GROUP BY 1")
PIPE_SIZE_COUNTS_SQL = with_clean("SELECT pipe_size, count(*) AS total_bursts FROM clean GROUP BY 1")

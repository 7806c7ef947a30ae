"""Reports: named sheets chosen by report type, and display tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.functions import size_with_unit
from burstlens.operators.clean import with_clean
from burstlens.operators.grouping import TOTAL, count_by
from burstlens.operators.profile import headline_figures
from burstlens.operators.ranking import sort_incidents, top_officers
from burstlens.operators.summaries import (
    officer_report,
    officer_summary,
    pipe_size_report,
    pipe_size_summary,
    region_report,
    region_summary,
)
from burstlens.operators.trends import daily_trend
from burstlens.schema import UNKNOWN

# Report types and the sheets each one holds, in sheet order.
REPORT_SHEETS = {
    "all": ("Summary", "Raw Data", "Officer Analysis", "Regional Analysis", "Pipe Size Analysis"),
    "officer": ("Officer Bursts Report",),
    "date": ("Date Bursts Report",),
    "pipe": ("Pipe Size Bursts Report",),
    "region": ("Region Bursts Report",),
}

# Display labels of the five canonical fields.
FIELD_LABELS = {
    "officer_name": "Officer Name",
    "burst_date": "Burst Date",
    "pipe_size": "Pipe Size",
    "region": "Region",
    "burst_location": "Burst Location",
}


class ReportError(ValueError):
    """A report cannot be built: unknown type or no input rows."""


def summary_report(df: DataFrame, top_k: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """The Summary sheet as ``(section, position, label, value)`` lines.

    Overview, date range and missing-data figures come from one aggregation
    pass (``headline_figures``); the top officers from one more.
    """
    figures = headline_figures(df, by)
    lo = F.coalesce(F.date_format("lo", "yyyy-MM-dd"), F.lit(UNKNOWN))
    hi = F.coalesce(F.date_format("hi", "yyyy-MM-dd"), F.lit(UNKNOWN))

    def txt(c: str):
        return F.col(c).cast("string")

    lines = [
        ("OVERVIEW", 1, "Total Bursts", txt("total")),
        ("OVERVIEW", 2, "Unique Officers", txt("officers")),
        ("OVERVIEW", 3, "Unique Regions", txt("regions")),
        ("OVERVIEW", 4, "Unique Pipe Sizes", txt("sizes")),
        ("OVERVIEW", 5, "Date Range", F.concat_ws(" to ", lo, hi)),
    ]
    for i, (field, col) in enumerate(
        [("officer_name", "officer_null"), ("burst_date", "date_null"), ("pipe_size", "size_unknown"),
         ("region", "region_unknown"), ("burst_location", "location_unknown")],
        start=1,
    ):
        lines.append(("MISSING DATA", i, FIELD_LABELS[field], txt(col)))
    stacked = []
    for section, pos, label, value in lines:
        stacked += [F.lit(section), F.lit(pos).cast("bigint"), F.lit(label), value]
    head = figures.select(*by, F.stack(F.lit(len(lines)), *stacked).alias("section", "position", "label", "value"))
    top = top_officers(df, top_k, by).select(
        *by,
        F.lit("TOP OFFICERS").alias("section"),
        "position",
        F.col("officer_name").alias("label"),
        F.col(TOTAL).cast("string").alias("value"),
    )
    return head.unionByName(top)


def raw_data_report(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The Raw Data sheet: the five fields with display headers and the date
    as ``yyyy-MM-dd HH:mm:ss`` text, numbered in canonical order."""
    ordered = sort_incidents(df.select(*by, "row_id", "source_file", *FIELD_LABELS), by=by)
    return ordered.select(
        *by,
        "position",
        *[
            (F.date_format(F.col(f), "yyyy-MM-dd HH:mm:ss") if f == "burst_date" else F.col(f)).alias(label)
            for f, label in FIELD_LABELS.items()
        ],
    )


def _check_report_type(report_type: str) -> tuple[str, ...]:
    if report_type not in REPORT_SHEETS:
        raise ReportError(
            f"unknown report type {report_type!r}; expected one of {', '.join(REPORT_SHEETS)}"
        )
    return REPORT_SHEETS[report_type]


def sheet(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """One report sheet by name, per ``by`` group if given."""
    builders = {
        "Summary": lambda: summary_report(df, by=by),
        "Raw Data": lambda: raw_data_report(df, by=by),
        "Officer Analysis": lambda: officer_report(df, by=by),
        "Regional Analysis": lambda: region_report(df, by=by),
        "Pipe Size Analysis": lambda: pipe_size_report(df, by=by),
        "Officer Bursts Report": lambda: count_by(df, *by, "officer_name"),
        "Date Bursts Report": lambda: daily_trend(df, by=by),
        "Pipe Size Bursts Report": lambda: count_by(df, *by, "pipe_size"),
        "Region Bursts Report": lambda: count_by(df, *by, "region"),
    }
    if name not in builders:
        raise ReportError(f"unknown sheet {name!r}")
    return builders[name]()


def build_report(df: DataFrame, report_type: str = "all") -> dict[str, DataFrame]:
    """The sheets of ``report_type`` as an ordered ``{sheet name: DataFrame}``.

    Raises ``ReportError`` for an unknown type or for input with no rows.
    """
    names = _check_report_type(report_type)
    if df.isEmpty():
        raise ReportError("cannot build a report from input with no rows")
    return {name: sheet(df, name) for name in names}


def display_table(df: DataFrame) -> DataFrame:
    """The officers, regions and pipes tables as ``(view, row_key, field,
    value)`` display cells; digits-only sizes read ``100mm`` in the officers
    and regions views."""

    def cells(view: str, table: DataFrame, fields: list[str], with_unit: str | None) -> DataFrame:
        stacked = []
        for f in fields:
            value = F.col(f).cast("string")
            if f == with_unit:
                value = size_with_unit(value)
            stacked += [F.lit(f), value]
        return table.select(
            F.lit(view).alias("view"),
            F.col(fields[0]).cast("string").alias("row_key"),
            F.stack(F.lit(len(fields)), *stacked).alias("field", "value"),
        )

    officers = cells(
        "officers", officer_summary(df),
        ["officer_name", TOTAL, "unique_regions", "most_common_pipe_size"], "most_common_pipe_size",
    )
    regions = cells(
        "regions", region_summary(df),
        ["region", TOTAL, "top_officer", "most_common_pipe_size"], "most_common_pipe_size",
    )
    pipes = cells("pipes", pipe_size_summary(df), ["pipe_size", TOTAL, "top_region", "top_officer"], None)
    return officers.unionByName(regions).unionByName(pipes)


# Reference SQL (DuckDB dialect) stating what the report tables return.
SUMMARY_REPORT_SQL = with_clean(
    """SELECT 'OVERVIEW' AS section, CAST(1 AS BIGINT) AS position, 'Total Bursts' AS label, CAST(count(*) AS VARCHAR) AS value FROM clean
UNION ALL SELECT 'OVERVIEW', 2, 'Unique Officers', CAST(count(DISTINCT officer_name) AS VARCHAR) FROM clean
UNION ALL SELECT 'OVERVIEW', 3, 'Unique Regions', CAST(count(DISTINCT region) AS VARCHAR) FROM clean
UNION ALL SELECT 'OVERVIEW', 4, 'Unique Pipe Sizes', CAST(count(DISTINCT pipe_size) AS VARCHAR) FROM clean
UNION ALL SELECT 'OVERVIEW', 5, 'Date Range',
  coalesce(strftime(min(burst_date), '%Y-%m-%d'), 'Unknown') || ' to ' || coalesce(strftime(max(burst_date), '%Y-%m-%d'), 'Unknown') FROM clean
UNION ALL SELECT 'MISSING DATA', 1, 'Officer Name', CAST(count(*) FILTER (WHERE officer_name IS NULL) AS VARCHAR) FROM clean
UNION ALL SELECT 'MISSING DATA', 2, 'Burst Date', CAST(count(*) FILTER (WHERE burst_date IS NULL) AS VARCHAR) FROM clean
UNION ALL SELECT 'MISSING DATA', 3, 'Pipe Size', CAST(count(*) FILTER (WHERE pipe_size = 'Unknown') AS VARCHAR) FROM clean
UNION ALL SELECT 'MISSING DATA', 4, 'Region', CAST(count(*) FILTER (WHERE region = 'Unknown') AS VARCHAR) FROM clean
UNION ALL SELECT 'MISSING DATA', 5, 'Burst Location', CAST(count(*) FILTER (WHERE burst_location = 'Unknown') AS VARCHAR) FROM clean
UNION ALL SELECT 'TOP OFFICERS', position, officer_name, CAST(n AS VARCHAR) FROM (
  SELECT officer_name, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, officer_name) AS position
  FROM clean GROUP BY 1) WHERE position <= 5"""
)


def _mode_cte(key: str, value: str) -> str:
    return (
        f"SELECT {key}, {value} AS v FROM (SELECT {key}, {value}, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY count(*) DESC, {value}) AS rn FROM clean GROUP BY {key}, {value}) WHERE rn = 1"
    )


_ORDERED = "SELECT *, row_number() OVER (ORDER BY officer_name, burst_date NULLS LAST, source_file, row_id) AS ord FROM clean"
_UNIT = "CASE WHEN regexp_matches({c}, '^[0-9]+$') THEN {c} || 'mm' ELSE {c} END"

DISPLAY_TABLE_SQL = with_clean(
    f"""SELECT 'officers' AS view, o.officer_name AS row_key, f.field, f.value
FROM (SELECT officer_name, count(*) AS n, count(DISTINCT region) AS r FROM clean GROUP BY 1) o
JOIN ({_mode_cte('officer_name', 'pipe_size')}) m USING (officer_name),
LATERAL (VALUES ('officer_name', o.officer_name), ('total_bursts', CAST(o.n AS VARCHAR)),
                ('unique_regions', CAST(o.r AS VARCHAR)), ('most_common_pipe_size', {_UNIT.format(c='m.v')})) f(field, value)
UNION ALL
SELECT 'regions', g.region, f.field, f.value
FROM (SELECT region, count(*) AS n FROM clean GROUP BY 1) g
JOIN ({_mode_cte('region', 'officer_name')}) o USING (region)
JOIN ({_mode_cte('region', 'pipe_size')}) s USING (region),
LATERAL (VALUES ('region', g.region), ('total_bursts', CAST(g.n AS VARCHAR)), ('top_officer', o.v),
                ('most_common_pipe_size', {_UNIT.format(c='s.v')})) f(field, value)
UNION ALL
SELECT 'pipes', g.pipe_size, f.field, f.value
FROM (SELECT pipe_size, count(*) AS n FROM clean GROUP BY 1) g
JOIN (SELECT pipe_size, region AS v FROM (
        SELECT pipe_size, region, row_number() OVER (PARTITION BY pipe_size ORDER BY count(*) DESC, min(ord)) AS rn
        FROM ({_ORDERED}) GROUP BY 1, 2) WHERE rn = 1) r USING (pipe_size)
JOIN ({_mode_cte('pipe_size', 'officer_name')}) o USING (pipe_size),
LATERAL (VALUES ('pipe_size', g.pipe_size), ('total_bursts', CAST(g.n AS VARCHAR)), ('top_region', r.v),
                ('top_officer', o.v)) f(field, value)"""
)

_SHEET_COUNTS = {
    "Summary": "SELECT 10 + least(5, count(DISTINCT officer_name)) FROM clean",
    "Raw Data": "SELECT count(*) FROM clean",
    "Officer Analysis": "SELECT count(DISTINCT officer_name) FROM clean",
    "Regional Analysis": "SELECT count(DISTINCT region) FROM clean",
    "Pipe Size Analysis": "SELECT count(DISTINCT pipe_size) FROM clean",
}

BUILD_REPORT_SQL = with_clean(
    "\nUNION ALL ".join(
        f"SELECT '{name}' AS sheet_name, CAST({i} AS BIGINT) AS position, CAST(({q}) AS BIGINT) AS row_count"
        for i, (name, q) in enumerate(_SHEET_COUNTS.items(), start=1)
    )
)
WRITE_REPORT_SQL = f"SELECT sheet_name, row_count FROM ({BUILD_REPORT_SQL})"

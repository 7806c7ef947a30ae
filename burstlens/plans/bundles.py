"""Bundles: the named tables one view shows, computed from one input.

The cleaned input is written once as a Parquet table in a run folder under
the session's shared checkpoint folder.  Every table of a bundle reads that
table - with column pruning and vectorised scans - instead of re-reading and
re-cleaning the source, and a lost executor costs a re-read of that table
rather than a recomputation of the whole lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.operators.clean import with_clean
from burstlens.operators.grouping import TOTAL, count_by, rows, tally
from burstlens.operators.profile import (
    date_range_from_headline,
    headline_figures,
    missing_data_from_headline,
    overview_from_headline,
)
from burstlens.operators.ranking import sort_incidents, top_of_counts
from burstlens.operators.summaries import (
    officer_performance,
    officer_pipe_size_counts,
    officer_records,
    officer_summary,
    pipe_size_summary,
    region_summary,
    regional_analysis,
)
from burstlens.operators.trends import daily_trend, monthly_trend
from burstlens.schema import CLEAN_COLUMNS
from burstlens.session import run_folder


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute ``df`` once into a Parquet table in a fresh run folder under
    the shared checkpoint folder, and read it back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


SUMMARY_BUNDLE_TABLES = (
    "raw_data", "grouped_data", "officer_pipe_size_counts", "officer_records", "overview", "date_range",
    "missing_data", "region_counts", "pipe_size_counts", "top_officers", "region_summary",
    "pipe_size_summary", "monthly_trends", "total_records",
)


def incident_counts(df: DataFrame) -> DataFrame:
    """The base of all count tables: incidents per officer, region, size and month.

    ``df`` may also be the counts of several loads put together, so a new load
    is added without reading the earlier ones again.
    """
    return tally(df, "officer_name", "region", "pipe_size", "month")


def summary_bundle_bases(df: DataFrame, counts: DataFrame) -> dict[str, DataFrame]:
    """The records tables, which read the incidents; the count tables, which
    are rolled up from ``counts``, their stored ``incident_counts``; and the
    one-row ``headline`` figures the others are read from."""
    return {
        "raw_data": sort_incidents(df.select(*(c for c in CLEAN_COLUMNS if c != "repair_cost"))),
        "grouped_data": officer_summary(counts),
        "officer_pipe_size_counts": officer_pipe_size_counts(counts),
        "officer_records": officer_records(df),
        "headline": headline_figures(counts),
        "region_summary": region_summary(counts),
        "pipe_size_summary": pipe_size_summary(df, counts=counts),
        "monthly_trends": monthly_trend(counts),
    }


def summary_bundle_derived(bases: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The summary tables that are exact projections of the base tables,
    so they cost no further pass over the incidents."""
    headline = bases["headline"]
    return {
        "overview": overview_from_headline(headline),
        "date_range": date_range_from_headline(headline),
        "missing_data": missing_data_from_headline(headline),
        "region_counts": bases["region_summary"].select("region", TOTAL),
        "pipe_size_counts": bases["pipe_size_summary"].select("pipe_size", TOTAL),
        "top_officers": top_of_counts(bases["grouped_data"].select("officer_name", TOTAL), 10),
        "total_records": headline.select(F.col("total").alias("total_records")),
    }


def summary_bundle(clean: DataFrame, materialized: bool = False) -> dict[str, DataFrame]:
    """Everything the upload view shows, as named tables over one input.

    Tables that are projections of others share their plans, so when the
    bundle is evaluated as one job the shared aggregations run once.
    """
    df = clean if materialized else materialize(clean)
    bases = summary_bundle_bases(df, materialize(incident_counts(df), "incident-counts"))
    tables = {**bases, **summary_bundle_derived(bases)}
    return {name: tables[name] for name in SUMMARY_BUNDLE_TABLES}


def analytics_bundle(clean: DataFrame, materialized: bool = False) -> dict[str, DataFrame]:
    """The four analytics chart series as named tables over one input."""
    df = clean if materialized else materialize(clean)
    return {
        "daily_trends": daily_trend(df),
        "officer_performance": officer_performance(df),
        "regional_analysis": regional_analysis(df),
        "pipe_size_analysis": count_by(df, "pipe_size"),
    }


def table_row_counts(tables: dict[str, DataFrame], name_column: str = "table_name", with_position: bool = False) -> DataFrame:
    """``(name, [position,] row_count)`` for named tables, as one job."""
    parts = []
    for i, (name, table) in enumerate(tables.items(), start=1):
        cols = [F.lit(name).alias(name_column)]
        if with_position:
            cols.append(F.lit(i).cast("bigint").alias("position"))
        parts.append(table.agg(rows().alias("row_count")).select(*cols, "row_count"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) stating the row counts of the bundle tables.
SUMMARY_BUNDLE_COUNTS = {
    "raw_data": "SELECT count(*) FROM clean",
    "grouped_data": "SELECT count(DISTINCT officer_name) FROM clean",
    "officer_pipe_size_counts": "SELECT count(*) FROM (SELECT DISTINCT officer_name, pipe_size FROM clean)",
    "officer_records": "SELECT count(DISTINCT officer_name) FROM clean",
    "overview": "SELECT 1",
    "date_range": "SELECT 1",
    "missing_data": "SELECT 5",
    "region_counts": "SELECT count(DISTINCT region) FROM clean",
    "pipe_size_counts": "SELECT count(DISTINCT pipe_size) FROM clean",
    "top_officers": "SELECT least(10, count(DISTINCT officer_name)) FROM clean",
    "region_summary": "SELECT count(DISTINCT region) FROM clean",
    "pipe_size_summary": "SELECT count(DISTINCT pipe_size) FROM clean",
    "monthly_trends": "SELECT count(DISTINCT month) FROM clean",
    "total_records": "SELECT 1",
}
ANALYTICS_BUNDLE_COUNTS = {
    "daily_trends": "SELECT count(DISTINCT CAST(burst_date AS DATE)) FROM clean",
    "officer_performance": "SELECT count(DISTINCT officer_name) FROM clean",
    "regional_analysis": "SELECT count(DISTINCT region) FROM clean",
    "pipe_size_analysis": "SELECT count(DISTINCT pipe_size) FROM clean",
}


def counts_sql(counts: dict[str, str]) -> str:
    """``(table_name, row_count)`` rows from one count query per table."""
    return with_clean(
        "\nUNION ALL ".join(
            f"SELECT '{name}' AS table_name, CAST(({q}) AS BIGINT) AS row_count" for name, q in counts.items()
        )
    )


SUMMARY_BUNDLE_SQL = counts_sql(SUMMARY_BUNDLE_COUNTS)
ANALYTICS_BUNDLE_SQL = counts_sql(ANALYTICS_BUNDLE_COUNTS)

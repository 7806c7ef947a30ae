"""Orderings, rankings and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.operators.clean import with_clean
from burstlens.operators.grouping import TOTAL, canonical_order, count_by, rank_rows
from burstlens.operators.numbering import number_rows


def sort_incidents(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every row numbered 1..N in canonical order (officer, date with nulls
    last, source file, row id); ``'Unknown'`` sorts as ordinary text."""
    return number_rows(df, canonical_order(), by=by)


def top_officers(df: DataFrame, k: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` officers with most rows (per ``by`` group); ties by name.

    Without groups this plans as a partial count plus
    ``TakeOrderedAndProject`` over the aggregated rows.
    """
    return top_of_counts(count_by(df, *by, "officer_name"), k, by)


def top_of_counts(counts: DataFrame, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``k`` rows of per-officer counts ``(*by, officer_name,
    total_bursts)`` by count, then name, numbered from 1."""
    order = [F.col(TOTAL).desc(), F.col("officer_name").asc()]
    if not by:
        return rank_rows(counts.orderBy(*order).limit(k), order).select("officer_name", TOTAL, "position")
    ranked = rank_rows(counts, order, partition=list(by))
    return ranked.where(F.col("position") <= k).select(*by, "officer_name", TOTAL, "position")


def rank_by_count(df: DataFrame, fields: tuple[str, ...] = ("officer_name", "region", "pipe_size")) -> DataFrame:
    """Per field, every distinct value ranked by row count, largest first,
    ties by value.  One scan; only the counted values are ranked, over as many
    tasks as they need."""
    pairs = []
    for f in fields:
        pairs += [F.lit(f), F.col(f)]
    long = df.select(F.stack(F.lit(len(fields)), *pairs).alias("field", "value"))
    counted = count_by(long, "field", "value")
    ranked = number_rows(counted, [F.col(TOTAL).desc(), F.col("value").asc()], by=("field",))
    return ranked.select("field", "value", TOTAL, "position")


# Reference SQL (DuckDB dialect) stating what the rankings above return.
SORT_INCIDENTS_SQL = with_clean(
    """SELECT row_number() OVER (ORDER BY officer_name, burst_date NULLS LAST, source_file, row_id) AS position,
       row_id, source_file, officer_name, burst_date, pipe_size, region, burst_location, month
FROM clean"""
)
TOP_OFFICERS_SQL = with_clean(
    """SELECT officer_name, total_bursts, position FROM (
  SELECT officer_name, count(*) AS total_bursts,
         row_number() OVER (ORDER BY count(*) DESC, officer_name) AS position
  FROM clean GROUP BY 1) WHERE position <= 10"""
)
RANK_BY_COUNT_SQL = with_clean(
    """SELECT field, value, total_bursts,
       row_number() OVER (PARTITION BY field ORDER BY total_bursts DESC, value) AS position
FROM (SELECT 'officer_name' AS field, officer_name AS value, count(*) AS total_bursts FROM clean GROUP BY 2
      UNION ALL SELECT 'region', region, count(*) FROM clean GROUP BY 2
      UNION ALL SELECT 'pipe_size', pipe_size, count(*) FROM clean GROUP BY 2)"""
)

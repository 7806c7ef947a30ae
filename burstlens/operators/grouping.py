"""Shared aggregation pieces: counts, most-frequent values and numbering.

Two "most frequent" rules exist and both are kept:

* ``top_value`` - ties go to the smallest value in code point order.  Read
  from ``value_counts``, whose first step counts rows on the map side, so one
  hot group never lands whole in one task.
* ``first_seen`` - ties go to the value whose earliest row comes first in the
  canonical order (officer, date with nulls last, source file, row id).  A
  two-level aggregate: count and earliest row per (group, value), then the
  best value per group over those few pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstlens.schema import UNKNOWN
from burstlens.session import run_folder

TOTAL = "total_bursts"

# What a tally knows of each group of incidents, besides the columns it is grouped by.
TALLIED_ROWS, TALLIED_DATES = "tallied_rows", "tallied_dates"
FIRST_BURST, LAST_BURST, UNKNOWN_LOCATIONS = "first_burst", "last_burst", "unknown_locations"


def is_tally(df: DataFrame) -> bool:
    return TALLIED_ROWS in df.columns


def tally(df: DataFrame, *columns: str) -> DataFrame:
    """One row per combination of ``columns`` with its rows, dated rows, first
    and last burst and unknown locations.

    Tallies add up: ``df`` holds incidents or the rows of a finer tally, also of
    several loads put together.  Counts, summaries and headline figures take
    either, so one pass over the incidents can serve them all.
    """
    if is_tally(df):
        figures = {
            TALLIED_ROWS: F.sum(TALLIED_ROWS), TALLIED_DATES: F.sum(TALLIED_DATES),
            FIRST_BURST: F.min(FIRST_BURST), LAST_BURST: F.max(LAST_BURST), UNKNOWN_LOCATIONS: F.sum(UNKNOWN_LOCATIONS),
        }
    else:
        figures = {
            TALLIED_ROWS: rows(), TALLIED_DATES: dated_rows(),
            FIRST_BURST: F.min("burst_date"), LAST_BURST: F.max("burst_date"),
            UNKNOWN_LOCATIONS: F.count_if(F.col("burst_location") == UNKNOWN),
        }
    return df.groupBy(*columns).agg(*(figure.alias(name) for name, figure in figures.items()))


def rows() -> Column:
    """Number of rows in the group, dated or not."""
    return F.count(F.lit(1))


def dated_rows() -> Column:
    """Number of rows in the group with a burst date."""
    return F.count("burst_date")


def value_counts(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """How often each value of ``columns`` occurs per ``keys``: ``(*keys,
    column, value, n, dated)``.

    The rows go through one hash aggregate over all the columns together;
    everything else works on its result.  ``total``, ``distinct_values`` and
    ``top_value`` read figures per key from it.
    """
    cells = tally(df, *dict.fromkeys([*keys, *columns]))
    pairs = [x for c in columns for x in (F.lit(c), F.col(c))]
    counts = [F.col(TALLIED_ROWS).alias("n"), F.col(TALLIED_DATES).alias("dated")]
    long = cells.select(*keys, *counts, F.stack(F.lit(len(columns)), *pairs).alias("column", "value"))
    return long.groupBy(*keys, "column", "value").agg(F.sum("n").alias("n"), F.sum("dated").alias("dated"))


def total(column: str, count: str = "n") -> Column:
    """All rows of a key (``dated``: those with a date), read from the counts of one column."""
    return F.sum(F.when(F.col("column") == column, F.col(count)))


def distinct_values(column: str) -> Column:
    return F.count(F.when((F.col("column") == column) & F.col("value").isNotNull(), 1))


def top_value(column: str) -> Column:
    """The most frequent value and its rows, as ``value`` and ``n``; ties go to the smallest value."""
    best = F.min(F.when(F.col("column") == column, F.struct((-F.col("n")).alias("less"), F.col("value").alias("value"))))
    return F.struct(best["value"].alias("value"), (-best["less"]).alias("n"))


def count_by(df: DataFrame, *keys: str, name: str = TOTAL) -> DataFrame:
    """One row per distinct key combination with its row count; ``df`` may be a tally."""
    return df.groupBy(*keys).agg((F.sum(TALLIED_ROWS) if is_tally(df) else rows()).alias(name))


def canonical_order_key() -> Column:
    """Sort key of a row in the canonical order, as one comparable struct."""
    return F.struct(
        F.col("officer_name").alias("officer_name"),
        F.col("burst_date").isNull().alias("undated"),
        F.col("burst_date").alias("burst_date"),
        F.col("source_file").alias("source_file"),
        F.col("row_id").alias("row_id"),
    )


def canonical_order() -> list[Column]:
    """The canonical row order as sort expressions."""
    return [
        F.col("officer_name").asc(),
        F.col("burst_date").asc_nulls_last(),
        F.col("source_file").asc(),
        F.col("row_id").asc(),
    ]


def first_seen(df: DataFrame, keys: list[str], value: str, alias: str, counts: DataFrame | None = None) -> DataFrame:
    """Per ``keys``, the most frequent ``value``; ties go to the value whose
    earliest row is first in canonical order.  Returns ``(*keys, alias)``.

    One hash-aggregated pass over the rows finds, per (keys, value,
    officer), the row count and earliest burst date - all fixed-width
    aggregation buffers, so no sort of the rows.  The values are ranked on
    those aggregates by count, first officer and earliest date.  Only when
    two values of a group still tie there (same officer, same timestamp) are
    their rows read again to compare source file and row id.  The small
    ranked table is written first, so the rows are scanned once and Spark
    knows its size when it joins it.  With ``counts``, a tally of the same
    rows by these columns, that first pass reads the tally instead.
    """
    keys = list(keys)
    pass_keys = list(dict.fromkeys([*keys, value, "officer_name"]))
    per_officer = tally(df if counts is None else counts, *pass_keys).select(
        *pass_keys, F.col(TALLIED_ROWS).alias("_n"), F.col(FIRST_BURST).alias("_d")
    )
    first = F.min(
        F.struct(
            F.col("officer_name").alias("o"),
            F.col("_d").isNull().alias("u"),
            F.col("_d").alias("d"),
        )
    )
    per_value = per_officer.groupBy(*keys, value).agg(F.sum("_n").alias("_n"), first.alias("_f"))
    rank = F.struct((-F.col("_n")).alias("neg_n"), F.col("_f").alias("f"))
    best = per_value.groupBy(*keys).agg(F.min(rank).alias("_best"))
    top = (
        per_value.join(best, keys)
        .where(rank.eqNullSafe(F.col("_best")))
        .select(*keys, value, F.col("_f.o").alias("_o"), F.col("_f.d").alias("_d"))
        .withColumn("_tied", F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1)
    )
    path = run_folder(df.sparkSession, "first-seen")
    top.write.parquet(path)
    top = df.sparkSession.read.schema(top.schema).parquet(path)
    settled = top.where(~F.col("_tied")).select(*keys, F.col(value).alias(alias))
    tied = top.where(F.col("_tied"))
    if tied.isEmpty():
        return settled
    # Values tied on count, first officer and earliest date: compare the
    # source file and row id of exactly those earliest rows.
    candidates = tied.select(*keys, value, "_o", "_d")
    at_first = (F.col("officer_name") == F.col("_o")) & F.col("burst_date").eqNullSafe(F.col("_d"))
    earliest = (
        df.join(candidates, [*keys, value])
        .where(at_first)
        .groupBy(*keys, value)
        .agg(F.min(F.struct("source_file", "row_id")).alias("_r"))
    )
    resolved = earliest.groupBy(*keys).agg(F.min(F.struct(F.col("_r").alias("r"), F.col(value).alias("v"))).alias("_w"))
    return settled.unionByName(resolved.select(*keys, F.col("_w.v").alias(alias)))


def top_with_count(df: DataFrame, keys: list[str], value: str, alias: str, count_alias: str) -> DataFrame:
    """Per ``keys``, the most frequent ``value`` (ties to the smallest) and
    how many rows carry it.  Returns ``(*keys, alias, count_alias)``."""
    per_value = df.groupBy(*keys, value).agg(rows().alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("neg_n"), F.col(value).alias("value")))
    return per_value.groupBy(*keys).agg(best.alias("_best")).select(
        *keys,
        F.col("_best.value").alias(alias),
        (-F.col("_best.neg_n")).alias(count_alias),
    )


def rank_rows(df: DataFrame, order: list[Column], partition: list[str] | None = None, name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` within each partition.

    Meant for aggregated tables (one row per officer, region, size, day);
    numbering raw incident rows goes through ``number_rows`` instead.
    """
    window = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window).cast("bigint"))

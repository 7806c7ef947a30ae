"""Approximate figures for very large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
target relative standard deviation, so that a 5% error bound holds for every
group of a table with many groups.  Heavy hitters use ``approx_top_k``, whose
sketches keep a fixed number of counters whatever the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.operators.grouping import TOTAL, rows

HLL_RSD = 0.01


def approx_overview(df: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Exact row count and estimated distinct officers, regions and sizes."""
    return df.agg(
        rows().alias(TOTAL),
        F.approx_count_distinct("officer_name", rsd).cast("double").alias("unique_officers"),
        F.approx_count_distinct("region", rsd).cast("double").alias("unique_regions"),
        F.approx_count_distinct("pipe_size", rsd).cast("double").alias("unique_pipe_sizes"),
    )


def approx_unique_officers_by_region(df: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Per region: exact rows and estimated distinct officers."""
    return df.groupBy("region").agg(
        rows().alias(TOTAL),
        F.approx_count_distinct("officer_name", rsd).cast("double").alias("unique_officers"),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float, error: float) -> DataFrame:
    """Values holding at least ``min_share`` of the rows, with estimated
    counts off by at most ``error`` * N; values below
    ``min_share - error`` are never reported."""
    most = int(1 / (min_share - error)) + 1
    counted = df.agg(
        F.expr(f"approx_top_k(`{column}`, {most}, {int(8 / error)})").alias("top"), rows().alias("n")
    )
    return (
        counted.select("n", F.explode("top").alias("top"))
        .where(F.col("top.count") >= F.lit(min_share - error / 2) * F.col("n"))
        .select(F.col("top.item").alias(column), F.col("top.count").cast("double").alias(TOTAL))
    )


def approx_top_officers(df: DataFrame, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Officers attending at least ``min_share`` of incidents (default 1%),
    each count within ``error`` (default 0.1%) of N, in bounded memory."""
    return heavy_hitters(df, "officer_name", min_share, error)

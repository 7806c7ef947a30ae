"""Calendar trends: bursts per month and per day, overall and per group.

Undated rows are left out, empty buckets are absent rather than zero, and no
dated rows gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.functions import to_day
from burstlens.operators.clean import with_clean
from burstlens.operators.grouping import count_by, rank_rows


def monthly_trend(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per ``month`` (``yyyy-MM``), per ``by`` group if given."""
    return count_by(df.where(F.col("month").isNotNull()), *by, "month")


def daily_trend(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per calendar ``day``, per ``by`` group if given."""
    dated = df.where(F.col("burst_date").isNotNull()).withColumn("day", to_day("burst_date"))
    return count_by(dated, *by, "day")


def officer_monthly_trend(df: DataFrame) -> DataFrame:
    """Each officer's dated rows per month."""
    return monthly_trend(df, by=("officer_name",))


def region_monthly_trend(df: DataFrame) -> DataFrame:
    """Each region's dated rows per month."""
    return monthly_trend(df, by=("region",))


def sort_trend(trend: DataFrame, key: str = "day", by: tuple[str, ...] = ()) -> DataFrame:
    """A trend in calendar order, numbered 1..n without gaps."""
    return rank_rows(trend, [F.col(key).asc()], partition=list(by))


# Reference SQL (DuckDB dialect) stating what the trends above return.
MONTHLY_TREND_SQL = with_clean("SELECT month, count(*) AS total_bursts FROM clean WHERE month IS NOT NULL GROUP BY 1")
DAILY_TREND_SQL = with_clean(
    "SELECT CAST(burst_date AS DATE) AS day, count(*) AS total_bursts FROM clean WHERE burst_date IS NOT NULL GROUP BY 1"
)
OFFICER_MONTHLY_TREND_SQL = with_clean(
    "SELECT officer_name, month, count(*) AS total_bursts FROM clean WHERE month IS NOT NULL GROUP BY 1, 2"
)
REGION_MONTHLY_TREND_SQL = with_clean(
    "SELECT region, month, count(*) AS total_bursts FROM clean WHERE month IS NOT NULL GROUP BY 1, 2"
)
SORT_TREND_SQL = with_clean(
    """SELECT day, total_bursts, row_number() OVER (ORDER BY day) AS position
FROM (SELECT CAST(burst_date AS DATE) AS day, count(*) AS total_bursts FROM clean WHERE burst_date IS NOT NULL GROUP BY 1)"""
)

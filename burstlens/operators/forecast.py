"""Expected bursts per region and month."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.operators.grouping import TOTAL


def _month_number(month: str) -> int:
    year, number = month.split("-")
    return int(year) * 12 + int(number) - 1


def _month_text(number: int) -> str:
    return f"{number // 12:04d}-{number % 12 + 1:02d}"


def burst_forecast(monthly: DataFrame, first_month: str, years: int = 3) -> DataFrame:
    """``region``, ``month`` and ``expected_bursts`` for twelve months from ``first_month``.

    ``monthly`` holds bursts per region and month (``region_monthly_trend``);
    only months before ``first_month`` are used.  A region's level is its mean per
    month over the last ``years`` years, or since the data began.  How a month of
    the year departs from the mean is taken from all regions together, because
    one region alone has too few bursts to show it; data of less than a year
    show no seasons.  A region without recent bursts is expected to have none.
    """
    first = _month_number(first_month)
    history = monthly.where(F.col("month") < first_month)
    recent = F.col("month") >= _month_text(first - 12 * years)
    totals = {r["month"]: r["n"] for r in history.where(recent).groupBy("month").agg(F.sum(TOTAL).alias("n")).collect()}
    start = min(map(_month_number, totals), default=first - 1)
    per_month = sum(totals.values()) / (first - start)
    seen, bursts = Counter(m % 12 for m in range(start, first)), Counter()
    for month, n in totals.items():
        bursts[_month_number(month) % 12] += n

    def season(month: int) -> float:
        return bursts[month % 12] / seen[month % 12] / per_month if len(seen) == 12 and per_month else 1.0

    ahead = [F.struct(F.lit(_month_text(m)).alias("month"), F.lit(season(m)).alias("season")) for m in range(first, first + 12)]
    level = F.coalesce(F.sum(F.when(recent, F.col(TOTAL))), F.lit(0)) / (first - start)
    return (
        history.groupBy("region")
        .agg(level.alias("level"))
        .select("region", "level", F.inline(F.array(*ahead)))
        .select("region", "month", (F.col("level") * F.col("season")).alias("expected_bursts"))
    )

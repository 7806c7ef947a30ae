"""Numbering rows 1..N in a global order without funnelling them through
one task.

The rows are range-partitioned and sorted (Spark samples the full sort key,
so a hot officer or source file is spread over several partitions), then
written once with the partition and index where they stand.  A row's position
is the number of rows of its group in earlier partitions plus its index among
its group's rows in its own partition; both come from those two columns alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstlens.session import run_folder


def number_rows(df: DataFrame, order: list[Column], name: str = "position", by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``name`` = 1..n in ``order`` within each ``by`` group
    (over the whole table when ``by`` is empty).  ``order`` must be a total
    order within a group, for example ending in a unique row id."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, "numbered")
    ordered = df.orderBy(*[F.col(b).asc() for b in by], *order)
    placed = ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_index"))
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    counts = placed.groupBy("_part", *by).agg(F.count("*").alias("_n"), F.min("_index").alias("_start"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_offset_part"), *[F.col(b).alias(f"_by_{b}") for b in by], "_start",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    if not by:
        offsets = F.broadcast(offsets)  # one row per partition
    same = F.col("_part") == F.col("_offset_part")
    for b in by:
        same = same & F.col(b).eqNullSafe(F.col(f"_by_{b}"))
    position = (F.col("_offset") + F.col("_index") - F.col("_start") + 1).cast("bigint").alias(name)
    return placed.join(offsets, same).select(position, *[F.col(f"`{c}`") for c in df.columns])

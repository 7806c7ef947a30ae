"""Live aggregates over incident rows that keep arriving.

Rows are cleaned as they arrive and folded into stateful aggregations keyed
by month, officer or (field, value).  No watermark is set: a row loaded
months after its burst still lands in its burst month, and the state is
bounded by the number of months, officers or distinct values rather than by
rows.  Each trigger writes the complete, current table.  Every start of a query
has its own folder under the result path and replaces only what it wrote there
itself; ``latest_result`` reads the newest.  The checkpoint makes a restarted
query resume where it stopped without counting any input file twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burstlens.operators.clean import clean_incidents
from burstlens.operators.grouping import TOTAL, rows
from burstlens.schema import BURST_LOG_SCHEMA

STARTED = "started"  # when a query began, in nanoseconds; names its folder

DISTINCT_FIELDS = ("officer_name", "region", "pipe_size")


def incident_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw burst rows arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(BURST_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def live_monthly_trend(stream: DataFrame) -> DataFrame:
    """Streaming bursts per month, late rows included."""
    clean = clean_incidents(stream, keep_extra=False)
    return clean.where(F.col("month").isNotNull()).groupBy("month").agg(rows().alias(TOTAL))


def live_officer_counts(stream: DataFrame) -> DataFrame:
    """Streaming incident count per officer."""
    return clean_incidents(stream, keep_extra=False).groupBy("officer_name").agg(rows().alias(TOTAL))


def live_value_counts(stream: DataFrame, fields: tuple[str, ...] = DISTINCT_FIELDS) -> DataFrame:
    """Streaming rows per (field, value): the state behind exact distinct
    counts, since a value seen in several batches stays one group."""
    clean = clean_incidents(stream, keep_extra=False)
    pairs = []
    for f in fields:
        pairs += [F.lit(f), F.col(f)]
    long = clean.select(F.stack(F.lit(len(fields)), *pairs).alias("field", "value"))
    return long.groupBy("field", "value").agg(rows().alias("n"))


def overview_from_value_counts(counts: DataFrame) -> DataFrame:
    """The overview row from the (field, value, n) state table."""
    officers = F.col("field") == "officer_name"
    return counts.agg(
        F.coalesce(F.sum(F.when(officers, F.col("n"))), F.lit(0)).cast("bigint").alias("total_bursts"),
        F.coalesce(F.sum(F.when(officers, F.col("n"))), F.lit(0)).cast("bigint").alias("total_records"),
        F.count_if(officers).alias("unique_officers"),
        F.count_if(F.col("field") == "region").alias("unique_regions"),
        F.count_if(F.col("field") == "pipe_size").alias("unique_pipe_sizes"),
    )


def run_complete(
    aggregate: DataFrame,
    out_path: str,
    checkpoint_location: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, writing the current result
    (after ``finish``) to this run's folder under ``out_path`` on every trigger.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running on ``processing_time`` triggers.
    """

    own_folder = f"{out_path.rstrip('/')}/{STARTED}={time.time_ns()}"

    def write(batch: DataFrame, _epoch_id: int) -> None:
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(own_folder)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def latest_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The current table of a query that writes to ``out_path``."""
    results = spark.read.parquet(out_path)
    newest = results.agg(F.max(STARTED)).first()[0]
    return results.where(F.col(STARTED) == F.lit(newest)).drop(STARTED)


def streaming_monthly_trend(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint_location: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the monthly trend at ``out_path`` up to date with every file in
    ``source_dir`` and return it.  ``files_per_trigger`` caps the files one
    micro-batch takes (a rate limit); by default a batch takes all that landed."""
    stream = incident_stream(spark, source_dir, files_per_trigger)
    run_complete(live_monthly_trend(stream), out_path, checkpoint_location).awaitTermination()
    return latest_result(spark, out_path)


def streaming_officer_counts(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint_location: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the per-officer counts at ``out_path`` up to date and return them."""
    stream = incident_stream(spark, source_dir, files_per_trigger)
    run_complete(live_officer_counts(stream), out_path, checkpoint_location).awaitTermination()
    return latest_result(spark, out_path)


def streaming_overview(
    spark: SparkSession, source_dir: str, out_path: str, checkpoint_location: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the overview row at ``out_path`` up to date and return it."""
    stream = incident_stream(spark, source_dir, files_per_trigger)
    query = run_complete(live_value_counts(stream), out_path, checkpoint_location, overview_from_value_counts)
    query.awaitTermination()
    return latest_result(spark, out_path)

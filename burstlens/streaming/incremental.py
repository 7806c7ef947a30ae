"""Incremental workbook ingest: keep a cleaned incident table current while
uploads keep arriving.

Input is a streaming file listing (``spark.readStream.format("binaryFile")``
over an upload folder, or a stream of listing rows).  Each micro-batch
decodes only files not recorded before, appends their cleaned rows to the
incident table and their status to the manifest.  Both tables only grow.  A
micro-batch replayed after a failure appends its output again under another
attempt id, and readers take one attempt: the manifest, written last, says
which.  The streaming checkpoint records which input files were processed, so
a restarted query resumes after the last committed batch.
A file that arrives again under the same path and modification time adds
nothing; a path that arrives with a newer modification time supersedes its
earlier version when the tables are read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burstlens.plans.bundles import materialize
from burstlens.sources.workbooks import as_listing, decode_workbooks, ingest_manifest, load_workbooks

EPOCH = "ingest_batch"
ATTEMPT = "attempt"


def _paths(table_dir: str) -> tuple[str, str]:
    base = table_dir.rstrip("/")
    return f"{base}/incidents", f"{base}/manifest"


INCIDENTS_SCHEMA = (
    "source_file string, row_id bigint, officer_name string, burst_date timestamp_ntz, pipe_size string, "
    f"region string, burst_location string, month string, {ATTEMPT} string, {EPOCH} bigint"
)
MANIFEST_SCHEMA = (
    "file_id string, source_file string, status string, error string, total_records bigint, "
    f"modification_time timestamp, {ATTEMPT} string, {EPOCH} bigint"
)


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


# Columns of Spark's binaryFile source, which a streaming read must be given.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def watch_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files landing in ``path`` as a stream of binary-file rows."""
    return spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(path)


def ingest_batch(batch: DataFrame, epoch_id: int, table_dir: str) -> None:
    """Process one micro-batch of listing rows into the two tables.

    Of several versions of a path, the latest is loaded.  Paths and times
    decide which files are new, so only their contents travel on.
    """
    spark = batch.sparkSession
    incidents_path, manifest_path = _paths(table_dir)
    listing = as_listing(batch).withColumn("_copy", F.monotonically_increasing_id())
    latest = F.max(F.struct("modification_time", "_copy")).alias("_latest")
    chosen = listing.groupBy("path").agg(latest).select("path", "_latest.modification_time", "_latest._copy")
    if _exists(spark, manifest_path):
        earlier = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).where(F.col(EPOCH) < epoch_id)
        seen = earlier.select(F.col("source_file").alias("path"), "modification_time")
        chosen = chosen.join(seen, ["path", "modification_time"], "left_anti")
    chosen = materialize(chosen)
    decoded = materialize(decode_workbooks(listing.join(chosen.select("path", "_copy"), ["path", "_copy"], "left_semi")))
    times = chosen.select(F.col("path").alias("source_file"), "modification_time")
    marks = {ATTEMPT: F.lit(uuid.uuid4().hex), EPOCH: F.lit(epoch_id).cast("bigint")}
    manifest = ingest_manifest(decoded).join(times, "source_file")
    for table, path in ((load_workbooks(decoded), incidents_path), (manifest, manifest_path)):
        table.withColumns(marks).write.mode("append").partitionBy(EPOCH).parquet(path)


def start_ingest(listing_stream: DataFrame, table_dir: str, checkpoint_location: str, available_now: bool = True):
    """Start the ingest query; with ``available_now`` it stops when the
    files present have been processed."""
    writer = (
        listing_stream.writeStream.option("checkpointLocation", checkpoint_location)
        .foreachBatch(lambda batch, epoch_id: ingest_batch(batch, epoch_id, table_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per path: the status of its latest version."""
    _, manifest_path = _paths(table_dir)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    latest = Window.partitionBy("source_file").orderBy(F.col("modification_time").desc(), F.col(EPOCH).desc(), ATTEMPT)
    return manifest.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).drop("_rank")


def current_incidents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The incident table: rows of each path's latest version only."""
    incidents_path, _ = _paths(table_dir)
    keep = current_manifest(spark, table_dir).select("source_file", EPOCH, ATTEMPT)
    incidents = spark.read.schema(INCIDENTS_SCHEMA).parquet(incidents_path)
    return incidents.join(keep, ["source_file", EPOCH, ATTEMPT], "left_semi").drop(EPOCH, ATTEMPT)

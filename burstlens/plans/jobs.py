"""End-to-end jobs: read a source, clean, write the incident table and its
summary tables.

Each job writes under an output folder it is given and fails if its tables
already stand there, so give every run a folder of its own.  It reads its own
landed incident table back for everything downstream - one read of the source,
and a lineage that survives lost executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.functions import blank_to_unknown, pipe_size_label, to_month
from burstlens.operators.clean import PIPE_SIZE_SQL, clean_incidents, unknown_sql
from burstlens.operators.grouping import TOTAL, count_by, distinct_values, top_value, total, value_counts
from burstlens.operators.profile import headline_figures
from burstlens.operators.summaries import officer_performance, regional_analysis
from burstlens.operators.trends import daily_trend
from burstlens.plans.bundles import (
    SUMMARY_BUNDLE_COUNTS,
    SUMMARY_BUNDLE_TABLES,
    counts_sql,
    incident_counts,
    materialize,
    summary_bundle_bases,
    summary_bundle_derived,
)
from burstlens.plans.reports import REPORT_SHEETS, sheet
from burstlens.schema import CLEAN_COLUMNS, UNKNOWN
from burstlens.session import run_folder
from burstlens.sinks.writers import dataset_name, write_tables, written_counts
from burstlens.sources.records import ACCEPTED_RECORDS_SELECT, FLAGGED_RECORDS_SQL, parse_records, read_records
from burstlens.sources.workbooks import decode_workbooks, ingest_manifest, load_workbooks


def _join(out_dir: str, *parts: str) -> str:
    return "/".join([out_dir.rstrip("/"), *parts])


# Reference SQL (DuckDB dialect) stating the row counts burst_log_summary writes.
BURST_LOG_SUMMARY_SQL = counts_sql({"incidents": "SELECT count(*) FROM clean", **SUMMARY_BUNDLE_COUNTS})


def write_summary_bundle(spark: SparkSession, incidents_path: str, out_dir: str) -> dict[str, str]:
    """Write every summary_bundle table of a landed incident table.

    One pass counts the incidents per officer, region, size and month and lands
    as ``incident_counts``; to bring the count tables up to date with a later load,
    its counts can be added to these.  The count tables are rolled up from them
    (the one-row headline figures in a scratch run folder), and the rest are
    projections of those small written tables.
    """
    incidents = spark.read.parquet(incidents_path)
    counts_path = _join(out_dir, "incident_counts")
    incident_counts(incidents).write.parquet(counts_path)
    bases = summary_bundle_bases(incidents, spark.read.parquet(counts_path))
    paths = {name: _join(out_dir, name) for name in bases}
    paths["headline"] = run_folder(spark, "headline")
    write_tables({name: (table, paths[name]) for name, table in bases.items()})
    landed = {name: spark.read.parquet(path) for name, path in paths.items()}
    derived = summary_bundle_derived(landed)
    write_tables({name: (table, _join(out_dir, name)) for name, table in derived.items()})
    return {name: _join(out_dir, name) for name in SUMMARY_BUNDLE_TABLES}


def burst_log_summary(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean the table feed, land it as ``incidents`` and write each summary
    table beside it.  Returns ``(table_name, row_count)`` of what was
    written."""
    incidents_path = _join(out_dir, "incidents")
    clean_incidents(raw, keep_extra=False).select(*CLEAN_COLUMNS).write.parquet(incidents_path)
    written = {"incidents": incidents_path}
    written.update(write_summary_bundle(spark, incidents_path, _join(out_dir, "summary")))
    return written_counts(spark, written)


def workbook_upload_summary(spark: SparkSession, listing: DataFrame, out_dir: str) -> DataFrame:
    """Load a folder of uploaded workbooks: write the manifest (one row per
    file, failures included), the cleaned incident table and its summary
    tables.  Returns the landed incidents."""
    decoded = materialize(decode_workbooks(listing))
    ingest_manifest(decoded).write.parquet(_join(out_dir, "manifest"))
    incidents_path = _join(out_dir, "incidents")
    load_workbooks(decoded).write.parquet(incidents_path)
    write_summary_bundle(spark, incidents_path, _join(out_dir, "summary"))
    return spark.read.parquet(incidents_path)


def workbook_reports(spark: SparkSession, listing: DataFrame, out_dir: str) -> DataFrame:
    """Give every loadable workbook its own figures and full report.

    All files are computed together, grouped by file, and each sheet is one
    dataset sorted by ``file_id``.  A workbook without data rows gets zeros
    and no sheets.
    """
    decoded = materialize(decode_workbooks(listing))
    files = ingest_manifest(decoded).where(F.col("status") == "ok").select("file_id", "source_file")
    incidents = materialize(load_workbooks(decoded).withColumn("file_id", F.sha2("source_file", 256)))
    by = ("file_id",)
    sheets = REPORT_SHEETS["all"]
    write_tables(
        {name: (sheet(incidents, name, by), _join(out_dir, dataset_name(name))) for name in sheets}, cluster_by=by
    )
    found = F.coalesce("total", F.lit(0)) > 0
    date = lambda c: F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(UNKNOWN))
    return files.join(headline_figures(incidents, by), "file_id", "left").select(
        "source_file",
        F.coalesce("total", F.lit(0)).alias(TOTAL),
        F.coalesce("officers", F.lit(0)).alias("unique_officers"),
        F.coalesce("regions", F.lit(0)).alias("unique_regions"),
        F.coalesce("sizes", F.lit(0)).alias("unique_pipe_sizes"),
        date("lo").alias("start_date"),
        date("hi").alias("end_date"),
        F.when(found, F.lit(len(sheets))).otherwise(F.lit(0)).cast("bigint").alias("sheets"),
    )


# Posted records -------------------------------------------------------------


def clean_posted(records: DataFrame) -> DataFrame:
    """Posted records in the cleaned incident shape, keyed by posting:
    ``row_id`` is the record's position, ``source_file`` is empty."""
    return records.select(
        "batch_id",
        F.col("seq").alias("row_id"),
        F.lit("").alias("source_file"),
        blank_to_unknown("officer_name").alias("officer_name"),
        F.col("burst_date"),
        pipe_size_label("pipe_size").alias("pipe_size"),
        blank_to_unknown("region").alias("region"),
        blank_to_unknown("burst_location").alias("burst_location"),
        to_month("burst_date").alias("month"),
        F.col("repair_cost"),
    )


ANALYTICS_TABLES = ("daily_trends", "officer_performance", "regional_analysis", "pipe_size_analysis")


def posting_analytics(clean: DataFrame) -> dict[str, DataFrame]:
    """The four analytics series for every posting at once, keyed by
    ``batch_id``; postings never mix."""
    by = ("batch_id",)
    return {
        "daily_trends": daily_trend(clean, by=by),
        "officer_performance": officer_performance(clean, by=by),
        "regional_analysis": regional_analysis(clean, by=by),
        "pipe_size_analysis": count_by(clean, *by, "pipe_size"),
    }


def posted_records_analytics(spark: SparkSession, posted: DataFrame, out_dir: str) -> DataFrame:
    """Write the four analytics tables of every accepted posting, each table
    one dataset sorted by posting.  Returns ``(batch_id, table_name,
    row_count)`` for every accepted posting and table, zeros included."""
    clean = materialize(clean_posted(read_records(posted)))
    tables = posting_analytics(clean)
    written = write_tables(
        {name: (table, _join(out_dir, name)) for name, table in tables.items()}, cluster_by=("batch_id",)
    )
    counts = [
        spark.read.schema(tables[name].schema).parquet(written[name]).groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
        .select("batch_id", F.lit(name).alias("table_name"), "row_count")
        for name in tables
    ]
    postings = clean.select("batch_id").distinct().select(
        "batch_id", F.explode(F.array(*[F.lit(t) for t in ANALYTICS_TABLES])).alias("table_name")
    )
    written = reduce(DataFrame.unionByName, counts)
    return postings.join(written, ["batch_id", "table_name"], "left").select(
        "batch_id", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def request_status(requests: DataFrame, posted: DataFrame) -> DataFrame:
    """Validate report requests against the postings, before building:
    ``(request_id, report_type, batch_id, status, sheets, total_records,
    error)``."""
    postings = parse_records(posted).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_records"), F.count("problem").alias("_bad")
    )
    sheets_of = F.create_map(
        *[x for t, names in REPORT_SHEETS.items() for x in (F.lit(t), F.array(*[F.lit(n) for n in names]))]
    )
    joined = requests.join(postings, "batch_id", "left")
    error = (
        F.when(F.col("report_type").isNull() | ~F.col("report_type").isin(*REPORT_SHEETS), F.lit("unknown report type"))
        .when(F.col("batch_id").isNull(), F.lit("no posting given"))
        .when(F.col("_records").isNull(), F.lit("posting does not exist"))
        .when(F.col("_bad") > 0, F.lit("posting rejected: it holds an invalid record"))
        .when(F.col("_records") == 0, F.lit("posting has no records"))
    )
    ok = error.isNull()
    return joined.select(
        "request_id",
        "report_type",
        "batch_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(ok, sheets_of[F.col("report_type")]).otherwise(F.array().cast("array<string>")).alias("sheets"),
        F.when(ok, F.col("_records")).cast("bigint").alias("total_records"),
        error.alias("error"),
    )


def posted_records_report(spark: SparkSession, requests: DataFrame, posted: DataFrame, out_dir: str) -> DataFrame:
    """Serve every report request at once.

    Requests are validated first; each sheet kind is then computed for all
    postings that an ok request needs in one pass (grouped by posting) and
    written as one dataset per request (``<sheet>/request_id=<id>``).
    Failed requests write nothing.  Returns the status of every request.
    """
    status = materialize(request_status(requests, posted))
    ok = status.where(F.col("status") == "ok").select("request_id", "batch_id", "sheets", "total_records")
    needed = ok.select("batch_id").distinct()
    # Parsing records costs more than finding those that are needed, often a small part.
    needed_records = materialize(posted.join(needed, "batch_id", "left_semi"))
    clean = materialize(clean_posted(read_records(needed_records)))
    # Only the sheet kinds some ok request needs (at most nine names).
    wanted = {r[0] for r in ok.select(F.explode("sheets")).distinct().collect()}
    names = [n for sheets in REPORT_SHEETS.values() for n in sheets if n in wanted]
    targets = {}
    for name in names:
        wanting = ok.where(F.array_contains("sheets", name)).select("request_id", "batch_id", "total_records")
        table = sheet(clean, name, by=("batch_id",)).join(wanting, "batch_id")
        targets[name] = (table, _join(out_dir, dataset_name(name)))
    write_tables(targets, partition_by=("request_id",), folder_rows="total_records")
    return status.select("request_id", "status", "sheets", "total_records", "error")


def requested_officer_reports(spark: SparkSession, requests: DataFrame, posted: DataFrame, out_dir: str) -> DataFrame:
    """Serve every request that names an officer with that officer's figures.

    The officer's records in the request's posting are written under
    ``records/request_id=<id>``; requests for the same posting and officer
    share one computation.  A request whose officer has no record there has
    the status ``error`` and writes nothing.
    """
    named = requests.where(F.col("officer_name").isNotNull()).select("request_id", "batch_id", "officer_name")
    key = ["batch_id", "officer_name"]
    wanted = materialize(clean_posted(read_records(posted)).join(named.select(*key).distinct(), key, "left_semi"))
    figures = value_counts(wanted, key, ["region", "pipe_size"]).groupBy(*key).agg(
        total("region").alias(TOTAL),
        distinct_values("region").alias("unique_regions"),
        top_value("pipe_size")["value"].alias("most_common_pipe_size"),
        top_value("pipe_size")["n"].alias("most_common_pipe_count"),
    )
    records = wanted.join(named.join(count_by(wanted, *key, name="records"), key), key)
    write_tables(
        {"records": (records, _join(out_dir, "records"))}, partition_by=("request_id",), folder_rows="records"
    )
    return named.join(figures, key, "left").select(
        "request_id",
        "officer_name",
        F.when(F.col(TOTAL).isNotNull(), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        TOTAL,
        "unique_regions",
        "most_common_pipe_size",
        "most_common_pipe_count",
    )


# Reference SQL (DuckDB dialect) for the per-posting jobs, built on the
# strict reading of posted records.
_CLEAN_POSTED_SQL = (
    f"SELECT batch_id, {unknown_sql('officer_name')} AS officer_name, burst_date, "
    f"{PIPE_SIZE_SQL} AS pipe_size, {unknown_sql('region')} AS region FROM accepted"
)
POSTED_RECORDS_ANALYTICS_SQL = f"""
WITH {FLAGGED_RECORDS_SQL}, accepted AS ({ACCEPTED_RECORDS_SELECT}), c AS ({_CLEAN_POSTED_SQL})
SELECT batch_id, 'daily_trends' AS table_name, count(DISTINCT CAST(burst_date AS DATE)) AS row_count FROM c GROUP BY batch_id
UNION ALL SELECT batch_id, 'officer_performance', count(DISTINCT officer_name) FROM c GROUP BY batch_id
UNION ALL SELECT batch_id, 'regional_analysis', count(DISTINCT region) FROM c GROUP BY batch_id
UNION ALL SELECT batch_id, 'pipe_size_analysis', count(DISTINCT pipe_size) FROM c GROUP BY batch_id
"""


def _sheets_case_sql() -> str:
    whens = " ".join(
        f"WHEN '{t}' THEN [{', '.join(repr(n) for n in names)}]" for t, names in REPORT_SHEETS.items()
    )
    return f"CASE report_type {whens} END"


_REPORT_TYPES_SQL = ", ".join(f"'{t}'" for t in REPORT_SHEETS)
POSTED_RECORDS_REPORT_SQL = f"""
WITH {FLAGGED_RECORDS_SQL},
postings AS (SELECT batch_id, count(*) AS n, bool_or(bad) AS any_bad FROM flagged GROUP BY batch_id),
checked AS (
  SELECT q.request_id, q.report_type, p.n,
         CASE WHEN q.report_type IS NULL OR q.report_type NOT IN ({_REPORT_TYPES_SQL}) THEN 'unknown report type'
              WHEN q.batch_id IS NULL THEN 'no posting given'
              WHEN p.n IS NULL THEN 'posting does not exist'
              WHEN p.any_bad THEN 'posting rejected: it holds an invalid record'
              WHEN p.n = 0 THEN 'posting has no records' END AS error
  FROM report_requests q LEFT JOIN postings p ON q.batch_id = p.batch_id
)
SELECT request_id,
       CASE WHEN error IS NULL THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN error IS NULL THEN {_sheets_case_sql()} ELSE CAST([] AS VARCHAR[]) END AS sheets,
       CASE WHEN error IS NULL THEN n END AS total_records,
       error
FROM checked
"""

"""Entry points: each job run over a folder of landed Parquet tables.

Every function takes ``(spark, folder)`` where ``folder`` holds
``burst_log.parquet``, ``workbook_uploads.parquet``,
``posted_records.parquet`` and ``report_requests.parquet``, and returns a
DataFrame.  Jobs that write datasets put them in a fresh run folder under the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.operators import (
    approx, clean, corrections, forecast, insights, places, profile, ranking, recovery, summaries, trends,
)
from burstlens.operators.grouping import count_by
from burstlens.plans import bundles, consolidation, jobs, reports
from burstlens.plans.bundles import materialize
from burstlens.schema import CLEAN_COLUMNS
from burstlens.session import run_folder
from burstlens.sinks import writers
from burstlens.sources import records, workbooks
from burstlens.sources.tables import read_table

DEFAULT_OFFICER = "Tamsin Quenby"


def burst_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table feed."""
    return read_table(spark, folder, "burst_log")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The table feed cleaned into the canonical incident schema."""
    return clean.clean_incidents(burst_log(spark, folder), keep_extra=False)


# Cleaning steps -------------------------------------------------------------


def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The table feed in the canonical incident schema, one row per input row."""
    return cleaned(spark, folder).select(*CLEAN_COLUMNS)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw burst date text as zone-less timestamps; unreadable text gives null."""
    return clean.parse_dates(burst_log(spark, folder).select("row_id", "burst_date"))


def parse_dates_day_first(spark: SparkSession, folder: str) -> DataFrame:
    """As parse_dates, reading slash dates day first."""
    return clean.parse_dates(burst_log(spark, folder).select("row_id", "burst_date"), day_first=True)


def fill_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Officer, region and location with null or empty text replaced by 'Unknown'."""
    return clean.fill_unknown(burst_log(spark, folder).select("row_id", "officer_name", "region", "burst_location"))


def label_pipe_size(spark: SparkSession, folder: str) -> DataFrame:
    """Raw size cells as stable size labels."""
    return clean.label_pipe_size(burst_log(spark, folder).select("row_id", "pipe_size"))


def with_month(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar month of each cleaned row."""
    return cleaned(spark, folder).select("row_id", "month")


def with_day(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar day of each cleaned row."""
    return clean.with_day(cleaned(spark, folder)).select("row_id", "day")


def null_non_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Repair costs with NaN and infinities replaced by null."""
    return clean.null_non_finite(burst_log(spark, folder).select("row_id", "repair_cost"), ["repair_cost"])


def _cleaned_where(spark: SparkSession, folder: str, field: str, value: str) -> DataFrame:
    """Cleaned rows whose ``field`` equals ``value``, with a raw-column
    pre-filter the Parquet scan can use to skip row groups."""
    raw = burst_log(spark, folder)
    pre = clean.raw_prefilter(field, value)
    if pre is not None:
        raw = raw.where(pre)
    return clean.filter_incidents(clean.clean_incidents(raw, keep_extra=False), field, value)


def filter_incidents(spark: SparkSession, folder: str, field: str = "officer_name", value: str = DEFAULT_OFFICER) -> DataFrame:
    """The cleaned rows of one officer, region or size; the filter reaches the scan."""
    return _cleaned_where(spark, folder, field, value).select(*CLEAN_COLUMNS)


def unparsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list of rows whose date text is present but unreadable."""
    return clean.unparsed_dates(burst_log(spark, folder))


# Profiles -------------------------------------------------------------------


def overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact distinct officers, regions and sizes."""
    return profile.overview(cleaned(spark, folder))


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last burst date, or 'Unknown'."""
    return profile.date_range(cleaned(spark, folder))


def missing_data(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per canonical field."""
    return profile.missing_data(cleaned(spark, folder))


def leading_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and distinct values of the feed's first three columns."""
    return profile.leading_column_cardinality(burst_log(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct officers, regions and sizes."""
    return profile.distinct_values(cleaned(spark, folder))


def file_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: rows, undated and unreadable dates, Unknown fields."""
    return profile.file_quality_profile(burst_log(spark, folder))


def file_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per load month: rows, undated and unreadable dates, undated share."""
    return profile.file_quality_trend(burst_log(spark, folder))


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per load month: dated rows, rows loaded over 30 days after the burst, longest delay."""
    return profile.arrival_lag(burst_log(spark, folder))


def repeated_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of rows alike in all five fields, none removed."""
    return profile.repeated_incidents(cleaned(spark, folder))


# Counts, summaries, shares --------------------------------------------------


def officer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per officer."""
    return count_by(cleaned(spark, folder), "officer_name")


def region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per region."""
    return count_by(cleaned(spark, folder), "region")


def pipe_size_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per pipe size."""
    return count_by(cleaned(spark, folder), "pipe_size")


def officer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per officer: rows, regions and most common size."""
    return summaries.officer_summary(cleaned(spark, folder))


def officer_pipe_size_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per officer and size."""
    return summaries.officer_pipe_size_counts(cleaned(spark, folder))


def officer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each officer's rows as one ordered array."""
    return summaries.officer_records(cleaned(spark, folder))


def officer_records_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Each officer's rows numbered in drill-down order."""
    return summaries.officer_records_flat(cleaned(spark, folder))


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: rows, top officer, main size and officers."""
    return summaries.region_summary(cleaned(spark, folder))


def pipe_size_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per size: rows, top region (first seen) and top officer."""
    return summaries.pipe_size_summary(cleaned(spark, folder))


def officer_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per officer: dated rows and most common size."""
    return summaries.officer_performance(cleaned(spark, folder))


def regional_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: dated rows and officers."""
    return summaries.regional_analysis(cleaned(spark, folder))


def officer_report(spark: SparkSession, folder: str) -> DataFrame:
    """The Officer Analysis sheet."""
    return summaries.officer_report(cleaned(spark, folder))


def region_report(spark: SparkSession, folder: str) -> DataFrame:
    """The Regional Analysis sheet."""
    return summaries.region_report(cleaned(spark, folder))


def pipe_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """The Pipe Size Analysis sheet with shares of dated rows."""
    return summaries.pipe_size_report(cleaned(spark, folder))


def officer_detail(spark: SparkSession, folder: str, officer: str = DEFAULT_OFFICER) -> DataFrame:
    """Drill-down figures for one officer."""
    return summaries.officer_detail(_cleaned_where(spark, folder, "officer_name", officer), officer)


def region_detail(spark: SparkSession, folder: str, region: str = "Northgate Basin") -> DataFrame:
    """Drill-down figures for one region."""
    return summaries.region_detail(_cleaned_where(spark, folder, "region", region), region)


def recurring_burst_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Places that burst on several days, and how soon again."""
    return insights.recurring_burst_locations(cleaned(spark, folder))


def burst_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a region had far more bursts than usual."""
    return insights.burst_surges(cleaned(spark, folder))


def burst_forecast(spark: SparkSession, folder: str, first_month: str = "2024-01") -> DataFrame:
    """Expected bursts per region for twelve months, from the months before them."""
    return forecast.burst_forecast(materialize(trends.region_monthly_trend(cleaned(spark, folder))), first_month)


def place_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Every wording of every place, with the bursts of the whole place."""
    return places.match_places(consolidation.unify_spellings(cleaned(spark, folder)))


def recovered_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates that cleaning can't read, read in other ways; the incidents with these dates are written."""
    raw = burst_log(spark, folder)
    recovery.clean_with_recovered_dates(raw).write.parquet(run_folder(spark, "recovered_dates"))
    return recovery.recovered_dates(raw)


def repair_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Repair costs per region and pipe size."""
    return insights.repair_cost_summary(cleaned(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Officers, regions and sizes that are written in several ways."""
    return insights.spelling_variants(cleaned(spark, folder))


def officer_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Each officer's rows by day, size and region."""
    return summaries.officer_breakdowns(cleaned(spark, folder))


def pipe_size_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each size's share of dated rows."""
    return summaries.pipe_size_share(cleaned(spark, folder))


def region_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's share of all rows."""
    return summaries.region_share(cleaned(spark, folder))


# Trends ---------------------------------------------------------------------


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Dated rows per month."""
    return trends.monthly_trend(cleaned(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Dated rows per day."""
    return trends.daily_trend(cleaned(spark, folder))


def officer_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each officer's dated rows per month."""
    return trends.officer_monthly_trend(cleaned(spark, folder))


def region_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's dated rows per month."""
    return trends.region_monthly_trend(cleaned(spark, folder))


def sort_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The daily trend numbered in calendar order."""
    return trends.sort_trend(trends.daily_trend(cleaned(spark, folder)))


# Orderings and rankings -----------------------------------------------------


def sort_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned row numbered in canonical order."""
    df = cleaned(spark, folder).select(*[c for c in CLEAN_COLUMNS if c != "repair_cost"])
    return ranking.sort_incidents(df)


def top_officers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k officers with most rows."""
    return ranking.top_officers(cleaned(spark, folder), k)


def rank_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Officers, regions and sizes ranked by rows."""
    return ranking.rank_by_count(cleaned(spark, folder))


# Approximate figures --------------------------------------------------------


def approx_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct officers, regions and sizes."""
    return approx.approx_overview(cleaned(spark, folder))


def approx_unique_officers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: rows and estimated distinct officers."""
    return approx.approx_unique_officers_by_region(cleaned(spark, folder))


def approx_top_officers(spark: SparkSession, folder: str) -> DataFrame:
    """Officers holding at least 1% of rows, counted in bounded memory."""
    return approx.approx_top_officers(cleaned(spark, folder))


# Reports and bundles --------------------------------------------------------


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """The Summary sheet as labelled lines."""
    return reports.summary_report(cleaned(spark, folder))


def raw_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """The Raw Data sheet: every incident with display headers, numbered."""
    return reports.raw_data_report(cleaned(spark, folder))


def display_table(spark: SparkSession, folder: str) -> DataFrame:
    """The officers, regions and pipes tables as display cells."""
    return reports.display_table(cleaned(spark, folder))


def build_report(spark: SparkSession, folder: str, report_type: str = "all") -> DataFrame:
    """Sheet names, order and row counts of a report type."""
    sheets = reports.build_report(materialize(cleaned(spark, folder)), report_type)
    return bundles.table_row_counts(sheets, name_column="sheet_name", with_position=True)


def summary_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the upload view's tables, built from one input."""
    return bundles.table_row_counts(bundles.summary_bundle(cleaned(spark, folder)))


def analytics_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the analytics view's tables, built from one input."""
    return bundles.table_row_counts(bundles.analytics_bundle(cleaned(spark, folder)))


# Uploaded workbooks ---------------------------------------------------------


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    """The upload listing table, spread so its files decode in parallel."""
    return workbooks.spread_files(read_table(spark, folder, "workbook_uploads"))


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.decode_workbooks(_listing(spark, folder))


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank cells of every readable upload's first sheet."""
    return workbooks.scan_workbooks(_decoded(spark, folder))


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: id, status, error and record count."""
    return workbooks.ingest_manifest(_decoded(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header cells of every readable upload, normalised."""
    return workbooks.normalize_headers(_decoded(spark, folder))


def map_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header cells mapped onto the incident fields, with collisions."""
    return workbooks.map_headers(_decoded(spark, folder))


def ensure_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per loadable upload, which incident fields it supplies."""
    return workbooks.ensure_columns_report(_decoded(spark, folder))


def workbook_correction_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload, the cells to fill in or correct and the columns it lacks, written file by file."""
    decoded = materialize(_decoded(spark, folder))
    path = run_folder(spark, "workbook_correction_lists")
    tables = {"corrections": (corrections.workbook_corrections(decoded), path)}
    writers.write_tables(tables, cluster_by=("source_file", "sheet_row"))
    return spark.read.parquet(path)


# Posted records -------------------------------------------------------------


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Posted JSON records read strictly, rejected postings left out."""
    return records.read_records(read_table(spark, folder, "posted_records"))


def rejected_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings with a bad record, and why."""
    return records.rejected_postings(read_table(spark, folder, "posted_records"))


# Jobs that write datasets ---------------------------------------------------


def write_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows written as JSON Lines and read back."""
    path = writers.write_records(cleaned(spark, folder), run_folder(spark, "write_records"))
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.row_id").cast("bigint").alias("row_id"), F.col("value").alias("record"))


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows written as fully quoted CSV, with each record's line as read back from the files."""
    path = writers.write_csv(cleaned(spark, folder), run_folder(spark, "write_csv"))
    return writers.csv_lines(writers.read_csv(spark, path))


def write_report(spark: SparkSession, folder: str, report_type: str = "all", run_stamp: str | None = None) -> DataFrame:
    """A report's sheets written as datasets, with their row counts."""
    stamp = run_stamp or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    df = materialize(cleaned(spark, folder))
    return writers.write_report(df, run_folder(spark, "write_report"), report_type, stamp)


def burst_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and land the feed, write its summary tables, and count them."""
    return jobs.burst_log_summary(spark, burst_log(spark, folder), run_folder(spark, "burst_log_summary"))


def workbook_upload_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the upload folder: manifest, cleaned incidents, summary tables."""
    return jobs.workbook_upload_summary(spark, _listing(spark, folder), run_folder(spark, "workbook_upload_summary"))


def posted_records_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted posting, the four analytics tables and their row counts."""
    posted = read_table(spark, folder, "posted_records")
    return jobs.posted_records_analytics(spark, posted, run_folder(spark, "posted_records_analytics"))


def posted_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every report request validated and served, sheets written per request."""
    requests = read_table(spark, folder, "report_requests")
    posted = read_table(spark, folder, "posted_records")
    return jobs.posted_records_report(spark, requests, posted, run_folder(spark, "posted_records_report"))


def workbook_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded workbook's own figures, with its full report written."""
    return jobs.workbook_reports(spark, _listing(spark, folder), run_folder(spark, "workbook_reports"))


def requested_officer_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Figures for the officer each report request names, with that officer's records written."""
    requests = read_table(spark, folder, "report_requests")
    posted = read_table(spark, folder, "posted_records")
    return jobs.requested_officer_reports(spark, requests, posted, run_folder(spark, "requested_officer_reports"))


def consolidated_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The incidents of the feed, the uploads and the posted records, each once, written as one table."""
    sources = {
        "log": cleaned(spark, folder),
        "workbook": workbooks.load_workbooks(materialize(_decoded(spark, folder))),
        "posted": jobs.clean_posted(records.read_records(read_table(spark, folder, "posted_records"))),
    }
    return materialize(consolidation.consolidated_incidents(sources), "consolidated_incidents")

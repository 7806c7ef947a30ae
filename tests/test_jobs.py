"""Landing jobs: re-runs agree and leave earlier output alone, and the command line runs a job."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from burstlens.__main__ import jobs, main
from burstlens.plans import jobs as landing
from burstlens.sources.tables import read_table


def test_reruns_agree_and_never_touch_earlier_output(spark, small_folder, scratch):
    raw = read_table(spark, small_folder, "burst_log")
    runs = [os.path.join(scratch, name) for name in ("first", "second")]
    first, second = (sorted(tuple(r) for r in landing.burst_log_summary(spark, raw, run).collect()) for run in runs)
    assert first == second
    assert dict(first)["incidents"] == raw.count()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        landing.burst_log_summary(spark, raw.limit(0), runs[0])
    assert spark.read.parquet(os.path.join(runs[0], "incidents")).count() == raw.count()


def test_command_line_writes_a_job_result(spark, small_folder, scratch):
    assert {"region_summary", "burst_log_summary", "scan_workbooks"} <= set(jobs())
    out = os.path.join(scratch, "regions")
    main(["region_summary", small_folder, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_report_requests_write_sheets_only_for_ok_requests(spark, scratch):
    from pyspark.sql import functions as F

    from burstlens.plans.reports import REPORT_SHEETS
    from burstlens.sinks.writers import dataset_name

    # Made-up postings: 1 is clean, 2 holds a truncated record.
    posted = spark.createDataFrame(
        [
            (1, 0, '{"officer_name": "Ada", "burst_date": "2024-01-05 08:00:00", "pipe_size": "50", "region": "North"}'),
            (1, 1, '{"officer_name": "Ben", "burst_date": "2024-01-06", "pipe_size": 100, "region": null}'),
            (2, 0, '{"officer_name": "Cy", "burst_date": "2024-'),
        ],
        "batch_id bigint, seq bigint, record string",
    ).withColumn("posted_at", F.current_timestamp())
    requests = spark.createDataFrame(
        [(10, "all", 1), (11, "region", 1), (12, "ALL", 1), (13, "pipe", 2), (14, "date", 99), (15, "officer", None)],
        "request_id bigint, report_type string, batch_id bigint",
    )
    status = {r.request_id: r for r in landing.posted_records_report(spark, requests, posted, scratch).collect()}
    assert {k for k, r in status.items() if r.status == "ok"} == {10, 11}
    assert status[10].sheets == list(REPORT_SHEETS["all"]) and status[10].total_records == 2
    assert all(r.error is not None and r.sheets == [] and r.total_records is None for k, r in status.items() if k not in (10, 11))
    raw = spark.read.parquet(os.path.join(scratch, dataset_name("Raw Data")))
    assert sorted(r.request_id for r in raw.select("request_id").distinct().collect()) == [10]
    regions = spark.read.parquet(os.path.join(scratch, dataset_name("Region Bursts Report"), "request_id=11"))
    assert sorted(tuple(r) for r in regions.select("region", "total_bursts").collect()) == [("North", 1), ("Unknown", 1)]
    for name in REPORT_SHEETS["pipe"] + REPORT_SHEETS["date"] + REPORT_SHEETS["officer"]:
        path = os.path.join(scratch, dataset_name(name))
        assert not os.path.exists(path) or spark.read.parquet(path).count() == 0

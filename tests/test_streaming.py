"""Streaming jobs fed with made-up files that land in two steps, with a
restart from the checkpoint in between."""

from __future__ import annotations

import os
from datetime import datetime

from burstlens.operators import clean, profile, trends
from burstlens.operators.grouping import count_by
from burstlens.schema import BURST_LOG_SCHEMA, FILE_LISTING_SCHEMA
from burstlens.streaming import incremental, live
from tests.workbook_fixtures import xlsx


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _burst(i, officer, date, size, region, loaded):
    return (i, "f.xlsx", i + 1, officer, date, size, region, "Somewhere", 1.0, loaded)


FIRST = [
    _burst(1, "Ada", "2024-01-05 08:00:00", "50", "North", datetime(2024, 1, 6)),
    _burst(2, "Ben", "2024-02-01", "100", "South", datetime(2024, 2, 2)),
    _burst(3, None, "junk", None, None, datetime(2024, 2, 3)),
]
# The second landing holds a late row for January and a repeat of row 1's values.
SECOND = [
    _burst(4, "Ada", "2024-01-20 10:00", "100.0", "North", datetime(2024, 6, 1)),
    _burst(5, "Ada", "2024-01-05 08:00:00", "50", "North", datetime(2024, 6, 2)),
]


def test_live_aggregates_resume_and_count_late_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame(FIRST, BURST_LOG_SCHEMA).write.parquet(landing, mode="append")
    jobs = {
        "trend": live.streaming_monthly_trend,
        "officers": live.streaming_officer_counts,
        "overview": live.streaming_overview,
    }
    for name, job in jobs.items():
        job(spark, landing, os.path.join(scratch, name), os.path.join(scratch, f"{name}-ckpt"))
    spark.createDataFrame(SECOND, BURST_LOG_SCHEMA).write.parquet(landing, mode="append")
    results = {
        name: job(spark, landing, os.path.join(scratch, name), os.path.join(scratch, f"{name}-ckpt"))
        for name, job in jobs.items()
    }
    everything = clean.clean_incidents(spark.createDataFrame(FIRST + SECOND, BURST_LOG_SCHEMA), keep_extra=False)
    assert _rows(results["trend"]) == _rows(trends.monthly_trend(everything))
    assert _rows(results["trend"]) == [("2024-01", 3), ("2024-02", 1)]
    assert _rows(results["officers"]) == _rows(count_by(everything, "officer_name"))
    assert _rows(results["overview"]) == _rows(profile.overview(everything))


def _listing(spark, files):
    return spark.createDataFrame(
        [(path, when, len(content), bytearray(content)) for path, when, content in files], FILE_LISTING_SCHEMA
    )


def test_incremental_ingest_adds_each_file_once(spark, scratch):
    # Made-up uploads: a.xlsx arrives, then again unchanged with b.xlsx, then a newer a.xlsx.
    a1 = xlsx([["Officer", "Date", "Size"], ["Ada", "2024-01-05", 50], ["Ben", "2024-01-06", 100]])
    a2 = xlsx([["Officer", "Date", "Size"], ["Ada", "2024-01-05", 75]])
    b = xlsx([["Officer", "Region"], ["Cy", "East"]])
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))

    def land(files):
        _listing(spark, files).write.parquet(landing, mode="append")

    def run():
        stream = spark.readStream.schema(FILE_LISTING_SCHEMA).parquet(landing)
        incremental.start_ingest(stream, table, ckpt).awaitTermination()

    land([("/up/a.xlsx", t1, a1)])
    run()
    land([("/up/a.xlsx", t1, a1), ("/up/b.xlsx", t1, b), ("/up/bad.xlsx", t1, b"not a workbook")])
    run()
    got = _rows(incremental.current_incidents(spark, table).select("source_file", "row_id", "officer_name", "pipe_size"))
    assert got == [("/up/a.xlsx", 1, "Ada", "50"), ("/up/a.xlsx", 2, "Ben", "100"), ("/up/b.xlsx", 1, "Cy", "Unknown")]
    land([("/up/a.xlsx", t2, a2)])
    run()
    got = _rows(incremental.current_incidents(spark, table).select("source_file", "row_id", "pipe_size"))
    assert got == [("/up/a.xlsx", 1, "75"), ("/up/b.xlsx", 1, "Unknown")]
    manifest = {r.source_file: r.status for r in incremental.current_manifest(spark, table).collect()}
    assert manifest == {"/up/a.xlsx": "ok", "/up/b.xlsx": "ok", "/up/bad.xlsx": "error"}


def test_incremental_ingest_from_a_watched_folder(spark, scratch):
    folder, table, ckpt = (os.path.join(scratch, n) for n in ("incoming", "table", "ckpt"))
    os.makedirs(folder)
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(xlsx([["Officer", "Date"], ["Ada", "2024-01-05"]]))

    def run():
        stream = incremental.watch_upload_folder(spark, folder)
        incremental.start_ingest(stream, table, ckpt).awaitTermination()

    run()
    with open(os.path.join(folder, "b.xlsx"), "wb") as fh:
        fh.write(xlsx([["Officer", "Region"], ["Ben", "East"], ["Cy", None]]))
    run()
    got = _rows(incremental.current_incidents(spark, table).select("row_id", "officer_name", "region"))
    assert got == [(1, "Ada", "Unknown"), (1, "Ben", "East"), (2, "Cy", "Unknown")]


def test_a_replayed_batch_counts_once(spark, scratch):
    # A made-up upload, ingested twice as the same micro-batch.
    listing = _listing(spark, [("/up/a.xlsx", datetime(2024, 1, 1), xlsx([["Officer"], ["Ada"], ["Ben"]]))])
    for _ in range(2):
        incremental.ingest_batch(listing, 0, scratch)
    assert _rows(incremental.current_incidents(spark, scratch).select("officer_name")) == [("Ada",), ("Ben",)]
    assert incremental.current_manifest(spark, scratch).count() == 1

"""Damaged files, odd JSON, empty tables and text ending in a newline.  All inputs are made up for the tests."""

from __future__ import annotations

import glob
import io
import os
import struct
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from burstlens import entrypoints as ep
from burstlens.functions import parse_burst_date, pipe_size_label, size_with_unit
from burstlens.operators import approx, clean
from burstlens.plans import jobs
from burstlens.schema import BURST_LOG_SCHEMA, FILE_LISTING_SCHEMA
from burstlens.sinks import writers
from burstlens.sources import records, workbooks
from burstlens.streaming import incremental
from tests.workbook_fixtures import xlsx

GOOD = xlsx([["Officer", "Date", "Size"], ["Ada", "2024-01-05", 50]])
WHEN = datetime(2024, 1, 1)


def compressed(content: bytes) -> bytes:
    """The same archive with its entries compressed."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, old.read(name))
    return out.getvalue()


def with_header_field(content: bytes, offset_local: int, offset_central: int, value: int) -> bytes:
    """Overwrite a two-byte field in the headers of all entries."""
    data = bytearray(content)
    for signature, offset in ((b"PK\x03\x04", offset_local), (b"PK\x01\x02", offset_central)):
        at = data.find(signature)
        while at >= 0:
            struct.pack_into("<H", data, at + offset, value)
            at = data.find(signature, at + 4)
    return bytes(data)


def damaged_data(content: bytes) -> bytes:
    data = bytearray(compressed(content))
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        name = archive.namelist()[-1].encode()
    start = data.find(name) + len(name)
    data[start : start + 12] = b"\xff" * 12
    return bytes(data)


def test_bad_workbooks_are_reported_and_the_others_load(spark):
    files = {
        "damaged": damaged_data(GOOD),
        "encrypted": with_header_field(GOOD, 6, 8, 1),
        "unknown-compression": with_header_field(GOOD, 8, 10, 77),
        "good": GOOD,
        "no-such-day": xlsx([["Officer", "Date"], ["Ben", 9999999], ["Cy", 45296]], date_columns=(1,)),
    }
    listing = [(f"/up/{name}.xlsx", WHEN, len(data), bytearray(data)) for name, data in files.items()]
    decoded = workbooks.decode_workbooks(spark.createDataFrame(listing, FILE_LISTING_SCHEMA))
    status = {r.source_file[4:-5]: r.status for r in workbooks.ingest_manifest(decoded).collect()}
    assert status == {n: "ok" if n in ("good", "no-such-day") else "error" for n in files}
    loaded = {(r.officer_name, str(r.burst_date)) for r in workbooks.load_workbooks(decoded).collect()}
    assert loaded == {("Ada", "2024-01-05 00:00:00"), ("Ben", "None"), ("Cy", "2024-01-05 00:00:00")}


def test_small_numbers_and_blank_headers(spark):
    data = xlsx([["Officer", "NA"], [0.00001, 1e20]])
    listing = spark.createDataFrame([("/a.xlsx", WHEN, 1, bytearray(data))], FILE_LISTING_SCHEMA)
    cells = workbooks.scan_workbooks(workbooks.decode_workbooks(listing)).orderBy("column_index").collect()
    assert [(r.header, r.value) for r in cells] == [("Officer", "0.00001"), ("Unnamed: 1", "1" + "0" * 20)]


def postings(spark, texts):
    rows = [(k, 0, WHEN, text) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "batch_id bigint, seq bigint, posted_at timestamp, record string")


@pytest.mark.parametrize(
    "text,valid",
    [
        ('{"officer_name": "Ada"}', True),
        ('\n {"officer_name": "Ada"} \r\n', True),
        ("{}", True),
        ('{"note": "} {", "x": {"y": [1, {}]}}', True),
        ('{"officer_name": "Ada"}{"officer_name": "Ben"}', False),
        ('{"officer_name": "Ada"}, {"officer_name": "Ben"}', False),
        ('{"officer_name": "Ada"} junk }', False),
        ('{"officer_name": "Ada"}]', False),
        ('{"officer_name": "Ada"}, "z": {}', False),
        ("{'officer_name': 'Ada'}", False),
        ('[{"officer_name": "Ada"}]', False),
        ('{"burst_date": "2024-01-05\\n"}', False),
        ('{"burst_date": "2024-02-30"}', False),
        ('"text"', False),
        ("", False),
    ],
)
def test_a_record_is_one_valid_object(spark, text, valid):
    assert records.read_records(postings(spark, [text])).count() == int(valid)


def test_numbers_keep_their_text(spark):
    text = '{"pipe_size": 100.50, "region": "7.0", "month": 1E2, "officer_name": "size \\"pipe_size\\": 3", "repair_cost": 2.50}'
    row = records.read_records(postings(spark, [text])).first()
    assert (row.pipe_size, row.region, row.month, row.repair_cost) == ("100.50", "7.0", "1E2", 2.5)
    assert row.officer_name == 'size "pipe_size": 3'


def test_analytics_without_accepted_or_dated_records(spark, scratch):
    rejected = jobs.posted_records_analytics(spark, postings(spark, ["nonsense"]), f"{scratch}/a")
    assert rejected.count() == 0
    undated = jobs.posted_records_analytics(spark, postings(spark, ['{"officer_name": "Ada"}']), f"{scratch}/b")
    counts = {r.table_name: r.row_count for r in undated.collect()}
    assert counts == {"daily_trends": 0, "officer_performance": 1, "regional_analysis": 1, "pipe_size_analysis": 1}


def test_csv_of_no_rows_is_its_header(spark, scratch):
    none = clean.clean_incidents(spark.createDataFrame([], BURST_LOG_SCHEMA))
    writers.write_csv(none, f"{scratch}/csv")
    assert [r.value for r in spark.read.text(f"{scratch}/csv").collect()] == [writers.csv_header()]


def test_a_final_newline_is_not_ignored(spark):
    rows = spark.createDataFrame([("2024-01-05\n", "100.0\n", "100\n"), ("01/05/2024\n", "100.0", "100")], "d string, s string, u string")
    found = rows.select(parse_burst_date("d").alias("d"), pipe_size_label("s").alias("s"), size_with_unit("u").alias("u")).collect()
    assert [tuple(r) for r in found] == [(None, "100.0\n", "100\n"), (None, "100", "100mm")]


def test_first_batch_without_a_good_file_and_two_versions_at_once(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "table", "checkpoint"))

    def land(*files):
        rows = [(path, when, len(data), bytearray(data)) for path, when, data in files]
        spark.createDataFrame(rows, FILE_LISTING_SCHEMA).write.parquet(landing, mode="append")
        stream = spark.readStream.schema(FILE_LISTING_SCHEMA).parquet(landing)
        incremental.start_ingest(stream, table, checkpoint).awaitTermination()
        return sorted((r.officer_name, r.source_file) for r in incremental.current_incidents(spark, table).collect())

    assert land(("/up/bad.xlsx", WHEN, b"not a workbook")) == []
    newer = xlsx([["Officer"], ["Ben"]])
    both = [("/up/a.xlsx", WHEN, GOOD), ("/up/a.xlsx", datetime(2024, 2, 1), newer), ("/up/a.xlsx", WHEN, GOOD)]
    assert land(*both) == [("Ben", "/up/a.xlsx")]


def test_reports_write_one_file_per_request_and_sheet(spark, small_folder, scratch):
    requests, posted = (spark.read.parquet(f"{small_folder}/{t}.parquet") for t in ("report_requests", "posted_records"))
    jobs.posted_records_report(spark, requests, posted.repartition(8), scratch)
    folders = glob.glob(f"{scratch}/*/request_id=*")
    assert folders and all(len(glob.glob(f"{f}/*.parquet")) == 1 for f in folders)


def test_folders_of_many_small_reports_are_spread_over_tasks(spark, scratch):
    posted = postings(spark, ['{"officer_name": "Ada", "region": "North"}'])
    requests = posted.select("batch_id").distinct().crossJoin(spark.range(60).withColumnRenamed("id", "request_id")).select(
        "request_id", "batch_id", F.lit("region").alias("report_type"), F.lit("Ada").alias("officer_name")
    )
    jobs.posted_records_report(spark, requests, posted, f"{scratch}/reports")
    jobs.requested_officer_reports(spark, requests, posted, f"{scratch}/officers")
    for job in ("reports", "officers"):
        files = glob.glob(f"{scratch}/{job}/*/request_id=*/*.parquet")
        tasks = {os.path.basename(f).split("-")[1] for f in files}
        assert len(files) == 60 and len(tasks) >= 4


def test_a_large_folder_is_written_by_several_tasks(spark, scratch):
    n = 3 * writers.FOLDER_ROWS_PER_TASK
    rows = spark.range(1000).select("id", (F.col("id") % 2).alias("k")).withColumn("n", F.when(F.col("k") == 0, n).otherwise(500))
    writers.write_tables({"t": (rows, f"{scratch}/t")}, partition_by=("k",), folder_rows="n")
    assert len(glob.glob(f"{scratch}/t/k=0/*.parquet")) > 1 and len(glob.glob(f"{scratch}/t/k=1/*.parquet")) == 1
    back = spark.read.parquet(f"{scratch}/t")
    assert back.columns == ["id", "k"] and sorted(r.id for r in back.collect()) == list(range(1000))


def test_distinct_estimates_hold_for_large_groups(spark):
    rows = spark.range(60 * 20_000).select(
        (F.col("id") % 60).cast("string").alias("region"), F.concat(F.lit("officer "), F.col("id")).alias("officer_name")
    )
    found = approx.approx_unique_officers_by_region(rows).collect()
    assert len(found) == 60 and all(abs(r.unique_officers - 20_000) <= 1000 for r in found)


def test_workbook_reports_match_each_file_alone(spark, scratch):
    files = {
        "/up/a.xlsx": xlsx([["Officer", "Date", "Area"], ["Ada", "2024-01-05", "N"], ["Ada", "2024-03-01", "S"], ["Ada", None, "S"]]),
        "/up/b c.xlsx": GOOD,
        "/up/empty.xlsx": xlsx([["Officer", "Date"]]),
        "/up/bad.xlsx": b"not a workbook",
    }
    listing = spark.createDataFrame([(p, WHEN, len(d), bytearray(d)) for p, d in files.items()], FILE_LISTING_SCHEMA)
    found = {tuple(r) for r in jobs.workbook_reports(spark, listing, scratch).collect()}
    assert found == {
        ("/up/a.xlsx", 3, 1, 2, 1, "2024-01-05", "2024-03-01", 5),
        ("/up/b c.xlsx", 1, 1, 1, 1, "2024-01-05", "2024-01-05", 5),
        ("/up/empty.xlsx", 0, 0, 0, 0, "Unknown", "Unknown", 0),
    }
    raw = spark.read.parquet(f"{scratch}/Raw_Data")
    assert sorted(r["count"] for r in raw.groupBy("file_id").count().collect()) == [1, 3]


def test_requested_officers(spark, scratch):
    posted = postings(spark, [
        '{"officer_name": "Ada", "pipe_size": 50.0, "region": "N"}', '{"officer_name": "Ada"}', '{"officer_name": ""}', "bad",
    ]).withColumn("batch_id", F.when(F.col("batch_id") < 3, 1).otherwise(2))
    requests = spark.createDataFrame(
        [(1, 1, "Ada"), (2, 1, "ada"), (3, 2, "Ada"), (4, None, "Ada"), (5, 1, None), (6, 1, "Unknown"), (7, 1, "Ada")],
        "request_id bigint, batch_id bigint, officer_name string",
    )
    found = {r.request_id: tuple(r)[2:] for r in jobs.requested_officer_reports(spark, requests, posted, scratch).collect()}
    failed = ("error", None, None, None, None)
    assert found == {
        1: ("ok", 2, 2, "50", 1), 2: failed, 3: failed, 4: failed, 6: ("ok", 1, 1, "Unknown", 1), 7: ("ok", 2, 2, "50", 1),
    }
    written = spark.read.parquet(f"{scratch}/records").groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in written} == {1: 2, 6: 1, 7: 2}


def test_raw_data_sheet(spark, scratch):
    rows = [(2, "f", 3, "Ben", None, "100.0", "N", "x", 1.0, WHEN), (1, "f", 2, "Ada", "01/05/2024", None, "", "y", 1.0, WHEN)]
    spark.createDataFrame(rows, BURST_LOG_SCHEMA).write.parquet(f"{scratch}/burst_log.parquet")
    found = ep.raw_data_report(spark, scratch)
    assert found.columns == ["position", "Officer Name", "Burst Date", "Pipe Size", "Region", "Burst Location"]
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "Ada", "2024-01-05 00:00:00", "Unknown", "Unknown", "y"), (2, "Ben", None, "100", "N", "x"),
    ]

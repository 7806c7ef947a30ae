"""Round trips through the writers, strict reading of posted records, and
the approximate figures against exact ones."""

from __future__ import annotations

import csv
import glob
import io
import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from burstlens import entrypoints as ep
from burstlens.operators import approx, clean, profile
from burstlens.operators.grouping import count_by
from burstlens.operators.numbering import number_rows
from burstlens.sinks import writers
from burstlens.sources import records

# Made-up rows with awkward text: quotes, commas, a newline, padding, NaN.
AWKWARD = [
    (1, "f1", "Ada", "2024-01-05 08:00:00", "100.0", "North", 'Dock "A", Pier 2', float("nan")),
    (2, "f1", None, None, None, "", "line one\nline two", 12.5),
    (3, "f2", " Ben ", "01/02/2024", "12.5", "South", "  padded  ", float("inf")),
]
RAW = "row_id bigint, source_file string, officer_name string, burst_date string, pipe_size string, region string, burst_location string, repair_cost double"


def _awkward(spark):
    return clean.clean_incidents(spark.createDataFrame(AWKWARD, RAW), keep_extra=False)


def test_json_records_round_trip(spark, scratch):
    df = _awkward(spark)
    path = writers.write_records(df, os.path.join(scratch, "records"))
    lines = [json.loads(line) for f in glob.glob(f"{path}/*.txt") for line in open(f, encoding="utf-8")]
    by_id = {r["row_id"]: r for r in lines}
    assert set(by_id) == {1, 2, 3}
    assert set(by_id[2]) == set(writers.EXPORT_COLUMNS)
    assert by_id[2]["burst_date"] is None and by_id[2]["month"] is None
    assert by_id[1]["repair_cost"] is None and by_id[3]["repair_cost"] is None
    assert by_id[1]["burst_date"] == "2024-01-05 08:00:00"
    assert by_id[1]["burst_location"] == 'Dock "A", Pier 2'


def test_csv_round_trip(spark, scratch):
    df = _awkward(spark)
    path = writers.write_csv(df, os.path.join(scratch, "csv"))
    rows = []
    for f in sorted(glob.glob(f"{path}/*.txt")):
        with open(f, newline="", encoding="utf-8") as fh:
            text = fh.read()
        if not text:
            continue
        parsed = list(csv.reader(io.StringIO(text)))
        assert parsed[0] == list(writers.EXPORT_COLUMNS)
        assert text.startswith(writers.csv_header())
        rows += parsed[1:]
    by_id = {r[1]: r for r in rows}
    assert by_id["2"][6] == "line one\nline two"
    assert by_id["3"][2] == " Ben " and by_id["3"][6] == "  padded  "
    assert by_id["2"][3] == ""  # null date is an empty field
    lines = {r.row_id: r.line for r in writers.csv_lines(df).collect()}
    assert lines[2] == '"f1","2","Unknown",,"Unknown","Unknown","line one\nline two",,"12.5"'
    assert lines[1].startswith('"f1","1","Ada","2024-01-05 08:00:00","100"')


def test_csv_of_one_large_partition_is_split_into_files(spark, scratch):
    size = writers.CSV_RECORDS_PER_FILE
    df = spark.range(2 * size + 5).select(
        F.col("id").alias("row_id"), F.concat(F.lit('Dock "A",\n'), F.col("id")).alias("burst_location")
    )
    columns = ("row_id", "burst_location")
    path = writers.write_csv(df.coalesce(1), os.path.join(scratch, "csv"), columns)
    counts = []
    for f in glob.glob(f"{path}/*.txt"):
        with open(f, newline="", encoding="utf-8") as fh:
            parsed = list(csv.reader(fh))
        assert parsed[0] == list(columns) and list(columns) not in parsed[1:]
        counts.append(len(parsed) - 1)
    assert sorted(counts) == [5, size, size]
    back = writers.read_csv(spark, path, columns)
    assert back.count() == df.count() and back.exceptAll(df).isEmpty()


def test_writers_leave_existing_datasets_alone(spark, scratch):
    df = _awkward(spark)
    path = os.path.join(scratch, "taken")
    spark.range(3).write.parquet(path)
    for write in (writers.write_records, writers.write_csv, lambda df, path: writers.write_tables({"t": (df, path)})):
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            write(df, path)
    assert spark.read.parquet(path).count() == 3


def test_report_datasets_round_trip(spark, scratch):
    df = _awkward(spark)
    counts = {r.sheet_name: r.row_count for r in writers.write_report(df, scratch, "pipe", "run1").collect()}
    assert counts == {"Pipe Size Bursts Report": 3}
    back = spark.read.parquet(os.path.join(scratch, writers.dataset_name("pipe", "run1", "Pipe Size Bursts Report")))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in count_by(df, "pipe_size").collect())


def test_posted_records_reject_whole_postings(spark):
    # Made-up postings: 1 is clean, 2 holds a NaN token, 3 a slash date, 4 truncated text.
    posted = spark.createDataFrame(
        [
            (1, 0, '{"officer_name": "Ada", "burst_date": "2024-01-05 08:00:00", "pipe_size": 75, "region": "N"}'),
            (1, 1, '{"burst_date": "2024-01-06", "officer_name": null, "repair_cost": 12.5}'),
            (2, 0, '{"officer_name": "Ben", "repair_cost": NaN}'),
            (2, 1, '{"officer_name": "Ben"}'),
            (3, 0, '{"officer_name": "Cy", "burst_date": "01/06/2024"}'),
            (4, 0, '{"officer_name": "Dee", "burst_date": "2024-'),
        ],
        "batch_id bigint, seq bigint, record string",
    ).withColumn("posted_at", F.current_timestamp())
    got = {(r.batch_id, r.seq): r for r in records.read_records(posted).collect()}
    assert set(got) == {(1, 0), (1, 1)}
    assert got[(1, 0)].pipe_size == "75"
    assert got[(1, 1)].burst_date.hour == 0 and got[(1, 1)].repair_cost == 12.5
    rejected = {r.batch_id for r in records.rejected_postings(posted).collect()}
    assert rejected == {2, 3, 4}


def test_numbering_is_dense_per_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), F.col("id").alias("row_id")).repartition(9)
    numbered = number_rows(df, [F.col("row_id").desc()], by=("g",))
    check = numbered.groupBy("g").agg(F.min("position"), F.max("position"), F.count("*"), F.countDistinct("position")).collect()
    for g, lo, hi, n, distinct in check:
        assert lo == 1 and hi == n == distinct
    first = numbered.where("position = 1").orderBy("g").select("row_id").collect()
    assert [r.row_id for r in first] == [max(i for i in range(5000) if i % 7 == g) for g in range(7)]


def test_approximations_stay_within_bounds(spark, small_folder):
    df = ep.cleaned(spark, small_folder)
    exact = profile.overview(df).first()
    est = approx.approx_overview(df).first()
    for field in ("unique_officers", "unique_regions", "unique_pipe_sizes"):
        assert abs(est[field] - exact[field]) <= 0.05 * exact[field]
    n = exact.total_bursts
    exact_counts = {r.officer_name: r.total_bursts for r in count_by(df, "officer_name").collect()}
    reported = {r.officer_name: r.total_bursts for r in approx.approx_top_officers(df.repartition(6)).collect()}
    for officer, count in exact_counts.items():
        if count >= 0.01 * n:
            assert officer in reported
        if count < 0.009 * n:
            assert officer not in reported
    for officer, estimate in reported.items():
        assert abs(estimate - exact_counts[officer]) <= 0.001 * n


def test_heavy_hitters_prune_and_stay_within_bounds(spark):
    # Skewed made-up values: a few heavy ones and thousands of rare ones, far
    # more distinct values than the 200 counters that error=0.01 allows.
    n = 120_000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 == 0, F.lit("heavy-a"))
        .when(F.col("id") % 25 == 1, F.lit("heavy-b"))
        .when(F.col("id") % 90 == 2, F.lit("mid-c"))
        .otherwise(F.concat(F.lit("rare-"), (F.col("id") % 7919).cast("string")))
        .alias("officer_name")
    ).repartition(8)
    exact = {r.officer_name: r.total_bursts for r in count_by(df, "officer_name").collect()}
    got = {r.officer_name: r.total_bursts for r in approx.heavy_hitters(df, "officer_name", 0.03, 0.01).collect()}
    for value, count in exact.items():
        if count >= 0.03 * n:
            assert value in got
        if count < 0.02 * n:
            assert value not in got
    for value, estimate in got.items():
        assert abs(estimate - exact[value]) <= 0.01 * n
    assert "heavy-a" in got and "heavy-b" in got

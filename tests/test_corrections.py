"""Correction lists of made-up workbooks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from burstlens import entrypoints as ep
from burstlens.operators.corrections import column_letters, workbook_corrections
from burstlens.sources.workbooks import decode_workbooks
from tests.workbook_fixtures import _col, xlsx

FILES = {
    "/in/a.xlsx": xlsx([
        ["Notes", "Region", "Officer Name", "Date of Burst", "Street Address"],
        ["fine", "East", "Ada", "2024-01-20", "Mill Rd"],
        [None] * 5,
        [None, "Unknown", None, "TBC", "Mill Rd"],
        ["only a note"],
    ]),
    "/in/clash.xlsx": xlsx([["Date", "Time"], ["x", "y"]]),
    "/in/broken.xlsx": b"PK\x03\x04 no archive",
    "/in/fine.xlsx": xlsx([["Officer", "Date", "Pipe Size", "Region", "Location"], ["Ada", "2024-01-20", 50, "East", "Mill"]]),
}


def test_column_letters(spark):
    rows = spark.range(1, 16385).select((F.col("id") - 1).alias("k"), column_letters(F.col("id")).alias("letters")).collect()
    assert all(r.letters == _col(r.k) for r in rows)


def test_corrections(spark):
    listing = spark.createDataFrame(
        [(p, datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in FILES.items()],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    found = {tuple(r) for r in workbook_corrections(decode_workbooks(listing)).collect()}
    a = "/in/a.xlsx"
    assert found == {
        (a, 1, "pipe_size", "no column", None, None),
        (a, 4, "region", "missing", "B4", "Unknown"),
        (a, 4, "officer_name", "missing", "C4", None),
        (a, 4, "burst_date", "unreadable", "D4", "TBC"),
        (a, 5, "region", "missing", "B5", None),
        (a, 5, "officer_name", "missing", "C5", None),
        (a, 5, "burst_date", "missing", "D5", None),
        (a, 5, "burst_location", "missing", "E5", None),
    }


def test_corrections_agree_with_the_loaded_rows(spark, small_folder):
    """Each correction of a cell belongs to a loaded row that lacks the value."""
    found = ep.workbook_correction_lists(spark, small_folder)
    loaded = ep.workbook_upload_summary(spark, small_folder).withColumn("sheet_row", F.col("row_id") + 1)
    absent = ep.ensure_columns(spark, small_folder).where("not present")
    assert found.where("problem = 'no column'").count() == absent.count()
    cells = found.where("problem <> 'no column'").join(loaded, ["source_file", "sheet_row"])
    assert cells.count() == found.count() - absent.count() > 0
    assert cells.where("field = 'burst_date' and burst_date is not null").count() == 0
    assert cells.where("field = 'region' and region <> 'Unknown'").count() == 0

"""A folder of made-up uploads: mixed headers, a blank inner row, a
header-only file, a header collision, a broken archive and other types."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest

from burstlens.sources import workbooks
from burstlens.sources.xlsx import number_to_text, serial_to_text
from tests.workbook_fixtures import xlsx

A = xlsx(
    [
        ["Officer Name", "Date of Burst", "Pipe Size (mm)", "Service Area", "Street Address"],
        ["Ada", 45296.333333333336, 50, "South", "Mill Rd"],
        ["Ada", "2024-01-20 09:30:00", 100.0, "North", "High St"],
        [None, None, None, None, None],
        ["Ben", "NA", 100, "South", 'Dock "A", Pier 2'],
    ],
    date_columns=(1,),
)
B = xlsx(
    [
        ["Region", "Attending officer", "Notes", None, "Diameter", "Date"],
        ["East", "Ben", "n/a", None, 100, "not a date"],
        ["East", None, "extra", None, 150, "2024-03-02 12:00:00"],
    ],
    shared=False,
    second_sheet=[["ignored"], ["x"]],
)
EMPTY = xlsx([["Officer", "Date"]])
CLASH = xlsx([["Date", "Time", "Officer"], ["2024-01-01", "08:00", "Cy"]])
FILES = [
    ("/in/a.xlsx", A),
    ("/in/b.xlsx", B),
    ("/in/empty.xlsx", EMPTY),
    ("/in/clash.xlsx", CLASH),
    ("/in/broken.xlsx", b"PK\x03\x04 not really a zip"),
    ("/in/zero.xlsx", b""),
    ("/in/old.xls", b"\xd0\xcf\x11\xe0"),
    ("/in/upper.XLSX", A),
    ("/in/notes.txt", b"hello"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    listing = spark.createDataFrame(
        [(p, datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in FILES],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    return workbooks.decode_workbooks(listing).cache()


def test_cell_texts():
    assert serial_to_text(45296.333333333336) == "2024-01-05 08:00:00"
    assert number_to_text("100.0") == "100" and number_to_text("12.5") == "12.5"


def test_manifest(decoded):
    got = {r.source_file: (r.status, r.total_records, r.error is None) for r in workbooks.ingest_manifest(decoded).collect()}
    assert got["/in/a.xlsx"] == ("ok", 4, True)
    # a blank header becomes unnamed_3, which maps onto officer_name twice
    assert got["/in/b.xlsx"][0] == "error"
    assert got["/in/empty.xlsx"] == ("ok", 0, True)
    assert got["/in/clash.xlsx"][0] == "error"
    assert got["/in/broken.xlsx"][0] == "error" and got["/in/zero.xlsx"][0] == "error"
    for name in ("/in/old.xls", "/in/upper.XLSX", "/in/notes.txt"):
        assert got[name] == ("unsupported", None, True)
    # the error text is present exactly on error rows
    assert all((status == "error") == (not no_error) for status, _, no_error in got.values())


def test_scan_cells(decoded):
    cells = {(r.source_file, r.sheet_row, r.column_index): (r.header, r.value) for r in workbooks.scan_workbooks(decoded).collect()}
    assert cells[("/in/a.xlsx", 2, 1)] == ("Date of Burst", "2024-01-05 08:00:00")
    assert cells[("/in/a.xlsx", 3, 2)] == ("Pipe Size (mm)", "100")
    assert ("/in/a.xlsx", 5, 1) not in cells  # 'NA' is blank
    assert ("/in/b.xlsx", 2, 2) not in cells  # 'n/a' is blank
    assert cells[("/in/b.xlsx", 2, 4)] == ("Diameter", "100")


def test_headers_map_with_collisions(decoded):
    mapped = {(r.source_file, r.header): (r.normalized, r.mapped, r.collision) for r in workbooks.map_headers(decoded).collect()}
    assert mapped[("/in/a.xlsx", "Pipe Size (mm)")] == ("pipe_size_mm_", "pipe_size", False)
    assert mapped[("/in/b.xlsx", "Unnamed: 3")] == ("unnamed_3", "officer_name", True)
    assert mapped[("/in/clash.xlsx", "Time")][1:] == ("burst_date", True)


def test_load_keeps_inner_blank_rows_and_fills_missing_fields(decoded):
    loaded = {(r.source_file, r.row_id): r for r in workbooks.load_workbooks(decoded).collect()}
    assert sorted(k[1] for k in loaded if k[0] == "/in/a.xlsx") == [1, 2, 3, 4]
    assert loaded[("/in/a.xlsx", 1)].burst_date == datetime(2024, 1, 5, 8, 0)
    assert loaded[("/in/a.xlsx", 3)].officer_name == "Unknown"
    assert loaded[("/in/a.xlsx", 4)].burst_date is None
    # b.xlsx has a blank header that maps onto officer_name next to a real one
    assert not any(k[0] == "/in/b.xlsx" for k in loaded)


def test_ensure_columns_report(decoded):
    present = {(r.source_file, r.field): r.present for r in workbooks.ensure_columns_report(decoded).collect()}
    assert all(present[("/in/a.xlsx", f)] for f in ("officer_name", "burst_date", "pipe_size", "region", "burst_location"))
    assert present[("/in/empty.xlsx", "pipe_size")] is False


def test_overrides_resolve_a_collision(decoded):
    overrides = {"time": "burst_time"}
    status = {r.source_file: r.status for r in workbooks.ingest_manifest(decoded, overrides).collect()}
    assert status["/in/clash.xlsx"] == "ok"
    rows = workbooks.load_workbooks(decoded, overrides).where("source_file = '/in/clash.xlsx'").collect()
    assert [(r.officer_name, r.burst_date.day) for r in rows] == [("Cy", 1)]


def test_conform_headers_of_a_table(spark):
    from burstlens.operators.clean import HeaderCollision, conform_headers

    df = spark.createDataFrame([(1, "Ada", "2024-01-05", "North")], "row_id long, `Officer Name` string, `Date of Burst` string, `Service Area` string")
    assert conform_headers(df).columns == ["row_id", "officer_name", "burst_date", "region"]
    clash = spark.createDataFrame([("a", "b")], "`Date` string, `Time` string")
    with pytest.raises(HeaderCollision, match="'Date' and 'Time'"):
        conform_headers(clash)
    assert conform_headers(clash, {"time": "burst_time"}).columns == ["burst_date", "burst_time"]


def test_custom_date_formats_and_the_1904_system():
    from burstlens.sources.xlsx import read_first_sheet

    custom = xlsx([["Date", "Cost"], [45296.5, 12.5]], date_columns=(0,), date_format='dd"/"mm"/"yyyy hh:mm')
    assert dict(read_first_sheet(custom))[2] == {0: "2024-01-05 12:00:00", 1: "12.5"}
    money = xlsx([["Cost"], [45296.5]], date_columns=(0,), date_format='"£"#,##0.00')
    assert dict(read_first_sheet(money))[2] == {0: "45296.5"}
    old = xlsx([["Date"], [43834.0]], date_columns=(0,), date1904=True)
    assert dict(read_first_sheet(old))[2] == {0: "2024-01-05 00:00:00"}


def test_long_sheets_stream_the_same_rows(monkeypatch):
    from burstlens.sources import workbooks as wb

    buffered = list(wb._decode_one("/in/a.xlsx", A))
    monkeypatch.setattr(wb, "_BUFFERED_ROWS", 1)
    streamed = list(wb._decode_one("/in/a.xlsx", A))
    assert buffered == streamed
    assert [r["sheet_row"] for r in streamed[1:]] == [2, 3, 4, 5]


def test_upload_folder_lists_empty_files_too(spark, scratch):
    import os

    os.makedirs(os.path.join(scratch, "up", "2024-01"))
    os.makedirs(os.path.join(scratch, "up", "_temporary"))
    files = [("2024-01/a.xlsx", A), ("2024-01/empty.xlsx", b""), ("notes.txt", b"hi"), ("_hidden.xlsx", A),
             ("_temporary/part.xlsx", b"")]
    for name, content in files:
        with open(os.path.join(scratch, "up", name), "wb") as fh:
            fh.write(content)
    listing = workbooks.read_upload_folder(spark, os.path.join(scratch, "up"))
    manifest = {os.path.basename(r.source_file): (r.status, r.total_records)
                for r in workbooks.ingest_manifest(workbooks.decode_workbooks(listing)).collect()}
    assert manifest == {"a.xlsx": ("ok", 4), "empty.xlsx": ("error", None), "notes.txt": ("unsupported", None)}


def renamed_cells(content: bytes, *changes: tuple[str, str]) -> bytes:
    """The workbook with other row or cell names in its first sheet."""
    changed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(changed, "w") as new:
        for name in old.namelist():
            data = old.read(name).decode()
            if name == "xl/worksheets/sheet1.xml":
                for before, after in changes:
                    assert before in data
                    data = data.replace(before, after)
            new.writestr(name, data)
    return changed.getvalue()


def test_cells_outside_any_sheet_fail_their_file_alone(spark):
    plain = xlsx([["Officer", "Region"], ["Ada", "North"], ["Ben", "South"]])
    files = {
        "/in/far-row.xlsx": renamed_cells(plain, ('<row r="3">', '<row r="9000000000000">')),
        "/in/row-zero.xlsx": renamed_cells(plain, ('<row r="3">', '<row r="0">')),
        "/in/far-column.xlsx": renamed_cells(plain, ('r="B2"', 'r="ZZZZZZ2"')),
        "/in/next-column.xlsx": renamed_cells(plain, ('r="B2"', 'r="XFE2"')),
        "/in/last-cell.xlsx": renamed_cells(plain, ('<row r="3">', '<row r="1048576">'), ('r="B3"', 'r="XFD1048576"')),
        "/in/plain.xlsx": plain,
    }
    listing = spark.createDataFrame(
        [(p, datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files.items()],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    decoded = workbooks.decode_workbooks(listing).cache()
    found = {r.source_file: (r.status, r.total_records) for r in workbooks.ingest_manifest(decoded).collect()}
    failed = {name: ("error", None) for name in list(files)[:4]}
    assert found == {**failed, "/in/last-cell.xlsx": ("ok", 1_048_575), "/in/plain.xlsx": ("ok", 2)}
    assert decoded.where("source_file = '/in/last-cell.xlsx'").count() == 4  # blank rows travel as one record
    rows = {r.source_file: r["count"] for r in workbooks.load_workbooks(decoded).groupBy("source_file").count().collect()}
    assert rows == {"/in/last-cell.xlsx": 1_048_575, "/in/plain.xlsx": 2}
    cells = workbooks.scan_workbooks(decoded).where("source_file = '/in/last-cell.xlsx'").orderBy("sheet_row", "column_index")
    assert [(r.sheet_row, r.column_index, r.value) for r in cells.collect()] == [
        (2, 0, "Ada"), (2, 1, "North"), (1_048_576, 0, "Ben"), (1_048_576, 16_383, "South")
    ]

"""Folders of uploaded workbooks as Spark tables.

Input is a binary-file listing - ``spark.read.format("binaryFile")`` or any
table with ``path``, ``modification_time``, ``length`` and ``content``.  Each
file is decoded once, in parallel, by ``decode_workbooks``; everything after
that (header normalisation and mapping, collision checks, the manifest, the
long cell table and the wide incident rows) is Spark expressions over the
decoded rows.  Headers are mapped once per file, and the wide rows take
their field positions from that per-file table through a join.

Only names ending in ``.xlsx`` (exact case) are read; a file that fails to
decode is reported in the manifest and never stops the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstlens.functions import map_header, normalize_header
from burstlens.operators.clean import clean_columns
from burstlens.schema import CANONICAL_FIELDS, FILE_LISTING_SCHEMA
from burstlens.session import ship_code
from burstlens.sources.xlsx import WorkbookError, read_first_sheet

WORKBOOK_SUFFIX = ".xlsx"

DECODED_SCHEMA = (
    "source_file string, is_file boolean, status string, error string, last_row bigint, "
    "headers array<string>, sheet_row bigint, through_row bigint, cells array<string>"
)

_ROWS_PER_BATCH = 5000
_BUFFERED_ROWS = 100_000


def _decoded_file(path, status, error=None, last_row=None, headers=None) -> dict:
    return {
        "source_file": path, "is_file": True, "status": status, "error": error,
        "last_row": last_row, "headers": headers, "sheet_row": None, "through_row": None, "cells": None,
    }


def _decode_one(path: str, content) -> Iterator[dict]:
    """File record first, then one record per data row 2..last; blank rows
    between others come as one record for all that follow each other.

    The whole sheet is checked before any row is emitted, so a file that
    fails part-way yields no rows.  Rows of sheets up to ``_BUFFERED_ROWS``
    are kept from that check; longer sheets are read a second time to
    stream their rows, so memory stays flat however long the sheet.
    """
    if not path.endswith(WORKBOOK_SUFFIX):
        yield _decoded_file(path, "unsupported")
        return
    data = bytes(content) if content is not None else b""
    header_cells: dict[int, str] = {}
    last_row = 1
    buffered: list[tuple[int, dict[int, str]]] | None = []
    try:
        for r, cells in read_first_sheet(data):
            if r == 1:
                header_cells = cells
                continue
            last_row = r
            if buffered is not None:
                buffered.append((r, cells))
                if len(buffered) > _BUFFERED_ROWS:
                    buffered = None
    except WorkbookError as exc:
        yield _decoded_file(path, "error", str(exc))
        return
    width = max(header_cells) + 1 if header_cells else 0
    headers = [header_cells.get(i, f"Unnamed: {i}") for i in range(width)]
    yield _decoded_file(path, "ok", None, last_row, headers)
    rows = buffered if buffered is not None else ((r, c) for r, c in read_first_sheet(data) if r > 1)
    expected = 2
    for r, cells in rows:
        if expected < r:
            yield _row_record(path, headers, expected, r - 1, {})
        yield _row_record(path, headers, r, r, cells)
        expected = r + 1


def _row_record(path: str, headers: list[str], row: int, through: int, cells: dict[int, str]) -> dict:
    values = [cells.get(i) for i in range(max(cells) + 1)] if cells else []
    return {
        "source_file": path, "is_file": False, "status": None, "error": None,
        "last_row": None, "headers": headers, "sheet_row": row, "through_row": through, "cells": values,
    }


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split(" ")[0] for c in DECODED_SCHEMA.split(", ")]
    for batch in batches:
        out: list[dict] = []
        for path, content in zip(batch["path"], batch["content"]):
            for record in _decode_one(path, content):
                out.append(record)
                if len(out) >= _ROWS_PER_BATCH:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=columns)


def decode_workbooks(listing: DataFrame) -> DataFrame:
    """Decode every file of a listing: one file record per file and one row
    record per sheet data row of readable workbooks, or per stretch of blank
    rows from ``sheet_row`` to ``through_row``.

    Only ``.xlsx`` contents are shipped to the Python workers.  Decoding is
    per file and in parallel; persist or checkpoint the result when several
    outputs are derived from it.
    """
    ship_code()
    slim = listing.select(
        "path",
        F.when(F.col("path").endswith(WORKBOOK_SUFFIX), F.col("content")).alias("content"),
    )
    return slim.mapInPandas(_decode_batches, DECODED_SCHEMA)


def spread_files(listing: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a listing read in fewer splits than there are cores (a listing
    table stored in one row group) over partitions by path, so files decode
    in parallel.  Apply it to a plain scan; a listing from the ``binaryFile``
    source is already split by file size."""
    cores = partitions or listing.sparkSession.sparkContext.defaultParallelism
    if listing.rdd.getNumPartitions() < cores:
        return listing.repartition(cores, "path")
    return listing


def as_listing(files: DataFrame) -> DataFrame:
    """A file listing with the column names used here: Spark's
    ``binaryFile`` source calls the file time ``modificationTime``."""
    if "modificationTime" in files.columns and "modification_time" not in files.columns:
        files = files.withColumnRenamed("modificationTime", "modification_time")
    return files.select(*FILE_LISTING_SCHEMA.fieldNames())


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` (recursively) as a binary-file listing.

    Spark's ``binaryFile`` source yields no row for a zero-byte file, yet an
    empty upload must still appear in the manifest; such files are found in
    the file-system listing (names only, on the driver, as any scan plans its
    splits) and added with empty content.  Hidden names (``_``/``.``), and
    anything inside hidden folders, are skipped, as every Spark file source
    does.
    """
    files = as_listing(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    empty = []
    if fs.exists(hadoop_path):
        root = fs.makeQualified(hadoop_path).toString().rstrip("/")
        listing = fs.listFiles(hadoop_path, True)
        while listing.hasNext():
            status = listing.next()
            below_root = status.getPath().toString()[len(root):].strip("/").split("/")
            hidden = any(part.startswith(("_", ".")) for part in below_root)
            if status.getLen() == 0 and not hidden:
                when = datetime.fromtimestamp(status.getModificationTime() / 1000.0, tz=timezone.utc)
                empty.append((status.getPath().toString(), when, 0, bytearray()))
    if not empty:
        return files
    return files.unionByName(spark.createDataFrame(empty, FILE_LISTING_SCHEMA))


# Header handling ------------------------------------------------------------


def mapped_headers(headers: Column, overrides: dict[str, str] | None = None) -> Column:
    """Canonical names of a file's headers, as an array.  ``overrides``
    (normalised header -> name) win over the header rules."""
    return F.transform(headers, lambda h: map_header(normalize_header(h), overrides))


def has_collision(headers: Column, overrides: dict[str, str] | None = None) -> Column:
    """True when two headers of the file map to the same name."""
    mapped = mapped_headers(headers, overrides)
    return F.size(mapped) != F.size(F.array_distinct(mapped))


def normalize_headers(decoded: DataFrame) -> DataFrame:
    """One row per header cell of each readable workbook, raw and normalised."""
    files = decoded.where(F.col("is_file") & (F.col("status") == "ok"))
    cells = files.select("source_file", F.posexplode("headers").alias("column_index", "header"))
    return cells.select(
        "source_file",
        F.col("column_index").cast("bigint"),
        "header",
        normalize_header("header").alias("normalized"),
    )


def map_headers(decoded: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """``normalize_headers`` plus the mapped name and a collision flag.

    The window runs over header cells only (files times columns).
    """
    headers = normalize_headers(decoded).withColumn("mapped", map_header("normalized", overrides))
    same = Window.partitionBy("source_file", "mapped")
    return headers.withColumn("collision", F.count(F.lit(1)).over(same) > 1)


def file_status(decoded: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Per file: final status (decode status, then header collisions),
    error text and record count."""
    files = decoded.where(F.col("is_file"))
    collision = (F.col("status") == "ok") & has_collision(F.col("headers"), overrides)
    status = F.when(collision, F.lit("error")).otherwise(F.col("status"))
    error = F.when(collision, F.lit("two headers map to the same field")).otherwise(F.col("error"))
    return files.select(
        "source_file",
        status.alias("status"),
        error.alias("error"),
        F.when(status == "ok", F.col("last_row") - 1).cast("bigint").alias("total_records"),
        "headers",
    )


def ingest_manifest(decoded: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """One row per file: id (SHA-256 of the path), status, error, records."""
    return file_status(decoded, overrides).select(
        F.sha2(F.col("source_file"), 256).alias("file_id"),
        "source_file",
        "status",
        "error",
        "total_records",
    )


def ensure_columns_report(decoded: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Five rows per loadable file: whether it supplies each canonical field."""
    ok = file_status(decoded, overrides).where(F.col("status") == "ok")
    mapped = mapped_headers(F.col("headers"), overrides)
    fields = F.array(*[F.lit(f) for f in CANONICAL_FIELDS])
    return ok.select(
        "source_file",
        F.explode(F.transform(fields, lambda f: F.struct(f.alias("field"), F.array_contains(mapped, f).alias("present")))).alias("_f"),
    ).select("source_file", "_f.field", "_f.present")


def scan_workbooks(decoded: DataFrame) -> DataFrame:
    """Long cell table of every readable workbook's first sheet: one row per
    non-blank cell below the header, with its column header."""
    rows = decoded.where(~F.col("is_file"))
    cells = rows.select("source_file", "sheet_row", "headers", F.posexplode("cells").alias("column_index", "value"))
    header = F.coalesce(
        F.try_element_at("headers", F.col("column_index") + 1),
        F.concat(F.lit("Unnamed: "), F.col("column_index").cast("string")),
    )
    return cells.where(F.col("value").isNotNull()).select(
        "source_file",
        "sheet_row",
        F.col("column_index").cast("bigint"),
        header.alias("header"),
        "value",
    )


def field_positions(decoded: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Per loadable file, the sheet column (from 1) of each canonical field as
    ``_pos_<field>``, 0 where the file lacks it."""
    mapped = mapped_headers(F.col("headers"), overrides)
    return file_status(decoded, overrides).where(F.col("status") == "ok").select(
        "source_file",
        *[F.array_position(mapped, F.lit(f)).cast("int").alias(f"_pos_{f}") for f in CANONICAL_FIELDS],
    )


def field_cell(field: str) -> Column:
    """The field's cell in a decoded row joined to ``field_positions``; null when blank."""
    position = F.col(f"_pos_{field}")
    return F.when(position > 0, F.try_element_at("cells", position))


def workbook_rows(decoded: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Raw incident rows of the loadable workbooks: the five canonical fields
    as text (null when the file lacks one), ``source_file`` and ``row_id``
    (sheet row minus one).  Files with colliding headers give no rows.

    Headers are normalised and mapped once per file, and the position of each
    canonical field joins the rows by ``source_file``.
    Decode once (materialise ``decoded``) before deriving several outputs.
    """
    positions = field_positions(decoded, overrides)
    every_row = F.explode(F.sequence("sheet_row", "through_row")).alias("sheet_row")
    rows = decoded.where(~F.col("is_file")).select("source_file", every_row, "cells")
    return rows.join(positions, "source_file").select(
        "source_file",
        (F.col("sheet_row") - 1).alias("row_id"),
        *[field_cell(f).alias(f) for f in CANONICAL_FIELDS],
    )


def load_workbooks(decoded: DataFrame, overrides: dict[str, str] | None = None, day_first: bool = False) -> DataFrame:
    """Cleaned incident rows of every loadable workbook."""
    exprs = clean_columns(day_first)
    raw = workbook_rows(decoded, overrides)
    return raw.select(
        "source_file",
        "row_id",
        *[exprs[c].alias(c) for c in ("officer_name", "burst_date", "pipe_size", "region", "burst_location", "month")],
    )

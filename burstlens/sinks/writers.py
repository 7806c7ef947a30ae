"""Writing cleaned incidents and reports as datasets.

No writer touches a dataset that already exists: writing to its path fails,
so a mistyped path costs nothing.  Give every run a path of its own.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.functions import null_non_finite_column
from burstlens.operators.clean import with_clean
from burstlens.plans.reports import build_report

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
#: Stands for an empty text while a CSV dataset is read.
EMPTY_TEXT = "\x00empty\x00"
#: A CSV file is read by one task, since its records may hold newlines, so it gets no more records than this.
CSV_RECORDS_PER_FILE = 100_000
#: A folder with more rows than this is written by several tasks, a file each.
FOLDER_ROWS_PER_TASK = 1_000_000

# Column order of exported records.
EXPORT_COLUMNS = (
    "source_file", "row_id", "officer_name", "burst_date", "pipe_size", "region", "burst_location", "month", "repair_cost",
)


def _as_text_dates(df: DataFrame) -> list[Column]:
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            out.append(F.date_format(F.col(f.name), TIMESTAMP_TEXT).alias(f.name))
        else:
            out.append(F.col(f.name))
    return out


def json_records(clean: DataFrame) -> DataFrame:
    """``(row_id, record)``: each cleaned row as one JSON object with every
    key present (nulls written as null), dates as text and non-finite
    numbers as null."""
    cols = clean.select(*EXPORT_COLUMNS)
    safe = cols.select(
        *[
            null_non_finite_column(F.col(f.name), f.dataType).alias(f.name) if f.name == "repair_cost" else F.col(f.name)
            for f in cols.schema.fields
        ]
    )
    record = F.to_json(F.struct(*_as_text_dates(safe)), {"ignoreNullFields": "false"})
    return safe.select("row_id", record.alias("record"))


def write_records(clean: DataFrame, path: str) -> str:
    """Write cleaned incidents as a JSON Lines dataset; returns ``path``."""
    json_records(clean).select(F.col("record").alias("value")).write.text(path)
    return path


def _quoted(c: Column) -> Column:
    text = c.cast("string")
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def csv_lines(clean: DataFrame, columns: tuple[str, ...] = EXPORT_COLUMNS) -> DataFrame:
    """``(row_id, line)``: each row as one CSV record with every value
    quoted, inner quotes doubled, nothing trimmed, and null as an empty
    unquoted field."""
    cols = clean.select(*columns)
    texts = _as_text_dates(cols)
    return cols.select("row_id", F.concat_ws(",", *[_quoted(c) for c in texts]).alias("line"))


def csv_header(columns: tuple[str, ...] = EXPORT_COLUMNS) -> str:
    return ",".join('"' + c.replace('"', '""') + '"' for c in columns)


def write_csv(clean: DataFrame, path: str, columns: tuple[str, ...] = EXPORT_COLUMNS) -> str:
    """Write a CSV dataset: each part file starts with the quoted header and
    holds up to ``CSV_RECORDS_PER_FILE`` of the ``csv_lines`` records; without
    rows, one file holds the header alone.  Returns ``path``."""
    header = csv_header(columns)
    lines = csv_lines(clean, columns)
    if lines.isEmpty():
        values = lines.sparkSession.range(1).select(F.lit(header).alias("value"))
    else:
        # The low 33 bits number the rows of a partition, which fill one file after the other.
        is_first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) % CSV_RECORDS_PER_FILE == 0
        values = lines.select(F.when(is_first, F.concat(F.lit(header + "\n"), "line")).otherwise(F.col("line")).alias("value"))
    values.write.option("maxRecordsPerFile", CSV_RECORDS_PER_FILE).text(path)
    return path


def read_csv(spark: SparkSession, path: str, columns: tuple[str, ...] = EXPORT_COLUMNS) -> DataFrame:
    """The values of a dataset that ``write_csv`` wrote, as text but for ``row_id``; nulls come back as nulls."""
    schema = ", ".join(f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in columns)
    reader = spark.read.schema(schema).options(header=True, multiLine=True, escape='"', maxCharsPerColumn=-1, mode="FAILFAST")
    # The reader takes "" for a null as well, unless it is told to mark it.
    found = reader.option("emptyValue", EMPTY_TEXT).csv(path)
    texts = {c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in columns if c != "row_id"}
    return found.withColumns(texts)


def _dealt_by_folder(table: DataFrame, folder: tuple[str, ...], rows: str) -> DataFrame:
    """``table`` without its column ``rows``, dealt out for writing a folder for each value of ``folder``.

    Making a folder and its file takes far longer than writing a few rows.  So
    the folders are spread over as many tasks as the session gives a shuffle,
    however little data they hold; tasks of equal size in bytes could leave
    thousands of them to one task.
    """
    values = [c for c in table.columns if c != rows]
    pieces = F.coalesce(F.floor(F.col(rows) / FOLDER_ROWS_PER_TASK), F.lit(0)) + 1
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.repartition(tasks, *folder, F.pmod(F.xxhash64(*values), pieces)).drop(rows)


def write_tables(tables: dict[str, tuple[DataFrame, str]], fmt: str = "parquet", concurrent: int = 4, partition_by: tuple[str, ...] = (), folder_rows: str = "", cluster_by: tuple[str, ...] = ()) -> dict[str, str]:
    """Write independent tables (``name -> (DataFrame, path)``).  Up to ``concurrent`` write jobs are submitted at once so the
    scheduler can overlap their stages instead of leaving executors idle
    between many small jobs.  With ``partition_by``, rows are first brought
    together by those columns, so that a value gets one file, or several when
    it holds many rows.  For many small folders, name in ``folder_rows`` a
    column that says about how many rows the folder of a row gets: the folders
    are then spread evenly over the tasks, and the column is not written.
    ``cluster_by`` brings rows together and sorts them without a folder for
    each value, so that the number of files follows the size of the data and
    readers of one value still skip most of it.  Returns
    ``name -> path``."""

    def write(item: tuple[str, tuple[DataFrame, str]]) -> tuple[str, str]:
        name, (table, path) = item
        if folder_rows:
            table = _dealt_by_folder(table, partition_by, folder_rows)
        elif partition_by or cluster_by:
            table = table.hint("rebalance", *partition_by, *cluster_by)
        if cluster_by:
            table = table.sortWithinPartitions(*partition_by, *cluster_by)
        writer = table.write.format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        return dict(pool.map(write, tables.items()))


def dataset_name(*parts: str) -> str:
    """A folder-safe name made of the given parts."""
    return "-".join(re.sub(r"[^0-9A-Za-z_.]+", "_", p).strip("_") for p in parts)


def write_report(clean: DataFrame, out_dir: str, report_type: str, run_stamp: str, fmt: str = "parquet") -> DataFrame:
    """Write each sheet of ``report_type`` as its own dataset named
    ``<type>-<stamp>-<sheet>`` under ``out_dir``.

    Fails before writing anything on an unknown type or empty input.
    Returns ``(sheet_name, row_count)`` read back from what was written.
    """
    sheets = build_report(clean, report_type)
    targets = {
        name: (table, f"{out_dir.rstrip('/')}/{dataset_name(report_type, run_stamp, name)}")
        for name, table in sheets.items()
    }
    written = write_tables(targets, fmt)
    return written_counts(clean.sparkSession, {n: written[n] for n in sheets}, "sheet_name", fmt)


def written_counts(spark: SparkSession, written: dict[str, str], name_column: str = "table_name", fmt: str = "parquet") -> DataFrame:
    """``(name, row_count)`` of datasets just written, counted from storage."""
    parts = [
        spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_column), "row_count"
        )
        for name, path in written.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) stating the exported records and CSV lines.
# Non-finite costs are spelled as Spark writes them (NaN, Infinity).
_COST_TEXT_SQL = (
    "CASE WHEN repair_cost IS NULL THEN NULL WHEN isnan(repair_cost) THEN 'NaN' "
    "WHEN repair_cost = 'inf'::DOUBLE THEN 'Infinity' WHEN repair_cost = '-inf'::DOUBLE THEN '-Infinity' "
    "ELSE CAST(repair_cost AS VARCHAR) END"
)


def _quoted_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN '' ELSE '\"' || replace({expr}, '\"', '\"\"') || '\"' END"


_CSV_FIELDS_SQL = (
    "source_file", "CAST(row_id AS VARCHAR)", "officer_name", "strftime(burst_date, '%Y-%m-%d %H:%M:%S')",
    "pipe_size", "region", "burst_location", "month", _COST_TEXT_SQL,
)
WRITE_CSV_SQL = with_clean(
    "SELECT row_id, " + " || ',' || ".join(_quoted_sql(c) for c in _CSV_FIELDS_SQL) + " AS line FROM clean"
)
WRITE_RECORDS_SQL = with_clean(
    """SELECT row_id, CAST(json_object('source_file', source_file, 'row_id', row_id, 'officer_name', officer_name,
       'burst_date', strftime(burst_date, '%Y-%m-%d %H:%M:%S'), 'pipe_size', pipe_size, 'region', region,
       'burst_location', burst_location, 'month', month,
       'repair_cost', CASE WHEN isnan(repair_cost) OR isinf(repair_cost) THEN NULL ELSE repair_cost END) AS VARCHAR) AS record
FROM clean"""
)


__all__ = [
    "WRITE_CSV_SQL",
    "WRITE_RECORDS_SQL",
    "csv_header",
    "csv_lines",
    "dataset_name",
    "json_records",
    "write_csv",
    "write_records",
    "write_report",
    "write_tables",
    "written_counts",
]

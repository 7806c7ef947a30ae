"""Canonical incident schema shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# The five incident fields every source is conformed to, in display order.
CANONICAL_FIELDS = ("officer_name", "burst_date", "pipe_size", "region", "burst_location")

# Text fields whose missing values become the label below.
FILLED_TEXT_FIELDS = ("officer_name", "region", "burst_location")

UNKNOWN = "Unknown"

# Columns of a cleaned incident table, in output order.
CLEAN_COLUMNS = (
    "row_id",
    "source_file",
    "officer_name",
    "burst_date",
    "pipe_size",
    "region",
    "burst_location",
    "month",
    "repair_cost",
)

# Raw table feed as it lands: one row per spreadsheet row, cells as raw text.
BURST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("sheet_row", T.LongType(), False),
        T.StructField("officer_name", T.StringType()),
        T.StructField("burst_date", T.StringType()),
        T.StructField("pipe_size", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("burst_location", T.StringType()),
        T.StructField("repair_cost", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

# A binary-file listing, as spark.read.format("binaryFile") produces it.
FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

# Fields of one posted JSON record.
POSTED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("officer_name", T.StringType()),
        T.StructField("burst_date", T.StringType()),
        T.StructField("pipe_size", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("burst_location", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("repair_cost", T.DoubleType()),
    ]
)

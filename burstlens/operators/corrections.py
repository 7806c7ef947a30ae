"""What the senders of uploaded workbooks have to fill in or correct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.operators.clean import clean_columns
from burstlens.schema import CANONICAL_FIELDS, UNKNOWN
from burstlens.sources.workbooks import field_cell, field_positions


def column_letters(position: Column) -> Column:
    """A sheet column's letters (1 is A, 27 is AA); sheets end at XFD, so there are three at most."""
    before = position - 1
    letter = lambda n: F.char((F.lit(65) + F.pmod(n, F.lit(26))).cast("int"))
    second, third = F.floor((before - 26) / 26), F.floor((before - 702) / 676)
    return F.concat(
        F.when(position > 702, letter(third)).otherwise(""),
        F.when(position > 26, letter(second)).otherwise(""),
        letter(before),
    )


def workbook_corrections(decoded: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """One row per thing to correct in the loadable workbooks.

    ``problem`` is ``no column`` (once per file, at the header row) for a field
    that the file lacks, ``unreadable`` for a date that can't be read, and
    ``missing`` for a cell that is blank or says nothing.  ``cell`` is the cell's
    address in the sheet and ``value`` its text.  Blank rows need no correction.
    """
    positions = field_positions(decoded, overrides)
    lacking = [
        F.when(F.col(f"_pos_{f}") == 0, F.struct(F.lit(f).alias("field"), F.lit("no column").alias("problem")))
        for f in CANONICAL_FIELDS
    ]
    columns = positions.select("source_file", F.explode(F.array_compact(F.array(*lacking))).alias("found")).select(
        "source_file",
        F.lit(1).cast("bigint").alias("sheet_row"),
        "found.*",
        F.lit(None).cast("string").alias("cell"),
        F.lit(None).cast("string").alias("value"),
    )

    filled = decoded.where(~F.col("is_file") & F.exists("cells", lambda c: c.isNotNull()))
    rows = filled.select("source_file", "sheet_row", "cells").join(positions, "source_file")
    rows = rows.select("source_file", "sheet_row", *[c for c in positions.columns if c != "source_file"],
                       *[field_cell(f).alias(f) for f in CANONICAL_FIELDS])
    cleaned = clean_columns()

    def correction(field: str) -> Column:
        if field == "burst_date":
            problem = F.when(F.col(field).isNull(), "missing").when(cleaned[field].isNull(), "unreadable")
        else:
            problem = F.when(cleaned[field] == UNKNOWN, "missing")
        position = F.col(f"_pos_{field}")
        address = F.concat(column_letters(position), F.col("sheet_row").cast("string"))
        row = F.struct(
            F.lit(field).alias("field"), problem.alias("problem"), address.alias("cell"), F.col(field).alias("value")
        )
        return F.when((position > 0) & problem.isNotNull(), row)

    found = F.explode(F.array_compact(F.array(*map(correction, CANONICAL_FIELDS)))).alias("found")
    return columns.unionByName(rows.select("source_file", "sheet_row", found).select("source_file", "sheet_row", "found.*"))

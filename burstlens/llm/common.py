"""Pieces that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from burstlens.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared run folder and read back.

    Later steps then start from files every executor reaches, and Spark knows
    the table's size when it chooses how to join it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def readable(column: pa.Array) -> pa.Array:
    """The column, with U+FFFD for bytes that are no UTF-8; web texts hold such bytes, and Spark keeps them."""
    if not pa.types.is_string(column.type):
        return column
    try:
        column.validate(full=True)
        return column
    except pa.ArrowInvalid:
        texts = column.view(pa.binary()).to_pylist()
        return pa.array([text and text.decode("utf-8", "replace") for text in texts], pa.string())


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``max_bytes`` of text each, so that a
    task's memory follows the slice and not the batch.  One text longer than
    that is a slice of its own.  All texts are ``readable``."""
    for batch in batches:
        batch = batch.set_column(batch.schema.get_field_index(column), column, readable(batch.column(column)))
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(piece, prepend=-1)).tolist()
        for first, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(first, end - first)


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """0..n-1 within each run, for runs of the given lengths laid end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)

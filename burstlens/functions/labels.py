"""Text labels: missing values, pipe size labels and display forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from burstlens.schema import UNKNOWN

_WHOLE_WITH_POINT_ZERO = r"^[0-9]+\.0\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_unknown(c: Column | str) -> Column:
    """Null or empty text becomes ``'Unknown'``; any other text is kept exactly."""
    text = _col(c).cast("string")
    return F.when(text.isNull() | (text == ""), F.lit(UNKNOWN)).otherwise(text)


def pipe_size_label(c: Column | str) -> Column:
    """Stable pipe size label.

    Null, empty and ``nan`` (any case) become ``'Unknown'``; whole numbers
    written with ``.0`` lose it, so ``100`` and ``100.0`` form one group.  Any
    other text (``12.5``, ``100mm``, `` 100``) is a label of its own.
    """
    text = _col(c).cast("string")
    return (
        F.when(text.isNull() | (text == "") | (F.lower(text) == "nan"), F.lit(UNKNOWN))
        .when(text.rlike(_WHOLE_WITH_POINT_ZERO), F.regexp_replace(text, r"\.0\z", ""))
        .otherwise(text)
    )


def size_with_unit(c: Column | str) -> Column:
    """Display form of a size: digits-only sizes get ``mm`` (``100mm``)."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]+\z"), F.concat(text, F.lit("mm"))).otherwise(text)

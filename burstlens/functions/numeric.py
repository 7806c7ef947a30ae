"""Numeric helpers: non-finite values and rounded percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_non_finite_column(c: Column, data_type: T.DataType) -> Column:
    """Replace NaN and +/-infinity with null at any nesting depth."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast(data_type)).otherwise(c)
    if isinstance(data_type, T.ArrayType):
        return F.transform(c, lambda x: null_non_finite_column(x, data_type.elementType))
    if isinstance(data_type, T.MapType):
        return F.transform_values(c, lambda _k, v: null_non_finite_column(v, data_type.valueType))
    if isinstance(data_type, T.StructType):
        fields = [null_non_finite_column(c.getField(f.name), f.dataType).alias(f.name) for f in data_type.fields]
        return F.when(c.isNull(), F.lit(None).cast(data_type)).otherwise(F.struct(*fields))
    return c


def percent_of(part: Column, total: Column, decimals: int) -> Column:
    """``part / total * 100``, rounded half-to-even on the scaled double.

    Computed as ``rint(part / total * 100 * 10**decimals) / 10**decimals`` in
    double precision, in that order; null when ``total`` is zero.
    """
    scale = float(10**decimals)
    ratio = F.try_divide(part.cast("double"), total.cast("double"))
    return F.rint(ratio * F.lit(100.0) * F.lit(scale)) / F.lit(scale)

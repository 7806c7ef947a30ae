"""Column expressions: pure Spark SQL functions reused by the operators."""

from burstlens.functions.dates import parse_burst_date, to_day, to_month
from burstlens.functions.headers import map_header, normalize_header
from burstlens.functions.labels import blank_to_unknown, pipe_size_label, size_with_unit
from burstlens.functions.numeric import null_non_finite_column, percent_of

__all__ = [
    "blank_to_unknown",
    "map_header",
    "normalize_header",
    "null_non_finite_column",
    "parse_burst_date",
    "percent_of",
    "pipe_size_label",
    "size_with_unit",
    "to_day",
    "to_month",
]

"""Header normalisation and mapping onto the canonical incident fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header mapping rules, tried in this order; the first rule with a substring
# contained in the normalised header decides the field.
HEADER_RULES = (
    (("officer", "name"), "officer_name"),
    (("date", "time"), "burst_date"),
    (("pipe", "size"), "pipe_size"),
    (("region", "area"), "region"),
    (("location", "address"), "burst_location"),
)


# Columns that identify rows and are never renamed by the header rules.
EXEMPT_COLUMNS = ("source_file", "row_id")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_header(c: Column | str) -> Column:
    """Lower-case, strip outer white space, and turn each run of characters
    that are not letters, digits or ``_`` (any script) into one ``_``."""
    lowered = F.lower(_col(c).cast("string"))
    stripped = F.regexp_replace(lowered, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(stripped, r"[^\p{L}\p{N}_]+", "_")


def map_header(normalized: Column | str, overrides: dict[str, str] | None = None) -> Column:
    """Canonical field for a normalised header, or the header itself.
    ``overrides`` (normalised header -> name) win over the rules."""
    h = _col(normalized)
    expr = None
    if overrides:
        lookup = F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
        expr = F.when(lookup[h].isNotNull(), lookup[h])
    for needles, field in HEADER_RULES:
        cond = h.contains(needles[0])
        for needle in needles[1:]:
            cond = cond | h.contains(needle)
        expr = F.when(cond, F.lit(field)) if expr is None else expr.when(cond, F.lit(field))
    return expr.otherwise(h)

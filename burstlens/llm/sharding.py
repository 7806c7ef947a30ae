"""Shards of nearly equal size whose documents resemble each other in their metadata.

The corpus is halved again and again, as in a k-d tree: each part is cut at the
point that halves its bytes, along the metadata column in which it is widest,
until the parts have the wanted size.  Readers that need one source, language or
length then open few shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstlens.llm.common import stored
from burstlens.operators.numbering import number_rows

#: Leading bytes of a text that place it among others; later ones only matter to equal ones.
TEXT_BYTES = 6


def _coordinate(docs: DataFrame, name: str) -> Column:
    """A metadata column as a number in the same order: texts by their first bytes; NaN and infinities are null."""
    if docs.schema[name].dataType.simpleString() == "string":
        digits = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, TEXT_BYTES)), 2 * TEXT_BYTES, "0")
        return F.conv(digits, 16, 10).cast("double")
    number = F.col(name).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def document_points(docs: DataFrame, dimensions: Sequence[str] = ("source", "lang", "n_chars")) -> DataFrame:
    """What sharding needs to know of each document, stored: ``doc_id``, ``size``
    (bytes of the text and 1), ``text_crc32`` and its place in each dimension.

    Every row is a document of its own, also if it repeats another or has no id.
    A null text has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.array(*(_coordinate(docs, name) for name in dimensions)).alias("coordinates"),
            F.xxhash64("doc_id").alias("draw"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "document-points",
    )


def _extent(points: DataFrame, dimensions: int) -> list[Column]:
    """Per dimension, how far the points lie apart."""
    each = [F.get("coordinates", F.lit(k)) for k in range(dimensions)]
    return [F.coalesce(F.max(c) - F.min(c), F.lit(0.0)).alias(f"extent_{k}") for k, c in enumerate(each)]


def _halved(points: DataFrame, whole: list[float], name: str = "shard-cuts") -> DataFrame:
    """Cut each part that still holds several shards in two.

    A part is known by its first shard and its number of ``leaves``.  Its points
    are ordered along its widest dimension, relative to the ``whole`` corpus, and
    ties by a hash of the id, so that a source with a third of all documents can
    be cut as well.  Bytes are summed per range of that order; only the range
    that holds the cut is looked at row by row.
    """
    widths = [F.struct((F.col(f"extent_{k}") / w).alias("width"), F.lit(-k).alias("k")) for k, w in enumerate(whole) if w > 0]
    widest = -F.greatest(*widths, F.struct(F.lit(-1.0).alias("width"), F.lit(0).alias("k")))["k"] if widths else F.lit(0)
    extents = points.groupBy("first").agg(*_extent(points, len(whole)))
    extents = stored(extents.select("first", widest.alias("dimension")), name)  # one row per part
    order = F.struct(F.get("coordinates", F.col("dimension")).alias("at"), "draw", "row")
    ranged = points.join(F.broadcast(extents), "first").withColumn("order", order).drop("dimension")
    ranged = stored(ranged.repartitionByRange("first", "order").withColumn("range", F.spark_partition_id()), "ordered-points")

    part = Window.partitionBy("first")
    so_far = part.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    half = F.floor(F.col("leaves") / 2)
    sums = ranged.groupBy("first", "leaves", "range").agg(F.sum("size").alias("bytes"))
    cut_ranges = (
        sums.withColumn("before", F.coalesce(F.sum("bytes").over(so_far), F.lit(0)))
        .withColumn("wanted", F.sum("bytes").over(part) * half / F.col("leaves"))
        .where((F.col("before") <= F.col("wanted")) & (F.col("wanted") < F.col("before") + F.col("bytes")))
        .select("first", F.col("range").alias("cut_range"), "before", "wanted")
    )
    cut_ranges = stored(cut_ranges, name)
    near = ranged.join(F.broadcast(cut_ranges), "first").where(F.col("range") == F.col("cut_range"))
    middle = F.col("before") + F.sum("size").over(part.orderBy("order")) - F.col("size") / 2
    left = near.withColumn("middle", middle).where(F.col("middle") <= F.col("wanted"))
    cuts = cut_ranges.join(left.groupBy("first").agg(F.max("order").alias("cut")), "first", "left")
    cuts = stored(cuts.select("first", "cut_range", "cut"), name)

    in_first = (F.col("range") < F.col("cut_range")) | (
        (F.col("range") == F.col("cut_range")) & F.coalesce(F.col("order") <= F.col("cut"), F.lit(False))
    )
    goes_right = (F.col("leaves") > 1) & ~in_first
    return ranged.join(F.broadcast(cuts), "first").select(
        *(c for c in points.columns if c not in ("first", "leaves")),
        F.when(goes_right, F.col("first") + half).otherwise(F.col("first")).cast("int").alias("first"),
        F.when(goes_right, F.col("leaves") - half).otherwise(F.greatest(half, F.lit(1))).cast("int").alias("leaves"),
    )


def total_bytes(points: DataFrame) -> int:
    return points.agg(F.sum("size")).first()[0] or 0


def assign_shards(points: DataFrame, target_bytes: float) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 within its shard).

    ``points`` come from ``document_points``.  There are as many shards as
    ``target_bytes`` go into the corpus; each differs from its share by less than
    the size of the largest document.  An empty table has no shards.
    """
    dimensions = points.select(F.max(F.size("coordinates"))).first()[0] or 0
    shards = max(1, round(total_bytes(points) / target_bytes)) if dimensions else 1
    parts = points.withColumn("first", F.lit(0)).withColumn("leaves", F.lit(shards))
    if shards > 1:
        whole = list(points.agg(*_extent(points, dimensions)).first())
        for _ in range((shards - 1).bit_length()):
            parts = _halved(parts, whole)
    placed = parts.select(F.col("first").alias("shard"), "row", "doc_id", "size", "text_crc32")
    numbered = number_rows(placed, [F.col("row").asc()], by=("shard",))
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("position") - 1).alias("slot"))

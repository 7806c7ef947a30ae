"""Mix a corpus so that each source gets its target share of the words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstlens.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Hash seeds tried for each source; the one that comes nearest to its target is used.
DRAWS = 32


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words in ``text``
    (null: 0), computed once and stored."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")


def _copies(rate: Column, draw: Column) -> Column:
    """Whole repetitions plus one more with the probability of the fraction."""
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", draw), 11) / F.lit(2.0**53)
    return F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)


def source_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_rate: float = 3.0) -> DataFrame:
    """One row per source: its ``source_size``, ``target``, repetition ``rate`` and ``draw``.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the words of the whole corpus.  No target exceeds ``max_rate`` times
    the source's size; what is cut off is shared by weight among the others.
    A source without words gets the target 0.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1
    )
    everything = Window.partitionBy()
    # Sources that reach their limit first come first; `level` is the words per
    # unit of weight if all sources before this one are held at their limits.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    shares = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_rate)))
        .withColumn("level", (F.sum("source_size").over(everything) - before) / left)
        .withColumn("open_level", F.when(F.col("most") > F.col("weight") * F.col("level"), F.col("level")))
        .withColumn("share", F.max("open_level").over(everything) * F.col("weight"))
        .withColumn("target", F.least("most", F.coalesce("share", "most")))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .select("source", "source_size", "target", "rate")
    )
    shares = stored(shares, "source-shares")
    tries = [F.sum(F.col("size") * _copies(F.col("rate"), F.lit(k))).alias(f"taken_{k}") for k in range(DRAWS)]
    taken = _with_plan(sizes, shares).groupBy("source").agg(F.first("target").alias("aim"), *tries)
    misses = [F.struct(F.abs(F.col(f"taken_{k}") - F.col("aim")), F.lit(k).alias("draw")) for k in range(DRAWS)]
    draws = taken.select(F.col("source").alias("drawn"), F.least(*misses)["draw"].alias("draw"))
    plan = shares.join(draws, F.col("source").eqNullSafe(F.col("drawn"))).drop("drawn")
    return stored(plan, "source-plan")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    renamed = plan.withColumnRenamed("source", "plan_source")
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def mixed_sizes(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``copies``."""
    copies = _copies(F.col("rate"), F.col("draw"))
    return _with_plan(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"),
        copies.cast("int").alias("copies"),
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_rate: float = 3.0) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate asks.

    A document of a source with rate 2.3 comes twice, and a third time with a
    chance of 0.3 that depends only on a hash of its ``doc_id``, so reruns
    agree.  Columns stay as they are, extra ones included.  Documents without
    words repeat like the others of their source; an empty table gives an
    empty one, and rows that share a ``doc_id`` share their luck.
    """
    plan = source_plan(document_sizes(docs), weights, max_rate).select(
        F.col("source").alias("_mix_source"), F.struct("rate", "draw").alias("_mix_plan")
    )
    copies = _copies(F.col("_mix_plan.rate"), F.col("_mix_plan.draw")).cast("int")
    joined = docs.join(plan, docs["source"].eqNullSafe(plan["_mix_source"]))
    return joined.withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*docs.columns)

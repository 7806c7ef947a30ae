"""Connected components of link tables that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.llm.common import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Per node, its smallest neighbour."""
    return links.groupBy("node").agg(F.min("other").alias("smallest"))


def connected_components(links: DataFrame) -> DataFrame:
    """Each node that can reach a smaller one, with the smallest it can reach.

    ``links`` has two long columns, ``node`` and ``other``; direction, repeats
    and self-links don't matter, links with a null end are ignored.  Returns
    ``node`` and ``component``; the smallest nodes themselves and nodes without
    links are left out.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours onto its smallest neighbour, then every node hangs its smaller
    neighbours and itself onto the smallest of them.  Each round is written to
    the shared folder, and the number of rounds grows with the logarithm of
    the longest chain.
    """
    node, other = F.col("node"), F.col("other")
    current = stored(
        links.where(node != other)
        .select(F.greatest(node, other).alias("node"), F.least(node, other).alias("other"))
        .distinct(),
        "component-links",
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select("node", other.alias("component"))
        seen = state
        both = current.unionByName(current.select(other.alias("node"), node.alias("other")))
        larger = (
            both.join(_towards_smallest(both), "node")
            .where(other > node)
            .select(other.alias("node"), F.least("smallest", node).alias("other"))
            .distinct()
        )
        larger = stored(larger, "component-links")
        smallest = _towards_smallest(larger)
        current = stored(
            larger.join(smallest, "node")
            .where(other != F.col("smallest"))
            .select(other.alias("node"), F.col("smallest").alias("other"))
            .unionByName(smallest.select("node", F.col("smallest").alias("other")))
            .distinct(),
            "component-links",
        )

"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menuscope.session import cut_lineage


def _nearest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of each node; combined map-side, so hubs cost one row per task.

    Stored, so that a join with it is a broadcast, or one that can split the links of a hub.
    """
    return cut_lineage(links.groupBy("node").agg(F.min("other").alias("least")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every id that occurs in ``links`` (two id columns of one type).

    Returns (node, component), where the component is the smallest id reachable
    over any number of links. Each pass hangs every node's larger neighbours,
    then its smaller ones, on the smallest node next to it; the number of passes
    grows with the logarithm of the longest chain, and the loop ends only when a
    pass changes nothing. NULL ids take no part; a link of an id to itself
    makes a component of its own.
    """
    a, b = links.columns
    pairs = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = cut_lineage(pairs.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    stars = pairs.where("node <> other")
    before = _fingerprint(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        hung = (both.join(_nearest(both), "node").where("other > node")
                .select(F.col("other").alias("node"), F.least("node", "least").alias("other")))
        lowest = _nearest(hung)
        moved = (hung.join(lowest, "node").where("other > least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        stars = cut_lineage(moved.unionByName(lowest.withColumnRenamed("least", "other")).distinct())
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    nodes = pairs.select("node").union(pairs.select("other")).distinct()
    return nodes.join(stars, "node", "left").select("node", F.coalesce("other", "node").alias("component"))

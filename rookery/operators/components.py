"""Connected components of any edge table, in a few rounds of joins.

Each round rewires the edges twice: every node first hands its larger
neighbours, then its smaller ones, to the smallest node it knows. Components
collapse to stars around their smallest node in a number of rounds that grows
with the logarithm of the longest chain, and the loop ends only when a round
changes nothing. A node with very many neighbours costs one partial minimum
per task; its rows are never gathered. Nodes are joined by shuffles, so that no
round sends a table through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.context import IterationStore


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with ``m``, the smallest of ``u`` and its ``v``."""
    lowest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(lowest.hint("shuffle_hash"), "u")


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that occurs in ``edges``.

    ``component`` is the smallest node reachable over the undirected edges
    ``(a, b)``. Repeated edges, loops and edges with a NULL end are harmless;
    an end whose partner is NULL is not a node. No edges give no rows.
    """
    pairs = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    store = IterationStore(edges.sparkSession, "components", keep=1)
    rows = store.save(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = rows.union(rows.select("v", "u"))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        linked = _to_smallest(large.union(rows.where("u = v")).distinct())
        small = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(linked.select("u", "m"))
        rows = store.save(small.distinct())
        after = rows.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after == before:
            break
        before = after
    store.close()
    return rows.select(F.col("u").alias("node"), F.col("v").alias("component"))

"""Placing documents in shards by a hierarchical weighted hash tree.

Shards stand in racks and racks in regions. A document descends from the top:
at each level every child draws a number from a hash of the document and the
child, scaled by the child's weight, and the lowest draw wins. A child's share
is in proportion to its weight, and a change of weights moves documents only
into or out of the subtrees that changed.

A shard that joins later opens a region of its own, so that documents move
only into it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A tree: regions of racks of shards, as ``{region: {rack: {shard: weight}}}``.
Tree = dict[int, dict[int, dict[int, float]]]

SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4
#: Rows that are numbered in one go, if all rows were in one shard.
ROWS_PER_PART = 100_000


def shard_tree(shards: int, shards_per_rack: int = SHARDS_PER_RACK,
               racks_per_region: int = RACKS_PER_REGION) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1, filled into racks and regions in order."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(rack // racks_per_region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, which is numbered next and opens its own region."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    rack = 1 + max(r for racks in tree.values() for r in racks)
    return tree | {1 + max(tree): {rack: {shard: weight}}}


def _total(node) -> float:
    return sum(map(_total, node.values())) if isinstance(node, dict) else node


def _winner(key: Column, level: str, children: dict) -> Column:
    """The child with the lowest exponential draw at its weight's rate."""
    draws = []
    for child, below in children.items():
        hashed = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 12)
        drawn = -F.log((hashed.cast("double") + 0.5) / float(1 << 52)) / F.lit(_total(below))
        draws.append(F.struct(drawn.alias("draw"), F.lit(child).alias("child")))
    return reduce(F.least, draws)["child"] if len(draws) > 1 else draws[0]["child"]


def _chosen(of: Column, options: dict[int, Column]) -> Column:
    result = F.lit(None).cast("int")
    for number, value in options.items():
        result = F.when(of == number, value).otherwise(result)
    return result


def _unused(docs: DataFrame, *names: str) -> list[str]:
    """``names``, with underscores added until ``docs`` has no such columns."""
    longest = max(len(c) for c in docs.columns)
    return [n.ljust(longest + 1, "_") for n in names]


def place(docs: DataFrame, tree: Tree, column: str = "shard", key: str = "doc_id") -> DataFrame:
    """``docs`` with the shard of each row in ``column``, which replaces one of that name.

    The key and the tree decide; rows with equal keys, and all with a NULL
    key, share a shard.
    """
    hashed, (region, rack) = F.col(key), _unused(docs, "region", "rack")
    racks = {r: _winner(hashed, "rack", children) for r, children in tree.items()}
    shards = {r: _winner(hashed, "shard", children) for racks_ in tree.values() for r, children in racks_.items()}
    return (docs.withColumn(region, _winner(hashed, "region", tree))
            .withColumn(rack, _chosen(F.col(region), racks))
            .withColumn(column, _chosen(F.col(rack), shards)).drop(region, rack))


def number_within_shards(docs: DataFrame, column: str = "shard") -> DataFrame:
    """``docs`` with ``slot``, which counts the rows of each shard from 0 without gaps.

    A column of that name is replaced. The order within a shard is random, but
    the same in every run. Rows that are equal in all columns are told apart by
    a number, so that they come apart too, instead of one behind the other.

    A shard's rows are cut into parts by the same random numbers; each part is
    numbered alone and starts where the parts before it end. No task holds a
    whole shard, nor all copies of a row.
    """
    docs = docs.drop("slot")
    parts = F.lit(1 + docs.count() // ROWS_PER_PART)
    counted = docs.select(F.struct(*docs.columns).alias("row")).groupBy("row").agg(F.count("*").alias("copies"))
    drawn = F.xxhash64("row", "copy")
    every = counted.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).select(
        "row", F.col(f"row.{column}").alias("shard_of"), drawn.alias("by"), F.pmod(F.xxhash64(drawn), parts).alias("part_of"))
    sizes = every.groupBy(F.col("shard_of").alias("in"), F.col("part_of").alias("at")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("in").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("in", "at", F.coalesce(before, F.lit(0)).alias("start"))
    ranked = every.withColumn("rank", F.row_number().over(Window.partitionBy("shard_of", "part_of").orderBy("by")))
    return ranked.join(starts, (F.col("shard_of") == F.col("in")) & (F.col("part_of") == F.col("at"))).select(
        "row.*", (F.col("start") + F.col("rank") - 1).alias("slot"))

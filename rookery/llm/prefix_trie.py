"""The tree of shared beginnings of conversations, with totals over its subtrees.

Conversations that start with the same turns share a path from the root, so a
trainer that packs them into one tree computes every shared turn once. Each
distinct sequence of first turns is a node.

Totals over subtrees are summed in bands of a fixed number of levels. A node
hands its own value only to the ancestors in its band, never to all of them.
The tops of the bands form a tree of their own, which is summed in the same
way, and each finished top then hands its total to the band above. A tree of
``d`` levels takes about ``log(d) / log(height)`` rounds, and a node is copied
``height`` times at most.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.context import stored

#: Turns of a conversation that are processed together.
BLOCK = 1024
#: Levels of a band.
BAND_HEIGHT = 16
_PATH = "array<struct<a:bigint,b:bigint>>"


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per node, ``ends`` the node at which each conversation ends.

    ``nodes``: ``node`` (its id), ``depth`` (turns), ``conv_id`` (the smallest
    member), ``parent_conv_id`` (that of the parent, NULL for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its
    subtree) and ``saved_tokens`` (words that members after the first share,
    over its subtree). ``ends``: ``node`` and ``conv_id``.
    """

    nodes: DataFrame
    ends: DataFrame


def _root() -> Column:
    """The id of the root, which stands for no turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def place_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", ties: tuple[str, ...] = ("role", "text"),
                ) -> DataFrame:
    """``turns`` with ``place``, which counts each conversation's rows from 1 in order of ``turn``.

    NULL turns come first, and rows of one turn follow the columns ``ties``. A
    long conversation is counted in blocks of turns, side by side.
    """
    block = F.coalesce(F.floor(F.col(turn) / BLOCK), F.lit(-(1 << 62)))
    turns = turns.withColumn("turn_block", block)
    before = F.sum("n").over(Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    starts = turns.groupBy(F.col(conv).alias("of"), F.col("turn_block").alias("at")).agg(F.count("*").alias("n")).select(
        "of", "at", before.alias("start")).where("start > 0")
    rank = F.row_number().over(Window.partitionBy(conv, "turn_block").orderBy(F.col(turn).asc_nulls_first(), *ties))
    return turns.withColumn("place", rank).join(
        starts, (F.col(conv) == F.col("of")) & (F.col("turn_block") == F.col("at")), "left").withColumn(
        "place", F.col("place") + F.coalesce("start", F.lit(0))).drop("turn_block", "of", "at", "start")


def _prefixes(turns: DataFrame, conv: str, place: str, role: str, text: str) -> DataFrame:
    """``(conv_id, depth, node, words)``: the node that every turn leads to.

    A node's id combines hashes of its turns and their places, 128 bits in
    all, so that it can be summed up block by block.
    """
    said = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).alias("conv_id"), F.col(place).cast("long").alias("depth"),
        *[F.xxhash64(F.lit(lane), F.col(place).cast("long"), *said).alias(lane) for lane in "ab"],
        F.size(F.filter(F.split(said[1], r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long").alias("words"),
        F.floor((F.col(place) - 1) / BLOCK).alias("block"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    before = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(F.col("conv_id").alias("of"), F.col("block").alias("at")).agg(
        *[F.bit_xor(lane).alias(lane) for lane in "ab"]).select(
        "of", "at", *[F.bit_xor(lane).over(before).alias(f"{lane}0") for lane in "ab"]).where("a0 is not null")
    joined = rows.withColumns({lane: F.bit_xor(lane).over(so_far) for lane in "ab"}).join(
        starts, (F.col("conv_id") == F.col("of")) & (F.col("block") == F.col("at")), "left")
    whole = [F.col(lane).bitwiseXOR(F.coalesce(f"{lane}0", F.lit(0).cast("long"))).alias(lane) for lane in "ab"]
    return joined.select("conv_id", "depth", F.struct(*whole).alias("node"), "words")


def _with_ancestors(prefixes: DataFrame, height: int) -> DataFrame:
    """``prefixes`` with ``up``: the ancestors of each node from the top of its parent's band down."""
    band = F.floor((F.col("depth") - 1) / height)
    # The top of a band is an ancestor of the whole band and ends the band above.
    both = F.when(F.col("depth") % height == 0, F.array(band, band + 1)).otherwise(F.array(band))
    above = F.collect_list("node").over(
        Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1))
    return prefixes.withColumn("band", F.explode(both)).withColumn("up", above).where(
        F.col("band") == band).withColumn(
        "up", F.when(F.col("band") == 0, F.concat(F.array(_root()), "up")).otherwise(F.col("up"))).drop("band")


def _subtree_sums(nodes: DataFrame, prefixes: DataFrame, deepest: int, height: int) -> DataFrame:
    """``(node, leaves, saved)`` summed over the subtree of every row of ``nodes``.

    ``nodes`` has ``(depth, node, up, leaves, saved)``, one row per node.
    """
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    handed = nodes
    if deepest > height:
        is_top = F.col("depth") % height == 0
        inner, tops = nodes.where(~is_top), nodes.where(is_top & (F.col("depth") > 0))
        of_bands = inner.select(F.col("up")[0].alias("node"), "leaves", "saved").union(
            tops.select("node", "leaves", "saved")).groupBy("node").agg(*sums)
        higher = prefixes.where(is_top).withColumn("depth", (F.col("depth") / height).cast("long"))
        linked = _with_ancestors(higher, height).select("depth", "node", "up").distinct()
        complete = _subtree_sums(stored(linked.join(of_bands, "node"), "trie-bands"), higher, deepest // height, height)
        handed = inner.unionByName(tops.drop("leaves", "saved").join(complete, "node"))
    return handed.select(F.explode("up").alias("node"), "leaves", "saved").union(
        nodes.select("node", "leaves", "saved")).groupBy("node").agg(*sums)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", place: str = "place",
                role: str = "role", text: str = "text", height: int = BAND_HEIGHT) -> PrefixTrie:
    """The tree of the shared beginnings of all conversations.

    ``turns`` has one row per turn, ``place`` counting those of a conversation
    from 1 without gaps (see :func:`place_turns`). ``conversations`` may list
    the ids of all, so that those without turns are members of the root. Turns
    without a conversation are left out; a NULL role or text counts as empty.
    Without any conversation there is no node.
    """
    prefixes = stored(_prefixes(turns, conv, place, role, text), "trie-prefixes")
    listed = prefixes.select("conv_id")
    if conversations is not None:
        listed = listed.union(conversations.select(conv).dropna())
    members = stored(listed.distinct().join(
        prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")), "conv_id", "left").select(
        F.coalesce("last.node", _root()).alias("node"), "conv_id"), "trie-ends")

    counts = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    root = members.agg(*counts).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), _root().alias("node"), F.array().cast(_PATH).alias("up"),
        F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = stored(_with_ancestors(prefixes, height).groupBy("depth", "node", "up", "words").agg(*counts).unionByName(
        root), "trie-nodes").withColumn("parent", F.try_element_at("up", F.lit(-1)))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-children")
    totals = _subtree_sums(
        counted.select("depth", "node", "up", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved")),
        prefixes, counted.agg(F.max("depth")).first()[0] or 0, height)
    above = counted.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return PrefixTrie(counted.join(totals, "node").join(above, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens")), members)

"""Player graphs: PageRank over losses and connected communities.

Both are iterative DataFrame jobs over an edge table with one row per
distinct (source, target) pair, so a player's edge count is bounded by their
distinct opponents, not their games. Each iteration is a join of the current
node values with the edges and a grouped aggregation. The edges stay where
they are and name players by numbers; only node values are shuffled, and no
table passes through the driver. Each iteration's state is written as a table
in the session's checkpoint folder and read back, which cuts the plan history
and survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.context import IterationStore, held_by, stored
from rookery.operators.components import components
from rookery.operators.star import Star


def _player_nodes(star: Star) -> DataFrame:
    f = star.fact
    return f.select(F.explode(F.array("white_id", "black_id")).alias("node")).where(
        F.col("node").isNotNull()).distinct()


def loss_edges(star: Star) -> DataFrame:
    """``(src, dst, w)``: ``w`` decisive games in which ``src`` lost to ``dst``."""
    f = star.fact.where(F.col("winner").isin("white", "black")
                        & F.col("white_id").isNotNull() & F.col("black_id").isNotNull())
    white_won = F.col("winner") == "white"
    return f.select(
        F.when(white_won, F.col("black_id")).otherwise(F.col("white_id")).alias("src"),
        F.when(white_won, F.col("white_id")).otherwise(F.col("black_id")).alias("dst"),
    ).groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def numbered(nodes: DataFrame) -> DataFrame:
    """``(id, node)``: a number for each of the distinct ``nodes``, a table of one column."""
    return stored(nodes.toDF("id").withColumn("node", F.monotonically_increasing_id()), "numbered-players")


def with_numbers(edges: DataFrame, numbers: DataFrame, *ends: str) -> DataFrame:
    """``edges`` with the ids in the columns ``ends`` replaced by their numbers."""
    for end in ends:
        edges = edges.withColumnRenamed(end, "id").join(numbers.hint("shuffle_hash"), "id").drop("id").withColumnRenamed(
            "node", end)
    return edges


def pagerank(
    star: Star, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 400, check_every: int = 5
) -> DataFrame:
    """PageRank of every player over loser-to-winner edges; ``(username, pagerank)``.

    Nodes without outgoing edges spread their rank evenly over all nodes.
    Every iteration's ranks are checkpointed (one row per player), so the
    plan of the next iteration starts from stored data rather than the whole
    history. Every ``check_every`` iterations the L1 change over those
    iterations is measured; the loop stops once it is below ``tol`` and raises
    if that takes more than ``max_iter`` iterations.
    """
    spark = star.fact.sparkSession
    numbers = numbered(_player_nodes(star))
    n = numbers.count()
    if n == 0:
        return spark.createDataFrame([], "username string, pagerank double")
    edges = stored(with_numbers(loss_edges(star), numbers, "src", "dst"), "loss-edges")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = held_by(edges.join(out_w.hint("shuffle_hash"), "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("share")), "src")
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    store = IterationStore(spark, "pagerank", keep=check_every + 1)
    ranks = store.save(numbers.join(has_out.hint("shuffle_hash"), "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("p")))
    base = (1.0 - damping) / n
    snapshot = ranks
    for step in range(1, max_iter + 1):
        # One row.
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("p"), F.lit(0.0)).alias("d"))
        contrib = shares.join(ranks.hint("shuffle_hash"), F.col("src") == F.col("node")).groupBy("dst").agg(
            F.sum(F.col("p") * F.col("share")).alias("c"))
        ranks = store.save(ranks.select("node", "has_out").join(
            contrib.hint("shuffle_hash"), F.col("node") == F.col("dst"), "left").crossJoin(F.broadcast(dangling)).select(
            "node", "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.col("d") / F.lit(n))).alias("p")))
        if step % check_every == 0:
            delta = ranks.alias("a").join(snapshot.alias("b").hint("shuffle_hash"), "node").agg(
                F.sum(F.abs(F.col("a.p") - F.col("b.p")))).first()[0]
            snapshot = ranks
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} iterations")
    shares.unpersist()
    store.close()
    names = star.player.where(F.col("id").isNotNull())
    return ranks.join(numbers.hint("shuffle_hash"), "node").join(names.hint("shuffle_hash"), "id").select(
        "username", F.col("p").alias("pagerank"))


def connected_components(star: Star) -> DataFrame:
    """``(username, component_id, component_size)`` over the who-played-whom graph.

    ``component_id`` is the smallest name that a chain of games reaches.
    """
    f = star.fact.where(F.col("white_id").isNotNull() | F.col("black_id").isNotNull())
    names = star.player.where(F.col("id").isNotNull())
    ends = f.select(F.coalesce("white_id", "black_id").alias("a"), F.coalesce("black_id", "white_id").alias("b"))
    found = stored(components(ends.distinct(), "a", "b").join(names, F.col("node") == F.col("id")), "player-components")
    groups = found.groupBy("component").agg(
        F.min("username").alias("component_id"), F.count(F.lit(1)).alias("component_size"))
    return found.join(groups, "component").select("username", "component_id", "component_size")

"""Bradley-Terry player strengths fitted with minorisation-maximisation.

Under the Bradley-Terry model player ``i`` beats ``j`` with probability
``s_i / (s_i + s_j)``. The MM update (Hunter, 2004) is

    s_i <- W_i / sum_j n_ij / (s_i + s_j)

with ``W_i`` the wins of ``i`` and ``n_ij`` the games between ``i`` and
``j``; a draw counts half a win for each side. Every player also gets one
virtual win and one virtual loss against a reference player of strength 1,
which keeps players who never won (or never lost) at a finite strength and
makes the fit unique: the reference's fixed strength sets the scale, so
no rescaling is needed between updates.

Each iteration joins the pair table (one row per distinct pair of opponents)
with the current strengths of both players and takes one grouped sum, so no
player's games are ever gathered in one place. Pairs name players by numbers
and are joined by shuffles, so that no strengths pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.context import IterationStore, held_by, stored
from rookery.operators.graph import numbered, with_numbers
from rookery.operators.star import Star


def pair_results(star: Star) -> DataFrame:
    """``(i, j, n, w)``: games between ``i`` and ``j`` and ``i``'s score, both orders."""
    f = star.fact.where(F.col("white_id").isNotNull() & F.col("black_id").isNotNull()
                        & (F.col("white_id") != F.col("black_id")))
    score = (F.when(F.col("winner") == "white", 1.0).when(F.col("winner") == "black", 0.0)
             .when(F.col("winner").isin("draw", "stalemate"), 0.5))
    g = f.select("white_id", "black_id", score.alias("s")).where(F.col("s").isNotNull())
    both = g.select(F.col("white_id").alias("i"), F.col("black_id").alias("j"), "s").unionByName(
        g.select(F.col("black_id").alias("i"), F.col("white_id").alias("j"), (1.0 - F.col("s")).alias("s")))
    return both.groupBy("i", "j").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("s").alias("w"))


def bradley_terry(star: Star, tol: float = 1e-8, max_cycles: int = 1000) -> DataFrame:
    """``(username, strength, log_strength, games)`` for every player with a scored game.

    Plain updates converge slowly where few games connect groups of players.
    After every two updates, the log-strengths therefore jump ahead along the
    way that these two went (squared extrapolation; Varadhan and Roland,
    2008). The fit ends when an update moves no log-strength by more than
    ``tol``, and raises if ``max_cycles`` jumps don't suffice.
    """
    results = stored(pair_results(star), "strength-results")
    numbers = numbered(results.select("i").distinct())
    results = stored(with_numbers(results, numbers, "i", "j"), "strength-pairs")
    players = stored(results.groupBy("i").agg(F.sum("w").alias("wins"), F.sum("n").alias("games")), "strength-players")
    pairs = held_by(results.select(F.col("i").alias("other"), F.col("j").alias("i"), "n"), "other")
    store = IterationStore(star.fact.sparkSession, "bradley-terry", keep=3)

    def update(state: DataFrame, old: str, new: str) -> DataFrame:
        others = state.select(F.col("i").alias("other"), F.exp(old).alias("s"))
        # Both orders of a pair are there, so the rows of a player have all opponents.
        met = pairs.join(others.hint("shuffle_hash"), "other").join(state.hint("shuffle_hash"), "i")
        return met.groupBy(*state.columns).agg(F.sum(F.col("n") / (F.exp(old) + F.col("s"))).alias("d")).select(
            # The virtual win and loss against the reference of strength 1.
            *state.columns, F.log((F.col("wins") + 1) / (F.col("d") + 2 / (F.exp(old) + 1))).alias(new))

    state = players.select("i", "wins", F.lit(0.0).alias("x0"))
    for _ in range(max_cycles):
        steps = store.save(update(store.save(update(state, "x0", "x1")), "x1", "x2"))
        first, turn = F.col("x1") - F.col("x0"), F.col("x2") - 2 * F.col("x1") + F.col("x0")
        moved, way, bend = steps.agg(
            F.max(F.abs(F.col("x2") - F.col("x1"))), F.sum(first * first), F.sum(turn * turn)).first()
        if moved is None or moved <= tol:
            break
        reach = max(1.0, (way / bend) ** 0.5) if bend else 1.0
        state = steps.select("i", "wins", (F.col("x0") + 2 * reach * first + reach * reach * turn).alias("x0"))
    else:
        raise RuntimeError(f"strengths still change by more than {tol} after {max_cycles} cycles")
    pairs.unpersist()
    store.close()
    names = star.player.where(F.col("id").isNotNull())
    return steps.join(players.select("i", "games").hint("shuffle_hash"), "i").join(
        numbers.hint("shuffle_hash"), F.col("i") == F.col("node")).join(names.hint("shuffle_hash"), "id").select(
        "username", F.exp("x2").alias("strength"), F.col("x2").alias("log_strength"),
        F.col("games").cast("bigint").alias("games"))

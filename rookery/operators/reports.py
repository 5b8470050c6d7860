"""Game-level reports over the star schema.

Every report groups the fact on its hash keys first and attaches names from
the dimensions afterwards. Dimension ids are unique, so joining after the
aggregation gives the same result as joining every game, while the join only
sees one row per group (and adaptive execution broadcasts whichever side turns
out small at run time). NULL keys are their own group throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.moves import first_move, ply_count
from rookery.functions.timefmt import month_text
from rookery.operators.star import Star
from rookery.schemas import DIMENSIONS


def with_name(df: DataFrame, star: Star, key: str, dim: str, alias: str | None = None) -> DataFrame:
    """Left-join the dimension name for ``key``; NULL and unknown keys get NULL."""
    name_col = DIMENSIONS[dim][0]
    alias = alias or name_col
    d = star.dimension(dim).where(F.col("id").isNotNull()).select(
        F.col("id").alias("_dim_id"), F.col(name_col).alias(alias)
    )
    return df.join(d, df[key] == d["_dim_id"], "left").drop("_dim_id")


def _game_count() -> Column:
    return F.count(F.lit(1)).alias("game_count")


def count_games_by(fact: DataFrame, *keys: Column | str) -> DataFrame:
    """Grouped ``game_count``; NULL is a group."""
    return fact.groupBy(*keys).agg(_game_count())


def order_by_metric(df: DataFrame, metric: str, *ties: Column) -> DataFrame:
    return df.orderBy(F.col(metric).desc(), *ties)


def top_k(df: DataFrame, k: int | None = 10) -> DataFrame:
    """First ``k`` rows of an ordered frame (planned as a top-k, not a full sort); all if None."""
    return df if k is None else df.limit(k)


# ----------------------------------------------------------- openings --

def most_popular_openings(star: Star) -> DataFrame:
    """``opening_id, opening, game_count``: most played first, NULL openings one row."""
    counts = count_games_by(star.fact, "opening_id")
    named = with_name(counts, star, "opening_id", "opening")
    return order_by_metric(
        named.select("opening_id", "opening", "game_count"),
        "game_count", F.col("opening").asc_nulls_last(),
    )


def opening_results_by_color(star: Star) -> DataFrame:
    """Per opening: games, white wins, black wins, other results, white's score."""
    agg = star.fact.groupBy("opening_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner") == "white").alias("white_wins"),
        F.count_if(F.col("winner") == "black").alias("black_wins"),
    ).withColumn("other_results", F.col("games") - F.col("white_wins") - F.col("black_wins"))
    agg = agg.withColumn(
        "white_score", (F.col("white_wins") + F.lit(0.5) * F.col("other_results")) / F.col("games")
    )
    return with_name(agg, star, "opening_id", "opening").select(
        "opening_id", "opening", "games", "white_wins", "black_wins", "other_results", "white_score"
    )


def opening_popularity_by_year(star: Star, top: int = 5) -> DataFrame:
    """The ``top`` most played openings of each year, ranked without ties."""
    counts = count_games_by(star.fact.where(F.col("opening_id").isNotNull()), "year", "opening_id")
    named = with_name(counts, star, "opening_id", "opening")
    w = Window.partitionBy("year").orderBy(
        F.col("game_count").desc(), F.col("opening").asc_nulls_last(), F.col("opening_id").asc()
    )
    return named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "year", F.col("rank").cast("int").alias("rank"), "opening_id", "opening", "game_count"
    )


def rating_band(white: Column, black: Column, width: int = 200) -> Column:
    """``width * floor(mean rating / width)``, in exact integer arithmetic."""
    total = white.cast("bigint") + black.cast("bigint")
    span = 2 * width
    return ((total - F.pmod(total, F.lit(span))) / F.lit(span) * F.lit(width)).cast("int")


def opening_popularity_by_rating_band(star: Star, width: int = 200) -> DataFrame:
    rated = star.fact.where(F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull())
    counts = count_games_by(
        rated, rating_band(F.col("white_rating"), F.col("black_rating"), width).alias("rating_band"),
        "opening_id",
    )
    return with_name(counts, star, "opening_id", "opening").select(
        "rating_band", "opening_id", "opening", "game_count"
    )


# ------------------------------------------------------- time and place --

def games_by_year_time_class_platform(star: Star) -> DataFrame:
    counts = count_games_by(star.fact, "year", "time_class_id", "platform_id")
    named = with_name(with_name(counts, star, "time_class_id", "time_class"),
                      star, "platform_id", "platform")
    return named.select("year", "time_class", "platform", "game_count")


def games_per_day_by_platform(star: Star) -> DataFrame:
    counts = count_games_by(
        star.fact, F.col("game_end_date").cast("date").alias("game_date"), "platform_id"
    )
    return with_name(counts, star, "platform_id", "platform").select(
        "game_date", "platform", "game_count"
    )


def games_per_month_by_time_class(star: Star) -> DataFrame:
    counts = count_games_by(star.fact, month_text("game_end_date").alias("month"), "time_class_id")
    return with_name(counts, star, "time_class_id", "time_class").select(
        "month", "time_class", "game_count"
    )


def games_by_hour_of_day(star: Star) -> DataFrame:
    """Games per platform and UTC hour of the end time (stored NTZ, so zone-free)."""
    counts = count_games_by(star.fact, "platform_id", F.hour("game_end_time").alias("hour"))
    return with_name(counts, star, "platform_id", "platform").select(
        "platform", F.col("hour").cast("int").alias("hour"), "game_count"
    )


def termination_breakdown(star: Star) -> DataFrame:
    counts = count_games_by(star.fact, "platform_id", "termination")
    return with_name(counts, star, "platform_id", "platform").select(
        "platform", "termination", "game_count"
    )


# ---------------------------------------------------------------- moves --

def first_move_popularity(star: Star) -> DataFrame:
    counts = count_games_by(star.fact, "platform_id", first_move("moves").alias("first_move"))
    return with_name(counts, star, "platform_id", "platform").select(
        "platform", "first_move", "game_count"
    )


def game_length_distribution(star: Star, bucket: int = 10) -> DataFrame:
    plies = ply_count("moves")
    counts = count_games_by(
        star.fact, "time_class_id",
        (F.floor(plies / F.lit(bucket)) * F.lit(bucket)).cast("int").alias("plies_bucket"),
    )
    return with_name(counts, star, "time_class_id", "time_class").select(
        "time_class", "plies_bucket", "game_count"
    )


# -------------------------------------------------------------- ratings --

def rating_diff_outcome_curve(star: Star, width: int = 100, limit: int = 800) -> DataFrame:
    """White's results by rating difference, bucketed by ``width`` and clamped to ±``limit``."""
    rated = star.fact.where(F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull())
    diff = F.col("white_rating").cast("bigint") - F.col("black_rating").cast("bigint")
    raw_bucket = (diff - F.pmod(diff, F.lit(width)))
    bucket = F.least(F.greatest(raw_bucket, F.lit(-limit)), F.lit(limit)).cast("int")
    agg = rated.groupBy("platform_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner") == "white").alias("white_wins"),
        F.count_if(F.col("winner") == "black").alias("black_wins"),
    )
    agg = agg.withColumn(
        "white_score",
        (F.col("white_wins") + F.lit(0.5) * (F.col("games") - F.col("white_wins") - F.col("black_wins")))
        / F.col("games"),
    )
    return with_name(agg, star, "platform_id", "platform").select(
        "platform", "bucket", "games", "white_wins", "black_wins", "white_score"
    )


def rating_upsets(star: Star, min_gap: int = 300) -> DataFrame:
    """Decisive games won by the player rated at least ``min_gap`` lower."""
    f = star.fact.where(
        F.col("winner").isin("white", "black")
        & F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull()
    )
    white_won = F.col("winner") == "white"
    upsets = f.select(
        "game_id", "platform_id",
        F.when(white_won, F.col("white_id")).otherwise(F.col("black_id")).alias("winner_id"),
        F.when(white_won, F.col("black_id")).otherwise(F.col("white_id")).alias("loser_id"),
        F.when(white_won, F.col("white_rating")).otherwise(F.col("black_rating")).alias("winner_rating"),
        F.when(white_won, F.col("black_rating")).otherwise(F.col("white_rating")).alias("loser_rating"),
    ).where(F.col("loser_rating").cast("bigint") - F.col("winner_rating").cast("bigint") >= min_gap)
    named = with_name(upsets, star, "winner_id", "player", "winner_name")
    named = with_name(named, star, "loser_id", "player", "loser_name")
    named = with_name(named, star, "platform_id", "platform")
    return named.select(
        "game_id", "platform", "winner_name", "loser_name", "winner_rating", "loser_rating",
        (F.col("loser_rating") - F.col("winner_rating")).cast("int").alias("gap"),
    )


# --------------------------------------------------------- cardinality --

def star_cardinalities(star: Star) -> DataFrame:
    """Exact distinct games, players, openings, time classes and platforms, one row.

    Keys are hashes of the names they stand for, so distinct keys count
    distinct names. Players come from both colours, stacked in one scan.
    """
    f = star.fact
    games = f.agg(
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("opening_id").alias("openings"),
        F.count_distinct("time_class_id").alias("time_classes"),
        F.count_distinct("platform_id").alias("platforms"),
    ).withColumn("_one", F.lit(1))
    players = f.select(F.explode(F.array("white_id", "black_id")).alias("pid")).agg(
        F.count_distinct("pid").alias("players")
    ).withColumn("_one", F.lit(1))
    return games.join(players, "_one").select(
        "games", "players", "openings", "time_classes", "platforms"
    )


def approx_distinct_players_by_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per month (relative s.d. ``rsd``)."""
    f = star.fact
    sides = f.select(
        month_text("game_end_date").alias("month"),
        F.explode(F.array("white_id", "black_id")).alias("pid"),
    )
    return sides.groupBy("month").agg(
        F.approx_count_distinct("pid", rsd).cast("double").alias("players_estimate")
    )


def approx_rating_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of ratings per platform and time class.

    ``percentile_approx`` keeps a bounded summary per group (rank error
    ``1/accuracy``), so a group holding a third of all ratings costs the same
    memory as a small one.
    """
    values = star.fact.select(
        "platform_id", "time_class_id",
        F.explode(F.array("white_rating", "black_rating")).alias("rating"),
    ).where(F.col("rating").isNotNull())
    agg = values.groupBy("platform_id", "time_class_id").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("q"),
    )
    named = with_name(with_name(agg, star, "platform_id", "platform"),
                      star, "time_class_id", "time_class")
    return named.select(
        "platform", "time_class", "values",
        F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
    )


def approx_top_openings(star: Star, min_share: float = 0.01) -> DataFrame:
    """Openings with a share of all games of at least ``min_share``.

    Counts per opening key are exact (a partial aggregation per task, one
    row per opening after the shuffle), so every reported share is the true
    share and the threshold is exact.
    """
    f = star.fact
    total = f.agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    counts = count_games_by(f.where(F.col("opening_id").isNotNull()), "opening_id") \
        .withColumn("_one", F.lit(1))
    shares = counts.join(total, "_one").select(
        "opening_id", (F.col("game_count") / F.col("n")).alias("share_estimate")
    ).where(F.col("share_estimate") >= min_share)
    return with_name(shares, star, "opening_id", "opening").select("opening", "share_estimate")

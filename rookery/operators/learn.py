"""Models over the star schema: game outcome prediction and player style clusters.

Both use Spark MLlib estimators, so training is distributed over the
feature rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.context import stored
from rookery.operators.players import player_sides
from rookery.operators.reports import with_name
from rookery.operators.star import Star

#: Outcome classes in probability-vector order.
OUTCOMES = ["white", "black", "other"]
DEFAULT_SPLIT = dt.datetime(2024, 7, 1)


def outcome_features(star: Star) -> DataFrame:
    """Pre-game facts of every game with both ratings, plus its outcome label.

    Features: both ratings and their difference, the UTC hour and year, the
    time class and platform. The label is 0/1/2 for a white win, black win or
    anything else.
    """
    f = star.fact.where(F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull())
    label = F.when(F.col("winner") == "white", 0.0).when(F.col("winner") == "black", 1.0).otherwise(2.0)
    return f.select(
        "game_id", "game_end_time",
        F.col("white_rating").cast("double").alias("white_rating"),
        F.col("black_rating").cast("double").alias("black_rating"),
        (F.col("white_rating") - F.col("black_rating")).cast("double").alias("diff"),
        F.hour("game_end_time").cast("double").alias("hour"),
        F.col("year").cast("double").alias("year"),
        F.coalesce("time_class_id", F.lit("none")).alias("tc"),
        F.coalesce("platform_id", F.lit("none")).alias("pf"),
        label.alias("label"),
    )


def outcome_classifier(star: Star, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Train on games ending before ``split``, score the rest.

    Returns ``(game_id, p_white, p_black, p_other)``. A multinomial logistic
    regression over standardised ratings, rating difference, hour, year and
    one-hot time class and platform. Without games to learn from, all outcomes
    are equally likely.
    """
    data = outcome_features(star)
    cut = F.lit(split.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    train = data.where(F.col("game_end_time") < cut)
    test = data.where(F.col("game_end_time") >= cut)
    if train.isEmpty():
        return test.select("game_id", *[F.lit(1 / len(OUTCOMES)).alias(f"p_{name}") for name in OUTCOMES])
    stages = [
        StringIndexer(inputCols=["tc", "pf"], outputCols=["tc_i", "pf_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["tc_i", "pf_i"], outputCols=["tc_v", "pf_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["white_rating", "black_rating", "diff", "hour", "year", "tc_v", "pf_v"],
                        outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=100, regParam=1e-3, standardization=True),
    ]
    model = Pipeline(stages=stages).fit(train)
    probs = vector_to_array(F.col("probability"))
    scored = model.transform(test).select("game_id", probs.alias("p"))
    return scored.select(
        "game_id",
        *[F.coalesce(F.get(F.col("p"), i), F.lit(0.0)).alias(f"p_{name}") for i, name in enumerate(OUTCOMES)],
    )


@F.udf(VectorUDT())
def _sparse(size: int, places: list[int], values: list[float]):
    return Vectors.sparse(size, places, values)


def player_style_features(star: Star) -> DataFrame:
    """One sparse vector per player: shares of their games by opening and by time class.

    Every opening and every time class is a feature of its own. A player's
    entries are counted before they are put together, so a vector is as long
    as the openings they play, however many games they have.
    """
    sides = player_sides(star.fact)
    counts = stored(sides.select("player_id", F.explode(F.array(
        F.concat(F.lit("opening "), F.coalesce("opening_id", F.lit(""))),
        F.concat(F.lit("time class "), F.coalesce("time_class_id", F.lit(""))),
    )).alias("feature")).groupBy("player_id", "feature").agg(F.count(F.lit(1)).alias("n")), "style-counts")
    numbered = stored(counts.select("feature").distinct().select(
        "feature", (F.row_number().over(Window.orderBy("feature")) - 1).alias("place")), "style-features")
    size = numbered.count()
    entries = counts.join(numbered, "feature").groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "n"))).alias("e"), (F.sum("n") / 2).alias("games"))
    shares = F.transform("e", lambda x: x["n"] / F.col("games"))
    return entries.select("player_id", F.col("games").cast("bigint").alias("games"),
                          _sparse(F.lit(size), F.col("e.place"), shares).alias("features"))


def player_style_clusters(star: Star, k: int = 8, seed: int = 7) -> DataFrame:
    """``(username, cluster, games)``: k-means clusters of players' style vectors; no rows without games."""
    features = player_style_features(star)
    if features.isEmpty():
        clustered = features.select("player_id", "games", F.lit(0).alias("cluster"))
    else:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
        clustered = model.transform(features).select("player_id", "games", F.col("cluster").cast("int"))
    return with_name(clustered, star, "player_id", "player").select("username", "cluster", "games")

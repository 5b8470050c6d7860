"""Outcome classifier quality and clustering shape."""

import math
import os

from pyspark.sql import functions as F

from rookery.operators import learn
from rookery.plans import jobs


def test_classifier_beats_label_frequencies(spark, data_dir):
    star = jobs._star(spark, os.path.join(data_dir, "sf0.01"))
    scored = learn.outcome_classifier(star)
    feats = learn.outcome_features(star)
    cut = F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    train = feats.where(F.col("game_end_time") < cut)
    freq = {int(r.label): r["count"] for r in train.groupBy("label").count().collect()}
    total = sum(freq.values())
    test = feats.where(F.col("game_end_time") >= cut).join(scored, "game_id").collect()
    assert test
    model_loss = base_loss = 0.0
    for r in test:
        probs = [r.p_white, r.p_black, r.p_other]
        assert all(0 <= p <= 1 for p in probs) and abs(sum(probs) - 1) < 1e-6
        model_loss -= math.log(max(probs[int(r.label)], 1e-15))
        base_loss -= math.log(max(freq.get(int(r.label), 0) / total, 1e-15))
    assert model_loss <= 0.9 * base_loss


def test_style_clusters_cover_every_player(spark, data_dir):
    star = jobs._star(spark, os.path.join(data_dir, "sf0.001"))
    clusters = learn.player_style_clusters(star, k=4)
    players = star.player.where(F.col("id").isNotNull()).count()
    assert clusters.count() == players
    assert clusters.select(F.min("cluster"), F.max("cluster")).first()[1] < 4

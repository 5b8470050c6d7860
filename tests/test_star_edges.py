"""Hand-built edge cases of staging, keys, casts and the archive parser."""

import hashlib
import json

from pyspark.sql import functions as F

from rookery.functions.timefmt import end_time_text, end_time_text_from_millis
from rookery.operators.chessdotcom import archive_elements, raw_games_from_elements
from rookery.operators.star import build_star, dedup_games, with_game_key
from rookery.schemas import LICHESS_STAGING


def _staging(spark, rows):
    return spark.createDataFrame(rows, LICHESS_STAGING)


def _row(time, white, black, rating=1500.0, opening="A", winner="white", tc="blitz"):
    return (time, time[:10] if time else None, tc, white, rating, black, rating, winner, "mate",
            opening, "e4 e5", "lichess")


def test_time_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(1710037800, 1514505592843)], "s bigint, ms bigint")
    t1, d1 = end_time_text("s")
    t2, _ = end_time_text_from_millis("ms")
    r = df.select(t1.alias("a"), d1.alias("b"), t2.alias("c")).first()
    assert (r.a, r.b, r.c) == ("2024-03-10 02:30:00", "2024-03-10", "2017-12-28 23:59:52")


def test_game_and_player_keys(spark):
    fact = build_star(_staging(spark, [_row("2020-06-01 09:30:00", "ann", "bob")])).star
    r = fact.fact.first()
    assert r.game_id == "01242552243e4b985485991a065c8b92f65bbd3e"
    assert r.white_id == "744cb9a9fb3d5583744ea3ece9b4d819d90bdee2"
    late = build_star(_staging(spark, [_row("2020-06-01 21:30:00", "ann", "bob")])).star.fact.first()
    assert late.game_id == "91c9ad2dceb9e0df27d6b6ed1f05d145eb920fd2"


def test_keys_have_no_separator(spark):
    rows = [_row("2020-01-01 00:00:00", "ab", "c"), _row("2020-01-01 00:00:00", "a", "bc")]
    assert build_star(_staging(spark, rows)).star.fact.count() == 1


def test_null_keys_are_quarantined(spark):
    rows = [_row("2020-01-01 00:00:00", None, "c"), _row("2020-01-01 00:00:00", None, "d"),
            _row("2020-01-02 00:00:00", "a", "b")]
    b = build_star(_staging(spark, rows))
    assert b.quarantine.count() == 2 and b.star.fact.count() == 1


def test_ratings_truncate_and_nan_is_null(spark):
    rows = [_row("2020-01-01 00:00:00", "a", "b", rating=2389.7),
            _row("2020-01-02 00:00:00", "a", "b", rating=float("nan"))]
    got = sorted(r.white_rating for r in build_star(_staging(spark, rows)).star.fact.collect()
                 if r.white_rating is not None)
    assert got == [2389]
    assert build_star(_staging(spark, rows)).star.fact.where(F.col("white_rating").isNull()).count() == 1


def test_dedup_survivor_is_independent_of_partitioning(spark):
    rows = [_row("2020-01-01 00:00:00", "a", "b", rating=r, opening=o)
            for r in (1500.0, 1400.0, None) for o in ("Z", "A", None)]
    keyed = with_game_key(_staging(spark, rows))
    survivors = {tuple(dedup_games(keyed.repartition(n)).first()) for n in (1, 3, 7)}
    assert len(survivors) == 1
    s = survivors.pop()
    assert s[4] == 1400.0 and s[9] == "A"


def test_dimensions_hold_null_row(spark):
    rows = [_row("2020-01-01 00:00:00", "a", "b", opening=None), _row("2020-01-02 00:00:00", "a", "b")]
    star = build_star(_staging(spark, rows)).star
    assert sorted(star.opening.collect(), key=lambda r: str(r.id)) == sorted(
        [(None, None), (hashlib.sha1(b"A").hexdigest(), "A")], key=lambda r: str(r[0]))


def test_archive_with_bad_elements(spark):
    # Made up for the test: two good games, the number 7, a string rating.
    good = {"url": "u1", "end_time": 1, "white": {"username": "a", "rating": 1}, "black": {"username": "b"}}
    good2 = dict(good, url="u2")
    bad = {"url": "u3", "white": {"rating": "1500"}}
    body = json.dumps({"games": [good, 7, good2, bad]})
    url = "https://h.example/pub/player/a/games/2024/01"
    df = spark.createDataFrame([(url, body)], "archive_url string, body string").withColumn(
        "fetched_at", F.current_timestamp())
    elements = archive_elements(df)
    raw = raw_games_from_elements(elements)
    assert sorted(r.url for r in raw.collect()) == ["u1", "u2"]
    assert elements.where("malformed").count() == 2
    empty = spark.createDataFrame([(url, '{"games": []}')], "archive_url string, body string").withColumn(
        "fetched_at", F.current_timestamp())
    assert raw_games_from_elements(archive_elements(empty)).count() == 0

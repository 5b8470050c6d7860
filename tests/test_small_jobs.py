"""Stored staging, quality gates, strict ingest and converged strengths on small built tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rookery.operators.chessdotcom import archive_elements
from rookery.operators.graph import connected_components
from rookery.operators.landing_reports import archive_fetch_queue
from rookery.operators.learn import player_style_features
from rookery.operators.lichess import parse_lichess_lines
from rookery.operators.star import build_star
from rookery.operators.strength import bradley_terry
from rookery.plans import jobs
from rookery.schemas import LICHESS_STAGING
from rookery.sources.storage import read_raw, write_raw
from tests.compare import spark_rows


def _star(spark, games):
    rows = [(f"2024-01-01 10:{i // 60:02}:{i % 60:02}", "2024-01-01", "blitz", w, 1500.0, b, 1500.0, r, "x",
             f"Opening {i % 40}", "e4", "lichess") for i, (w, b, r) in enumerate(games)]
    return build_star(spark.createDataFrame(rows, LICHESS_STAGING)).star


def test_strengths_converge_on_a_chain(spark):
    names = [f"p{i:02}" for i in range(12)]
    games = [(a, b, r) for a, b in zip(names, names[1:]) for r in ("white", "white", "black")]
    got = {r.username: r.log_strength for r in bradley_terry(_star(spark, games)).collect()}
    x = np.zeros(12)
    for _ in range(50_000):
        s = np.exp(x)
        wins = np.array([1 + 2 * (i < 11) + (i > 0) for i in range(12)], float)
        rate = 2 / (s + 1)
        rate[:-1] += 3 / (s[:-1] + s[1:])
        rate[1:] += 3 / (s[:-1] + s[1:])
        x = np.log(wins / rate)
    assert np.abs(np.array([got[n] for n in names]) - x).max() < 1e-5


def test_long_chain_of_players_is_one_component(spark):
    names = [f"p{i:04}" for i in range(1300)]
    rows = connected_components(_star(spark, [(a, b, "draw") for a, b in zip(names, names[1:])])).collect()
    assert len(rows) == 1300 and {(r.component_id, r.component_size) for r in rows} == {("p0000", 1300)}


def test_each_opening_is_a_feature(spark):
    rows = player_style_features(_star(spark, [("a", "b", "white")] * 80)).collect()
    assert {r.features.size for r in rows} == {41}
    assert all(abs(r.features.toArray().sum() - 2) < 1e-9 for r in rows)


def test_staging_tables_are_stored_and_stay_on_a_rerun(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = spark_rows(jobs.staging_tables_store(spark, folder, scratch_dir))
    tables = [spark_rows(jobs.read_table(spark, scratch_dir, p)) for p in ("chessdotcom", "lichess")]
    assert spark_rows(jobs.staging_tables_store(spark, folder, scratch_dir)) == first
    assert tables == [spark_rows(jobs.read_table(spark, scratch_dir, p)) for p in ("chessdotcom", "lichess")]
    assert [int(r[1]) for r in first] == [len(t) for t in tables]


def test_reports_read_only_their_columns(spark, data_dir):
    plan = jobs.most_popular_openings(spark, os.path.join(data_dir, "sf0.001"))
    scans = [x for x in plan._jdf.queryExecution().executedPlan().toString().split("\n") if "ReadSchema" in x]
    assert scans and not any("moves" in s.split("ReadSchema")[1] for s in scans)


def test_blank_export_lines_fail_the_job(spark):
    exports = spark.createDataFrame([("https://x.example/api/games/user/a", 1, " \r")],
                                    "source_url string, line_no int, line string").withColumn(
        "fetched_at", F.current_timestamp())
    with pytest.raises(Exception, match="no game"):
        parse_lichess_lines(exports).collect()


def test_wrong_typed_text_is_malformed(spark):
    body = ('{"games": [{"url": "u", "white": {"username": 7}}, {"url": "u", "time_class": {}}, '
            '{"url": "u", "white": {"username": "ann"}, "time_class": null}, 7]}')
    downloads = spark.createDataFrame([("a", body)], "archive_url string, body string").withColumn(
        "fetched_at", F.current_timestamp())
    rows = archive_elements(downloads).orderBy("element").collect()
    assert [r.malformed for r in rows] == [True, True, False, True]


def test_player_names_of_digits_survive_storage(spark, data_dir, scratch_dir):
    raw = jobs.lichess_export_ingest(spark, os.path.join(data_dir, "sf0.001")).limit(3)
    write_raw(raw.withColumn("export_user", F.lit("007")), scratch_dir, "lichess")
    assert {r.export_user for r in read_raw(spark, scratch_dir, "lichess").collect()} == {"007"}


def test_fetch_queue(spark):
    watch = spark.createDataFrame([(" Ann", "chessdotcom", True), ("ann", "chessdotcom", True),
                                   ("bob", "chessdotcom", False)], "username string, platform string, active boolean")
    listed = spark.createDataFrame([("ann", f"u{m}", 2024, m) for m in (10, 11, 12)] + [("bob", "v", 2024, 12)],
                                   "player string, archive_url string, year int, month int")
    landed = [("u10", 200, "2024-11-01 00:00:00"), ("u11", 200, "2024-11-30 23:59:59"), ("u12", 429, "2025-01-02 00:00:00")]
    archives = spark.createDataFrame(landed, "archive_url string, http_status int, t string").withColumn(
        "fetched_at", F.to_timestamp(F.concat("t", F.lit("+00:00"))))
    rows = archive_fetch_queue(watch, listed, archives).orderBy("archive_url").collect()
    assert [(r.player, r.archive_url, r.reason) for r in rows] == [("ann", "u11", "open month"), ("ann", "u12", "missing")]

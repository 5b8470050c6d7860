"""Approximate reports stay within their stated errors of the exact values."""

import os

import pytest

from rookery.functions.pgn import register_pgn_functions
from rookery.plans import jobs
from rookery.plans.reference import BASE, SQL_DIR
from tests.compare import duckdb_over


@pytest.fixture(scope="module")
def landing():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _exact(landing, select):
    return duckdb_over(landing).execute("WITH " + (SQL_DIR / f"{BASE}.sql").read_text() + select).fetchall()


def test_players_by_month(spark, landing):
    got = {r.month: r.players_estimate for r in jobs.approx_distinct_players_by_month(spark, landing).collect()}
    exact = dict(_exact(landing, "SELECT strftime(game_end_date, '%Y-%m'), count(DISTINCT username) FROM sides GROUP BY 1"))
    assert got.keys() == exact.keys() and all(abs(got[m] - n) <= 0.05 * n for m, n in exact.items())


def test_rating_quantiles(spark, landing):
    got = {(r.platform, r.time_class): r for r in jobs.approx_rating_quantiles(spark, landing).collect()}
    exact = _exact(landing, "SELECT platform, time_class, list(rating ORDER BY rating) FROM sides "
                            "WHERE rating IS NOT NULL GROUP BY ALL")
    assert got.keys() == {(p, c) for p, c, _ in exact}
    for p, c, ratings in exact:
        row, n = got[p, c], len(ratings)
        assert row["values"] == n
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i for i, x in enumerate(ratings, 1) if x == value]
            assert ranks and ranks[0] - 1 <= (share + 0.01) * n and ranks[-1] >= (share - 0.01) * n


def test_top_openings(spark, landing):
    got = {r.opening: r.share_estimate for r in jobs.approx_top_openings(spark, landing).collect()}
    exact = dict(_exact(landing, "SELECT opening, count(*) / (SELECT count(*) FROM fact) FROM named "
                                 "WHERE opening IS NOT NULL GROUP BY 1"))
    assert {o for o, s in exact.items() if s >= 0.01} <= got.keys()
    assert all(exact[o] >= 0.009 and abs(exact[o] - s) <= 0.001 for o, s in got.items())


def test_every_view_and_function_answers(spark, landing):
    got = {r.name: r.rows for r in jobs.sql_views_registration(spark, landing).collect()}
    (games, players, ended), = _exact(landing, "SELECT (SELECT count(*) FROM fact), (SELECT count(*) FROM dim_player), "
                                               "(SELECT count(termination) FROM cstage)")
    assert (got["games"], got["player"], got["pgn_termination"]) == (games, players, ended)


def test_raw_games_are_read_once(spark, monkeypatch, scratch_dir):
    # A PGN made up for the test.
    spark.createDataFrame([('[Termination "ann won on time"]\n',), (None,)], "pgn string").write.parquet(f"{scratch_dir}/raw")
    spark.read.parquet(f"{scratch_dir}/raw").createOrReplaceTempView("chessdotcom_raw")
    monkeypatch.setattr(jobs, "register_views", lambda *_: ["chessdotcom_raw", *register_pgn_functions(spark)])
    counts = jobs.sql_views_registration(spark, scratch_dir)
    assert counts._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    got = {r.name: (r.kind, r.rows) for r in counts.collect()}
    assert (got["chessdotcom_raw"], got["pgn_termination"]) == (("view", 2), ("function", 1))

"""PGN extraction, as column functions and as registered SQL functions."""

import pytest

from rookery.functions.pgn import pgn_moves, pgn_opening, pgn_termination, register_pgn_functions

CASES = [
    (
        '[Event "Live"]\n[ECOUrl "https://example.org/openings/Semi-Slav-Defense-4.e4"]\n'
        '[Termination "ann won by resignation"]\n\n1. d4 {[%clk 0:02:59]} 1... d5\n2. c4 1-0\n',
        "ann won by resignation", "Semi Slav Defense 4.e4", "1. d4 {[%clk 0:02:59]} 1... d5 2. c4",
    ),
    (
        '[Event "Live"]\r\n[Termination "Game drawn by agreement"]\r\n\r\n1. e4 e5 1/2-1/2',
        "Game drawn by agreement", None, "1. e4 e5",
    ),
    ('[Event "Live"]\n[Termination "said \\"gg\\""]\n\n*', 'said \\"gg\\"', None, None),
    ('[Event ""]\n[Termination ""]\n[ECOUrl ""]\n\n1. e4 *', "", None, "1. e4"),
    ('[Event "' + "x\\\\" * 50_000 + '"]\n[Termination "' + "long " * 20_000 + '"]\n\n1. e4 *',
     "long " * 20_000, None, "1. e4"),
    ("".join(f'[Tag{i} "v"]\n' for i in range(1000)) + "\n1. e4 *", None, None, "1. e4"),
    ("not a pgn", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def pgns(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, pgn string")


def test_column_functions(pgns):
    rows = pgns.select("i", pgn_termination("pgn").alias("t"), pgn_opening("pgn").alias("o"),
                       pgn_moves("pgn").alias("m")).orderBy("i").collect()
    assert [(r.t, r.o, r.m) for r in rows] == [c[1:] for c in CASES]


def test_sql_functions(spark, pgns):
    register_pgn_functions(spark)
    pgns.createOrReplaceTempView("pgn_cases")
    rows = spark.sql(
        "SELECT i, pgn_termination(pgn) t, get_eco_from_pgn(pgn) o, pgn_moves(pgn) m "
        "FROM pgn_cases ORDER BY i").collect()
    assert [(r.t, r.o, r.m) for r in rows] == [c[1:] for c in CASES]


def test_no_python_worker_in_plan(pgns):
    plan = pgns.select(pgn_moves("pgn"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan

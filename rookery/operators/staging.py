"""Platform staging: raw games mapped to one common game shape.

Chessdotcom staging has 13 columns, lichess staging 12 (no ``rated``; ratings
as double). Times become UTC text on a 24-hour clock, independent of the
session zone. Chessdotcom's termination, opening and moves are read from the
PGN with native expressions; lichess delivers them as fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.pgn import pgn_moves, pgn_opening, pgn_termination
from rookery.functions.timefmt import end_time_text, end_time_text_from_millis
from rookery.schemas import CHESSDOTCOM_STAGING, LICHESS_STAGING

#: Result codes that mean a draw by agreement.
DEFAULT_DRAW_CODES = ("agree",)


def winner_from_results(
    white_result: Column | str,
    black_result: Column | str,
    draw_codes: Iterable[str] = DEFAULT_DRAW_CODES,
) -> Column:
    """Winner from per-side result codes; the first matching rule wins.

    ``white`` if white's code is ``win``; ``black`` if black's is; ``draw`` if
    either code is a draw code; ``stalemate`` if either is ``stalemate``;
    otherwise NULL.
    """
    w, b = _col(white_result), _col(black_result)
    codes = list(draw_codes)
    return (
        F.when(w == "win", F.lit("white"))
        .when(b == "win", F.lit("black"))
        .when(w.isin(codes) | b.isin(codes), F.lit("draw"))
        .when((w == "stalemate") | (b == "stalemate"), F.lit("stalemate"))
    )


def winner_from_status(winner: Column | str, status: Column | str) -> Column:
    """``white``/``black`` pass through; NULL or empty falls back to the status."""
    w, s = _col(winner), _col(status)
    return (
        F.when(w.isin("white", "black"), w)
        .when(w.isNull() | (w == ""), s)
    )


def stage_chessdotcom(
    raw: DataFrame, draw_codes: Iterable[str] = DEFAULT_DRAW_CODES, keep: Iterable[str] = ()
) -> DataFrame:
    """Raw chessdotcom games to the 13-column staging table, one row per input row.

    ``keep`` names raw columns to carry along after the staging columns.
    """
    end_time, end_date = end_time_text("end_time")
    keep = list(keep)
    staged = raw.select(
        end_time.alias("game_end_time"),
        end_date.alias("game_end_date"),
        "time_class",
        "rated",
        "white_username",
        "white_rating",
        "black_username",
        "black_rating",
        winner_from_results("white_result", "black_result", draw_codes).alias("winner"),
        pgn_termination("pgn").alias("termination"),
        pgn_opening("pgn").alias("opening"),
        pgn_moves("pgn").alias("moves"),
        F.lit("chessdotcom").alias("platform"),
        *keep,
    )
    return _conform(staged, CHESSDOTCOM_STAGING, keep)


def stage_lichess(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Raw lichess games to the 12-column staging table, one row per input row.

    ``keep`` names raw columns to carry along after the staging columns.
    """
    end_time, end_date = end_time_text_from_millis("lastMoveAt")
    keep = list(keep)
    staged = raw.select(
        end_time.alias("game_end_time"),
        end_date.alias("game_end_date"),
        F.col("speed").alias("time_class"),
        F.col("players_white_user_name").alias("white_username"),
        F.col("players_white_rating").cast("double").alias("white_rating"),
        F.col("players_black_user_name").alias("black_username"),
        F.col("players_black_rating").cast("double").alias("black_rating"),
        winner_from_status("winner", "status").alias("winner"),
        F.col("status").alias("termination"),
        F.col("opening_name").alias("opening"),
        "moves",
        F.lit("lichess").alias("platform"),
        *keep,
    )
    return _conform(staged, LICHESS_STAGING, keep)


def order_by_end_time(staging: DataFrame) -> DataFrame:
    """All rows ordered by end time, NULLs first.

    Each file written from this covers a range of time of its own, so a filter
    on time reads few files.
    """
    return staging.orderBy(F.col("game_end_time").asc_nulls_first())


def _conform(df: DataFrame, schema, keep: Iterable[str] = ()) -> DataFrame:
    return df.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields],
                         *[f"`{c}`" for c in keep])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

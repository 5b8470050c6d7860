"""Lichess export ingestion: landed NDJSON lines to flat raw games.

Each landed row is one line of one export download. A download is identified
by its ``(source_url, fetched_at)``; a game between two exported players, or
a player downloaded twice, lands in several downloads, and about one download
in a hundred landed twice as identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.timefmt import utc_instant_from_millis
from rookery.functions.urls import lichess_export_user
from rookery.operators.flatten import flatten_structs
from rookery.schemas import LICHESS_GAME, LICHESS_RAW_COLUMNS

DOWNLOAD_KEY = ["source_url", "fetched_at", "line_no"]


def parsed_game(line: str = "line") -> Column:
    """The game on an export line; a line without a JSON object fails the job."""
    game = F.from_json(line, LICHESS_GAME, {"mode": "FAILFAST"})
    # A blank line parses to NULL instead of failing.
    blank = F.raise_error(F.lit("an export line holds no game")).cast("string")
    return F.coalesce(game, F.from_json(blank, LICHESS_GAME))


def parse_lichess_lines(exports: DataFrame, distinct_lines: bool = True) -> DataFrame:
    """Parse export lines into one flat raw game per landed line.

    ``distinct_lines`` drops repeated landings of the same line (same
    download and line number); the shuffle that costs is skipped by callers
    that dedupe games later anyway. A line that is not a JSON object of the
    declared shape fails the job. A trailing carriage return is whitespace to
    the JSON parser.
    """
    rows = exports.dropDuplicates(DOWNLOAD_KEY) if distinct_lines else exports
    # The parsed game comes out of a generator: a later filter on a parsed
    # field (such as a missing game key) cannot be pushed below it, so each
    # line is parsed once instead of again inside every pushed-down filter.
    parsed = rows.select(
        lichess_export_user("source_url").alias("export_user"),
        "fetched_at",
        "line_no",
        F.inline(F.array(parsed_game())),
    )
    return flatten_structs(parsed).select(*LICHESS_RAW_COLUMNS)


def lichess_titles(exports: DataFrame) -> DataFrame:
    """(id, color, name, title) for every titled side of every landed line."""
    game = exports.select(parsed_game().alias("g"))
    return game.select(
        F.col("g.id").alias("id"),
        F.inline(F.array(
            F.struct(F.lit("white").alias("color"), F.col("g.players.white.user").alias("user")),
            F.struct(F.lit("black").alias("color"), F.col("g.players.black.user").alias("user")),
        )),
    ).select(
        "id", "color", F.col("user.name").alias("name"), F.col("user.title").alias("title")
    ).where(F.col("title").isNotNull())


def lichess_profiles(exports: DataFrame) -> DataFrame:
    """``(username, title, patron)`` of every named player, as in the latest game that names them."""
    game = exports.select(parsed_game().alias("g"))
    users = game.select(F.struct("g.lastMoveAt", "g.id").alias("seen"),
                        F.explode(F.array("g.players.white.user", "g.players.black.user")).alias("user"))
    return users.where("user.name IS NOT NULL").groupBy(F.col("user.name").alias("username")).agg(
        F.max_by("user", "seen").alias("user")).select(
        "username", "user.title", F.coalesce("user.patron", F.lit(False)).alias("patron"))


def latest_games_per_player(raw: DataFrame, n: int | None = 50) -> DataFrame:
    """Each export player's ``n`` most recent distinct games, as a download cap keeps them.

    Games are ranked per ``export_user`` by ``lastMoveAt`` descending, ties by
    game id; a game landed in several downloads counts once. ``n=None`` keeps
    all. Output: ``export_user, game_id, last_move_at, rank``.

    Copies of one game tie in the ordering, so ``dense_rank`` gives every
    distinct game its rank without deduplicating first. Spark plans the rank
    filter as a group limit applied before the shuffle as well, so an export
    player with a huge share of all lines ships at most ``n`` ranks per map
    task instead of all their lines.
    """
    games = raw.select("export_user", F.col("id").alias("game_id"), "lastMoveAt") \
        .where(F.col("game_id").isNotNull())
    w = Window.partitionBy("export_user").orderBy(
        F.col("lastMoveAt").desc_nulls_last(), F.col("game_id").asc())
    ranked = games.withColumn("rank", F.dense_rank().over(w))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.dropDuplicates(["export_user", "game_id"]).select(
        "export_user", "game_id",
        utc_instant_from_millis("lastMoveAt").alias("last_move_at"),
        F.col("rank").cast("int").alias("rank"),
    )

"""Reports over landed downloads and raw games, before the star schema.

These answer operational questions about the download step (which archives
were fetched, which games arrived late or twice) and simple popularity counts
that need raw fields the star schema drops (time control, variant, title,
rating change). Bodies are never read unless a report needs the games in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.timefmt import end_time_text_from_millis
from rookery.operators.chessdotcom import HTTP_OK


def archive_download_coverage(listed: DataFrame, index: DataFrame, archives: DataFrame) -> DataFrame:
    """Per player in the index: listed archives downloaded, failed, missing and throttled.

    ``listed`` comes from :func:`rookery.operators.chessdotcom.expand_archive_index`.
    Only ``archive_url, fetched_at, http_status`` of the archives are read, so
    the scan never touches the bodies.
    """
    per_url = archives.select("archive_url", "fetched_at", "http_status").groupBy("archive_url").agg(
        F.count_if(F.col("http_status") == HTTP_OK).alias("ok_rows"),
        F.count_distinct(F.when(F.col("http_status") == 429, F.col("fetched_at"))).alias("throttled"),
    )
    joined = listed.join(per_url, "archive_url", "left")
    per_player = joined.groupBy("player").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("ok_rows") > 0).alias("downloaded"),
        F.count_if(F.col("ok_rows") == 0).alias("failed"),
        F.count_if(F.col("ok_rows").isNull()).alias("missing"),
        F.coalesce(F.sum("throttled"), F.lit(0)).cast("bigint").alias("throttled_downloads"),
    )
    players = index.select("player").distinct()
    out = players.join(per_player, "player", "left")
    return out.select(
        "player",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("listed", "downloaded", "failed", "missing", "throttled_downloads")],
    )


def archive_month_gaps(listed: DataFrame) -> DataFrame:
    """Months missing between each player's first and last listed month.

    Each player's span is expanded with ``sequence`` (bounded by the months
    between first and last listing) and the listed months are removed with an
    anti-join.
    """
    months = listed.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        "player", (F.col("year") * 12 + F.col("month") - 1).alias("m")
    )
    spans = months.groupBy("player").agg(F.min("m").alias("lo"), F.max("m").alias("hi")) \
        .where(F.col("hi") - F.col("lo") >= 2)
    inside = spans.select(
        "player", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("m")
    )
    gaps = inside.join(months, ["player", "m"], "left_anti")
    return gaps.select(
        "player",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.pmod(F.col("m"), F.lit(12)) + 1).cast("int").alias("month"),
    )


def watch_list_coverage(watch_list: DataFrame, lichess_raw: DataFrame, archive_raw: DataFrame) -> DataFrame:
    """Per active configured player: landed games and the end of the latest one."""
    wanted = watch_list.where(F.col("active")).select(
        "platform", F.trim(F.col("username")).alias("username")
    ).distinct()
    lichess = lichess_raw.where(F.col("id").isNotNull()).groupBy(
        F.col("export_user").alias("key")
    ).agg(
        F.count_distinct("id").alias("games"),
        F.max("lastMoveAt").alias("last_ms"),
    ).select("key", "games", F.timestamp_millis("last_ms").alias("last_game_end"),
             F.lit("lichess").alias("platform"))
    chess = archive_raw.where(F.col("url").isNotNull()).groupBy(F.col("player").alias("key")).agg(
        F.count_distinct("url").alias("games"),
        F.max("end_time").alias("last_s"),
    ).select("key", "games", F.timestamp_seconds("last_s").alias("last_game_end"),
             F.lit("chessdotcom").alias("platform"))
    landed = lichess.unionByName(chess)
    key = F.when(F.col("w.platform") == "chessdotcom", F.lower(F.col("w.username"))).otherwise(
        F.col("w.username"))
    joined = wanted.alias("w").join(
        landed.alias("l"), (F.col("l.platform") == F.col("w.platform")) & (F.col("l.key") == key), "left"
    )
    return joined.select(
        F.col("w.platform").alias("platform"), F.col("w.username").alias("username"),
        F.coalesce(F.col("l.games"), F.lit(0)).cast("bigint").alias("games"),
        F.col("l.last_game_end").alias("last_game_end"),
    )


def rated_share_by_time_class(archive_raw: DataFrame) -> DataFrame:
    """Rated, casual and unknown games per chessdotcom time class, one game per URL."""
    games = archive_raw.where(F.col("url").isNotNull()).select("url", "time_class", "rated").distinct()
    return games.groupBy("time_class").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("rated")).alias("rated_games"),
        F.count_if(~F.col("rated")).alias("casual_games"),
        F.count_if(F.col("rated").isNull()).alias("unknown_games"),
    )


def duplicate_games_across_exports(lichess_raw: DataFrame) -> DataFrame:
    """Lichess games landed in two or more downloads."""
    held = lichess_raw.where(F.col("id").isNotNull()).select(
        F.col("id").alias("game_id"), "export_user", "fetched_at"
    ).distinct()
    return held.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("downloads"),
        F.count_distinct("export_user").alias("export_users"),
    ).where(F.col("downloads") >= 2)


def late_game_arrivals(lichess_raw: DataFrame) -> DataFrame:
    """Per download: games, games new to the export player, and new games older than seen ones.

    A game is new in the download that first held it for that player. The
    newest end time seen before each download is a running maximum over the
    player's downloads, a window over one row per download.
    """
    games = lichess_raw.where(F.col("id").isNotNull()).select(
        "export_user", "fetched_at", "id", "lastMoveAt"
    ).distinct()
    first_seen = games.groupBy("export_user", "id").agg(F.min("fetched_at").alias("first_fetch"))
    per_dl = games.groupBy("export_user", "fetched_at").agg(
        F.count(F.lit(1)).alias("games"), F.max("lastMoveAt").alias("dl_max")
    )
    earlier = Window.partitionBy("export_user").orderBy("fetched_at").rowsBetween(
        Window.unboundedPreceding, -1)
    per_dl = per_dl.withColumn("seen_max", F.max("dl_max").over(earlier))
    new = games.join(first_seen, ["export_user", "id"]).where(
        F.col("first_fetch") == F.col("fetched_at")
    )
    new_counts = new.join(per_dl.select("export_user", "fetched_at", "seen_max"),
                          ["export_user", "fetched_at"]).groupBy("export_user", "fetched_at").agg(
        F.count(F.lit(1)).alias("new_games"),
        F.count_if(F.col("lastMoveAt") < F.col("seen_max")).alias("late_games"),
    )
    out = per_dl.join(new_counts, ["export_user", "fetched_at"], "left")
    return out.select(
        "export_user", "fetched_at", "games",
        F.coalesce(F.col("new_games"), F.lit(0)).alias("new_games"),
        F.coalesce(F.col("late_games"), F.lit(0)).alias("late_games"),
    )


def titled_player_games(titles: DataFrame) -> DataFrame:
    """Players and games per lichess title, from ``(id, color, name, title)`` rows."""
    return titles.groupBy("title").agg(
        F.count_distinct("name").alias("players"),
        F.count_distinct("id").alias("games"),
    )


def lichess_rating_change_by_month(lichess_raw: DataFrame) -> DataFrame:
    """Net rating change and rated games per lichess player and month.

    Each distinct game counts once per named side. Copies of a game are
    identical, so the (game, side) entries are made distinct instead of
    picking one copy per game.
    """
    _, end_date = end_time_text_from_millis("lastMoveAt")
    sides = lichess_raw.where(F.col("id").isNotNull()).select(
        "id", F.substring(end_date, 1, 7).alias("month"),
        F.inline(F.array(
            F.struct(F.lit("white").alias("color"),
                     F.col("players_white_user_name").alias("username"),
                     F.col("players_white_ratingDiff").alias("diff")),
            F.struct(F.lit("black").alias("color"),
                     F.col("players_black_user_name").alias("username"),
                     F.col("players_black_ratingDiff").alias("diff")),
        )),
    ).where(F.col("username").isNotNull()).distinct()
    return sides.groupBy("username", "month").agg(
        F.count(F.lit(1)).alias("games"),
        F.count("diff").alias("rated_games"),
        F.coalesce(F.sum("diff"), F.lit(0)).cast("bigint").alias("rating_change"),
    )


def time_control_popularity(lichess_raw: DataFrame, archive_raw: DataFrame) -> DataFrame:
    """Distinct games per platform and time control text."""
    lichess_tc = F.when(
        F.col("clock_initial").isNull() & F.col("clock_increment").isNull(), F.lit("correspondence")
    ).otherwise(F.concat(F.col("clock_initial").cast("string"), F.lit("+"),
                         F.col("clock_increment").cast("string")))
    return _distinct_games_by(
        lichess_raw.select(F.col("id").alias("g"), lichess_tc.alias("time_control")),
        archive_raw.select(F.col("url").alias("g"), "time_control"),
        "time_control",
    )


def variant_popularity(lichess_raw: DataFrame, archive_raw: DataFrame) -> DataFrame:
    """Distinct games per platform and rules variant."""
    return _distinct_games_by(
        lichess_raw.select(F.col("id").alias("g"), "variant"),
        archive_raw.select(F.col("url").alias("g"), F.col("rules").alias("variant")),
        "variant",
    )


def _distinct_games_by(lichess: DataFrame, chess: DataFrame, attr: str) -> DataFrame:
    games = lichess.where(F.col("g").isNotNull()).withColumn("platform", F.lit("lichess")).unionByName(
        chess.where(F.col("g").isNotNull()).withColumn("platform", F.lit("chessdotcom"))
    ).distinct()
    return games.groupBy("platform", attr).agg(F.count(F.lit(1)).alias("game_count"))


def archive_fetch_queue(watch_list: DataFrame, listed: DataFrame, archives: DataFrame) -> DataFrame:
    """``(player, archive_url, reason, last_fetched_at)`` of the archives that are due.

    Active watched players' listed archives are due if they never landed
    (``missing``), or last landed before their month was over (``open
    month``), when games could still be added.
    """
    watched = watch_list.where("active and platform = 'chessdotcom'").select(
        F.lower(F.trim("username")).alias("player")).distinct()
    landed = archives.where("http_status = 200").groupBy("archive_url").agg(
        F.max("fetched_at").alias("last_fetched_at"))
    over = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    micros = F.unix_date(over).cast("bigint") * 86_400_000_000
    reason = F.when(F.col("last_fetched_at").isNull(), "missing").when(
        F.unix_micros("last_fetched_at") < micros, "open month")
    return listed.join(watched, "player", "left_semi").join(landed, "archive_url", "left").select(
        "player", "archive_url", reason.alias("reason"), "last_fetched_at").where("reason is not null")

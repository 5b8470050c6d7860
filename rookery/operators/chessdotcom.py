"""Chessdotcom ingestion: archive indexes and monthly archives to raw games.

A player's archive index lists the URLs of their monthly archives; each
archive download holds ``{"games": [...]}``. The same archive may be
downloaded several times (throttled, failed, or a month re-fetched once it
was complete), so the games in use come from the latest successful download
of each archive listed in the player's latest index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from rookery.functions.urls import archive_month, archive_player, archive_year
from rookery.operators.flatten import flatten_structs
from rookery.schemas import (
    ARCHIVE_ENVELOPE,
    ARCHIVE_GAME_WITH_CORRUPT,
    ARCHIVE_INDEX,
    ARCHIVE_RAW_COLUMNS,
    CORRUPT_COLUMN,
)

HTTP_OK = 200


def latest_index(index: DataFrame) -> DataFrame:
    """Each player's most recent index download (identical copies count once)."""
    w = Window.partitionBy("player").orderBy(F.col("fetched_at").desc())
    return index.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def expand_archive_index(index: DataFrame) -> DataFrame:
    """One row per distinct archive URL of each player's latest index.

    Output: ``player, archive_url, year, month``; year and month come from
    the URL. An empty list gives no rows; older index downloads add nothing.
    """
    urls = F.array_distinct(F.from_json("body", ARCHIVE_INDEX).getField("archives"))
    return latest_index(index).select("player", F.explode(urls).alias("archive_url")).select(
        "player",
        "archive_url",
        archive_year("archive_url").alias("year"),
        archive_month("archive_url").alias("month"),
    )


def downloads_in_use(archives: DataFrame, listed: DataFrame) -> DataFrame:
    """The latest successful download of every listed archive URL.

    ``listed`` has an ``archive_url`` column (see :func:`expand_archive_index`).
    The listed URLs are applied as a semi-join (broadcast by the planner when
    the list is small), then one window over ``archive_url`` keeps the newest
    download; identical landed copies collapse in the same step. Spark applies
    that ``row_number() = 1`` filter in each map task before the shuffle, so
    at most one body per URL and task crosses the network.
    """
    ok = archives.where(F.col("http_status") == HTTP_OK).join(
        listed.select("archive_url"), "archive_url", "left_semi"
    )
    w = Window.partitionBy("archive_url").orderBy(F.col("fetched_at").desc())
    return ok.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _text_as_written(schema: StructType) -> StructType:
    """``schema`` with text fields that keep the JSON type they came in.

    The JSON reader accepts any value for text, so the type has to be kept to
    tell text from others.
    """
    def kept(f: StructField) -> DataType:
        if isinstance(f.dataType, StructType):
            return _text_as_written(f.dataType)
        return VariantType() if isinstance(f.dataType, StringType) and f.name != CORRUPT_COLUMN else f.dataType

    return StructType([StructField(f.name, kept(f)) for f in schema.fields])


def _texts(schema: StructType, game: str) -> tuple[str, list[str]]:
    """SQL for the parsed ``game`` as ``schema`` declares it, and for all its text fields as they were written."""
    fields, texts = [], []
    for f in schema.fields:
        value = f"{game}.`{f.name}`"
        if isinstance(f.dataType, StructType):
            value, inner = _texts(f.dataType, value)
            texts += inner
        elif isinstance(f.dataType, StringType) and f.name != CORRUPT_COLUMN:
            texts.append(value)
            value = f"try_variant_get({value}, '$', 'string')"
        fields.append(f"'{f.name}', {value}")
    return f"named_struct({', '.join(fields)})", texts


def archive_elements(downloads: DataFrame) -> DataFrame:
    """One row per element of each download's ``games`` array, parsed.

    Columns: ``archive_url, fetched_at, element, element_count, raw, game,
    malformed``. Elements are kept as JSON text in the envelope so that one
    bad element cannot void its neighbours; each is then parsed alone against
    the declared game schema. ``malformed`` is true for an element that is
    not a JSON object or has a present field of the wrong JSON type.
    """
    games = F.from_json("body", ARCHIVE_ENVELOPE).getField("games")
    exploded = downloads.select(
        "archive_url", "fetched_at",
        F.size(games).alias("element_count"),
        F.posexplode(games).alias("element", "raw"),
    )
    # Parsed inside a generator so that filters on the parsed game are not
    # pushed below the parse and evaluated on a second parse.
    game = F.from_json("raw", _text_as_written(ARCHIVE_GAME_WITH_CORRUPT),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    parsed = exploded.select(
        "archive_url", "fetched_at", "element_count", "element",
        F.inline(F.array(F.struct(F.col("raw").alias("raw"), game.alias("parsed")))))
    typed, texts = _texts(ARCHIVE_GAME_WITH_CORRUPT, "parsed")
    kinds = ", ".join(f"schema_of_variant({t})" for t in texts)
    return parsed.selectExpr(
        "archive_url", "fetched_at", "element_count", "element", "raw", f"{typed} AS game",
        f"raw IS NULL OR parsed IS NULL OR parsed.`{CORRUPT_COLUMN}` IS NOT NULL "
        f"OR coalesce(exists(array({kinds}), k -> k NOT IN ('STRING', 'VOID')), false) AS malformed")


def raw_games_from_elements(elements: DataFrame) -> DataFrame:
    """Well-formed elements as flat raw games (see ``ARCHIVE_RAW_COLUMNS``)."""
    good = elements.where(~F.col("malformed")).select(
        archive_player("archive_url").alias("player"),
        archive_year("archive_url").alias("year"),
        archive_month("archive_url").alias("month"),
        "archive_url", "fetched_at", F.col("element").cast("int").alias("element"),
        F.col("game").dropFields(CORRUPT_COLUMN).alias("game"),
    ).select("player", "year", "month", "archive_url", "fetched_at", "element", "game.*")
    return flatten_structs(good).selectExpr(*[f"`{c}`" for c in ARCHIVE_RAW_COLUMNS])


def quarantined_elements(elements: DataFrame) -> DataFrame:
    """Malformed elements, kept as written for inspection."""
    return elements.where(F.col("malformed")).select(
        "archive_url", "fetched_at", F.col("element").cast("int").alias("element"), "raw"
    )


def ingest_archives(index: DataFrame, archives: DataFrame) -> DataFrame:
    """Raw chessdotcom games in use: one row per well-formed game element.

    Games between two downloaded players appear once in each player's archive
    and stay repeated here.
    """
    listed = expand_archive_index(index)
    return raw_games_from_elements(archive_elements(downloads_in_use(archives, listed)))


def malformed_element_counts(index: DataFrame, archives: DataFrame) -> DataFrame:
    """Per download in use holding malformed elements: all and malformed counts."""
    elements = archive_elements(downloads_in_use(archives, expand_archive_index(index)))
    return elements.groupBy("archive_url", "fetched_at").agg(
        F.first("element_count").cast("bigint").alias("element_count"),
        F.count_if("malformed").alias("malformed_count"),
    ).where(F.col("malformed_count") > 0)

"""Every field that game payloads carry, found without a list of fields.

Both sites add and change fields without notice. Payloads are parsed to VARIANT
values, which hold any JSON, and taken apart level by level, so that a new
field shows up by itself. Names on the way to a value are joined by ``_``, as
in the stored raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.operators.lichess import DOWNLOAD_KEY
from rookery.schemas import ARCHIVE_ENVELOPE
from rookery.sources.landing import Landing

#: Levels of nesting that payloads usually stay within.
LEVELS = 6


def payload_games(landing: Landing) -> DataFrame:
    """``(platform, fetched_at, game)``: every game of every download, as JSON text.

    Repeated landings of a download count once. Chessdotcom elements that are
    no objects are left out; a lichess line that is none fails the job.
    """
    no_game = F.raise_error(F.lit("an export line holds no game")).cast("string")
    lines = landing.lichess_exports.dropDuplicates(DOWNLOAD_KEY).select(
        F.lit("lichess").alias("platform"), "fetched_at",
        F.when(_json_type(F.try_parse_json("line")) == "object", F.col("line")).otherwise(no_game).alias("game"))
    elements = landing.chessdotcom_archives.where("http_status = 200").dropDuplicates(["archive_url", "fetched_at"]).select(
        F.lit("chessdotcom").alias("platform"), "fetched_at",
        F.explode(F.from_json("body", ARCHIVE_ENVELOPE)["games"]).alias("game"))
    return lines.union(elements.where(_json_type(F.try_parse_json("game")) == "object"))


def _json_type(value: Column) -> Column:
    """The JSON type of a VARIANT; numbers are ``integer`` or, if written with a fraction or exponent, ``decimal``."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "list")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            # Whole numbers too long for 64 bits are kept as decimals.
            .when((kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer").otherwise("decimal"))


def field_values(games: DataFrame, levels: int = LEVELS) -> DataFrame:
    """One row per game and value: the columns of ``games`` but ``game``, then ``field``, ``at`` and ``json_type``.

    Objects are taken apart down to values that hold no others, and so are
    lists of lichess games, whose items are named by their position. A
    chessdotcom list is one value, and so is an empty object or list. ``at`` is
    the JSON path of the value. ``json_type`` is NULL for what would have to be
    taken apart further than ``levels`` levels.
    """
    spark, keys = games.sparkSession, [c for c in games.columns if c != "game"]
    rows = games.select(*keys, F.parse_json("game").alias("value"), F.lit("").alias("field"), F.lit("$").alias("at"))
    kind = F.schema_of_variant("value")
    is_open = kind.startswith("OBJECT") | (kind.startswith("ARRAY") & (F.col("platform") == "lichess"))
    quote = F.when(F.contains("name", F.lit("'")), '"').otherwise("'")
    step = F.coalesce(F.concat(F.lit("["), quote, "name", quote, F.lit("]")), F.format_string("[%d]", "position"))
    name = F.coalesce("name", F.col("position").cast("string"))
    for _ in range(levels):
        inner = spark.tvf.variant_explode_outer(F.col("opened").outer()).toDF("position", "name", "inner")
        rows = rows.withColumn("opened", F.when(is_open, F.col("value"))).lateralJoin(inner).select(
            *keys, F.coalesce("inner", "value").alias("value"),
            F.when(F.col("inner").isNull(), F.col("field")).when(F.col("field") == "", name).otherwise(
                F.concat("field", F.lit("_"), name)).alias("field"),
            F.when(F.col("inner").isNull(), F.col("at")).otherwise(F.concat("at", step)).alias("at"))
    deeper = is_open & ~F.to_json("value").isin("{}", "[]")
    return rows.select(*keys, "field", "at", F.when(~deeper, _json_type(F.col("value"))).alias("json_type"))


def column_type(json_types: set[str]) -> str | None:
    """The column type that holds values of all these JSON types; None if there are only nulls."""
    held = json_types - {"null"}
    if not held:
        return None
    if len(held) == 1 and held & {"integer", "boolean"}:
        return {"integer": "bigint", "boolean": "boolean"}[held.pop()]
    return "double" if held <= {"integer", "decimal"} else "string"


def with_all_fields(games: DataFrame, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """``games`` with one column for each of ``fields``, given as ``{name: (JSON path, type)}``, in place of ``game``."""
    keys = [c for c in games.columns if c != "game"]
    return games.select(*keys, F.parse_json("game").alias("parsed")).select(*keys, *[
        F.try_variant_get("parsed", at, kind).alias(name) for name, (at, kind) in fields.items()])

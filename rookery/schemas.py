"""Declared schemas for the landed payloads and every stored layer.

Payload JSON is never schema-inferred: inference scans the data, differs from
file to file and silently widens types. Every parse in the library uses one of
the schemas below, so a field of the wrong JSON type is detected instead of
coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


S, L, B = T.StringType(), T.LongType(), T.BooleanType()

_SIMPLE_TYPES = {
    "string": S, "boolean": B, "bigint": L, "int": T.IntegerType(), "double": T.DoubleType(),
    "date": T.DateType(), "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def flat_schema(ddl: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` text (simple types only)."""
    fields = []
    for item in ddl.split(","):
        name, dtype = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[dtype]))
    return T.StructType(fields)

# ---------------------------------------------------------------- lichess --

_LICHESS_USER = _struct(("name", S), ("title", S), ("patron", B), ("id", S))
_LICHESS_SIDE = _struct(
    ("user", _LICHESS_USER),
    ("rating", L),
    ("ratingDiff", L),
    ("provisional", B),
    ("aiLevel", L),
)

#: One game of a lichess export (one NDJSON line).
LICHESS_GAME = _struct(
    ("id", S),
    ("rated", B),
    ("variant", S),
    ("speed", S),
    ("perf", S),
    ("createdAt", L),
    ("lastMoveAt", L),
    ("status", S),
    ("winner", S),
    ("players", _struct(("white", _LICHESS_SIDE), ("black", _LICHESS_SIDE))),
    ("opening", _struct(("eco", S), ("name", S), ("ply", L))),
    ("moves", S),
    ("clock", _struct(("initial", L), ("increment", L), ("totalTime", L))),
    ("daysPerTurn", L),
)

#: Columns of the stored raw lichess games, in order.
LICHESS_RAW_COLUMNS = [
    "export_user", "fetched_at", "line_no", "id", "rated", "variant", "speed",
    "createdAt", "lastMoveAt", "status", "winner",
    "players_white_user_name", "players_white_user_id", "players_white_rating",
    "players_white_ratingDiff", "players_white_aiLevel",
    "players_black_user_name", "players_black_user_id", "players_black_rating",
    "players_black_ratingDiff", "players_black_aiLevel",
    "opening_eco", "opening_name", "opening_ply", "moves",
    "clock_initial", "clock_increment", "clock_totalTime",
]

# ------------------------------------------------------------ chessdotcom --

_ARCHIVE_SIDE = _struct(("rating", L), ("result", S), ("@id", S), ("username", S), ("uuid", S))

#: One element of a monthly archive's ``games`` array.
ARCHIVE_GAME = _struct(
    ("url", S),
    ("pgn", S),
    ("time_control", S),
    ("end_time", L),
    ("rated", B),
    ("start_time", L),
    ("fen", S),
    ("time_class", S),
    ("rules", S),
    ("white", _ARCHIVE_SIDE),
    ("black", _ARCHIVE_SIDE),
    ("eco", S),
    ("tournament", S),
    ("match", S),
)

#: ARCHIVE_GAME plus the column that receives an element that does not fit it.
ARCHIVE_GAME_WITH_CORRUPT = T.StructType(
    ARCHIVE_GAME.fields + [T.StructField(CORRUPT_COLUMN, S)]
)

#: The archive envelope: games kept as raw JSON text so one bad element
#: cannot null the whole array.
ARCHIVE_ENVELOPE = _struct(("games", T.ArrayType(S)))

#: A player's archive index.
ARCHIVE_INDEX = _struct(("archives", T.ArrayType(S)))

#: Columns of the stored raw chessdotcom games, in order.
ARCHIVE_RAW_COLUMNS = [
    "player", "year", "month", "archive_url", "fetched_at", "element",
    "url", "pgn", "time_control", "end_time", "rated", "start_time", "fen",
    "time_class", "rules",
    "white_rating", "white_result", "white_@id", "white_username", "white_uuid",
    "black_rating", "black_result", "black_@id", "black_username", "black_uuid",
    "eco", "tournament", "match",
]



def _leaf_types(schema: T.StructType, above: str = "") -> dict[str, T.DataType]:
    """The types of all nested fields by their path, joined with ``_``."""
    types = {}
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            types |= _leaf_types(f.dataType, f"{above}{f.name}_")
        else:
            types[above + f.name] = f.dataType
    return types


_DOWNLOAD = {"export_user": S, "player": S, "year": T.IntegerType(), "month": T.IntegerType(), "archive_url": S,
             "fetched_at": T.TimestampType(), "line_no": T.IntegerType(), "element": T.IntegerType()}

#: Schemas of the stored raw games by platform.
RAW = {platform: _struct(*[(c, (_DOWNLOAD | _leaf_types(game))[c]) for c in columns]) for platform, game, columns in (
    ("lichess", LICHESS_GAME, LICHESS_RAW_COLUMNS), ("chessdotcom", ARCHIVE_GAME, ARCHIVE_RAW_COLUMNS))}

# ---------------------------------------------------------------- staging --

#: Chessdotcom staging, 13 columns.
CHESSDOTCOM_STAGING = flat_schema(
    "game_end_time string, game_end_date string, time_class string, rated boolean, "
    "white_username string, white_rating bigint, black_username string, "
    "black_rating bigint, winner string, termination string, opening string, "
    "moves string, platform string"
)

#: Lichess staging, 12 columns; ratings are double.
LICHESS_STAGING = flat_schema(
    "game_end_time string, game_end_date string, time_class string, "
    "white_username string, white_rating double, black_username string, "
    "black_rating double, winner string, termination string, opening string, "
    "moves string, platform string"
)

#: Staging columns shared by both platforms, in staging order.
STAGING_COLUMNS = [f.name for f in LICHESS_STAGING.fields]

# ------------------------------------------------------------------- star --

FACT = flat_schema(
    "game_id string, year int, game_end_time timestamp_ntz, "
    "game_end_date timestamp_ntz, time_class_id string, white_id string, "
    "white_rating int, black_id string, black_rating int, winner string, "
    "termination string, opening_id string, moves string, platform_id string"
)
FACT_COLUMNS = [f.name for f in FACT.fields]
FACT_PARTITION_COLUMNS = ["year", "time_class_id"]

#: Dimension name -> (name column, fact key columns that reference it).
DIMENSIONS = {
    "player": ("username", ["white_id", "black_id"]),
    "opening": ("opening", ["opening_id"]),
    "time_class": ("time_class", ["time_class_id"]),
    "platform": ("platform", ["platform_id"]),
}


def dimension_schema(name: str) -> T.StructType:
    return _struct(("id", S), (DIMENSIONS[name][0], S))

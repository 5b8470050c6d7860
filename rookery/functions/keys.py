"""Hash keys of the star schema.

Every key is the lower-case hex SHA-1 of the UTF-8 text it stands for, so the
fact table is keyed without looking anything up in a dimension, and a key is
the same in every run and on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(value: Column | str) -> Column:
    """SHA-1 hex of a text value; NULL stays NULL."""
    return F.sha1(_col(value).cast("string"))


def game_key(end_time: Column | str, white: Column | str, black: Column | str) -> Column:
    """SHA-1 hex of the end-time text and both usernames, with no separator.

    ``concat`` (not ``concat_ws``) makes the key NULL when any part is NULL.
    """
    return F.sha1(F.concat(_col(end_time), _col(white), _col(black)))


#: Fact key column -> staging column it hashes.
DIMENSION_KEYS = {
    "white_id": "white_username",
    "black_id": "black_username",
    "opening_id": "opening",
    "time_class_id": "time_class",
    "platform_id": "platform",
}


def dimension_key_columns() -> dict[str, Column]:
    """The five dimension keys of a keyed staging row."""
    return {k: text_key(v) for k, v in DIMENSION_KEYS.items()}

"""PGN field extraction as native Spark expressions.

A PGN game is a block of ``[Tag "value"]`` lines, a blank line, then the
movetext ending in a result token. The three extractors below read the parts
the staging table needs with regular expressions, so they run inside
whole-stage code generation with no Python worker, and each PGN string is
scanned only where needed.

The same expressions are registered as SQL functions by
:func:`register_pgn_functions`, for ad hoc SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A quoted tag value in which a backslash escapes the next character. Possessive
# quantifiers never step back, so long values and long headers need no stack.
_QUOTED = r'"(?:[^"\\]++|\\.)*+'
# The block of tag lines at the start of a PGN.
_HEADER = r'^(?:\s*+\[\w++\s++' + _QUOTED + r'"\])++'
# The result token that ends the movetext.
_RESULT = r"(?:^|\s)(?:1-0|0-1|1/2-1/2|\*)\s*$"


def tag_pattern(tag: str) -> str:
    """Regex whose group 1 is the opening quote and value of ``tag`` on its own line."""
    return r"(?m)^\s*+\[" + tag + r"\s++(" + _QUOTED + r')"\s*+\]'


def pgn_tag(pgn: Column | str, tag: str) -> Column:
    """Value of a PGN tag as written (escapes kept); NULL if the tag is absent."""
    quoted = F.nullif(F.regexp_extract(_col(pgn), tag_pattern(tag), 1), F.lit(""))
    return F.substring(quoted, 2, 2**31 - 1)


def pgn_termination(pgn: Column | str) -> Column:
    """The ``Termination`` tag, such as ``ann won by resignation``."""
    return pgn_tag(pgn, "Termination")


def pgn_opening(pgn: Column | str) -> Column:
    """Opening name from the ``ECOUrl`` tag.

    The last ``/`` segment of the URL with every ``-`` made a space, so
    ``.../openings/Semi-Slav-Defense-4.e4`` gives ``Semi Slav Defense 4.e4``.
    """
    url = pgn_tag(pgn, "ECOUrl")
    return F.nullif(F.translate(F.substring_index(url, "/", -1), "-", " "), F.lit(""))


def pgn_moves(pgn: Column | str) -> Column:
    """The movetext: everything after the tag lines, without the result token.

    Move numbers and ``{...}`` comments stay; runs of whitespace become one
    space. NULL when the PGN has no tag lines or no moves.
    """
    c = _col(pgn)
    body = F.regexp_extract(c, _HEADER + r"([\s\S]*)$", 1)
    no_result = F.regexp_replace(body, _RESULT, "")
    collapsed = F.trim(F.regexp_replace(no_result, r"\s+", " "))
    return F.nullif(collapsed, F.lit(""))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_literal(pattern: str) -> str:
    """A regex as a Spark SQL raw string literal."""
    assert "'" not in pattern
    return "r'" + pattern + "'"


#: SQL bodies of the PGN functions; ``pgn`` is the argument.
PGN_FUNCTION_SQL = {
    "pgn_termination": (
        "substring(nullif(regexp_extract(pgn, " + _sql_literal(tag_pattern("Termination")) + ", 1), ''), 2)"
    ),
    "pgn_opening": (
        "nullif(translate(substring_index(substring(nullif(regexp_extract(pgn, "
        + _sql_literal(tag_pattern("ECOUrl"))
        + ", 1), ''), 2), '/', -1), '-', ' '), '')"
    ),
    "pgn_moves": (
        "nullif(trim(regexp_replace(regexp_replace(regexp_extract(pgn, "
        + _sql_literal(_HEADER + r"([\s\S]*)$")
        + ", 1), "
        + _sql_literal(_RESULT)
        + ", ''), r'\\s+', ' ')), '')"
    ),
}

#: Alternative names under which the same functions are also registered.
PGN_FUNCTION_ALIASES = {
    "get_termination_from_pgn": "pgn_termination",
    "get_eco_from_pgn": "pgn_opening",
    "get_moves_from_pgn": "pgn_moves",
}


def register_pgn_functions(spark: SparkSession) -> list[str]:
    """Register the PGN extractors as temporary SQL functions.

    They are SQL-bodied functions, so a query that calls them is planned
    exactly like one that inlines the expressions: no Python worker.
    Returns the registered names.
    """
    names = []
    for name, body in {**PGN_FUNCTION_SQL,
                       **{a: PGN_FUNCTION_SQL[t] for a, t in PGN_FUNCTION_ALIASES.items()}}.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(pgn STRING) RETURNS STRING RETURN {body}"
        )
        names.append(name)
    return names

"""Composed builds from a landing folder: raw games, staging and the star.

These functions are lazy: they return DataFrames and trigger no job. Jobs
that store tables live in :mod:`rookery.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rookery.operators.chessdotcom import ingest_archives
from rookery.operators.lichess import parse_lichess_lines
from rookery.operators.staging import stage_chessdotcom, stage_lichess
from rookery.operators.star import StarBuild, build_star
from rookery.sources.landing import Landing


def lichess_raw(landing: Landing, distinct_lines: bool = True) -> DataFrame:
    """Raw lichess games, one per distinct landed line."""
    return parse_lichess_lines(landing.lichess_exports, distinct_lines=distinct_lines)


def chessdotcom_raw(landing: Landing) -> DataFrame:
    """Raw chessdotcom games from the latest successful download of each listed archive."""
    return ingest_archives(landing.chessdotcom_index, landing.chessdotcom_archives)


def chessdotcom_staging(landing: Landing) -> DataFrame:
    return stage_chessdotcom(chessdotcom_raw(landing))


def lichess_staging(landing: Landing, distinct_lines: bool = True) -> DataFrame:
    return stage_lichess(lichess_raw(landing, distinct_lines=distinct_lines))


def star_build(landing: Landing, for_fact_only: bool = False) -> StarBuild:
    """The star build over everything landed.

    With ``for_fact_only`` the lichess lines are not deduplicated first: a
    repeated line yields an identical staging row with the same game key,
    which the game dedup removes anyway, so the fact and dimensions are the
    same while one shuffle of all export lines is saved. Row counts of the
    stacked staging (``keyed``) then include repeated landings, so reports
    of staging counts use the default.
    """
    return build_star(
        chessdotcom_staging(landing),
        lichess_staging(landing, distinct_lines=not for_fact_only),
    )

"""The landing zone: payloads as the download step leaves them.

A landing folder holds one Parquet table per payload kind:

``lichess_exports``       one row per line of an export download
``chessdotcom_archives``  one row per download of a monthly game archive
``chessdotcom_index``     one row per download of a player's archive index
``watch_list``            the configured player lists

Tables are read with their declared schemas, so a scan reads only the
columns a job selects and no file footer decides a type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.schemas import flat_schema
from rookery.sources.storage import files_below

LANDING_SCHEMAS = {
    "lichess_exports": flat_schema(
        "source_url string, fetched_at timestamp, line_no int, line string"
    ),
    "chessdotcom_archives": flat_schema(
        "archive_url string, fetched_at timestamp, http_status int, body string"
    ),
    "chessdotcom_index": flat_schema(
        "player string, fetched_at timestamp, body string"
    ),
    "watch_list": flat_schema(
        "username string, platform string, active boolean"
    ),
}


def landing_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table under its declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(landing_path(root, name))


def landed_files(spark: SparkSession, root: str) -> tuple:
    """Path, size and time of every landed payload file, to tell whether anything new has landed."""
    return tuple(f for name in LANDING_SCHEMAS for f in files_below(spark, landing_path(root, name)))


@dataclass(frozen=True)
class Landing:
    """The landed tables of one landing folder, optionally cut at a time.

    ``before`` keeps only downloads fetched strictly before that instant
    (a ``TIMESTAMP`` column expression), which is how an incremental run sees
    the landing zone as it was at an earlier moment.
    """

    lichess_exports: DataFrame
    chessdotcom_archives: DataFrame
    chessdotcom_index: DataFrame
    watch_list: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str, before: Column | None = None) -> "Landing":
        tables = {name: read_landing(spark, root, name) for name in LANDING_SCHEMAS}
        if before is not None:
            for name in ("lichess_exports", "chessdotcom_archives", "chessdotcom_index"):
                tables[name] = tables[name].where(F.col("fetched_at") < before)
        return cls(**tables)

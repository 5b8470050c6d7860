"""The stored layers and where they live below a storage root.

One path map serves every job:

``raw/lichess``              raw lichess games, partitioned by export player and download
``raw/chessdotcom``          raw chessdotcom games, partitioned by player, year and month
``staging/<platform>/games`` staging tables
``dim/<name>``               the four dimensions
``fact/game``                the games fact, partitioned by year and time class key
                             (and game bucket, where it is changed game by game)
``quarantine/<name>``        rows set aside by a build

``root`` is any Hadoop path (local, HDFS, object store).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rookery.context import stored as kept_aside
from rookery.schemas import (
    FACT,
    FACT_COLUMNS,
    FACT_PARTITION_COLUMNS,
    RAW,
    dimension_schema,
)

RAW_PARTITIONS = {
    "lichess": ["export_user", "download"],
    "chessdotcom": ["player", "year", "month"],
}


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    if name in ("raw/lichess", "raw/chessdotcom"):
        return f"{root}/{name}"
    if name in ("lichess", "chessdotcom"):
        return f"{root}/staging/{name}/games"
    if name == "game":
        return f"{root}/fact/game"
    if name in ("player", "opening", "time_class", "platform"):
        return f"{root}/dim/{name}"
    return f"{root}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def files_below(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of every file below ``path``, in order."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hpath, found = jvm.org.apache.hadoop.fs.Path(path), []
    files = hpath.getFileSystem(conf).listFiles(hpath, True)
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


# ----------------------------------------------------------------- raw --

#: Where a raw game stood in its download, and how many games of a folder go to one file.
PLACE_IN_DOWNLOAD = {"lichess": "line_no", "chessdotcom": "element"}
GAMES_A_FILE = 100_000


def dealt_by_folder(df: DataFrame, platform: str) -> DataFrame:
    """Raw games with all of a folder in one task, so that each folder gets one file.

    A folder with very many games is dealt over several tasks by their place in
    the download. Opening a file costs more than writing the few games of most
    folders, so their number must not grow with the number of tasks.
    """
    share = F.floor(F.col(PLACE_IN_DOWNLOAD[platform]) / GAMES_A_FILE)
    return df.repartition(*RAW_PARTITIONS[platform], share)



def write_raw(df: DataFrame, root: str, platform: str) -> None:
    """Store raw games so that storing a download again replaces only its rows.

    Lichess games are partitioned by export player and download (the download
    instant as UTC epoch microseconds, so the folder name never depends on a
    session zone); chessdotcom games by player, year and month. Writes use
    dynamic partition overwrite.
    """
    parts = RAW_PARTITIONS[platform]
    if platform == "lichess":
        df = df.withColumn("download", F.unix_micros("fetched_at"))
    (dealt_by_folder(df, platform)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*parts)
       .parquet(table_path(root, f"raw/{platform}")))


def read_raw(spark: SparkSession, root: str, platform: str) -> DataFrame:
    """Scan a platform's stored raw games, columns in their raw order.

    The schema is declared: a player called 007 stays text, fields that older
    files lack are NULL, and a store without games is an empty table.
    """
    return spark.read.schema(RAW[platform]).parquet(table_path(root, f"raw/{platform}")).select(*[
        F.col(f"`{c}`") for c in RAW[platform].names])


# -------------------------------------------------------------- tables --

def write_table(df: DataFrame, root: str, name: str, mode: str = "append") -> None:
    """Store a staging or dimension table as Parquet."""
    df.write.mode(mode).parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    if name in ("player", "opening", "time_class", "platform"):
        return spark.read.schema(dimension_schema(name)).parquet(table_path(root, name))
    return spark.read.parquet(table_path(root, name))


#: Parts into which a fact that is changed game by game cuts each year and time class.
GAME_BUCKETS = 16
#: The folders of such a fact.
BUCKETED_FOLDERS = [*FACT_PARTITION_COLUMNS, "bucket"]


def game_bucket() -> Column:
    """The part of its year and time class that a game is stored in."""
    return F.pmod(F.xxhash64("game_id"), F.lit(GAME_BUCKETS)).cast("int").alias("bucket")


def write_fact(df: DataFrame, root: str, mode: str = "append", bucketed: bool = False) -> None:
    """Store the fact partitioned by year and time class key.

    ``rebalance`` on the partition columns gives few files per partition
    folder while adaptive execution splits a year/time class that holds a
    large share of all games. A ``bucketed`` fact has a further level of
    folders by a hash of the game id, so that changing a game rewrites a small
    part of its year and time class.
    """
    folders = BUCKETED_FOLDERS if bucketed else FACT_PARTITION_COLUMNS
    rows = df.withColumn("bucket", game_bucket()) if bucketed else df
    rows.hint("rebalance", *folders).write.mode(mode).partitionBy(*folders).parquet(table_path(root, "game"))


def empty_partitions(stored: DataFrame, path: str, partitions: DataFrame) -> None:
    """Leave no rows of ``stored``, a table at ``path``, in the given partition folders.

    A dynamic overwrite replaces only partitions that get rows. ``partitions``
    holds the partition columns, in order, of those that lose all of theirs.
    """
    nothing = stored.drop(*partitions.columns).limit(0)
    # Stored first, since the list may come from files that are replaced here.
    for row in kept_aside(partitions.distinct(), "emptied-partitions").toLocalIterator():
        folders = [f"{name}={_folder_value(value)}" for name, value in row.asDict().items()]
        nothing.write.mode("overwrite").parquet("/".join([path, *folders]))


def _folder_value(value) -> str:
    """A partition value as Spark writes it in a folder name."""
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))


def fact_scan(spark: SparkSession, root: str, bucketed: bool = False) -> DataFrame:
    """The stored fact with its columns in file order, the folders' columns last."""
    data = [f for f in FACT.fields if f.name not in FACT_PARTITION_COLUMNS]
    parts = [f for f in FACT.fields if f.name in FACT_PARTITION_COLUMNS]
    if bucketed:
        parts.append(StructField("bucket", IntegerType()))
    return spark.read.schema(StructType(data + parts)).parquet(table_path(root, "game"))


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """Scan the stored fact; partition columns are recovered from the layout.

    The schema is declared, so ``time_class_id`` (hex text) is never inferred
    as a number, and filters on ``year`` and ``time_class_id`` prune folders.
    """
    return fact_scan(spark, root).select(*FACT_COLUMNS)

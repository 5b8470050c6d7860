"""Merging the small files that repeated loads leave in the stored fact.

Each incremental load appends at least one file to every partition that it
touches, so a table loaded daily soon spends more time opening files than
reading them. Partitions with more files than their size needs are rewritten.

A merge can be stopped at any point. It first writes the rows of the partitions
aside; the table is replaced from there, and the next merge takes up what an
earlier one left unfinished.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.context import delete_folder, stored
from rookery.schemas import FACT, FACT_COLUMNS, FACT_PARTITION_COLUMNS
from rookery.sources.storage import fact_scan, path_exists, table_path

FILE_BYTES = 128 << 20
MERGES = "compaction/merges"
FINISHED = "compaction/finished"


def fact_files(spark: SparkSession, root: str) -> DataFrame:
    """``(year, time_class_id, games, files, bytes)`` of every partition that holds games."""
    return fact_scan(spark, root).select(
        *FACT_PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size").groupBy(
        *FACT_PARTITION_COLUMNS, "file_path", "file_size").agg(F.count("*").alias("n")).groupBy(
        *FACT_PARTITION_COLUMNS).agg(
        F.sum("n").alias("games"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def _same_partition(rows: DataFrame, parts: DataFrame, how: str) -> DataFrame:
    """Join on the partition columns, NULL equal to NULL. ``parts`` has a row for each partition at most."""
    parts = parts.withColumnsRenamed({c: f"of_{c}" for c in FACT_PARTITION_COLUMNS})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in FACT_PARTITION_COLUMNS])
    return rows.join(F.broadcast(parts), same, how)


def _replace(spark: SparkSession, root: str, rows: DataFrame, parts: DataFrame) -> None:
    """Store ``rows`` as the whole content of their partitions, in ``wanted`` files at most for each."""
    spread = _same_partition(rows, parts.select(*FACT_PARTITION_COLUMNS, "wanted"), "inner").withColumn(
        "spread", F.pmod(F.xxhash64("game_id"), F.col("wanted")))
    (spread.repartition(*FACT_PARTITION_COLUMNS, "spread").select(*FACT_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*FACT_PARTITION_COLUMNS).parquet(table_path(root, "game")))


def _finish_earlier(spark: SparkSession, root: str) -> None:
    """Complete merges that were stopped after their rows were safe aside.

    Games that were stored since then stay.
    """
    merges, finished = table_path(root, MERGES), table_path(root, FINISHED)
    if not path_exists(spark, merges):
        return
    parts = spark.read.parquet(merges)
    if path_exists(spark, finished):
        parts = parts.join(spark.read.parquet(finished), "merge", "left_anti")
    for merge in [r.merge for r in parts.select("merge").distinct().collect()]:
        aside = spark.read.schema(FACT).parquet(table_path(root, f"compaction/{merge}"))
        own = parts.where(F.col("merge") == merge)
        since = _same_partition(fact_scan(spark, root), own, "left_semi").join(aside, "game_id", "left_anti")
        _replace(spark, root, stored(aside.unionByName(since.select(*FACT_COLUMNS)), "merged-games"), own)
        _mark(spark, root, merge)


def _mark(spark: SparkSession, root: str, merge: str) -> None:
    spark.range(1).select(F.lit(merge).alias("merge")).write.mode("append").parquet(table_path(root, FINISHED))


def compact_fact(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the fact's files so that no partition has more than ``1 + bytes / file_bytes``.

    Returns ``(year, time_class_id, games, files_before, files_after)``, one
    row per partition with games. Partitions within the bound are not touched,
    so merging again changes nothing. Rows, partitions and types stay the same.
    One writer at a time may change the table.
    """
    _finish_earlier(spark, root)
    before = stored(fact_files(spark, root), "fact-files")
    merge = uuid.uuid4().hex
    # Merged files are up to twice as large as asked for, since merging also shrinks them.
    crowded = before.where(F.col("files") > 1 + F.floor(F.col("bytes") / file_bytes)).select(
        F.lit(merge).alias("merge"), *FACT_PARTITION_COLUMNS,
        (1 + F.floor(F.col("bytes") / (2 * file_bytes))).alias("wanted"))
    if not crowded.isEmpty():
        aside = table_path(root, f"compaction/{merge}")
        _same_partition(fact_scan(spark, root), crowded, "left_semi").select(*FACT_COLUMNS).write.parquet(aside)
        # From here on the merge is finished even if this run stops.
        crowded.write.mode("append").parquet(table_path(root, MERGES))
        _replace(spark, root, spark.read.schema(FACT).parquet(aside), stored(crowded, "crowded-partitions"))
        _mark(spark, root, merge)
        delete_folder(aside)
    after = fact_files(spark, root).select(*FACT_PARTITION_COLUMNS, F.col("files").alias("files_after"))
    return _same_partition(before, after, "inner").select(
        *FACT_PARTITION_COLUMNS, "games", F.col("files").alias("files_before"), "files_after")

"""Where jobs keep intermediate and output tables.

Jobs that must store tables (raw games, the star schema, streaming state)
write below the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor sees them and they survive the loss of any executor. A
session on a single machine may leave the setting out; a folder below its
warehouse then takes its place.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_intermediate: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed.

    Reads ``spark.checkpoint.dir`` from the session; when it is unset on a
    single machine, a folder below ``spark.sql.warehouse.dir`` is registered
    instead. On a cluster that folder could be another disk on every machine,
    so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
        conf = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def delete_folder(path: str) -> None:
    """Remove a folder that this run made, on whatever file system it lies."""
    jvm = SparkContext._jvm
    if jvm is not None:
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(p, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table in the checkpoint folder and read back.

    Later steps start from files that every executor can read, so a lost
    executor costs no recomputation, and the table's size is known, so Spark
    broadcasts it exactly when it is small. The folder goes when the program
    ends.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    if not _intermediate:
        atexit.register(_remove_intermediate)
    _intermediate.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a table held for an iterative job that one task reads.
HELD_ROWS_A_TASK = 100_000


def held_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` held by the executors, the rows of each ``key`` in one task, for a job that joins it again and again.

    Joins by ``key`` then move only the other table. The caller lets it go
    with ``unpersist``.
    """
    return df.repartition(1 + df.count() // HELD_ROWS_A_TASK, key).persist(StorageLevel.MEMORY_AND_DISK)


def _remove_intermediate() -> None:
    while _intermediate:
        delete_folder(_intermediate.pop())


class IterationStore:
    """Materialises the state of an iterative job as Parquet tables.

    Each ``save`` writes a DataFrame below a folder of this run in the shared
    checkpoint folder and returns a fresh scan of it, so the next iteration's
    plan starts from stored files with no history (a checkpointed DataFrame
    keeps its origin plan, which grows with every iteration). Folders of
    earlier iterations are removed once ``keep`` newer ones exist (callers
    that compare with an older iteration keep enough); :meth:`close` removes
    the rest. Only folders this store created are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str, keep: int = 2):
        self.spark = spark
        self.root = new_work_dir(spark, job)
        self.keep = keep
        self._count = 0
        self._written: list[str] = []

    def save(self, df):
        path = f"{self.root}/{self._count:05d}"
        self._count += 1
        df.write.parquet(path)
        self._written.append(path)
        while len(self._written) > self.keep + 1:
            delete_folder(self._written.pop(0))
        return self.spark.read.parquet(path)

    def close(self) -> None:
        """Remove the folders of this run except the last, which results still read."""
        for path in self._written[:-1]:
            delete_folder(path)
        self._written = self._written[-1:]

"""Running Python over the rows of a table in Arrow batches."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def row_mark(docs: DataFrame, key: str, text: str) -> Column:
    """A number that tells rows of ``docs`` apart even where keys are NULL or repeat."""
    return F.xxhash64(docs[key], docs[text], docs[key].isNull())


def without(docs: DataFrame, marks: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_mark` is not in the column ``mark`` of ``marks``."""
    return docs.join(marks, row_mark(docs, key, text) == marks["mark"], "left_anti")


def map_columns(df: DataFrame, fn: Callable[..., Iterator[dict]], schema: str, whole_partition: bool = False,
                ) -> DataFrame:
    """Apply ``fn`` to the columns of each Arrow batch of ``df``.

    ``fn`` gets one list per column and yields dictionaries of equally long
    lists or arrays, one per output column of ``schema``. With
    ``whole_partition`` it is called once for each partition and gets an
    iterator over its batches, each a tuple of such lists.
    """
    out = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (tuple(c.to_pylist() for c in batch.columns) for batch in batches)
        for part in [parts] if whole_partition else parts:
            for columns in fn(part) if whole_partition else fn(*part):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in out], schema=out)

    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))).mapInArrow(run, schema)


def map_rows(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str,
             size: int = 4096) -> DataFrame:
    """Apply ``fn`` to the rows of each partition of ``df``, in order, as one stream.

    ``fn`` takes an iterator over tuples and yields tuples of ``schema``. No
    more than ``size`` rows are held besides those that ``fn`` keeps.
    """
    out = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = fn(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        while part := list(islice(rows, size)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, type=f.type) for values, f in zip(zip(*part), out)], schema=out)

    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))).mapInArrow(run, schema)


def ordered_digest(rows: DataFrame, group: str, order: list[Column | str], value: Column, separator: str,
                   ) -> DataFrame:
    """``(group, sha256)``: the digest of each group's ``value`` texts, joined in ``order``.

    Texts are hashed as they stream by, so that a group of any length takes
    the memory of one row.
    """
    listed = rows.repartition(group).sortWithinPartitions(group, *order).select(group, value)

    def digest(stream: Iterator[tuple]) -> Iterator[tuple]:
        for key, members in groupby(stream, itemgetter(0)):
            sha = hashlib.sha256(next(members)[1].encode("utf-8"))
            for _, text in members:
                sha.update((separator + text).encode("utf-8"))
            yield key, sha.hexdigest()

    return map_rows(listed, digest, f"`{group}` {rows.schema[group].dataType.simpleString()}, sha256 string")

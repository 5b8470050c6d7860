"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDING_TABLES = ["lichess_exports", "chessdotcom_archives", "chessdotcom_index", "watch_list"]


def duckdb_over(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{landing_dir}/{t}.parquet'")
    return con


def _value(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, str):
        v = v.item()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float)):
        f = float(v)
        return str(int(f)) if f.is_integer() else str(round(f, 6))
    return str(v)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df`` with instants written as UTC text, independent of the session zone."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            micros = F.unix_micros(c)
            c = F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
        cols.append(c.alias(f.name))
    pdf = df.select(*cols).toPandas()
    return _sorted([tuple(_value(x) for x in r) for r in pdf.itertuples(index=False)])


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    pdf = con.sql(sql).df()
    return _sorted([tuple(_value(x) for x in r) for r in pdf.itertuples(index=False)])

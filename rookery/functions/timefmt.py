"""Epoch conversions that do not depend on the session time zone.

Game times are stored as UTC wall-clock text and as ``TIMESTAMP_NTZ``. The
functions here only use operations that ignore ``spark.sql.session.timeZone``
(``timestampadd`` on an NTZ value, casts of NTZ to text or date, and the
``year``/``month``/``hour`` extractors), never ``from_unixtime`` or
``date_format``, which shift by the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_from_seconds(seconds: Column | str) -> Column:
    """Epoch seconds as a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def seconds_from_millis(millis: Column | str) -> Column:
    """Whole epoch seconds of epoch milliseconds (fraction dropped)."""
    m = _col(millis)
    return F.floor(m / F.lit(1000)).cast("bigint")


def end_time_text(seconds: Column | str) -> tuple[Column, Column]:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd`` text, UTC, 24-hour clock."""
    ts = utc_from_seconds(seconds)
    return ts.cast("string"), ts.cast("date").cast("string")


def end_time_text_from_millis(millis: Column | str) -> tuple[Column, Column]:
    """As :func:`end_time_text` from epoch milliseconds, dropping the fraction."""
    return end_time_text(seconds_from_millis(millis))


def month_text(ts: Column | str) -> Column:
    """``yyyy-MM`` of a date or NTZ timestamp, independent of the session zone."""
    c = _col(ts)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def utc_instant_from_millis(millis: Column | str) -> Column:
    """Epoch milliseconds as an instant (``TIMESTAMP``), milliseconds kept."""
    return F.timestamp_millis(_col(millis))


def utc_hour_start_from_millis(millis: Column | str) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant, as ``TIMESTAMP``."""
    m = _col(millis)
    return F.timestamp_seconds(F.floor(m / F.lit(3_600_000)) * F.lit(3600))

"""Source identities read from download URLs.

Both sites put the subject of a download in fixed path positions. Splitting on
``/`` (zero-based) gives:

* lichess export ``https://host/api/games/user/<name>``: element 6 is the
  exported player, as typed;
* chessdotcom archive ``https://host/pub/player/<name>/games/<YYYY>/<MM>``:
  elements 5, 7 and 8 are the lower-case player, the year and the month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_part(url: Column | str, index: int) -> Column:
    """Zero-based element ``index`` of the URL split on ``/``; NULL when absent."""
    return F.get(F.split(_col(url), "/"), index)


def lichess_export_user(url: Column | str) -> Column:
    return url_part(url, 6)


def archive_player(url: Column | str) -> Column:
    return url_part(url, 5)


def archive_year(url: Column | str) -> Column:
    return url_part(url, 7).try_cast("int")


def archive_month(url: Column | str) -> Column:
    return url_part(url, 8).try_cast("int")

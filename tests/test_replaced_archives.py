"""Archives downloaded again with corrected, fewer or no games, in streams and in the stored ingest.

All players and games are made up for the tests.
"""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from rookery.plans import jobs
from rookery.sources.storage import read_raw, read_table

URL = "https://api.site.example/pub/player/{}/games/2024/11"
TIME = pa.timestamp("us", "UTC")


def _game(url, white, time_class, rating, opening):
    return {"url": url, "end_time": 1730800000 + int(url), "time_class": time_class, "rated": True,
            "pgn": f'[Event "x"]\n[ECOUrl "https://site.example/openings/{opening}"]\n\n1. e4 e5 1-0',
            "white": {"username": white, "rating": rating, "result": "win"},
            "black": {"username": "bob", "rating": 1400, "result": "resigned"}}


def _archive(player, day, games, status=200):
    return {"archive_url": URL.format(player), "fetched_at": dt.datetime(2024, 12, day, tzinfo=dt.timezone.utc),
            "http_status": status, "body": None if games is None else json.dumps({"games": games})}


DOWNLOADS = [
    [_archive("ann", 1, None, 500)],
    [_archive("ann", 2, [_game("1", "ann", "blitz", 1500, "Old-Name"), _game("2", "ann", "bullet", 1500, "Gone"),
                         _game("4", "ann", None, 1500, "Stays"), _game("5", "ann", None, 1500, "Stays")]),
     _archive("cyd", 2, [_game("3", "cyd", "daily", 1600, "Gone")])],
    [_archive("ann", 3, [_game("1", "ann", "rapid", 1510, "New-Name"), _game("4", "ann", None, 1490, "Stays"),
                         _game("5", "ann", None, 1500, "Stays")])],
    [_archive("cyd", 4, [])],
]


def _land(folder, downloads):
    schema = pa.schema([("archive_url", pa.string()), ("fetched_at", TIME), ("http_status", pa.int32()), ("body", pa.string())])
    os.makedirs(f"{folder}/chessdotcom_archives.parquet", exist_ok=True)
    for i, rows in enumerate(downloads):
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/chessdotcom_archives.parquet/part-{i}.parquet")
    now = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    index = [{"player": p, "fetched_at": now, "body": json.dumps({"archives": [URL.format(p)]})} for p in ("ann", "cyd")]
    pq.write_table(pa.Table.from_pylist(index, pa.schema([("player", pa.string()), ("fetched_at", TIME), ("body", pa.string())])),
                   f"{folder}/chessdotcom_index.parquet")
    # A game between engines has no usernames and thus no key.
    line = {"source_url": "https://site.example/api/games/user/dot", "fetched_at": now, "line_no": 1,
            "line": json.dumps({"id": "aaaaaaaa", "lastMoveAt": 1730800000000, "players": {"white": {}, "black": {}}})}
    pq.write_table(pa.Table.from_pylist([line], pa.schema([
        ("source_url", pa.string()), ("fetched_at", TIME), ("line_no", pa.int32()), ("line", pa.string())])),
        f"{folder}/lichess_exports.parquet")
    pq.write_table(pa.table({"username": ["ann"], "platform": ["chessdotcom"], "active": [True]}), f"{folder}/watch_list.parquet")
    return folder


def test_stored_archive_without_games_is_emptied(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    jobs.chessdotcom_archive_ingest(spark, _land(landing, DOWNLOADS[:2]), out=f"{scratch_dir}/raw")
    assert {r.player for r in read_raw(spark, f"{scratch_dir}/raw", "chessdotcom").collect()} == {"ann", "cyd"}
    again = jobs.chessdotcom_archive_ingest(spark, _land(landing, DOWNLOADS), out=f"{scratch_dir}/raw")
    assert sorted((r.player, r.url) for r in again.collect()) == [("ann", "1"), ("ann", "4"), ("ann", "5")]

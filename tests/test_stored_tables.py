"""How tables are stored: order, merged files, catalog, payload fields, exports, and landings without games.

All payloads written here are made up for the tests.
"""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rookery.operators.flatten import flatten_deep, union_ragged
from rookery.plans import jobs
from rookery.sources import compaction
from rookery.sources.landing import LANDING_SCHEMAS
from rookery.sources.storage import read_fact, read_raw, table_path, write_fact
from tests.compare import spark_rows

DAY = datetime(2024, 12, 1, tzinfo=timezone.utc)


def land(spark, folder, **rows):
    for name, schema in LANDING_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_staging_files_cover_separate_times(spark, data_dir, scratch_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = jobs.run_staging(spark, os.path.join(data_dir, "sf0.01"), scratch_dir, "lichess")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = stored.groupBy("_metadata.file_name").agg(
        F.min("game_end_time").alias("first"), F.max("game_end_time").alias("last")).orderBy("first").collect()
    assert len(files) > 3
    assert all(a["last"] <= b["first"] for a, b in zip(files, files[1:]))


def test_later_reports_parse_no_payload(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    jobs.players_most_wins(spark, folder).count()
    report = jobs.most_popular_openings(spark, folder, top=3)
    plan = report._jdf.queryExecution().toString()
    assert "from_json" not in plan and "TakeOrderedAndProject" in plan
    assert report.collect() == jobs.most_popular_openings(spark, folder).take(3)


def test_merging_files_survives_a_stop(spark, data_dir, scratch_dir, monkeypatch):
    fact = jobs._star(spark, os.path.join(data_dir, "sf0.001")).fact.cache()
    late = fact.orderBy("game_id").limit(5)
    early = fact.join(late, "game_id", "left_anti")
    for part in range(3):
        write_fact(early.where(F.pmod(F.crc32("game_id"), F.lit(3)) == part), scratch_dir)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(compaction, "_replace", stop)
        with pytest.raises(RuntimeError):
            compaction.compact_fact(spark, scratch_dir)
    # The worst moment to stop at: a partition is gone from the table, and new games came in since.
    lost = read_fact(spark, scratch_dir).groupBy("year", "time_class_id").count().orderBy(F.desc("count")).first()
    spark.createDataFrame([], fact.drop("year", "time_class_id").schema).write.mode("overwrite").parquet(
        f"{table_path(scratch_dir, 'game')}/year={lost.year}/time_class_id={lost.time_class_id}")
    write_fact(late, scratch_dir)

    merged = compaction.compact_fact(spark, scratch_dir).collect()
    assert spark_rows(read_fact(spark, scratch_dir)) == spark_rows(fact)
    assert all(r.files_after == 1 for r in merged) and sum(r.games for r in merged) == fact.count()
    files = sorted(read_fact(spark, scratch_dir).inputFiles())
    compaction.compact_fact(spark, scratch_dir)
    assert sorted(read_fact(spark, scratch_dir).inputFiles()) == files


def test_views_read_stored_tables_with_statistics(spark, data_dir):
    names = jobs.register_views(spark, os.path.join(data_dir, "sf0.001"), database="views_test")
    assert {"games", "player", "lichess_raw", "chessdotcom_staging", "watch_list"} <= set(names)
    query = spark.sql("SELECT username, count(*) FROM games JOIN player ON white_id = id WHERE year = 2024 GROUP BY 1")
    plan = query._jdf.queryExecution().toString()
    assert "from_json" not in plan and "PartitionFilters: [isnotnull(year" in plan
    stats = spark.sql("DESCRIBE EXTENDED views_test.games").where("col_name = 'Statistics'").first().data_type
    assert f"{spark.table('games').count()} rows" in stats
    assert spark.sql("DESCRIBE EXTENDED views_test.player id").where("info_name = 'distinct_count'").first().info_value > "0"


def test_new_payload_fields_are_found_and_stored(spark, scratch_dir):
    def line(day, number, **game):
        return "https://lichess.example/api/games/user/a", datetime(2024, day, 3, tzinfo=timezone.utc), number, json.dumps(game)

    deep = {"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": [1, {"i's": None}]}}}}}}}}
    archive = ("https://api.chessarchive.example/pub/player/a/games/2024/11", DAY, 200,
               '{"games": [{"url": "x", "tags": [1, 2], "score": 1.5}, 7, {"url": null, "score": 2}]}')
    folder = land(spark, f"{scratch_dir}/landing", chessdotcom_archives=[archive, archive], lichess_exports=[
        line(10, 1, id="g1", rating=1500), line(11, 1, id="g2", rating=1500.5, berserk=True, **deep), line(11, 2, id="g3")])
    fields = {(r.platform, r.field, r.json_type): r.games
              for r in jobs.payload_field_catalog(spark, folder, scratch_dir).collect()}
    assert fields == {
        ("lichess", "id", "string"): 3, ("lichess", "rating", "integer"): 1, ("lichess", "rating", "decimal"): 1,
        ("lichess", "berserk", "boolean"): 1, ("lichess", "a_b_c_d_e_f_g_h_0", "integer"): 1,
        ("lichess", "a_b_c_d_e_f_g_h_1_i's", "null"): 1, ("chessdotcom", "url", "string"): 1,
        ("chessdotcom", "url", "null"): 1, ("chessdotcom", "tags", "list"): 1,
        ("chessdotcom", "score", "decimal"): 1, ("chessdotcom", "score", "integer"): 1}
    games = {r.id: r for r in jobs.read_payloads(spark, scratch_dir, "lichess").collect()}
    assert (games["g1"].rating, games["g2"].rating, games["g3"].rating) == (1500.0, 1500.5, None)
    assert games["g1"].berserk is None and games["g2"].berserk and games["g2"].a_b_c_d_e_f_g_h_0 == 1


def test_lists_of_any_length_spread_into_columns(spark):
    rows = [(1, [("x", [1, 2, 3]), ("y", [])]), (2, []), (3, None)]
    df = spark.createDataFrame(rows, "id int, items array<struct<name string, at array<int>>>")
    flat = flatten_deep(df)
    assert "items_2_at_2" in flat.columns and "items_3_name" not in flat.columns
    got = {r.id: r for r in flat.collect()}
    assert (got[1].items_0_at_2, got[1].items_1_name, got[1].items_1_at_0, got[2].items_0_name) == (3, "y", None, None)
    assert flatten_deep(df.select("id")).columns == ["id"]


def test_ragged_tables_get_types_that_hold_all_values(spark):
    both = union_ragged(spark.createDataFrame([(1, 2)], "a int, b bigint"),
                        spark.createDataFrame([(0.5, "x", True)], "b double, a string, c boolean"))
    assert both.schema.simpleString() == "struct<a:string,b:double,c:boolean>"
    assert sorted(map(tuple, both.collect()), key=str) == [("1", 2.0, None), ("x", 0.5, True)]


def test_older_raw_files_without_a_field_read_as_one_table(spark, data_dir, scratch_dir):
    raw = jobs.lichess_export_ingest(spark, os.path.join(data_dir, "sf0.001"), scratch_dir)
    newest = raw.select("*", F.unix_micros("fetched_at").alias("download")).orderBy(F.desc("fetched_at")).first()
    path = f"{table_path(scratch_dir, 'raw/lichess')}/export_user={newest.export_user}/download={newest.download}"
    before = raw.count()
    spark.read.parquet(path).drop("opening_ply").write.parquet(f"{scratch_dir}/older")
    spark.read.parquet(f"{scratch_dir}/older").write.mode("overwrite").parquet(path)
    again = read_raw(spark, scratch_dir, "lichess")
    assert again.count() == before and again.columns == raw.columns
    assert again.where(F.col("export_user") == newest.export_user).where(
        F.unix_micros("fetched_at") == newest.download).where("opening_ply is not null").count() == 0

"""Storing jobs: reruns, incremental loads, partition reads and plans."""

import os

from pyspark.sql import functions as F

from rookery.plans import jobs
from rookery.sources.landing import Landing
from rookery.sources.storage import files_below, read_fact, read_raw, read_table, table_path, write_raw
from tests.compare import spark_rows


def _keys(df):
    return sorted(r[0] for r in df.select("game_id").collect())


def test_star_rerun_leaves_tables_unchanged(spark, data_dir, scratch_dir):
    landing = os.path.join(data_dir, "sf0.001")
    first = spark_rows(jobs.star_schema_build(spark, landing, out=scratch_dir))
    dims = {n: spark_rows(read_table(spark, scratch_dir, n)) for n in ("player", "opening", "time_class", "platform")}
    again = spark_rows(jobs.star_schema_build(spark, landing, out=scratch_dir))
    assert first == again
    assert dims == {n: spark_rows(read_table(spark, scratch_dir, n)) for n in dims}


def test_incremental_load_equals_full_build(spark, data_dir, scratch_dir):
    landing = os.path.join(data_dir, "odd")
    full = jobs.star_schema_build(spark, landing, out=os.path.join(scratch_dir, "full"))
    inc_root = os.path.join(scratch_dir, "inc")
    inc = jobs.star_incremental_load(spark, landing, out=inc_root)
    assert _keys(inc) == _keys(full)
    assert inc.groupBy("game_id").count().where("count > 1").count() == 0
    # Repeating the last run adds nothing.
    before = spark_rows(read_fact(spark, inc_root))
    jobs.load_star_increment(spark, Landing.read(spark, landing), inc_root, "run-2")
    assert spark_rows(read_fact(spark, inc_root)) == before
    # Dimensions equal those derived from the stored fact.
    fact = read_fact(spark, inc_root)
    player_ids = {r[0] for r in fact.select(F.explode(F.array("white_id", "black_id"))).distinct().collect()}
    assert {r.id for r in read_table(spark, inc_root, "player").collect()} == player_ids
    loads = read_table(spark, inc_root, "loads")
    assert {r.run_id for r in loads.select("run_id").distinct().collect()} == {"run-1", "run-2"}


def test_partition_read_prunes(spark, data_dir, scratch_dir):
    landing = os.path.join(data_dir, "sf0.001")
    df = jobs.fact_partition_read(spark, landing, out=scratch_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "time_class_id" in plan
    assert df.where((F.col("year") != 2024)).count() == 0


def test_reports_do_not_read_moves(spark, data_dir, scratch_dir):
    landing = os.path.join(data_dir, "sf0.001")
    jobs.star_schema_build(spark, landing, out=scratch_dir)
    from rookery.operators.reports import most_popular_openings
    star = jobs.stored_star(spark, scratch_dir)
    plan = most_popular_openings(star)._jdf.queryExecution().executedPlan().toString()
    assert "moves" not in plan


def test_staging_plan_has_no_python(spark, data_dir):
    plan = jobs.chessdotcom_staging(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lichess_ingest_rerun_replaces_download(spark, data_dir, scratch_dir):
    landing = os.path.join(data_dir, "odd")
    first = spark_rows(jobs.lichess_export_ingest(spark, landing, out=scratch_dir))
    again = spark_rows(jobs.lichess_export_ingest(spark, landing, out=scratch_dir))
    assert first == again


def test_raw_folder_has_one_file_however_many_tasks(spark, scratch_dir):
    games = spark.range(0, 20000, numPartitions=6).selectExpr(
        "concat('p', id % 5) AS player", "2024 AS year", "CAST(id % 3 AS int) AS month", "CAST(id AS int) AS element",
        "sha1(string(id)) AS pgn")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "10k")
    try:
        write_raw(games, scratch_dir, "chessdotcom")
    finally:
        spark.conf.unset(size)
    stored = [f for f, _, _ in files_below(spark, table_path(scratch_dir, "raw/chessdotcom")) if f.endswith(".parquet")]
    assert len(stored) == 15
    assert read_raw(spark, scratch_dir, "chessdotcom").select("element").distinct().count() == 20000

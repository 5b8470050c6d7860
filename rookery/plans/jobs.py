"""Jobs: each reads a landing folder and returns one result DataFrame.

Every function here takes ``(spark, landing_dir)`` and works over all landed
rows. Report jobs are lazy; jobs that store tables (ingest, star build,
incremental load) write below ``out`` (by default a fresh folder under the
session's checkpoint folder, see :mod:`rookery.context`) and return what
they stored, read back from storage.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import replace
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rookery.context import new_work_dir, stored
from rookery.functions.timefmt import end_time_text
from rookery.functions.pgn import pgn_opening, pgn_tag, register_pgn_functions
from rookery.operators import games as gm
from rookery.operators import landing_reports as lr
from rookery.operators import payload_fields as pf
from rookery.operators import players as pl
from rookery.operators import learn
from rookery.operators import reports as rp
from rookery.operators.graph import connected_components, pagerank
from rookery.operators.strength import bradley_terry
from rookery.operators.chessdotcom import (
    archive_elements,
    downloads_in_use,
    expand_archive_index,
    malformed_element_counts,
    quarantined_elements,
    raw_games_from_elements,
)
from rookery.operators.flatten import union_ragged
from rookery.operators.lichess import latest_games_per_player, lichess_profiles, lichess_titles
from rookery.operators.quality import enforce, key_checks, referential_checks
from rookery.operators.star import (
    BuildCounts,
    Star,
    StarBuild,
    build_star,
    dedup_counts,
    dedup_games,
    dimension,
    null_key_rows,
    star_from_kept,
    to_fact,
)
from rookery.operators.staging import order_by_end_time, stage_chessdotcom, stage_lichess
from rookery.plans import build
from rookery.schemas import (
    CHESSDOTCOM_STAGING,
    DIMENSIONS,
    FACT,
    FACT_PARTITION_COLUMNS,
    LICHESS_STAGING,
    RAW,
    dimension_schema,
)
from rookery.sources.catalog import register_table
from rookery.sources.landing import LANDING_SCHEMAS, Landing, landed_files, landing_path
from rookery.sources.storage import (
    empty_partitions,
    path_exists,
    read_fact,
    read_raw,
    read_table,
    table_path,
    write_fact,
    write_raw,
    write_table,
)
from rookery.sources.warehouse import describe_columns, export_tables, exported

log = logging.getLogger(__name__)

PAYLOAD_FIELDS = "payloads/fields"


def _landing(spark: SparkSession, landing_dir: str) -> Landing:
    return Landing.read(spark, landing_dir)


#: The games table that reports of this session read, by landing folder: the landed files it was built from, and it.
_games_of_session: dict[tuple[str, str], tuple[tuple, DataFrame]] = {}


def _kept(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One staging row per game landed, names included.

    They are stored as Parquet by the first report of a session. Later ones
    parse no payload and read only the columns they need, until something new
    lands.
    """
    key, landed = (spark.sparkContext.applicationId, landing_dir), landed_files(spark, landing_dir)
    held = _games_of_session.get(key)
    if held is None or held[0] != landed or not all(path_exists(spark, f) for f in held[1].inputFiles()[:1]):
        games = build.star_build(_landing(spark, landing_dir), for_fact_only=True).kept
        held = _games_of_session[key] = (landed, stored(games, "star-kept"))
    return held[1]


def _star(spark: SparkSession, landing_dir: str) -> Star:
    """The star over everything landed, for reports.

    Production reports read a stored star instead (see :func:`stored_star`).
    """
    return star_from_kept(_kept(spark, landing_dir))


# ------------------------------------------------------------- ingest --

def lichess_export_ingest(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Parse landed lichess lines and store them partitioned by export player and download.

    Storing a download again replaces only that download's partition.
    Returns the stored raw games.
    """
    out = out or new_work_dir(spark, "lichess-ingest")
    write_raw(build.lichess_raw(_landing(spark, landing_dir)), out, "lichess")
    return read_raw(spark, out, "lichess")


def chessdotcom_archive_ingest(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Store the well-formed games of every archive download in use, by player and month.

    Malformed elements are stored apart under ``quarantine/archive_elements``.
    An archive whose latest download holds no games loses those stored
    earlier. Returns the stored raw games.
    """
    out = out or new_work_dir(spark, "chessdotcom-ingest")
    land = _landing(spark, landing_dir)
    used = downloads_in_use(land.chessdotcom_archives, expand_archive_index(land.chessdotcom_index))
    elements = archive_elements(used).persist(StorageLevel.MEMORY_AND_DISK)
    earlier = path_exists(spark, table_path(out, "raw/chessdotcom"))
    try:
        games = raw_games_from_elements(elements)
        write_raw(games, out, "chessdotcom")
        if earlier:
            held = read_raw(spark, out, "chessdotcom")
            emptied = held.select("player", "year", "month", "archive_url").distinct().join(
                used.select("archive_url"), "archive_url", "left_semi").join(
                games.select("archive_url").distinct(), "archive_url", "left_anti")
            empty_partitions(held, table_path(out, "raw/chessdotcom"), emptied.select("player", "year", "month"))
        write_table(quarantined_elements(elements), out, "quarantine/archive_elements", mode="overwrite")
    finally:
        elements.unpersist()
    return read_raw(spark, out, "chessdotcom")


def payload_field_catalog(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Store games with every field their payloads carry, and list the fields.

    What was fetched in a month is stored together, with a column for each
    field that occurs in it; :func:`read_payloads` reads all months as one
    table. Returns one row per site, field and JSON type: ``(platform, field,
    json_type, games, first_fetched_at, last_fetched_at)``.
    """
    out = out or new_work_dir(spark, "payloads")
    month = F.substring(end_time_text(F.unix_seconds("fetched_at"))[1], 1, 7)
    games = stored(pf.payload_games(_landing(spark, landing_dir)).withColumn("month", month), "payload-games")
    levels, deeper = pf.LEVELS, True
    while deeper:
        write_table(pf.field_values(games, levels).groupBy("platform", "month", "field", "at", "json_type").agg(
            F.count("*").alias("games"), F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at")), out, PAYLOAD_FIELDS, mode="overwrite")
        fields = read_table(spark, out, PAYLOAD_FIELDS)
        levels, deeper = 2 * levels, not fields.where("json_type IS NULL").isEmpty()

    # A payload has some dozens of fields, and a site has one store a month.
    stores: dict[tuple[str, str], dict[str, tuple[str, set]]] = {}
    for r in fields.orderBy("at").collect():
        stores.setdefault((r.platform, r.month), {}).setdefault(r.field, (r.at, set()))[1].add(r.json_type)
    for (platform, of), held in stores.items():
        columns = {name: (at, pf.column_type(kinds)) for name, (at, kinds) in held.items() if pf.column_type(kinds)}
        write_table(pf.with_all_fields(games.where((F.col("platform") == platform) & (F.col("month") == of)), columns),
                    out, f"payloads/{platform}/{of}", mode="overwrite")
    return fields.groupBy("platform", "field", "json_type").agg(
        F.sum("games").alias("games"), F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"))


def read_payloads(spark: SparkSession, out: str, platform: str) -> DataFrame:
    """A site's games with all fields that any month stored below ``out`` has; absent fields are NULL."""
    months = read_table(spark, out, PAYLOAD_FIELDS).where(F.col("platform") == platform).select("month").distinct()
    return union_ragged(*[read_table(spark, out, f"payloads/{platform}/{r.month}")
                          for r in months.orderBy("month").collect()])


def archive_index_expansion(spark: SparkSession, landing_dir: str) -> DataFrame:
    return expand_archive_index(_landing(spark, landing_dir).chessdotcom_index)


def archive_malformed_elements(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _landing(spark, landing_dir)
    return malformed_element_counts(land.chessdotcom_index, land.chessdotcom_archives)


def archive_download_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _landing(spark, landing_dir)
    return lr.archive_download_coverage(
        expand_archive_index(land.chessdotcom_index), land.chessdotcom_index, land.chessdotcom_archives
    )


def archive_month_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    return lr.archive_month_gaps(expand_archive_index(_landing(spark, landing_dir).chessdotcom_index))


def latest_games(spark: SparkSession, landing_dir: str, n: int = 50) -> DataFrame:
    """Each export player's ``n`` most recent distinct games."""
    raw = build.lichess_raw(_landing(spark, landing_dir), distinct_lines=False)
    return latest_games_per_player(raw, n)


def watch_list_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _landing(spark, landing_dir)
    return lr.watch_list_coverage(
        land.watch_list, build.lichess_raw(land, distinct_lines=False), build.chessdotcom_raw(land)
    )


def rated_share_by_time_class(spark: SparkSession, landing_dir: str) -> DataFrame:
    return lr.rated_share_by_time_class(build.chessdotcom_raw(_landing(spark, landing_dir)))


def duplicate_games_across_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    return lr.duplicate_games_across_exports(
        build.lichess_raw(_landing(spark, landing_dir), distinct_lines=False)
    )


def late_game_arrivals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return lr.late_game_arrivals(build.lichess_raw(_landing(spark, landing_dir), distinct_lines=False))


def titled_player_games(spark: SparkSession, landing_dir: str) -> DataFrame:
    return lr.titled_player_games(lichess_titles(_landing(spark, landing_dir).lichess_exports))


def lichess_rating_change_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    return lr.lichess_rating_change_by_month(
        build.lichess_raw(_landing(spark, landing_dir), distinct_lines=False)
    )


def time_control_popularity(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _landing(spark, landing_dir)
    return lr.time_control_popularity(build.lichess_raw(land, distinct_lines=False),
                                      build.chessdotcom_raw(land))


def variant_popularity(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _landing(spark, landing_dir)
    return lr.variant_popularity(build.lichess_raw(land, distinct_lines=False),
                                 build.chessdotcom_raw(land))


# ------------------------------------------------------------ staging --

def chessdotcom_staging(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Store the chessdotcom staging table and return it."""
    return run_staging(spark, landing_dir, out or new_work_dir(spark, "staging"), "chessdotcom")


def lichess_staging(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Store the lichess staging table and return it."""
    return run_staging(spark, landing_dir, out or new_work_dir(spark, "staging"), "lichess")


def staging_tables_store(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Store both staging tables; returns how many games each holds and when they ended."""
    out = out or new_work_dir(spark, "staging")
    held = [run_staging(spark, landing_dir, out, platform).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("game_end_time").alias("first_game_end_time"),
        F.max("game_end_time").alias("last_game_end_time")).select(F.lit(platform).alias("platform"), "*")
        for platform in ("chessdotcom", "lichess")]
    return held[0].union(held[1])


def run_staging(spark: SparkSession, landing_dir: str, out: str, platform: str) -> DataFrame:
    """Raw to staging for one platform, stored under ``staging/<platform>/games`` in order of end time."""
    land = _landing(spark, landing_dir)
    staged = build.chessdotcom_staging(land) if platform == "chessdotcom" else build.lichess_staging(land)
    # Sorting looks at the rows twice: once to find time ranges of equal size, once to deal the rows out.
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(order_by_end_time(staged), out, platform, mode="overwrite")
    finally:
        staged.unpersist()
    return read_table(spark, out, platform)


# --------------------------------------------------------------- star --

def null_game_key_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    return build.star_build(_landing(spark, landing_dir)).quarantine


def dedup_counts_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    b = build.star_build(_landing(spark, landing_dir))
    return dedup_counts(b.keyed, b.kept)


def game_key_quality_checks(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Both game-key checks on games deduplicated before NULL keys are removed.

    The two rows are stored and returned. Pass them to
    :func:`rookery.operators.quality.enforce` to stop a job on a failed check.
    """
    out = out or new_work_dir(spark, "checks")
    b = build.star_build(_landing(spark, landing_dir), for_fact_only=True)
    write_table(key_checks(dedup_games(b.keyed)), out, "reports/game_key_checks", mode="overwrite")
    return read_table(spark, out, "reports/game_key_checks")


def archive_fetch_queue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The monthly archives that the next download must fetch, and why."""
    land = _landing(spark, landing_dir)
    return lr.archive_fetch_queue(land.watch_list, expand_archive_index(land.chessdotcom_index),
                                  land.chessdotcom_archives)


def store_star(keyed: DataFrame, out: str) -> None:
    """Check the games in stacked, keyed staging rows and replace the star tables below ``out``.

    The keyed rows and the kept ones are held while the checks and the writes
    use them. Both key checks run before anything is written; a failure raises
    :class:`rookery.operators.quality.DataQualityError`. Rows without a key go
    to the quarantine. The counts of the build are taken during the writes.
    """
    spark, counts = keyed.sparkSession, BuildCounts()
    keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    kept = StarBuild(keyed).kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        enforce(key_checks(kept))
        write_table(null_key_rows(counts.staging(keyed)), out, "quarantine/null_game_key", mode="overwrite")
        star = star_from_kept(kept)
        for name in DIMENSIONS:
            write_table(star.dimension(name), out, name, mode="overwrite")
        write_fact(counts.facts(star.fact), out, mode="overwrite")
        write_table(counts.table(spark), out, "reports/build_counts", mode="overwrite")
        log.info("star build counts: %s", read_table(spark, out, "reports/build_counts").first())
    finally:
        kept.unpersist()
        keyed.unpersist()


def star_schema_build(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Build, check and store the star schema; returns the stored fact.

    Tables are replaced as a whole, so a rerun over the same input stores the
    same tables.
    """
    out = out or new_work_dir(spark, "star")
    store_star(build.star_build(_landing(spark, landing_dir)).keyed, out)
    return read_fact(spark, out)


def stored_star(spark: SparkSession, out: str) -> Star:
    """The star tables stored below ``out``."""
    return Star(fact=read_fact(spark, out),
                **{name: read_table(spark, out, name) for name in DIMENSIONS})


def fact_partition_read(
    spark: SparkSession, landing_dir: str, year: int = 2024, time_class: str = "blitz",
    out: str | None = None,
) -> DataFrame:
    """Build and store the star, then read one year and time class back.

    The filter is on the two partition columns with literal values, so the
    scan lists and reads only the matching folders.
    """
    out = out or new_work_dir(spark, "star")
    star_schema_build(spark, landing_dir, out)
    key = hashlib.sha1(time_class.encode("utf-8")).hexdigest()
    return read_fact(spark, out).where((F.col("year") == year) & (F.col("time_class_id") == key))


INCREMENTAL_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def load_star_increment(
    spark: SparkSession, landing: Landing, out: str, run_id: str
) -> None:
    """Add games not yet stored below ``out`` from one view of the landing zone.

    Only downloads that no earlier run has loaded are parsed: the games of the
    others are stored already.

    Order makes the run safe to repeat or restart: dimension rows first (only
    ids not yet stored, NULL matching NULL), then fact rows whose game id is
    not yet stored, then the record of the downloads this run saw. A rerun
    finds everything already stored and adds nothing; a run stopped part-way
    adds exactly what is missing. Both key checks are enforced afterwards on
    the stored years that the run could change.
    """
    found = build.star_build(_not_loaded(spark, landing, out), for_fact_only=True).kept.withColumn(
        "year", F.year(F.col("game_end_date").try_cast("date"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A game's year is part of its key, so only the years that new games fall into are read and checked.
        years = F.col("year").isin([r.year for r in found.select("year").distinct().collect()])
        new = found.drop("year")
        if path_exists(spark, table_path(out, "game")):
            held = read_fact(spark, out).where(years).select("game_id")
            # Stored, since the fact is about to change.
            new = stored(new.join(held, "game_id", "left_anti"), "new-games")
        for name in DIMENSIONS:
            cand = dimension(new, name)
            if path_exists(spark, table_path(out, name)):
                ids = read_table(spark, out, name).select(F.col("id").alias("_sid"))
                cand = cand.join(ids, cand["id"].eqNullSafe(ids["_sid"]), "left_anti")
            write_table(cand, out, name, mode="append")
        write_fact(to_fact(new), out, mode="append")
    finally:
        found.unpersist()
    _record_downloads(spark, landing, out, run_id)
    enforce(key_checks(read_fact(spark, out).where(years)))


def _not_loaded(spark: SparkSession, landing: Landing, out: str) -> Landing:
    """The landed payloads without the downloads that runs recorded below ``out``."""
    if not path_exists(spark, table_path(out, "loads")):
        return landing

    def new(rows: DataFrame, source: str, url: str) -> DataFrame:
        loaded = read_table(spark, out, "loads").where(F.col("source") == source)
        return rows.join(loaded.select(F.col("url").alias(url), "fetched_at").distinct(), [url, "fetched_at"], "left_anti")

    # The latest download is chosen before loaded ones go, or an older one would take its place.
    used = downloads_in_use(landing.chessdotcom_archives, expand_archive_index(landing.chessdotcom_index))
    return replace(landing, lichess_exports=new(landing.lichess_exports, "lichess_exports", "source_url"),
                   chessdotcom_archives=new(used, "chessdotcom_archives", "archive_url"))


def _record_downloads(spark: SparkSession, landing: Landing, out: str, run_id: str) -> None:
    seen = landing.lichess_exports.select(
        F.lit("lichess_exports").alias("source"), F.col("source_url").alias("url"), "fetched_at"
    ).unionByName(
        downloads_in_use(landing.chessdotcom_archives, expand_archive_index(landing.chessdotcom_index))
        .select(F.lit("chessdotcom_archives").alias("source"), F.col("archive_url").alias("url"), "fetched_at")
    ).unionByName(
        landing.chessdotcom_index.select(
            F.lit("chessdotcom_index").alias("source"), F.col("player").alias("url"), "fetched_at")
    ).distinct().withColumn("run_id", F.lit(run_id))
    path = table_path(out, "loads")
    if path_exists(spark, path):
        seen = seen.join(read_table(spark, out, "loads"), ["run_id", "source", "url", "fetched_at"], "left_anti")
    write_table(seen.select("run_id", "source", "url", "fetched_at"), out, "loads", mode="append")


def star_incremental_load(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Two incremental runs: downloads before 2025-01-01 UTC, then everything.

    Returns the stored fact after the second run.
    """
    out = out or new_work_dir(spark, "star-incremental")
    cutoff = F.timestamp_seconds(F.lit(int(INCREMENTAL_CUTOFF.timestamp())))
    load_star_increment(spark, Landing.read(spark, landing_dir, before=cutoff), out, "run-1")
    load_star_increment(spark, Landing.read(spark, landing_dir), out, "run-2")
    return read_fact(spark, out)


def star_referential_checks(spark: SparkSession, landing_dir: str) -> DataFrame:
    return referential_checks(_star(spark, landing_dir))


def store_all_layers(spark: SparkSession, landing_dir: str, out: str) -> None:
    """Store raw games, staging and the star below ``out``, each layer from the one before."""
    lichess_export_ingest(spark, landing_dir, out)
    chessdotcom_archive_ingest(spark, landing_dir, out)
    for platform, stage in (("lichess", stage_lichess), ("chessdotcom", stage_chessdotcom)):
        write_table(order_by_end_time(stage(read_raw(spark, out, platform))), out, platform, mode="overwrite")
    staged = [read_table(spark, out, platform) for platform in ("chessdotcom", "lichess")]
    store_star(build_star(*staged).keyed, out)


def register_views(spark: SparkSession, landing_dir: str, out: str | None = None, database: str = "rookery") -> list[str]:
    """Expose landed, raw, staging and star tables and the PGN functions to SQL.

    Everything is stored below ``out`` first and registered in ``database``
    with statistics; a temporary view gives each table its plain name.
    """
    out = out or new_work_dir(spark, "sql")
    store_all_layers(spark, landing_dir, out)
    tables = {
        **{name: (landing_path(landing_dir, name), schema, ()) for name, schema in LANDING_SCHEMAS.items()},
        "lichess_raw": (table_path(out, "raw/lichess"), StructType([*RAW["lichess"], StructField("download", LongType())]),
                        ("export_user", "download")),
        "chessdotcom_raw": (table_path(out, "raw/chessdotcom"), RAW["chessdotcom"], ("player", "year", "month")),
        "lichess_staging": (table_path(out, "lichess"), LICHESS_STAGING, ()),
        "chessdotcom_staging": (table_path(out, "chessdotcom"), CHESSDOTCOM_STAGING, ()),
        "games": (table_path(out, "game"), FACT, tuple(FACT_PARTITION_COLUMNS)),
        **{name: (table_path(out, name), dimension_schema(name), ()) for name in DIMENSIONS},
    }
    for name, (path, schema, partitions) in tables.items():
        register_table(spark, database, name, path, schema, partitions)
        spark.table(f"{database}.{name}").select(*[F.col(f"`{c}`") for c in schema.names]).createOrReplaceTempView(name)
    return list(tables) + register_pgn_functions(spark)


def sql_views_registration(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Register every view and PGN function, then query each of them by name in SQL.

    Returns ``(name, kind, rows)``: the row count of every view, and for each
    PGN function the number of raw chessdotcom PGNs it extracts a value from.
    """
    names = register_views(spark, landing_dir)
    functions = [name for name in names if name.startswith(("pgn_", "get_"))]
    parts = [f"SELECT '{name}' AS name, 'view' AS kind, count(*) AS rows FROM {name}"
             for name in names if name not in functions and name != "chessdotcom_raw"]
    # Raw games lie in very many files, so everything that is asked of them is counted in one scan.
    counts = {"chessdotcom_raw": ("view", "*"), **{name: ("function", f"{name}(pgn)") for name in functions}}
    listed = ", ".join(f"'{name}', '{kind}', `{name}`" for name, (kind, _) in counts.items())
    counted = ", ".join(f"count({what}) AS `{name}`" for name, (_, what) in counts.items())
    parts.append(f"SELECT stack({len(counts)}, {listed}) AS (name, kind, rows) FROM (SELECT {counted} FROM chessdotcom_raw)")
    return spark.sql(" UNION ALL ".join(parts))


# -------------------------------------------------------- whole games --

def game_moves_table(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Store every game's moves, one row per ply with the player's clock, and return them."""
    out = out or new_work_dir(spark, "moves")
    write_table(gm.game_moves(_kept(spark, landing_dir)), out, "moves", mode="overwrite")
    return read_table(spark, out, "moves")


def opening_explorer_tree(spark: SparkSession, landing_dir: str, min_games: int = 10) -> DataFrame:
    """Every line of play that at least ``min_games`` games begin with, and their results."""
    return gm.opening_explorer(_kept(spark, landing_dir), min_games)


def player_sessions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each player's sittings, with results and rating change."""
    return gm.player_sessions(gm.typed_games(_kept(spark, landing_dir)))


def player_dimension_extended(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Store the players with titles and lifetime figures, and return them."""
    out = out or new_work_dir(spark, "players")
    profiles = lichess_profiles(_landing(spark, landing_dir).lichess_exports)
    write_table(pl.extended_players(_star(spark, landing_dir), profiles), out, "dim/player_extended", mode="overwrite")
    return read_table(spark, out, "dim/player_extended")


def warehouse_export(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Store the star, export its tables for a data warehouse, and describe every exported column."""
    out = out or new_work_dir(spark, "warehouse")
    star_schema_build(spark, landing_dir, out)
    star = stored_star(spark, out)
    tables = {"games": star.fact, **{name: star.dimension(name) for name in DIMENSIONS}}
    export_tables(tables, out)
    return describe_columns({name: exported(spark, out, name) for name in tables})


def opening_dimension_extended(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Store the openings with ECO codes and a name that both sites share, and return them."""
    out = out or new_work_dir(spark, "openings")
    land = _landing(spark, landing_dir)
    coded = build.lichess_raw(land, distinct_lines=False).select(
        F.col("opening_name").alias("opening"), F.col("opening_eco").alias("eco"), F.col("id").alias("game"),
    ).union(build.chessdotcom_raw(land).select(pgn_opening("pgn"), pgn_tag("pgn", "ECO"), "url"))
    openings = gm.extended_openings(_star(spark, landing_dir).opening, coded)
    write_table(openings, out, "dim/opening_extended", mode="overwrite")
    return read_table(spark, out, "dim/opening_extended")


def game_bank_pgn_export(spark: SparkSession, landing_dir: str, out: str | None = None) -> DataFrame:
    """Write all games as PGN text files below ``out`` and return the text of each.

    The files lie under ``export/pgn``, an empty line between games.
    """
    out = out or new_work_dir(spark, "pgn")
    texts = stored(gm.pgn_text(gm.typed_games(_kept(spark, landing_dir))), "pgn-texts")
    texts.select("pgn").write.mode("overwrite").text(table_path(out, "export/pgn"))
    return texts


# ------------------------------------------------------------ reports --

def most_popular_openings(spark: SparkSession, landing_dir: str, top: int | None = None) -> DataFrame:
    """Games per opening, most played first: all openings, or the ``top`` ones."""
    return rp.top_k(rp.most_popular_openings(_star(spark, landing_dir)), top)


def players_most_wins(spark: SparkSession, landing_dir: str, top: int | None = None) -> DataFrame:
    """Wins and games of players seen in both colours, most wins as white first: all players, or the ``top`` ones."""
    return rp.top_k(pl.players_most_wins(_star(spark, landing_dir)), top)


def star_cardinalities(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.star_cardinalities(_star(spark, landing_dir))


def games_by_year_time_class_platform(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.games_by_year_time_class_platform(_star(spark, landing_dir))


def player_color_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pl.color_stats(_star(spark, landing_dir))


def games_per_day_by_platform(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.games_per_day_by_platform(_star(spark, landing_dir))


def games_per_month_by_time_class(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.games_per_month_by_time_class(_star(spark, landing_dir))


def opening_results_by_color(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.opening_results_by_color(_star(spark, landing_dir))


def opening_popularity_by_year(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.opening_popularity_by_year(_star(spark, landing_dir))


def opening_popularity_by_rating_band(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.opening_popularity_by_rating_band(_star(spark, landing_dir))


def termination_breakdown(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.termination_breakdown(_star(spark, landing_dir))


def games_by_hour_of_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.games_by_hour_of_day(_star(spark, landing_dir))


def first_move_popularity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.first_move_popularity(_star(spark, landing_dir))


def game_length_distribution(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.game_length_distribution(_star(spark, landing_dir))


def rating_diff_outcome_curve(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.rating_diff_outcome_curve(_star(spark, landing_dir))


def rating_upsets(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.rating_upsets(_star(spark, landing_dir))


def player_game_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pl.player_game_summary(_star(spark, landing_dir))


def player_daily_rating(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pl.player_daily_rating(_star(spark, landing_dir))


def player_monthly_activity(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pl.player_monthly_activity(_star(spark, landing_dir))


def monthly_leaderboards(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pl.monthly_leaderboards(_star(spark, landing_dir))


def head_to_head_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pl.head_to_head_records(_star(spark, landing_dir))


def longest_win_streaks(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pl.longest_win_streaks(_star(spark, landing_dir))


def cross_platform_usernames(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pl.cross_platform_usernames(_star(spark, landing_dir))


def player_opening_repertoire(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pl.player_opening_repertoire(_star(spark, landing_dir))


def player_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pl.player_cohort_retention(_star(spark, landing_dir))


def approx_distinct_players_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.approx_distinct_players_by_month(_star(spark, landing_dir))


def approx_rating_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.approx_rating_quantiles(_star(spark, landing_dir))


def approx_top_openings(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rp.approx_top_openings(_star(spark, landing_dir))


# ------------------------------------------------------- graph, models --

def player_pagerank(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pagerank(_star(spark, landing_dir))


def opponent_graph_components(spark: SparkSession, landing_dir: str) -> DataFrame:
    return connected_components(_star(spark, landing_dir))


def bradley_terry_strengths(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bradley_terry(_star(spark, landing_dir))


def outcome_classifier(spark: SparkSession, landing_dir: str) -> DataFrame:
    return learn.outcome_classifier(_star(spark, landing_dir))


def player_style_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    return learn.player_style_clusters(_star(spark, landing_dir))

"""The games star schema: one fact row per game key plus four dimensions.

Both staging tables are stacked, each game is keyed by the SHA-1 of its end
time and both usernames, games that cannot be keyed are quarantined, and one
row per key survives a deterministic dedup. Dimension keys are hashes of their
names, so the fact is built without a single dimension lookup and every
dimension is derived from the surviving rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions.keys import dimension_key_columns, game_key
from rookery.schemas import DIMENSIONS, FACT, STAGING_COLUMNS


def conform_staging(staging: DataFrame) -> DataFrame:
    """Drop ``rated`` so both platforms share the same 12 columns."""
    return staging.drop("rated")


def union_platforms(*staging: DataFrame) -> DataFrame:
    """Stack staging tables by column name; bigint and double ratings widen to double."""
    frames = [conform_staging(s).select(*STAGING_COLUMNS) for s in staging]
    return reduce(lambda a, b: a.unionByName(b), frames)


def with_game_key(games: DataFrame) -> DataFrame:
    """Add ``game_id``: NULL when end time or either username is missing."""
    return games.withColumn(
        "game_id", game_key("game_end_time", "white_username", "black_username")
    )


def null_key_rows(keyed: DataFrame, key: str = "game_id") -> DataFrame:
    """Rows that cannot be keyed, with the staging columns only."""
    return keyed.where(F.col(key).isNull()).select(*STAGING_COLUMNS)


def dedup_games(keyed: DataFrame, key: str = "game_id") -> DataFrame:
    """Keep one row per key, the first by the staging columns ascending, NULLs last.

    All NULL keys form one group. The choice is total, so the survivor is the
    same under any partitioning or retry. ``row_number() = 1`` is planned with
    a group limit inside each map task before the shuffle on the key, so
    repeated copies are mostly dropped before they are sent.
    """
    order = [F.col(c).asc_nulls_last() for c in STAGING_COLUMNS]
    w = Window.partitionBy(key).orderBy(*order)
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_dimension_keys(kept: DataFrame) -> DataFrame:
    """Add the five dimension keys, each the SHA-1 of its name."""
    return kept.withColumns(dimension_key_columns())


def cast_game_types(df: DataFrame) -> DataFrame:
    """Year and ratings to int, end time and date to ``TIMESTAMP_NTZ``.

    ``try_cast`` turns values that do not fit (a NaN rating) into NULL instead
    of failing the job; ratings keep their integer part.
    """
    return df.withColumns({
        "year": F.year(F.col("game_end_date").try_cast("date")).cast("int"),
        "game_end_time": F.col("game_end_time").try_cast("timestamp_ntz"),
        "game_end_date": F.col("game_end_date").try_cast("date").cast("timestamp_ntz"),
        "white_rating": F.col("white_rating").try_cast("int"),
        "black_rating": F.col("black_rating").try_cast("int"),
    })


def project_fact(df: DataFrame) -> DataFrame:
    """The 14 fact columns, in order."""
    return df.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in FACT.fields])


def to_fact(kept: DataFrame) -> DataFrame:
    """Fact rows from kept keyed staging rows."""
    return project_fact(cast_game_types(with_dimension_keys(kept)))


def stack_players(kept: DataFrame) -> DataFrame:
    """``(id, username)`` for the white and the black side of every row, in one scan."""
    keyed = with_dimension_keys(kept)
    return keyed.select(F.inline(F.array(
        F.struct(F.col("white_id").alias("id"), F.col("white_username").alias("username")),
        F.struct(F.col("black_id").alias("id"), F.col("black_username").alias("username")),
    )))


def dimension(kept: DataFrame, name: str) -> DataFrame:
    """One dimension ``(id, <name>)`` derived from kept rows; NULL gives one (NULL, NULL)."""
    if name == "player":
        return stack_players(kept).distinct()
    col = DIMENSIONS[name][0]
    keyed = with_dimension_keys(kept)
    return keyed.select(F.col(f"{name}_id").alias("id"), F.col(col)).distinct()


@dataclass
class Star:
    """A fact table and its four dimensions."""

    fact: DataFrame
    player: DataFrame
    opening: DataFrame
    time_class: DataFrame
    platform: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "game": self.fact,
            "player": self.player,
            "opening": self.opening,
            "time_class": self.time_class,
            "platform": self.platform,
        }

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, name)


@dataclass
class StarBuild:
    """Everything one star build derives, all lazy and planned only when asked for.

    ``keyed`` is the stacked staging with ``game_id``; ``quarantine`` the rows
    without a key; ``kept`` one keyed staging row per game (names kept, so
    dimensions can be derived); ``star`` the fact and dimensions.
    """

    keyed: DataFrame

    @cached_property
    def quarantine(self) -> DataFrame:
        return null_key_rows(self.keyed)

    @cached_property
    def kept(self) -> DataFrame:
        return dedup_games(self.keyed.where(F.col("game_id").isNotNull()))

    @cached_property
    def star(self) -> Star:
        return star_from_kept(self.kept)


def star_from_kept(kept: DataFrame) -> Star:
    return Star(
        fact=to_fact(kept),
        player=dimension(kept, "player"),
        opening=dimension(kept, "opening"),
        time_class=dimension(kept, "time_class"),
        platform=dimension(kept, "platform"),
    )


def build_star(*staging: DataFrame) -> StarBuild:
    """Stack, key, quarantine and dedup staging tables into a star schema."""
    return StarBuild(with_game_key(union_platforms(*staging)))


def _staged_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("staging_rows"),
        F.count_if(F.col("platform") == "chessdotcom").alias("chessdotcom_staging_rows"),
        F.count_if(F.col("platform") == "lichess").alias("lichess_staging_rows"),
        F.count_if(F.col("game_id").isNull()).alias("null_key_rows"),
    ]


def dedup_counts(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """Staging, quarantined, fact and removed-duplicate row counts, one row.

    Two aggregations (staging side and fact side) joined on a constant key of
    one row each.
    """
    staged = keyed.agg(*_staged_counts()).withColumn("_one", F.lit(1))
    facts = kept.agg(F.count(F.lit(1)).alias("fact_rows")).withColumn("_one", F.lit(1))
    out = staged.join(facts, "_one").drop("_one")
    return out.withColumn(
        "duplicates_removed",
        F.col("staging_rows") - F.col("null_key_rows") - F.col("fact_rows"),
    )


class BuildCounts:
    """The counts of :func:`dedup_counts`, taken while the tables are written.

    Pass the keyed staging rows through :meth:`staging` and the fact rows
    through :meth:`facts` on their way to storage; :meth:`table` then holds the
    counts without another look at the rows.
    """

    def __init__(self):
        self._observed: list[tuple[Observation, DataFrame, list[str]]] = []

    def _observe(self, rows: DataFrame, *counts: Column) -> DataFrame:
        observation = Observation()
        observed = rows.observe(observation, *counts)
        self._observed.append((observation, rows, rows.agg(*counts).columns))
        return observed

    def staging(self, keyed: DataFrame) -> DataFrame:
        return self._observe(keyed, *_staged_counts())

    def facts(self, fact: DataFrame) -> DataFrame:
        return self._observe(fact, F.count(F.lit(1)).alias("fact_rows"))

    def table(self, spark: SparkSession) -> DataFrame:
        counts = {}
        for observation, rows, names in self._observed:
            # Spark observes nothing of a table that it knows to be empty.
            counts |= dict.fromkeys(names, 0) if rows.isEmpty() else observation.get
        counts["duplicates_removed"] = counts["staging_rows"] - counts["null_key_rows"] - counts["fact_rows"]
        return spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} bigint" for name in counts))

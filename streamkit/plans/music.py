"""Guitar players and bands: static, stream-static and stream-stream joins.

A player matches a band when ``player.band = band.id``; a null band matches
nothing and band ids are unique.  Both tables have ``id`` and ``name``, so
results name player columns ``player_id, player_name, band, guitars`` and
band columns ``band_id, band_name, hometown, year``.  ``guitars`` is carried
unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.joins import crowded_keys, equi_join, prefixed, salted_equi_join, time_bounded_join
from streamkit.plans.common import append_job, read_table, stream_table
from streamkit.session import job_dir, scoped_conf
from streamkit.sources.replay import BatchReplay
from streamkit.streaming.run import read_sink, start_append

PLAYER_COLUMNS = ["player_id", "player_name", "band", "guitars"]
BAND_COLUMNS = ["band_id", "band_name", "hometown", "year"]
_PLAYER_RENAMES = {"id": "player_id", "name": "player_name", "band": "band", "guitars": "guitars"}
_BAND_RENAMES = {"id": "band_id", "name": "band_name", "hometown": "hometown", "year": "year"}


def players_view(players: DataFrame, with_arrival: bool = False) -> DataFrame:
    renames = dict(_PLAYER_RENAMES, **({"arrived_at": "player_arrived_at"} if with_arrival else {}))
    return prefixed(players, renames)


def bands_view(bands: DataFrame, with_arrival: bool = False) -> DataFrame:
    renames = dict(_BAND_RENAMES, **({"arrived_at": "band_arrived_at"} if with_arrival else {}))
    return prefixed(bands, renames)


def static_join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    """Players joined with bands by ``how`` (inner, left, right, full, left_semi, left_anti)."""
    players = players_view(read_table(spark, tables_dir, "guitar_players"))
    bands = bands_view(read_table(spark, tables_dir, "bands"))
    joined = equi_join(players, bands, "band", "band_id", how)
    columns = PLAYER_COLUMNS if how in ("left_semi", "left_anti") else PLAYER_COLUMNS + BAND_COLUMNS
    return joined.select(*columns)


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with a matching band, with the band's details."""
    return static_join(spark, tables_dir, "inner")


def left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player, with band details or nulls."""
    return static_join(spark, tables_dir, "left")


def right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every band with each of its players, or nulls when it has none."""
    return static_join(spark, tables_dir, "right")


def full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All players and all bands, matched where possible."""
    return static_join(spark, tables_dir, "full")


def guitar_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every band, the guitars its players own and how many of them own each.

    Owners are counted before the joins, so these see one row per band and
    guitar.  A guitar listed twice by a player counts once; unknown bands and
    guitars give no row.
    """
    owned = read_table(spark, tables_dir, "guitar_players").select("id", "band", F.explode("guitars").alias("guitar"))
    owners = owned.groupBy("band", "guitar").agg(F.count_distinct("id").alias("players"))
    bands = read_table(spark, tables_dir, "bands").select(F.col("id").alias("band_id"), F.col("name").alias("band_name"))
    guitars = read_table(spark, tables_dir, "guitars").select(F.col("id").alias("guitar_id"), "make", "model", "guitarType")
    return (
        owners.join(guitars, F.col("guitar") == F.col("guitar_id"))
        .join(bands, F.col("band") == F.col("band_id"))
        .select("band_id", "band_name", "guitar_id", "make", "model", "guitarType", "players")
    )


def semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who belong to a known band; player columns only."""
    return static_join(spark, tables_dir, "left_semi")


def anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose band is missing or unknown; player columns only."""
    return static_join(spark, tables_dir, "left_anti")


def stream_static_join(spark: SparkSession, tables_dir: str, how: str = "inner") -> DataFrame:
    """The player stream joined batch by batch with the static bands; append mode, no state."""
    players = players_view(stream_table(spark, tables_dir, "guitar_players"))
    bands = bands_view(read_table(spark, tables_dir, "bands"))
    joined = equi_join(players, bands, "band", "band_id", how)
    columns = PLAYER_COLUMNS if how in ("left_semi", "left_anti") else PLAYER_COLUMNS + BAND_COLUMNS
    return append_job(spark, f"players-bands-stream-static-{how}", joined.select(*columns))


def stream_static_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_static_join(spark, tables_dir, "inner")


def stream_static_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_static_join(spark, tables_dir, "left")


def stream_static_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_static_join(spark, tables_dir, "left_anti")


# Salt buckets for stream-stream joins: players crowd into a few bands, so each
# band's players are spread over this many state partitions (the band is copied).
SALT_BUCKETS = 8


SLICES = 2  # micro-batches of a backfill


def _joined_feeds(
    spark: SparkSession, tables_dir: str, name: str, join: Callable[..., DataFrame], slices: int, find_crowded: bool = False
) -> DataFrame:
    """Stream both tables in order of arrival and ``join`` them; returns all joined rows.

    With ``find_crowded`` the join is also given the bands with the most players.
    They are found in the staged feed, which stays the same if the job is started again.

    Both feeds are cut at the same arrival hours, so neither runs ahead of the
    other and no row comes after a watermark that the other feed has set.
    """
    root = job_dir(spark, f"players-bands-{name}")
    players = read_table(spark, tables_dir, "guitar_players").select("id", "name", "band", "guitars", "arrived_at", F.lit(True).alias("player"))
    bands = read_table(spark, tables_dir, "bands").select("id", "name", "hometown", "year", "arrived_at", F.lit(False).alias("player"))
    hour = F.floor(F.unix_seconds("arrived_at") / 3600).cast("long")
    replay = BatchReplay(players.unionByName(bands, allowMissingColumns=True).withColumn("hour", hour), root, "hour", slices=slices)
    crowded = [crowded_keys(spark.read.schema(replay.schema).parquet(replay.staging).where("player"), "band")] if find_crowded else []

    def result() -> DataFrame:
        sides = players_view(replay.stream().where("player"), with_arrival=True), bands_view(replay.stream().where("not player"), with_arrival=True)
        return join(*sides, *crowded).select(*PLAYER_COLUMNS + BAND_COLUMNS)

    with scoped_conf(spark, spark__sql__streaming__multipleWatermarkPolicy="max"):
        replay.run(lambda _: start_append(result(), f"{root}/out", f"{root}/checkpoint"))
    return read_sink(spark, f"{root}/out", result().schema)


def stream_stream_inner(spark: SparkSession, tables_dir: str, salt_buckets: int = SALT_BUCKETS, slices: int = SLICES) -> DataFrame:
    """Players and bands both streamed and joined across batches; no time bound.

    Without a watermark every row stays in state for the life of the query,
    so a pair is found whichever half arrives first.  A band with very many
    players has them spread over ``salt_buckets`` state partitions.
    """
    return _joined_feeds(
        spark, tables_dir, "stream-stream",
        lambda players, bands: salted_equi_join(players, bands, "band", "band_id", "inner", salt_buckets), slices)


def stream_stream_outer(
    spark: SparkSession, tables_dir: str, how: str = "left", delay: str = "1 hour", bound_seconds: int = 86_400, slices: int = SLICES
) -> DataFrame:
    """Outer join (``left``, ``right`` or ``full``) of the player and band streams within ``bound_seconds``.

    Both streams carry a watermark of ``delay`` on their arrival time, and the
    later of the two counts.  State older than the bound is released, and a row
    without a match is emitted with nulls for the other side at that point.
    """
    return _joined_feeds(
        spark, tables_dir, f"stream-stream-{how}",
        lambda players, bands, crowded=None: time_bounded_join(
            players.withWatermark("player_arrived_at", delay), bands.withWatermark("band_arrived_at", delay),
            "band", "band_id", "player_arrived_at", "band_arrived_at", bound_seconds, how,
            salt_buckets=SALT_BUCKETS if how == "left" else None, crowded=crowded), slices, find_crowded=how == "left")


def stream_stream_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every streamed player with a band that arrived within a day, or nulls once the watermark passes."""
    return stream_stream_outer(spark, tables_dir, "left")


def stream_stream_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every streamed band with its players that arrived within a day, or nulls once the watermark passes."""
    return stream_stream_outer(spark, tables_dir, "right")


def stream_stream_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players and bands matched within a day; either side alone once the watermark passes."""
    return stream_stream_outer(spark, tables_dir, "full")


# ----------------------------------------------------------- reference SQL ----
# DuckDB statements over ``guitar_players`` and ``bands`` stating the join results.

_PLAYERS = "SELECT id AS player_id, name AS player_name, band, guitars FROM guitar_players"
_BANDS = "SELECT id AS band_id, name AS band_name, hometown, year FROM bands"


def _join_sql(how: str) -> str:
    return f"SELECT p.*, b.* FROM ({_PLAYERS}) p {how} JOIN ({_BANDS}) b ON p.band = b.band_id"


INNER_JOIN_SQL = _join_sql("INNER")
LEFT_JOIN_SQL = _join_sql("LEFT")
RIGHT_JOIN_SQL = _join_sql("RIGHT")
FULL_JOIN_SQL = _join_sql("FULL")
SEMI_JOIN_SQL = f"SELECT p.* FROM ({_PLAYERS}) p WHERE p.band IN (SELECT id FROM bands WHERE id IS NOT NULL)"
ANTI_JOIN_SQL = (
    f"SELECT p.* FROM ({_PLAYERS}) p WHERE p.band IS NULL OR p.band NOT IN (SELECT id FROM bands WHERE id IS NOT NULL)"
)

GUITAR_CATALOGUE_SQL = """
SELECT b.id AS band_id, b.name AS band_name, g.id AS guitar_id, g.make, g.model, g.guitarType, o.players
FROM (SELECT band, guitar, COUNT(DISTINCT id) AS players
      FROM (SELECT id, band, unnest(guitars) AS guitar FROM guitar_players) GROUP BY band, guitar) o
JOIN bands b ON b.id = o.band JOIN guitars g ON g.id = o.guitar
"""

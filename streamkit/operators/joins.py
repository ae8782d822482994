"""Equi-joins of tables and streams.

Static joins accept every join type; Spark plans them (broadcast when one
side is small by its statistics, sort-merge otherwise, with adaptive skew
handling).  A stream joined with a static table is stateless: each
micro-batch is joined on its own.  Two streams are joined with state: each
side's rows wait for matches from the other side's later batches, so every
pair is emitted exactly once, when its later half arrives; with watermarks
and a time bound, state older than the bound is released and outer rows
without a match are emitted once the watermark passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATIC_JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")
# Join types a stream (on the left) may have with a static table (on the right).
STREAM_STATIC_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def prefixed(df: DataFrame, renames: dict[str, str], keep: Sequence[str] | None = None) -> DataFrame:
    """Select and rename columns so both sides of a join have distinct names."""
    columns = keep if keep is not None else list(renames)
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner") -> DataFrame:
    """Join on ``left_key == right_key``; a null key matches nothing."""
    if left.isStreaming and not right.isStreaming and how not in STREAM_STATIC_JOIN_TYPES:
        raise ValueError(f"a stream cannot be {how}-joined with a static table")
    return left.join(right, F.col(left_key) == F.col(right_key), how)


# Join types where only the left side's rows are preserved, so the right side
# may be copied once per salt bucket without changing the result.
SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def crowded_keys(rows: DataFrame, key: str, most: int = 200) -> list:
    """The ``most`` values of ``key`` with the most rows; any other one has less than one in ``most`` of the rows."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    return [r[key] for r in counts.orderBy(F.desc("count"), key).limit(most).collect()]


def salted(
    left: DataFrame, right: DataFrame, buckets: int, left_key: str | None = None, right_key: str | None = None, crowded: list | None = None
) -> tuple[DataFrame, DataFrame, Column]:
    """Spread join keys over ``buckets`` salts: one salt per left row, every salt on the right.

    A key holding a large share of the left rows then lands in ``buckets``
    partitions (and state stores) instead of one.  The salt is a hash of the
    whole left row, so it is deterministic across retries.  The right side is
    copied ``buckets`` times, so it should be the smaller side.

    If the ``crowded`` keys are known, only these are spread and copied, and
    null keys on the left, which match nothing.  Two streams must be given the
    same ones for as long as their query lives.
    """
    salt, last = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets)), F.lit(buckets - 1).cast("long")
    if crowded is not None:
        salt = F.when(F.col(left_key).isNull() | F.col(left_key).isin(crowded), salt).otherwise(0)
        last = F.when(F.col(right_key).isin(crowded), last).otherwise(0)
    right_salted = right.withColumn("_salt_r", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return left.withColumn("_salt", salt), right_salted, F.col("_salt") == F.col("_salt_r")


def salted_equi_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner", buckets: int = 8
) -> DataFrame:
    """:func:`equi_join` with hot keys spread over ``buckets`` salts (left-preserving joins only)."""
    if how not in SALTABLE_JOIN_TYPES:
        raise ValueError(f"salting would repeat unmatched right rows in a {how} join")
    left_salted, right_salted, same_salt = salted(left, right, buckets)
    joined = left_salted.join(right_salted, (F.col(left_key) == F.col(right_key)) & same_salt, how)
    return joined.drop("_salt", "_salt_r")


def latest_before_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, columns: Sequence[str], within_seconds: int,
    slot_seconds: int = 3600,
) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` of its ``key`` at or before its time (an as-of join).

    A match is at most ``within_seconds`` old.  Returns the columns of ``left``,
    then ``right_time`` and ``columns`` of the match, null without one; among
    matches of one time the largest ``columns`` win.  A null key or time matches nothing.

    No pairs are made.  Each key's rows are sorted within slots of time, and one
    row per slot carries its latest match over to later ones, so a key with very
    many rows spreads over many tasks.
    """
    matches = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_time"), F.struct(right_time, *columns).alias("_match"))
    rows = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_row"))
    both = matches.unionByName(rows, allowMissingColumns=True).withColumn("_slot", F.floor(F.unix_micros("_time") / (slot_seconds * 1_000_000)))
    # rows of one time see each other
    inside = F.max("_match").over(Window.partitionBy("_key", "_slot").orderBy("_time"))
    earlier = F.max("_latest").over(Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1))
    slots = both.groupBy("_key", "_slot").agg(F.max("_match").alias("_latest")).select("_key", "_slot", earlier.alias("_earlier"))
    found = both.withColumn("_inside", inside).where("_row is not null").join(slots, ["_key", "_slot"], "left")
    found = found.withColumn("_match", F.coalesce("_inside", "_earlier"))
    age = F.unix_micros("_time") - F.unix_micros(F.col("_match").getField(right_time))
    found = found.withColumn("_match", F.when(age <= within_seconds * 1_000_000, F.col("_match")))
    return found.select("_row.*", *[F.col("_match").getField(c).alias(c) for c in (right_time, *columns)])


def time_bounded_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    bound_seconds: int,
    how: str = "left",
    salt_buckets: int | None = None,
    crowded: list | None = None,
) -> DataFrame:
    """Join two watermarked streams on key and ``|right_time - left_time| <= bound``.

    The time bound lets Spark release a row's state once the other side's
    watermark has passed it; for an outer join that is when an unmatched row
    is emitted with nulls.  ``salt_buckets`` spreads hot keys, or just the
    ``crowded`` ones, over several state partitions (left-preserving joins
    only; see :func:`salted`).
    """
    bound = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    condition: Column = (
        (F.col(left_key) == F.col(right_key))
        & (F.col(right_time) >= F.col(left_time) - bound)
        & (F.col(right_time) <= F.col(left_time) + bound)
    )
    if not salt_buckets:
        return left.join(right, condition, how)
    if how not in SALTABLE_JOIN_TYPES:
        raise ValueError(f"salting would repeat unmatched right rows in a {how} join")
    left_salted, right_salted, same_salt = salted(left, right, salt_buckets, left_key, right_key, crowded)
    return left_salted.join(right_salted, condition & same_salt, how).drop("_salt", "_salt_r")

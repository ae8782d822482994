"""Event-time windows, sliding-window totals and per-window rankings.

Windows are ``[start, end)`` and aligned to the Unix epoch in UTC, so one-day
windows run from midnight to midnight UTC.  A row with a null time falls in
no window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.functions.time import floor_time

_MICROS = 1_000_000


def _interval(seconds: int) -> str:
    return f"{seconds} seconds"


def window_aggregate(
    df: DataFrame,
    time: str,
    size_seconds: int,
    aggs: Sequence[Column],
    keys: Sequence[str] = (),
    slide_seconds: int | None = None,
) -> DataFrame:
    """``start, end, *keys, *aggs`` per event-time window (tumbling or sliding).

    This is Spark's own ``window`` grouping, usable on streams in every output
    mode.  For a sliding window each row is expanded into every window that
    holds it before the partial aggregation, so prefer
    :func:`bucket_partials` plus :func:`sliding_from_partials` when the size is
    a multiple of the slide and the input is large.
    """
    if slide_seconds and slide_seconds != size_seconds:
        w = F.window(time, _interval(size_seconds), _interval(slide_seconds))
    else:
        w = F.window(time, _interval(size_seconds))
    grouped = df.where(F.col(time).isNotNull()).groupBy(w.alias("_w"), *keys).agg(*aggs)
    agg_names = [c for c in grouped.columns if c not in ("_w", *keys)]
    return grouped.select(
        F.col("_w.start").alias("start"), F.col("_w.end").alias("end"), *keys, *agg_names
    )


def bucket_partials(
    df: DataFrame, time: str, value: str, bucket_seconds: int, keys: Sequence[str] = ()
) -> DataFrame:
    """``bucket, *keys, partial``: per-bucket sums, the input to :func:`sliding_from_partials`.

    On a stream this is the only state kept: one row per bucket and key
    instead of one per window and key, a saving of ``size / slide`` times.
    """
    return (
        df.where(F.col(time).isNotNull())
        .groupBy(floor_time(F.col(time), bucket_seconds).alias("bucket"), *keys)
        .agg(F.sum(value).alias("partial"))
    )


def sliding_from_partials(
    partials: DataFrame,
    size_seconds: int,
    slide_seconds: int,
    keys: Sequence[str] = (),
    total: str = "total",
) -> DataFrame:
    """Sliding-window sums from slide-sized bucket sums.

    A window ``[s, s + size)`` that starts on a slide boundary is exactly the
    union of ``size / slide`` buckets, so each bucket row is expanded into the
    windows that hold it and summed again.  Sums of all-null buckets stay null.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    n = size_seconds // slide_seconds
    step = slide_seconds * _MICROS
    start = F.timestamp_micros(F.unix_micros("bucket") - F.col("_k") * F.lit(step))
    expanded = partials.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("_k"), "bucket", *keys, "partial"
    ).select(start.alias("start"), *keys, "partial")
    summed = expanded.groupBy("start", *keys).agg(F.sum("partial").alias(total))
    end = F.timestamp_micros(F.unix_micros("start") + F.lit(size_seconds * _MICROS))
    return summed.select("start", end.alias("end"), *keys, total)


def session_aggregate(df: DataFrame, time: str, gap_seconds: int, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """``*keys, session_start, session_end, *aggs`` per session: events of a key at most ``gap_seconds`` apart.

    A session begins and ends with its first and last event.
    """
    bounds = [F.min(time).alias("session_start"), F.max(time).alias("session_end")]
    grouped = df.where(F.col(time).isNotNull()).groupBy(*keys, F.session_window(time, _interval(gap_seconds)).alias("_w")).agg(*bounds, *aggs)
    return grouped.drop("_w")


def order_by_window_then_total(df: DataFrame, total: str, tie: Sequence[str] = ()) -> DataFrame:
    """Sort by window start, then total descending (nulls last), then ``tie``."""
    return df.orderBy(F.col("start").asc(), F.col(total).desc_nulls_last(), *[F.col(t).asc_nulls_first() for t in tie])


def top_per_window(df: DataFrame, total: str, window_key: str = "start") -> DataFrame:
    """Rows whose non-null ``total`` equals the largest in their window; ties all kept.

    The largest total is an ordinary aggregate, found within each task before
    the shuffle, so a window with very many items is never gathered in one place.
    """
    best = df.groupBy(F.col(window_key).alias("_window")).agg(F.max(total).alias("_best"))
    return df.join(best, (F.col(window_key) == F.col("_window")) & (F.col(total) == F.col("_best"))).select(df.columns)

"""Which rows of a landed feed were late when they came.

A watermarked windowed aggregation works batch by batch:

* the watermark in force for batch ``b`` is the largest event time seen in
  all earlier batches minus the delay (the first batch has none);
* a row is late, and dropped, when its *window* has already closed, i.e. the
  window's end is at or before its batch's watermark - not when the row's own
  time is behind the watermark.

A landed feed tells the batch of every row, by its arrival time or batch
number, so late rows of all batches can be found in one distributed pass: the
per-batch maxima are one aggregate, the running maximum over earlier batches
is a two-level prefix maximum (per chunk of batches, then over chunks), and
rows meet their batch's watermark through a join on the batch key.  The
windows themselves are counted by Spark's stateful operator; see
``streamkit.streaming.watermarks``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.functions.time import floor_time
from streamkit.session import work_root

_MICROS = 1_000_000
_CHUNK = 1024
# Per-batch tables have one row per batch; up to this many they are broadcast
# to the row-side tasks, beyond it they are joined with a shuffle.
_BROADCAST_MAX_BATCHES = 2_000_000


def batch_watermarks(
    rows: DataFrame, batch_order: str, time: str, delay_seconds: int
) -> DataFrame:
    """``batch_order, watermark``: the watermark in force for each batch with a timed row."""
    per_batch = rows.where(F.col(time).isNotNull()).groupBy(batch_order).agg(F.max(time).alias("_max"))
    chunked = per_batch.withColumn("_chunk", F.floor(F.col(batch_order) / _CHUNK))
    earlier_in_chunk = Window.partitionBy("_chunk").orderBy(batch_order).rowsBetween(Window.unboundedPreceding, -1)
    chunked = chunked.withColumn("_prev_in_chunk", F.max("_max").over(earlier_in_chunk))
    # One row per chunk of batches: small enough for a single ordered pass.
    chunks = chunked.groupBy("_chunk").agg(F.max("_max").alias("_chunk_max"))
    earlier_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_prev_chunks"))
    prev = F.greatest("_prev_in_chunk", "_prev_chunks")
    return chunked.join(F.broadcast(chunks), "_chunk").select(
        batch_order,
        F.timestamp_micros(F.unix_micros(prev) - F.lit(delay_seconds * _MICROS)).alias("watermark"),
    )


def _sized(df: DataFrame) -> DataFrame:
    """Keep a per-batch table once (shared checkpoint folder), then broadcast it if small."""
    work_root(df.sparkSession)
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= _BROADCAST_MAX_BATCHES else kept


def classify_late_rows(
    rows: DataFrame,
    batch_order: str,
    time: str,
    window_seconds: int,
    delay_seconds: int,
) -> DataFrame:
    """Every timed row with ``window_start``, ``window_end``, ``watermark`` and ``late``.

    Rows with a null time fall in no window and are left out.
    """
    marks = _sized(batch_watermarks(rows, batch_order, time, delay_seconds))
    start = floor_time(F.col(time), window_seconds)
    timed = rows.where(F.col(time).isNotNull()).withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros(start) + F.lit(window_seconds * _MICROS))
    )
    joined = timed.join(marks, batch_order, "left")
    late = F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark"))
    return joined.withColumn("late", late)


def watermark_audit(
    rows: DataFrame,
    batch_order: str,
    time: str,
    window_seconds: int,
    delay_seconds: int,
) -> DataFrame:
    """Per batch: row count, event-time range and mean, the watermark and the late count."""
    classified = classify_late_rows(rows, batch_order, time, window_seconds, delay_seconds)
    return classified.groupBy(batch_order).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(time).alias("min_created"),
        F.max(time).alias("max_created"),
        (F.avg(F.unix_micros(time)) / 1000).alias("mean_created_ms"),
        F.max("watermark").alias("watermark"),
        F.sum(F.col("late").cast("long")).alias("late_rows"),
    )

"""Watermarked window aggregation on a live stream, with late rows set aside.

The aggregation is Spark's own stateful operator in append mode: a window is
written once, when the watermark passes its end, and its state is released
then.  Rows whose window has already closed are dropped by Spark; the
quarantine query here finds the same rows and writes them to their own table
with the watermark that rejected them.

Both follow one rule: the watermark in force for micro-batch ``n`` is the
largest event time of batches before ``n`` minus the delay, and a row is
late when its window ends at or before it.  Spark applies that rule when
``spark.sql.streaming.statefulOperator.allowMultiple`` is false (newer
releases otherwise drop late rows one batch later); :func:`start_watermarked`
sets it for the query it starts.

A backfill need not replay every small batch of the past one after another.
:func:`split_late_rows` first sets aside the rows that were late when they came.
The others are on time in any larger batch too, so they can run through the
stateful query in a few ordered slices, with the result that the live stream had.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamkit.functions.time import floor_time
from streamkit.operators.watermarks import classify_late_rows
from streamkit.session import listed, scoped_conf
from streamkit.streaming.run import AVAILABLE_NOW, Trigger, start_append

_MICROS = 1_000_000


def watermarked_window_aggregate(
    events: DataFrame,
    time: str,
    window_seconds: int,
    delay_seconds: int,
    keys: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """``start, end, *keys, *aggs`` per tumbling window, for append mode."""
    grouped = (
        events.withWatermark(time, f"{delay_seconds} seconds")
        .groupBy(F.window(time, f"{window_seconds} seconds").alias("_w"), *keys)
        .agg(*aggs)
    )
    names = [c for c in grouped.columns if c not in ("_w", *keys)]
    return grouped.select(F.col("_w.start").alias("start"), F.col("_w.end").alias("end"), *keys, *names)


def start_watermarked(
    aggregate: DataFrame, out: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the append-mode aggregation with late rows judged by the current batch's watermark."""
    spark = aggregate.sparkSession
    with scoped_conf(spark, spark__sql__streaming__statefulOperator__allowMultiple="false"):
        return start_append(aggregate, out, checkpoint, trigger)


def late_rows_handler(
    root: str, time: str, window_seconds: int, delay_seconds: int
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler writing each micro-batch's late rows to ``root/late``.

    Each micro-batch records its largest event time under ``root/marks``; the
    watermark of batch ``n`` is read back from the marks of batches before
    ``n`` (one small row per batch).  A retried batch rewrites its own mark
    and late rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark = batch.agg(F.max(time).alias("max_time"))
        mark.write.mode("overwrite").parquet(f"{root}/marks/batch={batch_id}")
        marks = spark.read.schema("max_time timestamp, batch long").parquet(f"{root}/marks")
        previous = marks.where(F.col("batch") < batch_id).agg(F.max("max_time")).head()[0]
        if previous is None:
            return
        watermark = F.timestamp_micros(F.unix_micros(F.lit(previous)) - F.lit(delay_seconds * _MICROS))
        window_end = F.timestamp_micros(
            F.unix_micros(floor_time(F.col(time), window_seconds)) + F.lit(window_seconds * _MICROS)
        )
        late = batch.where(F.col(time).isNotNull() & (window_end <= watermark)).withColumn("watermark", watermark)
        late.write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")

    return handle


def split_late_rows(
    rows: DataFrame, batch_order: str, time: str, window_seconds: int, delay_seconds: int, root: str
) -> tuple[DataFrame, DataFrame]:
    """Write late and timely rows of a landed feed to tables of their own under ``root``; return both, late ones first.

    ``batch_order`` is the number of the batch in which a row came.  Both tables
    have ``watermark``, the one in force for that batch.  Rows without a time
    fall in no window and are in neither.
    """
    spark = rows.sparkSession
    classified = classify_late_rows(rows, batch_order, time, window_seconds, delay_seconds).drop("window_start", "window_end")
    if "_SUCCESS" not in listed(spark, f"{root}/judged"):
        classified.write.mode("overwrite").partitionBy("late").parquet(f"{root}/judged")
    judged = spark.read.schema(classified.schema).parquet(f"{root}/judged")
    return judged.where("late").drop("late"), judged.where("not late").drop("late")

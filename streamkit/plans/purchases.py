"""Purchase analytics: event-time windows, rankings, per-batch totals and late data.

Purchases land as files of ``id, time, item, quantity`` records (the declared
schema) plus ``arrived_at``, when the row's file landed.  ``time`` is the
event time; it may be null, late or out of order, and ids may repeat when a
producer redelivers.  All sums ignore null quantities and are null when every
quantity of a group is null; zero and negative quantities (returns) count as
they are; repeated rows count each time; items are exact text and a null item
is a group of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from streamkit.functions.time import floor_time, utc_date
from streamkit.operators.watermarks import classify_late_rows
from streamkit.operators.windows import (
    bucket_partials,
    order_by_window_then_total,
    sliding_from_partials,
    top_per_window,
    window_aggregate,
)
from streamkit.plans.common import (
    append_job,
    arrival_batched_stream,
    complete_job,
    per_batch_job,
    read_table,
    stream_table,
)
from streamkit.session import job_dir
from streamkit.sinks.latest import LatestTable
from streamkit.sources.replay import BatchReplay, arrival_batches, attach_batch_ids
from streamkit.streaming.run import (
    AVAILABLE_NOW,
    Trigger,
    read_latest_snapshot,
    read_sink,
    run_to_end,
    start_append,
    start_complete,
    start_update,
)
from streamkit.streaming.watermarks import split_late_rows, start_watermarked, watermarked_window_aggregate

# Declared schema of a purchase record, and of a landed purchase row.
PURCHASE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("time", TimestampType()),
        StructField("item", StringType()),
        StructField("quantity", IntegerType()),
    ]
)
LANDED_PURCHASE_SCHEMA = StructType(PURCHASE_SCHEMA.fields + [StructField("arrived_at", TimestampType())])

DAY = 86_400
HOUR = 3_600
TOTAL = "totalQuantity"


def purchase_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed purchase files as a stream with the declared schema."""
    return stream_table(spark, tables_dir, "purchases", LANDED_PURCHASE_SCHEMA)


def _sum_quantity() -> F.Column:
    return F.sum("quantity").alias(TOTAL)


# ---------------------------------------------------------------- windows ----


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity per one-day event-time window, complete mode."""
    totals = window_aggregate(purchase_stream(spark, tables_dir), "time", DAY, [_sum_quantity()])
    return complete_job(spark, "purchases-daily-totals", totals)


def sliding_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity per 24-hour window starting every hour, complete mode.

    The stream keeps hourly sums as state (one row per hour); each trigger
    folds them into the 24 windows that hold each hour.
    """
    hourly = bucket_partials(purchase_stream(spark, tables_dir), "time", "quantity", HOUR)
    return complete_job(
        spark, "purchases-sliding-day-totals", hourly,
        finish=lambda snap: sliding_from_partials(snap, DAY, HOUR, total=TOTAL),
    )


def daily_item_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item's total per day, ordered by day, then total descending."""
    totals = window_aggregate(purchase_stream(spark, tables_dir), "time", DAY, [_sum_quantity()], keys=["item"])
    result = complete_job(
        spark, "purchases-daily-item-ranking", totals,
        finish=lambda snap: order_by_window_then_total(snap, TOTAL, tie=["item"]),
    )
    return order_by_window_then_total(result, TOTAL, tie=["item"])


def sliding_item_totals(stream: DataFrame) -> DataFrame:
    """Hourly per-item sums, the state behind the sliding-window item jobs."""
    return bucket_partials(stream, "time", "quantity", HOUR, keys=["item"])


def _sliding_items(snapshot: DataFrame) -> DataFrame:
    return sliding_from_partials(snapshot, DAY, HOUR, keys=["item"], total=TOTAL)


def sliding_item_ranking(spark: SparkSession, tables_dir: str, trigger: Trigger = AVAILABLE_NOW) -> DataFrame:
    """Every item's total per 24-hour window sliding hourly, ordered by window, then total.

    The flagship job.  The stream's state is one row per (hour, item); each
    trigger expands those partial sums into the 24 windows holding each hour,
    totals them and publishes the whole ordered result as the new snapshot.
    """
    hourly = sliding_item_totals(purchase_stream(spark, tables_dir))
    result = complete_job(
        spark, "purchases-sliding-item-ranking", hourly,
        finish=lambda snap: order_by_window_then_total(_sliding_items(snap), TOTAL, tie=["item"]),
        trigger=trigger,
    )
    return order_by_window_then_total(result, TOTAL, tie=["item"])


def top_item_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling item(s) of each day; ties all listed."""
    totals = window_aggregate(purchase_stream(spark, tables_dir), "time", DAY, [_sum_quantity()], keys=["item"])
    return complete_job(spark, "purchases-top-item-per-day", totals, finish=lambda snap: top_per_window(snap, TOTAL))


def top_item_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling item(s) of each 24-hour window sliding hourly; ties all listed."""
    hourly = sliding_item_totals(purchase_stream(spark, tables_dir))
    return complete_job(
        spark, "purchases-top-item-sliding", hourly,
        finish=lambda snap: top_per_window(_sliding_items(snap), TOTAL),
    )


def daily_distinct_items_approx(spark: SparkSession, tables_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct items per day (HyperLogLog++), since exact distinct counts are not kept on streams."""
    estimate = F.approx_count_distinct("item", rsd=relative_sd).cast("double").alias("distinctItems")
    totals = window_aggregate(purchase_stream(spark, tables_dir), "time", DAY, [estimate])
    return complete_job(spark, "purchases-daily-distinct-items", totals)


# ----------------------------------------------------------- running totals ----


def item_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity per item since the stream began, complete mode."""
    totals = purchase_stream(spark, tables_dir).groupBy("item").agg(_sum_quantity())
    return complete_job(spark, "purchases-item-running-totals", totals)


def running_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of purchase rows per item since the stream began, complete mode."""
    counts = purchase_stream(spark, tables_dir).groupBy("item").count()
    return complete_job(spark, "purchases-running-item-counts", counts)


# --------------------------------------------------------------- batches ----


def _per_batch_job(spark: SparkSession, tables_dir: str, name: str, transform, max_files_per_trigger: int | None) -> DataFrame:
    batched = arrival_batched_stream(spark, tables_dir, "purchases", LANDED_PURCHASE_SCHEMA, HOUR, max_files_per_trigger)
    return spark.read.parquet(per_batch_job(spark, name, batched, transform))


def batch_row_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per arrival-hour batch; each batch's count lands in its own folder."""
    result = _per_batch_job(
        spark, tables_dir, "purchases-batch-row-counts",
        lambda rows: rows.groupBy("batch_id", "batch_start").count(), max_files_per_trigger,
    )
    return result.groupBy("batch_start").agg(F.sum("count").alias("count"))


def batch_item_totals(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arrival-hour batch, total quantity per item within the batch only."""
    result = _per_batch_job(
        spark, tables_dir, "purchases-batch-item-totals",
        lambda rows: rows.groupBy("batch_id", "batch_start", "item").agg(_sum_quantity()), max_files_per_trigger,
    )
    return result.groupBy("batch_start", "item").agg(F.sum(TOTAL).alias(TOTAL))


# ------------------------------------------------------------ late data ----

WATERMARK_DELAY = 2 * HOUR


def _rows_with_batch_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "purchases")
    # Batches are arrival hours; the hour number orders them.
    return rows.withColumn("_batch", F.floor(F.unix_seconds(floor_time(F.col("arrived_at"), HOUR)) / HOUR).cast("long"))


SLICES = 2  # micro-batches of a backfill; its result does not depend on them


def watermarked_item_totals(spark: SparkSession, tables_dir: str, delay_seconds: int = WATERMARK_DELAY) -> DataFrame:
    """Per item and day, the total an append-mode query with a watermark emits.

    Batches are arrival hours.  Rows whose day had closed by their batch's
    watermark are set aside; the others run through Spark's stateful
    aggregation, which writes each day once, when it closes, and then forgets it.
    """
    root = job_dir(spark, "purchases-watermarked-item-totals")
    _, timely = split_late_rows(_rows_with_batch_order(spark, tables_dir), "_batch", "time", DAY, delay_seconds, root)
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"

    def start(stream: DataFrame) -> StreamingQuery:
        return start_watermarked(watermarked_window_aggregate(stream, "time", DAY, delay_seconds, ["item"], [_sum_quantity()]), out, checkpoint)

    BatchReplay(timely.select("_batch", "time", "item", "quantity"), root, "_batch", slices=SLICES).run(start)
    return read_sink(spark, out, f"start timestamp, end timestamp, item string, {TOTAL} long")


def hourly_item_totals(spark: SparkSession, tables_dir: str, delay_seconds: int = WATERMARK_DELAY) -> DataFrame:
    """Running total per item and hour in a table in which a new total replaces the earlier one.

    Each micro-batch writes only the totals that it changed.  An hour is closed,
    and its state released, once the watermark passes its end; later rows for it
    are set aside.
    """
    root = job_dir(spark, "purchases-hourly-item-totals")
    _, timely = split_late_rows(_rows_with_batch_order(spark, tables_dir), "_batch", "time", HOUR, delay_seconds, root)
    table = LatestTable(spark, f"{root}/totals", ["start", "end", "item"], StructType.fromDDL(f"start timestamp, end timestamp, item string, {TOTAL} long"))

    def start(stream: DataFrame) -> StreamingQuery:
        return start_update(watermarked_window_aggregate(stream, "time", HOUR, delay_seconds, ["item"], [_sum_quantity()]), table, f"{root}/checkpoint")

    BatchReplay(timely.select("_batch", "time", "item", "quantity"), root, "_batch", slices=SLICES).run(start)
    return table.read()


def late_rows_quarantine(spark: SparkSession, tables_dir: str, delay_seconds: int = WATERMARK_DELAY) -> DataFrame:
    """The table of purchase rows the watermarked daily item totals drop, with the watermark that dropped them."""
    root = job_dir(spark, "purchases-late-rows")
    late, _ = split_late_rows(_rows_with_batch_order(spark, tables_dir), "_batch", "time", DAY, delay_seconds, root)
    return late.select("id", "time", "item", "quantity", "arrived_at", "watermark")


DELAY_HOURS = (0, 1, 2, 6, 12, 24, 48, 72)


def watermark_delay_report(spark: SparkSession, tables_dir: str, delay_hours: Sequence[int] = DELAY_HOURS) -> DataFrame:
    """What the daily item totals would lose to late rows under each watermark delay.

    Returns ``delay_hours``, ``lost_rows``, ``lost_quantity`` and ``damaged_totals``,
    the number of totals with a lost row.  One pass serves all delays: a row that
    came some time after its day had closed is lost under every delay up to that.
    """
    rows = classify_late_rows(_rows_with_batch_order(spark, tables_dir), "_batch", "time", DAY, 0).where("late")
    behind = F.unix_micros("watermark") - F.unix_micros("window_end")
    delays = F.filter(F.array(*[F.lit(h) for h in delay_hours]), lambda h: h.cast("long") * HOUR * 1_000_000 <= behind)
    lost = rows.select("window_start", "item", "quantity", F.explode(delays).alias("delay_hours")).groupBy("delay_hours").agg(
        F.count("*").alias("lost_rows"), F.sum("quantity").alias("lost_quantity"), F.count_distinct(F.struct("window_start", "item")).alias("damaged_totals"))
    every = spark.createDataFrame([(h,) for h in delay_hours], "delay_hours int")
    return every.join(lost, "delay_hours", "left").fillna(0)


# -------------------------------------------------------------- forecast ----

WEEK = 7 * DAY
USUAL_SHARE = 0.99  # of all purchases; larger ones are bulk orders


def item_demand_forecast(
    spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2024, 3, 25, tzinfo=UTC), weeks: int = 3
) -> DataFrame:
    """How many units of each item will be bought in the week from ``cutoff``, by purchases that arrived before it.

    The forecast is the median of the item's totals over the last ``weeks``
    weeks, which keeps the absolute error small for the many items that sell
    rarely.  Bulk orders do not repeat, so each counts as the largest usual one.
    """
    known = read_table(spark, tables_dir, "purchases").where(F.col("arrived_at") < F.lit(cutoff))
    usual = F.lit(known.where("quantity > 0").agg(F.percentile_approx("quantity", USUAL_SHARE)).first()[0]).cast("long")
    quantity = F.when(F.col("quantity") > usual, usual).when(F.col("quantity") < -usual, -usual).otherwise(F.col("quantity"))

    def total(week: int) -> F.Column:
        since, until = (F.lit(cutoff - timedelta(seconds=n * WEEK)) for n in (week + 1, week))
        return F.coalesce(F.sum(F.when((F.col("time") >= since) & (F.col("time") < until), quantity)), F.lit(0))

    totals = known.groupBy("item").agg(F.sort_array(F.array(*[total(week) for week in range(weeks)])).alias("totals"))
    middle = F.get("totals", F.lit((weeks - 1) // 2)) + F.get("totals", F.lit(weeks // 2))
    return totals.select("item", (middle / 2).cast("double").alias("forecast"))


# ------------------------------------------------------------ redelivery ----

LEDGER_COLUMNS = LANDED_PURCHASE_SCHEMA.fieldNames()


def ledger_handler(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that writes each purchase once to ``root/ledger`` and its redeliveries to ``root/repeats``.

    Rows are first counted by their values, so an id that holds a large share of
    them is reduced before the shuffle.  Micro-batches must come in order of
    arrival; one that is tried again replaces what it wrote.
    """
    # smaller values come first and nulls last; counted rows differ in these values, so ``n`` decides nothing
    place = F.struct("arrived_at", F.isnull("time"), "time", F.isnull("item"), "item", F.isnull("quantity"), "quantity", "n")
    # never null, so Spark filters neither use of the counted rows and counts them once for both
    key = F.coalesce("id", F.lit(""))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(LEDGER_COLUMNS).agg(F.count("*").alias("n"))
        first = counted.groupBy(key.alias("_id")).agg(F.min(F.when(F.col("id").isNotNull(), place)).alias("first"))
        earlier = read_sink(batch.sparkSession, f"{root}/ledger", "id string, batch long").where(F.col("batch") < batch_id)
        delivered = first.join(earlier.select(F.col("id").alias("_earlier")), F.col("_id") == F.col("_earlier"), "left")
        kept = F.when(F.col("id").isNull(), F.col("n")).otherwise((F.col("_earlier").isNull() & (place == F.col("first"))).cast("long"))
        judged = counted.join(delivered, key == F.col("_id"), "left").select(*LEDGER_COLUMNS, "n", kept.alias("kept")).persist()
        try:
            for name, copies in (("ledger", F.col("kept")), ("repeats", F.col("n") - F.col("kept"))):
                rows = judged.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
                rows.select(LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        finally:
            judged.unpersist()

    return handle


def deduplicated_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase once, from a feed that delivers some again; the rows set aside are in a table beside it.

    Rows with one id are one purchase, of which the first delivery counts.  Rows
    without an id cannot be told apart and all stay.
    """
    root = job_dir(spark, "purchases-ledger")
    handler = ledger_handler(root)

    def start(stream: DataFrame) -> StreamingQuery:
        return stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()

    BatchReplay(_rows_with_batch_order(spark, tables_dir), root, "_batch", slices=SLICES).run(start)
    return read_sink(spark, f"{root}/ledger", LANDED_PURCHASE_SCHEMA)


# ------------------------------------------------------ replay and ingest ----


def table_replay(spark: SparkSession, tables_dir: str, batches_per_slice: int = 168) -> DataFrame:
    """Replay the stored purchases as a stream of numbered arrival-hour batches, in order.

    Each slice of ``batches_per_slice`` whole batches is one micro-batch, so a
    week of hourly batches is delivered per trigger by default.
    """
    table = read_table(spark, tables_dir, "purchases")
    numbered = attach_batch_ids(table, arrival_batches(table, "arrived_at", HOUR), "arrived_at", HOUR)
    columns = ["batch_id", "id", "time", "item", "quantity", "arrived_at"]
    root = job_dir(spark, "purchases-table-replay")
    replay = BatchReplay(numbered.select(*columns), root, batches_per_slice=batches_per_slice)
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"
    replay.run(lambda stream: start_append(stream, out, checkpoint))
    return spark.read.schema(replay.schema).parquet(out)


def trigger_passthrough(spark: SparkSession, tables_dir: str, trigger: Trigger = AVAILABLE_NOW) -> DataFrame:
    """Every purchase row, unchanged, under the chosen trigger."""
    return append_job(spark, "purchases-passthrough", purchase_stream(spark, tables_dir), trigger)


def with_event_date(rows: DataFrame) -> DataFrame:
    """Purchase rows plus ``event_date``, the UTC date of ``time`` (null without a time)."""
    return rows.withColumn("event_date", utc_date(F.col("time")))


def start_ingest(rows: DataFrame, out: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW):
    """Start appending purchase rows to the table at ``out``, partitioned by event date.

    The file sink's commit log and the checkpoint make every restart continue
    after the last committed batch: no row is lost or doubled.
    """
    return start_append(with_event_date(rows), out, checkpoint, trigger, partition_by=["event_date"])


def ingest_to_table(
    spark: SparkSession,
    tables_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    out: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Ingest the purchase files into a table partitioned by UTC event date; return the table.

    Give the same ``out`` and ``checkpoint`` to every run of the same ingest:
    a restarted run only appends what earlier runs had not committed.
    """
    root = job_dir(spark, "purchases-ingest")
    target, progress = out or f"{root}/out", checkpoint or f"{root}/checkpoint"
    query = start_ingest(purchase_stream(spark, tables_dir), target, progress, trigger)
    run_to_end(query, trigger)
    schema = with_event_date(purchase_stream(spark, tables_dir)).schema
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def restart_resume(spark: SparkSession, tables_dir: str, stop_after_slices: int = 2, batches_per_slice: int = 168) -> DataFrame:
    """Daily totals run over some batches, stopped, and resumed from saved progress.

    The first run processes ``stop_after_slices`` slices of arrival-hour
    batches and stops; a second, freshly defined query on the same checkpoint
    continues with the next unprocessed slice.  The result equals an
    uninterrupted run.
    """
    table = read_table(spark, tables_dir, "purchases")
    numbered = attach_batch_ids(table, arrival_batches(table, "arrived_at", HOUR), "arrived_at", HOUR)
    root = job_dir(spark, "purchases-restart-resume")
    replay = BatchReplay(numbered.select(*LANDED_PURCHASE_SCHEMA.fieldNames(), "batch_id"), root, batches_per_slice=batches_per_slice)
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"

    def start(stream: DataFrame):
        totals = window_aggregate(stream, "time", DAY, [_sum_quantity()])
        return start_complete(totals, out, checkpoint)

    replay.run(start, slices=stop_after_slices)  # first run, then stop
    replay.run(start)  # restart on the same progress location
    return read_latest_snapshot(spark, out)


# ----------------------------------------------------------- reference SQL ----
# DuckDB statements over the ``purchases`` table that state what the jobs above
# return; tests compare each job with its statement.  Times are epoch
# microseconds floored to hours and days, so windows are UTC and epoch-aligned.

_HOUR_US = "3600000000"
_DAY_US = "86400000000"

DAILY_TOTALS_SQL = f"""
SELECT make_timestamp(d * {_DAY_US}) AS "start", make_timestamp((d + 1) * {_DAY_US}) AS "end",
       SUM(quantity)::BIGINT AS totalQuantity
FROM (SELECT epoch_us(time) // {_DAY_US} AS d, quantity FROM purchases WHERE time IS NOT NULL)
GROUP BY d
"""

DAILY_ITEM_TOTALS_SQL = f"""
SELECT make_timestamp(d * {_DAY_US}) AS "start", make_timestamp((d + 1) * {_DAY_US}) AS "end", item,
       SUM(quantity)::BIGINT AS totalQuantity
FROM (SELECT epoch_us(time) // {_DAY_US} AS d, item, quantity FROM purchases WHERE time IS NOT NULL)
GROUP BY d, item
"""

SLIDING_DAY_TOTALS_SQL = f"""
SELECT make_timestamp(s * {_HOUR_US}) AS "start", make_timestamp((s + 24) * {_HOUR_US}) AS "end",
       SUM(quantity)::BIGINT AS totalQuantity
FROM (SELECT epoch_us(time) // {_HOUR_US} - k AS s, quantity
      FROM purchases, range(24) AS r(k) WHERE time IS NOT NULL)
GROUP BY s
"""

SLIDING_ITEM_TOTALS_SQL = f"""
SELECT make_timestamp(s * {_HOUR_US}) AS "start", make_timestamp((s + 24) * {_HOUR_US}) AS "end", item,
       SUM(quantity)::BIGINT AS totalQuantity
FROM (SELECT epoch_us(time) // {_HOUR_US} - k AS s, item, quantity
      FROM purchases, range(24) AS r(k) WHERE time IS NOT NULL)
GROUP BY s, item
"""

TOP_ITEM_PER_DAY_SQL = f"""
WITH t AS ({DAILY_ITEM_TOTALS_SQL}),
     m AS (SELECT "start", MAX(totalQuantity) AS best FROM t GROUP BY "start")
SELECT t.* FROM t JOIN m ON t."start" = m."start" AND t.totalQuantity = m.best
"""

TOP_ITEM_SLIDING_SQL = f"""
WITH t AS ({SLIDING_ITEM_TOTALS_SQL}),
     m AS (SELECT "start", MAX(totalQuantity) AS best FROM t GROUP BY "start")
SELECT t.* FROM t JOIN m ON t."start" = m."start" AND t.totalQuantity = m.best
"""

ITEM_RUNNING_TOTALS_SQL = "SELECT item, SUM(quantity)::BIGINT AS totalQuantity FROM purchases GROUP BY item"

RUNNING_ITEM_COUNTS_SQL = 'SELECT item, COUNT(*) AS "count" FROM purchases GROUP BY item'

BATCH_ROW_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us(arrived_at) // {_HOUR_US} * {_HOUR_US}) AS batch_start, COUNT(*) AS "count"
FROM purchases GROUP BY 1
"""

BATCH_ITEM_TOTALS_SQL = f"""
SELECT make_timestamp(epoch_us(arrived_at) // {_HOUR_US} * {_HOUR_US}) AS batch_start, item,
       SUM(quantity)::BIGINT AS totalQuantity
FROM purchases GROUP BY 1, 2
"""

def _classified_sql(window_us: str) -> str:
    return f"""
WITH r AS (SELECT *, epoch_us(arrived_at) // {_HOUR_US} AS b, epoch_us(time) AS t FROM purchases),
     bm AS (SELECT b, MAX(t) AS m FROM r WHERE t IS NOT NULL GROUP BY b),
     wm AS (SELECT b, MAX(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200000000 AS w
            FROM bm),
     c AS (SELECT r.*, r.t // {window_us} AS d, wm.w,
                  (wm.w IS NOT NULL AND (r.t // {window_us} + 1) * {window_us} <= wm.w) AS late
           FROM r JOIN wm USING (b) WHERE r.t IS NOT NULL),
     fin AS (SELECT MAX(t) - 7200000000 AS f FROM r)
"""

WATERMARKED_ITEM_TOTALS_SQL = _classified_sql(_DAY_US) + f"""
SELECT make_timestamp(d * {_DAY_US}) AS "start", make_timestamp((d + 1) * {_DAY_US}) AS "end", item,
       SUM(quantity)::BIGINT AS totalQuantity
FROM c, fin WHERE NOT late AND (d + 1) * {_DAY_US} <= fin.f
GROUP BY d, item
"""

HOURLY_ITEM_TOTALS_SQL = _classified_sql(_HOUR_US) + f"""
SELECT make_timestamp(d * {_HOUR_US}) AS "start", make_timestamp((d + 1) * {_HOUR_US}) AS "end", item,
       SUM(quantity)::BIGINT AS totalQuantity
FROM c WHERE NOT late GROUP BY d, item
"""

LATE_ROWS_QUARANTINE_SQL = _classified_sql(_DAY_US) + """
SELECT id, make_timestamp(t) AS time, item, quantity, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       make_timestamp(w) AS watermark
FROM c WHERE late
"""

TABLE_REPLAY_SQL = f"""
SELECT DENSE_RANK() OVER (ORDER BY epoch_us(arrived_at) // {_HOUR_US}) - 1 AS batch_id, id,
       make_timestamp(epoch_us(time)) AS time, item, quantity, make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM purchases
"""

PASSTHROUGH_SQL = """
SELECT id, make_timestamp(epoch_us(time)) AS time, item, quantity, make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM purchases
"""

INGEST_SQL = f"""
SELECT id, make_timestamp(epoch_us(time)) AS time, item, quantity, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       CAST(make_timestamp(epoch_us(time) // {_DAY_US} * {_DAY_US}) AS DATE) AS event_date
FROM purchases
"""

LEDGER_SQL = """
SELECT id, make_timestamp(epoch_us(time)) AS time, item, quantity, make_timestamp(epoch_us(arrived_at)) AS arrived_at
FROM purchases
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY arrived_at, time NULLS LAST, item NULLS LAST, quantity NULLS LAST) = 1
"""

WATERMARK_DELAY_SQL = f"""
WITH r AS (SELECT *, epoch_us(arrived_at) // {_HOUR_US} AS b, epoch_us(time) AS t FROM purchases WHERE time IS NOT NULL),
     m AS (SELECT b, MAX(MAX(t)) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r GROUP BY b),
     d AS (SELECT unnest([0, 1, 2, 6, 12, 24, 48, 72])::INTEGER AS delay_hours),
     lost AS (SELECT delay_hours, t // {_DAY_US} AS day, coalesce(item, '') || (item IS NULL)::VARCHAR AS item, quantity
              FROM r JOIN m USING (b), d WHERE (t // {_DAY_US} + 1) * {_DAY_US} <= seen - delay_hours * {_HOUR_US})
SELECT delay_hours, COUNT(day) AS lost_rows, coalesce(SUM(quantity), 0)::BIGINT AS lost_quantity,
       COUNT(DISTINCT (day, item)) FILTER (day IS NOT NULL) AS damaged_totals
FROM d LEFT JOIN lost USING (delay_hours) GROUP BY delay_hours
"""

"""Start, run and read back streaming queries.

A streaming job here is declared as a DataFrame, started with a sink, a
trigger and its own progress (checkpoint) location, and read back as a static
DataFrame from what the sink committed:

* append mode writes new rows to a parquet file sink; the sink's commit log
  means readers only ever see whole micro-batches, and a restart on the same
  checkpoint adds no duplicates;
* complete mode hands every trigger's full result to ``foreachBatch``, which
  writes it as a new snapshot folder ``snapshot=<batch id>``; readers take the
  newest one, and a retried batch rewrites its own snapshot;
* update mode hands over only the rows that a trigger changed, which replace
  earlier ones in a :class:`~streamkit.sinks.latest.LatestTable`.

Every query gets its own checkpoint folder; two queries never share one.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from streamkit.session import listed
from streamkit.sinks.latest import LatestTable


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run.

    ``kind`` is ``default`` (next batch as soon as the last ends), ``interval``
    (every ``every``, e.g. ``"2 seconds"``), ``available_now`` (everything
    available, then stop) or ``continuous`` (continuous processing with a
    checkpoint every ``every``; only for map-like plans on sources and sinks
    that support it, such as Kafka).
    """

    kind: str = "available_now"
    every: str | None = None

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.kind == "default":
            return writer
        if self.kind == "interval":
            return writer.trigger(processingTime=self.every or "0 seconds")
        if self.kind == "available_now":
            return writer.trigger(availableNow=True)
        if self.kind == "continuous":
            return writer.trigger(continuous=self.every or "1 second")
        raise ValueError(f"unknown trigger kind {self.kind!r}")

    @property
    def stops_by_itself(self) -> bool:
        return self.kind == "available_now"


AVAILABLE_NOW = Trigger("available_now")


def run_to_end(query: StreamingQuery, trigger: Trigger, timeout: float | None = None) -> None:
    """Wait until ``query`` has processed what is there, stop it, and raise its error if it had one.

    A continuous query never says that it is done.  It is stopped once its
    source has brought nothing new between two of its checkpoints, or after
    ``timeout`` seconds, for a source that never pauses.  Queries with other
    triggers fail if they have not caught up by then.
    """
    if trigger.kind == "continuous":
        _wait_for_pause(query, timeout)
        query.stop()
    elif trigger.stops_by_itself:
        if query.awaitTermination(timeout) is False:
            query.stop()
            raise TimeoutError(f"the stream has not ended after {timeout} seconds")
    else:
        query.processAllAvailable()
        query.stop()
    error = query.exception()
    if error is not None:
        raise error


def _wait_for_pause(query: StreamingQuery, timeout: float | None) -> None:
    started, before = time.monotonic(), None
    while query.isActive and (timeout is None or time.monotonic() - started < timeout):
        progress = query.lastProgress
        if progress is not None:
            now = progress["batchId"], [source["endOffset"] for source in progress["sources"]]
            if before is not None and now[0] != before[0]:
                if now[1] == before[1]:
                    return
                before = now
            before = before or now
        time.sleep(0.2)


def start_append(
    df: DataFrame,
    out: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start an append-mode query writing new rows to a file sink at ``out``."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return trigger.apply(writer).start()


def run_append(
    df: DataFrame,
    out: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    partition_by: list[str] | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Run an append-mode query to its end and return what its sink holds."""
    spark = df.sparkSession
    query = start_append(df, out, checkpoint, trigger, partition_by=partition_by)
    run_to_end(query, trigger, timeout)
    return read_sink(spark, out, df.schema)


def read_sink(spark: SparkSession, out: str, schema: StructType | str) -> DataFrame:
    """What an append-mode query has committed to ``out``; empty if no batch ever ran."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not listed(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


def _snapshot_writer(
    out: str, finish: Callable[[DataFrame], DataFrame] | None
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        if finish is None:
            batch.write.mode("overwrite").parquet(f"{out}/snapshot={batch_id}")
            return
        # The finishing step may read the batch more than once (a sort samples
        # it first); keep it so the stateful plan above runs once per trigger.
        batch.persist()
        try:
            finish(batch).write.mode("overwrite").parquet(f"{out}/snapshot={batch_id}")
        finally:
            batch.unpersist()

    return write


def start_complete(
    df: DataFrame,
    out: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a complete-mode query keeping each trigger's full result as a snapshot.

    ``finish`` turns the full aggregate into the published table (a further
    static step such as ranking or sorting that a streaming plan cannot do).
    """
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(out, finish))
    )
    return trigger.apply(writer).start()


def read_latest_snapshot(spark: SparkSession, out: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete snapshot written by :func:`start_complete`.

    Only folder names are listed, and only the newest finished snapshot is
    read.  Before there is one the result is empty, of the given ``schema``.
    """
    ids = sorted((int(name.removeprefix("snapshot=")) for name in listed(spark, out) if name.startswith("snapshot=")), reverse=True)
    for snapshot in ids:
        path = f"{out}/snapshot={snapshot}"
        if "_SUCCESS" in listed(spark, path):
            return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return spark.createDataFrame([], schema or StructType())


def run_complete(
    df: DataFrame,
    out: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Run a complete-mode query to its end and return its newest snapshot."""
    spark = df.sparkSession
    query = start_complete(df, out, checkpoint, trigger, finish)
    run_to_end(query, trigger, timeout)
    empty = spark.createDataFrame([], df.schema)
    schema = (finish(empty) if finish is not None else empty).schema
    return read_latest_snapshot(spark, out, schema)


def start_update(df: DataFrame, table: LatestTable, checkpoint: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Start an update-mode query: each micro-batch writes only the rows it changed, which replace earlier ones in ``table``."""
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(table.update_handler())
    return trigger.apply(writer).start()


def run_foreach_batch(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
    timeout: float | None = None,
) -> None:
    """Run a query whose micro-batches go to ``handle(batch_df, batch_id)``.

    ``handle`` runs on the Spark driver and should only issue DataFrame writes;
    the data itself stays on the executors.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )
    query = trigger.apply(writer).start()
    run_to_end(query, trigger, timeout)

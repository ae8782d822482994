"""Shared plumbing for jobs: table paths, table streams and run folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamkit.session import job_dir
from streamkit.sinks.batches import batch_folders_handler
from streamkit.sinks.topics import publish, read_landed_messages
from streamkit.sources.files import parquet_stream, read_parquet
from streamkit.sources.replay import arrival_batches, attach_batch_ids
from streamkit.streaming.run import AVAILABLE_NOW, Trigger, run_append, run_complete, run_foreach_batch, run_to_end


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed table read as a stream of everything present and arriving, so many files per micro-batch at most."""
    return parquet_stream(spark, table_path(tables_dir, name), schema, max_files_per_trigger=max_files_per_trigger)


def complete_job(
    spark: SparkSession,
    name: str,
    aggregate: DataFrame,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Run a complete-mode aggregation to its end; return its newest snapshot."""
    root = job_dir(spark, name)
    return run_complete(aggregate, f"{root}/out", f"{root}/checkpoint", trigger, finish)


def append_job(
    spark: SparkSession,
    name: str,
    rows: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Run an append-mode query to its end; return every row its file sink committed."""
    root = job_dir(spark, name)
    return run_append(rows, f"{root}/out", f"{root}/checkpoint", trigger, partition_by)


def per_batch_job(
    spark: SparkSession,
    name: str,
    batched: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
    trigger: Trigger = AVAILABLE_NOW,
) -> str:
    """Run a per-batch query: ``transform`` of each batch goes to its ``batch_id`` folder.

    ``batched`` is a stream whose rows carry ``batch_id``.  Nothing is carried
    from one batch to the next.  Returns the output folder.  A batch that came
    in several micro-batches has a part from each, which the reader combines.
    """
    root = job_dir(spark, name)
    out = f"{root}/out"
    handler = batch_folders_handler(out, transform, batch_col="batch_id", fmt=fmt)
    run_foreach_batch(batched, handler, f"{root}/checkpoint", trigger)
    return out


def arrival_batched_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | None = None,
    unit_seconds: int = 3600,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed table as a stream whose rows carry their arrival batch.

    Batches are arrival units (hours by default) numbered from 0 in time
    order; see :func:`streamkit.sources.replay.arrival_batches`.
    """
    batches = arrival_batches(read_table(spark, tables_dir, name), "arrived_at", unit_seconds)
    stream = stream_table(spark, tables_dir, name, schema, max_files_per_trigger)
    return attach_batch_ids(stream, batches, "arrived_at", unit_seconds)


def publish_job(
    spark: SparkSession,
    name: str,
    messages: DataFrame,
    topic: str,
    bootstrap_servers: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Publish ``key, value`` messages to ``topic`` and return what was published.

    Without ``bootstrap_servers`` the topic is landed as files in the run folder.
    """
    root = job_dir(spark, name)
    landed = None if bootstrap_servers else f"{root}/topic"
    query = publish(messages, topic, f"{root}/checkpoint", bootstrap_servers, landed, trigger)
    run_to_end(query, trigger)
    if bootstrap_servers:
        published = (
            spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).load()
        )
        return published.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    return read_landed_messages(spark, landed)

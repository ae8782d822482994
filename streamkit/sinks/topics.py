"""Publishing to message topics.

Messages have a key (nullable), a value and a topic, as text or bytes.  With
broker addresses the Kafka sink publishes them (at least once; one progress
location per writing query).  Without a broker they are landed as files in
the broker's own record shape, which other jobs read back through
:mod:`streamkit.sources.topics`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamkit.streaming.run import AVAILABLE_NOW, Trigger, start_append


def encode_messages(df: DataFrame, value: Column, key: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, value`` as UTF-8 bytes, and the columns to ``keep``; a null key stays null."""
    key_col = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), value.cast("binary").alias("value"), *keep)


def publish(
    messages: DataFrame,
    topic: str,
    checkpoint: str,
    bootstrap_servers: str | None = None,
    landed_path: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query publishing ``key, value`` rows to ``topic``.

    Exactly one of ``bootstrap_servers`` (a Kafka cluster) and
    ``landed_path`` (a folder of landed topic records) must be given.
    """
    if (bootstrap_servers is None) == (landed_path is None):
        raise ValueError("give either bootstrap_servers or landed_path")
    if bootstrap_servers is not None:
        writer = (
            messages.select("key", "value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        return trigger.apply(writer).start()
    landed = messages.select("key", "value", F.lit(topic).alias("topic"))
    return start_append(landed, landed_path, checkpoint, trigger)


def relay_handler(
    targets: Callable[[DataFrame], dict[str, DataFrame]], landed_path: str | None = None, bootstrap_servers: str | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that sends each micro-batch to several topics.

    ``targets`` gives the messages for each topic: ``key``, ``value`` and where
    they came from, ``partition`` and ``offset``.  A batch that stopped between
    two topics is sent again with the same records.  Landed topics have a folder
    per micro-batch, which is then replaced, so each message is there exactly
    once.  A broker may get it twice; both copies carry their origin as headers,
    by which a consumer can tell.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for topic, messages in targets(batch).items():
                if bootstrap_servers is None:
                    messages.write.mode("overwrite").parquet(f"{landed_path}/topic={topic}/batch={batch_id}")
                    continue
                origin = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in ("partition", "offset")]
                (
                    messages.select("key", "value", F.array(*origin).alias("headers"))
                    .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("includeHeaders", "true").option("topic", topic).save()
                )
        finally:
            batch.unpersist()

    return handle


def read_landed_messages(spark, landed_path: str) -> DataFrame:
    """Messages landed by :func:`publish`, key and value decoded as text."""
    rows = spark.read.schema("key binary, value binary, topic string").parquet(landed_path)
    return rows.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))

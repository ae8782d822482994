"""Per-batch output folders.

Each batch's result goes to its own folder ``<batch column>=<id>``.  Rows of one
batch may come in several micro-batches, so these folders are in one per
micro-batch, ``part=<micro-batch id>``.  A retried micro-batch replaces exactly
that one: nothing is doubled, and what other micro-batches wrote stays.
Readers combine the parts of a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "part"


def write_batch_folders(df: DataFrame, out: str, batch_col: str, part: int, fmt: str = "parquet") -> None:
    """Write ``df`` as part ``part`` of each batch in ``batch_col``, replacing that part.

    Rows are range-partitioned by batch first, so each task writes a run of
    whole batches and a micro-batch holding many batches does not write a
    file per task and batch.  The second sort key (a hash of the row) lets a
    batch holding a large share of the rows span several tasks.  Range
    partitioning samples its input, so the rows are kept and computed once.
    """
    df = df.persist()
    try:
        clustered = df.repartitionByRange(F.col(batch_col), F.xxhash64(*[F.col(c) for c in df.columns]))
        (
            clustered.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(batch_col)
            .format(fmt)
            .save(f"{out}/{PART}={part}")
        )
    finally:
        df.unpersist()


def batch_folders_handler(
    out: str,
    transform: Callable[[DataFrame], DataFrame],
    batch_col: str | None = None,
    fmt: str = "parquet",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler writing ``transform(batch)`` per batch folder.

    With ``batch_col`` the rows carry their batch number (a replayed or
    backfilled feed, where one micro-batch may hold several batches or a part
    of one); without it the micro-batch id is the batch number, as on a live
    feed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch if batch_col else batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_batch_folders(transform(rows), out, batch_col or "batch_id", batch_id, fmt)

    return handle

"""Turn a stored table into an ordered stream of numbered batches.

Landed data carries its arrival time.  Grouping rows by arrival unit (an hour
by default) gives the batches a live feed would have produced: batch 0 is the
earliest unit with rows, and each later unit with rows is the next number.

:func:`arrival_batches` computes that numbering from the table itself.  Only
the distinct arrival units are numbered, so the work on one partition is
bounded by the time span (24 rows a day), never by the number of rows.

:class:`BatchReplay` backfills through a streaming pipeline: it publishes the
table slice by slice (each slice a run of whole batches, in batch order) into
a landing folder and runs the query once per slice with the ``availableNow``
trigger on one checkpoint.  Each slice therefore becomes exactly one
micro-batch, every row of a batch is delivered before any row of a later
batch, and stopping after any slice and starting again on the same
checkpoint continues with the next slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from streamkit.functions.time import floor_time
from streamkit.session import listed, work_root
from streamkit.streaming.run import AVAILABLE_NOW, run_to_end


def arrival_batches(
    table: DataFrame, arrival: str | Column, unit_seconds: int = 3600
) -> DataFrame:
    """``batch_start, batch_id``: each arrival unit with rows and its number.

    The global numbering runs over the distinct units only, whose count is
    the time span divided by the unit.
    """
    arrival = F.col(arrival) if isinstance(arrival, str) else arrival
    units = table.select(floor_time(arrival, unit_seconds).alias("batch_start")).distinct()
    numbering = Window.orderBy("batch_start")
    numbered = units.select("batch_start", (F.row_number().over(numbering) - 1).cast("long").alias("batch_id"))
    # Computed once and kept in the shared checkpoint folder: the table is
    # counted and then joined to every row, and its lineage is a full scan.
    work_root(table.sparkSession)
    return numbered.checkpoint()


# Arrival units are few (one per hour of data), so their table is broadcast
# to every task instead of shuffling the rows; past this size it is joined
# with a shuffle instead.
_BROADCAST_MAX_UNITS = 2_000_000


def attach_batch_ids(
    df: DataFrame,
    batches: DataFrame,
    arrival: str | Column,
    unit_seconds: int = 3600,
) -> DataFrame:
    """Add ``batch_start`` and ``batch_id`` to every row of ``df`` (static or streaming).

    A stream may bring units that landed after ``batches`` was numbered.  Their
    rows are kept: a unit after the last numbered one gets that number plus the
    units between them, an earlier one a negative number, its distance from the last.
    """
    arrival = F.col(arrival) if isinstance(arrival, str) else arrival
    keyed = df.withColumn("batch_start", floor_time(arrival, unit_seconds))
    units, last_start, last_id = batches.agg(
        F.count("*"), F.coalesce(F.unix_seconds(F.max("batch_start")), F.lit(0)), F.coalesce(F.max("batch_id"), F.lit(0))).first()
    side = F.broadcast(batches) if units <= _BROADCAST_MAX_UNITS else batches
    distance = F.floor((F.unix_seconds("batch_start") - last_start) / unit_seconds)
    unnumbered = F.when(distance > 0, distance + last_id).otherwise(distance)
    return keyed.join(side, "batch_start", "left").withColumn("batch_id", F.coalesce("batch_id", unnumbered))


class BatchReplay:
    """Replay ``table`` as a stream in order of its ``batch_id`` column.

    ``batches_per_slice`` whole batches, or an even share if ``slices`` is
    given, are published per micro-batch (all of them at once with neither).
    The table is staged once under ``root``, partitioned by slice; publishing a
    slice copies only that slice's partition into the landing folder, so the
    input is scanned once however many slices there are, and nothing passes
    through the driver.

    All progress is in ``root``: a replay created there again, in this process
    or another, takes over the staged slices and goes on after the last
    published one.
    """

    def __init__(
        self,
        table: DataFrame,
        root: str,
        batch_col: str = "batch_id",
        batches_per_slice: int | None = None,
        slices: int | None = None,
    ) -> None:
        self.spark: SparkSession = table.sparkSession
        self.schema = table.schema
        self.landing = f"{root}/landing"
        self.staging = f"{root}/staging"
        if "_SUCCESS" not in listed(self.spark, self.staging):
            first, last = table.agg(F.min(batch_col), F.max(batch_col)).head()
            span = 1 if first is None else last - first + 1
            width = batches_per_slice or -(-span // (slices or 1))
            slice_no = F.coalesce(F.floor((F.col(batch_col) - F.lit(first)) / F.lit(width)).cast("long"), F.lit(0).cast("long"))
            table.withColumn("_slice", slice_no).write.mode("overwrite").partitionBy("_slice").parquet(self.staging)
        self.slices = sorted(int(n.removeprefix("_slice=")) for n in listed(self.spark, self.staging) if n.startswith("_slice="))
        published = {n for n in listed(self.spark, self.landing) if "_SUCCESS" in listed(self.spark, f"{self.landing}/{n}")}
        self.published = sum(self._folder(i) in published for i in range(len(self.slices)))
        self._unfinished = self.published > 0  # the last slice may not have been processed

    @staticmethod
    def _folder(number: int) -> str:
        return f"slice={number:06d}"

    def stream(self) -> DataFrame:
        """The landing folder as a stream with the table's schema."""
        return (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.landing)
        )

    def publish_next(self) -> bool:
        """Publish the next slice; ``False`` when all are published."""
        if self.published >= len(self.slices):
            return False
        staged = self.spark.read.schema(StructType(self.schema.fields + [StructField("_slice", LongType())])).parquet(self.staging)
        rows = staged.where(F.col("_slice") == self.slices[self.published]).drop("_slice")
        rows.write.mode("overwrite").parquet(f"{self.landing}/{self._folder(self.published)}")
        self.published += 1
        return True

    def run(
        self,
        start_query: Callable[[DataFrame], StreamingQuery],
        slices: int | None = None,
    ) -> int:
        """Publish up to ``slices`` more slices, one ``availableNow`` run each.

        ``start_query`` builds and starts the query on the replay stream; it must
        use the ``availableNow`` trigger and the same checkpoint every time.
        Returns the number of slices published.
        """
        if self._unfinished:
            run_to_end(start_query(self.stream()), AVAILABLE_NOW)
            self._unfinished = False
        done = 0
        while (slices is None or done < slices) and self.publish_next():
            run_to_end(start_query(self.stream()), AVAILABLE_NOW)
            done += 1
        return done

"""A result table in which a new row replaces the earlier one with the same key.

A query in update mode emits only the rows that a micro-batch changed.  Each
batch's rows are written to a folder of their own, so a retried batch replaces
exactly what it wrote before, and nothing that stays the same is written again.
Readers take the newest row of each key.  Folding the changes into a base from
time to time keeps reads short.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamkit.session import listed


class LatestTable:
    """The table at ``path`` with ``schema``, one row per combination of ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> None:
        self.spark, self.path, self.keys, self.schema = spark, path, list(keys), schema

    def _newest_base(self) -> int:
        """The last batch in the newest finished base, or -1."""
        found = sorted((int(n.removeprefix("upto=")) for n in listed(self.spark, f"{self.path}/base")), reverse=True)
        return next((n for n in found if "_SUCCESS" in listed(self.spark, f"{self.path}/base/upto={n}")), -1)

    def changes(self) -> DataFrame:
        """All changed rows ever emitted, with the ``batch`` that changed them."""
        schema = StructType([*self.schema.fields, StructField("batch", LongType())])
        if not listed(self.spark, f"{self.path}/changes"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/changes")

    def read(self) -> DataFrame:
        """The newest row of each key."""
        base = self._newest_base()
        rows = self.changes().where(F.col("batch") > base)
        if base >= 0:
            rows = rows.union(self.spark.read.schema(self.schema).parquet(f"{self.path}/base/upto={base}").withColumn("batch", F.lit(base).cast("long")))
        names = self.schema.fieldNames()
        values = F.struct(*[F.col(c) for c in names if c not in self.keys])
        newest = rows.groupBy(*self.keys).agg(F.max_by(values, "batch").alias("_newest"))
        return newest.select(*[F.col(c) if c in self.keys else F.col("_newest").getField(c).alias(c) for c in names])

    def compact(self, batch: int) -> None:
        """Fold all changes up to ``batch`` into a new base; folders that it makes obsolete stay where they are."""
        self.read().write.mode("overwrite").parquet(f"{self.path}/base/upto={batch}")

    def update_handler(self, compact_every: int = 100) -> Callable[[DataFrame, int], None]:
        """``foreachBatch`` handler for a query in update mode."""

        def handle(batch: DataFrame, batch_id: int) -> None:
            batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")
            if batch_id and batch_id % compact_every == 0:
                self.compact(batch_id)

        return handle

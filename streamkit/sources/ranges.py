"""Generated number sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def doubled_range(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """The integers 1 to ``n`` as ``number`` with ``doubled = 2 * number``.

    ``spark.range`` generates the numbers on the executors, split into
    ``partitions`` slices, without any driver-side list.
    """
    numbers = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "number")
    return numbers.select("number", (F.col("number") * 2).alias("doubled"))

"""Jobs whose result is an estimate, checked against the exact answer."""

from pyspark.sql import functions as F

from streamkit.plans import purchases


def test_distinct_items_per_day_within_five_percent(spark, sf0001):
    estimate = purchases.daily_distinct_items_approx(spark, sf0001)
    exact = (
        spark.read.parquet(f"{sf0001}/purchases.parquet")
        .where(F.col("time").isNotNull())
        .groupBy(F.window("time", "1 day").start.alias("start"))
        .agg(F.countDistinct("item").alias("exact"))
    )
    joined = estimate.join(exact, "start", "full").collect()
    assert joined
    for row in joined:
        assert row["distinctItems"] is not None and row["exact"] is not None
        assert abs(row["distinctItems"] - row["exact"]) <= 0.05 * row["exact"]

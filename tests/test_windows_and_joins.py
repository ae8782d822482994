"""Windows, rankings and join cardinalities on rows built here."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from streamkit.operators.joins import equi_join
from streamkit.operators.windows import (
    bucket_partials,
    sliding_from_partials,
    top_per_window,
    window_aggregate,
)

UTC = dt.timezone.utc


def test_midnight_event_opens_the_new_day_and_24_sliding_windows(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 2, 0, 0, tzinfo=UTC), "x", 1)], "time timestamp, item string, quantity int")
    daily = window_aggregate(df, "time", 86400, [F.sum("quantity").alias("t")]).collect()
    assert [r["start"] for r in daily] == [dt.datetime(2024, 3, 2)]
    sliding = sliding_from_partials(bucket_partials(df, "time", "quantity", 3600), 86400, 3600, total="t")
    assert sliding.count() == 24
    assert sliding.agg(F.max("start")).head()[0] == dt.datetime(2024, 3, 2)


def test_sliding_sums_equal_the_window_expansion(spark):
    rows = [(dt.datetime(2024, 3, 1, h, m, tzinfo=UTC), item, q)
            for h, m, item, q in [(0, 5, "a", 1), (0, 59, "a", None), (5, 0, "b", -2), (23, 59, "a", 4), (1, 0, None, 3)]]
    rows.append((None, "a", 100))
    df = spark.createDataFrame(rows, "time timestamp, item string, quantity int")
    fast = sliding_from_partials(bucket_partials(df, "time", "quantity", 3600, ["item"]), 86400, 3600, ["item"], "t")
    direct = window_aggregate(df, "time", 86400, [F.sum("quantity").alias("t")], ["item"], slide_seconds=3600)
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def test_top_per_window_keeps_ties_and_skips_all_null_windows(spark):
    df = spark.createDataFrame(
        [(1, "a", 5), (1, "b", 5), (1, "c", 1), (2, "a", None), (3, "z", -1)], "start int, item string, t long"
    )
    got = sorted((r["start"], r["item"]) for r in top_per_window(df, "t").collect())
    assert got == [(1, "a"), (1, "b"), (3, "z")]


def test_join_cardinalities(spark):
    left = spark.createDataFrame([(k,) for k in (0, 1, 2, 3)] + [(None,)], "band long")
    right = spark.createDataFrame([(k,) for k in (0, 1, 3, 4)], "band_id long")
    counts = {how: equi_join(left, right, "band", "band_id", how).count()
              for how in ("inner", "left", "right", "full", "left_semi", "left_anti")}
    assert counts == {"inner": 3, "left": 5, "right": 4, "full": 6, "left_semi": 3, "left_anti": 2}


def test_salted_join_equals_the_plain_join(spark):
    from streamkit.operators.joins import salted_equi_join

    # One hot key holds most of the left rows.
    left = spark.createDataFrame([(i, 1 if i % 4 else i % 7) for i in range(200)] + [(999, None)], "id long, band long")
    right = spark.createDataFrame([(k, f"b{k}") for k in range(5)], "band_id long, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, equi_join(left, right, "band", "band_id", how).collect()), key=str)
        salted = sorted(map(tuple, salted_equi_join(left, right, "band", "band_id", how, buckets=4).collect()), key=str)
        assert salted == plain


def test_only_crowded_bands_are_copied(spark):
    from streamkit.operators.joins import crowded_keys, salted, time_bounded_join

    bands_of_players = [1] * 30 + [2, 2, 99, None, None, None, None]
    players = spark.createDataFrame(list(enumerate(bands_of_players)), "player_id long, band long").withColumn("at", F.lit(0).cast("timestamp"))
    bands = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "band_id long").withColumn("seen", F.lit(60).cast("timestamp"))
    crowded = crowded_keys(players, "band", 1)
    assert crowded == [1]
    spread, copied, _ = salted(players, bands, 4, "band", "band_id", crowded)
    copies = Counter(r["band_id"] for r in copied.collect())
    assert copies == {1: 4, 2: 2, 3: 1, None: 1}
    salts = {band: {r["_salt"] for r in spread.where(F.col("band").eqNullSafe(band)).collect()} for band in (1, 2, None)}
    assert len(salts[1]) > 1 and salts[2] == {0} and len(salts[None]) > 1
    plain = players.join(bands, F.col("band") == F.col("band_id"), "left")
    for keys in (crowded, []):
        joined = time_bounded_join(players, bands, "band", "band_id", "at", "seen", 3600, "left", 4, keys)
        assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, plain.collect()))

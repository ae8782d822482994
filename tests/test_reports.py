"""Click attribution, schema drift and demand forecasts against plain-Python versions of their rules."""

import json
import os
from collections import Counter
from datetime import UTC, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamkit.operators.joins import latest_before_join
from streamkit.plans import cars, purchases

START = datetime(2024, 1, 1, tzinfo=UTC)


def test_latest_match_at_slot_borders_and_ties(spark):
    def at(seconds):
        return START + timedelta(seconds=seconds)

    rows = [(1, 7, at(0)), (2, 7, at(3600)), (3, 7, at(3599)), (4, 8, at(50)), (5, None, at(50)), (6, 7, None), (7, 7, at(90_000)), (8, 7, at(90_001)), (2, 7, at(3600))]
    matches = [(7, at(0), 10), (7, at(0), 11), (7, at(3600), 9), (7, at(3600), 8), (None, at(10), 12), (7, None, 13), (8, at(51), 14)]
    left = spark.createDataFrame(rows, "id int, user int, t timestamp")
    right = spark.createDataFrame(matches, "user int, seen timestamp, m int")
    found = latest_before_join(left, right, "user", "t", "seen", ["m"], 86_400).select("id", "m").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(1, 11), (2, 9), (2, 9), (3, 11), (4, None), (5, None), (6, None), (7, 9), (8, None)], key=repr)


# Made up for the test: a feed whose records drift from the declared schema or are broken.
DRIFTED = [
    '{"Name":"a","Horsepower":"90","Extra":{"x":1,"x":2}}', '{"Name":null,"Year":[1],"name":true}', '{"Name":1,"Name":"last"}', " {} ", '{"Weight_in_lbs":1.5e300,"":0}',
    '{"Name":"a"} more', '{"Name":"a"}]', '{"Name":"a"},{"Name":"b"}', "null", "5", '"text"', "[]", "", None, "{'Name':1}", '{"Name":NaN}', '{"Name":01}', '[{"Name":"a"}]',
]


def drift_report(feed):
    """The report by plain Python over (json, arrived_at)."""
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    declared = {name: "string" if name in ("Name", "Year", "Origin") else "number" for name in cars.CAR_FIELDS}

    def refuse(constant):
        raise ValueError(constant)

    seen = {}
    for text, arrived in feed:
        try:
            record = json.loads(text, parse_constant=refuse)
        except (TypeError, ValueError):
            record = None
        types = {(None, "invalid")}
        if isinstance(record, dict):
            types = {(k, kinds[type(v)]) for k, v in record.items()} | {(k, "missing") for k in declared if k not in record}
        for key in types:
            seen.setdefault(key, []).append(arrived)
    return {(*key, len(t), min(t), max(t), key[0] in declared and key[1] in (declared[key[0]], "null")) for key, t in seen.items()}


def test_schema_drift_of_broken_records(spark, tmp_path):
    feed = [(text, datetime(2024, 1, 1 + i)) for i, text in enumerate(DRIFTED)]
    spark.createDataFrame(feed, "json string, arrived_at timestamp").write.parquet(f"{tmp_path}/car_records.parquet")
    assert {tuple(r) for r in cars.schema_drift(spark, str(tmp_path)).collect()} == drift_report(feed)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_schema_drift_of_the_feed(spark, data_dir, tables):
    path = os.path.join(data_dir, tables)
    feed = spark.read.parquet(f"{path}/car_records.parquet").select("json", "arrived_at").collect()
    report = [tuple(r) for r in cars.schema_drift(spark, path).collect()]
    assert len(report) == len(set(report))
    assert set(report) == drift_report(feed)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("day", [22, 25])
def test_forecast_beats_simple_ones(spark, data_dir, tables, day):
    path, cutoff = os.path.join(data_dir, tables), datetime(2024, 3, day, tzinfo=UTC)
    rows = pd.read_parquet(f"{path}/purchases.parquet")
    rows["item"] = rows["item"].fillna("(none)")
    known = rows[rows.arrived_at < cutoff]

    def totals(frame, since):
        return Counter(frame[(frame.time >= since) & (frame.time < since + timedelta(days=7))].groupby("item").quantity.sum().to_dict())

    actual, week_before = totals(rows, cutoff), totals(known, cutoff - timedelta(days=7))
    found = {r["item"] or "(none)": r["forecast"] for r in purchases.item_demand_forecast(spark, path, cutoff).collect()}
    assert set(found) == set(known["item"])
    error = sum(abs(forecast - actual[item]) for item, forecast in found.items())
    assert error < sum(abs(actual[item]) for item in found)
    assert error < sum(abs(week_before[item] - actual[item]) for item in found)


def test_forecast_ignores_later_arrivals_and_bounds_bulk_orders(spark, tmp_path):
    cutoff = datetime(2024, 3, 25, tzinfo=UTC)
    rows = [(str(i), cutoff - timedelta(days=1 + i % 21), "mug", 2, cutoff - timedelta(hours=1)) for i in range(210)]
    rows += [("bulk", cutoff - timedelta(days=d), "mug", 10_000, cutoff - timedelta(hours=1)) for d in (3, 10)]
    rows += [("n", None, None, None, cutoff - timedelta(hours=1)), ("late", cutoff - timedelta(days=2), "cup", 5, cutoff)]
    spark.createDataFrame(rows, purchases.LANDED_PURCHASE_SCHEMA).write.parquet(f"{tmp_path}/purchases.parquet")
    found = purchases.item_demand_forecast(spark, str(tmp_path), cutoff)
    assert dict(map(tuple, found.collect())) == {"mug": 142.0, None: 0.0}
    spark.createDataFrame([], purchases.LANDED_PURCHASE_SCHEMA).write.parquet(f"{tmp_path}/none/purchases.parquet")
    assert purchases.item_demand_forecast(spark, f"{tmp_path}/none").where(F.col("forecast").isNotNull()).isEmpty()

"""File sources, read as streams over files written by the tests."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from streamkit.operators.records import conform_schema
from streamkit.sources.files import csv_stream, json_stream, new_files_only, text_stream
from streamkit.sources.ranges import doubled_range
from streamkit.streaming.run import run_append

STOCK_SCHEMA = StructType(
    [StructField("company", StringType()), StructField("date", DateType()), StructField("value", DoubleType())]
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_text_stream_reads_lines_of_present_files(spark, tmp_path):
    _write(f"{tmp_path}/in/a.txt", "hello world\n\n  spaced \n")
    _write(f"{tmp_path}/in/b.txt", "ß\n")
    got = run_append(text_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/ck")
    assert sorted(r["value"] for r in got.collect()) == ["", "  spaced ", "hello world", "ß"]


def test_csv_stream_uses_the_declared_schema_and_date_pattern(spark, tmp_path):
    _write(f"{tmp_path}/in/abc-000.csv", "ABC,Mar 7 2004,12.5\nABC,Feb 30 2004,13\nABC,Mar 8 2004,n/a\n")
    got = run_append(csv_stream(spark, f"{tmp_path}/in", STOCK_SCHEMA), f"{tmp_path}/out", f"{tmp_path}/ck")
    rows = sorted((r["date"] is not None, r["value"]) for r in got.collect() if r["date"] != dt.date(2004, 3, 8))
    assert (True, 12.5) in rows
    assert got.count() == 3


def test_json_stream_nulls_bad_fields(spark, tmp_path):
    schema = StructType([StructField("id", StringType()), StructField("quantity", LongType())])
    _write(f"{tmp_path}/in/p.json", '{"id": "a", "quantity": 2}\n{"id": "b", "quantity": "two"}\n')
    got = run_append(json_stream(spark, f"{tmp_path}/in", schema), f"{tmp_path}/out", f"{tmp_path}/ck")
    assert sorted((r["id"], r["quantity"]) for r in got.collect()) == [("a", 2), ("b", None)]


def test_new_files_only_skips_files_landed_before_the_cut_off(spark, tmp_path):
    _write(f"{tmp_path}/in/old.txt", "old\n")
    _write(f"{tmp_path}/in/new.txt", "new\n")
    week_ago = time.time() - 7 * 86400
    os.utime(f"{tmp_path}/in/old.txt", (week_ago, week_ago))
    since = dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=1)
    lines = new_files_only(text_stream(spark, f"{tmp_path}/in"), since).select("value")
    got = run_append(lines, f"{tmp_path}/out", f"{tmp_path}/ck")
    assert [r["value"] for r in got.collect()] == ["new"]


def test_conform_schema_binds_by_name_and_rejects_missing_fields(spark):
    df = spark.createDataFrame([("2", "x", "1.5")], "value string, company string, extra string")
    schema = StructType([StructField("company", StringType()), StructField("value", DoubleType())])
    assert [tuple(r) for r in conform_schema(df, schema).collect()] == [("x", 2.0)]
    with pytest.raises(ValueError):
        conform_schema(df.drop("value"), schema)


def test_doubled_range_is_generated_on_executors(spark):
    df = doubled_range(spark, 1000, partitions=4)
    assert df.rdd.getNumPartitions() == 4
    row = df.agg({"number": "sum", "doubled": "sum"}).head()
    assert (row["sum(number)"], row["sum(doubled)"]) == (500500, 1001000)


def test_continuous_trigger_copies_a_rate_stream(spark):
    from streamkit.streaming.run import Trigger

    # One partition: continuous tasks hold their cores for the life of the query.
    rows = spark.readStream.format("rate").option("rowsPerSecond", 50).option("numPartitions", 1).load().select("value")
    writer = rows.writeStream.format("memory").queryName("continuous_copy").outputMode("append")
    query = Trigger("continuous", "1 second").apply(writer).start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.sql("SELECT COUNT(*) FROM continuous_copy").head()[0] == 0:
            time.sleep(1)
    finally:
        query.stop()
    assert spark.sql("SELECT COUNT(*) FROM continuous_copy").head()[0] > 0

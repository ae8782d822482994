"""Column functions and stateless operators on small rows built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from streamkit.functions.fields import FieldSpec
from streamkit.functions.time import floor_time, utc_date, years_between
from streamkit.operators.records import (
    explode_columns,
    filter_above,
    filter_max_length,
    filter_not_equal,
    parse_delimited,
    parse_json_column,
)
from streamkit.plans.cars import CAR_SCHEMA, parse_cars
from streamkit.plans.people import parse_people
from streamkit.plans.stocks import parse_prices


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField(name, StringType())]))


def test_years_between_handles_leap_days_and_future_dates(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1)),
            (dt.date(2030, 6, 1), dt.date(2024, 4, 1)), (dt.date(1990, 4, 1), dt.date(2024, 4, 1))]
    df = spark.createDataFrame(rows, "b date, a date")
    got = [r[0] for r in df.select(years_between(F.col("b"), F.col("a"))).collect()]
    assert got == [0, 1, -6, 34]


def test_floor_time_and_utc_date_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        row = df.select(F.unix_seconds(floor_time(F.col("t"), 86400)), utc_date(F.col("t"))).head()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    assert row[1] == dt.date(2024, 3, 1)


def test_json_parse_nulls_only_bad_fields(spark):
    schema = StructType([StructField("a", LongType()), StructField("b", StringType())])
    df = _one_col(spark, ["junk", '{"a":"x","b":"y"}', '{"a": 3, "b": 4}', "[1]", "null", '{"A": 1}'], "json")
    got = [tuple(r) for r in parse_json_column(df, "json", schema).collect()]
    assert got == [(None, None), (None, "y"), (3, "4"), (None, None), (None, None), (None, None)]


def test_car_parse_keeps_every_line(spark):
    # Made-up feed lines, including malformed and mistyped ones.
    lines = [
        '{"Name": "a\'b", "Horsepower": 141, "Origin": "usa"}',
        '{"name": "lower", "Horsepower": "n/a", "Cylinders": "eight"}',
        "",
        '{"Name": "x", "Horsepower": 130.5}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "record_id long, json string")
    parsed = parse_cars(df).orderBy("record_id").collect()
    assert len(parsed) == 4
    assert parsed[0]["Name"] == "a'b" and parsed[0]["Horsepower"] == 141 and parsed[0]["Origin"] == "usa"
    assert parsed[1]["Name"] is None and parsed[1]["Horsepower"] is None and parsed[1]["Cylinders"] is None
    assert all(parsed[2][f] is None for f in CAR_SCHEMA.fieldNames())
    assert parsed[3]["Horsepower"] is None


def test_filters_at_their_edges(spark):
    lengths = _one_col(spark, ["", "12345", "123456", "äöü ß"])
    assert sorted(r[0] for r in filter_max_length(lengths, "v", 5).collect()) == ["", "12345", "äöü ß"]
    hp = spark.createDataFrame([(None,), (140,), (141,)], "h long")
    assert [r[0] for r in filter_above(hp, "h", 140, null_as=0).collect()] == [141]
    origins = _one_col(spark, ["USA", "usa", None, "Japan"])
    assert sorted(r[0] for r in filter_not_equal(origins, "v", "USA").collect()) == ["Japan", "usa"]


def test_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(100,), (None,), (200,)], "h long")
    assert df.agg(F.avg("h")).head()[0] == 150


def test_person_lines_drop_invalid_ones(spark):
    # Made-up person lines; the ssn values are invented.
    lines = [
        "1:Ann::Lee:F:2000-02-29:000-00-0000:80001",
        "2:Bo:Q:Ng:M:1975-13-40:000-00-0001:50000",
        "x:Cy::Do:M:1980-01-01:000-00-0002:50000",
        "3:Di::Ek:X:1980-01-01:000-00-0003:85000.50",
        "4:Ed::Fa:M:1980-01-01:000-00-0004",
        "5:Fi::Go::1980-01-01:000-00-0005:99999999999",
        "6:Gu::Ha:female:2031-01-01:000-00-0006:-5:extra",
        "",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = [(r["id"], r["middleName"], r["gender"], r["salary"]) for r in parse_people(df).orderBy("id").collect()]
    assert got == [(1, "", "F", 80001), (6, "", "female", -5)]


def test_price_lines_parse_strictly(spark):
    lines = ["ABC,Mar 7 2004,12.5", "ABC,Feb 30 2004,1", "ABC,July 4 2004, 3 ", "ABC,2004-03-07,n/a",
             "ABC,Mar 7 2004,1,234.5", "", "company,date,value", "ABC"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = [tuple(r) for r in parse_prices(df).collect()]
    assert got == [
        ("ABC", dt.date(2004, 3, 7), 12.5), ("ABC", None, 1.0), ("ABC", None, 3.0), ("ABC", None, None),
        ("ABC", dt.date(2004, 3, 7), 1.0), ("company", None, None), ("ABC", None, None),
    ]


def test_delimited_parse_ignores_extra_fields(spark):
    df = spark.createDataFrame([("1710460800000,blue,extra",), ("x,red",), ("1710460800000",), ("1710460800000, blue",)], "line string")
    specs = [FieldSpec("created", "epoch_millis"), FieldSpec("color")]
    got = [r["color"] for r in parse_delimited(df, "line", ",", specs, min_fields=2, required=("created",)).collect()]
    assert got == ["blue", " blue"]


def test_explode_columns_keeps_duplicates(spark):
    df = spark.createDataFrame([("a", "a"), ("b", "")], "f string, m string")
    assert sorted(r[0] for r in explode_columns(df, ["f", "m"]).collect()) == ["", "a", "a", "b"]

"""Values that look like numbers or JSON but are neither."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from streamkit.functions.fields import FieldSpec
from streamkit.operators.records import parse_delimited, parse_json_column


def test_only_plain_numbers_are_prices(spark):
    texts = ["12.5", " 7 ", "-1e3", ".5", "12d", "0x1p3", "NaN", "inf", "Infinity", "", "1,2"]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    got = parse_delimited(lines, "line", ";", [FieldSpec("price", "double")], keep=("i",)).orderBy("i").collect()
    assert [r["price"] for r in got] == [12.5, 7.0, -1000.0, 0.5] + [None] * 7


def test_a_carriage_return_is_no_digit(spark):
    lines = spark.createDataFrame([("80000",), ("80000\r",), ("80000\n",)], "line string")
    got = parse_delimited(lines, "line", ";", [FieldSpec("salary", "int")])
    assert got.where(F.col("salary").isNotNull()).count() == 1


@pytest.mark.parametrize("line", ["{'Name': 'x'}", '{"Weight": NaN}', '{"Weight": "NaN"}'])
def test_lenient_json_is_refused(spark, line):
    schema = StructType([StructField("Name", StringType()), StructField("Weight", DoubleType())])
    got = parse_json_column(spark.createDataFrame([(line,)], "line string"), "line", schema).first()
    assert (got["Name"], got["Weight"]) == (None, None)


@pytest.mark.parametrize("line, expected", [
    ('{"Name":"a"}  ', "a"),
    ('{"Name":"a"} trailing', None),
    ('{"Name":"a"} {"Name":"b"}', None),
    ('{"Name":"a"},{"Name":"b"}', None),
    ('[{"Name":"a"}]', None),
    ('{"Name":true}', None),
    ('{"Name":{"a": 1}}', None),
    ('{"Name":1.50}', "1.50"),
    ('{"Name":1e3}', "1e3"),
    ('{"x":{"Name":2.5},"y":"\\"Name\\":7","Name":7.10,"z":1}', "7.10"),
    ('{"name":"a"}', None),
    ("", None),
    (None, None),
])
def test_text_fields_keep_text_and_numbers_as_written(spark, line, expected):
    schema = StructType([StructField("Name", StringType())])
    rows = parse_json_column(spark.createDataFrame([(line,)], "line string"), "line", schema).collect()
    assert [r["Name"] for r in rows] == [expected]

"""Person records from a colon-separated line feed.

A line is ``id:firstName:middleName:lastName:gender:birthDate:ssn:salary``.
It is valid when it has at least eight fields (more are ignored), ``id`` and
``salary`` are 32-bit integers written as an optional sign and digits, and
``birthDate`` is a real ``yyyy-mm-dd`` date.  Text fields are kept exactly,
possibly empty.  Invalid lines are dropped and never stop a job; repeated ids
are kept.  Per-batch jobs group lines by arrival hour, numbered from 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from streamkit.functions.fields import FieldSpec
from streamkit.functions.time import years_between
from streamkit.operators.records import explode_columns, filter_above, parse_delimited
from streamkit.plans.common import arrival_batched_stream, per_batch_job, read_table

# Positional fields of a person line.
PERSON_FIELDS = [
    FieldSpec("id", "int"),
    FieldSpec("firstName"),
    FieldSpec("middleName"),
    FieldSpec("lastName"),
    FieldSpec("gender"),
    FieldSpec("birthDate", "date"),
    FieldSpec("ssn"),
    FieldSpec("salary", "int"),
]
PERSON_SCHEMA = StructType(
    [
        StructField("id", IntegerType()),
        StructField("firstName", StringType()),
        StructField("middleName", StringType()),
        StructField("lastName", StringType()),
        StructField("gender", StringType()),
        StructField("birthDate", DateType()),
        StructField("ssn", StringType()),
        StructField("salary", IntegerType()),
    ]
)
REQUIRED = ("id", "birthDate", "salary")


def parse_people(lines: DataFrame, keep: tuple[str, ...] = (), valid_flag: str | None = None) -> DataFrame:
    """Valid person records from a ``line`` column, static or streaming.

    With ``valid_flag`` every line is kept and the flag marks the valid ones.
    """
    return parse_delimited(
        lines, "line", ":", PERSON_FIELDS, keep=keep, min_fields=8, required=REQUIRED, valid_flag=valid_flag
    )


def people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_people(read_table(spark, tables_dir, "people_lines"))


def parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed person records; malformed lines dropped without failing."""
    return people(spark, tables_dir)


def ages(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """``"first last"`` and completed years of age on ``as_of``."""
    return people(spark, tables_dir).select(
        F.concat_ws(" ", "firstName", "lastName").alias("name"),
        years_between(F.col("birthDate"), as_of).alias("age"),
    )


def small_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and middle name of every person, two rows per person."""
    return explode_columns(people(spark, tables_dir), ["firstName", "middleName"], name="name")


def high_income(spark: SparkSession, tables_dir: str, threshold: int = 80_000) -> DataFrame:
    """Person records with salary strictly above ``threshold``."""
    return filter_above(people(spark, tables_dir), "salary", threshold)


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each person's details, from when it was valid and until when.

    A line starts a new version if any of its fields differs from the person's
    line before it, by arrival and then line id.  The current version has no end.
    """
    fields = PERSON_SCHEMA.fieldNames()
    lines = parse_people(read_table(spark, tables_dir, "people_lines"), keep=("line_id", "arrived_at"))
    order = Window.partitionBy("id").orderBy("arrived_at", "line_id")
    changed = lines.withColumn("_before", F.lag(F.struct(*fields)).over(order)).where(~F.struct(*fields).eqNullSafe(F.col("_before")))
    return changed.select("line_id", *fields, F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(order).alias("valid_to"))


# --------------------------------------------------------------- batches ----


def _batched_lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return arrival_batched_stream(spark, tables_dir, "people_lines", max_files_per_trigger=max_files_per_trigger)


def batch_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid records per arrival-hour batch; 0 for a batch of invalid lines only."""
    out = per_batch_job(
        spark, "people-batch-counts", _batched_lines(spark, tables_dir, max_files_per_trigger),
        lambda lines: parse_people(lines, keep=("batch_id",), valid_flag="valid")
        .groupBy("batch_id")
        .agg(F.count(F.when(F.col("valid"), 1)).alias("count")),
    )
    return spark.read.parquet(out).groupBy(F.col("batch_id").cast("long").alias("batch_id")).agg(F.sum("count").alias("count"))


def reduce_by_key(
    rows: DataFrame, keys: list[str], value: Column, reducer: Callable[[Column], Column] = F.sum, name: str = "total"
) -> DataFrame:
    """Key-wise reduction of ``value`` with an associative aggregate.

    Spark reduces within each task before the shuffle (map-side combine), as a
    pair-RDD ``reduceByKey`` did.
    """
    return rows.groupBy(*keys).agg(reducer(value).alias(name))


def batch_name_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Frequency of each first name within each arrival-hour batch."""
    out = per_batch_job(
        spark, "people-batch-name-counts", _batched_lines(spark, tables_dir, max_files_per_trigger),
        lambda lines: parse_people(lines, keep=("batch_id",)).groupBy("batch_id", "firstName").count(),
    )
    return spark.read.parquet(out).groupBy(F.col("batch_id").cast("long").alias("batch_id"), "firstName").agg(F.sum("count").alias("count"))


def batch_name_reduce(
    spark: SparkSession, tables_dir: str, reducer: Callable[[Column], Column] = F.sum, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per batch, ``(firstName, 1)`` pairs reduced per key with ``reducer``, an associative aggregate."""
    out = per_batch_job(
        spark, "people-batch-name-reduce", _batched_lines(spark, tables_dir, max_files_per_trigger),
        lambda lines: reduce_by_key(
            parse_people(lines, keep=("batch_id",)), ["batch_id", "firstName"], F.lit(1).cast("long"), reducer
        ),
    )
    parts = spark.read.parquet(out).withColumn("batch_id", F.col("batch_id").cast("long"))
    return reduce_by_key(parts, ["batch_id", "firstName"], F.col("total"), reducer).withColumn("total", F.col("total").cast("long"))


def json_batches(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each batch's valid records as JSON lines in its own ``batch_id`` folder; returns what was written."""
    out = per_batch_job(
        spark, "people-json-batches", _batched_lines(spark, tables_dir, max_files_per_trigger),
        lambda lines: parse_people(lines, keep=("batch_id",)),
        fmt="json",
    )
    written = spark.read.schema(StructType(PERSON_SCHEMA.fields + [StructField("batch_id", LongType())])).json(out)
    return written.select("batch_id", *PERSON_SCHEMA.fieldNames())


# ----------------------------------------------------------- reference SQL ----
# DuckDB statements over ``people_lines`` stating what the jobs return.

VALID_PEOPLE_SQL = r"""
SELECT line_id, arrived_at, id, firstName, middleName, lastName, gender, birthDate, ssn, salary
FROM (SELECT line_id, arrived_at, len(f) AS n,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
             f[2] AS firstName, f[3] AS middleName, f[4] AS lastName, f[5] AS gender,
             CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[6] AS DATE) END AS birthDate,
             f[7] AS ssn,
             CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS salary
      FROM (SELECT line_id, arrived_at, string_split(line, ':') AS f FROM people_lines))
WHERE n >= 8 AND id IS NOT NULL AND birthDate IS NOT NULL AND salary IS NOT NULL
"""
_PERSON = "id, firstName, middleName, lastName, gender, birthDate, ssn, salary"
_BATCH_ID = "DENSE_RANK() OVER (ORDER BY epoch_us(arrived_at) // 3600000000) - 1"

PARSE_SQL = f"SELECT {_PERSON} FROM ({VALID_PEOPLE_SQL})"
AGES_SQL = (
    "SELECT firstName || ' ' || lastName AS name, CAST(date_sub('year', birthDate, DATE '2024-04-01') AS INTEGER) AS age "
    f"FROM ({VALID_PEOPLE_SQL})"
)
SMALL_NAMES_SQL = f"SELECT firstName AS name FROM ({VALID_PEOPLE_SQL}) UNION ALL SELECT middleName FROM ({VALID_PEOPLE_SQL})"
HIGH_INCOME_SQL = f"SELECT {_PERSON} FROM ({VALID_PEOPLE_SQL}) WHERE salary > 80000"
BATCH_COUNTS_SQL = f"""
WITH b AS (SELECT line_id, {_BATCH_ID} AS batch_id FROM people_lines)
SELECT batch_id, COUNT(v.line_id) AS "count" FROM b LEFT JOIN ({VALID_PEOPLE_SQL}) v USING (line_id) GROUP BY batch_id
"""
_BATCHED_VALID = f"""
SELECT b.batch_id, v.* FROM (SELECT line_id, {_BATCH_ID} AS batch_id FROM people_lines) b
JOIN ({VALID_PEOPLE_SQL}) v USING (line_id)
"""
BATCH_NAME_COUNTS_SQL = f'SELECT batch_id, firstName, COUNT(*) AS "count" FROM ({_BATCHED_VALID}) GROUP BY 1, 2'
BATCH_NAME_REDUCE_SQL = f"SELECT batch_id, firstName, COUNT(*) AS total FROM ({_BATCHED_VALID}) GROUP BY 1, 2"
JSON_BATCHES_SQL = f"SELECT batch_id, {_PERSON} FROM ({_BATCHED_VALID})"
RECORD_HISTORY_SQL = f"""
WITH v AS ({VALID_PEOPLE_SQL}),
     n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, line_id) AS k FROM v),
     c AS (SELECT n.* FROM n LEFT JOIN n b ON n.id = b.id AND b.k = n.k - 1
           WHERE b.id IS NULL OR (n.firstName, n.middleName, n.lastName, n.gender, n.birthDate, n.ssn, n.salary)
                 IS DISTINCT FROM (b.firstName, b.middleName, b.lastName, b.gender, b.birthDate, b.ssn, b.salary))
SELECT line_id, {_PERSON}, make_timestamp(epoch_us(arrived_at)) AS valid_from,
       make_timestamp(epoch_us(lead(arrived_at) OVER (PARTITION BY id ORDER BY k))) AS valid_to
FROM c
"""

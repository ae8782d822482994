"""Car feed jobs: parsing, projections, filters, summaries and deliveries.

The car feed is JSON text, one object per line, with ``record_id`` and the
line's arrival time.  Records are parsed against the declared car schema:
keys match exactly (case matters), a missing, null or wrongly typed value
makes that field null, a number where text is expected keeps its JSON text,
and a line that is not a JSON object gives a record of nulls - never an
error and never a dropped line.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from streamkit.functions.text import unicode_upper
from streamkit.operators.records import (
    LAST_FIELD_COUNTS,
    conform_schema,
    filter_above,
    filter_not_equal,
    json_field_types,
    parse_json_column,
)
from streamkit.plans.common import append_job, complete_job, publish_job, read_table, stream_table
from streamkit.session import job_dir, scoped_conf
from streamkit.sinks.jdbc import JdbcKeyedStore, JdbcTable
from streamkit.sinks.rows import KeyedChunkWriter, read_keyed_chunks
from streamkit.sinks.topics import encode_messages
from streamkit.streaming.run import run_foreach_batch

# Declared schema of a car record, in field order.
CAR_SCHEMA = StructType(
    [
        StructField("Name", StringType()),
        StructField("Miles_per_Gallon", DoubleType()),
        StructField("Cylinders", LongType()),
        StructField("Displacement", DoubleType()),
        StructField("Horsepower", LongType()),
        StructField("Weight_in_lbs", LongType()),
        StructField("Acceleration", DoubleType()),
        StructField("Year", StringType()),
        StructField("Origin", StringType()),
    ]
)
CAR_FIELDS = CAR_SCHEMA.fieldNames()


def parse_cars(feed: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Typed car records from the feed's ``json`` column, static or streaming."""
    return parse_json_column(feed, "json", CAR_SCHEMA, keep=keep)


def cars(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    return parse_cars(read_table(spark, tables_dir, "car_records"), keep)


def car_stream(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    return parse_cars(stream_table(spark, tables_dir, "car_records"), keep)


# ----------------------------------------------------------- static jobs ----


RECORD_SCHEMA = StructType([StructField("record_id", LongType())] + CAR_SCHEMA.fields)


def feed_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record, conformed to the declared car schema and keyed by ``record_id``."""
    return conform_schema(cars(spark, tables_dir), RECORD_SCHEMA)


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name of each record (null where it has no usable name)."""
    return cars(spark, tables_dir).select("Name")


def weights_kg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, year and weight in kilograms, as a Column expression and as SQL text.

    ``Weight_in_lbs / 2.2`` with a float literal is a double; in SQL the
    literal ``2.2`` is a decimal, so the same quotient is ``decimal(27,6)``,
    rounded half up.
    """
    parsed = cars(spark, tables_dir)
    return parsed.select(
        "Name", "Year", (F.col("Weight_in_lbs") / 2.2).alias("Weight_in_kg"),
        F.expr("Weight_in_lbs / 2.2").alias("Weight_in_kg_2"),
    )


def non_us(spark: SparkSession, tables_dir: str, origin: str = "USA") -> DataFrame:
    """Records whose origin is known and differs from ``origin`` (exact text)."""
    return filter_not_equal(cars(spark, tables_dir), "Origin", origin)


def horsepower_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sum, sample standard deviation, minimum and maximum horsepower."""
    hp = F.col("Horsepower")
    return cars(spark, tables_dir).agg(
        F.avg(hp).alias("average_hp"), F.sum(hp).alias("sum_hp"), F.stddev_samp(hp).alias("stddev_hp"),
        F.min(hp).alias("min_hp"), F.max(hp).alias("max_hp"),
    )


def counts_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per origin; null origins form one group."""
    return cars(spark, tables_dir).groupBy("Origin").count()


US_CAR_NAMES_SQL = "SELECT Name FROM cars WHERE Origin = 'USA'"


def us_names_sql(spark: SparkSession, tables_dir: str, view: str = "cars") -> DataFrame:
    """Names of US cars, selected in SQL over a view of the parsed records."""
    cars(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(US_CAR_NAMES_SQL.replace("FROM cars", f"FROM {view}"))


# -------------------------------------------------------- streaming jobs ----


def powerful(spark: SparkSession, tables_dir: str, threshold: int = 140) -> DataFrame:
    """Records with horsepower above ``threshold`` (missing counts as 0), streamed in append mode."""
    kept = filter_above(car_stream(spark, tables_dir), "Horsepower", threshold, null_as=0)
    return append_job(spark, "cars-powerful", kept)


def running_average_hp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean horsepower; nulls are ignored, not counted as 0."""
    avg = car_stream(spark, tables_dir).agg(F.avg("Horsepower").alias("average_hp"))
    return complete_job(spark, "cars-running-average-hp", avg)


def running_counts_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per key computed from each record (its origin)."""
    counts = car_stream(spark, tables_dir).groupBy(F.col("Origin").alias("key")).count()
    return complete_job(spark, "cars-running-counts-by-origin", counts)


def powerful_running_count(spark: SparkSession, tables_dir: str, threshold: int = 140) -> DataFrame:
    """Running number of records with horsepower above ``threshold``."""
    kept = filter_above(car_stream(spark, tables_dir), "Horsepower", threshold, null_as=0)
    return complete_job(spark, "cars-powerful-count", kept.agg(F.count(F.lit(1)).alias("count")))


# ------------------------------------------------------------ deliveries ----


def derby_url(folder: str) -> str:
    """JDBC URL of an embedded Derby database in a local ``folder`` (created on first use).

    Embedded Derby lives inside the JVM that opens it, so it only serves jobs
    whose tasks run in that JVM (local mode); clusters pass their database URL.
    """
    return f"jdbc:derby:{folder.removeprefix('file:')}/db;create=true"


DERBY_PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def to_relational_table(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    table: str = "cars",
    properties: dict[str, str] | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Append every micro-batch's parsed cars to a relational table; return the table.

    The first batch creates the table; a retried batch replaces its own rows.
    Give the same ``checkpoint`` to every run over the same feed: a restarted
    run only appends what earlier runs had not.  Without ``url`` an embedded Derby database in the run folder is used.
    """
    root = job_dir(spark, "cars-relational")
    target = JdbcTable(url or derby_url(root), table, properties or (DERBY_PROPERTIES if url is None else {}))
    rows = car_stream(spark, tables_dir, keep=())
    progress = checkpoint or f"{root}/checkpoint"
    run_foreach_batch(rows, target.append_batches_handler(feed=progress), progress)
    return target.read(spark).select(*CAR_FIELDS)


# Column types of the keyed store; the key is VARCHAR so it can be compared.
_STORE_TYPES = {
    "Name": "VARCHAR(32672)",
    "Horsepower": "BIGINT",
    "arrived_at": "TIMESTAMP",
    "record_id": "BIGINT",
}


def keyed_upsert(
    spark: SparkSession,
    tables_dir: str,
    url: str | None = None,
    table: str = "car_horsepower",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Upsert each micro-batch's Name and Horsepower into a store keyed by Name.

    The newest record per name (by arrival, then record id) wins, a null
    horsepower included; records without a name are not stored.
    """
    root = job_dir(spark, "cars-keyed-upsert")
    store = JdbcKeyedStore(
        url or derby_url(root), table, key="Name", values=["Horsepower"], order=["arrived_at", "record_id"],
        column_types=_STORE_TYPES, properties=properties or (DERBY_PROPERTIES if url is None else {}),
    )
    rows = car_stream(spark, tables_dir, keep=("record_id", "arrived_at")).select("Name", "Horsepower", "arrived_at", "record_id")
    run_foreach_batch(rows, store.upsert_handler(), f"{root}/checkpoint")
    return store.read(spark).select("Name", "Horsepower")


def row_writer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Name and Horsepower row by row through a per-partition writer; return the store.

    The writer is opened per partition and micro-batch and closed afterwards
    (also on failure); the store keeps the newest record per name.
    """
    root = job_dir(spark, "cars-row-writer")
    store = f"{root}/store"
    rows = car_stream(spark, tables_dir, keep=("record_id", "arrived_at")).select(
        "Name", "Horsepower", F.unix_micros("arrived_at").alias("arrived_at"), "record_id")
    # Ship the writer class by value so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[KeyedChunkWriter.__module__])
    writer = KeyedChunkWriter(store, rows.columns)
    query = rows.writeStream.foreach(writer).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = "Name string, Horsepower bigint, arrived_at bigint, record_id bigint"
    return read_keyed_chunks(spark, store, StructType.fromDDL(schema), "Name", ["arrived_at", "record_id"]).select("Name", "Horsepower")


def to_topic_keyed(spark: SparkSession, tables_dir: str, topic: str = "cars", bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each car with key ``upper(Name)`` and value ``Name``; return the messages."""
    parsed = car_stream(spark, tables_dir, keep=())
    messages = encode_messages(parsed, value=F.col("Name"), key=unicode_upper(F.col("Name")))
    return publish_job(spark, "cars-topic-keyed", messages, topic, bootstrap_servers)


def to_topic_json(spark: SparkSession, tables_dir: str, topic: str = "cars", bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each car keyed by name with ``{"Name", "Horsepower", "Origin"}`` as JSON."""
    parsed = car_stream(spark, tables_dir, keep=())
    value = F.to_json(F.struct("Name", "Horsepower", "Origin"))
    messages = encode_messages(parsed, value=value, key=F.col("Name"))
    return publish_job(spark, "cars-topic-json", messages, topic, bootstrap_servers)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and value type that the feed really carries, how often and when, to catch producers that drift.

    ``expected`` tells whether the declared schema allows it: the declared type
    or null.  Missing fields, undeclared ones and records that are no JSON
    object are not expected.
    """
    feed = stream_table(spark, tables_dir, "car_records").select("json", "arrived_at")
    seen = json_field_types(feed, "json", CAR_FIELDS, keep=["arrived_at"]).groupBy("field", "type").agg(
        F.count("*").alias("records"), F.min("arrived_at").alias("first_seen"), F.max("arrived_at").alias("last_seen"))
    with scoped_conf(spark, **LAST_FIELD_COUNTS):
        report = complete_job(spark, "cars-schema-drift", seen)
    texts = [f.name for f in CAR_SCHEMA.fields if isinstance(f.dataType, StringType)]
    numbers = [name for name in CAR_FIELDS if name not in texts]
    expected = F.when(F.col("field").isin(texts), F.col("type").isin("string", "null")).when(F.col("field").isin(numbers), F.col("type").isin("number", "null"))
    return report.withColumn("expected", F.coalesce(expected, F.lit(False)))


# ----------------------------------------------------------- reference SQL ----
# DuckDB statements over ``car_records`` stating what the jobs return.  The
# parse keeps a field only when its JSON type fits (integers for BIGINT,
# numbers for DOUBLE); a non-string value for a text field keeps its JSON text.


def _text_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(o, '$.{name}') = 'VARCHAR' THEN o ->> '$.{name}' "
        f"WHEN json_type(o, '$.{name}') IN ('NULL') THEN NULL "
        f"ELSE CAST(json_extract(o, '$.{name}') AS VARCHAR) END AS {name}"
    )


def _long_field(name: str) -> str:
    return f"CASE WHEN json_type(o, '$.{name}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(o ->> '$.{name}' AS BIGINT) END AS {name}"


def _double_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(o, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(o ->> '$.{name}' AS DOUBLE) END AS {name}"
    )


_FIELD_SQL = {
    "Name": _text_field, "Miles_per_Gallon": _double_field, "Cylinders": _long_field,
    "Displacement": _double_field, "Horsepower": _long_field, "Weight_in_lbs": _long_field,
    "Acceleration": _double_field, "Year": _text_field, "Origin": _text_field,
}



def parsed_cars_sql(source: str, keep: str) -> str:
    """DuckDB statement parsing the ``json`` column of ``source``, keeping the ``keep`` columns."""
    return (
        f"SELECT {keep}, "
        + ", ".join(_FIELD_SQL[f](f) for f in CAR_FIELDS)
        + f" FROM (SELECT {keep}, CASE WHEN json_valid(json) AND json_type(json) = 'OBJECT' "
        f"THEN json END AS o FROM ({source}))"
    )


PARSED_CARS_SQL = parsed_cars_sql("SELECT * FROM car_records", "record_id, arrived_at")
_FIELDS = ", ".join(CAR_FIELDS)

FEED_PARSE_SQL = f"SELECT record_id, {_FIELDS} FROM ({PARSED_CARS_SQL})"
NAMES_SQL = f"SELECT Name FROM ({PARSED_CARS_SQL})"
WEIGHTS_KG_SQL = (
    f"SELECT Name, Year, Weight_in_lbs / 2.2 AS Weight_in_kg, "
    f"ROUND(CAST(Weight_in_lbs AS DECIMAL(38, 10)) / 2.2, 6)::DECIMAL(27, 6) AS Weight_in_kg_2 FROM ({PARSED_CARS_SQL})"
)
NON_US_SQL = f"SELECT record_id, {_FIELDS} FROM ({PARSED_CARS_SQL}) WHERE Origin <> 'USA'"
HORSEPOWER_SUMMARY_SQL = (
    "SELECT AVG(Horsepower) AS average_hp, SUM(Horsepower)::BIGINT AS sum_hp, STDDEV_SAMP(Horsepower) AS stddev_hp, "
    f"MIN(Horsepower) AS min_hp, MAX(Horsepower) AS max_hp FROM ({PARSED_CARS_SQL})"
)
COUNTS_BY_ORIGIN_SQL = f'SELECT Origin, COUNT(*) AS "count" FROM ({PARSED_CARS_SQL}) GROUP BY Origin'
US_NAMES_REFERENCE_SQL = f"SELECT Name FROM ({PARSED_CARS_SQL}) WHERE Origin = 'USA'"
POWERFUL_SQL = f"SELECT record_id, {_FIELDS} FROM ({PARSED_CARS_SQL}) WHERE COALESCE(Horsepower, 0) > 140"
RUNNING_AVERAGE_HP_SQL = f"SELECT AVG(Horsepower) AS average_hp FROM ({PARSED_CARS_SQL})"
RUNNING_COUNTS_BY_ORIGIN_SQL = f'SELECT Origin AS "key", COUNT(*) AS "count" FROM ({PARSED_CARS_SQL}) GROUP BY Origin'
POWERFUL_COUNT_SQL = f'SELECT COUNT(*) AS "count" FROM ({PARSED_CARS_SQL}) WHERE COALESCE(Horsepower, 0) > 140'
RELATIONAL_TABLE_SQL = f"SELECT {_FIELDS} FROM ({PARSED_CARS_SQL})"
KEYED_UPSERT_SQL = (
    "SELECT Name, arg_max_null(Horsepower, (epoch_us(arrived_at), record_id)) AS Horsepower "
    f"FROM ({PARSED_CARS_SQL}) WHERE Name IS NOT NULL GROUP BY Name"
)

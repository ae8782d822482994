"""File sources, static and streaming.

Streaming file sources pick up every file present at start and every file
that lands later; the checkpoint records which files were read, so a restart
neither skips nor repeats one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamkit.session import is_file


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a parquet file or folder; column pruning and filters reach the scan."""
    return spark.read.parquet(path)


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a landed parquet table, a folder of files or a single file.

    A streaming file source watches a folder, so a single file is streamed
    as its folder restricted to that file's name.  Without a schema the one
    in the table's footer is used.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def json_read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON lines, inferring the schema (fields sorted by name)."""
    return spark.read.json(path)


def json_stream(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream JSON-lines files with a declared schema; bad fields become null."""
    return spark.readStream.schema(schema).json(path)


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream text files as one ``value: string`` row per line, which ends at a line feed.

    This is the file-backed form of a socket line feed: same schema, but
    replayable and fault tolerant.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def csv_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    date_format: str = "MMM d yyyy",
) -> DataFrame:
    """Stream headerless CSV files with a declared schema and date pattern.

    A value that does not fit its column becomes null and the rest of the line
    is kept.  Files already in the folder when the query starts are read too.
    """
    return (
        spark.readStream.schema(schema)
        .option("header", "false")
        .option("dateFormat", date_format)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def new_files_only(
    df: DataFrame,
    since: dt.datetime,
    arrival: Column | None = None,
) -> DataFrame:
    """Keep rows of files that landed after ``since``.

    On a file stream the arrival is the file's modification time from the
    hidden ``_metadata`` column; a landed table passes its own arrival column.
    ``since`` is a fixed parameter, so a restart keeps the same cut-off.
    """
    arrival = arrival if arrival is not None else F.col("_metadata.file_modification_time")
    return df.where(arrival > F.lit(since))

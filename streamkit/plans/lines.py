"""Free-text line feed jobs: filters, counts, tokens, per-batch text output.

Lines arrive with ``arrived_at``; the ``value`` column is the line, as a
text-file or socket source would give it.  Tokens follow Java's
``split(" ")``: trailing spaces are dropped, then the line is split on every
single space, so leading and inner empty tokens stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.text import lenient_int, line_tokens, unicode_upper
from streamkit.operators.records import explode_tokens, filter_max_length
from streamkit.operators.windows import window_aggregate
from streamkit.plans.common import append_job, arrival_batched_stream, complete_job, per_batch_job, publish_job, stream_table
from streamkit.sinks.topics import encode_messages


def line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "socket_lines")


def short_lines(spark: SparkSession, tables_dir: str, max_chars: int = 5) -> DataFrame:
    """Lines of at most ``max_chars`` characters, empty ones included; append mode."""
    kept = filter_max_length(line_stream(spark, tables_dir), "value", max_chars).select("value")
    return append_job(spark, "lines-short", kept)


def count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running number of lines, ``lineCount``; complete mode."""
    counts = line_stream(spark, tables_dir).agg(F.count(F.lit(1)).alias("lineCount"))
    return complete_job(spark, "lines-count", counts)


def numeric_running_aggregate(
    spark: SparkSession, tables_dir: str, aggregate: Callable[[Column], Column] = F.sum
) -> DataFrame:
    """``aggregate`` (a parameter, sum by default) of the lines read as integers.

    Non-numeric lines read as null and are ignored by the aggregate.
    """
    numbers = line_stream(spark, tables_dir).select(lenient_int(F.col("value")).alias("number"))
    result = numbers.agg(aggregate(F.col("number")).alias("agg_so_far"))
    return complete_job(spark, "lines-numeric-aggregate", result)


def value_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per whole line (not per word), ``name, count``."""
    counts = line_stream(spark, tables_dir).groupBy(F.col("value").alias("name")).count()
    return complete_job(spark, "lines-value-counts", counts)


def words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``word`` row per token of every line."""
    return explode_tokens(lines, line_tokens(F.col("value")), name="word", keep=keep)


def words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line, one row each; append mode."""
    return append_job(spark, "lines-words", words(line_stream(spark, tables_dir)))


def word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each token over the whole stream; complete mode."""
    counts = words(line_stream(spark, tables_dir)).groupBy("word").count()
    return complete_job(spark, "lines-word-counts", counts)


def word_batches_to_text(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each arrival-hour batch's tokens written as text lines into its own folder."""
    batched = arrival_batched_stream(spark, tables_dir, "socket_lines", max_files_per_trigger=max_files_per_trigger)
    out = per_batch_job(
        spark, "lines-word-batches", batched,
        lambda lines: words(lines, keep=("batch_id",)).select(F.col("word").alias("value"), "batch_id"),
        fmt="text",
    )
    written = spark.read.option("lineSep", "\n").text(out)  # a carriage return belongs to its token
    return written.select(F.col("batch_id").cast("long"), F.col("value").alias("word"))


def length_per_processing_window(
    spark: SparkSession, tables_dir: str, clock: Column | None = None, window_seconds: int = 10
) -> DataFrame:
    """Characters received per ``window_seconds`` of processing time; complete mode.

    ``clock`` is the processing-time column; by default the wall clock when
    the batch runs (``current_timestamp``).  Landed feeds pass their arrival
    column so that a replay gives the same windows as the live run did.
    """
    lines = line_stream(spark, tables_dir)
    stamped = lines.withColumn("_clock", clock if clock is not None else F.current_timestamp())
    chars = window_aggregate(stamped, "_clock", window_seconds, [F.sum(F.length("value")).alias("charCount")])
    return complete_job(spark, "lines-processing-time", chars)


def upper_to_topic(spark: SparkSession, tables_dir: str, topic: str = "lines-upper", bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every line upper-cased with a null key; return the published messages."""
    messages = encode_messages(line_stream(spark, tables_dir), value=unicode_upper(F.col("value")))
    return publish_job(spark, "lines-upper-topic", messages, topic, bootstrap_servers)


def arrival_clock_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters per ten seconds with each line's arrival time as the clock."""
    return length_per_processing_window(spark, tables_dir, clock=F.col("arrived_at"))


# ----------------------------------------------------------- reference SQL ----
# DuckDB statements over ``socket_lines`` (and the text-lines topic for tokens).

SHORT_LINES_SQL = "SELECT value FROM socket_lines WHERE length(value) <= 5"
COUNT_RUNNING_SQL = "SELECT COUNT(*) AS lineCount FROM socket_lines"
NUMERIC_SUM_SQL = r"""
SELECT SUM(TRY_CAST(CASE WHEN regexp_full_match(value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                         THEN regexp_extract(value, '^\s*([+-]?)', 1)
                              || COALESCE(NULLIF(regexp_extract(value, '^\s*[+-]?([0-9]*)', 1), ''), '0') END
                    AS INTEGER))::BIGINT AS agg_so_far
FROM socket_lines
"""
VALUE_COUNTS_SQL = 'SELECT value AS name, COUNT(*) AS "count" FROM socket_lines GROUP BY value'
TOKENS_SQL = """
SELECT line_id, arrived_at, unnest(CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
                                        ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM socket_lines
"""
WORDS_SQL = f"SELECT word FROM ({TOKENS_SQL})"
WORD_COUNTS_SQL = f'SELECT word, COUNT(*) AS "count" FROM ({TOKENS_SQL}) GROUP BY word'
WORD_BATCHES_SQL = """
SELECT batch_id, unnest(CASE WHEN length(value) > 0 AND length(rtrim(value, ' ')) = 0 THEN []::VARCHAR[]
                             ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM (SELECT DENSE_RANK() OVER (ORDER BY epoch_us(arrived_at) // 3600000000) - 1 AS batch_id, value FROM socket_lines)
"""
PROCESSING_TIME_SQL = """
SELECT make_timestamp(s * 10000000) AS "start", make_timestamp((s + 1) * 10000000) AS "end",
       SUM(length(value))::BIGINT AS charCount
FROM (SELECT epoch_us(arrived_at) // 10000000 AS s, value FROM socket_lines) GROUP BY s
"""

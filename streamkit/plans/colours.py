"""Colour events from a line feed: ``epochMillis,label`` lines with their arrival batch.

A line is valid when it has at least two fields and the first is an integer
of epoch milliseconds; ``created`` is that instant and ``color`` the second
field exactly (``' blue'`` and ``'BLUE'`` are not ``'blue'``).  Invalid lines
are dropped.  ``batch_no`` numbers the micro-batch a line arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streamkit.functions.fields import FieldSpec
from streamkit.operators import watermarks
from streamkit.operators.records import parse_delimited
from streamkit.operators.windows import window_aggregate
from streamkit.plans.common import complete_job, read_table, stream_table
from streamkit.session import job_dir
from streamkit.sinks.latest import LatestTable
from streamkit.sources.replay import BatchReplay
from streamkit.streaming.run import read_sink, start_update
from streamkit.streaming.watermarks import split_late_rows, start_watermarked, watermarked_window_aggregate

# Positional fields of a colour event line.
COLOUR_FIELDS = [FieldSpec("created", "epoch_millis"), FieldSpec("color")]
WINDOW_SECONDS = 2
DELAY_SECONDS = 2


def parse_colours(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid ``created, color`` events from a ``line`` column, static or streaming."""
    return parse_delimited(lines, "line", ",", COLOUR_FIELDS, keep=keep, min_fields=2, required=("created",))


def events_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid event as ``created, color``."""
    return parse_colours(read_table(spark, tables_dir, "colour_events"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_colours(read_table(spark, tables_dir, "colour_events"), keep=("event_no", "batch_no"))


SLICES = 2  # micro-batches of a backfill; its result does not depend on them


def start_watermark_counts(events: DataFrame, out: str, checkpoint: str, window_seconds: int = WINDOW_SECONDS, delay_seconds: int = DELAY_SECONDS) -> StreamingQuery:
    """Start counting streamed events per window and colour; each window is written once, when it closes."""
    counts = watermarked_window_aggregate(events, "created", window_seconds, delay_seconds, ["color"], [F.count(F.lit(1)).alias("count")])
    return start_watermarked(counts, out, checkpoint)


def watermark_counts(
    spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Events per window and colour as emitted by an append-mode query with a watermark.

    Late rows are set aside by their window (its end at or before the batch's
    watermark), and each window is emitted once, when it closes.
    """
    root = job_dir(spark, "colour-watermark-counts")
    _, timely = split_late_rows(_events(spark, tables_dir), "batch_no", "created", window_seconds, delay_seconds, root)
    replay = BatchReplay(timely.drop("watermark"), root, batch_col="batch_no", slices=SLICES)
    replay.run(lambda events: start_watermark_counts(events, f"{root}/out", f"{root}/checkpoint", window_seconds, delay_seconds))
    return read_sink(spark, f"{root}/out", "start timestamp, end timestamp, color string, count long")


def late_rows(
    spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """The table of events that the watermarked count drops, with the watermark that dropped them."""
    root = job_dir(spark, "colour-late-rows")
    late, _ = split_late_rows(_events(spark, tables_dir), "batch_no", "created", window_seconds, delay_seconds, root)
    return late.select("event_no", "batch_no", "created", "color", "watermark")


def watermark_audit(
    spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Per batch: valid rows, event-time range and mean, watermark in force, late rows."""
    audit = watermarks.watermark_audit(_events(spark, tables_dir), "batch_no", "created", window_seconds, delay_seconds)
    return audit.select("batch_no", "rows", "min_created", "max_created", "mean_created_ms", "watermark", "late_rows")


def window_counts_complete(spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Events per window and colour with no watermark, complete mode: every row counts."""
    events = parse_colours(stream_table(spark, tables_dir, "colour_events"))
    counts = window_aggregate(events, "created", window_seconds, [F.count(F.lit(1)).alias("count")], keys=["color"])
    return complete_job(spark, "colour-window-counts", counts)


def start_window_counts_update(lines: DataFrame, table: LatestTable, checkpoint: str, window_seconds: int = WINDOW_SECONDS) -> StreamingQuery:
    """Start counting streamed lines per window and colour; each batch writes only the counts that it changed."""
    counts = window_aggregate(parse_colours(lines), "created", window_seconds, [F.count(F.lit(1)).alias("count")], keys=["color"])
    return start_update(counts, table, checkpoint)


def window_counts_update(spark: SparkSession, tables_dir: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Events per window and colour, kept up to date in a table in which a new count replaces the earlier one.

    There is no watermark: every event counts, however late.
    """
    root = job_dir(spark, "colour-window-counts-update")
    table = LatestTable(spark, f"{root}/counts", ["start", "end", "color"], StructType.fromDDL("start timestamp, end timestamp, color string, count long"))
    lines = read_table(spark, tables_dir, "colour_events").select("batch_no", "line")
    BatchReplay(lines, root, batch_col="batch_no", slices=SLICES).run(lambda stream: start_window_counts_update(stream, table, f"{root}/checkpoint", window_seconds))
    return table.read()


# ----------------------------------------------------------- reference SQL ----
# DuckDB statements over ``colour_events``; times are epoch milliseconds.

VALID_EVENTS_SQL = r"""
SELECT event_no, batch_no, ms, color
FROM (SELECT event_no, batch_no, len(f) AS n, f[2] AS color,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ms
      FROM (SELECT event_no, batch_no, string_split(line, ',') AS f FROM colour_events))
WHERE n >= 2 AND ms IS NOT NULL
"""
_CLASSIFIED = f"""
WITH e AS ({VALID_EVENTS_SQL}),
     bm AS (SELECT batch_no, MAX(ms) AS m FROM e GROUP BY batch_no),
     wm AS (SELECT batch_no, MAX(m) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS w
            FROM bm),
     c AS (SELECT e.*, e.ms // 2000 AS s, wm.w, (wm.w IS NOT NULL AND (e.ms // 2000 + 1) * 2000 <= wm.w) AS late
           FROM e JOIN wm USING (batch_no)),
     fin AS (SELECT MAX(ms) - 2000 AS f FROM e)
"""

EVENTS_PARSE_SQL = f"SELECT make_timestamp(ms * 1000) AS created, color FROM ({VALID_EVENTS_SQL})"
WATERMARK_COUNTS_SQL = _CLASSIFIED + """
SELECT make_timestamp(s * 2000000) AS "start", make_timestamp((s + 1) * 2000000) AS "end", color, COUNT(*) AS "count"
FROM c, fin WHERE NOT late AND (s + 1) * 2000 <= fin.f GROUP BY s, color
"""
LATE_ROWS_SQL = _CLASSIFIED + """
SELECT event_no, batch_no, make_timestamp(ms * 1000) AS created, color, make_timestamp(w * 1000) AS watermark
FROM c WHERE late
"""
WATERMARK_AUDIT_SQL = _CLASSIFIED + """
SELECT batch_no, COUNT(*) AS "rows", make_timestamp(MIN(ms) * 1000) AS min_created,
       make_timestamp(MAX(ms) * 1000) AS max_created, AVG(ms) AS mean_created_ms,
       make_timestamp(MAX(w) * 1000) AS watermark, SUM(late::INT)::BIGINT AS late_rows
FROM c GROUP BY batch_no
"""
WINDOW_COUNTS_COMPLETE_SQL = f"""
SELECT make_timestamp(ms // 2000 * 2000000) AS "start", make_timestamp((ms // 2000 + 1) * 2000000) AS "end", color,
       COUNT(*) AS "count"
FROM ({VALID_EVENTS_SQL}) GROUP BY ms // 2000, color
"""
WINDOW_COUNTS_UPDATE_SQL = WINDOW_COUNTS_COMPLETE_SQL

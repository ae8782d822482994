"""Stock price lines: ``company,date,value`` from headerless CSV files.

Each non-empty line is split on commas (no quoting): ``company`` is field 1
as is, ``date`` field 2 read with ``MMM d yyyy`` (null unless it matches and
is a real date), ``value`` field 3 as a double, surrounding white space
ignored (null if not a number).  Missing fields are null and fields after
the third are ignored; a header line is an ordinary line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.functions.fields import FieldSpec
from streamkit.operators.records import parse_delimited
from streamkit.plans.common import append_job, complete_job, read_table, stream_table
from streamkit.session import job_dir
from streamkit.sources.files import new_files_only, text_stream
from streamkit.streaming.run import AVAILABLE_NOW, Trigger, read_sink, run_foreach_batch

DATE_PATTERN = "MMM d yyyy"
# Positional fields of a price line.
STOCK_FIELDS = [FieldSpec("company"), FieldSpec("date", "date", DATE_PATTERN), FieldSpec("value", "double")]


def parse_prices(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``company, date, value`` for every non-empty line of a ``line`` column."""
    return parse_delimited(lines, "line", ",", STOCK_FIELDS, keep=keep, skip_empty=True)


def csv_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price lines of all files, those present at start included, as typed rows; append mode."""
    prices = parse_prices(stream_table(spark, tables_dir, "stock_lines"))
    return append_job(spark, "stocks-csv", prices)


def new_files_parse(
    spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Complete, well-formed price lines of files that landed after ``since``."""
    lines = new_files_only(stream_table(spark, tables_dir, "stock_lines"), since, arrival=F.col("arrived_at"))
    prices = parse_prices(lines).where(
        (F.col("company") != "") & F.col("date").isNotNull() & F.col("value").isNotNull()
    )
    return append_job(spark, "stocks-new-files", prices)


def company_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count, mean, min and max price per company; complete mode."""
    prices = parse_prices(stream_table(spark, tables_dir, "stock_lines")).where(F.col("value").isNotNull())
    stats = prices.groupBy("company").agg(
        F.count("value").alias("quotes"), F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    return complete_job(spark, "stocks-company-stats", stats)


def _usable() -> Column:
    return (F.col("company") != "") & F.col("date").isNotNull() & F.col("value").isNotNull()


def price_files_handler(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that files price lines (``line``, ``file_name``) under ``root``.

    Usable lines go to ``prices`` as typed rows, all others to ``rejected`` as they
    are, and ``ledger`` gets a row per file.  A file always comes in one
    micro-batch, and a batch that is tried again replaces what it wrote.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_prices(batch, keep=("file_name", "line")).withColumn("usable", F.coalesce(_usable(), F.lit(False))).persist()
        try:
            day = F.when(F.col("usable"), F.col("date"))
            ledger = parsed.groupBy("file_name").agg(
                F.count_if("usable").alias("loaded"), F.count_if(~F.col("usable")).alias("rejected"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
            for name, rows in (
                ("prices", parsed.where("usable").select("file_name", "company", "date", "value")),
                ("rejected", parsed.where("not usable").select("file_name", "line")),
                ("ledger", ledger),
            ):
                rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        finally:
            parsed.unpersist()

    return handle


def load_price_files(spark: SparkSession, folder: str, root: str | None = None, trigger: Trigger = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the CSV price files in ``folder`` as they arrive; return the ledger of all files loaded so far.

    The ledger has ``file_name``, the numbers of ``loaded`` and ``rejected``
    lines, and the earliest and latest date of the loaded ones.  ``root`` holds the
    tables and the progress: a run with the same one loads only new files.
    """
    root = root or job_dir(spark, "stocks-price-files")
    lines = text_stream(spark, folder, max_files_per_trigger).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"))
    run_foreach_batch(lines, price_files_handler(root), f"{root}/checkpoint", trigger)
    return read_sink(spark, f"{root}/ledger", "file_name string, loaded long, rejected long, first_date date, last_date date")


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's last price of every month, and its change since the month before.

    Of several prices on a month's last date, the one that arrived last counts,
    then the one with the higher line id.  The return is null where the calendar
    month before has no price, or one of 0.
    """
    prices = parse_prices(read_table(spark, tables_dir, "stock_lines"), keep=("arrived_at", "line_id")).where(_usable())
    closes = prices.groupBy("company", F.trunc("date", "month").alias("month")).agg(F.max_by("value", F.struct("date", "arrived_at", "line_id")).alias("close"))
    # one row per company and month is left, so the months of a company are few
    order = Window.partitionBy("company").orderBy("month")
    before = F.when(F.lag("month").over(order) == F.add_months("month", -1), F.lag("close").over(order))
    return closes.select("company", "month", "close", (F.col("close") / F.nullif(before, F.lit(0.0)) - 1).alias("monthly_return"))


def worst_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company's deepest fall from an earlier high, with the dates of high, low and recovery.

    A day's price is the one that arrived last, then the one with the higher line
    id; prices of 0 and less do not count.  Companies that never fell give no row.
    """
    prices = parse_prices(read_table(spark, tables_dir, "stock_lines"), keep=("arrived_at", "line_id")).where(_usable() & (F.col("value") > 0))
    days = prices.groupBy("company", "date").agg(F.max_by("value", F.struct("arrived_at", "line_id")).alias("price"))
    # one row per company and day is left, so the days of a company are few
    so_far = Window.partitionBy("company").orderBy("date")
    highs = days.withColumn("high", F.max("price").over(so_far))
    highs = highs.withColumn("high_date", F.max(F.when(F.col("price") == F.col("high"), F.col("date"))).over(so_far))
    falls = highs.withColumn("drawdown", F.col("price") / F.col("high") - 1)
    lows = falls.where("drawdown < 0").groupBy("company").agg(F.min(F.struct("drawdown", "date", "high", "high_date")).alias("low")).select(
        "company", "low.drawdown", "low.high_date", F.col("low.date").alias("low_date"), F.col("low.high").alias("high"))
    later = days.join(lows.select("company", "low_date", "high"), "company").where("date > low_date and price >= high")
    recovered = later.groupBy("company").agg(F.min("date").alias("recovery_date"))
    return lows.join(recovered, "company", "left").select("company", "drawdown", "high_date", "low_date", "recovery_date")


# ----------------------------------------------------------- reference SQL ----
# DuckDB statements over ``stock_lines``.

PRICES_SQL = """
SELECT line_id, arrived_at, f[1] AS company, CAST(try_strptime(f[2], '%b %-d %Y') AS DATE) AS date,
       TRY_CAST(trim(f[3]) AS DOUBLE) AS value
FROM (SELECT line_id, arrived_at, string_split(line, ',') AS f FROM stock_lines WHERE length(line) > 0)
"""
CSV_STREAM_SQL = f"SELECT company, date, value FROM ({PRICES_SQL})"
NEW_FILES_SQL = f"""
SELECT company, date, value FROM ({PRICES_SQL})
WHERE arrived_at > TIMESTAMPTZ '2024-03-16 00:00:00+00' AND company <> '' AND date IS NOT NULL AND value IS NOT NULL
"""
COMPANY_STATS_SQL = f"""
SELECT company, COUNT(value) AS quotes, AVG(value) AS avg_value, MIN(value) AS min_value, MAX(value) AS max_value
FROM ({PRICES_SQL}) WHERE value IS NOT NULL GROUP BY company
"""
_USABLE_SQL = f"SELECT * FROM ({PRICES_SQL}) WHERE company <> '' AND date IS NOT NULL AND value IS NOT NULL"
MONTHLY_RETURNS_SQL = f"""
WITH m AS (SELECT company, CAST(date_trunc('month', date) AS DATE) AS month,
                  arg_max(value, (date, epoch_us(arrived_at), line_id)) AS close
           FROM ({_USABLE_SQL}) GROUP BY ALL)
SELECT a.company, a.month, a.close, a.close / nullif(b.close, 0) - 1 AS monthly_return
FROM m a LEFT JOIN m b ON a.company = b.company AND b.month = a.month - INTERVAL 1 MONTH
"""
WORST_DRAWDOWNS_SQL = f"""
WITH d AS (SELECT company, date, arg_max(value, (epoch_us(arrived_at), line_id)) AS price
           FROM ({_USABLE_SQL}) WHERE value > 0 GROUP BY ALL),
     h AS (SELECT a.company, a.date, a.price, MAX(b.price) AS high, arg_max(b.date, (b.price, b.date)) AS high_date
           FROM d a JOIN d b ON a.company = b.company AND b.date <= a.date GROUP BY ALL),
     low AS (SELECT company, price / high - 1 AS drawdown, high_date, date AS low_date, high FROM h WHERE price < high
             QUALIFY row_number() OVER (PARTITION BY company ORDER BY price / high - 1, date) = 1)
SELECT company, drawdown, high_date, low_date,
       (SELECT MIN(date) FROM d WHERE d.company = low.company AND d.date > low_date AND d.price >= high) AS recovery_date
FROM low
"""
# The lines of a file are those of the table with its name.
PRICE_FILES_SQL = f"""
SELECT file_name, COUNT(*) FILTER (ok) AS loaded, COUNT(*) FILTER (NOT ok) AS rejected,
       MIN(date) FILTER (ok) AS first_date, MAX(date) FILTER (ok) AS last_date
FROM (SELECT s.file_name, p.date, coalesce(p.company <> '' AND p.date IS NOT NULL AND p.value IS NOT NULL, false) AS ok
      FROM stock_lines s JOIN ({PRICES_SQL}) p USING (line_id))
GROUP BY file_name
"""

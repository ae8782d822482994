"""User activity: the event stream grouped into visits, and purchases credited to clicks.

Events have ``user_id``, ``ts`` and ``event_type``; those without a user or a time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.joins import latest_before_join
from streamkit.operators.windows import session_aggregate
from streamkit.plans.common import append_job, complete_job, stream_table
from streamkit.session import scoped_conf

GAP_SECONDS = 1_800
LOOKBACK_SECONDS = 86_400


def activity_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits of each user, separated by more than ``gap_seconds`` without an event.

    Complete mode keeps all visits as state, so a late event still counts and may
    join two visits into one.
    """
    events = stream_table(spark, tables_dir, "events").select("user_id", F.col("ts").cast("timestamp").alias("ts"), "event_type")
    visits = session_aggregate(
        events.where("user_id is not null"), "ts", gap_seconds, ["user_id"],
        [F.count("*").alias("events"), F.count_if(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchases")])
    # a user with very many events has them merged into visits before the shuffle
    with scoped_conf(spark, spark__sql__streaming__sessionWindow__merge__sessions__in__local__partition="true"):
        return complete_job(spark, "activity-sessions", visits)


def click_attribution(spark: SparkSession, tables_dir: str, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Every purchase with the click that led to it: the user's latest at or before it, at most ``lookback_seconds`` old.

    The stream lands clicks and purchases in a table, and purchases are credited
    over that whole table: a click that arrives late still takes its purchases
    over from an older one.
    """
    events = stream_table(spark, tables_dir, "events").select("event_id", "user_id", F.col("ts").cast("timestamp").alias("ts"), "event_type")
    wanted = events.where("event_type in ('click', 'purchase') and user_id is not null and ts is not null")
    landed = append_job(spark, "click-attribution", wanted)
    purchases = landed.where("event_type = 'purchase'").select("event_id", "user_id", F.col("ts").alias("purchased_at"))
    clicks = landed.where("event_type = 'click'").select("user_id", F.col("ts").alias("clicked_at"), F.col("event_id").alias("click_id"))
    credited = latest_before_join(purchases, clicks, "user_id", "purchased_at", "clicked_at", ["click_id"], lookback_seconds)
    return credited.select("event_id", "user_id", "purchased_at", "click_id", "clicked_at")


# DuckDB statements over ``events`` that state the same results.
ACTIVITY_SESSIONS_SQL = """
WITH e AS (SELECT user_id, epoch_us(ts) AS t, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     s AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800000000, true) AS fresh FROM e),
     n AS (SELECT *, SUM(fresh::INT) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM s)
SELECT user_id, make_timestamp(MIN(t)) AS session_start, make_timestamp(MAX(t)) AS session_end, COUNT(*) AS events,
       COUNT(*) FILTER (event_type = 'purchase') AS purchases
FROM n GROUP BY user_id, visit
"""

CLICK_ATTRIBUTION_SQL = """
WITH p AS (SELECT row_number() OVER () AS n, event_id, user_id, ts FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL),
     c AS (SELECT event_id, user_id, ts FROM events WHERE event_type = 'click')
SELECT any_value(p.event_id) AS event_id, any_value(p.user_id) AS user_id, any_value(p.ts) AS purchased_at,
       max(struct_pack(t := c.ts, id := c.event_id)).id AS click_id, max(c.ts) AS clicked_at
FROM p LEFT JOIN c ON c.user_id = p.user_id AND c.ts <= p.ts AND c.ts >= p.ts - INTERVAL 1 DAY
GROUP BY n
"""

"""User activity over the events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.timeline import moving_totals
from tallyloom.sources.tables import read_table


def user_week_activity(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """At every event, how many events and errors its user had in the ``days`` up to it."""
    events = read_table(spark, data_dir, "events", ("event_id", "user_id", "ts", "event_type"), spread_rows=True)
    known = events.where("ts IS NOT NULL AND user_id IS NOT NULL")
    error = F.coalesce(F.col("event_type") == "error", F.lit(False)).cast("int")
    counted = moving_totals(known, "user_id", "ts", {"events": F.lit(1), "errors": error}, days)
    return counted.select("event_id", "user_id", "ts", "events", "errors")


USER_WEEK_ACTIVITY_SQL = """
SELECT event_id, user_id, ts, (count(*) OVER w)::BIGINT AS events,
       (count(*) FILTER (event_type = 'error') OVER w)::BIGINT AS errors
FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW)
"""

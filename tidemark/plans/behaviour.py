"""Batch jobs over the source events table that tell how users behave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import sessions
from tidemark.plans.common import history


def run_user_engagement_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions, with gaps under half an hour, and their watch time."""
    return sessions.engagement_sessions(history(spark, tables_dir).select("user_id", "event_ts", "duration_ms"))


def run_next_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which contents users turn to after each content within a session."""
    return sessions.next_content(history(spark, tables_dir).select("user_id", "event_ts", "event_id", "content_id"))


def run_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users come back on each day after their first, by first day."""
    return sessions.user_retention(history(spark, tables_dir).select("user_id", "event_ts"))


SESSIONS_SQL = """
WITH marked AS (
  SELECT user_id, event_ts, duration_ms,
         coalesce(event_ts - lag(event_ts) OVER w >= INTERVAL 30 MINUTE, true) AS starts
  FROM engagement_events WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       (coalesce(sum(duration_ms), 0)::DECIMAL(27, 6) / 1000)::DECIMAL(27, 6) AS watch_seconds
FROM numbered GROUP BY user_id, session
"""

NEXT_CONTENT_SQL = """
WITH followed AS (
  SELECT user_id, content_id, event_ts, lead(content_id) OVER w AS next_content_id, lead(event_ts) OVER w AS next_ts
  FROM engagement_events WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, id)
)
SELECT content_id, next_content_id, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM followed WHERE next_content_id <> content_id AND next_ts - event_ts < INTERVAL 30 MINUTE
GROUP BY content_id, next_content_id
"""

RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, (event_ts AT TIME ZONE 'UTC')::DATE AS day FROM engagement_events),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
SELECT first_day, (day - first_day)::INT AS day_number, any_value(cohort_users) AS cohort_users, count(*) AS active_users
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_day) GROUP BY first_day, day
"""

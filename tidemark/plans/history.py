"""Batch jobs over the source events table and the content dimension."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import work_dir
from tidemark.functions.metrics import engagement_pct, engagement_seconds
from tidemark.functions.payload import event_payload
from tidemark.functions.timefmt import minute_bucket, utc_date, utc_trunc
from tidemark.operators import aggregates, ranking
from tidemark.operators.enrich import enrich, join_content
from tidemark.plans.common import DEFAULT_AS_OF, content, enriched_history, history
from tidemark.sources.tables import in_time_range, table_path

WATCH_TIME = "decimal(27,6)"
# Sums of one content in one window that a task holds at most, about 100 bytes each.
WINDOW_ROWS_PER_TASK = 1_000_000


def run_read_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content dimension, three columns, values unchanged."""
    return content(spark, tables_dir)


def run_read_event_history(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Seven columns of the source table, optionally in ``[start, end)``."""
    return history(spark, tables_dir, start, end)


def run_in_time_range(
    spark: SparkSession, tables_dir: str, start="2026-03-05T08:00:00", end="2026-03-05T12:00:00+00:00"
) -> DataFrame:
    """Source events in the half-open range ``[start, end)`` of ISO bounds."""
    return in_time_range(history(spark, tables_dir), start, end)


def run_join_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source event left-joined to today's dimension."""
    return join_content(history(spark, tables_dir), content(spark, tables_dir))


def run_enrich_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source event enriched with content attributes and both metrics."""
    return enriched_history(spark, tables_dir)


def run_engagement_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch time of every event in exact decimal seconds."""
    return history(spark, tables_dir).select(
        "event_id", "duration_ms", engagement_seconds(F.col("duration_ms")).alias("engagement_seconds")
    )


def run_engagement_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch time of every event as a rounded ratio of its content's length."""
    joined = join_content(history(spark, tables_dir).select("event_id", "content_id", "duration_ms"), content(spark, tables_dir))
    return joined.select(
        "event_id",
        "duration_ms",
        "length_seconds",
        engagement_pct(F.col("duration_ms"), F.col("length_seconds")).alias("engagement_pct"),
    )


def run_minute_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-digit UTC minute label of every event."""
    return history(spark, tables_dir).select("event_id", "event_ts", minute_bucket(F.col("event_ts")).alias("bucket"))


def run_event_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbound JSON object of every enriched event."""
    return enriched_history(spark, tables_dir).select("event_id", event_payload().alias("payload"))


def run_content_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time event count per content over the source table."""
    return aggregates.content_counts(history(spark, tables_dir).select("content_id"))


def run_latest_per_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest enriched event per content by (event_ts, event_id).

    The latest event is chosen on the narrow source rows first and only those
    rows are enriched, so the join sees one row per content, not the history.
    """
    latest = aggregates.latest_per_content(history(spark, tables_dir))
    return enrich(latest, content(spark, tables_dir))


def run_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per content and UTC minute of event time."""
    return aggregates.minute_counts(history(spark, tables_dir).select("event_ts", "content_id"))


def run_trailing_scores(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, minutes: int = 10) -> DataFrame:
    """Per content, its events in the ten minutes ending with ``as_of``'s minute.

    The event-time range is applied to the scan, so only those minutes are read.
    """
    events = aggregates.events_in_trailing_window(history(spark, tables_dir).select("event_ts", "content_id"), as_of, minutes)
    # The window holds whole minutes, so summing its minute buckets is counting its events.
    return aggregates.content_counts(events).withColumnRenamed("event_count", "score")


def run_top_content(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = ranking.DEFAULT_K) -> DataFrame:
    """The ``k`` most active contents of the trailing ten minutes at ``as_of``."""
    return ranking.top_content(run_trailing_scores(spark, tables_dir, as_of), k)


def run_rolling_top_content(spark: SparkSession, tables_dir: str, minutes: int = 10, k: int = ranking.DEFAULT_K) -> DataFrame:
    """The leaderboard at every minute of the history.

    The number of tasks follows the number of events, so that a task's memory doesn't grow with the history.
    """
    events = history(spark, tables_dir).select("event_ts", "content_id")
    partitions = max(spark.sparkContext.defaultParallelism, math.ceil(events.count() * minutes / WINDOW_ROWS_PER_TASK))
    return ranking.rolling_top_content(aggregates.minute_counts(events), minutes, k, partitions)


def run_recent_events(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` enriched events with the highest ids.

    The top ``n`` ids are taken from the source table before the join.
    """
    latest = history(spark, tables_dir).orderBy(F.col("event_id").desc()).limit(n)
    return ranking.recent_events(enrich(latest, content(spark, tables_dir)), n)


def run_replay_order(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """The enriched history numbered 1..N by event id, written as a sorted export.

    Numbering leaves the rows sorted over all partitions, and they are written as they lie.
    The export goes to ``export_dir`` (a fresh folder below the checkpoint root
    by default), sorted by event id across and within its files, and the
    result is read back from it.
    """
    target = export_dir or work_dir(spark, "replay-order")
    numbered = ranking.number_in_order(enriched_history(spark, tables_dir), "event_id")
    numbered.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def run_approx_top_content(spark: SparkSession, tables_dir: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """The most-engaged contents over the whole history.

    Counts are exact: a per-content count is a map-side-combined aggregation
    whose shuffle carries one partial count per content and task, so it scales
    with the number of contents, not events, and meets any error bound.
    """
    counts = aggregates.content_counts(history(spark, tables_dir).select("content_id"))
    return ranking.top_content(counts.withColumnRenamed("event_count", "score"), k)



def run_engagement_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, watch time and mean engagement ratio per UTC day and content type.

    The dimension's types are free text, so they are folded to lower case
    without surrounding spaces; events of unknown content have a null type.
    The mean ignores events without a ratio.
    """
    enriched = enriched_history(spark, tables_dir)
    return enriched.groupBy(
        utc_date(F.col("event_ts")).alias("day"), F.lower(F.trim(F.col("content_type"))).alias("content_type")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("engagement_seconds").alias("watch_seconds"),
        F.avg(F.col("engagement_pct").cast("double")).alias("mean_pct"),
    )


def run_device_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and watch time per device and UTC hour, each with the device's totals of the 24 hours that end with it.

    Devices are free text: case and outer white space don't count, and a blank one is null.
    The window runs over hourly totals, so a popular device is a row for each hour there.
    """
    name = F.lower(F.btrim("device", F.lit(" \t\r\n")))
    hourly = (
        history(spark, tables_dir)
        .groupBy(utc_trunc("hour", F.col("event_ts")).alias("hour"), F.nullif(name, F.lit("")).alias("device"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum(engagement_seconds(F.col("duration_ms"))), F.lit(0)).cast(WATCH_TIME).alias("watch_seconds"),
        )
    )
    day = Window.partitionBy("device").orderBy(F.unix_seconds("hour")).rangeBetween(-23 * 3600, 0)
    return hourly.withColumns(
        {
            "day_events": F.sum("events").over(day),
            "day_watch_seconds": F.sum("watch_seconds").over(day).cast(WATCH_TIME),
        }
    )


def run_find_client_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that repeat an earlier one in everything but the id, each with the lowest id of its copies.

    Rows meet by a digest of their values, so that long payloads aren't shuffled.
    """
    events = spark.read.parquet(table_path(tables_dir, "engagement_events"))
    values = [F.unix_micros(c).alias(c) if c == "event_ts" else F.col(c) for c in events.columns if c != "id"]
    rows = events.select(F.col("id").alias("event_id"), F.sha2(F.to_json(F.struct(*values)), 256).alias("values"))
    originals = rows.groupBy("values").agg(F.min("event_id").alias("original_id"), F.max("event_id").alias("last"))
    copied = originals.where("last > original_id").select("values", "original_id")
    return rows.join(copied, "values").where("event_id > original_id").select("event_id", "original_id").distinct()


# Expected results as SQL (DuckDB dialect, tables registered as views under their names):
# what the jobs above return, written independently as plain queries.

ENRICHED_SELECT_SQL = """
SELECT e.id AS event_id, e.content_id, e.user_id, e.event_type, e.event_ts, e.duration_ms, e.device,
       c.content_type, c.length_seconds,
       CAST(e.duration_ms / 1000.0 AS DECIMAL(17,6)) AS engagement_seconds,
       CAST(sign(CAST(e.duration_ms AS BIGINT) * c.length_seconds)
            * ((abs(CAST(e.duration_ms AS BIGINT)) + 5 * abs(CAST(c.length_seconds AS BIGINT)))
               // nullif(10 * abs(CAST(c.length_seconds AS BIGINT)), 0)) / 100.0 AS DECIMAL(14,2)) AS engagement_pct
FROM engagement_events e LEFT JOIN content_catalog c USING (content_id)
"""

CONTENT_COUNTS_SQL = "SELECT content_id, count(*) AS event_count FROM engagement_events GROUP BY content_id"

MINUTE_COUNTS_SQL = """
SELECT date_trunc('minute', event_ts) AS minute, content_id, count(*) AS score
FROM engagement_events GROUP BY 1, 2
"""

TRAILING_SCORES_SQL = """
SELECT content_id, count(*) AS score FROM engagement_events
WHERE event_ts >= TIMESTAMPTZ '2026-03-05 19:51:00+00:00' AND event_ts < TIMESTAMPTZ '2026-03-05 20:01:00+00:00'
GROUP BY content_id
"""

TOP_CONTENT_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, CAST(content_id AS VARCHAR) DESC) AS INTEGER) AS rank,
         content_id, score
  FROM ({TRAILING_SCORES_SQL}) s
) WHERE rank <= 11
"""

APPROX_TOP_CONTENT_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY event_count DESC, CAST(content_id AS VARCHAR) DESC) AS INTEGER) AS rank,
         content_id, event_count AS score
  FROM ({CONTENT_COUNTS_SQL}) s
) WHERE rank <= 11
"""

ROLLING_TOP_CONTENT_SQL = f"""
WITH buckets AS ({MINUTE_COUNTS_SQL}),
windows AS (
  SELECT minute + to_minutes(CAST(shift AS BIGINT)) AS window_minute, content_id, sum(score) AS score
  FROM buckets, range(0, 10) AS r(shift)
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT window_minute AS minute,
         CAST(row_number() OVER (PARTITION BY window_minute
                                 ORDER BY score DESC, CAST(content_id AS VARCHAR) DESC) AS INTEGER) AS rank,
         content_id, CAST(score AS BIGINT) AS score
  FROM windows WHERE score > 0
) WHERE rank <= 11
"""

ENGAGEMENT_SECONDS_SQL = """
SELECT id AS event_id, duration_ms, CAST(duration_ms / 1000.0 AS DECIMAL(17,6)) AS engagement_seconds
FROM engagement_events
"""

ENGAGEMENT_PCT_SQL = f"SELECT event_id, duration_ms, length_seconds, engagement_pct FROM ({ENRICHED_SELECT_SQL}) x"

JOIN_CONTENT_SQL = """
SELECT e.id AS event_id, e.content_id, e.user_id, e.event_type, e.event_ts, e.duration_ms, e.device,
       c.content_type, c.length_seconds
FROM engagement_events e LEFT JOIN content_catalog c USING (content_id)
"""

ENRICH_HISTORY_SQL = ENRICHED_SELECT_SQL

LATEST_PER_CONTENT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY event_ts DESC, event_id DESC) AS rn
  FROM ({ENRICHED_SELECT_SQL}) x
) WHERE rn = 1
"""

RECENT_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY event_id DESC) AS INTEGER) AS rank, *
  FROM ({ENRICHED_SELECT_SQL}) x
) WHERE rank <= 5
"""

REPLAY_ORDER_SQL = f"SELECT row_number() OVER (ORDER BY event_id) AS seq, * FROM ({ENRICHED_SELECT_SQL}) x"

READ_EVENT_HISTORY_SQL = """
SELECT id AS event_id, content_id, user_id, event_type, event_ts, duration_ms, device FROM engagement_events
"""

IN_TIME_RANGE_SQL = f"""
SELECT * FROM ({READ_EVENT_HISTORY_SQL}) x
WHERE event_ts >= TIMESTAMPTZ '2026-03-05 08:00:00+00:00' AND event_ts < TIMESTAMPTZ '2026-03-05 12:00:00+00:00'
"""

READ_CONTENT_SQL = "SELECT content_id, content_type, length_seconds FROM content_catalog"

MINUTE_BUCKET_SQL = """
SELECT id AS event_id, event_ts, strftime(timezone('UTC', event_ts), '%Y%m%d%H%M') AS bucket FROM engagement_events
"""

ENGAGEMENT_BY_TYPE_SQL = f"""
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, lower(trim(content_type)) AS content_type,
       count(*) AS events, sum(engagement_seconds) AS watch_seconds, avg(CAST(engagement_pct AS DOUBLE)) AS mean_pct
FROM ({ENRICHED_SELECT_SQL}) x GROUP BY 1, 2
"""

DEVICE_BREAKDOWN_SQL = """
WITH hourly AS (
  SELECT date_trunc('hour', event_ts) AS hour, nullif(lower(trim(device, chr(32) || chr(9) || chr(10) || chr(13))), '') AS device,
         count(*) AS events, coalesce(sum(CAST(duration_ms AS DECIMAL(17,6)) * 0.001), 0) AS watch_seconds
  FROM engagement_events GROUP BY 1, 2)
SELECT hour, device, events, CAST(watch_seconds AS DECIMAL(27,6)) AS watch_seconds,
       CAST(sum(events) OVER day AS BIGINT) AS day_events,
       CAST(sum(watch_seconds) OVER day AS DECIMAL(27,6)) AS day_watch_seconds
FROM hourly
WINDOW day AS (PARTITION BY device ORDER BY hour RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
"""

CLIENT_RETRIES_SQL = """
SELECT DISTINCT id AS event_id, original_id
FROM (SELECT id, min(id) OVER (PARTITION BY content_id, user_id, event_type, event_ts, duration_ms, device, raw_payload) AS original_id
      FROM engagement_events)
WHERE id > original_id
"""

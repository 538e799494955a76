"""Backfilling a time range of the source table into the analytics table and state.

A backfill replays ``[start, end)`` of the source events table, skips every
event id already accepted (by the stream or any earlier backfill, with no
expiry), enriches the rest and feeds the same sinks as a stream batch except
HTTP.  So a second run of a range inserts only what was added to the source
since.

Each run stores its rows first and logs them as planned; only then does it feed
the sinks, and at the end it is logged as finished.  After a crash the next
backfill, of whatever range, first feeds the sinks with the stored rows of the
planned run: every sink knows a run by its id and takes its rows once.  Stream
and backfill must not write at the same time: stop the stream, backfill, then
resume the stream from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_instant
from tidemark.operators.enrich import enrich
from tidemark.schemas import ENRICHED_COLUMNS
from tidemark.sinks.accepted import AcceptedSet
from tidemark.sinks.analytics import publish_batch
from tidemark.streaming.state import EngagementState
from tidemark.sinks.stored import read_if_written
from tidemark.sources.tables import in_time_range
from tidemark.plans.common import content, history
from tidemark.plans.streams import replay_topic
from tidemark.streaming.pipeline import PipelineLayout

BACKFILL_WRITER = "backfill"
DEFAULT_START = "2026-03-03T00:00:00"
DEFAULT_END = "2026-03-04T00:00:00"


def _log(spark: SparkSession, layout: PipelineLayout, run: int, step: str) -> None:
    entry = spark.range(1).select(F.lit(run).cast("bigint").alias("run"), F.lit(step).alias("step"))
    entry.write.mode("append").parquet(f"{layout.backfills}/log")


def _unfinished(spark: SparkSession, layout: PipelineLayout) -> list[int]:
    """Runs that stored their rows but stopped before all sinks had them: at most one, if runs don't overlap."""
    log = read_if_written(spark, f"{layout.backfills}/log")
    if log is None:
        return []
    steps = log.groupBy("run").agg(F.collect_set("step").alias("steps"))
    return [r["run"] for r in steps.where(~F.array_contains("steps", "finished")).orderBy("run").collect()]


def _feed_sinks(spark: SparkSession, layout: PipelineLayout, run: int, kv_client_factory) -> DataFrame:
    """Gives a planned run's stored rows to every sink; repeating it changes nothing."""
    rows = spark.read.parquet(f"{layout.backfills}/rows/{run}")
    publish_batch(rows, layout.analytics, run, BACKFILL_WRITER, ENRICHED_COLUMNS + ["accepted_at"])
    AcceptedSet(spark, layout.accepted).record(rows, BACKFILL_WRITER, run)
    EngagementState(spark, layout.analytics, layout.state, kv_client_factory).catch_up()
    _log(spark, layout, run, "finished")
    return rows


def backfill(
    spark: SparkSession,
    events: DataFrame,
    content_df: DataFrame,
    start,
    end,
    layout: PipelineLayout,
    accepted_at: dt.datetime | None = None,
    kv_client_factory=None,
) -> DataFrame:
    """Inserts the range's unseen events; returns the rows this call inserted.

    These include the rows of a crashed run that this call finishes.  The state
    takes the rows in from the analytics table; with ``kv_client_factory`` the touched
    keys are also sent to a networked store.
    """
    finished = [_feed_sinks(spark, layout, run, kv_client_factory) for run in _unfinished(spark, layout)]

    run = time.time_ns() // 1000  # later runs have greater ids
    events = in_time_range(events, parse_instant(start), parse_instant(end))
    seen = AcceptedSet(spark, layout.accepted).prior_for(events, BACKFILL_WRITER, run, ttl_seconds=None)
    fresh = enrich(events.join(seen, "event_id", "left_anti"), content_df)
    written_at = accepted_at or dt.datetime.now(dt.timezone.utc)
    stored = f"{layout.backfills}/rows/{run}"
    fresh.withColumn("accepted_at", F.lit(written_at)).select(*ENRICHED_COLUMNS, "accepted_at").write.parquet(stored)
    rows = spark.read.parquet(stored)
    if not rows.isEmpty():
        _log(spark, layout, run, "planned")
        rows = _feed_sinks(spark, layout, run, kv_client_factory)
    return reduce(DataFrame.unionByName, finished, rows)


def backfill_report(inserted: DataFrame, start, end) -> DataFrame:
    """One row: the range as UTC timestamps and the number of rows inserted."""
    spark = inserted.sparkSession
    count = inserted.count()
    return spark.createDataFrame(
        [(parse_instant(start), parse_instant(end), count)], "start_ts timestamp, end_ts timestamp, inserted bigint"
    )


def _stream_then_layout(spark: SparkSession, tables_dir: str, name: str) -> PipelineLayout:
    """A layout whose accepted set and state hold what the stream accepted."""
    layout, _ = replay_topic(spark, tables_dir, name, fan_out=True)
    return layout


def run_backfill(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Backfills ``[start, end)`` after the stream has consumed the topic."""
    layout = _stream_then_layout(spark, tables_dir, "backfill")
    inserted = backfill(spark, history(spark, tables_dir), content(spark, tables_dir), start, end, layout)
    return inserted.select(*ENRICHED_COLUMNS)


def run_backfill_report(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """How many rows a backfill of ``[start, end)`` inserted."""
    layout = _stream_then_layout(spark, tables_dir, "backfill-report")
    inserted = backfill(spark, history(spark, tables_dir), content(spark, tables_dir), start, end, layout)
    return backfill_report(inserted, start, end)


def run_stream_then_backfill(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per-content counts after the stream and then a backfill share one accepted set."""
    layout = _stream_then_layout(spark, tables_dir, "stream-then-backfill")
    backfill(spark, history(spark, tables_dir), content(spark, tables_dir), start, end, layout)
    return EngagementState(spark, layout.analytics, layout.state).counts()


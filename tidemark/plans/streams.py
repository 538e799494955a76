"""Streaming jobs over the change topic, and their one-shot runs.

``enrich_stream`` and ``fan_out_stream`` start long-running queries.  The
``run_*`` functions replay the landed topic through the same code with an
``availableNow`` trigger into a fresh work folder below the checkpoint root and
return the final tables, which is how a recorded topic is reprocessed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.config import work_dir
from tidemark.functions.timefmt import utc_trunc
from tidemark.operators.changes import valid_inserts
from tidemark.operators.enrich import join_content
from tidemark.schemas import ENRICHED_ACCEPTED_DDL, ENRICHED_COLUMNS, EVENT_COLUMNS
from tidemark.sinks.analytics import read_analytics
from tidemark.sinks.change_log import ChangeLog
from tidemark.sinks.http import transport_to
from tidemark.sources.tables import read_content, table_path
from tidemark.sources.topic import message_text, read_change_stream
from tidemark.streaming.pipeline import EngagementPipeline, PipelineLayout, writer_identity
from tidemark.streaming.runner import run_checkpointed


def content_reader(source):
    """A per-batch reader of the dimension at ``source``."""

    def read(spark: SparkSession) -> DataFrame:
        return read_content(spark, source)

    return read


def enrich_stream(
    spark: SparkSession,
    source: str | Mapping,
    content_source,
    root: str,
    checkpoint: str,
    starting_offsets="earliest",
    fan_out: bool = False,
    transport=None,
    kv_client_factory=None,
    ops: Sequence[str] = ("c",),
    trigger: str = "1 second",
    available_now: bool = False,
    max_per_trigger: int | None = None,
) -> tuple[StreamingQuery, EngagementPipeline]:
    """Starts the enrichment stream (``fan_out=False``) or the fan-out stream.

    Messages are read with the fixed envelope schema; broken and incomplete
    ones go to the reject table; duplicates are removed before any sink;
    accepted rows are appended to the analytics table; offsets are
    checkpointed.  With ``fan_out`` the batch also goes to the HTTP receiver, and
    ``pipeline.state`` starts a second stream that keeps counts, latest events and the
    leaderboard; with ``available_now`` the caller lets it catch up afterwards.
    """
    stream = read_change_stream(spark, source, starting_offsets, max_per_trigger, checkpoint)
    pipeline = EngagementPipeline(
        spark,
        content_reader(content_source),
        PipelineLayout(root),
        writer_identity(checkpoint),
        ops=ops,
        fan_out=fan_out,
        transport=transport,
        kv_client_factory=kv_client_factory,
    )
    query = run_checkpointed(stream, pipeline, checkpoint, trigger, available_now)
    if fan_out and not available_now:
        pipeline.state.start(trigger=trigger)
    return query, pipeline


def fan_out_stream(
    spark: SparkSession,
    source: str | Mapping,
    content_source,
    root: str,
    checkpoint: str,
    transport=None,
    kv_client_factory=None,
    starting_offsets="latest",
    trigger: str = "1 second",
    max_per_trigger: int | None = None,
) -> tuple[StreamingQuery, EngagementPipeline]:
    """Starts the fan-out stream: each accepted event once into the analytics
    table, the engagement state, the stored leaderboard and the HTTP receiver,
    one handler call per batch, from the latest offset by default. ``max_per_trigger`` limits a
    batch to so many messages (Kafka) or files."""
    return enrich_stream(
        spark,
        source,
        content_source,
        root,
        checkpoint,
        starting_offsets=starting_offsets,
        fan_out=True,
        transport=transport,
        kv_client_factory=kv_client_factory,
        trigger=trigger,
        max_per_trigger=max_per_trigger,
    )


def replay_topic(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    fan_out: bool = False,
    ops: Sequence[str] = ("c",),
    transport=None,
    root: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
) -> tuple[PipelineLayout, EngagementPipeline]:
    """Runs the stream over the landed topic until it has caught up."""
    root = root or work_dir(spark, name)
    checkpoint = checkpoint or f"{root}/_checkpoint"
    query, pipeline = enrich_stream(
        spark,
        source or table_path(tables_dir, "change_messages"),
        table_path(tables_dir, "content_catalog"),
        root,
        checkpoint,
        fan_out=fan_out,
        transport=transport,
        ops=ops,
        available_now=True,
    )
    query.awaitTermination()
    if fan_out:
        pipeline.state.catch_up()
    return PipelineLayout(root), pipeline


def analytics_rows(spark: SparkSession, layout: PipelineLayout) -> DataFrame:
    """The analytics table's rows with their acceptance time (empty if none yet)."""
    rows = read_analytics(spark, layout.analytics)
    if rows is None:
        return spark.createDataFrame([], ENRICHED_ACCEPTED_DDL)
    return rows.select(*ENRICHED_COLUMNS, "accepted_at")


def run_enrich_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, enriched rows the enrichment stream appends, from the earliest offset."""
    layout, _ = replay_topic(spark, tables_dir, "enrich-stream")
    return analytics_rows(spark, layout)


def run_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment stream with initial snapshot reads admitted as inserts."""
    layout, _ = replay_topic(spark, tables_dir, "snapshot-load", ops=("c", "r"))
    return analytics_rows(spark, layout)


def run_fan_out_stream(spark: SparkSession, tables_dir: str, receiver) -> DataFrame:
    """The fan-out stream: accepted rows into the table, state, leaderboard and the HTTP ``receiver``."""
    layout, _ = replay_topic(spark, tables_dir, "fan-out-stream", fan_out=True, transport=transport_to(receiver))
    return analytics_rows(spark, layout)


def run_fan_out(spark: SparkSession, tables_dir: str, receiver) -> DataFrame:
    """The key-value view that the fan-out stream leaves at the time of the last accepted event."""
    _, pipeline = replay_topic(spark, tables_dir, "fan-out", fan_out=True, transport=transport_to(receiver))
    last = pipeline.state.latest().agg(F.max("last_written")).first()[0]
    return pipeline.state.served(last or dt.datetime.now(dt.timezone.utc))


def run_stream_content_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time accepted copies per content, kept as stream state."""
    _, pipeline = replay_topic(spark, tables_dir, "stream-content-counts", fan_out=True)
    return pipeline.state.counts()


def run_stream_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted copies per content and minute of event time, late ones included."""
    _, pipeline = replay_topic(spark, tables_dir, "stream-minute-counts", fan_out=True)
    return pipeline.state.minute_counts().drop("last_written")


def run_merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket state after every batch was added to the state before it, with the second of each bucket's last change."""
    _, pipeline = replay_topic(spark, tables_dir, "merge-counts", fan_out=True)
    return pipeline.state.minute_counts().select(
        "minute", "content_id", "score", utc_trunc("second", F.col("last_written")).alias("last_batch")
    )


def run_stream_latest_per_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted event per content by event time, kept as stream state."""
    _, pipeline = replay_topic(spark, tables_dir, "stream-latest", fan_out=True)
    return pipeline.state.latest().select(*ENRICHED_COLUMNS, "accepted_at")


def run_read_change_stream(spark: SparkSession, tables_dir: str, starting_offsets="earliest") -> DataFrame:
    """Every message the subscription delivers, as text with its position."""
    root = work_dir(spark, "read-change-stream")
    stream = read_change_stream(
        spark, table_path(tables_dir, "change_messages"), starting_offsets, checkpoint=f"{root}/_checkpoint"
    )
    query = (
        message_text(stream)
        .writeStream.format("parquet")
        .option("path", f"{root}/messages")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/messages")


def run_join_content_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid streamed inserts joined to the dimension as it is at each batch."""
    root = work_dir(spark, "join-content-stream")
    dim = content_reader(table_path(tables_dir, "content_catalog"))
    out = f"{root}/joined"

    def handle(batch: DataFrame, batch_id: int) -> None:
        joined = join_content(valid_inserts(batch).select(*EVENT_COLUMNS), dim(spark))
        joined.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("_batch").parquet(out)

    stream = read_change_stream(spark, table_path(tables_dir, "change_messages"))
    run_checkpointed(stream, handle, f"{root}/_checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(out).drop("_batch")


def committed_batches(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``(batch_id, committed_at)`` of every batch that a stream's checkpoint records as done."""
    logs = spark.read.format("binaryFile").load(f"{checkpoint}/commits")
    batch = F.regexp_extract("path", r"/(\d+)$", 1)
    return logs.where(batch != "").select(batch.cast("bigint").alias("batch_id"), F.col("modificationTime").alias("committed_at"))


def run_run_checkpointed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment stream on its one-second trigger, stopped once caught up: its committed batches and their accepted rows."""
    root = work_dir(spark, "run-checkpointed")
    query, _ = enrich_stream(
        spark,
        table_path(tables_dir, "change_messages"),
        table_path(tables_dir, "content_catalog"),
        root,
        f"{root}/_checkpoint",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rows = read_analytics(spark, PipelineLayout(root).analytics, with_partitions=True)
    batches = committed_batches(spark, f"{root}/_checkpoint")
    if rows is None:
        return batches.withColumn("accepted_rows", F.lit(0).cast("bigint"))
    accepted = rows.groupBy(F.col("_batch").cast("bigint").alias("batch_id")).agg(F.count("*").alias("accepted_rows"))
    return batches.join(accepted, "batch_id", "left").fillna(0, "accepted_rows")


def run_stream_dedup_within_watermark(spark: SparkSession, tables_dir: str, delay: str = "24 hours") -> DataFrame:
    """Optional dedup: Spark's own ``dropDuplicatesWithinWatermark`` on event id,
    bounded by a watermark on event time instead of the shared accepted set.

    State is kept only until event time has moved on by ``delay``; a copy that comes later is
    kept again, and an event that is older than the watermark is dropped.  Unlike the accepted set, this state cannot be
    shared with a backfill.
    """
    root = work_dir(spark, "dedup-within-watermark")
    stream = read_change_stream(spark, table_path(tables_dir, "change_messages"))
    events = (
        valid_inserts(stream)
        .withWatermark("event_ts", delay)
        .dropDuplicatesWithinWatermark(["event_id"])
        .select(*EVENT_COLUMNS, F.col("timestamp").alias("accepted_at"))
    )
    query = (
        events.writeStream.format("parquet")
        .option("path", f"{root}/events")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/events")


def _mirrored(spark: SparkSession, tables_dir: str, name: str) -> ChangeLog:
    root = work_dir(spark, name)
    log = ChangeLog(spark, f"{root}/changes")
    stream = read_change_stream(spark, table_path(tables_dir, "change_messages"))
    run_checkpointed(stream, log.apply, f"{root}/_checkpoint", available_now=True).awaitTermination()
    return log


def run_mirror_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A current copy of the source events table, kept from its inserts, updates and deletes."""
    return _mirrored(spark, tables_dir, "mirror-events").present()


def run_event_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each source event with its period, for reports as of a past moment."""
    return _mirrored(spark, tables_dir, "event-versions").versions()

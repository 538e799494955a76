"""Engagement state: per-content counters and latest events, and counts per minute and content.

A stream over the analytics table keeps the state in Spark's state store. Each of its batches
adds the new absolute values of the keys that it changed to a table. Counts and times only
grow and the latest event only moves on, so a key's current value is the greatest of its
rows, and a repeated batch changes nothing. There is no watermark: a late event adds to its
own minute however old it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.payload import event_payload
from tidemark.functions.timefmt import minute_bucket, minute_start, parse_instant, plus_seconds, utc_date
from tidemark.operators.aggregates import trailing_window
from tidemark.operators.state import BUCKET_TTL_SECONDS, LAST_TTL_SECONDS, LEADERBOARD_KEY
from tidemark.schemas import ENRICHED_ACCEPTED_DDL, ENRICHED_COLUMNS
from tidemark.sinks.keyvalue import TableKeyValueStore, publish_leaderboard, publish_state
from tidemark.sinks.stored import make_folder, read_if_written
from tidemark.streaming.runner import run_checkpointed

LATEST_ORDER = ["event_ts", "event_id"]
LATEST_COLUMNS = LATEST_ORDER + [c for c in ENRICHED_COLUMNS if c not in LATEST_ORDER] + ["accepted_at"]


def keyed_state(rows: DataFrame) -> DataFrame:
    """Count, latest row and last write per content (``minute`` is null) and per minute and content.

    Over a stream of accepted rows, the result is kept in the state store and each batch gives
    the keys that it changed.
    """
    latest = F.struct(*LATEST_COLUMNS)
    content = F.struct(F.lit(None).cast("timestamp").alias("minute"), latest.alias("latest"))
    bucket = F.struct(minute_start(F.col("event_ts")).alias("minute"), F.lit(None).cast(rows.select(latest).schema[0].dataType).alias("latest"))
    keyed = rows.select("content_id", "accepted_at", F.inline(F.array(content, bucket)))
    return keyed.groupBy("minute", "content_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("latest").alias("latest"),
        F.max("accepted_at").alias("last_written"),
    )


class EngagementState:
    """The state of the analytics table at ``analytics``, kept below ``root``.

    ``client_factory`` also sends each batch's changes and the leaderboard to a networked store.
    """

    def __init__(self, spark: SparkSession, analytics: str, root: str, client_factory=None):
        self.spark = spark
        self.analytics = analytics
        self.changes = f"{root}/changes"
        self.checkpoint = f"{root}/_checkpoint"
        self.board = TableKeyValueStore(spark, f"{root}/leaderboard")
        self.client_factory = client_factory

    def start(self, available_now: bool = False, trigger: str = "1 second") -> StreamingQuery:
        """Starts the stream that keeps the state; one per analytics table."""
        make_folder(self.spark, self.analytics)
        # The partition columns are named too, as an empty folder doesn't tell them.
        schema = f"{ENRICHED_ACCEPTED_DDL}, _writer string, _batch bigint"
        accepted = self.spark.readStream.schema(schema).parquet(self.analytics)
        return run_checkpointed(
            keyed_state(accepted), self.publish, self.checkpoint, trigger, available_now, output_mode="update"
        )

    def catch_up(self) -> None:
        """Takes in all rows that the analytics table has and the state lacks."""
        self.start(available_now=True).awaitTermination()

    def publish(self, changed: DataFrame, batch_id: int) -> None:
        """Stores the changed keys' new values, then sends them on and replaces the leaderboard."""
        written = changed.withColumns({"day": utc_date(F.col("minute")), "_batch": F.lit(batch_id)})
        writer = written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", "_batch").parquet(self.changes)
        stored = self._read(f"_batch = {int(batch_id)}")
        now = None if stored is None else stored.agg(F.max(F.unix_micros("last_written"))).first()[0]
        if now is None:
            return
        at = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=now)
        if self.client_factory is not None:
            publish_state(self.records(stored), self.client_factory, now=at)
        self.refresh_leaderboard(at)

    def _read(self, condition: str = "true") -> DataFrame | None:
        rows = read_if_written(self.spark, self.changes)
        return None if rows is None else rows.where(condition)

    def _current(self, rows: DataFrame | None) -> DataFrame:
        if rows is None:
            rows = keyed_state(self.spark.createDataFrame([], ENRICHED_ACCEPTED_DDL))
        values = [F.max(c).alias(c) for c in ("event_count", "latest", "last_written")]
        return rows.groupBy("minute", "content_id").agg(*values)

    def counts(self) -> DataFrame:
        """All-time accepted copies per content."""
        return self._current(self._read("minute IS NULL")).select("content_id", "event_count")

    def latest(self) -> DataFrame:
        """Per content, the latest row by (event_ts, event_id), its ``accepted_at`` and the content's last write."""
        current = self._current(self._read("minute IS NULL"))
        return current.select(*[F.col(f"latest.{c}").alias(c) for c in [*ENRICHED_COLUMNS, "accepted_at"]], "last_written")

    def minute_counts(self) -> DataFrame:
        """Per minute of event time and content, the accepted copies and when the last was accepted."""
        current = self._current(self._read("minute IS NOT NULL"))
        return current.select("minute", "content_id", F.col("event_count").alias("score"), "last_written")

    def leaderboard_scores(self, as_of: dt.datetime) -> DataFrame:
        """Per content, the sum of its live buckets in the trailing ten minutes; only their days are read."""
        lo, hi = trailing_window(as_of)
        oldest = as_of - dt.timedelta(seconds=BUCKET_TTL_SECONDS)
        recent = self._read(f"day BETWEEN '{lo.date()}' AND '{hi.date()}'")
        if recent is None:
            return self.spark.createDataFrame([], "content_id bigint, score bigint")
        buckets = recent.where((F.col("minute") >= F.lit(lo)) & (F.col("minute") < F.lit(hi)))
        live = buckets.groupBy("minute").agg(F.max("last_written").alias("_last")).where(F.col("_last") > F.lit(oldest))
        scores = self._current(buckets).join(live, "minute", "left_semi")
        return scores.groupBy("content_id").agg(F.sum("event_count").alias("score"))

    def refresh_leaderboard(self, as_of: dt.datetime) -> None:
        """Replaces the stored leaderboard with all live scores; contents that stopped scoring disappear."""
        scores = self.leaderboard_scores(as_of)
        publish_leaderboard(scores, as_of, self.board, self.client_factory, LEADERBOARD_KEY)

    def records(self, rows: DataFrame) -> DataFrame:
        """Key-value records of state rows; an expiry counts from a key's last write among them."""
        contents = rows.where("minute IS NULL")
        last = contents.select("latest.*", "last_written").select(
            F.concat(F.lit("content:last:"), F.col("content_id").cast("string")).alias("key"),
            F.lit(None).cast("string").alias("member"),
            event_payload().alias("value"),
            plus_seconds(F.col("last_written"), LAST_TTL_SECONDS).alias("expires_at"),
        )
        counts = contents.select(
            F.concat(F.lit("content:count:"), F.col("content_id").cast("string")).alias("key"),
            F.lit(None).cast("string").alias("member"),
            F.col("event_count").cast("string").alias("value"),
            F.lit(None).cast("timestamp").alias("expires_at"),
        )
        buckets = rows.where("minute IS NOT NULL")
        renewed = buckets.groupBy("minute").agg(plus_seconds(F.max("last_written"), BUCKET_TTL_SECONDS).alias("expires_at"))
        members = buckets.join(renewed, "minute").select(
            F.concat(F.lit("top:content:bucket:"), minute_bucket(F.col("minute"))).alias("key"),
            F.col("content_id").cast("string").alias("member"),
            F.col("event_count").cast("string").alias("value"),
            "expires_at",
        )
        return last.unionByName(counts).unionByName(members)

    def served(self, now) -> DataFrame:
        """What a key-value store serves at ``now``: every record and the leaderboard, without expired entries."""
        at = F.lit(parse_instant(now))
        records = self.records(self._current(self._read())).unionByName(self.board.entries())
        return records.where(F.col("expires_at").isNull() | (F.col("expires_at") > at))

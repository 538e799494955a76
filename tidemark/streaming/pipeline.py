"""The per-batch handler shared by the enrichment and fan-out streams and backfills.

For each micro-batch of raw change messages:

1. Skip an empty batch: no sink is called.
2. Write broken and incomplete messages to the reject table.
3. Decode valid inserts and accept the first copy per event id against the
   shared accepted set (other batches) and within the batch.
4. Join the accepted copies to the dimension, read afresh for this batch, and
   derive the metrics.
5. Feed, in order: the analytics table, the accepted set, then HTTP (best effort).

A second stream over the analytics table keeps counts, latest events, minute buckets and the
leaderboard (see ``tidemark.streaming.state``); it takes in backfills in the same way.

Every write is keyed by (writer, batch id) and replaces what the same batch
wrote before, so a batch replayed after a crash changes no sink.  The writer
id is derived from the checkpoint location: a new checkpoint restarts batch ids
at 0 and so must write under a new identity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_BROADCAST_MAX_ROWS
from tidemark.functions.payload import event_payload
from tidemark.operators.changes import decode_changes, keep_text_of_rejects, rejects_from_decoded, valid_from_decoded
from tidemark.operators.dedup import DEFAULT_TTL_SECONDS, accept_first_copies
from tidemark.operators.enrich import enrich
from tidemark.schemas import ENRICHED_COLUMNS, EVENT_COLUMNS
from tidemark.sinks.accepted import AcceptedSet
from tidemark.sinks.analytics import publish_batch
from tidemark.sinks.http import post_batches
from tidemark.sources.tables import spread
from tidemark.streaming.state import EngagementState
from tidemark.sinks.stored import read_if_written

# Accepted rows in a file, about 50 MB, once a batch has more than one file for every core.
ROWS_PER_FILE = 1_000_000


def writer_identity(checkpoint: str) -> str:
    """A stable writer id for one checkpoint location."""
    return "stream-" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


@dataclass(frozen=True)
class PipelineLayout:
    """Where a deployment keeps its tables, all below one shared root."""

    root: str

    @property
    def analytics(self) -> str:
        return f"{self.root}/events_enriched"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted"

    @property
    def backfills(self) -> str:
        return f"{self.root}/backfills"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/deliveries"


class EngagementPipeline:
    """The batch handler; call it as ``handler(batch_df, batch_id)``.

    ``content_reader`` returns the dimension and is called once per batch.
    ``fan_out`` turns on the HTTP sink and, where the stream is started, the state
    (the enrichment stream only writes the analytics table).  ``transport`` is
    the HTTP transport (None sends nothing); ``kv_client_factory`` optionally
    sends state and leaderboard to a networked store.
    """

    def __init__(
        self,
        spark: SparkSession,
        content_reader: Callable[[SparkSession], DataFrame],
        layout: PipelineLayout,
        writer_id: str,
        ttl_seconds: int | None = DEFAULT_TTL_SECONDS,
        ops: Sequence[str] = ("c",),
        fan_out: bool = False,
        transport=None,
        kv_client_factory=None,
        max_post_rows: int = 500,
        broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS,
    ):
        self.spark = spark
        self.content_reader = content_reader
        self.layout = layout
        self.writer_id = writer_id
        self.ttl_seconds = ttl_seconds
        self.ops = tuple(ops)
        self.fan_out = fan_out
        self.transport = transport
        self.max_post_rows = max_post_rows
        self.broadcast_max_rows = broadcast_max_rows
        self.accepted = AcceptedSet(spark, layout.accepted)
        self.state = EngagementState(spark, layout.analytics, layout.state, kv_client_factory)
        self.batches_seen = 0

    def _write_partition(self, rows: DataFrame, path: str, batch_id: int) -> None:
        tagged = rows.withColumn("_writer", F.lit(self.writer_id)).withColumn(
            "_batch", F.lit(int(batch_id)).cast("bigint")
        )
        (
            tagged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_writer", "_batch")
            .parquet(path)
        )

    def accept(self, decoded: DataFrame, batch_id: int, hold=None) -> DataFrame:
        """Accepted, enriched copies of a decoded batch, with ``accepted_at``."""
        copies = valid_from_decoded(decoded, self.ops)
        prior = self.accepted.prior_for(copies, self.writer_id, batch_id, self.ttl_seconds)
        if hold is None:
            accepted = accept_first_copies(copies, self.ttl_seconds, prior)
        else:
            accepted = accept_first_copies(copies, self.ttl_seconds, prior, materialize=hold)
        rows = accepted.select(*EVENT_COLUMNS, "accepted_at")
        content = self.content_reader(self.spark)
        return enrich(rows, content, self.broadcast_max_rows)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        self.batches_seen += 1
        held: list[DataFrame] = []

        def hold(df: DataFrame) -> DataFrame:
            """Keeps ``df`` for the rest of the batch; released when it ends."""
            held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
            return held[-1]

        try:
            decoded = hold(keep_text_of_rejects(decode_changes(spread(batch), keep_text=True), self.ops))
            self._write_partition(rejects_from_decoded(decoded, self.ops), self.layout.rejects, batch_id)
            enriched = hold(self.accept(decoded, batch_id, hold))
            rows = enriched.count()
            if not rows:
                return
            # Held rows keep the shuffle's partitions, and each would become a file however few rows it has.
            enriched = enriched.coalesce(max(self.spark.sparkContext.defaultParallelism, rows // ROWS_PER_FILE))
            publish_batch(enriched, self.layout.analytics, batch_id, self.writer_id, ENRICHED_COLUMNS + ["accepted_at"])
            self.accepted.record(enriched, self.writer_id, batch_id)
            if self.fan_out and self.transport is not None:
                self.post(enriched, batch_id)
        finally:
            for df in held:
                df.unpersist()

    def post(self, enriched: DataFrame, batch_id: int) -> None:
        """Posts the batch's accepted events once; a replayed batch posts nothing.

        Only the batch's own outcome folder is read, so the check does not grow
        with the number of batches delivered.
        """
        own = f"{self.layout.deliveries}/_writer={self.writer_id}/_batch={int(batch_id)}"
        posted = read_if_written(self.spark, own)
        if posted is not None and not posted.isEmpty():
            return
        payloads = enriched.select("event_id", event_payload().alias("payload"))
        outcomes = post_batches(payloads, self.transport, self.max_post_rows)
        self._write_partition(outcomes, self.layout.deliveries, batch_id)


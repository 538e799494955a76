"""Jobs over deliveries to the outside HTTP receiver."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import work_dir
from tidemark.functions.payload import event_payload
from tidemark.functions.timefmt import parse_instant
from tidemark.operators import delivery
from tidemark.plans.common import accepted_copies, accepted_enriched, delivery_log
from tidemark.schemas import ENRICHED_COLUMNS
from tidemark.sinks.http import post_batches, send_each, transport_to
from tidemark.sinks.stored import read_if_written

# How long an acknowledgement recorded by ``deliver_once`` keeps an event from being sent again.
ACK_TTL_SECONDS = 86_400


def run_delivery_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events the receiver has not acknowledged, with their attempts."""
    return delivery.delivery_backlog(accepted_copies(spark, tables_dir), delivery_log(spark, tables_dir))


def run_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly median and 95th-percentile delay to the first delivery attempt."""
    return delivery.delivery_latency(accepted_copies(spark, tables_dir), delivery_log(spark, tables_dir))


def first_accepted_payloads(accepted: DataFrame) -> DataFrame:
    """``(event_id, payload)`` of each event's first accepted copy."""
    first = F.min(F.struct("accepted_at", *[c for c in ENRICHED_COLUMNS if c != "event_id"])).alias("_f")
    rows = accepted.groupBy("event_id").agg(first).select("event_id", "_f.*")
    return rows.select("event_id", event_payload().alias("payload"))


def deliver_once(
    payloads: DataFrame,
    acknowledged: DataFrame,
    transport,
    acks_path: str,
    now=None,
    timeout: float = 3.0,
    ttl_seconds: int = ACK_TTL_SECONDS,
) -> DataFrame:
    """Sends each unacknowledged event once, records acknowledgements, and
    fails if any send failed.

    Events in ``acknowledged`` are never sent again. An acknowledgement that
    an earlier call recorded below ``acks_path`` counts until ``ttl_seconds`` after it was
    written; ``now`` is the time of the call. Both are left out by an anti-join.  Sending happens on
    the executors; the outcome is written once, then read back, so no second
    action sends again.  Only successes are recorded as acknowledgements, so a
    replay after the failure sends only what is still unacknowledged.
    """
    spark = payloads.sparkSession
    done = acknowledged.select("event_id")
    recorded = read_if_written(spark, f"{acks_path}/acks")
    if recorded is not None:
        at = parse_instant(now or dt.datetime.now(dt.timezone.utc))
        live = F.col("sent_at") > F.lit(at - dt.timedelta(seconds=ttl_seconds))
        done = done.unionByName(recorded.where(live).select("event_id"))
    pending = payloads.join(done.distinct(), "event_id", "left_anti")
    outcome_path = f"{acks_path}/outcomes/run={uuid.uuid4().hex[:12]}"
    send_each(pending, transport, timeout).write.mode("errorifexists").parquet(outcome_path)
    outcomes = spark.read.parquet(outcome_path)
    outcomes.where(F.col("acknowledged")).select(
        "event_id", "sent_at"
    ).write.mode("append").parquet(f"{acks_path}/acks")
    failed = outcomes.where(~F.col("acknowledged")).count()
    if failed:
        raise RuntimeError(f"{failed} deliveries failed; a replay will resend only those")
    return outcomes.select("event_id", "payload")


def run_deliver_once(spark: SparkSession, tables_dir: str, receiver, acks_dir: str | None = None) -> DataFrame:
    """Delivers every accepted event the log shows unacknowledged, one object each, to ``receiver``.

    Give the same ``acks_dir`` again to leave out what earlier runs delivered.
    """
    root = acks_dir or work_dir(spark, "deliver-once")
    payloads = first_accepted_payloads(accepted_enriched(spark, tables_dir))
    return deliver_once(payloads, delivery.acknowledged(delivery_log(spark, tables_dir)), transport_to(receiver), root)


def run_post_batches(spark: SparkSession, tables_dir: str, receiver, max_rows: int = 500) -> DataFrame:
    """Posts accepted events to ``receiver`` as JSON arrays, best effort, and returns every outcome.

    The outcome table is written once and read back, so nothing is posted twice.
    """
    root = work_dir(spark, "post-batches")
    payloads = accepted_enriched(spark, tables_dir).select("event_id", event_payload().alias("payload"))
    post_batches(payloads, transport_to(receiver), max_rows).write.parquet(f"{root}/outcomes")
    return spark.read.parquet(f"{root}/outcomes")

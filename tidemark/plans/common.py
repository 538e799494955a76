"""Loading the tables and the accepted copies that many jobs start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_instant
from tidemark.operators.changes import valid_inserts
from tidemark.operators.dedup import DEFAULT_TTL_SECONDS, accept_first_copies
from tidemark.operators.enrich import enrich
from tidemark.sources.tables import read_change_messages, read_content, read_event_history, table_path

# Instants the jobs look at when run without parameters.
DEFAULT_AS_OF = "2026-03-05T20:00:30Z"
DEFAULT_NOW = "2026-03-08T21:30:00Z"


def content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_content(spark, table_path(tables_dir, "content_catalog"))


def history(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return read_event_history(spark, table_path(tables_dir, "engagement_events"), start, end)


def messages(spark: SparkSession, tables_dir: str, until=None) -> DataFrame:
    """The landed change topic; with ``until``, only messages that arrived by then.

    The arrival filter is on the bare ``timestamp`` column, so it reaches the scan.
    """
    topic = read_change_messages(spark, table_path(tables_dir, "change_messages"))
    if until is not None:
        topic = topic.where(F.col("timestamp") <= F.lit(parse_instant(until)))
    return topic


def delivery_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "delivery_log"))


def enriched_history(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Every source event (optionally in ``[start, end)``) enriched."""
    return enrich(history(spark, tables_dir, start, end), content(spark, tables_dir))


def accepted_copies(
    spark: SparkSession,
    tables_dir: str,
    until=None,
    ttl_seconds: int | None = DEFAULT_TTL_SECONDS,
    ops: Sequence[str] = ("c",),
) -> DataFrame:
    """The copies the stream accepts from the topic, with ``accepted_at``.

    Acceptance only looks back in arrival order, so the copies accepted by
    ``until`` are found from the messages that arrived by then.
    """
    return accept_first_copies(valid_inserts(messages(spark, tables_dir, until), ops), ttl_seconds)


def accepted_enriched(
    spark: SparkSession,
    tables_dir: str,
    until=None,
    ttl_seconds: int | None = DEFAULT_TTL_SECONDS,
    ops: Sequence[str] = ("c",),
) -> DataFrame:
    """Accepted copies enriched, with ``accepted_at`` after the eleven columns."""
    accepted = accepted_copies(spark, tables_dir, until, ttl_seconds, ops)
    return enrich(accepted.select(*_event_cols(), "accepted_at"), content(spark, tables_dir))


def _event_cols() -> list[str]:
    return ["event_id", "content_id", "user_id", "event_type", "event_ts", "duration_ms", "device"]

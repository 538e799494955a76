"""Jobs that answer what the key-value store serves at an instant."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import work_dir
from tidemark.operators import ranking, state
from tidemark.operators.aggregates import latest_per_content, trailing_window
from tidemark.operators.changes import valid_inserts
from tidemark.operators.dedup import accept_copies_where
from tidemark.operators.enrich import enrich
from tidemark.plans.common import DEFAULT_AS_OF, DEFAULT_NOW, accepted_copies, content, messages
from tidemark.schemas import EVENT_COLUMNS
from tidemark.sinks.keyvalue import TableKeyValueStore, publish_leaderboard

DEFAULT_LOOKUP_IDS = (702114, 702115, 706004, 999999999)


def _narrow(accepted: DataFrame) -> DataFrame:
    """The seven event columns and ``accepted_at`` of accepted copies."""
    return accepted.select(*EVENT_COLUMNS, "accepted_at")


def _enricher(spark: SparkSession, tables_dir: str):
    dim = content(spark, tables_dir)
    return lambda rows: enrich(rows, dim)


def run_served_content_last(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Latest event per content as served at ``now``, hour-long expiry applied.

    Only messages that arrived by ``now`` are read; the latest row is chosen
    on the narrow accepted copies and only the winners are enriched.
    """
    accepted = _narrow(accepted_copies(spark, tables_dir, until=now))
    return enrich(state.served_content_last(accepted, now), content(spark, tables_dir))


def run_lookup_content(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, ids=DEFAULT_LOOKUP_IDS) -> DataFrame:
    """Served latest events of the given content ids (or one id) at ``now``."""
    wanted = sorted({int(i) for i in (ids if isinstance(ids, Iterable) else [ids])})
    copies = valid_inserts(messages(spark, tables_dir, until=now))
    accepted = _narrow(accept_copies_where(copies, F.col("content_id").isin(wanted)))
    return enrich(state.served_content_last(accepted, now), content(spark, tables_dir))


def run_latest_in_write_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event per content in the order events were written (accepted)."""
    latest = latest_per_content(_narrow(accepted_copies(spark, tables_dir)), ("accepted_at", "event_id"))
    return enrich(latest, content(spark, tables_dir))


def run_expire_state(spark: SparkSession, tables_dir: str, now="2026-03-05T12:10:00Z") -> DataFrame:
    """Minute buckets still live at ``now``, counts kept through expiry."""
    return state.expire_state(accepted_copies(spark, tables_dir, until=now), now)


def run_state_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest events, counters and buckets as key-value records with lifetimes."""
    return state.state_records(_narrow(accepted_copies(spark, tables_dir)), _enricher(spark, tables_dir))


def run_publish_state(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Publishes the state as of ``now`` to a fresh store and reads back its live entries."""
    store = TableKeyValueStore(spark, work_dir(spark, "publish-state"))
    accepted = _narrow(accepted_copies(spark, tables_dir, until=now))
    store.publish(state.store_entries(accepted, _enricher(spark, tables_dir), now), now)
    return store.live(now)


def _leaderboard_scores(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    lo, hi = trailing_window(as_of)
    in_window = (F.col("event_ts") >= F.lit(lo)) & (F.col("event_ts") < F.lit(hi))
    copies = valid_inserts(messages(spark, tables_dir, until=as_of))
    return state.live_trailing_scores(accept_copies_where(copies, in_window), as_of)


def run_publish_leaderboard(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stores the whole ten-minute score set under the leaderboard key and reads it back."""
    store = TableKeyValueStore(spark, work_dir(spark, "publish-leaderboard"))
    scores = _leaderboard_scores(spark, tables_dir, as_of)
    publish_leaderboard(scores, as_of, store)
    stored = store.entries().where(F.col("key") == state.LEADERBOARD_KEY)
    return stored.select("key", "member", F.col("value").cast("bigint").alias("score"), "expires_at")


def run_refresh_leaderboard(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = ranking.DEFAULT_K) -> DataFrame:
    """Recomputes the leaderboard from live buckets, stores all scores, returns the top ``k``."""
    store = TableKeyValueStore(spark, work_dir(spark, "refresh-leaderboard"))
    scores = _leaderboard_scores(spark, tables_dir, as_of).checkpoint(eager=True)
    publish_leaderboard(scores, as_of, store)
    return ranking.top_content(scores, k)

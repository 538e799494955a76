"""Keyed state with expiry, as the key-value store serves it.

Expiry follows the last write of a key: ``expires_at = max(accepted_at) + ttl``
over the writes that touched the key.  Expired entries are hidden from what is
served, but counts are kept, so a later write brings back the full total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.payload import event_payload
from tidemark.functions.timefmt import minute_bucket, minute_start, parse_instant, plus_seconds
from tidemark.operators.aggregates import latest_per_content, trailing_window

LAST_TTL_SECONDS = 3_600
BUCKET_TTL_SECONDS = 900
LEADERBOARD_KEY = "top:content:10m"


def accepted_by(accepted: DataFrame, now) -> DataFrame:
    """Accepted rows written at or before ``now``."""
    return accepted.where(F.col("accepted_at") <= F.lit(parse_instant(now)))


def content_last(accepted: DataFrame) -> DataFrame:
    """Per content, the latest accepted row by (event_ts, event_id) with the key's expiry.

    Every write renews the key, so the expiry is the content's greatest
    ``accepted_at`` plus one hour, even when the latest write was an old event
    that does not replace the shown row.  Works on narrow rows, so callers
    enrich only the winners.
    """
    cols = [c for c in accepted.columns if c != "accepted_at"]
    order = ["event_ts", "event_id"]
    rest = [c for c in cols if c not in order]
    agg = accepted.groupBy("content_id").agg(
        F.max(F.struct(*order, *rest)).alias("_row"),
        plus_seconds(F.max("accepted_at"), LAST_TTL_SECONDS).alias("expires_at"),
    )
    return agg.select(*[F.col(f"_row.{c}").alias(c) for c in cols], "expires_at")


def served_content_last(accepted: DataFrame, now) -> DataFrame:
    """The latest event of each content as served at ``now``: written by then and
    not yet expired."""
    last = content_last(accepted_by(accepted, now))
    return last.where(F.col("expires_at") > F.lit(parse_instant(now)))


def lookup_content(served: DataFrame, ids) -> DataFrame:
    """Served entries for the given content ids; absent or expired ids give nothing."""
    wanted = sorted({int(i) for i in ids})
    return served.where(F.col("content_id").isin(wanted))


def bucket_state(accepted: DataFrame) -> DataFrame:
    """Minute buckets with their counts and the whole bucket's expiry.

    A bucket is a minute of event time.  Any write renews all its members, so
    the expiry is the latest ``accepted_at`` over the bucket's copies of every
    content, plus fifteen minutes.
    """
    keyed = accepted.select(minute_start(F.col("event_ts")).alias("minute"), "content_id", "accepted_at")
    counts = keyed.groupBy("minute", "content_id").agg(
        F.count(F.lit(1)).alias("score"), F.max("accepted_at").alias("_written")
    )
    renewed = counts.groupBy("minute").agg(plus_seconds(F.max("_written"), BUCKET_TTL_SECONDS).alias("expires_at"))
    return counts.join(renewed, "minute").select("minute", "content_id", "score", "expires_at")


def expire_state(accepted: DataFrame, now) -> DataFrame:
    """Buckets live at ``now``: written by then, last write less than 15 min ago."""
    state = bucket_state(accepted_by(accepted, now))
    return state.where(F.col("expires_at") > F.lit(parse_instant(now)))


def live_trailing_scores(accepted: DataFrame, as_of, minutes: int = 10) -> DataFrame:
    """Per content, the sum of its live buckets in the trailing window at ``as_of``.

    Only the window's minutes are aggregated: the event-time filter runs before
    the bucket expiry is computed, since a bucket's expiry depends only on the
    copies in that same minute.
    """
    lo, hi = trailing_window(as_of, minutes)
    at = F.lit(parse_instant(as_of))
    recent = accepted_by(accepted, as_of).where((F.col("event_ts") >= F.lit(lo)) & (F.col("event_ts") < F.lit(hi)))
    live = bucket_state(recent).where(F.col("expires_at") > at)
    return live.groupBy("content_id").agg(F.sum("score").cast("bigint").alias("score")).where(F.col("score") > 0)


def _last_records(last_enriched: DataFrame, lifetime: Column) -> DataFrame:
    return last_enriched.select(
        F.concat(F.lit("content:last:"), F.col("content_id").cast("string")).alias("key"),
        F.lit(None).cast("string").alias("member"),
        event_payload().alias("value"),
        lifetime,
    )


def _count_records(accepted: DataFrame, lifetime: Column) -> DataFrame:
    return accepted.groupBy("content_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.concat(F.lit("content:count:"), F.col("content_id").cast("string")).alias("key"),
        F.lit(None).cast("string").alias("member"),
        F.col("n").cast("string").alias("value"),
        lifetime,
    )


def state_records(accepted: DataFrame, enrich_rows) -> DataFrame:
    """Latest events, counters and minute buckets as (key, member, value, ttl) rows.

    Keys: ``content:last:<id>`` (payload JSON, 3600 s), ``content:count:<id>``
    (decimal text, no expiry) and ``top:content:bucket:<yyyyMMddHHmm>`` with the
    content id as member and its count as value (900 s).  ``enrich_rows`` turns
    the narrow latest rows into enriched ones; only those are enriched.
    """
    latest = enrich_rows(latest_per_content(accepted.drop("accepted_at")))
    last = _last_records(latest, F.lit(LAST_TTL_SECONDS).alias("ttl_seconds"))
    counts = _count_records(accepted, F.lit(None).cast("int").alias("ttl_seconds"))
    buckets = (
        accepted.groupBy(minute_bucket(F.col("event_ts")).alias("bucket"), "content_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.concat(F.lit("top:content:bucket:"), F.col("bucket")).alias("key"),
            F.col("content_id").cast("string").alias("member"),
            F.col("n").cast("string").alias("value"),
            F.lit(BUCKET_TTL_SECONDS).alias("ttl_seconds"),
        )
    )
    return last.unionByName(counts).unionByName(buckets)


def store_entries(accepted: DataFrame, enrich_rows, now) -> DataFrame:
    """The key-value store's live entries at ``now`` as (key, member, value, expires_at).

    Built from the writes up to ``now``: latest payloads expire an hour after the
    content's last write, counters never, and a bucket fifteen minutes after its
    last write of any member.
    """
    at = F.lit(parse_instant(now))
    written = accepted_by(accepted, now)
    last_rows = _last_records(enrich_rows(content_last(written)), F.col("expires_at"))
    counts = _count_records(written, F.lit(None).cast("timestamp").alias("expires_at"))
    buckets = bucket_state(written).select(
        F.concat(F.lit("top:content:bucket:"), minute_bucket(F.col("minute"))).alias("key"),
        F.col("content_id").cast("string").alias("member"),
        F.col("score").cast("string").alias("value"),
        "expires_at",
    )
    entries = last_rows.unionByName(counts).unionByName(buckets)
    return entries.where(F.col("expires_at").isNull() | (F.col("expires_at") > at))

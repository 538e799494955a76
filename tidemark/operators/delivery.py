"""Delivery to the outside HTTP receiver: acknowledgements, backlog and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_trunc

# Accuracy of the approximate percentiles: rank error at most 1/10000 of a group.
PERCENTILE_ACCURACY = 10_000
LATENCY_TARGET_MS = 5_000.0
WHITE_SPACE = " \t\n\r\x0b\x0c"


def is_success(status: Column, body: Column) -> Column:
    """An attempt succeeded: HTTP 200 and a JSON object body whose ``status`` is
    ``ok``, ignoring case and surrounding white space.  A timeout (null status),
    another status, an error body or a missing or non-JSON body is a failure."""
    # Text after the object would keep the mark from being the second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"mark"]')))
    whole = F.try_variant_get(parsed, "$[1]", "string") == "mark"
    ok_text = F.lower(F.btrim(F.try_variant_get(parsed, "$[0].status", "string"), F.lit(WHITE_SPACE))) == "ok"
    return F.coalesce((status == 200) & whole & ok_text, F.lit(False))


def distinct_attempts(log: DataFrame) -> DataFrame:
    """The delivery log with rows repeating an attempt id counted once."""
    return log.dropDuplicates(["attempt_id"])


def first_acceptance(accepted: DataFrame) -> DataFrame:
    """Per event id, its first accepted copy's ``accepted_at`` and ``content_id``."""
    first = F.min(F.struct("accepted_at", "content_id")).alias("_first")
    return accepted.groupBy("event_id").agg(first).select(
        "event_id", F.col("_first.content_id").alias("content_id"), F.col("_first.accepted_at").alias("accepted_at")
    )


def delivery_backlog(accepted: DataFrame, log: DataFrame) -> DataFrame:
    """Accepted events with no successful attempt, with their attempt history.

    ``attempts`` counts distinct attempts (0 if none) and ``last_status`` is the
    status of the latest attempt by (sent_at, attempt_id), null for a timeout.
    Attempts for events never accepted are ignored.
    """
    attempts = distinct_attempts(log).select(
        "event_id",
        "attempt_id",
        "sent_at",
        "http_status",
        is_success(F.col("http_status"), F.col("response_body")).alias("_ok"),
    )
    history = attempts.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("_ok").cast("int")).alias("_acked"),
        F.max(F.struct("sent_at", "attempt_id", "http_status")).alias("_last"),
    )
    events = first_acceptance(accepted)
    joined = events.join(history, "event_id", "left")
    return joined.where(F.coalesce(F.col("_acked"), F.lit(0)) == 0).select(
        "event_id",
        "content_id",
        "accepted_at",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_last.http_status").cast("int").alias("last_status"),
    )


def acknowledged(log: DataFrame) -> DataFrame:
    """Event ids with at least one successful attempt."""
    ok = is_success(F.col("http_status"), F.col("response_body"))
    return log.where(ok).select("event_id").distinct()


def delivery_latency(accepted: DataFrame, log: DataFrame) -> DataFrame:
    """Per hour of first attempt: events, median and 95th-percentile delay, and
    how many exceeded the five-second target.

    The delay runs from an event's first acceptance to its earliest attempt.  The
    percentiles are approximate (``percentile_approx``, rank error within 0.01%
    of the hour's events); the counts are exact.
    """
    first_sent = distinct_attempts(log).groupBy("event_id").agg(F.min("sent_at").alias("first_sent"))
    events = first_acceptance(accepted).join(first_sent, "event_id")
    delays = events.select(
        utc_trunc("hour", F.col("first_sent")).alias("hour"),
        ((F.unix_micros("first_sent") - F.unix_micros("accepted_at")) / F.lit(1000.0)).alias("delay_ms"),
    )
    pct = F.percentile_approx("delay_ms", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        delays.groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            pct.alias("_p"),
            F.sum((F.col("delay_ms") > LATENCY_TARGET_MS).cast("bigint")).alias("over_5s"),
        )
        .select(
            "hour",
            F.col("events").cast("bigint").alias("events"),
            F.col("_p")[0].alias("p50_ms"),
            F.col("_p")[1].alias("p95_ms"),
            F.col("over_5s").cast("bigint").alias("over_5s"),
        )
    )

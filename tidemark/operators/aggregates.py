"""Per-content aggregates: counts, latest events, minute buckets, trailing scores.

All of them are hash or sort aggregations with a map-side partial step, so a hot
content (one title can hold a large share of all events) is pre-combined in every
task before the shuffle and never arrives at one task as raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import minute_start, parse_instant


def content_counts(events: DataFrame) -> DataFrame:
    """All-time number of events per content, every event type included."""
    return events.groupBy("content_id").agg(F.count(F.lit(1)).alias("event_count"))


def latest_per_content(rows: DataFrame, order_by: Sequence[str] = ("event_ts", "event_id")) -> DataFrame:
    """The row with the greatest ``order_by`` values per content, columns unchanged.

    The default order is event time, the event id breaking ties, so a late old
    event never replaces a newer one.  ``("accepted_at", "event_id")`` gives the
    order in which events were written instead.
    """
    order = list(order_by)
    rest = [c for c in rows.columns if c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return rows.groupBy("content_id").agg(best).select(*[F.col(f"_best.{c}").alias(c) for c in rows.columns])


def minute_counts(events: DataFrame) -> DataFrame:
    """Events per content in one-minute tumbling buckets of event time (UTC).

    ``score`` is a count, not watch time; each event adds one to one bucket, and
    late or early events count in their own minute.
    """
    return events.groupBy(minute_start(F.col("event_ts")).alias("minute"), "content_id").agg(
        F.count(F.lit(1)).alias("score")
    )


def trailing_window(as_of, minutes: int = 10) -> tuple[dt.datetime, dt.datetime]:
    """``[m - (minutes - 1), m + 1)`` in minutes, with ``m`` = ``as_of`` floored to the minute."""
    at = parse_instant(as_of)
    m = at.replace(second=0, microsecond=0)
    return m - dt.timedelta(minutes=minutes - 1), m + dt.timedelta(minutes=1)


def events_in_trailing_window(events: DataFrame, as_of, minutes: int = 10) -> DataFrame:
    """Events whose time falls in the trailing window ending at ``as_of``'s minute."""
    lo, hi = trailing_window(as_of, minutes)
    return events.where((F.col("event_ts") >= F.lit(lo)) & (F.col("event_ts") < F.lit(hi)))


def trailing_scores(buckets: DataFrame, as_of, minutes: int = 10) -> DataFrame:
    """Per content, the sum of its minute buckets over the current minute and the
    ``minutes - 1`` before it.  Contents with no positive score have no row."""
    lo, hi = trailing_window(as_of, minutes)
    window = buckets.where((F.col("minute") >= F.lit(lo)) & (F.col("minute") < F.lit(hi)))
    return (
        window.groupBy("content_id")
        .agg(F.sum("score").cast("bigint").alias("score"))
        .where(F.col("score") > 0)
    )

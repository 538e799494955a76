"""Joining events to the content dimension and deriving the two metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_BROADCAST_MAX_ROWS
from tidemark.functions.metrics import engagement_pct, engagement_seconds
from tidemark.schemas import ENRICHED_COLUMNS, EVENT_COLUMNS


def sized_broadcast(side: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast only when its row count is within ``max_rows``.

    Beyond the bound the join stays a shuffle join (sort-merge, with adaptive
    skew splitting of hot keys on the large side).  ``max_rows=None`` leaves the
    choice to the optimizer's own size estimate.
    """
    if max_rows is None:
        return side
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side


def join_content(events: DataFrame, content: DataFrame, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join of events to the dimension on ``content_id``.

    Unmatched events keep null ``content_type`` and ``length_seconds``; the key
    appears once; columns beyond the seven event fields are carried after them.
    The dimension has one row per key, so no event is repeated.
    """
    dim = sized_broadcast(content.select("content_id", "content_type", "length_seconds"), broadcast_max_rows)
    base = [c for c in EVENT_COLUMNS if c in events.columns]
    extra = [c for c in events.columns if c not in EVENT_COLUMNS]
    return events.join(dim, "content_id", "left").select(*base, "content_type", "length_seconds", *extra)


def add_metrics(joined: DataFrame) -> DataFrame:
    """Adds ``engagement_seconds`` and ``engagement_pct`` and puts the eleven
    enriched columns first, followed by any carried columns."""
    base = [c for c in EVENT_COLUMNS if c in joined.columns]
    extra = [c for c in joined.columns if c not in ENRICHED_COLUMNS]
    return joined.select(
        *base,
        "content_type",
        "length_seconds",
        engagement_seconds(F.col("duration_ms")).alias("engagement_seconds"),
        engagement_pct(F.col("duration_ms"), F.col("length_seconds")).alias("engagement_pct"),
        *extra,
    )


def enrich(events: DataFrame, content: DataFrame, broadcast_max_rows: int | None = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Events joined to the dimension with both metrics: the enriched row."""
    return add_metrics(join_content(events, content, broadcast_max_rows))

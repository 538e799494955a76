"""The outbound JSON object of one enriched event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_format

PAYLOAD_TS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def payload_ts_text(ts: Column) -> Column:
    """Event time as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, six fraction digits."""
    return utc_format(ts, PAYLOAD_TS_PATTERN)


def event_payload() -> Column:
    """The eleven-member JSON object of an enriched row, resolved by column name.

    Members in order: event_id, content_id, user_id, event_type, event_ts,
    duration_ms, device, content_type, length_seconds, engagement_seconds,
    engagement_pct.  Nulls are written as JSON null, the time as UTC text and the
    two metrics as JSON numbers (doubles).
    """
    body = F.struct(
        F.col("event_id"),
        F.col("content_id"),
        F.col("user_id"),
        F.col("event_type"),
        payload_ts_text(F.col("event_ts")).alias("event_ts"),
        F.col("duration_ms"),
        F.col("device"),
        F.col("content_type"),
        F.col("length_seconds"),
        F.col("engagement_seconds").cast("double").alias("engagement_seconds"),
        F.col("engagement_pct").cast("double").alias("engagement_pct"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})

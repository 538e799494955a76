"""Column expressions shared by batch and streaming jobs."""

from tidemark.functions.metrics import engagement_pct, engagement_seconds
from tidemark.functions.payload import event_payload, payload_ts_text
from tidemark.functions.timefmt import (
    minute_bucket,
    minute_start,
    parse_event_ts,
    parse_instant,
    plus_seconds,
    utc_format,
)

__all__ = [
    "engagement_pct",
    "engagement_seconds",
    "event_payload",
    "minute_bucket",
    "minute_start",
    "parse_instant",
    "payload_ts_text",
    "plus_seconds",
    "utc_format",
]

"""Fixed schemas: the change envelope, the topic's message columns and the enriched row."""

from __future__ import annotations

from pyspark.sql import types as T

# The change envelope inside a message value. Leaves are VARIANT, so that their JSON types can be told apart.
ENVELOPE_DDL = (
    "struct<op: variant, "
    "after: struct<id: variant, content_id: variant, user_id: variant, event_type: variant, event_ts: variant, "
    "duration_ms: variant, device: variant, raw_payload: variant>, "
    "before: struct<id: variant>, source: struct<lsn: variant, ts_ms: variant>>"
)

# Columns of the broker source (Kafka's, also used for landed topic files).
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The seven event columns lifted from the source table or an insert image.
EVENT_COLUMNS = ["event_id", "content_id", "user_id", "event_type", "event_ts", "duration_ms", "device"]

# The eleven columns of an enriched row, in table order.
ENRICHED_COLUMNS = EVENT_COLUMNS + [
    "content_type",
    "length_seconds",
    "engagement_seconds",
    "engagement_pct",
]

# Arrival order of messages on the topic.
ARRIVAL_ORDER = ["timestamp", "partition", "offset", "topic"]

# Identity of one message on the topic.
MESSAGE_IDENTITY = ["topic", "partition", "offset"]

# Fields an event must carry, in the order a reject reason names them.
REQUIRED_FIELDS = ["event_id", "content_id", "user_id", "event_type", "event_ts"]

# DDL of the analytics rows with their acceptance time, for empty results.
ENRICHED_ACCEPTED_DDL = (
    "event_id bigint, content_id bigint, user_id bigint, event_type string, event_ts timestamp, "
    "duration_ms int, device string, content_type string, length_seconds int, "
    "engagement_seconds decimal(17,6), engagement_pct decimal(14,2), accepted_at timestamp"
)

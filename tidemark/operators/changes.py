"""From change messages to valid insert events, and what cannot become one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_event_ts
from tidemark.schemas import ENVELOPE_DDL, MESSAGE_IDENTITY, REQUIRED_FIELDS


def _kept(df: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns``, each computed once whatever refers to it later.

    They pass through a one-row generator: without it the optimizer copies a costly
    expression into every filter and projection that names its column.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def typed(value: Column, kind: str) -> Column:
    """A VARIANT's value if it has the JSON type ``kind``, ``bigint`` or ``string``, else null.

    A number in quotes is text, and text that looks like a number isn't one.
    """
    return F.when(F.schema_of_variant(value) == kind.upper(), F.try_variant_get(value, "$", kind))


def read_envelopes(messages: DataFrame) -> DataFrame:
    """Each message's position and arrival, its value as ``text``, the ``envelope`` in it and whether it is ``corrupt``.

    A value is corrupt if it isn't one valid JSON value (an object that repeats a name isn't).
    The JSON reader stops after the first value, so the text is parsed as the first of two list
    elements: anything more in it would stand between them or behind.
    """
    position = ["topic", "partition", "offset", "timestamp"]
    text = F.make_valid_utf8(F.col("value").cast("string")).alias("text")
    pair = F.try_parse_json(F.concat(F.lit("["), "text", F.lit(',"end"]'))).alias("pair")
    parsed = _kept(_kept(messages, *position, text), *position, "text", pair)
    whole = F.try_variant_get("pair", "$[1]", "string").eqNullSafe("end") & F.try_variant_get("pair", "$[2]", "variant").isNull()
    return _kept(
        parsed,
        *position,
        "text",
        F.when(whole, F.try_variant_get("pair", "$[0]", ENVELOPE_DDL)).alias("envelope"),
        (F.col("text").isNotNull() & ~whole).alias("corrupt"),
    )


def after_image() -> list[Column]:
    """The event fields of an envelope's ``after`` object, each null if missing or of another type."""
    return [
        typed(F.col("envelope.after.id"), "bigint").alias("event_id"),
        typed(F.col("envelope.after.content_id"), "bigint").alias("content_id"),
        typed(F.col("envelope.after.user_id"), "bigint").alias("user_id"),
        typed(F.col("envelope.after.event_type"), "string").alias("event_type"),
        typed(F.col("envelope.after.event_ts"), "string").alias("event_ts_text"),
        typed(F.col("envelope.after.duration_ms"), "bigint").try_cast("int").alias("duration_ms"),
        typed(F.col("envelope.after.device"), "string").alias("device"),
    ]


def decode_changes(messages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Read each message value as a change envelope.

    One row per message, repeats included. ``corrupt`` is true when the value is present but
    isn't valid JSON; then every decoded field is null. A field that is missing, null, out of
    range or of another JSON type is null on its own, without touching the others. With
    ``keep_text`` the decoded value text is kept as ``raw_value``.
    """
    return read_envelopes(messages).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        *([F.col("text").alias("raw_value")] if keep_text else []),
        typed(F.col("envelope.op"), "string").alias("op"),
        F.col("envelope.after").isNotNull().alias("has_after"),
        *after_image(),
        "corrupt",
    )


def keep_inserts(decoded: DataFrame, ops: Sequence[str] = ("c",)) -> DataFrame:
    """Insert changes only: ``op`` in ``ops`` (case-sensitive) with an after image.

    Updates, deletes, snapshot reads (unless ``ops`` admits ``'r'``), null or
    broken values and wrapped envelopes all have another or a null ``op`` and
    are dropped.  Repeats and re-sends stay.
    """
    return decoded.where(F.col("op").isin(list(ops)) & F.col("has_after")).drop("has_after", "corrupt")


def flatten_events(kept: DataFrame, keep_topic: bool = False) -> DataFrame:
    """The seven event fields of each insert, with its arrival position.

    ``event_ts`` is parsed from the ISO text (null when malformed).  ``topic`` is
    carried only on request, for jobs that identify messages by it.
    """
    cols = [
        "event_id",
        "content_id",
        "user_id",
        "event_type",
        parse_event_ts(F.col("event_ts_text")).alias("event_ts"),
        "duration_ms",
        "device",
        "partition",
        "offset",
        "timestamp",
    ]
    if keep_topic:
        cols.append("topic")
    return kept.select(*cols)


def reject_reason() -> Column:
    """``missing_<field>`` for the first null required field, else null."""
    reason = F.lit(None).cast("string")
    for name in reversed(REQUIRED_FIELDS):
        reason = F.when(F.col(name).isNull(), F.lit(f"missing_{name}")).otherwise(reason)
    return reason


def check_required(flat: DataFrame) -> DataFrame:
    """Flattened inserts with ``reject_reason``: null for a valid event."""
    return flat.withColumn("reject_reason", reject_reason())


def valid_from_decoded(decoded: DataFrame, ops: Sequence[str] = ("c",)) -> DataFrame:
    """Valid insert events of decoded messages, with topic, partition and offset."""
    flat = flatten_events(keep_inserts(decoded.drop("raw_value"), ops), keep_topic=True)
    cond = F.lit(True)
    for name in REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return flat.where(cond)


def valid_inserts(messages: DataFrame, ops: Sequence[str] = ("c",)) -> DataFrame:
    """Valid insert events of raw messages, with their topic, partition and offset."""
    return valid_from_decoded(decode_changes(messages), ops)


def _reason_from_decoded(ops: Sequence[str]) -> Column:
    """Why a decoded message cannot become an event, or null if it can or needn't."""
    event_ts = parse_event_ts(F.col("event_ts_text"))
    missing = F.lit(None).cast("string")
    for name in reversed(REQUIRED_FIELDS):
        value = event_ts if name == "event_ts" else F.col(name)
        missing = F.when(value.isNull(), F.lit(f"missing_{name}")).otherwise(missing)
    return F.when(F.col("corrupt"), F.lit("corrupt_json")).when(
        F.col("op").isin(list(ops)) & F.col("has_after"), missing
    )


def keep_text_of_rejects(decoded: DataFrame, ops: Sequence[str] = ("c",)) -> DataFrame:
    """Messages decoded with ``keep_text=True``, without the text of those that are no rejects.

    The text is most of a message, so what is left takes far less memory to hold.
    """
    return decoded.withColumn("raw_value", F.when(_reason_from_decoded(ops).isNotNull(), F.col("raw_value")))


def rejects_from_decoded(decoded: DataFrame, ops: Sequence[str] = ("c",)) -> DataFrame:
    """The reject rows of messages decoded with ``keep_text=True``.

    Rejects are rare, so repeated landings of a message are removed after the
    filter, on a handful of rows, instead of shuffling every message.
    """
    rejects = decoded.select(
        "topic", "partition", "offset", "timestamp", "raw_value", _reason_from_decoded(ops).alias("reject_reason")
    ).where(F.col("reject_reason").isNotNull())
    return rejects.dropDuplicates(MESSAGE_IDENTITY)


def quarantine_rejects(messages: DataFrame, ops: Sequence[str] = ("c",)) -> DataFrame:
    """Messages that cannot become events, once per message, with a reason.

    ``corrupt_json`` for a value that is not valid JSON; ``missing_<field>`` for
    an insert whose first missing required field is ``<field>`` (wrong types and
    unparseable times count as missing).  Null values, other operations, wrapped
    envelopes and inserts without an after image are not rejects.  Repeated
    landings of one message (same topic, partition and offset) count once.
    """
    return rejects_from_decoded(decode_changes(messages, keep_text=True), ops)

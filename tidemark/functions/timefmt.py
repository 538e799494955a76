"""Time parsing and formatting, always in UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 forms accepted for event times: a date, 'T' or one space, hh:mm:ss,
# an optional fraction of 1 to 6 digits and an optional zone ('Z', +hh:mm, -hh:mm).
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_event_ts(text: Column) -> Column:
    """ISO-8601 text to a timestamp; null (never an error) when malformed.

    Text without a zone is read as UTC.  Impossible dates and hours fail the cast
    and give null.  The shape check comes first because Spark's own cast also
    accepts forms the envelope never carries (zone names, seven fraction digits).
    """
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), zoned.try_cast("timestamp"))


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """A Python-side bound (ISO text or datetime) as an aware UTC datetime.

    Bounds without a zone are UTC.  Used for job parameters, never per row.
    """
    if isinstance(value, dt.datetime):
        parsed = value
    else:
        text = value.strip().replace("Z", "+00:00")
        parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def utc_format(ts: Column, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock text, independent of the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


UNIT_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}


def utc_trunc(unit: str, ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC ``second``, ``minute`` or ``hour``.

    Computed on epoch microseconds, so it does not depend on the session time
    zone (``date_trunc`` truncates in the session zone).
    """
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(UNIT_MICROS[unit])))


def minute_start(ts: Column) -> Column:
    """The start of the UTC minute holding ``ts``."""
    return utc_trunc("minute", ts)


def minute_bucket(ts: Column) -> Column:
    """The twelve-digit minute label ``yyyyMMddHHmm`` of ``ts`` in UTC."""
    return utc_format(ts, "yyyyMMddHHmm")


def plus_seconds(ts: Column, seconds: int | Column) -> Column:
    """``ts`` shifted by a whole number of seconds."""
    amount = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return F.timestamp_add("SECOND", amount, ts)

"""The two engagement metrics, in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SECONDS_TYPE = DecimalType(17, 6)
PCT_TYPE = DecimalType(14, 2)


def engagement_seconds(duration_ms: Column) -> Column:
    """Watch time in seconds, ``duration_ms / 1000`` exactly; null stays null."""
    return (duration_ms.cast(SECONDS_TYPE) / F.lit(Decimal(1000))).cast(SECONDS_TYPE)


def engagement_pct(duration_ms: Column, length_seconds: Column) -> Column:
    """Watch time as a ratio of the content length, rounded half away from zero.

    ``(duration_ms / 1000) / length_seconds`` to two places.  The rounding is done
    in integers: with ``d = |duration_ms|`` and ``n = |length_seconds|`` the ratio
    times 100 is ``d / (10 n)``, so the rounded value is
    ``floor((d + 5 n) / (10 n))`` with the sign of the product.  This avoids both
    binary floating point and the double rounding of a bounded-scale decimal
    division.  Null when either input is null or the length is zero; not capped.
    """
    d = duration_ms.cast("bigint")
    n = length_seconds.cast("bigint")
    num = F.abs(d) + F.lit(5) * F.abs(n)
    den = F.lit(10) * F.abs(n)
    # num - num % den is a multiple of den, so the quotient is an exact integer.
    hundredths = ((num - num % den) / den).cast("bigint") * F.signum(d).cast("bigint") * F.signum(n).cast("bigint")
    return F.when(n != 0, (hundredths.cast(DecimalType(14, 0)) / F.lit(Decimal(100))).cast(PCT_TYPE))

"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (23:59:59.999999 stays on its day)."""
    days = F.floor(ts_micros_decimal(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def ts_micros_decimal(ts: Column) -> Column:
    return F.unix_micros(ts).cast("decimal(20,0)")


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    step = seconds * 1_000_000
    start = F.floor(ts_micros_decimal(ts) / F.lit(step)) * F.lit(step)
    return F.timestamp_micros(start.cast("bigint"))


def micros_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two instants in microseconds (bigint)."""
    return F.unix_micros(later) - F.unix_micros(earlier)

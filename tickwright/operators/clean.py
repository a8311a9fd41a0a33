"""Validation, symbol canonicalisation, time normalisation and storage precision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.symbols import canonical_symbol
from tickwright.functions.text import is_blank
from tickwright.schema import DEFAULT_QUOTES, STORABLE_LIMIT, STORED_DECIMAL, TICK_COLUMNS

# Tick invariants, in the order in which they are checked.
TICK_RULES = ["blank_exchange", "blank_ticker", "price_not_positive", "volume_negative", "out_of_range"]

# Reject reason recorded for each broken invariant.
_RULE_REASONS = {
    "blank_exchange": "missing_field:exchange",
    "blank_ticker": "missing_field:symbol",
    "price_not_positive": "invalid_tick:price_not_positive",
    "volume_negative": "invalid_tick:volume_negative",
    "out_of_range": "invalid_tick:out_of_range",
}


def tick_rule(
    exchange: Column,
    ticker: Column,
    price: Column,
    volume: Column,
    price_not_positive: Column | None = None,
    volume_negative: Column | None = None,
    too_large: Column | None = None,
) -> Column:
    """Name of the first broken tick invariant, or null for a valid tick.

    Blank means null, empty or only Unicode white space.  A price must be
    above 0 and a volume at least 0 (null breaks both); a value of 10^12 or
    more cannot be stored.  The optional flags let a caller pass values that
    were too large to hold in a decimal.
    """
    if price_not_positive is None:
        price_not_positive = F.coalesce(price <= 0, F.lit(True))
    if volume_negative is None:
        volume_negative = F.coalesce(volume < 0, F.lit(True))
    over = F.coalesce((price >= STORABLE_LIMIT) | (volume >= STORABLE_LIMIT), F.lit(False))
    if too_large is not None:
        over = over | too_large
    return (
        F.when(is_blank(exchange), F.lit("blank_exchange"))
        .when(is_blank(ticker), F.lit("blank_ticker"))
        .when(price_not_positive, F.lit("price_not_positive"))
        .when(volume_negative, F.lit("volume_negative"))
        .when(over, F.lit("out_of_range"))
    )


def rule_reason(rule: Column) -> Column:
    out = None
    for r, reason in _RULE_REASONS.items():
        out = F.when(rule == r, F.lit(reason)) if out is None else out.when(rule == r, F.lit(reason))
    return out


def validate_ticks(parsed: DataFrame) -> DataFrame:
    """One row per structurally decoded message with the first broken rule (null when valid).

    ``parsed`` is a :func:`tickwright.operators.decode.parse_messages` frame.
    """
    structurally_ok = F.col("decode_reason").isNull() | F.col("decode_reason").startswith("invalid_tick:")
    return parsed.filter(structurally_ok).select("seq", "rule").dropDuplicates(["seq"])


def accepted(parsed: DataFrame) -> DataFrame:
    """Messages that pass decoding and every tick rule."""
    return parsed.filter(F.col("reject_reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Messages that fail decoding or a tick rule, as landed plus their reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "seq", "exchange", "format", "payload", "ingested_at", "reject_reason"
    )


def normalize_symbols(df: DataFrame, quotes: Sequence[str] = DEFAULT_QUOTES, column: str = "ticker") -> DataFrame:
    """Rewrite ``column`` to canonical ``BASE-QUOTE`` form; other columns are untouched."""
    return df.withColumn(column, canonical_symbol(F.col(column), quotes))


def normalize_times(df: DataFrame) -> DataFrame:
    """Express ``ts`` and ``ingested_at`` as UTC instants.

    Spark timestamps are instants already; decoding turns every offset into
    UTC and reads zone-less text as UTC, so this only pins the types.
    """
    return df.withColumns(
        {"ts": F.col("ts").cast("timestamp"), "ingested_at": F.col("ingested_at").cast("timestamp")}
    )


def conform_ticks(df: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Project to the stored columns, rounding price and volume half-up to 8 places."""
    return df.select(
        *keep,
        "exchange",
        "ticker",
        F.col("price").cast(STORED_DECIMAL).alias("price"),
        F.col("volume").cast(STORED_DECIMAL).alias("volume"),
        "ts",
        "ingested_at",
    )


def clean_ticks(parsed: DataFrame, quotes: Sequence[str] = DEFAULT_QUOTES, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Accepted messages, canonical ticker, stored precision: the rows that may be stored."""
    return conform_ticks(normalize_symbols(normalize_times(accepted(parsed)), quotes), keep)


__all__ = [
    "TICK_RULES", "TICK_COLUMNS", "tick_rule", "rule_reason", "validate_ticks", "accepted", "rejected",
    "normalize_symbols", "normalize_times", "conform_ticks", "clean_ticks",
]

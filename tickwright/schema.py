"""Declared schemas and fixed constants of the tick data model.

Every table is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Wire formats a feed may declare.  Names compare case-sensitively.
FLAT_JSON = "JsonSnake"
NESTED_JSON = "JsonNested"
DELIMITED = "Csv"
KNOWN_FORMATS = (FLAT_JSON, NESTED_JSON, DELIMITED)

# Quote currencies recognised when a symbol has no separator, tried in this
# order; the first suffix that matches (with a non-empty base) wins.
DEFAULT_QUOTES = ("USDT", "USDC", "BUSD", "TUSD", "USD", "EUR", "BTC", "ETH", "BNB")

# Tick identity: two rows with equal values here are the same tick.
KEY = ["exchange", "ticker", "ts", "price", "volume"]

# Column order of the stored tick table.
TICK_COLUMNS = ["exchange", "ticker", "price", "volume", "ts", "ingested_at"]

# Storage precision of price and volume, and the exact working precision.
STORED_DECIMAL = DecimalType(20, 8)
EXACT_DECIMAL = DecimalType(38, 18)

# Values at or above this cannot be stored (numeric(20,8) holds 12 integer digits).
STORABLE_LIMIT = 10**12

# Default repeat-rule window of the live service, in seconds.
DEFAULT_TTL_SECONDS = 300

FEEDS_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("location", StringType()),
        StructField("format", StringType()),
    ]
)

MESSAGES_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("exchange", StringType()),
        StructField("format", StringType()),
        StructField("payload", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

LANDED_SCHEMA = StructType(MESSAGES_SCHEMA.fields + [StructField("arrival_date", DateType())])

TICKS_SCHEMA = StructType(
    [
        StructField("exchange", StringType()),
        StructField("ticker", StringType()),
        StructField("price", STORED_DECIMAL),
        StructField("volume", STORED_DECIMAL),
        StructField("ts", TimestampType()),
        StructField("ingested_at", TimestampType()),
    ]
)

TICK_TABLE_SCHEMA = StructType(TICKS_SCHEMA.fields + [StructField("ts_date", DateType())])

BATCH_LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("batch_id", LongType()),
        StructField("opened_at", TimestampType()),
        StructField("committed_at", TimestampType()),
        StructField("received", LongType()),
        StructField("parse_failures", LongType()),
        StructField("duplicates", LongType()),
        StructField("written", LongType()),
        StructField("inserted", LongType()),
        StructField("write_ms", DoubleType()),
    ]
)

DECODED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("exchange", StringType()),
        StructField("format", StringType()),
        StructField("ingested_at", TimestampType()),
        StructField("ticker", StringType()),
        StructField("price", EXACT_DECIMAL),
        StructField("volume", EXACT_DECIMAL),
        StructField("ts", TimestampType()),
        StructField("accepted", BooleanType()),
        StructField("reject_reason", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "feeds": FEEDS_SCHEMA,
    "feed_messages": MESSAGES_SCHEMA,
    "stored_ticks": TICKS_SCHEMA,
    "batch_log": BATCH_LOG_SCHEMA,
}

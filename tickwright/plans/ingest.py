"""The ingest flow over DataFrames: decode, validate, canonicalise, round, deduplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.clean import clean_ticks, rejected
from tickwright.operators.decode import once_per_seq, parse_messages
from tickwright.operators.dedup import distinct_ticks
from tickwright.schema import DEFAULT_QUOTES
from tickwright.session import fresh_dir


def accepted_ticks(raw: DataFrame, quotes: Sequence[str] = DEFAULT_QUOTES) -> DataFrame:
    """Every accepted arrival as a storable row: seq plus the six stored columns.

    Repeats of a trade stay separate rows; landed copies (equal seq) are not
    removed here.
    """
    return clean_ticks(parse_messages(raw), quotes)


def ingest(raw: DataFrame, quotes: Sequence[str] = DEFAULT_QUOTES) -> DataFrame:
    """The deduplicated, canonical tick table of a set of landed messages.

    One row per ``(exchange, ticker, ts, price, volume)`` with its earliest
    ``ingested_at``.  Independent of message order, batching and landed
    copies, and of any repeat-rule time limit.
    """
    return distinct_ticks(clean_ticks(parse_messages(raw), quotes, keep=()))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rejected messages, as landed, with their reason; one row per seq."""
    return once_per_seq(rejected(parse_messages(raw)))


def ingest_with_rejects(raw: DataFrame, quotes: Sequence[str] = DEFAULT_QUOTES) -> tuple[DataFrame, DataFrame]:
    """Decode once and return ``(ticks, rejects)``.

    The decoded messages go to the shared work folder, with the payload of
    rejected ones only, so both outputs come from one decode even if an
    executor is lost in between.
    """
    parsed = parse_messages(raw)
    slim = parsed.withColumn("payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload")))
    path = fresh_dir(raw.sparkSession, "decoded")
    slim.write.parquet(path)
    decoded = raw.sparkSession.read.schema(slim.schema).parquet(path)
    return distinct_ticks(clean_ticks(decoded, quotes, keep=())), once_per_seq(rejected(decoded))

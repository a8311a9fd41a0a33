"""One price per instrument at regular instants, the median of what the exchanges last paid.

A busy exchange gives the median no more weight than a quiet one, and a mispriced one
cannot move it beyond the prices of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_EVERY_SECONDS = 300
DEFAULT_MAX_AGE_SECONDS = 3600


def _instant(micros: Column, every: int) -> Column:
    """The last instant at or before a time, both in epoch microseconds."""
    return micros - F.pmod(micros, F.lit(every))


def build_index_prices(
    ticks: DataFrame, every_seconds: int = DEFAULT_EVERY_SECONDS, max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS
) -> DataFrame:
    """The median price of each ticker at every multiple of ``every_seconds`` at which some exchange has one.

    An exchange's price is that of its last tick (by ts, ingested_at, price and volume)
    at most ``max_age_seconds`` before the instant.  Ticks with price 0 take no part.

    Only an exchange's last tick before each instant can count, so ticks are first reduced
    to these.  Each then holds from its instant until the next one takes over or it grows
    too old.
    """
    if every_seconds <= 0 or max_age_seconds < 0:
        raise ValueError("every_seconds must be positive and max_age_seconds not negative")
    every = every_seconds * 1_000_000
    micros = F.unix_micros("ts")
    last = ticks.filter("price > 0").groupBy("exchange", "ticker", (_instant(micros - 1, every) + every).alias("first")).agg(
        F.max(F.struct("ts", "ingested_at", "price", "volume")).alias("tick")
    )
    replaced = F.lead("first").over(Window.partitionBy("exchange", "ticker").orderBy("first"))
    too_old = _instant(F.unix_micros("tick.ts") + max_age_seconds * 1_000_000, every)
    held = last.withColumn("last", F.least(too_old, replaced - every)).filter("last >= first")
    prices = held.select("ticker", F.col("tick.price").alias("price"), F.explode(F.sequence("first", "last", F.lit(every).cast("long"))).alias("at"))
    return prices.groupBy("ticker", "at").agg(
        F.median(F.col("price").cast("double")).alias("index_price"), F.count("*").alias("exchanges")
    ).select("ticker", F.timestamp_micros("at").alias("at"), "index_price", "exchanges")

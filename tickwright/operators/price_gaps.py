"""Compare each trade with the latest price of the same instrument elsewhere.

An as-of join that skips the trade's own exchange.  It needs no join: in time order,
the last trade and the last trade of any exchange but that one answer for every trade.
An instrument's trades are dealt out by blocks of time, so a busy one spreads over many
tasks.  From the block before, only each exchange's last trade can still matter, and
those few rows are carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.times import ts_micros_decimal
from tickwright.schema import TICK_COLUMNS

DEFAULT_MAX_AGE_SECONDS = 300
BLOCK_SECONDS = 3600  # shortest block of time that one task may handle


def cross_exchange_price_gaps(ticks: DataFrame, max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS) -> DataFrame:
    """Every trade that has a price of its instrument on another exchange at most ``max_age_seconds`` old.

    The match is the one with the latest ts, then the latest ingested_at, then the
    smallest exchange, price and volume; trades at the same instant can match each
    other.  Trades with price 0 take no part.  ``gap_pct`` is this price less the other
    one, in percent of the other.
    """
    if max_age_seconds < 0:
        raise ValueError("max_age_seconds must not be negative")
    micros = max(max_age_seconds, BLOCK_SECONDS) * 1_000_000
    traded = ticks.filter("price > 0").select(
        *TICK_COLUMNS, F.floor(ts_micros_decimal(F.col("ts")) / F.lit(micros)).cast("long").alias("block")
    )
    latest = F.struct("ts", "ingested_at", (-F.col("price")).alias("p"), (-F.col("volume")).alias("v"))
    carried = traded.groupBy("ticker", "block", "exchange").agg(F.max(latest).alias("t")).select(
        "exchange", "ticker", (-F.col("t.p")).cast("decimal(20,8)").alias("price"),
        (-F.col("t.v")).cast("decimal(20,8)").alias("volume"), "t.ts", "t.ingested_at",
        (F.col("block") + 1).alias("block"), F.lit(True).alias("carried"),
    )
    rows = traded.withColumn("carried", F.lit(False)).unionByName(carried)

    # the best match of several comes last
    in_order = Window.partitionBy("ticker", "block").orderBy("ts", "ingested_at", F.desc("exchange"), F.desc("price"), F.desc("volume"))
    trade = F.struct("exchange", "price", "ts")
    before = F.lag(trade).over(in_order)
    placed = rows.select(
        "*", trade.alias("trade"), F.row_number().over(in_order).alias("place"),
        F.when(before["exchange"] != F.col("exchange"), before).alias("change"),
    )
    elsewhere = placed.withColumn("elsewhere", F.last("change", ignorenulls=True).over(in_order))
    # at the end of each instant: its last trade, and the last one on another exchange than that
    instant = Window.partitionBy("ticker", "block").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = elsewhere.withColumn("end", F.max(F.struct("place", "trade", "elsewhere")).over(instant))
    match = F.when(F.col("end.trade.exchange") != F.col("exchange"), F.col("end.trade")).otherwise(F.col("end.elsewhere"))
    age = F.unix_micros("ts") - F.unix_micros("match.ts")
    return (
        ends.filter(~F.col("carried")).withColumn("match", match)
        .filter(F.col("match").isNotNull() & (age <= max_age_seconds * 1_000_000))
        .select(
            "exchange", "ticker", "price", "volume", "ts",
            F.col("match.exchange").alias("other_exchange"), F.col("match.price").alias("other_price"),
            F.col("match.ts").alias("other_ts"),
            (100 * (F.col("price") - F.col("match.price")).cast("double") / F.col("match.price").cast("double")).alias("gap_pct"),
        )
    )

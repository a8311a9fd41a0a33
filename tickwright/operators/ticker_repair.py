"""Repair stored tickers that were split at the wrong quote currency, or not split at all.

A symbol without a separator, such as DOTUSD, can be split in two ways.  Feeds that
send a separator show the right one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.frames import broadcast_if_small
from tickwright.operators.dedup import distinct_ticks
from tickwright.schema import TICK_COLUMNS
from tickwright.session import work_root


def letters(ticker: Column) -> Column:
    return F.translate(ticker, "-", "")


def evident_tickers(symbols: DataFrame) -> DataFrame:
    """(letters, right_ticker) where the symbols sent with a separator agree on one ticker.

    ``symbols`` holds raw_ticker, the symbol as it was sent, and ticker, its canonical
    form.  How often a spelling occurs does not matter.
    """
    separated = symbols.filter(F.col("raw_ticker").contains("-") | F.col("raw_ticker").contains("/"))
    spellings = separated.groupBy(letters(F.col("ticker")).alias("letters")).agg(
        F.min("ticker").alias("right_ticker"), F.max("ticker").alias("other")
    )
    return spellings.filter("right_ticker = other").drop("other")


def repair_split_tickers(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """``ticks`` with every ticker that the evidence in ``symbols`` settles; repairing again changes nothing.

    Ticks that become equal are merged into one with the earliest arrival.
    """
    work_root(ticks.sparkSession)
    right = broadcast_if_small(evident_tickers(symbols).checkpoint())  # a row for each instrument
    joined = ticks.withColumn("letters", letters(F.col("ticker"))).join(right, "letters", "left")
    return distinct_ticks(joined.withColumn("ticker", F.coalesce("right_ticker", "ticker")).select(*TICK_COLUMNS))

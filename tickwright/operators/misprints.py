"""Find trades whose price is far from the trades around them.

A trade is judged by its nearest neighbours in time, whichever exchange they are on.
Trades get their place among all of their instrument from counts per hour, and are then
dealt out by place, with a few neighbours on either side.  So a busy instrument spreads
over many tasks, and each task gets about as many trades.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.times import ts_micros_decimal
from tickwright.schema import TICK_COLUMNS

DEFAULT_NEIGHBOURS = 5
DEFAULT_DEVIATION_PERCENT = 10
STRETCH = 100_000  # trades of an instrument that one task judges
HOUR_MICROS = 3_600_000_000
ORDER = ["ts", "ingested_at", "exchange", "price", "volume"]


def numbered(ticks: DataFrame) -> DataFrame:
    """``ticks`` with ``place``, from 0 in time order within each ticker."""
    hours = ticks.withColumn("hour", F.floor(ts_micros_decimal(F.col("ts")) / F.lit(HOUR_MICROS)).cast("long"))
    earlier = Window.partitionBy("ticker").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    counts = hours.groupBy("ticker", "hour").agg(F.count("*").alias("n"))
    before = counts.select("ticker", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = hours.withColumn("place", F.row_number().over(Window.partitionBy("ticker", "hour").orderBy(*ORDER)) - 1)
    return within.join(before, ["ticker", "hour"]).withColumn("place", F.col("place") + F.col("before")).drop("hour", "before")


def judge_prices(
    ticks: DataFrame, neighbours: int = DEFAULT_NEIGHBOURS, deviation_percent: Decimal | float = DEFAULT_DEVIATION_PERCENT,
    stretch: int = STRETCH,
) -> DataFrame:
    """Distinct ticks with ``around``, the median price of those next to each, and whether it is a ``misprint``.

    A tick's surroundings are the ``neighbours`` ticks of its ticker before it and as many
    after it, fewer at either end.  A misprint is further from their median than
    ``deviation_percent`` of it, compared exactly.  A ticker's only tick has no
    surroundings and is none.
    """
    if neighbours < 1 or deviation_percent < 0 or stretch < neighbours:
        raise ValueError("neighbours must be positive, deviation_percent not negative and stretch at least neighbours")
    placed = numbered(ticks.select(*TICK_COLUMNS))
    own = F.floor(F.col("place") / stretch)
    reached = F.array_distinct(F.array(*[F.floor((F.col("place") + by) / stretch) for by in (0, -neighbours, neighbours)]))
    dealt = placed.select("*", own.alias("own"), F.explode(reached).alias("stretch"))
    in_order = Window.partitionBy("ticker", "stretch").orderBy("place")
    near = F.array_sort(
        F.concat(
            F.collect_list("price").over(in_order.rowsBetween(-neighbours, -1)),
            F.collect_list("price").over(in_order.rowsBetween(1, neighbours)),
        )
    )
    size = F.size("near")
    twice = F.get("near", F.floor((size - 1) / 2).cast("int")) + F.get("near", F.floor(size / 2).cast("int"))
    off = F.abs(2 * F.col("price") - F.col("twice")) * 100 > F.col("twice") * F.lit(Decimal(str(deviation_percent)))
    judged = dealt.withColumn("near", near).filter("own = stretch").withColumn("twice", twice)
    return judged.select(
        *TICK_COLUMNS, (F.col("twice").cast("double") / 2).alias("around"), F.coalesce(off, F.lit(False)).alias("misprint")
    )

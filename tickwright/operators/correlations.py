"""How closely the hourly returns of every two instruments move together.

Instruments are dealt into blocks, and each task compares two blocks over a stretch of
time as matrices.  So no row is made per pair and hour, only one per pair and stretch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.times import ts_micros_decimal
from tickwright.session import work_root

DEFAULT_MIN_HOURS = 24
BLOCK_TICKERS = 200
STRETCH_HOURS = 4096
SAME_RETURN = 1e-15  # returns this close are equal but for rounding

PARTS = (
    "ticker_a string, ticker_b string, n long, mean_a double, mean_b double, aa double, bb double, ab double,"
    " low_a double, high_a double, low_b double, high_b double"
)


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """(ticker, hour, change): the logarithm of each hour's last price over that of the hour directly before.

    The last tick is that by ts, ingested_at, exchange, price and volume, over all exchanges.
    """
    hour = F.floor(ts_micros_decimal(F.col("ts")) / F.lit(3_600_000_000)).cast("long").alias("hour")
    last = F.max(F.struct("ts", "ingested_at", "exchange", "price", "volume"))["price"].cast("double")
    prices = ticks.filter("price > 0").groupBy("ticker", hour).agg(last.alias("price"))
    in_order = Window.partitionBy("ticker").orderBy("hour")
    change = F.when(F.lag("hour").over(in_order) == F.col("hour") - 1, F.log(F.col("price") / F.lag("price").over(in_order)))
    return prices.select("ticker", "hour", change.alias("change")).filter("change IS NOT NULL")


def compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Count, means, central sums and ranges of the common returns of each pair in two blocks."""
    first, second = rows["first"].iloc[0], rows["second"].iloc[0]
    table = rows.pivot(index="ticker", columns="hour", values="change")
    block = rows.drop_duplicates("ticker").set_index("ticker")["block"].reindex(table.index).to_numpy()
    names, values = table.index.to_numpy(), table.to_numpy()
    found = []
    for i in np.flatnonzero(block == first):
        others = np.flatnonzero((block == second) & ((names > names[i]) if first == second else True))
        b = values[others][:, ~np.isnan(values[i])]
        common = ~np.isnan(b)
        n = common.sum(axis=1)
        others, b, common, n = others[n > 0], b[n > 0], common[n > 0], n[n > 0]
        if not len(n):
            continue
        a = np.where(common, values[i][~np.isnan(values[i])], np.nan)
        mean_a, mean_b = np.nanmean(a, axis=1), np.nanmean(b, axis=1)
        da, db = np.nan_to_num(a - mean_a[:, None]), np.nan_to_num(b - mean_b[:, None])
        sides = [
            (mean_a, (da * da).sum(axis=1), np.nanmin(a, axis=1), np.nanmax(a, axis=1)),
            (mean_b, (db * db).sum(axis=1), np.nanmin(b, axis=1), np.nanmax(b, axis=1)),
        ]
        swap = names[others] < names[i]
        (mean_1, sum_1, low_1, high_1), (mean_2, sum_2, low_2, high_2) = (
            [np.where(swap, y, x) for x, y in zip(sides[k], sides[1 - k], strict=True)] for k in (0, 1)
        )
        found.append(
            pd.DataFrame(
                {
                    "ticker_a": np.where(swap, names[others], names[i]), "ticker_b": np.where(swap, names[i], names[others]), "n": n,
                    "mean_a": mean_1, "mean_b": mean_2, "aa": sum_1, "bb": sum_2, "ab": (da * db).sum(axis=1),
                    "low_a": low_1, "high_a": high_1, "low_b": low_2, "high_b": high_2,
                }
            )
        )
    return pd.concat(found) if found else pd.DataFrame(columns=[part.split()[0] for part in PARTS.split(",")])


def correlate_returns(
    ticks: DataFrame, min_hours: int = DEFAULT_MIN_HOURS, block_tickers: int = BLOCK_TICKERS, stretch_hours: int = STRETCH_HOURS
) -> DataFrame:
    """The correlation of each pair of tickers that both have a return in at least ``min_hours`` common hours.

    It is null if either return is the same in all of these.  Ticks with price 0 take no part.
    """
    if min_hours < 1:
        raise ValueError("min_hours must be positive")
    work_root(ticks.sparkSession)  # names the checkpoint folder
    returns = hourly_returns(ticks).checkpoint()
    blocks = -(-returns.select("ticker").distinct().count() // block_tickers) or 1
    dealt = returns.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")).select(
        "*", F.floor(F.col("hour") / stretch_hours).alias("stretch"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    )
    paired = dealt.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other")
    parts = paired.groupBy("first", "second", "stretch").applyInPandas(compare_blocks, PARTS)

    n, mean_a, mean_b = F.col("n"), F.col("mean_a"), F.col("mean_b")
    sums = parts.groupBy("ticker_a", "ticker_b").agg(
        F.sum("n").alias("hours"), F.sum(n * mean_a).alias("a"), F.sum(n * mean_b).alias("b"),
        F.sum(F.col("aa") + n * mean_a * mean_a).alias("aa"), F.sum(F.col("bb") + n * mean_b * mean_b).alias("bb"),
        F.sum(F.col("ab") + n * mean_a * mean_b).alias("ab"),
        (F.max("high_a") - F.min("low_a")).alias("range_a"), (F.max("high_b") - F.min("low_b")).alias("range_b"),
    )
    spread = F.sqrt(F.expr("aa - a * a / hours")) * F.sqrt(F.expr("bb - b * b / hours"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.expr("ab - a * b / hours") / spread))
    varies = (F.col("range_a") > SAME_RETURN) & (F.col("range_b") > SAME_RETURN)
    return sums.filter(F.col("hours") >= min_hours).select("ticker_a", "ticker_b", "hours", F.when(varies, bounded).alias("correlation"))

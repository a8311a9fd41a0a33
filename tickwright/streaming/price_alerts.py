"""Alerts on sharp price moves while ticks stream in.

A price has moved sharply if it differs enough from the lowest or the highest price of its
instrument within the window.  So of all earlier ticks only those matter that may still
become the lowest or highest.  Each micro-batch gets them from the batch before in one of
two folders that take turns: it reads the one and replaces the other, so a retried batch
finds what it read untouched.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.session import work_root
from tickwright.sources.tick_table import read_if_exists
from tickwright.streaming.sinks import overwrite_batch

DEFAULT_MOVE_PERCENT = 1
DEFAULT_WINDOW_SECONDS = 3600
DEFAULT_MAX_LAG_SECONDS = 60

ALERTS = (
    "seq long, ticker string, exchange string, alerted_at timestamp, price decimal(20,8), from_price decimal(20,8), change_pct double"
)
WATCHED = "ticker string, at long, seq long, exchange string, price decimal(20,8), known boolean"


@dataclass(slots=True)
class Extremes:
    """The ticks of one instrument since its last alert that are, or may become, the lowest or highest in the window.

    ``units`` of a tick is its price in whole units of the last decimal place, which compares exactly and fast.
    """

    low: deque = field(default_factory=deque)
    high: deque = field(default_factory=deque)

    def expire(self, before: int) -> None:
        for side in (self.low, self.high):
            while side and side[0]["at"] < before:
                side.popleft()

    def furthest(self, units: int) -> dict | None:
        """The earlier tick whose price is furthest away from this one in percent; the lower one of two."""
        if not self.low:
            return None
        low, high = self.low[0], self.high[0]
        # units / low - 1 >= 1 - units / high, in whole numbers
        return low if units * (low["units"] + high["units"]) >= 2 * low["units"] * high["units"] else high

    def add(self, tick: dict) -> None:
        while self.low and self.low[-1]["units"] >= tick["units"]:
            self.low.pop()
        while self.high and self.high[-1]["units"] <= tick["units"]:
            self.high.pop()
        self.low.append(tick)
        self.high.append(tick)

    def ticks(self) -> list[dict]:
        return list({t["seq"]: t for t in [*self.low, *self.high]}.values())


def find_moves(ticks: DataFrame, move_percent: Fraction, window_micros: int) -> DataFrame:
    """The columns of ``WATCHED`` with ``from_price``: one row per alert, and with a null there the ticks still to watch.

    Ticks that are ``known`` were judged before.  An instrument's ticks pass through one
    task in order, which holds only its extremes.
    """
    schema = f"{WATCHED}, from_price decimal(20,8)"
    names = [part.split()[0] for part in schema.split(", ")]
    money = pa.decimal128(20, 8)
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), money, pa.bool_(), money]
    limit = Fraction(move_percent) / 100

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ticker, seen = None, Extremes()

        def table(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds, strict=True)], names)

        for batch in batches:
            out = []
            for tick in batch.to_pylist():
                if tick["ticker"] != ticker:
                    out += seen.ticks()
                    ticker, seen = tick["ticker"], Extremes()
                tick["units"] = units = int(tick["price"].scaleb(8))
                seen.expire(tick["at"] - window_micros)
                start = None if tick["known"] else seen.furthest(units)
                if start is not None and abs(units - start["units"]) * limit.denominator >= limit.numerator * start["units"]:
                    out.append({**tick, "from_price": start["price"]})
                    seen = Extremes()
                seen.add(tick)
            yield table(out)
        yield table(seen.ticks())

    # A fixed number of tasks: by its bytes alone, Spark would give a batch to one or two.
    tasks = ticks.sparkSession.sparkContext.defaultParallelism * 2
    in_order = ticks.repartition(tasks, "ticker").sortWithinPartitions("ticker", "at", F.desc("known"), "seq")
    return in_order.mapInArrow(scan, schema)


def alert_batch(
    spark: SparkSession, arrivals: DataFrame, alerts: str, watched: str, batch_id: int,
    move_percent: float = DEFAULT_MOVE_PERCENT, window_seconds: int = DEFAULT_WINDOW_SECONDS, max_lag_seconds: int = DEFAULT_MAX_LAG_SECONDS,
) -> None:
    """Write the alerts that a batch of arrivals raises to the table at ``alerts``.

    ``arrivals`` has the tick columns and ``seq``, and follows all earlier batches in the
    order of ``ingested_at`` and ``seq``.  A tick raises an alert if its price differs by at
    least ``move_percent`` from that of an earlier tick of its ticker, on any exchange, that
    arrived at most ``window_seconds`` before; after an alert, only that tick and later ones
    count.  Ticks with price 0, and those that came more than ``max_lag_seconds`` after
    their ts, take no part.
    """
    if move_percent <= 0 or window_seconds < 0 or max_lag_seconds < 0:
        raise ValueError("move_percent must be positive, window_seconds and max_lag_seconds not negative")
    work_root(spark)  # names the checkpoint folder
    before = read_if_exists(spark, f"{watched}/{(batch_id - 1) % 2}", spark.createDataFrame([], WATCHED).schema) if batch_id else None
    at = F.unix_micros("ingested_at")
    ticks = arrivals.filter((F.col("price") > 0) & (at - F.unix_micros("ts") <= max_lag_seconds * 1_000_000)).select(
        "ticker", at.alias("at"), "seq", "exchange", "price", F.lit(False).alias("known")
    )
    window_micros = window_seconds * 1_000_000
    found = find_moves(ticks if before is None else ticks.unionByName(before), Fraction(str(move_percent)), window_micros).checkpoint()
    kept = found.filter("from_price IS NULL").drop("from_price").withColumn("known", F.lit(True))
    last = kept.agg(F.max("at")).first()[0] or 0
    kept.filter(F.col("at") >= last - window_micros).write.mode("overwrite").parquet(f"{watched}/{batch_id % 2}")
    change = 100 * (F.col("price") - F.col("from_price")).cast("double") / F.col("from_price").cast("double")
    raised = found.filter("from_price IS NOT NULL").select(
        "seq", "ticker", "exchange", F.timestamp_micros("at").alias("alerted_at"), "price", "from_price", change.alias("change_pct")
    )
    overwrite_batch(raised, alerts, batch_id)

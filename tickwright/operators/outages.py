"""Estimate the trades that a silent feed lost, from what the other exchanges traded meanwhile.

Gaps are few and trades are many.  So trades are only counted, per exchange and hour, with
the hours cut at the ends of gaps, and all sums for the gaps are differences of running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.frames import broadcast_if_small
from tickwright.session import work_root

DEFAULT_HISTORY_SECONDS = 86_400
HOUR_MICROS = 3_600_000_000


def _hour(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(HOUR_MICROS))


def counts_between(ticks: DataFrame, cuts: DataFrame) -> DataFrame:
    """(exchange, at, n): ticks per exchange from ``at`` to the next hour or cut, in epoch microseconds.

    ``cuts`` has one column ``at``.
    """
    by_hour = cuts.groupBy(_hour(F.col("at")).alias("hour")).agg(F.collect_set("at").alias("cuts"))
    timed = ticks.select("exchange", F.unix_micros("ts").alias("us")).withColumn("hour", _hour(F.col("us")))
    joined = timed.join(broadcast_if_small(by_hour), "hour", "left")
    passed = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("us")))
    return joined.groupBy("exchange", F.greatest("hour", passed).alias("at")).agg(F.count("*").alias("n"))


def estimate_outage_losses(gaps: DataFrame, ticks: DataFrame, history_seconds: int = DEFAULT_HISTORY_SECONDS) -> DataFrame:
    """For each gap of a feed, the trades it ``received`` for that time anyway, and how many are ``missing``.

    The feed is expected to keep the share that it had of the other exchanges' trades in
    the ``history_seconds`` before the gap.  If they had none then, nothing can be said and
    ``expected`` and ``missing`` are null.
    """
    if history_seconds <= 0:
        raise ValueError("history_seconds must be positive")
    spans = gaps.select(
        "exchange", "gap_start", "gap_end", F.unix_micros("gap_start").alias("start"), F.unix_micros("gap_end").alias("end")
    ).withColumn("before", F.col("start") - history_seconds * 1_000_000)
    points = spans.select("exchange", F.explode(F.array("before", "start", "end")).alias("at")).distinct()
    work_root(ticks.sparkSession)  # names the checkpoint folder
    counted = counts_between(ticks, points.select("at")).checkpoint()

    # ticks before each point: of its own exchange, and of all
    earlier = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    own_earlier = Window.partitionBy("exchange").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    wanted = points.withColumn("n", F.lit(0).cast("long")).withColumn("point", F.lit(True))
    own = counted.withColumn("point", F.lit(False)).unionByName(wanted).withColumn("own", F.sum("n").over(own_earlier))
    totals = counted.select("at", "n").unionByName(wanted.select("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    totals = totals.select("at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("all"))
    found = own.filter("point").join(totals, "at").select("exchange", "at", F.coalesce("own", F.lit(0)).alias("own"), "all")

    for name in ("before", "start", "end"):
        at = found.select("exchange", F.col("at").alias(name), F.col("own").alias(f"own_{name}"), F.col("all").alias(f"all_{name}"))
        spans = spans.join(at, ["exchange", name])
    received = F.col("own_end") - F.col("own_start")
    usual = F.col("own_start") - F.col("own_before")
    others = F.col("all_end") - F.col("all_start") - received
    others_usual = F.col("all_start") - F.col("all_before") - usual
    expected = F.when(others_usual > 0, others.cast("double") * usual / others_usual)
    return spans.select(
        "exchange", "gap_start", "gap_end", received.alias("received"), others.alias("others"), expected.alias("expected"),
        F.when(expected.isNotNull(), F.greatest(expected - received, F.lit(0.0))).alias("missing"),
    )

"""Feed and ingest reports over decoded messages.

Inputs are frames from :func:`tickwright.operators.decode.parse_messages`
(``parsed``) or the storable rows of
:func:`tickwright.plans.ingest.accepted_ticks` (``arrivals``).  Landed copies
(equal seq) are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.functions.times import micros_between, utc_date, utc_floor
from tickwright.operators.decode import once_per_seq, reject_class
from tickwright.operators.dedup import first_arrivals
from tickwright.schema import KEY


def message_status(parsed: DataFrame) -> DataFrame:
    """seq, exchange, format, ingested_at and whether ingest accepts it; one row per seq."""
    return once_per_seq(
        parsed.select("seq", "exchange", "format", "ingested_at", F.col("reject_reason").isNull().alias("ok"))
    )


def feed_counters(parsed: DataFrame) -> DataFrame:
    """Per exchange: messages accepted (repeats included) and messages rejected."""
    return message_status(parsed).groupBy("exchange").agg(
        F.count_if("ok").alias("received"), F.count_if(~F.col("ok")).alias("parse_failures")
    )


def feed_volume_by_hour(parsed: DataFrame) -> DataFrame:
    return (
        message_status(parsed)
        .groupBy("exchange", utc_floor(F.col("ingested_at"), 3600).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("ok").alias("accepted"),
            F.count_if(~F.col("ok")).alias("rejected"),
        )
    )


def reject_reasons_by_feed(rejects: DataFrame) -> DataFrame:
    """Quarantine rows per exchange, landed format and reject class, with the first arrival."""
    return rejects.groupBy("exchange", "format", reject_class(F.col("reject_reason")).alias("class")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("ingested_at").alias("first_arrival")
    )


def peak_arrival_rate(messages: DataFrame) -> DataFrame:
    """Busiest UTC second per exchange and over all exchanges (exchange null)."""
    per_second = once_per_seq(messages.select("seq", "exchange", "ingested_at")).groupBy(
        "exchange", utc_floor(F.col("ingested_at"), 1).alias("second")
    ).agg(F.count(F.lit(1)).alias("n"))
    overall = per_second.groupBy("second").agg(F.sum("n").alias("n")).withColumn(
        "exchange", F.lit(None).cast("string")
    )

    def summarise(df: DataFrame) -> DataFrame:
        best = F.max(F.struct(F.col("n"), (-F.unix_micros("second")).alias("neg")))
        return df.groupBy("exchange").agg(
            best.alias("_best"),
            F.sum("n").alias("_messages"),
            F.min("second").alias("_first"),
            F.max("second").alias("_last"),
        ).select(
            "exchange",
            F.col("_best.n").cast("bigint").alias("peak_per_second"),
            F.timestamp_micros(-F.col("_best.neg")).alias("peak_second"),
            (F.col("_messages") / (micros_between(F.col("_last"), F.col("_first")) / F.lit(1_000_000) + 1)).alias(
                "avg_per_second"
            ),
        )

    return summarise(per_second).unionByName(summarise(overall))


def feed_last_seen(feeds: DataFrame, parsed: DataFrame, as_of_us: int, idle_seconds: int = 1800) -> DataFrame:
    """Per configured feed name: last message and last valid tick up to ``as_of_us``
    (epoch microseconds), and whether the feed has been silent for over ``idle_seconds``."""
    as_of = F.timestamp_micros(F.lit(as_of_us))
    status = message_status(parsed).filter(F.col("ingested_at") <= as_of)
    last = status.groupBy("exchange").agg(
        F.max("ingested_at").alias("last_message"),
        F.max(F.when(F.col("ok"), F.col("ingested_at"))).alias("last_tick"),
    )
    names = feeds.select("name").distinct()
    joined = names.join(last, names["name"] == last["exchange"], "left")
    silent = F.col("last_message").isNull() | (
        micros_between(as_of, F.col("last_message")) > idle_seconds * 1_000_000
    )
    return joined.select("name", "last_message", "last_tick", silent.alias("silent"))


def feed_gaps(messages: DataFrame, as_of_us: int, idle_seconds: int = 1800) -> DataFrame:
    """Silences longer than ``idle_seconds`` per exchange, plus a closing one before
    ``as_of_us`` (epoch microseconds).

    Two arrivals in the same epoch-aligned ``idle``-wide bucket are less than
    ``idle`` apart, so only the first and last arrival of each bucket can
    bound a gap.  The window therefore runs over buckets, at most one row per
    ``idle`` of time per exchange, however many messages a feed sends.
    """
    spark = messages.sparkSession
    if idle_seconds <= 0:
        return spark.createDataFrame([], "exchange string, gap_start timestamp, gap_end timestamp, gap_seconds double")
    idle_us = idle_seconds * 1_000_000
    buckets = messages.groupBy(
        "exchange", F.floor(F.unix_micros("ingested_at") / F.lit(idle_us)).alias("_b")
    ).agg(F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"))
    w = Window.partitionBy("exchange").orderBy("_b")
    nxt = buckets.withColumn("_next", F.lead("_first").over(w))
    gap_end = F.coalesce(F.col("_next"), F.timestamp_micros(F.lit(as_of_us)))
    gaps = nxt.select(
        "exchange", F.col("_last").alias("gap_start"), gap_end.alias("gap_end")
    ).withColumn("gap_seconds", micros_between(F.col("gap_end"), F.col("gap_start")) / F.lit(1e6))
    return gaps.filter(F.col("gap_seconds") > idle_seconds)


def symbol_spellings(decoded_ok: DataFrame) -> DataFrame:
    """Per exchange and raw spelling: its canonical ticker and number of arrivals."""
    return decoded_ok.groupBy("exchange", "raw_ticker").agg(
        F.first("ticker").alias("ticker"), F.count(F.lit(1)).alias("arrivals")
    )


def late_ticks_by_day(arrivals: DataFrame, late_seconds: int = 600) -> DataFrame:
    lag_us = micros_between(F.col("ingested_at"), F.col("ts"))
    late = arrivals.filter(lag_us > late_seconds * 1_000_000).withColumn("arrival_date", utc_date(F.col("ingested_at")))
    return late.groupBy("exchange", "arrival_date").agg(
        F.count(F.lit(1)).alias("late_ticks"),
        F.max(lag_us / F.lit(1e6)).alias("max_lag_seconds"),
        F.count_if(utc_date(F.col("ts")) < F.col("arrival_date")).alias("other_day"),
    )


def clock_skew_ticks(arrivals: DataFrame) -> DataFrame:
    ahead = arrivals.filter(F.col("ts") > F.col("ingested_at"))
    return ahead.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.max(micros_between(F.col("ts"), F.col("ingested_at")) / F.lit(1000.0)).alias("max_ahead_ms"),
        F.min("ingested_at").alias("first_seen"),
    )


def rounding_collisions(exact_arrivals: DataFrame) -> DataFrame:
    """Stored keys that more than one distinct unrounded (price, volume) pair maps to.

    ``exact_arrivals`` holds exchange, canonical ticker, ts and the exact
    ``price``/``volume`` before rounding, one row per seq.
    """
    keyed = exact_arrivals.select(
        "exchange", "ticker", "ts",
        F.col("price").cast("decimal(20,8)").alias("_price8"),
        F.col("volume").cast("decimal(20,8)").alias("_volume8"),
        F.col("price").alias("_raw_price"),
        F.col("volume").alias("_raw_volume"),
    )
    return (
        keyed.groupBy("exchange", "ticker", "ts", "_price8", "_volume8")
        .agg(
            F.countDistinct("_raw_price", "_raw_volume").alias("variants"),
            F.count(F.lit(1)).alias("arrivals"),
        )
        .filter(F.col("variants") >= 2)
        .select("exchange", "ticker", "ts", F.col("_price8").alias("price"), F.col("_volume8").alias("volume"),
                "variants", "arrivals")
    )


# Delay buckets of repeated arrivals: label and upper bound in milliseconds.
DELAY_BUCKETS = [
    ("<1s", 1_000),
    ("1s-60s", 60_000),
    ("60s-300s", 300_000),
    ("300s-900s", 900_000),
    ("900s-1h", 3_600_000),
    (">=1h", None),
]


def redelivery_delays(arrivals: DataFrame) -> DataFrame:
    """Delay of every repeat arrival after its key's first arrival, bucketed per exchange.

    The first arrival per key comes from an aggregate joined back on the key,
    which adaptive execution can split when one key is very frequent.
    """
    first = first_arrivals(arrivals)
    joined = arrivals.join(first, KEY)
    repeats = joined.filter(
        ~((F.col("ingested_at") == F.col("first_at")) & (F.col("seq") == F.col("first_seq")))
    ).withColumn(
        "_delay_ms", F.floor(micros_between(F.col("ingested_at"), F.col("first_at")) / F.lit(1000)).cast("bigint")
    )
    bucket = None
    for label, bound in DELAY_BUCKETS:
        cond = F.col("_delay_ms") < bound if bound is not None else F.lit(True)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return repeats.groupBy("exchange", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("repeats"), F.max("_delay_ms").alias("max_delay_ms")
    )


def first_interval_end_us(first_us: int, every_seconds: int) -> int:
    """End of the epoch-aligned interval of ``every_seconds`` holding ``first_us``."""
    step_us = every_seconds * 1_000_000
    return (first_us // step_us + 1) * step_us


def interval_spine(spark: SparkSession, first_us: int, last_us: int, every_seconds: int) -> DataFrame:
    """Epoch-aligned interval ends, from the interval holding ``first_us`` to the one
    holding ``last_us`` (epoch microseconds); one row per interval."""
    step_us = every_seconds * 1_000_000
    lo, hi = first_us // step_us, last_us // step_us
    return spark.range(lo, hi + 1).select(F.timestamp_seconds((F.col("id") + 1) * every_seconds).alias("end"))


def cumulative_by_interval(
    spine: DataFrame, events: DataFrame, time_col: str, value_cols: list[str], every_seconds: int,
    first_end_us: int | None = None,
) -> DataFrame:
    """Running totals of ``value_cols`` over rows with ``time_col`` before each interval end.

    Rows before the spine's first interval count from its first end on
    (pass that end as ``first_end_us``, epoch microseconds).
    """
    end = utc_floor(F.col(time_col), every_seconds) + F.expr(f"INTERVAL {every_seconds} SECONDS")
    if first_end_us is not None:
        end = F.greatest(end, F.timestamp_micros(F.lit(first_end_us)))
    per = events.groupBy(end.alias("end")).agg(*[F.sum(c).alias(c) for c in value_cols])
    running = Window.orderBy("end").rowsBetween(Window.unboundedPreceding, 0)
    joined = spine.join(per, "end", "left")
    return joined.select(
        "end", *[F.coalesce(F.sum(c).over(running), F.lit(0)).cast("bigint").alias(c) for c in value_cols]
    )


def heavy_instruments(tickers: DataFrame, share: float = 0.01) -> DataFrame:
    """Tickers carrying at least ``share`` of all rows of ``tickers`` (one column ``ticker``).

    Counts are combined map-side, so the shuffle carries one partial count
    per ticker per task.  The counts are exact, which meets any error bound
    asked of an estimate.
    """
    per = tickers.groupBy("ticker").agg(F.count(F.lit(1)).alias("messages_approx"))
    # one row per ticker reaches this window, so one task sums them
    total = F.sum("messages_approx").over(Window.partitionBy())
    return per.withColumn("_n", total).filter(F.col("messages_approx") >= F.col("_n") * F.lit(share)).drop("_n")

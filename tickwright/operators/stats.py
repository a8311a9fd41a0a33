"""Aggregations over tick tables and the batch log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.text import is_blank
from tickwright.functions.times import micros_between, utc_date
from tickwright.schema import KEY


def tick_count(ticks: DataFrame) -> DataFrame:
    return ticks.agg(F.count(F.lit(1)).alias("ticks"))


def ticks_by_exchange(ticks: DataFrame) -> DataFrame:
    """Rows per exchange, ordered by exchange (code point order)."""
    return ticks.groupBy("exchange").agg(F.count(F.lit(1)).alias("ticks")).orderBy("exchange")


def daily_tick_counts(ticks: DataFrame) -> DataFrame:
    return (
        ticks.groupBy(utc_date(F.col("ts")).alias("ts_date"), "exchange")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.countDistinct("ticker").alias("instruments"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def instrument_activity(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy("exchange", "ticker").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("volume").cast("decimal(38,8)").alias("volume_sum"),
    )


def top_instruments(ticks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tickers with most rows; ties by ticker.  A distributed top-k, then ranks."""
    per = ticks.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("ticks"), F.countDistinct("exchange").alias("exchanges")
    )
    top = per.orderBy(F.desc("ticks"), F.asc("ticker")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("ticks"), F.asc("ticker")))
    return top.select(rank.alias("rank"), "ticker", "ticks", "exchanges")


def latest_ticks(ticks: DataFrame, n: int = 5) -> DataFrame:
    """Newest ``n`` rows per ticker: ts descending, then exchange, price, volume ascending.

    The rank filter lets Spark keep only the top ``n`` per ticker in each
    task before the shuffle, so a busy instrument sends ``n`` rows per task.
    """
    w = Window.partitionBy("ticker").orderBy(F.desc("ts"), "exchange", "price", "volume")
    ranked = ticks.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("ticker", "rank", "exchange", "price", "volume", "ts", "ingested_at")


def newest_ticks(arrivals: DataFrame) -> DataFrame:
    """The row that ``latest_ticks`` ranks first per ticker, with its earliest arrival if it arrived several times.

    Each task sends one row per ticker, however many arrivals it reads.
    """
    newest_first = F.struct((-F.unix_micros("ts")).alias("age"), "exchange", "price", "volume", "ingested_at", "ts")
    best = arrivals.groupBy("ticker").agg(F.min(newest_first).alias("best"))
    return best.select("ticker", *(f"best.{c}" for c in ("exchange", "price", "volume", "ts", "ingested_at")))


def cross_exchange_identical_ticks(ticks: DataFrame) -> DataFrame:
    return (
        ticks.groupBy("ticker", "ts", "price", "volume")
        .agg(F.countDistinct("exchange").alias("exchanges"), F.min("ingested_at").alias("first_arrival"))
        .filter(F.col("exchanges") >= 2)
    )


def ticker_split_variants(ticks: DataFrame) -> DataFrame:
    return (
        ticks.groupBy(F.replace(F.col("ticker"), F.lit("-"), F.lit("")).alias("letters"))
        .agg(F.countDistinct("ticker").alias("tickers"), F.count(F.lit(1)).alias("ticks"))
        .filter(F.col("tickers") >= 2)
    )


def check_stored_ticks(ticks: DataFrame) -> DataFrame:
    """Per UTC day: repeated keys and broken invariants; clean days are left out."""
    flags = ticks.select(
        *KEY,
        utc_date(F.col("ts")).alias("ts_date"),
        (is_blank(F.col("exchange")) | is_blank(F.col("ticker"))).cast("long").alias("blank"),
        (F.col("price") == 0).cast("long").alias("price_zero"),
        (F.col("price") < 0).cast("long").alias("price_negative"),
        (F.col("volume") < 0).cast("long").alias("volume_negative"),
        (F.col("ingested_at") < F.col("ts")).cast("long").alias("arrival_before_event"),
    )
    counts = ["blank", "price_zero", "price_negative", "volume_negative", "arrival_before_event"]
    per_key = flags.groupBy("ts_date", *KEY).agg(
        (F.count(F.lit(1)) - 1).alias("repeated_keys"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in counts]
    )
    per_day = per_key.groupBy("ts_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["repeated_keys"] + counts]
    )
    any_problem = F.greatest(*[F.col(c) for c in ["repeated_keys"] + counts]) > 0
    return per_day.filter(any_problem)


def lag_ms(ticks: DataFrame) -> Column:
    return micros_between(F.col("ingested_at"), F.col("ts")) / F.lit(1000.0)


def ingest_lag(ticks: DataFrame) -> DataFrame:
    from tickwright.operators.quantiles import exact_percentiles

    lags = ticks.select("exchange", lag_ms(ticks).alias("lag_ms"))
    basic = lags.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("lag_ms").alias("lag_min_ms"),
        F.max("lag_ms").alias("lag_max_ms"),
        F.avg("lag_ms").alias("lag_avg_ms"),
    )
    pct = exact_percentiles(lags, ["exchange"], "lag_ms", {"lag_p50_ms": 0.5, "lag_p99_ms": 0.99})
    return basic.join(pct, "exchange").select(
        "exchange", "ticks", "lag_min_ms", "lag_max_ms", "lag_avg_ms", "lag_p50_ms", "lag_p99_ms"
    )


def approx_lag_percentiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Lag percentiles from a mergeable quantile sketch; rank error about 1/accuracy."""
    q = F.percentile_approx(lag_ms(ticks), [0.5, 0.9, 0.99], accuracy)
    return ticks.groupBy("exchange").agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q")).select(
        "exchange", "ticks",
        F.col("_q")[0].alias("lag_p50_ms"), F.col("_q")[1].alias("lag_p90_ms"), F.col("_q")[2].alias("lag_p99_ms"),
    )


def approx_distinct_instruments(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct tickers per day and exchange from a HyperLogLog++ sketch."""
    return ticks.groupBy(utc_date(F.col("ts")).alias("ts_date"), "exchange").agg(
        F.approx_count_distinct("ticker", rsd).cast("bigint").alias("instruments_approx"),
        F.count(F.lit(1)).alias("ticks"),
    )


# --- batch log -------------------------------------------------------------


def distinct_batches(batch_log: DataFrame) -> DataFrame:
    """Rows equal in every column are one logged batch."""
    return batch_log.dropDuplicates()


def written_batches(batch_log: DataFrame) -> DataFrame:
    """Batches that wrote something and whose write succeeded."""
    return distinct_batches(batch_log).filter((F.col("written") > 0) & F.col("inserted").isNotNull())


def batch_stats(batch_log: DataFrame) -> DataFrame:
    from tickwright.operators.quantiles import exact_percentiles

    ok = written_batches(batch_log).withColumn("_all", F.lit(1)).withColumn("_size", F.col("written").cast("double"))
    basic = ok.groupBy("_all").agg(
        F.count(F.lit(1)).alias("batches"),
        F.max("written").alias("size_max"),
        F.max("write_ms").alias("ms_max"),
        F.avg("write_ms").alias("ms_mean"),
    )
    size_p = exact_percentiles(ok, ["_all"], "_size", {"size_p50": 0.5, "size_p99": 0.99})
    ms_p = exact_percentiles(ok, ["_all"], "write_ms", {"ms_p50": 0.5, "ms_p99": 0.99})
    return basic.join(size_p, "_all").join(ms_p, "_all").select(
        "batches", "size_p50", "size_p99", "size_max", "ms_p50", "ms_p99", "ms_max", "ms_mean"
    )


def ingest_run_summary(batch_log: DataFrame) -> DataFrame:
    """Per run: span, batch counts, totals and the downtime since the previous run ended."""
    b = distinct_batches(batch_log)
    runs = b.groupBy("run_id").agg(
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("written") == 0).alias("empty_batches"),
        F.count_if(F.col("inserted").isNull()).alias("failed_writes"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["received", "written", "duplicates", "parse_failures", "inserted"]],
    )
    # One row per run start and per run end; at equal times starts sort first, so a
    # run that ended exactly when another began does not count as "before" it.
    events = runs.select(
        "run_id", F.col("first_commit").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("timestamp").alias("end")
    ).unionByName(
        runs.select("run_id", F.col("last_commit").alias("at"), F.lit(1).alias("kind"), F.col("last_commit").alias("end"))
    )
    w = Window.orderBy("at", "kind", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    prev_end = events.withColumn("prev_end", F.max("end").over(w)).filter(F.col("kind") == 0)
    downtime = prev_end.select(
        "run_id", (micros_between(F.col("at"), F.col("prev_end")) / F.lit(1e6)).alias("downtime_seconds")
    )
    return runs.join(downtime, "run_id")


def approx_batch_latency(batch_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("write_ms", [0.5, 0.95, 0.99], accuracy)
    return written_batches(batch_log).groupBy("run_id").agg(F.count(F.lit(1)).alias("batches"), q.alias("_q")).select(
        "run_id", "batches", F.col("_q")[0].alias("ms_p50"), F.col("_q")[1].alias("ms_p95"), F.col("_q")[2].alias("ms_p99")
    )


__all__: Sequence[str] = [
    "tick_count", "ticks_by_exchange", "daily_tick_counts", "instrument_activity", "top_instruments",
    "latest_ticks", "cross_exchange_identical_ticks", "ticker_split_variants", "check_stored_ticks",
    "ingest_lag", "approx_lag_percentiles", "approx_distinct_instruments", "batch_stats",
    "ingest_run_summary", "approx_batch_latency",
]

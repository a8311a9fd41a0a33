"""Report jobs: the stored table, the batch log, feed health and the repeat rule.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.symbols import canonical_symbol
from tickwright.functions.times import utc_date
from tickwright.operators import clean, decode, outages, reports, stats
from tickwright.operators.dedup import dedup_ttl as flag_repeats
from tickwright.operators.dedup import dedup_ttl_counts, distinct_ticks, hot_key_fraction, hot_keys
from tickwright.plans import ingest_jobs
from tickwright.plans.ingest import accepted_ticks, ingest
from tickwright.plans.tables import Inputs
from tickwright.schema import DEFAULT_TTL_SECONDS, KEY, TICK_COLUMNS
from tickwright.session import fresh_dir, work_root
from tickwright.sources.feeds import require_known_formats
from tickwright.sources.tick_table import new_ticks as anti_join_stored

DEFAULT_TTL_SWEEP = (1, 10, 60, 299, 300, 301, 900, 3600, 86400)


def _checked(spark: SparkSession, tables_dir: str) -> Inputs:
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    return t


def _arrivals(t: Inputs) -> DataFrame:
    """Storable accepted arrivals, one row per seq."""
    return decode.once_per_seq(accepted_ticks(t.messages))


def _decoded_once(t: Inputs) -> DataFrame:
    """Every landed message decoded, one row per seq, without the payload.

    Jobs that need several views of the decoded messages branch from this
    frame.  It is checkpointed (written once under the session's checkpoint
    folder), so the JSON is decoded once rather than once per view, and the
    lineage stays short if an executor is lost.
    """
    work_root(t.spark)
    return decode.once_per_seq(decode.parse_messages(t.messages).drop("payload")).checkpoint(eager=True)


def _latest_arrival_us(messages: DataFrame) -> int:
    return messages.agg(F.max(F.unix_micros("ingested_at"))).first()[0]


# --- stored table ------------------------------------------------------------


def tick_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.tick_count(Inputs(spark, tables_dir).stored)


def ticks_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.ticks_by_exchange(Inputs(spark, tables_dir).stored)


def daily_tick_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.daily_tick_counts(Inputs(spark, tables_dir).stored)


def instrument_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.instrument_activity(Inputs(spark, tables_dir).stored)


def top_instruments(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return stats.top_instruments(Inputs(spark, tables_dir).stored, k)


def latest_ticks(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return stats.latest_ticks(Inputs(spark, tables_dir).stored, n)


def cross_exchange_identical_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.cross_exchange_identical_ticks(Inputs(spark, tables_dir).stored)


def ticker_split_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.ticker_split_variants(Inputs(spark, tables_dir).stored)


def check_stored_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.check_stored_ticks(Inputs(spark, tables_dir).stored)


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.ingest_lag(Inputs(spark, tables_dir).stored)


def approx_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_lag_percentiles(Inputs(spark, tables_dir).stored)


def approx_distinct_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_distinct_instruments(Inputs(spark, tables_dir).stored)


# --- batch log -----------------------------------------------------------------


def batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.batch_stats(Inputs(spark, tables_dir).batch_log)


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.ingest_run_summary(Inputs(spark, tables_dir).batch_log)


def approx_batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_batch_latency(Inputs(spark, tables_dir).batch_log)


# --- feed health ---------------------------------------------------------------


def feed_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _checked(spark, tables_dir)
    return reports.feed_counters(decode.parse_messages(t.messages))


def feed_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _checked(spark, tables_dir)
    return reports.feed_volume_by_hour(decode.parse_messages(t.messages))


def reject_reasons_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _checked(spark, tables_dir)
    rejects = decode.once_per_seq(clean.rejected(decode.parse_messages(t.messages)))
    return reports.reject_reasons_by_feed(rejects)


def peak_arrival_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_arrival_rate(Inputs(spark, tables_dir).messages)


def feed_last_seen(spark: SparkSession, tables_dir: str, as_of_us: int | None = None, idle_seconds: int = 1800) -> DataFrame:
    t = _checked(spark, tables_dir)
    as_of_us = _latest_arrival_us(t.messages) if as_of_us is None else as_of_us
    return reports.feed_last_seen(t.feeds, decode.parse_messages(t.messages), as_of_us, idle_seconds)


def feed_gaps(spark: SparkSession, tables_dir: str, as_of_us: int | None = None, idle_seconds: int = 1800) -> DataFrame:
    t = Inputs(spark, tables_dir)
    as_of_us = _latest_arrival_us(t.messages) if as_of_us is None else as_of_us
    return reports.feed_gaps(t.messages, as_of_us, idle_seconds)


def estimate_outage_losses(
    spark: SparkSession, tables_dir: str, as_of_us: int | None = None, idle_seconds: int = 1800,
    history_seconds: int = outages.DEFAULT_HISTORY_SECONDS,
) -> DataFrame:
    """The trades that each silence of a feed probably lost, by what the other exchanges traded meanwhile."""
    t = _checked(spark, tables_dir)
    return outages.estimate_outage_losses(feed_gaps(spark, tables_dir, as_of_us, idle_seconds), ingest(t.messages), history_seconds)


def symbol_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _checked(spark, tables_dir)
    ok = decode.decode_feeds(t.messages).filter("accepted")
    spelled = ok.select("exchange", F.col("ticker").alias("raw_ticker"), canonical_symbol(F.col("ticker")).alias("ticker"))
    return reports.symbol_spellings(spelled)


def suspect_accepted_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _checked(spark, tables_dir)
    parsed = decode.parse_messages(t.messages)
    lenient = parsed.filter(F.col("decode_reason").isNull() & F.col("lenient").isNotNull())
    return decode.once_per_seq(lenient.select("seq", "exchange", "format", F.col("lenient").alias("reason")))


def zero_price_after_rounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _checked(spark, tables_dir)
    good = clean.accepted(decode.parse_messages(t.messages))
    tiny = good.filter((F.col("price") > 0) & (F.col("price") < F.lit(0.000000005).cast("decimal(38,18)")))
    return decode.once_per_seq(
        tiny.select("seq", "exchange", canonical_symbol(F.col("ticker")).alias("ticker"), F.col("price").alias("raw_price"))
    )


def late_ticks_by_day(spark: SparkSession, tables_dir: str, late_seconds: int = 600) -> DataFrame:
    return reports.late_ticks_by_day(_arrivals(_checked(spark, tables_dir)), late_seconds)


def clock_skew_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clock_skew_ticks(_arrivals(_checked(spark, tables_dir)))


def rounding_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _checked(spark, tables_dir)
    good = clean.normalize_symbols(clean.accepted(decode.parse_messages(t.messages)))
    exact = decode.once_per_seq(good.select("seq", "exchange", "ticker", "ts", "price", "volume"))
    return reports.rounding_collisions(exact)


def redelivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.redelivery_delays(_arrivals(_checked(spark, tables_dir)))


# --- the repeat rule -----------------------------------------------------------


def _hot_tick_keys(t: Inputs) -> DataFrame:
    """Tick keys with very many arrivals, estimated from a sample of the raw messages."""
    fraction = hot_key_fraction()
    return hot_keys(accepted_ticks(t.sampled_messages(fraction)), fraction)


def _hot_keys_of(arrivals: DataFrame) -> DataFrame:
    """The same estimate from arrivals that are already decoded and stored."""
    fraction = hot_key_fraction()
    return hot_keys(arrivals.sample(fraction=fraction, seed=11), fraction)


def dedup_ttl(spark: SparkSession, tables_dir: str, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    t = _checked(spark, tables_dir)
    return flag_repeats(accepted_ticks(t.messages), ttl_seconds, hot=_hot_tick_keys(t))


def dedup_ttl_sweep(spark: SparkSession, tables_dir: str, ttls: Sequence[int] = DEFAULT_TTL_SWEEP) -> DataFrame:
    t = _checked(spark, tables_dir)
    return dedup_ttl_counts(accepted_ticks(t.messages), ttls, hot=_hot_tick_keys(t))


def duplicate_rates_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _checked(spark, tables_dir)
    flagged = flag_repeats(accepted_ticks(t.messages), DEFAULT_TTL_SECONDS, hot=_hot_tick_keys(t))
    per_key = flagged.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("is_new")).alias("_dups"))
    return per_key.groupBy("exchange").agg(
        F.sum("_n").cast("bigint").alias("arrivals"),
        F.sum("_dups").cast("bigint").alias("ttl_duplicates"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("key_repeats"),
    ).withColumn("duplicate_share", F.col("ttl_duplicates") / F.col("arrivals"))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-load counters in one row; each part is an aggregate, combined by a key-less union.

    The repeat rule brings copies of a message together and counts them once, so only the
    rejected messages need a step of their own for that.
    """
    t = _checked(spark, tables_dir)
    path = fresh_dir(spark, "decoded")
    slim = decode.parse_messages(t.messages).select("seq", *TICK_COLUMNS, "reject_reason")
    slim.write.parquet(path)
    decoded = spark.read.schema(slim.schema).parquet(path)
    failures = decode.once_per_seq(decoded.filter("reject_reason IS NOT NULL").select("seq")).agg(F.count(F.lit(1)).alias("parse_failures"))
    arrivals = clean.clean_ticks(decoded)
    repeats = dedup_ttl_counts(arrivals, [DEFAULT_TTL_SECONDS], hot=_hot_keys_of(arrivals))
    load = distinct_ticks(arrivals.drop("seq"))
    inserted = anti_join_stored(load, t.stored).agg(F.count(F.lit(1)).alias("inserted"))
    zero = F.lit(0).cast("bigint")
    parts = (
        failures.select(zero.alias("received"), "parse_failures", zero.alias("duplicates"), zero.alias("inserted"))
        .unionByName(repeats.select(F.col("arrivals").alias("received"), zero.alias("parse_failures"), "duplicates", zero.alias("inserted")))
        .unionByName(inserted.select(zero.alias("received"), zero.alias("parse_failures"), zero.alias("duplicates"), "inserted"))
    )
    total = parts.agg(*[F.sum(c).cast("bigint").alias(c) for c in ["received", "parse_failures", "duplicates", "inserted"]])
    return total.select(
        "received", (F.col("received") - F.col("duplicates")).alias("written"), "duplicates", "parse_failures", "inserted"
    )


def _interval_events(t: Inputs) -> DataFrame:
    """Per message: arrival time and 0/1 counts of received, failure and repeat-rule duplicate."""
    decoded = _decoded_once(t)
    ok = F.col("reject_reason").isNull()
    status = decoded.select(
        "ingested_at",
        ok.cast("long").alias("received"),
        (~ok).cast("long").alias("parse_failures"),
        F.lit(0).cast("long").alias("duplicates"),
    )
    arrivals = clean.clean_ticks(decoded)
    dups = flag_repeats(arrivals, DEFAULT_TTL_SECONDS, hot=_hot_keys_of(arrivals)).filter(~F.col("is_new")).select(
        "ingested_at", F.lit(0).cast("long").alias("received"), F.lit(0).cast("long").alias("parse_failures"),
        F.lit(1).cast("long").alias("duplicates"),
    )
    return status.unionByName(dups)


def _arrival_span_us(messages: DataFrame) -> tuple[int, int]:
    row = messages.agg(F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))).first()
    return row[0], row[1]


def metrics_report(spark: SparkSession, tables_dir: str, every_seconds: int = 3600) -> DataFrame:
    t = _checked(spark, tables_dir)
    first_us, last_us = _arrival_span_us(t.messages)
    if first_us is None:
        columns = "report_at timestamp, received long, written long, duplicates long, parse_failures long"
        return spark.createDataFrame([], columns)
    spine = reports.interval_spine(spark, first_us, last_us, every_seconds)
    running = reports.cumulative_by_interval(
        spine, _interval_events(t), "ingested_at", ["received", "parse_failures", "duplicates"], every_seconds
    )
    return running.select(
        F.col("end").alias("report_at"), "received", (F.col("received") - F.col("duplicates")).alias("written"),
        "duplicates", "parse_failures",
    )


def backlog_depth(spark: SparkSession, tables_dir: str, every_seconds: int = 3600) -> DataFrame:
    t = _checked(spark, tables_dir)
    first_us, last_us = _arrival_span_us(t.messages)
    if first_us is None:
        return spark.createDataFrame([], "interval_end timestamp, arrived long, consumed long, depth long")
    spine = reports.interval_spine(spark, first_us, last_us, every_seconds)
    status = reports.message_status(decode.parse_messages(t.messages))
    arrived = reports.cumulative_by_interval(
        spine, status.select("ingested_at", F.col("ok").cast("long").alias("arrived")), "ingested_at", ["arrived"], every_seconds
    )
    consumed = reports.cumulative_by_interval(
        spine, stats.distinct_batches(t.batch_log).select("committed_at", F.col("received").alias("consumed")),
        "committed_at", ["consumed"], every_seconds, reports.first_interval_end_us(first_us, every_seconds),
    )
    return arrived.join(consumed, "end").select(
        F.col("end").alias("interval_end"), "arrived", "consumed", (F.col("arrived") - F.col("consumed")).alias("depth")
    )


def reconcile_batch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _checked(spark, tables_dir)
    logged = stats.distinct_batches(t.batch_log).groupBy(utc_date(F.col("committed_at")).alias("day")).agg(
        F.sum("received").cast("bigint").alias("logged_received"),
        F.sum("parse_failures").cast("bigint").alias("logged_failures"),
        F.sum("duplicates").cast("bigint").alias("logged_duplicates"),
    )
    computed = _interval_events(t).groupBy(utc_date(F.col("ingested_at")).alias("day")).agg(
        F.sum("received").cast("bigint").alias("computed_received"),
        F.sum("parse_failures").cast("bigint").alias("computed_failures"),
        F.sum("duplicates").cast("bigint").alias("computed_duplicates"),
    )
    both = logged.join(computed, "day", "full")
    cols = ["logged_received", "logged_failures", "logged_duplicates", "computed_received", "computed_failures", "computed_duplicates"]
    return both.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# --- the same answers in plain SQL over the input tables (used as test oracles) ---

TICK_COUNT_SQL = "SELECT count(*) AS ticks FROM stored_ticks"

TICKS_BY_EXCHANGE_SQL = "SELECT exchange, count(*) AS ticks FROM stored_ticks GROUP BY exchange ORDER BY exchange"

DAILY_TICK_COUNTS_SQL = """
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS ts_date, exchange, count(*) AS ticks,
       count(DISTINCT ticker) AS instruments, min(ts) AS first_ts, max(ts) AS last_ts
FROM stored_ticks GROUP BY ALL
"""

INSTRUMENT_ACTIVITY_SQL = """
SELECT exchange, ticker, count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(sum(volume) AS DECIMAL(38,8)) AS volume_sum
FROM stored_ticks GROUP BY ALL
"""

TOP_INSTRUMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ticks DESC, ticker) AS INTEGER) AS rank, ticker, ticks, exchanges
FROM (SELECT ticker, count(*) AS ticks, count(DISTINCT exchange) AS exchanges FROM stored_ticks GROUP BY ticker)
ORDER BY rank LIMIT 10
"""

LATEST_TICKS_SQL = """
SELECT ticker, CAST(rank AS INTEGER) AS rank, exchange, price, volume, ts, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, exchange, price, volume) AS rank
  FROM stored_ticks) WHERE rank <= 5
"""

CROSS_EXCHANGE_IDENTICAL_TICKS_SQL = """
SELECT ticker, ts, price, volume, count(DISTINCT exchange) AS exchanges, min(ingested_at) AS first_arrival
FROM stored_ticks GROUP BY ALL HAVING count(DISTINCT exchange) >= 2
"""

TICKER_SPLIT_VARIANTS_SQL = """
SELECT replace(ticker, '-', '') AS letters, count(DISTINCT ticker) AS tickers, count(*) AS ticks
FROM stored_ticks GROUP BY 1 HAVING count(DISTINCT ticker) >= 2
"""

INGEST_LAG_SQL = """
WITH l AS (SELECT exchange, (epoch_us(ingested_at) - epoch_us(ts)) / 1000.0 AS lag FROM stored_ticks)
SELECT exchange, count(*) AS ticks, min(lag) AS lag_min_ms, max(lag) AS lag_max_ms, avg(lag) AS lag_avg_ms,
       quantile_cont(lag, 0.5) AS lag_p50_ms, quantile_cont(lag, 0.99) AS lag_p99_ms
FROM l GROUP BY exchange
"""

BATCH_STATS_SQL = """
WITH b AS (SELECT DISTINCT * FROM batch_log), ok AS (SELECT * FROM b WHERE written > 0 AND inserted IS NOT NULL)
SELECT count(*) AS batches, quantile_cont(written, 0.5) AS size_p50, quantile_cont(written, 0.99) AS size_p99,
       max(written) AS size_max, quantile_cont(write_ms, 0.5) AS ms_p50, quantile_cont(write_ms, 0.99) AS ms_p99,
       max(write_ms) AS ms_max, avg(write_ms) AS ms_mean
FROM ok
"""

INGEST_RUN_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT * FROM batch_log),
runs AS (
  SELECT run_id, min(committed_at) AS first_commit, max(committed_at) AS last_commit, count(*) AS batches,
         count(*) FILTER (WHERE written = 0) AS empty_batches, count(*) FILTER (WHERE inserted IS NULL) AS failed_writes,
         CAST(sum(received) AS BIGINT) AS received, CAST(sum(written) AS BIGINT) AS written,
         CAST(sum(duplicates) AS BIGINT) AS duplicates, CAST(sum(parse_failures) AS BIGINT) AS parse_failures,
         CAST(sum(inserted) AS BIGINT) AS inserted
  FROM b GROUP BY run_id)
SELECT r.*, (epoch_us(r.first_commit) - epoch_us(
         (SELECT max(p.last_commit) FROM runs p WHERE p.last_commit < r.first_commit))) / 1e6 AS downtime_seconds
FROM runs r
"""

CHECK_STORED_TICKS_SQL = """
WITH k AS (
  SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS ts_date, count(*) - 1 AS rep,
         sum(CASE WHEN trim(exchange) = '' OR trim(ticker) = '' THEN 1 ELSE 0 END) AS blank,
         sum(CASE WHEN price = 0 THEN 1 ELSE 0 END) AS pz, sum(CASE WHEN price < 0 THEN 1 ELSE 0 END) AS pn,
         sum(CASE WHEN volume < 0 THEN 1 ELSE 0 END) AS vn, sum(CASE WHEN ingested_at < ts THEN 1 ELSE 0 END) AS abe
  FROM stored_ticks GROUP BY ts_date, exchange, ticker, ts, price, volume)
SELECT ts_date, CAST(sum(rep) AS BIGINT) AS repeated_keys, CAST(sum(blank) AS BIGINT) AS blank,
       CAST(sum(pz) AS BIGINT) AS price_zero, CAST(sum(pn) AS BIGINT) AS price_negative,
       CAST(sum(vn) AS BIGINT) AS volume_negative, CAST(sum(abe) AS BIGINT) AS arrival_before_event
FROM k GROUP BY ts_date
HAVING sum(rep) > 0 OR sum(blank) > 0 OR sum(pz) > 0 OR sum(pn) > 0 OR sum(vn) > 0 OR sum(abe) > 0
"""

PEAK_ARRIVAL_RATE_SQL = """
WITH m AS (SELECT DISTINCT seq, exchange, epoch_us(ingested_at) // 1000000 AS sec FROM feed_messages),
per AS (SELECT exchange, sec, count(*) AS n FROM m GROUP BY ALL),
allx AS (SELECT NULL::VARCHAR AS exchange, sec, sum(n) AS n FROM per GROUP BY sec),
u AS (SELECT * FROM per UNION ALL SELECT * FROM allx)
SELECT exchange, CAST(max(n) AS BIGINT) AS peak_per_second,
       make_timestamp(CAST(arg_min(sec, (-n, sec)) AS BIGINT) * 1000000) AS peak_second,
       sum(n) / (max(sec) - min(sec) + 1.0) AS avg_per_second
FROM u GROUP BY exchange
"""

FEED_GAPS_SQL = """
WITH a AS (SELECT exchange, ingested_at, lead(ingested_at) OVER (PARTITION BY exchange ORDER BY ingested_at) AS nxt
           FROM feed_messages),
last_at AS (SELECT max(ingested_at) AS as_of FROM feed_messages),
g AS (SELECT exchange, ingested_at AS gap_start, coalesce(nxt, (SELECT as_of FROM last_at)) AS gap_end FROM a)
SELECT DISTINCT exchange, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1800 * 1000000
"""


ESTIMATE_OUTAGE_LOSSES_SQL = f"""
WITH gaps AS ({FEED_GAPS_SQL}), ticks AS ({ingest_jobs.DISTINCT_TICKS_SQL}),
counted AS (
  SELECT g.exchange, gap_start, gap_end,
         count(*) FILTER (WHERE t.exchange = g.exchange AND t.ts >= gap_start) AS received,
         count(*) FILTER (WHERE t.exchange <> g.exchange AND t.ts >= gap_start) AS others,
         count(*) FILTER (WHERE t.exchange = g.exchange AND t.ts < gap_start) AS usual,
         count(*) FILTER (WHERE t.exchange <> g.exchange AND t.ts < gap_start) AS others_usual
  FROM gaps g LEFT JOIN ticks t ON t.ts >= gap_start - INTERVAL 86400 SECOND AND t.ts < gap_end
  GROUP BY ALL),
judged AS (SELECT *, CASE WHEN others_usual > 0 THEN CAST(others AS DOUBLE) * usual / others_usual END AS expected FROM counted)
SELECT exchange, gap_start, gap_end, received, others, expected,
       CASE WHEN expected IS NOT NULL THEN greatest(expected - received, 0) END AS missing
FROM judged
"""


# Late and early arrivals, over every accepted arrival of the ingest's SQL statement.
LATE_TICKS_BY_DAY_SQL = ingest_jobs.ACCEPTED_CTES + """,
l AS (SELECT exchange, epoch_us(ingested_at) - epoch_us(ts) AS lag_us,
             CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) AS arrival_date, CAST(ts AS DATE) AS ts_date
      FROM canonical)
SELECT exchange, arrival_date, count(*) AS late_ticks, max(lag_us / 1e6) AS max_lag_seconds,
       count(*) FILTER (WHERE ts_date < arrival_date) AS other_day
FROM l WHERE lag_us > 600 * 1000000 GROUP BY exchange, arrival_date
"""

CLOCK_SKEW_TICKS_SQL = ingest_jobs.ACCEPTED_CTES + """
SELECT exchange, count(*) AS ticks, max((epoch_us(ts) - epoch_us(ingested_at)) / 1000.0) AS max_ahead_ms,
       min(ingested_at) AS first_seen
FROM canonical WHERE epoch_us(ts) > epoch_us(ingested_at) GROUP BY exchange
"""


FEED_VOLUME_BY_HOUR_SQL = ingest_jobs.ACCEPTED_CTES + """,
landed AS (SELECT exchange, date_trunc('hour', make_timestamp(epoch_us(ingested_at))) AS hour, count(*) AS n
           FROM m GROUP BY ALL),
ok AS (SELECT exchange, date_trunc('hour', make_timestamp(epoch_us(ingested_at))) AS hour, count(*) AS n
       FROM canonical GROUP BY ALL)
SELECT l.exchange, l.hour, l.n AS messages, coalesce(o.n, 0) AS accepted, l.n - coalesce(o.n, 0) AS rejected
FROM landed l LEFT JOIN ok o ON l.exchange IS NOT DISTINCT FROM o.exchange AND l.hour = o.hour
"""


# Repeat arrivals of a tick key after its first arrival, by delay bucket, over the ingest's accepted arrivals.
REDELIVERY_DELAYS_SQL = ingest_jobs.ACCEPTED_CTES + """,
r AS (SELECT exchange, epoch_us(ingested_at) AS at_us,
             min(epoch_us(ingested_at)) OVER (PARTITION BY exchange, ticker, price, volume, ts) AS first_us,
             row_number() OVER (PARTITION BY exchange, ticker, price, volume, ts ORDER BY ingested_at) AS nth
      FROM canonical),
d AS (SELECT exchange, (at_us - first_us) // 1000 AS delay_ms FROM r WHERE nth > 1)
SELECT exchange,
       CASE WHEN delay_ms < 1000 THEN '<1s' WHEN delay_ms < 60000 THEN '1s-60s'
            WHEN delay_ms < 300000 THEN '60s-300s' WHEN delay_ms < 900000 THEN '300s-900s'
            WHEN delay_ms < 3600000 THEN '900s-1h' ELSE '>=1h' END AS bucket,
       count(*) AS repeats, max(delay_ms) AS max_delay_ms
FROM d GROUP BY ALL
"""

def approx_heavy_instruments(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Instruments with at least ``share`` of all accepted messages (canonical ticker, each seq once)."""
    t = _checked(spark, tables_dir)
    ok = decode.decode_feeds(t.messages).filter("accepted")
    return reports.heavy_instruments(ok.select(canonical_symbol(F.col("ticker")).alias("ticker")), share)

"""Jobs that a desk builds on the tick table: candles, prices across exchanges, repaired instruments.

Each job takes ``(spark, tables_dir)``; tables are written to fresh folders under the
session's work root and read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.symbols import canonical_symbol
from tickwright.operators import candles, correlations, index_prices, misprints, price_gaps, ticker_repair
from tickwright.operators.decode import decoded_view, parse_messages
from tickwright.plans.ingest import ingest
from tickwright.plans.ingest_jobs import ACCEPTED_CTES, DISTINCT_TICKS_SQL
from tickwright.plans.tables import Inputs
from tickwright.schema import TICK_COLUMNS
from tickwright.session import fresh_dir
from tickwright.sources import tick_table
from tickwright.sources.feeds import require_known_formats

RESTATED_DAYS = (date(2026, 3, 3), date(2026, 3, 4))


def build_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute, hour and day candles of the stored ticks."""
    return candles.build_candles(Inputs(spark, tables_dir).stored)


def cross_exchange_price_gaps(
    spark: SparkSession, tables_dir: str, max_age_seconds: int = price_gaps.DEFAULT_MAX_AGE_SECONDS
) -> DataFrame:
    """Every stored trade against the latest price of its instrument on any other exchange."""
    return price_gaps.cross_exchange_price_gaps(Inputs(spark, tables_dir).stored, max_age_seconds)


def repair_split_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored table anew, by UTC day, with the tickers that feeds with separated symbols show to be right."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    sent = decoded_view(parse_messages(t.messages)).filter("accepted")
    symbols = sent.select(F.col("ticker").alias("raw_ticker"), canonical_symbol(F.col("ticker")).alias("ticker"))
    path = fresh_dir(spark, "repaired-ticks")
    tick_table.write_tick_table(ticker_repair.repair_split_tickers(t.stored, symbols), path)
    return tick_table.read_tick_table(spark, path).select(*TICK_COLUMNS)


def restate_tick_days(
    spark: SparkSession, tables_dir: str, first_day: date = RESTATED_DAYS[0], last_day: date = RESTATED_DAYS[1]
) -> DataFrame:
    """Rebuild the chosen days of the stored table from the archive, e.g. after a decoder was mended."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    path = fresh_dir(spark, "ticks")
    tick_table.write_tick_table(t.stored, path)
    tick_table.restate_days(spark, path, ingest(t.messages), first_day, last_day)
    return tick_table.read_tick_table(spark, path).select(*TICK_COLUMNS)


def build_index_prices(
    spark: SparkSession, tables_dir: str,
    every_seconds: int = index_prices.DEFAULT_EVERY_SECONDS, max_age_seconds: int = index_prices.DEFAULT_MAX_AGE_SECONDS,
) -> DataFrame:
    """A fair price of every stored instrument at regular instants, from all exchanges."""
    return index_prices.build_index_prices(Inputs(spark, tables_dir).stored, every_seconds, max_age_seconds)


def correlate_returns(
    spark: SparkSession, tables_dir: str, min_hours: int = correlations.DEFAULT_MIN_HOURS
) -> DataFrame:
    """How closely the hourly returns of every two stored instruments move together."""
    return correlations.correlate_returns(Inputs(spark, tables_dir).stored, min_hours)


def quarantine_misprints(
    spark: SparkSession, tables_dir: str,
    neighbours: int = misprints.DEFAULT_NEIGHBOURS, deviation_percent: float = misprints.DEFAULT_DEVIATION_PERCENT,
) -> DataFrame:
    """Ingest the archive into two tables: implausible prices in quarantine, all other ticks by UTC day.

    Returns the quarantined ticks, each with the price around it.
    """
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    ticks_path, judged_path, quarantine_path = (fresh_dir(spark, name) for name in ("ingested-ticks", "judged-ticks", "misprints"))
    # Judging reads the ticks twice, for their places and for their prices; written first, they are decoded once.
    ticks = ingest(t.messages)
    ticks.write.parquet(ticks_path)
    judged = misprints.judge_prices(spark.read.schema(ticks.schema).parquet(ticks_path), neighbours, deviation_percent)
    judged.write.parquet(judged_path)
    judged = spark.read.schema(judged.schema).parquet(judged_path)
    tick_table.write_tick_table(judged.filter("NOT misprint").select(*TICK_COLUMNS), fresh_dir(spark, "ticks"))
    found = judged.filter("misprint").drop("misprint")
    found.write.parquet(quarantine_path)
    return spark.read.schema(found.schema).parquet(quarantine_path)


# --- the same answers in plain SQL over the input tables ---


def candles_sql(ticks: str) -> str:
    """Candles of the table or query ``ticks``, each size straight from the ticks."""
    return f"""
SELECT exchange, ticker, size, make_timestamp(CAST(floor(epoch_us(ts) / seconds / 1e6) AS BIGINT) * seconds * 1000000) AS start,
       first(price ORDER BY ts, ingested_at, price, volume) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, ingested_at, price, volume) AS close, sum(volume) AS volume,
       CASE WHEN sum(volume) > 0 THEN sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) / CAST(sum(volume) AS DOUBLE) END AS vwap,
       count(*) AS trades
FROM {ticks}, (VALUES ('1m', 60), ('1h', 3600), ('1d', 86400)) AS sizes(size, seconds)
GROUP BY ALL
"""


BUILD_CANDLES_SQL = candles_sql("stored_ticks")

CROSS_EXCHANGE_PRICE_GAPS_SQL = """
SELECT a.exchange, a.ticker, a.price, a.volume, a.ts, b.exchange AS other_exchange, b.price AS other_price, b.ts AS other_ts,
       100 * CAST(a.price - b.price AS DOUBLE) / CAST(b.price AS DOUBLE) AS gap_pct
FROM stored_ticks a JOIN stored_ticks b
  ON a.ticker = b.ticker AND a.exchange <> b.exchange AND b.ts BETWEEN a.ts - INTERVAL 300 SECOND AND a.ts
WHERE a.price > 0 AND b.price > 0
QUALIFY row_number() OVER (PARTITION BY a.exchange, a.ticker, a.ts, a.price, a.volume
                           ORDER BY b.ts DESC, b.ingested_at DESC, b.exchange, b.price, b.volume) = 1
"""

REPAIR_SPLIT_TICKERS_SQL = ACCEPTED_CTES + """,
evidence AS (
  SELECT replace(replace(sym, '/', ''), '-', '') AS letters, min(replace(sym, '/', '-')) AS ticker
  FROM valid WHERE contains(ticker, '-') OR contains(ticker, '/')
  GROUP BY 1 HAVING count(DISTINCT CASE WHEN contains(sym, '-') THEN sym ELSE replace(sym, '/', '-') END) = 1)
SELECT s.exchange, coalesce(e.ticker, s.ticker) AS ticker, s.price, s.volume, s.ts, min(s.ingested_at) AS ingested_at
FROM stored_ticks s LEFT JOIN evidence e ON e.letters = replace(s.ticker, '-', '')
GROUP BY ALL
"""

RESTATE_TICK_DAYS_SQL = f"""
WITH fresh AS (SELECT * FROM ({DISTINCT_TICKS_SQL}) WHERE ts >= DATE '2026-03-03' AND ts < DATE '2026-03-05')
SELECT exchange, ticker, price, volume, ts, ingested_at FROM stored_ticks s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.exchange = s.exchange AND date_trunc('day', f.ts) = date_trunc('day', s.ts))
UNION ALL SELECT exchange, ticker, price, volume, ts, ingested_at FROM fresh
"""

BUILD_INDEX_PRICES_SQL = """
WITH traded AS (SELECT *, epoch_us(ts) AS us FROM stored_ticks WHERE price > 0),
instants AS (
  SELECT DISTINCT exchange, ticker, unnest(generate_series(
           CAST(ceil(us / 3e8) AS BIGINT) * 300000000, CAST(floor((us + 3600000000) / 3e8) AS BIGINT) * 300000000, 300000000)) AS instant
  FROM traded),
last AS (
  SELECT i.exchange, i.ticker, i.instant, last(t.price ORDER BY t.ts, t.ingested_at, t.price, t.volume) AS price
  FROM instants i JOIN traded t ON t.exchange = i.exchange AND t.ticker = i.ticker AND t.us BETWEEN i.instant - 3600000000 AND i.instant
  GROUP BY ALL)
SELECT ticker, make_timestamp(instant) AS "at", median(CAST(price AS DOUBLE)) AS index_price, count(*) AS exchanges FROM last GROUP BY ALL
"""

CORRELATE_RETURNS_SQL = """
WITH prices AS (
  SELECT ticker, CAST(floor(epoch_us(ts) / 3.6e9) AS BIGINT) AS hour,
         CAST(last(price ORDER BY ts, ingested_at, exchange, price, volume) AS DOUBLE) AS price
  FROM stored_ticks WHERE price > 0 GROUP BY ALL),
returns AS (SELECT b.ticker, b.hour, ln(b.price / a.price) AS change FROM prices a JOIN prices b ON a.ticker = b.ticker AND a.hour = b.hour - 1)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS hours,
       CASE WHEN max(a.change) - min(a.change) > 1e-15 AND max(b.change) - min(b.change) > 1e-15 THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.ticker < b.ticker
GROUP BY ALL HAVING count(*) >= 24
"""

QUARANTINE_MISPRINTS_SQL = f"""
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts, ingested_at, exchange, price, volume) AS place FROM ({DISTINCT_TICKS_SQL})),
judged AS (
  SELECT a.exchange, a.ticker, a.price, a.volume, a.ts, a.ingested_at,
         quantile_disc(b.price, 0.5) AS low, -quantile_disc(-b.price, 0.5) AS high
  FROM placed a JOIN placed b ON a.ticker = b.ticker AND b.place BETWEEN a.place - 5 AND a.place + 5 AND a.place <> b.place
  GROUP BY ALL)
SELECT exchange, ticker, price, volume, ts, ingested_at, CAST(low + high AS DOUBLE) / 2 AS around
FROM judged WHERE abs(2 * price - (low + high)) * 10 > low + high
"""

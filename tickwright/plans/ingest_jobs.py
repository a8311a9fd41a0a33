"""Decode and ingest jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
write tables put them in a fresh folder under the session's work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.symbols import canonical_symbol
from tickwright.operators import clean, decode
from tickwright.plans.ingest import accepted_ticks, ingest, ingest_with_rejects
from tickwright.plans.tables import Inputs
from tickwright.schema import TICK_COLUMNS
from tickwright.session import fresh_dir
from tickwright.sources import feeds as feed_io
from tickwright.sources.tick_table import read_tick_table, write_tick_table
from tickwright.streaming.sinks import read_back

DEFAULT_FEED = "Halvex"


def read_feed(spark: SparkSession, tables_dir: str, feed: str = DEFAULT_FEED) -> DataFrame:
    """One feed's landed messages, tagged with its configured format; one row per seq."""
    t = Inputs(spark, tables_dir)
    return decode.once_per_seq(feed_io.read_feed(t.messages, t.feeds, feed))


def check_feed_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the feed list: blank fields, unknown formats, repeated names."""
    return feed_io.check_feed_config(Inputs(spark, tables_dir).feeds)


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of every configured feed in one frame; one row per seq."""
    t = Inputs(spark, tables_dir)
    return decode.once_per_seq(feed_io.read_feeds(t.messages, t.feeds))


def decode_flat_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_flat_json(Inputs(spark, tables_dir).messages)


def decode_nested_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_nested_json(Inputs(spark, tables_dir).messages)


def decode_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_delimited(Inputs(spark, tables_dir).messages)


def decode_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every landed message by its format; fails first on an unknown format."""
    t = Inputs(spark, tables_dir)
    feed_io.require_known_formats(t.feeds, t.messages)
    return decode.decode_feeds(t.messages)


def normalize_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event and arrival times of accepted nested-JSON messages as UTC instants."""
    nested = decode.decode_nested_json(Inputs(spark, tables_dir).messages)
    good = clean.normalize_times(nested.filter("accepted"))
    return good.select("seq", F.col("ts").alias("ts_utc"), "ingested_at")


def validate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First broken tick invariant (or null) of every structurally decoded message."""
    return clean.validate_ticks(decode.parse_messages(Inputs(spark, tables_dir).messages))


def normalize_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and canonical ticker of every message the decoder accepts."""
    t = Inputs(spark, tables_dir)
    feed_io.require_known_formats(t.feeds, t.messages)
    good = decode.decode_feeds(t.messages).filter("accepted")
    return good.select("seq", F.col("ticker").alias("raw_ticker"), canonical_symbol(F.col("ticker")).alias("ticker"))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected messages with their reason to a quarantine table and read it back.

    The table is written by overwriting one batch partition, so a retried
    run replaces its own output instead of adding to it.
    """
    t = Inputs(spark, tables_dir)
    feed_io.require_known_formats(t.feeds, t.messages)
    rejects = decode.once_per_seq(clean.rejected(decode.parse_messages(t.messages)))
    path = fresh_dir(spark, "quarantine")
    write_quarantine(rejects, path, batch_id=0)
    return read_back(spark, path, rejects.schema)


def write_quarantine(rejects: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of the quarantine table with ``rejects``."""
    (
        rejects.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def conform_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages at storage precision with canonical tickers; one row per seq."""
    t = Inputs(spark, tables_dir)
    feed_io.require_known_formats(t.feeds, t.messages)
    return decode.once_per_seq(accepted_ticks(t.messages))


def distinct_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tick identity with its first arrival."""
    t = Inputs(spark, tables_dir)
    feed_io.require_known_formats(t.feeds, t.messages)
    return ingest(t.messages)


def ingest_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: write the tick table (by UTC day) and the quarantine from the whole archive.

    Decodes once; returns the written tick table read back.
    """
    t = Inputs(spark, tables_dir)
    feed_io.require_known_formats(t.feeds, t.messages)
    ticks, rejects = ingest_with_rejects(t.messages)
    write_quarantine(rejects, fresh_dir(spark, "quarantine"), batch_id=0)
    table = fresh_dir(spark, "ticks")
    write_tick_table(ticks, table)
    return read_tick_table(spark, table).select(*TICK_COLUMNS)


def feed_ticks_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ticks per exchange after ingesting the whole archive, ordered by exchange."""
    t = Inputs(spark, tables_dir)
    feed_io.require_known_formats(t.feeds, t.messages)
    return ingest(t.messages).groupBy("exchange").agg(F.count(F.lit(1)).alias("ticks")).orderBy("exchange")


# --- the same answers in plain SQL over the input tables (used as test oracles) ---

READ_FEED_SQL = """
SELECT DISTINCT m.seq, m.exchange, f.format, m.payload, m.ingested_at
FROM feed_messages m JOIN (SELECT name, min(format) AS format FROM feeds GROUP BY name) f ON f.name = m.exchange
WHERE m.exchange = 'Halvex'
"""

UNION_FEEDS_SQL = """
SELECT DISTINCT m.seq, m.exchange, f.format, m.payload, m.ingested_at
FROM feed_messages m JOIN (SELECT name, min(format) AS format FROM feeds GROUP BY name) f ON f.name = m.exchange
"""

CHECK_FEED_CONFIG_SQL = """
SELECT name, format, CASE
    WHEN name IS NULL OR trim(name) = '' THEN 'blank_name'
    WHEN location IS NULL OR trim(location) = '' THEN 'blank_location'
    WHEN format IS NULL OR format NOT IN ('JsonSnake', 'JsonNested', 'Csv') THEN 'unknown_format'
    WHEN count(*) OVER (PARTITION BY name) > 1 THEN 'repeated_name' END AS problem
FROM feeds QUALIFY problem IS NOT NULL
"""

# The whole ingest (decode, validate, canonicalise, round, keep the first arrival per key)
# restated in SQL, independently of the Spark expressions above.  ACCEPTED_CTES ends
# with ``canonical``: every accepted arrival, one row per landed message.
ACCEPTED_CTES = r"""
WITH m AS (SELECT DISTINCT seq, exchange, format, payload, ingested_at FROM feed_messages /*WINDOW*/),
j AS (
  SELECT *, CASE WHEN format IN ('JsonSnake', 'JsonNested') AND json_valid(payload)
                  AND regexp_matches(payload, '^[ \t\r\n]*[{]') THEN payload::JSON END AS doc
  FROM m),
flat AS (
  SELECT exchange, ingested_at, doc,
         json_type(doc, '$.s') AS st, json_extract_string(doc, '$.s') AS s,
         json_type(doc, '$.p') AS pt, json_extract_string(doc, '$.p') AS p,
         json_type(doc, '$.q') AS qt, json_extract_string(doc, '$.q') AS q,
         json_type(doc, '$.T') AS tt, TRY_CAST(json_extract_string(doc, '$.T') AS HUGEINT) AS t,
         json_keys(doc) AS k
  FROM j WHERE format = 'JsonSnake' AND doc IS NOT NULL),
flat_ok AS (
  SELECT exchange, ingested_at, s AS ticker,
         TRY_CAST(trim(p, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS DECIMAL(38,18)) AS price,
         TRY_CAST(trim(q, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS DECIMAL(38,18)) AS volume,
         make_timestamp(CAST(coalesce(t, 0) * 1000 AS BIGINT)) AS ts
  FROM flat
  WHERE len(k) = len(list_distinct(k)) AND st = 'VARCHAR'
    AND NOT regexp_matches(s, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
    AND pt = 'VARCHAR' AND regexp_matches(p, '^[\t\n\x0B\f\r ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*$')
    AND qt = 'VARCHAR' AND regexp_matches(q, '^[\t\n\x0B\f\r ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*$')
    AND (tt IS NULL OR (tt IN ('BIGINT', 'UBIGINT') AND t BETWEEN -62135596800000 AND 253402300799999))),
nested AS (
  -- numbers are taken as written: the JSON functions would read them as doubles
  SELECT exchange, ingested_at, doc, json_keys(doc) AS k, json_type(doc, '$.data') AS dt,
         json_type(doc, '$.data.symbol') AS symt, json_extract_string(doc, '$.data.symbol') AS sym,
         json_type(doc, '$.data.price') AS prt,
         regexp_extract(payload, '"data"\s*:\s*[{].*?"price"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) AS pr,
         json_type(doc, '$.data.size') AS szt,
         regexp_extract(payload, '"data"\s*:\s*[{].*?"size"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) AS sz,
         json_type(doc, '$.data.timestamp') AS tmt, json_extract_string(doc, '$.data.timestamp') AS tm
  FROM j WHERE format = 'JsonNested' AND doc IS NOT NULL),
nested_ok AS (
  SELECT exchange, ingested_at, sym AS ticker, TRY_CAST(pr AS DECIMAL(38,18)) AS price,
         CASE WHEN szt IS NULL THEN 0 ELSE TRY_CAST(sz AS DECIMAL(38,18)) END AS volume,
         make_timestamp(epoch_us(TRY_CAST(
           CASE WHEN regexp_matches(tm, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN tm ELSE tm || 'Z' END AS TIMESTAMPTZ))) AS ts
  FROM nested
  WHERE len(k) = len(list_distinct(k)) AND dt = 'OBJECT'
    AND len(json_keys(doc, '$.data')) = len(list_distinct(json_keys(doc, '$.data')))
    AND symt = 'VARCHAR'
    AND NOT regexp_matches(sym, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
    AND prt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND (szt IS NULL OR szt IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
    AND tmt = 'VARCHAR'
    AND regexp_matches(tm, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')),
csv AS (SELECT exchange, ingested_at, string_split(payload, ';') AS f FROM m WHERE format = 'Csv' AND payload IS NOT NULL),
csv_ok AS (
  SELECT exchange, ingested_at, f[1] AS ticker,
         TRY_CAST(trim(f[2], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS DECIMAL(38,18)) AS price,
         TRY_CAST(trim(f[3], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS DECIMAL(38,18)) AS volume,
         make_timestamp(CAST(TRY_CAST(trim(f[4], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS HUGEINT) * 1000000 AS BIGINT)) AS ts
  FROM csv
  WHERE len(f) = 4
    AND NOT regexp_matches(f[1], '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
    AND regexp_matches(f[2], '^[\t\n\x0B\f\r ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*$')
    AND regexp_matches(f[3], '^[\t\n\x0B\f\r ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*$')
    AND regexp_matches(f[4], '^[\t\n\x0B\f\r ]*[+-]?[0-9]+[\t\n\x0B\f\r ]*$')
    AND TRY_CAST(trim(f[4], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS HUGEINT)
        BETWEEN -62135596800 AND 253402300799),
decoded AS (SELECT * FROM flat_ok UNION ALL SELECT * FROM nested_ok UNION ALL SELECT * FROM csv_ok),
valid AS (
  SELECT *, upper(regexp_replace(ticker,
      '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
      '', 'g')) AS sym
  FROM decoded
  WHERE ts IS NOT NULL AND price > 0 AND volume >= 0 AND price < 1000000000000 AND volume < 1000000000000
    AND NOT regexp_matches(exchange, '^[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')),
canonical AS (
  SELECT exchange,
         CASE WHEN contains(sym, '-') THEN sym
              WHEN contains(sym, '/') THEN replace(sym, '/', '-')
              WHEN regexp_matches(sym, '^(.+?)(USDT|USDC|BUSD|TUSD|USD|EUR|BTC|ETH|BNB)$')
                THEN regexp_replace(sym, '^(.+?)(USDT|USDC|BUSD|TUSD|USD|EUR|BTC|ETH|BNB)$', '\1-\2')
              ELSE sym END AS ticker,
         CAST(price AS DECIMAL(20,8)) AS price, CAST(volume AS DECIMAL(20,8)) AS volume, ts, ingested_at
  FROM valid)"""

DISTINCT_TICKS_SQL = ACCEPTED_CTES + """
SELECT exchange, ticker, price, volume, ts, min(ingested_at) AS ingested_at
FROM canonical GROUP BY exchange, ticker, price, volume, ts
"""

INGEST_ARCHIVE_SQL = DISTINCT_TICKS_SQL

FEED_TICKS_BY_EXCHANGE_SQL = f"""
SELECT exchange, count(*) AS ticks FROM ({DISTINCT_TICKS_SQL}) GROUP BY exchange ORDER BY exchange
"""


def ingest_sql_for_window(start: str, end: str) -> str:
    """``DISTINCT_TICKS_SQL`` over the messages with start <= ingested_at < end (UTC timestamps)."""
    where = f"WHERE ingested_at >= TIMESTAMPTZ '{start}+00' AND ingested_at < TIMESTAMPTZ '{end}+00'"
    return DISTINCT_TICKS_SQL.replace("/*WINDOW*/", where)


def appended_sql(load_sql: str) -> str:
    """The stored ticks plus the rows of ``load_sql`` whose key is not stored."""
    return (
        f"WITH load AS ({load_sql})\n"
        "SELECT exchange, ticker, price, volume, ts, ingested_at FROM stored_ticks\n"
        "UNION ALL\n"
        "SELECT l.exchange, l.ticker, l.price, l.volume, l.ts, l.ingested_at FROM load l\n"
        "WHERE NOT EXISTS (SELECT 1 FROM stored_ticks s WHERE s.exchange = l.exchange AND s.ticker = l.ticker\n"
        "                  AND s.ts = l.ts AND s.price = l.price AND s.volume = l.volume)\n"
    )


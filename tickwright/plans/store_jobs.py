"""Jobs that write and read the day-partitioned tick table, land messages and export feeds.

Each job takes ``(spark, tables_dir)``; tables are written to fresh folders
under the session's work root and read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.frames import broadcast_if_small
from tickwright.functions.times import utc_date
from tickwright.operators import export
from tickwright.operators.decode import once_per_seq
from tickwright.plans import ingest_jobs
from tickwright.plans.ingest import ingest
from tickwright.plans.tables import Inputs
from tickwright.schema import KEY, LANDED_SCHEMA, TICK_COLUMNS
from tickwright.session import fresh_dir, work_root
from tickwright.sources import tick_table
from tickwright.sources.feeds import require_known_formats
from tickwright.streaming.sinks import read_back

DEFAULT_TICKER = "ORBX-USDT"
DEFAULT_RANGE = (datetime(2026, 2, 28, tzinfo=timezone.utc), datetime(2026, 3, 1, tzinfo=timezone.utc))
DEFAULT_BACKFILL = (datetime(2026, 3, 5, tzinfo=timezone.utc), datetime(2026, 3, 6, tzinfo=timezone.utc))
DAY_US = 86_400_000_000


def _micros(t: datetime) -> int:
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def _table_from_stored(spark: SparkSession, t: Inputs) -> str:
    path = fresh_dir(spark, "ticks")
    tick_table.write_tick_table(t.stored, path)
    return path


def write_tick_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the stored ticks out by UTC day, clustered by ticker and ts; read back with ts_date."""
    t = Inputs(spark, tables_dir)
    return tick_table.read_tick_table(spark, _table_from_stored(spark, t))


def compact_tick_days(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Write the day-partitioned table, compact the chosen days (all by default), read it back."""
    t = Inputs(spark, tables_dir)
    path = _table_from_stored(spark, t)
    tick_table.compact_tick_days(spark, path, days)
    return tick_table.read_tick_table(spark, path)


def _midnight(us: int) -> int:
    return us - us % DAY_US


def ticks_between(
    spark: SparkSession, tables_dir: str, ticker: str = DEFAULT_TICKER,
    start: datetime = DEFAULT_RANGE[0], end: datetime = DEFAULT_RANGE[1],
) -> DataFrame:
    """One ticker's rows with start <= ts < end in time order.

    Only the days that the range touches are laid out and read.
    """
    t = Inputs(spark, tables_dir)
    first, last = _micros(start), _micros(end)
    days = (F.col("ts") >= F.timestamp_micros(F.lit(_midnight(first)))) & (
        F.col("ts") < F.timestamp_micros(F.lit(_midnight(last - 1) + DAY_US))
    )
    path = fresh_dir(spark, "ticks")
    tick_table.write_tick_table(t.stored.filter(days), path)
    return ticks_in_range(tick_table.read_tick_table(spark, path), ticker, first, last)


def ticks_in_range(table: DataFrame, ticker: str, start_us: int, end_us: int) -> DataFrame:
    """Rows of a day-partitioned table for ``ticker`` in ``[start_us, end_us)`` (epoch µs), by ts.

    The ``ts_date`` bounds prune day folders; the ``ticker`` and ``ts``
    filters reach the Parquet scan.
    """
    lo, hi = F.timestamp_micros(F.lit(start_us)), F.timestamp_micros(F.lit(end_us))
    last_day = F.timestamp_micros(F.lit(end_us - 1))
    return (
        table.filter((F.col("ts_date") >= utc_date(lo)) & (F.col("ts_date") <= utc_date(last_day)))
        .filter((F.col("ticker") == ticker) & (F.col("ts") >= lo) & (F.col("ts") < hi))
        .select(*TICK_COLUMNS)
        .orderBy("ts")
    )


def new_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks of a fresh ingest of the archive whose key is not yet stored."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    return tick_table.new_ticks(ingest(t.messages), t.stored)


def append_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idempotently append the archive's ticks to a table that starts as the stored ticks."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    path = _table_from_stored(spark, t)
    tick_table.append_ticks(spark, ingest(t.messages), path)
    return tick_table.read_tick_table(spark, path).select(*TICK_COLUMNS)


def backfill_arrival_window(
    spark: SparkSession, tables_dir: str, start: datetime = DEFAULT_BACKFILL[0], end: datetime = DEFAULT_BACKFILL[1]
) -> DataFrame:
    """Re-ingest only messages that arrived in ``[start, end)`` and append them idempotently."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    lo, hi = F.timestamp_micros(F.lit(_micros(start))), F.timestamp_micros(F.lit(_micros(end)))
    window = t.messages.filter((F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi))
    path = _table_from_stored(spark, t)
    tick_table.append_ticks(spark, ingest(window), path)
    return tick_table.read_tick_table(spark, path).select(*TICK_COLUMNS)


def land_messages(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Append landed messages to an archive partitioned by UTC arrival day, skipping landed seqs.

    Copies of a message share their arrival time, so a seq can only be
    landed already on its own arrival day: only those day folders are read.
    """
    batch = once_per_seq(messages).withColumn("arrival_date", utc_date(F.col("ingested_at")))
    days = [r[0] for r in messages.select(utc_date(F.col("ingested_at"))).distinct().collect()]
    if not days:
        return
    try:
        landed = spark.read.schema(LANDED_SCHEMA).parquet(path).filter(F.col("arrival_date").isin(days))
        batch = batch.join(landed.select("arrival_date", "seq"), ["arrival_date", "seq"], "left_anti")
    except AnalysisException as err:
        # a new archive has no files yet; anything else is a real error
        if "PATH_NOT_FOUND" not in str(err):
            raise
    batch.select(*[f.name for f in LANDED_SCHEMA.fields]).write.mode("append").partitionBy("arrival_date").parquet(path)


def land_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every message into an arrival-day archive (twice, to show re-landing adds nothing)."""
    t = Inputs(spark, tables_dir)
    path = fresh_dir(spark, "landed")
    land_messages(spark, t.messages, path)
    land_messages(spark, t.messages, path)
    return read_back(spark, path, LANDED_SCHEMA)


def _export(spark: SparkSession, tables_dir: str, fmt: str) -> DataFrame:
    t = Inputs(spark, tables_dir)
    exported = export.export_feed(t.stored, fmt)
    export.write_payload_lines(exported, fresh_dir(spark, f"export-{fmt}"))
    return exported


def export_flat_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "JsonSnake")


def export_nested_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "JsonNested")


def export_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "Csv")


def replay_exported_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export stored ticks in each exchange's own format and ingest the export again.

    Ticks whose exchange is not exactly one configured feed format are skipped.
    Each rendered message gets a seq from a hash of its tick key.
    """
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds)
    single = t.feeds.groupBy("name").agg(F.countDistinct("format").alias("_n"), F.first("format").alias("_fmt")).filter(
        F.col("_n") == 1
    )
    feeds = broadcast_if_small(single.select(F.col("name").alias("exchange"), "_fmt"))
    rendered = t.stored.join(feeds, "exchange").select(
        F.xxhash64(*KEY).alias("seq"),
        "exchange",
        F.col("_fmt").alias("format"),
        export.payload_for(F.col("_fmt")).alias("payload"),
        "ingested_at",
    )
    return ingest(rendered)


def reconcile_stored_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key differences between the stored table and a fresh ingest, on days both cover."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    work_root(spark)
    fresh = ingest(t.messages).withColumn("ts_date", utc_date(F.col("ts"))).checkpoint()
    stored = t.stored.withColumn("ts_date", utc_date(F.col("ts")))
    common = fresh.select("ts_date").distinct().join(stored.select("ts_date").distinct(), "ts_date")
    f = fresh.join(broadcast_if_small(common), "ts_date").select(*KEY, "ts_date", F.col("ingested_at").alias("_f_at"))
    s = stored.join(broadcast_if_small(common), "ts_date").select(*KEY, "ts_date", F.col("ingested_at").alias("_s_at"))
    both = f.join(s, [*KEY, "ts_date"], "full")
    per_day = both.groupBy("ts_date", "exchange").agg(
        F.count_if(F.col("_f_at").isNull()).alias("only_stored"),
        F.count_if(F.col("_s_at").isNull()).alias("only_feed"),
        F.count_if(F.col("_f_at").isNotNull() & F.col("_s_at").isNotNull()).alias("both"),
        F.count_if(F.col("_f_at").isNotNull() & F.col("_s_at").isNotNull() & (F.col("_f_at") != F.col("_s_at"))).alias(
            "arrival_differs"
        ),
    )
    return per_day.filter((F.col("only_stored") > 0) | (F.col("only_feed") > 0) | (F.col("arrival_differs") > 0))


# --- the same answers in plain SQL over the input tables (used as test oracles) ---

NEW_TICKS_SQL = (
    f"SELECT l.* FROM ({ingest_jobs.DISTINCT_TICKS_SQL}) l\n"
    "WHERE NOT EXISTS (SELECT 1 FROM stored_ticks s WHERE s.exchange = l.exchange AND s.ticker = l.ticker\n"
    "                  AND s.ts = l.ts AND s.price = l.price AND s.volume = l.volume)\n"
)

APPEND_TICKS_SQL = ingest_jobs.appended_sql(ingest_jobs.DISTINCT_TICKS_SQL)

BACKFILL_ARRIVAL_WINDOW_SQL = ingest_jobs.appended_sql(
    ingest_jobs.ingest_sql_for_window("2026-03-05 00:00:00", "2026-03-06 00:00:00")
)

TICKS_BETWEEN_SQL = """
SELECT exchange, ticker, price, volume, ts, ingested_at FROM stored_ticks
WHERE ticker = 'ORBX-USDT' AND ts >= TIMESTAMPTZ '2026-02-28 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
ORDER BY ts
"""

WRITE_TICK_TABLE_SQL = """
SELECT *, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS ts_date FROM stored_ticks
"""

EXPORT_DELIMITED_SQL = """
SELECT exchange, ticker, price, volume, ts,
       replace(ticker, '-', '/') || ';' || CAST(price AS VARCHAR) || ';' || CAST(volume AS VARCHAR) || ';'
       || CAST(epoch_us(ts) // 1000000 AS VARCHAR) AS payload
FROM stored_ticks
"""

COMPACT_TICK_DAYS_SQL = WRITE_TICK_TABLE_SQL

LAND_FEED_MESSAGES_SQL = """
SELECT DISTINCT seq, exchange, format, payload, ingested_at,
       CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) AS arrival_date
FROM feed_messages
"""

EXPORT_FLAT_JSON_SQL = """
SELECT exchange, ticker, price, volume, ts,
       '{"s":"' || replace(ticker, '-', '') || '","p":"' || CAST(price AS VARCHAR) || '","q":"'
       || CAST(volume AS VARCHAR) || '","T":' || CAST(epoch_us(ts) // 1000 AS VARCHAR) || '}' AS payload
FROM stored_ticks
"""

EXPORT_NESTED_JSON_SQL = """
SELECT exchange, ticker, price, volume, ts,
       '{"topic":"trade","data":{"symbol":"' || ticker || '","price":' || CAST(price AS VARCHAR) || ',"size":'
       || CAST(volume AS VARCHAR) || ',"timestamp":"'
       || strftime(make_timestamp(epoch_us(ts) // 1000 * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z"}}' AS payload
FROM stored_ticks
"""

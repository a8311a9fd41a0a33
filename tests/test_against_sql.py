"""Each job over the small test tables equals its plain-SQL statement run by DuckDB."""

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from tickwright.plans import ingest_jobs, market_jobs, report_jobs, store_jobs

CASES = [
    (ingest_jobs.read_feed, ingest_jobs.READ_FEED_SQL),
    (ingest_jobs.union_feeds, ingest_jobs.UNION_FEEDS_SQL),
    (ingest_jobs.check_feed_config, ingest_jobs.CHECK_FEED_CONFIG_SQL),
    (report_jobs.tick_count, report_jobs.TICK_COUNT_SQL),
    (report_jobs.ticks_by_exchange, report_jobs.TICKS_BY_EXCHANGE_SQL),
    (report_jobs.daily_tick_counts, report_jobs.DAILY_TICK_COUNTS_SQL),
    (report_jobs.instrument_activity, report_jobs.INSTRUMENT_ACTIVITY_SQL),
    (report_jobs.top_instruments, report_jobs.TOP_INSTRUMENTS_SQL),
    (report_jobs.latest_ticks, report_jobs.LATEST_TICKS_SQL),
    (report_jobs.cross_exchange_identical_ticks, report_jobs.CROSS_EXCHANGE_IDENTICAL_TICKS_SQL),
    (report_jobs.ticker_split_variants, report_jobs.TICKER_SPLIT_VARIANTS_SQL),
    (report_jobs.ingest_lag, report_jobs.INGEST_LAG_SQL),
    (report_jobs.batch_stats, report_jobs.BATCH_STATS_SQL),
    (report_jobs.ingest_run_summary, report_jobs.INGEST_RUN_SUMMARY_SQL),
    (report_jobs.check_stored_ticks, report_jobs.CHECK_STORED_TICKS_SQL),
    (report_jobs.peak_arrival_rate, report_jobs.PEAK_ARRIVAL_RATE_SQL),
    (report_jobs.feed_gaps, report_jobs.FEED_GAPS_SQL),
    (report_jobs.late_ticks_by_day, report_jobs.LATE_TICKS_BY_DAY_SQL),
    (report_jobs.clock_skew_ticks, report_jobs.CLOCK_SKEW_TICKS_SQL),
    (report_jobs.feed_volume_by_hour, report_jobs.FEED_VOLUME_BY_HOUR_SQL),
    (report_jobs.redelivery_delays, report_jobs.REDELIVERY_DELAYS_SQL),
    (store_jobs.ticks_between, store_jobs.TICKS_BETWEEN_SQL),
    (store_jobs.write_tick_table, store_jobs.WRITE_TICK_TABLE_SQL),
    (store_jobs.export_delimited, store_jobs.EXPORT_DELIMITED_SQL),
    (store_jobs.export_flat_json, store_jobs.EXPORT_FLAT_JSON_SQL),
    (store_jobs.export_nested_json, store_jobs.EXPORT_NESTED_JSON_SQL),
    (store_jobs.land_feed_messages, store_jobs.LAND_FEED_MESSAGES_SQL),
    (store_jobs.compact_tick_days, store_jobs.COMPACT_TICK_DAYS_SQL),
    (ingest_jobs.distinct_ticks, ingest_jobs.DISTINCT_TICKS_SQL),
    (ingest_jobs.ingest_archive, ingest_jobs.INGEST_ARCHIVE_SQL),
    (ingest_jobs.feed_ticks_by_exchange, ingest_jobs.FEED_TICKS_BY_EXCHANGE_SQL),
    (store_jobs.new_ticks, store_jobs.NEW_TICKS_SQL),
    (store_jobs.append_ticks, store_jobs.APPEND_TICKS_SQL),
    (store_jobs.backfill_arrival_window, store_jobs.BACKFILL_ARRIVAL_WINDOW_SQL),
    (market_jobs.build_candles, market_jobs.BUILD_CANDLES_SQL),
    (market_jobs.cross_exchange_price_gaps, market_jobs.CROSS_EXCHANGE_PRICE_GAPS_SQL),
    (market_jobs.repair_split_tickers, market_jobs.REPAIR_SPLIT_TICKERS_SQL),
    (market_jobs.restate_tick_days, market_jobs.RESTATE_TICK_DAYS_SQL),
    (market_jobs.build_index_prices, market_jobs.BUILD_INDEX_PRICES_SQL),
    (market_jobs.correlate_returns, market_jobs.CORRELATE_RETURNS_SQL),
    (market_jobs.quarantine_misprints, market_jobs.QUARANTINE_MISPRINTS_SQL),
    (report_jobs.estimate_outage_losses, report_jobs.ESTIMATE_OUTAGE_LOSSES_SQL),
]

TABLES = ["feeds", "feed_messages", "stored_ticks", "batch_log"]


def norm(v):
    if v is None:
        return ("0", "")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        # exact: decimals are compared by value, not through a float
        return ("n", float(v), str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("n", float(f"{v:.9g}"), "") if math.isfinite(v) else ("n", v, "")
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v), str(Decimal(v).normalize()) if v != 0 else "0")
    return ("s", v)


def canon(rows):
    return sorted(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def small_dir(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, small_dir, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = job(spark, small_dir).collect()
    assert canon(got) == canon(expected)

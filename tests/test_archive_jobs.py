"""Jobs over a small archive whose results can be worked out by hand.

All messages, feeds and log rows here are made up for the tests.
"""

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from conftest import messages
from tickwright.plans import ingest_jobs, report_jobs, store_jobs
from tickwright.schema import TICKS_SCHEMA
from tickwright.session import fresh_dir

NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
SECONDS = int(NOON.timestamp())
LOG_SCHEMA = (
    "run_id string, batch_id long, opened_at timestamp, committed_at timestamp, received long, parse_failures long, "
    "duplicates long, written long, inserted long, write_ms double"
)

ARCHIVE = [
    ("Norda", "JsonSnake", f'{{"s":" klx/usd","p":"812","q":"0.5","T":{SECONDS}000}}'),
    ("Norda", "JsonSnake", f'{{"s":"KLXUSD","p":"812.0","q":"0.5","T":{SECONDS}000}}'),
    ("Norda", "JsonSnake", '{"s":"ORBXUSDT","p":"0.000000004","q":"1"}'),
    ("Norda", "JsonSnake", '{"s":"ORBXUSDT","p":"0.0000000041","q":"1"}'),
    ("Velo", "JsonNested", '{"topic":"t","data":{"symbol":"jmrd-eur","price":3,"timestamp":"2026-03-02T15:00:00.1234567+03:00"}}'),
    ("Velo", "JsonNested", '{"topic":"t","data":{"symbol":"jmrd-eur","price":3,"size":0,"timestamp":"2026-03-02T12:00:01"}}'),
    ("Tern", "Csv", f"KLX/USD;0;3;{SECONDS}"),
    ("Tern", "Csv", f"KLX/USD;2;-1;{SECONDS}"),
    ("Tern", "Csv", f"KLX/USD;1e12;1;{SECONDS}"),
    ("Tern", "Csv", "no fields at all"),
    ("Norda", "JsonSnake", None),
    ("  ", "Csv", f"KLX/USD;2;1;{SECONDS}"),
    ("Norda", "JsonSnake", '{"s":"ORBXUSDT","q":"1"}'),
    ("Tern", "Csv", f"KLX/USD;two;1;{SECONDS}"),
]


def arrival(seq):
    return NOON + timedelta(seconds=10 * seq)


def naive(t):
    return t.replace(tzinfo=None)


@pytest.fixture(scope="module")
def archive(spark):
    """The folder with the four tables; the second message has landed twice."""
    path = fresh_dir(spark, "archive")
    landed = [(*m, seq, arrival(seq)) for seq, m in enumerate(ARCHIVE)]
    messages(spark, [*landed, landed[1]]).write.parquet(f"{path}/feed_messages.parquet")
    feeds = [("Norda", "wss://norda.invalid", "JsonSnake"), ("Velo", "wss://velo.invalid", "JsonNested"),
             ("Tern", "wss://tern.invalid", "Csv")]
    spark.createDataFrame(feeds, "name string, location string, format string").write.parquet(f"{path}/feeds.parquet")
    stored = [
        ("Norda", "KLX-USD", Decimal(812), Decimal("0.5"), NOON, NOON),
        ("Norda", "OLD-USD", Decimal(1), Decimal(1), NOON, NOON),
        ("Norda", "KLX-USD", Decimal(812), Decimal("0.5"), NOON - timedelta(days=9), NOON),
    ]
    spark.createDataFrame(stored, TICKS_SCHEMA).write.parquet(f"{path}/stored_ticks.parquet")
    log = [
        ("a", 1, NOON, NOON, 5, 1, 2, 3, 3, 8.0),
        ("a", 1, NOON, NOON, 5, 1, 2, 3, 3, 8.0),
        ("a", 2, NOON, NOON, 2, 0, 0, 2, 2, 4.0),
        ("a", 3, NOON, NOON, 2, 0, 2, 0, 0, 900.0),
        ("a", 4, NOON, NOON, 1, 0, 0, 1, None, 700.0),
        *[("b", i, NOON, NOON - timedelta(days=1), 1, 0, 0, 1, 1, float(i * i)) for i in range(1, 201)],
    ]
    spark.createDataFrame(log, LOG_SCHEMA).write.parquet(f"{path}/batch_log.parquet")
    return path


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_event_times_are_utc_instants(spark, archive):
    assert found(ingest_jobs.normalize_times(spark, archive), "seq", "ts_utc", "ingested_at") == [
        (4, naive(NOON) + timedelta(microseconds=123456), naive(arrival(4))),
        (5, naive(NOON) + timedelta(seconds=1), naive(arrival(5))),
    ]


def test_first_broken_rule_of_each_decoded_tick(spark, archive):
    got = {r.seq: r.rule for r in ingest_jobs.validate_ticks(spark, archive).collect()}
    assert got == dict.fromkeys(range(6)) | {
        6: "price_not_positive", 7: "volume_negative", 8: "out_of_range", 11: "blank_exchange"
    }


def test_symbols_become_canonical_and_spellings_are_counted(spark, archive):
    """Rows count that decode; whether a tick can be stored is judged later."""
    pairs = [(" klx/usd", "KLX-USD"), ("KLXUSD", "KLX-USD"), *[("ORBXUSDT", "ORBX-USDT")] * 2, *[("jmrd-eur", "JMRD-EUR")] * 2]
    got = found(ingest_jobs.normalize_symbols(spark, archive), "seq", "raw_ticker", "ticker")
    assert got == [*((seq, *pair) for seq, pair in enumerate(pairs)), (8, "KLX/USD", "KLX-USD"), (11, "KLX/USD", "KLX-USD")]
    assert found(report_jobs.symbol_spellings(spark, archive), "exchange", "raw_ticker", "ticker", "arrivals") == [
        ("  ", "KLX/USD", "KLX-USD", 1), ("Norda", " klx/usd", "KLX-USD", 1), ("Norda", "KLXUSD", "KLX-USD", 1),
        ("Norda", "ORBXUSDT", "ORBX-USDT", 2), ("Tern", "KLX/USD", "KLX-USD", 1), ("Velo", "jmrd-eur", "JMRD-EUR", 2),
    ]


def test_prices_lost_to_rounding(spark, archive):
    """812 and 812.0 are one value, so only the two tiny prices collide."""
    epoch = datetime(1970, 1, 1)
    assert found(
        report_jobs.rounding_collisions(spark, archive), "exchange", "ticker", "ts", "price", "volume", "variants", "arrivals"
    ) == [("Norda", "ORBX-USDT", epoch, Decimal(0), Decimal(1), 2, 2)]
    assert found(report_jobs.zero_price_after_rounding(spark, archive), "seq", "exchange", "ticker", "raw_price") == [
        (2, "Norda", "ORBX-USDT", Decimal("0.000000004")), (3, "Norda", "ORBX-USDT", Decimal("0.0000000041")),
    ]


def test_ticks_that_rely_on_defaults(spark, archive):
    assert found(report_jobs.suspect_accepted_ticks(spark, archive), "seq", "exchange", "format", "reason") == [
        (2, "Norda", "JsonSnake", "no_time"), (3, "Norda", "JsonSnake", "no_time"), (4, "Velo", "JsonNested", "no_size"),
    ]


def test_reject_reasons_with_their_first_arrival(spark, archive):
    got = found(report_jobs.reject_reasons_by_feed(spark, archive), "exchange", "format", "class", "messages", "first_arrival")
    assert got == [
        (exchange, fmt, reason, n, naive(arrival(first)))
        for exchange, fmt, reason, n, first in [
            ("  ", "Csv", "missing_field", 1, 11), ("Norda", "JsonSnake", "missing_field", 1, 12),
            ("Norda", "JsonSnake", "null_or_empty", 1, 10), ("Tern", "Csv", "bad_value", 1, 13),
            ("Tern", "Csv", "invalid_tick", 3, 6), ("Tern", "Csv", "unparsable", 1, 9),
        ]
    ]


def test_log_against_recomputed_counters(spark, archive):
    """A log row that was written twice counts once; days without messages keep their logged side.

    Two arrivals repeat a stored key: the second 812, and the second price that is stored as 0.
    """
    names = [f"{side}_{what}" for side in ("logged", "computed") for what in ("received", "failures", "duplicates")]
    assert found(report_jobs.reconcile_batch_log(spark, archive), "day", *names) == [
        (date(2026, 3, 1), 200, 0, 0, 0, 0, 0), (date(2026, 3, 2), 10, 1, 4, 6, 8, 2),
    ]


def test_stored_table_against_a_fresh_ingest(spark, archive):
    """Days that only one side has, such as that of ticks without a time, are left out."""
    got = found(
        store_jobs.reconcile_stored_with_feed(spark, archive), "ts_date", "exchange", "only_stored", "only_feed", "both", "arrival_differs"
    )
    assert got == [(date(2026, 3, 2), "Norda", 1, 0, 1, 0), (date(2026, 3, 2), "Velo", 0, 2, 0, 0)]


def test_approximate_latencies_stay_within_their_rank_error(spark, archive):
    rows = {r.run_id: r for r in report_jobs.approx_batch_latency(spark, archive).collect()}
    times = {"a": [4.0, 8.0], "b": [float(i * i) for i in range(1, 201)]}
    assert {run: row.batches for run, row in rows.items()} == {run: len(t) for run, t in times.items()}
    for run, ascending in times.items():
        n = len(ascending)
        for share, name in [(0.5, "ms_p50"), (0.95, "ms_p95"), (0.99, "ms_p99")]:
            low = min(n, max(1, math.ceil((share - 0.01) * n)))
            high = min(n, max(1, math.floor((share + 0.01) * n), low))
            assert low <= ascending.index(rows[run][name]) + 1 <= high

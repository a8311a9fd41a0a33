from datetime import datetime
from decimal import Decimal

import pytest

from conftest import messages
from tickwright.operators.decode import _fields, decode_feeds, parse_messages
from tickwright.sources.feeds import UnknownFormatError, require_known_formats

FLAT = "JsonSnake"
NESTED = "JsonNested"
CSV = "Csv"


def decode_one(spark, fmt, payload, exchange="ExchangeA"):
    row = decode_feeds(messages(spark, [(exchange, fmt, payload)])).collect()
    assert len(row) == 1
    return row[0]


def test_flat_valid_message(spark):
    r = decode_one(spark, FLAT, '{"s":"jmrdeur","p":"0.00731900","q":"15","T":1773014400007}')
    assert r.accepted and r.reject_reason is None
    assert (r.exchange, r.ticker) == ("ExchangeA", "jmrdeur")
    assert r.price == Decimal("0.007319") and r.volume == 15
    assert r.ts == datetime(2026, 3, 9, 0, 0, 0, 7000)


def test_nested_valid_message(spark):
    p = '{"topic":"trade","data":{"symbol":"KLT-USD","price":812,"size":4e-3,"timestamp":"2026-03-08T23:59:59Z"}}'
    r = decode_one(spark, NESTED, p)
    assert r.accepted and r.ticker == "KLT-USD"
    assert r.price == 812 and r.volume == Decimal("0.004")
    assert r.ts == datetime(2026, 3, 8, 23, 59, 59)


@pytest.mark.parametrize("volume,accepted", [("-0.0", True), ("-0.00000000000000000001", False)])
def test_volume_below_zero_is_rejected_however_small(spark, volume, accepted):
    assert decode_one(spark, FLAT, f'{{"s":"X","p":"1","q":"{volume}","T":1}}').accepted == accepted


def test_nested_time_with_a_line_break_is_rejected(spark):
    p = '{"topic":"trade","data":{"symbol":"X","price":1,"size":1,"timestamp":"2026-03-08T23:59:59Z\\n"}}'
    assert not decode_one(spark, NESTED, p).accepted


def test_delimited_valid_message(spark):
    r = decode_one(spark, CSV, "KLT/USD;.5;0;1773014461")
    assert r.accepted and r.ticker == "KLT/USD"
    assert r.ts == datetime(2026, 3, 9, 0, 1, 1)


def test_feed_name_becomes_exchange(spark):
    r = decode_one(spark, FLAT, '{"s":"BTCUSDT","p":"1","q":"1","T":1}', exchange="OtherFeed")
    assert r.exchange == "OtherFeed"


@pytest.mark.parametrize(
    "payload",
    [
        "not json", '{"s":"BTCUSDT","p":"1"', "", None, '{"p":"1","q":"1","T":1}', '{"s":"X","p":"abc","q":"1","T":1}',
        '{"s":"X","p":"0","q":"1","T":1}', '{"s":"X","p":1.5,"q":"1","T":1}', '{"s":"X","p":"1","q":"1","T":null}',
        '{"s":"X","p":"1","q":"1","T":"1"}', '{"s":"X","p":"1","q":"1","T":253402300800000}',
        "{'s':'X','p':'1','q':'1','T':1}", '{"s":"X","p":"1","q":"1","T":1} trailing', '{"s":"X","p":"1","q":"1","T":1}]',
        '{"s":"X","p":"1","p":"1","q":"1","T":1}', '{"s":"X","p":"1,000","q":"1","T":1}', '{"s":"  ","p":"1","q":"1","T":1}',
        '{"s":"X","p":"1","q":"-0.1","T":1}', '"ping"', '{"e":"ping","E":1772410392226}',
    ],
)
def test_flat_rejects(spark, payload):
    r = decode_one(spark, FLAT, payload)
    assert not r.accepted and r.reject_reason
    assert r.price is None and r.ticker is None and r.ts is None


@pytest.mark.parametrize(
    "payload,check",
    [
        ('{"s":"X","p":"1","q":"2"}', lambda r: r.ts == datetime(1970, 1, 1)),
        ('{"s":"X","p":"1","q":"2","T":5,"t":123}', lambda r: r.ts == datetime(1970, 1, 1, 0, 0, 0, 5000)),
        ('{"s":"X","p":"1e2","q":"2","T":1}', lambda r: r.price == Decimal(100)),
        ('{"s":"X","p":" 1.50 ","q":"+2","T":1}', lambda r: r.price == Decimal("1.5") and r.volume == 2),
        ('{"s":"X","p":"0.000000004","q":"0","T":1}', lambda r: r.price == Decimal("0.000000004") and r.volume == 0),
        ('  {"s":"X","p":"1","q":"2","T":1}\n', lambda r: r.accepted),
    ],
)
def test_flat_lenient_but_valid(spark, payload, check):
    r = decode_one(spark, FLAT, payload)
    assert r.accepted, r.reject_reason
    assert check(r)


def test_nested_offset_converts_to_utc(spark):
    p = '{"topic":"trade","data":{"symbol":"X","price":1,"size":1,"timestamp":"2026-03-09T01:15:00.250+05:45"}}'
    assert decode_one(spark, NESTED, p).ts == datetime(2026, 3, 8, 19, 30, 0, 250000)


def test_nested_time_does_not_depend_on_session_zone(spark):
    p = '{"topic":"trade","data":{"symbol":"X","price":1,"size":1,"timestamp":"2026-06-06T15:55:01.1234567"}}'
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = decode_feeds(messages(spark, [("E", NESTED, p)])).selectExpr("unix_micros(ts) as us").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.us == 1780761301123456


@pytest.mark.parametrize(
    "payload,check",
    [
        ('{"topic":"trade","data":{"symbol":"X","price":2,"timestamp":"2026-01-01T00:00:00Z"}}', lambda r: r.volume == 0),
        ('{"topic":"other","data":{"symbol":"X","price":2,"size":1,"timestamp":"2026-01-01T00:00:00Z"}}', lambda r: r.accepted),
        ('{"topic":"trade","data":{"symbol":"X","price":2,"size":1,"timestamp":"2026-01-01T00:00:00"}}',
         lambda r: r.ts == datetime(2026, 1, 1)),
        ('{"topic":"trade","data":{"symbol":"X","price":2.5E+3,"size":1,"timestamp":"2026-01-01T00:00:00Z"}}',
         lambda r: r.price == Decimal(2500)),
    ],
)
def test_nested_lenient_but_valid(spark, payload, check):
    r = decode_one(spark, NESTED, payload)
    assert r.accepted, r.reject_reason
    assert check(r)


@pytest.mark.parametrize(
    "payload",
    [
        '{"topic":"trade","data":{"symbol":"X","price":1,"size":1,"timestamp":"2026-01-01T00:00:00Z"}',
        "", '{"topic":"trade"}', '{"topic":"heartbeat","ts":"2026-03-03T04:34:00.806Z"}',
        '{"topic":"trade","data":{"symbol":"X","price":1,"size":1,"timestamp":"not-a-time"}}',
        '{"topic":"trade","data":{"symbol":"X","price":1,"size":-1,"timestamp":"2026-01-01T00:00:00Z"}}',
        '{"topic":"trade","data":{"symbol":"X","price":"1","size":1,"timestamp":"2026-01-01T00:00:00Z"}}',
        '{"topic":"trade","data":{"symbol":"X","size":1,"timestamp":"2026-01-01T00:00:00Z"}}',
        '{"topic":"trade","data":{"symbol":"X","price":1,"size":null,"timestamp":"2026-01-01T00:00:00Z"}}',
        '{"topic":"trade","data":[{"symbol":"X","price":1}]}',
        '{"topic":"trade","data":{"symbol":"X","price":1,"size":1,"timestamp":"03/09/2026 19:31:18"}}',
        '{"topic":"trade","data":{"symbol":"","price":1,"size":1,"timestamp":"2026-01-01T00:00:00Z"}}',
        '{"topic":"trade","data":{"symbol":"X","price":1,"size":1,"timestamp":"2026-02-30T00:00:00Z"}}',
    ],
)
def test_nested_rejects(spark, payload):
    r = decode_one(spark, NESTED, payload)
    assert not r.accepted and r.reject_reason


@pytest.mark.parametrize(
    ("reason", "payloads"),
    [
        ("null_or_empty", [None, "", " \t"]),
        ("unparsable", ["KLT/USD", "KLT/USD,812.5,3,1773014461", "KLT/USD;812.5;1773014461", "KLT/USD;812.5;3;1773014461;"]),
        ("missing_field", ["  ;812.5;3;1773014461"]),
        ("bad_value", [
            "KLT/USD;8 12;3;1773014461", "KLT/USD;1,812.5;3;1773014461", "KLT/USD;812.5;0x3;1773014461",
            "KLT/USD;812.5;3;1773014461.25", "KLT/USD;812.5;3;253402300800", "KLT/USD;812.5;3;-62135596801",
        ]),
        ("invalid_tick", ["KLT/USD;-812.5;3;1773014461", "KLT/USD;0e5;3;1773014461", "KLT/USD;812.5;-0.01;1773014461"]),
    ],
)
def test_delimited_rejects(spark, reason, payloads):
    rows = decode_feeds(messages(spark, [("Tern", CSV, payload) for payload in payloads])).collect()
    assert [(r.accepted, r.price, r.reject_reason.split(":")[0]) for r in rows] == [(False, None, reason)] * len(payloads)


def test_delimited_allows_outer_spaces_in_numbers(spark):
    r = decode_one(spark, CSV, " ORBX/USDT  ; 2512.65 ;0.062701; 1773307780 ")
    assert r.accepted and r.ticker == " ORBX/USDT  " and r.price == Decimal("2512.65")


def test_reject_classes_follow_the_fixed_order(spark):
    rows = [
        ("E", FLAT, "   "),
        ("E", FLAT, "{broken"),
        ("E", FLAT, '{"p":"abc","q":"1"}'),
        ("E", FLAT, '{"s":"X","p":"abc","q":"1"}'),
        ("E", FLAT, '{"s":"X","p":"0","q":"1"}'),
    ]
    got = [r.reject_reason.split(":")[0] for r in decode_feeds(messages(spark, rows)).orderBy("seq").collect()]
    assert got == ["null_or_empty", "unparsable", "missing_field", "bad_value", "invalid_tick"]


def test_out_of_range_values_are_decoded_but_not_storable(spark):
    p = '{"topic":"trade","data":{"symbol":"X","price":2.5E+12,"size":1,"timestamp":"2026-01-01T00:00:00Z"}}'
    parsed = parse_messages(messages(spark, [("E", NESTED, p)])).first()
    assert parsed.decode_reason is None and parsed.rule == "out_of_range"
    assert parsed.reject_reason == "invalid_tick:out_of_range"


def test_unknown_format_fails_naming_format_and_feed(spark):
    feeds = spark.createDataFrame([("Feed1", "wss://x.invalid", "Xml")], "name string, location string, format string")
    with pytest.raises(UnknownFormatError, match="Xml.*Feed1"):
        require_known_formats(feeds)
    good = spark.createDataFrame([("Feed1", "wss://x.invalid", "Csv")], "name string, location string, format string")
    msgs = messages(spark, [("Feed2", "jsonsnake", "{}")])
    with pytest.raises(UnknownFormatError, match="jsonsnake.*Feed2"):
        require_known_formats(good, msgs)


def test_single_format_decoders_are_the_union(spark):
    from tickwright.operators.decode import decode_delimited, decode_flat_json, decode_nested_json

    rows = [
        ("A", FLAT, '{"s":"X","p":"1","q":"1","T":1}'),
        ("B", NESTED, '{"topic":"t","data":{"symbol":"Y","price":1,"size":1,"timestamp":"2026-01-01T00:00:00Z"}}'),
        ("C", CSV, "Z;1;1;1"),
        ("C", CSV, "bad"),
    ]
    raw = messages(spark, rows)
    parts = decode_flat_json(raw).unionByName(decode_nested_json(raw)).unionByName(decode_delimited(raw))
    whole = decode_feeds(raw).drop("format")
    assert sorted(parts.collect()) == sorted(whole.collect())


def test_decoding_runs_no_python(spark):
    plan = decode_feeds(messages(spark, [("A", FLAT, "{}")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_a_null_time_is_missing_in_every_format(spark):
    flat = '{"s":"KLTEUR","p":"812","q":"3","T":null}'
    nested = '{"topic":"t","data":{"symbol":"KLT-EUR","price":812,"size":3,"timestamp":null}}'
    rows = decode_feeds(messages(spark, [("Norda", FLAT, flat), ("Velo", NESTED, nested)])).collect()
    assert [r.reject_reason.split(":")[0] for r in rows] == ["missing_field"] * 2


# The same made-up trade, written as its format describes and with a space that only the JSON parser or the number rules allow.
PLAIN_AND_PADDED = [
    (FLAT, '{"s":"AB-USD","p":"1.50","q":"0","T":1773014400007}', '{"s": "AB-USD","p":"1.50","q":"0","T":1773014400007}'),
    (FLAT, '{"s":"ab/usd","p":"0.0","q":"2","T":0}', '{"s": "ab/usd","p":"0.0","q":"2","T":0}'),
    (NESTED, '{"topic":"trade","data":{"symbol":"X","price":12.5,"size":0.004,"timestamp":"2026-03-08T23:59:59.123Z"}}',
     '{"topic": "trade","data":{"symbol":"X","price":12.5,"size":0.004,"timestamp":"2026-03-08T23:59:59.123Z"}}'),
    (NESTED, '{"topic":"trade","data":{"symbol":"X","price":1,"size":1,"timestamp":"2026-02-30T00:00:00Z"}}',
     '{"topic": "trade","data":{"symbol":"X","price":1,"size":1,"timestamp":"2026-02-30T00:00:00Z"}}'),
    (CSV, "AB/USD;007.5;3;1773014461", "AB/USD; 007.5;3;1773014461"),
]


def test_plain_messages_skip_the_parser_and_decode_alike(spark):
    pairs = [messages(spark, [("E", case[0], case[way]) for case in PLAIN_AND_PADDED]) for way in (1, 2)]
    assert _fields(pairs[0]).filter("_v is not null or _parts is not null").count() == 0
    assert _fields(pairs[1]).filter("_v is null and _parts is null").count() == 0
    plain, padded = (sorted(parse_messages(rows).drop("payload").collect(), key=lambda r: r.seq) for rows in pairs)
    assert plain == padded

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwright.functions.symbols import canonical_symbol
from tickwright.operators.clean import conform_ticks, tick_rule


def canon(spark, symbols):
    df = spark.createDataFrame([(s,) for s in symbols], "s string")
    return [r[0] for r in df.select(canonical_symbol(F.col("s"))).collect()]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("orbxusdt", "ORBX-USDT"), ("Klt-Usd", "KLT-USD"), ("KLT/XYZ", "KLT-XYZ"), ("JMRDUSDC", "JMRD-USDC"),
        ("DOTUSD", "DO-TUSD"), ("BNBUSD", "BN-BUSD"),
        ("TUSD", "T-USD"), ("USDT", "USDT"), ("AAPL", "AAPL"), ("A/B-C", "A/B-C"),
        (" JMRD/EUR\t", "JMRD-EUR"), (" orbx/usdt ", "ORBX-USDT"), ("XHBTC", "XH-BTC"),
    ],
)
def test_canonical_symbols(spark, raw, expected):
    assert canon(spark, [raw]) == [expected]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ABCDEFGHTUSDBNE/-  \tabcusdt", max_size=10), min_size=1, max_size=20))
def test_canonicalising_twice_equals_once(spark, symbols):
    once = canon(spark, symbols)
    assert canon(spark, once) == once


@pytest.mark.parametrize(
    "exchange,ticker,price,volume,rule",
    [
        ("Norda", "KLT-USD", "812", "0.004", None),
        ("Norda", "KLT-USD", "812", "0", None),
        ("Norda", "KLT-USD", "0.000000001", "7", None),
        ("Norda", "KLT-USD", "999999999999.999", "7", None),
        ("\t ", None, "-3", "-3", "blank_exchange"),
        (None, "KLT-USD", "812", "7", "blank_exchange"),
        ("Norda", "\u00a0", "-3", "-3", "blank_ticker"),
        ("Norda", None, "812", "7", "blank_ticker"),
        ("Norda", "KLT-USD", "0", "-3", "price_not_positive"),
        ("Norda", "KLT-USD", None, "7", "price_not_positive"),
        ("Norda", "KLT-USD", "5000000000000", "-3", "volume_negative"),
        ("Norda", "KLT-USD", "812", None, "volume_negative"),
        ("Norda", "KLT-USD", "5000000000000", "7", "out_of_range"),
        ("Norda", "KLT-USD", "812", "5000000000000", "out_of_range"),
    ],
)
def test_tick_rules_in_order(spark, exchange, ticker, price, volume, rule):
    df = spark.createDataFrame(
        [(exchange, ticker, price, volume)], "exchange string, ticker string, price string, volume string"
    ).select("exchange", "ticker", F.col("price").cast("decimal(38,18)").alias("price"),
             F.col("volume").cast("decimal(38,18)").alias("volume"))
    got = df.select(tick_rule(F.col("exchange"), F.col("ticker"), F.col("price"), F.col("volume"))).first()[0]
    assert got == rule


def test_storage_precision_rounds_half_up(spark):
    from datetime import datetime

    df = spark.createDataFrame(
        [(1, "E", "X", Decimal("1.000000005"), Decimal("0.000000004"), datetime(2026, 1, 1), datetime(2026, 1, 1))],
        "seq long, exchange string, ticker string, price decimal(38,18), volume decimal(38,18), ts timestamp, ingested_at timestamp",
    )
    r = conform_ticks(df).first()
    assert r.price == Decimal("1.00000001") and r.volume == Decimal("0E-8")

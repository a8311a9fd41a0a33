"""Candles, price gaps and ticker repair on small made-up ticks with ties, against the plain rules."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from statistics import median

import numpy as np
import pytest

from conftest import messages
from tickwright.operators.correlations import correlate_returns
from tickwright.operators.index_prices import build_index_prices
from tickwright.operators.misprints import judge_prices
from tickwright.operators.outages import estimate_outage_losses
from tickwright.operators.price_gaps import cross_exchange_price_gaps
from tickwright.operators.ticker_repair import repair_split_tickers
from tickwright.plans import market_jobs
from tickwright.schema import TICKS_SCHEMA
from tickwright.session import fresh_dir
from tickwright.sources import tick_table

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def random_ticks(rng, count, span_seconds):
    """Ticks with many equal times, prices and arrivals; no key twice."""
    rows = {}
    for _ in range(count):
        ts = T0 + timedelta(seconds=rng.randint(-span_seconds, span_seconds))
        key = (rng.choice("PQR"), rng.choice(["A-USD", "B-USD"]), Decimal(rng.choice([0, 1, 2, 3])), Decimal(rng.choice([0, 1, 2])), ts)
        rows[key] = (*key, T0 + timedelta(seconds=rng.randint(0, 3)))
    return list(rows.values())


def plain(t):
    return t.replace(tzinfo=None)


def test_price_gaps_equal_brute_force(spark):
    rng = random.Random(1)
    for max_age, span in [(0, 8), (5, 40), (3600, 9000), (7200, 20000)]:
        rows = random_ticks(rng, 150, span)
        expected = {}
        for row in rows:
            exchange, ticker, price, volume, ts, _ = row
            found = [
                o for o in rows
                if price > 0 and o[2] > 0 and o[1] == ticker and o[0] != exchange and timedelta(0) <= ts - o[4] <= timedelta(seconds=max_age)
            ]
            if found:
                best = min(found, key=lambda o: (-o[4].timestamp(), -o[5].timestamp(), o[0], o[2], o[3]))
                expected[(exchange, ticker, price, volume, plain(ts))] = (best[0], best[2], plain(best[4]))
        got = cross_exchange_price_gaps(spark.createDataFrame(rows, TICKS_SCHEMA), max_age).collect()
        assert {tuple(r)[:5]: (r.other_exchange, r.other_price, r.other_ts) for r in got} == expected
        assert len(got) == len(expected)


def test_a_busy_instrument_is_dealt_out_by_time(spark):
    rows = [("PQ"[i % 2], "A-USD", Decimal(1), Decimal(1), T0 + timedelta(minutes=i), T0) for i in range(3000)]
    gaps = cross_exchange_price_gaps(spark.createDataFrame(rows, TICKS_SCHEMA))
    assert gaps.count() == 2999
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "windowspecdefinition(ticker" in plan and "block" in plan


def test_repair_follows_separated_symbols_only_where_they_agree(spark):
    at = [T0 + timedelta(seconds=i) for i in range(3)]
    stored = [
        ("Q", "KO-RUSD", Decimal(1), Decimal(1), T0, at[1]), ("Q", "KOR-USD", Decimal(1), Decimal(1), T0, at[0]),
        ("Q", "KORUSD", Decimal(2), Decimal(1), T0, at[2]), ("Q", "X-YZUSD", Decimal(1), Decimal(1), T0, at[0]),
        ("Q", "kor-usd", Decimal(1), Decimal(1), T0, at[0]), ("Q", "LONE-USD", Decimal(1), Decimal(1), T0, at[0]),
    ]
    symbols = spark.createDataFrame(
        [("kor/usd", "KOR-USD"), ("KOR-USD", "KOR-USD"), ("KORUSD", "KO-RUSD"), ("XY/ZUSD", "XY-ZUSD"), ("XYZ-USD", "XYZ-USD")],
        "raw_ticker string, ticker string",
    )
    once = repair_split_tickers(spark.createDataFrame(stored, TICKS_SCHEMA), symbols)
    got = sorted((r.ticker, int(r.price), r.ingested_at) for r in once.collect())
    assert got == [
        ("KOR-USD", 1, plain(at[0])), ("KOR-USD", 2, plain(at[2])), ("LONE-USD", 1, plain(at[0])),
        ("X-YZUSD", 1, plain(at[0])), ("kor-usd", 1, plain(at[0])),
    ]
    assert sorted(repair_split_tickers(once, symbols).collect()) == sorted(once.collect())


def test_index_prices_equal_brute_force(spark):
    rows = random_ticks(random.Random(5), 200, 500)
    expected = {}
    for at in range(-600, 700, 10):
        instant = T0 + timedelta(seconds=at)
        for ticker in ("A-USD", "B-USD"):
            last = {}
            for r in sorted(rows, key=lambda r: (r[4], r[5], r[2], r[3])):
                if r[1] == ticker and r[2] > 0 and timedelta(0) <= instant - r[4] <= timedelta(seconds=25):
                    last[r[0]] = float(r[2])
            if last:
                expected[ticker, plain(instant)] = (median(last.values()), len(last))
    got = build_index_prices(spark.createDataFrame(rows, TICKS_SCHEMA), 10, 25).collect()
    assert {(r.ticker, r["at"]): (r.index_price, r.exchanges) for r in got} == expected and len(got) == len(expected)


def test_restating_a_day_replaces_only_exchanges_with_new_rows(spark):
    day = timedelta(days=1)
    tick = lambda exchange, ts, price=1: (exchange, "A-USD", Decimal(price), Decimal(1), ts, T0)
    stored = [tick("Q", T0), tick("Q", T0 + day), tick("R", T0), tick("Q", T0 + 2 * day)]
    fresh = [tick("Q", T0, 5), tick("Q", T0 + day / 2, 6), tick("Q", T0 + 2 * day, 7)]
    path = fresh_dir(spark, "t")
    tick_table.write_tick_table(spark.createDataFrame(stored, TICKS_SCHEMA), path)
    for _ in range(2):
        tick_table.restate_days(spark, path, spark.createDataFrame(fresh, TICKS_SCHEMA), T0.date(), (T0 + day).date())
        got = sorted((r.exchange, r.ts, int(r.price)) for r in tick_table.read_tick_table(spark, path).collect())
        assert got == sorted([("Q", plain(T0), 5), ("Q", plain(T0 + day / 2), 6), ("Q", plain(T0 + day), 1),
                              ("R", plain(T0), 1), ("Q", plain(T0 + 2 * day), 1)])


@pytest.mark.parametrize("stretch", [2, 7, 1000])
def test_misprints_equal_brute_force_however_ticks_are_dealt_out(spark, stretch):
    rng = random.Random(stretch)
    rows = [r for r in random_ticks(rng, 120, 9000)] + [("P", "LONE-USD", Decimal(5), Decimal(1), T0, T0)]
    expected = {}
    for ticker in {r[1] for r in rows}:
        ticks = sorted((r for r in rows if r[1] == ticker), key=lambda r: (r[4], r[5], r[0], r[2], r[3]))
        for i, r in enumerate(ticks):
            near = [o[2] for o in ticks[max(0, i - 2) : i] + ticks[i + 1 : i + 3]]
            around = median(near) if near else None
            expected[r[:4] + (plain(r[4]),)] = (around, around is not None and abs(r[2] - around) > around / 2)
    got = judge_prices(spark.createDataFrame(rows, TICKS_SCHEMA), neighbours=2, deviation_percent=50, stretch=stretch).collect()
    assert {tuple(r)[:5]: (r.around, r.misprint) for r in got} == expected
    assert len(got) == len(rows)


def test_a_price_just_at_the_limit_is_no_misprint(spark):
    rows = [("P", "A-USD", Decimal(p), Decimal(1), T0 + timedelta(seconds=i), T0) for i, p in enumerate(["0.1", "0.11", "0.1", "0.11000001"])]
    got = judge_prices(spark.createDataFrame(rows, TICKS_SCHEMA), neighbours=1).collect()
    assert {str(r.price): r.misprint for r in got if r.price > Decimal("0.1")} == {"0.11000000": False, "0.11000001": True}


def test_outage_losses_equal_brute_force(spark):
    rng = random.Random(5)
    rows = random_ticks(rng, 400, 20_000)
    gaps = set()
    for _ in range(40):
        start = T0 + timedelta(seconds=rng.randint(-22_000, 20_000))
        gaps.add((rng.choice("PQRS"), start, start + timedelta(seconds=rng.choice([1, 60, 3600, 9000]))))
    gaps = list({g[:2]: g for g in gaps}.values())
    got = estimate_outage_losses(
        spark.createDataFrame(gaps, "exchange string, gap_start timestamp, gap_end timestamp"), spark.createDataFrame(rows, TICKS_SCHEMA), 5000
    ).collect()
    assert len(got) == len(gaps)
    found = {(r.exchange, r.gap_start): r for r in got}
    for exchange, start, end in gaps:
        count = lambda own, a, b: sum((r[0] == exchange) == own and a <= r[4] < b for r in rows)
        before = start - timedelta(seconds=5000)
        r = found[exchange, plain(start)]
        assert (r.received, r.others) == (count(True, start, end), count(False, start, end))
        if usual := count(False, before, start):
            assert r.expected == pytest.approx(r.others * count(True, before, start) / usual)
            assert r.missing == max(0, r.expected - r.received)
        else:
            assert r.expected is None and r.missing is None


def test_correlations_equal_brute_force_however_tickers_are_dealt_out(spark):
    rng = random.Random(7)
    hours = {t: [h for h in range(60) if rng.random() < 0.9] for t in ("A", "B", "C", "D", "É", "flat")}
    prices = {t: {h: Decimal(7 if t == "flat" else rng.randint(50, 99)) for h in found} for t, found in hours.items()}
    prices["twice"] = {h: 2 * p for h, p in prices["A"].items()}
    rows = [("P", t, p, Decimal(1), T0 + timedelta(hours=h), T0) for t, found in prices.items() for h, p in found.items()]
    change = {t: {h: np.log(float(p / found[h - 1])) for h, p in found.items() if h - 1 in found} for t, found in prices.items()}
    expected = {}
    for a in prices:
        for b in prices:
            common = sorted(change[a].keys() & change[b].keys())
            if a < b and len(common) >= 30:
                x, y = ([change[t][h] for h in common] for t in (a, b))
                expected[a, b] = (len(common), None if "flat" in (a, b) else np.corrcoef(x, y)[0, 1])
    for block, stretch in [(200, 4096), (2, 7)]:
        got = correlate_returns(spark.createDataFrame(rows, TICKS_SCHEMA), 30, block, stretch).collect()
        assert {(r.ticker_a, r.ticker_b): (r.hours, r.correlation) for r in got} == {
            pair: (n, c if c is None else pytest.approx(c)) for pair, (n, c) in expected.items()
        }
        assert len(got) == len(expected) > 10


def test_misprints_are_judged_from_written_ticks_not_from_messages_decoded_again(spark, tmp_path, monkeypatch):
    sent = [("Q", "Csv", f"A/USD;{price};1;{1772409600 + i}") for i, price in enumerate([10, 10, 99, 10, 10])]  # made up
    messages(spark, sent).write.parquet(f"{tmp_path}/feed_messages.parquet")
    spark.createDataFrame([("Q", "here", "Csv")], "name string, location string, format string").write.parquet(f"{tmp_path}/feeds.parquet")
    read = []
    monkeypatch.setattr(market_jobs.misprints, "judge_prices", lambda ticks, *a: read.extend(ticks.inputFiles()) or judge_prices(ticks, *a))
    assert [r.price for r in market_jobs.quarantine_misprints(spark, str(tmp_path)).collect()] == [Decimal(99)]
    assert read and not any("feed_messages" in file for file in read)

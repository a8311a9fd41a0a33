import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pandas as pd
import pytest

from tickwright.operators import fold
from tickwright.operators.dedup import dedup_ttl, dedup_ttl_counts, distinct_ticks

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
SCHEMA = ("seq long, exchange string, ticker string, price decimal(20,8), volume decimal(20,8), "
          "ts timestamp, ingested_at timestamp")


def arrivals(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def tick(seq, at_seconds, exchange="E", ticker="BTC-USDT", price="1", volume="1", ts=T0):
    return (seq, exchange, ticker, Decimal(price), Decimal(volume), ts, T0 + timedelta(seconds=at_seconds))


def flags(spark, rows, ttl=300):
    return [r.is_new for r in dedup_ttl(arrivals(spark, rows), ttl).orderBy("ingested_at", "seq").collect()]


@pytest.mark.parametrize("delay,expected", [(0, False), (299, False), (301, True), (300, True)])
def test_one_repeat_after_delay(spark, delay, expected):
    assert flags(spark, [tick(1, 0), tick(2, delay)]) == [True, expected]


def test_duplicates_do_not_extend_expiry(spark):
    assert flags(spark, [tick(1, 0), tick(2, 200), tick(3, 300), tick(4, 400)]) == [True, False, True, False]


def test_each_key_field_separates(spark):
    rows = [tick(1, 0), tick(2, 1, exchange="F"), tick(3, 2, ticker="ETH-USDT"), tick(4, 3, price="2"),
            tick(5, 4, volume="2"), tick(6, 5, ts=T0 + timedelta(milliseconds=1))]
    assert flags(spark, rows) == [True] * 6


def test_landed_copies_count_once(spark):
    rows = [tick(1, 0), tick(1, 0), tick(2, 10)]
    assert flags(spark, rows) == [True, False]


def brute_force(rows, ttl_ms):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1:6], []).append(r)
    out = {}
    for items in by_key.values():
        seen, expiry = set(), None
        for r in sorted(items, key=lambda r: (int(r[6].timestamp() * 1000 // 1), r[0])):
            if r[0] in seen:
                continue
            seen.add(r[0])
            ms = (r[6] - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(milliseconds=1)
            new = expiry is None or ms >= expiry
            if new:
                expiry = ms + ttl_ms
            out[r[0]] = new
    return out


def test_matches_brute_force_across_arrow_batches(spark):
    rng = random.Random(7)
    rows, seq = [], 0
    for _ in range(400):
        key = (rng.choice("AB"), rng.choice(["X-USDT", "Y-USDT"]), str(rng.randint(1, 3)), "1", T0)
        for _ in range(rng.randint(1, 6)):
            seq += 1
            at = T0 + timedelta(milliseconds=rng.randint(0, 2_000_000))
            rows.append((seq, key[0], key[1], Decimal(key[2]), Decimal(key[3]), key[4], at))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    expected = brute_force(rows, 300_000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.seq: r.is_new for r in dedup_ttl(arrivals(spark, rows), 300).collect()}
        counts = {r.ttl_seconds: r for r in dedup_ttl_counts(arrivals(spark, rows), [1, 300, 86400]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == expected
    assert counts[300].new_rows == sum(expected.values())
    assert counts[300].arrivals == len(expected)
    assert counts[1].duplicates <= counts[300].duplicates <= counts[86400].duplicates
    assert counts[86400].new_rows >= counts[86400].distinct_keys


def test_distinct_ticks_keeps_first_arrival(spark):
    rows = [tick(1, 50), tick(2, 10), tick(3, 10, price="1.0"), tick(4, 5, price="2")]
    out = sorted(distinct_ticks(arrivals(spark, rows).drop("seq")).collect(), key=lambda r: r.price)
    assert [(r.price, r.ingested_at) for r in out] == [
        (Decimal("1"), (T0 + timedelta(seconds=10)).replace(tzinfo=None)),
        (Decimal("2"), (T0 + timedelta(seconds=5)).replace(tzinfo=None)),
    ]


def hot_key_rows(seed):
    """One key with many arrivals (dense runs, long gaps, equal milliseconds, copies) and a few cold keys."""
    rng = random.Random(seed)
    rows, seq, at = [], 0, 0
    hot = ("H", "HOT-USDT", "5", "1", T0)
    for _ in range(1500):
        at += rng.choice([0, 1, 7, 50_000, 120_000, 299_999, 300_000, 301_000, 900_000])
        seq += 1
        rows.append((seq, hot[0], hot[1], Decimal(hot[2]), Decimal(hot[3]), hot[4], T0 + timedelta(milliseconds=at)))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    for _ in range(300):
        seq += 1
        k = rng.choice(["A", "B", "C"])
        rows.append((seq, k, "X-USDT", Decimal("1"), Decimal("1"), T0,
                     T0 + timedelta(milliseconds=rng.randint(0, 3_000_000))))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,parts", [(1, 4), (2, 13), (3, 1)])
def test_hot_key_split_matches_brute_force(spark, seed, parts):
    from tickwright.operators.dedup import hot_keys

    rows = hot_key_rows(seed)
    expected = brute_force(rows, 300_000)
    df = arrivals(spark, rows)
    hot = hot_keys(df, 1.0, min_rows=1000)
    assert [r.exchange for r in hot.collect()] == ["H"]
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = {r.seq: r.is_new for r in dedup_ttl(df, 300, hot=hot).collect()}
        counts = {r.ttl_seconds: r for r in dedup_ttl_counts(df, [0, 1, 300, 86400], hot=hot).collect()}
        plain = {r.ttl_seconds: r for r in dedup_ttl_counts(df, [0, 1, 300, 86400]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == expected
    assert counts[300].new_rows == sum(expected.values())
    for ttl in (1, 300, 86400):
        assert counts[ttl].new_rows == sum(brute_force(rows, ttl * 1000).values())
    assert counts == plain


def test_a_negative_time_limit_is_refused(spark):
    with pytest.raises(ValueError, match="-1"):
        dedup_ttl(None, -1)
    with pytest.raises(ValueError, match="-1"):
        dedup_ttl_counts(None, [300, -1])


def test_a_key_after_the_last_copy_of_another_starts_anew():
    """A batch of rows may begin with a landed copy of the arrival that ended the batch before."""
    def rows(*tickers_and_seqs):
        return pd.DataFrame([(seq, "Q", ticker, "1", "1", 0, 0, 0) for ticker, seq in tickers_and_seqs], columns=fold.PASS)

    batches = [rows(("A", 1)), rows(("A", 1), ("B", 2))]
    assert pd.concat(fold.flag_new(1000)(iter(batches)))[["seq", "is_new"]].values.tolist() == [[1, True], [2, True]]

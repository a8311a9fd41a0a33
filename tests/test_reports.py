"""Report jobs checked against brute-force pandas versions of their definitions and their laws.

Inputs are the small test tables; the brute-force side starts from the
accepted arrivals (or decoded messages) collected to the test process.
"""

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import messages
from tickwright.operators import decode
from tickwright.plans import ingest_jobs, report_jobs, store_jobs
from tickwright.schema import TICKS_SCHEMA


@pytest.fixture(scope="module")
def small_dir(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="module")
def arrivals(spark, small_dir):
    """Accepted arrivals at storage precision, one row per seq, as pandas (times as epoch µs)."""
    df = ingest_jobs.conform_ticks(spark, small_dir).select(
        "seq", "exchange", "ticker", F.col("price").cast("string").alias("price"),
        F.col("volume").cast("string").alias("volume"), F.unix_micros("ts").alias("ts"),
        F.unix_micros("ingested_at").alias("at"),
    )
    return df.toPandas()


@pytest.fixture(scope="module")
def decoded(spark, small_dir):
    return ingest_jobs.decode_feeds(spark, small_dir).select(
        "seq", "exchange", "format", "accepted", F.unix_micros("ingested_at").alias("at")
    ).toPandas()


def test_feed_counters_add_up(spark, small_dir, arrivals, decoded):
    got = report_jobs.feed_counters(spark, small_dir).toPandas().set_index("exchange")
    per = decoded.groupby("exchange").size()
    assert (got["received"] + got["parse_failures"]).sort_index().tolist() == per.sort_index().tolist()
    assert got["received"].sort_index().tolist() == arrivals.groupby("exchange").size().sort_index().tolist()


def test_late_and_skewed_ticks(spark, small_dir, arrivals):
    lag = arrivals["at"] - arrivals["ts"]
    late = arrivals[lag > 600_000_000].copy()
    late["day"] = pd.to_datetime(late["at"], unit="us").dt.date
    want = late.groupby(["exchange", "day"]).size().sort_index()
    got = report_jobs.late_ticks_by_day(spark, small_dir).toPandas()
    got = got.set_index(["exchange", "arrival_date"])["late_ticks"].sort_index()
    assert got.tolist() == want.tolist()

    ahead = arrivals[arrivals["ts"] > arrivals["at"]]
    skew = report_jobs.clock_skew_ticks(spark, small_dir).toPandas().set_index("exchange").sort_index()
    want_skew = ahead.groupby("exchange").agg(n=("seq", "size"), mx=("ts", "max")).sort_index()
    assert skew["ticks"].tolist() == want_skew["n"].tolist()
    max_ahead = ahead.assign(d=(ahead["ts"] - ahead["at"]) / 1000.0).groupby("exchange")["d"].max().sort_index()
    assert np.allclose(skew["max_ahead_ms"].to_numpy(), max_ahead.to_numpy())


def brute_repeat_rule(arrivals, ttl_us):
    flags = {}
    key = ["exchange", "ticker", "price", "volume", "ts"]
    for _, g in arrivals.assign(ms=arrivals["at"] // 1000).sort_values(["ms", "seq"]).groupby(key, sort=False):
        expiry = None
        for seq, ms in zip(g["seq"], g["ms"]):
            new = expiry is None or ms >= expiry
            if new:
                expiry = ms + ttl_us // 1000
            flags[seq] = new
    return flags


def test_repeat_rule_reports(spark, small_dir, arrivals):
    flags = brute_repeat_rule(arrivals, 300_000_000)
    got = {r.seq: r.is_new for r in report_jobs.dedup_ttl(spark, small_dir).collect()}
    assert got == flags
    dups = arrivals.assign(new=arrivals["seq"].map(flags))
    rates = report_jobs.duplicate_rates_by_exchange(spark, small_dir).toPandas().set_index("exchange").sort_index()
    keys = dups.drop_duplicates(["exchange", "ticker", "price", "volume", "ts"]).groupby("exchange").size()
    assert rates["ttl_duplicates"].tolist() == (~dups["new"]).groupby(dups["exchange"]).sum().sort_index().tolist()
    assert rates["key_repeats"].tolist() == (dups.groupby("exchange").size() - keys).sort_index().tolist()
    assert (rates["ttl_duplicates"] <= rates["key_repeats"]).all()

    summary = report_jobs.ingest_summary(spark, small_dir).first()
    assert summary.received == len(arrivals)
    assert summary.duplicates == int((~dups["new"]).sum())
    assert summary.received == summary.written + summary.duplicates
    assert summary.inserted <= summary.written

    sweep = report_jobs.dedup_ttl_sweep(spark, small_dir).toPandas().sort_values("ttl_seconds")
    assert (sweep["arrivals"] == sweep["duplicates"] + sweep["new_rows"]).all()
    assert (sweep["new_rows"] >= sweep["distinct_keys"]).all()
    assert sweep["duplicates"].is_monotonic_increasing
    assert int(sweep.loc[sweep["ttl_seconds"] == 300, "duplicates"].iloc[0]) == summary.duplicates


def test_redelivery_buckets(spark, small_dir, arrivals):
    key = ["exchange", "ticker", "price", "volume", "ts"]
    ordered = arrivals.sort_values(["at", "seq"])
    first = ordered.groupby(key)["at"].transform("min")
    rank = ordered.groupby(key).cumcount()
    repeats = ordered[rank > 0].assign(d=((ordered["at"] - first) // 1000)[rank > 0])
    edges = [(1_000, "<1s"), (60_000, "1s-60s"), (300_000, "60s-300s"), (900_000, "300s-900s"), (3_600_000, "900s-1h")]

    def bucket(d):
        return next((label for bound, label in edges if d < bound), ">=1h")

    want = repeats.assign(b=repeats["d"].map(bucket)).groupby(["exchange", "b"]).agg(n=("d", "size"), mx=("d", "max"))
    got = report_jobs.redelivery_delays(spark, small_dir).toPandas().set_index(["exchange", "bucket"]).sort_index()
    assert got["repeats"].tolist() == want.sort_index()["n"].tolist()
    assert got["max_delay_ms"].tolist() == want.sort_index()["mx"].tolist()


def test_interval_reports_are_cumulative(spark, small_dir, decoded):
    report = report_jobs.metrics_report(spark, small_dir).toPandas().sort_values("report_at")
    for c in ["received", "written", "duplicates", "parse_failures"]:
        assert report[c].is_monotonic_increasing
    last = report.iloc[-1]
    assert last["received"] + last["parse_failures"] == len(decoded)
    assert (report["received"] == report["written"] + report["duplicates"]).all()
    gaps = pd.Series(report["report_at"]).diff().dropna().dt.total_seconds()
    assert (gaps == 3600).all()
    backlog = report_jobs.backlog_depth(spark, small_dir).toPandas().sort_values("interval_end")
    assert backlog["arrived"].tolist() == report["received"].tolist()
    assert (backlog["depth"] == backlog["arrived"] - backlog["consumed"]).all()


def test_hourly_volume_and_last_seen(spark, small_dir, decoded):
    hourly = report_jobs.feed_volume_by_hour(spark, small_dir).toPandas()
    assert hourly["messages"].sum() == len(decoded)
    assert (hourly["messages"] == hourly["accepted"] + hourly["rejected"]).all()
    seen = report_jobs.feed_last_seen(spark, small_dir).toPandas().set_index("name")
    last = pd.to_datetime(decoded.groupby("exchange")["at"].max(), unit="us")
    for name, row in seen.iterrows():
        if name in last.index:
            assert pd.Timestamp(row["last_message"]) == last[name]
        else:
            assert pd.isna(row["last_message"]) and row["silent"]


def test_approximate_queries_meet_their_bounds(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/stored_ticks.parquet").select(
        "exchange", "ticker", ((F.unix_micros("ingested_at") - F.unix_micros("ts")) / 1000.0).alias("lag"),
        F.to_date("ts").alias("d"),
    ).toPandas()
    approx = report_jobs.approx_lag_percentiles(spark, small_dir).toPandas().set_index("exchange")
    for ex, g in stored.groupby("exchange"):
        lags = np.sort(g["lag"].to_numpy())
        n = len(lags)
        assert approx.loc[ex, "ticks"] == n
        for p, col in [(0.5, "lag_p50_ms"), (0.9, "lag_p90_ms"), (0.99, "lag_p99_ms")]:
            lo, hi = max(1, math.floor((p - 0.01) * n)), min(n, math.ceil((p + 0.01) * n))
            assert approx.loc[ex, col] in set(lags[lo - 1:hi]), (ex, col)
    distinct = report_jobs.approx_distinct_instruments(spark, small_dir).toPandas()
    exact = stored.groupby(["d", "exchange"])["ticker"].nunique()
    for _, r in distinct.iterrows():
        e = exact[(r["ts_date"], r["exchange"])]
        assert abs(r["instruments_approx"] - e) <= (1 if e < 20 else 0.05 * e)


def test_heavy_instruments_are_exactly_the_heavy_ones(spark, small_dir):
    from tickwright.functions.symbols import canonical_symbol

    ok = ingest_jobs.decode_feeds(spark, small_dir).filter("accepted")
    counts = ok.groupBy(canonical_symbol(F.col("ticker")).alias("t")).count().toPandas().set_index("t")["count"]
    n = counts.sum()
    got = report_jobs.approx_heavy_instruments(spark, small_dir).toPandas().set_index("ticker")["messages_approx"]
    assert set(got.index) == set(counts[counts >= 0.01 * n].index)
    assert all(abs(got[t] - counts[t]) <= 0.002 * n for t in got.index)


QUOTES = ["USDT", "USDC", "BUSD", "TUSD", "USD", "EUR", "BTC", "ETH", "BNB"]


def canonical(symbol):
    s = symbol.strip().upper()
    if "-" in s:
        return s
    if "/" in s:
        return s.replace("/", "-")
    for q in QUOTES:
        if s.endswith(q) and len(s) > len(q):
            return s[: -len(q)] + "-" + q
    return s


def test_landing_and_replay(spark, small_dir, decoded):
    landed = store_jobs.land_feed_messages(spark, small_dir)
    assert landed.count() == landed.select("seq").distinct().count() == len(decoded)

    stored = spark.read.parquet(f"{small_dir}/stored_ticks.parquet").select(
        "exchange", "ticker", F.col("price").cast("string").alias("price"), F.col("volume").cast("string").alias("volume"),
        F.unix_micros("ts").alias("ts"), F.unix_micros("ingested_at").alias("at"),
    ).toPandas()
    feeds = spark.read.parquet(f"{small_dir}/feeds.parquet").toPandas()
    formats = feeds.groupby("name")["format"].agg(lambda f: f.iloc[0] if f.nunique() == 1 else None).dropna()
    rows = stored[stored["exchange"].isin(formats.index)].copy()
    fmt = rows["exchange"].map(formats)
    sent = np.where(fmt == "JsonSnake", rows["ticker"].str.replace("-", ""),
                    np.where(fmt == "Csv", rows["ticker"].str.replace("-", "/"), rows["ticker"]))
    rows["ticker"] = [canonical(s) for s in sent]
    rows["ts"] = np.where(fmt == "Csv", rows["ts"] // 1_000_000 * 1_000_000, rows["ts"] // 1000 * 1000)
    want = rows.groupby(["exchange", "ticker", "price", "volume", "ts"])["at"].min().sort_index()

    got = store_jobs.replay_exported_feed(spark, small_dir).select(
        "exchange", "ticker", F.col("price").cast("string").alias("price"), F.col("volume").cast("string").alias("volume"),
        F.unix_micros("ts").alias("ts"), F.unix_micros("ingested_at").alias("at"),
    ).toPandas().set_index(["exchange", "ticker", "price", "volume", "ts"])["at"].sort_index()
    assert got.index.tolist() == want.index.tolist()
    assert got.tolist() == want.tolist()


def test_backlog_counts_batches_before_the_first_interval(spark):
    from datetime import datetime

    from tickwright.operators import reports

    spine = reports.interval_spine(spark, 7_200_000_000, 10_000_000_000, 3600)
    events = spark.createDataFrame(
        [(datetime(1970, 1, 1, 0, 10), 5), (datetime(1970, 1, 1, 2, 30), 1), (datetime(1970, 1, 1, 9), 7)],
        "at timestamp, n long",
    )
    first_end = reports.first_interval_end_us(7_200_000_000, 3600)
    got = reports.cumulative_by_interval(spine, events, "at", ["n"], 3600, first_end).orderBy("end").collect()
    assert [(r.end.hour, r.n) for r in got] == [(3, 6)]


def test_ingest_summary_counts_landed_copies_once_and_moves_only_rejects_for_it(spark, tmp_path, monkeypatch):
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    tick, other, bad = "A/USD;1;1;1772409600", "B/USD;1;1;1772409600", "A/USD;none;1;1772409600"  # made up
    sent = [(tick, 1, 0), (tick, 1, 0), (tick, 2, 10), (tick, 3, 400), (other, 4, 0), (bad, 5, 0), (bad, 5, 0), (bad, 6, 1)]
    rows = [("Q", "Csv", payload, seq, t0 + timedelta(seconds=at)) for payload, seq, at in sent]
    messages(spark, rows).write.parquet(f"{tmp_path}/feed_messages.parquet")
    spark.createDataFrame([("Q", "here", "Csv")], "name string, location string, format string").write.parquet(f"{tmp_path}/feeds.parquet")
    spark.createDataFrame([], TICKS_SCHEMA).write.parquet(f"{tmp_path}/stored_ticks.parquet")
    moved, once_per_seq = [], decode.once_per_seq
    monkeypatch.setattr(decode, "once_per_seq", lambda df: moved.append(df.columns) or once_per_seq(df))
    got = report_jobs.ingest_summary(spark, str(tmp_path)).first().asDict()
    assert got == {"received": 4, "written": 3, "duplicates": 1, "parse_failures": 2, "inserted": 2}
    assert moved == [["seq"]]

import shutil
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import messages
from tickwright.operators.decode import decode_feeds
from tickwright.operators.export import export_feed
from tickwright.plans.ingest import ingest
from tickwright.plans.store_jobs import ticks_in_range
from tickwright.schema import TICKS_SCHEMA
from tickwright.session import fresh_dir
from tickwright.sources import tick_table

T0 = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)


def ticks(spark, rows):
    return spark.createDataFrame(
        [(e, t, Decimal(p), Decimal(v), ts, at) for e, t, p, v, ts, at in rows], TICKS_SCHEMA
    )


def table_rows(spark, path):
    return sorted(tick_table.read_tick_table(spark, path).drop("ts_date").collect())


def test_append_adds_only_missing_ticks(spark):
    """Stored keys are skipped and keep their arrival; of copies within a load the first arrival counts."""
    path = fresh_dir(spark, "t")
    hours = [T0 + timedelta(hours=h) for h in range(4)]
    stored = [("Q", "KLT-USD", "812", "0.5", hours[0], hours[1])]
    tick_table.write_tick_table(ticks(spark, stored), path)
    load = ticks(spark, [
        ("Q", "KLT-USD", "812.0", "0.50", hours[0], hours[0]),
        ("R", "KLT-USD", "812", "0.5", hours[0], hours[3]),
        ("R", "KLT-USD", "812", "0.5", hours[0], hours[2]),
        ("Q", "KLT-USD", "812", "0.5", T0 + timedelta(days=2), hours[3]),
    ])
    for _ in range(2):
        tick_table.append_ticks(spark, load, path)
        found = {(r.exchange, r.ts): r.ingested_at for r in table_rows(spark, path)}
        assert len(table_rows(spark, path)) == 3
        assert found == {
            (e, t.replace(tzinfo=None)): at.replace(tzinfo=None)
            for e, t, at in [("Q", hours[0], hours[1]), ("R", hours[0], hours[2]), ("Q", T0 + timedelta(days=2), hours[3])]
        }


def test_compaction_leaves_no_day_with_more_files(spark):
    path = fresh_dir(spark, "t")
    days = [T0, T0 + timedelta(days=1), T0 + timedelta(days=2)]
    tick_table.write_tick_table(ticks(spark, [("Q", f"A{i}", "1", "1", d, d) for d in days for i in range(3)]), path)
    for i in range(3):
        tick_table.append_ticks(spark, ticks(spark, [("Q", f"B{i}", "1", "1", days[0], days[0])]), path)

    def files():
        rows = tick_table.read_tick_table(spark, path).select("ts_date", F.input_file_name().alias("f")).distinct()
        return {d: sorted(r.f for r in rows.collect() if r.ts_date == d.date()) for d in days}

    before, rows = files(), table_rows(spark, path)
    tick_table.compact_tick_days(spark, path, [d.date() for d in days[:2]])
    after = files()
    assert table_rows(spark, path) == rows
    assert len(before[days[0]]) > 1 and len(after[days[0]]) == len(after[days[1]]) == 1
    assert after[days[2]] == before[days[2]]


def test_a_dominant_ticker_spreads_over_files_of_similar_size(spark, monkeypatch):
    path = fresh_dir(spark, "t")
    busy = [("Q", "HOT-USD", "1", "1", T0 + timedelta(seconds=20 * i), T0) for i in range(900)]
    quiet = [("Q", f"T{i}-USD", "1", "1", T0 + timedelta(minutes=i), T0) for i in range(100)]
    tick_table.write_tick_table(ticks(spark, busy + quiet), path)
    monkeypatch.setattr(tick_table, "ROWS_PER_FILE", 250)
    before = table_rows(spark, path)
    tick_table.compact_tick_days(spark, path)
    sizes = tick_table.read_tick_table(spark, path).groupBy(F.input_file_name().alias("file")).agg(
        F.count("*").alias("n"), F.count_if(F.col("ticker") == "HOT-USD").alias("hot")
    ).collect()
    assert table_rows(spark, path) == before
    assert len(sizes) == 4 and all(240 <= r.n <= 260 for r in sizes) and all(r.hot for r in sizes)


@pytest.mark.parametrize("next_write", ["append", "compact", "rewrite"])
def test_days_survive_a_crash_while_they_are_replaced(spark, monkeypatch, next_write):
    """The crash comes after a day folder was deleted and before the new one is in place."""
    path = fresh_dir(spark, "t")
    late, early = T0 + timedelta(hours=2), T0 + timedelta(hours=1)
    days = [T0, T0 + timedelta(days=1)]
    tick_table.write_tick_table(ticks(spark, [("Q", "KLT-USD", "1", "1", d, late) for d in days]), path)
    better = ticks(spark, [("Q", "KLT-USD", "1", "1", days[0], early)])

    def crash(spark, staged, path):
        shutil.rmtree(f"{path}/ts_date={days[0].date()}")
        raise RuntimeError("executor lost")

    with monkeypatch.context() as broken:
        broken.setattr(tick_table, "_put_days", crash)
        with pytest.raises(RuntimeError):
            tick_table.rewrite_arrivals(spark, path, better)
    expected = [(days[0], early), (days[1], late)]

    def found():
        return [(r.ts.replace(tzinfo=timezone.utc), r.ingested_at.replace(tzinfo=timezone.utc)) for r in table_rows(spark, path)]

    assert found() == expected
    if next_write == "append":
        new = ("Q", "KLT-USD", "1", "1", days[0] + timedelta(minutes=1), late)
        tick_table.append_ticks(spark, ticks(spark, [new]), path)
        expected.insert(1, (new[4], late))
    elif next_write == "compact":
        tick_table.compact_tick_days(spark, path)
    else:
        tick_table.rewrite_arrivals(spark, path, better)
    assert found() == expected
    assert spark.read.parquet(path).count() == len(expected)


def test_values_equal_after_rounding_collide(spark):
    raw = messages(spark, [
        ("A", "JsonSnake", '{"s":"X","p":"1.000000001","q":"1","T":1}'),
        ("A", "JsonSnake", '{"s":"X","p":"1.000000002","q":"1","T":1}'),
    ])
    assert ingest(raw).count() == 1


def test_empty_load_changes_nothing(spark):
    path = fresh_dir(spark, "t")
    tick_table.write_tick_table(ticks(spark, [("A", "X", "1", "1", T0, T0)]), path)
    assert tick_table.append_ticks(spark, ticks(spark, []), path) == 0
    assert len(table_rows(spark, path)) == 1


def test_day_boundaries(spark):
    path = fresh_dir(spark, "t")
    last = datetime(2026, 3, 2, 23, 59, 59, 999999, tzinfo=timezone.utc)
    first = datetime(2026, 3, 3, tzinfo=timezone.utc)
    tick_table.write_tick_table(ticks(spark, [("A", "X", "1", "1", last, last), ("A", "X", "1", "1", first, first)]), path)
    got = sorted((r.ts_date.isoformat()) for r in tick_table.read_tick_table(spark, path).collect())
    assert got == ["2026-03-02", "2026-03-03"]


def test_range_read_prunes_days(spark):
    path = fresh_dir(spark, "t")
    rows = [("A", "X", "1", "1", T0 + timedelta(days=d), T0) for d in range(5)]
    tick_table.write_tick_table(ticks(spark, rows), path)
    start = int((T0 + timedelta(days=1)).timestamp()) * 1_000_000
    end = int((T0 + timedelta(days=3)).timestamp()) * 1_000_000
    df = ticks_in_range(tick_table.read_tick_table(spark, path), "X", start, end)
    assert df.count() == 2
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ts_date" in plan and "PushedFilters" in plan


def test_compaction_keeps_rows(spark):
    path = fresh_dir(spark, "t")
    rows = [("A", f"T{i}", "1", "1", T0 + timedelta(hours=i), T0) for i in range(30)]
    for chunk in range(3):
        tick_table.write_tick_table(ticks(spark, rows[chunk * 10:(chunk + 1) * 10]), path, mode="append")
    before = table_rows(spark, path)
    tick_table.compact_tick_days(spark, path)
    assert table_rows(spark, path) == before


def test_export_then_decode_round_trips(spark):
    stored = ticks(spark, [
        ("A", "BTC-USDT", "64250.5", "1.2", datetime(2026, 3, 2, 1, 2, 3, 456789, tzinfo=timezone.utc), T0),
        ("A", "DO-TUSD", "0.00000001", "0", datetime(2026, 3, 2, 1, 2, 3, tzinfo=timezone.utc), T0),
    ])
    for fmt, unit in [("JsonSnake", "millisecond"), ("JsonNested", "millisecond"), ("Csv", "second")]:
        exported = export_feed(stored, fmt).select(
            F.lit(1).cast("long").alias("seq"), "exchange", F.lit(fmt).alias("format"), "payload",
            F.lit(T0).cast("timestamp").alias("ingested_at"),
        )
        back = ingest(exported).select("ticker", "price", "volume", "ts").collect()
        want = stored.select("ticker", "price", "volume", F.date_trunc(unit, "ts").alias("ts")).collect()
        assert sorted(back) == sorted(want), fmt
        assert decode_feeds(exported).filter(~F.col("accepted")).count() == 0

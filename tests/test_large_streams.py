"""What keeps jobs fast on long archives: few files of even size, all cores busy, code that the JVM compiles."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq

from conftest import messages
from tickwright.operators.dedup import distinct_ticks
from tickwright.operators.stats import latest_ticks, newest_ticks
from tickwright.plans import stream_jobs
from tickwright.plans.tables import Inputs
from tickwright.schema import TICKS_SCHEMA
from tickwright.session import fresh_dir
from tickwright.sources import tick_table
from tickwright.streaming import sinks
from tickwright.streaming.price_alerts import WATCHED, find_moves

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_instruments_are_watched_in_several_tasks(spark):
    tick = ("AB-USD", 1, 1, "Q", Decimal(1), False)  # made up
    assert find_moves(spark.createDataFrame([tick], WATCHED), Fraction(1), 1).rdd.getNumPartitions() > 1


def test_generated_code_stays_small_enough_to_be_compiled(spark, tmp_path):
    Inputs(spark, str(tmp_path))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_the_metrics_report_reads_its_messages_once(spark, tmp_path, monkeypatch):
    sent = [("Q", "Csv", f"AB-USD;1;1;{i}", i, T0 + timedelta(minutes=i)) for i in (0, 1, 90)]  # made up
    messages(spark, [*sent, ("Q", "Csv", "cut off", 3, T0)]).write.parquet(f"{tmp_path}/feed_messages.parquet")
    spark.createDataFrame([("Q", "q.invalid", "Csv")], "name string, location string, format string").write.parquet(f"{tmp_path}/feeds.parquet")
    streams, run_to_end = [], sinks.run_to_end
    monkeypatch.setattr(sinks, "run_to_end", lambda query: (streams.append(query), run_to_end(query)))
    report = stream_jobs.metrics_report_stream(spark, str(tmp_path)).orderBy("report_at").drop("report_at").collect()
    assert [tuple(r) for r in report] == [(2, 2, 0, 1), (3, 3, 0, 1)]
    assert len(streams) == 1


def trade(second, arrived, price=1, exchange="Q", ticker="AB-USD"):
    """A made-up tick."""
    return exchange, ticker, Decimal(price), Decimal(1), T0 + timedelta(seconds=second), T0 + timedelta(seconds=arrived)


def test_messages_in_order_are_not_joined_with_those_of_their_day(spark, monkeypatch):
    path, joins = fresh_dir(spark, "seen"), []
    frame = type(spark.range(1))
    join = frame.join
    monkeypatch.setattr(frame, "join", lambda *args, **kwargs: (joins.append(1), join(*args, **kwargs))[1])

    def append(batch_id, seconds):
        rows = spark.createDataFrame([(s, T0 + timedelta(seconds=s)) for s in seconds], "seq long, ingested_at timestamp")
        return sorted(r.seq for r in sinks.append_once_by_seq(spark, rows, path, batch_id).collect())

    assert append(0, [1, 2, 2, 5]) == [1, 2, 5]
    assert append(1, [6, 7]) == [6, 7] and not joins
    assert append(2, [3, 5, 6, 8]) == [3, 8]  # late ones, and copies of what two batches wrote
    assert append(2, [3, 5, 6, 8]) == [3, 8]
    assert sorted(r.seq for r in spark.read.parquet(path).collect()) == [1, 2, 3, 5, 6, 7, 8]


def test_newest_ticks_are_the_latest_of_distinct_ones(spark):
    arrivals = spark.createDataFrame(
        [trade(5, 90), trade(5, 80), trade(5, 70, price=2), trade(4, 10), trade(5, 60, exchange="R"), trade(-9, 1, ticker="C-D")],
        TICKS_SCHEMA,
    )
    newest = newest_ticks(arrivals)
    assert sorted(newest.collect()) == sorted(latest_ticks(distinct_ticks(arrivals), 1).drop("rank").collect())
    assert newest.filter("ticker = 'AB-USD'").first().ingested_at == (T0 + timedelta(seconds=80)).replace(tzinfo=None)


def test_an_append_is_compared_with_the_seconds_it_touches(spark):
    path = fresh_dir(spark, "ticks")
    tick_table.write_tick_table(spark.createDataFrame([trade(s, s) for s in range(100)], TICKS_SCHEMA), path)
    load = spark.createDataFrame([trade(7, 200), trade(60, 200, price=3)], TICKS_SCHEMA)
    beside = tick_table.stored_beside(spark, path, load, tick_table.load_days(load))
    assert sorted((r.ts - T0.replace(tzinfo=None)).seconds for r in beside.collect()) == [7, 60]

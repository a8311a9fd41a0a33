"""Streaming jobs end with the same rows as their batch counterparts."""

import pytest

from tickwright.plans import ingest_jobs, report_jobs, store_jobs, stream_jobs


@pytest.fixture(scope="module")
def small_dir(tables_root):
    return f"{tables_root}/sf0.001"


def rows(df):
    return sorted(df.collect())


def test_stream_ingest_equals_batch_append(spark, small_dir):
    assert rows(stream_jobs.ingest_stream(spark, small_dir)) == rows(store_jobs.append_ticks(spark, small_dir))


def test_restarted_stream_equals_batch_append(spark, small_dir):
    assert rows(stream_jobs.ingest_stream_restart(spark, small_dir)) == rows(store_jobs.append_ticks(spark, small_dir))


def test_decode_and_quarantine_streams_equal_batch(spark, small_dir):
    assert rows(stream_jobs.decode_stream(spark, small_dir)) == rows(ingest_jobs.decode_feeds(spark, small_dir))
    assert rows(stream_jobs.quarantine_stream(spark, small_dir)) == rows(ingest_jobs.quarantine_rejects(spark, small_dir))


def test_counter_and_gap_streams_equal_batch(spark, small_dir):
    assert rows(stream_jobs.feed_counters_stream(spark, small_dir)) == rows(report_jobs.feed_counters(spark, small_dir))
    assert rows(stream_jobs.feed_gaps_stream(spark, small_dir)) == rows(report_jobs.feed_gaps(spark, small_dir))


def test_repeat_rule_stream_equals_batch(spark, small_dir):
    batch = report_jobs.dedup_ttl(spark, small_dir).filter("is_new").drop("is_new")
    assert rows(stream_jobs.dedup_stream(spark, small_dir)) == rows(batch)
    assert rows(stream_jobs.metrics_report_stream(spark, small_dir)) == rows(report_jobs.metrics_report(spark, small_dir))


def test_latest_tick_stream_equals_latest_of_appended_table(spark, small_dir):
    from tickwright.operators.stats import latest_ticks

    table = store_jobs.append_ticks(spark, small_dir)
    expected = latest_ticks(table, 1).drop("rank")
    assert rows(stream_jobs.latest_tick_per_instrument_stream(spark, small_dir)) == rows(expected)


def test_stream_batch_log_adds_up(spark, small_dir):
    log = stream_jobs.stream_metrics(spark, small_dir).collect()
    assert len(log) >= 2
    assert all(r.received == r.written + r.duplicates and r.inserted <= r.written for r in log)


def test_jobs_on_a_feed_without_rejects_or_messages(spark, tmp_path, tables_root):
    source = f"{tables_root}/sf0.001"
    for name in ("feeds", "stored_ticks", "batch_log"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{source}/feed_messages.parquet").limit(0).write.parquet(f"{tmp_path}/feed_messages.parquet")
    for job in (
        ingest_jobs.quarantine_rejects, report_jobs.metrics_report, report_jobs.backlog_depth, store_jobs.land_feed_messages
    ):
        assert job(spark, str(tmp_path)).count() == 0
    assert stream_jobs.feed_gaps_stream(spark, source, idle_seconds=0).count() == 0

"""Streaming jobs: the landed messages are read as a file stream, several files per trigger.

Each job lands the messages of ``tables_dir`` into a landing folder (files
of about equally many rows, in arrival order), runs its streaming query with an
``availableNow`` trigger until the folder is drained, and returns the final
content of its sink.  Sinks are idempotent per micro-batch, so a retried or
restarted batch leaves the same result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickwright.operators import decode, reports, stats
from tickwright.operators.clean import clean_ticks, rejected
from tickwright.operators.decode import parse_messages
from tickwright.plans.tables import Inputs
from tickwright.schema import DECODED_SCHEMA, DEFAULT_TTL_SECONDS, KEY, MESSAGES_SCHEMA, TICK_COLUMNS, TICKS_SCHEMA
from tickwright.session import fresh_dir
from tickwright.sources import tick_table
from tickwright.sources.feeds import read_messages_stream, require_known_formats
from tickwright.sources.landing import write_landing_files
from tickwright.streaming import sinks
from tickwright.streaming.ingest import IngestRules, IngestTargets, decode_arrivals, start_ingest_stream
from tickwright.streaming.recent import new_arrivals

# Files read per micro-batch: several batches even on small inputs.
FILES_PER_TRIGGER = 3


def _landed_stream(spark: SparkSession, t: Inputs) -> DataFrame:
    landing = fresh_dir(spark, "landing")
    write_landing_files(t.messages, landing)
    return read_messages_stream(spark, landing, FILES_PER_TRIGGER)


def _run(writer, name: str) -> None:
    query = writer.queryName(f"{name}_{uuid.uuid4().hex[:8]}").trigger(availableNow=True).start()
    sinks.run_to_end(query)


def _ingest_targets(spark: SparkSession, t: Inputs) -> IngestTargets:
    table = fresh_dir(spark, "ticks")
    tick_table.write_tick_table(t.stored, table)
    return IngestTargets(
        table=table,
        recent=fresh_dir(spark, "recent"),
        quarantine=fresh_dir(spark, "quarantine"),
        batch_log=fresh_dir(spark, "batch-log"),
        checkpoint=fresh_dir(spark, "checkpoint"),
    )


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-ingest the landed messages into a table that starts as the stored ticks."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    targets = _ingest_targets(spark, t)
    sinks.run_to_end(start_ingest_stream(spark, _landed_stream(spark, t), targets, run_id="stream"))
    return tick_table.read_tick_table(spark, targets.table).select(*TICK_COLUMNS)


def ingest_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the stream ingest after its first committed batch, restart it on the same
    checkpoint and tables, and return the final table."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    targets = _ingest_targets(spark, t)
    stream = _landed_stream(spark, t)
    first = start_ingest_stream(spark, stream, targets, run_id="first", processing_time="0 seconds")
    try:
        sinks.wait_for_batches(first, 1)
    finally:
        first.stop()
    sinks.run_to_end(start_ingest_stream(spark, stream, targets, run_id="second"))
    return tick_table.read_tick_table(spark, targets.table).select(*TICK_COLUMNS)


def stream_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch table a stream ingest keeps: one counter row per micro-batch."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    targets = _ingest_targets(spark, t)
    sinks.run_to_end(start_ingest_stream(spark, _landed_stream(spark, t), targets, run_id="stream"))
    return spark.read.parquet(targets.batch_log)


def decode_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the landed messages continuously; one output row per seq across batches."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    out = fresh_dir(spark, "decoded")

    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = decode.decoded_view(parse_messages(df))
        sinks.append_once_by_seq(spark, decoded, out, batch_id).unpersist()

    _run(_landed_stream(spark, t).writeStream.option("checkpointLocation", fresh_dir(spark, "checkpoint"))
         .foreachBatch(batch), "decode")
    return sinks.read_back(spark, out, DECODED_SCHEMA)


def quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejected messages to the quarantine per micro-batch; each seq once."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    out = fresh_dir(spark, "quarantine")

    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.append_once_by_seq(spark, rejected(parse_messages(df)), out, batch_id).unpersist()

    _run(_landed_stream(spark, t).writeStream.option("checkpointLocation", fresh_dir(spark, "checkpoint"))
         .foreachBatch(batch), "quarantine")
    return sinks.read_back(spark, out, StructType([*MESSAGES_SCHEMA.fields, StructField("reject_reason", StringType())]))


def feed_counters_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running received / parse-failure counters per exchange.

    Each batch records its increments (messages not seen in an earlier batch)
    under its own batch id; the counters are the running sums, so they only
    grow and a retried batch replaces its own increments.
    """
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    seen, increments = fresh_dir(spark, "seen"), fresh_dir(spark, "counter-increments")

    def batch(df: DataFrame, batch_id: int) -> None:
        status = parse_messages(df).select("seq", "exchange", "ingested_at", F.col("reject_reason").isNull().alias("ok"))
        fresh = sinks.append_once_by_seq(spark, status, seen, batch_id)
        delta = fresh.groupBy("exchange").agg(
            F.count_if("ok").alias("received"), F.count_if(~F.col("ok")).alias("parse_failures")
        )
        sinks.overwrite_batch(delta, increments, batch_id)
        fresh.unpersist()

    _run(_landed_stream(spark, t).writeStream.option("checkpointLocation", fresh_dir(spark, "checkpoint"))
         .foreachBatch(batch), "counters")
    counted = sinks.read_back(spark, increments, "exchange string, received long, parse_failures long")
    return counted.groupBy("exchange").agg(
        F.sum("received").cast("bigint").alias("received"), F.sum("parse_failures").cast("bigint").alias("parse_failures")
    )


NEW_ARRIVALS = StructType([StructField("seq", LongType()), *TICKS_SCHEMA.fields])


def dedup_stream(spark: SparkSession, tables_dir: str, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Arrivals the repeat rule marks new, computed on the message stream."""
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    out, recent = fresh_dir(spark, "new-arrivals"), fresh_dir(spark, "recent")

    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.overwrite_batch(new_arrivals(spark, df, recent, batch_id, ttl_seconds), out, batch_id)

    _run(clean_ticks(parse_messages(_landed_stream(spark, t))).writeStream
         .option("checkpointLocation", fresh_dir(spark, "checkpoint")).foreachBatch(batch), "dedup")
    return sinks.read_back(spark, out, NEW_ARRIVALS)


def metrics_report_stream(spark: SparkSession, tables_dir: str, every_seconds: int = 3600) -> DataFrame:
    """Cumulative counters at each interval end.

    Each batch is decoded once, for its counter increments and for the repeat rule.
    """
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    names = ("seen", "interval-increments", "new-arrivals", "recent")
    seen, increments, new_rows, recent = (fresh_dir(spark, name) for name in names)

    def batch(df: DataFrame, batch_id: int) -> None:
        arrivals = df.checkpoint()
        status = arrivals.select("seq", "exchange", "ingested_at", F.col("reject_reason").isNull().alias("ok"))
        fresh = sinks.append_once_by_seq(spark, status, seen, batch_id)
        delta = fresh.select(
            "ingested_at", F.col("ok").cast("long").alias("received"), (~F.col("ok")).cast("long").alias("parse_failures")
        )
        sinks.overwrite_batch(delta, increments, batch_id)
        ticks = arrivals.filter("reject_reason is null")
        sinks.overwrite_batch(new_arrivals(spark, ticks, recent, batch_id, DEFAULT_TTL_SECONDS), new_rows, batch_id)

    decoded = decode_arrivals(_landed_stream(spark, t), IngestRules()).drop("payload")
    _run(decoded.writeStream.option("checkpointLocation", fresh_dir(spark, "checkpoint")).foreachBatch(batch), "metrics")
    news = sinks.read_back(spark, new_rows, NEW_ARRIVALS)

    counted = sinks.read_back(spark, increments, "ingested_at timestamp, received long, parse_failures long")
    first_us, last_us = counted.agg(F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))).first()
    if first_us is None:
        columns = "report_at timestamp, received long, written long, duplicates long, parse_failures long"
        return spark.createDataFrame([], columns)
    spine = reports.interval_spine(spark, first_us, last_us, every_seconds)
    events = counted.select("ingested_at", "received", "parse_failures", F.lit(0).cast("long").alias("new_rows")).unionByName(
        news.select(
            "ingested_at", F.lit(0).cast("long").alias("received"), F.lit(0).cast("long").alias("parse_failures"),
            F.lit(1).cast("long").alias("new_rows"),
        )
    )
    running = reports.cumulative_by_interval(spine, events, "ingested_at", ["received", "parse_failures", "new_rows"], every_seconds)
    return running.select(
        F.col("end").alias("report_at"), "received", F.col("new_rows").alias("written"),
        (F.col("received") - F.col("new_rows")).alias("duplicates"), "parse_failures",
    )


def feed_gaps_stream(spark: SparkSession, tables_dir: str, idle_seconds: int = 1800) -> DataFrame:
    """Feed silences from the message stream.

    Each batch keeps only the first and last arrival per exchange and
    ``idle``-wide bucket; merging those partials in any order gives the same
    buckets, so messages that arrive out of order still split a gap.
    """
    t = Inputs(spark, tables_dir)
    if idle_seconds <= 0:
        return reports.feed_gaps(t.messages.limit(0), 0, idle_seconds)
    parts = fresh_dir(spark, "gap-buckets")
    idle_us = idle_seconds * 1_000_000

    def batch(df: DataFrame, batch_id: int) -> None:
        buckets = df.groupBy("exchange", F.floor(F.unix_micros("ingested_at") / F.lit(idle_us)).alias("_b")).agg(
            F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
        )
        sinks.overwrite_batch(buckets, parts, batch_id)

    _run(_landed_stream(spark, t).writeStream.option("checkpointLocation", fresh_dir(spark, "checkpoint"))
         .foreachBatch(batch), "gaps")
    merged = sinks.read_back(spark, parts, "exchange string, first_at timestamp, last_at timestamp")
    as_of_us = merged.agg(F.max(F.unix_micros("last_at"))).first()[0]
    edges = merged.select("exchange", F.col("first_at").alias("ingested_at")).unionByName(
        merged.select("exchange", F.col("last_at").alias("ingested_at"))
    )
    return reports.feed_gaps(edges, as_of_us, idle_seconds)


def latest_tick_per_instrument_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest tick per ticker, starting from the stored ticks and updated per micro-batch.

    Each batch keeps only its best candidate per ticker; the answer is the
    best of the stored table's per-ticker best and all batch candidates.  A
    key stored already keeps its stored arrival time.
    """
    t = Inputs(spark, tables_dir)
    require_known_formats(t.feeds, t.messages)
    candidates = fresh_dir(spark, "latest-candidates")

    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.overwrite_batch(stats.newest_ticks(clean_ticks(parse_messages(df), keep=())), candidates, batch_id)

    _run(_landed_stream(spark, t).writeStream.option("checkpointLocation", fresh_dir(spark, "checkpoint"))
         .foreachBatch(batch), "latest")
    stored_best = stats.latest_ticks(t.stored, 1).drop("rank").withColumn("_stored", F.lit(0))
    streamed = sinks.read_back(spark, candidates, t.stored.select(*KEY, "ingested_at").schema).withColumn("_stored", F.lit(1))
    pool = stored_best.unionByName(streamed).groupBy(*KEY).agg(
        F.min(F.struct("_stored", "ingested_at")).alias("_pick")
    ).select(*KEY, F.col("_pick.ingested_at").alias("ingested_at"))
    return stats.latest_ticks(pool, 1).select("ticker", "exchange", "price", "volume", "ts", "ingested_at")

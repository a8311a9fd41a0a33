"""Micro-batch sinks that stay correct when a batch is retried or a copy arrives later.

Every write replaces the output of its own ``batch_id`` (dynamic partition
overwrite), so a retried batch never doubles rows.  Messages are identified
by ``seq``; copies of a message share their arrival time, so only what was
written with an arrival time within the batch's own span is compared with it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tickwright.functions.times import utc_date
from tickwright.session import work_root
from tickwright.sources.tick_table import read_if_exists


def overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the ``batch_id`` partition(s) of the table at ``path`` with ``df``."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def read_back(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A written table with its declared schema; empty if no batch had rows to write."""
    empty = spark.createDataFrame([], schema)
    table = read_if_exists(spark, path, empty.schema)
    return empty if table is None else table.select(*empty.columns)


def append_once_by_seq(
    spark: SparkSession, df: DataFrame, path: str, batch_id: int, key: Sequence[str] = ("seq",)
) -> DataFrame:
    """Write the rows of ``df`` whose seq no earlier batch wrote; one row per seq.

    Where several sources number their messages each for itself, ``key`` names the
    columns that identify a message.  The table is partitioned by ``arrival_date`` and ``batch_id``.  Returns
    the rows written, checkpointed under the session's checkpoint folder.
    """
    work_root(spark)
    # Computed once, for its span of time and again for its rows.
    rows = df.dropDuplicates(list(key)).withColumn("arrival_date", utc_date(F.col("ingested_at"))).checkpoint()
    earlier = read_if_exists(spark, path, _with_batch(rows.schema))
    first_us, last_us = rows.agg(F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))).first()
    if earlier is not None and first_us is not None:
        first, last = (F.timestamp_micros(F.lit(us)) for us in (first_us, last_us))
        within = F.col("arrival_date").between(utc_date(first), utc_date(last)) & F.col("ingested_at").between(first, last)
        seen = earlier.filter(within & (F.col("batch_id") != batch_id)).select("arrival_date", *key)
        # Messages that come in the order of their arrival meet none.
        if not seen.isEmpty():
            # Cut the lineage before writing: the rows were chosen by reading this
            # same table, which the write below changes.
            rows = rows.join(seen, ["arrival_date", *key], "left_anti").checkpoint()
    overwrite_batch(rows, path, batch_id, ("arrival_date",))
    return rows


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch_id", LongType())])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop, however long that takes."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def wait_for_batches(query: StreamingQuery, batches: int) -> None:
    """Block until ``batches`` micro-batches have completed (or the query ended)."""
    while True:
        done = [p for p in query.recentProgress if p.get("batchId") is not None]
        if len(done) >= batches or not query.isActive:
            return
        time.sleep(0.2)


BatchFn = Callable[[DataFrame, int], None]

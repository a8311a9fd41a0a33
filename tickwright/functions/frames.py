"""Helpers for joins with small, bounded sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is joined
    by an ordinary shuffle join instead.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the session has cores.

    A small table stored as one Parquet row group is read by one task, which
    would leave the (CPU-bound) decoding on one core.  Large inputs already
    have many splits and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)

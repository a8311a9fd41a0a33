"""tickwright: ingest and query exchange trade ticks with Spark.

Landed feed messages in three wire formats are decoded into one exact-decimal
UTC tick schema, bad messages are quarantined, symbols are canonicalised,
repeats are removed and the result is appended idempotently to a
day-partitioned tick table.  Every step is a DataFrame -> DataFrame function,
so the same code runs over an archive (batch) and over a stream.
"""

from tickwright.schema import KEY, TICK_COLUMNS

__all__ = ["KEY", "TICK_COLUMNS"]

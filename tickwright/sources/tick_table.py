"""The day-partitioned tick table on Parquet: layout, idempotent append, compaction.

Layout: one folder per UTC day of ``ts`` (``ts_date=YYYY-MM-DD``); within a
day, files hold rows ordered by ticker then ts, so Parquet min/max
statistics prune reads by instrument and time.

Plain Parquet has no unique key and no MERGE, so the append is an anti-join
on the tick key against the days the load touches.  A duplicate of a stored
tick always falls on the same day (ts is part of the key), so only those day
folders are read.  Rerunning an append after a failure adds exactly the rows
still missing.  The table needs a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickwright.functions.frames import broadcast_if_small
from tickwright.functions.times import utc_date, utc_floor
from tickwright.operators.dedup import distinct_ticks
from tickwright.schema import KEY, TICK_COLUMNS, TICK_TABLE_SCHEMA
from tickwright.session import fresh_dir, work_root

# Rows per output file when the layout is rewritten (about 64 MB of ticks).
ROWS_PER_FILE = 1_000_000

# Seconds of trading, at most, by which stored rows are picked out before a join.
MOST_SECONDS = 1_000_000

# Who added a row: a stream and its micro-batch, or null.  Only the streams' own rows carry it.
ADDED_BY = StructField("added_by", StringType())
MARKED_SCHEMA = StructType([*TICK_TABLE_SCHEMA.fields[:-1], ADDED_BY, TICK_TABLE_SCHEMA.fields[-1]])

# Names the staging folder of days being replaced; table readers skip names that start with "_".
SWAP_NOTE = "_swap"


def with_ts_date(ticks: DataFrame) -> DataFrame:
    marks = [c for c in ticks.columns if c == ADDED_BY.name]
    return ticks.select(*TICK_COLUMNS, *marks, utc_date(F.col("ts")).alias("ts_date"))


def _clustered(df: DataFrame, files: int | None = None) -> DataFrame:
    """Range-partition on (ts_date, ticker, ts) and sort each partition the same way."""
    ordered = ["ts_date", "ticker", "ts"]
    parted = df.repartitionByRange(files, *ordered) if files else df.repartitionByRange(*ordered)
    return parted.sortWithinPartitions(*ordered)


def write_tick_table(ticks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``ticks`` as a new day-partitioned table at ``path``."""
    _clustered(with_ts_date(ticks)).write.mode(mode).partitionBy("ts_date").parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType, kind: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def read_tick_table(spark: SparkSession, path: str, schema: StructType = TICK_TABLE_SCHEMA) -> DataFrame:
    """Read the table with its declared schema (``ts_date`` is the partition column).

    Days whose replacement was interrupted come from their staging folder.  Any table
    by UTC day whose days are replaced by ``swap_days`` can be read with its ``schema``.
    """
    table = spark.read.schema(schema).parquet(path)
    staged = _open_swap(spark, path)
    if not staged:
        return table
    replaced = spark.read.schema(schema).parquet(staged)
    days = [r[0] for r in replaced.select("ts_date").distinct().collect()]
    return table.filter(~F.col("ts_date").isin(days)).unionByName(replaced)


def load_days(load: DataFrame) -> list[date]:
    """The UTC days a load touches (at most one value per calendar day)."""
    return [r[0] for r in load.select(utc_date(F.col("ts")).alias("d")).distinct().collect()]


def stored_on_days(
    spark: SparkSession, path: str, days: Sequence[date], schema: StructType = TICK_TABLE_SCHEMA
) -> DataFrame:
    """Stored rows of the given days only: the filter prunes day folders."""
    table = read_tick_table(spark, path, schema)
    if not days:
        return table.limit(0)
    return table.filter(F.col("ts_date").isin(list(days)))


def stored_beside(
    spark: SparkSession, path: str, load: DataFrame, days: Sequence[date], schema: StructType = TICK_TABLE_SCHEMA
) -> DataFrame:
    """Stored rows of the seconds in which ``load``, which touches ``days``, has a tick; no other row can have an equal key.

    A few late ticks touch whole days, so this leaves out most rows before they are shuffled.
    """
    second = F.unix_seconds("ts").alias("_second")
    seconds = broadcast_if_small(load.select(second).distinct(), MOST_SECONDS)
    stored = stored_on_days(spark, path, days, schema)
    return stored.select("*", second).join(seconds, "_second", "left_semi").drop("_second")


def new_ticks(load: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``load`` whose key is not in ``stored``; decimals compare by value."""
    return load.join(stored.select(*KEY), on=KEY, how="left_anti").select(*TICK_COLUMNS)


def append_ticks(spark: SparkSession, load: DataFrame, path: str) -> int:
    """Idempotently append ``load`` to the table at ``path``; returns the number of day folders touched.

    Within the load the earliest ``ingested_at`` of a key survives; a stored
    row keeps its own.  Only day folders present in the load are read or
    written; an empty load writes nothing.
    """
    work_root(spark)
    finish_swap(spark, path)
    unique = distinct_ticks(load).checkpoint()  # read for its days and again for its rows
    days = load_days(unique)
    if not days:
        return 0
    write_new_rows(new_ticks(unique, stored_on_days(spark, path, days)), path)
    return len(days)


def write_new_rows(fresh: DataFrame, path: str) -> None:
    """Append rows already known to be absent from the table into their day folders."""
    _clustered(with_ts_date(fresh)).write.mode("append").partitionBy("ts_date").parquet(path)


def _note_swap(spark: SparkSession, path: str, staged: str) -> None:
    note = spark.createDataFrame([(staged,)], "staged string").coalesce(1)
    note.write.mode("overwrite").text(f"{path}/{SWAP_NOTE}")


def _open_swap(spark: SparkSession, path: str) -> str | None:
    """The staging folder of a swap that began and has not ended."""
    note = read_if_exists(spark, f"{path}/{SWAP_NOTE}", StructType([StructField("value", StringType())]), "text")
    return next((r.value for r in note.collect() if r.value), None) if note is not None else None


def _in_files(rows: DataFrame) -> tuple[DataFrame, int]:
    """Number the files of all days in ``_file``, each with about as many rows as others of its day, and count them.

    Rows are counted by instrument and minute, and files are cut along these counts in
    order.  So an instrument with most of a day's rows spreads over several files, and
    each file still holds a narrow range of instruments and times.
    """
    per_day = sorted((r[0], -(-r[1] // ROWS_PER_FILE)) for r in rows.groupBy("ts_date").count().collect())
    if not per_day:
        return rows, 0
    ends = list(accumulate(n for _, n in per_day))
    numbers = [F.lit(x) for (day, n), end in zip(per_day, ends, strict=True) for x in (day, end - n)]
    first = F.element_at(F.create_map(*numbers), F.col("ts_date"))
    if ends[-1] == len(per_day):
        return rows.withColumn("_file", first), ends[-1]
    slots = rows.withColumn("_minute", utc_floor(F.col("ts" if "ts" in rows.columns else "start"), 60))
    counts = slots.groupBy("ts_date", "ticker", "_minute").count()
    day = Window.partitionBy("ts_date")
    before = F.sum("count").over(day.orderBy("ticker", "_minute")) - F.col("count")
    total = F.sum("count").over(day)
    cut = first + F.floor(before * F.ceil(total / ROWS_PER_FILE) / total).cast("int")
    files = counts.select("ts_date", "ticker", "_minute", cut.alias("_file"))
    return slots.join(files, ["ts_date", "ticker", "_minute"]).drop("_minute"), ends[-1]


def _put_days(spark: SparkSession, staged: str, path: str) -> list[date]:
    """Lay out the days staged at ``staged`` and put them in place of those at ``path``.

    Each day gets as many files as its own rows need.
    """
    rows = spark.read.parquet(staged)
    numbered, files = _in_files(rows)
    if not files:
        return []
    order = ["ts_date", "ticker", "ts" if "ts" in rows.columns else "start"]
    (
        numbered.repartitionById(files, "_file").sortWithinPartitions(*order).drop("_file")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ts_date").parquet(path)
    )
    return [r[0] for r in rows.select("ts_date").distinct().collect()]


def swap_days(spark: SparkSession, days: DataFrame, path: str) -> list[date]:
    """Replace whole day folders by the rows of ``days``, which may be read from the same table.

    ``days`` has a ticker, a time (ts or start) and its day as ``ts_date``.  Spark
    deletes a day folder before it moves the new one into place.  So the rows are staged
    first, and a note in the table's folder names the staging folder until every day is
    in place.  After a crash in between, readers take those days from there, and the next
    writer finishes the swap.
    """
    staged = fresh_dir(spark, "day-staging")
    days.write.partitionBy("ts_date").parquet(staged)
    if read_if_exists(spark, staged, days.schema).isEmpty():
        return []
    _note_swap(spark, path, staged)
    replaced = _put_days(spark, staged, path)
    _note_swap(spark, path, "")
    return replaced


def finish_swap(spark: SparkSession, path: str) -> None:
    """Complete a replacement of day folders that a crash interrupted; every writer does this first."""
    staged = _open_swap(spark, path)
    if staged:
        _put_days(spark, staged, path)
        _note_swap(spark, path, "")


def compact_tick_days(spark: SparkSession, path: str, days: Sequence[date] | None = None) -> list[date]:
    """Rewrite the chosen day folders (all by default) into fewer files, rows unchanged.  Returns their days."""
    finish_swap(spark, path)
    table = read_tick_table(spark, path, MARKED_SCHEMA)
    return swap_days(spark, table if days is None else table.filter(F.col("ts_date").isin(list(days))), path)


def rewrite_arrivals(spark: SparkSession, path: str, earlier: DataFrame) -> int:
    """Lower the ``ingested_at`` of stored keys to the earlier arrivals in ``earlier``.

    ``earlier`` holds tick keys with an ``ingested_at``; only the day folders
    of those keys are rewritten.  Rerunning it changes nothing more.  Returns
    the number of day folders rewritten.
    """
    finish_swap(spark, path)
    days = load_days(earlier)
    if not days:
        return 0
    better = earlier.groupBy(*KEY).agg(F.min("ingested_at").alias("_earlier"))
    current = stored_on_days(spark, path, days, MARKED_SCHEMA)
    fixed = current.join(better, KEY, "left").select(
        *[c for c in TICK_COLUMNS if c != "ingested_at"],
        F.least(F.col("ingested_at"), F.coalesce(F.col("_earlier"), F.col("ingested_at"))).alias("ingested_at"),
        ADDED_BY.name, "ts_date",
    )
    return len(swap_days(spark, fixed, path))


def restate_days(spark: SparkSession, path: str, ticks: DataFrame, first_day: date, last_day: date) -> list[date]:
    """Replace what is stored of each exchange and day, from first_day to last_day, by its rows in ``ticks``.

    An exchange without a row in ``ticks`` on a day keeps what is stored of it.  Only day
    folders with new rows are rewritten; a run after a crash ends in the same table.
    """
    finish_swap(spark, path)
    work_root(spark)
    fresh = with_ts_date(ticks).filter(F.col("ts_date").between(F.lit(first_day), F.lit(last_day))).checkpoint()
    restated = fresh.select("exchange", "ts_date").distinct()
    days = [r[0] for r in restated.select("ts_date").distinct().collect()]
    kept = stored_on_days(spark, path, days, MARKED_SCHEMA).join(restated, ["exchange", "ts_date"], "left_anti")
    return swap_days(spark, kept.unionByName(fresh, allowMissingColumns=True), path)

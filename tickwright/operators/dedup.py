"""Tick identity, first-arrival deduplication and the time-limited repeat rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tickwright.functions.frames import broadcast_if_small
from tickwright.operators import fold
from tickwright.session import work_root
from tickwright.schema import DEFAULT_TTL_SECONDS, KEY, STORED_DECIMAL, TICK_COLUMNS

# Ship the task code by value: executors need numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(fold)


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick identity ``(exchange, ticker, ts, price, volume)``; the earliest
    ``ingested_at`` wins.

    A plain aggregate, so Spark combines map-side before the shuffle on the
    whole key: repeats of a hot tick collapse where they are read.
    """
    return ticks.groupBy(*KEY).agg(F.min("ingested_at").alias("ingested_at")).select(*TICK_COLUMNS)


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per key, the earliest arrival (ties broken by the smaller ``seq``)."""
    return arrivals.groupBy(*KEY).agg(
        F.min(F.struct("ingested_at", "seq")).alias("_first")
    ).select(*KEY, F.col("_first.ingested_at").alias("first_at"), F.col("_first.seq").alias("first_seq"))


# --- the repeat rule (see tickwright.operators.fold) ------------------------

def _arrival_rows(ticks: DataFrame) -> DataFrame:
    """Key columns as exact primitives for the Python fold."""
    return ticks.select(
        "seq",
        "exchange",
        "ticker",
        F.col("price").cast("string").alias("_price"),
        F.col("volume").cast("string").alias("_volume"),
        F.unix_micros("ts").alias("_ts_us"),
        F.unix_micros("ingested_at").alias("_at_us"),
        F.unix_millis("ingested_at").alias("_ms"),
    )


def _sorted_by_key(rows: DataFrame) -> DataFrame:
    return rows.repartition(*fold.SAME_KEY).sortWithinPartitions(*fold.SAME_KEY, "_ms", "seq")


_FLAGGED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("exchange", StringType()),
        StructField("ticker", StringType()),
        StructField("_price", StringType()),
        StructField("_volume", StringType()),
        StructField("_ts_us", LongType()),
        StructField("_at_us", LongType()),
        StructField("_ms", LongType()),
        StructField("is_new", BooleanType()),
    ]
)

_COUNTS_SCHEMA = StructType(
    [
        StructField("ttl_ms", LongType()),
        StructField("arrivals", LongType()),
        StructField("new_rows", LongType()),
        StructField("distinct_keys", LongType()),
    ]
)


# --- hot keys ----------------------------------------------------------------

# A key with at least this many arrivals is split over range partitions
# instead of being folded by the one task its hash picks.
HOT_KEY_ROWS = 2_000_000
# Sampled arrivals a key needs to be taken as hot.
_HOT_SAMPLE_HITS = 200

_NODE_FIELDS = [
    StructField("exchange", StringType()),
    StructField("ticker", StringType()),
    StructField("_price", StringType()),
    StructField("_volume", StringType()),
    StructField("_ts_us", LongType()),
    StructField("_ms", LongType()),
    StructField("_first_seq", LongType()),
]
_LOCAL_SCHEMA = StructType(
    _NODE_FIELDS
    + [StructField("_kind", IntegerType()), StructField("_head", BooleanType()), StructField("_new", BooleanType())]
)
_STITCHED_SCHEMA = StructType(_NODE_FIELDS + [StructField("_new", BooleanType())])


def hot_keys(sampled_ticks: DataFrame, fraction: float, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys (exchange, ticker, ts, price, volume) estimated to hold at least ``min_rows`` arrivals.

    ``sampled_ticks`` are the ticks of a Bernoulli sample of ``fraction`` of the
    messages (see ``hot_key_fraction``); sampling the raw messages keeps the
    estimate from decoding everything twice.  The estimate only routes keys:
    results are exact whichever keys it names.
    """
    need = max(1, int(min_rows * fraction))
    counts = sampled_ticks.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= need).select(*KEY)


def hot_key_fraction(min_rows: int = HOT_KEY_ROWS) -> float:
    """Sampling fraction for ``hot_keys``: a hot key is expected to appear a few hundred times."""
    return min(1.0, _HOT_SAMPLE_HITS / max(1, min_rows))


def _split_hot(rows: DataFrame, hot: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    if hot is None or hot.limit(1).count() == 0:
        return rows, None
    keys = broadcast_if_small(
        hot.select(
            "exchange", "ticker",
            F.col("price").cast("string").alias("_price"), F.col("volume").cast("string").alias("_volume"),
            F.unix_micros("ts").alias("_ts_us"),
        ).distinct()
    )
    return rows.join(keys, fold.SAME_KEY, "left_anti"), rows.join(keys, fold.SAME_KEY, "left_semi")


def _hot_new_nodes(rows: DataFrame, ttl_ms: int) -> tuple[DataFrame, DataFrame]:
    """For arrival rows of hot keys: (one row per seq, the new (key, ms, first seq) nodes).

    Each key's arrivals collapse to distinct milliseconds (only the first seq
    of a millisecond can be new); those are range-partitioned on key and
    time, so one key spreads over many tasks, and folded as described in
    ``tickwright.operators.fold``.
    """
    once = rows.groupBy(*fold.SAME_KEY, "seq").agg(F.min(F.struct("_ms", "_at_us")).alias("_a")).select(
        "seq", *fold.SAME_KEY, F.col("_a._at_us").alias("_at_us"), F.col("_a._ms").alias("_ms")
    )
    nodes = once.groupBy(*fold.SAME_KEY, "_ms").agg(F.min("seq").alias("_first_seq"))
    if ttl_ms <= 0:
        return once, nodes
    spark = rows.sparkSession
    work_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        nodes.repartitionByRange(parts, *fold.SAME_KEY, "_ms")
        .sortWithinPartitions(*fold.SAME_KEY, "_ms")
        .mapInPandas(fold.local_chains(ttl_ms), _LOCAL_SCHEMA)
        .checkpoint(eager=True)
    )
    heads = local.filter(F.col("_head") | (F.col("_kind") == 1))
    stitched = (
        heads.repartition(*fold.SAME_KEY)
        .sortWithinPartitions(*fold.SAME_KEY, "_ms", "_kind")
        .mapInPandas(fold.stitch_heads(ttl_ms), _STITCHED_SCHEMA)
    )
    new_nodes = (
        local.filter((F.col("_kind") == 0) & F.col("_new")).select(*fold.NODE)
        .unionByName(stitched.filter("_new").select(*fold.NODE))
    )
    return once, new_nodes


def _millis(ttl_seconds: int) -> int:
    if ttl_seconds < 0:
        raise ValueError(f"ttl_seconds must be 0 or more, not {ttl_seconds}")
    return int(ttl_seconds) * 1000


def dedup_ttl(ticks: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS, hot: DataFrame | None = None) -> DataFrame:
    """Mark each arrival of ``ticks`` (seq + stored tick columns) new or duplicate.

    Arrival time is ``ingested_at`` in whole milliseconds, rounded down;
    arrivals of a key are taken by time, ties by ``seq``.  Landed copies (equal
    seq) count once.  Event time never matters.

    Keys are hash-partitioned and each task folds its keys in sorted Arrow
    batches.  Keys listed in ``hot`` (see ``hot_keys``) are instead spread
    over range partitions, so no single task holds a hot key.
    """
    ttl_ms = _millis(ttl_seconds)
    cold, hot_rows = _split_hot(_arrival_rows(ticks), hot)
    flagged = _sorted_by_key(cold).mapInPandas(fold.flag_new(ttl_ms), _FLAGGED_SCHEMA)
    if hot_rows is not None:
        once, new_nodes = _hot_new_nodes(hot_rows, ttl_ms)
        if ttl_ms <= 0:
            hot_flagged = once.withColumn("is_new", F.lit(True))
        else:
            marks = new_nodes.select(*fold.SAME_KEY, "_ms", F.col("_first_seq").alias("seq"), F.lit(True).alias("_n"))
            hot_flagged = once.join(marks, [*fold.SAME_KEY, "_ms", "seq"], "left").select(
                *fold.PASS, F.coalesce("_n", F.lit(False)).alias("is_new")
            )
        flagged = flagged.unionByName(hot_flagged.select(*fold.PASS, "is_new"))
    return flagged.select(
        "seq",
        "exchange",
        "ticker",
        F.col("_price").cast(STORED_DECIMAL).alias("price"),
        F.col("_volume").cast(STORED_DECIMAL).alias("volume"),
        F.timestamp_micros("_ts_us").alias("ts"),
        F.timestamp_micros("_at_us").alias("ingested_at"),
        "is_new",
    )


def dedup_ttl_counts(ticks: DataFrame, ttls_seconds: Sequence[int], hot: DataFrame | None = None) -> DataFrame:
    """Arrivals, new rows, duplicates and distinct keys under each ttl, in one pass.

    One shuffle and sort on the key serves every ttl; each task returns one
    row per ttl, and the rows are summed.  Keys in ``hot`` are counted from
    the range-partitioned fold of ``dedup_ttl``, one pass per ttl.
    """
    ttls_ms = [_millis(t) for t in ttls_seconds]
    cold, hot_rows = _split_hot(_arrival_rows(ticks), hot)
    per_task = _sorted_by_key(cold).mapInPandas(fold.count_new(ttls_ms), _COUNTS_SCHEMA)
    if hot_rows is not None:
        for ttl_ms in ttls_ms:
            once, new_nodes = _hot_new_nodes(hot_rows, ttl_ms)
            new = once if ttl_ms <= 0 else new_nodes
            tagged = once.select(*fold.SAME_KEY, F.lit(1).alias("_a"), F.lit(0).alias("_w")).unionByName(
                new.select(*fold.SAME_KEY, F.lit(0).alias("_a"), F.lit(1).alias("_w"))
            )
            per_task = per_task.unionByName(
                tagged.agg(
                    F.lit(ttl_ms).cast("bigint").alias("ttl_ms"),
                    F.sum("_a").cast("bigint").alias("arrivals"),
                    F.sum("_w").cast("bigint").alias("new_rows"),
                    F.count_distinct(*fold.SAME_KEY).cast("bigint").alias("distinct_keys"),
                )
            )
    return (
        per_task.groupBy("ttl_ms")
        .agg(F.sum("arrivals").alias("arrivals"), F.sum("new_rows").alias("new_rows"),
             F.sum("distinct_keys").alias("distinct_keys"))
        .select(
            (F.col("ttl_ms") / 1000).cast("bigint").alias("ttl_seconds"),
            F.col("arrivals").cast("bigint").alias("arrivals"),
            (F.col("arrivals") - F.col("new_rows")).cast("bigint").alias("duplicates"),
            F.col("new_rows").cast("bigint").alias("new_rows"),
            F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        )
    )

"""Sharding by sampled splitters: range partitions of near equal size in bytes.

Records are ordered by a hash of their text, so equal texts lie side by side.  A
sample in which large records are likelier to appear gives quantile boundaries.
Ranges that turn out overfull, such as that of a text with very many copies, are
subdivided by a hash of the record's id.  The measured ranges are then laid end to
end and cut into shards of equal length.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.frames import number_list, range_index, saved

SHARDS = 24
RECORD_OVERHEAD = 8
RANGES = 480
SAMPLES_PER_SPLITTER = 40
SEED = 7_919


def sampled_splitters(keys: DataFrame, ranges: int) -> list[int]:
    """At most ``ranges - 1`` boundaries of ``__key`` that part the bytes of the records about evenly.

    A record enters the sample with a chance in proportion to its size.  The chance
    is read from a hash, so a second run draws the same sample.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total:
        return []
    chance = F.col("size") * (ranges * SAMPLES_PER_SPLITTER / total)
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "__key", "__id"), 11) / float(1 << 53)
    shares = [i / ranges for i in range(1, ranges)]
    found = keys.filter(uniform < chance).agg(F.percentile_approx("__key", shares, 100 * ranges)).first()[0]
    return sorted(set(found or []))


def shard_records(docs: DataFrame, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``, the record's gapless place in its shard from 0.

    The size of a record is its text's UTF-8 bytes plus eight; a null text has only
    the eight.  Shards differ in size by about one record.  Equal texts lie side by
    side, so they share a shard unless a border falls among them or they are too
    many.  Records with equal text and id are placed side
    by side in any order.  The new columns replace columns of the same name; with
    few or no records some shards stay empty.
    """
    columns = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD
    records = docs.select(
        *columns, size.alias("size"), F.xxhash64("text").alias("__key"), F.xxhash64(F.lit(SEED), "doc_id").alias("__id")
    )
    keys = saved(records.select("__key", "__id", "size"), "shard-keys")
    bounds = sampled_splitters(keys, ranges)
    of_range = range_index(F.col("__key"), bounds).cast("int")
    filled = dict(keys.groupBy(of_range).agg(F.sum("size")).collect())  # a row per range
    total = max(1, sum(filled.values()))
    parts = [max(1, math.ceil(filled.get(i, 0) * ranges / total)) for i in range(len(bounds) + 1)]
    first_part = number_list([0, *accumulate(parts)])

    def in_parts(df: DataFrame) -> DataFrame:
        part = F.get(first_part, "__range") + F.pmod("__id", F.get(number_list(parts), "__range"))
        return df.withColumn("__range", of_range).withColumn("__part", part.cast("int"))

    # there are at most two parts for each range, whatever the number of records
    measured = {
        part: (size, count)
        for part, size, count in in_parts(keys).groupBy("__part").agg(F.sum("size"), F.count("*")).collect()
    }
    sizes, counts = zip(*(measured.get(i, (0, 0)) for i in range(sum(parts))), strict=True)
    bytes_ahead, records_ahead = number_list([0, *accumulate(sizes)]), number_list([0, *accumulate(counts)])

    def laid_out(df: DataFrame) -> DataFrame:
        own = Window.partitionBy("__part").orderBy("__key", "__id")
        upto = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        start = F.get(bytes_ahead, "__part") + F.sum("size").over(upto) - F.col("size")
        return in_parts(df).withColumn("shard", F.floor(start * shards / total).cast("int")).withColumn(
            "__place", F.get(records_ahead, "__part") + F.row_number().over(own) - 1
        )

    ahead = dict(laid_out(keys).groupBy("shard").agg(F.min("__place")).collect())  # a row per shard
    first = F.get(number_list([ahead.get(i, 0) for i in range(shards)]), "shard")
    return laid_out(records).select(*columns, "size", "shard", (F.col("__place") - first).alias("slot"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    checked = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_records(checked).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.frames import spread_small_input
from tickwright.llm.components import connected_components
from tickwright.llm.frames import as_bytes, saved, text_slices
from tickwright.llm.hamming import near_links

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
LANE_ROWS = 255  # a byte can count so many set bits


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of 64-bit hashes, the bits that over half of a group's hashes set (0 if it is empty).

    The bits are spread to bytes, so that one 64-bit addition counts eight of them.
    """
    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    sizes = counts[full]
    lanes = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).view(np.uint64)
    parts = -(-sizes // LANE_ROWS)
    first_part = np.cumsum(parts) - parts
    within = np.arange(parts.sum()) - np.repeat(first_part, parts)
    starts = np.repeat(np.cumsum(sizes) - sizes, parts) + within * LANE_ROWS
    votes = np.add.reduceat(lanes, starts, axis=0).view(np.uint8).reshape(-1, 64)
    totals = np.add.reduceat(votes, first_part, axis=0, dtype=np.int64)
    result[full] = np.packbits(2 * totals > sizes[:, None], axis=1).view(np.uint64).ravel()
    return result


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """Hashes of all runs of ``width`` words, repeats included; of the whole text if it has fewer words."""
    words = text.lower().split()  # bytes: only A-Z are lowered, only ASCII white space splits
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.diff(ends, prepend=0)).tolist()
    ends = (ends[width - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=False)]


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the ``fingerprint`` of every text; a text without words has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes = [np.array(shingle_hashes(t, shingle_words), np.uint64) for t in as_bytes(batch.column("text"))]
            bits = majority_bits(np.concatenate(hashes), np.fromiter(map(len, hashes), np.int64))
            columns = [batch.column(name) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(bits.view(np.int64))], [*kept, "fingerprint"])

    kept = [name for name in docs.columns if name != "fingerprint"]
    schema = docs.select(kept).withColumn("fingerprint", F.lit(0).cast("long")).schema
    return spread_small_input(docs).mapInArrow(compute, schema)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every text."""
    return with_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint")


def grouped_fingerprints(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, fingerprint, component_id, group); ``group`` tells groups apart that have the same smallest doc_id."""
    marks = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = connected_components(near_links(distinct, "fingerprint", max_distance))
    members = nodes.withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(smallest, "component").select("fingerprint", "component_id", "component")
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("component", "fingerprint").alias("group"),
    )
    return marks.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id", "group")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints within ``max_distance`` bits.

    ``component_id`` is the smallest doc_id that chains of links reach, the
    document's own included.  Equal fingerprints are compared once, however many
    documents share them.  Null and empty texts have fingerprint 0 and are linked
    like any other.  Rows without a doc_id get a component but never name one;
    equal rows each appear in the result.  Other columns are not read.
    """
    return grouped_fingerprints(docs, shingle_words, max_distance).drop("group")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row, with the smallest doc_id, of each near-duplicate group.  Rows without a doc_id stay.

    Of several rows of a group with that doc_id, one with the first text in order stays.
    """
    groups = grouped_fingerprints(docs, SHINGLE_WORDS, MAX_DISTANCE).filter("doc_id IS NOT NULL")
    groups = saved(groups, "document-groups")
    repeated = saved(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    extra = groups.filter("doc_id != component_id").select("doc_id")
    if repeated.isEmpty():
        return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    first = groups.join(repeated, "doc_id").filter("doc_id = component_id").drop("component_id").distinct()
    row = F.struct(*docs.columns).alias("row")
    rows = with_fingerprints(docs.join(repeated, "doc_id", "left_semi").select("doc_id", "text", row))
    rows = rows.join(first, ["doc_id", "fingerprint"])
    one = rows.groupBy("doc_id", "group").agg(F.min_by("row", F.struct("text")).alias("row"))
    single = docs.join(extra.union(repeated), "doc_id", "left_anti").select(docs.columns)
    return single.union(one.select("row.*"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")

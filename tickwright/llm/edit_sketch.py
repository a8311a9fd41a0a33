"""Document fingerprints by Order MinHash, whose likeness follows the edit distance.

A text is taken as its runs of k characters, each numbered by how often the same
run occurred before.  A hash deals these into bins; from every bin the few with the
smallest hashes are selected, put back in text order and hashed together.  Two texts
agree in a bin if they share these runs in the same order, so moved or repeated
passages count as changes, unlike with sets of runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.frames import number_list, range_index, text_slices

RUN_CHARS = 12
BINS = 64
SELECTED = 2
FIRST_ID = -(1 << 63)

SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_hashes(chars: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` characters, put together from hashes of runs of 1, 2, 4, ... characters."""
    part, size, power = (chars + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1, 0x100000001B3
    whole, done = np.zeros(len(chars) + 1, np.uint64), 0
    while True:
        if width & size:
            whole = whole[: len(part) - done] * np.uint64(power) + part[done:]
            done += size
        if done == width:
            return whole
        part = part[:-size] * np.uint64(power) + part[size:]
        size, power = 2 * size, power * power % (1 << 64)


def numbered_hashes(runs: np.ndarray) -> np.ndarray:
    """Hashes of runs that also depend on how many equal runs come before."""
    hashes = mix(runs)
    place_bits = np.uint64((1 << len(runs).bit_length()) - 1)
    ordered = np.sort(hashes & ~place_bits | np.arange(len(runs), dtype=np.uint64))
    values = ordered & ~place_bits
    again = np.flatnonzero(values[1:] == values[:-1]) + 1
    if len(again):
        begins = np.append(True, np.diff(again) > 1)
        first = again[begins][np.cumsum(begins) - 1]
        count = (again - first + 1).astype(np.uint64)
        places = (ordered[again] & place_bits).astype(np.int64)
        hashes[places] = mix(runs[places] + count * np.uint64(0xD1B54A32D192ED03))
    return hashes


def sketch(chars: np.ndarray, width: int = RUN_CHARS, bins: int = BINS, selected: int = SELECTED) -> np.ndarray:
    """One 16-bit number for each of ``bins`` (a power of two); 0 marks a bin without runs."""
    result = np.zeros(bins, np.uint16)
    if not len(chars):
        return result
    numbered = numbered_hashes(run_hashes(chars, min(width, len(chars))))
    # The smallest hashes of all bins nearly always lie below a low limit; if a bin has too few there, take all.
    share = min(1.0, bins * (selected + 10) / len(numbered))
    for limit in (np.uint64(share * (2**64 - 2048)), np.uint64(2**64 - 1)):
        chosen = np.flatnonzero(numbered <= limit)
        owner = (numbered[chosen] & np.uint64(bins - 1)).astype(np.int64)
        if len(chosen) == len(numbered) or np.bincount(owner, minlength=bins).min() >= selected:
            break
    order = np.lexsort((numbered[chosen], owner))
    owner, chosen = owner[order], chosen[order]
    smallest = np.arange(len(owner)) - np.searchsorted(owner, owner) < selected
    owner, chosen = owner[smallest], chosen[smallest]
    chosen = chosen[np.lexsort((chosen, owner))]  # back in text order within each bin
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    combined = np.zeros(bins, np.uint64)
    for i in range(selected):
        at = owner[place == i]
        combined[at] = mix(combined[at] * np.uint64(31) + numbered[chosen[place == i]])
    result[owner] = combined[owner] % np.uint64(65535) + np.uint64(1)
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of bins that agree, among those that either text fills; two empty texts are alike."""
    filled = (a > 0) | (b > 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def with_successors(docs: DataFrame) -> DataFrame:
    """Deal texts to tasks by ascending doc_id, each task also getting the text that follows its last one.

    Rows come as (bucket, guest, doc_id, text).  Ids are cut into buckets at sampled
    quantiles; the first row of every bucket is sent to the bucket before it too, as
    a guest, and the very first row to the last bucket.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce("doc_id", F.lit(FIRST_ID)).alias("id"))
    shares = [i / tasks for i in range(1, tasks)]
    bounds = sorted(set(ids.agg(F.percentile_approx("id", shares, 100 * tasks)).first()[0] or []))
    bucket = range_index(F.coalesce("doc_id", F.lit(FIRST_ID)), bounds).cast("int")
    firsts = dict(
        ids.groupBy(range_index(F.col("id"), bounds).cast("int")).agg(F.min("id")).collect()  # a row per bucket
    )
    filled = sorted(firsts)
    before = dict(zip(filled, [filled[-1], *filled], strict=False)) if filled else {}
    every = range(len(bounds) + 1)
    first = F.get(number_list(firsts.get(b, FIRST_ID) for b in every), "bucket")
    previous = F.get(number_list(before.get(b, 0) for b in every), "bucket")
    is_first = F.coalesce("doc_id", F.lit(FIRST_ID)) == first
    own = F.struct(F.col("bucket").cast("long").alias("bucket"), F.lit(False).alias("guest"))
    guest = F.struct(previous.alias("bucket"), F.lit(True).alias("guest"))
    seats = F.when(is_first, F.array(own, guest)).otherwise(F.array(own))
    dealt = docs.select("doc_id", "text", bucket.alias("bucket")).select(F.explode(seats).alias("seat"), "doc_id", "text")
    return (
        dealt.select("seat.*", "doc_id", "text")
        .repartition(tasks, "bucket").sortWithinPartitions("bucket", "guest", "doc_id")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited text, whose last quarter is replaced by the next text's beginning.

    The next document is that with the next larger doc_id, and the first one after
    the last; rows without an id come first, and rows with equal ids follow each
    other in any order.  A null text is an empty one, and empty texts have a
    fingerprint of zeros.  ``near_edited`` and ``near_next`` tell how alike a text's
    fingerprint is to those of its edited text and of the next text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in text_slices(batches, "text"):
            rows = []
            for bucket, guest, doc_id, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if guest and (held is None or held[0] != bucket):
                    continue
                text = text or ""
                chars = code_points(text)
                own = sketch(chars)
                if held is not None and held[0] == bucket:
                    rows.append(compared(*held[1:], text, chars, own))
                held = None if guest else (bucket, doc_id, text, chars, own)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return with_successors(docs).mapInArrow(compare, SCHEMA)


def compared(
    doc_id: int, text: str, chars: np.ndarray, own: np.ndarray, next_text: str, next_chars: np.ndarray, following: np.ndarray
) -> dict:
    replaced = len(chars) // 4
    kept = len(chars) - replaced
    edited = sketch(np.concatenate([chars[:kept], next_chars[:replaced]]))
    return {
        "doc_id": doc_id,
        "n_chars": len(chars),
        "edited_sha256": hashlib.sha256((text[:kept] + next_text[:replaced]).encode()).hexdigest(),
        "fingerprint": own.astype(">u2").tobytes().hex(),
        "edited_fingerprint": edited.astype(">u2").tobytes().hex(),
        "near_edited": likeness(own, edited),
        "near_next": likeness(own, following),
    }


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Order MinHash fingerprints of every document and of its edited text."""
    return fingerprint_documents(spark.read.parquet(f"{tables}/documents.parquet"))

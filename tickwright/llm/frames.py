"""Shared pieces of the text operators: bounded slices of Arrow batches, saved frames and range search."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.session import fresh_dir

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose texts hold at most ``limit`` bytes; a longer text is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as an empty text."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 200_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows or not batch.num_rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if last:
            yield table.slice(0, last)
        held = table.slice(last).combine_chunks().to_batches()
        count = table.num_rows - last
    if count:
        yield pa.Table.from_batches(held)


def large_tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Join batches into tables of at least ``rows`` rows; the last may be shorter."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


class WordTable:
    """Numbers distinct words and keeps the ids that ``encode`` gives each, as one flat array.

    Encoding a word once and gathering its ids by number is far cheaper than
    encoding every text.  Past ``limit`` words the table starts afresh.
    """

    def __init__(self, encode: Callable[[list], Iterable[Sequence[int]]], limit: int):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.numbers: dict = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def number(self, documents: list[list]) -> np.ndarray:
        """The numbers of all words of some documents in order; new words are encoded on the way."""
        if len(self.numbers) > self.limit:
            self.forget()
        known = len(self.numbers)
        for word in chain.from_iterable(documents):
            if word not in self.numbers:
                self.numbers[word] = len(self.numbers)
        if len(self.numbers) > known:
            encoded = list(self.encode(list(islice(self.numbers, known, None))))
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.int32, lengths.sum())])
        return np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(documents)), np.int64)

    def gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words one after another, and how many each word has."""
        lengths = np.diff(self.starts)[numbers]
        shift = self.starts[numbers] - (np.cumsum(lengths) - lengths)
        return self.ids[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` that end at ``ends``."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=kind)])[np.concatenate([[0], ends])])


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back, which cuts its lineage and keeps it for reuse.

    The files outlive the loss of any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_list(values: Iterable[int]) -> Column:
    """A constant array of whole numbers."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def range_index(value: Column, splits: Sequence[int]) -> Column:
    """The number of ascending ``splits`` that are at most ``value``, found by binary search."""
    if not splits:
        return F.lit(0).cast("long")
    bounds, steps = number_list(splits), number_list(1 << i for i in reversed(range(len(splits).bit_length())))
    return F.aggregate(
        steps,
        F.lit(0).cast("long"),
        lambda found, step: F.when(
            (found + step <= len(splits)) & (F.get(bounds, (found + step - 1).cast("int")) <= value), found + step
        ).otherwise(found),
    )

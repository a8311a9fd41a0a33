"""Near fingerprints: 64-bit fingerprints that differ in a few bits, found with a Gray-order hierarchical index.

Fingerprints are first dealt into cells.  Two fingerprints within d bits agree
on at least k of d + k blocks of bits, so one cell per k blocks and their value
holds every near pair.  The more fingerprints there are, the larger is k.  A cell that grew too large is split into chunks, and each
pair of chunks becomes a cell of its own, so no task has to hold a large group.

Inside a cell, fingerprints are sorted by Gray rank, which puts those with few
differing bits next to each other.  Runs of neighbours become the nodes of a tree
that keep only the bits all their members share.  The shared bits on which two
nodes differ are differences of every pair below them, and going down the tree
only adds to them, so whole groups are pruned as soon as the sum exceeds d.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.frames import broadcast_if_small
from tickwright.llm.frames import whole_groups

FANOUT = 8
CELL_ROWS = 4096
PAIRS_AT_ONCE = 1 << 20
MOST_SHARED = 4  # blocks that make up the key of a cell


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code word in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A forest with one tree per cell; each level holds the bits set, and the bits clear, in all members."""

    def __init__(self, cells: np.ndarray, fingerprints: np.ndarray):
        self.order = np.lexsort((gray_rank(fingerprints), cells))
        cells, ones = cells[self.order], fingerprints[self.order]
        self.levels = [(ones, ~ones)]
        self.children: list[np.ndarray] = []
        while len(cells) and (cells[1:] == cells[:-1]).any():
            first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
            place = np.arange(len(cells)) - np.repeat(first, np.diff(np.append(first, len(cells))))
            starts = np.flatnonzero(place % FANOUT == 0)
            self.children.append(np.append(starts, len(cells)))
            self.levels.append(tuple(np.bitwise_and.reduceat(bits, starts) for bits in self.levels[-1]))
            cells = cells[starts]

    def near_pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of pairs of rows, each pair of one cell within ``distance`` bits once."""
        roots = np.arange(len(self.levels[-1][0]))
        frontier = [(len(self.levels) - 1, roots, roots)]
        while frontier:
            level, left, right = frontier.pop()
            if level == 0:
                apart = left != right
                if apart.any():
                    yield self.order[left[apart]], self.order[right[apart]]
                continue
            at_once = PAIRS_AT_ONCE // FANOUT**2
            if len(left) > at_once:
                frontier += [(level, left[i : i + at_once], right[i : i + at_once]) for i in range(0, len(left), at_once)]
                continue
            bounds = self.children[level - 1]
            wide = bounds[right + 1] - bounds[right]
            count = (bounds[left + 1] - bounds[left]) * wide
            pair = np.repeat(np.arange(len(left)), count)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            a, b = bounds[left][pair] + place // wide[pair], bounds[right][pair] + place % wide[pair]
            ones, zeros = self.levels[level - 1]
            differences = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
            kept = (differences <= distance) & (a <= b)
            if kept.any():
                frontier.append((level - 1, a[kept], b[kept]))


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking pairs of rows; a row's label is the smallest row it is connected to."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def shared_blocks(rows: int, distance: int, cell_rows: int) -> list[list[tuple[int, int]]]:
    """Sets of blocks of bits, such that fingerprints within ``distance`` bits agree on all blocks of some set.

    Of ``distance`` + k blocks at least k are equal.  Larger k make for more sets but
    also for longer keys.  The k is chosen with which ``rows`` evenly spread
    fingerprints are copied least often.
    """

    def sets(k: int) -> tuple[float, list[list[tuple[int, int]]]]:
        edges = [64 * i // (distance + k) for i in range(distance + k + 1)]
        found = [list(blocks) for blocks in combinations(zip(edges, edges[1:], strict=False), k)]
        bits = min(sum(b - a for a, b in blocks) for blocks in found)
        return len(found) * max(1, math.ceil(rows / 2**bits / cell_rows)), found

    return min((sets(k) for k in range(1, MOST_SHARED + 1)), key=lambda s: s[0])[1]


def deal_into_cells(df: DataFrame, column: str, distance: int, cell_rows: int = CELL_ROWS, rows: int | None = None) -> DataFrame:
    """Send rows to tasks so that any two fingerprints within ``distance`` bits share a ``cell``, sorted by it.

    ``rows`` is the number of fingerprints, counted if not given.  Cells are numbered by
    hashes; two that happen to get one number are searched as one.
    """
    keys = []
    for i, blocks in enumerate(shared_blocks(df.count() if rows is None else rows, distance, cell_rows)):
        mask = sum((1 << b) - (1 << a) for a, b in blocks)
        keys.append(F.xxhash64(F.lit(i), F.col(column).bitwiseAND(F.lit(mask - (mask >> 63 << 64)).cast("long"))))
    members = df.withColumn("block", F.explode(F.array(*keys)))
    overfull = (
        members.groupBy("block").count().filter(F.col("count") > cell_rows)
        .select("block", F.ceil(F.col("count") / cell_rows).alias("chunks"))
    )
    chunk = F.pmod(F.xxhash64(column), F.coalesce("chunks", F.lit(1)))
    partner = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("chunks", F.lit(1)) - 1))
    cell = F.xxhash64("block", F.least("chunk", "partner"), F.greatest("chunk", "partner"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        members.join(broadcast_if_small(overfull), "block", "left")
        .withColumn("chunk", chunk).withColumn("partner", partner)
        .select(cell.alias("cell"), *df.columns)
        .repartition(tasks, "cell").sortWithinPartitions("cell")
    )


def near_links(
    fingerprints: DataFrame, column: str, distance: int, cell_rows: int = CELL_ROWS, rows: int | None = None
) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    The links of a cell form stars around its smallest members rather than all
    near pairs, so their number stays in proportion to the fingerprints.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            codes = table.column(column).to_numpy().view(np.uint64)
            labels = np.arange(len(codes))
            for left, right in GrayIndex(table.column("cell").to_numpy(), codes).near_pairs(distance):
                labels = join_labels(labels, left, right)
            linked = np.flatnonzero(labels != np.arange(len(codes)))
            ends = [pa.array(codes[rows].view(np.int64)) for rows in (linked, labels[linked])]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return deal_into_cells(fingerprints.select(column), column, distance, cell_rows, rows).mapInArrow(link, "a long, b long")

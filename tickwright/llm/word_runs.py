"""Find and collapse periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that holds at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words and that
no neighbouring word extends.  Every word of a run therefore occurs ``MIN_PERIODS``
times in it.  So a word that is rarer than that within its segment of the text lies
in no run and splits the segment; in the shorter segments other words become rare,
until nothing changes.  Ordinary prose falls apart completely, and only what is left
is searched for equal words at a common distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.functions.frames import spread_small_input
from tickwright.llm.frames import as_bytes, text_slices

MIN_WORDS = 24
MIN_PERIODS = 3
WORDS_KEPT = 1_000_000  # distinct words remembered by a task before it starts afresh

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id long, text string, runs array<struct<start:long,length:long,period:long>>"


def numbered(keys: np.ndarray) -> np.ndarray:
    """Dense numbers for keys, equal for equal keys."""
    return np.unique(keys, return_inverse=True)[1]


def frequent_segments(words: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that survive the splitting at rare words, ascending, and the segment that each belongs to.

    ``segment`` holds an ascending number for every word.  Only segments that lost a
    word are counted again.
    """
    place = np.arange(len(words))
    stable_places, stable_segments, used = [place[:0]], [segment[:0]], 0
    while len(place):
        group = numbered(segment * (words.max() + 1) + words[place])
        rare = np.bincount(group)[group] < MIN_PERIODS
        changed = np.bincount(segment[rare], minlength=segment[-1] + 1) > 0
        place, before = place[~rare], segment[~rare]
        if not len(place):
            break
        cut = np.ones(len(place), bool)
        cut[1:] = (np.diff(place) > 1) | (np.diff(before) > 0)
        segment = np.cumsum(cut) - 1
        long_enough = np.bincount(segment)[segment] >= MIN_WORDS
        stable = long_enough & ~changed[before]
        stable_places.append(place[stable])
        stable_segments.append(segment[stable] + used)
        used += segment[-1] + 1
        going_on = long_enough & changed[before]
        place, segment = place[going_on], segment[going_on]
    place, segment = np.concatenate(stable_places), np.concatenate(stable_segments)
    order = np.argsort(place)
    return place[order], segment[order]


def runs_at_lags(words: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run; neighbouring segments have different numbers.

    Lags are scanned an octave at a time.  For lags up to ``width``, the stretches of
    ``width`` words are numbered, and each looks for its next equal in the segment.  A
    distance of at most ``width`` is the smallest period of both stretches together,
    so neighbouring stretches with the same distance make up one whole run.  The work
    grows with the number of words times the logarithm of the longest segment.
    """
    found = []
    # the first place behind each word's segment
    bounds = np.flatnonzero(np.diff(segment)) + 1
    end = np.append(bounds, len(words))[np.searchsorted(bounds, np.arange(len(words)), side="right")]
    start_of = np.concatenate([[0], bounds])[np.searchsorted(bounds, np.arange(len(words)), side="right")]
    place, name, width = np.arange(len(words)), numbered(words), 1
    while len(place):
        key = start_of[place] * (name.max() + 1) + name
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        lag = np.zeros(len(place), np.int64)
        lag[order[:-1][same]] = np.diff(place[order])[same]
        lag[(lag > width) | (2 * lag <= width)] = 0
        first = np.ones(len(place), bool)
        first[1:] = (np.diff(place) > 1) | (np.diff(lag) != 0)
        first, period = np.flatnonzero(first), lag[first]
        stretches = np.diff(np.append(first, len(place)))
        length = stretches - 1 + width + period
        good = (period > 0) & (length >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
        found.append(np.stack([place[first], length, period], axis=1)[good])
        # twice the width: longer periods need longer segments
        lasting = (place + 2 * width <= end[place]) & (end[place] - start_of[place] >= MIN_PERIODS * (width + 1))
        by_place = np.zeros(len(words) + 1, np.int64)
        by_place[place] = name
        place = place[lasting]
        if len(place):
            name = numbered(by_place[place] * (name.max() + 1) + by_place[place + width])
        width *= 2
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def find_runs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run by start, then period; no run reaches across owners."""
    place, segment = frequent_segments(words, owner)
    runs = runs_at_lags(words[place], segment)
    runs[:, 0] = place[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(batch: pa.RecordBatch, numbers: dict[bytes, int]) -> pa.RecordBatch:
    documents = [text.split() for text in as_bytes(batch.column("text"))]  # bytes split at ASCII white space only
    if len(numbers) > WORDS_KEPT:
        numbers.clear()
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for d in documents for w in d), np.int64)
    ends = np.cumsum([len(d) for d in documents])
    runs = find_runs(words, np.repeat(np.arange(len(documents)), np.diff(ends, prepend=0)))
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    of_document: dict[int, list[dict]] = {}
    for document, (start, length, period) in zip(owner.tolist(), runs.tolist(), strict=True):
        first = int(ends[document]) - len(documents[document])
        of_document.setdefault(document, []).append({"start": start - first, "length": length, "period": period})
    for document in of_document:
        first = int(ends[document]) - len(documents[document])
        stays = kept[first : int(ends[document])]
        documents[document] = [documents[document][i] for i in np.flatnonzero(stays).tolist()]
    texts = pa.array([b" ".join(d) for d in documents], pa.binary()).cast(pa.string())
    found = pa.array([of_document.get(i, []) for i in range(len(documents))], pa.list_(RUN))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, found], ["doc_id", "text", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every text with each periodic run cut down to its first period, and the runs found.

    ``docs`` needs doc_id and text; other columns are not read.  Words are what ASCII
    white space separates, and the kept ones are joined by one space.  ``runs`` lists
    start (word number from 0), length in words and period, by start, then period.  A
    null, empty or blank text gives an empty text without runs, equal rows are each
    treated alike, and an empty table gives an empty result.  Texts are never split, so
    a very long one takes memory in proportion to its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        for batch in text_slices(batches, "text"):
            yield collapse(batch, numbers)

    return spread_small_input(docs.select("doc_id", "text")).mapInArrow(run, SCHEMA)

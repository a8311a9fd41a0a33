"""Periodic runs against a brute-force search, on made-up texts with and without runs."""

import random

import numpy as np

from tickwright.llm.word_runs import collapse_runs, find_runs


def runs_by_brute_force(words):
    """Every stretch with a smallest period, at least 24 words and three periods that no neighbour extends."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            smaller = any(
                all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)
            )
            if stop > start and length >= max(24, 3 * period) and not smaller:
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def patterned(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        pattern = [rng.randint(0, rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, rng.choice([2, 5, 20])))]
        words += [pattern[i % len(pattern)] for i in range(rng.randint(1, rng.choice([10, 90])))]
    return words


def test_runs_equal_brute_force_and_stay_within_a_text():
    rng = random.Random(3)
    for _ in range(300):
        texts = [patterned(rng) for _ in range(rng.randint(1, 4))]
        words = np.array([w for t in texts for w in t], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        starts = np.cumsum([0] + [len(t) for t in texts])
        expected = [(s + first, n, p) for first, t in zip(starts, texts, strict=False) for s, n, p in runs_by_brute_force(t)]
        assert [tuple(run) for run in find_runs(words, owner).tolist()] == expected


def test_long_texts_of_few_words_are_searched_whole():
    rng = np.random.default_rng(1)
    words = np.concatenate([rng.integers(0, 3, 50_000), np.tile(rng.integers(0, 3, 9_000), 4), rng.integers(0, 3, 50_000)])
    longest = max(find_runs(words, np.zeros(len(words), np.int64)).tolist(), key=lambda run: run[1])
    assert longest[2] == 9_000 and 36_000 <= longest[1] < 36_040


def test_collapsed_texts(spark):
    rng = random.Random(5)
    texts = {i: " \t".join(f"w{w}" for w in patterned(rng)) for i in range(60)}
    texts |= {60: None, 61: "", 62: " \n\x0b ", 63: "no\u00a0break " * 30, 64: "ü\u2003ß " * 8 + "end"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(0, texts[0], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[row.doc_id] or "").encode().split()
        runs = runs_by_brute_force(words)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in repeats)
    assert collapse_runs(docs.limit(0)).count() == 0

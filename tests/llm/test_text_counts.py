"""Counts and likenesses of the text operators against plain versions that look at every place.

The texts are made up of random words for the tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tickwright.llm.edit_sketch import code_points, likeness, sketch
from tickwright.llm.fertility import document_quality
from tickwright.llm.license_scan import document_licenses
from tickwright.session import fresh_dir

PHRASES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit",
}


def saved_documents(spark, texts):
    folder = fresh_dir(spark, "texts")
    rows = [(i, text, None) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_license_phrases_are_counted_at_every_place(spark):
    rng = random.Random(5)
    words = "gnu general public license License APACHE apache cc CC by mit MIT é license9 K".split()
    gaps = [" ", " ", " ", "\n", "-", ", ", "_", "\x7f"]
    texts = [None, "", " . ", "cc by cc by", "the mit license"]
    texts += ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(150)]
    got = {r.doc_id: r for r in document_licenses(spark, saved_documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [
            (start, label) for phrase, label in PHRASES.items() for start in range(len(found))
            if found[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in places]
        want = (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        row = got[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want, text
        assert {x for _, x in places} <= set(row.labels.split(","))


def test_word_rules_count_every_word_line_and_window(spark):
    rng = random.Random(7)
    texts = [None, "", "\n \n", "a\n\na\na \na", "é#️ 語\x0b| <&> x", "again and " * 40]
    for _ in range(120):
        words = rng.choices(["a", "b", "語", "#tag", "50%", "word"], k=rng.choice([2, 3, 6]))
        texts.append("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", "\n"]) for _ in range(rng.randrange(80))))
    got = {r.doc_id: r for r in document_quality(spark, saved_documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(n - 1 for n in lines.values()), len(repeated), failed,
        ), text
        assert not (failed and row.kept)


def edited(rng, text, edits):
    """Exactly ``edits`` characters replaced by one that the text lacks, so the edit distance is ``edits``."""
    chars = list(text)
    for place in rng.sample(range(len(chars)), edits):
        chars[place] = "#"
    return "".join(chars)


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_fingerprints_grow_less_alike_with_the_edit_distance(size):
    rng = random.Random(11)
    texts = ["".join(rng.choices("abcdefghij klmnop", k=size)) for _ in range(12)]
    own = [sketch(code_points(text)) for text in texts]
    means = [
        np.mean([likeness(a, sketch(code_points(edited(rng, text, int(share * size))))) for a, text in zip(own, texts, strict=True)])
        for share in (0, 0.005, 0.02, 0.08)
    ]
    assert means[0] == 1
    assert all(a > b + 0.03 for a, b in zip(means, means[1:], strict=False))
    assert np.mean([likeness(a, b) for a, b in zip(own, own[1:], strict=False)]) < 0.05

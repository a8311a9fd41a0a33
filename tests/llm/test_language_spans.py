"""Language spans: the search against all paths, accuracy on held-out texts, and mixed and odd rows."""

import itertools
import random

import numpy as np
import pytest

from tickwright.llm.language_spans import document_languages, identify_languages, label_words, learn_languages

# Sentences made up for the test, a few words of each language.
WORDS = {
    "en": "the house which they with through would thing other where light their water night should",
    "de": "und das nicht werden schon zwischen einfach gehen über möchte heute straße immer durch wieder",
    "ru": "что когда только может время дом вода человек который теперь работа слово после жизнь дело",
}


def prose(rng, language, words):
    return " ".join(rng.choice(WORDS[language].split()) for _ in range(words)) + "."


def value(scores, path, switch):
    return sum(scores[i, k] for i, k in enumerate(path)) - switch * sum(a != b for a, b in itertools.pairwise(path))


def test_labels_are_the_best_path():
    rng = np.random.default_rng(0)
    for _ in range(150):
        lengths = rng.integers(0, 7, 6)
        scores = np.round(rng.normal(0, 2, (int(lengths.sum()), 3)), 3)
        labels, start = label_words(scores, lengths, 2.5), 0
        for length in lengths:
            part, mine = scores[start : start + length], labels[start : start + length]
            best = max((value(part, p, 2.5) for p in itertools.product(range(3), repeat=int(length))), default=0)
            assert value(part, mine, 2.5) == pytest.approx(best, abs=1e-6)
            start += length


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, 30), lang, 0) for i in range(120) for lang in WORDS] + [(999, "x", None, 0), (998, None, "en", 0)]
    return learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score int"))


def test_mixed_texts_fall_into_spans(spark, model):
    rng = random.Random(2)
    parts = [("de", 12), ("en", 30), ("ru", 9)]
    text = " ".join(prose(rng, lang, n) for lang, n in parts)
    [row] = identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).collect()
    assert [(s.lang, s.n_words) for s in row.spans] == parts
    assert row.lang_pred == "en" and 0 < row.score < 1


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "12 + 3 = 15 !?", "und", "время", "water", "日本語の文章", "the " * 200_000]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)] * 2, "doc_id long, text string, spans string")
    got = identify_languages(docs, model).collect()
    assert len(got) == 2 * len(texts)
    found = {r.doc_id: r for r in got}
    assert [found[i].lang_pred for i in range(7)] == ["und"] * 4 + ["de", "ru", "en"]
    assert found[7].lang_pred in WORDS and found[8].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got)
    assert identify_languages(docs.limit(0), model).count() == 0
    unlearned = learn_languages(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in identify_languages(docs, unlearned).collect()} == {"und"}


def test_held_out_documents_are_recognised(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", "text")
    pairs = document_languages(spark, tables).join(documents, "doc_id").filter("held_out and lang is not null and lang_pred != 'und'")
    rows = pairs.collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)

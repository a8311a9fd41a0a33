"""Mixing of sources without words, and of rows whose extra columns have names that the mix uses itself."""

import pytest

from tickwright.llm.mixing import mix_sources, mixed_documents

COLUMNS = "doc_id long, text string, source string, size string, epochs int, cut int, copies int, target int"


def test_a_source_without_words_gives_none(spark):
    rows = [(i, "one two three four", "a") for i in range(20)] + [(30, None, "b"), (31, "", "b"), (32, " \n", None)]
    found = {r.doc_id: r for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(found) == 23
    assert all((found[i].size, found[i].source_size, found[i].target, found[i].taken) == (0, 0, 0, 0) for i in (30, 31, 32))
    assert sum(r.taken for r in found.values()) == 120
    empty = spark.createDataFrame(rows[20:], "doc_id long, text string, source string")
    assert [r.taken for r in mix_sources(empty).collect()] == [0, 0, 0]


def test_extra_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(i, "some words here", "a", "large", 7, 8, 9, 10) for i in range(9)], COLUMNS)
    assert {(r.epochs, r.cut, r.copies) for r in mix_sources(docs).collect()} == {(7, 8, 9)}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r)[3:] for r in mixed.collect()} == {("large", 7, 8, 9, 10)}
    assert sum(len(r.text.split()) for r in mixed.collect()) == pytest.approx(1.5 * 27, abs=1)

"""The corpus pipeline on made-up documents: each stage's decisions take effect, and odd rows get through."""

import random

import corpus_pipeline
from tickwright.llm.piece_lattice import encode_pieces

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone garden window letter summer market bridge winter school doctor island forest morning village".split()


def story(seed):
    """Lines of made-up sentences, different for each seed."""
    rng = random.Random(seed)
    return "\n".join(f"The {' '.join(rng.choices(WORDS, k=9))} and {seed}{i}." for i in range(8))


def test_stages_pass_on_what_they_keep(spark, tmp_path):
    copied = "A line that stands in several of the documents and goes from all but one."
    texts = {i: story(i) for i in range(12)}
    texts |= {20: texts[3], 21: f"{story(21)}\n{copied}", 22: f"{story(22)}\n{copied}", 30: "too short", 31: None, 32: " \n", 33: "spam " * 300}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()] + [(None, story(40), None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert [f.name for f in kept.schema] == [part.split()[0] for part in DOCS.split(", ")]
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
    assert not {30, 31, 32, 33} & seen["quality rules"].keys() and set(range(12)) <= seen["quality rules"].keys()
    assert copied in seen["line dedup"][21] and copied not in seen["line dedup"][22]
    assert 3 in seen["near dedup"] and seen["near dedup"].keys() <= seen["line dedup"].keys()
    assert seen["mix"] and all(seen["near dedup"][i].startswith(text) for i, text in seen["mix"].items())  # a budget may end in a text
    assert encode_pieces(kept).count() == kept.count()


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""How many changed lines the search by fingerprint blocks finds, against comparing all lines."""

import random

import pytest

from tickwright.llm.line_dedup import dedup_lines, edit_distance

WORDS = [a + b for a in "ba ke li mo nu ra se ti vo zu".split() for b in "ban del fir gol han jun kep lum".split()]


def edited(rng, line, edits):
    line = line[:]
    for _ in range(edits):
        place = rng.randrange(len(line))
        line[place : place + rng.choice([0, 1, 1, 1])] = rng.choice([[], ["new" + rng.choice(WORDS)], ["new" + rng.choice(WORDS)]])
    return line


@pytest.mark.parametrize(("share", "least"), [(0.1, 0.97), (0.2, 0.9)])
def test_changed_lines_are_found(spark, share, least):
    rng = random.Random(3)
    originals = [rng.choices(WORDS, k=int(6 * (200 / 6) ** rng.random())) for _ in range(500)]
    changed = [edited(rng, line, max(1, int(share * len(line)))) for line in originals]
    similar = {
        len(originals) + i for i, b in enumerate(changed)
        if any(5 * abs(len(a) - len(b)) <= max(len(a), len(b)) >= 5 * edit_distance(a, b) for a in originals)
    }
    rows = [(i, " ".join(line)) for i, line in enumerate(originals + changed)]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("lines_removed > 0").collect()
    removed = {row.doc_id for row in found}
    assert len(similar) > 300
    assert removed <= similar
    assert len(removed) >= least * len(similar)

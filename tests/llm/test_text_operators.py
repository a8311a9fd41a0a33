"""Text operators against brute-force versions and laws, on small made-up rows with odd cases among them."""

import base64
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import xxhash

from tickwright.llm.components import connected_components
from tickwright.llm.edit_sketch import fingerprint_documents
from tickwright.llm.fertility import fertility_rules, keep_good_documents
from tickwright.llm.hamming import GrayIndex, near_links, shared_blocks
from tickwright.llm.license_scan import IDENTIFIERS, document_licenses, scan_licenses
from tickwright.llm.line_dedup import dedup_lines, edit_distance
from tickwright.llm.mixing import mix_sources, mixed_documents
from tickwright.llm.page_text import content_side, main_blocks, text_blocks
from tickwright.llm.piece_lattice import encode_pieces, lattice_for
from tickwright.llm.sharding import shard_records
from tickwright.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tickwright.llm.warc import archive_pages

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ke li mo nu ra se ti vo zu".split() for b in "ban del fir gol han jun kep lum".split()]


def prose(seed, words=60):
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(WORDS, k=12)) for _ in range(words // 12))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i) for i in range(12)]
    texts += [texts[0], texts[1] + " end", None, "", " \n\t", "one", "x" * 70_000, "ÄÖ ß 梦 ▁ a b", None]
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b"][i % 3], 0) for i, t in enumerate(texts)]
    rows += [(None, prose(50), None, None, None), (3, texts[3], "en", "a", 0)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def bits(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    marks = {r.doc_id: bits(r.text) for r in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for a, b in itertools.combinations(sorted(marks), 2):
            if (marks[a] ^ marks[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert all(r.fingerprint % (1 << 64) == marks[r.doc_id] for r in found if r.doc_id is not None)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*group.values(), None}


@pytest.mark.parametrize("rows", [None, 10**9, 10**12])
def test_near_links_connect_all_near_fingerprints_even_in_overfull_cells(spark, rows):
    rng = random.Random(5)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for code in list(codes)[:40]:
        codes |= {code ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(4)}
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = near_links(spark.createDataFrame([(c,) for c in signed], "code long"), "code", 4, cell_rows=5, rows=rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = {c: c for c in signed}
    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 4]
    for _ in range(8):
        for a, b in near:
            want[a] = want[b] = min(want[a], want[b])
    assert {c: found.get(c, c) for c in signed} == want


def test_gray_index_finds_each_pair_once():
    rng = np.random.default_rng(3)
    codes, cells = rng.integers(0, 1 << 9, 300).astype(np.uint64), rng.integers(0, 4, 300)
    found = [tuple(sorted(p)) for a, b in GrayIndex(cells, codes).near_pairs(2) for p in zip(a.tolist(), b.tolist(), strict=True)]
    want = [
        (i, j) for i, j in itertools.combinations(range(300), 2)
        if cells[i] == cells[j] and int(codes[i] ^ codes[j]).bit_count() <= 2
    ]
    assert sorted(found) == want


def test_line_dedup_keeps_first_occurrence(spark):
    line, other = "the quick brown fox jumps over 12 lazy dogs", "an entirely different line of several plain words"
    rows = [(2, f"{line}\nshort\n{other}", "x"), (1, f"{line.upper().replace('12', '99')}!\nshort", "y"), (3, None, None),
            (4, "", None), (None, line, "z"), (5, f"{other}\n{other}", "x")]
    found = {r.doc_id: (r.text, r.lines_removed) for r in dedup_lines(
        spark.createDataFrame(rows, "doc_id long, text string, line string")).collect()}
    assert found == {
        1: (rows[1][1], 0), 2: (other, 2), 3: (None, 0), 4: ("", 0), None: (line, 0), 5: ("", 2)
    }


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(5)
    lines = []
    for size in [5, 5, 6, 8, 9, 10, 14, 20, 24, 25, 27, 40] * 4:
        line = rng.choices(WORDS, k=size)
        changed = line[:]
        for i in rng.sample(range(size), size // 5):
            changed[i] = "changed" + rng.choice(WORDS)
        far = changed[:]
        far[changed.index(next(w for w in changed if not w.startswith("changed")))] = "further"
        lines += [line, rng.choice([changed, far])]
    lines += [["梦" * 3], ["梦" * 3], list("今日は天気がとても良いので散歩に行きます"), list("今日は天気がとても良いので買物に行きます")]
    lines += [["one"], ["one"], ["two"]]
    group = list(range(len(lines)))
    for a, b in itertools.combinations(range(len(lines)), 2):
        long = min(len("".join(lines[a])), len("".join(lines[b]))) >= 15
        if 5 * edit_distance(lines[a], lines[b]) <= long * max(len(lines[a]), len(lines[b])):
            group = [group[a] if g == group[b] else g for g in group]
    texts = [("" if len(line[-1]) == 1 else " ").join(line) for line in lines]
    rows = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if not r.lines_removed} == {group.index(g) for g in group}


def test_line_dedup_replaces_a_column_of_the_same_name(spark):
    rows = [(1, "the same words once more", 9), (2, "the same words once more", None)]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string, lines_removed int")).collect()
    assert sorted(tuple(r) for r in found) == [(1, "the same words once more", 0), (2, "", 1)]


def test_edit_distance():
    assert [edit_distance(*p) for p in (("kitten", "sitting"), ("", "ab"), ("ab", "ab"), ("abc", "bcd"))] == [3, 2, 0, 2]


def test_mix_meets_targets(docs):
    docs = docs.dropDuplicates(["doc_id"])
    rows = mix_sources(docs.withColumnRenamed("n_chars", "size")).collect()
    assert len(rows) == docs.count()
    total = sum(r.size for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert all(0 <= r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == pytest.approx(1.5 * total, abs=2)


@pytest.mark.parametrize("share", [0.3, 0.55, 1.0, 1.45])
def test_mix_meets_targets_among_repeated_rows(spark, share):
    rows = [(i, prose(i), "en", source, 0) for source in "ab" for i in (1, 2) for _ in range(7)]
    found = mix_sources(spark.createDataFrame(rows, DOCS), weights=(1,), total_share=share).collect()
    assert len(found) == len(rows)
    for source in "ab":
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) == round(share * 7 * 120)
        assert all(0 <= r.taken <= 2 * r.size for r in own)


def test_near_dedup_keeps_one_row_of_a_group(spark):
    texts = [prose(i) for i in range(3)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[1]), (4, texts[2]), (None, texts[2]), (4, "apart"), (4, "apart")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, texts[0]), (2, texts[1]), (4, texts[2]), (4, "apart"), (None, texts[2])], key=str)


def test_shards_are_gapless_and_even(docs):
    rows = shard_records(docs, shards=4, ranges=8).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.size == len((r.text or "").encode()) + 8 for r in rows)


def test_licenses(spark):
    text = "Released under the MIT License. Licensed under the Apache License, Version 2.0; GNU general PUBLIC license"
    rows = [(1, text), (2, None), (3, "submit licenses"), (4, "CC BY-SA 4.0")]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {m.label for m in found[1].kept} == {"mit", "apache-2.0", "gpl"}
    assert sorted(m.start for m in found[1].matches if m.phrase) == [3, 8, 13]
    assert found[2].n_words == 0 and not found[2].matches and not found[3].matches
    assert {m.label for m in found[4].kept} == {"cc-by-sa"}


def test_license_texts_that_do_not_name_themselves(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software",
        "bsd": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
        " that the following conditions are met:",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "mpl-2.0": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    }
    found = scan_licenses(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    assert all({m.label for m in r.kept} == {r.name} for r in found) and len(found) == len(texts)


@pytest.mark.parametrize(
    "text,labels",
    [
        ("// SPDX-License-Identifier: MIT", {"mit"}), ("# SPDX-License-Identifier: MPL-2.0", {"mpl-2.0"}),
        ("SPDX-License-Identifier: ISC", {"isc"}), ("SPDX-License-Identifier: Apache-2.0 OR MIT", {"apache-2.0", "mit"}),
        ("SPDX-License-Identifier: BSL-1.0", {"bsl-1.0"}), ("SPDX-License-Identifier: Zlib", {"zlib"}),
        ("This crate is licensed under MIT.", {"mit"}), ("released under the LGPLv3", {"lgpl"}), ("Code: AGPLv3", {"agpl-3.0"}),
        ("licensed under the Unlicense", {"unlicense"}), ("The unlicense dog owner", set()), ("Er kam mit der Vim und Ruby", set()),
    ],
)
def test_license_identifiers(spark, text, labels):
    [row] = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {m.label for m in row.kept} == labels


def test_each_license_identifier_is_found(spark):
    names = IDENTIFIERS.split()
    rows = [(i, f"/* SPDX-License-identifier: {name} */") for i, name in enumerate(names)]
    found = {r.doc_id: [m.label for m in r.kept] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(len(found[i]) == 1 and found[i][0].split("-")[0] == name.lower().split("-")[0] for i, name in enumerate(names))


def test_fertility_rules_judge_odd_texts(docs):
    found = {r.doc_id: r for r in fertility_rules(docs).collect()}
    assert found[0].n_words == 60 and found[0].kept
    assert all(found[i].base_failed and not found[i].kept for i in (14, 15, 16, 17))
    assert {r.doc_id for r in keep_good_documents(docs).collect()} == {i for i, r in found.items() if r.kept}


def test_fertility_rules_keep_prose_in_scripts_spelt_in_bytes(spark):
    prose = {
        "am": "የሰው ልጅ ሁሉ ሲወለድ ነጻና በክብርና በመብትም እኩልነት ያለው ነው። የተፈጥሮ ማስተዋልና ሕሊና ስላለው አንዱ ሌላውን በወንድማማችነት መንፈስ መመልከት ይገባዋል።",
        "gu": "પ્રતિષ્ઠા અને અધિકારોની દૃષ્ટિએ સર્વ માનવો જન્મથી સ્વતંત્ર અને સમાન હોય છે. તેમનામાં વિચારશક્તિ અને અંતઃકરણ હોય છે અને તેમણે પરસ્પર બંધુત્વની ભાવનાથી વર્તવું જોઇએ.",
        "pa": "ਸਾਰਾ ਮਨੁੱਖੀ ਪਰਿਵਾਰ ਆਪਣੀ ਮਹਿਮਾ, ਸ਼ਾਨ ਅਤੇ ਹੱਕਾਂ ਦੇ ਪੱਖੋਂ ਜਨਮ ਤੋਂ ਹੀ ਆਜ਼ਾਦ ਹੈ ਅਤੇ ਸੁਤੇ ਸਿੱਧ ਸਾਰੇ ਲੋਕ ਬਰਾਬਰ ਹਨ।",
    }
    rng = random.Random(3)
    noise = " ".join("".join(chr(rng.randrange(0xE000, 0xF000)) for _ in range(5)) for _ in range(40))  # made up: no letters
    rows = [(i, text, lang) for i, (known, text) in enumerate(prose.items()) for lang in (known, None)]
    rows += [(9, noise, None), (9, prose["gu"], "en"), (9, "ગ ગ ગ ગ " * 20, "gu")]
    found = fertility_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert all(r.kept == (r.doc_id < 9) for r in found)


def test_pieces_decode_and_rank(docs):
    rows = encode_pieces(docs).collect()
    assert len(rows) == docs.count() and all(r.decodes for r in rows)
    lattice = lattice_for(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 3)
    for word in (" thereon", " Über", "\n", " 梦x"):
        ways = lattice.segment(word)
        assert [s for s, _ in ways] == sorted((s for s, _ in ways), reverse=True)
        assert ways[0][0] == lattice.forward(word)[1][0]


def test_pieces_of_a_text_equal_those_of_an_uncut_lattice(spark):
    texts = ['He said "no." Then (see a.b), "yes",\r\nand m².', "f(x)[0], {a_b}.  ...and '../x_1', don't", "हिन्दी, ไทย. 梦。(a)"]
    lattice = lattice_for(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 3)
    found = encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        ways = lattice.segment(" " + texts[row.doc_id])
        assert row.decodes and row.score == pytest.approx(ways[0][0] / 10_000)
        assert [a.loss for a in row.alternatives] == pytest.approx([(ways[0][0] - score) / 10_000 for score, _ in ways[1:]])


def test_edited_texts_are_nearer_than_next_texts(docs):
    ids = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text or "" for r in ids.collect()}
    for row in fingerprint_documents(ids).collect():
        own, after = texts[row.doc_id], texts[(row.doc_id + 1) % len(texts)]
        cut = len(own) // 4
        edited = own[: len(own) - cut] + after[:cut]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(own) > 100 and row.doc_id < 11:
            assert row.near_edited > row.near_next


def test_minimum_cut_equals_brute_force():
    rng = random.Random(1)
    for _ in range(100):
        n = rng.randint(1, 6)
        scores = [rng.randint(-5, 5) for _ in range(n)]
        edges = [{} for _ in range(n)]
        for a, b in itertools.combinations(range(n), 2):
            if rng.random() < 0.5:
                edges[a][b] = edges[b][a] = rng.randint(1, 4)
        weights = [(a, b, w) for a in range(n) for b, w in edges[a].items() if a < b]

        def cost(side, scores=scores, weights=weights):
            wrong = sum(abs(s) for s, kept in zip(scores, side, strict=True) if (s > 0) != bool(kept))
            return wrong + sum(w for a, b, w in weights if side[a] != side[b])

        assert cost(content_side(scores, edges)) == min(map(cost, itertools.product([0, 1], repeat=n)))


def test_main_text():
    page = (
        "<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>Some  &amp; more words,\nlong enough.</p>"
        "<div class='comments'><p>I like this very much, thank you all.</p></div></article><footer>End</footer>"
    )
    assert main_blocks(page)[0] == ["Title", "Some & more words, long enough."]
    assert main_blocks("") == ([], 0)


@pytest.mark.parametrize(
    "wrapper",
    ["div class='content-sidebar-wrap'", "main class='has-sidebar'", "article class='post no-comments'", "form id=aspnetForm",
     "div class='sidebar left'", "div"],
)
def test_main_text_inside_wrappers_named_like_boilerplate(wrapper):
    story = [f"{prose(i, 36).replace(chr(10), ' ')}." for i in range(4)]
    page = (
        f"<body><{wrapper}><nav><a href=x>Home</a> <a href=y>News</a></nav>{''.join(f'<p>{p}</p>' for p in story)}"
        f"<div class=sidebar><p>Most read today</p></div></{wrapper.split()[0]}><footer>All rights reserved</footer>"
    )
    assert main_blocks(page)[0] == story


def test_main_text_keeps_headings_lists_and_short_paragraphs_of_an_article_in_a_plain_element():
    story = [f"{prose(i, 17).replace(chr(10), ' ')}." for i in range(3)]
    page = (
        f"<body><div><a href=x>Home</a> <a href=y>News</a></div><div><h1>Old bridge</h1><p>{story[0]}</p><h2>Why now</h2>"
        f"<p>{story[1]}</p><ul><li>New deck<li>New rails<li>New lamps</ul><p>Costs: <math><mi>x</mi></math></p><p>{story[2]}</p></div>"
        "<div><h3>Most read</h3><ul><li><a href=z>Weather</a><li>Sport</ul></div><div>Copyright 2020 Example Ltd</div></body>"
    )
    kept = ["Old bridge", story[0], "Why now", story[1], "New deck", "New rails", "New lamps", "Costs: x", story[2]]
    assert main_blocks(page)[0] == kept


def test_elements_whose_end_tag_is_left_out_do_not_nest():
    page = "<ul><li>a<li>b<ul><li>c<li>d</ul><li>e</ul><table><tr><td>f<tr><td>g</table><dl><dt>h<dd>i<dt>j</dl>"
    blocks, tree = text_blocks(page)
    assert [(b.text, tree.depths[b.element]) for b in blocks] == [
        ("a", 2), ("b", 2), ("c", 4), ("d", 4), ("e", 2), ("f", 2), ("g", 2), ("h", 2), ("i", 2), ("j", 2)
    ]


def test_main_text_leaves_out_comments_longer_than_the_article():
    story, comments = prose(1, 36).replace("\n", " ") + ".", [prose(i, 24).replace("\n", " ") for i in range(9)]
    page = f"<article><p>{story}</p></article><div id=comments>{''.join(f'<p>{c}</p>' for c in comments)}</div>"
    assert main_blocks(page)[0] == [story]


def test_archives_round_trip(spark):
    rows = [(1, "http://a b", "x"), (2, None, "x"), (3, "u", None), (None, "u", "y"), (5, "ü", "WARC/1.1\r\n\r\n")]
    found = {tuple(r) for r in archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    name = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert found == {
        (1, 1, name("x"), "revisit", 2), (2, 1, name("x"), "response", None), (3, 0, name(""), "response", None),
        (None, 1, name("y"), "response", None), (5, 12, name("WARC/1.1\r\n\r\n"), "response", None),
    }


def test_archived_pages_that_share_an_id_each_follow_their_own_payload(spark):
    rows = [(1, "u", "x"), (1, "u", "y"), (2, "u", "x"), (3, "u", "z"), (3, "u", "z"), (4, "u", None), (4, "u", "y")]
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    name = {base64.b32encode(hashlib.sha1(t.encode()).digest()).decode(): t for t in ("", "x", "y", "z")}
    assert sorted((r[0], name[r[2]], r[3], r[4] or 0) for r in found) == [
        (1, "x", "revisit", 2), (1, "y", "revisit", 4), (2, "x", "response", 0), (3, "z", "response", 0), (3, "z", "response", 0),
        (4, "", "response", 0), (4, "y", "response", 0),
    ]


@pytest.mark.parametrize(
    "operator",
    [near_duplicate_groups, dedup_lines, mix_sources, shard_records, scan_licenses, fertility_rules, encode_pieces, fingerprint_documents],
)
def test_empty_table_gives_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_license_query_columns(spark, tables_root):
    found = document_licenses(spark, f"{tables_root}/sf0.001")
    assert found.columns[:8] == "doc_id n_words n_base first_word last_word base_labels labels score".split()
    assert found.count() > 0


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_near_fingerprints_share_blocks_whatever_their_number(distance):
    rng = random.Random(distance)
    for rows in (0, 10**6, 10**9, 10**11):
        found = shared_blocks(rows, distance, 4096)
        masks = [sum((1 << b) - (1 << a) for a, b in blocks) for blocks in found]
        for _ in range(300):
            difference = sum(1 << b for b in rng.sample(range(64), distance))
            assert any(difference & mask == 0 for mask in masks)


def test_copies_of_a_fingerprint_stay_few_as_cells_get_smaller():
    copies = []
    for cell_rows in (4096, 64, 1):
        found = shared_blocks(10**9, 4, cell_rows)
        bits = min(sum(b - a for a, b in blocks) for blocks in found)
        copies.append(len(found) * max(1, 10**9 / 2**bits / cell_rows))
    assert copies == sorted(copies) and copies[0] <= 15 and copies[-1] <= 70

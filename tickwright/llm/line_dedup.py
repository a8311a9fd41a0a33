"""Corpus-wide removal of repeated lines, exact or nearly so.

Lines are compared in a normal form: lower case, digits as 0, punctuation and
spacing ignored.  Equal lines form a group, however short they are.  Longer lines
are also linked when at most one word in five differs.

Such lines are found by SimHash.  A line's fingerprint consists of many blocks, and
each word votes on the bits of a few of them only.  An edit leaves the other blocks
as they are, so similar lines almost always agree on a whole block.  Lines that
agree on one meet, and the edit distance of their word sequences confirms each
link.  Blocks travel packed in arrays until it is known which of them lines share;
most meet no partner.  Of every connected group of lines, the first occurrence in the corpus stays.
"""

from __future__ import annotations

import os.path
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.frames import broadcast_if_small, spread_small_input
from tickwright.llm.components import connected_components
from tickwright.llm.frames import large_tables, saved, sums, text_slices, whole_groups
from tickwright.llm.hamming import join_labels

MIN_CHARS = 15
WORDS_PER_EDIT = 5  # one edit in five words is a similarity of 0.8
BLOCKS = 20
VOTERS = 3.5  # words that vote on a block, on average
SHORT_BYTES, SHORT_WEIGHT = 3, 0.3  # short words are common and tell little, so they vote less often
LONG_LINE = 16  # from so many words on, a block needs three different voters, else two
CELL_ROWS = 2048
SAMPLED = 64  # one line in so many is counted to find blocks that very many lines share
TEXT_ROWS = 20_000
PACKED_LINES = 100_000  # lines whose blocks are packed at once
BIN_BLOCKS = 250_000
VERIFIED_AT_ONCE = 512
SLOTS = 32
WIDE = 8
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse
BLOCK_FACTORS = np.random.default_rng(1).integers(1 << 31, size=BLOCKS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
BIT_PER_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)).view(np.uint64)  # the eight bits of a byte, a byte each
HASH_MIX = np.array([0xD6E8FEB86659FD93, 0xD6E8FEB86659FD93], np.uint64)

PLAIN = bytes(
    48 if chr(b).isdigit() and b < 128 else b if b >= 128 or chr(b).isalpha() or b == 10 else 32 for b in range(256)
)

# A character of a script that writes no spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = re.compile(
    rb"[\xe0\xe1\xe3-\xe9](?:(?<=\xe0)[\xb8-\xbb]|(?<=\xe1)[\x80-\x82\x9e\x9f]|(?<=[\xe3-\xe9])[\x80-\xbf])[\x80-\xbf]"
)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[start:end]``, equal for equal runs wherever they stand.

    A run's hash is a polynomial of its values, which two running totals give for
    all runs at once; dividing by the power at its start takes its place out of it.
    """
    terms = np.cumprod(np.full(len(values), HASH_BASE))
    terms *= values
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, out=terms)])
    found = (totals[ends] - totals[starts]) * np.cumprod(np.full(len(totals), pow(int(HASH_BASE), -1, 1 << 64), np.uint64))[starts]
    for factor in HASH_MIX:
        found = (found ^ (found >> np.uint64(32))) * factor
    return found ^ (found >> np.uint64(32))


def normal_form(text: str) -> bytes:
    """Words in normal form, still with the line breaks and spaces between them.

    Where a script has no spaces, each character is a word.
    """
    return UNSPACED.sub(rb" \g<0> ", text.lower().encode().translate(PLAIN))


def normal_lines(text: str) -> list[list[bytes]]:
    """The words of each line in normal form."""
    return [line.split() for line in normal_form(text).split(b"\n")]


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Insertions, deletions and replacements from ``a`` to ``b``, a column of the table at a time as bits."""
    shared = len(os.path.commonprefix([a, b]))
    a, b = a[shared:], b[shared:]
    shared = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[: len(a) - shared], b[: len(b) - shared]
    if not a or not b:
        return len(a) + len(b)
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    rises, falls, distance = full, 0, len(a)
    for item in b:
        match = places.get(item, 0)
        level = (((match & rises) + rises) ^ rises) | match | falls
        up, down = falls | full & ~(level | rises), rises & level
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 | 1, down << 1
        crossed = match | falls
        rises, falls = full & (down | ~(crossed | up)), full & up & crossed
    return distance


def similar(a: Sequence, b: Sequence) -> bool:
    allowed = max(len(a), len(b)) // WORDS_PER_EDIT
    return abs(len(a) - len(b)) <= allowed and edit_distance(a, b) <= allowed


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def votes_to_bits(lines: np.ndarray, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line, bits, number of voters) for 32-bit hashes of voters in order of their lines; a bit is 1 if over half have it."""
    starts = np.flatnonzero(np.diff(lines, prepend=-1))
    n = np.diff(np.append(starts, len(lines)))
    if not len(starts):
        return lines, voters.astype(np.uint32), n
    counts = np.stack([np.add.reduceat(BIT_PER_BYTE[voters >> np.uint64(s) & np.uint64(255)], starts) for s in (0, 8, 16, 24)], axis=1)
    bits = counts.view(np.uint8) > np.minimum(n // 2, 255)[:, None]
    return lines[starts], np.packbits(bits, axis=1).view(np.uint32).ravel(), n


def blocks_without_a_word(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The line number above 32 bits that stand for all words of a line, and for all but each one of them."""
    starts = np.cumsum(sizes) - sizes
    line = np.repeat(np.arange(len(sizes)), sizes)
    terms = words * HASH_BASE
    terms ^= terms >> np.uint64(29)
    totals = np.add.reduceat(terms, starts) if len(starts) else terms
    found = np.concatenate([totals, totals[line] - terms]) * HASH_BASE
    return np.concatenate([np.arange(len(sizes)), line]).astype(np.uint64) << np.uint64(32) | found >> np.uint64(32)


def fingerprint_blocks(words: np.ndarray, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint blocks of lines of ``sizes`` words each, in order of the lines, and how many each line has.

    ``words`` are hashes and ``letters`` their lengths in bytes.  Different words have
    one vote each, however often they stand in the line.  Lines in which only one edit
    is allowed have few words to vote; they give what is left without each word instead.
    """
    line = np.repeat(np.arange(len(sizes)), sizes)
    one_edit = (sizes >= WORDS_PER_EDIT - 1) & (sizes <= 2 * WORDS_PER_EDIT)
    found = [blocks_without_a_word(words[one_edit[line]], sizes[one_edit])]
    found[0] += (np.flatnonzero(one_edit) - np.arange(one_edit.sum())).astype(np.uint64)[found[0] >> np.uint64(32)] << np.uint64(32)

    several = (sizes >= 2 * WORDS_PER_EDIT - 1)[line]
    words, line = words[several], line[several]
    weights = np.where(letters[several] <= SHORT_BYTES, SHORT_WEIGHT, 1.0)
    shares = VOTERS * weights / np.bincount(line, weights, len(sizes))[line]
    limits = (np.minimum(shares, 0.5) * (1 << 32)).astype(np.uint32)
    draws = (words >> np.uint64(32)).astype(np.uint32)
    ballots = line.astype(np.uint64) << np.uint64(32) | words & np.uint64(0xFFFFFFFF)
    for factor in BLOCK_FACTORS:
        votes = distinct_sorted(ballots[draws * factor < limits])
        lines, bits, voters = votes_to_bits((votes >> np.uint64(32)).astype(np.int64), votes & np.uint64(0xFFFFFFFF))
        enough = voters >= np.where(sizes[lines] >= LONG_LINE, 3, 2)
        found.append(lines[enough].astype(np.uint64) << np.uint64(32) | bits[enough])
    blocks = distinct_sorted(np.concatenate(found))
    return blocks.astype(np.uint32).view(np.int32), np.bincount((blocks >> np.uint64(32)).astype(np.int64), minlength=len(sizes))


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive lists of ``sizes`` values each."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists one after another, and the size of each list."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def line_marks(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, line, key, size, sketch, blocks) of every line with a word; only lines of ``min_chars`` or more have blocks.

    Each word flips one bit of the sketch, so an edit changes at most two.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            n_lines = np.array([text.count("\n") + 1 for text in texts])
            symbols = np.frombuffer(normal_form("\n".join(texts)), np.uint8)
            edges = np.flatnonzero(np.diff(symbols > 32, prepend=False, append=False))
            starts, ends = edges[::2], edges[1::2]
            words = run_hashes(symbols, starts, ends)

            breaks = np.append(np.flatnonzero(symbols == 10), len(symbols))
            last = np.searchsorted(starts, breaks)
            sizes = np.diff(last, prepend=0)
            chosen = np.flatnonzero(sizes)
            first, last, sizes = last[chosen] - sizes[chosen], last[chosen], sizes[chosen]
            keys = run_hashes(words, first, last)
            chars = sums((symbols > 32) & (symbols & 0xC0 != 0x80), breaks)[chosen]
            long = chars >= min_chars
            compared = np.repeat(long, sizes)
            blocks, n_blocks = fingerprint_blocks(words[compared], (ends - starts)[compared], sizes[long])
            counts = np.zeros(len(chosen), np.int64)
            counts[long] = n_blocks
            flips = np.uint64(1) << (words >> np.uint64(58))
            sketches = np.bitwise_xor.reduceat(flips, first) if len(first) else flips
            rows = np.repeat(np.arange(len(texts)), n_lines)[chosen]
            places = chosen - (np.cumsum(n_lines) - n_lines)[rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)),
                    pa.array(places.astype(np.int32)),
                    pa.array(keys.view(np.int64)),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(sketches.view(np.int64)),
                    lists(blocks, counts),
                ],
                ["doc_id", "line", "key", "size", "sketch", "blocks"],
            )

    source = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    schema = "doc_id long, line int, key long, size int, sketch long, blocks array<int>"
    return spread_small_input(source).mapInArrow(mark, schema)


def with_line_text(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The normal form of chosen lines: (key, line_text) for ``lines(key, doc_id, line)``."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
                normal = normal_lines(text or "")
                rows += [
                    {"key": w["key"], "line_text": b" ".join(normal[w["line"]]).decode()}
                    for w in wanted
                    if w["line"] < len(normal)
                ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    kinds = [("key", pa.int64()), ("line_text", pa.string())]
    wanted = lines.groupBy("doc_id").agg(F.collect_list(F.struct("line", "key")).alias("wanted"))
    picked = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id").select("text", "wanted")
    return picked.mapInArrow(pick, "key long, line_text string").dropDuplicates(["key"])


def equal_neighbours(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of some sorted values begin a run of equal ones, and which stand in a run of two or more."""
    first = np.diff(values, prepend=~values[:1]) != 0
    return first, ~(first & np.append(first, True)[1:])


def shared_blocks(lines: DataFrame) -> DataFrame:
    """(key, block) for each fingerprint block that a line of ``lines(key, blocks)`` shares with another one.

    The blocks of many lines are packed into a few arrays, a bin for each range of
    hashed blocks.  What lines of one such pack share is known at once: only a
    stand-in with key 0 goes to the block's bin, to tell the lines of other packs.  So
    a block that very many lines share makes no bin large.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bins = max(tasks, lines.filter("size(blocks) > 0").count() * BLOCKS // BIN_BLOCKS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in large_tables(batches, PACKED_LINES):
            blocks, counts = flat(table.column("blocks"))
            order = np.argsort(blocks)
            blocks, keys = blocks[order], np.repeat(table.column("key").to_numpy(), counts)[order]
            first, shared = equal_neighbours(blocks)
            places = (blocks.view(np.uint32) * BLOCK_FACTORS[0]).astype(np.int64) * bins >> 32
            stand_ins = first & shared
            places = np.concatenate([np.where(shared, bins + keys % bins, places), places[stand_ins]])
            keys = np.concatenate([keys, np.zeros(stand_ins.sum(), np.int64)])
            blocks = np.concatenate([blocks, blocks[stand_ins]])
            order = np.argsort(places, kind="stable")
            found, counts = np.unique(places, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), lists(keys[order], counts), lists(blocks[order], counts)], ["bin", "keys", "blocks"]
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bin", 1):
            keys, sizes = flat(table.column("keys"))
            blocks, _ = flat(table.column("blocks"))
            known = np.repeat(table.column("bin").to_numpy() >= bins, sizes)
            open_keys, open_blocks = keys[~known], blocks[~known]
            order = np.argsort(open_blocks)
            order = order[equal_neighbours(open_blocks[order])[1]]
            order = order[open_keys[order] != 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([keys[known], open_keys[order]])), pa.array(np.concatenate([blocks[known], open_blocks[order]]))],
                ["key", "block"],
            )

    packed = lines.select("key", "blocks").mapInArrow(pack, "bin long, keys array<long>, blocks array<int>")
    return packed.repartition(tasks, "bin").sortWithinPartitions("bin").mapInArrow(meet, "key long, block int")


def deal_by_blocks(lines: DataFrame) -> DataFrame:
    """A row for each block of each line, with the ``cell`` in which lines that agree on the block meet.

    Where very many lines share a block, they are split into chunks by their keys,
    and each pair of chunks is a cell of its own.  A sample tells which blocks these
    are; it decides only how the work is spread.  A cell number holds the block
    above the two chunks.
    """
    members = lines.select("*", F.explode("blocks").alias("block"))
    overfull = (
        members.filter(F.pmod(F.xxhash64("key"), F.lit(SAMPLED)) == 0).groupBy("block").count()
        .filter(F.col("count") * SAMPLED > CELL_ROWS)
        .select("block", F.least(F.ceil(F.col("count") * SAMPLED / CELL_ROWS), F.lit(1 << 16)).cast("int").alias("chunks"))
    )
    chunks = F.coalesce("chunks", F.lit(1))
    low, high = F.least("chunk", "partner"), F.greatest("chunk", "partner")
    return (
        members.join(broadcast_if_small(overfull), "block", "left")
        .withColumn("chunk", F.pmod(F.xxhash64("key", F.lit(1)), chunks).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select(
            (F.shiftleft(F.col("block").cast("long"), 32) + F.shiftleft(low.cast("long"), 16) + high).alias("cell"),
            "key", "size", "sketch", "blocks", F.when(F.col("chunk") != F.col("partner"), F.col("chunk")).otherwise(-1).alias("side"),
        )
    )


def by_cell(rows: DataFrame) -> DataFrame:
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "cell").sortWithinPartitions("cell")


def slotted(blocks: pa.ChunkedArray) -> np.ndarray:
    """A row of ``SLOTS`` places for each list of blocks, each block in the place that its last bits name; 0 where none is."""
    lists = blocks.combine_chunks()
    rows, values = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
    places = np.zeros((len(lists), SLOTS), np.int32)
    places[rows, values & SLOTS - 1] = values
    return places


def meet_first(places: np.ndarray, met: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs are to be compared in this cell: of the blocks that two lines share, one is chosen for both."""
    shared = (places[left] == places[right]) & (places[left] != 0)
    first = shared.argmax(axis=1)
    return ~shared[np.arange(len(left)), first] | (places[left, first] == met[left])


def possible_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of pairs of rows of one cell whose sizes and sketches allow them to be similar, each pair once.

    With a column ``blocks``, pairs that meet in several cells are given in one of them only.
    """
    cells, sizes, sides = (table.column(name).to_numpy() for name in ("cell", "size", "side"))
    sketches = table.column("sketch").to_numpy().view(np.uint64)
    places = slotted(table.column("blocks")) if "blocks" in table.column_names else None
    at, step = np.arange(len(cells)), 1
    while len(at := at[: np.searchsorted(at, len(cells) - step)]):
        at = at[cells[at] == cells[at + step]]
        a, b = at, at + step
        allowed = np.maximum(sizes[a], sizes[b]) // WORDS_PER_EDIT
        near = (np.abs(sizes[a] - sizes[b]) <= allowed) & (np.bitwise_count(sketches[a] ^ sketches[b]) <= 2 * allowed)
        near &= (sides[a] != sides[b]) | (sides[a] < 0)  # lines of one chunk meet in its own cell
        a, b = a[near], b[near]
        if places is not None and len(a):
            here = meet_first(places, cells >> 32, a, b)
            a, b = a[here], b[here]
        if len(a):
            yield a, b
        step += 1


def with_possible_partner(members: DataFrame) -> DataFrame:
    """The rows of ``members`` that another row of their cell may be similar to."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            paired = np.zeros(table.num_rows, bool)
            for left, right in possible_pairs(table):
                paired[left] = paired[right] = True
            yield from table.filter(pa.array(paired)).to_batches()

    return by_cell(members).mapInArrow(choose, members.schema)


def wide_sketches(lines: list[str]) -> np.ndarray:
    """A row of ``WIDE`` 64-bit numbers for each line, in which each word flips one bit."""
    symbols = np.frombuffer("\n".join(lines).encode(), np.uint8)
    edges = np.flatnonzero(np.diff(symbols > 32, prepend=False, append=False))
    words = run_hashes(symbols, edges[::2], edges[1::2])
    first = np.searchsorted(edges[::2], np.append(0, np.flatnonzero(symbols == 10)))
    flips = np.zeros((len(words), WIDE), np.uint64)
    flips[np.arange(len(words)), words % np.uint64(WIDE)] = np.uint64(1) << (words >> np.uint64(58))
    return np.bitwise_xor.reduceat(flips, first, axis=0)


def similar_lines(members: DataFrame, line_texts: DataFrame) -> DataFrame:
    """Links (a, b) between keys that connect all similar lines that share a cell."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", TEXT_ROWS):
            keys, row_key = np.unique(table.column("key").to_numpy(), return_inverse=True)
            texts = table.column("line_text").to_pylist()
            lines, sketches, sizes = [text.split() for text in texts], wide_sketches(texts), table.column("size").to_numpy()
            labels = np.arange(len(keys))
            for left, right in possible_pairs(table):
                flipped = np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
                near = flipped <= 2 * (np.maximum(sizes[left], sizes[right]) // WORDS_PER_EDIT)
                left, right = left[near], right[near]
                while True:
                    apart = labels[row_key[left]] != labels[row_key[right]]  # lines already connected need no check
                    left, right = left[apart], right[apart]
                    if not len(left):
                        break
                    some = zip(left[:VERIFIED_AT_ONCE].tolist(), right[:VERIFIED_AT_ONCE].tolist(), strict=True)
                    true = np.array([(a, b) for a, b in some if similar(lines[a], lines[b])], np.int64)
                    if len(true):
                        labels = join_labels(labels, row_key[true[:, 0]], row_key[true[:, 1]])
                    left, right = left[VERIFIED_AT_ONCE:], right[VERIFIED_AT_ONCE:]
            linked = np.flatnonzero(labels != np.arange(len(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[labels[linked]])], ["a", "b"])

    return by_cell(members.join(line_texts, "key")).mapInArrow(verify, "a long, b long")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line) of every line that repeats an earlier one; line numbers start at 0.

    The first occurrence is that with the smallest (doc_id, line).
    """
    marks = saved(line_marks(docs, min_chars), "lines")
    distinct = saved(
        marks.groupBy("key").agg(
            F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"),
            *[F.first(name).alias(name) for name in ("size", "sketch", "blocks")],
        ),
        "distinct-lines",
    )
    shared = shared_blocks(distinct).groupBy("key").agg(F.collect_list("block").alias("blocks"))  # no more than a line has
    met = saved(shared.join(distinct.select("key", "size", "sketch"), "key"), "meeting-lines")
    members = saved(with_possible_partner(deal_by_blocks(met)), "near-lines")
    candidates = distinct.join(members.select("key").distinct(), "key").select("key", "first.*")
    texts = saved(with_line_text(docs, candidates), "line-texts")
    groups = connected_components(similar_lines(members, texts))

    grouped = distinct.select("key", "first", "n").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "component", F.coalesce("component", "key")
    )
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("total")).filter("total > 1")
    repeats = grouped.join(kept, "component").select("key", "kept")
    return marks.join(repeats, "key").filter(F.struct("doc_id", "line") != F.col("kept")).select("doc_id", "line")


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without repeated lines, and a column ``lines_removed``.

    Lines of fewer than ``min_chars`` letters and digits go only if an earlier line
    has the same words.  Lines without a letter or digit stay, as do null texts and
    rows without a doc_id.  Rows with the same doc_id count as
    copies of one document and lose the same lines.  A text may end up empty.
    All columns of ``docs`` are kept, but the new one replaces a column of the same
    name; an empty table gives an empty result.
    """
    docs = docs.drop("lines_removed")
    removed = repeated_lines(docs, min_chars).groupBy("doc_id").agg(F.collect_set("line").alias("__removed"))
    joined = docs.join(removed, "doc_id", "left").select(
        *docs.columns, F.coalesce(F.size("__removed"), F.lit(0)).cast("long").alias("lines_removed"), "__removed"
    )
    columns = [*docs.columns, "lines_removed"]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            changed = pc.fill_null(pc.greater(batch.column("lines_removed"), 0), False)
            shorter = [
                text and "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
                for text, gone in zip(
                    texts.filter(changed).to_pylist(), map(set, batch.column("__removed").filter(changed).to_pylist()), strict=True
                )
            ]
            texts = pc.replace_with_mask(texts, changed, pa.array(shorter, texts.type))
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts).select(columns)

    return joined.mapInArrow(rewrite, joined.drop("__removed").schema)


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without lines that repeat elsewhere, and how many lines went."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return dedup_lines(docs.select("doc_id", "text"))

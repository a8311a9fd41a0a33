"""Quality rules on tokeniser fertility: how well a public vocabulary fits a text.

Prose in a language that a vocabulary covers gives a few characters per token,
hardly any byte-fallback tokens and a token entropy that fits its length.
Gibberish, binary remains and endless repetition fall outside these bands.
Scripts whose letters the vocabulary lacks are spelt in bytes, so texts in them
have a band of their own.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.frames import spread_small_input
from tickwright.llm.frames import WordTable, as_bytes, sums, text_slices

PIECE_MODEL = "piece_bpe_32k.model"
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
VOCABULARY_LIMIT = 300_000  # distinct words remembered by a task before it starts afresh


@dataclass(frozen=True)
class Band:
    """Accepted ranges: characters per token, shares of byte-fallback and of symbol tokens, and entropy in bits.

    The entropy of n tokens is at most log2(n), so the lower limit is a share of
    log2(min(n, ``saturation``)).
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    max_symbol_share: float
    min_entropy_share: float
    saturation: int = 256


# Bands per language code; the entry for None serves every other language in a script that the vocabulary covers.
BANDS: dict[str | None, Band] = {
    "en": Band(1.5, 8.0, 0.10, 0.20, 0.45),
    "de": Band(1.3, 8.0, 0.10, 0.20, 0.45),
    "fr": Band(1.3, 8.0, 0.10, 0.20, 0.45),
    "es": Band(1.3, 8.0, 0.10, 0.20, 0.45),
    None: Band(0.3, 12.0, 0.70, 0.40, 0.35),
}
# Up to four bytes spell a letter, and all but the last of them hardly vary.
SPELT_BAND = Band(0.2, 12.0, 1.0, 0.40, 0.25)
COVERED_LETTERS = 64  # a script with pieces for so many letters, or for most of its letters, is covered
SCRIPT_POINTS = 0x20000  # letters beyond are Han

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " chars_per_token double, fallback_share double, symbol_share double, token_entropy double,"
    " base_failed boolean, kept boolean"
)


class WordTokens(WordTable):
    """The tokens of words in a piece vocabulary, and which tokens are byte fallbacks or symbols."""

    def __init__(self, model: str):
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_file=model)
        super().__init__(lambda words: encoder.encode([w.decode() for w in words], num_threads=1), VOCABULARY_LIMIT)
        pieces = range(encoder.vocab_size())
        self.fallback = np.array([encoder.is_byte(i) for i in pieces])
        bare = [encoder.id_to_piece(i).replace("▁", "") for i in pieces]
        self.symbol = np.array([bool(p) and not any(map(str.isalnum, p)) for p in bare])
        self.script, self.spelt = letter_scripts({p for p in bare if len(p) == 1})

    def spells(self, text: str) -> bool:
        """Whether most letters of a text belong to one script that is spelt in bytes."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        letters = np.bincount(self.script[np.minimum(points, SCRIPT_POINTS)], minlength=len(self.spelt))
        letters[0] = 0
        return bool(self.spelt[letters.argmax()]) and 2 * letters.max() > letters.sum()


def letter_scripts(pieces: set[str]) -> tuple[np.ndarray, np.ndarray]:
    """The script of each code point, 0 for what is no letter, and which scripts have too few letters among ``pieces``.

    The first word of a letter's name is its script.
    """
    numbers: dict[str, int] = {"": 0, "CJK": 1}
    script = np.zeros(SCRIPT_POINTS + 1, np.int64)
    script[SCRIPT_POINTS] = 1
    for point in range(SCRIPT_POINTS):
        if unicodedata.category(chr(point))[0] in "LM":
            name = unicodedata.name(chr(point), "").split(" ")[0]
            script[point] = numbers.setdefault(name, len(numbers))
    covered = np.bincount(script[[min(ord(p), SCRIPT_POINTS) for p in pieces]], minlength=len(numbers))
    spelt = (covered < COVERED_LETTERS) & (2 * covered < np.bincount(script, minlength=len(numbers)))
    spelt[0] = False
    return script, spelt


def repeated_window_words(words: np.ndarray, width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words that occur twice or more in the text, the first one included."""
    if len(words) <= width:
        return 0
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        hashes = hashes * np.uint64(0x100000001B3) + mixed[i : i + len(hashes)]
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.flatnonzero(np.isin(hashes, twice))
    covered = np.zeros(len(words) + 1, np.int64)
    covered[found] += 1
    covered[found + width] -= 1
    return int((np.cumsum(covered) > 0).sum())


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(batch: pa.RecordBatch, vocabulary: WordTokens, bands: dict[str | None, Band]) -> pa.RecordBatch:
    texts = as_bytes(batch.column("text"))
    documents = [t.split() for t in texts]  # bytes split at ASCII white space only
    words = np.fromiter(map(len, documents), np.int64, len(documents))
    ends = np.cumsum(words)
    numbers = vocabulary.number(documents)

    raw = np.frombuffer(b"".join(texts), np.uint8)
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    in_word = np.zeros(256, np.uint8)
    in_word[[b for b in range(256) if b & 0xC0 != 0x80 and b not in b" \t\n\v\f\r"]] = 1
    is_symbol = np.zeros(256, np.uint8)
    is_symbol[list(SYMBOLS)] = 1
    word_chars, symbols = sums(in_word[raw], text_ends), sums(is_symbol[raw], text_ends)
    repeats = np.array(
        [repeated_window_words(numbers[e - n : e]) for e, n in zip(ends, words, strict=True)], np.int64
    )

    tokens, lengths = vocabulary.gather(numbers)
    per_text = sums(lengths, ends)
    document_token = np.repeat(np.arange(len(texts)), per_text) * len(vocabulary.fallback) + tokens
    distinct, counts = np.unique(document_token, return_counts=True)
    owner = distinct // len(vocabulary.fallback)
    share = counts / per_text[owner]
    entropy = np.bincount(owner, -share * np.log2(share), len(texts))
    total = np.maximum(per_text, 1)
    fertility = word_chars / total
    fallback = sums(vocabulary.fallback[tokens], np.cumsum(per_text)) / total
    symbol = sums(vocabulary.symbol[tokens], np.cumsum(per_text)) / total

    band = [
        bands[code] if code is not None and code in bands
        else SPELT_BAND if share > bands[None].max_fallback_share / 2 and vocabulary.spells(text.decode())
        else bands[None]
        for code, share, text in zip(batch.column("lang").to_pylist(), fallback, texts, strict=True)
    ]
    limit = lambda name: np.array([getattr(b, name) for b in band])
    fits = (
        (fertility >= limit("min_chars_per_token"))
        & (fertility <= limit("max_chars_per_token"))
        & (fallback <= limit("max_fallback_share"))
        & (symbol <= limit("max_symbol_share"))
        & (entropy >= limit("min_entropy_share") * np.log2(np.minimum(total, limit("saturation"))))
    )
    failed = (words < 20) | (100 * repeats > 30 * words)
    lines = np.fromiter(map(duplicate_lines, texts), np.int64, len(texts))
    columns = [words, word_chars, symbols, lines, repeats, fertility, fallback, symbol, entropy, failed, fits & ~failed]
    names = [part.split()[0] for part in SCHEMA.split(",")]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names)


def fertility_rules(
    docs: DataFrame, model: str | None = None, bands: dict[str | None, Band] | None = None
) -> DataFrame:
    """Judge every text by word rules and by the fertility bands of its language.

    ``docs`` needs doc_id, text and lang; other columns are not read.  ``model`` is
    the path of a piece vocabulary with byte fallback (default: the one in the
    folder that TOKENIZER_DIR names).  A null or empty text has no words and is
    rejected.  A null or unlisted language takes the band of ``None``, or that of
    spelt scripts if most of its letters are in one.  Equal rows are each judged alike; an empty table gives an empty result.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    bands = bands or BANDS

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = WordTokens(model)
        for batch in text_slices(batches, "text"):
            yield measure(batch, vocabulary, bands)

    return spread_small_input(docs.select("doc_id", "text", "lang")).mapInArrow(judge, SCHEMA)


def keep_good_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts the rules accept."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = WordTokens(model)
        for batch in text_slices(batches, "text"):
            yield batch.filter(measure(batch, vocabulary, BANDS).column("kept"))

    return spread_small_input(docs).mapInArrow(accept, docs.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts, fertility figures and the verdict for every document."""
    return fertility_rules(spark.read.parquet(f"{tables}/documents.parquet"))

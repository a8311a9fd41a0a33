"""Language identification of texts that may mix languages.

Every word gets a score for each language from its letter sequences.  Languages that
are not written in a word's script are out of the running for it.  A Viterbi search
then labels the words, where each switch of language costs a penalty, so that a text
falls into few spans and a single odd word does not start one.

The model is a table of fixed size for each language, counted from a bounded sample of
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.frames import spread_small_input
from tickwright.llm.fertility import SCRIPT_POINTS, letter_scripts
from tickwright.llm.frames import as_bytes, text_slices

TEXTS_PER_LANGUAGE = 3000  # about so many labelled texts of each language are learned from
LONGEST_SEQUENCE = 4
BUCKETS = 1 << 15  # for the letter sequences of each length
SCRIPTS = 1 << 10
TABLE = LONGEST_SEQUENCE * BUCKETS + SCRIPTS
SCRIPT_SHARE = 0.02  # a language uses a script if so much of its letters are in it
FOREIGN_SCRIPT = 20.0  # what a word costs in a language that does not use its script
SWITCH = 12.0  # cost of a change of language, in units of log likelihood
WORDS_KEPT = 500_000  # distinct words remembered by a task before it starts afresh

SPANS = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("n_letters", pa.int64())]))
SCHEMA = (
    "doc_id long, lang_pred string, score double,"
    " spans array<struct<lang:string,first_word:long,n_words:long,n_letters:long>>"
)


def letters_of(words: list[bytes], script: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case letters of all words as code points, and the number of the word that each is from."""
    text = b" ".join(words).decode(errors="replace").lower()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letter = script[np.minimum(points, SCRIPT_POINTS)] > 0
    return points[letter], np.cumsum(points == 32)[letter]


def sequences(letters: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the table places of all letter sequences, and the number of each one's word.

    Words begin and end with a blank, which counts as a letter in sequences of two and more.
    """
    if not len(letters):
        return
    new = np.append(True, np.diff(word) > 0)
    spaced = np.full(len(letters) + new.sum() + 1, 32, np.uint64)
    spaced[np.arange(len(letters)) + np.cumsum(new)] = letters
    blank = spaced == 32
    owner = word[new][np.minimum(np.cumsum(blank) - 1, new.sum() - 1)]
    mixed = np.zeros(len(spaced), np.uint64)
    for length in range(1, LONGEST_SEQUENCE + 1):
        last = len(spaced) - length + 1
        if last <= 0:
            return
        mixed = (mixed[:last] + spaced[length - 1 :] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        inside = ~blank[:last] if length == 1 else np.ones(last, bool)
        for i in range(1, length - 1):
            inside &= ~blank[i : i + last]
        places = (mixed[inside] % np.uint64(BUCKETS)).astype(np.int64) + (length - 1) * BUCKETS
        yield places, owner[:last][inside]


@dataclass
class LanguageModel:
    """``table`` holds a log likelihood for each letter sequence and language; ``uses`` which scripts a language has."""

    languages: list[str]
    table: np.ndarray
    uses: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """From occurrences of each table place (rows) in each language (columns)."""
        kinds = counts[: LONGEST_SEQUENCE * BUCKETS].reshape(LONGEST_SEQUENCE, BUCKETS, len(languages)) + 0.5
        table = np.log(kinds / kinds.sum(axis=1, keepdims=True)) / LONGEST_SEQUENCE
        scripts = counts[LONGEST_SEQUENCE * BUCKETS :]
        uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        return cls(languages, table.reshape(-1, len(languages)).astype(np.float32), uses)


class WordScores:
    """Scores distinct words once and looks them up by number."""

    def __init__(self, model: LanguageModel):
        self.model, self.script = model, letter_scripts(set())[0]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)), np.float32)
        self.letters = np.zeros(0, np.int64)

    def look_up(self, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and letters of all words of some documents in order."""
        if len(self.numbers) > WORDS_KEPT:
            self.forget()
        known, numbers = len(self.numbers), self.numbers
        found = np.fromiter((numbers.setdefault(w, len(numbers)) for d in documents for w in d), np.int64)
        if len(numbers) > known:
            scores, letters = self.score(list(numbers)[known:])
            self.scores = np.concatenate([self.scores, scores])
            self.letters = np.concatenate([self.letters, letters])
        return self.scores[found], self.letters[found]

    def score(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        model, n = self.model, len(words)
        letters, word = letters_of(words, self.script)
        count = np.bincount(word, minlength=n)
        totals = np.zeros((n, len(model.languages)))
        for places, owner in sequences(letters, word):
            for language in range(len(model.languages)):
                totals[:, language] += np.bincount(owner, model.table[places, language], n)
        script = self.script[np.minimum(letters, SCRIPT_POINTS)]
        for language in range(len(model.languages)):
            familiar = np.bincount(word, model.uses[script, language], n)
            totals[2 * familiar < count, language] = -np.inf
        totals -= np.where(np.isinf(totals).all(axis=1), 0, totals.max(axis=1, initial=-np.inf))[:, None]
        nowhere = np.isinf(totals).all(axis=1)  # no language is written like this
        totals = np.maximum(totals, -FOREIGN_SCRIPT)
        totals[nowhere] = 0
        return totals.astype(np.float32), count


def label_words(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of every word on the best path of each text, all texts advancing together.

    A text keeps its best single language without a search if no stretch of it gains
    more than half a switch in another one: a path of m spans then gains at most m
    halves and pays for m - 1 switches.
    """
    starts = np.cumsum(lengths) - lengths
    labels = np.zeros(len(scores), np.int64)
    mixed = []
    for text, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist(), strict=True)):
        part = scores[start : start + length].astype(np.float64)
        best = int(part.sum(axis=0).argmax()) if length else 0
        labels[start : start + length] = best
        gain = np.cumsum(part - part[:, [best]], axis=0)
        low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
        if length and (gain - low).max() > switch / 2:
            mixed.append(text)
    if not mixed:
        return labels
    mixed = np.array(mixed)[np.argsort(-lengths[mixed], kind="stable")]
    starts, lengths = starts[mixed], lengths[mixed]
    best = np.zeros((len(mixed), scores.shape[1]))
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1])
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts that are longer than each step
    for step, n in enumerate(active.tolist()):
        at, so_far = starts[:n] + step, best[:n]
        top = so_far.argmax(axis=1)[:, None]
        switched = np.take_along_axis(so_far, top, axis=1) - switch
        came_from[at] = np.where(so_far < switched, top, own)
        best[:n] = np.maximum(so_far, switched) + scores[at]
    labels[starts + lengths - 1] = best.argmax(axis=1)
    for step in range(len(active) - 1, 0, -1):
        at = starts[: active[step]] + step
        labels[at - 1] = came_from[at, labels[at]]
    return labels


def label(batch: pa.RecordBatch, known: WordScores) -> pa.RecordBatch:
    languages = known.model.languages
    documents = [text.split() for text in as_bytes(batch.column("text"))]  # bytes split at ASCII white space only
    lengths = np.array([len(d) for d in documents], np.int64)
    scores, letters = known.look_up(documents)
    labels = label_words(scores, lengths) if languages else np.zeros(len(scores), np.int64)
    ends = np.cumsum(lengths)
    predicted, certainty, spans = [], [], []
    for start, end in zip((ends - lengths).tolist(), ends.tolist(), strict=True):
        mine, weight = labels[start:end], letters[start:end]
        total = int(weight.sum())
        if not total or not languages:
            predicted.append("und"), certainty.append(0.0), spans.append([])
            continue
        shares = np.bincount(mine, weight, len(languages)) / total
        best = int(shares.argmax())
        likely = scores[start:end][mine == best].sum(axis=0, dtype=np.float64)
        predicted.append(languages[best])
        certainty.append(float(shares[best] / np.exp(np.minimum(likely - likely[best], 0)).sum()))
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(mine)) + 1])
        sizes, inked = np.diff(np.append(cuts, len(mine))), np.add.reduceat(weight, cuts)
        spans.append([
            {"lang": languages[mine[a]], "first_word": a, "n_words": n, "n_letters": k}
            for a, n, k in zip(cuts.tolist(), sizes.tolist(), inked.tolist(), strict=True)
        ])
    columns = [batch.column("doc_id"), pa.array(predicted, pa.string()), pa.array(certainty, pa.float64()), pa.array(spans, SPANS)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"])


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model of every language in ``labelled`` (doc_id, text, lang); rows without a language are left out.

    About ``texts_per_language`` texts of each language are used, chosen by a hash of
    doc_id, so the choice is the same in every run.  What reaches the driver is one
    count for each language and place of the fixed table.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((TABLE, 0), np.float32), np.zeros((SCRIPTS, 0), bool))
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, texts_per_language / sizes[k]))), F.col("lang"))
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        script, counts = letter_scripts(set())[0], {}
        for batch in text_slices(batches, "text"):
            by_language: dict[str, list[bytes]] = {}
            for text, language in zip(as_bytes(batch.column("text")), batch.column("lang").to_pylist(), strict=True):
                by_language.setdefault(language, []).extend(text.split())
            for language, words in by_language.items():
                letters, word = letters_of(words, script)
                seen = counts.setdefault(language, np.zeros(TABLE, np.int64))
                for places, _ in sequences(letters, word):
                    seen += np.bincount(places, minlength=TABLE)
                scripts = script[np.minimum(letters, SCRIPT_POINTS)]
                seen += np.bincount(LONGEST_SEQUENCE * BUCKETS + scripts, minlength=TABLE)
        for language, seen in counts.items():
            places = np.flatnonzero(seen)
            names = pa.array([languages.index(language)] * len(places), pa.int64())
            yield pa.RecordBatch.from_arrays([names, pa.array(places), pa.array(seen[places])], ["language", "place", "n"])

    found = sample.mapInArrow(count, "language long, place long, n long").groupBy("language", "place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((TABLE, len(languages)))
    counts[found.column("place").to_numpy(), found.column("language").to_numpy()] = found.column("n").to_numpy()
    return LanguageModel.from_counts(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every text of ``docs`` (doc_id, text), how sure it is, and the spans it consists of.

    ``lang_pred`` is the language with most letters.  ``score`` is its share of the
    letters times its likelihood among all languages there.  Spans count words between
    ASCII white space from 0.  A text that is null or has no letter gets ``und``, score 0
    and no spans; so does every text if the model knows no language.  Other columns are
    not read, equal rows are each labelled alike, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(shared.value)
        for batch in text_slices(batches, "text"):
            yield label(batch, known)

    return spread_small_input(docs.select("doc_id", "text")).mapInArrow(run, SCHEMA)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of all documents, learned from the labelled ones of three folds out of four."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = learn_languages(docs.filter(F.coalesce(fold != 2, F.lit(True))))
    found = identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")

"""N-best segmentation of texts into vocabulary pieces, and exact decoding.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass gives
the best score up to every position.  Those scores are an exact estimate of what
remains for an A-star search that runs backwards from the end, so the search
finds the best segmentations in order and hardly leaves their paths.

Texts are first cut into words at places that no vocabulary piece reaches across,
so the n best segmentations of a text follow from those of its words.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.frames import spread_small_input
from tickwright.llm.frames import WordTable, sums, text_slices

PIECE_MODEL = "piece_bpe_32k.model"
BEST = 3
WORDS_REMEMBERED = 400_000
SCALE = 10_000  # scores are whole numbers, so that equal paths compare as equal
# Ways to cut a text, finest first: runs of letters and digits or of marks, each with the spaces before; what
# stands between spaces; lines; not at all.  The raised two counts as a mark, since pieces join it to a stop.
WORDS = [r" *[^\W_²]+| *(?:[^\w \n]|[_²])+| +|\n", r" *[^ \n]+| +|\n", r"[^\n]+|\n", r"(?s:.+)"]

SCHEMA = (
    "doc_id long, ids array<int>, n_pieces int, score double, decodes boolean,"
    " alternatives array<struct<loss: double, changes: array<struct<word: int, ids: array<int>>>>>"
)


class PieceLattice(WordTable):
    """Segments words over a piece vocabulary and keeps for each its ids, score and margin.

    The margin is what the second best segmentation loses.  A piece of rank r has
    the log probability of a Zipf law, since vocabularies list pieces by falling
    frequency.  Characters outside the vocabulary are spelt in bytes, at less than
    the score of any piece.  ``word`` cuts texts as finely as the pieces allow.
    """

    def __init__(self, model: str, best: int = BEST):
        import sentencepiece

        super().__init__(self.encode_words, WORDS_REMEMBERED)
        source = sentencepiece.SentencePieceProcessor(model_file=model)
        self.best = best
        self.pieces: dict[str, tuple[int, int]] = {}  # also holds all beginnings of pieces, with the id -1
        self.spelling = [b""] * source.vocab_size()
        self.bytes = [0] * 256
        for i in range(source.vocab_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.spelling[i] = bytes([int(piece[1:-1], 16)])
            elif not source.is_control(i) and not source.is_unknown(i):
                text = piece.replace("▁", " ")
                self.pieces[text] = (-round(SCALE * math.log(i + 2)), i)
                self.spelling[i] = text.encode()
        self.word = next(w for w in map(re.compile, WORDS) if all(len(w.findall(text)) == 1 for text in self.pieces))
        for text in list(self.pieces):
            for end in range(1, len(text)):
                self.pieces.setdefault(text[:end], (0, -1))
        self.byte_score = -round(SCALE * math.log(2 * source.vocab_size()))

    def forget(self) -> None:
        super().forget()
        self.scores, self.margins = np.zeros(0), np.zeros(0)

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        found = [self.forward(word)[1] for word in words]
        self.scores = np.append(self.scores, [score for score, _, _ in found])
        self.margins = np.append(self.margins, [margin for _, _, margin in found])
        return [ids for _, ids, _ in found]

    def single(self, char: str) -> tuple[int, int]:
        """The piece of one character; without one, it is spelt in bytes and its id is -2."""
        piece = self.pieces.get(char)
        if piece is None or piece[1] == -1:
            piece = self.pieces[char] = (self.byte_score * len(char.encode()), -2)
        return piece

    def spell(self, word: str, start: int, piece: int) -> tuple[int, ...]:
        return (piece,) if piece >= 0 else tuple([self.bytes[b] for b in word[start].encode()])

    def forward(self, word: str) -> tuple[list[float], tuple[int, tuple[int, ...], float]]:
        """The Viterbi score up to every position, and the score, ids and margin of the best path."""
        size, get = len(word), self.pieces.get
        first = [-math.inf] * (size + 1)
        second, back, last = first[:], [0] * (size + 1), [0] * (size + 1)
        first[0] = 0
        for start in range(size):
            behind, end, piece = first[start], start + 1, self.single(word[start])
            while piece is not None:
                if piece[1] != -1:
                    score = behind + piece[0]
                    if score > first[end]:
                        second[end], first[end], back[end], last[end] = first[end], score, start, piece[1]
                    elif score > second[end]:
                        second[end] = score
                end += 1
                piece = get(word[start:end]) if end <= size else None
        at, margin, path = size, math.inf, []
        while at:
            margin = min(margin, first[at] - second[at])
            path.append(last[at])
            if last[at] < 0:
                path[-1:] = self.spell(word, back[at], last[at])[::-1]
            at = back[at]
        return first, (first[size], tuple(path[::-1]), margin)

    def segment(self, word: str) -> list[tuple[int, tuple[int, ...]]]:
        """The ``best`` best segmentations of a word as (score, ids), best first; ties in a fixed order."""
        forward = self.forward(word)[0]
        into: list[list[tuple[int, int, tuple[int, ...]]]] = [[] for _ in range(len(word) + 1)]
        for start in range(len(word)):
            end, piece = start + 1, self.single(word[start])
            while piece is not None:
                if piece[1] != -1:
                    into[end].append((start, piece[0], self.spell(word, start, piece[1])))
                end += 1
                piece = self.pieces.get(word[start:end]) if end <= len(word) else None
        found: list[tuple[int, tuple[int, ...]]] = []
        open_paths: list[tuple] = [(-forward[-1], len(word), 0, ())]
        while open_paths and len(found) < self.best:
            _, at, behind, path = heapq.heappop(open_paths)
            if at == 0:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for start, score, own in into[at]:
                heapq.heappush(open_paths, (-(forward[start] + score + behind), start, behind + score, (own, path)))
        return found

    def alternatives(self, words: list[str], margins: np.ndarray) -> list[tuple[int, list[tuple[int, tuple[int, ...]]]]]:
        """The next best segmentations of a text: the score each loses and its changes as (word number, ids).

        Only the words that lose least by a change can differ in one of the n best,
        so only those are searched.
        """
        changed = min(self.best - 1, len(words))
        closest = np.argpartition(margins, changed - 1)[:changed].tolist() if changed else []
        ranked: list[tuple[int, list[tuple[int, tuple[int, ...]]]]] = [(0, [])]
        for i in sorted(closest):
            if margins[i] < math.inf:
                ways = self.segment(words[i])
                options = [(ways[0][0] - score, [(i, ids)] if n else []) for n, (score, ids) in enumerate(ways)]
                ranked = heapq.nsmallest(
                    self.best, [(loss + more, changes + change) for loss, changes in ranked for more, change in options]
                )
        return ranked[1:]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that a list of piece ids spells."""
        return b"".join(map(self.spelling.__getitem__, ids))[1:].decode()


@lru_cache(maxsize=1)
def lattice_for(model: str, best: int) -> PieceLattice:
    """The lattice of this Python process, whose remembered words serve all its tasks."""
    return PieceLattice(model, best)


def encode_pieces(docs: DataFrame, model: str | None = None, best: int = BEST) -> DataFrame:
    """Segment every text: its best ``ids``, their log ``score``, and the next best as ``alternatives``.

    An alternative names the words (with the spaces before them; a line break is a
    word too) that it cuts differently, with their ids, and how much score it loses.
    ``decodes`` tells whether the ids spell the text exactly.  Null and empty texts
    have no pieces.  ``docs`` needs doc_id and text, and equal rows get equal
    results.  ``model`` defaults to the vocabulary in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_for(model, best)
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            documents = [lattice.word.findall(" " + t) if t else [] for t in texts]
            numbers = lattice.number(documents)
            word_ends = np.cumsum([0, *map(len, documents)])
            flat, lengths = lattice.gather(numbers)
            sizes = sums(lengths, word_ends[1:])
            scores = sums(lattice.scores[numbers], word_ends[1:]) / SCALE
            ends = np.cumsum([0, *sizes])
            exact = [lattice.decode(flat[a:b].tolist()) == t for t, a, b in zip(texts, ends, ends[1:], strict=False)]
            margins = lattice.margins[numbers]
            others = [
                [
                    {"loss": loss / SCALE, "changes": [{"word": i, "ids": new} for i, new in changes]}
                    for loss, changes in lattice.alternatives(words, margins[a:b])
                ]
                for words, a, b in zip(documents, word_ends, word_ends[1:], strict=False)
            ]
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            change = pa.struct([("word", pa.int32()), ("ids", pa.list_(pa.int32()))])
            kind = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(change))]))
            columns = [ids, pa.array(sizes, pa.int32()), pa.array(scores), pa.array(exact), pa.array(others, kind)]
            names = ["doc_id", "ids", "n_pieces", "score", "decodes", "alternatives"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return spread_small_input(docs.select("doc_id", "text")).mapInArrow(encode, SCHEMA)


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The best segmentations of every document."""
    return encode_pieces(spark.read.parquet(f"{tables}/documents.parquet"))

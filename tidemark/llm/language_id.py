"""Tell a text's language by unigram piece models summed over all segmentations.

The pieces are a public vocabulary's.  Each language has a probability for every
piece, learned from a bounded sample.  A word's likelihood is the sum over all
ways to cut it into pieces, which a forward pass gives without listing them.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

VOCABULARY_FILE = "piece_bpe_32k.model"
SAMPLE_DOCUMENTS = 200  # learned from per language
ROUNDS = 3  # of expectation maximisation
WORD_CHARS = 32  # the chances of longer words may be too small for plain numbers, so they are summed as logarithms
CACHED_WORDS = 400_000
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_MARKS = ".,;:!?\"()|"


def words_of(text: str) -> list[str]:
    for mark in _MARKS:
        text = text.replace(mark, " ")
    return text.lower().split()


def vocabulary(path: str) -> set[str]:
    """The pieces; a leading bar marks a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i))}


def _edges(word: str, pieces: dict[str, int] | set[str], longest: int) -> Iterator[tuple[int, int, str]]:
    """All pieces in a word with their bounds; every single character counts as one."""
    for i in range(len(word)):
        for j in range(i + 1, min(len(word), i + longest) + 1):
            piece = word[i:j]
            if piece in pieces or j == i + 1:
                yield i, j, piece


def has_letter(text: str) -> bool:
    """Whether any sign is a letter; fractions and numbers in circles are none."""
    return any(m[0].isalpha() for m in _LETTER.finditer(text))


def _expected_uses(length: int, edges: list[tuple[int, int, str]], weight: dict[str, float]) -> Iterator[tuple[str, float]]:
    """How often each piece is used on average over a long word's segmentations."""
    forward, backward = np.full(length + 1, -np.inf), np.full(length + 1, -np.inf)
    forward[0] = backward[length] = 0
    for i, j, piece in edges:
        forward[j] = np.logaddexp(forward[j], forward[i] + math.log(weight[piece]))
    for i, j, piece in reversed(edges):
        backward[i] = np.logaddexp(backward[i], backward[j] + math.log(weight[piece]))
    for i, j, piece in edges:
        yield piece, math.exp(forward[i] + math.log(weight[piece]) + backward[j] - forward[length])


def learn_pieces(words: Counter[str], pieces: set[str], rounds: int = ROUNDS) -> Counter[str]:
    """Expected counts of the pieces over all segmentations of the counted words."""
    longest = max(map(len, pieces), default=1)
    graphs = [(len(word) + 1, n, list(_edges("▁" + word, pieces, longest))) for word, n in words.items()]
    weight: dict[str, float] = defaultdict(lambda: 1e-4)
    for _ in range(rounds):
        expected: Counter[str] = Counter()
        for length, n, edges in graphs:
            if length > WORD_CHARS:
                for piece, uses in _expected_uses(length, edges, weight):
                    expected[piece] += n * uses
                continue
            forward, backward = [1.0] + [0.0] * length, [0.0] * length + [1.0]
            for i, j, piece in edges:  # by start, so all ways into i are summed
                forward[j] += forward[i] * weight[piece]
            for i, j, piece in reversed(edges):
                backward[i] += backward[j] * weight[piece]
            for i, j, piece in edges:
                expected[piece] += n * forward[i] * weight[piece] * backward[j] / forward[length]
        total = sum(expected.values())
        weight = defaultdict(lambda: 1e-9, {p: max(c / total, 1e-9) for p, c in expected.items()})
    return expected if words else Counter()


class PieceModel:
    """Log-likelihoods of words for every learned language."""

    def __init__(self, counts: dict[str, Counter[str]]) -> None:
        self.languages = sorted(counts)
        seen = sorted(set().union(*counts.values()))
        self.pieces = {piece: i for i, piece in enumerate(seen)}
        # Beginnings of pieces that are none themselves: a search goes on there, but nowhere else.
        self.begun = dict.fromkeys({piece[:i] for piece in seen for i in range(1, len(piece))}, -1) | self.pieces
        table = np.array([[counts[lang][p] for lang in self.languages] for p in seen]).reshape(len(seen), len(self.languages)) + 0.05
        self.chances = np.vstack([table / table.sum(0), np.full((1, len(self.languages)), 1e-7)])  # the last: unseen characters
        self.rows: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)))

    def _pieces_from(self, word: str, i: int) -> Iterator[tuple[int, int]]:
        """Each learned piece that starts at ``i``, by its end; a single sign always counts as one."""
        begun, j = self.begun, i + 1
        piece = begun.get(word[i], -1)
        yield j, piece if piece >= 0 else len(self.pieces)
        while j < len(word):
            j += 1
            piece = begun.get(word[i:j])
            if piece is None:
                return
            if piece >= 0:
                yield j, piece

    def _score_long(self, word: str) -> np.ndarray:
        """The forward pass of one word, in logarithms."""
        word = "▁" + word
        sums = np.full((len(word) + 1, len(self.languages)), -np.inf)
        sums[0] = 0
        for i in range(len(word)):
            for j, piece in self._pieces_from(word, i):
                sums[j] = np.logaddexp(sums[j], sums[i] + np.log(self.chances[piece]))
        return sums[-1]

    def _score(self, words: list[str]) -> np.ndarray:
        """Each word's likelihoods, as logarithms."""
        scores = np.zeros((len(words), len(self.languages)))
        short = [i for i, word in enumerate(words) if len(word) < WORD_CHARS]
        if short:
            scores[short] = self._score_short([words[i] for i in short])
        for i in set(range(len(words))).difference(short):
            scores[i] = self._score_long(words[i])
        return scores

    def _score_short(self, words: list[str]) -> np.ndarray:
        """The forward pass of all words at once, by the end of the pieces."""
        parts = ["▁" + word for word in words]
        begun, unseen, flat = self.begun, len(self.pieces), []
        for p, part in enumerate(parts):
            for i in range(len(part)):
                j, piece = i + 1, begun.get(part[i], -1)
                flat += (p, i, j, piece if piece >= 0 else unseen)
                while j < len(part):
                    j += 1
                    piece = begun.get(part[i:j])
                    if piece is None:
                        break
                    if piece >= 0:
                        flat += (p, i, j, piece)
        edges = np.array(flat, np.int64).reshape(-1, 4)
        edges = edges[np.argsort(edges[:, 2], kind="stable")]
        sums = np.zeros((WORD_CHARS + 1, len(parts), len(self.languages)))
        sums[0] = 1
        for end, some in zip(*self._by_end(edges), strict=True):
            ways = sums[some[:, 1], some[:, 0]] * self.chances[some[:, 3]]
            cut = np.flatnonzero(np.r_[True, some[1:, 0] != some[:-1, 0]])
            sums[end, some[cut, 0]] = np.add.reduceat(ways, cut)
        length = np.array([len(part) for part in parts], np.int64)
        return np.log(sums[length, np.arange(len(parts))])

    @staticmethod
    def _by_end(edges: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
        ends, first = np.unique(edges[:, 2], return_index=True)
        return ends.tolist(), np.split(edges, first[1:])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its share of the likelihood, for each text."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        split = [words_of(text) if text and has_letter(text) else [] for text in texts]
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.scores = {}, self.scores[:0]
        new = list(set().union(*split) - self.rows.keys())
        for low in range(0, len(new), 20_000):
            some = new[low : low + 20_000]
            self.rows.update(zip(some, range(len(self.rows), len(self.rows) + len(some)), strict=True))
            self.scores = np.vstack([self.scores, self._score(some)])
        out = []
        for words in split:
            if not words:
                out.append((UNKNOWN, 0.0))
                continue
            total = self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(0)
            best = int(total.argmax())
            out.append((self.languages[best], 1 / float(np.exp(total - total[best]).sum())))
        return out


def fit_languages(labelled: DataFrame, vocabulary_path: str, sample: int = SAMPLE_DOCUMENTS) -> PieceModel:
    """Learn piece probabilities from at most ``sample`` texts of each ``lang``, picked by hash."""
    rows = labelled.filter("lang is not null and text is not null")
    picked = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "doc_id"))
    ids = (rows.select("doc_id", "lang", F.xxhash64("doc_id").alias("pick")).withColumn("place", picked)
           .filter(F.col("place") <= sample).select(F.col("doc_id").alias("picked_id")).distinct())
    ids = stored(ids, "sample-ids")  # of known, small size, so that Spark needn't shuffle the texts to find them
    # Bounded by the sample size times the number of languages; long texts give their words' counts.
    texts = rows.join(ids, F.col("doc_id") == F.col("picked_id"), "left_semi").select("lang", "text").toPandas()
    pieces = vocabulary(vocabulary_path)
    return PieceModel({lang: learn_pieces(Counter(w for text in group for w in words_of(text)), pieces)
                       for lang, group in texts.groupby("lang")["text"]})


def identify_languages(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to rows with a ``doc_id`` and a ``text``.

    A text that is null or has no letter gets ``und`` and score 0, as do all
    texts if the model has learned no language.  Repeated rows are judged alike.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                found = shared.value.predict(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                                  pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def is_held_out() -> Column:
    """One document in four is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """The language of all documents, learned from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    path = os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    model = fit_languages(documents.filter(~is_held_out()), path)
    return identify_languages(documents, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")

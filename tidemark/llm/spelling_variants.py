"""Find words that differ by one sign from a far commoner one.

Words meet in tiles: two words one edit apart share their first or their last
half.  A tile is compared all at once, as matrices of code points: where the
common prefix and the common suffix of two words together reach the longer
length less one, a single insertion, deletion or replacement lies between them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

LEAST_LETTERS = 6
LEAST_USES = 5
TIMES_COMMONER = 5
TILE_WORDS = 1024
BATCH_WORDS = 50_000
STRIP = 64  # words compared with a whole tile at a time
# In Latin-1 the letters from À to ÿ end the table; only A to Z are put in lower case, and all else parts words.
_LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 192 else 32 for i in range(256))


def word_uses(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``word`` and how often (``n``) the text has it: runs of Latin letters, A to Z in lower case."""
    names, types = ["doc_id", "word", "n"], [pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, counts = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                uses = Counter((text or "").encode("latin-1", "replace").translate(_LETTERS).split())
                ids += [doc_id] * len(uses)
                words += [word.decode("latin-1") for word in uses]
                counts += uses.values()
                if len(ids) > BATCH_WORDS:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (ids, words, counts), types)], names)
                    ids, words, counts = [], [], []
            yield pa.RecordBatch.from_arrays([*map(pa.array, (ids, words, counts), types)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, word string, n long")


def _tiles(words: DataFrame) -> DataFrame:
    """Each word once for every tile it is compared in.

    For two words of which the longer has ``longest`` letters, half of that is
    shared at one end.  A word may be the longer one or shorter by one, which
    makes four halves.  A half that very many words share is cut into blocks,
    and each pair of blocks is a tile.
    """
    halves = []
    for more in (0, 1):
        longest = F.length("word") + more
        half = F.floor(longest / 2).cast("int")
        halves += [F.struct(longest.alias("longest"), F.lit(False).alias("at_end"), F.substring("word", F.lit(1), half).alias("half")),
                   F.struct(longest.alias("longest"), F.lit(True).alias("at_end"), F.right("word", half).alias("half"))]
    rows = words.select("word", "n", F.explode(F.array(*halves)).alias("of"))
    # Where no word is the longer one, there is nothing to compare.
    blocks = rows.groupBy("of").agg(
        F.count(F.lit(1)).alias("members"), F.max(F.length("word") == F.col("of.longest")).alias("longer")).filter(
        "members > 1 and longer").select(F.col("of").alias("shared"), F.ceil(F.col("members") / TILE_WORDS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    return (rows.join(blocks, F.col("of") == F.col("shared")).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("of.*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "word", "n"))


def _agreement(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each pair of padded words, how many code points agree before the first that doesn't."""
    alike, length = np.ones((len(words), len(others)), bool), np.zeros((len(words), len(others)), np.int16)
    for ours, theirs in zip(words.T, others.T, strict=True):
        alike &= ours[:, None] == theirs
        length += alike
    return length


def near_words(words: list[str], uses: list[int], longest: int, at_end: bool, blocks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Per word of a tile the number of words one edit away, and the place of the commonest (first by code points on ties).

    Only pairs whose longer word has ``longest`` letters count, and of those
    between two ``blocks`` only pairs from both; and at the end only those that don't share the first half
    too, as they have met there.
    """
    sizes = np.array([len(w) for w in words])
    # Padding signs differ from all letters, and between the two sides, so that they never agree.
    heads = np.array([[*map(ord, w), *[-1] * (longest - len(w))] for w in words], np.int32)
    tails = np.array([[*map(ord, reversed(w)), *[-1] * (longest - len(w))] for w in words], np.int32)
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=lambda i: (-uses[i], words[i]))] = np.arange(len(words))
    by_rank = np.argsort(rank)
    counts, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for low in range(0, len(words), STRIP):
        part = slice(low, low + STRIP)
        prefix = _agreement(np.where(heads[part] < 0, -2, heads[part]), heads)
        suffix = _agreement(np.where(tails[part] < 0, -2, tails[part]), tails)
        near = (prefix + suffix >= longest - 1) & (np.maximum(sizes[part, None], sizes) == longest)
        if at_end:
            near &= prefix < longest // 2
        if blocks is not None:
            near &= blocks[part, None] != blocks
        near[np.arange(len(near)), np.arange(low, low + len(near))] = False
        counts[part] = near.sum(1)
        first = np.where(near, rank, len(words)).min(1)
        best[part] = np.where(first < len(words), by_rank[np.minimum(first, len(words) - 1)], -1)
    return counts, best


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by tile; one tile is held at a time."""
    names = ["word", "n_near", "near", "near_n"]
    found: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)], names)

    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for (longest, at_end, _, low, high), tile in groupby(rows, key=lambda row: row[:5]):
        *_, own, words, uses = zip(*tile, strict=True)
        if len(words) == 1:
            continue
        counts, best = near_words(words, uses, longest, at_end, np.array(own) if low < high else None)
        found += [(words[i], int(counts[i]), words[best[i]], uses[best[i]]) for i in np.flatnonzero(counts)]
        if len(found) > 10_000:
            yield batch()
            found.clear()
    yield batch()


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last; every step leads to a commoner word, so there are few and no rings."""
    while True:
        onward = forms.select(F.col("word").alias("next"), F.col("root").alias("next_root"))
        moved = stored(forms.join(onward, forms.root == onward.next, "left").select(
            "word", F.coalesce("next_root", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "last-forms")
        forms = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return forms


def spelling_forms(uses: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES,
                   times_commoner: int = TIMES_COMMONER) -> DataFrame:
    """Each word's likely ``form``: the commonest word one edit away, if it is at least ``times_commoner`` times as common.

    ``uses`` has ``word`` and ``n`` in any number of rows, as from
    ``word_uses``; other columns are ignored.  Words that are shorter or rarer
    than the bounds take no part, nor do null words and counts.  ``n_near`` counts all words one edit
    away, and ``root`` is where the forms end that start at the word.
    """
    words = stored(uses.filter(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
                   .filter(F.col("n") >= least_uses), "words")
    tile = ["longest", "at_end", "half", "low", "high"]
    near = (_tiles(words).repartition(*tile).sortWithinPartitions(*tile)
            .mapInArrow(_compare, "word string, n_near long, near string, near_n long"))
    # Of equally common words the smallest by code points, which is the order of strings here.
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(
        (-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")).withColumnRenamed("word", "of")
    commoner = -F.col("best.less") >= times_commoner * F.col("n")
    known = stored(words.join(near, words.word == near.of, "left").select(
        "word", F.when(commoner, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(commoner, -F.col("best.less")).alias("form_n")), "forms")
    last = _last_forms(known.filter("form is not null").select("word", F.col("form").alias("root"))).withColumnRenamed("word", "of")
    return known.join(last, known.word == last.of, "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The words of whole texts with their likely forms; a null text has none, and other columns are ignored."""
    return spelling_forms(word_uses(documents))

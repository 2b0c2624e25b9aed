"""Group documents that share most of their word shingles, with bottom-k sketches.

One hash function orders all shingles, and a document's sketch is its lowest
values.  Two documents that are alike keep many of the same values, and values
next to each other in one sketch are mostly neighbours in the other too.
Inverted lists of such neighbours therefore bring like documents together and
few others.  Within a list, the sketch of the union estimates the likeness of
two documents, and only where that is high are their full sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import component_roots
from tidemark.llm.tables import read_table, stored, utf8

SHINGLE_WORDS = 2
PERCENT = 80
SKETCH = 48
# Of 47 neighbour pairs, two documents with four fifths of their shingles in common share more
# than 8 but for one case in two million.  So each document may leave out its 8 commonest.
LEFT_OUT = 8
# The union's sketch estimates 0.8 with a standard error under 0.06; this lies five of them below.
LEAST_ESTIMATE = 0.5
BLOCK_SHINGLES = 2_000_000
SIEVE_BITS = 1 << 26  # 8 MB
_MIX = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def shingle_hashes(data: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a text with fewer words has all of them as its only one."""
    words = data.lower().split()
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(len(words) - shingle_words + 1, min(len(words), 1))
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(shingle_words, len(words))):
        mixed = mixed * np.uint64(_MIX[0]) + one[i : i + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_MIX[1])
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def _neighbours(hashes: np.ndarray) -> np.ndarray:
    """Keys of values next to each other in the sketch; sets of under four can only match equal ones and have none."""
    low = hashes[:SKETCH]
    return (low[:-1] * np.uint64(_MIX[1]) + low[1:]).view(np.int64) if len(hashes) > 3 else np.zeros(0, np.int64)


def _sketches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], []
            for data in batch.column(2):
                hashes = shingle_hashes(data.as_buffer().to_pybytes(), shingle_words)
                sizes.append(len(hashes))
                names.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                keys.append(_neighbours(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "text_hash", "size", "name", "keys"])

    return run


def _lists(sets: DataFrame) -> DataFrame:
    """``node`` and ``list``: any two sets that are alike meet in a list.

    Lists with the same first member are one, so the many lists that a group of
    near copies shares hold each member once.
    """
    keys = sets.select("node", F.size("keys").alias("n_keys"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("uses"), F.min("node").alias("list")).filter("uses > 1")
    commonest = Window.partitionBy("node").orderBy(F.desc("uses"), "key")
    left_out = F.least(F.lit(LEFT_OUT), F.floor(F.col("n_keys") / 2) - 1)
    return (keys.join(shared, "key").withColumn("place", F.row_number().over(commonest))
            .filter(F.col("place") > left_out).select("node", "list").distinct())


def _cells(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per node the ``cells`` in which it is compared: its lists, or for long lists every pair of blocks with its own."""
    members = stored(members.join(sizes, "node"), "list-members")
    blocks = (members.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles")).filter("n > 1")
              .select("list", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1))
    cell = F.transform(others, lambda b: F.struct("list", F.least(b, own).alias("low"), F.greatest(b, own).alias("high")))
    return members.join(blocks, "list").groupBy("node").agg(F.flatten(F.collect_list(cell)).alias("cells"))


def _sieve(text_hashes: DataFrame) -> np.ndarray:
    """A bit for each wanted text, at a place that its hash gives; of fixed size, however many there are."""
    place = F.pmod("text_hash", F.lit(SIEVE_BITS)) + 1
    parts = text_hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    sieve = np.zeros(SIEVE_BITS // 8, np.uint8)
    for part, bits in parts:
        sieve[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return sieve


def _wanted_sets(documents: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """The full sets of texts whose bit is set, so that the others needn't be moved to be told apart."""
    sieve = documents.sparkSession.sparkContext.broadcast(_sieve(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy() & (SIEVE_BITS - 1)
            rows = np.flatnonzero(sieve.value[place >> 3] >> (place & 7) & 1)
            for low in range(0, len(rows), 100):
                some = batch.take(pa.array(rows[low : low + 100]))
                sets = [shingle_hashes(data.as_buffer().to_pybytes(), shingle_words).tobytes() for data in some.column(2)]
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(sets, pa.binary())], ["doc_id", "text_hash", "hashes"])

    return documents.mapInArrow(run, "doc_id long, text_hash long, hashes binary")


def cell_links(nodes: list[int], sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join all like sets of a cell, by way of others or directly.

    Sets that are already joined aren't compared again, so a group of many near
    copies costs little more than its number of members.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.append(0, np.cumsum(sizes)[:-1])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    # Codes keep the order of the hashes.  Short sketches are filled up with a code that no set has.
    sketch = np.full((len(sets), SKETCH), len(values))
    for row, (start, size) in enumerate(zip(starts, sizes, strict=True)):
        sketch[row, : min(size, SKETCH)] = codes[start : start + min(size, SKETCH)]
    reach = np.where(sizes > SKETCH, sketch[:, -1], len(values) - 1)
    group, held, links = np.arange(len(sets)), np.zeros(len(values) + 1, bool), []
    for i in range(len(sets) - 1):
        fits = np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent
        rest = np.flatnonzero(fits & (group != group[i]))
        rest = rest[rest > i]
        if not len(rest):
            continue
        mine = codes[starts[i] : starts[i] + sizes[i]]
        held[mine] = True
        low, bound = sketch[rest], np.minimum(reach[rest], reach[i])
        inside = low <= bound[:, None]
        both = (held[low] & inside).sum(1)
        union = inside.sum(1) + np.searchsorted(mine, bound, "right") - both
        rest = rest[both >= LEAST_ESTIMATE * union]
        if len(rest):
            spans = np.stack([starts[rest], starts[rest] + sizes[rest]], 1).ravel()
            common = np.add.reduceat(np.append(held[codes], False), spans, dtype=np.int64)[::2]
            like = rest[common * 100 >= percent * (sizes[rest] + sizes[i] - common)]
            joined, first = np.unique(group[like], return_index=True)
            links += [(nodes[i], nodes[j]) for j in like[first]]
            group[np.isin(group, joined)] = group[i]
        held[mine] = False
    return links


def _links(percent: int):
    """Rows come sorted by cell and node; one cell is held at a time."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            cells = zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True)
            yield from zip(cells, batch.column(4), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cell in groupby(rows(batches), key=lambda row: row[0][:3]):
            # A row that is in the table more than once comes as often.
            sets = {row[3]: np.frombuffer(hashes.as_buffer(), np.uint64) for row, hashes in cell}
            found = cell_links(list(sets), list(sets.values()), percent)
            yield pa.RecordBatch.from_arrays([pa.array([link[side] for link in found], pa.int64()) for side in (0, 1)], ["a", "b"])

    return run


def like_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document its number of distinct shingles and its group: the smallest ``doc_id`` reachable over links.

    Two documents link when their common shingles make up ``percent`` of all
    that either has; ``percent`` may not be under 80, for which the sketches are
    made.  ``kept`` marks the document that names its group.  ``documents``
    needs ``doc_id`` and ``text``; other columns are ignored.  Null and blank
    texts have no shingles and stay alone.  Repeated rows are returned as often
    as given.  A null id names a group only if none of its members has an id;
    those rows are all kept.
    """
    if percent < PERCENT:
        raise ValueError(f"percent must be at least {PERCENT}")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                            utf8(F.col("text")).alias("data"))
    sketches = stored(docs.mapInArrow(
        _sketches(shingle_words), "doc_id long, text_hash long, size long, name binary, keys array<long>"), "sketches")
    # Documents with equal sets are one node, represented by one of their texts.
    some = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    sets = stored(sketches.filter("size > 0").groupBy("name").agg(
        some.alias("of"), F.first("size").alias("size"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    cells = _cells(_lists(sets), sets.select("node", "size"))
    texts = stored(sets.select("node", "of.doc_id", "of.text_hash").join(cells, "node"), "compared")
    found = _wanted_sets(docs, texts, shingle_words)
    full = found.join(texts, found.doc_id.eqNullSafe(texts.doc_id) & (found.text_hash == texts.text_hash))
    links = (full.select(F.explode("cells").alias("cell"), "node", "hashes").select("cell.*", "node", "hashes")
             .repartition("list", "low", "high").sortWithinPartitions("list", "low", "high", "node")
             .mapInArrow(_links(percent), "a long, b long"))
    rooted = sets.join(component_roots(links).withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left").select(
        F.col("name").alias("set_name"), F.col("of.doc_id").alias("first"), F.coalesce("root", "node").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("set_name", "component_id")
    component = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.join(named, sketches.name == named.set_name, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def like_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of documents with four fifths of their word pairs in common."""
    return like_documents(read_table(spark, folder, "documents"))

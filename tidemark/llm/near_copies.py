"""Group documents whose SimHash fingerprints differ in few bits, with sharded BK-trees.

Two fingerprints that differ in r bits agree wholly in all but r of the blocks
that the bits are cut into.  Each pick of that many blocks is a shard key, so
linked fingerprints meet in a shard.  Every shard builds its own BK-tree where
Spark has put its rows: the fingerprints grow with the corpus, so the trees are
dealt out by shuffle and not broadcast from the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import component_roots
from tidemark.llm.tables import read_table, stored, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
SPARE_BLOCKS = 2  # blocks that agree in any linked pair; more make shards smaller and more numerous
HASH_SEED = 42


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the hashes of the text's word shingles, as a signed integer."""
    words = data.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, runs)), np.uint64)
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        some = hashes[low : low + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(data.as_buffer().to_pybytes(), shingle_words) for data in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [batch.schema.names[0], "bits"])

    return run


class BKTree:
    """Fingerprints of one shard; a child's key is its Hamming distance to the parent.

    Each subtree remembers the group that all its members are in, if it is one.
    A search may then pass over subtrees of groups it has already reached, which
    keeps dense clusters cheap and reports one link per group, not one per pair.
    """

    def __init__(self, radius: int) -> None:
        self.radius = radius
        self.bits: list[int] = []
        self.children: list[dict[int, int]] = []
        self.group: list[int] = []  # union-find parents
        self.whole: list[int] = []  # a member of the subtree's only group, or -1

    def root(self, node: int) -> int:
        group = self.group
        while group[node] != node:
            group[node] = group[group[node]]
            node = group[node]
        return node

    def add(self, bits: int) -> list[int]:
        """Insert a fingerprint; return one within the radius from each group not yet joined to it."""
        found, reached, radius = [], set(), self.radius
        todo = [0] if self.bits else []
        while todo:
            node = todo.pop()
            if self.whole[node] >= 0 and reached and self.root(self.whole[node]) in reached:
                continue
            distance = (self.bits[node] ^ bits).bit_count()
            if distance <= radius and (own := self.root(node)) not in reached:
                reached.add(own)
                found.append(node)
            children = self.children[node]
            if children:
                todo += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        new = len(self.bits)
        self.bits.append(bits)
        self.children.append({})
        self.group.append(new)
        self.whole.append(new)
        for node in found:
            self.group[self.root(node)] = new
        node = 0
        while node != new:
            if self.whole[node] >= 0 and self.root(self.whole[node]) != new:
                self.whole[node] = -1
            distance = (self.bits[node] ^ bits).bit_count()
            node = self.children[node].setdefault(distance, new)
        return [self.bits[n] for n in found]


def _shard_links(radius: int):
    """Links within each shard; rows come sorted by shard, and one shard's tree is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first, tree = None, None, None
        for batch in batches:
            shards, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            # Only shards with several rows matter; a batch's border rows may go on in the next.
            shared = np.ones(len(shards), bool)
            shared[1:-1] = (shards[1:-1] == shards[:-2]) | (shards[1:-1] == shards[2:])
            links = []
            unsigned = prints[shared].view(np.uint64).tolist()
            for shard, bits in zip(shards[shared].tolist(), unsigned, strict=True):
                if shard != current:
                    current, first, tree = shard, bits, None
                    continue
                if tree is None:
                    tree = BKTree(radius)
                    tree.add(first)
                links += [(bits, other) for other in tree.add(bits)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """The distinct fingerprints, each with the ``root`` fingerprint that its group shares."""
    blocks = max_bits + SPARE_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    keys = []
    for number, picked in enumerate(combinations(masks, SPARE_BLOCKS)):
        mask = sum(picked)
        keys.append(F.xxhash64(F.lit(number), F.col("bits").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    links = (distinct.select(F.explode(F.array(*keys)).alias("shard"), "bits")
             .repartition("shard").sortWithinPartitions("shard", "bits")
             .mapInArrow(_shard_links(max_bits), "a long, b long"))
    roots = component_roots(links)

    return distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))


def near_copy_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its fingerprint and its group: the smallest ``doc_id`` reachable over links.

    Documents link when their fingerprints differ in at most ``max_bits`` bits.
    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and blank texts have fingerprint zero and link like others; repeated rows
    are returned as often as given; a null id never names a group unless all its
    members have none.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("data"))
    prints = stored(docs.mapInArrow(_fingerprints(shingle_words), "doc_id long, bits long"), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    rooted = _rooted(distinct, max_bits)
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select(F.col("bits").alias("group_bits"), "component_id")
    return prints.join(named, prints.bits == named.group_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def row_key() -> Column:
    """A document's id and text hash, without nulls; by it, rows without an id come last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.isNull().alias("no_id"), F.coalesce(doc_id, F.lit(0).cast("long")).alias("id"),
                    F.md5(utf8(F.col("text"))).alias("text_md5"))


def judged_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each distinct ``row_key`` as ``row``, its number of ``uses``, and whether it is the ``first`` of its group.

    Groups are those of ``near_copy_groups``, told apart by their fingerprints,
    so rows with null or shared ids are copies only if their texts are.
    """
    docs = documents.select(row_key().alias("row"), utf8(F.col("text")).alias("data"))
    prints = stored(docs.mapInArrow(
        _fingerprints(shingle_words), "row struct<no_id: boolean, id: long, text_md5: string>, bits long"), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("row").alias("first")), "distinct-fingerprints")
    firsts = _rooted(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first_row"))
    rows = prints.groupBy("row").agg(F.count(F.lit(1)).alias("uses"))
    return rows.join(firsts, rows.row == firsts.first_row, "left").select(
        "row", "uses", F.col("first_row").isNotNull().alias("first"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    return near_copy_groups(read_table(spark, folder, "documents"))

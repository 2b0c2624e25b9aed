"""A Merkle tree over a table of documents, and checks of single documents against its root.

Each source has a tree of its own, whose leaves are its documents by id, and the
sources' roots are the leaves of a last tree.  Sixteen nodes have one parent.
Blocks of 4096 neighbouring leaves are reduced where Spark has put them, their
roots again in blocks, and so on.  On the way back each block is cogrouped with
the one row that says what lies outside it: from both together come the proofs
of its leaves, and the roots that the leaves lead to.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

FAN = 16
LEVELS = 3  # of a block: 4096 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_OUTSIDE = "tree long, place long, subroot string, root string, at array<int>, others array<string>"
_CHECKED = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each as its UTF-8 byte count, a colon and its text; a null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_levels(nodes: list[str], size: int, height: int = LEVELS) -> list[list[str]]:
    """A block's nodes joined by their runs, level by level.

    A tree of ``size`` nodes that fits in a block ends in one node; a block of a
    larger tree always goes up by ``height`` levels.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or (size > FAN**height and len(levels) <= height):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]]) -> Iterator[tuple[list[int], list[str]]]:
    """Per node of the lowest level, and per level above it: its place in the run, and the others of the run."""
    runs = [["".join(level[i : i + FAN]) for i in range(0, len(level), FAN)] for level in levels[:-1]]
    for place in range(len(levels[0])):
        at, others = [], []
        for level in runs:
            place, own = divmod(place, FAN)
            at.append(own)
            others.append(level[place][: 64 * own] + level[place][64 * own + 64 :])
        yield at, others


def folded(leaf: str, at: list[int], others: list[str]) -> str:
    """The root that a leaf leads to."""
    for own, rest in zip(at, others, strict=True):
        leaf = _digest(rest[: 64 * own] + leaf + rest[64 * own :])
    return leaf


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add each row's ``place`` from 0 within its ``tree``, and the tree's ``size``, without sorting a tree in one task."""
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ranged = stored(ranged.withColumn("_id", F.monotonically_increasing_id()), "sorted-nodes")
    # Written ids run on within a part, so a part's first id of a tree and the rows of the parts before give the place.
    part = F.shiftright("_id", 33)
    parts = ranged.groupBy(F.col(tree).alias("_tree"), part.alias("_part")).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    all_parts = Window.partitionBy("_tree")
    before = F.sum("_n").over(all_parts.orderBy("_part")) - F.col("_n")
    parts = parts.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(all_parts).alias("size"))
    return ranged.join(parts, F.col(tree).eqNullSafe(F.col("_tree")) & (part == F.col("_part"))).withColumn(
        "place", F.col("_id") + F.col("_shift")).drop("_id", "_tree", "_part", "_shift")


def _in_order(nodes: pd.DataFrame, height: int) -> tuple[pd.DataFrame, list[list[str]]]:
    nodes = nodes.sort_values("place")
    return nodes, tree_levels(nodes["node"].tolist(), nodes["size"].iloc[0], height)


def _block_root(height: int):
    def run(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        size = -(-nodes["size"].iloc[0] // FAN**height)
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "size": [size], "node": _in_order(nodes, height)[1][-1]})

    return run


def _ways_up(levels: list[list[str]], outside: pd.DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Per node of a block its siblings all the way up to the root."""
    at, others = (list(outside[c].iloc[0]) for c in ("at", "others"))
    return ((near_at + at, near + others) for near_at, near in siblings(levels))


def _paths(height: int):
    def run(nodes: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        nodes, levels = _in_order(nodes, height)
        at, others = zip(*_ways_up(levels, outside), strict=True)
        return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "subroot": outside["subroot"].iloc[0],
                             "root": outside["root"].iloc[0], "at": at, "others": others})

    return run


def _proofs(height: int):
    def run(leaves: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        leaves, levels = _in_order(leaves, height)
        subroot, root = outside["subroot"].iloc[0], outside["root"].iloc[0]
        rows = []
        for doc_id, found, (at, others) in zip(leaves["doc_id"], leaves["found"], _ways_up(levels, outside), strict=True):
            top = folded(found, at, others)
            rows.append((doc_id, levels[0][len(rows)], subroot, root, _digest("".join(others)), top, top == root))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in _CHECKED.split(", ")])

    return run


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of blocks of those, until each tree has one node."""
    levels = [nodes]
    while not levels[-1].filter("size > 1").isEmpty():
        blocks = levels[-1].groupBy("tree", F.floor(F.col("place") / FAN**height).alias("block"))
        levels.append(stored(blocks.applyInPandas(_block_root(height), "tree long, place long, size long, node string"), "block-roots"))
    return levels


def _exchange(nodes: DataFrame, outside: DataFrame, finish, schema: str, height: int) -> DataFrame:
    """Bring each block of nodes together with the row for what lies outside it."""
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / FAN**height).alias("block"))
    return blocks.cogroup(outside.groupBy("tree", F.col("place").alias("block"))).applyInPandas(finish(height), schema)


def _descend(levels: list[DataFrame], outside: DataFrame, height: int) -> DataFrame:
    """From what lies outside whole trees to what lies outside each of the lowest blocks."""
    for nodes in reversed(levels[1:]):
        outside = stored(_exchange(nodes, outside, _paths, _OUTSIDE, height), "outer-nodes")
    return outside


def checked_documents(documents: DataFrame, found: Column | str = "text", height: int = LEVELS) -> DataFrame:
    """Each document's leaf, its source's ``subroot``, the ``root`` of all, and whether the text ``found`` now leads there.

    The trees are built over ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``.  ``found`` is the text of a copy to check, by default the same.
    ``proof_sha256`` is the digest of the document's siblings on the way up.
    Any field may be null: documents without a source are a source of their own,
    the first, and those without an id come first in theirs.  Rows that share an
    id are ordered by their leaves.  Other columns are ignored.  ``height`` is
    the number of levels that one task reduces.
    """
    fields = [F.col("doc_id").cast("long"), F.col("source").cast("string"), *map(F.col, FIELDS[2:])]
    found = F.col(found) if isinstance(found, str) else found
    leaves = stored(documents.select(
        fields[0].alias("doc_id"), fields[1].alias("source"), row_digest(*fields).alias("node"),
        row_digest(*fields[:-1], found).alias("found")), "leaves")
    # The trees of sources are told apart by their places in the tree above them.
    sources = _numbered(leaves.select("source", F.lit(0).cast("long").alias("all")).distinct(), "all", ["source"])
    sources = stored(sources.select(F.col("source").alias("of"), F.col("place").alias("tree"), F.col("size").alias("sources")), "sources")
    # In pandas, ids that may be null would turn into floating-point numbers, so they travel as text.
    numbered = stored(_numbered(leaves, "source", ["doc_id", "node", "found"]).join(
        sources.select("of", "tree"), F.col("source").eqNullSafe(F.col("of"))).select(
            F.col("doc_id").cast("string").alias("doc_id"), "tree", "place", "size", "node", "found"), "numbered-leaves")
    inner = _climb(numbered, height)
    subroots = stored(inner[-1].select("tree", "node").join(sources, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("sources").alias("size"), "node"), "subroots")
    outer = _climb(subroots, height)
    top = outer[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"),
                           F.array().cast("array<int>").alias("at"), F.array().cast("array<string>").alias("others"))
    # What lies outside a source is the way from its subroot up.
    ways = _exchange(subroots, _descend(outer, top, height), _paths, _OUTSIDE, height)
    named = ways.drop("tree", "subroot").join(subroots.select("place", F.col("node").alias("subroot")), "place")
    outside = stored(named.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "subroot", "root", "at", "others"), "outer-nodes")
    checked = _exchange(numbered, _descend(inner, outside, height), _proofs, _CHECKED, height)
    return checked.withColumn("doc_id", F.col("doc_id").cast("long"))

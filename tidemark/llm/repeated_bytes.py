"""Remove every byte that lies in a long byte string occurring more than once in a corpus.

The method is a sparse suffix array built by prefix doubling.  A string's name
(its rank) is made from the names of its two halves, so names of 64-byte and
then of 200-byte strings come from doubling offsets.  Sorting all positions is
needless: in each 200-byte string the 64-byte string with the smallest name is
its anchor, and equal strings have equal anchors.  Consecutive starts with one
anchor form a span.  Each round groups (position, name) pairs and keeps only
those not yet unique:

1. spans whose anchor name occurs once hold no repeated string and go;
2. spans whose whole content occurs again are repeated throughout;
3. the rest, at the edges of copied passages, are compared start by start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_names import names_by_length, sliding_min
from tidemark.llm.tables import read_table, stored, utf8

MIN_BYTES = 200
ANCHOR_BYTES = 64
BLOCK = 1 << 18  # starts named at once
GROUP_SPANS = 20_000  # distinct spans of one anchor that are compared in one piece
CHUNK_NAMES = 1 << 20

_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPANS = "key long, at int, n int, anchor long, content long"
_NAMED = "anchor long, part int, key long, at int, open boolean, names binary, offsets binary"
_RUNS = "key long, at int, n int"
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column as one array, and the bounds of its values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return values[: bounds[-1]], bounds


def _anchored_spans(min_bytes: int, anchor_bytes: int):
    """Split every document's string starts into spans with one anchor each."""
    width = min_bytes - anchor_bytes + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _buffer(batch.column(1))
            keys = batch.column(0)
            for low in range(int(bounds[0]), int(bounds[-1]), BLOCK):
                part = data[low : low + BLOCK + min_bytes - 1]
                if len(part) < min_bytes:
                    continue
                grams, names = names_by_length(part, [anchor_bytes, min_bytes])
                anchors = sliding_min(grams, width)
                n = len(anchors)
                rows = np.arange(np.searchsorted(bounds, low, "right") - 1, np.searchsorted(bounds, low + n, "left"))
                lengths = np.minimum(bounds[rows + 1], low + n) - np.maximum(bounds[rows], low)
                row = np.repeat(rows, lengths)
                fits = np.arange(low, low + n) + min_bytes <= np.repeat(bounds[rows + 1], lengths)
                # A new span begins where the anchor changes, or was at the start just left.
                new = np.ones(n, bool)
                new[1:] = ((anchors[1:] != anchors[:-1]) | (grams[: n - 1] == anchors[:-1])
                           | (row[1:] != row[:-1]) | (fits[1:] != fits[:-1]))
                at = np.flatnonzero(new)
                count = np.diff(np.append(at, n))
                content = np.add.reduceat((names ^ (names >> np.uint64(31))) * _MIX, at)
                keep = fits[at]
                at, owner = at[keep], row[at[keep]]
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(owner)), pa.array((at + low - bounds[owner]).astype(np.int32)),
                    pa.array(count[keep].astype(np.int32)), pa.array(anchors[at].view(np.int64)),
                    pa.array(content[keep].view(np.int64))], ["key", "at", "n", "anchor", "content"])

    return run


def _binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * flat.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(flat))])


def _named_starts(min_bytes: int):
    """For the spans to be compared, the name of the string at each of their starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row in range(0, whole.num_rows, 256):
                batch = whole.slice(row, 256)
                data, bounds = _buffer(batch.column(1))
                spans = batch.column(2)
                owner = spans.value_parent_indices().to_numpy()
                at, n, anchor, parts, compare, is_open = (
                    x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
                chosen = np.flatnonzero(compare)
                start = bounds[owner] + at
                chosen = chosen[np.argsort(start[chosen], kind="stable")]
                first = 0
                while first < len(chosen):
                    low = start[chosen[first]]
                    last = np.searchsorted(start[chosen], low + BLOCK)
                    some = chosen[first:last]
                    first = last
                    end = (start[some] + n[some]).max() + min_bytes - 1
                    (names,) = names_by_length(data[low:end], [min_bytes])
                    count = n[some]
                    span = np.repeat(np.arange(len(some)), count)
                    offset = np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count)
                    name = names[(start[some] - low)[span] + offset]
                    part = (name % parts[some][span].astype(np.uint64)).astype(np.int32)
                    if part.any():
                        order = np.lexsort((part, span))
                        span, offset, name, part = span[order], offset[order], name[order], part[order]
                    cut = np.flatnonzero(np.r_[True, (span[1:] != span[:-1]) | (part[1:] != part[:-1])])
                    edges, of = np.append(cut, len(span)), some[span[cut]]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(anchor[of]), pa.array(part[cut]), batch.column(0).take(pa.array(owner[of])),
                        pa.array(at[of]), pa.array(is_open[of]), _binary(name, edges),
                        _binary(offset.astype(np.uint8), edges)],
                        ["anchor", "part", "key", "at", "open", "names", "offsets"])

    return run


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of starts in open spans whose name occurs again under the same anchor.

    Rows come sorted by anchor and part; a chunk ends only where a group ends.
    """

    def resolved(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        column = {k: table.column(k).chunk(0) for k in table.column_names}
        data, bounds = _buffer(column["names"])
        name = np.frombuffer(data[bounds[0] :].tobytes(), np.uint64)
        offset = _buffer(column["offsets"])
        offset = offset[0][offset[1][0] :].astype(np.int32)
        row = np.repeat(np.arange(table.num_rows), np.diff(bounds) // 8)
        order = np.argsort(name, kind="stable")
        same = name[order][1:] == name[order][:-1]
        again = np.zeros(len(name), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        again &= column["open"].to_numpy(zero_copy_only=False)[row]
        row, start = row[again], column["at"].to_numpy()[row[again]] + offset[again]
        cut = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)][: len(row)])
        return pa.RecordBatch.from_arrays([
            column["key"].take(pa.array(row[cut])), pa.array(start[cut].astype(np.int32)),
            pa.array(np.diff(np.append(cut, len(row))).astype(np.int32))], ["key", "at", "n"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if size >= CHUNK_NAMES * 8:
            last = held[-1]
            before = (last.column(0)[-1].as_py(), last.column(1)[-1].as_py())
            other = np.flatnonzero((anchor != before[0]) | (part != before[1]))
            if len(other):
                held.append(batch.slice(0, other[0]))
                yield resolved(pa.Table.from_batches(held))
                batch, held, size = batch.slice(other[0]), [], 0
        held.append(batch)
        size += batch.column(5).nbytes
    if held:
        yield resolved(pa.Table.from_batches(held))


def _without_runs(min_bytes: int):
    """Cut the strings at the repeated starts out of each document's bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data, whole, edge in zip(*(batch.column(i) for i in range(4)), strict=True):
                data = memoryview(data.as_buffer())
                runs = sorted((r["at"], r["at"] + r["n"] - 1 + min_bytes)
                              for r in (whole.as_py() or []) + (edge.as_py() or []))
                kept, end, removed, spans = hashlib.sha256(), 0, 0, 0
                last = None
                for low, high in runs:
                    high = min(high, len(data))
                    if low >= high:
                        continue
                    if last is None or low > end:
                        kept.update(data[end:low])
                        spans += 1
                        removed += high - low
                        end = last = high
                    elif high > end:
                        removed += high - end
                        end = high
                kept.update(data[end:])
                rows.append((doc_id.as_py(), len(data), removed, spans, kept.hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            types = [pa.int64()] * 4 + [pa.string()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = MIN_BYTES,
                          anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Per document, what is left without bytes in strings of ``min_bytes`` that occur again.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null or short text loses nothing.  Strings never cross documents, may
    overlap, and are judged on the input.  A row given twice is a copy, so all
    of a long enough text goes.  Ids may be null or shared.  Empty tables give
    empty results.
    ``min_bytes`` less ``anchor_bytes`` must stay under 256.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("data"))
    # Spans belong to an id and a text, so only identical rows share them.
    docs = docs.select(F.xxhash64("doc_id", "data").alias("key"), "doc_id", "data")
    spans = stored(docs.select("key", "data").mapInArrow(_anchored_spans(min_bytes, anchor_bytes), _SPANS), "spans")

    # Round 1: anchors that occur again.
    again = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    spans = stored(spans.join(again.select("anchor"), "anchor", "left_semi"), "spans-again")

    # Round 2: contents that occur again; of each, one span stands for all in round 3.
    place = F.struct("key", "at")
    contents = spans.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
    anchors = (contents.groupBy("anchor")
               .agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest"))
               .select("anchor", F.ceil(F.col("kinds") / GROUP_SPANS).cast("int").alias("parts"),
                       ((F.col("kinds") > 1) & (F.col("fewest") == 1)).alias("mixed")))
    judged = (spans.join(contents, ["anchor", "content"]).join(anchors, "anchor")
              .select("key", F.struct(
                  "at", "n", "anchor", "parts",
                  (F.col("mixed") & (place == F.col("first"))).alias("compare"),
                  (F.col("copies") == 1).alias("open")).alias("span")))
    by_doc = judged.groupBy("key").agg(F.collect_set("span").alias("spans"))  # once for all identical rows
    touched = stored(docs.join(by_doc, "key").select("key", "doc_id", "data", "spans"), "texts-again")

    # Round 3: single starts, grouped by anchor; large groups are split by name.
    edges = (touched.select("key", "data", "spans").mapInArrow(_named_starts(min_bytes), _NAMED)
             .repartition("anchor", "part").sortWithinPartitions("anchor", "part")
             .mapInArrow(_repeated_runs, _RUNS)
             .groupBy("key").agg(F.collect_set(F.struct("at", "n")).alias("edges")))
    whole = F.transform(F.filter("spans", lambda s: ~s["open"]), lambda s: F.struct(s["at"], s["n"]))
    cut = (touched.join(edges, "key", "left")
           .select("doc_id", "data", whole.alias("whole"), "edges")
           .mapInArrow(_without_runs(min_bytes), _RESULT))
    rest = (docs.select("key", "doc_id", F.octet_length("data").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                        F.lit(0).cast("long").alias("n_spans"), F.sha2("data", 256).alias("kept_sha256")))
    rest = rest.join(touched.select("key").distinct(), "key", "left_anti").drop("key")
    return cut.unionByName(rest)


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once every 200-byte string that occurs again is cut out."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"))

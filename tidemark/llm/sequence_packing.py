"""Pack documents into fixed-length token sequences by bin completion.

Only the counts of piece lengths decide how sequences are filled, and there are
no more lengths than tokens in a sequence.  So a small search plans fillings for
all data, and Spark gives each piece its place in them.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored
from tidemark.llm.token_ids import token_ids

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
FILLINGS_TRIED = 8  # undominated fillings tried for one largest piece
FILLING_STEPS = 500  # of one enumeration
DEAD_ENDS = 300  # after so many the best plan found so far stands

Filling = tuple[int, ...]


def fillings(counts: dict[int, int], lengths: list[int], gap: int, waste: int) -> Iterator[Filling]:
    """Undominated sets of lengths that leave at most ``waste`` of the gap, largest pieces first.

    A set is dominated if a larger piece at hand could take the place of one of
    its pieces, or of two of them, within the gap.
    """
    steps = 0

    def grow(first: int, left: int, taken: Filling) -> Iterator[Filling]:
        nonlocal steps
        steps += 1
        tight = next((n for n in reversed(lengths) if counts[n] > taken.count(n)), left + 1) > left
        if (tight or left == 0) and left <= waste and not dominated(taken, left):
            yield taken
        if left == 0 or steps > FILLING_STEPS:
            return
        low = np.searchsorted(negative, -left)  # the first length that fits
        for i in range(max(first, int(low)), len(lengths)):
            n = lengths[i]
            if counts[n] > taken.count(n):
                yield from grow(i, left - n, (*taken, n))
            if steps > FILLING_STEPS:
                return

    def dominated(taken: Filling, left: int) -> bool:
        if not left:
            return False
        sums = {*taken, *(a + b for i, a in enumerate(taken) for b in taken[i + 1 :])}
        larger = ((s + left, bisect_right(rising, s)) for s in sums)
        return any(i < len(rising) and rising[i] <= most and counts[rising[i]] > taken.count(rising[i]) for most, i in larger)

    negative, rising = -np.array(lengths), lengths[::-1]
    yield from grow(0, gap, ())


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """Best-fit decreasing over counts: each piece goes to the fullest sequence that has room."""
    open_bins: dict[int, Counter[Filling]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((g for g, bins in open_bins.items() if g >= length and bins), default=None)
            if room is None:
                each = capacity // length
                full, rest = divmod(left, each)
                for n, times in ((each, full), (rest, 1)):
                    if n and times:
                        open_bins.setdefault(capacity - n * length, Counter())[(length,) * n] += times
                break
            bins = open_bins[room]
            filling, times = next(iter(bins.items()))
            each = min(room // length, max(1, left // times))
            times = min(times, left // each)
            bins[filling] -= times
            if not bins[filling]:
                del bins[filling]
            open_bins.setdefault(room - each * length, Counter())[filling + (length,) * each] += times
            left -= each * times
    plan: Counter[Filling] = Counter()
    for bins in open_bins.values():
        plan.update(bins)
    return plan


def complete_bins(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """How often to use which filling so that all pieces are packed into few sequences.

    Branch and bound: the largest piece left is completed by each undominated
    filling in turn, for as many sequences as the counts allow.  A branch ends
    once its waste rules out fewer sequences than the best plan so far, which
    starts as the best-fit one.
    """
    best = best_fit(counts, capacity)
    total = sum(n * c for n, c in counts.items())
    least = -(-total // capacity)
    left = Counter({n: c for n, c in counts.items() if c})
    plan: list[tuple[Filling, int]] = []
    spare = [(best.total() - 1) * capacity - total]

    def options() -> Iterator[Filling]:
        lengths = sorted((n for n, c in left.items() if c), reverse=True)
        top = lengths[0]
        left[top] -= 1
        gap = capacity - top
        found = []
        for filling in fillings(left, [n for n in lengths if n <= gap and left[n]], gap, min(gap, max(spare[-1], 0))):
            found.append(filling)
            if sum(filling) == gap or len(found) == FILLINGS_TRIED:
                break
        left[top] += 1
        return iter([(top, *f) for f in sorted(found, key=sum, reverse=True)])

    if best.total() == least or spare[0] < 0:
        return best
    stack, dead_ends = [options()], 0
    while stack and dead_ends < DEAD_ENDS and best.total() > least:
        filling = next(stack[-1], None)
        if filling is None:
            dead_ends += 1
            stack.pop()
            if plan:
                undone, times = plan.pop()
                spare.pop()
                for n in undone:
                    left[n] += times
            continue
        waste = capacity - sum(filling)
        times = min(left[n] // k for n, k in Counter(filling).items())
        if waste:
            times = min(times, spare[-1] // waste)
        if times < 1:
            continue
        for n in filling:
            left[n] -= times
        plan.append((filling, times))
        spare.append(spare[-1] - waste * times)
        if any(left.values()):
            stack.append(options())
            continue
        found: Counter[Filling] = Counter()
        for f, t in plan:
            found[f] += t
        gained = best.total() - found.total()
        best = found
        spare = [s - gained * capacity for s in spare]
        stack.append(iter(()))
    return best


def _pieces(path: str, capacity: int):
    """Token pieces of each document; only the first piece of a cut document may be short."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*token_ids(text.as_py() or "", path), END_ID], "<u4")
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    piece, start, end = piece + 1, end, end + capacity
            names, types = ["doc_id", "piece", "start", "length", "ids_crc32"], [pa.int64(), pa.int32()] + [pa.int64()] * 3
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def _places(plan: Counter[Filling]) -> pd.DataFrame:
    """For each length, the ranks of pieces that go to one position of one filling's sequences."""
    rows, sequence = [], 0
    ranks: Counter[int] = Counter()
    for filling, times in plan.items():
        offset = 0
        for length in filling:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack_sequences(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token pieces with their sequence and their place in it.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's ids end with id 0, so a null or empty text is one token.  Only
    documents longer than a sequence are cut.  Repeated rows are packed as often
    as given.  ``tokenizer`` is the path of a byte-level BPE file that every
    executor can read.
    """
    pieces = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .mapInArrow(_pieces(tokenizer, capacity),
                                "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    # One row per length at most, so the plan's size doesn't follow the data.
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = _places(complete_bins(counts, capacity))
    shift = 1 << 48
    slots = (places["length"] * shift + places["rank"]).to_numpy(np.int64)
    sequence, offset, first = (places[c].to_numpy(np.int64) for c in ("sequence", "offset", "rank"))

    # A piece's rank among those of its length: ranks in hash buckets, and the buckets' sums.
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4096))
    dealt = pieces.withColumn("bucket", bucket)
    sums = dealt.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    sums = sums.select(F.col("length").alias("of_length"), F.col("bucket").alias("of_bucket"),
                       (F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = dealt.withColumn("within", within).join(
        sums, (F.col("length") == F.col("of_length")) & (F.col("bucket") == F.col("of_bucket")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(slots, length.to_numpy() * shift + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - first[at], "offset": offset[at]})

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (ranked.select(*columns, place("length", F.col("before") + F.col("within")).alias("place"))
            .select(*columns, "place.sequence_id", "place.offset"))


def packed_sequences_report(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_sequences(read_table(spark, folder, "documents"), tokenizer)

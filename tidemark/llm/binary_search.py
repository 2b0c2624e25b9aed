"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments.  If no segment of a code is within radius r of the
query's, the codes differ in more bits than the segments' radii add up to.  So
each round looks up segment values one bit further away, until a query's kth
verified distance is covered.  All look-ups are joins on segment and value.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

NEIGHBOURS = 10
CODE_BITS = 64
SEGMENTS = 4
SEGMENT_BITS = CODE_BITS // SEGMENTS
QUERY_STEP = 20


def sign_code(embedding: Column) -> Column:
    """A 64-bit code: bit i is set if value i is positive; missing values count as not positive."""
    bits = F.transform(F.slice(embedding, 1, CODE_BITS), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.coalesce(F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)), F.lit(0).cast("long"))


def _segment(code: Column, number: int) -> Column:
    return F.shiftrightunsigned(code, SEGMENT_BITS * number).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).cast("int")


def _flips(radius: int) -> Column:
    """All segment values with ``radius`` bits set, as one constant array."""
    values = (sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius))
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` codes with the smallest Hamming distance for each distinct query code.

    Both tables have a long ``code``; those of ``codes`` are distinct and have
    ``copies``, the number of rows with that code.  Codes are returned, nearest
    first, until their copies make up ``k`` rows besides the query itself, with
    all codes that tie with the last: ``query``, ``code`` and ``distance``.
    """
    index = stored(codes.select("code", "copies", F.posexplode(F.array(*[_segment(F.col("code"), s) for s in range(SEGMENTS)]))
                                .alias("segment", "value")), "segments")
    total = codes.agg(F.sum("copies")).first()[0] or 0
    wanted = min(k + 1, total)
    # covered: every code within this distance has been found; limit: the kth distance so far.
    open_queries = queries.select(F.col("code").alias("query")).distinct().withColumn("limit", F.lit(CODE_BITS))
    found, done = None, None
    for radius in range(SEGMENT_BITS + 1):
        covered = SEGMENTS * radius - 1
        # With the kth distance known, only as many segments as it takes to cover it are searched further.
        needed = F.least(F.lit(SEGMENTS), F.col("limit") - covered)
        probes = open_queries.select("query", "limit", F.posexplode(F.slice(
            F.array(*[_segment(F.col("query"), s) for s in range(SEGMENTS)]), F.lit(1), needed)).alias("segment", "near"))
        probes = probes.select("query", "limit", "segment", F.explode(_flips(radius)).alias("flip"), "near").select(
            "query", "limit", F.col("segment").alias("in"), F.col("near").bitwiseXOR(F.col("flip")).alias("at"))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).cast("int")
        # A query looks up thousands of values, which Spark's size estimates don't know: never broadcast them.
        hits = probes.join(index.hint("merge"), (F.col("in") == F.col("segment")) & (F.col("at") == F.col("value"))
                           & (distance <= F.col("limit"))).select("query", "code", "copies", distance.alias("distance"))
        known = stored(hits.distinct() if found is None else found.unionByName(hits).distinct(), "hits")
        # Per query at most CODE_BITS + 1 distances are counted, whatever the number of codes.
        steps = known.groupBy("query", "distance").agg(F.sum("copies").alias("rows"))
        so_far = F.sum("rows").over(Window.partitionBy("query").orderBy("distance"))
        kth = steps.withColumn("so_far", so_far).filter(F.col("so_far") >= wanted).groupBy(
            F.col("query").alias("of")).agg(F.min("distance").alias("kth"))
        known = stored(known.join(kth, F.col("query") == F.col("of"), "left").select(
            "query", "code", "copies", "distance", F.coalesce("kth", F.lit(CODE_BITS)).alias("kth"))
            .filter("distance <= kth"), "neighbours")
        now = known.groupBy(F.col("query").alias("of")).agg(F.first("kth").alias("kth"))
        state = stored(open_queries.join(now, F.col("query") == F.col("of"), "left").select(
            "query", "limit", F.coalesce("kth", F.lit(CODE_BITS)).alias("kth")), "open-queries")
        # All segments are searched to this radius, or as many as the earlier limit took.
        is_done = (F.col("kth") <= covered + SEGMENTS) | (F.col("limit") <= covered + SEGMENTS)
        ready = state.filter(is_done).select(F.col("query").alias("of"))
        closed = known.join(ready, F.col("query") == F.col("of"), "left_semi").select("query", "code", "copies", "distance")
        done = closed if done is None else done.unionByName(closed)
        open_queries = state.filter(~is_done).select("query", F.col("kth").alias("limit"))
        found = known.join(ready, F.col("query") == F.col("of"), "left_anti").select("query", "code", "copies", "distance")
        if open_queries.isEmpty():
            break
    return done


def search_codes(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each query row the ``k`` other rows with the nearest codes: ``vec_id``, ``rank``, ``neighbour_id``, ``distance``.

    Both tables need ``vec_id`` and ``code``.  Ties go to the smaller id.  Rows
    with equal codes are searched as one, and only their ``k + 1`` smallest ids
    can be answers, so very many copies cost no more than a few.  Rows without
    an id are neither queries nor answers; a repeated id is one row; tables with
    fewer than ``k`` other rows give them all.
    """
    vectors = vectors.filter("vec_id is not null").select("vec_id", "code").distinct()
    place = F.row_number().over(Window.partitionBy("code", "part").orderBy("vec_id"))
    parts = (vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(256))).withColumn("place", place)
             .filter(F.col("place") <= k + 1))
    answers = stored(parts.groupBy("code").agg(F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("ids")), "codes")
    near = nearest_codes(answers.select("code", F.size("ids").cast("long").alias("copies")), queries, k)
    # Merge neighbours per query: at each distance the smallest ids of all its codes.
    rows = near.select("query", "code", "distance").join(answers, "code").select("query", "distance", F.explode("ids").alias("neighbour_id"))
    best = F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbour_id"))
    rows = rows.withColumn("place", best).filter(F.col("place") <= k + 1)
    asked = queries.filter("vec_id is not null").select("vec_id", F.col("code").alias("asked")).distinct()
    rows = asked.join(rows, F.col("asked") == F.col("query")).filter("neighbour_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("vec_id", "asked").orderBy("distance", "neighbour_id"))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k).select("vec_id", "rank", "neighbour_id", "distance")


def nearest_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows by sign code for each embedding whose id is divisible by 20."""
    vectors = stored(read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), sign_code(F.col("embedding")).alias("code")), "sign-codes")
    return search_codes(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))

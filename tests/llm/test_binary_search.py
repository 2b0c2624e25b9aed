import random

from pyspark.sql import functions as F

from tidemark.llm.binary_search import search_codes, sign_code


def signed(code):
    return code - (1 << 64) if code >> 63 else code


def test_neighbours_agree_with_comparing_all(spark):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(5)]
    codes = [rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 4, 9]))) for _ in range(300)]
    codes += [rng.getrandbits(64) for _ in range(200)] + [centres[0]] * 60
    rows = [(i, signed(c), "x") for i, c in enumerate(codes)]
    table = spark.createDataFrame([*rows, rows[0], (None, 5, "x")], "vec_id long, code long, rank string")
    got = sorted(search_codes(table, table.filter("vec_id % 20 == 0 or vec_id is null"), k=7).collect())
    expected = []
    for i in range(0, len(codes), 20):
        near = sorted(((codes[i] ^ c).bit_count(), j) for j, c in enumerate(codes) if j != i)[:7]
        expected += [(i, rank, j, d) for rank, (d, j) in enumerate(near, 1)]
    assert [tuple(r) for r in got] == expected


def test_few_rows_and_no_rows(spark):
    schema = "vec_id long, code long"
    table = spark.createDataFrame([(0, 1), (20, -1), (3, 1)], schema)
    got = [tuple(r) for r in search_codes(table, table.filter("vec_id = 0")).collect()]
    assert sorted(got) == [(0, 1, 3, 0), (0, 2, 20, 63)]
    empty = spark.createDataFrame([], schema)
    assert search_codes(empty, empty).count() == 0


def test_codes_of_null_short_and_signed_values(spark):
    rows = [([1.0, -1.0, 0.5],), (None,), ([],), ([-1.0] * 63 + [2.0, 9.0],), ([None, 3.0],)]
    got = [r.code for r in spark.createDataFrame(rows, "v array<double>").select(sign_code(F.col("v")).alias("code")).collect()]
    assert got == [5, 0, 0, -(1 << 63), 2]

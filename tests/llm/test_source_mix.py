import random
from collections import Counter, defaultdict

import pytest

from tidemark.llm.source_mix import mix_sources, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, source string, target string"


def filled_by_hand(sizes):
    """Targets when full sources are closed one by one and the excess is dealt again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, is_open = {}, 1.5 * sum(sizes.values()), set(order)
    while is_open:
        unit = left / sum(weight[s] for s in is_open)
        full = {s for s in is_open if unit * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in is_open}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        is_open -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 1000, "b": 10, "c": 500, None: 70}, {"a": 5}, {"a": 0, "b": 0}, {"B": 10, "a": 5000, "é": 1, "": 400, "z": 0}])
def test_targets_agree_with_filling_by_hand(spark, sizes):
    rows = [(s, n) for s, n in sizes.items()]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert got == pytest.approx(filled_by_hand(sizes))


def test_mix_meets_every_target(spark):
    rng = random.Random(9)
    rows = [(i, "\x0b " + "w é\n" * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None]), "x")
            for i in range(600)]
    rows += [(1000, None, "b", "x"), (1001, "", None, "x"), (1002, "word " * 20_000, "a", "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix_sources(docs.repartition(3)).collect())
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    words = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    for r in got:
        assert r.size == words[r.doc_id] and 0 <= r.taken <= 2 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert target == pytest.approx(filled_by_hand(sizes))
    assert all(abs(taken[s] - target[s]) <= 2 for s in sizes)

    copies = Counter(r.doc_id for r in mixed_documents(docs).collect())
    parts = {r.doc_id: r.taken / r.size for r in got if r.size}
    assert all(copies[i] >= part > copies[i] - 1 or part == copies[i] == 0 for i, part in parts.items() if i != rows[0][0])


def test_empty_table_and_wordless_sources(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "a", ""), (2, " ", None, "")]
    assert [r.taken for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()] == [0, 0]

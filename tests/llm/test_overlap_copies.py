import random

import numpy as np

from tidemark.llm import overlap_copies
from tidemark.llm.overlap_copies import cell_links, like_documents, shingle_hashes

SCHEMA = "doc_id long, text string, name string, node string"


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 2]) for i in range(len(words) - 1)} or {tuple(words)} - {()}


def by_all_pairs(rows):
    sets = [shingles(r[1]) for r in rows]
    group = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[j] < group[i]:
                    group[i], changed = group[j], True
    return [(r[0], len(s), g, r[0] == g) for r, s, g in zip(rows, sets, group, strict=True)]


def edited(rng, text, share):
    words = text.split()
    for at in rng.sample(range(len(words)), int(len(words) * share)):
        words[at] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_rows(seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeÉß", k=rng.randint(2, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(rng.choice([1, 2, 3, 5, 6, 8, 30, 100, 400])) for _ in range(80)]
    for base in texts[:40]:
        texts += [edited(rng, base, rng.choice([0.02, 0.05, 0.1, 0.12])) for _ in range(3)]
    centre = prose(150)  # one group of many near copies, some of them only near to a few others
    texts += [edited(rng, centre, rng.uniform(0, 0.12)) for _ in range(120)]
    passage = prose(60)  # a passage in many texts that are otherwise different
    texts += [f"{prose(60)} {passage} {prose(60)}" for _ in range(40)]
    texts += ["", None, " \x0b\n", "One", "one", "ONE\ttwo", "one two", texts[3].upper()]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[90]]


def test_groups_agree_with_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    expected = sorted(by_all_pairs(rows))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, like_documents(docs).collect())) == expected
    assert sum(not r[3] for r in expected) > 100
    monkeypatch.setattr(overlap_copies, "BLOCK_SHINGLES", 3000)  # long lists are cut into blocks
    assert sorted(map(tuple, like_documents(docs).collect())) == expected


def test_links_join_what_is_alike():
    rng = np.random.default_rng(1)
    sets = []
    for size in (4, 5, 40, 60, 300):
        base = rng.integers(0, 2**63, size, np.uint64)
        for _ in range(12):
            kept = base[rng.random(size) > 0.1]
            sets.append(np.unique(np.append(kept, rng.integers(0, 2**63, size // 20, np.uint64))))
    links = cell_links(list(range(len(sets))), sets)
    like = lambda a, b: 5 * len(np.intersect1d(a, b)) >= 4 * len(np.union1d(a, b))
    group = list(range(len(sets)))
    for a, b in links:
        assert like(sets[a], sets[b])
        group = [group[a] if g == group[b] else g for g in group]
    assert len(links) == len(sets) - len(set(group))
    for a in range(len(sets)):
        for b in range(a):
            assert group[a] == group[b] or not like(sets[a], sets[b])


def test_rows_without_ids_long_texts_and_empty_tables(spark):
    long = "word and another " * 100_000
    assert len(shingle_hashes(long.encode())) == 3
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text, None, None), (7, text + " end", None, None), (7, "other words here", None, None),
            (None, "alone among them", None, None), (None, None, None, None), (9, long, None, None)]
    got = like_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(None, 49, 7, False), (7, 50, 7, True), (7, 2, 7, True), (None, 2, None, True), (None, 0, None, True), (9, 3, 9, True)], key=repr)
    assert like_documents(spark.createDataFrame([], SCHEMA)).count() == 0

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tidemark.llm.dataset_manifest import checked_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, found string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def reduce_whole(nodes):
    """The root and, for each node, its siblings joined on the way up."""
    ways, above = ["" for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, held = [], []
        for low in range(0, len(nodes), 16):
            run = nodes[low : low + 16]
            for i in range(len(run)):
                for leaf in above[low + i]:
                    ways[leaf] += "".join(run[:i] + run[i + 1 :])
            parents.append(digest("".join(run)))
            held.append([leaf for part in above[low : low + 16] for leaf in part])
        nodes, above = parents, held
    return nodes[0], ways


def expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0] is not None, row[0] or 0, leaf_of(row[:5]), row))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: reduce_whole([leaf for *_, leaf, _ in sorted(trees[s], key=lambda t: t[:3])]) for s in order}
    root, outer = reduce_whole([inner[s][0] for s in order])
    return sorted([(row[0], leaf, inner[s][0], root, digest(way + above), row[4] == row[6])
                   for s, above in zip(order, outer, strict=True)
                   for (*_, leaf, row), way in zip(sorted(trees[s], key=lambda t: t[:3]), inner[s][1], strict=True)], key=repr)


@pytest.mark.parametrize("height", [1, 3])  # with one level a task, the trees take several steps
def test_manifest_agrees_with_one_made_at_once(spark, height):
    rng = random.Random(4)
    sources = [None, "", "a", "É", "z", *(f"s{i}" for i in range(15))]
    rows = []
    for i in range(700):
        text = rng.choice([None, "", "Some Text é", "x" * rng.randrange(50)])
        rows.append((i * 7, rng.choice(sources[:5]) if i % 3 else "hot", None if i % 11 == 0 else "en", len(text) if text else None, text, "x", text))
    rows += [(9_007_199_254_740_993, s, "en", 1, "T", "x", "t") for s in sources]
    rows += [(None, "a", None, None, None, None, None), (None, "a", None, None, "two", None, "two"), (7, "a", "en", 1, "again", "x", "again")]
    rows += [rows[10]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = checked_documents(docs, "found", height).collect()
    assert all((r.folded_root == r.root) == r.verified for r in got)
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got], key=repr) == expected(rows)


def test_one_document_long_text_and_no_documents(spark):
    row = (1, "a", "en", 3, "Long " * 300_000, None, None)
    one = spark.createDataFrame([row], SCHEMA)
    leaf = leaf_of(row[:5])
    assert tuple(checked_documents(one).first()) == (1, leaf, leaf, leaf, digest(""), leaf, True)
    assert checked_documents(one.limit(0)).count() == 0

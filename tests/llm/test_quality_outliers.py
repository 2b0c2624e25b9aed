import random
import re

import numpy as np

from tidemark.llm.quality_outliers import LEAST_SPREAD, good_documents, judge_quality, robust_estimates, text_counts

SCHEMA = "doc_id long, text string, lang string, source string, distance string"


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_agree_with_plain_ones():
    rng = random.Random(3)
    texts = ["", " \x0b\n", "a b c d e", "a b c d e a b c d e", "x\n\nx\n \nx", "é\x85ü  ñ # <b>", "a " * 40]
    texts += ["".join(rng.choices("ab \n#", k=rng.randint(0, 300))) for _ in range(80)]
    for text in texts:
        assert text_counts(text) == plain_counts(text)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(n))


def test_far_out_texts_are_rejected_and_usual_ones_kept(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randint(12, 400)), "en" if i % 3 else None, "a" if i % 2 else "b", "x") for i in range(700)]
    odd = {}
    for i in range(700, 860):  # two fifths of their group, too many for plain means and covariances
        odd[i] = " ".join(w + "***" for w in prose(rng, 80).split())
    rows += [(i, text, "en", "a", "x") for i, text in odd.items()]
    rows += [(900, None, "en", "a", "x"), (901, "too short", None, None, "x"), (902, "a b c d e f g h " * 9, "en", "b", "x"),
             (903, prose(rng, 60), "xx", None, "x"), (904, prose(rng, 200_000), "en", "a", "x"), rows[0]]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = judge_quality(documents).collect()
    assert len(got) == len(rows)
    rejected = {r.doc_id for r in got if not r.kept}
    assert rejected == {*odd, 900, 901, 902}
    assert {r.doc_id for r in got if r.base_failed} == {900, 901, 902}
    good = good_documents(documents)
    assert good.columns == documents.columns
    assert sorted(map(str, good.collect())) == sorted(str(r) for r in documents.collect() if r.doc_id not in rejected)


def test_few_or_no_rows_are_kept(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
    few = [(i, "one two three four five six seven eight nine ten", None, None, "x") for i in range(3)]
    assert [r.kept for r in judge_quality(spark.createDataFrame(few, SCHEMA)).collect()] == [True] * 3


def least_determinant(table, starts, rng):
    """The smallest that steps from many random starts come to."""
    def spread(rows):
        matrix = np.cov(rows.T, bias=True)
        return matrix + np.diag(np.maximum(0, np.square(LEAST_SPREAD) - np.diag(matrix)))

    found = []
    for _ in range(starts):
        half = table[rng.choice(len(table), 5, replace=False)]
        for _ in range(15):
            off = table - half.mean(0)
            half = table[np.argsort(np.einsum("ij,jk,ik->i", off, np.linalg.inv(spread(half)), off))[: len(table) // 2]]
        found.append(np.linalg.det(spread(half)))
    return min(found)


def test_determinant_is_near_the_smallest_of_many_starts(spark):
    rng = np.random.default_rng(4)
    wide = np.array(LEAST_SPREAD) * 5
    mix = rng.normal(0, 1, (4, 4))
    groups = {"plain": rng.normal(0, wide, (200, 4)), "tilted": rng.normal(0, 1, (200, 4)) @ mix * wide, "same": np.ones((200, 4)),
              "apart": np.vstack([rng.normal(0, wide, (120, 4)), rng.normal(8 * wide, wide, (80, 4))]),
              "tight": np.vstack([rng.normal(0, wide, (120, 4)), rng.normal(8 * wide, wide / 9, (80, 4))])}
    rows = [(name, row.tolist()) for name, table in groups.items() for row in table]
    got = {r.of: r for r in robust_estimates(spark.createDataFrame(rows, "group string, features array<double>")).collect()}
    # Near equal outliers have the smallest determinant of all, but the estimate stays with the majority.
    assert np.all(np.abs(got["tight"].centre) < wide)
    ratios = {name: got[name].determinant / least_determinant(table, 200, rng) for name, table in groups.items() if name != "tight"}
    assert max(ratios.values()) < 1.25, ratios

import random
import re
from collections import Counter

from tidemark.llm import spelling_variants as variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(uses):
    words = {w: n for w, n in uses.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def made_up_uses():
    rng = random.Random(8)
    stems = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(60)]
    words = set(stems) | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "bbbbbbb"}
    for w in stems:  # made-up misspellings, and misspellings of those
        for _ in range(6):
            at = rng.randrange(len(w) + 1)
            w = rng.choice([w[:at] + rng.choice("abc") + w[at:], w[:at] + w[at + 1 :], w[:at] + rng.choice("abÿ") + w[at + 1 :]])
            words.add(w)
    return {w: rng.choice([1, 4, 5, 5, 25, 26, 130, 700]) for w in sorted(words)}


def test_forms_agree_with_all_pairs(spark, monkeypatch):
    uses = made_up_uses()
    rows = [(w, n - n // 2, "x") for w, n in uses.items()] + [(w, n // 2, "y") for w, n in uses.items()] + [(None, 9, "x"), ("nothing", None, "x")]
    table = spark.createDataFrame(rows, "word string, n long, near string")
    expected = by_all_pairs(uses)
    assert sum(r[1] is not None for r in expected) > 30 and any(r[1] != r[2] and r[1] for r in expected)
    assert sorted(map(tuple, variants.spelling_forms(table).collect()), key=repr) == sorted(expected, key=repr)
    monkeypatch.setattr(variants, "TILE_WORDS", 5)  # common halves are cut into several tiles
    assert sorted(map(tuple, variants.spelling_forms(table).collect()), key=repr) == sorted(expected, key=repr)


def test_words_of_odd_texts(spark):
    texts = ["Été ÉTÉ été-ete x1y", None, "", "12 ½ ß×÷ſ", "Wordy " * 50_000, "letters" * 30_000]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[0]], "doc_id long, text string, word string")
    got = sorted(map(tuple, variants.word_uses(docs).collect()), key=repr)
    plain = lambda t: Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert got == sorted(((i, w, n) for i, t, _ in [*rows, rows[0]] for w, n in plain(t).items()), key=repr)
    assert [tuple(r) for r in variants.spelling_variants(docs).collect()] == []
    assert variants.spelling_variants(docs.limit(0)).count() == 0

"""All keys, tokens and passwords here are made up for the tests."""

import itertools
import random
import re

import numpy as np

from tidemark.llm.secret_spans import (INSIDE, OUTSIDE, SecretTagger, find_secrets, fit_tagger, learn_secrets, mask_secrets,
                                       pattern_spans, secret_spans)


def plain_spans(text):
    word = "".join
    cue = "|".join(word(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    for m in re.finditer(f"({cue})" + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            yield "assign", *m.span()
    for kind, pattern, size in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)):
        for m in re.finditer(pattern, text):
            if len(m[0]) >= size:
                yield kind, *m.span()


def test_patterns_agree_with_whole_text_searches():
    rng = random.Random(1)
    parts = ["token", "PassWord", "api_key", "ſecret", "secret", '"', "'", " ", "=", ":", "abc", "AKIA", "X1" * 9, "0f" * 7, "a" * 11, "é", ".", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        assert pattern_spans(text) == list(plain_spans(text))


def made_up(rng, n=3000):
    hexes = lambda k: "".join(rng.choices("0123456789abcdef", k=k))
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(6))
    for _ in range(n):
        kind = rng.randrange(4)
        value = [f'token = "{hexes(40)}"', f"order {rng.randrange(10**15, 10**16)}", f"page-{rng.randrange(10**7)}-of-the-list", ""][kind]
        yield f"{plain()} {value} {plain()}"


def test_field_finds_secrets_that_the_patterns_miss():
    tagger = learn_secrets(list(made_up(random.Random(2), 600)))
    rng = random.Random(3)
    right = 0
    for _ in range(100):  # upper-case digests that no pattern has
        value = "".join(rng.choices("0123456789ABCDEF", k=40))
        text = f'some words and a token "{value}" here'
        right += [text[s:e] for kind, s, e in find_secrets(text, tagger) if kind == "model"] == [value]
    assert right >= 90
    assert not [s for text in made_up(rng, 500) for s in find_secrets(text, tagger) if s[0] == "model"]


def test_field_tags_short_and_letters_only_secrets():
    rng = random.Random(4)
    letters = lambda k: "".join(rng.choices("abcdefgh", k=k))
    plain = lambda: " ".join(letters(5) for _ in range(12))
    values = [lambda: letters(6) + str(rng.randrange(10)) + "x", lambda: "".join(rng.choices("GHJKLMNPghjkmnp", k=20))]
    texts = [f"{plain()} password: {rng.choice(values)()} {plain()}" if i % 3 else plain() for i in range(900)]
    tagger = learn_secrets(texts)
    for value in ("hunter2x", "kGmHpJnKgLhMjPkNmGpH"):
        text = f"{plain()} password {value} {plain()}"
        assert [text[s:e] for _, s, e in find_secrets(text, tagger)] == [value]
    assert not [s for _ in range(200) for s in find_secrets(plain(), tagger)]


def test_viterbi_agrees_with_trying_all_tags():
    rng = np.random.default_rng(1)
    tagger = SecretTagger()
    tagger.steps = rng.normal(size=(3, 3))
    tagger.weights = rng.normal(size=tagger.weights.shape)
    for _ in range(50):
        run = [list(rng.choice(list("abcdefg"), 2)) for _ in range(5)]
        emit = tagger._emissions(run)

        def score(tags):
            pairs = zip((OUTSIDE, *tags), tags)
            return sum(emit[i][t] for i, t in enumerate(tags)) + sum((tagger.steps + tagger.allowed)[a, b] for a, b in pairs)

        assert tuple(tagger.tags(run)) == max(itertools.product(range(INSIDE + 1), repeat=5), key=score)


def test_rows_and_masks(spark):
    key = "0123456789abcdef" * 3
    rows = [(1, None, 1), (2, "", 1), (None, f"x {key} y", 1), (4, f"token: {key}. " + "word " * 50_000, 1), (5, "no secrets", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans long")
    tagger = fit_tagger(docs)
    got = {r.doc_id: r for r in secret_spans(docs, tagger).collect()}
    assert (got[1].spans, got[2].n_hex, got[None].spans, got[4].spans[:21]) == ("", 0, "hex:2:50", "assign:0:56,hex:7:55")
    texts = {r.doc_id: r.text for r in mask_secrets(docs, tagger).collect()}
    assert texts == {1: None, 2: "", None: "x [SECRET] y", 4: "[SECRET] " + "word " * 50_000, 5: "no secrets"}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secret_spans(empty, fit_tagger(empty)).count() == 0

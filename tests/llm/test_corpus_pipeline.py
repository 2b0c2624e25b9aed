"""The documents, with their key and junk, are made up for the tests."""

import random

import corpus_pipeline


def test_every_stage_takes_effect_on_odd_rows(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))
    rows = [(i, prose(150), "en", "a" if i % 2 else "b", 1, "x") for i in range(120)]
    key = "0123456789abcdef" * 3
    rows[7] = (7, f"{prose(100)} {key} {prose(60)}", "en", None, 1, "x")
    rows += [(200, rows[3][1], "en", "a", 1, "x"), (201, None, None, None, None, None), (202, "", "en", "a", 0, "x"),
             (203, " ".join(w + "###" for w in prose(90).split()), "en", "a", 1, "x"), rows[5], (None, prose(90), None, None, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, hash string")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, ""), name)
        kept[name] = docs.toPandas()
        if name != "packing":
            assert docs.columns == before.columns
    ids = lambda name: sorted(kept[name]["doc_id"].dropna().astype(int))
    assert ids("quality_rules") == sorted([*range(120), 5, 200])
    assert ids("near_copies") == ids("secret_scans") == [*range(120)]
    assert kept["near_copies"]["doc_id"].isna().sum() == 1
    text = kept["secret_scans"].set_index("doc_id")["text"]
    assert "[SECRET]" in text[7] and key not in text[7] and text[8] == rows[8][1]
    assert set(ids("source_mix")) == {*range(120)} and len(kept["source_mix"]) > 150
    assert len(kept["packing"]) == len(kept["source_mix"])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name)
    assert docs.count() == 0


def test_rows_with_null_or_shared_ids_are_copies_only_by_text(spark):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (None, c), (1, c), (2, d), (2, e), (2, e), (3, d), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(None, a), (None, b), (1, c), (2, d), (2, e), (4, None)], key=repr)

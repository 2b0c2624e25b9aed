"""All addresses and numbers here are made up for the tests."""

import random
import re

from tidemark.llm.personal_data import BASE_KINDS, find_personal_data, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """Whole-text searches, one kind after the other."""
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                yield kind, m.start(), m.end()


def test_anchored_spans_agree_with_whole_text_searches():
    rng = random.Random(1)
    parts = ["@", ".", "a", "b-c", "+", "1", "25", "256", " ", "-", "(", "é", "4111 1111 1111 1111", "10.0.0.7", "x@y.zz", "+49 (30) 1234567", "٣", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(20_000)] + ["a@b.c@d.e", "1.2.3.4.5.6.7.8", "007.1.1.1", "9" * 4000]
    for text in texts:
        assert [s for s in find_personal_data(text) if s[0] in BASE_KINDS] == list(plain_spans(text))


def test_logins_and_announced_numbers_are_added():
    text = "see ftp://joe:pw12@files.example.org/x, IBAN: DE89 3704 0044 0532 0130 00 and account number 12345678; account 12"
    assert [text[s:e] for _, s, e in find_personal_data(text) if _ in ("url", "account")] == [
        "joe:pw12@files.example.org", "DE89 3704 0044 0532 0130 00", "12345678"]


def test_announced_numbers_are_judged_by_their_kind():
    found = lambda text: [text[s:e] for kind, s, e in find_personal_data(text) if kind == "account"]
    assert found("passport K1234567, Passport no. C01X00T47 and passport RENEWAL or passport 2019") == ["K1234567", "C01X00T47"]
    assert found("IBAN: GB29 NWBK 6016 1331 9268 19 OR CASH") == ["GB29 NWBK 6016 1331 9268 19"]
    assert found("account GB29NWBK60161331926819.") == ["GB29NWBK60161331926819"]
    assert found("IBAN: GB28 NWBK 6016 1331 9268 19") == []


def test_rows_without_text(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "mail a@b.cd", "x"), (4, "word " * 100_000 + "a@b.cd", "x")]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    assert (got[1].spans, got[2].n_email, got[None].spans, got[4].spans) == ("", 0, "email:5:11", "email:500000:500006")
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_runs_of_digits_after_a_cue_are_read_once():
    for text in ("account 1 " + "1" * 1_000_000 + "x", "account " + "1 " * 500_000 + "x", "account 1" + " 1A" * 300_000 + "a"):
        assert not [s for s in find_personal_data(text) if s[0] == "account"]

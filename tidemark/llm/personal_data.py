"""Find personal data by expanding anchors.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, URL schemes
and words that announce an identifier.  A local parser then reads the data's
bounds around each anchor and validates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]
CUES = ("iban", "account", "ssn", "passport", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A login in an address: user and password before the host.
_LOGIN = re.compile(r"[A-Za-z0-9._%+-]+:[^\s/@:]+@[A-Za-z0-9.-]+")
# What may stand between a cue and the number that it announces.
_ANNOUNCES = re.compile(r"(?: ?(?:number|no\.?|nr\.?|#))?[ :=#]{1,3}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}\b")
# Groups are taken whole or not at all, so long runs of digits are read once.
_ACCOUNT = re.compile(r"[A-Z]{0,2}[0-9][A-Z0-9]*+\b(?:[ -](?=[A-Z]*[0-9])[A-Z0-9]++\b)*+")
_PASSPORT = re.compile(r"(?=[A-Z]*[0-9])[A-Z0-9]{6,9}\b")

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "at")
    automaton.add_word("+", "plus")
    automaton.add_word("://", "scheme")
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            automaton.add_word(form, cue)
    automaton.make_automaton()
    return automaton


def _number(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + doubled) % 10 == 0


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def is_iban(text: str) -> bool:
    """Whether length and check digits are those of an international account number."""
    signs = [c for c in text if c not in " -"]
    return 15 <= len(signs) <= 34 and int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1


def _announced_end(text: str, start: int, cue: str) -> int:
    """Where the number that begins at ``start`` ends; ``start`` itself if none does."""
    if m := _IBAN.match(text, start):
        # Words in capitals may follow, so the number can end after any group.
        for end in range(m.end(), start, -1):
            if (end == m.end() or text[end] in " -") and is_iban(text[start:end]):
                return end
    if (m := _ACCOUNT.match(text, start)) and 8 <= len(_number(m[0])) <= 30:
        return m.end()
    if cue == "passport" and (m := _PASSPORT.match(text, start)):
        return m.end()
    return start


def find_personal_data(text: str) -> list[Span]:
    """All spans as (kind, start, end), by kind and start; spans of one kind don't overlap."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    after = dict.fromkeys(KINDS, 0)  # where the next span of each kind can start

    def add(kind: str, start: int, end: int, valid: bool) -> None:
        after[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for end, anchor in _anchors().iter(text):
        if anchor == "digit":
            if end >= after["ip"]:
                if m := _IP.match(text, end):
                    add("ip", end, m.end(), all(map(_is_byte, m.groups())))
                else:
                    after["ip"] = _DIGITS.match(text, end).end()
            if end >= after["card"]:
                if m := _CARD.match(text, end):
                    digits = _number(m[0])
                    add("card", end, m.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "at":
            start = end
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < end and (m := _DOMAIN.match(text, end + 1)):
                add("email", start, m.end(), True)
        elif anchor == "plus":
            if end >= after["phone"] and (m := _PHONE.match(text, end)):
                add("phone", end, m.end(), 8 <= len(_number(m[0])) <= 15)
        elif anchor == "scheme":
            if end >= after["url"] and (m := _LOGIN.match(text, end + 1)):
                add("url", end + 1, m.end(), True)
        elif end >= after["account"] and (m := _ANNOUNCES.match(text, end + 1)):
            stop = _announced_end(text, m.end(), anchor)
            add("account", m.end(), stop, stop > m.end())
    return [span for kind in KINDS for span in found[kind]]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]
    for batch in batches:
        rows = []
        for text in batch.column(1):
            spans = find_personal_data(text.as_py() or "")
            base = [s for s in spans if s[0] in BASE_KINDS]
            rows.append((*(sum(s[0] == kind for s in base) for kind in BASE_KINDS),
                         hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
        types = [pa.int64()] * 4 + [pa.string()] * 2
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)


def personal_data(documents: DataFrame) -> DataFrame:
    """Per document the personal data in its whole text, as counts and as spans in code points.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null or empty text has no spans; repeated rows are searched alike.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _searched, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, folder, "documents"))

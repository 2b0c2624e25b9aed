"""Token ids of a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of blanks this long are more than the faster library can match; looked for from their start only.
_LONG_BLANKS = re.compile(r"(?<!\s)\s{100000}")


def _byte_signs() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return {chr(b if b in plain else next(other)): b for b in range(256)}


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a ``tokenizers`` JSON file; ids follow the order of its merges.

    ``tiktoken`` gives the same ids as the ``tokenizers`` library in a sixth of the time.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    signs = _byte_signs()
    ranks = {bytes(signs[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """Ids of the text; a special token's string in it is that token."""
    if _LONG_BLANKS.search(text):
        return _tokenizer(path).encode(text, add_special_tokens=False).ids
    return encoding(path).encode(text, allowed_special="all")

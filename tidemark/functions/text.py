"""Text helpers: symbol normalization and code-point prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, as Python's str.strip() removes it (spaces, tabs, newlines).
_EDGE_SPACE = r"^\s+|\s+$"


def strip(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def normalized_symbol(symbol: Column) -> Column:
    """The symbol used to match master entities: upper-cased, edges stripped."""
    return strip(F.upper(symbol))


def prefix(text: Column, n: int) -> Column:
    """The first ``n`` code points of a text."""
    return F.substring(text, 1, n)


def empty_to_null(text: Column) -> Column:
    return F.when(text != F.lit(""), text)

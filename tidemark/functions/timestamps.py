"""Timestamp text checks and parsing to UTC, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or one space, time, optional fraction, optional 'Z' or +hh:mm / -hh:mm.
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
# The stricter ISO 8601 date-time form: the separator must be 'T'.
_ISO_DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _zoned(text: Column) -> Column:
    """The text with its zone, UTC if it names none.  Most texts end in 'Z', which is found without a pattern."""
    return F.when(text.endswith("Z") | text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))


def parse_timestamp_text(text: Column) -> Column:
    """UTC timestamp of a date-time text (space or 'T'), NULL when it is not one.

    Zone-less texts are taken as UTC and offsets are converted to UTC; impossible
    dates and times (month 13, 24:00) give NULL.
    """
    return F.when(text.rlike(_TIMESTAMP_TEXT), _zoned(text).try_cast("timestamp"))


def parse_iso_datetime(text: Column) -> Column:
    """As `parse_timestamp_text`, but only the ISO 8601 'T'-separated form is accepted."""
    return F.when(text.rlike(_ISO_DATETIME_TEXT), _zoned(text).try_cast("timestamp"))

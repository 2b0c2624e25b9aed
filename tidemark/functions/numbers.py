"""Decimal-number checks and conversion to the stored fixed-point types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: sign, digits, optional point, optional exponent, with
# surrounding white space allowed.  'NaN', 'inf', 'n/a' and suffixed forms like '1d' fail.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT)


def decimal_text_value(text: Column) -> Column:
    """The double value of a decimal text, NULL when the text is not a decimal number."""
    return F.when(is_decimal_text(text), F.trim(text).try_cast("double"))


def is_finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def to_fixed_point(value: Column, precision: int, scale: int) -> Column:
    """Round a double half up to ``scale`` places; NULL when it does not fit ``decimal(precision, scale)``."""
    return F.when(is_finite(value), value.try_cast(f"decimal({precision},{scale})"))


def fits_fixed_point(value: Column, precision: int, scale: int) -> Column:
    """True when the value is absent, or finite and fits after rounding."""
    return value.isNull() | to_fixed_point(value, precision, scale).isNotNull()

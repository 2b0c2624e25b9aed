"""Typed access to fields of JSON records held as text.

A record is parsed once into a VARIANT; each field's JSON kind (string, number,
null, object, array, boolean) is read from its JSON text, so that a number is
never mistaken for a string and an absent key is told apart from a null one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_record(raw: Column) -> Column:
    """VARIANT of a JSON text, NULL when the text is not valid JSON."""
    return F.try_parse_json(raw)


def _path(field: str) -> str:
    return "$['" + field.replace("'", "\\'") + "']"


def field_variant(record: Column, field: str) -> Column:
    return F.try_variant_get(record, _path(field), "variant")


def field_json(record: Column, field: str) -> Column:
    """JSON text of a field's value: '"x"', '12', 'null', '{...}'; NULL when the key is absent."""
    return F.to_json(field_variant(record, field))


def json_kind(json_text: Column) -> Column:
    """'absent', 'null', 'string', 'number', 'object', 'array' or 'boolean' of a JSON value text."""
    first = F.substring(json_text, 1, 1)
    return (F.when(json_text.isNull(), F.lit("absent"))
            .when(json_text == F.lit("null"), F.lit("null"))
            .when(first == F.lit('"'), F.lit("string"))
            .when(first == F.lit("{"), F.lit("object"))
            .when(first == F.lit("["), F.lit("array"))
            .when(first.isin("t", "f"), F.lit("boolean"))
            .otherwise(F.lit("number")))


def field_string(record: Column, field: str) -> Column:
    """A field's value as text: the string itself, or the JSON text of a non-string value."""
    return F.try_variant_get(record, _path(field), "string")


def top_level_keys(raw: Column) -> Column:
    """Distinct top-level keys of a JSON object text; [] when the text is not an object."""
    return F.coalesce(F.array_distinct(F.json_object_keys(raw)), F.array().cast("array<string>"))

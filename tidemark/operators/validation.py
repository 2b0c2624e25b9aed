"""Validation outcomes, column-rule checks and the rejects table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.records import COIN_AND_ORDER

# Columns shared by the checked records of every source.
CHECKED_COLUMNS = ("source", "batch", "ordinal", "archive_id", "raw", "errors", "type_errors", "valid",
                   "loadable", *COIN_AND_ORDER[3:])


def unify(*checked: DataFrame) -> DataFrame:
    """Checked records of several sources as one frame (source, batch, ordinal identify a record)."""
    cols = list(dict.fromkeys(("source", "batch", "ordinal", "archive_id", "raw", "errors", "type_errors",
                               "valid", "loadable", *COIN_AND_ORDER)))
    out = None
    for df in checked:
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def validate_market(checked: DataFrame) -> DataFrame:
    return checked.select("batch_id", "ordinal", "valid", "errors")


def validate_csv(checked: DataFrame) -> DataFrame:
    return checked.select("file_name", "line_no", "valid", "errors")


def validate_feed(checked: DataFrame) -> DataFrame:
    return checked.select("fetch_id", "ordinal", "valid", "errors")


def enforce_column_types(checked: DataFrame) -> DataFrame:
    """Stored-type and length errors of every valid record (sorted column names, [] when all fit)."""
    return checked.filter("valid").select("source", "batch", "ordinal", "type_errors")


def rejection_reasons() -> Column:
    """Sorted distinct names of what is wrong with a checked record."""
    return F.array_sort(F.array_distinct(F.concat(F.col("errors"), F.coalesce("type_errors", F.array().cast("array<string>")))))


def split_rejects(checked: DataFrame, *more: Column) -> DataFrame:
    """Records failing validation or column rules, with the sorted distinct reasons, and ``more``."""
    return (checked.filter(~F.col("loadable"))
            .select("source", "batch", "ordinal", F.col("archive_id").alias("external_id"),
                    rejection_reasons().alias("reasons"), *more))


def loadable(checked: DataFrame) -> DataFrame:
    return checked.filter("loadable")

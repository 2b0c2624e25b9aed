"""What fields the sources really send: how often, of which types, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.jsonvalues import json_kind, parse_record

DISTINCT_ERROR = 0.01  # standard deviation of the estimated counts of values


def json_fields(records: DataFrame, source: str, landed: str) -> DataFrame:
    """One row per record and top-level field of its ``raw`` JSON; a record that is no object has none."""
    spark = records.sparkSession
    parsed = records.select(F.col(landed).alias("landed"), parse_record(F.col("raw")).alias("_v"))
    fields = parsed.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer())).filter("key is not null")  # elements of arrays have no key
    text = F.to_json("value")
    return fields.select(F.lit(source).alias("source"), F.col("key").alias("field"), "landed", json_kind(text).alias("kind"),
                         # 1 and 1.0 are one number.
                         F.when(json_kind(text) == "number", text.try_cast("double").cast("string")).otherwise(text).alias("value"))


def cell_fields(records: DataFrame, source: str, landed: str) -> DataFrame:
    """One row per record and cell; cells are strings, and one that the row lacks is absent."""
    return records.select(F.lit(source).alias("source"), F.col(landed).alias("landed"), F.explode("cells").alias("field", "value")).select(
        "source", "field", "landed", F.lit("string").alias("kind"), "value")


def profile_fields(fields: DataFrame, registered: dict[str, tuple[str, ...]] = S.SOURCE_FIELDS) -> DataFrame:
    """One row per source and field, whether its records have it or it is only registered.

    ``distinct_values`` is an estimate, so that memory doesn't grow with the values.
    """
    is_null = F.col("kind") == "null"
    found = fields.groupBy("source", "field").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_null).alias("nulls"), F.array_sort(F.collect_set(F.when(~is_null, F.col("kind")))).alias("types"),
        F.approx_count_distinct(F.when(~is_null, F.struct("kind", "value")), DISTINCT_ERROR).alias("distinct_values"),
        F.min("landed").alias("first_seen"), F.max("landed").alias("last_seen"))
    known = fields.sparkSession.createDataFrame([(s, f, True) for s, names in registered.items() for f in names],
                                                "source string, field string, registered boolean")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.join(known, ["source", "field"], "full").select(
        "source", "field", F.coalesce("registered", F.lit(False)).alias("registered"), zero("records"), zero("nulls"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"), zero("distinct_values"), "first_seen", "last_seen")

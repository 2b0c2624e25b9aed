"""Keyed upserts: the current row per key is its last arrival."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas as S

KEY = ["source", "external_id"]
VALUES = [c for c in S.COIN_COLUMNS if c not in KEY]


def latest_per_key(rows: DataFrame, key: list[str] = KEY, order: str = "arrival",
                   values: list[str] = VALUES) -> DataFrame:
    """One row per key: the values of its last-arriving row (its NULLs included).

    A grouped ``max_by`` keeps the plan skew-proof: partial aggregation reduces
    every map task to one row per key before the shuffle, so a key on a tenth of
    the rows costs no more than any other.
    """
    latest = F.max_by(F.struct(*values, F.col(order).alias("_order")), F.col(order))
    return (rows.groupBy(*key).agg(latest.alias("_row"))
            .select(*key, *[F.col("_row")[c].alias(c) for c in values], F.col("_row._order").alias(order)))


def current_coins(rows: DataFrame) -> DataFrame:
    """The current coin table from coin rows carrying an ``arrival`` order."""
    return latest_per_key(rows).select(*S.COIN_COLUMNS)


def upsert_coins(current: DataFrame, incoming: DataFrame, as_of: datetime) -> DataFrame:
    """Insert or replace ``incoming`` coin rows into ``current`` on (source, external_id).

    ``current`` carries ``created_at``, ``updated_at`` and ``arrival``; replaced
    rows keep their ``created_at``, and every row written by this load gets
    ``updated_at = as_of``.  Arrival alone decides which row is current, so a load
    that reads older rows again changes nothing; of equal arrivals the incoming wins.
    """
    ts = F.lit(as_of).cast("timestamp")
    new = latest_per_key(incoming).withColumn("created_at", ts).withColumn("updated_at", ts)
    old = current.select(*S.COIN_COLUMNS, "arrival", "created_at", "updated_at")
    both = (old.withColumn("_gen", F.lit(0))
            .unionByName(new.select(*S.COIN_COLUMNS, "arrival", "created_at", "updated_at")
                         .withColumn("_gen", F.lit(1))))
    order = F.struct("arrival", "_gen")
    merged = (both.groupBy(*KEY)
              .agg(F.max_by(F.struct(*VALUES, "arrival", "updated_at"), order).alias("_row"),
                   F.min("created_at").alias("created_at")))
    return merged.select(*KEY, *[F.col("_row")[c].alias(c) for c in VALUES], F.col("_row.arrival").alias("arrival"),
                         "created_at", F.col("_row.updated_at").alias("updated_at"))

"""Landed news-feed responses to raw items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FEED_BODY = "struct<items: array<string>>"


def scan_feed_items(fetches: DataFrame) -> DataFrame:
    """One raw item per element of a fetch's ``items`` array, 0 being the newest.

    A fetch yields items only when its status is 200 and its body is a JSON object
    with an ``items`` array; otherwise it yields nothing.

    Columns: fetch_id, fetched_at, ordinal, raw.
    """
    items = F.when(F.col("status_code") == 200,
                   F.from_json(F.col("body"), _FEED_BODY).getField("items"))
    return (fetches.select("fetch_id", "fetched_at", items.alias("items"))
            .select("fetch_id", "fetched_at", F.posexplode("items").alias("ordinal", "raw"))
            .withColumn("ordinal", F.col("ordinal").cast("bigint")))

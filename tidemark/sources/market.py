"""Landed market-listing pages to ordered raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PAGE_ARRAY = "array<string>"


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Each landed page with its elements parsed: ``elements`` is NULL for a bad page.

    A page is bad when its status is not 200 or its body is not a JSON array (an
    error object, cut-off text, text after the array).
    """
    # Inside one more pair of brackets, text after a complete array is an error or a second value.
    body = F.when(F.col("status_code") == 200, F.concat(F.lit("["), "body", F.lit("]")))
    # The size is asked of a column of its own, so that the body is parsed once.
    whole = pages.select("page_id", "batch_id", "page", "fetched_at", "status_code",
                         F.from_json(body, f"array<{_PAGE_ARRAY}>").alias("_whole"))
    return whole.select("page_id", "batch_id", "page", "fetched_at", "status_code",
                        F.when(F.size("_whole") == 1, F.get("_whole", F.lit(0))).alias("elements"))


def page_elements(pages: DataFrame) -> DataFrame:
    """The parsed pages, of which copies (same ``page_id``) count once.

    Pages are brought together by batch, as their readers need them, so the bodies move once.
    """
    return parsed_pages(pages.repartition("batch_id").dropDuplicates(["batch_id", "page_id"]))


def scan_market_pages(pages: DataFrame) -> DataFrame:
    """One raw record per array element of the usable pages of each batch.

    Pages of a batch run 1, 2, ...; elements are kept from pages numbered below
    the batch's first bad page, so a bad page 1 keeps nothing.  ``ordinal`` is
    the 0-based position across the kept pages, in page then array order.

    Columns: batch_id, page, fetched_at, ordinal, raw.
    """
    by_batch = Window.partitionBy("batch_id")
    before = Window.partitionBy("batch_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    kept = (page_elements(pages)
            .withColumn("first_bad", F.min(F.when(F.col("elements").isNull(), F.col("page"))).over(by_batch))
            .filter(F.col("first_bad").isNull() | (F.col("page") < F.col("first_bad")))
            .withColumn("offset", F.coalesce(F.sum(F.size("elements")).over(before), F.lit(0)).cast("bigint")))
    return (kept.select("batch_id", "page", "fetched_at", "offset",
                        F.posexplode("elements").alias("pos", "raw"))
            .select("batch_id", "page", "fetched_at",
                    (F.col("offset") + F.col("pos")).cast("bigint").alias("ordinal"), "raw"))


def page_records(pages: DataFrame) -> DataFrame:
    """Every element of every good page, whatever else landed, with the time that ends its use.

    ``hidden_at`` is when a bad page with the same or a lower number landed in the batch,
    NULL if none did; from then on the element isn't among the batch's records.  ``ordinal``
    follows page and position, and has gaps.

    Columns: batch_id, page, fetched_at, hidden_at, ordinal, raw.
    """
    lower = Window.partitionBy("batch_id").orderBy("page").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    hidden = F.min(F.when(F.col("elements").isNull(), F.col("fetched_at"))).over(lower)
    return (page_elements(pages).withColumn("hidden_at", hidden)
            .select("batch_id", "page", "fetched_at", "hidden_at", F.posexplode("elements").alias("pos", "raw"))
            .select("batch_id", "page", "fetched_at", "hidden_at",
                    (F.shiftleft(F.col("page").cast("bigint"), 32) + F.col("pos")).alias("ordinal"), "raw"))


def batch_outcomes(pages: DataFrame) -> DataFrame:
    """Per market batch: whether it failed (bad page 1), its fetch time and its page count."""
    # Only the outcomes of pages are moved, not their bodies.
    landed = parsed_pages(pages).select("batch_id", "page_id", "page", "fetched_at", F.col("elements").isNotNull().alias("good"))
    return (landed.dropDuplicates(["batch_id", "page_id"]).groupBy("batch_id")
            .agg(F.max(F.when((F.col("page") == 1) & F.col("good"), F.lit(1))).isNull()
                 .alias("failed"),
                 F.min("fetched_at").alias("started_at"),
                 F.max("fetched_at").alias("completed_at"),
                 F.count(F.lit(1)).alias("pages")))

"""Listings over the current coin table: filters, pages, rankings, headlines and overviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas as S

COIN = list(S.COIN_COLUMNS)
MAX_PER_PAGE = 100


def newest_first() -> list[Column]:
    """Listing order: latest update first, ties by the natural key."""
    return [F.col("last_updated").desc(), F.col("source").asc(), F.col("external_id").asc()]


def filter_coins(coins: DataFrame, symbol: str | None = None, min_price: float | None = None,
                 max_price: float | None = None, source: str | None = None) -> DataFrame:
    """AND of the optional predicates; empty strings are ignored, bounds are inclusive.

    The symbol argument is upper-cased and compared exactly; a NULL price fails
    any bound.  Plain column predicates, so they reach the Parquet scan of a
    stored coin table.
    """
    out = coins
    if symbol:
        out = out.filter(F.col("symbol") == F.lit(symbol.upper()))
    if source:
        out = out.filter(F.col("source") == F.lit(source))
    if min_price is not None:
        out = out.filter(F.col("current_price") >= F.lit(min_price).cast("decimal(20,8)"))
    if max_price is not None:
        out = out.filter(F.col("current_price") <= F.lit(max_price).cast("decimal(20,8)"))
    return out


def paginate(df: DataFrame, page: int = 1, per_page: int = 50, order: list[Column] | None = None) -> DataFrame:
    """Rows at overall positions ``(page-1)*per_page + 1 .. page*per_page`` with their ``position``.

    A top-k of ``page * per_page`` rows (each task keeps only its own top-k), then
    positions over those few rows.
    """
    if page < 1 or not 1 <= per_page <= MAX_PER_PAGE:
        raise ValueError("page must be >= 1 and per_page between 1 and 100")
    order = order or newest_first()
    start = (page - 1) * per_page
    top = df.orderBy(*order).limit(start + per_page)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("position") > start)


def deep_page(coins: DataFrame, page: int, per_page: int = 50) -> DataFrame:
    """The same rows as ``coin_page``, for pages far down a stored coin table.

    Rows are counted by day, then by minute and second where the page begins, so
    that only the rows from that second on take part in the top-k, and of newer
    rows only their times are read.  Rows without a time come last.
    """
    if page < 1 or not 1 <= per_page <= MAX_PER_PAGE:
        raise ValueError("page must be >= 1 and per_page between 1 and 100")
    start = (page - 1) * per_page
    skip, rows, time = start, coins, F.col("last_updated")
    for seconds in (86400, 60, 1):
        step = F.floor(F.unix_seconds(time) / seconds).alias("step")
        counts = rows.groupBy(step).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("step").desc_nulls_last()).collect()
        for at, n in counts:
            if skip < n:
                break
            skip -= n
        else:
            return coins.limit(0).select(F.lit(0).alias("position"), *COIN)
        if at is None:
            rest = coins.filter(time.isNull())
            break
        begin, end = [F.timestamp_seconds(F.lit((at + i) * seconds)) for i in (0, 1)]
        rows, rest = coins.filter((time >= begin) & (time < end)), coins.filter((time < end) | time.isNull())
    top = rest.orderBy(*newest_first()).limit(skip + per_page)
    place = F.row_number().over(Window.orderBy(*newest_first()))
    return top.withColumn("position", (place + (start - skip)).cast("int")).filter(F.col("position") > start).select("position", *COIN)


def last_page(coins: DataFrame, per_page: int = 50) -> DataFrame:
    """The last page of the listing: the coins that have gone longest without an update."""
    return deep_page(coins, max(1, -(-coins.count() // per_page)), per_page)


def coin_page(coins: DataFrame, page: int = 1, per_page: int = 50) -> DataFrame:
    return paginate(coins, page, per_page).select("position", *COIN)


def page_metadata(filtered: DataFrame, per_page: int = 50) -> DataFrame:
    """Total matching rows and the page count, ``(total + per_page - 1) div per_page``."""
    total = F.count(F.lit(1))
    return filtered.agg(total.alias("total_items")).select(
        "total_items", ((F.col("total_items") + per_page - 1) / per_page).cast("bigint").alias("total_pages"))


def source_view(coins: DataFrame, source: str, page: int = 1, per_page: int = 50) -> DataFrame:
    """The listing of one source (news-only or CSV-only), newest first, paged."""
    return coin_page(filter_coins(coins, source=source), page, per_page)


def top_by_market_cap(coins: DataFrame, k: int = 20, recent: int | None = 50) -> DataFrame:
    """The ``k`` largest caps among the ``recent`` most recently updated coins (all when None)."""
    pool = coins.orderBy(*newest_first()).limit(recent) if recent is not None else coins
    by_cap = [F.col("market_cap").desc_nulls_last(), F.col("source").asc(), F.col("external_id").asc()]
    top = pool.orderBy(*by_cap).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*by_cap)).cast("int").alias("rank"),
        "source", "external_id", "symbol", "name", "current_price",
        (F.col("market_cap").cast("double") / 1e9).alias("market_cap_billions"),
        "price_change_24h",
        F.coalesce(F.col("price_change_24h") >= 0, F.lit(False)).alias("gain"))


def latest_headlines(coins: DataFrame, k: int = 30) -> DataFrame:
    """The newest news rows with a display title ('No title' when empty) and a short id."""
    order = [F.col("last_updated").desc(), F.col("external_id").asc()]
    news = coins.filter(F.col("source") == S.FEED).orderBy(*order).limit(k)
    short = F.when(F.char_length("external_id") <= 20, F.col("external_id")) \
        .otherwise(F.concat(F.substring("external_id", 1, 20), F.lit("...")))
    return news.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "external_id",
        F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.lit("No title")).otherwise(F.col("name")).alias("title"),
        short.alias("short_id"), "last_updated")


def source_overview(coins: DataFrame) -> DataFrame:
    return coins.groupBy("source").agg(F.count(F.lit(1)).alias("row_count"),
                                       F.max("last_updated").alias("latest_update"))


def market_cap_distribution(coins: DataFrame, source: str = S.MARKET) -> DataFrame:
    """Label, cap (NULL as 0) and share of the source's total cap for each coin of ``source``.

    The total is a scalar subquery: one value, computed once and shared by every task.
    """
    rows = coins.filter(F.col("source") == source).select(
        "external_id", F.concat_ws(" - ", "symbol", "name").alias("label"),
        F.coalesce("market_cap", F.lit(0).cast("decimal(30,2)")).cast("decimal(30,2)").alias("cap"),
        F.col("name"))
    total = rows.agg(F.sum("cap").cast("double")).scalar()
    return rows.select("external_id", F.when(F.col("name").isNotNull(), F.col("label")).alias("label"), "cap",
                       F.when(total != 0, F.col("cap").cast("double") / total).alias("share"))


def source_health(checkpoints: DataFrame) -> DataFrame:
    return checkpoints.select("source", "status", "last_successful_run", "last_cursor", "records_processed",
                              "updated_at")


# Reference SQL (DuckDB dialect) for the checkpoint health report, used by the tests.
SOURCE_HEALTH_SQL = """
SELECT source, status, last_successful_run, last_cursor, records_processed, updated_at FROM etl_checkpoints
"""

"""The shared front half of every job: scan, check and map the three landed sources."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas as S
from tidemark.operators import records, upsert, validation
from tidemark.session import configure
from tidemark.sources.csv_files import scan_csv_records
from tidemark.sources.feed import scan_feed_items
from tidemark.sources.market import scan_market_pages
from tidemark.sources.tables import Tables

# Reports are as of the end of the landed activity.
DEFAULT_AS_OF = datetime(2026, 11, 30, 0, 0, 0, tzinfo=timezone.utc)


class Landing:
    """Lazily built DataFrames over one folder of landed tables.

    Nothing runs until an action; each property is a plan that Catalyst prunes
    to the columns and rows the final query needs.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                 landed_before: datetime | None = None):
        self.spark = configure(spark)
        self.tables = Tables(spark, root, landed_before)
        self.as_of = as_of

    @cached_property
    def market_scan(self) -> DataFrame:
        return scan_market_pages(self.tables.market_pages)

    @cached_property
    def csv_scan(self) -> DataFrame:
        return scan_csv_records(self.tables.csv_lines)

    @cached_property
    def feed_scan(self) -> DataFrame:
        return scan_feed_items(self.tables.feed_pages)

    @cached_property
    def market(self) -> DataFrame:
        return records.check_market(self.market_scan)

    @cached_property
    def csv(self) -> DataFrame:
        return records.check_csv(self.csv_scan)

    @cached_property
    def feed(self) -> DataFrame:
        return records.check_feed(self.feed_scan)

    @cached_property
    def checked(self) -> DataFrame:
        return validation.unify(self.market, self.csv, self.feed)

    @cached_property
    def coin_rows(self) -> DataFrame:
        return records.coin_rows(self.checked)

    @cached_property
    def coins(self) -> DataFrame:
        return upsert.current_coins(self.coin_rows)

    def coins_of(self, source: str) -> DataFrame:
        """One source's current coins; the other sources' tables are not read."""
        checked = {S.MARKET: "market", S.CSV: "csv", S.FEED: "feed"}[source]
        return upsert.current_coins(records.coin_rows(getattr(self, checked)))

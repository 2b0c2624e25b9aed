"""Watch landed market pages as a stream, and note every jump in a coin's price.

Each coin has a state of its own that goes from micro-batch to micro-batch: the
time and price of its newest quote.  So a micro-batch reads new pages only, and
neither stops nor the size of micro-batches change what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.operators.records import check_market
from tidemark.session import configure, new_state_root
from tidemark.sources.market import parsed_pages
from tidemark.streaming.landing_stream import landing_path

JUMP = Decimal("0.05")
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_ALERT = "external_id string, quoted_at long, price string, previous_at long, previous_price string, change_pct double"


class PriceWatch(StatefulProcessor):
    """Per coin: an alert for each fresh quote that lies more than ``jump`` from the one before.

    A quote is fresh if it is newer than all that arrived before it.  Prices travel
    as text, which keeps all their digits.
    """

    def __init__(self, jump: Decimal = JUMP) -> None:
        self.jump = jump

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "quoted_at long, price string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        quotes = pd.concat(rows).sort_values(["fetched_at", "page_id", "place"])
        before = self.newest.get() if self.newest.exists() else None
        last, alerts = before, []
        for quoted_at, price in zip(quotes["quoted_at"].tolist(), quotes["price"], strict=True):
            if last is not None and quoted_at <= last[0]:
                continue
            if last is not None:
                change = Decimal(price) / Decimal(last[1]) - 1
                if abs(Decimal(price) - Decimal(last[1])) > self.jump * Decimal(last[1]):
                    alerts.append((key[0], quoted_at, price, last[0], last[1], float(change * 100)))
            last = (quoted_at, price)
        if last is not before:
            self.newest.update(last)
        if alerts:
            yield pd.DataFrame(alerts, columns=[c.split()[0] for c in _ALERT.split(", ")])

    def close(self) -> None:
        pass


def page_quotes(pages: DataFrame) -> DataFrame:
    """Valid quotes with a price from every readable page, whatever the rest of its batch holds, with their place of arrival."""
    elements = parsed_pages(pages).select("page_id", "batch_id", "page", "fetched_at", F.posexplode("elements").alias("ordinal", "raw"))
    # The checks keep a record's batch and ordinal; here the page stands in for the batch.
    checked = check_market(elements.withColumn("batch_id", F.col("page_id")))
    return checked.filter("loadable and current_price > 0").select(
        "external_id", F.unix_micros("fetched_at").alias("fetched_at"), F.col("batch_id").alias("page_id"), F.col("ordinal").alias("place"),
        F.unix_micros("last_updated").alias("quoted_at"), F.col("current_price").cast("string").alias("price"))


class PriceAlerts:
    """The stream over one landing folder; alerts and the stream's checkpoint lie under ``state_root``."""

    def __init__(self, spark: SparkSession, landing_root: str, state_root: str, jump: Decimal = JUMP):
        self.spark, self.jump = configure(spark), jump
        self.pages, self.state_root = landing_path(landing_root, "market_pages"), state_root.rstrip("/")

    def run(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read all pages that landed since the last run, and return all alerts so far."""
        # State of single keys needs a store that can change them one by one.
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        reader = self.spark.readStream.schema(self.spark.read.parquet(self.pages).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        alerts = page_quotes(reader.parquet(self.pages)).groupBy("external_id").transformWithStateInPandas(
            PriceWatch(self.jump), _ALERT, "Append", "None")
        (alerts.writeStream.format("parquet").option("path", f"{self.state_root}/alerts")
         .option("checkpointLocation", f"{self.state_root}/_stream").trigger(availableNow=True).start().awaitTermination())
        found = self.spark.read.schema(_ALERT).parquet(f"{self.state_root}/alerts")
        return found.select(
            "external_id", F.timestamp_micros("quoted_at").alias("quoted_at"), F.col("price").cast("decimal(20,8)").alias("price"),
            F.timestamp_micros("previous_at").alias("previous_at"), F.col("previous_price").cast("decimal(20,8)").alias("previous_price"),
            "change_pct")


def stream_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every move of a coin's price by more than five percent between two quotes."""
    return PriceAlerts(spark, root, new_state_root(spark, "alerts")).run()

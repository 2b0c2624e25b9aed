"""Load a whole landing folder into empty tables, and report from what was stored."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.operators import entities, listings, records, repair, upsert, validation
from tidemark.operators.upsert import KEY
from tidemark.plans.landing import Landing
from tidemark.plans.state import StateStore
from tidemark.session import new_state_root
from tidemark.sources.archive import archive_raw

RECORD = ["source", "batch", "ordinal"]


class StoredLoad:
    """The tables that one load of all landed records leaves; each is written when first asked for."""

    def __init__(self, spark: SparkSession, root: str):
        self.landing = Landing(spark, root)
        self.store = StateStore(spark, new_state_root(spark, "load"))

    @cached_property
    def checked(self) -> DataFrame:
        return self.store.write_version("checked", self.landing.checked)

    @cached_property
    def archive(self) -> DataFrame:
        return self.store.write_version("archive", archive_raw(self.checked, self.landing.as_of))

    @cached_property
    def rejects(self) -> DataFrame:
        return self.store.write_version("rejects", validation.split_rejects(self.checked))

    @cached_property
    def coin_ends(self) -> DataFrame:
        """The first and last record of each coin, from which coins, masters and mappings follow."""
        return self.store.write_version("coin_ends", entities.coin_ends(records.coin_rows(self.checked)))

    @cached_property
    def coins(self) -> DataFrame:
        return self.store.write_version("coins", upsert.current_coins(self.coin_ends))

    @cached_property
    def masters(self) -> DataFrame:
        return self.store.write_version("masters", entities.master_registry(
            self.coin_ends, self.landing.tables.master_entities,
            entities.known_names(self.landing.spark)))

    @cached_property
    def mappings(self) -> DataFrame:
        """Each coin's link to its master, with the time its first record landed."""
        linked = self.coin_ends.groupBy(*KEY).agg(F.min("first_seen.time").alias("linked_at"))
        return self.store.write_version("mappings", entities.link_entities(self.coins).join(linked, KEY))

    def write_tables(self) -> list[DataFrame]:
        return [self.rejects, self.coins, self.masters, self.mappings]


class RepairedLoad(StoredLoad):
    """The tables that a full load leaves once rejected records are repaired.

    Repaired records take their own place in the order of arrival: they leave the
    rejects, and coins, masters and mappings are as if they had never been rejected.
    """

    @cached_property
    def checked(self) -> DataFrame:
        parts = [repair.repair_measures(self.landing.market, S.MARKET_MEASURES), repair.repair_measures(self.landing.csv, S.CSV_MEASURES),
                 self.landing.feed.withColumn("lost", F.lit(None).cast("array<string>"))]
        columns = [*[c for c in validation.unify(self.landing.csv).columns if c != "raw"], "lost"]
        return self.store.write_version("checked", reduce(DataFrame.unionByName, [p.select(*columns) for p in parts]))

    @cached_property
    def archive(self) -> DataFrame:
        """Records as they landed: repairs leave them alone, so their text isn't stored with the repaired ones."""
        return self.store.write_version("archive", archive_raw(self.landing.checked, self.landing.as_of))


def reprocess_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejected records that load once their unusable measures are emptied, and whether each is its coin's row now."""
    load = RepairedLoad(spark, root)
    load.write_tables()
    latest = load.coin_ends.groupBy(*KEY).agg(F.max("arrival").alias("_latest"))
    return load.checked.filter("lost is not null").join(latest, KEY).select(
        *RECORD, *S.COIN_COLUMNS[1:], "lost", (F.col("arrival") == F.col("_latest")).alias("is_current"))


def last_coin_page(spark: SparkSession, root: str) -> DataFrame:
    """The last page of the coin listing, found in the stored coin table without sorting the pages before it."""
    # Only coins are stored: nothing else is read from the records, so they are not kept.
    store = StateStore(spark, new_state_root(spark, "load"))
    return listings.last_page(store.write_version("coins", Landing(spark, root).coins))


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per source and reason; a record counts under each of its reasons."""
    reasons = StoredLoad(spark, root).rejects.select("source", F.explode("reasons").alias("reason"))
    return reasons.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("records"))


def entity_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every current coin with its master, and when both came to be."""
    load = StoredLoad(spark, root)
    masters = load.masters.select(
        "canonical_symbol", "canonical_name", "primary_source", "primary_external_id",
        F.col("created_at").alias("master_created_at"), F.col("updated_at").alias("master_updated_at"))
    return load.mappings.join(masters, "canonical_symbol").select(
        *KEY, "canonical_symbol", "confidence", "is_primary", "linked_at", "canonical_name", "primary_source",
        "primary_external_id", "master_created_at", "master_updated_at")


def audit_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per source, where its archived records went: rejected, replaced by a later one, or current.

    Every figure is counted from the stored tables on its own, so a lost record
    or a coin without a master shows as a difference.
    """
    load = StoredLoad(spark, root)
    archived = load.archive.groupBy("source").agg(F.count(F.lit(1)).alias("archived"))
    rejected = load.rejects.groupBy("source").agg(F.count(F.lit(1)).alias("rejected"))
    arrivals = load.archive.join(load.rejects.select(*RECORD), RECORD, "left_anti").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"))
    replaced = arrivals.groupBy("source").agg(F.sum(F.col("n") - 1).alias("replaced"))
    links = (load.mappings.join(load.masters.select("canonical_symbol"), "canonical_symbol", "left_semi")
             .groupBy(*KEY).agg(F.count(F.lit(1)).alias("links")))
    coins = load.coins.join(links, KEY, "left").groupBy("source").agg(
        F.count(F.lit(1)).alias("coins"), F.count_if(F.col("links") == 1).alias("linked"),
        F.max("last_updated").alias("latest_update"))
    out = archived
    for counts in (rejected, replaced, coins):
        out = out.join(counts, "source", "left")
    return out.select("source", "archived", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                              for c in ("rejected", "replaced", "coins", "linked")], "latest_update")

"""Retention of the raw archive: old records go, unless a current coin still comes from them.

The archive is stored by day of arrival.  Pruning writes what stays of the expired
days to a new table under the time up to which it prunes, and reading takes that
table together with the days after it.  Days within retention are never rewritten,
and a job that stops midway leaves the archive as it was.  Day folders before the
latest pruning are not read any more, and whoever runs the store may delete them.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.operators import records, upsert, validation
from tidemark.operators.upsert import latest_per_key
from tidemark.plans.state import StateStore
from tidemark.plans.stored_load import RECORD, StoredLoad
from tidemark.sources.archive import COMPRESSION, archive_raw

RETENTION = timedelta(days=30)
SIEVE_BITS = 1 << 26
_PRUNED = re.compile(r"^before=(-?\d+)$")


def _sifted(rows: DataFrame, needed: DataFrame) -> DataFrame:
    """The rows that may be among the ``needed`` records, so that the others need not be moved to find out.

    Each needed record sets a bit at the place that its hash gives.  The bits take 8 MB,
    however many records are needed; the more there are, the more other rows pass.
    """
    place = F.pmod(F.xxhash64(*RECORD), F.lit(SIEVE_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = needed.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_bucket", bucket).join(F.broadcast(bits), "_bucket")
            .filter(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1).select(*rows.columns))


class RetainedArchive:
    def __init__(self, store: StateStore):
        self.store = store
        self.spark = store.spark

    def add(self, rows: DataFrame) -> None:
        """Store archive rows that carry the time they ``arrived_at``; a day that is stored again is replaced."""
        # Each task writes its rows of a day, as bringing the days together would move all raw text once more.
        self.store.write_batches("archive_days", rows.withColumn("day", F.to_date("arrived_at")), ["day"])

    def _pruned_before(self) -> int | None:
        """End of the latest complete pruning, in microseconds."""
        folder = self.store.path("archive_kept")
        ends = [int(m.group(1)) for name in self.store._entries(folder) if (m := _PRUNED.match(name))
                and "_SUCCESS" in self.store._entries(f"{folder}/{name}")]
        return max(ends, default=None)

    def read(self) -> DataFrame:
        rows, pruned = self.spark.read.parquet(self.store.path("archive_days")), self._pruned_before()
        if pruned is None:
            return rows
        since = F.timestamp_micros(F.lit(pruned))
        later = rows.filter((F.col("day") >= F.to_date(since)) & (F.col("arrived_at") >= since))
        kept = self.spark.read.schema(rows.schema).parquet(f"{self.store.path('archive_kept')}/before={pruned}")
        return kept.select(*rows.columns).unionByName(later)

    def prune(self, needed: DataFrame, before: datetime) -> None:
        """Drop records that arrived before a time, but for those in ``needed`` (source, batch, ordinal)."""
        end, pruned = int((before - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1)), self._pruned_before()
        if pruned is not None and pruned >= end:
            return
        expired = self.read().filter((F.col("day") <= F.lit(before.date())) & (F.col("arrived_at") < F.lit(before)))
        needed = self.store.write_version("needed", needed.select(*RECORD))
        # A pruning that was cut off is written again in full.
        _sifted(expired, needed).join(needed, RECORD, "left_semi").write.mode("overwrite").parquet(
            f"{self.store.path('archive_kept')}/before={end}", compression=COMPRESSION)


def _arrival() -> Column:
    """The place of an archived record in its source's order of arrival."""
    number = F.when(F.col("source") != S.CSV, F.col("batch").try_cast("bigint"))
    # Market batches are in the order of their numbers, whenever their pages were fetched.
    return F.struct(F.when(F.col("source") != S.MARKET, F.col("arrived_at")).alias("t"), number.alias("number"), "batch", "ordinal")


def coins_from_archive(archive: DataFrame) -> DataFrame:
    """The current coin table, built anew from archived records alone."""
    def of(source: str, *columns) -> DataFrame:
        return archive.filter(F.col("source") == source).select("ordinal", F.col("raw_json").alias("raw"), *columns)

    number, arrived = F.col("batch").cast("bigint"), F.col("arrived_at")
    market = of(S.MARKET, number.alias("batch_id"), F.lit(1).alias("page"), arrived.alias("fetched_at"))
    # The order of a file's rows is that of its lines.
    csv = of(S.CSV, F.col("batch").alias("file_name"), F.col("ordinal").alias("index"), F.col("ordinal").alias("line_no"),
             arrived.alias("landed_at"), F.from_json("raw_json", "map<string,string>").alias("cells"))
    feed = of(S.FEED, number.alias("fetch_id"), arrived.alias("fetched_at"))
    checked = validation.unify(records.check_market(market), records.check_csv(csv), records.check_feed(feed))
    return upsert.current_coins(records.coin_rows(checked))


def pruned_load(spark: SparkSession, root: str) -> tuple[StoredLoad, RetainedArchive, DataFrame]:
    """A full load whose archive was pruned, and how many records arrived, were deleted and stayed per source and day."""
    load = StoredLoad(spark, root)
    archive, before = RetainedArchive(load.store), load.landing.as_of - RETENTION
    # The archive notes which records can be loaded, so that current coins are found without storing the records twice.
    archive.add(archive_raw(load.landing.checked, load.landing.as_of, F.col("first_seen.time").alias("arrived_at"), F.col("loadable")))
    per_day = ["source", "day"]
    stored = load.store.write_version("archived", archive.read().groupBy(*per_day).agg(F.count(F.lit(1)).alias("archived")))
    loaded = archive.read().filter("loadable").withColumn("arrival", _arrival())
    current = latest_per_key(loaded, values=["batch", "ordinal", "arrived_at"])
    archive.prune(current.filter(F.col("arrived_at") < F.lit(before)), before)
    kept = archive.read().groupBy(*per_day).agg(F.count(F.lit(1)).alias("kept"))
    counts = stored.join(kept, per_day, "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    return load, archive, counts.select(*per_day, "archived", (F.col("archived") - F.col("kept")).alias("deleted"), "kept")


def prune_archive(spark: SparkSession, root: str) -> DataFrame:
    """What pruning the archive deleted and kept, per source and day of arrival."""
    return pruned_load(spark, root)[2]

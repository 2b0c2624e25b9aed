"""Load a landed history day by day into an empty state, all days in one pass.

Each source has a load per UTC day, and each load upserts what landed on its day.
Instead of running hundreds of loads in turn, every coin carries its state from
day to day: the last row of each coin and day is compared with that of the
coin's day before.  The state left behind is that of the last load, with all
cursors, so ordinary loads go on from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.operators import incremental, records, validation
from tidemark.operators.upsert import KEY, VALUES
from tidemark.plans.ingest import Ingestion, _batches, _runs
from tidemark.plans.landing import DEFAULT_AS_OF
from tidemark.session import new_state_root
from tidemark.sources.market import batch_outcomes

LOAD = ["source", "load_day"]
ALL = "all sources"


def coin_days(coin_rows: DataFrame) -> DataFrame:
    """The last row of each coin and ``load_day``, and whether the coin was ``added`` or ``changed`` by it.

    A coin has one row per day on which it arrived, however often that was.
    """
    last = F.max_by(F.struct(*VALUES, "arrival"), "arrival").alias("row")
    days = coin_rows.groupBy(*KEY, "load_day").agg(last)
    before = F.lag(F.struct(*[F.col(f"row.{c}") for c in VALUES])).over(Window.partitionBy(*KEY).orderBy("load_day"))
    now = F.struct(*[F.col(f"row.{c}") for c in VALUES])
    return days.withColumn("before", before).select(
        *KEY, "load_day", "row.*", F.col("before").isNull().alias("added"),
        (F.col("before").isNotNull() & ~now.eqNullSafe(F.col("before"))).alias("changed"))


class Backfill(Ingestion):
    def load_days(self) -> DataFrame:
        """One row per source and day: the records read, and the coins that they added and changed.

        Running it again returns the same rows and loads nothing.
        """
        done = self.store.read_latest("daily_loads")
        if done is None:
            if self.store.batches(S.MARKET) or self.store.batches(S.CSV) or self.store.batches(S.FEED):
                raise ValueError("a backfill starts from an empty state; this one has been loaded into")
            self._load(ALL, self._days)
            done = self.store.read_latest("daily_loads")
        return done

    def _days(self) -> None:
        tables, day = self.landing.tables, lambda time: F.to_date(time).alias("load_day")
        outcomes = self.store.write_version("outcomes", batch_outcomes(tables.market_pages))
        none = F.lit(None).cast("string")
        kept, fetches = incremental.fresh_feed_items(tables.feed_pages, self.landing.feed_scan, none)
        # When each batch, or line of a file, landed.  A market batch belongs to the day of its first page.
        landed = {S.MARKET: outcomes.select(F.col("started_at").alias("at")), S.CSV: tables.csv_lines.select(F.col("landed_at").alias("at")),
                  S.FEED: tables.feed_pages.select(F.col("fetched_at").alias("at"))}
        loads = self.store.write_version("loads_by_day", reduce(DataFrame.unionByName, [
            times.groupBy(F.lit(source).alias("source"), day("at")).agg(F.min("at").alias("started_at"), F.max("at").alias("completed_at"))
            for source, times in landed.items()]))
        self.store.write_rows("runs", self._day_runs(loads, F.lit("started")))

        market = records.check_market(self.landing.market_scan).join(outcomes.select("batch_id", "started_at"), "batch_id")
        parts = [(market, "started_at"), (self.landing.csv, "landed_at"), (records.check_feed(kept), "fetched_at")]
        shared = validation.unify(self.landing.csv.limit(0)).columns
        checked = self._stage(reduce(DataFrame.unionByName, [rows.select(*shared, day(at)) for rows, at in parts]))
        self._write_common(checked, self._all_batches(checked, outcomes, fetches))

        days = self.store.write_version("coin_days", coin_days(checked.filter("loadable")))
        counts = checked.groupBy(*LOAD).agg(F.count(F.lit(1)).alias("records_read"), F.count_if("loadable").alias("records_processed"),
                                            F.count_if(~F.col("loadable")).alias("records_failed"))
        coins = days.groupBy(*LOAD).agg(F.count_if("added").alias("coins_added"), F.count_if("changed").alias("coins_changed"))
        numbers = ["records_read", "records_processed", "records_failed", "coins_added", "coins_changed"]
        report = self.store.write_version("daily_loads", loads.join(counts, LOAD, "left").join(coins, LOAD, "left").select(
            *LOAD, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers]))

        # A later load wins over an earlier one, whatever the order of arrival.
        newest = F.max_by(F.struct(*VALUES, "arrival"), "load_day").alias("row")
        self._upsert(ALL, records.coin_rows(checked), winners=days.groupBy(*KEY).agg(newest).select(*KEY, "row.*"))
        runs = self.store.write_version("day_runs", self._day_runs(loads.join(report, LOAD), F.lit("success")))
        self._checkpoint_all(runs, fetches)
        self.store.write_rows("runs", runs)

    def _day_runs(self, loads: DataFrame, status: Column) -> DataFrame:
        """Run records of the loads; a started one has no counts and no end."""
        counts = [(F.col(c) if c in loads.columns else F.lit(0)).alias(c) for c in ("records_processed", "records_failed")]
        parts = [_runs(loads.filter(F.col("source") == source).select(
            F.col("load_day").cast("string").alias("batch"), F.lit(False).alias("failed"), F.lit(None).cast("string").alias("error"),
            *counts, "started_at", "completed_at"), source) for source in S.SOURCE_ORDER]
        finished = status != "started"
        return reduce(DataFrame.unionByName, parts).withColumns({
            "status": status, "completed_at": F.when(finished, F.col("completed_at")),
            "duration_seconds": F.when(finished, F.col("duration_seconds"))})

    def _all_batches(self, checked: DataFrame, outcomes: DataFrame, fetches: DataFrame) -> DataFrame:
        """What was read of each source, so that ordinary loads go on from here."""
        sizes = checked.groupBy(F.col("source").alias("_source"), "batch").agg(F.count(F.lit(1)).alias("n"))
        files = self.landing.tables.csv_lines.groupBy(F.col("file_name").alias("batch")).agg(F.max("landed_at").alias("landed"))
        read = {S.MARKET: (outcomes.withColumn("batch", F.col("batch_id").cast("string")), {"pages": F.col("pages")}),
                S.CSV: (files, {"landed": F.col("landed")}),
                S.FEED: (fetches.withColumn("batch", F.col("fetch_id").cast("string")),
                         {"landed": F.col("fetched_at"), "cursor": F.col("first_id")})}
        return self.store.write_version("all_batches", reduce(DataFrame.unionByName, [
            _batches(rows.join(sizes.filter(F.col("_source") == source).drop("_source"), "batch", "left"), source,
                     size=F.coalesce("n", F.lit(0)), **values) for source, (rows, values) in read.items()]))

    def _checkpoint_all(self, runs: DataFrame, fetches: DataFrame) -> None:
        """The stored cursor of every source after its last load."""
        files = self.store.read_version("all_batches", self.store.load).filter(F.col("source") == S.CSV)
        cursors = {S.MARKET: F.lit(self.as_of.isoformat()),
                   S.CSV: files.agg(F.max_by(F.col("size").cast("string"), F.struct("landed", "batch"))).scalar(),
                   S.FEED: fetches.filter("first_id is not null").agg(F.max_by("first_id", F.struct("fetched_at", "fetch_id"))).scalar()}
        self._write_checkpoints(reduce(DataFrame.unionByName, [
            self._checkpoint_row(source, cursor, runs.filter(F.col("source") == source)) for source, cursor in cursors.items()]))


def backfill_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """What each daily load of the landed history would have read, added and changed."""
    return Backfill(spark, root, new_state_root(spark, "backfill"), DEFAULT_AS_OF).load_days()

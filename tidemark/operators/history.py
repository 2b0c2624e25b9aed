"""Reports over every landed quote: version histories, daily price bars, price comparisons between sources."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.sequence import with_neighbour
from tidemark.functions.text import strip
from tidemark.operators.assets import Write
from tidemark.operators.upsert import KEY, VALUES, latest_per_key

BATCHES_TOGETHER = 256
BUSY_COIN_ROWS = 1_000_000


def _landing_part() -> Column:
    """The day a row landed, or its range of market batches; a busy coin's rows are compared part by part."""
    return F.coalesce(F.unix_date(F.to_date("arrival.t")).cast("bigint"),
                      F.floor(F.col("arrival.a") / BATCHES_TOGETHER))


def coin_history(coin_rows: DataFrame, write: Write = lambda _, rows: rows, busy: int = BUSY_COIN_ROWS) -> DataFrame:
    """All versions of every coin, each with the time from which and until which it was current.

    A record that repeats the values of the one before it starts no version.  The
    versions without an end are the current coin table.

    A coin's rows are compared in one task, those of a coin with over ``busy`` rows
    part by part, so that few parts need their neighbours.  ``write`` stores the rows
    and the versions' starts, which are each read more than once.
    """
    rows = write("coin_rows", coin_rows.select(*S.COIN_COLUMNS, "arrival", F.col("first_seen.time").alias("valid_from")))
    large = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > busy)
    parted = (rows.join(F.broadcast(large), KEY, "left")
              .withColumn("_part", F.when(F.col("_rows").isNotNull(), _landing_part()).otherwise(0)).drop("_rows"))
    part, values = [*KEY, "_part"], F.struct(*VALUES)
    in_part = Window.partitionBy(*part).orderBy("arrival")
    # The first row of a part stays for now; where it repeats the part before, it goes below.
    kept = (parted.withColumn("_before", F.lag(values).over(in_part)).filter(~values.eqNullSafe(F.col("_before"))).drop("_before"))
    starts = write("version_starts", kept.withColumn("_nth", F.row_number().over(in_part))
                   .withColumn("_until", F.lead("valid_from").over(in_part)))
    coin_parts = Window.partitionBy(*KEY).orderBy("_part")
    ends = (starts.groupBy(*part).agg(F.min_by(values, "arrival").alias("_first"), F.max_by(values, "arrival").alias("_last"),
                                      F.min_by(F.struct("valid_from", "_until"), "arrival").alias("_times"),
                                      F.count(F.lit(1)).alias("_n"))
            .withColumn("_repeats", F.coalesce(F.col("_first").eqNullSafe(F.lag("_last").over(coin_parts)), F.lit(False)).cast("int")))
    earlier = coin_parts.rowsBetween(Window.unboundedPreceding, -1)
    later = coin_parts.rowsBetween(1, Window.unboundedFollowing)
    first_start = F.when(F.col("_repeats") == 0, F.col("_times.valid_from")).otherwise(F.col("_times._until"))
    places = ends.select(*part, "_repeats", "_n",
                         (F.coalesce(F.sum(F.col("_n") - F.col("_repeats")).over(earlier), F.lit(0)) - F.col("_repeats")).alias("_offset"),
                         F.first(first_start, ignorenulls=True).over(later).alias("_next"))
    return starts.join(places, part).filter(F.col("_nth") > F.col("_repeats")).select(
        *KEY, (F.col("_offset") + F.col("_nth")).cast("bigint").alias("version"), *VALUES, "valid_from",
        F.when(F.col("_nth") < F.col("_n"), F.col("_until")).otherwise(F.col("_next")).alias("valid_to"))


def daily_price_bars(coin_rows: DataFrame) -> DataFrame:
    """Open, high, low and close price of each coin and UTC day of its quotes' own times.

    Quotes of one coin and time count once, as they landed last, so landing the
    same input again changes nothing.
    """
    quotes = latest_per_key(coin_rows.filter("current_price is not null"), [*KEY, "last_updated"],
                            values=["current_price", "volume_24h"])
    price = F.col("current_price")
    return (quotes.groupBy(*KEY, F.to_date("last_updated").alias("day"))
            .agg(F.min_by(price, "last_updated").alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
                 F.max_by(price, "last_updated").alias("close"),
                 F.max_by("volume_24h", "last_updated").alias("volume_24h"), F.count(F.lit(1)).alias("quotes")))


def reconcile_quotes(csv: DataFrame, market: DataFrame, write: Write = lambda _, rows: rows) -> DataFrame:
    """Each CSV quote beside the market's latest price of the same asset up to that time.

    An asset is a symbol together with a name.  Both sources' quotes are put in one
    order per asset, where the nearest market quote before a CSV quote is its
    partner; no pairs are formed.  ``write`` stores the quotes, which are read twice.
    """
    def quotes(checked: DataFrame, side: int, file_name: Column, line_no: Column) -> DataFrame:
        return checked.filter("loadable and current_price is not null and name is not null").select(
            F.upper(strip(F.col("symbol"))).alias("_symbol"), F.lower(strip(F.col("name"))).alias("_name"),
            "last_updated", F.lit(side).alias("_side"), "arrival", "external_id", "current_price",
            file_name.alias("file_name"), line_no.alias("line_no"))

    both = write("quotes", quotes(market, 0, F.lit(None).cast("string"), F.lit(None).cast("bigint")).unionByName(
        quotes(csv, 1, F.col("file_name"), F.col("line_no").cast("bigint"))))
    offered = F.when(F.col("_side") == 0, F.struct("external_id", "current_price", "last_updated"))
    matched = with_neighbour(both, ["_symbol", "_name"], F.date_trunc("day", "last_updated"),
                             ["last_updated", "_side", "arrival"], offered, "_market", ignore_nulls=True)
    ours, theirs = F.col("current_price").cast("double"), F.col("_market.current_price").cast("double")
    return matched.filter((F.col("_side") == 1) & F.col("_market").isNotNull()).select(
        "file_name", "line_no", "external_id", F.col("current_price").alias("csv_price"),
        F.col("last_updated").alias("csv_time"), F.col("_market.external_id").alias("market_external_id"),
        F.col("_market.current_price").alias("market_price"), F.col("_market.last_updated").alias("market_time"),
        F.when(theirs != 0, (ours - theirs) / theirs * 100).alias("difference_pct"))


def coins_at(rows: DataFrame, time: datetime) -> DataFrame:
    """Each coin's current row as it stood at a time (``then``) and with all that has landed (``now``), NULL if it had none.

    A coin row counts from ``seen_at`` until ``hidden_at``, if it has one.
    """
    shown = F.col("hidden_at").isNull()
    counted = (F.col("seen_at") < F.lit(time)) & (shown | (F.col("hidden_at") >= F.lit(time)))
    return rows.groupBy(*KEY).agg(*[F.max_by(F.struct(*VALUES), F.when(counts, F.col("arrival"))).alias(name)
                                    for name, counts in (("then", counted), ("now", shown))])


def changed_coins(before: DataFrame, after: DataFrame) -> DataFrame:
    """Coins whose row differs between two versions of the coin table, and in which columns."""
    old = before.select(*KEY, F.struct(*VALUES).alias("old"))
    new = after.select(*KEY, F.struct(*VALUES).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c))
                                          for c in sorted(VALUES)]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (old.join(new, KEY, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(*KEY, change.alias("change"),
                    F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"),
                    F.col("old.current_price").alias("old_price"), F.col("new.current_price").alias("new_price"),
                    F.col("old.last_updated").alias("old_last_updated"),
                    F.col("new.last_updated").alias("new_last_updated")))

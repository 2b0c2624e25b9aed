"""Entity resolution: master entities per normalized symbol and one mapping per coin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.sequence import with_position
from tidemark.functions.text import normalized_symbol, strip
from tidemark.operators.upsert import KEY

MASTER_COLUMNS = ("canonical_symbol", "canonical_name", "entity_type", "primary_source", "primary_external_id",
                  "is_new")


def known_names(spark, names: dict[str, str] = S.KNOWN_SYMBOL_NAMES) -> DataFrame:
    """The known-symbol dictionary as a small table (its size is fixed by the dictionary)."""
    return spark.createDataFrame(sorted(names.items()), "symbol string, known_name string")


def coin_ends(coin_rows: DataFrame) -> DataFrame:
    """The rows of each coin that were seen first and arrived last under each of its symbols.

    Masters and current coins follow from these few rows as from all.
    """
    row = F.struct(*[c for c in coin_rows.columns if c not in (*KEY, "symbol")])
    ends = coin_rows.groupBy(*KEY, "symbol").agg(F.min_by(row, "first_seen").alias("_first"), F.max_by(row, "arrival").alias("_last"))
    return ends.select(*KEY, "symbol", F.inline(F.array("_first", "_last"))).select(*coin_rows.columns)


def first_seen_per_symbol(coin_rows: DataFrame) -> DataFrame:
    """Per normalized symbol, the earliest-arriving loadable record.

    First seen orders by landing time, then source rank, then the source's own
    arrival order.  A grouped ``min_by`` with partial aggregation: the symbol
    shared by all news rows costs one candidate per map task, not one hot task.
    """
    first = F.min_by(F.struct("source", "external_id", "name", "first_seen"), F.col("first_seen"))
    return (coin_rows.select(normalized_symbol(F.col("symbol")).alias("canonical_symbol"), "source",
                             "external_id", "name", "first_seen")
            .groupBy("canonical_symbol").agg(first.alias("first")))


def canonical_names(new_masters: DataFrame, known: DataFrame) -> DataFrame:
    """Name from the dictionary (exact symbol), else the first record's name, else the symbol."""
    named = new_masters.join(F.broadcast(known), new_masters["canonical_symbol"] == known["symbol"], "left")
    first_name = F.col("first.name")
    fallback = F.when(first_name.isNull() | (first_name == ""), F.col("canonical_symbol")).otherwise(first_name)
    return named.select("canonical_symbol", F.coalesce("known_name", fallback).alias("canonical_name"), "first")


def build_master_entities(coin_rows: DataFrame, existing: DataFrame, known: DataFrame) -> DataFrame:
    """Existing masters unchanged (``is_new`` false) plus one new master per unknown normalized symbol."""
    return master_registry(coin_rows, existing, known).select(*MASTER_COLUMNS)


def master_registry(coin_rows: DataFrame, existing: DataFrame, known: DataFrame) -> DataFrame:
    """The masters with their times and, for new ones, the place of their first record in landing order.

    A new master dates from the landing of its first record.  Existing masters keep
    what is stored and have no ``first_seen``.
    """
    firsts = first_seen_per_symbol(coin_rows)
    new = firsts.join(existing.select("canonical_symbol"), "canonical_symbol", "left_anti")
    named = canonical_names(new, known)
    new_rows = named.select(
        "canonical_symbol", "canonical_name", F.lit(S.ENTITY_TYPE).alias("entity_type"),
        F.col("first.source").alias("primary_source"), F.col("first.external_id").alias("primary_external_id"),
        F.lit(True).alias("is_new"), F.col("first.first_seen.time").alias("created_at"),
        F.col("first.first_seen.time").alias("updated_at"), F.col("first.first_seen").alias("first_seen"))
    times = [(F.col(c) if c in existing.columns else F.lit(None)).cast("timestamp").alias(c)
             for c in ("created_at", "updated_at")]
    old_rows = existing.select(
        "canonical_symbol", "canonical_name", "entity_type", "primary_source",
        F.lit(None).cast("string").alias("primary_external_id"), F.lit(False).alias("is_new"), *times,
        F.lit(None).cast(coin_rows.schema["first_seen"].dataType).alias("first_seen"))
    return old_rows.unionByName(new_rows)


def similar_entities(masters: DataFrame) -> DataFrame:
    """Pairs of masters whose names are equal or one inserted, deleted or replaced character apart.

    Names that close share a form: the name itself or the name less one character.
    So candidates meet in an equality join on hashed forms, whatever their first
    letters or lengths, and their distance is then checked.  Case and outer white
    space don't count; empty names match nothing.
    """
    named = masters.select("canonical_symbol", "canonical_name",
                           F.lower(strip(F.col("canonical_name"))).alias("name")).filter("name != ''")
    name = F.col("name")
    less_one = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.xxhash64(F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))))
    forms = named.select("name").distinct().select(
        "name", F.explode(F.array_distinct(F.array_append(less_one, F.xxhash64(name)))).alias("form"))
    close = (forms.join(forms.select(F.col("name").alias("other"), "form"), "form").filter("name < other")
             .select("name", "other").distinct()
             .withColumn("distance", F.levenshtein("name", "other", 1)).filter("distance = 1"))
    equal = named.select("name", name.alias("other"), F.lit(0).alias("distance")).distinct()
    left = named.select("name", F.col("canonical_symbol").alias("s1"), F.col("canonical_name").alias("n1"))
    right = named.select(name.alias("other"), F.col("canonical_symbol").alias("s2"), F.col("canonical_name").alias("n2"))
    pairs = equal.unionByName(close).join(left, "name").join(right, "other").filter(
        (F.col("distance") == 1) | (F.col("s1") < F.col("s2")))
    first = F.col("s1") < F.col("s2")
    return pairs.select(F.least("s1", "s2").alias("symbol_a"), F.greatest("s1", "s2").alias("symbol_b"),
                        F.when(first, F.col("n1")).otherwise(F.col("n2")).alias("name_a"),
                        F.when(first, F.col("n2")).otherwise(F.col("n1")).alias("name_b"),
                        F.col("distance").cast("int").alias("distance"))


def link_entities(coins: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One mapping per current coin to the master of its current normalized symbol.

    Every normalized symbol has a master (existing or new), so the mapping is a
    projection of the coin table; a coin whose symbol changed simply points to
    the new master.  ``keep`` names columns of the coins to return as well.
    """
    return coins.select(
        "source", "external_id", normalized_symbol(F.col("symbol")).alias("canonical_symbol"),
        F.lit(1).cast("decimal(5,3)").alias("confidence"),
        (F.col("source") == S.PRIMARY_SOURCE).alias("is_primary"), *keep)


def entity_across_sources(coins: DataFrame, symbol: str = "BTC") -> DataFrame:
    """Each source's price, cap and update time for one entity, newest first."""
    rows = link_entities(coins, ("current_price", "market_cap", "last_updated")).filter(F.col("canonical_symbol") == symbol)
    order = [F.col("last_updated").desc(), F.col("source"), F.col("external_id")]
    ranked = with_position(rows, F.date_trunc("day", "last_updated"), order, bucket_descending=True)
    return ranked.select("position", "canonical_symbol", "source", "external_id", "current_price", "market_cap",
                         "last_updated")


def multi_source_entities(masters: DataFrame, links: DataFrame) -> DataFrame:
    """Masters whose mappings span at least two sources, with the sorted source list."""
    spans = (links.groupBy("canonical_symbol")
             .agg(F.count_distinct("source").alias("source_count"),
                  F.sort_array(F.collect_set("source")).alias("sources"))
             .filter(F.col("source_count") >= 2))
    return spans.join(masters.select("canonical_symbol", "canonical_name"), "canonical_symbol").select(
        "canonical_symbol", "canonical_name", F.col("source_count").cast("bigint").alias("source_count"), "sources")


def primary_records(coins: DataFrame) -> DataFrame:
    """Price and confidence of each primary mapping."""
    return (link_entities(coins, ("current_price",)).filter("is_primary")
            .select("canonical_symbol", "source", "external_id", "current_price", "confidence"))


def entity_counts(masters: DataFrame, links: DataFrame) -> DataFrame:
    """Total masters and total mappings, one row."""
    total_links = links.agg(F.count(F.lit(1))).scalar()
    return masters.agg(F.count(F.lit(1)).alias("total_masters")).select(
        "total_masters", total_links.alias("total_mappings"))

"""Report jobs over a folder of landed tables: each takes (spark, root) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Parameters default
to the service's usual values (``as_of`` is the end of the landed activity).
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.jsonvalues import top_level_keys
from tidemark.operators import (assets, drift, entities, field_profile, history, incremental, listings, metric_history, metrics, normalize,
                                records, runs, source_spec, upsert, validation)
from tidemark.plans.landing import DEFAULT_AS_OF, Landing
from tidemark.plans.state import StateStore
from tidemark.session import new_state_root
from tidemark.sources.archive import archive_raw as _archive_raw
from tidemark.sources.csv_files import file_headers
from tidemark.sources.market import page_records

MARKET_KEYS = ["batch_id", "ordinal"]
COIN = list(S.COIN_COLUMNS)
REPLAY_FROM = datetime(2026, 11, 3, tzinfo=timezone.utc)
HISTORY = (date(2026, 9, 2), date(2026, 11, 30))


def _written(table: str, rows: DataFrame) -> DataFrame:
    """Write a report's table to a new folder in the shared one and return the stored rows."""
    spark = rows.sparkSession
    return StateStore(spark, new_state_root(spark, "report")).write_version(table, rows)


# Scans, validation and normalization.

def scan_market_pages(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).market_scan.select("batch_id", "page", "ordinal", "raw")


def scan_csv_records(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).csv_scan.select("file_name", "line_no", "index", "cells")


def scan_feed_items(spark: SparkSession, root: str) -> DataFrame:
    return Landing(spark, root).feed_scan.select("fetch_id", "fetched_at", "ordinal", "raw")


def archive_raw(spark: SparkSession, root: str) -> DataFrame:
    """The archive, written to a folder per source and batch."""
    landing = Landing(spark, root)
    rows, store = _archive_raw(landing.checked, landing.as_of), StateStore(spark, new_state_root(spark, "report"))
    # The scans leave the rows of a batch together, so each folder is written by one task without moving them again.
    store.write_batches("archive", rows, ["source", "batch"])
    return spark.read.schema(rows.schema).parquet(store.path("archive")).select(*rows.columns)


def validate_market(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_market(Landing(spark, root).market)


def validate_csv(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_csv(Landing(spark, root).csv)


def validate_feed(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_feed(Landing(spark, root).feed)


def normalize_market(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_market(Landing(spark, root).market)


def normalize_csv(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_csv(Landing(spark, root).csv)


def normalize_feed(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_feed(Landing(spark, root).feed)


def article_metadata(spark: SparkSession, root: str) -> DataFrame:
    return normalize.article_metadata(Landing(spark, root).feed)


def enforce_column_types(spark: SparkSession, root: str) -> DataFrame:
    return validation.enforce_column_types(Landing(spark, root).checked)


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _written("rejects", validation.split_rejects(Landing(spark, root).checked))


def current_coins(spark: SparkSession, root: str) -> DataFrame:
    return _written("coins", Landing(spark, root).coins)


def normalize_with_spec(spark: SparkSession, root: str) -> DataFrame:
    """The market source run through the generic spec path (a user-defined source works the same way)."""
    landing = Landing(spark, root)
    scanned = landing.market_scan.select(landing.market_scan["batch_id"].cast("string").alias("batch"),
                                         "ordinal", "raw")
    return normalize.normalize_with_spec(scanned, source_spec.MARKET_SPEC)


# Incremental loading.

def resume_csv_from_offset(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return incremental.resume_from_offset(landing.csv_scan, landing.tables.etl_checkpoints).select(
        "file_name", "line_no", "index")


def take_feed_until_cursor(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    cursor = incremental.stored_cursor(landing.tables.etl_checkpoints, S.FEED)
    return incremental.take_until_cursor(landing.feed_scan, cursor).select("fetch_id", "ordinal")


def next_cursor(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    cps = landing.tables.etl_checkpoints
    offset = incremental.stored_offset(cps)
    kept_csv = incremental.resume_from_offset(landing.csv_scan, cps)
    kept_feed = incremental.take_until_cursor(landing.feed_scan, incremental.stored_cursor(cps, S.FEED))
    return (incremental.market_next_cursor(landing.tables.market_pages, landing.as_of)
            .unionByName(incremental.csv_next_cursor(landing.tables.csv_lines, kept_csv, offset))
            .unionByName(incremental.feed_next_cursor(landing.tables.feed_pages, kept_feed)))


def checkpoint_state(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return incremental.checkpoint_state(runs.run_ledger(landing.tables.run_events),
                                        landing.tables.etl_checkpoints, landing.as_of)


# Schema drift.

def _market_reports(landing: Landing) -> DataFrame:
    return drift.drift_reports(landing.market_scan, MARKET_KEYS)


def attach_contract(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return drift.attach_contract(landing.checked, _market_reports(landing))


def field_set_diff(spark: SparkSession, root: str) -> DataFrame:
    return drift.field_set_diff(Landing(spark, root).market_scan, MARKET_KEYS)


def rename_candidates(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return drift.rename_candidates(drift.field_set_diff(landing.market_scan, MARKET_KEYS), MARKET_KEYS)


def drift_score(spark: SparkSession, root: str) -> DataFrame:
    return drift.drift_score(_market_reports(Landing(spark, root)), MARKET_KEYS)


def drift_warnings(spark: SparkSession, root: str) -> DataFrame:
    return drift.drift_warnings(_market_reports(Landing(spark, root)), MARKET_KEYS)


def drift_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return drift.drift_batch_summary(_market_reports(landing), landing.tables.market_pages)


def drift_log(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return _written("drift_log", drift.drift_log(_market_reports(landing), landing.as_of))


def low_confidence_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.low_confidence_drift(Landing(spark, root).tables.drift_logs)


# Entities.

def _masters_and_coins(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Masters and current coins from one reading of the landed records."""
    rows = _written("coin_ends", entities.coin_ends(landing.coin_rows))
    return (entities.build_master_entities(rows, landing.tables.master_entities, entities.known_names(landing.spark)),
            upsert.current_coins(rows))


def _masters(landing: Landing) -> DataFrame:
    return entities.build_master_entities(landing.coin_rows, landing.tables.master_entities,
                                          entities.known_names(landing.spark))


def build_master_entities(spark: SparkSession, root: str) -> DataFrame:
    return _masters(Landing(spark, root))


def canonical_names(spark: SparkSession, root: str) -> DataFrame:
    return _masters(Landing(spark, root)).filter("is_new").select("canonical_symbol", "canonical_name")


def link_entities(spark: SparkSession, root: str) -> DataFrame:
    return _written("mappings", entities.link_entities(Landing(spark, root).coins))


def entity_across_sources(spark: SparkSession, root: str) -> DataFrame:
    return entities.entity_across_sources(Landing(spark, root).coins, "BTC")


def multi_source_entities(spark: SparkSession, root: str) -> DataFrame:
    masters, coins = _masters_and_coins(Landing(spark, root))
    return entities.multi_source_entities(masters, entities.link_entities(coins))


def primary_records(spark: SparkSession, root: str) -> DataFrame:
    return entities.primary_records(Landing(spark, root).coins_of(S.PRIMARY_SOURCE))


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    masters, coins = _masters_and_coins(Landing(spark, root))
    return entities.entity_counts(masters, entities.link_entities(coins))


# Listings over current coins.

def filter_coins(spark: SparkSession, root: str) -> DataFrame:
    return listings.filter_coins(Landing(spark, root).coins, symbol="orbx", min_price=0.5)


def paginate_coins(spark: SparkSession, root: str) -> DataFrame:
    return listings.coin_page(Landing(spark, root).coins, page=2, per_page=50)


def page_metadata(spark: SparkSession, root: str) -> DataFrame:
    return listings.page_metadata(Landing(spark, root).coins_of(S.CSV), per_page=50)


def source_view_news(spark: SparkSession, root: str) -> DataFrame:
    return listings.source_view(Landing(spark, root).coins_of(S.FEED), S.FEED)


def source_view_csv(spark: SparkSession, root: str) -> DataFrame:
    return listings.source_view(Landing(spark, root).coins_of(S.CSV), S.CSV)


def price_band_page(spark: SparkSession, root: str) -> DataFrame:
    coins = listings.filter_coins(Landing(spark, root).coins, min_price=10, max_price=100)
    return listings.coin_page(coins, page=1, per_page=50)


def top_by_market_cap(spark: SparkSession, root: str) -> DataFrame:
    return listings.top_by_market_cap(Landing(spark, root).coins, k=20, recent=50)


def latest_headlines(spark: SparkSession, root: str) -> DataFrame:
    return listings.latest_headlines(Landing(spark, root).coins_of(S.FEED), k=30)


def source_overview(spark: SparkSession, root: str) -> DataFrame:
    return listings.source_overview(Landing(spark, root).coins)


def market_cap_distribution(spark: SparkSession, root: str) -> DataFrame:
    return listings.market_cap_distribution(Landing(spark, root).coins_of(S.MARKET))


def source_health(spark: SparkSession, root: str) -> DataFrame:
    return listings.source_health(Landing(spark, root).tables.etl_checkpoints)


# Runs.

def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_ledger(Landing(spark, root).tables.run_events)


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _ledger(spark, root)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_summary(_ledger(spark, root))


def list_runs(spark: SparkSession, root: str) -> DataFrame:
    return runs.list_runs(_ledger(spark, root), source=S.MARKET, status="failed", page=1, limit=10)


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    return runs.recent_runs(_ledger(spark, root), limit=10)


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    ledger = _ledger(spark, root)
    return runs.compare_runs(ledger, runs.next_id_pairs(ledger)).select(
        "run_a", "run_b", "older_run_id", "newer_run_id", "error", "records_change", "duration_change",
        "duration_change_pct", "status_changed")


def run_anomalies(spark: SparkSession, root: str) -> DataFrame:
    ledger = _ledger(spark, root)
    return runs.run_anomalies(runs.compare_runs(ledger, runs.next_id_pairs(ledger)))


def consecutive_run_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return runs.consecutive_run_anomalies(_ledger(spark, root))


# Metrics.

def etl_runs_total(spark: SparkSession, root: str) -> DataFrame:
    return metrics.etl_runs_total(_ledger(spark, root))


def etl_records_processed_total(spark: SparkSession, root: str) -> DataFrame:
    return metrics.etl_records_processed_total(_ledger(spark, root))


def etl_duration_seconds_avg(spark: SparkSession, root: str) -> DataFrame:
    return metrics.etl_duration_seconds_avg(_ledger(spark, root))


def etl_last_run_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return metrics.etl_last_run_timestamp(_ledger(spark, root))


def etl_failures_24h(spark: SparkSession, root: str) -> DataFrame:
    return metrics.etl_failures_24h(_ledger(spark, root), DEFAULT_AS_OF)


def crypto_coins_total(spark: SparkSession, root: str) -> DataFrame:
    return metrics.crypto_coins_total(Landing(spark, root).coins)


def crypto_total_market_cap(spark: SparkSession, root: str) -> DataFrame:
    return metrics.crypto_total_market_cap(Landing(spark, root).coins)


def schema_drift_events_total(spark: SparkSession, root: str) -> DataFrame:
    return metrics.schema_drift_events_total(Landing(spark, root).tables.drift_logs)


def schema_drift_confidence_avg(spark: SparkSession, root: str) -> DataFrame:
    return metrics.schema_drift_confidence_avg(Landing(spark, root).tables.drift_logs)


def schema_drift_events_24h(spark: SparkSession, root: str) -> DataFrame:
    return metrics.schema_drift_events_24h(Landing(spark, root).tables.drift_logs, DEFAULT_AS_OF)


def metrics_export(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return metrics.metrics_export(runs.run_ledger(landing.tables.run_events), landing.coins,
                                  landing.tables.drift_logs, landing.as_of)


def metrics_history(spark: SparkSession, root: str, first: date = HISTORY[0], last: date = HISTORY[1]) -> DataFrame:
    """Every metric at every midnight from ``first`` to ``last``, as it would have been exported then."""
    landing = Landing(spark, root)
    tables, never = landing.tables, F.lit(None).cast("timestamp")
    store = StateStore(spark, new_state_root(spark, "report"))

    def rows(checked: DataFrame, seen_at: Column, hidden_at: Column) -> DataFrame:
        return checked.filter("loadable").select("source", "external_id", "market_cap", "arrival", seen_at.alias("seen_at"), hidden_at.alias("hidden_at"))

    market = records.check_market(page_records(tables.market_pages), keep=("hidden_at",))
    # Lines give no records until their file's header has landed.
    headers = file_headers(tables.csv_lines).select("file_name", F.col("landed_at").alias("_header_at"))
    coins = (rows(market, F.col("fetched_at"), F.col("hidden_at"))
             .unionByName(rows(landing.csv.join(headers, "file_name"), F.greatest("landed_at", "_header_at"), never))
             .unionByName(rows(landing.feed, F.col("fetched_at"), never)))
    return metric_history.metrics_history(store.write_version("run_days", metric_history.run_days(tables.run_events, first, last)),
                                          metric_history.coin_days(coins, first, last), metric_history.drift_days(tables.drift_logs, first, last))


# Reports over all landed quotes.

def coin_history(spark: SparkSession, root: str) -> DataFrame:
    store = StateStore(spark, new_state_root(spark, "report"))
    return store.write_version("coin_history", history.coin_history(Landing(spark, root).coin_rows, store.write_version))


def daily_price_bars(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return history.daily_price_bars(records.coin_rows(validation.unify(landing.market, landing.csv)))


def resolve_assets(spark: SparkSession, root: str) -> DataFrame:
    """Which coins of the market and of CSV files are one asset."""
    landing, store = Landing(spark, root), StateStore(spark, new_state_root(spark, "assets"))
    return assets.resolve_assets(records.coin_rows(validation.unify(landing.market, landing.csv)), store.write_version)


def consolidated_prices(spark: SparkSession, root: str) -> DataFrame:
    """One price per asset and day, settled between its coins."""
    landing, store = Landing(spark, root), StateStore(spark, new_state_root(spark, "prices"))
    quotes = store.write_version("quotes", records.coin_rows(validation.unify(landing.market, landing.csv)).select(
        *upsert.KEY, "symbol", "name", "current_price", "volume_24h", "last_updated", "arrival"))
    return assets.consolidated_prices(history.daily_price_bars(quotes), assets.resolve_assets(quotes, store.write_version))


def reconcile_quotes(spark: SparkSession, root: str) -> DataFrame:
    landing, store = Landing(spark, root), StateStore(spark, new_state_root(spark, "report"))
    return history.reconcile_quotes(landing.csv, landing.market, store.write_version)


def ingest_replay_versions(spark: SparkSession, root: str) -> DataFrame:
    """Coins that change when a folder loaded up to a day is loaded again in full."""
    landing, store, never = Landing(spark, root), StateStore(spark, new_state_root(spark, "replay")), F.lit(None).cast("timestamp")

    def rows(checked: DataFrame, seen_at: Column, hidden_at: Column) -> DataFrame:
        return checked.filter("loadable").select(*COIN, "arrival", seen_at.alias("seen_at"), hidden_at.alias("hidden_at"))

    # Both loads follow from one reading, by when each record came to count and when a bad page took it back.
    market = records.check_market(page_records(landing.tables.market_pages), keep=("hidden_at",))
    found = (rows(market, F.col("fetched_at"), F.col("hidden_at"))
             .unionByName(rows(records.check_csv(landing.csv_scan, keep=("header_at",)), F.greatest("landed_at", "header_at"), never))
             .unionByName(rows(landing.feed, F.col("fetched_at"), never)))
    both = store.write_version("loads", history.coins_at(found, REPLAY_FROM))
    first, replay = [store.write_version("coins", both.filter(F.col(load).isNotNull()).select(*upsert.KEY, f"{load}.*").select(*COIN))
                     for load in ("then", "now")]
    return history.changed_coins(first, replay)


def similar_entities(spark: SparkSession, root: str) -> DataFrame:
    return entities.similar_entities(_written("masters", _masters(Landing(spark, root))))


def drift_all_sources(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    parts = [(S.MARKET, landing.market_scan, "batch_id", top_level_keys(F.col("raw"))),
             (S.CSV, landing.csv_scan, "file_name", F.map_keys("cells")),
             (S.FEED, landing.feed_scan, "fetch_id", top_level_keys(F.col("raw")))]
    found = [scan.select(F.lit(source).alias("source"), F.col(batch).cast("string").alias("batch"), keys.alias("keys"))
             for source, scan, batch, keys in parts]
    store = StateStore(spark, new_state_root(spark, "report"))
    return drift.drift_by_batch(found[0].unionByName(found[1]).unionByName(found[2]), write=store.write_version)


def profile_source_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field that the sources send or are expected to."""
    landing = Landing(spark, root)
    return field_profile.profile_fields(
        field_profile.json_fields(landing.market_scan, S.MARKET, "fetched_at")
        .unionByName(field_profile.cell_fields(landing.csv_scan, S.CSV, "landed_at"))
        .unionByName(field_profile.json_fields(landing.feed_scan, S.FEED, "fetched_at")))


def drift_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return drift.drift_trend_daily(Landing(spark, root).tables.drift_logs)


def stale_periods(spark: SparkSession, root: str) -> DataFrame:
    return runs.stale_periods(_ledger(spark, root), DEFAULT_AS_OF)


def failure_patterns(spark: SparkSession, root: str) -> DataFrame:
    return runs.failure_patterns(_ledger(spark, root), DEFAULT_AS_OF)

"""Rows of listings, rankings, metrics, entities and cursors over small made-up tables."""

import os
from datetime import timedelta
from decimal import Decimal

from tidemark.operators import entities, listings, metrics, records, runs
from tidemark.plans import reports, stored_load
from tidemark.plans.landing import DEFAULT_AS_OF
from tidemark.sources.feed import scan_feed_items
from tidemark.sources.market import scan_market_pages
from tidemark.sources.tables import load_table

from helpers import feed_pages, market_pages, ts

COINS = ("source string, external_id string, symbol string, name string, current_price decimal(20,8), market_cap decimal(30,2), "
         "volume_24h decimal(30,2), price_change_24h decimal(10,4), last_updated timestamp")


def coins_table(spark):
    number = lambda v: None if v is None else Decimal(str(v))
    rows = [("coingecko", "a", "BTC", "Bitcoin", 5, 3e9, 1, 5), ("coingecko", "b", " btc", None, 0.5, None, -1, 4), ("csv", "a", "BTC", "Other", None, 1.5e9, None, 3),
            ("csv", "c", "ORBX", "Orbix", 0.5, 0.5, 0, 3), ("rss_feed", "n" * 21, "NEWS", "", 0, 0, 0, 9), ("rss_feed", "short", "NEWS", "Title", 0, 0, 0, 8)]
    return spark.createDataFrame([(s, i, y, n, number(p), number(c), number(1), number(g), ts("2026-09-01T00:00:00") + timedelta(days=d))
                                  for s, i, y, n, p, c, g, d in rows], COINS)


def rows(df, *columns):
    return sorted([tuple(r) for r in df.select(*columns).collect()], key=repr)


def test_filters_and_pages(spark):
    coins = coins_table(spark)
    ids = lambda df: [i for _, i in rows(df, "source", "external_id")]
    assert ids(listings.filter_coins(coins, symbol="btc", min_price=0.5)) == ["a"]
    assert ids(listings.filter_coins(coins, symbol="", source="csv", max_price=0.5)) == ["c"]
    assert len(ids(listings.filter_coins(coins, min_price=0))) == 5
    assert rows(listings.coin_page(coins, 2, 4), "position", "source", "external_id") == [(5, "csv", "a"), (6, "csv", "c")]
    assert listings.coin_page(coins, 3, 4).count() == 0
    assert rows(listings.page_metadata(coins, 4), "*") == [(6, 2)] and rows(listings.page_metadata(coins.limit(0), 4), "*") == [(0, 0)]
    assert rows(listings.source_view(coins, "rss_feed"), "position", "external_id") == [(1, "n" * 21), (2, "short")]


def test_rankings_and_overviews(spark):
    coins = coins_table(spark)
    assert rows(listings.top_by_market_cap(coins, k=3, recent=5), "rank", "source", "external_id", "market_cap_billions", "gain") == [
        (1, "coingecko", "a", 3.0, True), (2, "csv", "a", 1.5, False), (3, "rss_feed", "n" * 21, 0.0, True)]
    assert rows(listings.latest_headlines(coins, k=5), "position", "title", "short_id") == [(1, "No title", "n" * 20 + "..."), (2, "Title", "short")]
    assert [r[:2] for r in rows(listings.source_overview(coins), "*")] == [("coingecko", 2), ("csv", 2), ("rss_feed", 2)]
    assert rows(listings.market_cap_distribution(coins), "external_id", "label", "share") == [("a", "BTC - Bitcoin", 1.0), ("b", None, 0.0)]
    assert rows(metrics.crypto_coins_total(coins), "*") == [("coingecko", 2), ("csv", 2), ("rss_feed", 2)]
    assert {s: int(v) for s, v in rows(metrics.crypto_total_market_cap(coins), "*")} == {"coingecko": 3 * 10**9, "csv": 15 * 10**8, "rss_feed": 0}


def test_entities_over_sources(spark):
    coins = coins_table(spark)
    links = entities.link_entities(coins)
    masters = spark.createDataFrame([("BTC", "Bitcoin"), ("ORBX", "Orbix"), ("NEWS", "News"), ("OLD", "Old")], "canonical_symbol string, canonical_name string")
    assert rows(entities.entity_across_sources(coins), "position", "source", "external_id") == [(1, "coingecko", "a"), (2, "coingecko", "b"), (3, "csv", "a")]
    assert rows(entities.multi_source_entities(masters, links), "*") == [("BTC", "Bitcoin", 2, ["coingecko", "csv"])]
    assert rows(entities.primary_records(coins), "canonical_symbol", "external_id", "confidence") == [("BTC", "a", Decimal("1.000")), ("BTC", "b", Decimal("1.000"))]
    assert rows(entities.entity_counts(masters, links), "*") == [(4, 6)]


def test_export_holds_the_rows_of_every_metric(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    ledger, logs = runs.run_ledger(load_table(spark, root, "run_events")), load_table(spark, root, "drift_logs")
    coins, as_of = coins_table(spark), DEFAULT_AS_OF
    parts = {"etl_runs_total": metrics.etl_runs_total(ledger), "etl_records_processed_total": metrics.etl_records_processed_total(ledger),
             "etl_duration_seconds_avg": metrics.etl_duration_seconds_avg(ledger), "etl_last_run_timestamp": metrics.etl_last_run_timestamp(ledger),
             "etl_failures_24h": metrics.etl_failures_24h(ledger, as_of), "crypto_coins_total": metrics.crypto_coins_total(coins),
             "crypto_total_market_cap": metrics.crypto_total_market_cap(coins), "schema_drift_events_total": metrics.schema_drift_events_total(logs),
             "schema_drift_confidence_avg": metrics.schema_drift_confidence_avg(logs), "schema_drift_events_24h": metrics.schema_drift_events_24h(logs, as_of)}
    expected = sorted([(name, r.source, r.asDict().get("status"), float(r.value)) for name, df in parts.items() for r in df.collect()], key=repr)
    export = metrics.metrics_export(ledger, coins, logs, as_of)
    assert rows(export, "metric", "source", "status", "value") == expected
    lines = {r.line for r in export.collect()}
    assert {'crypto_total_market_cap{source="csv"} 1500000000', 'crypto_coins_total{source="rss_feed"} 2'} <= lines
    text = [r.line for r in metrics.exposition_text(export).collect()]
    assert text[0].startswith("# HELP etl_runs_total") and set(text) >= lines


def test_stored_rejects_and_registry(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rejects = reports.split_rejects(spark, root).collect()
    assert {(r.source, r.reason): r.records for r in stored_load.rejects_by_reason(spark, root).collect()} == {
        (s, reason): sum(r.source == s and reason in r.reasons for r in rejects) for s, reason in {(r.source, x) for r in rejects for x in r.reasons}}
    registry = {(r.source, r.external_id): r for r in stored_load.entity_registry(spark, root).collect()}
    masters = {r.canonical_symbol: r for r in reports.build_master_entities(spark, root).collect()}
    links = reports.link_entities(spark, root).collect()
    assert len(registry) == len(links)
    for link in links:
        row, master = registry[link.source, link.external_id], masters[link.canonical_symbol]
        assert (row.canonical_symbol, row.canonical_name, row.primary_source) == (master.canonical_symbol, master.canonical_name, master.primary_source)
        assert not master.is_new or row.master_created_at == row.master_updated_at <= row.linked_at


def test_archive_lies_in_a_folder_per_batch(spark, data_dir):
    archive = reports.archive_raw(spark, os.path.join(data_dir, "sf0.001"))
    assert archive.columns == ["source", "batch", "ordinal", "external_id", "raw_json", "ingested_at"]
    assert {tuple(r) for r in archive.select("source", "batch").distinct().collect()} == {
        tuple(p.split("=")[1] for p in f.split("/")[-3:-1]) for f in archive.inputFiles()}

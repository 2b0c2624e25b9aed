from datetime import datetime

from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.operators import entities, records, upsert
from tidemark.sources.csv_files import scan_csv_records
from tidemark.sources.market import scan_market_pages
from tidemark.operators.validation import unify

from helpers import coin, csv_lines, market_pages


def test_last_arrival_wins(spark):
    pages = market_pages(spark, [
        (1, 1, 1, "2026-09-01T00:00:00", 200, [coin("a", price=1.0, updated="2026-09-01T00:00:00Z"),
                                               coin("b", price=5.0), coin("b", price=6.0)]),
        (2, 2, 1, "2026-09-02T00:00:00", 200, [coin("a", price=2.0, cap=None, updated="2025-01-01T00:00:00Z")]),
    ])
    current = {r.external_id: r for r in upsert.current_coins(records.coin_rows(
        records.check_market(scan_market_pages(pages)))).collect()}
    assert float(current["a"].current_price) == 2.0          # later batch wins despite an older timestamp
    assert current["a"].market_cap is None                     # its NULLs replace earlier values
    assert float(current["b"].current_price) == 6.0          # within a batch the higher ordinal wins


def test_upsert_keeps_created_at(spark):
    pages = market_pages(spark, [(1, 1, 1, "2026-09-01T00:00:00", 200, [coin("a", price=1.0)])])
    rows = records.coin_rows(records.check_market(scan_market_pages(pages)))
    empty = rows.limit(0).select(*S.COIN_COLUMNS, "arrival").withColumn("created_at", F.lit(None).cast("timestamp")) \
        .withColumn("updated_at", F.lit(None).cast("timestamp"))
    first = upsert.upsert_coins(empty, rows, datetime(2026, 9, 1))
    second = upsert.upsert_coins(first, rows, datetime(2026, 9, 2)).first()
    assert second.created_at == datetime(2026, 9, 1) and second.updated_at == datetime(2026, 9, 2)


def test_masters_first_seen_and_links(spark):
    lines = csv_lines(spark, {"q.csv": ["id,symbol,name,price,timestamp", "bnb-csv,bnb,BNB csv,1,2025-12-08T10:00:00Z",
                                        "new-csv, NEWC ,,1,2025-12-08T10:00:00Z"]})
    pages = market_pages(spark, [(1, 1, 1, "2026-11-01T00:00:00", 200,
                                  [coin("binancecoin", "BNB", "Binance"), coin("btc", "btc", "Bitcoin")])])
    checked = unify(records.check_market(scan_market_pages(pages)), records.check_csv(scan_csv_records(lines)))
    rows = records.coin_rows(checked)
    existing = spark.createDataFrame([("BTC", "Bitcoin", "cryptocurrency", "coingecko")],
                                     "canonical_symbol string, canonical_name string, entity_type string, "
                                     "primary_source string")
    masters = {r.canonical_symbol: r for r in
               entities.build_master_entities(rows, existing, entities.known_names(spark)).collect()}
    assert masters["BNB"].canonical_name == "Binance Coin" and masters["BNB"].primary_source == "csv"
    assert masters["BTC"].is_new is False
    assert masters["NEWC"].canonical_name == "NEWC"          # no name: the symbol
    links = {(r.source, r.external_id): r for r in entities.link_entities(upsert.current_coins(rows)).collect()}
    assert links[("coingecko", "binancecoin")].is_primary and not links[("csv", "bnb-csv")].is_primary
    assert links[("csv", "new-csv")].canonical_symbol == "NEWC"

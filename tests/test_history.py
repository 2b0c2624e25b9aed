"""Reports over all landed quotes, on small rows and by the laws their results obey."""

import os
from itertools import combinations

import pytest

from tidemark import schemas as S
from tidemark.operators import drift, entities, history, records, upsert
from tidemark.operators.validation import unify
from tidemark.plans import reports, stored_load
from tidemark.sources.csv_files import scan_csv_records
from tidemark.sources.market import scan_market_pages

from helpers import coin, csv_lines, market_pages

HEADER = "id,symbol,name,price,volume_24h,timestamp"


def _market(spark, *prices, first_batch=250):
    """One batch per price of one coin, over more batches than are compared together."""
    pages = [(i, first_batch + i, 1, f"2026-09-{i + 1:02d}T00:00:00", 200,
              [coin("btc", price=p, updated=f"2026-09-01T{i:02d}:00:00Z" if p else "2026-09-01T00:00:00Z")])
             for i, p in enumerate(prices)]
    return records.check_market(scan_market_pages(market_pages(spark, pages)))


def test_versions_follow_changes_across_parts(spark):
    pages = [(i, 250 + i, 1, f"2026-09-{i + 1:02d}T00:00:00", 200, [coin("btc", price=p)])
             for i, p in enumerate([1.0, 1.0, 2.0, 2.0, 2.0, 2.0, 2.0, 1.0, 1.0, None])]
    rows = records.coin_rows(records.check_market(scan_market_pages(market_pages(spark, pages))))
    got = history.coin_history(rows).orderBy("version").collect()
    assert [(r.version, r.current_price and int(r.current_price), r.valid_from.day, r.valid_to and r.valid_to.day)
            for r in got] == [(1, 1, 1, 3), (2, 2, 3, 8), (3, 1, 8, 10), (4, None, 10, None)]


def test_open_versions_are_the_current_coins(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    latest = reports.coin_history(spark, root).filter("valid_to is null").select(*S.COIN_COLUMNS)
    current = reports.current_coins(spark, root)
    assert latest.exceptAll(current).isEmpty() and current.exceptAll(latest).isEmpty()


def test_daily_bars(spark):
    bar = history.daily_price_bars(records.coin_rows(_market(spark, 3.0, 9.0, 1.0, 4.0))).first()
    assert [int(x) for x in (bar.open, bar.high, bar.low, bar.close, bar.quotes)] == [3, 9, 1, 4, 4]
    again = history.daily_price_bars(records.coin_rows(_market(spark, 3.0, 9.0).unionByName(_market(spark, 5.0, 9.0, first_batch=900))))
    assert [int(x) for x in (again.first().open, again.first().quotes)] == [5, 2]  # the last to land counts


def test_quotes_meet_the_latest_market_price(spark):
    lines = csv_lines(spark, {"q.csv": [HEADER, "b, BTC ,bitcoin,10,1,2026-09-01T01:30:00Z",
                                        "b,btc,Bitcoin,10,1,2026-08-01T00:00:00Z", "b,btc,Other,10,1,2026-09-09T00:00:00Z",
                                        "b,btc,Bitcoin,10,1,2026-10-09T00:00:00Z", "b,btc,Bitcoin,6,1,2026-09-01T02:00:00Z"]})
    got = history.reconcile_quotes(records.check_csv(scan_csv_records(lines)), _market(spark, 4.0, 5.0, 8.0))
    assert {r.line_no: (int(r.market_price), r.difference_pct) for r in got.collect()} == {
        2: (5, 100.0), 5: (8, 25.0), 6: (8, -25.0)}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_match_brute_force(spark):
    names = ["Bitcoin", "bitcoin ", "Bitcoins", "itcoin", "Botcoin", "btconi", "", " ", None, "a", "b", "ab", "ba", "é", "😀", "😀a",
             "aaa", "aaaa", "aaaaa", "abab", "baba"]
    masters = [(f"S{i:02d}", n) for i, n in enumerate(names)]
    df = spark.createDataFrame(masters, "canonical_symbol string, canonical_name string")
    got = {(r.symbol_a, r.symbol_b, r.name_a, r.name_b, r.distance) for r in entities.similar_entities(df).collect()}
    kept = [(s, n) for s, n in masters if n and n.strip()]
    want = {(a, b, n, m, d) for (a, n), (b, m) in combinations(kept, 2)
            if (d := _edits(n.strip().lower(), m.strip().lower())) <= 1}
    assert got == want and len(entities.similar_entities(df).collect()) == len(want)


def test_drift_by_batch(spark):
    found = spark.createDataFrame([("csv", "f", list(S.SOURCE_FIELDS["csv"]))] * 3 + [("csv", "f", ["id", "new"]), ("rss_feed", "1", [])],
                                  "source string, batch string, keys array<string>")
    got = {r.source: r for r in drift.drift_by_batch(found).collect()}
    assert (got["csv"].records, got["csv"].drifted, got["csv"].extra_fields) == (4, 1, ["new"])
    assert got["csv"].mean_confidence == pytest.approx((3 + 0.125) / 4)
    assert got["rss_feed"].missing_fields == sorted(S.SOURCE_FIELDS["rss_feed"]) and got["rss_feed"].drifted == 1


def test_changed_coins(spark):
    rows = records.coin_rows(_market(spark, 1.0))
    later = records.coin_rows(unify(_market(spark, 1.0, 2.0)))
    before, after = upsert.current_coins(rows), upsert.current_coins(later)
    change = history.changed_coins(before, after).first()
    assert (change.change, change.changed_columns) == ("changed", ["current_price", "last_updated"])
    assert history.changed_coins(before, before).isEmpty()
    assert history.changed_coins(before.limit(0), after).first().change == "added"
    assert history.changed_coins(before, after.limit(0)).first().changed_columns == []


def test_stored_tables_account_for_every_record(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        if os.path.isdir(root):
            for r in stored_load.audit_stored_tables(spark, root).collect():
                assert r.archived == r.rejected + r.replaced + r.coins and r.linked == r.coins, r


def test_one_source_reports_read_one_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for report, table in ((reports.source_view_csv, "csv_lines"), (reports.market_cap_distribution, "market_pages"),
                          (reports.latest_headlines, "feed_pages")):
        assert {os.path.basename(f) for f in report(spark, root).inputFiles()} == {f"{table}.parquet"}

from datetime import datetime
from decimal import Decimal

from tidemark.operators import records, validation
from tidemark.sources.csv_files import scan_csv_records
from tidemark.sources.feed import scan_feed_items
from tidemark.sources.market import scan_market_pages

from helpers import UTC, coin, csv_lines, feed_pages, market_pages


def _market(spark, recs):
    pages = market_pages(spark, [(1, 1, 1, "2025-12-08T10:00:00", 200, recs)])
    return {r.ordinal: r for r in records.check_market(scan_market_pages(pages)).collect()}


def test_market_records(spark):
    out = _market(spark, [
        coin("bitcoin"),
        coin(..., updated=...),                               # no id, no last_updated
        coin("m", price=..., cap=..., vol=..., change=...),  # no measures
        coin("s", price="50000.0"),
        coin(12),                                             # numeric id
        coin("z", updated="2025-12-09T10:00:00+05:30"),
        coin("zero", price=0, change=0.0),
        coin("long", symbol="x" * 21),
        coin("huge", change=1000000),
        coin("nan", price="NaN"),
        coin("na", cap="n/a"),
        coin("suffix", vol="1d"),
        coin("camel", currentPrice=5),
        coin("space", updated="2025-12-08 10:00:00"),
        coin("badday", updated="2025-02-30T10:00:00Z"),
    ])
    btc = out[0]
    assert btc.valid and btc.loadable and btc.source == "coingecko" and btc.symbol == "BTC"
    assert btc.current_price == Decimal("45000.00000000")
    assert out[1].errors == ["id", "last_updated"]
    assert out[2].valid and out[2].current_price is None and out[2].market_cap is None
    assert out[3].current_price == Decimal("50000.00000000")
    assert out[4].errors == ["id"]
    assert out[5].last_updated == datetime(2025, 12, 9, 4, 30, tzinfo=UTC).replace(tzinfo=None) or \
        out[5].last_updated.hour == 4
    assert out[6].loadable and out[6].current_price is None and out[6].price_change_24h is None
    assert out[7].valid and not out[7].loadable and out[7].type_errors == ["symbol"]
    assert out[8].type_errors == ["price_change_24h"]
    assert out[9].errors == ["current_price"]
    assert out[10].errors == ["market_cap"]
    assert out[11].errors == ["total_volume"]
    assert out[12].valid                                     # unknown keys are ignored
    assert out[13].valid
    assert out[14].errors == ["last_updated"]


def test_split_rejects_partitions_archive(spark):
    pages = market_pages(spark, [(1, 1, 1, "2025-12-08T10:00:00", 200,
                                  [coin("a"), coin(..., symbol=7), coin("b", symbol="x" * 25)])])
    checked = records.check_market(scan_market_pages(pages))
    rejects = {r.ordinal: r for r in validation.split_rejects(checked).collect()}
    assert rejects[1].external_id == "unknown" and rejects[1].reasons == ["id", "symbol"]
    assert rejects[2].reasons == ["symbol"]
    assert checked.filter("loadable").count() + len(rejects) == checked.count()


def test_csv_rows(spark):
    lines = csv_lines(spark, {"q.csv": [
        "id,symbol,name,price,market_cap,volume_24h,price_change_24h,timestamp",
        "btc-csv,btc,Bitcoin,45000.50,850000000000,28000000000,2.5,2025-12-08T10:00:00Z",
        "e-csv,E,Empty,,1,1,1,2025-12-08T10:00:00Z",
        "n-csv,N,NA,N/A,1,1,1,2025-12-08T10:00:00Z",
        "p-csv,P,Padded, 12.5 ,1,1,0,2025-12-08T10:00:00",
        "t-csv,T,BadTime,1,1,1,1,10:30:00",
    ]})
    out = {r.line_no: r for r in records.check_csv(scan_csv_records(lines)).collect()}
    assert out[2].loadable and out[2].symbol == "BTC" and out[2].current_price == Decimal("45000.50000000")
    assert out[3].errors == ["price"]                         # an empty cell is not a number
    assert out[4].errors == ["price"]
    assert out[5].current_price == Decimal("12.50000000") and out[5].price_change_24h is None
    assert out[6].errors == ["timestamp"]


def test_feed_items(spark):
    item = {"id": "article-1", "url": "not-a-valid-url", "title": "T" * 200, "content_text": "body",
            "date_published": "2025-12-08T10:00:00Z", "authors": [{"name": "A"}], "image": None}
    bad_date = dict(item, id="article-2", date_published="Mon, 08 Dec 2025 10:00:00 GMT")
    bad_author = dict(item, id="article-3", authors=[{"nom": "x"}])
    fetches = feed_pages(spark, [(1, "2025-12-08T11:00:00", 200, {"items": [item, bad_date, bad_author]})])
    out = {r.ordinal: r for r in records.check_feed(scan_feed_items(fetches)).collect()}
    assert out[0].loadable and out[0].symbol == "NEWS" and out[0].current_price == Decimal("0E-8")
    assert len(out[0].name) == 100
    assert out[1].errors == ["date_published"]
    assert out[2].errors == ["authors"]

from tidemark.sources.csv_files import scan_csv_records
from tidemark.sources.feed import scan_feed_items
from tidemark.sources.market import scan_market_pages

from helpers import coin, csv_lines, feed_pages, market_pages


def test_market_pages_stop_at_first_bad_page(spark):
    pages = market_pages(spark, [
        (1, 10, 1, "2026-09-01T00:00:00", 200, [coin("a"), coin("b")]),
        (2, 10, 2, "2026-09-01T00:00:01", 200, [coin("c")]),
        (2, 10, 2, "2026-09-01T00:00:01", 200, [coin("c")]),          # the same page landed twice
        (3, 10, 3, "2026-09-01T00:00:02", 429, '{"status": {"error_code": 429}}'),
        (4, 10, 4, "2026-09-01T00:00:03", 200, [coin("d")]),
        (5, 11, 1, "2026-09-02T00:00:00", 500, "oops"),                 # a bad page 1 fails the batch
        (6, 11, 2, "2026-09-02T00:00:01", 200, [coin("e")]),
        (7, 12, 1, "2026-09-03T00:00:00", 200, '[{"id": "x", "symbol": "'),  # cut-off text
        (8, 13, 1, "2026-09-04T00:00:00", 200, [coin("f"), coin("f")]),
        (9, 13, 2, "2026-09-04T00:00:01", 200, '{"error": "maintenance window"}'),
    ])
    rows = scan_market_pages(pages).orderBy("batch_id", "ordinal").collect()
    got = [(r.batch_id, r.page, r.ordinal) for r in rows]
    assert got == [(10, 1, 0), (10, 1, 1), (10, 2, 2), (13, 1, 0), (13, 1, 1)]
    assert '"id":"c"' in rows[2].raw.replace(" ", "")


def test_two_identical_pages_give_four_rows_in_order(spark):
    page = [coin("bitcoin"), coin("ethereum", "eth", "Ethereum", 2500.0)]
    pages = market_pages(spark, [(1, 1, 1, "2025-12-08T10:00:00", 200, page),
                                 (2, 1, 2, "2025-12-08T10:00:01", 200, page)])
    rows = scan_market_pages(pages).orderBy("ordinal").collect()
    assert [r.ordinal for r in rows] == [0, 1, 2, 3]


def test_csv_records_keyed_by_header(spark):
    lines = csv_lines(spark, {
        "a.csv": ["\ufeffid,symbol,name,price,timestamp",
                  'x-csv,XX,"Name, with ""quotes""",1.5,2026-10-01T00:00:00Z',
                  "",
                  "y-csv,YY,Short",
                  "z-csv,ZZ,Zed,2,2026-10-01T00:00:00Z,extra1,extra2",
                  "w-csv,,,,"],
        "b.csv": ["id,symbol,name,note", "q,Q,Q,n"],
    })
    rows = {(r.file_name, r.line_no): r for r in scan_csv_records(lines).collect()}
    assert rows[("a.csv", 2)]["index"] == 0
    assert rows[("a.csv", 2)].cells["name"] == 'Name, with "quotes"'
    assert ("a.csv", 3) not in rows                      # empty lines are skipped and not counted
    assert rows[("a.csv", 4)]["index"] == 1
    assert rows[("a.csv", 4)].cells == {"id": "y-csv", "symbol": "YY", "name": "Short"}
    assert rows[("a.csv", 5)].cells["timestamp"] == "2026-10-01T00:00:00Z"
    assert len(rows[("a.csv", 5)].cells) == 5              # cells past the header are dropped
    assert rows[("a.csv", 6)].cells["symbol"] == ""
    assert rows[("b.csv", 2)].cells["note"] == "n"


def test_feed_items_newest_first_and_bad_fetches_skipped(spark):
    fetches = feed_pages(spark, [
        (1, "2026-09-01T00:00:00", 200, {"version": "1.1", "title": "t", "items": [{"id": "n"}, {"id": "o"}]}),
        (2, "2026-09-01T01:00:00", 503, "Service Unavailable"),
        (3, "2026-09-01T02:00:00", 200, {"version": "1.1", "title": "t"}),
    ])
    rows = scan_feed_items(fetches).orderBy("fetch_id", "ordinal").collect()
    assert [(r.fetch_id, r.ordinal) for r in rows] == [(1, 0), (1, 1)]


def test_market_page_with_text_after_its_array_is_bad(spark):
    from tidemark.sources.market import page_elements

    bodies = ['[{"id":"a"}]', '[{"id":"a"}] junk', '[{"id":"a"}], [1]', '[] \n', '{"error":1}', '[{"id":"a"},']
    rows = [(i, 1, i, None, 200, body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, batch_id long, page int, fetched_at timestamp, status_code int, body string")
    got = {r.page_id: r.elements for r in page_elements(pages).collect()}
    assert got == {0: ['{"id":"a"}'], 1: None, 2: None, 3: [], 4: None, 5: None}

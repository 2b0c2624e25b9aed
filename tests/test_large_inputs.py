"""Steps that must not gather most rows in one task, nor read the landed tables more than once."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import drift, entities, history, records, upsert
from tidemark.plans import reports, stored_load
from tidemark.plans.landing import Landing
from tidemark.plans.state import StateStore
from tidemark.sources.csv_files import scan_csv_records
from tidemark.sources.market import batch_outcomes, scan_market_pages

from helpers import coin, csv_lines, feed_pages, market_pages

LANDED = {"market_pages.parquet", "csv_lines.parquet", "feed_pages.parquet"}


@pytest.fixture()
def as_written(spark):
    """Joins and partitions stay as the job asks for them, as they do where tables are large."""
    held = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in held}
    for name, value in held.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _pages(spark, n=20):
    return market_pages(spark, [(i, 250 + i, 1, f"2026-09-{i + 1:02d}T00:00:00", 200, [coin("btc", price=1.0 + i // 3), coin("eth", "eth", price=2.0)])
                                for i in range(n)])


@pytest.fixture()
def landed(spark, scratch):
    """A folder of small landed tables, with a coin that changes its symbol."""
    root = f"{scratch}/land"
    renamed = market_pages(spark, [(99, 999, 1, "2026-09-30T00:00:00", 200, [coin("eth", "ether", price=3.0)])])
    header = "id,symbol,name,price,timestamp"
    tables = {
        "market_pages": _pages(spark).unionByName(renamed),
        "csv_lines": csv_lines(spark, {"q.csv": [header, "b,BTC,Bitcoin,2,2026-09-02T00:00:00Z", "n,NEW,New,1,2026-09-02T00:00:00Z"]}),
        "feed_pages": feed_pages(spark, [(1, "2026-09-01T00:00:00", 200, {"items": [
            {"id": "x", "url": "u", "title": "t", "date_published": "2026-09-01T00:00:00Z"}]})]),
        "master_entities": spark.createDataFrame([("BTC", "Bitcoin", "cryptocurrency", "csv")], "canonical_symbol string, canonical_name string, "
                                                 "entity_type string, primary_source string").selectExpr(
            "*", "timestamp'2026-01-01' as created_at", "timestamp'2026-01-02' as updated_at"),
        "etl_checkpoints": spark.createDataFrame([], "source string, last_cursor string, last_successful_run timestamp, "
                                                 "records_processed bigint, status string, error_message string, updated_at timestamp")}
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def _parts(df):
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


def _rows(df):
    return sorted(map(str, df.collect()))


def test_records_with_the_same_fields_are_scored_in_several_tasks(spark, as_written):
    found = drift.drift_reports(scan_market_pages(_pages(spark)), reports.MARKET_KEYS)
    assert found.count() == 40 and _parts(drift.drift_score(found, reports.MARKET_KEYS)) > 2
    assert _parts(drift.drift_warnings(found, reports.MARKET_KEYS)) > 2


def test_history_of_busy_coins_is_the_same_in_parts(spark):
    rows = records.coin_rows(records.check_market(scan_market_pages(_pages(spark))))
    whole = history.coin_history(rows)
    assert _rows(whole) == _rows(history.coin_history(rows, busy=1)) and whole.count() == 8
    assert {r.version for r in whole.filter("external_id = 'eth'").collect()} == {1}


def test_landed_rows_are_stored_where_a_report_needs_them_twice(spark, landed):
    for report in (reports.entity_counts, reports.multi_source_entities, reports.reconcile_quotes, reports.drift_all_sources):
        found = report(spark, landed)
        assert not found.isEmpty() and not any(f"/{table}/" in f for f in found.inputFiles() for table in LANDED), report.__name__


def test_masters_and_coins_follow_from_the_ends_of_each_coin(spark, landed):
    landing = Landing(spark, landed)
    ends = entities.coin_ends(landing.coin_rows)
    assert _rows(upsert.current_coins(ends)) == _rows(landing.coins)
    masters = [entities.build_master_entities(rows, landing.tables.master_entities, entities.known_names(spark)) for rows in (ends, landing.coin_rows)]
    assert _rows(masters[0]) == _rows(masters[1])


def _plan(df, kind="optimizedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_market_pages_are_parsed_once(spark):
    assert _plan(scan_market_pages(_pages(spark))).count("from_json(") == 1


def test_csv_lines_are_shuffled_before_they_are_split(spark, as_written):
    scanned = scan_csv_records(csv_lines(spark, {"a.csv": ["id,id,name", "1,2,\"x, y\"", "3"], "b.csv": ["id,name", "4,z,more", "5"]}))
    moved = _plan(scanned, "executedPlan").rpartition("Exchange")[2]
    assert "line#" in moved and "split(" not in moved
    rows = {(r.file_name, r.line_no): r.cells for r in scanned.collect()}
    assert rows == {("a.csv", 2): {"id": "1", "name": "x, y"}, ("a.csv", 3): {"id": "3"},
                    ("b.csv", 2): {"id": "4", "name": "z"}, ("b.csv", 3): {"id": "5"}}


def test_checks_are_compiled(spark):
    rows = spark.createDataFrame([("a.csv", 2, 0, None, {"id": "1", "price": "much"})],
                                 "file_name string, line_no bigint, index bigint, landed_at timestamp, cells map<string,string>")
    errors = records.check_csv(rows).select("errors")
    assert "lambda" not in _plan(errors)
    assert errors.first().errors == ["name", "price", "symbol", "timestamp"]


def test_stored_tables_are_compressed_well(spark, scratch):
    StateStore(spark, f"{scratch}/state").write_version("rows", spark.range(3))
    files = glob.glob(f"{scratch}/state/rows/v=0/part-*")
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_csv_lines_are_ordered_once(spark, as_written):
    scanned = scan_csv_records(csv_lines(spark, {"a.csv": ["id", "1", "", "2"]}))
    plan = _plan(scanned, "executedPlan")
    assert plan.count("Window [") == 1 and "Aggregate" not in plan
    assert {(r.line_no, r["index"]) for r in scanned.collect()} == {(2, 0), (4, 1)}


def test_outcomes_of_batches_move_no_page_bodies(spark, as_written):
    assert "from_json(" in _plan(batch_outcomes(_pages(spark)), "executedPlan").rpartition("Exchange")[2]


def _stored_beside(found, table):
    """The folder that holds a table which a report's rows are read from."""
    return next(f for f in found.inputFiles() if f"/{table}/" in f).split(f"/{table}/")[0].removeprefix("file://")


def test_prices_store_only_what_they_need_of_a_quote(spark, landed):
    found = reports.consolidated_prices(spark, landed)
    quotes = spark.read.parquet(f"{_stored_beside(found, 'quotes')}/quotes/v=0")
    assert not found.isEmpty() and not {"first_seen", "market_cap"} & set(quotes.columns)


def test_replayed_loads_follow_from_one_reading(spark, scratch):
    good, bad = (lambda i: [coin(i)]), "{}"
    market_pages(spark, [(1, 1, 1, "2026-11-01T00:00:00", 200, good("a")), (2, 1, 2, "2026-11-01T00:00:00", 200, good("b")),
                         (3, 1, 2, "2026-11-05T00:00:00", 500, bad), (4, 2, 1, "2026-11-05T00:00:00", 200, good("c"))]
                 ).write.parquet(f"{scratch}/market_pages.parquet")
    csv_lines(spark, {"q.csv": ["id,symbol,name,price,timestamp", "d,D,D,1,2026-09-02T00:00:00Z"]}).withColumn(
        "landed_at", F.when(F.col("line_no") == 1, F.timestamp_seconds(F.lit(1794000000))).otherwise(F.col("landed_at"))
    ).write.parquet(f"{scratch}/csv_lines.parquet")
    feed_pages(spark, [(1, "2026-09-01T00:00:00", 200, {"items": []})]).write.parquet(f"{scratch}/feed_pages.parquet")
    found = reports.ingest_replay_versions(spark, scratch)
    assert {r.external_id: r.change for r in found.collect()} == {"b": "removed", "c": "added", "d": "added"}
    assert os.path.exists(f"{_stored_beside(found, 'coins')}/loads")


def test_repairs_store_no_text_and_leave_the_archive_alone(spark, landed):
    load = stored_load.RepairedLoad(spark, landed)
    load.write_tables()
    assert "raw" not in load.checked.columns and load.archive.count() == load.checked.count() == 44


def test_last_page_stores_only_coins(spark, landed):
    found = stored_load.last_coin_page(spark, landed)
    assert found.count() == 5 and os.listdir(_stored_beside(found, "coins")) == ["coins"]

"""Repaired rejects, the pruned archive, and profiles of fields."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidemark.operators import field_profile, records, repair, validation
from tidemark.plans import reports, retention, stored_load
from tidemark.plans.stored_load import RepairedLoad
from tidemark import schemas as S
from tidemark.sources.market import scan_market_pages

from helpers import coin, market_pages


def test_only_measures_are_repaired(spark):
    found = [coin("good"), coin("text", price="n/a"), coin("big", change=1e6, cap="x"), coin("id", symbol=5, price="n/a"), coin("long", symbol="s" * 21, price="n/a"),
             coin("wide", symbol="s" * 21), coin("late", updated="soon", vol=[]), coin("zero", price=0, vol={})]
    checked = records.check_market(scan_market_pages(market_pages(spark, [(1, 1, 1, "2026-09-01T00:00:00", 200, found)])))
    got = {r.external_id: r for r in repair.repair_measures(checked, S.MARKET_MEASURES).collect()}
    assert {i: r.lost for i, r in got.items() if r.lost is not None} == {
        "text": ["current_price"], "big": ["market_cap", "price_change_24h"], "zero": ["volume_24h"]}
    assert [i for i, r in got.items() if r.loadable] == ["good", "text", "big", "zero"]
    assert got["big"].price_change_24h is None and got["big"].market_cap is None and got["big"].current_price == 45000
    assert got["text"].current_price is None and got["good"].current_price == 45000


def test_repaired_records_take_their_place(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    repaired = {(r.source, r.batch, r.ordinal): r for r in stored_load.reprocess_rejects(spark, root).collect()}
    rejected = {(r.source, r.batch, r.ordinal): r.reasons for r in reports.split_rejects(spark, root).collect()}
    load = RepairedLoad(spark, root)
    left = {(r.source, r.batch, r.ordinal): r.reasons for r in load.rejects.collect()}
    assert repaired and left == {k: v for k, v in rejected.items() if k not in repaired} and repaired.keys() <= rejected.keys()
    before = {(r.source, r.external_id): r for r in reports.current_coins(spark, root).collect()}
    after = {(r.source, r.external_id): r for r in load.coins.collect()}
    current = {(r.source, r.external_id): r for r in repaired.values() if r.is_current}
    assert {k for k in after if before.get(k) != after[k]} <= current.keys()
    assert all(after[k][c] == r[c] for k, r in current.items() for c in S.COIN_COLUMNS)


def test_pruned_archive_still_gives_the_coin_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    load, archive, report = retention.pruned_load(spark, root)
    counts = {(r.source, r.day): (r.archived, r.deleted, r.kept) for r in report.collect()}
    before = load.landing.as_of - retention.RETENTION
    assert sum(c[0] for c in counts.values()) == load.checked.count() and any(c[1] for c in counts.values())
    assert all(a == d + k and (d == 0 or day <= before.date()) for (_, day), (a, d, k) in counts.items())
    stored = archive.read()
    assert stored.count() == sum(c[2] for c in counts.values())
    rebuilt = retention.coins_from_archive(stored)
    assert sorted(map(repr, rebuilt.collect())) == sorted(map(repr, load.coins.select(*rebuilt.columns).collect()))
    # Pruning again, or up to an earlier time, deletes nothing; a later time deletes what has expired since.
    nothing = load.checked.limit(0)
    for time in (before, before - timedelta(days=9)):
        archive.prune(nothing, time)
        assert archive.read().count() == stored.count()
    end = datetime(2026, 11, 10, tzinfo=timezone.utc)
    archive.prune(nothing, end)
    assert archive.read().count() == stored.filter(F.col("arrived_at") >= F.lit(end)).count()


def test_archived_records_are_stored_once_and_few_are_moved_to_prune_them(spark, data_dir):
    load, archive, _ = retention.pruned_load(spark, os.path.join(data_dir, "sf0.001"))
    assert load.store.read_latest("checked") is None
    rows = archive.read().select(*stored_load.RECORD, "raw_json")
    needed = rows.filter("ordinal % 50 = 7").select(*stored_load.RECORD)
    sifted = retention._sifted(rows, needed)
    assert sifted.join(needed, stored_load.RECORD, "left_semi").count() == needed.count() > 0
    assert sifted.count() < needed.count() + 5


def test_profile_counts_fields_of_all_types(spark):
    found = ['{"a": 1, "b": null, "a": "x"}', '{"a": 1.0, "B": [1]}', '{"a": 1, "b": {"c": 1}}', '{"a": "1", "b": ""}', '[{"a": 5}]', '"a"', "{}"]
    at = datetime(2026, 9, 1)
    rows = spark.createDataFrame([(at + timedelta(days=i), raw) for i, raw in enumerate(found)], "t timestamp, raw string")
    cells = spark.createDataFrame([(at, {"x": "1", "y": ""}), (at, {"x": "1"})], "t timestamp, cells map<string,string>")
    fields = field_profile.json_fields(rows, "s", "t").unionByName(field_profile.cell_fields(cells, "csv", "t"))
    got = {(r.source, r.field): tuple(r)[2:] for r in field_profile.profile_fields(fields, {"s": ("a", "gone")}).collect()}
    day = lambda n: at + timedelta(days=n)
    assert got == {("s", "a"): (True, 4, 0, ["number", "string"], 3, day(0), day(3)), ("s", "b"): (False, 3, 1, ["object", "string"], 2, day(0), day(3)),
                   ("s", "B"): (False, 1, 0, ["array"], 1, day(1), day(1)), ("s", "gone"): (True, 0, 0, [], 0, None, None),
                   ("csv", "x"): (False, 2, 0, ["string"], 1, at, at), ("csv", "y"): (False, 1, 0, ["string"], 1, at, at)}

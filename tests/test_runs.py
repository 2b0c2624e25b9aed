from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import metrics, runs

from helpers import ts


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(r, s, st, rp, rf, Decimal(str(d)) if d is not None else None, None, datetime.fromisoformat(a),
          datetime.fromisoformat(c) if c else None) for r, s, st, rp, rf, d, a, c in rows],
        "run_id string, source string, status string, records_processed bigint, records_failed bigint, "
        "duration_seconds decimal(10,2), error_message string, started_at timestamp, completed_at timestamp")


FIXTURE = [
    ("test-run-1", "coingecko", "success", 100, 0, 5.5, "2025-12-08 10:00:00", "2025-12-08 10:00:05"),
    ("test-run-2", "coingecko", "success", 100, 0, 4.8, "2025-12-09 10:00:00", "2025-12-09 10:00:04"),
    ("test-run-3", "csv", "failed", 0, 10, 1.2, "2025-12-09 11:00:00", "2025-12-09 11:00:01"),
]


def test_summary_and_recent(spark):
    ledger = _ledger(spark, FIXTURE)
    out = {r.source: r for r in runs.run_summary(ledger).collect()}
    assert (out["coingecko"].total_runs, out["coingecko"].successful_runs) == (2, 2)
    assert out["coingecko"].total_records_processed == 200
    assert out["coingecko"].average_duration_seconds == pytest.approx(5.15)
    assert (out["csv"].failed_runs, out["csv"].total_records_processed) == (1, 0)
    assert out["csv"].average_duration_seconds is None
    recent = [r.run_id for r in runs.recent_runs(ledger).orderBy("position").collect()]
    assert recent == ["test-run-3", "test-run-2", "test-run-1"]


def test_ledger_folds_events(spark):
    ev = spark.createDataFrame([
        (1, "r1", "coingecko", "started", 0, 0, None, None, "2026-01-01 00:00:00", None, "2026-01-01 00:00:00"),
        (2, "r1", "coingecko", "success", 10, 1, "2.50", None, "2026-01-01 00:00:01", "2026-01-01 00:00:03",
         "2026-01-01 00:00:03"),
        (2, "r1", "coingecko", "success", 10, 1, "2.50", None, "2026-01-01 00:00:01", "2026-01-01 00:00:03",
         "2026-01-01 00:00:03"),
        (3, "r2", "csv", "started", 0, 0, None, None, "2026-01-02 00:00:00", None, "2026-01-02 00:00:00"),
        (4, "r3", "csv", "failed", 0, 0, None, "boom", "2026-01-03 00:00:00", "2026-01-03 00:00:01",
         "2026-01-03 05:00:00"),
    ], "event_id bigint, run_id string, source string, status string, records_processed bigint, "
       "records_failed bigint, d string, error_message string, s string, c string, rec string")
    ev = ev.select("event_id", "run_id", "source", "status", "records_processed", "records_failed",
                   F.col("d").cast("decimal(10,2)").alias("duration_seconds"), "error_message",
                   F.to_timestamp("s").alias("started_at"), F.to_timestamp("c").alias("completed_at"),
                   F.to_timestamp("rec").alias("recorded_at"))
    out = {r.run_id: r for r in runs.run_ledger(ev).collect()}
    assert out["r1"].status == "success" and out["r1"].records_processed == 10
    assert out["r1"].started_at == datetime(2026, 1, 1)
    assert out["r2"].status == "started"
    assert out["r3"].status == "failed" and out["r3"].error_message == "boom"


def test_comparison_and_anomalies(spark):
    ledger = _ledger(spark, [
        ("a", "coingecko", "success", 100, 0, 1.0, "2025-12-08 10:00:00", "2025-12-08 10:00:01"),
        ("b", "coingecko", "success", 10, 0, 0.05, "2025-12-08 11:00:00", "2025-12-08 11:00:01"),
        ("c", "csv", "success", 10, 0, 1.0, "2025-12-08 12:00:00", "2025-12-08 12:00:01"),
    ])
    pairs = spark.createDataFrame([("b", "a"), ("a", "c"), ("a", "zz")], "run_a string, run_b string")
    cmp = {(r.run_a, r.run_b): r for r in runs.compare_runs(ledger, pairs).collect()}
    ab = cmp[("b", "a")]
    assert (ab.older_run_id, ab.newer_run_id, ab.records_change) == ("a", "b", -90)
    assert ab.duration_change == pytest.approx(-0.95) and ab.duration_change_pct == pytest.approx(-95.0)
    assert cmp[("a", "c")].error == "different_sources" and cmp[("a", "c")].records_change is None
    assert cmp[("a", "zz")].error == "not_found"
    anomalies = runs.run_anomalies(runs.compare_runs(ledger, pairs)).first().anomalies
    assert anomalies == ["Large record count change: -90 (+90.0%)", "Suspiciously fast run (<0.1s)"]


def test_thresholds_are_exclusive(spark):
    ledger = _ledger(spark, [
        ("a", "csv", "success", 100, 0, 1.0, "2025-12-08 10:00:00", "2025-12-08 10:00:01"),
        ("b", "csv", "success", 150, 0, 2.0, "2025-12-08 11:00:00", "2025-12-08 11:00:02"),
        ("c", "csv", "success", 150, 0, 0.10, "2025-12-08 12:00:00", "2025-12-08 12:00:01"),
        ("d", "csv", "failed", 0, 0, None, "2025-12-08 13:00:00", "2025-12-08 13:00:01"),
    ])
    out = {r.run_id: r for r in runs.consecutive_run_anomalies(ledger).collect()}
    assert out["b"].anomalies == [] and out["c"].anomalies == []
    assert out["d"].anomalies == ["Large record count change: -150 (+100.0%)",
                                  "Run status degraded from success to failure"]
    assert out["d"].duration_change is None and out["b"].previous_run_id == "a"


def test_failure_exactly_24h_counts(spark):
    ledger = _ledger(spark, [
        ("a", "csv", "failed", 0, 0, 1.0, "2026-11-29 00:00:00", "2026-11-29 00:00:01"),
        ("b", "csv", "failed", 0, 0, 1.0, "2026-11-28 23:59:59", "2026-11-29 00:00:01"),
    ])
    out = metrics.etl_failures_24h(ledger, datetime(2026, 11, 30)).collect()
    assert [(r.source, r.value) for r in out] == [("csv", 1)]


def test_failures_are_grouped_by_their_final_error(spark):
    # Error messages made up for the test.
    trace = "Traceback:\n  line 12\r\n\tTimeout after 30 s on port 8080 \n \n"
    rows = [("csv", "failed", trace, "2026-11-01T00:00:00"), ("csv", "failed", "Timeout after 5 s on port 99", "2026-11-29T12:00:00"),
            ("feed", "failed", "Timeout after 5 s on port 99", "2026-11-29T00:00:00"), ("csv", "failed", None, "2026-11-28T23:59:59"),
            ("csv", "failed", " \n", "2026-11-02T00:00:00"), ("csv", "failed", "timeout", "2026-11-30T00:00:00"),
            ("csv", "success", "timeout", "2026-11-03T00:00:00"), ("csv", "started", None, "2026-11-03T00:00:00")]
    ledger = spark.createDataFrame([(*r[:3], ts(r[3])) for r in rows], "source string, status string, error_message string, started_at timestamp")
    got = {(r.source, r.pattern): (r.failures, r.is_new) for r in runs.failure_patterns(ledger, ts("2026-11-30T00:00:00")).collect()}
    assert got == {("csv", "Timeout after # s on port #"): (2, False), ("feed", "Timeout after # s on port #"): (1, True),
                   ("csv", ""): (2, False), ("csv", "timeout"): (1, True)}

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tidemark.operators import drift


def _reports(spark, recs, expected):
    df = spark.createDataFrame([(1, i, json.dumps(r)) for i, r in enumerate(recs)],
                               "batch_id bigint, ordinal bigint, raw string")
    return {r.ordinal: r for r in drift.drift_reports(df, ["batch_id", "ordinal"], expected).collect()}


@pytest.mark.parametrize("expected, actual, drifted, confidence", [
    (["id", "name", "price", "volume"], ["id", "name", "price", "volume"], False, 1.0),
    (["id", "name", "price", "volume", "market_cap"], ["id", "name"], True, 0.4),
    (["id", "name", "price"], ["id", "name", "price", "unexpected_field1", "unexpected_field2"], True, 1.0),
    (["current_price", "market_cap"], ["currentPrice", "market_cap"], True, 1.0),
    (["a", "b", "c", "d", "e"], ["a", "b", "c"], False, 0.6),
])
def test_drift_cases(spark, expected, actual, drifted, confidence):
    out = _reports(spark, [{k: 1 for k in actual}], expected)[0]
    assert out.drift_detected == drifted
    assert out.confidence == pytest.approx(confidence)


def test_rename_warning_and_log(spark):
    rec = {"id": "a", "symbol": "s", "name": "n", "currentPrice": 1, "market_cap": 1, "total_volume": 1,
           "price_change_percentage_24h": 1, "last_updated": "x"}
    df = spark.createDataFrame([(1, 0, json.dumps(rec)), (1, 1, json.dumps({"id": "b"}))],
                               "batch_id bigint, ordinal bigint, raw string")
    reports = drift.drift_reports(df, ["batch_id", "ordinal"])
    first = reports.filter("ordinal = 0").first()
    assert first.warnings == ["Possible field rename: 'current_price' → 'currentPrice' (confidence: 96.0%)"]
    second = reports.filter("ordinal = 1").first()
    assert second.warnings == ["High missing field ratio: 87.5% (7/8 fields missing)"]
    log = drift.drift_log(reports, datetime(2026, 11, 30)).first()
    assert log.fuzzy_matches["current_price"]["matched_to"] == "currentPrice"
    assert str(log.confidence_score) == "1.000"


def test_exact_thresholds_are_no_drift(spark):
    expected = [f"f{i}" for i in range(10)]
    half_missing = {f"f{i}": 1 for i in range(5)}
    three_tenths_extra = {**{k: 1 for k in expected}, "x1": 1, "x2": 1, "x3": 1}
    out = _reports(spark, [half_missing, three_tenths_extra], expected)
    assert not out[0].drift_detected and not out[1].drift_detected


def test_batch_summary_uses_first_records(spark):
    recs = [{"id": 1, "name": 1, "price": 1}, {"id": 1, "name": 1}, {"id": 1, "extra1": 1, "extra2": 1}]
    df = spark.createDataFrame([(7, i, json.dumps(r)) for i, r in enumerate(recs)],
                               "batch_id bigint, ordinal bigint, raw string")
    reports = drift.drift_reports(df, ["batch_id", "ordinal"], ["id", "name", "price"])
    batches = spark.createDataFrame([(7,), (8,)], "batch_id bigint")
    out = {r.batch_id: r for r in drift.drift_batch_summary(reports, batches).collect()}
    assert (out[7].sample_count, out[7].drift_count) == (3, 1)
    assert out[7].avg_confidence == pytest.approx((1.0 + 0.667 + 0.333) / 3)
    assert out[8].sample_count == 0 and out[8].avg_confidence is None and not out[8].drift_detected
    assert drift.drift_log(reports, datetime(2026, 11, 30)).count() == 0


def test_low_confidence_positions_match_brute_force(spark):
    rows = [(i, "coingecko", None, "coingecko_schema", f"0.{i % 10}00", f"2026-11-{1 + i % 20:02d} 0{i % 7}:00:00")
            for i in range(60)]
    logs = (spark.createDataFrame(rows, "log_id bigint, source string, run_id string, schema_name string, "
                                        "c string, d string")
            .select("log_id", "source", "run_id", "schema_name", F.col("c").cast("decimal(5,3)").alias("confidence_score"),
                    F.to_timestamp("d").alias("detected_at")))
    logs = logs.unionByName(logs.limit(5))                      # repeated deliveries count once
    got = [(r.position, r.log_id) for r in drift.low_confidence_drift(logs).orderBy("position").collect()]
    expected = sorted({(r.detected_at, r.log_id) for r in logs.collect() if r.confidence_score < Decimal("0.8")},
                      key=lambda t: (-t[0].timestamp(), t[1]))
    assert got == [(i + 1, lid) for i, (_, lid) in enumerate(expected)]

"""Report jobs against their reference SQL (DuckDB) on the sf0.01 tables and on the odd-rows copy."""

import os
from decimal import Decimal

import duckdb
import pytest

from tidemark.operators import drift, listings, metrics, runs
from tidemark.plans import reports

ORACLES = {
    "run_ledger": runs.RUN_LEDGER_SQL,
    "run_summary": runs.RUN_SUMMARY_SQL,
    "recent_runs": runs.RECENT_RUNS_SQL,
    "list_runs": runs.LIST_FAILED_MARKET_RUNS_SQL,
    "etl_runs_total": metrics.ETL_RUNS_TOTAL_SQL,
    "etl_records_processed_total": metrics.ETL_RECORDS_PROCESSED_TOTAL_SQL,
    "etl_duration_seconds_avg": metrics.ETL_DURATION_SECONDS_AVG_SQL,
    "etl_last_run_timestamp": metrics.ETL_LAST_RUN_TIMESTAMP_SQL,
    "etl_failures_24h": metrics.ETL_FAILURES_24H_SQL,
    "schema_drift_events_total": metrics.SCHEMA_DRIFT_EVENTS_TOTAL_SQL,
    "schema_drift_confidence_avg": metrics.SCHEMA_DRIFT_CONFIDENCE_AVG_SQL,
    "schema_drift_events_24h": metrics.SCHEMA_DRIFT_EVENTS_24H_SQL,
    "low_confidence_drift": drift.LOW_CONFIDENCE_DRIFT_SQL,
    "drift_trend_daily": drift.DRIFT_TREND_DAILY_SQL,
    "failure_patterns": runs.FAILURE_PATTERNS_SQL,
    "stale_periods": runs.STALE_PERIODS_SQL,
    "source_health": listings.SOURCE_HEALTH_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_dir, name):
    for root in _folders(data_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for table in ("run_events", "drift_logs", "etl_checkpoints"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
        expected = con.execute(ORACLES[name]).fetchall()
        df = getattr(reports, name)(spark, root)
        got = df.collect()
        assert _rows(got) == _rows(expected), f"{name} at {root}"

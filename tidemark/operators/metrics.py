"""Monitoring metrics over runs, coins and drift logs, and their exposition-format export."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.runs import RUN_LEDGER_SQL


def _since(as_of: datetime, hours: int = 24):
    return F.lit(as_of - timedelta(hours=hours)).cast("timestamp")


def etl_runs_total(runs: DataFrame) -> DataFrame:
    return runs.groupBy("source", "status").agg(F.count(F.lit(1)).alias("value"))


def etl_records_processed_total(runs: DataFrame) -> DataFrame:
    return (runs.filter(F.col("status") == "success").groupBy("source")
            .agg(F.sum(F.coalesce("records_processed", F.lit(0))).cast("bigint").alias("value")))


def etl_duration_seconds_avg(runs: DataFrame) -> DataFrame:
    return (runs.filter((F.col("status") == "success") & F.col("duration_seconds").isNotNull())
            .groupBy("source").agg(F.bround(F.avg(F.col("duration_seconds").cast("double")), 2).alias("value")))


def etl_last_run_timestamp(runs: DataFrame) -> DataFrame:
    return runs.groupBy("source").agg(F.unix_seconds(F.max("started_at")).alias("value"))


def etl_failures_24h(runs: DataFrame, as_of: datetime) -> DataFrame:
    return (runs.filter((F.col("status") == "failed") & (F.col("started_at") >= _since(as_of)))
            .groupBy("source").agg(F.count(F.lit(1)).alias("value")))


def crypto_coins_total(coins: DataFrame) -> DataFrame:
    return coins.groupBy("source").agg(F.count(F.lit(1)).alias("value"))


def crypto_total_market_cap(coins: DataFrame) -> DataFrame:
    total = F.coalesce(F.sum("market_cap"), F.lit(0))
    return coins.groupBy("source").agg(F.bround(total, 0).cast("decimal(38,0)").alias("value"))


def distinct_logs(logs: DataFrame) -> DataFrame:
    """Drift logs with repeated deliveries (same ``log_id``) counted once."""
    return logs.dropDuplicates(["log_id"])


def schema_drift_events_total(logs: DataFrame) -> DataFrame:
    return distinct_logs(logs).groupBy("source").agg(F.count(F.lit(1)).alias("value"))


def schema_drift_confidence_avg(logs: DataFrame) -> DataFrame:
    mean = F.coalesce(F.avg(F.col("confidence_score").cast("double")), F.lit(0.0))
    return distinct_logs(logs).groupBy("source").agg(F.bround(mean, 3).alias("value"))


def schema_drift_events_24h(logs: DataFrame, as_of: datetime) -> DataFrame:
    return (distinct_logs(logs).filter(F.col("detected_at") >= _since(as_of))
            .groupBy("source").agg(F.count(F.lit(1)).alias("value")))


# Decimal places of each metric's value in its text line (integers have none).
METRIC_DECIMALS = {
    "etl_runs_total": 0,
    "etl_records_processed_total": 0,
    "etl_duration_seconds_avg": 2,
    "etl_last_run_timestamp": 0,
    "etl_failures_24h": 0,
    "crypto_coins_total": 0,
    "crypto_total_market_cap": 0,
    "schema_drift_events_total": 0,
    "schema_drift_confidence_avg": 3,
    "schema_drift_events_24h": 0,
}

# HELP and TYPE text for the families that carry it in the exposition output.
METRIC_HELP = {
    "etl_runs_total": ("Total number of ETL runs by source and status", "counter"),
    "crypto_coins_total": ("Total number of cryptocurrency records by source", "gauge"),
    "schema_drift_events_total": ("Total schema drift events detected", "counter"),
}


def _families(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """One row per metric and row of ``df``, from columns named like the metrics; a NULL value gives no row."""
    def sample(metric: str, value: Column) -> Column:
        places = METRIC_DECIMALS[metric]
        text = value.cast("decimal(38,0)").cast("string") if places == 0 else F.format_string(f"%.{places}f", value.cast("double"))
        return F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"), text.alias("text"))

    samples = F.explode(F.array(*[sample(metric, value) for metric, value in values.items()]))
    return df.select("source", "status", samples.alias("s")).filter("s.value is not null").select("source", "status", "s.*")


def metrics_export(runs: DataFrame, coins: DataFrame, logs: DataFrame, as_of: datetime) -> DataFrame:
    """Every metric as a row ``(metric, source, status, value, line)``.

    ``line`` is the exposition text ``metric{source="S"} V`` (with ``status`` for
    run counts), V carrying the metric's decimal places.  Runs, coins and logs are
    each summed up once, for all of their metrics together.
    """
    success, no_status = F.col("status") == "success", F.lit(None).cast("string").alias("status")
    duration, recent = F.col("duration_seconds").cast("double"), F.col("started_at") >= _since(as_of)
    by_status = runs.groupBy("source", "status").agg(
        F.count(F.lit(1)).alias("runs"), F.sum(F.coalesce("records_processed", F.lit(0))).alias("records"), F.sum(duration).alias("seconds"),
        F.count(duration).alias("timed"), F.max("started_at").alias("last"), F.count_if(recent).alias("recent"))
    by_source = by_status.groupBy("source").agg(
        F.sum(F.when(success, F.col("records"))).alias("records"),
        F.max(F.when(success & (F.col("timed") > 0), F.col("seconds") / F.col("timed"))).alias("mean"),
        F.max("last").alias("last"), F.max(F.when((F.col("status") == "failed") & (F.col("recent") > 0), F.col("recent"))).alias("failures"))
    per_coin_source = coins.groupBy("source").agg(F.count(F.lit(1)).alias("coins"), F.coalesce(F.sum("market_cap"), F.lit(0)).alias("cap"))
    per_log_source = distinct_logs(logs).groupBy("source").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.avg(F.col("confidence_score").cast("double")), F.lit(0.0)).alias("confidence"),
        F.count_if(F.col("detected_at") >= _since(as_of)).alias("recent"))
    out = _families(by_status, {"etl_runs_total": F.col("runs")}).unionByName(_families(by_source.withColumn("status", no_status), {
        "etl_records_processed_total": F.col("records"), "etl_duration_seconds_avg": F.bround("mean", 2),
        "etl_last_run_timestamp": F.unix_seconds("last"), "etl_failures_24h": F.col("failures")}))
    out = out.unionByName(_families(per_coin_source.withColumn("status", no_status), {
        "crypto_coins_total": F.col("coins"), "crypto_total_market_cap": F.bround("cap", 0)}))
    out = out.unionByName(_families(per_log_source.withColumn("status", no_status), {
        "schema_drift_events_total": F.col("events"), "schema_drift_confidence_avg": F.bround("confidence", 3),
        "schema_drift_events_24h": F.nullif(F.col("recent"), F.lit(0))}))
    labels = F.when(F.col("status").isNull(), F.format_string('source="%s"', F.col("source"))).otherwise(
        F.format_string('source="%s",status="%s"', F.col("source"), F.col("status")))
    return out.select("metric", "source", "status", "value",
                      F.concat(F.col("metric"), F.lit("{"), labels, F.lit("} "), F.col("text")).alias("line"))


def exposition_text(metrics: DataFrame) -> DataFrame:
    """The exposition document lines in order: HELP and TYPE lines before their family's samples."""
    order = {m: i for i, m in enumerate(METRIC_DECIMALS)}
    rank = F.create_map(*[x for m, i in order.items() for x in (F.lit(m), F.lit(i))])
    header_rows = [(m, 0, f"# HELP {m} {h}") for m, (h, _) in METRIC_HELP.items()] + \
                  [(m, 1, f"# TYPE {m} {t}") for m, (_, t) in METRIC_HELP.items()]
    spark = metrics.sparkSession
    headers = spark.createDataFrame(header_rows, "metric string, kind int, line string")
    samples = metrics.select("metric", F.lit(2).alias("kind"), "line")
    return (headers.unionByName(samples).withColumn("family", rank[F.col("metric")])
            .orderBy("family", "kind", "line").select("line"))


# Reference SQL (DuckDB dialect) for the metric families, used by the tests.

_AS_OF_SQL = "TIMESTAMPTZ '2026-11-30 00:00:00+00'"
_LOGS_SQL = "(SELECT DISTINCT * FROM drift_logs)"

ETL_RUNS_TOTAL_SQL = f"WITH runs AS ({RUN_LEDGER_SQL}) SELECT source, status, count(*) AS value FROM runs GROUP BY ALL"
ETL_RECORDS_PROCESSED_TOTAL_SQL = (f"WITH runs AS ({RUN_LEDGER_SQL}) SELECT source, "
                                   "CAST(sum(COALESCE(records_processed, 0)) AS BIGINT) AS value FROM runs "
                                   "WHERE status = 'success' GROUP BY source")
ETL_DURATION_SECONDS_AVG_SQL = (f"WITH runs AS ({RUN_LEDGER_SQL}) SELECT source, "
                                "round_even(avg(CAST(duration_seconds AS DOUBLE)), 2) AS value FROM runs "
                                "WHERE status = 'success' AND duration_seconds IS NOT NULL GROUP BY source")
ETL_LAST_RUN_TIMESTAMP_SQL = (f"WITH runs AS ({RUN_LEDGER_SQL}) SELECT source, "
                              "CAST(floor(epoch(max(started_at))) AS BIGINT) AS value FROM runs GROUP BY source")
ETL_FAILURES_24H_SQL = (f"WITH runs AS ({RUN_LEDGER_SQL}) SELECT source, count(*) AS value FROM runs "
                        f"WHERE status = 'failed' AND started_at >= {_AS_OF_SQL} - INTERVAL 24 HOUR GROUP BY source")
SCHEMA_DRIFT_EVENTS_TOTAL_SQL = f"SELECT source, count(*) AS value FROM {_LOGS_SQL} GROUP BY source"
SCHEMA_DRIFT_CONFIDENCE_AVG_SQL = (f"SELECT source, round_even(COALESCE(avg(CAST(confidence_score AS DOUBLE)), 0), 3) "
                                   f"AS value FROM {_LOGS_SQL} GROUP BY source")
SCHEMA_DRIFT_EVENTS_24H_SQL = (f"SELECT source, count(*) AS value FROM {_LOGS_SQL} "
                               f"WHERE detected_at >= {_AS_OF_SQL} - INTERVAL 24 HOUR GROUP BY source")

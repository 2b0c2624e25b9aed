"""The run ledger and the reports built on it: summaries, listings and run-to-run comparisons."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.sequence import with_neighbour
from tidemark.functions.text import strip

LEDGER_COLUMNS = ("run_id", "source", "status", "records_processed", "records_failed", "duration_seconds",
                  "error_message", "started_at", "completed_at")
FINISHED = ("success", "failed")
LOAD_INTERVAL_MINUTES = 60


def run_ledger(run_events: DataFrame) -> DataFrame:
    """Fold the start and finish events of each run into one row.

    A run's state is its finish event ('success' or 'failed') with the latest
    ``recorded_at`` (ties: greatest ``event_id``), else its latest 'started'
    event, so an unfinished run stays 'started'.  ``started_at`` comes from the
    'started' event when there is one.  Repeated deliveries of an event change
    nothing, as one event is picked per run.  One grouped aggregate: partial
    aggregation keeps one candidate per run in each map task.
    """
    is_finish = F.col("status").isin(*FINISHED)
    rank = F.struct(is_finish.alias("f"), F.col("recorded_at"), F.col("event_id"))
    start_rank = F.when(F.col("status") == "started", F.struct("recorded_at", "event_id"))
    row = F.struct(*[F.col(c) for c in LEDGER_COLUMNS if c != "run_id"])
    folded = (run_events.groupBy("run_id")
              .agg(F.max_by(row, rank).alias("r"),
                   F.max_by(F.col("started_at"), start_rank).alias("start_started_at")))
    return folded.select(
        "run_id", *[F.col("r")[c].alias(c) for c in LEDGER_COLUMNS if c not in ("run_id", "started_at")],
        F.coalesce("start_started_at", F.col("r.started_at")).alias("started_at"),
    ).select(*LEDGER_COLUMNS)


def run_summary(runs: DataFrame) -> DataFrame:
    """Per source: run counts, records of successful runs, last success and failure, mean duration.

    ``failed_runs`` is total minus successful, so unfinished runs count as failed.
    The mean covers non-NULL durations of successful runs; a mean of 0 is NULL.
    """
    ok = F.col("status") == "success"
    mean = F.avg(F.when(ok, F.col("duration_seconds")).cast("double"))
    return (runs.groupBy("source")
            .agg(F.count(F.lit(1)).alias("total_runs"),
                 F.count_if(ok).alias("successful_runs"),
                 F.sum(F.when(ok, F.coalesce("records_processed", F.lit(0)))).alias("_records"),
                 F.max(F.when(ok, F.col("completed_at"))).alias("last_successful_run"),
                 F.max(F.when(F.col("status") == "failed", F.col("completed_at"))).alias("last_failed_run"),
                 mean.alias("_mean"))
            .select("source", "total_runs", "successful_runs",
                    (F.col("total_runs") - F.col("successful_runs")).alias("failed_runs"),
                    F.coalesce("_records", F.lit(0)).cast("bigint").alias("total_records_processed"),
                    "last_successful_run", "last_failed_run",
                    F.when(F.col("_mean") != 0, F.col("_mean")).alias("average_duration_seconds")))


def _newest_first() -> list[Column]:
    return [F.col("started_at").desc(), F.col("run_id").asc()]


def list_runs(runs: DataFrame, source: str | None = None, status: str | None = None,
              page: int = 1, limit: int = 10) -> DataFrame:
    """One page of the filtered run history, newest first, with the filtered total on each row.

    Empty or absent filters do not filter.  The page is a top-k (``offset`` +
    ``limit``), so no task sorts the whole history.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be at least 1")
    matching = runs
    if source:
        matching = matching.filter(F.col("source") == source)
    if status:
        matching = matching.filter(F.col("status") == status)
    total = matching.agg(F.count(F.lit(1))).scalar()
    start = (page - 1) * limit
    top = (matching.orderBy(*_newest_first()).limit(start + limit)
           .withColumn("position", F.row_number().over(Window.orderBy(*_newest_first())).cast("int"))
           .filter(F.col("position") > start))
    return top.withColumn("total_count", total).select(
        "position", "run_id", "source", "status", "records_processed", "records_failed", "duration_seconds",
        "started_at", "completed_at", "total_count")


def recent_runs(runs: DataFrame, limit: int = 10, source: str | None = None) -> DataFrame:
    """The newest runs by ``started_at`` (ties by run id); a source filter applies before the limit."""
    if source:
        runs = runs.filter(F.col("source") == source)
    top = runs.orderBy(*_newest_first()).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*_newest_first())).cast("int").alias("position"),
                      "run_id", "source", "status", "records_processed", "duration_seconds", "started_at",
                      "completed_at")


def _pct(value: Column) -> Column:
    """A percentage with one decimal, ties to even, as text."""
    return F.format_string("%.1f", F.bround(value, 1))


def _comparison(older: str, newer: str) -> list[Column]:
    """Changes from the ``older`` run's columns to the ``newer`` run's columns."""
    o_rec = F.coalesce(F.col(f"{older}.records_processed"), F.lit(0))
    n_rec = F.coalesce(F.col(f"{newer}.records_processed"), F.lit(0))
    o_dur = F.col(f"{older}.duration_seconds").cast("double")
    n_dur = F.col(f"{newer}.duration_seconds").cast("double")
    both = (o_dur != 0) & (n_dur != 0)
    change = F.when(both, F.col(f"{newer}.duration_seconds") - F.col(f"{older}.duration_seconds")).cast("double")
    return [
        (n_rec - o_rec).cast("bigint").alias("records_change"),
        change.alias("duration_change"),
        F.when(both, change / o_dur * 100).alias("duration_change_pct"),
        (F.col(f"{older}.status") != F.col(f"{newer}.status")).alias("status_changed"),
    ]


def _anomalies(older: str, newer: str) -> Column:
    """The five run-to-run rules, in order; [] when none holds."""
    o_rec = F.coalesce(F.col(f"{older}.records_processed"), F.lit(0))
    n_rec = F.coalesce(F.col(f"{newer}.records_processed"), F.lit(0))
    change = n_rec - o_rec
    ratio = F.abs(change) / o_rec
    n_dur = F.col(f"{newer}.duration_seconds").cast("double")
    sign = F.when(change >= 0, F.lit("+")).otherwise(F.lit(""))
    rules = [
        F.when((o_rec > 0) & (ratio > 0.5),
               F.format_string("Large record count change: %s%d (+%s%%)", sign, change, _pct(ratio * 100))),
        F.when(F.col("duration_change_pct") > 100,
               F.format_string("Duration doubled: +%s%% slower", _pct(F.col("duration_change_pct")))),
        F.when((n_dur != 0) & (n_dur < 0.1), F.lit("Suspiciously fast run (<0.1s)")),
        F.when((F.col(f"{older}.status") == "success") & (F.col(f"{newer}.status") == "failed"),
               F.lit("Run status degraded from success to failure")),
        F.when((F.col(f"{newer}.status") == "success") & (n_rec == 0),
               F.lit("Success status but 0 records processed")),
    ]
    return F.array_compact(F.array(*rules))


def compare_runs(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare pairs of runs (``run_a``, ``run_b``): changes from the older run to the newer one.

    Unknown ids give ``error`` 'not_found', identical ids 'same_run', runs of
    different sources 'different_sources'; the other outputs are then NULL.
    """
    r = runs.select(F.col("run_id"), F.struct(*runs.columns).alias("r"))
    joined = (pairs.join(r.withColumnRenamed("run_id", "run_a").withColumnRenamed("r", "a"), "run_a", "left")
              .join(r.withColumnRenamed("run_id", "run_b").withColumnRenamed("r", "b"), "run_b", "left"))
    a_first = F.struct(F.col("a.started_at"), F.col("a.run_id")) <= F.struct(F.col("b.started_at"), F.col("b.run_id"))
    ordered = (joined.withColumn("older", F.when(a_first, F.col("a")).otherwise(F.col("b")))
               .withColumn("newer", F.when(a_first, F.col("b")).otherwise(F.col("a")))
               .withColumn("error", F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit("not_found"))
                           .when(F.col("run_a") == F.col("run_b"), F.lit("same_run"))
                           .when(F.col("a.source") != F.col("b.source"), F.lit("different_sources"))))
    ok = F.col("error").isNull()
    cols = _comparison("older", "newer")
    out = ordered.select("run_a", "run_b",
                         F.when(ok, F.col("older.run_id")).alias("older_run_id"),
                         F.when(ok, F.col("newer.run_id")).alias("newer_run_id"),
                         "error", "older", "newer",
                         *cols)
    for name in ("records_change", "duration_change", "duration_change_pct", "status_changed"):
        out = out.withColumn(name, F.when(ok, F.col(name)))
    return out


def next_id_pairs(runs: DataFrame, prefix_length: int = 3) -> DataFrame:
    """Each run paired with the run of the next greater run id.

    Ids are bucketed by their first characters, so the neighbour search runs
    in parallel over the buckets instead of in one ordered task.
    """
    ids = runs.select("run_id").distinct()
    paired = with_neighbour(ids, [], F.substring("run_id", 1, prefix_length), ["run_id"], F.col("run_id"),
                            "run_b", direction="next")
    return paired.filter(F.col("run_b").isNotNull()).withColumnRenamed("run_id", "run_a")


def run_anomalies(compared: DataFrame) -> DataFrame:
    """Anomaly messages for each valid compared pair."""
    return (compared.filter(F.col("error").isNull())
            .select("run_a", "run_b", _anomalies("older", "newer").alias("anomalies")))


def consecutive_run_anomalies(runs: DataFrame) -> DataFrame:
    """Every run compared with the previous run of its source (by ``started_at``, then run id)."""
    # Runs are bucketed by source and start day: no task holds a whole source.
    rows = runs.select("source", "started_at", "run_id", F.struct(*runs.columns).alias("newer"))
    pairs = (with_neighbour(rows, ["source"], F.date_trunc("day", "started_at"), ["started_at", "run_id"],
                            F.col("newer"), "older")
             .filter(F.col("older").isNotNull()))
    cols = _comparison("older", "newer")
    with_changes = pairs.select("source", F.col("newer.run_id").alias("run_id"),
                                F.col("older.run_id").alias("previous_run_id"), "older", "newer", *cols)
    return with_changes.select("source", "run_id", "previous_run_id", "records_change", "duration_change",
                               "duration_change_pct", "status_changed",
                               _anomalies("older", "newer").alias("anomalies"))


# Reference SQL (DuckDB dialect, tables as views under their landed names) used
# by the tests to check the DataFrame jobs on real data.
RUN_LEDGER_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_events),
fin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC, event_id DESC) AS rn
                       FROM e WHERE status IN ('success', 'failed')) WHERE rn = 1),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY recorded_at DESC, event_id DESC) AS rn
                      FROM e WHERE status = 'started') WHERE rn = 1),
ids AS (SELECT DISTINCT run_id FROM e)
SELECT ids.run_id,
       CASE WHEN fin.run_id IS NULL THEN st.source ELSE fin.source END AS source,
       CASE WHEN fin.run_id IS NULL THEN st.status ELSE fin.status END AS status,
       CASE WHEN fin.run_id IS NULL THEN st.records_processed ELSE fin.records_processed END AS records_processed,
       CASE WHEN fin.run_id IS NULL THEN st.records_failed ELSE fin.records_failed END AS records_failed,
       CASE WHEN fin.run_id IS NULL THEN st.duration_seconds ELSE fin.duration_seconds END AS duration_seconds,
       CASE WHEN fin.run_id IS NULL THEN st.error_message ELSE fin.error_message END AS error_message,
       COALESCE(st.started_at, fin.started_at) AS started_at,
       CASE WHEN fin.run_id IS NULL THEN st.completed_at ELSE fin.completed_at END AS completed_at
FROM ids LEFT JOIN fin ON fin.run_id = ids.run_id LEFT JOIN st ON st.run_id = ids.run_id
"""

RUN_SUMMARY_SQL = f"""
WITH runs AS ({RUN_LEDGER_SQL}),
agg AS (SELECT source, count(*) AS total_runs, count(*) FILTER (WHERE status = 'success') AS successful_runs,
               COALESCE(sum(COALESCE(records_processed, 0)) FILTER (WHERE status = 'success'), 0) AS recs,
               max(completed_at) FILTER (WHERE status = 'success') AS last_successful_run,
               max(completed_at) FILTER (WHERE status = 'failed') AS last_failed_run,
               avg(CAST(duration_seconds AS DOUBLE)) FILTER (WHERE status = 'success') AS mean_duration
        FROM runs GROUP BY source)
SELECT source, total_runs, successful_runs, total_runs - successful_runs AS failed_runs,
       CAST(recs AS BIGINT) AS total_records_processed, last_successful_run, last_failed_run,
       CASE WHEN mean_duration = 0 THEN NULL ELSE mean_duration END AS average_duration_seconds
FROM agg
"""

RECENT_RUNS_SQL = f"""
WITH runs AS ({RUN_LEDGER_SQL})
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id) AS INTEGER) AS position, run_id, source, status,
       records_processed, duration_seconds, started_at, completed_at
FROM runs ORDER BY started_at DESC, run_id LIMIT 10
"""

LIST_FAILED_MARKET_RUNS_SQL = f"""
WITH runs AS ({RUN_LEDGER_SQL}),
m AS (SELECT * FROM runs WHERE source = 'coingecko' AND status = 'failed')
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id) AS INTEGER) AS position, run_id, source, status,
         records_processed, records_failed, duration_seconds, started_at, completed_at,
         (SELECT count(*) FROM m) AS total_count
  FROM m) WHERE position <= 10
"""


def stale_periods(runs: DataFrame, as_of: datetime, interval_minutes: int = LOAD_INTERVAL_MINUTES) -> DataFrame:
    """Times in which a source had no successful run for longer than the load interval.

    The last period of a source is open if it still lasts at ``as_of``.
    ``failed_runs`` are those that ended within the period.
    """
    day = F.date_trunc("day", "completed_at")
    ended = runs.filter("completed_at is not null")
    good = ended.filter("status = 'success'").select("source", "completed_at").distinct()
    gaps = with_neighbour(good, ["source"], day, ["completed_at"], F.col("completed_at"), "_next", "next")
    end = F.coalesce("_next", F.lit(as_of).cast("timestamp"))
    seconds = (F.unix_micros(end) - F.unix_micros("completed_at")) / 1e6
    periods = gaps.select("source", F.col("completed_at").alias("stale_from"), end.alias("stale_to"),
                          F.col("_next").isNull().alias("is_open"), seconds.alias("staleness_seconds")
                          ).filter(F.col("staleness_seconds") > 60 * interval_minutes)
    # A failed run belongs to the period after the last success before it.
    bad = ended.filter("status = 'failed'").groupBy("source", "completed_at").agg(F.count(F.lit(1)).alias("_failed"))
    both = good.withColumn("_failed", F.lit(0).cast("bigint")).unionByName(bad)
    success = F.when(F.col("_failed") == 0, F.col("completed_at"))
    placed = with_neighbour(both, ["source"], day, ["completed_at", "_failed"], success, "stale_from", ignore_nulls=True)
    failed = (placed.filter("_failed > 0 and completed_at > stale_from")
              .withColumn("_early", F.col("completed_at") < F.lit(as_of).cast("timestamp"))
              .groupBy("source", "stale_from").agg(F.sum("_failed").alias("_all"),
                                                   F.sum(F.when(F.col("_early"), F.col("_failed"))).alias("_by_now")))
    counted = F.when(F.col("is_open"), F.col("_by_now")).otherwise(F.col("_all"))
    return periods.join(failed, ["source", "stale_from"], "left").select(
        *periods.columns, F.coalesce(counted, F.lit(0)).cast("bigint").alias("failed_runs"))


# Reference SQL (DuckDB dialect) for the stale periods at the end of November 2026, used by the tests.
STALE_PERIODS_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL}),
good AS (SELECT DISTINCT source, completed_at FROM ledger WHERE status = 'success' AND completed_at IS NOT NULL),
gaps AS (SELECT source, completed_at AS stale_from,
                lead(completed_at) OVER (PARTITION BY source ORDER BY completed_at) AS next FROM good),
periods AS (SELECT source, stale_from, coalesce(next, TIMESTAMPTZ '2026-11-30 00:00:00+00') AS stale_to,
                   next IS NULL AS is_open FROM gaps)
SELECT source, stale_from, stale_to, is_open, (epoch_us(stale_to) - epoch_us(stale_from)) / 1e6 AS staleness_seconds,
       (SELECT count(*) FROM ledger r WHERE r.source = p.source AND r.status = 'failed'
        AND r.completed_at > p.stale_from AND r.completed_at < p.stale_to) AS failed_runs
FROM periods p WHERE epoch_us(stale_to) - epoch_us(stale_from) > 3600000000
"""


def failure_patterns(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Failed runs by the kind of error behind them, and whether it first came up in the last 24 hours.

    The kind is the last line of the message that isn't blank, its numbers put as
    '#': a long trace counts under its final error, and ids, ports or times don't
    tell errors apart.  Runs without a message have the pattern ''.
    """
    lines = F.translate(strip(F.coalesce("error_message", F.lit(""))), "\r", "\n")
    pattern = F.regexp_replace(strip(F.substring_index(lines, "\n", -1)), "[0-9]+", "#")
    return (runs.filter("status = 'failed'").groupBy("source", pattern.alias("pattern"))
            .agg(F.count(F.lit(1)).alias("failures"), F.min("started_at").alias("first_failure"), F.max("started_at").alias("last_failure"))
            .withColumn("is_new", F.col("first_failure") >= F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 24 HOURS")))


FAILURE_PATTERNS_SQL = f"""
WITH ledger AS ({RUN_LEDGER_SQL}),
failed AS (SELECT source, started_at, regexp_replace(coalesce(error_message, ''), '^\\s+|\\s+$', '', 'g') AS message
           FROM ledger WHERE status = 'failed')
SELECT source, regexp_replace(trim(string_split(message, chr(10))[-1]), '[0-9]+', '#', 'g') AS pattern, count(*) AS failures,
       min(started_at) AS first_failure, max(started_at) AS last_failure,
       min(started_at) >= TIMESTAMPTZ '2026-11-29 00:00:00+00' AS is_new
FROM failed GROUP BY ALL
"""

"""Every monitoring metric as it stood at each midnight, from what had landed by then.

Nothing is computed once per midnight.  Runs and coins are followed from one change
to the next, each change adds to or takes from the totals of its day, and running
sums over these few daily rows give the metrics.  Input that lands later only adds
changes at later midnights.

Days stand for midnights throughout: what lands on a day, midnight included, is
first seen at the midnight that ends it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.runs import FINISHED
from tidemark.operators.upsert import KEY


def first_midnight(time: Column) -> Column:
    return F.date_add(F.to_date(time), 1)


def _within(day: Column, first: date) -> Column:
    """What was there before the first midnight counts from it on."""
    return F.greatest(day, F.lit(first))


def _on_every_day(daily: DataFrame, by: list[str], last: date) -> DataFrame:
    """Repeat each day's row for the days after it that have none."""
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy(*by).orderBy("day")), 1), F.lit(last))
    return daily.withColumn("_until", until).withColumn("day", F.explode(F.sequence("day", "_until"))).drop("_until")


def run_days(run_events: DataFrame, first: date, last: date) -> DataFrame:
    """Totals of runs per source, status and midnight: ``runs``, ``records``, ``seconds``, ``timed``, ``recent``, ``last_start``.

    A run counts with the status that its events recorded so far give it.
    """
    finish = F.col("status").isin(*FINISHED)
    event = F.struct(finish.alias("finish"), "recorded_at", "event_id", "source", "status", "records_processed", "duration_seconds", "started_at")
    start = F.when(F.col("status") == "started", F.struct("recorded_at", "event_id", "started_at"))
    seen = run_events.groupBy("run_id", _within(first_midnight(F.col("recorded_at")), first).alias("day")).agg(
        F.max(event).alias("event"), F.max(start).alias("start")).filter(F.col("day") <= F.lit(last))
    of_run = Window.partitionBy("run_id").orderBy("day")
    states = seen.select("run_id", "day", F.max("event").over(of_run).alias("e"), F.max("start").over(of_run).alias("s")).select(
        "run_id", "day", "e.source", "e.status", F.coalesce("e.records_processed", F.lit(0)).alias("records"), "e.duration_seconds",
        F.coalesce("s.started_at", "e.started_at").alias("started_at"))
    after = of_run.rowsBetween(1, Window.unboundedFollowing)
    states = states.withColumns({
        "until": F.lead("day").over(of_run),
        # A start time that the run gives up again counts only on the days between.
        "given_up": F.coalesce((F.min("started_at").over(after) < F.col("started_at")) | (F.min("source").over(after) != F.col("source"))
                               | (F.max("source").over(after) != F.col("source")), F.lit(False))})

    def change(day: Column, sign: int, failures: Column) -> Column:
        seconds = F.coalesce("duration_seconds", F.lit(0))
        return F.struct(day.alias("day"), F.lit(sign).alias("runs"), (F.col("records") * sign).alias("records"), (seconds * sign).alias("seconds"),
                        (F.col("duration_seconds").isNotNull().cast("int") * sign).alias("timed"), failures.cast("int").alias("recent"))

    # A failure is recent up to the last midnight within a day of its start.
    no_longer = F.date_add(F.to_date(F.col("started_at") + F.expr("interval 1 day")), 1)
    recent = ((F.col("status") == "failed") & (no_longer > F.col("day"))).cast("int")
    ends = F.least("until", F.when(recent == 1, no_longer))
    nothing = F.lit(0)
    expiry = F.struct(ends.alias("day"), nothing.alias("runs"), (F.col("records") * 0).alias("records"), (F.coalesce("duration_seconds", nothing) * 0).alias("seconds"),
                      nothing.alias("timed"), (-recent).alias("recent"))
    changes = states.select("source", "status", "day", "given_up", "until", "started_at", F.inline(F.array(
        change(F.col("day"), 1, recent), change(F.col("until"), -1, nothing), expiry)).alias("at", "runs", "records", "seconds", "timed", "recent"))
    lasting = F.when(~F.col("given_up") & (F.col("at") == F.col("day")), F.col("started_at"))
    daily = changes.filter(F.col("at") <= F.lit(last)).groupBy("source", "status", F.col("at").alias("day")).agg(
        *[F.sum(c).alias(c) for c in ("runs", "records", "seconds", "timed", "recent")], F.max(lasting).alias("last_start"))
    so_far = Window.partitionBy("source", "status").orderBy("day")
    totals = daily.select("source", "status", "day", *[F.sum(c).over(so_far).alias(c) for c in ("runs", "records", "seconds", "timed", "recent")],
                          F.max("last_start").over(so_far).alias("last_start"))
    passing = states.filter("given_up").select("source", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), "started_at").groupBy(
        "source", "day").agg(F.max("started_at").alias("passing"))
    return _on_every_day(totals, ["source", "status"], last).join(passing, ["source", "day"], "left").withColumn(
        "last_start", F.greatest("last_start", "passing")).drop("passing")


def coin_days(coin_rows: DataFrame, first: date, last: date) -> DataFrame:
    """``coins`` and their ``cap`` per source and midnight, each coin with the last row that had landed.

    ``coin_rows`` have an ``arrival``, ``seen_at`` and ``hidden_at``, from which on a
    row doesn't count any more (NULL: never).
    """
    rows = coin_rows.select(*KEY, F.struct("arrival", "market_cap").alias("row"), _within(first_midnight(F.col("seen_at")), first).alias("day"),
                            first_midnight(F.col("hidden_at")).alias("until")).filter((F.col("day") <= F.lit(last)) & F.coalesce(F.col("until") > F.col("day"), F.lit(True)))
    # The few rows that cease to count are spread over the midnights that saw them.
    passing = F.sequence("day", F.least(F.date_sub("until", 1), F.lit(last)))
    days = F.when(F.col("until").isNull(), F.array("day")).otherwise(passing)
    per_day = rows.select(*KEY, "row", "until", F.explode(days).alias("day")).groupBy(*KEY, "day").agg(
        F.max(F.when(F.col("until").isNull(), F.col("row"))).alias("kept"), F.max(F.when(F.col("until").isNotNull(), F.col("row"))).alias("passing"))
    of_coin = Window.partitionBy(*KEY).orderBy("day")
    states = per_day.withColumn("kept", F.max("kept").over(of_coin)).withColumns({
        "before": F.lag("kept").over(of_coin), "now": F.greatest("kept", "passing")})

    def difference(new: str, old: str, name: str) -> list[Column]:
        cap = lambda row: F.coalesce(F.col(f"{row}.market_cap"), F.lit(0))
        return [F.sum(F.col(new).isNotNull().cast("int") - F.col(old).isNotNull().cast("int")).alias(f"{name}_coins"),
                F.sum(cap(new) - cap(old)).alias(f"{name}_cap")]

    # Each midnight's change, and what the next one takes back of it.
    daily = states.groupBy("source", "day").agg(*difference("now", "before", "day"), *difference("kept", "now", "next"))
    changes = daily.select("source", F.inline(F.array(
        F.struct("day", F.col("day_coins").alias("coins"), F.col("day_cap").alias("cap")),
        F.struct(F.date_add("day", 1).alias("day"), F.col("next_coins").alias("coins"), F.col("next_cap").alias("cap")))))
    summed = changes.filter(F.col("day") <= F.lit(last)).groupBy("source", "day").agg(F.sum("coins").alias("coins"), F.sum("cap").alias("cap"))
    so_far = Window.partitionBy("source").orderBy("day")
    return _on_every_day(summed.select("source", "day", F.sum("coins").over(so_far).alias("coins"), F.sum("cap").over(so_far).alias("cap")), ["source"], last)


def drift_days(logs: DataFrame, first: date, last: date) -> DataFrame:
    """Logged drift events per source and midnight: ``events``, ``confidence`` (0 where none has a score) and ``recent``."""
    seen = first_midnight(F.col("detected_at"))
    daily = logs.dropDuplicates(["log_id"]).groupBy("source", _within(seen, first).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("confidence_score").alias("score"), F.count("confidence_score").alias("scored"),
        F.count_if(seen >= F.lit(first)).alias("recent")).filter(F.col("day") <= F.lit(last))
    so_far = Window.partitionBy("source").orderBy("day")
    score = F.sum("score").over(so_far).cast("double") / F.nullif(F.sum("scored").over(so_far), F.lit(0))
    totals = daily.select("source", "day", F.col("day").alias("_of"), F.sum("n").over(so_far).alias("events"), F.coalesce(score, F.lit(0.0)).alias("confidence"), "recent")
    return _on_every_day(totals, ["source"], last).withColumn("recent", F.when(F.col("day") == F.col("_of"), F.col("recent"))).drop("_of")


def _samples(days: DataFrame, values: dict[str, Column], status: Column | None = None) -> DataFrame:
    """One row per midnight, source and metric; a NULL value gives none."""
    sample = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in values.items()]))
    return days.select(F.col("day").cast("timestamp").alias("as_of"), "source", (F.lit(None) if status is None else status).cast("string").alias("status"),
                       sample.alias("s")).filter("s.value is not null").select("as_of", "s.metric", "source", "status", "s.value")


def metrics_history(runs: DataFrame, coins: DataFrame, drift: DataFrame) -> DataFrame:
    """The metrics of all midnights, unrounded, from the daily totals of runs, coins and drift events."""
    positive = lambda value, count: F.when(F.col(count) > 0, value)
    ok = runs.filter("status = 'success'")
    last = runs.filter("runs > 0 or last_start is not null").groupBy("source", "day").agg(F.max("last_start").alias("last_start"))
    parts = [
        _samples(runs, {"etl_runs_total": positive(F.col("runs"), "runs")}, F.col("status")),
        _samples(ok, {"etl_records_processed_total": positive(F.col("records"), "runs"),
                      "etl_duration_seconds_avg": positive(F.col("seconds").cast("double") / F.nullif("timed", F.lit(0)), "timed")}),
        _samples(last, {"etl_last_run_timestamp": F.unix_seconds("last_start")}),
        _samples(runs.filter("status = 'failed'"), {"etl_failures_24h": positive(F.col("recent"), "recent")}),
        _samples(coins, {"crypto_coins_total": positive(F.col("coins"), "coins"), "crypto_total_market_cap": positive(F.col("cap"), "coins")}),
        _samples(drift, {"schema_drift_events_total": F.col("events"), "schema_drift_confidence_avg": F.col("confidence"),
                         "schema_drift_events_24h": positive(F.col("recent"), "recent")})]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

"""Schema drift: expected-field contracts, key-set differences, rename candidates, scores and logs."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions.jsonvalues import top_level_keys
from tidemark.functions.sequence import with_position
from tidemark.functions.similarity import name_similarity
from tidemark.operators.assets import Write

EMPTY = "array<string>"
SHARES = 32


def _expected(fields) -> Column:
    return F.array(*[F.lit(f) for f in sorted(fields)])


def field_set_diff(records: DataFrame, keys: list[str], expected=S.MARKET_EXPECTED_FIELDS) -> DataFrame:
    """missing = E - A, extra = A - E (sorted), common_count = |E n A| of each record's top-level keys A."""
    return _diff(records.select(*keys, top_level_keys(F.col("raw")).alias("_a")), keys, expected)


def _diff(with_keys: DataFrame, keys: list[str], expected) -> DataFrame:
    e = _expected(expected)
    return with_keys.select(
        *keys,
        F.array_sort(F.array_except(e, F.col("_a"))).alias("missing"),
        F.array_sort(F.array_except(F.col("_a"), e)).alias("extra"),
        F.size(F.array_intersect(e, F.col("_a"))).cast("int").alias("common_count"))


def rename_candidates(diffs: DataFrame, keys: list[str], threshold: float = S.RENAME_THRESHOLD) -> DataFrame:
    """For each missing field, the most similar extra field scoring at least ``threshold``.

    Only records with both missing and extra fields are expanded into name pairs;
    the similarity UDF scores each distinct pair once and the scores join back.
    Ties go to the smaller extra name; one extra name may match several missing ones.
    """
    pairs = (diffs.filter((F.size("missing") > 0) & (F.size("extra") > 0))
             .select(*keys, F.explode("missing").alias("missing_field"), "extra")
             .select(*keys, "missing_field", F.explode("extra").alias("matched_to")))
    scores = (pairs.select("missing_field", "matched_to").distinct()
              .withColumn("confidence", name_similarity(F.lower("missing_field"), F.lower("matched_to"))))
    best = (pairs.join(scores, ["missing_field", "matched_to"])
            .filter(F.col("confidence") >= threshold)
            .groupBy(*keys, "missing_field")
            .agg(F.min_by(F.struct("matched_to", "confidence"),
                          F.struct((-F.col("confidence")).alias("s"), F.col("matched_to"))).alias("m")))
    return best.select(*keys, "missing_field", F.col("m.matched_to").alias("matched_to"),
                       F.col("m.confidence").alias("confidence"))


def _pct(ratio: Column) -> Column:
    return F.format_string("%.1f%%", F.bround(ratio * 100, 1))


def drift_reports(records: DataFrame, keys: list[str], expected=S.MARKET_EXPECTED_FIELDS) -> DataFrame:
    """Per record: the key-set difference, renames, confidence, drift flag and warnings.

    confidence = (common + renames) / |E| to 3 places (ties to even); drift when
    missing/|E| > 1/2, extra/|E| > 3/10 or any rename (exact ratios, so exactly
    one half or three tenths is no drift).  Records with the same keys have the
    same report, so each distinct set of keys is scored once.
    """
    found = records.select(*keys, F.array_sort(top_level_keys(F.col("raw"))).alias("_keys"))
    return with_scores(found, score_key_sets(found.select("_keys").distinct(), expected), keys)


def with_scores(found: DataFrame, scores: DataFrame, keys: list[str]) -> DataFrame:
    """Each record with the scores of its ``_keys``.

    Most records have the same keys, so they are dealt out in shares by ``keys``, each
    of which meets its own copy of the scores; only the scores are held in memory.
    """
    shared = found.withColumn("_share", F.pmod(F.xxhash64(*keys), F.lit(SHARES)).cast("int"))
    copies = scores.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return shared.join(copies.hint("shuffle_hash"), ["_keys", "_share"]).drop("_keys", "_share")


def score_key_sets(sets: DataFrame, expected) -> DataFrame:
    """The drift report of each set of top-level keys, given as distinct sorted arrays in ``_keys``."""
    n, keys = len(expected), ["_keys"]
    diffs = _diff(sets.withColumn("_a", F.col("_keys")), keys, expected)
    renames = rename_candidates(diffs, keys)
    per_record = renames.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("missing_field", "matched_to", "confidence"))).alias("renames"))
    joined = diffs.join(per_record, keys, "left").withColumn(
        "renames", F.coalesce("renames", F.array().cast("array<struct<missing_field:string,matched_to:string,"
                                                        "confidence:double>>")))
    m, x, r = F.size("missing"), F.size("extra"), F.size("renames")
    high_missing = m * S.MISSING_RATIO_LIMIT[1] > S.MISSING_RATIO_LIMIT[0] * n
    high_extra = x * S.EXTRA_RATIO_LIMIT[1] > S.EXTRA_RATIO_LIMIT[0] * n
    warnings = F.concat(
        F.array_compact(F.array(
            F.when(high_missing, F.format_string("High missing field ratio: %s (%d/%d fields missing)",
                                                 _pct(m / n), m, F.lit(n))),
            F.when(high_extra, F.format_string("High new field ratio: %s (%d unexpected fields)", _pct(x / n), x)))),
        F.transform("renames", lambda e: F.format_string("Possible field rename: '%s' → '%s' (confidence: %s)",
                                                         e["missing_field"], e["matched_to"],
                                                         _pct(e["confidence"]))))
    return joined.select(
        *keys, "missing", "extra", "common_count", "renames",
        F.bround((F.col("common_count") + r) / n, 3).alias("confidence"),
        (high_missing | high_extra | (r > 0)).alias("drift_detected"),
        r.cast("int").alias("rename_count"),
        warnings.alias("warnings"))


def drift_score(reports: DataFrame, keys: list[str]) -> DataFrame:
    return reports.select(*keys, "confidence", "drift_detected", "rename_count")


def drift_warnings(reports: DataFrame, keys: list[str]) -> DataFrame:
    return reports.select(*keys, "warnings")


def attach_contract(checked: DataFrame, market_reports: DataFrame,
                    contracts: dict = S.REGISTERED_CONTRACTS) -> DataFrame:
    """Each archived record with its schema name, expected fields and, if unregistered, a warning.

    Registered market records carry their drift confidence and warnings;
    records of unregistered schemas get confidence 0 and never drift.  Only market
    records are looked up among the reports.
    """
    schema_name = F.concat(F.col("source"), F.lit("_schema"))
    known = F.col("schema_name").isin(*contracts) if contracts else F.lit(False)
    lookup = F.create_map(*[x for name, fields in contracts.items() for x in (F.lit(name), _expected(fields))])
    base = checked.select("source", "batch", "ordinal", schema_name.alias("schema_name"))
    scored = market_reports.select(F.col("batch_id").cast("string").alias("batch"), "ordinal",
                                   F.lit(S.MARKET).alias("source"), F.col("confidence").alias("_c"),
                                   F.col("warnings").alias("_w"))
    is_market = F.col("source") == S.MARKET
    joined = base.filter(is_market).join(scored, ["source", "batch", "ordinal"], "left").unionByName(
        base.filter(~is_market), allowMissingColumns=True)
    return joined.select(
        "source", "batch", "ordinal", "schema_name", known.alias("registered"),
        F.when(known, lookup[F.col("schema_name")]).otherwise(F.array().cast(EMPTY)).alias("expected"),
        F.when(known, F.col("_c")).otherwise(F.lit(0.0)).cast("double").alias("confidence"),
        F.when(known, F.col("_w")).otherwise(
            F.array(F.format_string("Schema %s not registered", F.col("schema_name")))).alias("warnings"))


def drift_batch_summary(reports: DataFrame, batches: DataFrame, sample_size: int | None = S.DRIFT_SAMPLE_SIZE
                        ) -> DataFrame:
    """Per batch: drift over its first ``sample_size`` records (all when None).

    Ordinals are 0-based and dense within a batch, so the sample is a filter,
    not a ranking.  Batches without records (failed or empty) get zero counts.
    """
    sample = reports if sample_size is None else reports.filter(F.col("ordinal") < sample_size)
    agg = sample.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("sample_count"),
        F.count_if("drift_detected").cast("int").alias("drift_count"),
        F.avg("confidence").alias("avg_confidence"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("warnings")))).alias("warnings"))
    out = batches.select("batch_id").distinct().join(agg, "batch_id", "left")
    return out.select(
        "batch_id",
        F.coalesce("sample_count", F.lit(0)).alias("sample_count"),
        F.coalesce("drift_count", F.lit(0)).alias("drift_count"),
        F.coalesce(F.col("drift_count") / F.col("sample_count"), F.lit(0.0)).cast("double").alias("drift_ratio"),
        "avg_confidence",
        (F.coalesce("drift_count", F.lit(0)) > 0).alias("drift_detected"),
        F.coalesce("warnings", F.array().cast(EMPTY)).alias("warnings"))


def drift_by_batch(found: DataFrame, contracts: dict[str, tuple[str, ...]] = S.SOURCE_FIELDS,
                   write: Write = lambda _, rows: rows) -> DataFrame:
    """Drift of every record against its source's registered fields, summed up per source and batch.

    ``found`` has ``source``, ``batch`` and each record's top-level ``keys``.  ``write``
    stores how many records of a batch have which keys, as each source reads that twice.
    """
    counted = write("key_sets", found.withColumn("_keys", F.array_sort(F.array_distinct("keys")))
                    .groupBy("source", "batch", "_keys").agg(F.count(F.lit(1)).alias("n")))
    parts = []
    for source, expected in contracts.items():
        mine = counted.filter(F.col("source") == source)
        parts.append(mine.join(score_key_sets(mine.select("_keys").distinct(), expected), "_keys"))
    scored = reduce(DataFrame.unionByName, parts)

    def names(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column)))).alias(f"{column}_fields")

    return scored.groupBy("source", "batch").agg(
        F.sum("n").alias("records"), F.sum(F.when(F.col("drift_detected"), F.col("n")).otherwise(0)).alias("drifted"),
        (F.sum(F.col("confidence") * F.col("n")) / F.sum("n")).alias("mean_confidence"), names("missing"), names("extra"))


def drift_trend_daily(logs: DataFrame) -> DataFrame:
    """Logged drift events and their mean confidence per source and UTC day; 0 where none has a score."""
    return (logs.dropDuplicates(["log_id"]).groupBy("source", F.to_date("detected_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.avg(F.col("confidence_score").cast("double")), F.lit(0.0)).alias("mean_confidence")))


DRIFT_TREND_DAILY_SQL = """
SELECT source, CAST(detected_at AS DATE) AS day, count(*) AS events,
       coalesce(avg(CAST(confidence_score AS DOUBLE)), 0) AS mean_confidence
FROM (SELECT DISTINCT * FROM drift_logs) GROUP BY ALL
"""


def drift_log(reports: DataFrame, as_of: datetime, source: str = S.MARKET,
              schema_name: str = S.MARKET_SCHEMA_NAME) -> DataFrame:
    """At most one log row per batch: its first record's report, only when that record drifted."""
    first = reports.filter((F.col("ordinal") == 0) & F.col("drift_detected"))
    matches = F.map_from_entries(F.transform("renames", lambda e: F.struct(
        e["missing_field"], F.struct(e["matched_to"].alias("matched_to"), e["confidence"].alias("confidence")))))
    return first.select(
        "batch_id", F.lit(source).alias("source"), F.lit(schema_name).alias("schema_name"),
        F.col("confidence").cast("decimal(5,3)").alias("confidence_score"),
        F.col("missing").alias("missing_fields"), F.col("extra").alias("extra_fields"),
        matches.alias("fuzzy_matches"), "warnings",
        F.lit(as_of).cast("timestamp").alias("detected_at"))


def low_confidence_drift(logs: DataFrame, below: float = 0.8) -> DataFrame:
    """Logged drift events under a confidence threshold, newest first, with their rank.

    Ranks are computed per detection day and offset by the counts of later days,
    so the ranking is spread over tasks rather than sorted in one.
    """
    low = (logs.dropDuplicates(["log_id"])
           .filter(F.col("confidence_score") < F.lit(below).cast("decimal(5,3)"))
           .select("log_id", "source", "schema_name", "confidence_score", "detected_at"))
    ranked = with_position(low, F.date_trunc("day", "detected_at"),
                           [F.col("detected_at").desc(), F.col("log_id").asc()], bucket_descending=True)
    return ranked.select("position", "log_id", "source", "schema_name", "confidence_score", "detected_at")


# Reference SQL (DuckDB dialect) for the low-confidence listing, used by the tests.
LOW_CONFIDENCE_DRIFT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, log_id) AS INTEGER) AS position,
       log_id, source, schema_name, confidence_score, detected_at
FROM (SELECT DISTINCT * FROM drift_logs) WHERE confidence_score < 0.8
"""

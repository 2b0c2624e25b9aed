"""Per-source record checks and mapping onto the unified coin schema.

Each source's scanned records pass through one projection that computes, side by
side, the validation errors (field contract), the mapped coin values, and the
column-rule errors (stored types and lengths).  Validation, normalization,
column checks and rejects are all views of that one projection, so a record is
parsed once and every outcome is a Column expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import schemas as S
from tidemark.functions import jsonvalues as J
from tidemark.functions.numbers import decimal_text_value, is_decimal_text, to_fixed_point
from tidemark.functions.text import prefix
from tidemark.functions.timestamps import parse_iso_datetime, parse_timestamp_text
from tidemark.operators.source_spec import SourceSpec


# Mapped coin value columns before the column rules, as doubles for the measures.
_VALUE_COLUMNS = ("external_id", "symbol", "name", "current_price_v", "market_cap_v", "volume_24h_v",
                  "price_change_24h_v", "last_updated")


def with_json_fields(df: DataFrame, raw: str, fields: list[str]) -> DataFrame:
    """Parse ``raw`` once and project each field's JSON text, string value and kind as columns.

    The projections are staged so that each field is read from the VARIANT once
    per record; later checks refer to these columns instead of repeating the reads.
    """
    df = df.withColumn("_v", J.parse_record(F.col(raw)))
    rec = F.col("_v")
    df = df.select("*", *[J.field_json(rec, f).alias(f"_j_{f}") for f in fields],
                   *[J.field_string(rec, f).alias(f"_s_{f}") for f in fields])
    return df.select("*", *[J.json_kind(F.col(f"_j_{f}")).alias(f"_k_{f}") for f in fields])


def _kind(field: str) -> Column:
    return F.col(f"_k_{field}")


def _text(field: str) -> Column:
    return F.col(f"_s_{field}")


def _error_list(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failing checks, in the order given (each check is True when the field fails).

    Arrays of one name are joined, as Spark compiles that together with the checks;
    within ``filter`` or ``array_sort`` it would interpret them for every record.
    """
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(bad, F.array(F.lit(name))).otherwise(none) for name, bad in checks])


def _type_errors(df: DataFrame) -> Column:
    checks = [(col, F.char_length(F.col(col)) > limit) for col, limit in S.TEXT_LIMITS.items()]
    for col in S.MEASURE_TYPES:
        checks.append((col, F.col(f"{col}_v").isNotNull() & F.col(f"{col}_d").isNull()))
    return _error_list(sorted(checks))


def _arrival(t: Column, f: Column, a: Column, b: Column) -> Column:
    return F.struct(t.cast("timestamp").alias("t"), f.cast("string").alias("f"),
                    a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))


def _finish(df: DataFrame, zero_is_null: bool) -> DataFrame:
    """Add type errors and the stored coin values (rounded half up, zero to NULL when asked)."""
    df = df.select("*", *[to_fixed_point(F.col(f"{c}_v"), p, s).alias(f"{c}_d")
                          for c, (p, s) in S.MEASURE_TYPES.items()])
    df = df.select("*", F.when(F.size("errors") == 0, _type_errors(df)).alias("type_errors"))
    # Zero is told by the value as it was sent, as a small price may be rounded to zero.
    df = df.select("*", *[(F.when(F.col(f"{c}_v") != F.lit(0.0), F.col(f"{c}_d")) if zero_is_null else F.col(f"{c}_d")).alias(c)
                          for c in S.MEASURE_TYPES])
    df = (df.withColumn("valid", F.size("errors") == 0)
          .withColumn("loadable", F.col("valid") & (F.size("type_errors") == 0)))
    return outcome_boundary(df)


def outcome_boundary(df: DataFrame) -> DataFrame:
    """Re-emit each row through a one-element ``inline`` so filters stay above the checks.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the predicate; for a filter on ``loadable`` that would copy
    every JSON read and check into the predicate and evaluate them twice.  A
    filter on a generator's output cannot be pushed below the generator, so the
    checks run once per record.  The raw text passes beside the generator, so that
    it is neither built nor carried along where no one reads it, and so does the
    source, by which whole tables can be left out.
    """
    cols, beside = [c for c in df.columns if not c.startswith("_")], ["source", "raw"]
    checked = df.select(*beside, F.inline(F.array(F.struct(*[c for c in cols if c not in beside]))))
    return checked.select(*cols)


def _json_measure(field: str) -> tuple[Column, Column]:
    """(fails, double value) of an optional JSON measure: absent, null, number or decimal text."""
    text = F.col(f"_j_{field}")
    kind = _kind(field)
    as_string = _text(field)
    fails = ~(kind.isin("absent", "null", "number") | ((kind == "string") & is_decimal_text(as_string)))
    value = (F.when(kind == "number", text.try_cast("double"))
             .when(kind == "string", decimal_text_value(as_string)))
    return fails, value


def _archive_id(field: str) -> Column:
    return F.when(~_kind(field).isin("absent", "null"), _text(field))


def check_market(scanned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validation, mapped values and column rules of scanned market records; columns in ``keep`` stay."""
    fields = list(S.MARKET_EXPECTED_FIELDS)
    df = with_json_fields(scanned, "raw", fields)
    parsed_ts = F.when(_kind(S.MARKET_TIME_FIELD) == "string", parse_timestamp_text(_text(S.MARKET_TIME_FIELD)))
    df = df.withColumn("_ts", parsed_ts)
    checks = [(f, _kind(f) != "string") for f in S.MARKET_REQUIRED_STRINGS]
    checks.append((S.MARKET_TIME_FIELD, F.col("_ts").isNull()))
    values = {}
    target = dict(zip(S.MARKET_MEASURES, S.MEASURES))
    for field in S.MARKET_MEASURES:
        fails, value = _json_measure(field)
        checks.append((field, fails))
        values[f"{target[field]}_v"] = value
    order = _arrival(F.lit(None), F.lit(""), F.col("batch_id"), F.col("ordinal"))
    df = df.select(
        F.lit(S.MARKET).alias("source"), F.col("batch_id").cast("string").alias("batch"), "ordinal",
        "batch_id", "page", "fetched_at", "raw", *keep,
        F.coalesce(_archive_id("id"), F.lit("unknown")).alias("archive_id"),
        _error_list(sorted(checks)).alias("errors"),
        _text("id").alias("external_id"),
        F.upper(_text("symbol")).alias("symbol"),
        _text("name").alias("name"),
        *[v.alias(k) for k, v in values.items()],
        F.col("_ts").alias("last_updated"),
        order.alias("arrival"),
        F.struct(F.col("fetched_at").alias("time"), F.lit(1).alias("rank"), order.alias("order"))
        .alias("first_seen"))
    return _finish(df, zero_is_null=True)


def check_csv(scanned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validation, mapped values and column rules of scanned CSV rows; columns in ``keep`` stay.

    Each cell is looked up and matched once, in columns that the checks and values refer to.
    """
    cells = F.col("cells")

    def has(name: str) -> Column:
        return cell(name).isNotNull() | F.map_contains_key(cells, F.lit(name))

    def cell(name: str) -> Column:
        return F.col(f"_c_{name}")

    scanned = scanned.select("*", *[F.try_element_at(cells, F.lit(name)).alias(f"_c_{name}") for name in S.SOURCE_FIELDS[S.CSV]])
    scanned = scanned.select("*", parse_timestamp_text(cell(S.CSV_TIME_CELL)).alias("_ts"),
                             *[F.coalesce(is_decimal_text(cell(name)), F.lit(False)).alias(f"_n_{name}") for name in S.CSV_MEASURES])

    checks = [(c, ~has(c)) for c in S.CSV_REQUIRED_CELLS]
    checks.append((S.CSV_TIME_CELL, F.col("_ts").isNull()))
    values = {}
    target = dict(zip(S.CSV_MEASURES, S.MEASURES))
    for name in S.CSV_MEASURES:
        checks.append((name, has(name) & ~F.col(f"_n_{name}")))
        values[f"{target[name]}_v"] = F.when(F.col(f"_n_{name}"), F.trim(cell(name)).try_cast("double"))
    order = _arrival(F.col("landed_at"), F.col("file_name"), F.col("line_no"), F.lit(0))
    df = scanned.select(
        F.lit(S.CSV).alias("source"), F.col("file_name").alias("batch"), F.col("index").alias("ordinal"),
        "file_name", "line_no", "landed_at", "index", *keep,
        F.to_json(cells).alias("raw"),
        F.coalesce(cell("id"), F.lit("unknown")).alias("archive_id"),
        _error_list(sorted(checks)).alias("errors"),
        cell("id").alias("external_id"),
        F.upper(cell("symbol")).alias("symbol"),
        cell("name").alias("name"),
        *[v.alias(k) for k, v in values.items()],
        F.col("_ts").alias("last_updated"),
        order.alias("arrival"),
        F.struct(F.col("landed_at").alias("time"), F.lit(2).alias("rank"), order.alias("order")).alias("first_seen"))
    return _finish(df, zero_is_null=True)


def _authors_ok(rec: Column) -> Column:
    kind = _kind("authors")
    elements = F.try_variant_get(rec, "$.authors", "array<variant>")
    each_named = F.forall(elements, lambda e: (
        F.startswith(F.to_json(e), F.lit("{"))
        & F.startswith(F.to_json(F.try_variant_get(e, "$.name", "variant")), F.lit('"'))))
    return kind.isin("absent", "null") | ((kind == "array") & F.coalesce(each_named, F.lit(False)))


def check_feed(scanned: DataFrame) -> DataFrame:
    """Validation, mapped values and column rules of scanned feed items."""
    fields = ["id", "url", "title", "date_published", "content_text", "content_html", "image", "authors"]
    df = with_json_fields(scanned, "raw", fields)
    rec = F.col("_v")
    df = df.withColumn("_ts", F.when(_kind("date_published") == "string",
                                     parse_iso_datetime(_text("date_published"))))
    checks = [(f, _kind(f) != "string") for f in S.FEED_REQUIRED_STRINGS if f != "date_published"]
    checks.append(("date_published", F.col("_ts").isNull()))
    for f in S.FEED_OPTIONAL_STRINGS:
        checks.append((f, ~_kind(f).isin("absent", "null", "string")))
    checks.append(("authors", ~_authors_ok(rec)))
    order = _arrival(F.col("fetched_at"), F.lit(""), F.col("fetch_id"), F.col("ordinal"))
    zero = F.lit(0.0)
    df = df.select(
        F.lit(S.FEED).alias("source"), F.col("fetch_id").cast("string").alias("batch"), "ordinal",
        "fetch_id", "fetched_at", "raw",
        F.coalesce(_archive_id("id"), F.lit("unknown")).alias("archive_id"),
        _error_list(sorted(checks)).alias("errors"),
        _text("id").alias("external_id"),
        F.lit(S.NEWS_SYMBOL).alias("symbol"),
        prefix(_text("title"), 100).alias("name"),
        zero.alias("current_price_v"), zero.alias("market_cap_v"), zero.alias("volume_24h_v"),
        zero.alias("price_change_24h_v"),
        F.col("_ts").alias("last_updated"),
        _text("url").alias("url"),
        _text("title").alias("title"),
        _text("content_text").alias("content_text"),
        _text("image").alias("image"),
        F.transform(F.try_variant_get(rec, "$.authors", "array<variant>"),
                    lambda e: F.try_variant_get(e, "$.name", "string")).alias("author_names"),
        order.alias("arrival"),
        F.struct(F.col("fetched_at").alias("time"), F.lit(3).alias("rank"), order.alias("order"))
        .alias("first_seen"))
    return _finish(df, zero_is_null=False)


def check_with_spec(scanned: DataFrame, spec: SourceSpec, seen_at: Column | None = None) -> DataFrame:
    """Validation, mapped values and column rules of a user-defined source's records (``batch``, ``ordinal``, ``raw``).

    ``ordinal`` is the order of arrival, and ``seen_at`` the time at which the
    records came to be known.
    """
    df = with_json_fields(scanned, "raw", list(spec.fields))
    df = df.withColumn("_ts", F.when(_kind(spec.timestamp) == "string", parse_timestamp_text(_text(spec.timestamp))))
    texts = {spec.id_field, *spec.required} | ({spec.symbol_field} if spec.fixed_symbol is None else set())
    checks = [(f, _kind(f) != "string") for f in texts - {spec.timestamp}]
    checks.append((spec.timestamp, F.col("_ts").isNull()))
    values = {}
    for measure in S.MEASURES:
        values[f"{measure}_v"] = F.lit(None if spec.zero_is_null else 0.0).cast("double")
        if measure in spec.measures:
            fails, values[f"{measure}_v"] = _json_measure(spec.measures[measure])
            checks.append((spec.measures[measure], fails))
    symbol = F.upper(_text(spec.symbol_field)) if spec.fixed_symbol is None else F.lit(spec.fixed_symbol)
    name = F.lit(None).cast("string") if spec.name_field is None else _text(spec.name_field)
    order = _arrival(F.lit(None), F.lit(""), F.col("ordinal"), F.lit(0))
    df = df.select(
        F.lit(spec.name).alias("source"), F.col("batch").cast("string").alias("batch"), F.col("ordinal").cast("bigint").alias("ordinal"),
        "raw", F.coalesce(_archive_id(spec.id_field), F.lit("unknown")).alias("archive_id"),
        _error_list(sorted(checks, key=lambda c: c[0])).alias("errors"),
        _text(spec.id_field).alias("external_id"), symbol.alias("symbol"),
        (prefix(name, spec.name_length) if spec.name_length else name).alias("name"),
        *[v.alias(k) for k, v in values.items()],
        F.col("_ts").alias("last_updated"), order.alias("arrival"),
        F.struct((F.lit(None) if seen_at is None else seen_at).cast("timestamp").alias("time"),
                 F.lit(len(S.SOURCE_ORDER) + 1).alias("rank"), order.alias("order")).alias("first_seen"))
    return _finish(df, zero_is_null=spec.zero_is_null)


COIN_AND_ORDER = (*S.COIN_COLUMNS, "arrival", "first_seen")


def coin_rows(checked: DataFrame) -> DataFrame:
    """Loadable records as unified coin rows, with their arrival and first-seen order."""
    return checked.filter("loadable").select(*COIN_AND_ORDER)

"""Reject documents whose text statistics lie far out for their language and source.

Each group's centre and covariance are minimum-covariance-determinant
estimates: each step keeps the half of the rows that are nearest by the last
estimate and estimates again from them, which lowers the determinant.  Several
starts take two steps side by side; the one with the smallest determinant goes on
until that falls no more.  All starts lie around the medians: a minority of near
equal outliers never becomes the centre, even where its determinant is smaller.
A step is two grouped aggregates over all rows, so a group may be of any size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import read_table, stored

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

MIN_GROUP = 50  # smaller groups are judged together, by language or at last all as one
KEPT_SHARE = 0.5  # nearly half of a group may be outliers
FIRST_STEPS = 2
MAX_STEPS = 20  # most groups settle within five
SETTLED = 0.99  # share of its determinant that an estimate keeps in a step once it has settled
REACH = 10.0  # in least spreads: where the starts place rows that lie further out
FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
# Spread that each feature has at least, so that groups of near equal texts reject no small differences.
LEAST_SPREAD = (0.06, 0.08, 0.12, 0.08)
CHI2_MEDIAN = 3.3567  # of four degrees of freedom
MAX_DISTANCE = 100.0  # squared; clean texts' statistics have longer tails than the normal law's

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Number of words in windows of ``size`` words that occur at least twice, the first one included."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(size):
        windows = (windows ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(32)
    order = np.argsort(windows, kind="stable")
    same = np.flatnonzero(windows[order][1:] == windows[order][:-1])
    if not len(same):
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    change[starts] += 1
    change[starts + size] -= 1
    return int((np.cumsum(change) > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The counts of one text, in the order of the result's columns."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()] if b"\n" in data else []
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _text_counts(texts: pa.Array) -> pa.Array:
    return pa.array([text_counts(text or "") for text in texts.to_pylist()], pa.list_(pa.int64()))


def _counted(documents: DataFrame, carried: Column) -> DataFrame:
    """The column ``carried`` of each document beside its text's counts and the key of its language and source."""
    # Spark copies deterministic functions into the filters that follow, which would count each text twice.
    count = F.arrow_udf(_text_counts, T.ArrayType(T.LongType())).asNondeterministic()
    lang, source = [F.col(c).cast("string").alias(c) for c in ("lang", "source")]
    rows = documents.select(carried.alias("carried"), count(F.col("text").cast("string")).alias("counts"),
                            F.to_json(F.struct(lang, source)).alias("own"), F.to_json(F.struct(lang)).alias("wider"))
    rows = rows.select("carried", "own", "wider", *[F.col("counts")[i].alias(c) for i, c in enumerate(_COUNTS)])
    return rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                           | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))


def _features() -> Column:
    """Statistics made comparable between short and long texts; a few usual words steady the short ones."""
    words = F.col("n_words") + 20.0
    return F.array(F.log((F.col("word_chars") + 100.0) / words),
                   F.log1p(F.col("n_symbols") * 10.0 / words),
                   F.sqrt(F.col("n_dup_lines") * 10.0 / words),
                   F.col("n_repeat_words") / words)


def _distance(features: Column, centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance."""
    off = [features[i] - centre[i] for i in range(len(FEATURES))]
    terms = [off[i] * off[j] * inverse[i * len(FEATURES) + j] for i in range(len(off)) for j in range(len(off))]
    return sum(terms[1:], terms[0])


@F.pandas_udf(T.StructType([T.StructField("inverse", T.ArrayType(T.DoubleType())), T.StructField("determinant", T.DoubleType())]))
def _shape(spread: pd.Series) -> pd.DataFrame:
    """Inverse and determinant of covariances, each feature's own spread raised to its least."""
    size, least = len(FEATURES), np.square(LEAST_SPREAD)
    inverses, determinants = [], []
    for flat in spread:
        matrix = np.array(flat, float).reshape(size, size)
        matrix += np.diag(np.maximum(0, least - np.diag(matrix)))
        inverses.append(np.linalg.inv(matrix).ravel())
        determinants.append(np.linalg.det(matrix))
    return pd.DataFrame({"inverse": inverses, "determinant": determinants})


def _covariance(features: Column) -> list[Column]:
    """Aggregates for the upper half of a covariance matrix; ``_spread`` puts them together."""
    size = range(len(FEATURES))
    return [F.covar_pop(features[i], features[j]).alias(f"c{i}{j}") for i in size for j in size if i <= j]


def _spread() -> Column:
    size = range(len(FEATURES))
    return F.array(*[F.coalesce(F.col(f"c{min(i, j)}{max(i, j)}"), F.lit(0.0)) for i in size for j in size])


def _starts(rows: DataFrame) -> DataFrame:
    """Three first estimates per group, all around its medians, that outliers can't draw far.

    Their shapes are round; that of the rows' directions; and that of the rows
    with each feature held within ``REACH``.
    """
    size, f = range(len(FEATURES)), F.col("features")
    medians = stored(rows.groupBy(F.col("group").alias("of")).agg(
        *[F.percentile_approx(f[i], 0.5, 1000).alias(f"m{i}") for i in size]).select(
        "of", F.array(*[f"m{i}" for i in size]).alias("centre")), "medians")
    off = [(f[i] - F.col("centre")[i]) / LEAST_SPREAD[i] for i in size]
    length = F.sqrt(sum((o * o for o in off[1:]), off[0] * off[0]))
    directions = F.array(*[F.when(length > 0, o / length).otherwise(0.0) * REACH * LEAST_SPREAD[i] for i, o in enumerate(off)])
    held = F.array(*[F.tanh(o / REACH) * REACH * LEAST_SPREAD[i] for i, o in enumerate(off)])
    placed = rows.join(medians, F.col("group") == F.col("of")).select(
        "of", "centre", F.posexplode(F.array(directions, held)).alias("start", "placed"))
    shaped = placed.groupBy("of", "start").agg(F.first("centre").alias("centre"), *_covariance(F.col("placed")))
    round_ones = medians.select("of", F.lit(2).alias("start"), "centre", F.array(*[F.lit(0.0)] * len(FEATURES) ** 2).alias("spread"))
    starts = shaped.select("of", "start", "centre", _spread().alias("spread")).unionByName(round_ones)
    return starts.select("of", "start", "centre", _shape("spread").alias("shape")).select("of", "start", "centre", "shape.*")


def _smallest(estimates: DataFrame) -> DataFrame:
    """Each group's estimate with the smallest determinant."""
    best = F.min_by(F.struct("start", "centre", "inverse", "determinant"), F.struct("determinant", "start"))
    return estimates.groupBy("of").agg(best.alias("best")).select("of", "best.*")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre, inverse covariance and scale of the ``features`` of each ``group``.

    A squared distance is to be divided by the scale.  Estimates have a few rows
    per group and are written before they are joined, so Spark knows their size and
    moves them to the rows instead of the rows to them, however large a group is.
    """
    size, f = range(len(FEATURES)), F.col("features")

    def distances(estimates: DataFrame) -> DataFrame:
        return rows.join(estimates, F.col("group") == F.col("of")).select(
            "of", "start", "features", _distance(f, F.col("centre"), F.col("inverse")).alias("distance"))

    def step(estimates: DataFrame) -> DataFrame:
        far = distances(estimates)
        limit = stored(far.groupBy("of", "start").agg(F.percentile_approx("distance", KEPT_SHARE, 1000).alias("limit")), "limit")
        near = far.join(limit, ["of", "start"]).filter("distance <= limit")
        sums = near.groupBy("of", "start").agg(*[F.avg(f[i]).alias(f"m{i}") for i in size], *_covariance(f))
        return stored(sums.select("of", "start", F.array(*[f"m{i}" for i in size]).alias("centre"), _shape(_spread()).alias("shape"))
                      .select("of", "start", "centre", "shape.*"), "estimates")

    estimates = stored(_starts(rows), "estimates")
    for _ in range(FIRST_STEPS):
        estimates = step(estimates)
    best = stored(_smallest(estimates), "best")
    for _ in range(MAX_STEPS - FIRST_STEPS):
        before = best.select("of", F.col("determinant").alias("before"))
        best = stored(_smallest(best.unionByName(step(best))), "best")
        if best.join(before, "of").filter(F.col("determinant") < F.col("before") * SETTLED).isEmpty():
            break
    # The nearest half understates the spread; the median of all distances mends that.
    scale = distances(best).groupBy("of").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 1000) / CHI2_MEDIAN).alias("scale"))
    return best.join(scale, "of").select("of", "centre", "inverse", "scale", "determinant")


def _usual_statistics(counted: DataFrame) -> DataFrame:
    """For each language and source the estimates that its documents are judged by, null if there are too few."""
    passed = counted.filter("not base_failed")
    sizes = passed.groupBy("own", "wider").agg(F.count(F.lit(1)).alias("n"))
    small = sizes.filter(F.col("n") < MIN_GROUP).groupBy("wider").agg(F.sum("n").alias("together"))
    groups = sizes.join(small, "wider", "left").select(
        "own", F.when(F.col("n") >= MIN_GROUP, F.col("own")).when(F.col("together") >= MIN_GROUP, F.col("wider"))
        .otherwise("all").alias("group"), "n")
    fewest = groups.groupBy("group").agg(F.sum("n").alias("total")).filter(F.col("total") >= MIN_GROUP)
    groups = stored(groups.join(fewest, "group", "left_semi").select(F.col("own").alias("judged"), "group"), "groups")
    rows = passed.join(groups, F.col("own") == F.col("judged")).select("group", _features().alias("features"))
    estimates = robust_estimates(rows)
    return stored(groups.join(estimates, F.col("group") == F.col("of")).select("judged", "centre", "inverse", "scale"), "usual")


def _judged(counted: DataFrame, usual: DataFrame, max_distance: float) -> DataFrame:
    far = _distance(F.col("features"), F.col("centre"), F.col("inverse")) / F.col("scale")
    rows = counted.withColumn("features", _features()).join(usual, F.col("own") == F.col("judged"), "left")
    return (rows.withColumn("distance", F.when(~F.col("base_failed"), far))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))))


def judge_quality(documents: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Per document its text counts, whether it fails the base rules, and whether it is kept.

    The base rules ask for ten words and for at most a fifth of them in repeated
    five-word windows.  Documents that pass are kept unless their statistics lie
    further than ``max_distance`` from those of their language and source.
    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other
    columns are ignored.  A null text has no words and fails; null languages and
    sources are groups like others; repeated rows are judged alike.  Where even
    all small groups together are under ``MIN_GROUP`` rows, they are kept.
    """
    counted = stored(_counted(documents, F.col("doc_id").cast("long")), "text-counts")
    return _judged(counted, _usual_statistics(counted), max_distance).select(
        F.col("carried").alias("doc_id"), *_COUNTS, "base_failed", "kept", "distance")


def good_documents(documents: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    Texts are counted again where they lie once the usual statistics are known,
    which costs less than moving every text to its verdict.
    """
    counted = stored(_counted(documents, F.lit(None).cast("string")), "text-counts")
    again = _counted(documents, F.struct("*"))
    return _judged(again, _usual_statistics(counted), max_distance).filter("kept").select("carried.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of all documents and which of them pass the quality rules."""
    return judge_quality(read_table(spark, folder, "documents"))

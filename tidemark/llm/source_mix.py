"""Mix sources to target weights by hash thresholds, without sorting documents.

Each document has a 48-bit hash.  Words are summed by source and by the hash's
first 16 bits; the running sums show in which bucket a source's budget ends.
Only that bucket is summed again by the next 16 bits, and once more by the last.
A document below the resulting threshold is taken, one above it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import WORD_SPLIT, read_table, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2
LEVEL_BITS = 16
LEVELS = 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks."""
    trimmed = F.coalesce(F.btrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(""))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, WORD_SPLIT))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Each source's size and target, from rows of ``source`` and ``size``.

    The targets share ``share`` times all words by weight.  A source holds at
    most ``max_epochs`` times its size; what it cannot take goes to the others by
    weight.  Sources are filled in the order of their room per unit of weight:
    the first that its fair part does not fill fixes the words per unit of weight
    for itself and all after it.  These windows run over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    filled = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("room").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    part = left / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .select("source", "source_size", weight.alias("weight"),
                    (F.col("source_size") * float(max_epochs)).alias("room"))
            .withColumn("part", part)
            .withColumn("part", F.first(F.when(F.col("part") * F.col("weight") <= F.col("room"), F.col("part")),
                                        ignorenulls=True).over(everything))
            .select("source", "source_size",
                    F.least("room", F.coalesce(F.col("part") * F.col("weight"), F.col("room"))).alias("target")))


def _hash() -> Column:
    return F.xxhash64(F.lit("mix"), F.col("doc_id").cast("long")).bitwiseAND(F.lit((1 << LEVEL_BITS * LEVELS) - 1))


def _sized(documents: DataFrame) -> DataFrame:
    return stored(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"), _hash().alias("hash")), "sizes")


def mix_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
             max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: all its documents are taken ``epochs`` times, and once more below the hash ``edge``.

    At the edge itself ``edge_share`` of the words is taken.  ``sizes`` has
    ``source``, ``size`` and ``hash``.
    """
    targets = source_targets(sizes, weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(targets.withColumn("epochs", epochs).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")).withColumn(
        "edge", F.lit(0).cast("long")), "mix-plan")
    for level in range(1, LEVELS + 1):
        rest = LEVEL_BITS * (LEVELS - level)
        bounds = plan.select(F.col("source").alias("of"), "budget", "edge")
        buckets = (sizes.join(bounds, F.col("source").eqNullSafe(F.col("of"))
                              & (F.shiftright("hash", rest + LEVEL_BITS) == F.col("edge")))
                   .groupBy("of", F.shiftright("hash", rest).alias("key"))
                   .agg(F.sum("size").alias("words"), F.first("budget").alias("budget")))
        # At most 2^16 buckets a source, whatever the number of documents.
        before = F.sum("words").over(Window.partitionBy("of").orderBy("key")) - F.col("words")
        last = (buckets.withColumn("before", before).filter("before <= budget").groupBy("of")
                .agg(F.max(F.struct("key", "before", "words")).alias("last")))
        plan = stored(plan.join(last, plan.source.eqNullSafe(last.of), "left").select(
            "source", "source_size", "target", "epochs",
            F.greatest(F.col("budget") - F.coalesce("last.before", F.lit(0)), F.lit(0.0)).alias("budget"),
            F.coalesce("last.key", F.lit(-1)).alias("edge"), F.col("last.words").alias("words")), "mix-plan")
    share_of_edge = F.when(F.col("words") > 0, F.least(F.lit(1.0), F.col("budget") / F.col("words"))).otherwise(0.0)
    return plan.select(F.col("source").alias("of"), "source_size", "target", "epochs", "edge", share_of_edge.alias("edge_share"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per document the words that the mix takes from it, repeats counted.

    A source whose target is 1.3 times its size gives each document once and
    documents with three tenths of its words twice.  The document at the
    threshold gives only the words that its source still lacks, so sources meet
    their targets.  ``documents`` needs ``doc_id``, ``text`` and ``source``; other
    columns are ignored.  A null text has no words; a null source is a source of
    its own, the last.  Repeated rows share one hash: those at a threshold give
    equal parts.  The choice depends on ids and sizes alone, so reruns agree.
    """
    sizes = _sized(documents)
    again = (F.when(F.col("hash") < F.col("edge"), F.col("size"))
             .when(F.col("hash") == F.col("edge"), F.round(F.col("size") * F.col("edge_share"))).otherwise(0))
    return sizes.join(mix_plan(sizes, weights, share, max_epochs), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + again).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                    max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The documents themselves, each as often as the mix takes from it; the one at a threshold stays whole."""
    plan = mix_plan(_sized(documents), weights, share, max_epochs)
    plan = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in ("of", "epochs", "edge", "edge_share")])
    more = (_hash() < F.col("_mix_edge")) | ((_hash() == F.col("_mix_edge")) & (F.col("_mix_edge_share") > 0))
    times = (F.col("_mix_epochs") + F.when(more, 1).otherwise(0)).cast("int")
    mixed = documents.join(plan, documents.source.cast("string").eqNullSafe(F.col("_mix_of")))
    return mixed.withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), times))).select(*[documents[c] for c in documents.columns])


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources, half as large again as the corpus, takes from each document."""
    return mix_sources(read_table(spark, folder, "documents"))

"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    joined = both.join(least, both.a == least.node)
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for each linked node but the roots.

    ``links`` has long columns ``a`` and ``b``, in any direction and repeated or
    not.  Every round works on whole link tables, so neither a long chain nor a
    node with very many links is gathered anywhere; rounds grow with the
    logarithm of the longest chain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    summary = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    state = tuple(links.agg(*summary).first())
    while state[0]:
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        before, state = state, tuple(links.agg(*summary).first())
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

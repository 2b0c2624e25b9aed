"""Rejected records whose only fault is an unusable measure, made loadable without it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas as S


def repair_measures(checked: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Empty the measures that keep a record from loading; ``lost`` names them, NULL for records that are not repaired.

    ``fields`` are the source's names of the coin measures, in the order of
    ``MEASURES``.  A record with any other fault (id, symbol, name, time) stays rejected.
    """
    bad = {measure: F.array_contains("errors", field) | (F.col(f"{measure}_v").isNotNull() & F.col(f"{measure}_d").isNull())
           for measure, field in zip(S.MEASURES, fields)}
    others = F.size(F.array_except("errors", F.array(*[F.lit(f) for f in fields])))
    fits = F.lit(True)
    for column, limit in S.TEXT_LIMITS.items():
        fits &= F.coalesce(F.char_length(column) <= limit, F.lit(True))
    lost = F.array_compact(F.array(*[F.when(bad[m], F.lit(m)) for m in sorted(bad)]))
    marked = checked.withColumn("lost", F.when(~F.col("loadable") & (others == 0) & fits, lost))
    repaired = F.col("lost").isNotNull()
    return marked.withColumns({"loadable": F.col("loadable") | repaired,
                               **{m: F.when(~(repaired & bad[m]), F.col(m)) for m in bad}})

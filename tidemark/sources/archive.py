"""The raw archive: every scanned record, valid or not, appended as landed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def archive_raw(checked: DataFrame, as_of: datetime, *more: Column) -> DataFrame:
    """One archive row per scanned record: its id as text or 'unknown', its raw JSON, the load time, and ``more``."""
    return checked.select("source", "batch", "ordinal", F.col("archive_id").alias("external_id"),
                          F.col("raw").alias("raw_json"), F.lit(as_of).cast("timestamp").alias("ingested_at"), *more)


# Stored records are mostly JSON text, which takes about half the space of Spark's default.
COMPRESSION = "zstd"


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it contains.

    Re-running a load rewrites the same (source, batch) partitions in full, so a
    replay or a retried task never duplicates rows.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path, compression=COMPRESSION))

"""Written state of the ingestion jobs: Parquet tables under one state folder.

Append-style tables (archive, rejects, drift log, runs, articles) are written
partitioned by (source, batch) with dynamic partition overwrite, so a replayed
or retried batch replaces its own partitions and never duplicates rows.  Keyed
tables (coins, masters, mappings, checkpoints) are written as a new version
folder per load and never over the version they were read from.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.archive import COMPRESSION, write_partitioned

_VERSION = re.compile(r"^v=(\d+)$")


class StateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _entries(self, path: str) -> list[str]:
        """Names in a folder of whatever file system the path belongs to; none if it doesn't exist."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []

    def _versions(self, table: str) -> list[int]:
        return sorted(int(m.group(1)) for n in self._entries(self.path(table)) if (m := _VERSION.match(n)))

    def latest_version(self, table: str) -> int | None:
        """Number of the newest complete version of a keyed table, or None."""
        return next((v for v in reversed(self._versions(table))
                     if "_SUCCESS" in self._entries(f"{self.path(table)}/v={v}")), None)

    def read_version(self, table: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(table)}/v={version}")

    def read_latest(self, table: str) -> DataFrame | None:
        """The newest complete version of a keyed table, or None."""
        version = self.latest_version(table)
        return None if version is None else self.read_version(table, version)

    def write_version(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return it read back."""
        versions = self._versions(table)
        path = f"{self.path(table)}/v={(versions[-1] + 1) if versions else 0}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return self.spark.read.parquet(path)

    def write_batches(self, table: str, df: DataFrame, partition_by: list[str]) -> None:
        write_partitioned(df, self.path(table), partition_by)

    def read(self, table: str) -> DataFrame | None:
        """All rows of a table, or None if none were ever written."""
        filled = any(not name.startswith("_") for name in self._entries(self.path(table)))
        return self.spark.read.parquet(self.path(table)) if filled else None

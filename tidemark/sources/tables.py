"""Load the landed tables from a folder of Parquet files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_TIMES = {"market_pages": "fetched_at", "csv_lines": "landed_at", "feed_pages": "fetched_at"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, root).market_pages``.

    With ``landed_before``, what had landed by then.
    """

    def __init__(self, spark: SparkSession, root: str, landed_before: datetime | None = None):
        self.landed_before = landed_before
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            table = load_table(self.spark, self.root, name)
            if self.landed_before is not None and name in LANDING_TIMES:
                table = table.filter(F.col(LANDING_TIMES[name]) < F.lit(self.landed_before))
            self._cache[name] = table
        return self._cache[name]

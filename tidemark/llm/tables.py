"""Reading corpus tables and cutting lineage with tables written to the shared folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import shared_dir

WORD_SPLIT = "[\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later stages start from the written files, so a lost executor costs no more
    than its own tasks.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_uri(spark: SparkSession, label: str) -> str:
    """URI of a new folder in the shared folder, for files that tasks write themselves."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", files.makeQualified(path).toString())


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; a null text has none."""
    return F.coalesce(text.cast("binary"), F.lit(b""))

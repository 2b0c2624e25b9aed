"""Turn a table of documents into packed token sequences for training.

Each stage takes all documents that the one before it kept, is written as
Parquet, and is read again by the next.  Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.near_copies import judged_copies, row_key
from tidemark.llm.quality_outliers import good_documents
from tidemark.llm.secret_spans import fit_tagger, mask_secrets
from tidemark.llm.sequence_packing import TOKENIZER_FILE, pack_sequences
from tidemark.llm.source_mix import mixed_documents
from tidemark.llm.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far out for their language and source."""
    return good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near copies one document, that with the smallest id."""
    judged = stored(judged_copies(docs), "judged-copies")
    rows = docs.withColumn("_row", row_key())
    gone = judged.filter("not first").select("row")
    kept = rows.join(gone, rows["_row"] == gone.row, "left_anti")
    # Rows that repeat both id and text are copies too; there are usually none, so only they are moved.
    repeated = judged.filter("first and uses > 1").select("row")
    if not repeated.isEmpty():
        once = kept.join(repeated, kept["_row"] == repeated.row, "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, kept["_row"] == repeated.row, "left_anti").unionByName(once)
    return kept.drop("_row")


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; all documents stay."""
    clean = mask_secrets(docs, fit_tagger(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; returns the pieces and their places."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("secret_scans", secret_scans),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

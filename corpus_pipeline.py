"""Corpus preparation for language model training, from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with their columns; the last one returns token ids.  ``run`` writes each
stage's result as Parquet under the shared checkpoint folder and gives it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import free_name
from tessera.llm.decontamination import decontaminate
from tessera.llm.lines import dedup_lines
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.pieces import MODEL, encode_pieces
from tessera.llm.quality import with_quality
from tessera.session import job_dir, table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike every language of the corpus.

    Null and empty texts go; rows that repeat an id are judged each by its own text.
    """
    quality = free_name(docs, "_quality")
    return with_quality(docs, quality_col=quality).filter(F.col(quality)["kept"]).drop(quality)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that an earlier document or line has; documents that lose all their words go.

    Null and empty texts stay as they are; rows that repeat an id lose the same lines.
    """
    removed = free_name(docs, "_removed")
    cut = dedup_lines(docs, removed_col=removed).filter((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.drop(removed).withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (similarity 0.8 or more), that with the smallest id.

    Null and empty texts are like no other and stay.  Rows that repeat an id are one document.
    """
    # At a similarity of 0.8, 30 bands of 5 miss about 1 pair in 150,000.
    dropped = near_duplicates(docs, percent=80, bands=30, rows=5).filter(~F.col("kept")).select(F.col("doc_id").alias("dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold test items; null and empty texts hold none and stay."""
    return decontaminate(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def piece_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of what is left; the model file lies in the folder that TOKENIZER_DIR names.

    An empty text has no ids, a null one null; repeated rows are encoded each.
    """
    return encode_pieces(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).select("doc_id", "_pieces.*")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = job_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table that is written
before the next one reads it. All but the last return the columns of ``documents``.
Documents whose words have all been removed as repeats go with them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.llm import jaccard_join, line_dedup, packing, quality_rules, suffix_dedup
from clinistar.session import scratch_dir
from clinistar.sources.tables import read_table


def _with_words(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without runs of lines that stand in an earlier document; none that this empties."""
    return _with_words(line_dedup.remove_repeated_lines(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages that stand in an earlier document; none that this empties."""
    return _with_words(suffix_dedup.remove_repeated_passages(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The places of all documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the last one's table."""
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_dir(spark)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

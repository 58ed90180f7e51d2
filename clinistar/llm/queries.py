"""The corpus operations applied to a folder of stored tables.

Each job takes ``(spark, tables_dir)``, reads its whole table, and returns one
result. Vocabulary files are looked for in the folder ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.llm import (
    jaccard_join, line_dedup, packing, perplexity, perspectives, phrase_index, quality_rules, suffix_dedup, token_counts,
    token_ids, vector_search, whitening,
)
from clinistar.sources.tables import read_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return token_ids.round_trip(read_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without runs of lines that stand earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs.withColumn("n_lines", F.size(F.split("text", "\n")))).select(
        "doc_id", "n_lines", "text")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing 100-byte passages that stand earlier does to every document."""
    return suffix_dedup.repeat_report(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = vector_search.quantized(read_table(spark, tables_dir, "embeddings"))
    return vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links of 90% similarity over their 3-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"), n=3, percent=90)


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the text labelled good and not toxic."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return perplexity.score_documents(read_table(spark, tables_dir, "documents"), trusted)


def conversation_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered for each of its participants."""
    return perspectives.participant_views(read_table(spark, tables_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ten words in a row of a benchmark item."""
    found = phrase_index.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its sixteen directions of largest variance, scaled to unit variance.

    Components become 64ths, moved up so that none is negative.
    """
    vectors = vector_search.quantized(read_table(spark, tables_dir, "embeddings"), 64)
    moved = vectors.withColumn("vector", F.transform("vector", lambda v: v + 1_000_000))
    return whitening.whiten(moved).withColumn("deviation", F.expr("try_cast(deviation as long)"))

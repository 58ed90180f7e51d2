"""Token counts of whole texts, without producing the tokens."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.llm.bpe import Encoder, vocabulary
from clinistar.llm.texts import with_text_columns


@lru_cache(maxsize=4)
def _counter(path: str) -> Encoder:
    return Encoder(vocabulary(path), symbols=lambda symbols, merges: len(symbols) - merges,
                   token=lambda _: 1, total=sum)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """Tokens of every document's whole text, by the vocabulary file given.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row. A
    word's tokens are its bytes less its merges. A null or empty text has 0
    tokens; repeated rows and null ids are kept; other columns are ignored.
    """
    def compute(texts: list[str]) -> list[list]:
        counter = _counter(vocabulary_path)
        return [[counter(text) for text in texts]]

    counted = with_text_columns(
        docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")),
        "n_tokens long", compute)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Joins that stay balanced when one key holds a large share of the rows.

A patient can own a large share of a fact's rows. A plain shuffle join sends
all of that patient's rows to one task. Here such hot keys are found from
per-key counts, and only their rows are spread: the large side's rows of a
hot key get a salt from another column, and the small side's rows of that
key are repeated once per salt value. Other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of all rows.
HOT_SHARE = 0.01
# Tasks a hot key's rows are spread over.
SALT_BUCKETS = 16


def hot_keys(counts: DataFrame, key: str, count_col: str, share: float = HOT_SHARE) -> list:
    """Keys whose count exceeds ``share`` of the total.

    At most ``1 / share`` keys can qualify, so the list that reaches the
    driver is bounded whatever the data size.
    """
    total = counts.agg(F.sum(count_col).alias("n")).first()["n"] or 0
    if total == 0:
        return []
    bound = int(1 / share) + 1
    rows = (counts.where(F.col(count_col) > F.lit(total * share))
            .select(key).where(F.col(key).isNotNull()).limit(bound).collect())
    return [r[key] for r in rows]


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: list, spread_by: str,
                how: str = "inner", buckets: int = SALT_BUCKETS) -> DataFrame:
    """``big.join(small, key, how)`` with each hot key's rows spread over
    ``buckets`` tasks by a hash of ``spread_by`` (a column of ``big``)."""
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    salted_big = big.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(spread_by), F.lit(buckets))).otherwise(F.lit(0)))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt", F.explode(salts))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")

"""Per-group top-k rendered as JSON array text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_json(counts: DataFrame, group: str, value: str, measure: str,
               k: int = 3, alias: str = "top") -> DataFrame:
    """For each ``group``: the ``k`` values with the largest ``measure``, ties
    by value ascending, as JSON array text (largest first, no spaces).

    ``row_number() <= k`` is planned as a window group limit, which trims each
    group to k rows per partition before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc(), F.col(value).asc())
    ranked = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return (ranked.groupBy(group)
            .agg(F.array_sort(F.collect_list(F.struct("_rank", value))).alias("_top"))
            .select(group, F.to_json(F.transform("_top", lambda s: s[value])).alias(alias)))

"""Data-quality checks that report violations without changing any row.

Parquet tables cannot enforce keys, NOT NULL or CHECK constraints, so each
intended constraint becomes a job that lists or counts its violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_PATIENT_ID = "Error: Missing Patient ID in Patient Table"
CLEAN = "Data is clean"


def check_nulls(df: DataFrame, key: str = "patient_id") -> DataFrame:
    """One row: ``missing_count`` of NULL keys and a status message."""
    return (df.agg(F.count_if(F.col(key).isNull()).alias("missing_count"))
            .select(F.when(F.col("missing_count") > 0, F.lit(MISSING_PATIENT_ID))
                    .otherwise(F.lit(CLEAN)).alias("status"), "missing_count"))


def duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values (the last of ``keys`` non-NULL) found in more than one row,
    with their ``row_count``; leading keys group, e.g. by table.

    The count aggregates map-side first, so a key repeated many times is
    reduced before the shuffle.
    """
    return (df.where(F.col(keys[-1]).isNotNull()).groupBy(*keys).agg(F.count("*").alias("row_count"))
            .where(F.col("row_count") > 1))


def orphans(child: DataFrame, parent: DataFrame, keys: list[str], parent_key: str) -> DataFrame:
    """Child rows whose last key is non-NULL and equals no parent key, counted
    per ``keys`` as ``orphan_rows``.

    Child rows are counted per key before the anti-join, so the join sees one
    row per key however skewed the child is.
    """
    key = keys[-1]
    per_key = (child.where(F.col(key).isNotNull()).groupBy(*keys)
               .agg(F.count("*").alias("orphan_rows")))
    known = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return per_key.join(known, key, "left_anti").select(*keys, "orphan_rows")


def violations(df: DataFrame, rule) -> DataFrame:
    """Rows for which ``rule`` is false (a NULL result passes)."""
    return df.where(~F.coalesce(rule, F.lit(True)))


def text_lengths(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """One row per (row, limited column): ``table_name``, ``column_name``,
    ``max_length`` and the value's length in characters (Unicode code points)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("max_length"),
                               F.char_length(F.col(c)).alias("length")) for c, n in limits.items()])
    return df.select(F.lit(table_name).alias("table_name"), F.explode(cells).alias("cell")).select(
        "table_name", "cell.column_name", "cell.max_length", "cell.length")


def length_report(lengths: DataFrame) -> DataFrame:
    """Per (table, column): rows over the limit and the longest value.

    The aggregation has a map-side partial step, so each task sends one row
    per column however large the tables are.
    """
    return (lengths.groupBy("table_name", "column_name", "max_length")
            .agg(F.count_if(F.col("length") > F.col("max_length")).cast("bigint").alias("over_limit"),
                 F.max("length").cast("int").alias("longest"))
            .select("table_name", "column_name", F.col("max_length").cast("int").alias("max_length"),
                    "over_limit", "longest"))

"""Type-1 upserts for tables stored as Parquet.

An upsert keeps every target row whose key is NULL or absent from the source
and adds the source rows: matched rows are overwritten as a whole, unmatched
source rows inserted, nothing deleted. Expressed as an anti-join plus a union,
it is one shuffle on the key and needs no row-level update support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order_by``
    tuple, compared left to right.

    ``max_by`` has a map-side partial step, so a key repeated many times (a
    bundle loaded twice, a hot id) is reduced before the shuffle.
    """
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order_by]))
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(best.alias("_latest"))
            .select(*[F.col("_latest")[c].alias(c) for c in cols]))


def upsert(target: DataFrame, source: DataFrame, key: str,
           evolve: bool = False) -> DataFrame:
    """Merge ``source`` (one row per non-NULL key) into ``target``.

    Target rows with a NULL key never match and stay, repeats included. With
    ``evolve``, columns only the source has are added and read NULL in kept
    target rows; otherwise the source is cast to the target's columns.
    """
    source = source.where(F.col(key).isNotNull())
    keys = source.select(key)
    kept = target.join(keys, on=key, how="left_anti")
    if evolve:
        return kept.unionByName(source, allowMissingColumns=True)
    cast = [F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in target.schema.fields]
    return kept.unionByName(source.select(*cast))


def observed_upsert(target: DataFrame, source: DataFrame, key: str, evolve: bool = False,
                    target_is_empty: bool = False):
    """:func:`upsert` that also measures itself while it is written.

    Returns ``(result, observation)``; once an action (the write) has run,
    ``observation.get`` holds ``rows_total``, ``rows_inserted`` (distinct
    source keys absent from the target) and ``rows_updated`` (present). The
    metrics are gathered in the writing stage itself, so no extra pass or job
    is needed, and a retried task is counted once.
    """
    source = source.where(F.col(key).isNotNull())
    if target_is_empty:
        flagged = source.withColumn("_matched", F.lit(None).cast("boolean"))
        if evolve:
            combined = flagged.withColumn("_from_source", F.lit(True))
        else:
            cast = [F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in target.schema.fields]
            combined = flagged.select(*cast, "_matched", F.lit(True).alias("_from_source"))
    else:
        # Keys of the source that the target holds. The target is first
        # semi-joined with the source keys, so only matching keys are
        # deduplicated; when the source is small, adaptive execution broadcasts
        # its keys and the target is filtered where it is read, unshuffled.
        known = (target.join(source.select(key), key, "left_semi").select(key).distinct()
                 .withColumn("_matched", F.lit(True)))
        flagged = source.join(known, key, "left")
        kept = (target.join(source.select(key), on=key, how="left_anti")
                .withColumn("_matched", F.lit(None).cast("boolean")))
        if evolve:
            combined = (kept.withColumn("_from_source", F.lit(False))
                        .unionByName(flagged.withColumn("_from_source", F.lit(True)),
                                     allowMissingColumns=True))
        else:
            cast = [F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in target.schema.fields]
            combined = (kept.withColumn("_from_source", F.lit(False))
                        .unionByName(flagged.select(*cast, "_matched", F.lit(True).alias("_from_source"))))
    obs = Observation()
    measured = combined.observe(
        obs,
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("_from_source") & F.col("_matched").isNull()).alias("rows_inserted"),
        F.count_if(F.col("_from_source") & F.col("_matched")).alias("rows_updated"))
    return measured.drop("_matched", "_from_source"), obs

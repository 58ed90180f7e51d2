"""Point-in-time reads and retention over appended load history.

A history table holds every stored version of a row, one per load, with the
load time in ``loaded_at``. These operators recover the table as it stood at
a moment and expire versions superseded long ago.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ts(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def as_of(history: DataFrame, key: str, at=None, loaded_at: str = "loaded_at") -> DataFrame:
    """Per key, the rows with the greatest load time not after ``at`` (all
    loads when ``at`` is None). Exact repeats appear once; different rows tied
    at that time all appear. Keys first loaded after ``at`` are absent.

    This is also the result of replaying the loads in time order as upserts
    that replace all rows of the keys they hold.
    """
    rows = history if at is None else history.where(F.col(loaded_at) <= _ts(at))
    latest = F.max(loaded_at).over(Window.partitionBy(key))
    return (rows.distinct()
            .withColumn("_latest", latest)
            .where(F.col(loaded_at) == F.col("_latest"))
            .drop("_latest"))


def retention(history: DataFrame, key: str, now, days: int = 365,
              loaded_at: str = "loaded_at") -> DataFrame:
    """Drop versions superseded before ``now - days``; never drop current ones.

    A row is superseded at the next greater load time of its key. The
    versions (key, load time) are ranked once, then joined back to the rows.
    """
    cutoff = _ts(now) - F.make_interval(days=F.lit(days))
    versions = (history.select(key, loaded_at).distinct()
                .withColumn("_superseded_at",
                            F.lead(loaded_at).over(Window.partitionBy(key).orderBy(loaded_at))))
    keep = versions.where(F.col("_superseded_at").isNull() | (F.col("_superseded_at") >= cutoff))
    return history.join(keep.select(key, loaded_at), [key, loaded_at], "left_semi").select(*history.columns)

"""Encounters in time: episodes of care, and how many are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinistar.plans.readmissions import PERIOD, micros

# Encounters are first joined within spans of time, so that a busy patient's are spread over tasks.
SPAN = 12 * PERIOD


def _linked(rows: DataFrame, keys: list[str], gap: int, name: str) -> DataFrame:
    """``rows`` with a number, per ``keys``, for each chain of intervals (``begin, finish``) that
    overlap or follow within ``gap``."""
    order = Window.partitionBy(*keys).orderBy("begin", "finish")
    reached = F.max("finish").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("apart", F.coalesce(F.col("begin") > reached + gap, F.lit(False)).cast("int"))
            .withColumn(name, F.sum("apart").over(order)).drop("apart"))


def merged_intervals(rows: DataFrame, key: list[str], gap: int) -> tuple[DataFrame, DataFrame]:
    """Chains of intervals that overlap or follow each other within ``gap`` microseconds, per ``key``.

    Returns ``rows`` with ``span, part`` and, for each of these parts, the ``first`` and ``last``
    moment of its chain. A span of time holds few parts that are further apart than the
    gap, so joining them is little work even where a key has many rows.
    """
    parts = _linked(rows.withColumn("span", F.floor(F.col("begin") / SPAN)), [*key, "span"], gap, "part")
    each = parts.groupBy(*key, "span", "part").agg(F.min("begin").alias("begin"), F.max("finish").alias("finish"))
    chain = Window.partitionBy(*key, "chain")
    whole = _linked(each, key, gap, "chain").select(
        *key, "span", "part", F.min("begin").over(chain).alias("first"), F.max("finish").over(chain).alias("last"))
    return parts, whole


def _moment(micro: F.Column) -> F.Column:
    return F.timestamp_add("MICROSECOND", micro, F.lit("1970-01-01").cast("timestamp_ntz"))


def care_episodes(encounters: DataFrame, gap: int = PERIOD) -> DataFrame:
    """``patient_id, episode_start, episode_end, encounters`` of each patient's finished encounters,
    merged where they overlap or start at most ``gap`` microseconds after another's end."""
    used = (encounters.where("status = 'finished' AND patient_id IS NOT NULL AND start_date <= end_date")
            .select("patient_id", "encounter_id", micros("start_date").alias("begin"), micros("end_date").alias("finish")).distinct())
    parts, whole = merged_intervals(used, ["patient_id"], gap)
    return (parts.join(whole, ["patient_id", "span", "part"]).select("patient_id", "first", "last", "encounter_id").distinct()
            .groupBy("patient_id", "first", "last").agg(F.count("*").alias("encounters"))
            .select("patient_id", _moment(F.col("first")).alias("episode_start"), _moment(F.col("last")).alias("episode_end"), "encounters"))


def peak_occupancy(encounters: DataFrame) -> DataFrame:
    """``encounter_type, month, peak_open, peak_at``: the most finished encounters of a type open at
    one moment of each month, and the first such moment.

    Starts count up and ends down. Sums run within a month, each beginning with what the
    months before it left open, so a type's encounters are spread over its months.
    """
    used = (encounters.where("status = 'finished' AND start_date < end_date")
            .select("type", "encounter_id", micros("start_date").alias("begin"), micros("end_date").alias("finish")).distinct())
    # Rows of one encounter that overlap or touch are open as one.
    runs = _linked(used, ["type", "encounter_id"], 0, "part").groupBy("type", "encounter_id", "part").agg(
        F.min("begin").alias("begin"), F.max("finish").alias("finish"))
    change = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("n")), F.struct(F.col("finish").alias("at"), F.lit(-1).alias("n")))
    changes = (runs.select("type", F.explode(change).alias("c")).groupBy("type", _moment(F.col("c.at")).alias("at")).agg(F.sum("c.n").alias("n"))
               .withColumn("month", F.trunc("at", "month")))
    months = changes.groupBy("type", "month").agg(F.sum("n").alias("n"))
    by_month = Window.partitionBy("type").orderBy("month")
    # What is open at the end of a month is open from the first moment of all months up to the next change.
    left = months.select("type", "month", F.sum("n").over(by_month).alias("n"), F.lead("month").over(by_month).alias("next")).where("n > 0")
    later = left.select("type", "n", F.explode(F.sequence(F.add_months("month", 1), F.col("next"), F.expr("interval 1 month"))).alias("month"))
    opening = later.select("type", F.col("month").cast("timestamp_ntz").alias("at"), "n", "month")
    running = Window.partitionBy("type", "month").orderBy("at")
    open_at = (changes.unionByName(opening).groupBy("type", "month", "at").agg(F.sum("n").alias("n"))
               .withColumn("open", F.sum("n").over(running)))
    return (open_at.groupBy("type", "month").agg(F.min(F.struct((-F.col("open")).alias("less"), "at")).alias("peak"))
            .where("peak.less < 0")
            .select(F.col("type").alias("encounter_type"), F.date_format("month", "yyyy-MM").alias("month"),
                    (-F.col("peak.less")).alias("peak_open"), F.col("peak.at").alias("peak_at")))

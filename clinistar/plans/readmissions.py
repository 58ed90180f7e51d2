"""Encounters followed by another one of the same patient within 30 days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PERIOD = 30 * 24 * 3600 * 1_000_000  # microseconds


def micros(at: str | F.Column) -> F.Column:
    """A wall-clock time as microseconds since 1970."""
    at = F.col(at) if isinstance(at, str) else at
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), at.cast("timestamp_ntz"))


def followed_ends(encounters: DataFrame) -> DataFrame:
    """``type, encounter_id, patient_id, at`` (end in microseconds) of finished encounters
    followed by another one of their patient that starts from their end to 30 days later.

    Starts and ends are put in order per patient and 30-day period, so a patient
    with many encounters is spread over many tasks and no pairs are formed. A
    start also stands in the period before its own, where it may follow an end.
    """
    period = lambda at: F.floor(at / F.lit(PERIOD))
    starts = (encounters.where("patient_id IS NOT NULL AND start_date IS NOT NULL")
              .select("patient_id", micros("start_date").alias("at"), F.lit(0).alias("is_end"), "encounter_id",
                      F.lit(None).cast("string").alias("type")).distinct()
              .withColumn("period", F.explode(F.array(period(F.col("at")), period(F.col("at")) - 1))))
    ends = (encounters.where("status = 'finished' AND patient_id IS NOT NULL AND end_date IS NOT NULL")
            .select("patient_id", micros("end_date").alias("at"), F.lit(1).alias("is_end"), "encounter_id", "type")
            .distinct().withColumn("period", period(F.col("at"))))
    # Latest first: what comes before an end in this order starts at or after it.
    order = Window.partitionBy("patient_id", "period").orderBy(F.desc("at"), "is_end", "encounter_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.when(F.col("is_end") == 0, F.struct("at", "encounter_id"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    near = (starts.unionByName(ends)
            .withColumn("next", F.last(start, ignorenulls=True).over(before))
            # The next start of another encounter than the next one's, carried along runs of one encounter.
            .withColumn("other", F.last(F.when((F.col("is_end") == 0) & (F.col("next.encounter_id") != F.col("encounter_id")),
                                               F.col("next.at")), ignorenulls=True).over(so_far)))
    follows = F.when(F.col("next.encounter_id") != F.col("encounter_id"), F.col("next.at")).otherwise(F.col("other"))
    return near.where((F.col("is_end") == 1) & (follows - F.col("at") <= PERIOD)).select("type", "encounter_id", "patient_id", "at")


def readmissions(encounters: DataFrame) -> DataFrame:
    """Per encounter type, distinct finished encounters and the share followed
    by another encounter that starts from their end to 30 days later."""
    finished = encounters.where("status = 'finished'")
    followed = followed_ends(encounters).select("type", "encounter_id", F.lit(True).alias("followed"))
    each = (finished.select("type", "encounter_id", F.lit(False).alias("followed")).unionByName(followed)
            .groupBy("type", "encounter_id").agg(F.max("followed").alias("followed")))
    return (each.groupBy(F.col("type").alias("encounter_type"))
            .agg(F.count("*").alias("finished_encounters"), F.count_if("followed").alias("readmitted"))
            .withColumn("readmission_share", F.col("readmitted") / F.col("finished_encounters")))

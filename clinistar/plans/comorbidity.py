"""Condition types that occur together in the same patients."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comorbid_conditions(conditions: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of types that at least ``min_support`` of the patients both have, with their lift.

    Types that too few patients have can't be in a pair and go first. Patients with the
    same types then count as one set with a weight, so pairs are formed per distinct set.
    """
    held = conditions.where("patient_id IS NOT NULL AND type IS NOT NULL").select("patient_id", "type").distinct()
    total = held.select(F.count_distinct("patient_id")).scalar()
    least = F.lit(Decimal(str(min_support))) * total
    frequent = held.groupBy("type").agg(F.count("*").alias("patients")).where(F.col("patients") >= least)
    sets = (held.join(frequent.select("type"), "type").groupBy("patient_id").agg(F.array_sort(F.collect_list("type")).alias("types"))
            .groupBy("types").agg(F.count("*").alias("weight")))
    pairs = (sets.select("types", "weight", F.posexplode("types").alias("at", "condition_a"))
             .select("weight", "condition_a", F.explode(F.slice("types", F.col("at") + 2, F.size("types"))).alias("condition_b"))
             .groupBy("condition_a", "condition_b").agg(F.sum("weight").alias("patients_both")))
    a, b = (frequent.select(F.col("type").alias(f"condition_{x}"), F.col("patients").alias(f"patients_{x}")) for x in "ab")
    lift = F.col("patients_both").cast("double") * total / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return (pairs.join(a, "condition_a").join(b, "condition_b").where(F.col("patients_both") >= least)
            .select("condition_a", "condition_b", "patients_a", "patients_b", "patients_both", lift.alias("lift")))

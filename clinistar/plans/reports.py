"""Standard reports over the star schema.

All are aggregations with a map-side partial step, so a patient or type that
holds a large share of the rows is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.functions.json import text
from clinistar.functions.numeric import percent
from clinistar.functions.time import month_label


def patient_demographics(patients: DataFrame) -> DataFrame:
    """Patients (non-NULL ids, repeats counted) by gender, age, city and state,
    largest groups first. NULL is a group; values are not normalised."""
    return (patients.groupBy("gender", "age", "city", "state")
            .agg(F.count("patient_id").alias("patient_count"))
            .orderBy(F.col("patient_count").desc(), "gender", "age", "city", "state"))


def encounter_duration(encounters: DataFrame) -> DataFrame:
    """Mean encounter duration per status in seconds and in minutes; NULL
    durations are ignored, negative ones included."""
    return (encounters.groupBy("status")
            .agg(F.avg(F.col("duration").cast("double")).alias("avg_duration_sec"))
            .withColumn("avg_duration_min", F.col("avg_duration_sec") / 60.0))


def common_conditions(conditions: DataFrame) -> DataFrame:
    """Condition records per condition type, most common first, no limit."""
    return (conditions.groupBy(F.col("type").alias("condition_type"))
            .agg(F.count("condition_id").alias("condition_count"))
            .orderBy(F.col("condition_count").desc()))


def vaccines_not_given(immunizations: DataFrame) -> DataFrame:
    """Per vaccine type: records, records not given (a NULL flag counts as
    given) and their exact share rounded half up to two decimals."""
    return (immunizations.groupBy(F.col("type").alias("vaccine_type"))
            .agg(F.count("*").alias("total_vaccines"),
                 F.count_if(F.col("not_given_vaccine")).alias("not_given_count"))
            .withColumn("not_given_percent", percent("not_given_count", "total_vaccines")))


# Fact tables counted per patient: (output column, id column).
SUMMARY_FACTS = (
    ("total_encounters", "encounter_id"),
    ("total_conditions", "condition_id"),
    ("total_immunizations", "immunization_id"),
    ("total_observations", "observation_id"),
    ("total_diagnostics", "diagnostic_id"),
)


def patient_summary(patients: DataFrame, encounters: DataFrame, conditions: DataFrame,
                    immunizations: DataFrame, observations: DataFrame,
                    diagnostics: DataFrame) -> DataFrame:
    """Per (patient_id, age, gender) of the patient dimension: distinct event
    ids in each of five facts, 0 if none; busiest patients first.

    The facts are unioned and counted per patient before the single join with
    patients, so no patient's events are multiplied across facts. The distinct
    step shuffles on (patient, kind, id), which spreads a hot patient's rows
    over many tasks; the count then has a map-side partial step.
    """
    facts = [encounters, conditions, immunizations, observations, diagnostics]
    events = None
    for (out, key), df in zip(SUMMARY_FACTS, facts):
        part = (df.where(F.col("patient_id").isNotNull() & F.col(key).isNotNull())
                .select("patient_id", F.lit(out).alias("kind"), F.col(key).alias("event_id")))
        events = part if events is None else events.unionByName(part)
    counts = (events.distinct()
              .groupBy("patient_id")
              .agg(*[F.count_if(F.col("kind") == out).alias(out) for out, _ in SUMMARY_FACTS]))
    people = patients.select("patient_id", "age", "gender").distinct()
    joined = people.join(counts, "patient_id", "left")
    return (joined.select("patient_id", "age", "gender",
                          *[F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out)
                            for out, _ in SUMMARY_FACTS])
            .orderBy(F.col("total_encounters").desc(), "patient_id"))


def encounters_by_month(encounters: DataFrame) -> DataFrame:
    """Encounters per patient (as stored) and wall-clock month 'yyyy-MM' of the
    start; a NULL start gives a NULL month."""
    return (encounters.groupBy("patient_id", month_label("start_date").alias("month"))
            .agg(F.count("*").alias("encounter_count")))


def medication_reasons(med_requests: DataFrame, conditions: DataFrame) -> DataFrame:
    """Prescriptions per medication and the type of the condition they were
    written for.

    Inputs are the latest version of each prescription and condition. A
    prescription's reason reference loses one 'urn:uuid:' or 'Condition/'
    prefix and is matched to a condition id; an unmatched or missing reason
    gives a NULL condition type. Counts distinct prescriptions and patients.
    """
    reason = F.regexp_replace("reason", r"^(urn:uuid:|Condition/)", "")
    rx = med_requests.select("med_req_id", "patient_id", "medication", reason.alias("condition_id"))
    cond = conditions.select("condition_id", "condition_type")
    return (rx.join(cond, "condition_id", "left")
            .groupBy("medication", "condition_type")
            .agg(F.count_distinct("med_req_id").alias("prescriptions"),
                 F.count_distinct("patient_id").alias("patients"))
            .orderBy(F.col("prescriptions").desc()))


def care_plan_activities(care_plans: DataFrame) -> DataFrame:
    """Planned activities per care plan type and activity status.

    Input is the latest version of each care plan; each element of its
    ``details`` (the plan's activities) is one activity, whose status is
    ``detail.status`` (NULL when missing). Counts activities and distinct plans.
    """
    acts = care_plans.select("care_plan_id", "care_plan_type", F.explode("details").alias("activity"))
    return (acts.groupBy("care_plan_type", text("activity", "$.detail.status").alias("activity_status"))
            .agg(F.count("*").alias("activities"), F.count_distinct("care_plan_id").alias("care_plans"))
            .orderBy(F.col("activities").desc()))

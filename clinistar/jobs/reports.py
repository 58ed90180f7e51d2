"""Report jobs over the stored star tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.jobs.common import AS_OF, table, warehouse_for
from clinistar.operators.entries import typed_entries
from clinistar.plans.star import extract, latest_source
from clinistar.session import materialize
from clinistar.plans import reports
from clinistar.plans.demographics import top_by_demographic
from clinistar.plans.forecast import forecast_volumes
from clinistar.plans.readmissions import readmissions


def patient_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients by gender, age, city and state, largest groups first."""
    return reports.patient_demographics(table(spark, tables_dir, "patient_dim"))


def encounter_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean encounter duration per status, in seconds and minutes."""
    return reports.encounter_duration(table(spark, tables_dir, "encounter_fact"))


def common_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition records per type, most common first."""
    return reports.common_conditions(table(spark, tables_dir, "condition_fact"))


def vaccines_not_given(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vaccine type, records and the share recorded as not given."""
    return reports.vaccines_not_given(table(spark, tables_dir, "immunization_fact"))


def _summary_inputs(spark, tables_dir):
    names = ["patient_dim", "encounter_fact", "condition_fact", "immunization_fact",
             "observation_fact", "diagnostic_fact"]
    return [table(spark, tables_dir, n) for n in names]


def patient_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, distinct encounters, conditions, immunizations,
    observations and diagnostic reports; busiest patients first."""
    return reports.patient_summary(*_summary_inputs(spark, tables_dir))


MONTHLY_SUMMARY = "fact.encounter_summary"


def encounters_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters per patient and month, stored as the monthly summary table
    (replaced on each run, never appended)."""
    wh = warehouse_for(spark, tables_dir)
    path = wh.write_version(reports.encounters_by_month(table(spark, tables_dir, "encounter_fact")),
                            MONTHLY_SUMMARY)
    wh.publish({MONTHLY_SUMMARY: path}, {MONTHLY_SUMMARY: "Encounters per patient and month"})
    return spark.read.parquet(path)


def _demographic(spark, tables_dir, column, **filters):
    return top_by_demographic(spark, table(spark, tables_dir, "patient_dim"),
                              table(spark, tables_dir, "condition_fact"),
                              table(spark, tables_dir, "procedure_fact"),
                              table(spark, tables_dir, "diagnostic_fact"), column, **filters)


def demographic_top(spark: SparkSession, tables_dir: str, demographic_column: str = "gender") -> DataFrame:
    """Top three conditions, procedures and diagnoses per value of a column."""
    return _demographic(spark, tables_dir, demographic_column)


def demographic_top_by_condition(spark: SparkSession, tables_dir: str, demographic_column: str = "city",
                                 condition_filter: str = "Asthma") -> DataFrame:
    """As :func:`demographic_top`, for the patients having a given condition."""
    return _demographic(spark, tables_dir, demographic_column, condition_filter=condition_filter)


def demographic_top_by_dates(spark: SparkSession, tables_dir: str, demographic_column: str = "state",
                             start_date: str = "2015-01-01", end_date: str = "2019-12-31") -> DataFrame:
    """As :func:`demographic_top`, for events in a date range."""
    return _demographic(spark, tables_dir, demographic_column, start_date=start_date, end_date=end_date)


REPORTS = {
    "patient_demographics": "analytics.patient_demographics",
    "encounter_duration": "analytics.encounter_duration",
    "common_conditions": "analytics.common_conditions",
    "vaccines_not_given": "analytics.vaccines_not_given",
    "patient_summary": "analytics.patient_summary",
    "encounters_by_month": MONTHLY_SUMMARY,
}


def analytics_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and store the six standard reports from one version of the
    star; one row per report with its row count."""
    patients, encounters, conditions, immunizations, observations, diagnostics = _summary_inputs(spark, tables_dir)
    frames = {
        "patient_demographics": reports.patient_demographics(patients),
        "encounter_duration": reports.encounter_duration(encounters),
        "common_conditions": reports.common_conditions(conditions),
        "vaccines_not_given": reports.vaccines_not_given(immunizations),
        "patient_summary": reports.patient_summary(patients, encounters, conditions, immunizations,
                                                   observations, diagnostics),
        "encounters_by_month": reports.encounters_by_month(encounters),
    }
    wh = warehouse_for(spark, tables_dir)
    versions = {REPORTS[name]: wh.write_version(df, REPORTS[name]) for name, df in frames.items()}
    wh.publish(versions)
    counts = [spark.read.parquet(versions[REPORTS[name]]).agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("report_name"), "row_count") for name in frames]
    return reduce(lambda a, b: a.unionByName(b), counts)


def encounter_volume_forecast(spark: SparkSession, tables_dir: str, horizon: int = 12,
                              end: str = AS_OF) -> DataFrame:
    """Forecast monthly encounters per encounter type for the months from ``end`` on."""
    return forecast_volumes(table(spark, tables_dir, "encounter_fact"), horizon, end)


# Reference SQL (DuckDB, over the stored tables as views) stating what the
# report jobs return; the tests compare each job with it.

PATIENT_DEMOGRAPHICS_SQL = """
SELECT gender, age, city, state, count(patient_id) AS patient_count
FROM patient_dim GROUP BY gender, age, city, state ORDER BY patient_count DESC
"""

ENCOUNTER_DURATION_SQL = """
SELECT status, avg(duration) AS avg_duration_sec, avg(duration) / 60.0 AS avg_duration_min
FROM encounter_fact GROUP BY status
"""

COMMON_CONDITIONS_SQL = """
SELECT type AS condition_type, count(condition_id) AS condition_count
FROM condition_fact GROUP BY type ORDER BY condition_count DESC
"""

VACCINES_NOT_GIVEN_SQL = """
SELECT type AS vaccine_type, count(*) AS total_vaccines,
       count(*) FILTER (WHERE not_given_vaccine) AS not_given_count,
       ((count(*) FILTER (WHERE not_given_vaccine) * 20000 + count(*)) // (2 * count(*))) / 100.0
           AS not_given_percent
FROM immunization_fact GROUP BY type
"""

PATIENT_SUMMARY_SQL = """
WITH people AS (SELECT DISTINCT patient_id, age, gender FROM patient_dim),
e AS (SELECT patient_id, count(DISTINCT encounter_id) n FROM encounter_fact GROUP BY 1),
c AS (SELECT patient_id, count(DISTINCT condition_id) n FROM condition_fact GROUP BY 1),
i AS (SELECT patient_id, count(DISTINCT immunization_id) n FROM immunization_fact GROUP BY 1),
o AS (SELECT patient_id, count(DISTINCT observation_id) n FROM observation_fact GROUP BY 1),
d AS (SELECT patient_id, count(DISTINCT diagnostic_id) n FROM diagnostic_fact GROUP BY 1)
SELECT p.patient_id, p.age, p.gender,
       coalesce(e.n, 0)::BIGINT AS total_encounters, coalesce(c.n, 0)::BIGINT AS total_conditions,
       coalesce(i.n, 0)::BIGINT AS total_immunizations, coalesce(o.n, 0)::BIGINT AS total_observations,
       coalesce(d.n, 0)::BIGINT AS total_diagnostics
FROM people p
LEFT JOIN e ON e.patient_id = p.patient_id LEFT JOIN c ON c.patient_id = p.patient_id
LEFT JOIN i ON i.patient_id = p.patient_id LEFT JOIN o ON o.patient_id = p.patient_id
LEFT JOIN d ON d.patient_id = p.patient_id
ORDER BY total_encounters DESC
"""

ENCOUNTERS_BY_MONTH_SQL = """
SELECT patient_id, strftime(start_date, '%Y-%m') AS month, count(*) AS encounter_count
FROM encounter_fact GROUP BY 1, 2
"""


def _demographic_sql(column: str, where: str, cohort: str = "") -> str:
    """Plain left-join form of the demographic report, counting distinct ids."""
    kept = f"""
    kept AS (
      SELECT CAST(p.{column} AS VARCHAR) AS demographic, c.type AS ct, c.condition_id AS cid,
             pr.type AS pt, pr.procedure_id AS pid, d.type AS dt, d.diagnostic_id AS did
      FROM patient_dim p
      LEFT JOIN {cohort or 'condition_fact'} c ON c.patient_id = p.patient_id
      LEFT JOIN procedure_fact pr ON pr.patient_id = p.patient_id
      LEFT JOIN diagnostic_fact d ON d.patient_id = p.patient_id
      {where})"""
    def top(t, i, out):
        return f"""
    {out} AS (
      SELECT demographic, to_json(list(t ORDER BY n DESC, t ASC))::VARCHAR AS {out} FROM (
        SELECT demographic, {t} AS t, count(DISTINCT {i}) AS n,
               row_number() OVER (PARTITION BY demographic ORDER BY count(DISTINCT {i}) DESC, {t}) AS rk
        FROM kept WHERE {t} IS NOT NULL AND {i} IS NOT NULL GROUP BY demographic, {t})
      WHERE rk <= 3 GROUP BY demographic)"""
    return f"""
    WITH {kept},
    groups AS (SELECT DISTINCT demographic FROM kept),{top('ct', 'cid', 'common_conditions')},
    {top('pt', 'pid', 'common_procedures')},{top('dt', 'did', 'common_diagnoses')}
    SELECT g.demographic, coalesce(c.common_conditions, '[]') AS common_conditions,
           coalesce(p.common_procedures, '[]') AS common_procedures,
           coalesce(d.common_diagnoses, '[]') AS common_diagnoses
    FROM groups g
    LEFT JOIN common_conditions c ON c.demographic IS NOT DISTINCT FROM g.demographic
    LEFT JOIN common_procedures p ON p.demographic IS NOT DISTINCT FROM g.demographic
    LEFT JOIN common_diagnoses d ON d.demographic IS NOT DISTINCT FROM g.demographic
    """


DEMOGRAPHIC_TOP_SQL = _demographic_sql("gender", "")

DEMOGRAPHIC_TOP_BY_CONDITION_SQL = _demographic_sql(
    "city", "WHERE c.patient_id IS NOT NULL",
    cohort="(SELECT * FROM condition_fact WHERE type = 'Asthma')")

DEMOGRAPHIC_TOP_BY_DATES_SQL = _demographic_sql(
    "state", "WHERE coalesce(c.onset_date, pr.date_performed, d.date_effective) "
             "BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2019-12-31 00:00:00'")

ANALYTICS_REFRESH_SQL = f"""
SELECT 'patient_demographics' AS report_name, (SELECT count(*) FROM ({PATIENT_DEMOGRAPHICS_SQL})) AS row_count
UNION ALL SELECT 'encounter_duration', (SELECT count(*) FROM ({ENCOUNTER_DURATION_SQL}))
UNION ALL SELECT 'common_conditions', (SELECT count(*) FROM ({COMMON_CONDITIONS_SQL}))
UNION ALL SELECT 'vaccines_not_given', (SELECT count(*) FROM ({VACCINES_NOT_GIVEN_SQL}))
UNION ALL SELECT 'patient_summary', (SELECT count(*) FROM ({PATIENT_SUMMARY_SQL}))
UNION ALL SELECT 'encounters_by_month', (SELECT count(*) FROM ({ENCOUNTERS_BY_MONTH_SQL}))
"""


def medication_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescriptions per medication and the condition type they treat, from
    the latest version of each event in the raw bundles."""
    # Both extractors read the same parsed entries: parse the raw layer once.
    entries = materialize(typed_entries(table(spark, tables_dir, "raw_bundles")).where(
        "resource_type IN ('MedicationRequest', 'Condition')"))
    meds = latest_source(extract(entries, "med_req", from_entries=True), "med_req")
    conds = latest_source(extract(entries, "condition", from_entries=True), "condition")
    return reports.medication_reasons(meds, conds)


def care_plan_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned activities per care plan type and activity status, from the
    latest version of each care plan in the raw bundles."""
    entries = typed_entries(table(spark, tables_dir, "raw_bundles")).where("resource_type = 'CarePlan'")
    plans = latest_source(extract(entries, "care_plan", from_entries=True), "care_plan")
    return reports.care_plan_activities(plans)


def readmissions_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encounter type, the share of finished encounters followed by another
    encounter of the same patient within 30 days."""
    return readmissions(table(spark, tables_dir, "encounter_fact"))


READMISSIONS_30D_SQL = """
WITH each AS (
  SELECT f.type, f.encounter_id, bool_or(EXISTS (
    SELECT 1 FROM encounter_fact n
    WHERE n.patient_id = f.patient_id AND n.encounter_id <> f.encounter_id
      AND n.start_date >= f.end_date AND n.start_date <= f.end_date + INTERVAL 720 HOUR)) AS followed
  FROM encounter_fact f WHERE f.status = 'finished' GROUP BY 1, 2)
SELECT type AS encounter_type, count(*) AS finished_encounters, count(*) FILTER (WHERE followed) AS readmitted,
       count(*) FILTER (WHERE followed) / count(*) AS readmission_share
FROM each GROUP BY 1
"""

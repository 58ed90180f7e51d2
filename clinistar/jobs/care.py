"""Jobs on how patients' care unfolds: episodes, returns, joint conditions, counts for a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.jobs.common import table, warehouse_for
from clinistar.jobs.star import patient_schema_evolution
from clinistar.plans import comorbidity, cube, episodes
from clinistar.plans import readmission_risk as risk
from clinistar.plans.research import EVENT_DATES

CUBE = "analytics.dashboard_cube"


def readmission_risk(spark: SparkSession, tables_dir: str, start: str = "2023-01-01", end: str = "2023-12-02") -> DataFrame:
    """The risk of a return within 30 days for each visit of the latest year whose 30 days are over."""
    return risk.readmission_risk(table(spark, tables_dir, "encounter_fact"), start, end)


def comorbid_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of conditions that at least a thousandth of the patients both have, with their lift."""
    return comorbidity.comorbid_conditions(table(spark, tables_dir, "condition_fact"))


def care_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's encounters merged into episodes at least 30 days apart."""
    return episodes.care_episodes(table(spark, tables_dir, "encounter_fact"))


def peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most encounters open at once, per encounter type and month."""
    return episodes.peak_occupancy(table(spark, tables_dir, "encounter_fact"))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and patients by year, gender and state with all subtotals; stored, replacing the earlier cube."""
    wh = warehouse_for(spark, tables_dir)
    facts = {t: table(spark, tables_dir, t) for t in EVENT_DATES}
    path = wh.write_version(cube.event_cube(table(spark, tables_dir, "patient_dim"), facts), CUBE)
    wh.publish({CUBE: path}, {CUBE: "Distinct events and patients by year, gender and state"})
    return spark.read.parquet(path)


def patient_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients' positions for a map, from the dimension with latitude and longitude.

    Rows stored before it had these columns have their position only in ``coords``,
    'POINT(longitude latitude)'. Positions off the globe are left out.
    """
    patients = patient_schema_evolution(spark, tables_dir).where("patient_id IS NOT NULL")
    point = r"^POINT\((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)\z"
    given = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    at = lambda own, group: F.when(given, F.col(own)).when(
        F.col("coords").rlike(point), F.regexp_extract("coords", point, group).try_cast("double")).alias(own)
    return (patients.select("patient_id", at("latitude", 2), at("longitude", 1))
            .where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").distinct())


# Reference SQL (DuckDB, over the stored tables as views).

COMORBID_CONDITIONS_SQL = """
WITH held AS (SELECT DISTINCT patient_id, type FROM condition_fact WHERE patient_id IS NOT NULL AND type IS NOT NULL),
     total AS (SELECT count(DISTINCT patient_id) AS n FROM held),
     each AS (SELECT type, count(*) AS patients FROM held GROUP BY type)
SELECT a.type AS condition_a, b.type AS condition_b, any_value(x.patients) AS patients_a, any_value(y.patients) AS patients_b,
       count(*) AS patients_both, count(*) * any_value(n) / (any_value(x.patients) * any_value(y.patients)) AS lift
FROM held a JOIN held b ON a.patient_id = b.patient_id AND a.type < b.type
JOIN each x ON x.type = a.type JOIN each y ON y.type = b.type CROSS JOIN total
GROUP BY a.type, b.type HAVING count(*) >= 0.001 * any_value(n)
"""

# Recursion: an episode's start reaches every row linked with what it has reached.
CARE_EPISODES_SQL = """
WITH used AS (SELECT DISTINCT patient_id, encounter_id, start_date, end_date FROM encounter_fact
              WHERE status = 'finished' AND patient_id IS NOT NULL AND start_date <= end_date),
     starts AS (SELECT DISTINCT patient_id, start_date AS episode_start FROM used u WHERE NOT EXISTS (
       SELECT 1 FROM used v WHERE v.patient_id = u.patient_id AND v.start_date < u.start_date
                             AND v.end_date + INTERVAL 720 HOUR >= u.start_date)),
     placed AS (SELECT u.*, (SELECT max(episode_start) FROM starts s
                             WHERE s.patient_id = u.patient_id AND s.episode_start <= u.start_date) AS episode_start FROM used u)
SELECT patient_id, episode_start, max(end_date) AS episode_end, count(DISTINCT encounter_id) AS encounters
FROM placed GROUP BY patient_id, episode_start
"""

# Occupancy only rises at a start, so each month is looked at there and at its first moment.
PEAK_OCCUPANCY_SQL = """
WITH used AS (SELECT DISTINCT type, encounter_id, start_date, end_date FROM encounter_fact
              WHERE status = 'finished' AND start_date < end_date),
     moments AS (SELECT type, start_date AS moment FROM used
                 UNION SELECT type, unnest(generate_series(date_trunc('month', start_date)::TIMESTAMP + INTERVAL 1 MONTH,
                                                           end_date, INTERVAL 1 MONTH)) FROM used),
     open AS (SELECT m.type, m.moment, count(DISTINCT u.encounter_id) AS n FROM moments m
              JOIN used u ON u.type IS NOT DISTINCT FROM m.type AND u.start_date <= m.moment AND m.moment < u.end_date GROUP BY m.type, m.moment)
SELECT type AS encounter_type, strftime(moment, '%Y-%m') AS month, max(n) AS peak_open, arg_min(moment, (-n, moment)) AS peak_at
FROM open GROUP BY ALL
"""

DASHBOARD_CUBE_SQL = """
WITH facts AS (
  SELECT 'encounter_fact' AS table_name, encounter_id AS id, patient_id, year(start_date) AS year FROM encounter_fact
  UNION ALL SELECT 'condition_fact', condition_id, patient_id, year(onset_date) FROM condition_fact
  UNION ALL SELECT 'immunization_fact', immunization_id, patient_id, year(vaccine_date) FROM immunization_fact
  UNION ALL SELECT 'observation_fact', observation_id, patient_id, year(date_effective) FROM observation_fact
  UNION ALL SELECT 'procedure_fact', procedure_id, patient_id, year(date_performed) FROM procedure_fact
  UNION ALL SELECT 'diagnostic_fact', diagnostic_id, patient_id, year(date_effective) FROM diagnostic_fact),
joined AS (SELECT f.*, p.gender, p.state FROM facts f LEFT JOIN patient_dim p ON p.patient_id = f.patient_id)
SELECT table_name, concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                             CASE WHEN grouping(state) = 0 THEN 'state' END) AS level,
       year, gender, state, count(DISTINCT id) AS events, count(DISTINCT patient_id) AS patients
FROM joined GROUP BY table_name, CUBE (year, gender, state)
"""

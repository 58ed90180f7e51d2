"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinistar.jobs.common import table, warehouse_for
from clinistar.operators.quality import check_nulls
from clinistar.plans import quality
from clinistar.plans.quality import KEYED_TABLES


def _tables(spark, tables_dir):
    return {name: table(spark, tables_dir, name) for name, _ in KEYED_TABLES}


def check_patient_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status message and count of patients without an id."""
    return check_nulls(table(spark, tables_dir, "patient_dim"))


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once where a primary key is intended."""
    return quality.duplicate_keys(_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose patient is missing from the patient dimension."""
    return quality.foreign_keys(_tables(spark, tables_dir))


def check_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients breaking the rule age > 0 (reported, never dropped)."""
    return quality.age_violations(table(spark, tables_dir, "patient_dim"))


def check_column_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored text values longer than their declared limit."""
    return quality.column_lengths(_tables(spark, tables_dir))


def check_failed_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values present but failing their typed conversion."""
    return quality.failed_casts(table(spark, tables_dir, "raw_bundles"))


QUALITY_REPORT = "governance.quality_findings"


def star_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All checks over the star, stored as one findings table."""
    wh = warehouse_for(spark, tables_dir)
    path = wh.write_version(quality.star_quality_report(_tables(spark, tables_dir)), QUALITY_REPORT)
    wh.publish({QUALITY_REPORT: path}, {QUALITY_REPORT: "Data-quality findings per check and table"})
    return spark.read.parquet(path)


# Reference SQL (DuckDB, over the stored tables as views) for the checks.

CHECK_PATIENT_NULLS_SQL = """
SELECT CASE WHEN count(*) FILTER (WHERE patient_id IS NULL) > 0
            THEN 'Error: Missing Patient ID in Patient Table' ELSE 'Data is clean' END AS status,
       count(*) FILTER (WHERE patient_id IS NULL) AS missing_count
FROM patient_dim
"""

_KEYS = [("patient_dim", "patient_id"), ("encounter_fact", "encounter_id"),
         ("condition_fact", "condition_id"), ("immunization_fact", "immunization_id"),
         ("observation_fact", "observation_id"), ("procedure_fact", "procedure_id"),
         ("diagnostic_fact", "diagnostic_id")]

CHECK_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1" for t, k in _KEYS)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, patient_id, count(*) AS orphan_rows FROM {t} "
    f"WHERE patient_id IS NOT NULL AND patient_id NOT IN "
    f"(SELECT patient_id FROM patient_dim WHERE patient_id IS NOT NULL) GROUP BY patient_id"
    for t, _ in _KEYS[1:])

CHECK_AGE_SQL = "SELECT patient_id, age, dob FROM patient_dim WHERE age <= 0"


def _length_sql(t: str, limits: dict[str, int]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
        f"count(*) FILTER (WHERE length({c}) > {n}) AS over_limit, max(length({c}))::INT AS longest FROM {t}"
        for c, n in limits.items())


_LIMITS = {
    "patient_dim": {"patient_id": 100, "gender": 10, "race": 50, "ethnicity": 50, "marital_status": 20,
                    "city": 50, "state": 50, "postal_code": 10, "file_name": 100},
    "encounter_fact": {"encounter_id": 36, "patient_id": 100, "event_tracker": 100, "type": 100, "status": 50},
    "condition_fact": {"condition_id": 36, "patient_id": 100, "type": 100},
    "immunization_fact": {"immunization_id": 36, "patient_id": 100, "event_tracker": 100, "type": 100},
    "observation_fact": {"observation_id": 36, "patient_id": 100, "event_tracker": 100, "type": 100},
    "procedure_fact": {"procedure_id": 36, "patient_id": 100, "event_tracker": 100, "type": 100},
    "diagnostic_fact": {"diagnostic_id": 36, "patient_id": 100, "event_tracker": 100, "type": 100},
}

CHECK_COLUMN_LENGTHS_SQL = "\nUNION ALL\n".join(_length_sql(t, lim) for t, lim in _LIMITS.items())

STAR_QUALITY_REPORT_SQL = f"""
WITH dup AS ({CHECK_DUPLICATE_KEYS_SQL}),
orph AS ({CHECK_FOREIGN_KEYS_SQL}),
len AS ({CHECK_COLUMN_LENGTHS_SQL}),
grid AS (
  SELECT 'missing_patient_id' AS check_name, 'patient_dim' AS table_name
  UNION ALL SELECT 'age_not_positive', 'patient_dim'
  UNION ALL SELECT 'duplicate_key', t FROM (VALUES {", ".join(f"('{t}')" for t, _ in _KEYS)}) v(t)
  UNION ALL SELECT 'orphan_patient', t FROM (VALUES {", ".join(f"('{t}')" for t, _ in _KEYS[1:])}) v(t)
  UNION ALL SELECT 'over_length', t FROM (VALUES {", ".join(f"('{t}')" for t, _ in _KEYS)}) v(t)),
found AS (
  SELECT 'missing_patient_id' AS check_name, 'patient_dim' AS table_name,
         (SELECT count(*) FROM patient_dim WHERE patient_id IS NULL) AS findings
  UNION ALL SELECT 'age_not_positive', 'patient_dim', (SELECT count(*) FROM ({CHECK_AGE_SQL}))
  UNION ALL SELECT 'duplicate_key', table_name, sum(row_count - 1) FROM dup GROUP BY table_name
  UNION ALL SELECT 'orphan_patient', table_name, sum(orphan_rows) FROM orph GROUP BY table_name
  UNION ALL SELECT 'over_length', table_name, sum(over_limit) FROM len GROUP BY table_name)
SELECT g.check_name, g.table_name, coalesce(f.findings, 0)::BIGINT AS findings
FROM grid g LEFT JOIN found f ON f.check_name = g.check_name AND f.table_name = g.table_name
"""

"""Governance jobs: masked publication, audit and history."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from clinistar.functions.pseudonyms import Pseudonyms
from clinistar.jobs.common import AS_OF, audit_log, table, warehouse_for
from clinistar.operators.history import as_of, retention
from clinistar.plans.governance import audit_history as _audit_history
from clinistar.plans.governance import mask_columns, patient_ssn, publish_extracts
from clinistar.plans.research import EVENT_DATES, research_events, research_patients


def mask_patient_id(spark: SparkSession, tables_dir: str, role: str = "doctor_role") -> DataFrame:
    """The patient dimension with ids masked unless the role is the admin role."""
    return mask_columns(table(spark, tables_dir, "patient_dim"), role)


def mask_ssn(spark: SparkSession, tables_dir: str, role: str = "doctor_role") -> DataFrame:
    """Patients' social security numbers from raw bundles, masked unless admin."""
    return mask_columns(patient_ssn(table(spark, tables_dir, "raw_bundles")), role, {"ssn": "XXX-XX-XXXX"})


def publish_role_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each role's granted tables, masked, under a per-role location."""
    names = ["patient_dim", "encounter_fact", "condition_fact", "immunization_fact",
             "observation_fact", "procedure_fact", "diagnostic_fact"]
    _, summary = publish_extracts({n: table(spark, tables_dir, n) for n in names},
                                  warehouse_for(spark, tables_dir))
    return summary


def audit_history(spark: SparkSession, tables_dir: str, schema: str = "dim",
                  name: str = "patient") -> DataFrame:
    """Recorded modifications of one stored table."""
    return _audit_history(audit_log(spark, tables_dir, warehouse_for(spark, tables_dir)), schema, name)


def encounter_as_of(spark: SparkSession, tables_dir: str, at: str = "2023-07-01 00:00:00") -> DataFrame:
    """The encounter table as it stood at ``at``, from its load history."""
    return as_of(table(spark, tables_dir, "encounter_history"), "encounter_id", at)


HISTORY_TABLE = "governance.encounter_history"


def history_retention(spark: SparkSession, tables_dir: str, now: str = AS_OF + " 00:00:00",
                      days: int = 365) -> DataFrame:
    """Encounter history without versions superseded more than ``days`` ago,
    rewritten as a new version of the history table."""
    wh = warehouse_for(spark, tables_dir)
    kept = retention(table(spark, tables_dir, "encounter_history"), "encounter_id", now, days)
    path = wh.write_version(kept, HISTORY_TABLE)
    wh.publish({HISTORY_TABLE: path}, {HISTORY_TABLE: "Encounter versions per load"})
    return spark.read.parquet(path)


def replay_encounter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encounter table rebuilt from all its load batches in time order."""
    return as_of(table(spark, tables_dir, "encounter_history"), "encounter_id")


SECRET_ENV = "CLINISTAR_RESEARCH_SECRET"
RESEARCH_EVENTS, RESEARCH_PATIENTS = "research.events", "research.patients"


@cache
def _drawn_secret() -> str:
    return secrets.token_hex(32)


def research_extract(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Clinical events and patients stored for research under keys that replace all ids, each
    patient's dates moved back together.

    The same ``secret`` gives the same keys and dates. It is taken from the environment
    variable ``CLINISTAR_RESEARCH_SECRET`` if not given; without either, one is drawn that
    lasts as long as the process and is never stored.
    """
    names = Pseudonyms(spark, (secret or os.environ.get(SECRET_ENV) or _drawn_secret()).encode())
    wh = warehouse_for(spark, tables_dir)
    events = research_events({t: table(spark, tables_dir, t) for t in EVENT_DATES}, names)
    versions = {RESEARCH_EVENTS: wh.write_version(events, RESEARCH_EVENTS),
                RESEARCH_PATIENTS: wh.write_version(research_patients(table(spark, tables_dir, "patient_dim"), names), RESEARCH_PATIENTS)}
    wh.publish(versions)
    return spark.read.parquet(versions[RESEARCH_EVENTS])


# Reference SQL (DuckDB, over the stored tables as views).

MASK_PATIENT_ID_SQL = """
SELECT 'MASKED' AS patient_id, gender, dob, age, race, ethnicity, marital_status, multiple_births,
       city, state, postal_code, coords, file_name
FROM patient_dim
"""

AUDIT_HISTORY_SQL = """
SELECT * FROM audit_log
WHERE lower(trim(object_schema)) = 'dim' AND lower(trim(object_name)) = 'patient'
"""

PUBLISH_ROLE_EXTRACTS_SQL = """
SELECT 'read_only_role' AS role, 'encounter_fact' AS table_name, (SELECT count(*) FROM encounter_fact) AS row_count
UNION ALL SELECT 'read_only_role', 'condition_fact', (SELECT count(*) FROM condition_fact)
UNION ALL SELECT 'read_only_role', 'immunization_fact', (SELECT count(*) FROM immunization_fact)
UNION ALL SELECT 'read_only_role', 'observation_fact', (SELECT count(*) FROM observation_fact)
UNION ALL SELECT 'read_only_role', 'procedure_fact', (SELECT count(*) FROM procedure_fact)
UNION ALL SELECT 'read_only_role', 'diagnostic_fact', (SELECT count(*) FROM diagnostic_fact)
UNION ALL SELECT 'doctor_role', 'patient_dim', (SELECT count(*) FROM patient_dim)
UNION ALL SELECT 'data_scientist_role', 'encounter_fact', (SELECT count(*) FROM encounter_fact)
"""

ENCOUNTER_AS_OF_SQL = """
SELECT DISTINCT * FROM encounter_history WHERE loaded_at <= TIMESTAMP '2023-07-01 00:00:00'
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY encounter_id)
"""

REPLAY_ENCOUNTER_HISTORY_SQL = """
SELECT DISTINCT * FROM encounter_history
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY encounter_id)
"""

HISTORY_RETENTION_SQL = """
WITH versions AS (
  SELECT encounter_id, loaded_at,
         lead(loaded_at) OVER (PARTITION BY encounter_id ORDER BY loaded_at) AS superseded_at
  FROM (SELECT DISTINCT encounter_id, loaded_at FROM encounter_history))
SELECT h.* FROM encounter_history h
JOIN versions v ON v.encounter_id = h.encounter_id AND v.loaded_at = h.loaded_at
WHERE v.superseded_at IS NULL OR v.superseded_at >= TIMESTAMP '2023-01-01 00:00:00'
"""

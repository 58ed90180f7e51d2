"""Each job with reference SQL must return the same rows as DuckDB running
that SQL over the same stored tables (compared as multisets)."""

from __future__ import annotations

import pytest

from clinistar.jobs import care, governance, landing, quality, raw, reports
from tests.helpers import duckdb_rows, normalise, spark_rows

CASES = [
    ("raw_bundle_count", raw.raw_bundle_count, raw.RAW_BUNDLE_COUNT_SQL),
    ("raw_preview", raw.raw_preview, raw.RAW_PREVIEW_SQL),
    ("list_landed_files", landing.list_landed_files, landing.LIST_LANDED_FILES_SQL),
    ("new_landed_files", landing.new_landed_files, landing.NEW_LANDED_FILES_SQL),
    ("patient_demographics", reports.patient_demographics, reports.PATIENT_DEMOGRAPHICS_SQL),
    ("encounter_duration", reports.encounter_duration, reports.ENCOUNTER_DURATION_SQL),
    ("common_conditions", reports.common_conditions, reports.COMMON_CONDITIONS_SQL),
    ("vaccines_not_given", reports.vaccines_not_given, reports.VACCINES_NOT_GIVEN_SQL),
    ("patient_summary", reports.patient_summary, reports.PATIENT_SUMMARY_SQL),
    ("encounters_by_month", reports.encounters_by_month, reports.ENCOUNTERS_BY_MONTH_SQL),
    ("readmissions_30d", reports.readmissions_30d, reports.READMISSIONS_30D_SQL),
    ("demographic_top", reports.demographic_top, reports.DEMOGRAPHIC_TOP_SQL),
    ("demographic_top_by_condition", reports.demographic_top_by_condition,
     reports.DEMOGRAPHIC_TOP_BY_CONDITION_SQL),
    ("demographic_top_by_dates", reports.demographic_top_by_dates, reports.DEMOGRAPHIC_TOP_BY_DATES_SQL),
    ("analytics_refresh", reports.analytics_refresh, reports.ANALYTICS_REFRESH_SQL),
    ("check_patient_nulls", quality.check_patient_nulls, quality.CHECK_PATIENT_NULLS_SQL),
    ("check_duplicate_keys", quality.check_duplicate_keys, quality.CHECK_DUPLICATE_KEYS_SQL),
    ("check_foreign_keys", quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    ("check_age", quality.check_age, quality.CHECK_AGE_SQL),
    ("check_column_lengths", quality.check_column_lengths, quality.CHECK_COLUMN_LENGTHS_SQL),
    ("star_quality_report", quality.star_quality_report, quality.STAR_QUALITY_REPORT_SQL),
    ("mask_patient_id", governance.mask_patient_id, governance.MASK_PATIENT_ID_SQL),
    ("audit_history", governance.audit_history, governance.AUDIT_HISTORY_SQL),
    ("publish_role_extracts", governance.publish_role_extracts, governance.PUBLISH_ROLE_EXTRACTS_SQL),
    ("encounter_as_of", governance.encounter_as_of, governance.ENCOUNTER_AS_OF_SQL),
    ("replay_encounter_history", governance.replay_encounter_history,
     governance.REPLAY_ENCOUNTER_HISTORY_SQL),
    ("comorbid_conditions", care.comorbid_conditions, care.COMORBID_CONDITIONS_SQL),
    ("care_episodes", care.care_episodes, care.CARE_EPISODES_SQL),
    ("peak_occupancy", care.peak_occupancy, care.PEAK_OCCUPANCY_SQL),
    ("dashboard_cube", care.dashboard_cube, care.DASHBOARD_CUBE_SQL),
    ("history_retention", governance.history_retention, governance.HISTORY_RETENTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, name, job, sql):
    tables = f"{data_root}/{scale}"
    cols, got = spark_rows(job(spark, tables))
    want_cols, want = duckdb_rows(tables, sql)
    assert cols == want_cols
    assert normalise(got) == normalise(want)

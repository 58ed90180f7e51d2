"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from clinistar.jobs import governance, landing, quality, raw, reports
from clinistar.operators.entries import typed_entries
from clinistar.plans.star import extract

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [raw.clean_patient, raw.clean_observation, raw.bundle_entries, landing.scan_landed_json,
        landing.landed_rejects, reports.patient_summary, reports.demographic_top_by_dates,
        reports.demographic_top_by_condition, reports.encounter_volume_forecast, quality.check_failed_casts,
        quality.check_foreign_keys, quality.check_column_lengths, governance.encounter_as_of,
        governance.mask_ssn, reports.medication_reasons, reports.care_plan_activities, landing.load_rejects]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_products(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan]


def test_report_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(reports.common_conditions(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<condition_id:string,type:string>" in plan


def test_staged_entries_are_pruned_by_resource_type(spark, data_root, scratch_dir):
    source = spark.read.parquet(f"{data_root}/sf0.001/raw_bundles.parquet")
    typed_entries(source).write.partitionBy("resource_type").parquet(scratch_dir + "/entries")
    staged = spark.read.parquet(scratch_dir + "/entries")
    plan = _plan(extract(staged, "condition", "2024-01-01", from_entries=True))
    assert "PartitionFilters: [isnotnull(resource_type" in plan and "= Condition)]" in plan


def test_undated_demographic_report_reads_each_fact_once(spark, data_root):
    plan = _plan(reports.demographic_top(spark, f"{data_root}/sf0.001"))
    assert [plan.count(f"{fact}_fact.parquet") for fact in ("condition", "procedure", "diagnostic")] == [1, 1, 1]

"""Jobs over the raw layer: typed resource views, entries, counts, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.jobs.common import AS_OF, table
from clinistar.operators.entries import bundle_entries as _bundle_entries
from clinistar.plans.star import extract


def _clean(resource: str):
    def job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
        return extract(table(spark, tables_dir, "raw_bundles"), resource, as_of)
    job.__name__ = f"clean_{resource}"
    job.__doc__ = f"Typed {resource.replace('_', ' ')} rows extracted from every raw bundle."
    return job


clean_patient = _clean("patient")
clean_encounter = _clean("encounter")
clean_condition = _clean("condition")
clean_immunization = _clean("immunization")
clean_care_plan = _clean("care_plan")
clean_observation = _clean("observation")
clean_diagnostic = _clean("diagnostic")
clean_procedure = _clean("procedure")
clean_med_req = _clean("med_req")
clean_intolerance = _clean("intolerance")


def bundle_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bundle entry with its URL, resource type and id."""
    return _bundle_entries(table(spark, tables_dir, "raw_bundles"))


def raw_bundle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of bundle documents in the raw layer, repeats included."""
    return table(spark, tables_dir, "raw_bundles").agg(F.count("*").alias("bundle_count"))


def raw_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` raw rows in file order, entries replaced by their count."""
    raw = table(spark, tables_dir, "raw_bundles")
    return (raw.select("stg_file_name", "stg_file_row", "stg_file_hash", "stg_ts", "type",
                       "resource_type", F.size("entry").cast("int").alias("entry_count"))
            .orderBy("stg_file_name", "stg_file_row", "stg_ts", "stg_file_hash")
            .limit(n))


# Reference SQL (DuckDB, over the stored tables as views).

RAW_BUNDLE_COUNT_SQL = "SELECT count(*) AS bundle_count FROM raw_bundles"

RAW_PREVIEW_SQL = """
SELECT stg_file_name, stg_file_row, stg_file_hash, stg_ts, type, resource_type,
       len(entry)::INT AS entry_count
FROM raw_bundles ORDER BY stg_file_name, stg_file_row, stg_ts, stg_file_hash LIMIT 10
"""

"""Jobs over landed bundle files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.jobs.common import raw_layer, table, warehouse_for
from clinistar.operators.entries import PROVENANCE, typed_entries
from clinistar.plans.ingest import ingest
from clinistar.plans.star import patient_rejects
from clinistar.sources import landing


def list_landed_files(spark: SparkSession, tables_dir: str, prefix: str = "landing/") -> DataFrame:
    """Files currently in the landing folder with size and modification time."""
    return landing.list_files(table(spark, tables_dir, "landed_files"), prefix)


def scan_landed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed JSON queried in place, one row per bundle document."""
    return landing.scan_json(table(spark, tables_dir, "landed_files"))


def new_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files a load still has to read: new names or changed content."""
    return (landing.new_versions(table(spark, tables_dir, "landed_files"),
                                 table(spark, tables_dir, "raw_bundles"))
            .select("path", "file_hash", "length", "modified_at"))


def landed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and documents a load of the new files must reject, with reasons."""
    return landing.landed_rejects(table(spark, tables_dir, "landed_files"),
                                  table(spark, tables_dir, "raw_bundles"))


def ingest_landed_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new or changed landed files into the raw layer; return what loaded."""
    wh = warehouse_for(spark, tables_dir)
    return ingest(table(spark, tables_dir, "landed_files"), raw_layer(spark, tables_dir, wh), wh)


# Reference SQL (DuckDB, over the stored tables as views).

LIST_LANDED_FILES_SQL = """
SELECT DISTINCT path, length, modified_at FROM landed_files
WHERE starts_with(path, 'landing/')
QUALIFY modified_at = max(modified_at) OVER (PARTITION BY path)
"""

NEW_LANDED_FILES_SQL = """
WITH cur AS (
  SELECT DISTINCT path, md5(content) AS file_hash, length, modified_at FROM landed_files
  QUALIFY modified_at = max(modified_at) OVER (PARTITION BY path))
SELECT * FROM cur
WHERE NOT EXISTS (SELECT 1 FROM raw_bundles r
                  WHERE r.stg_file_name = cur.path AND r.stg_file_hash = cur.file_hash)
"""


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything a full load sets aside, with the reason: landed files and
    documents that cannot load, and Patient entries without an id, in the raw
    layer or in the files about to join it."""
    raw = table(spark, tables_dir, "raw_bundles")
    prepared = landing.prepare_load(landing.new_files(table(spark, tables_dir, "landed_files"), raw))
    files = landing.rejected_documents(prepared)
    loading = landing.to_raw_storage(landing.loaded_documents(prepared))
    everything = raw.select(*landing.RAW_COLUMNS).unionByName(loading)
    patients = patient_rejects(typed_entries(everything, keep=PROVENANCE + ["stg_file_hash"]))
    return (files.withColumn("entry_pos", F.lit(None).cast("int"))
            .unionByName(patients)
            .select("stg_file_name", "stg_file_row", "stg_file_hash", "entry_pos", "reason"))

"""Shared parameters of the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from clinistar.plans.ingest import read_raw
from clinistar.session import RECOMMENDED_CONF, warehouse_root
from clinistar.sources.paths import read_parquet_if_exists
from clinistar.sources.tables import read_table
from clinistar.sources.warehouse import Warehouse

# The date ages and "years since" figures of the stored tables refer to.
AS_OF = "2024-01-01"

# Stored tables the star schema starts from, by star table name.
STORED_TARGETS = {
    "dim.patient": "patient_dim",
    "fact.encounter": "encounter_fact",
    "fact.condition": "condition_fact",
    "fact.immunization": "immunization_fact",
    "fact.observation": "observation_fact",
    "fact.procedure": "procedure_fact",
    "fact.diagnostic": "diagnostic_fact",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, in a session with the settings that results depend on."""
    for setting in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        spark.conf.set(setting, RECOMMENDED_CONF[setting])
    return read_table(spark, tables_dir, name)


def stored_targets(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {star: read_table(spark, tables_dir, stored) for star, stored in STORED_TARGETS.items()}


def warehouse_for(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse area of the deployment whose stored tables are in
    ``tables_dir``: loads, appended raw batches and logs of one deployment
    never mix with another's."""
    base = tables_dir.rstrip("/").rsplit("/", 1)[-1]
    tag = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()[:8]
    return Warehouse(spark, f"{warehouse_root(spark)}/{base}-{tag}")


AUDIT_LOG = "governance.audit_log"


def audit_log(spark: SparkSession, tables_dir: str, warehouse: Warehouse) -> DataFrame:
    """The audit log: the stored rows plus those that loads have appended."""
    given = table(spark, tables_dir, "audit_log")
    appended = read_parquet_if_exists(spark, warehouse.path(AUDIT_LOG))
    return given if appended is None else given.unionByName(appended.select(*given.columns))


def raw_layer(spark: SparkSession, tables_dir: str, warehouse: Warehouse) -> DataFrame:
    """The raw layer: the stored raw table plus every batch appended since."""
    given = table(spark, tables_dir, "raw_bundles")
    appended = read_raw(warehouse)
    return given if appended is None else given.unionByName(appended)

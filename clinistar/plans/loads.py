"""Running star-schema loads: one table, or all eighteen together.

A full load parses every raw entry once into a staged table partitioned by
resource type, so each extractor reads only its own partition. The latest
version of each event is staged once per resource and feeds both its
dimension and its fact. All eighteen versions are written before any is
published; the summary reports inserted, updated and total rows per table.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.operators.entries import PROVENANCE, typed_entries
from clinistar.plans.resources import RESOURCE_TYPES
from clinistar.plans.star import (
    STAR_TABLES, TableSpec, extract, latest_source, measured_load,
    patient_rejects,
)
from clinistar.session import scratch_dir
from clinistar.sources.paths import exists, remove_own
from clinistar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "table_name string, rows_inserted bigint, rows_updated bigint, rows_total bigint"
REJECTS_TABLE = "raw.rejects"
REJECTS_SCHEMA = ("stg_file_name string, stg_file_row int, stg_file_hash string, "
                  "reason string, entry_pos int")

# Threads used to submit independent Spark jobs of one load at once
# (session conf ``clinistar.load.parallelJobs`` overrides it).
PARALLEL_JOBS = 8


def run_parallel(fn, items, workers: int = PARALLEL_JOBS):
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def load_single(spark: SparkSession, raw: DataFrame, table: TableSpec, target: DataFrame | None,
                warehouse: Warehouse, as_of=None, evolve_columns: list[str] | None = None,
                publish: bool = True) -> tuple[str, dict]:
    """Upsert one star table from raw bundles and publish it.

    Returns the new folder and the load's counts (rows_total, rows_inserted,
    rows_updated), measured while writing."""
    view = extract(raw, table.resource, as_of)
    source = latest_source(view, table.resource)
    result, observed = measured_load(table, source, target, evolve_columns)
    path = warehouse.write_version(result, table.name)
    if publish:
        warehouse.publish({table.name: path}, {table.name: table.comment}, {table.name: result.schema})
    return path, dict(observed.get)


def write_rejects(rejects: DataFrame, warehouse: Warehouse) -> None:
    """Append rejects not recorded before (so reruns add nothing)."""
    location = warehouse.path(REJECTS_TABLE)
    spark = rejects.sparkSession
    keys = ["stg_file_name", "stg_file_row", "stg_file_hash", "entry_pos"]
    fresh = rejects.select(*[F.col(c) for c in REJECTS_SCHEMA_COLUMNS])
    if exists(spark, location):
        known = spark.read.schema(REJECTS_SCHEMA).parquet(location)
        fresh = fresh.join(known, [fresh[k].eqNullSafe(known[k]) for k in keys], "left_anti")
    fresh.write.mode("append").parquet(location)


REJECTS_SCHEMA_COLUMNS = [c.split()[0] for c in REJECTS_SCHEMA.split(", ")]


def load_star(spark: SparkSession, raw: DataFrame, targets: dict[str, DataFrame | None],
              warehouse: Warehouse, as_of=None) -> DataFrame:
    """Load all eighteen star tables from ``raw`` and publish them together.

    ``targets`` maps table names ('dim.patient', 'fact.encounter', ...) to the
    tables to upsert into; missing ones start empty. Returns one row per table:
    table_name, rows_inserted, rows_updated, rows_total.
    """
    started = time.monotonic()

    def phase(name):
        log.info("load_star %s done after %.2fs", name, time.monotonic() - started)

    stage = scratch_dir(spark)
    try:
        wanted = list(RESOURCE_TYPES.values())
        # Gathering each type gives few large files instead of one small file per input
        # split and type; adaptive execution splits a large type over as many tasks as
        # its size asks for.
        (typed_entries(raw, keep=PROVENANCE + ["stg_file_hash"])
         .where(F.col("resource_type").isin(*wanted))
         .hint("rebalance", F.col("resource_type"))
         .write.partitionBy("resource_type").parquet(f"{stage}/entries"))
        staged = spark.read.parquet(f"{stage}/entries")
        phase("entries staged")

        write_rejects(patient_rejects(staged), warehouse)
        phase("rejects")

        def stage_latest(resource: str) -> tuple[str, str]:
            path = f"{stage}/latest/{resource}"
            latest_source(extract(staged, resource, as_of, from_entries=True), resource).write.parquet(path)
            return resource, path

        workers = int(spark.conf.get("clinistar.load.parallelJobs", str(PARALLEL_JOBS)))
        latest = dict(run_parallel(stage_latest, list(RESOURCE_TYPES), workers))
        sources = {r: spark.read.parquet(p) for r, p in latest.items()}
        phase("latest versions staged")

        # Patients first, then event dimensions, then facts (the order of STAR_TABLES).
        # Each write also measures its inserted, updated and total rows.
        def write(table: TableSpec) -> tuple[str, tuple[str, dict, object]]:
            result, observed = measured_load(table, sources[table.resource], targets.get(table.name))
            path = warehouse.write_version(result, table.name)
            return table.name, (path, dict(observed.get), result.schema)

        patients = [t for t in STAR_TABLES if t.name == "dim.patient"]
        dimensions = [t for t in STAR_TABLES if t.name.startswith("dim.") and t not in patients]
        facts = [t for t in STAR_TABLES if t.name.startswith("fact.")]
        written = dict(w for group in (patients, dimensions, facts) for w in run_parallel(write, group, workers))
        versions = {name: w[0] for name, w in written.items()}
        schemas = {name: w[2] for name, w in written.items()}
        summary = [(t.name, written[t.name][1]["rows_inserted"], written[t.name][1]["rows_updated"],
                    written[t.name][1]["rows_total"]) for t in STAR_TABLES]
        phase("tables written")

        warehouse.publish(versions, {t.name: t.comment for t in STAR_TABLES}, schemas)
        phase("published")
    finally:
        remove_own(spark, stage)  # staged entries and versions made by this run
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)

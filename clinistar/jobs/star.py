"""Star-schema load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.jobs.common import AS_OF, AUDIT_LOG, STORED_TARGETS, raw_layer, stored_targets, table, warehouse_for
from clinistar.plans.ingest import ingest
from clinistar.plans.loads import load_single, load_star, write_rejects
from clinistar.plans.patient_history import patient_history as _patient_history
from clinistar.plans.quality import KEYED_TABLES
from clinistar.plans.repair import repair
from clinistar.plans.star import SPECS, patient_rejects
from clinistar.operators.entries import PROVENANCE, typed_entries
from clinistar.sources import landing
from clinistar.sources.paths import read_parquet_if_exists


def _load(name: str):
    spec = SPECS[name]

    def job(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
        wh = warehouse_for(spark, tables_dir)
        stored = STORED_TARGETS.get(name)
        target = table(spark, tables_dir, stored) if stored else None
        raw = table(spark, tables_dir, "raw_bundles")
        if name == "dim.patient":
            write_rejects(patient_rejects(typed_entries(raw, keep=PROVENANCE + ["stg_file_hash"])), wh)
        path, _ = load_single(spark, raw, spec, target, wh, as_of)
        return spark.read.parquet(path)

    kind, what = name.split(".")
    job.__name__ = f"load_{kind}_{what}"
    job.__doc__ = f"Upsert {spec.comment.lower()} from raw bundles into {name} and publish it."
    return job


load_dim_patient = _load("dim.patient")
load_dim_condition = _load("dim.condition")
load_dim_immunization = _load("dim.immunization")
load_dim_care_plan = _load("dim.care_plan")
load_dim_observation = _load("dim.observation")
load_dim_diagnostic = _load("dim.diagnostic")
load_dim_procedure = _load("dim.procedure")
load_dim_med_req = _load("dim.med_req")
load_dim_intolerance = _load("dim.intolerance")
load_fact_encounter = _load("fact.encounter")
load_fact_condition = _load("fact.condition")
load_fact_immunization = _load("fact.immunization")
load_fact_care_plan = _load("fact.care_plan")
load_fact_observation = _load("fact.observation")
load_fact_diagnostic = _load("fact.diagnostic")
load_fact_procedure = _load("fact.procedure")
load_fact_med_req = _load("fact.med_req")
load_fact_intolerance = _load("fact.intolerance")


def load_star_schema(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Load all eighteen star tables from the stored raw table; one summary row each."""
    wh = warehouse_for(spark, tables_dir)
    return load_star(spark, table(spark, tables_dir, "raw_bundles"),
                     stored_targets(spark, tables_dir), wh, as_of)


LANDED_LOADS = "star.landed_loads"


def _last_landed_load(spark: SparkSession, log: str) -> dict[str, DataFrame]:
    """The star tables as the last :func:`landed_to_star` left them; none before the first."""
    loads = read_parquet_if_exists(spark, log)
    if loads is None:
        return {}
    last = loads.groupBy("table_name").agg(F.max_by("path", "load").alias("path")).collect()  # one row per star table
    return {r.table_name: spark.read.parquet(r.path) for r in last}


def landed_to_star(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Ingest new landed files into the raw layer, then load the whole star.

    The first run starts from the stored tables and later ones from the star that the
    run before them left, so a rerun over the same files inserts nothing.
    """
    wh = warehouse_for(spark, tables_dir)
    ingest(table(spark, tables_dir, "landed_files"), raw_layer(spark, tables_dir, wh), wh)
    targets = _last_landed_load(spark, wh.path(LANDED_LOADS)) or stored_targets(spark, tables_dir)
    summary = load_star(spark, raw_layer(spark, tables_dir, wh), targets, wh, as_of)
    (spark.createDataFrame(list(wh.published.items()), "table_name string, path string").coalesce(1)
     .withColumn("load", F.lit(wh.fresh_path("star").rsplit("/", 1)[-1])).write.mode("append").parquet(wh.path(LANDED_LOADS)))
    return summary


def patient_schema_evolution(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Upsert patients adding latitude and longitude to the patient dimension;
    kept rows read NULL in the new columns."""
    wh = warehouse_for(spark, tables_dir)
    path, _ = load_single(spark, table(spark, tables_dir, "raw_bundles"), SPECS["dim.patient"],
                          table(spark, tables_dir, "patient_dim"), wh, as_of,
                          evolve_columns=["latitude", "longitude"])
    return spark.read.parquet(path)


PATIENT_HISTORY = "dim.patient_history"


def patient_history(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Every version of each patient's demographics, from the raw layer and all landed
    files that are not in it, superseded ones too; stored as a table that is replaced."""
    wh = warehouse_for(spark, tables_dir)
    raw = table(spark, tables_dir, "raw_bundles")
    unloaded = landing.not_loaded(landing.all_versions(table(spark, tables_dir, "landed_files")), raw)
    documents = landing.loaded_documents(landing.prepare_load(unloaded))
    history = _patient_history(typed_entries(raw).unionByName(typed_entries(documents)), as_of)
    path = wh.write_version(history, PATIENT_HISTORY)
    wh.publish({PATIENT_HISTORY: path}, {PATIENT_HISTORY: "Versions of patients with the time they were valid"})
    return spark.read.parquet(path)


def repair_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unify patient references in the stored star, remove repeated rows, and set aside
    patients without an id and events without a patient; one summary row per table."""
    tables = {name: table(spark, tables_dir, name) for name, _ in KEYED_TABLES}
    return repair(tables, warehouse_for(spark, tables_dir))[1]


AUDIT_ACTION = "Data modification action"


def audited_encounter_load(spark: SparkSession, tables_dir: str, user: str = "etl_service",
                           at: str = AS_OF + " 00:00:00") -> DataFrame:
    """Upsert encounters and append one audit record: who, when, which table,
    rows inserted and updated. Returns the appended audit row."""
    wh = warehouse_for(spark, tables_dir)
    spec = SPECS["fact.encounter"]
    target = table(spark, tables_dir, "encounter_fact")
    path, counts = load_single(spark, table(spark, tables_dir, "raw_bundles"), spec, target, wh)
    record = spark.createDataFrame(
        [(user, AUDIT_ACTION, counts["rows_inserted"], counts["rows_updated"])],
        "user_id string, action string, rows_inserted bigint, rows_updated bigint"
    ).select("user_id", "action", F.lit(at).cast("timestamp_ntz").alias("timestamp"),
             F.lit("fact").alias("object_schema"), F.lit("encounter").alias("object_name"),
             "rows_inserted", "rows_updated")
    batch = f"{wh.path(AUDIT_LOG)}/load={path.rsplit('/', 1)[-1]}"
    record.write.mode("errorifexists").parquet(batch)
    return spark.read.parquet(batch)

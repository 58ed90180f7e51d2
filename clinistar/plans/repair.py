"""Repairing the stored star schema: references, repeats and orphaned events.

Each table is rewritten once: rows are compared as a whole, spread by all their
columns, and the references that no patient has are few enough to filter the facts
where they are read. Set-aside rows keep their content, so nothing is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.operators.quality import duplicates
from clinistar.plans.loads import run_parallel
from clinistar.plans.quality import FACT_TABLES, KEYED_TABLES, STORED_AS
from clinistar.session import materialize
from clinistar.sources.warehouse import Warehouse

QUARANTINE = "quality.quarantine"
NO_ID, NO_PATIENT = "missing patient id", "unknown patient"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def bare_reference(patient_id: str = "patient_id") -> F.Column:
    """A patient reference without any leading 'urn:uuid:' and 'Patient/'."""
    return F.regexp_replace(patient_id, "^(urn:uuid:|Patient/)+", "")


def set_apart(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The repaired tables, and the distinct rows set aside (``table_name, reason, row`` as JSON).

    Patients without an id are set aside, and events whose patient is in no other row
    of the patient dimension. Events without a patient reference stay.
    """
    fixed = {t: df.withColumn("patient_id", bare_reference()) for t, df in tables.items()}
    patients = fixed["patient_dim"].where("patient_id IS NOT NULL")
    referred = _union([fixed[t].select("patient_id") for t in FACT_TABLES]).where("patient_id IS NOT NULL").distinct()
    unknown = materialize(referred.join(patients.select("patient_id"), "patient_id", "left_anti"))
    kept = {"patient_dim": patients} | {t: fixed[t].join(unknown, "patient_id", "left_anti") for t in FACT_TABLES}
    aside = {"patient_dim": fixed["patient_dim"].where("patient_id IS NULL")} | {
        t: fixed[t].join(unknown, "patient_id", "left_semi") for t in FACT_TABLES}
    columns = {t: df.columns for t, df in tables.items()}
    as_json = {t: F.to_json(F.struct(*columns[t]), {"ignoreNullFields": "false"}) for t in tables}
    return ({t: df.select(columns[t]).distinct() for t, df in kept.items()},
            _union([df.select(columns[t]).distinct().select(
                F.lit(t).alias("table_name"), F.lit(NO_ID if t == "patient_dim" else NO_PATIENT).alias("reason"),
                as_json[t].alias("row")) for t, df in aside.items()]))


def repair(tables: dict[str, DataFrame], warehouse: Warehouse) -> tuple[dict[str, str], DataFrame]:
    """Write the repaired tables and the quarantine, then publish them together.

    ``tables`` are the seven stored tables by name. Returns their new folders and a summary
    with one row each: ``table_name, rows_in, references_fixed, repeats_removed, quarantined,
    conflicting_ids`` (ids that still have several, differing rows, which all stay), ``rows_out``.
    """
    spark = warehouse.spark
    repaired, aside = set_apart(tables)
    writes = [(STORED_AS[t], df) for t, df in repaired.items()] + [(QUARANTINE, aside)]
    versions = dict(run_parallel(lambda w: (w[0], warehouse.write_version(w[1], w[0])), writes))
    paths = {t: versions[STORED_AS[t]] for t in tables}
    written = {t: spark.read.parquet(path) for t, path in paths.items()}

    each = lambda frames, *measures: _union([df.agg(*measures).select(F.lit(t).alias("table_name"), "*") for t, df in frames.items()])
    changed = F.count_if(~F.col("patient_id").eqNullSafe(bare_reference()))
    keys = _union([written[t].select(F.lit(t).alias("table_name"), F.col(k).alias("key")) for t, k in KEYED_TABLES])
    summary = (each(tables, F.count("*").alias("rows_in"), changed.alias("references_fixed"))
               .join(each(written, F.count("*").alias("rows_out")), "table_name")
               .join(spark.read.parquet(versions[QUARANTINE]).groupBy("table_name").agg(F.count("*").alias("quarantined")), "table_name", "left")
               .join(duplicates(keys, ["table_name", "key"]).groupBy("table_name").agg(F.count("*").alias("conflicting_ids")),
                     "table_name", "left")
               .na.fill(0)
               .withColumn("repeats_removed", F.col("rows_in") - F.col("rows_out") - F.col("quarantined"))
               .select("table_name", "rows_in", "references_fixed", "repeats_removed", "quarantined", "conflicting_ids", "rows_out"))
    warehouse.publish(versions)
    return paths, summary

"""Publishing data to roles: masks, per-role extracts and the audit trail.

Masks shape what is published; they are not access control, since whoever can
read the underlying files can bypass them. Identifiers are masked by column
name in every published table, after any joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.functions.json import text
from clinistar.functions.masking import PATIENT_ID_TOKEN, SSN_TOKEN, mask
from clinistar.operators.entries import typed_entries
from clinistar.sources.warehouse import Warehouse

# Tables each role may read.
GRANTS = {
    "read_only_role": ("encounter_fact", "condition_fact", "immunization_fact",
                       "observation_fact", "procedure_fact", "diagnostic_fact"),
    "doctor_role": ("patient_dim",),
    "data_scientist_role": ("encounter_fact",),
}

# Columns masked in everything published, with their mask token.
MASKED_COLUMNS = {"patient_id": PATIENT_ID_TOKEN, "ssn": SSN_TOKEN}


def mask_columns(df: DataFrame, role: str | None, masks: dict[str, str] = MASKED_COLUMNS) -> DataFrame:
    """``df`` with every masked column it has replaced for non-admin roles."""
    return df.select(*[mask(c, role, masks[c]).alias(c) if c in masks else F.col(c)
                       for c in df.columns])


def patient_ssn(raw: DataFrame) -> DataFrame:
    """Per Patient entry: its id and the value of the first identifier whose
    type code is 'SS' (social security number), NULL if none."""
    entries = typed_entries(raw).where(F.col("resource_type") == "Patient")
    ident = F.try_variant_get("entry", "$.resource.identifier", "array<variant>")
    ss = F.filter(ident, lambda x: F.try_variant_get(x, "$.type.coding[0].code", "string") == "SS")
    return entries.select(text("entry", "$.resource.id").alias("patient_id"),
                          text(F.get(ss, 0), "$.value").alias("ssn"))


def publish_extracts(tables: dict[str, DataFrame], warehouse: Warehouse,
                     grants: dict[str, tuple[str, ...]] = GRANTS) -> tuple[dict, DataFrame]:
    """Write each role's granted tables, masked for that role, under the role's
    own location ``extracts/<role>/<table>``. Nothing outside the grants is
    written. Returns the written folders and a (role, table_name, row_count)
    summary read back from them."""
    written = {}
    for role, names in grants.items():
        for name in names:
            written[(role, name)] = warehouse.write_version(
                mask_columns(tables[name], role), f"extracts.{role}.{name}")
    spark = warehouse.spark
    counts = [spark.read.parquet(path).agg(F.count("*").alias("row_count"))
              .select(F.lit(role).alias("role"), F.lit(name).alias("table_name"), "row_count")
              for (role, name), path in written.items()]
    return written, reduce(lambda a, b: a.unionByName(b), counts)


def audit_history(log: DataFrame, schema: str, name: str) -> DataFrame:
    """Audit rows of one stored table, matching schema and name ignoring case
    and surrounding white space; NULL never matches."""
    def norm(c):
        return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+\z", ""))
    return log.where((norm("object_schema") == schema.strip().lower())
                     & (norm("object_name") == name.strip().lower()))

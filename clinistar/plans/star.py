"""The star schema: eighteen tables loaded from the raw layer by upserts.

A patient dimension (type 1: changed demographics overwrite the row), eight
event dimensions holding per-event attributes, and nine facts holding the
event's type, time and measures. Every load takes the latest version of each
event among the raw rows (greatest ``stg_ts``, file name, document number,
entry position), so loading the same raw rows again changes nothing.

Tables are written as new versions and published together once every load
has succeeded (see :class:`clinistar.sources.warehouse.Warehouse`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from clinistar.functions.json import text
from clinistar.operators.entries import ENTRY_ORDER, typed_entries
from clinistar.operators.upsert import latest_per_key, observed_upsert, upsert
from clinistar.plans.resources import EXTRACTORS, RESOURCE_TYPES


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    source: str | None = None      # column of the extractor; defaults to name
    max_length: int | None = None  # declared text limit, checked by quality jobs
    comment: str = ""


@dataclass(frozen=True)
class TableSpec:
    name: str                       # 'dim.patient', 'fact.encounter', ...
    resource: str                   # extractor name
    key: str
    columns: tuple[Column, ...]
    stored_as: str | None = None    # name of the stored table it starts from
    comment: str = ""

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, _parse_datatype_string(c.type), True,
                                       {"comment": c.comment} if c.comment else {})
                           for c in self.columns])


def _id(name, comment):
    return Column(name, "string", max_length=36, comment=comment)


PATIENT_REF = Column("patient_id", "string", max_length=100, comment="Patient id (bare UUID)")
TRACKER = Column("event_tracker", "string", max_length=100, comment="Reference to the event's encounter or entry")
STATUS = Column("status", "string", max_length=50, comment="Resource status")


def _type(src):
    return Column("type", "string", source=src, max_length=100, comment="Event type (display text)")


STAR_TABLES: tuple[TableSpec, ...] = (
    TableSpec("dim.patient", "patient", "patient_id", (
        Column("patient_id", "string", max_length=100, comment="Patient id"),
        Column("gender", "string", max_length=10, comment="Administrative gender as sent"),
        Column("dob", "date", comment="Date of birth"),
        Column("age", "int", comment="Calendar years from birth to the as-of date"),
        Column("race", "string", max_length=50, comment="First extension's display"),
        Column("ethnicity", "string", max_length=50, comment="Second extension's display"),
        Column("marital_status", "string", max_length=20, comment="Marital status code"),
        Column("multiple_births", "boolean", comment="Part of a multiple birth"),
        Column("city", "string", max_length=50, comment="First address city"),
        Column("state", "string", max_length=50, comment="First address state"),
        Column("postal_code", "string", max_length=10, comment="First address postal code"),
        Column("coords", "string", comment="WKT point (longitude latitude)"),
        Column("file_name", "string", max_length=100, comment="First identifier (record number)"),
    ), stored_as="patient_dim", comment="Patients, one row per patient id, overwritten on change"),
    TableSpec("dim.condition", "condition", "condition_id", (
        _id("condition_id", "Condition id"), PATIENT_REF, TRACKER, STATUS,
        Column("verification_status", "string", max_length=50, comment="Verification status"),
    ), comment="Condition event attributes"),
    TableSpec("dim.immunization", "immunization", "immunization_id", (
        _id("immunization_id", "Immunization id"), PATIENT_REF, TRACKER, STATUS,
        Column("primary_source", "boolean", comment="Reported by the administering source"),
    ), comment="Immunization event attributes"),
    TableSpec("dim.care_plan", "care_plan", "care_plan_id", (
        _id("care_plan_id", "Care plan id"), PATIENT_REF, TRACKER, STATUS,
        Column("details", "array<variant>", comment="Planned activities as JSON values"),
    ), comment="Care plan event attributes"),
    TableSpec("dim.observation", "observation", "observation_id", (
        _id("observation_id", "Observation id"), PATIENT_REF, TRACKER, STATUS,
        Column("unit", "string", max_length=50, comment="Unit of the measured value"),
    ), comment="Observation event attributes"),
    TableSpec("dim.diagnostic", "diagnostic", "diagnostic_id", (
        _id("diagnostic_id", "Diagnostic report id"), PATIENT_REF, TRACKER, STATUS,
        Column("details", "array<variant>", comment="Result references as JSON values"),
        Column("performed_by", "string", max_length=50, comment="First performer"),
    ), comment="Diagnostic report event attributes"),
    TableSpec("dim.procedure", "procedure", "procedure_id", (
        _id("procedure_id", "Procedure id"), PATIENT_REF, TRACKER, STATUS,
    ), comment="Procedure event attributes"),
    TableSpec("dim.med_req", "med_req", "med_req_id", (
        _id("med_req_id", "Medication request id"), PATIENT_REF, TRACKER,
        Column("reason", "string", max_length=100, comment="Reference to the reason"),
        Column("details", "array<variant>", comment="Dosage instructions as JSON values"),
    ), comment="Medication request event attributes"),
    TableSpec("dim.intolerance", "intolerance", "intolerance_id", (
        _id("intolerance_id", "Allergy or intolerance id"), PATIENT_REF, STATUS,
        Column("criticality", "string", max_length=50, comment="Criticality"),
        Column("category", "string", max_length=50, comment="First category"),
        Column("details", "string", max_length=100, comment="Substance display"),
    ), comment="Allergy and intolerance attributes"),
    TableSpec("fact.encounter", "encounter", "encounter_id", (
        _id("encounter_id", "Encounter id"), PATIENT_REF, TRACKER,
        _type("encounter_type"), STATUS,
        Column("start_date", "timestamp_ntz", comment="Start, wall-clock"),
        Column("end_date", "timestamp_ntz", comment="End, wall-clock"),
        Column("duration", "bigint", source="duration_sec", comment="Whole seconds from start to end"),
    ), stored_as="encounter_fact", comment="Encounters (visits)"),
    TableSpec("fact.condition", "condition", "condition_id", (
        _id("condition_id", "Condition id"), PATIENT_REF, _type("condition_type"),
        Column("onset_date", "timestamp_ntz", comment="Onset, wall-clock"),
        Column("years_since_onset", "int", comment="Calendar years from onset to the as-of date"),
    ), stored_as="condition_fact", comment="Conditions (problems)"),
    TableSpec("fact.immunization", "immunization", "immunization_id", (
        _id("immunization_id", "Immunization id"), PATIENT_REF, TRACKER, _type("vaccine_type"),
        Column("not_given_vaccine", "boolean", comment="Recorded as not given"),
        Column("vaccine_date", "timestamp_ntz", comment="Date given, wall-clock"),
        Column("years_since_vaccine", "int", comment="Calendar years to the as-of date"),
    ), stored_as="immunization_fact", comment="Immunizations"),
    TableSpec("fact.care_plan", "care_plan", "care_plan_id", (
        _id("care_plan_id", "Care plan id"), PATIENT_REF, TRACKER, _type("care_plan_type"),
        Column("date_start", "date", comment="Start of the plan"),
    ), comment="Care plans"),
    TableSpec("fact.observation", "observation", "observation_id", (
        _id("observation_id", "Observation id"), PATIENT_REF, TRACKER, _type("observation_type"),
        Column("value", "double", comment="Quantity value"),
        Column("date_effective", "timestamp_ntz", comment="Effective time, wall-clock"),
    ), stored_as="observation_fact", comment="Observations (measurements)"),
    TableSpec("fact.diagnostic", "diagnostic", "diagnostic_id", (
        _id("diagnostic_id", "Diagnostic report id"), PATIENT_REF, TRACKER, _type("diagnostic_type"),
        Column("date_effective", "timestamp_ntz", comment="Effective time, wall-clock"),
        Column("date_issued", "timestamp_ntz", comment="Issue time, wall-clock"),
        Column("years_since_diagnosis", "int", comment="Calendar years from issue to the as-of date"),
    ), stored_as="diagnostic_fact", comment="Diagnostic reports"),
    TableSpec("fact.procedure", "procedure", "procedure_id", (
        _id("procedure_id", "Procedure id"), PATIENT_REF, TRACKER, _type("procedure_type"),
        Column("date_performed", "timestamp_ntz", comment="Time performed, wall-clock"),
    ), stored_as="procedure_fact", comment="Procedures"),
    TableSpec("fact.med_req", "med_req", "med_req_id", (
        _id("med_req_id", "Medication request id"), PATIENT_REF, TRACKER, _type("med_req_type"),
        Column("medication", "string", max_length=100, comment="Medication display"),
        Column("date_written", "timestamp_ntz", comment="Time written, wall-clock"),
    ), comment="Medication requests"),
    TableSpec("fact.intolerance", "intolerance", "intolerance_id", (
        _id("intolerance_id", "Allergy or intolerance id"), PATIENT_REF, _type("intolerance_type"),
        Column("date_asserted", "timestamp_ntz", comment="Time asserted, wall-clock"),
    ), comment="Allergies and intolerances"),
)

SPECS = {s.name: s for s in STAR_TABLES}


def spec(name: str) -> TableSpec:
    return SPECS[name]


def empty_table(spark: SparkSession, table: TableSpec) -> DataFrame:
    """An empty table with the stored schema (first load)."""
    return spark.createDataFrame([], table.schema)


def conformed_columns(table: TableSpec, stored: bool = False) -> list:
    """Columns cast and named to the stored schema, with their descriptions.

    They read extractor columns, or stored columns when ``stored``."""
    out = []
    for c in table.columns:
        col = F.col(c.name if stored else (c.source or c.name)).cast(c.type)
        out.append(col.alias(c.name, metadata={"comment": c.comment}) if c.comment else col.alias(c.name))
    return out


def conform(df: DataFrame, table: TableSpec, stored: bool = False) -> DataFrame:
    """``df`` in the stored schema of ``table`` (see :func:`conformed_columns`)."""
    return df.select(*conformed_columns(table, stored))


def extract(raw_or_entries: DataFrame, resource: str, as_of=None, from_entries: bool = False) -> DataFrame:
    """The typed rows of one resource kind from raw bundles (or entries)."""
    fn, _ = EXTRACTORS[resource]
    ents = raw_or_entries if from_entries else typed_entries(raw_or_entries)
    return fn(ents, as_of)


def latest_source(view: DataFrame, resource: str) -> DataFrame:
    """One row per non-NULL event id: the latest version among the raw rows."""
    _, key = EXTRACTORS[resource]
    return latest_per_key(view, key, ENTRY_ORDER)


def _source_rows(table: TableSpec, source: DataFrame, evolve_columns: list[str] | None) -> DataFrame:
    # Columns added by schema evolution travel along with the stored ones.
    return source.select(*conformed_columns(table), *[F.col(c) for c in evolve_columns or []])


def load_table(table: TableSpec, source: DataFrame, target: DataFrame,
               evolve_columns: list[str] | None = None) -> DataFrame:
    """Upsert ``source`` (latest rows of the extractor) into ``target``."""
    src = _source_rows(table, source, evolve_columns)
    return upsert(conform(target, table, stored=True), src, table.key, evolve=bool(evolve_columns))


def measured_load(table: TableSpec, source: DataFrame, target: DataFrame | None,
                  evolve_columns: list[str] | None = None):
    """:func:`load_table` with its row counts observed during the write.

    ``target`` None means a first load into an empty table. Returns
    ``(result, observation)`` (see :func:`observed_upsert`).
    """
    src = _source_rows(table, source, evolve_columns)
    spark = source.sparkSession
    empty = target is None
    tgt = empty_table(spark, table) if empty else conform(target, table, stored=True)
    return observed_upsert(tgt, src, table.key, evolve=bool(evolve_columns), target_is_empty=empty)


def patient_rejects(entries: DataFrame) -> DataFrame:
    """Patient entries without an id: they can never match, so they are set
    aside with a reason instead of being inserted again on every load.

    ``entries`` are typed entries carrying ``stg_file_hash``."""
    return (entries.where((F.col("resource_type") == "Patient")
                          & text("entry", "$.resource.id").isNull())
            .select("stg_file_name", "stg_file_row", "stg_file_hash",
                    F.lit("missing patient id").alias("reason"), "entry_pos"))


__all__ = ["Column", "TableSpec", "STAR_TABLES", "SPECS", "spec", "empty_table",
           "conform", "extract", "latest_source", "load_table", "measured_load",
           "patient_rejects", "RESOURCE_TYPES"]

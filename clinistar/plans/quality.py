"""Quality checks over the stored star tables and the raw layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.functions.json import boolean, date, number, present, timestamp
from clinistar.operators.entries import typed_entries
from clinistar.operators.quality import (
    check_nulls, duplicates, length_report, orphans, text_lengths, violations,
)
from clinistar.plans.resources import RESOURCE_TYPES
from clinistar.plans.star import SPECS

# Stored tables checked, with the key each is meant to be unique on.
KEYED_TABLES = (
    ("patient_dim", "patient_id"),
    ("encounter_fact", "encounter_id"),
    ("condition_fact", "condition_id"),
    ("immunization_fact", "immunization_id"),
    ("observation_fact", "observation_id"),
    ("procedure_fact", "procedure_id"),
    ("diagnostic_fact", "diagnostic_id"),
)
FACT_TABLES = tuple(t for t, _ in KEYED_TABLES[1:])

# Star table whose declared schema each stored table follows.
STORED_AS = {"patient_dim": "dim.patient", "encounter_fact": "fact.encounter",
             "condition_fact": "fact.condition", "immunization_fact": "fact.immunization",
             "observation_fact": "fact.observation", "procedure_fact": "fact.procedure",
             "diagnostic_fact": "fact.diagnostic"}


def declared_limits(table: str) -> dict[str, int]:
    """Declared text length limits of a stored table's columns."""
    return {c.name: c.max_length for c in SPECS[STORED_AS[table]].columns if c.max_length}


PATIENT_LIMITS = declared_limits("patient_dim")


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys of all seven tables in one aggregation: the keys are
    tagged with their table and counted together, one shuffle in all."""
    keys = _union([tables[t].select(F.lit(t).alias("table_name"), F.col(k).cast("string").alias("key_value"))
                   for t, k in KEYED_TABLES])
    return duplicates(keys, ["table_name", "key_value"])


def foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan patient references of all six facts: references are counted per
    (table, patient) first, then one anti-join against the patient ids."""
    refs = _union([tables[t].select(F.lit(t).alias("table_name"), "patient_id") for t in FACT_TABLES])
    return orphans(refs, tables["patient_dim"], ["table_name", "patient_id"], "patient_id")


def age_violations(patients: DataFrame) -> DataFrame:
    """Patients breaking ``age > 0``; a NULL age passes."""
    return violations(patients, F.col("age") > 0).select("patient_id", "age", "dob")


def column_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Over-long values per limited column of the seven tables, one aggregation."""
    limits = {t: declared_limits(t) for t, _ in KEYED_TABLES}
    report = length_report(_union([text_lengths(tables[t], t, lim) for t, lim in limits.items()]))
    # Every listed column gets a row, also when its table is empty.
    spark = tables["patient_dim"].sparkSession
    listed = spark.createDataFrame([(t, c, n) for t, lim in limits.items() for c, n in lim.items()],
                                   "table_name string, column_name string, max_length int")
    return (listed.join(report.drop("max_length"), ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "max_length",
                    F.coalesce("over_limit", F.lit(0)).cast("bigint").alias("over_limit"), "longest"))


# Typed fields whose conversion can fail:
# resource -> (clean column, path below the resource, conversion).
TYPED_FIELDS = {
    "patient": [("dob", ".birthDate", date), ("multiple_births", ".multipleBirthBoolean", boolean),
                ("latitude", ".address[0].extension[0].extension[0].valueDecimal", number),
                ("longitude", ".address[0].extension[0].extension[1].valueDecimal", number)],
    "encounter": [("start_date", ".period.start", timestamp), ("end_date", ".period.end", timestamp)],
    "condition": [("onset_date", ".onsetDateTime", timestamp)],
    "immunization": [("not_given_vaccine", ".wasNotGiven", boolean),
                     ("primary_source", ".primarySource", boolean),
                     ("vaccine_date", ".date", timestamp)],
    "care_plan": [("date_start", ".period.start", date)],
    "observation": [("value", ".valueQuantity.value", number),
                    ("date_effective", ".effectiveDateTime", timestamp)],
    "diagnostic": [("date_effective", ".effectiveDateTime", timestamp),
                   ("date_issued", ".issued", timestamp)],
    "procedure": [("date_performed", ".performedDateTime", timestamp)],
    "med_req": [("date_written", ".dateWritten", timestamp)],
    "intolerance": [("date_asserted", ".assertedDate", timestamp)],
}


def failed_casts(raw: DataFrame) -> DataFrame:
    """Per resource type and typed field: entries checked, and values present
    (not missing, JSON null or a null token) whose typed value is NULL.

    Entries are parsed once; one aggregation over them counts every field.
    """
    entries = typed_entries(raw, keep=[]).select("resource_type", "entry")
    aggs, labels = [], []
    for resource, fields in TYPED_FIELDS.items():
        rtype = RESOURCE_TYPES[resource]
        is_type = F.col("resource_type") == rtype
        aggs.append(F.count_if(is_type).alias(f"{resource}__checked"))
        for name, path, convert in fields:
            full = "$.resource" + path
            failed = is_type & present("entry", full) & convert("entry", full).isNull()
            aggs.append(F.count_if(failed).alias(f"{resource}__{name}"))
            labels.append((rtype, name, f"{resource}__checked", f"{resource}__{name}"))
    wide = entries.where(F.col("resource_type").isin(*RESOURCE_TYPES.values())).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(rt).alias("resource_type"), F.lit(n).alias("column_name"),
                              F.col(c).alias("checked"), F.col(f).alias("failed"))
                     for rt, n, c, f in labels])
    return (wide.select(F.explode(rows).alias("r"))
            .select(F.col("r.resource_type"), F.col("r.column_name"),
                    F.col("r.checked").cast("bigint").alias("checked"),
                    F.col("r.failed").cast("bigint").alias("failed")))


def star_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (check_name, table_name) with its number of findings,
    zero counts included: missing ids, duplicate keys, orphan patients,
    non-positive ages and over-long values."""
    spark = tables["patient_dim"].sparkSession
    names = [t for t, _ in KEYED_TABLES]
    grid = spark.createDataFrame(
        [("missing_patient_id", "patient_dim")]
        + [("duplicate_key", t) for t in names]
        + [("orphan_patient", t) for t in FACT_TABLES]
        + [("age_not_positive", "patient_dim")]
        + [("over_length", t) for t in names],
        "check_name string, table_name string")
    found = _union([
        check_nulls(tables["patient_dim"]).select(
            F.lit("missing_patient_id").alias("check_name"), F.lit("patient_dim").alias("table_name"),
            F.col("missing_count").alias("findings")),
        duplicate_keys(tables).groupBy("table_name").agg(F.sum(F.col("row_count") - 1).alias("findings"))
        .select(F.lit("duplicate_key").alias("check_name"), "table_name", "findings"),
        foreign_keys(tables).groupBy("table_name").agg(F.sum("orphan_rows").alias("findings"))
        .select(F.lit("orphan_patient").alias("check_name"), "table_name", "findings"),
        age_violations(tables["patient_dim"]).agg(F.count("*").alias("findings"))
        .select(F.lit("age_not_positive").alias("check_name"), F.lit("patient_dim").alias("table_name"), "findings"),
        column_lengths(tables).groupBy("table_name").agg(F.sum("over_limit").alias("findings"))
        .select(F.lit("over_length").alias("check_name"), "table_name", "findings"),
    ])
    return (grid.join(found, ["check_name", "table_name"], "left")
            .select("check_name", "table_name", F.coalesce(F.col("findings"), F.lit(0)).cast("bigint").alias("findings")))


class FailedCastsError(ValueError):
    """Raised by :func:`require_clean_casts` when typed conversions failed."""


def require_clean_casts(raw: DataFrame) -> None:
    """Strict mode: raise if any present raw value fails its typed conversion.

    Extraction is lenient by default (a bad value becomes NULL and is counted
    by :func:`failed_casts`); a pipeline that must not load such values runs
    this first. Only the failing (resource, field) counts reach the driver.
    """
    bad = failed_casts(raw).where(F.col("failed") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.resource_type}.{r.column_name}: {r.failed}" for r in bad)
        raise FailedCastsError(f"values failed their typed conversion: {detail}")

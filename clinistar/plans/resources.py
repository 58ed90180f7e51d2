"""Typed extraction of the ten resource kinds from bundle entries.

Each extractor takes entries (:func:`clinistar.operators.entries.typed_entries`)
and returns one row per entry of its resource type, with provenance
(``stg_file_name``, ``stg_file_row``, ``stg_ts``, ``entry_pos``) carried along
so loads can keep the latest version of each event.

Conventions shared by all extractors: paths are case-sensitive and relative to
the entry's ``resource`` unless they start at the entry; the null tokens become
NULL; timestamps keep their wall-clock time; dates must be YYYY-MM-DD; booleans
and numbers must be JSON ones. Event ids are the resource id, else the entry's
fullUrl without 'urn:uuid:'; patient references lose one 'urn:uuid:' or
'Patient/' prefix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinistar.functions.geo import point_wkt
from clinistar.functions.ids import event_id, strip_reference
from clinistar.functions.json import as_array, boolean, date, number, text, timestamp
from clinistar.functions.time import seconds_between, years_since

PROVENANCE = ["stg_file_name", "stg_file_row", "stg_ts", "entry_pos"]

E = "entry"  # column holding each entry as a variant


def r(path: str) -> str:
    """Path below the entry's resource."""
    return "$.resource" + path


def of_type(entries: DataFrame, resource_type: str) -> DataFrame:
    """Entries whose resource.resourceType is exactly ``resource_type``."""
    return entries.where(F.col("resource_type") == F.lit(resource_type))


def _patient_ref(path: str) -> Column:
    return strip_reference(text(E, r(path)))


def _select(entries: DataFrame, resource_type: str, cols: list[Column]) -> DataFrame:
    return of_type(entries, resource_type).select(
        *cols, *[F.col(c) for c in PROVENANCE])


def patients(entries: DataFrame, as_of=None) -> DataFrame:
    """Patient demographics and location, one row per Patient entry.

    Race and ethnicity are the first and second extension by position, and the
    coordinates the first and second geolocation values, as the export writes
    them; ``coords`` is WKT 'POINT(lon lat)'.
    """
    return (of_type(entries, "Patient")
            .select(F.col("resource_type"),
                    text(E, r(".id")).alias("patient_id"),
                    text(E, r(".gender")).alias("gender"),
                    date(E, r(".birthDate")).alias("dob"),
                    text(E, r(".extension[0].valueCodeableConcept.coding[0].display")).alias("race"),
                    text(E, r(".extension[1].valueCodeableConcept.coding[0].display")).alias("ethnicity"),
                    text(E, r(".maritalStatus.coding[0].code")).alias("marital_status"),
                    boolean(E, r(".multipleBirthBoolean")).alias("multiple_births"),
                    text(E, r(".address[0].city")).alias("city"),
                    text(E, r(".address[0].state")).alias("state"),
                    text(E, r(".address[0].postalCode")).alias("postal_code"),
                    number(E, r(".address[0].extension[0].extension[0].valueDecimal")).alias("latitude"),
                    number(E, r(".address[0].extension[0].extension[1].valueDecimal")).alias("longitude"),
                    text(E, r(".identifier[0].value")).alias("file_name"),
                    *[F.col(c) for c in PROVENANCE])
            .withColumn("age", years_since("dob", as_of))
            .withColumn("coords", point_wkt("longitude", "latitude"))
            .select("resource_type", "patient_id", "gender", "dob", "age", "race", "ethnicity",
                    "marital_status", "multiple_births", "city", "state", "postal_code",
                    "latitude", "longitude", "coords", "file_name", *PROVENANCE))


def encounters(entries: DataFrame, as_of=None) -> DataFrame:
    """Visits with their duration in whole seconds (may be negative)."""
    start = timestamp(E, r(".period.start"))
    end = timestamp(E, r(".period.end"))
    return (_select(entries, "Encounter", [
                event_id(E).alias("encounter_id"), F.col("resource_type"),
                _patient_ref(".patient.reference").alias("patient_id"),
                text(E, r(".type[0].text")).alias("encounter_type"),
                text(E, r(".status")).alias("status"),
                start.alias("start_date"), end.alias("end_date"),
                text(E, "$.fullUrl").alias("event_tracker")])
            .withColumn("duration_sec", seconds_between("start_date", "end_date"))
            .select("encounter_id", "resource_type", "patient_id", "encounter_type", "status",
                    "start_date", "end_date", "duration_sec", "event_tracker", *PROVENANCE))


def conditions(entries: DataFrame, as_of=None) -> DataFrame:
    """Problems with their onset; the tracker is the entry's own fullUrl."""
    onset = timestamp(E, r(".onsetDateTime"))
    return _select(entries, "Condition", [
        event_id(E).alias("condition_id"), F.col("resource_type"),
        _patient_ref(".subject.reference").alias("patient_id"),
        text(E, r(".code.coding[0].display")).alias("condition_type"),
        text(E, r(".clinicalStatus")).alias("status"),
        text(E, r(".verificationStatus")).alias("verification_status"),
        onset.alias("onset_date"),
        years_since(onset, as_of).alias("years_since_onset"),
        text(E, "$.fullUrl").alias("event_tracker")])


def immunizations(entries: DataFrame, as_of=None) -> DataFrame:
    """Vaccinations, given or not."""
    when = timestamp(E, r(".date"))
    return _select(entries, "Immunization", [
        event_id(E).alias("immunization_id"), F.col("resource_type"),
        _patient_ref(".patient.reference").alias("patient_id"),
        text(E, r(".vaccineCode.coding[0].display")).alias("vaccine_type"),
        text(E, r(".status")).alias("status"),
        boolean(E, r(".wasNotGiven")).alias("not_given_vaccine"),
        boolean(E, r(".primarySource")).alias("primary_source"),
        when.alias("vaccine_date"),
        years_since(when, as_of).alias("years_since_vaccine"),
        text(E, r(".encounter.reference")).alias("event_tracker")])


def care_plans(entries: DataFrame, as_of=None) -> DataFrame:
    """Care plans with their activities as an array of JSON values."""
    return _select(entries, "CarePlan", [
        event_id(E).alias("care_plan_id"), F.col("resource_type"),
        _patient_ref(".subject.reference").alias("patient_id"),
        text(E, r(".category[0].coding[0].display")).alias("care_plan_type"),
        text(E, r(".status")).alias("status"),
        as_array(E, r(".activity")).alias("details"),
        date(E, r(".period.start")).alias("date_start"),
        text(E, r(".context.reference")).alias("event_tracker")])


def observations(entries: DataFrame, as_of=None) -> DataFrame:
    """Measurements; only quantity results carry a value and unit."""
    return _select(entries, "Observation", [
        event_id(E).alias("observation_id"), F.col("resource_type"),
        _patient_ref(".subject.reference").alias("patient_id"),
        text(E, r(".code.coding[0].display")).alias("observation_type"),
        text(E, r(".status")).alias("status"),
        number(E, r(".valueQuantity.value")).alias("value"),
        text(E, r(".valueQuantity.unit")).alias("unit"),
        timestamp(E, r(".effectiveDateTime")).alias("date_effective"),
        text(E, r(".encounter.reference")).alias("event_tracker")])


def diagnostics(entries: DataFrame, as_of=None) -> DataFrame:
    """Diagnostic reports with their results and performer."""
    issued = timestamp(E, r(".issued"))
    return _select(entries, "DiagnosticReport", [
        event_id(E).alias("diagnostic_id"), F.col("resource_type"),
        _patient_ref(".subject.reference").alias("patient_id"),
        text(E, r(".code.coding[0].display")).alias("diagnostic_type"),
        text(E, r(".status")).alias("status"),
        as_array(E, r(".result")).alias("details"),
        text(E, r(".performer[0].display")).alias("performed_by"),
        timestamp(E, r(".effectiveDateTime")).alias("date_effective"),
        issued.alias("date_issued"),
        years_since(issued, as_of).alias("years_since_diagnosis"),
        text(E, r(".encounter.reference")).alias("event_tracker")])


def procedures(entries: DataFrame, as_of=None) -> DataFrame:
    """Interventions; only instant procedures (performedDateTime) are dated."""
    return _select(entries, "Procedure", [
        event_id(E).alias("procedure_id"), F.col("resource_type"),
        _patient_ref(".subject.reference").alias("patient_id"),
        text(E, r(".code.coding[0].display")).alias("procedure_type"),
        text(E, r(".status")).alias("status"),
        timestamp(E, r(".performedDateTime")).alias("date_performed"),
        text(E, r(".encounter.reference")).alias("event_tracker")])


def medication_requests(entries: DataFrame, as_of=None) -> DataFrame:
    """Prescriptions; dosage comes from the plural field, else the singular."""
    dosage = F.coalesce(as_array(E, r(".dosageInstructions")), as_array(E, r(".dosageInstruction")))
    return _select(entries, "MedicationRequest", [
        event_id(E).alias("med_req_id"), F.col("resource_type"),
        _patient_ref(".patient.reference").alias("patient_id"),
        text(E, r(".stage.coding[0].code")).alias("med_req_type"),
        text(E, r(".status")).alias("status"),
        text(E, r(".medicationCodeableConcept.coding[0].display")).alias("medication"),
        text(E, r(".reasonReference[0].reference")).alias("reason"),
        dosage.alias("details"),
        timestamp(E, r(".dateWritten")).alias("date_written"),
        text(E, r(".context.reference")).alias("event_tracker")])


def intolerances(entries: DataFrame, as_of=None) -> DataFrame:
    """Allergies and intolerances; they carry no encounter reference."""
    return _select(entries, "AllergyIntolerance", [
        event_id(E).alias("intolerance_id"), F.col("resource_type"),
        _patient_ref(".patient.reference").alias("patient_id"),
        text(E, r(".type")).alias("intolerance_type"),
        text(E, r(".clinicalStatus")).alias("status"),
        text(E, r(".criticality")).alias("criticality"),
        text(E, r(".category[0]")).alias("category"),
        text(E, r(".code.coding[0].display")).alias("details"),
        timestamp(E, r(".assertedDate")).alias("date_asserted")])


# Resource name -> (extractor, id column).
EXTRACTORS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "patient": (patients, "patient_id"),
    "encounter": (encounters, "encounter_id"),
    "condition": (conditions, "condition_id"),
    "immunization": (immunizations, "immunization_id"),
    "care_plan": (care_plans, "care_plan_id"),
    "observation": (observations, "observation_id"),
    "diagnostic": (diagnostics, "diagnostic_id"),
    "procedure": (procedures, "procedure_id"),
    "med_req": (medication_requests, "med_req_id"),
    "intolerance": (intolerances, "intolerance_id"),
}

# Resource name -> FHIR resourceType it reads.
RESOURCE_TYPES = {
    "patient": "Patient", "encounter": "Encounter", "condition": "Condition",
    "immunization": "Immunization", "care_plan": "CarePlan",
    "observation": "Observation", "diagnostic": "DiagnosticReport",
    "procedure": "Procedure", "med_req": "MedicationRequest",
    "intolerance": "AllergyIntolerance",
}

"""The extractors agree with a brute-force Python model on the stored raw
bundles, including the dirty copy, and on a hand-written bundle."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinistar.operators.entries import typed_entries
from clinistar.plans.resources import EXTRACTORS
from tests.extract_model import model_rows


def _canon(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, dict)):
        return json.dumps(v, sort_keys=True)
    return v


def _spark_rows(df):
    arrays = [f.name for f in df.schema.fields if f.dataType.simpleString() == "array<variant>"]
    for c in arrays:
        df = df.withColumn(c, F.to_json(c))
    rows = []
    for r in df.collect():
        d = r.asDict()
        for c in arrays:
            d[c] = None if d[c] is None else json.loads(d[c])
        d.pop("resource_type")
        rows.append(tuple(sorted((k, _canon(v)) for k, v in d.items())))
    return sorted(rows, key=repr)


def _model(raw_rows, resource):
    rows = [tuple(sorted((k, _canon(v)) for k, v in r.items())) for r in model_rows(raw_rows, resource)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("resource", list(EXTRACTORS))
def test_extractor_matches_model(spark, data_root, scale, resource):
    path = f"{data_root}/{scale}/raw_bundles.parquet"
    raw_rows = pq.read_table(path).to_pylist()
    fn, _ = EXTRACTORS[resource]
    got = _spark_rows(fn(typed_entries(spark.read.parquet(path)), "2024-01-01"))
    assert got == _model(raw_rows, resource)


# A made-up bundle with one resource of each kind and one that must be ignored.
GOLDEN = {"type": "collection", "resourceType": "Bundle", "entry": [
    {"fullUrl": "urn:uuid:p1", "resource": {
        "resourceType": "Patient", "id": "p1", "gender": "female", "birthDate": "1980-12-31",
        "identifier": [{"value": "record-1"}], "multipleBirthBoolean": False,
        "maritalStatus": {"coding": [{"code": "M"}]},
        "extension": [{"valueCodeableConcept": {"coding": [{"display": "Asian"}]}},
                      {"valueCodeableConcept": {"coding": [{"display": "Nonhispanic"}]}}],
        "address": [{"city": "Boston", "state": "MA", "postalCode": "02134",
                     "extension": [{"extension": [{"valueDecimal": 42.25}, {"valueDecimal": -71.5}]}]}]}},
    {"fullUrl": "urn:uuid:e1", "resource": {
        "resourceType": "Encounter", "patient": {"reference": "urn:uuid:p1"},
        "status": "finished", "type": [{"text": "Outpatient visit"}],
        "period": {"start": "2010-12-31T23:30:00-05:00", "end": "2011-01-01T00:15:00-05:00"}}},
    {"fullUrl": "urn:uuid:c1", "resource": {
        "resourceType": "Condition", "subject": {"reference": "urn:uuid:p1"},
        "code": {"coding": [{"display": "Asthma"}]}, "clinicalStatus": "active",
        "verificationStatus": "confirmed", "onsetDateTime": "2010-12-31T23:30:00-05:00"}},
    {"resource": {
        "resourceType": "Immunization", "patient": {"reference": "urn:uuid:p1"},
        "encounter": {"reference": "urn:uuid:e1"}, "status": "completed",
        "vaccineCode": {"coding": [{"display": "Influenza"}]},
        "wasNotGiven": False, "primarySource": True, "date": "2011-01-01T00:05:00-05:00"}},
    {"resource": {
        "resourceType": "CarePlan", "subject": {"reference": "urn:uuid:p1"},
        "context": {"reference": "urn:uuid:e1"}, "status": "active",
        "category": [{"coding": [{"display": "Asthma care"}]}],
        "activity": {"detail": {"status": "in-progress"}}, "period": {"start": "2011-01-01"}}},
    {"fullUrl": "urn:uuid:o1", "resource": {
        "resourceType": "Observation", "subject": {"reference": "Patient/p1"},
        "encounter": {"reference": "urn:uuid:e1"}, "status": "final",
        "code": {"coding": [{"display": "Body weight"}]}, "valueQuantity": {"value": 61.5, "unit": "kg"},
        "effectiveDateTime": "2010-12-31T23:40:00-05:00"}},
    {"fullUrl": "urn:uuid:d1", "resource": {
        "resourceType": "DiagnosticReport", "subject": {"reference": "urn:uuid:p1"},
        "encounter": {"reference": "urn:uuid:e1"}, "status": "final",
        "code": {"coding": [{"display": "Vitals panel"}]},
        "result": [{"reference": "urn:uuid:o1"}], "performer": [{"display": "Clinic lab"}],
        "effectiveDateTime": "2010-12-31T23:40:00-05:00", "issued": "2011-01-02T09:00:00-05:00"}},
    {"resource": {
        "resourceType": "Procedure", "subject": {"reference": "urn:uuid:p1"},
        "encounter": {"reference": "urn:uuid:e1"}, "status": "completed",
        "code": {"coding": [{"display": "Spirometry"}]}, "performedDateTime": "2010-12-31T23:50:00-05:00"}},
    {"resource": {
        "resourceType": "MedicationRequest", "patient": {"reference": "urn:uuid:p1"},
        "context": {"reference": "urn:uuid:e1"}, "status": "active",
        "stage": {"coding": [{"code": "original-order"}]},
        "medicationCodeableConcept": {"coding": [{"display": "Salbutamol"}]},
        "reasonReference": [{"reference": "urn:uuid:c1"}],
        "dosageInstruction": [{"asNeededBoolean": True}], "dateWritten": "2011-01-01"}},
    {"resource": {
        "resourceType": "AllergyIntolerance", "patient": {"reference": "urn:uuid:p1"},
        "type": "allergy", "clinicalStatus": "active", "criticality": "low", "category": ["food"],
        "code": {"coding": [{"display": "Peanut"}]}, "assertedDate": "1990-06-01T10:00:00-04:00"}},
    {"resource": {"resourceType": "Organization", "id": "org1"}},
]}


@pytest.fixture
def golden_raw(spark):
    row = ("landing/golden.json", 1, "0" * 32, dt.datetime(2023, 1, 1), "collection", "Bundle",
           [json.dumps(e) for e in GOLDEN["entry"]])
    return spark.createDataFrame([row], "stg_file_name string, stg_file_row int, stg_file_hash string, "
                                        "stg_ts timestamp_ntz, type string, resource_type string, "
                                        "entry array<string>")


def test_golden_bundle(spark, golden_raw):
    ents = typed_entries(golden_raw)
    get = {name: fn(ents, "2024-01-01").collect() for name, (fn, _) in EXTRACTORS.items()}
    assert all(len(rows) == 1 for rows in get.values())
    p = get["patient"][0]
    assert (p.age, p.postal_code, p.coords) == (44, "02134", "POINT(-71.50000000 42.25000000)")
    e = get["encounter"][0]
    assert e.start_date == dt.datetime(2010, 12, 31, 23, 30)
    assert (e.duration_sec, e.event_tracker, e.patient_id) == (2700, "urn:uuid:e1", "p1")
    assert get["condition"][0].years_since_onset == 14
    assert get["immunization"][0].years_since_vaccine == 13
    assert get["diagnostic"][0].years_since_diagnosis == 13
    assert get["observation"][0].patient_id == "p1"
    # An activity written as an object becomes a one-element array.
    plan = EXTRACTORS["care_plan"][0](ents).select(F.to_json("details")).first()[0]
    assert json.loads(plan) == [{"detail": {"status": "in-progress"}}]
    # The singular dosage field is accepted.
    assert get["med_req"][0].details is not None
    assert get["intolerance"][0].category == "food"


def test_fraction_truncation_and_missing_end(spark):
    entries = [
        {"resource": {"resourceType": "Encounter", "id": "a",
                      "period": {"start": "2020-01-01T00:00:00.9", "end": "2020-01-01T00:00:01.1"}}},
        {"resource": {"resourceType": "Encounter", "id": "b", "period": {"start": "2020-01-01T00:00:00Z"}}},
        {"resource": {"resourceType": "Encounter", "id": "c",
                      "period": {"start": "not-a-date", "end": "2020-01-01"}}},
    ]
    raw = spark.createDataFrame([("f", 1, dt.datetime(2023, 1, 1), [json.dumps(e) for e in entries])],
                                "stg_file_name string, stg_file_row int, stg_ts timestamp_ntz, entry array<string>")
    rows = {r.encounter_id: r for r in EXTRACTORS["encounter"][0](typed_entries(raw)).collect()}
    assert rows["a"].duration_sec == 1
    assert rows["b"].duration_sec is None and rows["b"].end_date is None
    assert rows["c"].start_date is None and rows["c"].end_date == dt.datetime(2020, 1, 1)

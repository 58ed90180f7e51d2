"""Masks, audit history and load-history operators on rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

from clinistar.jobs import governance, quality, raw
from clinistar.operators.history import as_of, retention
from clinistar.plans.governance import audit_history, mask_columns, patient_ssn
from tests.extract_model import MISSING, TOKENS, get

HISTORY = ("encounter_id string, patient_id string, event_tracker string, type string, status string, "
           "start_date timestamp_ntz, end_date timestamp_ntz, duration bigint, loaded_at timestamp_ntz")


def _h(eid, status, loaded):
    return (eid, "p", None, "visit", status, None, None, None, loaded)


def test_retention_boundary(spark):
    now = dt.datetime(2024, 1, 1)
    rows = [
        _h("a", "in-progress", now - dt.timedelta(days=400)), _h("a", "finished", now - dt.timedelta(days=366)),
        _h("b", "in-progress", now - dt.timedelta(days=400)), _h("b", "finished", now - dt.timedelta(days=364)),
        _h("c", "finished", now - dt.timedelta(days=900)), _h("c", "finished", now - dt.timedelta(days=900)),
    ]
    kept = retention(spark.createDataFrame(rows, HISTORY), "encounter_id", "2024-01-01 00:00:00", 365).collect()
    got = sorted((r.encounter_id, r.status) for r in kept)
    # a's first version was superseded 366 days ago: dropped; b's 364: kept;
    # c is old but current, and its exact repeat stays with it.
    assert got == [("a", "finished"), ("b", "finished"), ("b", "in-progress"), ("c", "finished"), ("c", "finished")]


def test_as_of_and_replay(spark):
    t1, t2, t3 = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1), dt.datetime(2023, 9, 1)
    rows = [_h("a", "planned", t1), _h("a", "in-progress", t2), _h("a", "in-progress", t2),
            _h("a", "finished", t3), _h("b", "x", t2), _h("b", "y", t2), _h("c", "z", t3)]
    df = spark.createDataFrame(rows, HISTORY)
    mid = sorted((r.encounter_id, r.status) for r in as_of(df, "encounter_id", "2023-07-01").collect())
    assert mid == [("a", "in-progress"), ("b", "x"), ("b", "y")]
    # Replaying the batches in time order as upserts keeps each id's last batch.
    state = {}
    for loaded in sorted({r[-1] for r in rows}):
        batch = [r for r in rows if r[-1] == loaded]
        for eid in {r[0] for r in batch}:
            state[eid] = sorted(set(r for r in batch if r[0] == eid))
    want = sorted((r[0], r[4]) for rs in state.values() for r in rs)
    assert sorted((r.encounter_id, r.status) for r in as_of(df, "encounter_id").collect()) == want


def test_masks(spark):
    df = spark.createDataFrame([("p1", "f"), (None, "m")], "patient_id string, gender string")
    assert [r.patient_id for r in mask_columns(df, "doctor_role").collect()] == ["MASKED", "MASKED"]
    assert [r.patient_id for r in mask_columns(df, "  Admin_Role ").collect()] == ["p1", None]
    assert mask_columns(df, "doctor_role").columns == df.columns


def test_ssn_from_identifiers(spark, data_root):
    path = f"{data_root}/odd/raw_bundles.parquet"
    want = []
    for r in pq.read_table(path).to_pylist():
        for e in r["entry"]:
            entry = json.loads(e)
            if get(entry, "resource.resourceType") != "Patient":
                continue
            ids = get(entry, "resource.identifier")
            ssn = next((i.get("value") for i in ids if isinstance(i, dict)
                        and get(i, "type.coding[0].code") == "SS"), None) if isinstance(ids, list) else None
            pid = get(entry, "resource.id")
            pid = None if not isinstance(pid, str) or pid in TOKENS else pid
            want.append((pid, None if ssn in TOKENS else ssn))
    got = [tuple(x) for x in patient_ssn(spark.read.parquet(path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    masked = governance.mask_ssn(spark, f"{data_root}/odd").collect()
    assert len(masked) == len(want) and {r.ssn for r in masked} == {"XXX-XX-XXXX"}


def test_audit_history_matches_loosely(spark):
    rows = [("u", "Data modification action", dt.datetime(2023, 1, 1), " DIM ", "Patient ", 1, 0),
            ("u", "Data modification action", dt.datetime(2023, 1, 2), "dim", "encounter", 1, 0),
            ("u", "Data modification action", dt.datetime(2023, 1, 3), None, None, None, None)]
    log = spark.createDataFrame(rows, "user_id string, action string, timestamp timestamp_ntz, object_schema string, "
                                      "object_name string, rows_inserted bigint, rows_updated bigint")
    assert [r.timestamp.day for r in audit_history(log, "dim", "patient").collect()] == [1]


def test_failed_casts_and_entries_match_model(spark, data_root):
    from tests.extract_model import boolean, date, number, timestamp
    from clinistar.plans.quality import TYPED_FIELDS
    from clinistar.plans.resources import RESOURCE_TYPES
    kinds = {"date": date, "boolean": boolean, "number": number, "timestamp": timestamp}
    tables = f"{data_root}/odd"
    raw_rows = pq.read_table(f"{tables}/raw_bundles.parquet").to_pylist()
    entries = [json.loads(e) for r in raw_rows for e in r["entry"]]
    want = []
    for resource, fields in TYPED_FIELDS.items():
        rtype = RESOURCE_TYPES[resource]
        mine = [e for e in entries if get(e, "resource.resourceType") == rtype]
        for name, path, convert in fields:
            model = kinds[convert.__name__]
            failed = 0
            for e in mine:
                v = get(e, "resource" + path)
                present = v is not MISSING and v is not None and not (isinstance(v, str) and v in TOKENS)
                if present and model(e, "resource" + path) is None:
                    failed += 1
            want.append((rtype, name, len(mine), failed))
    got = [tuple(r) for r in quality.check_failed_casts(spark, tables).collect()]
    assert sorted(got) == sorted(want)
    ents = raw.bundle_entries(spark, tables).collect()
    assert len(ents) == len(entries)


def test_strict_mode_raises_on_failed_casts(spark):
    import pytest
    from clinistar.plans.quality import FailedCastsError, require_clean_casts
    # Made-up entries: one clean patient, one with a birth date that is not a date.
    good = {"resource": {"resourceType": "Patient", "id": "a", "birthDate": "1990-01-01"}}
    bad = {"resource": {"resourceType": "Patient", "id": "b", "birthDate": "junk"}}
    schema = "stg_file_name string, stg_file_row int, stg_ts timestamp_ntz, entry array<string>"
    clean = spark.createDataFrame([("f", 1, dt.datetime(2023, 1, 1), [json.dumps(good)])], schema)
    dirty = spark.createDataFrame([("f", 1, dt.datetime(2023, 1, 1), [json.dumps(good), json.dumps(bad)])], schema)
    require_clean_casts(clean)
    with pytest.raises(FailedCastsError, match="Patient.dob: 1"):
        require_clean_casts(dirty)

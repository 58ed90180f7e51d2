"""Repair, patient versions and the research extract of the stored star, on stored and made-up rows."""

from __future__ import annotations

import hashlib
import hmac
import json
import random
from datetime import datetime, timedelta

import pytest

from clinistar.functions.pseudonyms import Pseudonyms
from clinistar.jobs import governance, star
from clinistar.jobs.common import warehouse_for
from clinistar.operators.entries import typed_entries
from clinistar.plans.patient_history import patient_history
from clinistar.plans.quality import KEYED_TABLES
from clinistar.plans.repair import QUARANTINE, repair
from clinistar.plans.star import SPECS, extract, latest_source, conform


def _bare(patient):
    while patient and patient.startswith(("urn:uuid:", "Patient/")):
        patient = patient.removeprefix("urn:uuid:").removeprefix("Patient/")
    return patient


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_matches_brute_force_and_settles(spark, data_root, scale):
    tables = {t: spark.read.parquet(f"{data_root}/{scale}/{t}.parquet") for t, _ in KEYED_TABLES}
    wh = warehouse_for(spark, f"{data_root}/{scale}")
    paths, summary = repair(tables, wh)
    got = {r.table_name: tuple(r)[1:] for r in summary.collect()}
    want, known = {}, set()
    for name, key in KEYED_TABLES:
        columns = tables[name].columns
        at = columns.index("patient_id")
        rows = [tuple(r) for r in tables[name].collect()]
        fixed = [r[:at] + (_bare(r[at]),) + r[at + 1:] for r in rows]
        distinct = set(fixed)
        if name == "patient_dim":
            known = {r[at] for r in distinct} - {None}
        kept = {r for r in distinct if r[at] in known or (r[at] is None and name != "patient_dim")}
        ids = [r[columns.index(key)] for r in kept]
        want[name] = (len(rows), sum(a != b for a, b in zip(rows, fixed)), len(rows) - len(distinct), len(distinct) - len(kept),
                      sum(ids.count(i) > 1 for i in set(ids)), len(kept))
        assert {tuple(r) for r in spark.read.parquet(paths[name]).collect()} == kept
    assert got == want
    aside = wh.table(QUARANTINE).collect()
    assert len(aside) == sum(w[3] for w in want.values()) and all("patient_id" in json.loads(r.row) for r in aside)
    again = repair({t: spark.read.parquet(p) for t, p in paths.items()}, wh)[1].collect()
    assert {r.table_name: tuple(r)[1:] for r in again} == {t: (w[5], 0, 0, 0, w[4], w[5]) for t, w in want.items()}


def _bundles(rng: random.Random) -> list[tuple]:
    """Made-up patient bundles: few patients, cities and times, with repeats."""
    def entry():
        patient = {"resourceType": "Patient", "id": rng.choice(["a", "b", "c", None]), "address": [{"city": rng.choice("xyz")}]}
        return json.dumps({"resource": {k: v for k, v in patient.items() if v}})
    rows = [(f"f{i % 17}", i, datetime(2023, 1, 1) + timedelta(days=rng.randrange(12)), [entry() for _ in range(rng.randrange(4))])
            for i in range(60)]
    return rows + rows[:9]


def test_versions_follow_changes(spark):
    rows = _bundles(random.Random(2))
    raw = spark.createDataFrame(rows, "stg_file_name string, stg_file_row int, stg_ts timestamp_ntz, entry array<string>")
    got = {(r.patient_id, r.valid_from): (r.city, r.valid_to, r.is_current)
           for r in patient_history(typed_entries(raw.repartition(5)), "2024-01-01").collect()}
    last = {}
    for name, row, ts, entries in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        for text in entries:
            resource = json.loads(text)["resource"]
            if "id" in resource:
                last.setdefault(resource["id"], {})[ts] = resource["address"][0]["city"]
    want = {}
    for patient, versions in last.items():
        kept = []
        for ts in sorted(versions):
            if not kept or versions[kept[-1]] != versions[ts]:
                kept.append(ts)
        for ts, following in zip(kept, kept[1:] + [None]):
            want[patient, ts] = (versions[ts], following, following is None)
    assert got == want and len(want) > 6


def test_current_versions_equal_the_loaded_dimension(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/raw_bundles.parquet")
    history = patient_history(typed_entries(raw), "2024-01-01")
    loaded = conform(latest_source(extract(raw, "patient", "2024-01-01"), "patient"), SPECS["dim.patient"])
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(history.where("is_current").select(loaded.columns)) == rows(loaded)
    assert rows(star.patient_history(spark, f"{data_root}/sf0.01")) == rows(star.patient_history(spark, f"{data_root}/sf0.01"))


@pytest.mark.parametrize("secret", [b"", b"short", b"x" * 64, b"long" * 40])
def test_keys_are_hmacs(spark, secret):
    names = Pseudonyms(spark, secret)
    df = spark.createDataFrame([("é",), ("",), (None,)], "id string")
    key = names.key("patient", df["id"])
    want = [hmac.new(secret, f"patient:{i}".encode(), hashlib.sha256).hexdigest() for i in ("é", "")] + [None]
    assert [r.k for r in df.select(key.alias("k")).collect()] == want


def test_research_keeps_joins_and_spans_but_no_identity(spark, data_root):
    secret, tables = "made up for this test", f"{data_root}/sf0.01"
    got = governance.research_extract(spark, tables, secret)
    key = lambda kind, i: i and hmac.new(secret.encode(), f"{kind}:{i}".encode(), hashlib.sha256).hexdigest()
    stored = spark.read.parquet(f"{tables}/observation_fact.parquet").collect()
    rows = got.where("table_name = 'observation_fact'").collect()
    assert sorted((r.event_key, str(r.patient_key), str(r.value)) for r in rows) == sorted(
        (key("event", r.observation_id), str(key("patient", r.patient_id)), str(r.value)) for r in stored)
    moved = {}
    dates = {}
    for r in stored:
        dates.setdefault((key("event", r.observation_id), key("patient", r.patient_id)), set()).add(r.date_effective)
    for r in rows:
        if r.patient_key and r.event_date and len(dates[r.event_key, r.patient_key]) == 1:
            moved.setdefault(r.patient_key, set()).add(dates[r.event_key, r.patient_key].copy().pop() - r.event_date)
        assert r.patient_key or r.event_date is None
    assert all(len(m) == 1 for m in moved.values()) and len({min(m) for m in moved.values()}) > 20
    assert all(timedelta(days=1) <= min(m) <= timedelta(days=365) and min(m).seconds == 0 for m in moved.values())
    patients = warehouse_for(spark, tables).table("research.patients")
    assert not {"patient_id", "file_name", "dob", "postal_code", "coords"} & set(patients.columns)
    assert got.select("patient_key").where("patient_key is not null").join(patients, "patient_key", "left_semi").count() > 0
    plan = governance.research_events({"condition_fact": spark.read.parquet(f"{tables}/condition_fact.parquet")},
                                      Pseudonyms(spark, secret.encode()))._jdf.queryExecution().toString()
    assert secret not in plan and secret.encode().hex() not in plan.lower()

"""Reports on small tables built here, with odd rows: NULL ids, repeats,
prefixed references, undated events and ties. Each is checked against a
brute-force evaluation of its definition."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections import defaultdict

import numpy as np
import pytest

from clinistar.plans.demographics import INVALID_COLUMN, top_by_demographic
from clinistar.plans.forecast import forecast_volumes
from clinistar.plans.reports import patient_summary, vaccines_not_given

PATIENTS = "patient_id string, gender string, age int, city string, state string, race string, ethnicity string"
CONDS = "condition_id string, patient_id string, type string, onset_date timestamp_ntz"
PROCS = "procedure_id string, patient_id string, type string, date_performed timestamp_ntz"
DIAGS = "diagnostic_id string, patient_id string, type string, date_effective timestamp_ntz"

LO, HI = dt.datetime(2015, 1, 1), dt.datetime(2019, 12, 31)


def _random_star(seed: int):
    rng = random.Random(seed)
    pids = [f"p{i}" for i in range(6)]
    patients = []
    for pid in pids + [None]:
        for _ in range(rng.choice([1, 1, 2])):
            patients.append((pid, rng.choice(["f", "m", None]), rng.choice([1, 40, None]),
                             rng.choice(["A", "B"]), rng.choice(["S", None]), "r", "e"))
    dates = [None, dt.datetime(2014, 6, 1), dt.datetime(2016, 3, 1), dt.datetime(2019, 12, 31),
             dt.datetime(2019, 12, 31, 10), dt.datetime(2021, 1, 1)]
    types = ["Asthma", "Flu", "Gout", "Acne", None]

    def facts(prefix):
        rows = []
        for i in range(rng.randint(0, 14)):
            pid = rng.choice(pids + ["urn:uuid:p1", None, "ghost"])
            eid = rng.choice([f"{prefix}{i}", f"{prefix}{i % 3}", None])
            rows.append((eid, pid, rng.choice(types), rng.choice(dates)))
        return rows
    return patients, facts("c"), facts("x"), facts("d")


def brute_force(patients, conds, procs, diags, column, start=None, end=None, cond=None, k=3):
    """The definition: left-join each patient row to its three fact lists,
    keep rows whose first non-NULL date is in range, count distinct ids."""
    col = {"gender": 1, "age": 2, "city": 3}[column]
    if cond is not None:
        conds = [c for c in conds if c[2] == cond]
    dated = start is not None and end is not None
    kept = defaultdict(lambda: [set(), set(), set()])
    groups = set()
    for p in patients:
        demo = None if p[col] is None else str(p[col])
        sides = []
        for rows in (conds, procs, diags):
            mine = [r for r in rows if p[0] is not None and r[1] == p[0]]
            sides.append(mine)
        if cond is not None and not sides[0]:
            continue
        padded = [s if s else [None] for s in sides]
        for c, x, d in itertools.product(*padded):
            when = next((r[3] for r in (c, x, d) if r is not None and r[3] is not None), None)
            if dated and not (when is not None and start <= when <= end):
                continue
            groups.add(demo)
            for i, r in enumerate((c, x, d)):
                if r is not None and r[0] is not None and r[2] is not None:
                    kept[demo][i].add((r[2], r[0]))
    out = {}
    for g in groups:
        lists = []
        for i in range(3):
            counts = defaultdict(int)
            for t, _ in kept[g][i]:
                counts[t] += 1
            top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
            lists.append(json.dumps([t for t, _ in top], separators=(",", ":")))
        out[g] = tuple(lists)
    return out


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("mode", ["plain", "dates", "condition"])
def test_demographic_top_equals_definition(spark, seed, mode):
    patients, conds, procs, diags = _random_star(seed)
    args = {"plain": {}, "dates": {"start_date": "2015-01-01", "end_date": "2019-12-31"},
            "condition": {"condition_filter": "Asthma"}}[mode]
    for column in ("age", "city"):
        got = top_by_demographic(spark, spark.createDataFrame(patients, PATIENTS),
                                 spark.createDataFrame(conds, CONDS), spark.createDataFrame(procs, PROCS),
                                 spark.createDataFrame(diags, DIAGS), column, **args)
        got = {r[0]: tuple(r[1:]) for r in got.collect()}
        want = brute_force(patients, conds, procs, diags, column,
                           LO if mode == "dates" else None, HI if mode == "dates" else None,
                           "Asthma" if mode == "condition" else None)
        assert got == want, (mode, column)


def test_invalid_demographic_column(spark):
    empty = spark.createDataFrame([], PATIENTS)
    rows = top_by_demographic(spark, empty, spark.createDataFrame([], CONDS), spark.createDataFrame([], PROCS),
                              spark.createDataFrame([], DIAGS), "ssn").collect()
    assert [tuple(r) for r in rows] == [(INVALID_COLUMN, None, None, None)]


def test_one_date_bound_means_no_filter(spark):
    patients, conds, procs, diags = _random_star(1)
    frames = (spark.createDataFrame(patients, PATIENTS), spark.createDataFrame(conds, CONDS),
              spark.createDataFrame(procs, PROCS), spark.createDataFrame(diags, DIAGS))
    a = sorted(map(tuple, top_by_demographic(spark, *frames, "gender", start_date="2015-01-01").collect()), key=repr)
    b = sorted(map(tuple, top_by_demographic(spark, *frames, "gender").collect()), key=repr)
    assert a == b


def test_vaccine_percent_rounds_half_up_exactly(spark):
    rows = [(f"i{i}", "p", "Flu", i < 23, None, None) for i in range(160)]
    rows += [("j", "p", "Polio", None, None, None), ("k", "p", "Polio", False, None, None)]
    df = spark.createDataFrame(rows, "immunization_id string, patient_id string, type string, "
                                     "not_given_vaccine boolean, vaccine_date timestamp_ntz, event_tracker string")
    got = {r.vaccine_type: tuple(r[1:]) for r in vaccines_not_given(df).collect()}
    assert got == {"Flu": (160, 23, 14.38), "Polio": (2, 0, 0.0)}


def test_patient_summary_counts_without_products(spark):
    patients = spark.createDataFrame([("p1", 44, "f"), ("p2", 30, "m"), ("p2", 30, "m"), (None, 1, "f")],
                                     "patient_id string, age int, gender string")

    def fact(key, rows):
        return spark.createDataFrame(rows, f"{key} string, patient_id string")
    s = patient_summary(patients,
                        fact("encounter_id", [("e1", "p1"), ("e2", "p1"), ("e2", "p1"), ("e9", "urn:uuid:p1")]),
                        fact("condition_id", [("c1", "p1"), ("c2", "p1"), ("c3", "p1"), (None, "p1")]),
                        fact("immunization_id", []), fact("observation_id", [("o1", None)]),
                        fact("diagnostic_id", [("d1", "p2")]))
    got = sorted(map(tuple, s.collect()), key=repr)
    assert got == sorted([("p1", 44, "f", 2, 3, 0, 0, 0), ("p2", 30, "m", 0, 0, 0, 0, 1),
                          (None, 1, "f", 0, 0, 0, 0, 0)], key=repr)


def test_forecast_matches_numpy_fit(spark):
    rng = random.Random(7)
    rows = []
    for m in range(48):
        year, month = 2019 + m // 12, m % 12 + 1
        for _ in range(5 + m // 4 + (3 if month == 12 else 0) + rng.randint(0, 2)):
            rows.append((f"e{len(rows)}", "Checkup", dt.datetime(year, month, 10)))
    rows.append(("x", "Rare", dt.datetime(2022, 12, 1)))
    rows.append(("y", None, None))
    df = spark.createDataFrame(rows, "encounter_id string, type string, start_date timestamp_ntz")
    got = {(r.encounter_type, r.month): r.forecast_encounters for r in forecast_volumes(df, 6).collect()}
    counts = defaultdict(float)
    for _, t, ts in rows:
        if t == "Checkup":
            counts[ts.year * 12 + ts.month - 1] += 1
    last = max(counts)
    ts = np.arange(min(counts), last + 1)
    ys = np.array([counts.get(t, 0.0) for t in ts])
    slope, intercept = np.polyfit(ts, ys, 1)
    resid = ys - (intercept + slope * ts)
    for t in range(last + 1, last + 7):
        seasonal = resid[(ts % 12) == (t % 12)].mean()
        label = f"{t // 12:04d}-{t % 12 + 1:02d}"
        assert got[("Checkup", label)] == pytest.approx(max(0.0, intercept + slope * t + seasonal), rel=1e-6)
    assert len([k for k in got if k[0] == "Rare"]) == 6


def test_hot_patient_is_spread_without_changing_results(spark):
    from clinistar.operators.skew import hot_keys, salted_join
    patients, conds, procs, diags = _random_star(2)
    # One made-up patient holds most of the procedures.
    procs = procs + [(f"hot{i}", "p1", "Flu" if i % 3 else "Gout", dt.datetime(2016, 1, 1)) for i in range(300)]
    frames = (spark.createDataFrame(patients, PATIENTS), spark.createDataFrame(conds, CONDS),
              spark.createDataFrame(procs, PROCS), spark.createDataFrame(diags, DIAGS))
    spread = top_by_demographic(spark, *frames, "city", hot_share=0.05)
    plain = top_by_demographic(spark, *frames, "city", hot_share=1.0)
    assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    counts = frames[2].groupBy("patient_id").count()
    assert hot_keys(counts, "patient_id", "count", 0.5) == ["p1"]
    joined = salted_join(frames[2], frames[0].select("patient_id", "city"), "patient_id", ["p1"], "procedure_id")
    assert joined.count() == frames[2].join(frames[0].select("patient_id", "city"), "patient_id").count()


def test_medication_reasons_match_model(spark, data_root):
    import pyarrow.parquet as pq
    from clinistar.jobs.reports import medication_reasons
    from tests.extract_model import model_rows
    tables = f"{data_root}/odd"
    raw = pq.read_table(f"{tables}/raw_bundles.parquet").to_pylist()
    order = ("stg_ts", "stg_file_name", "stg_file_row", "entry_pos")

    def latest(resource, key):
        out = {}
        for r in model_rows(raw, resource):
            k = r[key]
            if k is not None and (k not in out or tuple(r[o] for o in order) > tuple(out[k][o] for o in order)):
                out[k] = r
        return out
    conds = latest("condition", "condition_id")
    groups = defaultdict(lambda: (set(), set()))
    for m in latest("med_req", "med_req_id").values():
        ref = m["reason"]
        for p in ("urn:uuid:", "Condition/"):
            if ref is not None and ref.startswith(p):
                ref = ref[len(p):]
                break
        ctype = conds[ref]["condition_type"] if ref in conds else None
        rx, pts = groups[(m["medication"], ctype)]
        rx.add(m["med_req_id"])
        if m["patient_id"] is not None:
            pts.add(m["patient_id"])
    want = sorted(((k[0], k[1], len(v[0]), len(v[1])) for k, v in groups.items()), key=repr)
    got = sorted(map(tuple, medication_reasons(spark, tables).collect()), key=repr)
    assert got == want


def test_care_plan_activities_match_model(spark, data_root):
    import pyarrow.parquet as pq
    from clinistar.jobs.reports import care_plan_activities
    from tests.extract_model import TOKENS, get, model_rows
    tables = f"{data_root}/odd"
    raw = pq.read_table(f"{tables}/raw_bundles.parquet").to_pylist()
    order = ("stg_ts", "stg_file_name", "stg_file_row", "entry_pos")
    latest = {}
    for r in model_rows(raw, "care_plan"):
        k = r["care_plan_id"]
        if k is not None and (k not in latest or tuple(r[o] for o in order) > tuple(latest[k][o] for o in order)):
            latest[k] = r
    groups = defaultdict(lambda: [0, set()])
    for plan in latest.values():
        for act in plan["details"] or []:
            status = get(act, "detail.status")
            status = None if not isinstance(status, str) or status in TOKENS else status
            g = groups[(plan["care_plan_type"], status)]
            g[0] += 1
            g[1].add(plan["care_plan_id"])
    want = sorted(((k[0], k[1], v[0], len(v[1])) for k, v in groups.items()), key=repr)
    assert sorted(map(tuple, care_plan_activities(spark, tables).collect()), key=repr) == want

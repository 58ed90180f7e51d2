"""Episodes, occupancy, returns and positions against brute-force versions, on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clinistar.jobs import care
from clinistar.plans.episodes import care_episodes, peak_occupancy
from clinistar.plans.readmission_risk import readmission_risk

DAY = timedelta(days=1)
SCHEMA = "encounter_id string, patient_id string, type string, status string, start_date timestamp_ntz, end_date timestamp_ntz"


def _encounters(rng: random.Random, n: int, step: int) -> list[tuple]:
    """Few ids and dates, so that repeated ids, equal times and exact limits occur."""
    rows = []
    for _ in range(n):
        start = datetime(2021, 11, 1) + step * DAY * rng.randrange(60)
        length = rng.choice([0, 1, 5, 30, 31, 70, -3]) * DAY
        rows.append((f"e{rng.randrange(n)}", rng.choice(["p", "q", None]), rng.choice(["a", None]),
                     rng.choice(["finished"] * 4 + ["planned"]), start, rng.choice([start + length, start + length, None])))
    return rows + rows[:5]


@pytest.mark.parametrize("seed,step", [(1, 15), (2, 40), (3, 40)])
def test_episodes_match_brute_force(spark, seed, step):
    rows = _encounters(random.Random(seed), 60, step)
    want = []
    for patient in "pq":
        left = sorted({(r[4], r[5], r[0]) for r in rows if r[1] == patient and r[3] == "finished" and r[5] and r[4] <= r[5]})
        while left:
            episode = [left.pop(0)]
            while near := [x for x in left if any(x[0] <= y[1] + 30 * DAY and y[0] <= x[1] + 30 * DAY for y in episode)]:
                episode += near
                left = [x for x in left if x not in near]
            want.append((patient, min(x[0] for x in episode), max(x[1] for x in episode), len({x[2] for x in episode})))
    got = care_episodes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 3


@pytest.mark.parametrize("seed,step", [(1, 1), (2, 15)])
def test_occupancy_matches_brute_force(spark, seed, step):
    rows = _encounters(random.Random(seed), 60, step)
    want = {}
    for kind in ("a", None):
        used = [r for r in rows if r[2] == kind and r[3] == "finished" and r[5] and r[4] < r[5]]
        day = datetime(2021, 11, 1)
        while day < datetime(2030, 1, 1):  # all times are midnights
            n = len({r[0] for r in used if r[4] <= day < r[5]})
            key = (kind, day.strftime("%Y-%m"))
            if n > want.get(key, (0, None))[0]:
                want[key] = (n, day)
            day += DAY
    got = {(r.encounter_type, r.month): (r.peak_open, r.peak_at) for r in peak_occupancy(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want


def test_risk_uses_nothing_after_a_visit_ended(spark):
    rows = _encounters(random.Random(5), 300, 15)
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    since, until = datetime(2022, 9, 1), datetime(2023, 6, 1)
    score = lambda rows: {r.encounter_id: r for r in readmission_risk(frame(rows), "2022-09-01", "2023-06-01").collect()}
    base = score(rows)
    want = {}
    for i, patient, _, status, _, end in rows:
        if status == "finished" and end and since <= end < until:
            want[i] = want.get(i, False) or any(
                patient and p == patient and other != i and end <= start <= end + 30 * DAY for other, p, _, _, start, _ in rows)
    assert {i: r.returned for i, r in base.items()} == want
    assert all(0 <= r.risk <= 1 for r in base.values()) and len({r.risk for r in base.values()}) > 3
    # Later visits, also one that ended before it began, and repeats change no earlier risk.
    later = [(f"new{i}", p, "a", "finished", datetime(2023, 1, 10), end) for i in range(9) for p in "pq"
             for end in (datetime(2023, 1, 11), datetime(2022, 3, 1))]
    first_end = {i: min(r[5] for r in rows if r[0] == i and r[3] == "finished" and r[5] and since <= r[5] < until) for i in base}
    again = score(rows + later + rows[:50])
    early = [i for i in base if first_end[i] < datetime(2023, 1, 10)]
    assert early and {i: base[i].risk for i in early} == {i: again[i].risk for i in early}


def test_risk_without_anything_to_learn_from(spark):
    at = datetime(2023, 2, 1)
    rows = [("e1", None, None, "finished", at, at)]
    assert [(r.risk, r.returned) for r in readmission_risk(spark.createDataFrame(rows, SCHEMA), "2023-01-01", "2024-01-01").collect()] == [(0.5, False)]
    assert readmission_risk(spark.createDataFrame([], SCHEMA), "2023-01-01", "2024-01-01").count() == 0


def test_risk_in_a_session_that_has_observed_a_table(spark):
    spark.range(3).observe(Observation(), F.count("*").alias("n")).collect()
    rows = readmission_risk(spark.createDataFrame(_encounters(random.Random(5), 300, 15), SCHEMA), "2022-09-01", "2023-06-01").collect()
    assert len({r.risk for r in rows}) > 3


def test_risk_predicts_returns_of_the_latest_year(spark, data_root):
    """The mean squared error stays well below that of always giving the share of returns."""
    rows = care.readmission_risk(spark, f"{data_root}/sf0.1").collect()
    share = sum(r.returned for r in rows) / len(rows)
    error = sum((r.risk - r.returned) ** 2 for r in rows) / len(rows)
    assert len(rows) > 500 and error < 0.8 * share * (1 - share)


def test_positions_come_from_columns_or_text(spark, monkeypatch):
    rows = [("a", 1.5, 2.5, "POINT(9 9)"), ("b", None, 2.5, "POINT(-71.25 42.50)"), ("b", None, None, "POINT(-71.25 42.50)"),
            ("c", None, None, "POINT(1 91)"), ("d", None, None, "point(1 2)"), ("e", None, None, None), (None, 1.0, 1.0, None),
            ("f", -90.0, 180.0, None), ("g", float("nan"), 1.0, None), ("h", None, None, "POINT(1 2)\n"), ("a", 3.0, 4.0, None)]
    table = spark.createDataFrame(rows, "patient_id string, latitude double, longitude double, coords string")
    monkeypatch.setattr(care, "patient_schema_evolution", lambda *_: table)
    assert sorted(map(tuple, care.patient_coordinates(spark, "").collect())) == [
        ("a", 1.5, 2.5), ("a", 3.0, 4.0), ("b", 42.5, -71.25), ("f", -90.0, 180.0)]

"""Readmissions against a brute-force version, on small made-up encounters."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from clinistar.plans.readmissions import readmissions

DAYS_30 = timedelta(days=30)


def test_dense_encounters_match_brute_force(spark):
    """Few ids and dates, so that repeated ids, equal times and exact limits occur."""
    rng = random.Random(8)
    at = lambda: rng.choice([None] + [datetime(2020, 1, 1) + timedelta(days=15 * i) for i in range(12)])
    rows = [(f"e{rng.randrange(60)}", rng.choice(["p", "q", "r", "s", None]), rng.choice(["a", "b", None]),
             rng.choice(["finished", "finished", "planned"]), at(), at()) for _ in range(90)]
    table = spark.createDataFrame(rows, "encounter_id string, patient_id string, type string, status string, "
                                        "start_date timestamp_ntz, end_date timestamp_ntz")
    want = {}
    for i, patient, kind, status, _, end in rows:
        if status == "finished":
            followed = any(patient and end and start and p == patient and other != i and end <= start <= end + DAYS_30
                           for other, p, _, _, start, _ in rows)
            ids = want.setdefault(kind, {})
            ids[i] = ids.get(i, False) or followed
    got = {r.encounter_type: (r.finished_encounters, r.readmitted) for r in readmissions(table).collect()}
    assert got == {kind: (len(ids), sum(ids.values())) for kind, ids in want.items()}
    assert readmissions(table.limit(0)).count() == 0

"""Distinct events and patients by year, gender and state, with all subtotals."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.plans.research import EVENT_DATES

DIMENSIONS = ("year", "gender", "state")
LEVELS = [level for n in range(len(DIMENSIONS) + 1) for level in combinations(DIMENSIONS, n)]


def _distinct_per_group(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct ``key`` values per table, level and group of ``rows``.

    A key counts once in a group however many of the group's cells it lies in. So each key's
    cells are gathered, keys with the same cells are counted, and only these few sets are
    rolled up to every level.
    """
    cells = (rows.groupBy("table_name", key).agg(F.array_sort(F.collect_set(F.struct(*DIMENSIONS))).alias("cells"))
             .groupBy("table_name", "cells").agg(F.count("*").alias("n")))
    rolled = F.flatten(F.array(*[F.array_distinct(F.transform("cells", lambda c: F.struct(
        F.lit(",".join(level)).alias("level"),
        *[(c[d] if d in level else F.lit(None).cast("int" if d == "year" else "string")).alias(d) for d in DIMENSIONS])))
        for level in LEVELS]))
    return (cells.select("table_name", "n", F.explode(rolled).alias("g")).groupBy("table_name", "g.level", *[f"g.{d}" for d in DIMENSIONS])
            .agg(F.sum("n").alias(name)))


def event_cube(patients: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """``table_name, level, year, gender, state, events, patients`` for every level and group that occurs.

    An event takes gender and state from each patient row with its id, NULL without one.
    """
    who = patients.where("patient_id IS NOT NULL").select("patient_id", "gender", "state").distinct()
    events = reduce(DataFrame.unionByName, [df.select(
        F.lit(t).alias("table_name"), F.col(df.columns[0]).alias("event_id"), "patient_id", F.year(EVENT_DATES[t]).alias("year"))
        for t, df in facts.items()])
    per_event = _distinct_per_group(events.join(who, "patient_id", "left"), "event_id", "events")
    # Few rows a patient are left before the join, however busy the patient.
    seen = events.select("table_name", "patient_id", "year").where("patient_id IS NOT NULL").distinct()
    per_patient = _distinct_per_group(seen.join(who, "patient_id", "left"), "patient_id", "patients")
    keys = ["table_name", "level", *DIMENSIONS]
    both = per_event.unionByName(per_patient, allowMissingColumns=True)
    return both.groupBy(*keys).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("events", "patients")))

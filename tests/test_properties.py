"""Laws of the loads and reports: batches in time order equal one load, each
event dimension holds its fact's new ids, and results ignore partitioning."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clinistar.plans import reports
from clinistar.plans.star import SPECS, extract, latest_source, load_table
from tests.test_loads import spark_table


def _load(raw, target, name):
    spec = SPECS[name]
    return load_table(spec, latest_source(extract(raw, spec.resource, "2024-01-01"), spec.resource), target)


def test_time_ordered_batches_equal_one_load(spark, data_root):
    tables = f"{data_root}/odd"
    raw = spark.read.parquet(f"{tables}/raw_bundles.parquet")
    target = spark.read.parquet(f"{tables}/encounter_fact.parquet")
    cut = raw.select(F.percentile_approx("stg_ts", 0.5).alias("t")).first()["t"]
    early, late = raw.where(F.col("stg_ts") <= cut), raw.where(F.col("stg_ts") > cut)
    stepwise = _load(late, _load(early, target, "fact.encounter"), "fact.encounter")
    assert spark_table(stepwise) == spark_table(_load(raw, target, "fact.encounter"))


def test_loading_twice_equals_loading_once(spark, data_root):
    tables = f"{data_root}/odd"
    raw = spark.read.parquet(f"{tables}/raw_bundles.parquet")
    target = spark.read.parquet(f"{tables}/patient_dim.parquet")
    once = _load(raw, target, "dim.patient")
    assert spark_table(_load(raw, once, "dim.patient")) == spark_table(once)


def test_event_dimension_and_fact_share_new_ids(spark, data_root):
    tables = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{tables}/raw_bundles.parquet")
    empty = {"fact.care_plan", "fact.med_req", "fact.intolerance"}
    for resource in ("condition", "immunization", "care_plan", "observation", "diagnostic", "procedure",
                     "med_req", "intolerance"):
        key = SPECS[f"dim.{resource}"].key
        dim = {r[0] for r in _load(raw, spark.createDataFrame([], SPECS[f"dim.{resource}"].schema),
                                   f"dim.{resource}").select(key).collect()}
        fact_name = f"fact.{resource}"
        stored = {"fact.condition": "condition_fact", "fact.immunization": "immunization_fact",
                  "fact.observation": "observation_fact", "fact.diagnostic": "diagnostic_fact",
                  "fact.procedure": "procedure_fact"}.get(fact_name)
        target = (spark.createDataFrame([], SPECS[fact_name].schema) if fact_name in empty
                  else spark.read.parquet(f"{tables}/{stored}.parquet"))
        fact = {r[0] for r in _load(raw, target, fact_name).select(key).collect()}
        assert dim <= fact
        if fact_name in empty:
            assert dim == fact


def test_reports_ignore_partitioning(spark, data_root):
    tables = f"{data_root}/odd"
    names = ["patient_dim", "encounter_fact", "condition_fact", "immunization_fact",
             "observation_fact", "diagnostic_fact"]
    frames = [spark.read.parquet(f"{tables}/{n}.parquet") for n in names]
    one = reports.patient_summary(*[f.repartition(1) for f in frames])
    many = reports.patient_summary(*[f.repartition(7, F.rand(3)) for f in frames])
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)
    assert pq.read_table(f"{tables}/patient_dim.parquet").num_rows > 0

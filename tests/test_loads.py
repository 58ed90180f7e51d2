"""Star-schema loads: each table against a plain-Python upsert of the model
rows, and the repeatability laws of the full load."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinistar.jobs import star
from clinistar.jobs.common import raw_layer, warehouse_for
from clinistar.plans.loads import load_star
from clinistar.plans.star import SPECS, STAR_TABLES
from clinistar.sources.warehouse import Warehouse
from tests.extract_model import model_rows

ORDER = ("stg_ts", "stg_file_name", "stg_file_row", "entry_pos")
STORED = {"dim.patient": "patient_dim", "fact.encounter": "encounter_fact",
          "fact.condition": "condition_fact", "fact.immunization": "immunization_fact",
          "fact.observation": "observation_fact", "fact.procedure": "procedure_fact",
          "fact.diagnostic": "diagnostic_fact"}


def _canon(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, dict)):
        return json.dumps(json.loads(json.dumps(v), parse_int=float), sort_keys=True)
    return v


def model_load(tables: str, name: str) -> list[tuple]:
    spec = SPECS[name]
    raw = pq.read_table(f"{tables}/raw_bundles.parquet").to_pylist()
    latest = {}
    for r in model_rows(raw, spec.resource):
        k = r[spec.key]
        if k is None:
            continue
        if k not in latest or tuple(r[o] for o in ORDER) > tuple(latest[k][o] for o in ORDER):
            latest[k] = r
    source = [tuple(_canon(r[c.source or c.name]) for c in spec.columns) for r in latest.values()]
    kept = []
    if name in STORED:
        for r in pq.read_table(f"{tables}/{STORED[name]}.parquet").to_pylist():
            if r[spec.key] is None or r[spec.key] not in latest:
                kept.append(tuple(_canon(r[c.name]) for c in spec.columns))
    return sorted(kept + source, key=repr)


def spark_table(df) -> list[tuple]:
    arrays = [f.name for f in df.schema.fields if f.dataType.simpleString() == "array<variant>"]
    df = df.select(*[F.to_json(c).alias(c) if c in arrays else F.col(c) for c in df.columns])
    out = []
    for r in df.collect():
        out.append(tuple(_canon(json.loads(v)) if c in arrays and v is not None else _canon(v)
                         for c, v in zip(df.columns, r)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [t.name for t in STAR_TABLES])
def test_single_load_matches_model(spark, data_root, scale, name):
    tables = f"{data_root}/{scale}"
    job = getattr(star, "load_" + name.replace(".", "_"))
    assert spark_table(job(spark, tables)) == model_load(tables, name)


def test_full_load_is_repeatable(spark, data_root, scratch_dir):
    tables = f"{data_root}/odd"
    wh = Warehouse(spark, scratch_dir)
    raw = spark.read.parquet(f"{tables}/raw_bundles.parquet")
    targets = {n: spark.read.parquet(f"{tables}/{s}.parquet") for n, s in STORED.items()}
    first = {r.table_name: r for r in load_star(spark, raw, targets, wh, "2024-01-01").collect()}
    assert set(first) == {t.name for t in STAR_TABLES}
    for t in STAR_TABLES:
        assert spark_table(wh.table(t.name)) == model_load(tables, t.name)
        assert first[t.name].rows_total == wh.table(t.name).count()
    again = {t.name: wh.table(t.name) for t in STAR_TABLES}
    second = {r.table_name: r for r in load_star(spark, raw, again, wh, "2024-01-01").collect()}
    for name, row in second.items():
        assert row.rows_inserted == 0
        assert row.rows_total == first[name].rows_total
    # Patient entries without an id are set aside with a reason, once.
    rejects = spark.read.parquet(wh.path("raw.rejects"))
    assert rejects.where("reason = 'missing patient id'").count() == rejects.distinct().count()


def test_schema_evolution_adds_columns(spark, data_root):
    tables = f"{data_root}/sf0.01"
    df = star.patient_schema_evolution(spark, tables)
    assert df.columns[-2:] == ["latitude", "longitude"]
    plain = star.load_dim_patient(spark, tables)
    # The other thirteen columns are exactly those of the plain load.
    assert sorted(map(tuple, df.drop("latitude", "longitude").collect()), key=repr) == \
        sorted(map(tuple, plain.collect()), key=repr)
    raw = pq.read_table(f"{tables}/raw_bundles.parquet").to_pylist()
    source_ids = {r["patient_id"] for r in model_rows(raw, "patient") if r["patient_id"] is not None}
    kept = [r for r in df.collect() if r.patient_id is None or r.patient_id not in source_ids]
    assert kept and all(r.latitude is None and r.longitude is None for r in kept)


def _source_ids(tables: str, name: str) -> set:
    spec = SPECS[name]
    raw = pq.read_table(f"{tables}/raw_bundles.parquet").to_pylist()
    return {r[spec.key] for r in model_rows(raw, spec.resource) if r[spec.key] is not None}


def test_star_summary_counts(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = {r.table_name: r for r in star.load_star_schema(spark, tables).collect()}
    for name, spec in SPECS.items():
        ids = _source_ids(tables, name)
        target = set()
        if name in STORED:
            target = {r[spec.key] for r in pq.read_table(f"{tables}/{STORED[name]}.parquet").to_pylist()}
        assert (rows[name].rows_inserted, rows[name].rows_updated) == (len(ids - target), len(ids & target))
        assert rows[name].rows_total == len(model_load(tables, name))


def test_audited_load_record(spark, data_root):
    tables = f"{data_root}/odd"
    row = star.audited_encounter_load(spark, tables).collect()
    ids = _source_ids(tables, "fact.encounter")
    target = {r["encounter_id"] for r in pq.read_table(f"{tables}/encounter_fact.parquet").to_pylist()}
    assert len(row) == 1
    r = row[0]
    assert (r.user_id, r.action, r.object_schema, r.object_name) == (
        "etl_service", "Data modification action", "fact", "encounter")
    assert (r.rows_inserted, r.rows_updated) == (len(ids - target), len(ids & target))


def test_published_tables_carry_descriptions(spark, data_root):
    star.load_dim_patient(spark, f"{data_root}/sf0.001")
    rows = {r.col_name: (r.data_type, r.comment) for r in spark.sql("DESCRIBE TABLE EXTENDED dim.patient").collect()}
    assert rows["patient_id"] == ("string", "Patient id")
    assert rows["Comment"][0].startswith("Patients")


def test_landed_files_load_once(spark, data_root, scratch_dir):
    """A second run over the same files appends no raw rows and inserts nothing into any table."""
    tables = f"{scratch_dir}/tables"
    os.symlink(f"{data_root}/sf0.001", tables)
    first = {r.table_name: r for r in star.landed_to_star(spark, tables).collect()}
    wh = warehouse_for(spark, tables)
    before, raw = {t.name: spark_table(wh.table(t.name)) for t in STAR_TABLES}, raw_layer(spark, tables, wh).count()
    second = {r.table_name: r for r in star.landed_to_star(spark, tables).collect()}
    assert sum(r.rows_inserted for r in first.values()) > 0 == sum(r.rows_inserted for r in second.values())
    assert {t: r.rows_total for t, r in first.items()} == {t: r.rows_total for t, r in second.items()}
    assert raw_layer(spark, tables, wh).count() == raw
    assert {t.name: spark_table(wh.table(t.name)) for t in STAR_TABLES} == before


def test_warehouses_keep_their_own_tables(spark, scratch_dir):
    a, b = (Warehouse(spark, f"{scratch_dir}/{name}") for name in "ab")
    for wh, n in ((a, 1), (b, 2), (a, 3)):
        wh.publish({"shared.numbers": wh.write_version(spark.range(n), "shared.numbers")})
    assert (a.table("shared.numbers").count(), b.table("shared.numbers").count()) == (3, 2)

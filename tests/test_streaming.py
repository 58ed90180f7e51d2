"""Streaming jobs give the batch result whatever the arrival order, batch
sizes, stops and restarts."""

from __future__ import annotations

import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clinistar.streaming import encounters as enc
from clinistar.streaming import ingest as ing
from tests.test_landing import _canon_json, _model_load
from tests.test_loads import model_load, spark_table


def _write_chunks(table: pa.Table, folder: str, chunks: int, seed: int, start: int = 0) -> list[str]:
    """Write the rows of ``table`` in shuffled order as ``chunks`` files."""
    os.makedirs(folder, exist_ok=True)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    for i in range(chunks):
        part = table.take(order[i::chunks])
        path = f"{folder}/part-{start + i:04d}.parquet"
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_stream_ingest_survives_restart(spark, data_root, scratch_dir):
    tables = f"{data_root}/odd"
    landed = pq.read_table(f"{tables}/landed_files.parquet")
    raw = spark.read.parquet(f"{tables}/raw_bundles.parquet")
    half = landed.num_rows // 2
    landing = f"{scratch_dir}/landing"
    base = f"{scratch_dir}/stream"
    _write_chunks(landed.slice(0, half), landing, 3, seed=1)
    for step in range(2):
        q = ing.start_ingest(ing.landing_stream(spark, landing, max_files_per_trigger=1), raw,
                             f"{base}/bundles", f"{base}/rejects", f"{base}/_checkpoint")
        q.awaitTermination()
        if step == 0:  # more files land while the job is stopped
            _write_chunks(landed.slice(half), landing, 4, seed=2, start=10)
    got = ing.read_loaded(spark, f"{base}/bundles")
    rows = [(r[0], r[1], r[2], r[3], r[4], r[5], _canon_json(r[6])) for r in
            got.select("stg_file_name", "stg_file_row", "stg_file_hash", "stg_ts", "type",
                       "resource_type", F.to_json("entry")).collect()]
    assert len(rows) == len(set(rows))
    # Every (path, hash) version is loaded once, superseded ones included.
    loaded = [r.asDict() for r in raw.select("stg_file_name", "stg_file_hash").collect()]
    want, _ = _model_load(landed.to_pylist(), loaded, every_version=True)
    assert sorted(rows, key=repr) == sorted(want, key=repr)


def test_stream_ingest_takes_earliest_landing_across_batches(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    landed = pq.read_table(f"{tables}/landed_files.parquet")
    raw = spark.read.parquet(f"{tables}/raw_bundles.parquet")
    rows = landed.to_pylist()
    # The same content lands again, one day earlier, in a later listing file.
    import datetime as dt
    again = [dict(r, modified_at=r["modified_at"] - dt.timedelta(days=1)) for r in rows[:5]]
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    pq.write_table(pa.Table.from_pylist(rows, landed.schema), f"{landing}/part-0000.parquet")
    pq.write_table(pa.Table.from_pylist(again, landed.schema), f"{landing}/part-0001.parquet")
    base = f"{scratch_dir}/stream"
    q = ing.start_ingest(ing.landing_stream(spark, landing, max_files_per_trigger=1), raw,
                         f"{base}/bundles", f"{base}/rejects", f"{base}/_checkpoint")
    q.awaitTermination()
    got = ing.read_loaded(spark, f"{base}/bundles")
    loaded = [r.asDict() for r in raw.select("stg_file_name", "stg_file_hash").collect()]
    want, _ = _model_load(rows + again, loaded, every_version=True)
    pairs = sorted((r[0], r[1], r[3]) for r in got.select("stg_file_name", "stg_file_row", "stg_file_hash", "stg_ts").collect())
    assert pairs == sorted((w[0], w[1], w[3]) for w in want)
    rejects = spark.read.parquet(f"{base}/rejects").drop("batch")
    assert rejects.count() == rejects.distinct().count()


def test_stream_upserts_match_batch_load(spark, data_root, scratch_dir):
    tables = f"{data_root}/odd"
    raw_table = pq.read_table(f"{tables}/raw_bundles.parquet")
    raw_dir = f"{scratch_dir}/raw"
    base = f"{scratch_dir}/enc"
    initial = spark.read.parquet(f"{tables}/encounter_fact.parquet")
    schema = spark.read.parquet(f"{tables}/raw_bundles.parquet").schema
    half = raw_table.num_rows // 2
    _write_chunks(raw_table.slice(0, half), raw_dir, 3, seed=3)
    for step in range(2):
        q = enc.start_upserts(enc.raw_stream(spark, raw_dir, schema, max_files_per_trigger=1),
                              f"{base}/table", initial, f"{base}/_checkpoint")
        q.awaitTermination()
        if step == 0:
            # Late and repeated rows arrive after a restart.
            _write_chunks(raw_table.slice(half), raw_dir, 3, seed=4, start=10)
            _write_chunks(raw_table.slice(0, 5), raw_dir, 1, seed=5, start=20)
    got = spark_table(enc.read_table(spark, f"{base}/table", initial))
    assert got == model_load(tables, "fact.encounter")

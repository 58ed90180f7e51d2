"""Landed-file jobs against a brute-force Python model, plus ingestion laws:
a rerun appends nothing and rejects carry their reason."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinistar.jobs import landing
from clinistar.operators.entries import bundle_entries
from clinistar.plans.ingest import ingest
from clinistar.sources import landing as landing_source
from clinistar.sources.landing import landed_rejects, scan_json
from clinistar.sources.warehouse import Warehouse

TOKENS = {"\\n", "null", ""}


def _canon_json(text: str) -> str:
    """JSON text with sorted keys and every number as a float."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _current(rows):
    cur = {}
    for r in rows:
        if r["path"] not in cur or r["modified_at"] > cur[r["path"]]["modified_at"]:
            cur[r["path"]] = r
    return cur


def _parse(content):
    if content.startswith("﻿"):
        content = content[1:]
    try:
        return True, json.loads(content)
    except ValueError:
        return False, None


def _docs(value):
    return list(value) if isinstance(value, list) else [value]


def _string(v):
    return v if isinstance(v, str) and v not in TOKENS else None


def _versions(rows):
    """Each distinct (path, content) with its earliest modification time."""
    out = {}
    for r in rows:
        key = (r["path"], r["content"])
        if key not in out or r["modified_at"] < out[key]["modified_at"]:
            out[key] = r
    return [(r["path"], r) for r in out.values()]


def _model_load(landed_rows, raw_rows, every_version=False):
    loaded = {(r["stg_file_name"], r["stg_file_hash"]) for r in raw_rows}
    good, bad = [], []
    files = _versions(landed_rows) if every_version else _current(landed_rows).items()
    for path, r in files:
        h = hashlib.md5(r["content"].encode("utf-8")).hexdigest()
        if (path, h) in loaded:
            continue
        ok, value = _parse(r["content"])
        if not ok:
            bad.append((path, None, h, "unparsable"))
            continue
        for i, doc in enumerate(_docs(value), start=1):
            d = doc if isinstance(doc, dict) else {}
            entry = d.get("entry")
            if _string(d.get("type")) is None:
                bad.append((path, i, h, "missing type"))
            elif _string(d.get("resourceType")) is None:
                bad.append((path, i, h, "missing resourceType"))
            elif entry is None:
                bad.append((path, i, h, "missing entry"))
            else:
                good.append((path, i, h, r["modified_at"], d["type"], d["resourceType"],
                             _canon_json(json.dumps(_docs(entry)))))
    return sorted(good, key=repr), sorted(bad, key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def test_ingest_and_rejects_match_model(spark, tables, scratch_dir):
    landed, raw = spark.read.parquet(f"{tables}/landed_files.parquet"), spark.read.parquet(f"{tables}/raw_bundles.parquet")
    want_good, want_bad = _model_load(_rows(tables, "landed_files"), _rows(tables, "raw_bundles"))
    got = ingest(landed, raw, Warehouse(spark, scratch_dir))
    got_rows = [(r[0], r[1], r[2], r[3], r[4], r[5], _canon_json(r[6]))
                for r in got.select("stg_file_name", "stg_file_row", "stg_file_hash", "stg_ts", "type",
                                    "resource_type", F.to_json("entry")).collect()]
    assert sorted(got_rows, key=repr) == want_good
    assert sorted(map(tuple, landed_rejects(landed, raw).collect()), key=repr) == want_bad


def test_rerun_appends_nothing(spark, tables, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    landed, raw = spark.read.parquet(f"{tables}/landed_files.parquet"), spark.read.parquet(f"{tables}/raw_bundles.parquet")
    first = ingest(landed, raw, wh).count()
    combined = raw.unionByName(spark.read.parquet(wh.path("raw.bundles")).drop("batch"))
    assert first > 0
    assert ingest(landed, combined, wh).count() == 0
    rejects = spark.read.parquet(wh.path("raw.landing_rejects"))
    assert rejects.count() == rejects.distinct().count()


def _as_text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def test_scan_matches_model(spark, tables):
    want = []
    for path, r in _current(_rows(tables, "landed_files")).items():
        ok, value = _parse(r["content"])
        if not ok:
            want.append((path, None, False, None, None, None))
            continue
        for i, doc in enumerate(_docs(value), start=1):
            d = doc if isinstance(doc, dict) else {}
            e = d.get("entry")
            count = None if e is None else (len(e) if isinstance(e, list) else 1)
            t, rt = _as_text(d.get("type")), _as_text(d.get("resourceType"))
            want.append((path, i, True, None if t in TOKENS else t, None if rt in TOKENS else rt, count))
    got = [tuple(r) for r in scan_json(spark.read.parquet(f"{tables}/landed_files.parquet")).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_new_files_are_the_unloaded_current_files(spark, tables):
    rows = landing.new_landed_files(spark, tables).collect()
    loaded = {(r["stg_file_name"], r["stg_file_hash"]) for r in _rows(tables, "raw_bundles")}
    want = sorted((p, hashlib.md5(r["content"].encode()).hexdigest(), r["length"], r["modified_at"])
                  for p, r in _current(_rows(tables, "landed_files")).items()
                  if (p, hashlib.md5(r["content"].encode()).hexdigest()) not in loaded)
    assert sorted(map(tuple, rows)) == want


def test_read_landing_folder(spark, scratch_dir):
    import os
    root = f"{scratch_dir}/landing"
    os.makedirs(f"{root}/2023-01-02")
    # Made-up bundle files: one with a byte-order mark, one array of two
    # bundles, one truncated file, and a name starting with '_' (skipped).
    bundle = {"resourceType": "Bundle", "type": "collection",
              "entry": [{"fullUrl": "urn:uuid:x", "resource": {"resourceType": "Patient", "id": "x"}}]}
    files = {"2023-01-02/a.json": "﻿" + json.dumps(bundle),
             "2023-01-02/b.json": json.dumps([bundle, bundle]),
             "2023-01-02/c.json": json.dumps(bundle)[:20],
             "_manifest.json": "[]"}
    for name, text in files.items():
        with open(f"{root}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)
    landed = landing_source.read_landing(spark, root)
    paths = sorted(r.path for r in landed.collect())
    assert paths == ["landing/2023-01-02/a.json", "landing/2023-01-02/b.json", "landing/2023-01-02/c.json"]
    scan = sorted((r.path[-6:], r.doc_row, r.parsed, r.entry_count) for r in scan_json(landed).collect())
    assert scan == [("a.json", 1, True, 1), ("b.json", 1, True, 1), ("b.json", 2, True, 1),
                    ("c.json", None, False, None)]


def test_load_rejects_lists_files_and_patients(spark, data_root):
    tables = f"{data_root}/odd"
    good, bad = _model_load(_rows(tables, "landed_files"), _rows(tables, "raw_bundles"))
    patients = []
    loading = [{"stg_file_name": g[0], "stg_file_row": g[1], "stg_file_hash": g[2],
                "entry": map(json.dumps, json.loads(g[6]))} for g in good]
    for r in _rows(tables, "raw_bundles") + loading:
        for pos, e in enumerate(r["entry"]):
            d = json.loads(e)
            d = d if isinstance(d, dict) else {}
            res = d.get("resource") or {}
            if res.get("resourceType") == "Patient" and _string(res.get("id")) is None:
                patients.append((r["stg_file_name"], r["stg_file_row"], r["stg_file_hash"], pos, "missing patient id"))
    want = sorted([(b[0], b[1], b[2], None, b[3]) for b in bad] + patients, key=repr)
    got = sorted(map(tuple, landing.load_rejects(spark, tables).collect()), key=repr)
    assert got == want


def test_only_one_json_value_parses(spark):
    # Made-up file contents: several values, trailing text, empty, a comment line.
    rows = [("landing/a.json", '{"type": "x"}{"type": "y"}'), ("landing/b.json", '{"a": 1}\n{"a": 2}\n'),
            ("landing/c.json", "[1] [2]"), ("landing/d.json", ""), ("landing/e.json", "  \n"),
            ("landing/f.json", '{"a": 1} // note'), ("landing/g.json", ' {"a": 1}\n'),
            ("landing/h.json", "null"), ("landing/i.json", "1,2"), ("landing/j.json", '{"a": 1}]'),
            ("landing/k.json", '{"a": 1}] junk'), ("landing/l.json", '{"a": 1}],[1')]
    landed = spark.createDataFrame([(p, c, len(c), dt_now()) for p, c in rows],
                                   "path string, content string, length bigint, modified_at timestamp_ntz")
    parsed = {r.path[-6:]: r.parsed for r in scan_json(landed).collect()}
    assert parsed == {"a.json": False, "b.json": False, "c.json": False, "d.json": False, "e.json": False,
                      "f.json": False, "g.json": True, "h.json": True, "i.json": False, "j.json": False, "k.json": False, "l.json": False}


def dt_now():
    import datetime as dt
    return dt.datetime(2023, 1, 1)


def test_line_mode_reads_one_bundle_per_line(spark, scratch_dir):
    from clinistar.sources.landing import loaded_documents, prepare_load, rejected_documents, with_hash
    # Made-up newline-delimited file: two bundles, a blank line and a broken line.
    bundle = {"resourceType": "Bundle", "type": "collection", "entry": [{"resource": {"resourceType": "Patient"}}]}
    text = json.dumps(bundle) + "\n\n" + json.dumps(bundle) + "\r\n" + '{"broken": \n'
    import datetime as dt
    files = with_hash(spark.createDataFrame([("landing/x.ndjson", text, len(text), dt.datetime(2023, 1, 1))],
                                            "path string, content string, length bigint, modified_at timestamp_ntz"))
    prepared = prepare_load(files, line_mode=True)
    assert sorted(r.stg_file_row for r in loaded_documents(prepared).collect()) == [1, 2]
    assert [(r.stg_file_row, r.reason) for r in rejected_documents(prepared).collect()] == [(3, "unparsable")]
    # Without line mode the same file is one unparsable document.
    assert [(r.stg_file_row, r.reason) for r in rejected_documents(prepare_load(files)).collect()] == [(None, "unparsable")]


def test_not_loaded_compares_name_and_content(spark):
    from clinistar.sources.landing import not_loaded
    files = spark.createDataFrame([("a", "h1"), ("a", "h2"), ("b", "h1"), ("c", None)],
                                  "path string, file_hash string")
    raw = spark.createDataFrame([("a", "h1"), ("a", "h1"), ("b", "h9"), ("z", "h1")],
                                "stg_file_name string, stg_file_hash string")
    got = sorted((r.path, r.file_hash) for r in not_loaded(files, raw).collect())
    # 'a' with new content and 'b' under another hash still need loading.
    assert got == [("a", "h2"), ("b", "h1"), ("c", None)]


TEXTS = ['{"type":"t","resourceType":"Bundle","entry":[{"a":1},2,null]}', ' [{"type":"t","entry":[]},{"resourceType":null,"entry":[1]}]',
         "﻿[]", '{"type":"t"', '{"type":"a"} {"type":"b"}', '[{"type":"a"}]]', '{"type":"a"},"mark":"x"', "", "nonsense"]


def test_files_parsed_by_entry_read_like_others(spark, monkeypatch):
    files = [(f"landing/{i}.json", text, len(text), dt.datetime(2023, 1, 1)) for i, text in enumerate(TEXTS)]
    landed = spark.createDataFrame(files, "path string, content string, length long, modified_at timestamp_ntz")
    rows = lambda: (sorted(map(str, landing_source.scan_json(landed).collect())), sorted(
        map(str, landing_source.to_raw_storage(landing_source.loaded_documents(landing_source.prepare_load(landing_source.with_hash(landed)))).collect())))
    whole = rows()
    monkeypatch.setattr(landing_source, "LARGE_FILE", -1)
    monkeypatch.setattr(landing_source, "_document", lambda content: F.lit(None).cast("variant"))
    assert rows() == whole


def test_long_strings_load(spark):
    """An attachment of 21 million characters, made up here, is read back whole."""
    size = 21_000_000
    content = F.concat(F.lit('{"type":"t","resourceType":"Bundle","entry":[{"resource":{"resourceType":"Patient","id":"'),
                       F.repeat(F.lit("y"), size), F.lit('"}}]}'))
    landed = spark.range(1).select(F.lit("landing/a.json").alias("path"), content.alias("content"), F.lit(size).alias("length"),
                                   F.lit("2023-01-01").cast("timestamp_ntz").alias("modified_at"))
    raw = landing_source.to_raw_storage(landing_source.loaded_documents(landing_source.prepare_load(landing_source.with_hash(landed))))
    assert bundle_entries(raw).select(F.length("resource_id")).collect() == [(size,)]

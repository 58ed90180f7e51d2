"""The pipeline's stages one after another, on made-up documents with planted copies."""

from __future__ import annotations

import random

import corpus_pipeline


def test_copies_go_and_leave_no_empty_documents(spark, scratch_dir):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.choice([3, 5, 7]))) for _ in range(3_000)]
    line = lambda: " ".join(rng.choices(vocabulary, k=12))
    texts = ["\n".join(line() for _ in range(10)) for _ in range(60)]
    copies = [texts[3], texts[4], texts[3], texts[5] + "\n" + line()]
    halves = [texts[6].split("\n", 5)[5] + "\n" + "\n".join(texts[7].split("\n")[:5])]  # nothing but repeats
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts + copies + halves)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {i: left.get(i) for i in range(60)} == dict(enumerate(texts))
    assert set(left) <= {*range(60), 63} and all(t.split() for t in left.values())
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)

"""Whitened vectors against covariances in exact fractions, on made-up vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from clinistar.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, n string"


def _exact_covariance(vectors: list[tuple[int, ...]]) -> np.ndarray:
    n, width = len(vectors), len(vectors[0])
    means = [Fraction(sum(v[i] for v in vectors), n) for i in range(width)]
    of = lambda i, j: sum((v[i] - means[i]) * (v[j] - means[j]) for v in vectors) / n
    return np.array([[float(of(i, j)) for j in range(width)] for i in range(width)])


# Far from zero, doubles lose the differences between vectors; the largest need more than 64 bits when squared.
@pytest.mark.parametrize("offset,scale", [(0, 1), (10 ** 15, 1), (-5 * 10 ** 17, 10 ** 9)])
def test_components_whiten_distinct_vectors(spark, offset, scale):
    rng = np.random.default_rng(4)
    base = (rng.integers(-40, 40, (60, 6)) * [1, 2, 3, 4, 5, 6])
    base[:, 3] += 2 * base[:, 0]
    vectors = [tuple(int(x) * scale + offset for x in v) for v in base]
    rows = [(i, list(v), "x") for i, v in enumerate(vectors + vectors[:20] * 5)] + [(900, None, "x"), (None, list(vectors[0]), "x")]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).collect()
    distinct = sorted(set(vectors))
    covariance, sums = _exact_covariance(distinct), [sum(v[i] for v in distinct) for i in range(6)]
    values, axes = np.linalg.eigh(covariance)
    assert len(got) == 4 * (len(rows) - 1) and {r.n for r in got} == {len(distinct)}
    assert max(r.identity_error for r in got) < 1e-9
    for component in range(1, 5):
        value, axis = values[-component], axes[:, -component]
        rows_of = [r for r in got if r.component == component and r.vec_id is not None]
        want = [float(sum((Fraction(x) - Fraction(s, len(distinct))) * Fraction(a) for x, s, a in zip(rows[r.vec_id][1], sums, axis)))
                / value ** 0.5 for r in rows_of]
        found = np.array([r.whitened for r in rows_of])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-7
        assert all(abs(r.explained - value / values.sum()) < 1e-9 for r in rows_of)
    for r in got:
        if r.vec_id is not None:
            assert r.deviation == sum((len(distinct) * x - s) ** 2 for x, s in zip(rows[r.vec_id][1], sums))


def test_vectors_without_variance_have_no_components(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert whiten(frame([])).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for rows in ([], [(1, None, "")], [(1, [], "")], [(1, [5, 5], ""), (2, [5, 5], "")]):
        assert whiten(frame(rows)).collect() == []
    # One direction only; a short vector is filled up with zeros.
    line = whiten(frame([(1, [2, 0], ""), (2, [4], "")])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in line) == [(1, 1, 1, 1), (2, 1, 1, 1)]

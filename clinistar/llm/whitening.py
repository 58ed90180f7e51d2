"""Whitening of embeddings: uncorrelated directions of unit variance.

Covariances come from variances alone: that of two dimensions is half of what the
variance of their sum exceeds their own variances by. Vectors hold integers, so
every sum is exact however many rows there are and however far they lie from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.session import materialize

LIMB = 1 << 64  # large sums travel as two decimals, value = high * LIMB + low


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with their ``sums`` per dimension, and per component (a
    column of ``axes``) its variance and share of the whole variance."""
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of integers; short ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def _exact(x: np.ndarray, largest: int) -> np.ndarray:
    """``x`` as Python's integers where results up to ``largest`` don't fit 64 bits."""
    return x if largest < 1 << 62 else x.astype(object)


def _largest(x: np.ndarray) -> int:
    return max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))


def _totals(vectors: DataFrame, width: int, terms: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums of ``terms`` (a batch's matrix to one sum per term) over all vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((terms(_matrix(b.column(0), width)).astype(object) for b in batches if len(b)), np.zeros(1, object))
        kind = pa.decimal128(38, 0)
        yield pa.record_batch({"term": pa.array(range(len(total)), pa.int32()),
                               "high": pa.array([int(t) // LIMB for t in total]).cast(kind),
                               "low": pa.array([str(int(t) % LIMB) for t in total]).cast(kind)})

    rows = (vectors.select("vector").mapInArrow(partial, "term int, high decimal(38,0), low decimal(38,0)")
            .groupBy("term").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect())
    return [int(r.high) * LIMB + int(r.low) for r in sorted(rows)]


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The ``components`` directions of largest variance over distinct vectors.

    ``vectors`` has a column ``vector`` (array of long). What reaches the driver is one
    number for each pair of dimensions. Directions without variance are no components;
    without vectors the result is None.
    """
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = size.n, size.width
    if not n or not width:
        return None
    sums = _totals(vectors, width, lambda x: _exact(x, _largest(x) * len(x)).sum(axis=0))
    centre = np.array([s // n for s in sums], object)

    def squares(x: np.ndarray) -> np.ndarray:
        """Sums of squares of each dimension i, followed by those of i with every later one."""
        if _largest(x) + _largest(centre) < 1 << 62:
            x = x - centre.astype(np.int64)
            x = _exact(x, 4 * len(x) * _largest(x) ** 2)
        else:
            x = x.astype(object) - centre
        rest = ((x[:, i:i + 1] + x[:, i + 1:]) for i in range(width))
        return np.concatenate([np.append((x[:, i] ** 2).sum(), (r ** 2).sum(axis=0)) for i, r in enumerate(rest)])

    found = iter(_totals(vectors, width, squares))
    off = [s - n * int(c) for s, c in zip(sums, centre)]
    variance, of_sum = [0] * width, {}
    for i in range(width):
        variance[i] = n * next(found) - off[i] ** 2
        for j in range(i + 1, width):
            of_sum[i, j] = n * next(found) - (off[i] + off[j]) ** 2
    covariance = np.diag([v / n ** 2 for v in variance])
    for (i, j), v in of_sum.items():
        covariance[i, j] = covariance[j, i] = (v - variance[i] - variance[j]) / (2 * n ** 2)
    values, axes = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values)[:components] if values[i] > width * np.finfo(float).eps * values[-1]]
    return Whitening(n, sums, axes[:, order], values[order], values[order] * n ** 2 / sum(variance))


def transform(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``vector`` replaced by ``whitened`` (array of double, one value for each
    component) and ``deviation``, the exact sum of (n * x - sum) squared over dimensions,
    null beyond 38 digits."""
    n, width, sums = model.n, len(model.sums), np.array(model.sums, object)
    scaled = model.axes / np.sqrt(model.variances)
    kept = [c for c in vectors.columns if c != "vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            most = n * _largest(x) + _largest(sums)
            x = n * x - sums.astype(np.int64) if most < 1 << 62 else n * x.astype(object) - sums
            deviation = (_exact(x, width * _largest(x) ** 2) ** 2).sum(axis=1)
            rows = (x / n).astype(float) @ scaled
            out = {c: batch.column(c) for c in kept}
            out["whitened"] = pa.array(list(rows), pa.list_(pa.float64()))
            out["deviation"] = pa.array([str(d) if d < 10 ** 38 else None for d in deviation.tolist()],
                                        pa.string()).cast(pa.decimal128(38, 0))
            yield pa.record_batch(out)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema if f.name != "vector"]
                       + ["whitened array<double>", "deviation decimal(38,0)"])
    return vectors.mapInArrow(run, schema)


def _identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity."""
    w = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    means = whitened.agg(*[F.avg(x) for x in w]).first()
    found = whitened.agg(*[F.avg((w[i] - F.lit(means[i])) * (w[j] - F.lit(means[j]))) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row for each vector and component, of at most ``components``.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long); other columns are left out.
    The fit takes each distinct vector once, so copies don't pull it. Returns ``vec_id,
    component`` (from 1, by falling variance), ``n`` (fitted vectors), ``deviation``,
    ``whitened``, ``explained`` (share of the whole variance) and ``identity_error``,
    measured over the fitted vectors. Rows with a null vector are left out; repeated rows
    stay; short vectors count as filled up with zeros. Vectors that are all alike have no
    component and so no rows.
    """
    vectors = vectors.where("vector is not null").select("vec_id", "vector")
    distinct = materialize(vectors.select("vector").distinct())
    model = fit(distinct, components)
    if model is None or not len(model.variances):
        return vectors.limit(0).selectExpr(
            "vec_id", "0 as component", "0L as n", "cast(0 as decimal(38,0)) as deviation", "0D as whitened",
            "0D as explained", "0D as identity_error")
    error = _identity_error(transform(distinct, model), len(model.variances))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (transform(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))

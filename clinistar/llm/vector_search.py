"""Exact search for the vectors with the highest inner products.

Vectors lie in blocks with the least and greatest value of each component. A
query visits blocks in the order of the highest score they could hold, and stops
when that falls below its k-th best score so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Vectors and queries that one task holds, vectors in a block, and blocks scored at once.
TASK_VECTORS, TASK_QUERIES, BLOCK, TURN = 16_384, 1_024, 64, 8
FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows, the short ones filled up with zeros."""
    sizes = np.array([len(v) for v in column.to_pylist()], np.int64)
    values = column.combine_chunks().flatten().to_numpy().astype(np.int64)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def best_matches(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best vectors, the query's own id left out."""
    if not len(ids) or not len(query_ids):
        return []
    largest = [int(np.abs(x.astype(object)).max(initial=0)) for x in (vectors, queries)]
    # Doubles hold these sums exactly; larger ones need Python's integers.
    exact = float if largest[0] * largest[1] * max(1, vectors.shape[1]) < 1 << 53 else object
    order = np.lexsort([ids, vectors.argmax(axis=1) if vectors.shape[1] else ids])  # like with like
    ids, vectors, queries = ids[order], vectors[order].astype(exact), queries.astype(exact)
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    found = []
    for query_id, query, bound in zip(query_ids, queries, bounds):
        visits = np.argsort(-bound, kind="stable")
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, exact)
        for turn in range(0, len(visits), TURN):
            blocks = visits[turn:turn + TURN]
            if len(best) == k and bound[blocks[0]] < best[-1]:
                break
            rows = (starts[blocks][:, None] + np.arange(BLOCK)).ravel()
            rows = rows[rows < len(ids)]
            rows = rows[ids[rows] != query_id]
            best_ids, best = np.append(best_ids, ids[rows]), np.append(best, vectors[rows] @ query)
            top = np.lexsort([best_ids, -best])[:k]
            best_ids, best = best_ids[top], best[top]
        limit = (1 << 63) - 1
        found += [(int(query_id), int(i), max(-limit, min(limit, int(s)))) for i, s in zip(best_ids, best)]
    return found


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest integer inner products over all vectors.

    Both tables have ``vec_id`` and ``vector`` (integers). Returns ``query_id, rank,
    vec_id, score``; ties go to the smaller ``vec_id``, and a query's own id is no
    match. Rows without an id or vector take no part; of rows sharing an id the
    least vector counts; a shorter vector counts as filled up with zeros.
    """
    vectors, queries = (
        d.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
        for d in (vectors, queries))
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n_queries = queries.count()
    width = max(size.width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    shards, chunks = -(-size.n // TASK_VECTORS) or 1, -(-n_queries // TASK_QUERIES) or 1

    def dealt(d: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (d.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        rows = best_matches(left["vec_id"].to_numpy(), _matrix(left["vector"], width),
                            right["vec_id"].to_numpy(), _matrix(right["vector"], width), k)
        return pa.table({c: pa.array([r[i] for r in rows], pa.int64()) for i, c in enumerate(("query_id", "vec_id", "score"))})

    found = (dealt(vectors, "shard", shards, "chunk", chunks).groupBy("shard", "chunk")
             .cogroup(dealt(queries, "chunk", chunks, "shard", shards).groupBy("shard", "chunk"))
             .applyInArrow(search, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantized(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector`` with each component x as floor(``scale`` * x).

    Vectors that hold a null, NaN or infinite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return embeddings.where(finite).select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """One turn: neighbours link to the least node around them instead."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = outer.groupBy("a").agg(F.min("b").alias("least"))
    inner = outer.join(least, "a")
    return (inner.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` of every node with a link; a component's id is its least node.

    ``links`` has columns ``a`` and ``b``. Each turn links the neighbours of a node
    to the least of them until nothing changes, which takes about as many turns as
    the logarithm of the longest chain. Nodes with many links stay spread out.
    """
    links = materialize(links.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a"))
                        .select("a", "b").where("a != b").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            break
        seen, links = state, materialize(_stars(links))
    least = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(least)

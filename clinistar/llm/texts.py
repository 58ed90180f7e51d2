"""Shared plumbing: running Python functions over batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Texts of one step are held as Python objects; a longer single text is a step of its own.
STEP_BYTES = 4 << 20


def steps(batch: pa.RecordBatch, text: str = "text", most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices whose texts take about ``most`` bytes."""
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def with_text_columns(docs: DataFrame, added: str, compute: Callable[[list[str]], list[list]]) -> DataFrame:
    """``docs`` without its ``text``, plus columns computed from each whole text.

    ``added`` declares the new columns (DDL); ``compute`` takes the texts of a
    step (a null text is empty) and returns one list per new column.
    """
    docs = docs.withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    kept = [f for f in docs.schema if f.name != "text"]
    schema = StructType(kept + StructType.fromDDL(added).fields)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        target = to_arrow_schema(schema)
        for batch in batches:
            for part in steps(batch):
                columns = [part.column(n) for n in names] + compute(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, target, strict=True)], schema=target)

    return docs.mapInArrow(run, schema)


def with_text_replaced(docs: DataFrame, changes: DataFrame, text: F.Column) -> DataFrame:
    """``docs`` with all its columns, its text replaced where ``changes`` has its ``doc_id``.

    ``text`` computes the new text from ``text`` and the columns of ``changes``;
    whatever else ``docs`` holds can't clash with their names.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in others), F.lit(0)).alias("others_"))
    joined = packed.join(changes, "doc_id", "left").select("doc_id", text.alias("text"), "others_")
    return joined.select(*(c if c in ("doc_id", "text") else F.col(f"others_.`{c}`") for c in docs.columns))

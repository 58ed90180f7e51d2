"""Flattening raw bundles into entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from clinistar.functions.json import parsed, text

PROVENANCE = ["stg_file_name", "stg_file_row", "stg_ts"]
ENTRY_ORDER = ["stg_ts", "stg_file_name", "stg_file_row", "entry_pos"]


def _parsed_entries(raw: DataFrame):
    element = raw.schema["entry"].dataType
    if isinstance(element, ArrayType) and isinstance(element.elementType, StringType):
        # Parse inside the array so each entry is parsed exactly once: the
        # generator's output cannot be re-inlined into later projections.
        return F.transform("entry", parsed)
    return F.col("entry")


def entries(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``entry`` of every raw row, repeats included.

    ``entry_pos`` is zero-based; an empty array gives no row. The entry is a
    variant; raw rows may store entries as JSON text or as variants.
    """
    keep = keep if keep is not None else PROVENANCE
    return raw.select(*keep, F.posexplode(_parsed_entries(raw)).alias("entry_pos", "entry"))


def typed_entries(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """:func:`entries` plus ``resource_type`` (resource.resourceType as text)."""
    e = entries(raw, keep)
    return e.withColumn("resource_type", F.try_variant_get("entry", "$.resource.resourceType", "string"))


def bundle_entries(raw: DataFrame) -> DataFrame:
    """Entries with their full URL, resource type and resource id as text."""
    e = F.col("entry")
    return entries(raw).select(
        *PROVENANCE, "entry_pos",
        text(e, "$.fullUrl").alias("full_url"),
        text(e, "$.resource.resourceType").alias("resource_type"),
        text(e, "$.resource.id").alias("resource_id"))

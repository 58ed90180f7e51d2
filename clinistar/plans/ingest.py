"""Loading landed bundle files into the raw layer.

Only current files whose (path, content hash) the raw layer does not hold yet
are read, so a rerun over the same files appends nothing. Each run appends its
documents as one new batch folder of the raw table, and its rejects (with the
reason) to the rejects table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.functions.json import parsed
from clinistar.sources.landing import (
    RAW_COLUMNS, loaded_documents, new_files, prepare_load, rejected_documents,
    to_raw_storage,
)
from clinistar.sources.paths import read_parquet_if_exists
from clinistar.sources.warehouse import Warehouse

RAW_TABLE = "raw.bundles"
LANDING_REJECTS_TABLE = "raw.landing_rejects"


def _batch_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def raw_batch_path(warehouse: Warehouse, batch: str) -> str:
    return f"{warehouse.path(RAW_TABLE)}/batch={batch}"


def read_raw(warehouse: Warehouse) -> DataFrame | None:
    """All batches appended to the raw table so far, or None."""
    df = read_parquet_if_exists(warehouse.spark, warehouse.path(RAW_TABLE))
    return None if df is None else df.select(*RAW_COLUMNS)


def record_rejects(rejects: DataFrame, warehouse: Warehouse, name: str = LANDING_REJECTS_TABLE) -> None:
    """Append rejects that are not recorded yet (a rerun records nothing new)."""
    spark = rejects.sparkSession
    path = warehouse.path(name)
    keys = ["stg_file_name", "stg_file_row", "stg_file_hash", "reason"]
    known = read_parquet_if_exists(spark, path)
    fresh = rejects
    if known is not None:
        known = known.select(*keys)
        fresh = rejects.join(known, [rejects[k].eqNullSafe(known[k]) for k in keys], "left_anti")
    fresh.select(*keys).write.mode("append").parquet(path)


def ingest(landed: DataFrame, raw: DataFrame, warehouse: Warehouse, line_mode: bool = False) -> DataFrame:
    """Append the new landed files' documents to the raw layer.

    With ``line_mode`` files are newline-delimited, one bundle per line.
    Returns the appended documents, with entries as variants.
    """
    prepared = prepare_load(new_files(landed, raw), line_mode=line_mode).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = raw_batch_path(warehouse, _batch_id())
        to_raw_storage(loaded_documents(prepared)).write.mode("errorifexists").parquet(batch)
        record_rejects(rejected_documents(prepared), warehouse)
    finally:
        prepared.unpersist()
    spark = warehouse.spark
    return (spark.read.parquet(batch)
            .withColumn("entry", F.transform("entry", parsed))
            .select(*RAW_COLUMNS))

"""Streaming jobs, run until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinistar.jobs.common import table, warehouse_for
from clinistar.sources.tables import table_path
from clinistar.streaming import encounters as enc
from clinistar.streaming import ingest as ing


def _any_layout(tables_dir: str, name: str) -> str:
    """A pattern for a stored table, be it one file or a folder of part files: the
    stream source takes a single file only as what a pattern finds."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def stream_ingest_landed_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing listing into the raw layer; return what was loaded."""
    wh = warehouse_for(spark, tables_dir)
    base = wh.path("stream.ingest")
    query = ing.start_ingest(ing.landing_stream(spark, _any_layout(tables_dir, "landed_files")),
                             table(spark, tables_dir, "raw_bundles"),
                             f"{base}/bundles", f"{base}/rejects", f"{base}/_checkpoint")
    query.awaitTermination()
    return ing.read_loaded(spark, f"{base}/bundles")


def stream_load_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw bundles into the encounter fact table; return the table."""
    wh = warehouse_for(spark, tables_dir)
    base = wh.path("stream.encounters")
    raw = table(spark, tables_dir, "raw_bundles")
    initial = table(spark, tables_dir, "encounter_fact")
    query = enc.start_upserts(enc.raw_stream(spark, _any_layout(tables_dir, "raw_bundles"), raw.schema),
                              f"{base}/table", initial, f"{base}/_checkpoint")
    query.awaitTermination()
    return enc.read_table(spark, f"{base}/table", initial)

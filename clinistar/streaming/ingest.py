"""Continuous loading of landed bundle files into the raw layer.

The landing listing is read as a stream (new listing files are picked up as
they appear). Each micro-batch logs the content versions (path, content hash)
it sees that the raw layer does not hold, with their earliest landing time,
and loads the versions no earlier batch has seen, writing documents and
rejects into folders named after the batch id. A replayed batch rewrites its
own folders; earlier batches count as loaded, so nothing is loaded or
rejected twice across stops and restarts. Readers take each version's
earliest landing over all batches as ``stg_ts``, so the result does not
depend on arrival order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from clinistar.functions.json import parsed
from clinistar.sources.paths import read_parquet_if_exists
from clinistar.sources.landing import (
    RAW_COLUMNS, all_versions, loaded_documents, not_loaded, prepare_load, rejected_documents,
    to_raw_storage,
)

LANDED_SCHEMA = StructType([
    StructField("path", StringType()), StructField("content", StringType()),
    StructField("length", LongType()), StructField("modified_at", TimestampNTZType()),
])


def landing_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing listings (Parquet files in ``folder``) as a stream."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _previous(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    df = read_parquet_if_exists(spark, folder)
    return None if df is None else df.where(F.col("batch") < batch_id)


def versions_path(sink: str) -> str:
    """Folder of the log of content versions seen by the streaming load."""
    return sink.rstrip("/") + "_versions"


def ingest_batch(batch: DataFrame, batch_id: int, raw: DataFrame, sink: str, rejects: str) -> None:
    """Load one micro-batch of landings (see the module docstring)."""
    spark = batch.sparkSession
    landings = not_loaded(all_versions(batch), raw).persist()
    try:
        # Every version seen is logged with its earliest landing in this batch;
        # readers take the earliest over all batches as the version's stg_ts.
        (landings.select("path", "file_hash", "modified_at")
         .write.mode("overwrite").parquet(f"{versions_path(sink)}/batch={batch_id}"))
        earlier = _previous(spark, versions_path(sink), batch_id)
        todo = landings if earlier is None else landings.join(
            earlier.select("path", "file_hash").distinct(), ["path", "file_hash"], "left_anti")
        _load(todo, batch_id, sink, rejects)
    finally:
        landings.unpersist()


def _load(todo: DataFrame, batch_id: int, sink: str, rejects: str) -> None:
    prepared = prepare_load(todo).persist()
    try:
        (to_raw_storage(loaded_documents(prepared))
         .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}"))
        (rejected_documents(prepared)
         .write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}"))
    finally:
        prepared.unpersist()


def start_ingest(landings: DataFrame, raw: DataFrame, sink: str, rejects: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None):
    """Start the streaming load; returns the running query."""
    writer = (landings.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, raw, sink, rejects))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_loaded(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the streaming load appended, entries as variants, with
    ``stg_ts`` the earliest landing of each content version over all batches
    (so the result does not depend on arrival order)."""
    df = read_parquet_if_exists(spark, sink)
    seen = read_parquet_if_exists(spark, versions_path(sink))
    if df is not None and seen is not None:
        first = (seen.groupBy(F.col("path").alias("stg_file_name"), F.col("file_hash").alias("stg_file_hash"))
                 .agg(F.min("modified_at").alias("_first")))
        df = (df.join(first, ["stg_file_name", "stg_file_hash"], "left")
              .withColumn("stg_ts", F.coalesce("_first", "stg_ts")).drop("_first"))
    if df is None:
        return spark.createDataFrame([], "stg_file_name string, stg_file_row int, stg_file_hash string, "
                                         "stg_ts timestamp_ntz, type string, resource_type string, "
                                         "entry array<variant>")
    return df.withColumn("entry", F.transform("entry", parsed)).select(*RAW_COLUMNS)

"""Keeping the encounter fact table current from a stream of raw bundles.

Each micro-batch extracts its encounters, keeps the latest version of each id
within the batch, and upserts them into the table. The table carries the
ordering key of the raw row each encounter came from (``src_*`` columns), so a
late row with an older ``stg_ts`` never replaces a newer one, and the result
does not depend on arrival order or batch sizes.

The table is stored copy-on-write: batch ``b`` writes ``version=b`` from the
greatest earlier version, and readers take the greatest version. Replaying a
batch after a failure rewrites its own version from the same input, and the
upsert is idempotent, so restarts neither lose nor duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.operators.entries import ENTRY_ORDER, typed_entries
from clinistar.operators.upsert import latest_per_key
from clinistar.plans.resources import encounters
from clinistar.plans.star import SPECS, conform
from clinistar.sources.paths import read_parquet_if_exists

SOURCE_ORDER = ["src_stg_ts", "src_file_name", "src_file_row", "src_entry_pos"]
SPEC = SPECS["fact.encounter"]
KEY = SPEC.key


def raw_stream(spark: SparkSession, folder: str, schema, glob: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw bundle rows (Parquet files in ``folder``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _with_source_order(fact_rows: DataFrame) -> DataFrame:
    """Stored rows that came from no raw row: any source row replaces them."""
    return fact_rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                   zip(SOURCE_ORDER, ["timestamp_ntz", "string", "int", "int"])])


def candidates(batch: DataFrame) -> DataFrame:
    """The latest version of each encounter id in a batch of raw rows."""
    view = latest_per_key(encounters(typed_entries(batch)), KEY, ENTRY_ORDER)
    return conform(view, SPEC).join(
        view.select(KEY, *[F.col(o).alias(s) for o, s in zip(ENTRY_ORDER, SOURCE_ORDER)]), KEY)


def apply_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert one batch into ``current`` (fact columns plus ``src_*``)."""
    cand = candidates(batch)
    ids = cand.select(KEY)
    untouched = current.join(ids, KEY, "left_anti")
    contested = current.join(ids, KEY, "left_semi").unionByName(cand)
    order = F.struct(*[F.col(c) for c in SOURCE_ORDER])
    winners = (contested.groupBy(KEY)
               .agg(F.max_by(F.struct(*[F.col(c) for c in current.columns]), order).alias("w"))
               .select("w.*"))
    return untouched.unionByName(winners)


def current_version(spark: SparkSession, table: str, initial: DataFrame, before: int | None = None) -> DataFrame:
    """The greatest stored version (older than ``before``), else ``initial``."""
    stored = read_parquet_if_exists(spark, table)
    if stored is None:
        return _with_source_order(conform(initial, SPEC, stored=True))
    if before is not None:
        stored = stored.where(F.col("version") < before)
    top = stored.agg(F.max("version")).first()[0]
    if top is None:
        return _with_source_order(conform(initial, SPEC, stored=True))
    return spark.read.parquet(f"{table}/version={top}")


def upsert_batch(batch: DataFrame, batch_id: int, table: str, initial: DataFrame) -> None:
    spark = batch.sparkSession
    current = current_version(spark, table, initial, before=batch_id)
    apply_batch(current, batch).write.mode("overwrite").parquet(f"{table}/version={batch_id}")


def start_upserts(raw_rows: DataFrame, table: str, initial: DataFrame, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None):
    """Start the streaming upsert; returns the running query."""
    writer = (raw_rows.writeStream
              .foreachBatch(lambda df, bid: upsert_batch(df, bid, table, initial))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_table(spark: SparkSession, table: str, initial: DataFrame) -> DataFrame:
    """The encounter fact table as of the latest completed batch."""
    return current_version(spark, table, initial).select(*[c.name for c in SPEC.columns])

"""Session construction and the folders a job may write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock times in UTC, adaptive execution
# with skew splitting for the patient-keyed joins, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # JSON objects repeating a key parse with the last value instead of failing.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Checkpointed intermediates are deleted once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

WAREHOUSE_CONF = "clinistar.warehouse.dir"
WAREHOUSE_ENV = "CLINISTAR_WAREHOUSE_DIR"


def build_session(master: str | None = None, app_name: str = "clinistar",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for published tables.

    ``clinistar.warehouse.dir`` in the session conf when set, else the
    ``CLINISTAR_WAREHOUSE_DIR`` environment variable, else a folder of this run
    in the session's SQL warehouse, which on a cluster is shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or os.environ.get(WAREHOUSE_ENV)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/clinistar/{spark.sparkContext.applicationId}"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint directory, read from the session; only when it
    is unset is one placed under the warehouse root."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        sc.setCheckpointDir(warehouse_root(spark) + "/_checkpoints")
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def scratch_dir(spark: SparkSession) -> str:
    """A fresh folder under the checkpoint directory for staged tables."""
    return f"{checkpoint_dir(spark)}/stage-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the checkpoint directory, so a plan
    that reads it several times does not recompute it, and its lineage is cut.
    Meant for small or mid-sized intermediates (aggregates, staged entries)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

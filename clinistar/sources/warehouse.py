"""Publishing tables: write each version to a fresh folder, then repoint the
catalog table at it.

Parquet has no row-level update, and overwriting a folder that the same plan
reads destroys it, so every load writes a new version next to the old ones.
Readers resolve tables through the Spark catalog; publishing is an
``ALTER TABLE ... SET LOCATION`` issued only after all writes of a job have
succeeded, so a failed job never exposes a partial result.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from clinistar.session import warehouse_root


def _stamp() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Versioned Parquet tables under one root, published in the catalog.

    Table names are ``namespace.table`` (``dim.patient``, ``fact.encounter``);
    each namespace becomes a catalog database. Where another warehouse has taken a
    database's name, this one's has a suffix of its own (``dim_1a2b3c4d``).
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.published: dict[str, str] = {}  # folders of the tables published through this object

    # ---- locations -------------------------------------------------------
    def fresh_path(self, name: str) -> str:
        """A new, unused folder for a version of ``name``."""
        return f"{self.root}/{name.replace('.', '/')}/v-{_stamp()}"

    def path(self, name: str) -> str:
        """A stable folder for append-only tables such as logs."""
        return f"{self.root}/{name.replace('.', '/')}"

    # ---- writing ---------------------------------------------------------
    def write_version(self, df: DataFrame, name: str,
                      partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and return its folder."""
        path = self.fresh_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, df: DataFrame, name: str) -> str:
        """Append ``df`` to the append-only table ``name``; return its folder."""
        path = self.path(name)
        df.write.mode("append").parquet(path)
        return path

    # ---- catalog ---------------------------------------------------------
    def database(self, namespace: str) -> str:
        """The catalog database that holds this warehouse's ``namespace``."""
        catalog, own = self.spark.catalog, f"{namespace}_{hashlib.md5(self.root.encode()).hexdigest()[:8]}"
        if not catalog.databaseExists(namespace):
            return own if catalog.databaseExists(own) else namespace
        taken = catalog.getDatabase(namespace).locationUri or ""
        return namespace if taken.endswith(self._database_path(namespace).split(":", 1)[-1].lstrip("/")) else own

    def _database_path(self, namespace: str) -> str:
        return f"{self.root}/_catalog/{namespace}.db"

    def _ensure_database(self, namespace: str) -> str:
        name = self.database(namespace)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_sql_str(self._database_path(namespace))}")
        return name

    def publish(self, versions: dict[str, str], comments: dict[str, str] | None = None,
                schemas: dict | None = None) -> None:
        """Point each catalog table at its new version folder.

        Call once all versions of a job are written. New columns in a version
        are added to the table first, so earlier readers keep working.
        """
        comments = comments or {}
        schemas = schemas or {}
        for name, path in versions.items():
            namespace, table = name.split(".", 1)
            namespace = self._ensure_database(namespace)
            ident = f"`{namespace}`.`{table}`"
            new_schema = schemas.get(name) or self.spark.read.parquet(path).schema
            if self.spark.catalog.tableExists(f"{namespace}.{table}"):
                old = {f.name for f in self.spark.table(ident).schema.fields}
                added = [f for f in new_schema.fields if f.name not in old]
                if added:
                    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
                    self.spark.sql(f"ALTER TABLE {ident} ADD COLUMNS ({cols})")
                self.spark.sql(f"ALTER TABLE {ident} SET LOCATION {_sql_str(path)}")
            else:
                comment = f" COMMENT {_sql_str(comments[name])}" if name in comments else ""
                self.spark.sql(f"CREATE TABLE {ident} USING parquet LOCATION {_sql_str(path)}{comment}")
            self.published[name] = path

    def table(self, name: str) -> DataFrame:
        """The published version of ``name``."""
        namespace, table = name.split(".", 1)
        return self.spark.table(f"`{self.database(namespace)}`.`{table}`")

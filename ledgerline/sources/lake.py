"""Storage layout of one pipeline deployment and its catalog database.

A ``Lake`` names the folders of the raw store, bronze, silver, gold,
quarantine, results and streaming checkpoints under one root, and a catalog
database whose tables and views point at them.  Gold tables are published
as versions: each rebuild writes a new version table, then one
``CREATE OR REPLACE VIEW`` switches readers over, so a reader sees the old
or the new table and never a half-written one.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh temporary
    folder of its own; a cluster must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root + "/rdd")
        return root
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for pipeline state")


def _ident(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", text)


@dataclass
class Lake:
    spark: SparkSession
    root: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, root: str | None = None) -> "Lake":
        """A fresh lake for one run, under ``root`` or the shared checkpoint folder."""
        run = uuid.uuid4().hex[:12]
        base = root.rstrip("/") if root else shared_root(spark) + "/ledgerline"
        lake = cls(spark, f"{base}/{_ident(name)}-{run}", f"ll_{_ident(name)}_{run}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.database} LOCATION '{lake.root}/_catalog'")
        return lake

    # Folders.
    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/events"

    @property
    def bronze_log(self) -> str:
        return f"{self.root}/bronze/log"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/transactions"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def results(self, name: str) -> str:
        return f"{self.root}/results/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def landing(self, name: str) -> str:
        return f"{self.root}/landing/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    # Catalog helpers.
    def create_table(
        self, name: str, schema: T.StructType, location: str, fmt: str = "parquet", partitioned_by: list[str] | None = None
    ) -> str:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
        qualified = self.table(name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING {fmt}{part} LOCATION '{location}'"
        )
        return qualified

    def recover_partitions(self, name: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table(name)} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {self.table(name)}")

    def publish_view(self, view: str, source_table: str, columns: list[str]) -> None:
        cols = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(view)} AS SELECT {cols} FROM {source_table}")

    def view_source(self, view: str) -> str | None:
        """The table a published view currently reads, or None if unpublished."""
        if not self.spark.catalog.tableExists(self.table(view)):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(view)}").collect()
        for row in rows:
            if row.col_name == "View Text":
                match = re.search(r"FROM\s+([A-Za-z0-9_.`]+)", row.data_type)
                return match.group(1).replace("`", "") if match else None
        return None

    def read_table(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

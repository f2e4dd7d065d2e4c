"""Quarantine: records a stage could not process, kept apart from bronze.

Each row holds the stage, the source record's id, a reason, the original content unchanged, and
the arrival instant of the source record.  The table has its own root, so failed records (which
still hold personal data) never sit among bronze files.  Retention writes the rows that remain,
switches readers to them and deletes the files they replace, but only those that the same
process wrote; older ones are left for the storage lifecycle policy to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import QUARANTINE_SCHEMA
from ledgerline.sources.lake import Lake
from ledgerline.sources.versions import VersionedTable, VersionLog

RETENTION_DAYS = 14


def quarantine_rows(df: DataFrame, stage, source_id, reason, data, arrived_at) -> DataFrame:
    def c(x):
        return x if not isinstance(x, str) else F.col(x)

    return df.select(
        c(stage).cast("string").alias("stage"),
        c(source_id).cast("string").alias("source_id"),
        c(reason).cast("string").alias("reason"),
        c(data).cast("string").alias("data"),
        c(arrived_at).cast("timestamp").alias("arrived_at"),
    )


class QuarantineStore:
    def __init__(self, lake: Lake):
        log = VersionLog(lake.spark, f"{lake.quarantine}/log")
        self.table = VersionedTable(log, "quarantine", f"{lake.quarantine}/rows", QUARANTINE_SCHEMA, [])

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, rows: DataFrame, source: str | None = None) -> None:
        """Add rows; those of a named ``source`` are added once, however often it is tried."""
        if source is None or not self.table.log.holds(source):
            self._write(rows, source)

    def expire(self, now: str, days: int = RETENTION_DAYS) -> None:
        """Delete the rows that arrived more than ``days`` before ``now``.

        Newer rows stay, as do rows whose arrival is unknown.
        """
        start = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
        self.replace(self.read().where(F.col("arrived_at").isNull() | (F.col("arrived_at") >= start)))
        self.table.vacuum()

    def replace(self, rows: DataFrame, source: str | None = None) -> None:
        """Let ``rows`` take the place of all that readers see."""
        self._write(rows, source, True)

    def _write(self, rows: DataFrame, source: str | None, replaces: bool = False) -> None:
        entry = self.table.log.new_entry()
        self.table.write(rows.select(*QUARANTINE_SCHEMA.names), entry)
        self.table.log.commit(entry, {"quarantine": ["all"]}, source, replaces)

"""Publishing the gold tables.

A refresh computes all three tables, for all event days or for those a batch touched, writes
them beside the current ones and then switches the three tables at once.  Readers see every
day of every table as it was before the refresh or as it is after it; a refresh that fails
before the switch leaves the old days in place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import gold
from ledgerline.sources.lake import Lake
from ledgerline.sources.versions import VersionedTable, VersionLog

GOLD_SCHEMAS = {
    gold.SPEND: schemas.GOLD_SPEND_SCHEMA,
    gold.VOLUME: schemas.GOLD_VOLUME_SCHEMA,
    gold.NET_FLOW: schemas.GOLD_NET_FLOW_SCHEMA,
}


class GoldStore:
    def __init__(self, lake: Lake):
        self.lake, self.spark = lake, lake.spark
        self.log = VersionLog(lake.spark, lake.gold("log"))
        self.tables = {t: VersionedTable(self.log, t, lake.gold(t), schema, ["day"]) for t, schema in GOLD_SCHEMAS.items()}

    def read(self, table: str) -> DataFrame:
        return self.tables[table].read()

    def refresh_all(self, silver: DataFrame) -> None:
        """Rebuild all three tables from the whole of ``silver``, then publish."""
        self.switch(*self.prepare(silver, None))

    def refresh_days(self, silver: DataFrame, days: DataFrame) -> None:
        """Recompute the gold rows of the event days in ``days`` (year, month, day strings)."""
        if self.log.read().isEmpty():
            self.refresh_all(silver)
            return
        # No more rows than the calendar has days.
        self.switch(*self.prepare(silver, [tuple(r) for r in days.select("year", "month", "day").distinct().collect()]))

    def prepare(self, silver: DataFrame, days: list[tuple[str, str, str]] | None) -> tuple[str, set[str]]:
        """Write the new rows of some days, or of all, where readers don't see them; return what ``switch`` needs."""
        entry = self.log.new_entry()
        if days is not None:
            silver = silver.where(F.concat_ws("-", "year", "month", "day").isin(["-".join(d) for d in days]))
        base = gold.daily_base(silver).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = {str(r.day) for r in base.select("day").distinct().collect()}
            frames = gold.gold_frames(base)
            # Independent jobs over the cached base, so the scheduler can run them side by side.
            with ThreadPoolExecutor(max_workers=len(frames)) as pool:
                for job in [pool.submit(self.tables[t].write, f.hint("rebalance", "day"), entry) for t, f in frames.items()]:
                    job.result()
        finally:
            base.unpersist()
        gone = {part for t in self.tables for part, _ in self.log.live(t)} if days is None else {"-".join(d) for d in days}
        return entry, touched | gone

    def switch(self, entry: str, days: set[str]) -> None:
        """Replace the days in all three tables, in one step."""
        if days:
            self.log.commit(entry, {t: days for t in self.tables}, replaces=True)

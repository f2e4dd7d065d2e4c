"""The silver table: one row per transaction id, first arrival wins.

Silver is Parquet partitioned by the event day strings.  A merge inserts only ids that are
nowhere in silver (an id can come back with another event day), never updates, and so replaying
a batch adds nothing.  There is one writer.

A compact index tells which days hold which ids: eight bytes of hash for each id and its day.
A merge looks its ids up there and opens only the days that the index names.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import partition_date
from ledgerline.operators.deliveries import ARRIVAL_ORDER, earliest_per_key
from ledgerline.schemas import PARTITION_COLUMNS, SILVER_SCHEMA
from ledgerline.sources.lake import Lake
from ledgerline.sources.versions import VersionedTable, VersionLog

SILVER_TABLE = "silver_transactions"
INDEX_TABLE = "silver_ids"
INDEX_SCHEMA = T.StructType([T.StructField("id_hash", T.LongType()), T.StructField("held_on", T.StringType())])
TARGET_FILE_BYTES = 128 << 20
#: Names the writes of a compaction in the log.
COMPACTION = "compaction"


class SilverStore:
    def __init__(self, lake: Lake):
        self.lake, self.spark = lake, lake.spark
        self.log = VersionLog(lake.spark, f"{lake.silver}_log")
        self.table = VersionedTable(self.log, SILVER_TABLE, lake.silver, SILVER_SCHEMA, PARTITION_COLUMNS)
        self.index = VersionedTable(self.log, INDEX_TABLE, f"{lake.silver}_ids", INDEX_SCHEMA, [])

    def read(self) -> DataFrame:
        return self.table.read()

    def read_days(self, start: str, end: str) -> DataFrame:
        """Silver rows whose event day lies in [start, end], by partition pruning."""
        day = partition_date(F.col("year"), F.col("month"), F.col("day"))
        wanted = [x for x in self.log.live(SILVER_TABLE) if start <= x[0] <= end]
        return self.table.scan(wanted).select(*SILVER_SCHEMA.names, day.alias("day_date"))

    def named_days(self, ids: DataFrame) -> list[str]:
        """Days that may hold one of the ``transactionId`` values; a wrong one needs two ids of equal hash."""
        wanted = ids.select(F.xxhash64("transactionId").alias("id_hash")).distinct()
        return [r.held_on for r in self.index.read().join(wanted, "id_hash", "left_semi").select("held_on").distinct().collect()]

    def known(self, ids: DataFrame) -> DataFrame:
        """Those of the ``transactionId`` values that silver holds, with their day, read from the days the index names."""
        days = set(self.named_days(ids))
        stored = self.table.scan([x for x in self.log.live(SILVER_TABLE) if x[0] in days])
        return stored.join(ids.select("transactionId").distinct(), "transactionId", "left_semi").select("transactionId", *PARTITION_COLUMNS)

    def merge(self, candidates: DataFrame, order: list[str] | None = None) -> int:
        """Insert the earliest row per new id of ``candidates``; return rows inserted."""
        batch = earliest_per_key(candidates, "transactionId", order or ARRIVAL_ORDER).persist(StorageLevel.MEMORY_AND_DISK)
        fresh = None
        try:
            fresh = batch.join(self.known(batch), "transactionId", "left_anti").select(*SILVER_SCHEMA.names)
            fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
            added = {r.part: r["count"] for r in fresh.groupBy(self.table.part().alias("part")).count().collect()}
            if added:
                entry = self.log.new_entry()
                self.table.write(fresh.hint("rebalance", *PARTITION_COLUMNS), entry)
                self.index.write(fresh.select(F.xxhash64("transactionId").alias("id_hash"), self.table.part().alias("held_on")), entry)
                self.log.commit(entry, {SILVER_TABLE: added, INDEX_TABLE: ["all"]})
            return sum(added.values())
        finally:
            batch.unpersist()
            if fresh is not None:
                fresh.unpersist()

    def files(self) -> DataFrame:
        """``part``, ``entry``, ``path`` and ``length`` of the files that readers of silver see."""
        rows = self.table.scan(self.log.live(SILVER_TABLE))
        return rows.select(self.table.part().alias("part"), "entry", F.col("file.file_path").alias("path"), F.col("file.file_size").alias("length")).distinct()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Rewrite days whose files could be fewer into files of about ``target_bytes``; return these days.

        Readers see a day's old or new files.  Rows don't change, and days that are packed already
        are left as they are, so compacting again rewrites nothing.
        """
        packed = [r.entry for r in self.log.read().where(F.col("source") == COMPACTION).select("entry").distinct().collect()]
        # A day that is one packed write stays, whatever its size is now.
        days = self.files().groupBy("part").agg(
            F.count("*").alias("files"),
            F.ceil(F.sum("length") / target_bytes).cast("int").alias("wanted"),
            F.bool_and(F.col("entry").isin(packed)).alias("done"),
        )
        loose = {r.part: r.wanted for r in days.where("not done and files > wanted").collect()}
        if loose:
            entry = self.log.new_entry()
            rows = self.table.scan([x for x in self.log.live(SILVER_TABLE) if x[0] in loose]).select(*SILVER_SCHEMA.names)
            # A day that needs several files is dealt over as many parts by id.
            shares = F.create_map(*(F.lit(x) for item in loose.items() for x in item))
            share = F.pmod(F.xxhash64("transactionId"), F.element_at(shares, self.table.part()))
            self.table.write(rows.repartition(*PARTITION_COLUMNS, share), entry)
            self.index.write(self.index.read().coalesce(sum(loose.values())), entry)
            self.log.commit(entry, {SILVER_TABLE: loose, INDEX_TABLE: ["all"]}, COMPACTION, replaces=True)
        return sorted(loose)

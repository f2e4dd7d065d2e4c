"""Bronze: append-only NDJSON under ``year=YYYY/month=MM/day=DD/``.

Lines are appended beside earlier files and never rewritten; bronze does not deduplicate.  It is
read through a fixed 16-column schema with string partition columns, so ``month=03`` stays
``"03"``; unknown keys are ignored, missing keys and mistyped values read as null.

Batch jobs and streams append through one log.  An append is visible once it is committed, and
one that is named by its source is committed once, however often it is tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import BRONZE_SCHEMA, PARTITION_COLUMNS
from ledgerline.sources.lake import Lake
from ledgerline.sources.versions import WRITTEN, VersionedTable, VersionLog

BRONZE_TABLE = "bronze_transactions"
FOLDERS = [*PARTITION_COLUMNS, "entry"]
#: Ends the names of folders that hold an append's later lines of a key.
LATER = "-later"
#: Length of an append's own name, which its rewritten versions begin with.
NAME = 21


class BronzeStore(VersionedTable):
    def __init__(self, lake: Lake):
        log = VersionLog(lake.spark, lake.bronze_log)
        super().__init__(log, BRONZE_TABLE, lake.bronze, BRONZE_SCHEMA, PARTITION_COLUMNS, "json")
        self.lake = lake

    def part(self) -> Column:
        """An append is seen in all its days or in none."""
        return F.lit("all")

    def part_of(self, folder: str) -> str:
        return "all"

    def append(self, lines: DataFrame, order: list[str], key: str, source: str | None = None) -> bool:
        """Append ``line`` values to their day folders; False if ``source`` was appended before."""
        if source is not None and self.log.holds(source):
            return False
        self.commit(self.write_lines(lines, order, key), source)
        return True

    def write_lines(self, lines: DataFrame, order: list[str], key: str) -> str:
        """The first half of an append: its files, which no reader sees yet.

        Bronze has no arrival column, so its files keep the order of arrival.  Tasks take
        consecutive ranges of ``order`` and number their files, which orders the lines of a day.
        Each ``key``'s first line goes to a folder that sorts before that of its later lines, so
        the first is known even if the others have another day.
        """
        entry = self.log.new_entry()
        first = lines.groupBy(key).agg(F.min(F.struct(*order)).alias("first")).select(key, "first.*", F.lit("").alias("place"))
        # Joined on the whole order, the lines of a busy key are spread over all tasks.
        lines = lines.join(first, [key, *order], "left")
        folder = F.concat(F.lit(entry), F.coalesce("place", F.lit(LATER))).alias("entry")
        lines = lines.select(F.col("line").alias("value"), *PARTITION_COLUMNS, folder, *order)
        lines = lines.repartitionByRange(*order).sortWithinPartitions(*FOLDERS, *order).drop(*order)
        WRITTEN.update({(self.root, entry), (self.root, entry + LATER)})
        lines.write.mode("append").partitionBy(*FOLDERS).text(self.root)
        return entry

    def commit(self, entry: str, source: str | None = None) -> None:
        """The second half: readers see all lines of the append from now on."""
        self.log.commit(entry, {self.name: [entry]}, source)

    def live(self) -> list[tuple[str, str]]:
        return [("all", entry + place) for _, entry in self.log.live(self.name) for place in ("", LATER)]

    def read_in_order(self, days: list[tuple[str, str, str]] | None = None, entries: list[str] | None = None) -> DataFrame:
        """Lines with ``line_order``, the order of their arrival.

        Only the named days (year, month and day as in the folder names) or appends are read.
        """
        lines = self.scan([x for x in self.live() if entries is None or x[1][:NAME] in {e[:NAME] for e in entries}])
        if days is not None:
            lines = lines.where(F.concat_ws("-", *PARTITION_COLUMNS).isin(["-".join(d) for d in days]))
        place = F.struct("entry", "file.file_name", "file.file_block_start", F.monotonically_increasing_id().alias("line"))
        return lines.select(*self.schema.names, place.alias("line_order"))

    def appended(self) -> DataFrame:
        """Lines with ``append_no``, counted from 1, and ``source`` of the append that brought them."""
        log = self.log.read().where((F.col("table") == self.name) & ~F.col("replaces")).select("entry", "source").distinct().orderBy("entry").collect()
        appends = self.spark.createDataFrame([(n, *r) for n, r in enumerate(log, 1)], "append_no int, entry string, source string")
        lines = self.scan(self.live()).withColumn("entry", F.substring("entry", 1, NAME))
        return lines.join(appends, "entry").select("append_no", "source", *self.schema.names)

    def _stored(self, live: list[tuple[str, str]]) -> DataFrame:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in ["value", *PARTITION_COLUMNS]])
        return VersionedTable(self.log, self.name, self.root, schema, [], "text").scan(live)

    def texts(self) -> DataFrame:
        """The lines as stored: ``value`` and the day's ``year``, ``month`` and ``day``."""
        return self._stored(self.live()).select("value", *PARTITION_COLUMNS)

    def remove(self, keys: DataFrame, of: Column) -> int:
        """Take out the lines whose ``of``, a column over their text ``value``, equals a value of ``keys(gone)``.

        Only appends that hold such lines are rewritten.  They keep their place and order.
        """
        live, keys = self.live(), keys.select("gone").distinct()
        match = F.col("of") == F.col("gone")
        hit = self._stored(live).withColumn("of", of).join(keys, match, "left_semi").groupBy(F.substring("entry", 1, NAME).alias("name")).count()
        hit = {r.name: r["count"] for r in hit.collect()}
        if hit:
            version = f"-v{self.log.read().count():09d}"
            lines = self._stored([x for x in live if x[1][:NAME] in hit]).withColumn("line", F.monotonically_increasing_id())
            kept = lines.withColumn("of", of).join(keys, match, "left_anti")
            later = F.when(F.col("entry").endswith(LATER), LATER).otherwise("")
            place = F.struct("entry", "file.file_name", "file.file_block_start", "line").alias("place")
            folder = F.concat(F.substring("entry", 1, NAME), F.lit(version), later).alias("entry")
            kept = kept.select("value", *PARTITION_COLUMNS, folder, place)
            kept = kept.repartitionByRange("place").sortWithinPartitions(*FOLDERS, "place").drop("place")
            WRITTEN.update((self.root, name + version + place) for name in hit for place in ("", LATER))
            kept.write.mode("append").partitionBy(*FOLDERS).text(self.root)
            self.log.append([(name + version, None, self.name, name, True) for name in hit])
        return sum(hit.values())

    def read_day(self, year: str, month: str, day: str) -> DataFrame:
        """Lines of one event day; only that day's folder is read."""
        return self.read().where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))

    def folder_summary(self) -> DataFrame:
        """Lines and number of files of each day folder."""
        lines = self.scan(self.live()).select(*PARTITION_COLUMNS, F.col("file.file_path").alias("file"))
        return lines.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("lines"), F.count_distinct("file").alias("files"))

    def catalog_days(self) -> DataFrame:
        """Days whose folders the catalog lists."""
        found = self.lake.spark.sql(f"SHOW PARTITIONS {self.lake.table(BRONZE_TABLE)}")
        return found.select(*(F.regexp_extract("partition", f"{c}=([^/]*)", 1).alias(c) for c in PARTITION_COLUMNS)).distinct()

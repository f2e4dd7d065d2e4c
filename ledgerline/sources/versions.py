"""Tables whose readers see each write as a whole or not at all.

A write goes to leaf folders ``entry=<name>`` of the partitions it touches and becomes visible
by one line group appended to a log.  It either adds to those partitions or replaces them.
Several tables can share a log and then change at the same moment.  A write that stops before
its log lines leaves files that no reader looks at.  Each log has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.lake import Lake

LOG_SCHEMA = "entry string, source string, table string, part string, replaces boolean"

#: Partitions up to this number are named in the scan's own filter, so that it opens their files
#: only; more are matched by a join.
NAMED_PARTITIONS = 20_000

#: What is kept of the file that a row comes from.
FILE = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("file_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("file_size", "file_block_start")]
)

#: Writes of this process, as (table root, entry): the only files that ``vacuum`` deletes.
WRITTEN: set[tuple[str, str]] = set()


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet rows under ``path``, or none if nothing was written there yet.

    Any other failure is raised: taken for an empty folder, it would repeat finished work.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionLog:
    """The committed writes of one or more tables, in the order of their entries' names."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        return read_if_written(self.spark, self.path, LOG_SCHEMA)

    def holds(self, source: str) -> bool:
        """Whether a write of this source was committed."""
        return not self.read().where(F.col("source") == source).isEmpty()

    def new_entry(self) -> str:
        """A name for the next write; names sort in the order of commits."""
        last = self.read().agg(F.max("entry")).first()[0]
        return f"{int(last[:12]) + 1 if last else 1:012d}-{uuid.uuid4().hex[:8]}"

    def commit(self, entry: str, parts: dict[str, Iterable[str]], source: str | None = None, replaces: bool = False) -> None:
        """Make ``entry`` visible in the named ``parts`` of each table, in one step."""
        rows = [(entry, source, table, part, replaces) for table, names in parts.items() for part in names]
        self.append(rows or [(entry, source, None, None, replaces)])

    def append(self, rows: list[tuple]) -> None:
        """Add log lines, which readers see all at once."""
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def live(self, table: str) -> list[tuple[str, str]]:
        """The (part, entry) pairs that readers of ``table`` see."""
        rows = self.read().where(F.col("table") == table)
        since = rows.where("replaces").groupBy("part").agg(F.max("entry").alias("since"))
        kept = rows.join(since, "part", "left").where("since is null or entry >= since")
        return [(r.part, r.entry) for r in kept.select("part", "entry").distinct().collect()]


class VersionedTable:
    """A table partitioned by ``parts`` (none: one part named ``all``) and then by entry."""

    def __init__(self, log: VersionLog, name: str, root: str, schema: T.StructType, parts: list[str], fmt: str = "parquet"):
        self.log, self.name, self.root, self.schema, self.parts, self.fmt = log, name, root, schema, parts, fmt
        self.spark = log.spark

    def part(self) -> Column:
        """The name of a row's partition."""
        return F.concat_ws("-", *(F.col(c).cast("string") for c in self.parts)) if self.parts else F.lit("all")

    def live(self) -> list[tuple[str, str]]:
        """The (part, entry) pairs that readers see."""
        return self.log.live(self.name)

    def part_names(self, rows: DataFrame) -> list[str]:
        return [r.part for r in rows.select(self.part().alias("part")).distinct().collect()]

    def write(self, rows: DataFrame, entry: str) -> None:
        """Write the rows where readers don't see them before ``entry`` is committed."""
        WRITTEN.add((self.root, entry))
        rows = rows.withColumn("entry", F.lit(entry))
        rows.write.mode("append").format(self.fmt).partitionBy(*self.parts, "entry").save(self.root)

    def scan(self, live: list[tuple[str, str]]) -> DataFrame:
        """The rows of the given (part, entry) pairs, with their ``entry`` and ``file``."""
        schema = T.StructType([*self.schema.fields, T.StructField("entry", T.StringType())])
        if not live:
            return self.spark.createDataFrame([], schema).withColumn("file", F.lit(None).cast(FILE))
        rows = self.spark.read.schema(schema).format(self.fmt).load(self.root)
        rows = rows.select("*", F.struct(*(F.col(f"_metadata.{c}").alias(c) for c in FILE.names)).alias("file"))
        if len(live) <= NAMED_PARTITIONS:
            return rows.where(F.concat(self.part(), F.lit("/"), "entry").isin([f"{p}/{e}" for p, e in live]))
        named = self.spark.createDataFrame(live, "live_part string, live_entry string")
        return rows.join(named, (self.part() == F.col("live_part")) & (F.col("entry") == F.col("live_entry")), "left_semi")

    def read(self) -> DataFrame:
        """The table as it is now; later commits don't change the result."""
        return self.scan(self.live()).select(*self.schema.names)

    def remove(self, keys: DataFrame, of: Column) -> int:
        """Take out the rows whose ``of`` equals a value of ``keys(gone)``; return their number.

        Only partitions that hold such rows are rewritten, and they change at once.  Rows where
        ``of`` is null stay.  Call ``vacuum`` to delete the files that still hold the rows.
        """
        live, keys = self.live(), keys.select("gone").distinct()
        rows = self.scan(live).withColumn("of", of)
        hit = rows.join(keys, F.col("of") == F.col("gone"), "left_semi").groupBy(self.part().alias("part")).count().collect()
        hit = {r.part: r["count"] for r in hit}
        if hit:
            entry = self.log.new_entry()
            rows = self.scan([x for x in live if x[0] in hit]).withColumn("of", of)
            kept = rows.join(keys, F.col("of") == F.col("gone"), "left_anti").select(*self.schema.names)
            self.write(kept.hint("rebalance", *self.parts), entry)
            self.log.commit(entry, {self.name: hit}, replaces=True)
        return sum(hit.values())

    def vacuum(self) -> int:
        """Delete folders that readers no longer see; return their number.

        Only writes of this process are deleted.  Those of earlier ones are left to the storage's
        lifecycle policy.  Results read before the last change can't be read any more.
        """
        jvm, live, deleted = self.spark._jvm, {entry_part[::-1] for entry_part in self.live()}, 0
        for root, entry in sorted(x for x in WRITTEN if x[0] == self.root):
            pattern = jvm.org.apache.hadoop.fs.Path("/".join([root, *("*" for _ in self.parts), f"entry={entry}"]))
            files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
            for status in files.globStatus(pattern) or []:
                folder = status.getPath()
                if (entry, self.part_of(folder.toString())) not in live:
                    deleted += files.delete(folder, True)
        return deleted

    def part_of(self, folder: str) -> str:
        """The name of the partition that a leaf folder belongs to."""
        return "-".join(x.split("=", 1)[1] for x in folder.split("/")[-1 - len(self.parts) : -1]) if self.parts else "all"

    def register(self, lake: Lake, days: list[str] | None = None) -> str:
        """Make the table, or some of its days, readable from SQL by its name in the lake's catalog.

        Creates the catalog table if it is absent, lists the folders that readers see now and drops
        those replaced since; repeating it is a no-op.
        """
        folders = [*self.parts, "entry"]
        name = lake.create_table(self.name, T.StructType([*self.schema.fields, T.StructField("entry", T.StringType())]), self.root, self.fmt, folders)
        rows = self.scan(self.live()).select(*folders).distinct()
        if days is not None:
            rows = rows.where(F.concat_ws("-", *self.parts).isin(days))
        found = {tuple(str(v) for v in r) for r in rows.collect()}
        listed = {tuple(x.split("=", 1)[1] for x in r[0].split("/")) for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        for action, changed in (("ADD IF NOT EXISTS", sorted(found - listed)), ("DROP IF EXISTS", sorted(listed - found) if days is None else [])):
            for at in range(0, len(changed), 1000):
                named = [", ".join(f"{c}='{v}'" for c, v in zip(folders, x)) for x in changed[at : at + 1000]]
                sep = ", " if action.startswith("DROP") else " "
                self.spark.sql(f"ALTER TABLE {name} {action} " + sep.join(f"PARTITION ({x})" for x in named))
        return name

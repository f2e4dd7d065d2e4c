"""Batch jobs from deliveries to bronze, silver, gold and dashboard cards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import partition_date
from ledgerline.operators import dashboard, gold
from ledgerline.operators.bronze import delivery_routes
from ledgerline.operators.deliveries import (
    ARRIVAL_ORDER,
    earliest_per_key,
    has_usable_id,
    silver_candidates,
    with_event_day,
)
from ledgerline.operators.ingest import transaction_json
from ledgerline.operators.notifications import changed_days, notification_keys
from ledgerline.operators.rules import RuleSet
from ledgerline.plans.config import hmac_key, rule_set
from ledgerline.schemas import BRONZE_FIELD_NAMES, PARTITION_COLUMNS, SILVER_SCHEMA
from ledgerline.sources import tables
from ledgerline.sources.bronze import BronzeStore
from ledgerline.sources.gold_store import GoldStore
from ledgerline.sources.lake import Lake
from ledgerline.sources.quarantine import QuarantineStore, quarantine_rows
from ledgerline.sources.silver import SilverStore

DEFAULT_CUTOFF = "2025-10-01T00:00:00Z"


@dataclass
class Pipeline:
    """One deployment: its lake, rule set and key, and its input folder."""

    spark: SparkSession
    folder: str
    lake: Lake
    rules: RuleSet
    key: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str, name: str) -> "Pipeline":
        return cls(spark, folder, Lake.create(spark, name), rule_set(spark, folder), hmac_key(spark))

    @property
    def silver(self) -> SilverStore:
        return SilverStore(self.lake)

    @property
    def bronze(self) -> BronzeStore:
        return BronzeStore(self.lake)

    @property
    def gold(self) -> GoldStore:
        return GoldStore(self.lake)

    @property
    def quarantine(self) -> QuarantineStore:
        return QuarantineStore(self.lake)

    def deliveries(self) -> DataFrame:
        return tables.deliveries(self.spark, self.folder)

    def candidates(self, deliveries: DataFrame | None = None) -> DataFrame:
        return silver_candidates(self.deliveries() if deliveries is None else deliveries, self.rules, self.key)

    def ingest_bronze(self, deliveries: DataFrame | None = None, source: str | None = None, keep_rejected: bool = False) -> None:
        """Gate, pseudonymize and date deliveries; append bronze lines and quarantine the rest.

        A batch that is named by its ``source`` is appended once, however often it is tried.
        Deliveries without a usable id are left out, or quarantined too with ``keep_rejected``.
        """
        deliveries = self.deliveries() if deliveries is None else deliveries
        rows = delivery_routes(deliveries, self.rules, self.key).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.bronze.append(rows.where(F.col("route") == "bronze"), ARRIVAL_ORDER, "transactionId", source)
            bad = quarantine_rows(rows.where(F.col("route") == "quarantine"), "stage", "delivery_id", "reason", "data", "received_at")
            if keep_rejected:
                lost = deliveries.where(~F.coalesce(has_usable_id(), F.lit(False)))
                reason = F.lit("transactionId absent, null or empty")
                bad = bad.unionByName(quarantine_rows(lost, F.lit("validate"), "delivery_id", reason, transaction_json(lost), "received_at"))
            self.quarantine.append(bad, source)
        finally:
            rows.unpersist()

    def merge(self, deliveries: DataFrame | None = None) -> int:
        return self.silver.merge(self.candidates(deliveries))

    def refresh_gold(self) -> None:
        self.gold.refresh_all(self.silver.read())

    def refresh_gold_days(self, deliveries: DataFrame) -> None:
        """Recompute gold for the event days present in an input batch."""
        days = self.candidates(deliveries).select(*PARTITION_COLUMNS).distinct()
        self.gold.refresh_days(self.silver.read(), days)


def _built(spark: SparkSession, folder: str, name: str) -> Pipeline:
    p = Pipeline.open(spark, folder, name)
    p.merge()
    p.refresh_gold()
    return p


def _silver_columns(df: DataFrame) -> DataFrame:
    return df.select(*[f.name for f in SILVER_SCHEMA.fields])


# Silver.


def silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze ingest, bronze partition registration, then the insert-only
    silver merge that reads bronze (earliest arrival per id)."""
    p = Pipeline.open(spark, folder, "silver_merge")
    p.ingest_bronze()
    p.bronze.register(p.lake)
    merge_from_bronze(p, p.bronze.read_in_order())
    return _silver_columns(p.silver.read())


def silver_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest arrival per transaction id within one batch of deliveries."""
    rows = with_event_day(tables.deliveries(spark, folder).where(has_usable_id())).where("valid")
    picked = earliest_per_key(
        rows.select("transactionId", "delivery_id", "received_at", "occurredAt", "amountCents", "status"),
        "transactionId",
        ARRIVAL_ORDER,
    )
    return picked.select("transactionId", "delivery_id", "received_at", "occurredAt", "amountCents", "status")


def silver_replay_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge arrival-day batches in order, then replay them all.

    Merging batches one after another inserts each id in the first batch
    that holds it, which is the batch of its earliest arrival; the job
    computes all batches' inserts in one pass and writes silver once, then
    replays every batch against the merged silver with one anti-join.
    """
    p = Pipeline.open(spark, folder, "silver_replay_merge")
    cands = p.candidates().withColumn(
        "batch_date", F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    )
    first = earliest_per_key(cands, "transactionId", ["batch_date", *ARRIVAL_ORDER])
    p.silver.merge(first.drop("batch_date"))
    batches = cands.select("batch_date").distinct()
    pass1 = batches.join(
        first.groupBy("batch_date").agg(F.count(F.lit(1)).alias("inserted")), "batch_date", "left"
    ).select("batch_date", F.lit(1).alias("pass"), F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"))
    silver_ids = p.silver.read().select("transactionId")
    replayed = cands.select("batch_date", "transactionId").distinct().join(silver_ids, "transactionId", "left_anti")
    pass2 = batches.join(
        replayed.groupBy("batch_date").agg(F.count(F.lit(1)).alias("inserted")), "batch_date", "left"
    ).select("batch_date", F.lit(2).alias("pass"), F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"))
    return pass1.unionByName(pass2).select("batch_date", F.col("pass").cast("int"), "inserted")


def silver_scan(spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31") -> DataFrame:
    """Silver rows of the event days in [start, end], read by partition."""
    p = Pipeline.open(spark, folder, "silver_scan")
    p.merge()
    rows = p.silver.read_days(start, end)
    return rows.select(
        "transactionId", "accountId", "occurredAt", "amountCents", "transactionType", "status", F.col("day_date").alias("day")
    )


# Gold.


def gold_daily_spend_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder, "gold_spend").gold.read(gold.SPEND)


def gold_daily_volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder, "gold_volume").gold.read(gold.VOLUME)


def gold_daily_net_flow_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder, "gold_net_flow").gold.read(gold.NET_FLOW)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full gold rebuild, published atomically; one summary row per table."""
    p = _built(spark, folder, "gold_refresh")
    silver_rows = p.silver.read().count()
    g = p.gold
    spend = g.read(gold.SPEND).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("txCount").alias("tx_count"), F.sum("totalCents").alias("net_cents")
    )
    volume = g.read(gold.VOLUME).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("txCount").alias("tx_count"), F.sum("totalCents").alias("net_cents")
    )
    net = g.read(gold.NET_FLOW).agg(
        F.count(F.lit(1)).alias("rows"), F.lit(silver_rows).alias("tx_count"), F.sum("netCents").alias("net_cents")
    )
    parts = [(gold.SPEND, spend), (gold.VOLUME, volume), (gold.NET_FLOW, net)]
    out = None
    for name, frame in parts:
        frame = frame.select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("bigint"),
            F.col("tx_count").cast("bigint"),
            F.col("net_cents").cast("bigint"),
        )
        out = frame if out is None else out.unionByName(frame)
    return out


def split_arrivals(deliveries: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Deliveries that arrived before an instant, and the rest."""
    early = F.col("received_at") < F.lit(cutoff).cast("timestamp")
    return deliveries.where(early), deliveries.where(~early)


def gold_refresh_days(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build to a cutoff, merge the later batch, refresh only its event days."""
    p = Pipeline.open(spark, folder, "gold_refresh_days")
    before, after = split_arrivals(p.deliveries(), cutoff)
    p.merge(before)
    p.refresh_gold()
    p.merge(after)
    p.refresh_gold_days(after)
    return p.gold.read(gold.NET_FLOW)


def late_data_correction(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Daily account gold before and after a batch carrying late events."""
    p = Pipeline.open(spark, folder, "late_data_correction")
    before, after = split_arrivals(p.deliveries(), cutoff)
    p.merge(before)
    p.refresh_gold()
    old = p.gold.read(gold.SPEND)  # stays as it is through later refreshes
    p.merge(after)
    p.refresh_gold()
    new = p.gold.read(gold.SPEND)
    cut_day = F.to_date(F.lit(cutoff[:10]))
    a = old.where(F.col("day") < cut_day).alias("a")
    b = new.where(F.col("day") < cut_day).alias("b")
    joined = a.join(b, F.col("a.accountId").eqNullSafe(F.col("b.accountId")) & (F.col("a.day") == F.col("b.day")), "full_outer")
    changed = (
        F.col("a.day").isNull()
        | F.col("b.day").isNull()
        | ~F.col("a.totalCents").eqNullSafe(F.col("b.totalCents"))
        | ~F.col("a.txCount").eqNullSafe(F.col("b.txCount"))
    )
    return joined.where(changed).select(
        F.when(F.col("a.day").isNotNull(), F.col("a.accountId")).otherwise(F.col("b.accountId")).alias("accountId"),
        F.coalesce(F.col("a.day"), F.col("b.day")).alias("day"),
        F.col("a.totalCents").alias("total_before"),
        F.col("a.txCount").alias("count_before"),
        F.col("b.totalCents").alias("total_after"),
        F.col("b.txCount").alias("count_after"),
    )


def crash_recovery_rerun(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """A batch merged into silver whose gold refresh never ran is run again
    in full: the second merge inserts nothing, and gold is repaired from the
    batch's event days."""
    p = Pipeline.open(spark, folder, "crash_recovery_rerun")
    before, after = split_arrivals(p.deliveries(), cutoff)
    p.merge(before)
    p.refresh_gold()
    p.merge(after)  # the job stops here, before the gold refresh
    inserted_again = p.merge(after)
    if inserted_again:
        raise RuntimeError(f"rerun inserted {inserted_again} rows into silver")
    p.refresh_gold_days(after)
    return p.gold.read(gold.SPEND)


def gold_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    p = _built(spark, folder, "gold_control_totals")
    g = p.gold
    return gold.control_totals(p.silver.read(), g.read(gold.SPEND), g.read(gold.VOLUME), g.read(gold.NET_FLOW))


# Dashboard cards.


def dashboard_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.daily_spend_card(_built(spark, folder, "card_spend").gold.read(gold.SPEND))


def dashboard_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.daily_volume_card(_built(spark, folder, "card_volume").gold.read(gold.VOLUME))


def dashboard_daily_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.daily_net_flow_card(_built(spark, folder, "card_net_flow").gold.read(gold.NET_FLOW))


def export_dashboard_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write each card as CSV with a header to its own results folder."""
    p = _built(spark, folder, "export_dashboard_csv")
    g = p.gold
    cards = {
        "spend": dashboard.daily_spend_card(g.read(gold.SPEND)),
        "volume": dashboard.daily_volume_card(g.read(gold.VOLUME)),
        "net_flow": dashboard.daily_net_flow_card(g.read(gold.NET_FLOW)),
    }
    out = None
    for card, frame in cards.items():
        path = p.lake.results(card)
        dashboard.write_csv(frame, path)
        written = spark.read.option("header", True).option("multiLine", True).csv(path)
        summary = written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(card).alias("card"), "rows", F.lit(",".join(written.columns)).alias("header")
        )
        out = summary if out is None else out.unionByName(summary)
    return out


# Bronze.


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline.open(spark, folder, "bronze_ingest")
    p.ingest_bronze()
    return p.bronze.read()


def bronze_write(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline.open(spark, folder, "bronze_write")
    p.ingest_bronze()
    return p.bronze.folder_summary().select(
        *PARTITION_COLUMNS, F.col("lines").cast("bigint"), F.col("files").cast("bigint")
    )


def register_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Register every bronze day folder in the catalog, twice; list the partitions."""
    p = Pipeline.open(spark, folder, "register_partition")
    p.ingest_bronze()
    p.bronze.register(p.lake)
    p.bronze.register(p.lake)
    return p.bronze.catalog_days()


def bronze_partition_filter(spark: SparkSession, folder: str, day: str = "2025-06-15") -> DataFrame:
    p = Pipeline.open(spark, folder, "bronze_partition_filter")
    p.ingest_bronze()
    y, m, d = day.split("-")
    return p.bronze.read_day(y, m, d)


def quarantine_write(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that failed the rules or have no usable event day."""
    p = Pipeline.open(spark, folder, "quarantine_write")
    p.ingest_bronze()
    q = p.quarantine.read()
    return (
        q.select(F.col("source_id").cast("bigint").alias("delivery_id"), "stage", "reason", "data")
        .dropDuplicates(["delivery_id"])
    )


def bronze_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline.open(spark, folder, "bronze_silver_reconciliation")
    p.ingest_bronze()
    p.merge()
    lines = p.bronze.read()
    day = partition_date(F.col("year"), F.col("month"), F.col("day"))
    b = lines.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("bronze_lines"), F.count_distinct("transactionId").alias("bronze_ids")
    )
    s = p.silver.read().groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("silver_rows"))
    return b.join(s, "day", "left").select(
        "day",
        F.col("bronze_lines").cast("bigint"),
        F.col("bronze_ids").cast("bigint"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
    )


def merge_from_bronze(p: Pipeline, lines: DataFrame) -> int:
    """Merge bronze lines into silver, earliest line per id in write order."""
    cands = lines.where(has_usable_id()).select(*BRONZE_FIELD_NAMES, *PARTITION_COLUMNS, "line_order")
    return p.silver.merge(cands, ["line_order"])


def notification_driven_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the bronze days storage notifications announce, in date order,
    then rebuild gold; undated keys go to quarantine."""
    p = Pipeline.open(spark, folder, "notification_driven_merge")
    p.ingest_bronze()
    keys = notification_keys(tables.notifications(spark, folder))
    p.quarantine.append(
        quarantine_rows(
            keys.where(~F.col("dated")), F.lit("notification"), "message_id", F.lit("object key names no date"), "key", "sent_at"
        )
    )
    days = changed_days(keys).select(*PARTITION_COLUMNS).distinct()
    # There are no more announced days than days in the calendar, so their names fit the plan.
    named = [tuple(r) for r in days.collect()]
    lines = p.bronze.read_in_order(named)
    # Days merge in ascending order: an id seen on an earlier day wins.
    order = F.struct(*[F.col(c) for c in PARTITION_COLUMNS], F.col("line_order"))
    lines = lines.withColumn("line_order", order)
    p.bronze.register(p.lake, ["-".join(d) for d in named])
    merge_from_bronze(p, lines)
    p.refresh_gold()
    day = partition_date(F.col("year"), F.col("month"), F.col("day"))
    return p.silver.read().groupBy(day.alias("day")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))

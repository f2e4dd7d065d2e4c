"""Operational reports and approximate statistics over the pipeline's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import event_day, partition_date, utc_date
from ledgerline.operators.alerts import consecutive_breaches, period_averages
from ledgerline.operators.deliveries import ARRIVAL_ORDER, earliest_per_key, has_usable_id
from ledgerline.operators.history import transaction_versions
from ledgerline.plans.medallion import Pipeline
from ledgerline.sources import tables
from ledgerline.sources.lake import Lake
from ledgerline.sources.raw_store import RawStore


def raw_store_build(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivery per transaction id, written as a new raw-store version."""
    lake = Lake.create(spark, "raw_store_build")
    store = RawStore(lake)
    store.upsert(tables.deliveries(spark, folder).where(has_usable_id()))
    return store.read()


def raw_silver_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose latest raw version differs from the silver version."""
    p = Pipeline.open(spark, folder, "raw_silver_divergence")
    p.merge()
    store = RawStore(p.lake)
    store.upsert(p.deliveries().where(has_usable_id()))
    s = p.silver.read().select(
        "transactionId",
        F.col("status").alias("silver_status"),
        F.col("amountCents").alias("silver_amount"),
        F.col("occurredAt").alias("silver_occurred_at"),
    )
    r = store.read().select(
        "transactionId",
        F.col("status").alias("raw_status"),
        F.col("amountCents").alias("raw_amount"),
        F.col("occurredAt").alias("raw_occurred_at"),
    )
    both = s.join(r, "transactionId")
    differs = (
        ~F.col("silver_status").eqNullSafe(F.col("raw_status"))
        | ~F.col("silver_amount").eqNullSafe(F.col("raw_amount"))
        | ~F.col("silver_occurred_at").eqNullSafe(F.col("raw_occurred_at"))
    )
    return both.where(differs).select(
        "transactionId", "silver_status", "raw_status", "silver_amount", "raw_amount", "silver_occurred_at", "raw_occurred_at"
    )


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: deliveries, distinct deliveries, transactions, and
    deliveries that are not the first delivery of their transaction."""
    d = tables.deliveries(spark, folder).where(has_usable_id()).withColumn("arrival_date", utc_date(F.col("received_at")))
    first = earliest_per_key(d.select("transactionId", *ARRIVAL_ORDER), "transactionId", ARRIVAL_ORDER).select(
        "transactionId", F.col("delivery_id").alias("first_delivery")
    )
    tagged = d.join(first, "transactionId")
    return tagged.groupBy("arrival_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_distinct("delivery_id").cast("bigint").alias("distinct_deliveries"),
        F.count_distinct("transactionId").cast("bigint").alias("transactions"),
        F.count_distinct(F.when(F.col("delivery_id") != F.col("first_delivery"), F.col("delivery_id"))).cast("bigint").alias("resent"),
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    d = tables.deliveries(spark, folder).where(has_usable_id()).dropDuplicates(["delivery_id"])
    parts = event_day(F.col("occurredAt"))
    rows = d.select(utc_date(F.col("received_at")).alias("arrival_date"), parts["valid"].alias("valid"), parts["day_date"].alias("event_day"))
    rows = rows.where("valid").withColumn("late_by", F.datediff("arrival_date", "event_day"))
    return rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.sum((F.col("late_by") > 0).cast("bigint")).cast("bigint").alias("late_events"),
        F.greatest(F.max("late_by"), F.lit(0)).cast("int").alias("max_days_late"),
    )


def _silver(spark: SparkSession, folder: str, name: str) -> DataFrame:
    p = Pipeline.open(spark, folder, name)
    p.merge()
    return p.silver.read()


def approx_active_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ distinct hashed accounts per event day (1% relative error)."""
    s = _silver(spark, folder, "approx_active_accounts")
    return s.groupBy(partition_date(F.col("year"), F.col("month"), F.col("day")).alias("day")).agg(
        F.approx_count_distinct("accountId", rsd=0.01).cast("bigint").alias("active_accounts")
    )


def approx_amount_percentiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Greenwald-Khanna quantile sketches per type; rank error at most n / 10,000."""
    s = _silver(spark, folder, "approx_percentiles").where(F.col("amountCents").isNotNull())
    q = F.percentile_approx("amountCents", [0.5, 0.9, 0.99], 10_000)
    agg = s.groupBy("transactionType").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return agg.select(
        "transactionType", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")
    )


def approx_top_counterparties(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent hashed counterparties.

    Counts are exact: a partial/final hash aggregate shuffles at most one row
    per counterparty and task, and the top-k keeps k rows per partition
    before one merge, so no sketch error is needed at any scale.
    """
    s = _silver(spark, folder, "approx_top_counterparties").where(F.col("counterpartyIban").isNotNull())
    counts = s.groupBy(F.col("counterpartyIban").alias("counterparty")).agg(F.count(F.lit(1)).cast("bigint").alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("counterparty")).limit(k)


def idle_alert(spark: SparkSession, folder: str) -> DataFrame:
    return consecutive_breaches(period_averages(tables.cpu_samples(spark, folder)))


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each delivered transaction with its period of validity."""
    return transaction_versions(tables.deliveries(spark, folder).where(has_usable_id()))


def settlement_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and money still unsettled at the end of each day, per currency, from the latest versions.

    Only days on which something occurred or settled have a row, so the running totals go over
    at most as many rows per currency as the calendar has days.
    """
    store = RawStore(Lake.create(spark, "settlement_backlog"))
    store.upsert(tables.deliveries(spark, folder).where(has_usable_id()))
    occurred, settled = (event_day(F.col(c))["day_date"] for c in ("occurredAt", "settledAt"))
    rows = store.read().select("currency", F.coalesce("amountCents", F.lit(0)).alias("cents"), occurred.alias("day"), settled.alias("settled"))
    rows = rows.where("day is not null").withColumn("settled", F.when(F.col("settled").isNotNull(), F.greatest("day", "settled")))
    events = F.array(F.struct("day", F.lit(1).alias("opened"), "cents"), F.struct(F.col("settled").alias("day"), F.lit(-1).alias("opened"), (-F.col("cents")).alias("cents")))
    days = rows.select("currency", F.explode(events).alias("e")).where("e.day is not null").groupBy("currency", "e.day").agg(
        F.count_if(F.col("e.opened") == 1).alias("occurred_count"),
        F.count_if(F.col("e.opened") == -1).alias("settled_count"),
        F.sum("e.cents").alias("cents"),
    )
    sofar = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    open_count = F.sum(F.col("occurred_count") - F.col("settled_count")).over(sofar)
    return days.select("currency", "day", "occurred_count", "settled_count", open_count.alias("open_count"), F.sum("cents").over(sofar).alias("open_cents"))

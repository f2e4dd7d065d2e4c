"""Daily gold aggregates over silver.

All three tables group by a key and the event day, the date of the first
ten characters of ``occurredAt`` (silver's partition strings).  Nothing is
filtered by status, currency or ``isInternal``: amounts in different
currencies are added as they are, and pending amounts count like settled
ones.  Sums ignore null amounts and are null only when every amount is null;
counts include rows with a null amount.  A null key forms its own group.

Silver is scanned once: a base aggregate at (account, type, day) rolls up
into all three tables, so each rollup shuffles partial sums, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import partition_date

SPEND = "gold_daily_spend_by_account"
VOLUME = "gold_daily_volume_by_type"
NET_FLOW = "gold_daily_net_flow_by_account"
GOLD_TABLES = (SPEND, VOLUME, NET_FLOW)


def daily_base(silver: DataFrame) -> DataFrame:
    """Partial sums per (accountId, transactionType, day)."""
    amount = F.col("amountCents")
    return (
        silver.select(
            "accountId",
            "transactionType",
            partition_date(F.col("year"), F.col("month"), F.col("day")).alias("day"),
            amount,
        )
        .groupBy("accountId", "transactionType", "day")
        .agg(
            F.sum(amount).alias("total"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(amount > 0, amount).otherwise(F.lit(0))).alias("credit"),
            F.sum(F.when(amount < 0, F.abs(amount)).otherwise(F.lit(0))).alias("debit"),
        )
    )


def spend_by_account(base: DataFrame) -> DataFrame:
    return base.groupBy("accountId", "day").agg(
        F.sum("total").cast("bigint").alias("totalCents"), F.sum("rows").cast("bigint").alias("txCount")
    )


def volume_by_type(base: DataFrame) -> DataFrame:
    return base.groupBy("transactionType", "day").agg(
        F.sum("rows").cast("bigint").alias("txCount"), F.sum("total").cast("bigint").alias("totalCents")
    )


def net_flow_by_account(base: DataFrame) -> DataFrame:
    return base.groupBy("accountId", "day").agg(
        F.sum("credit").cast("bigint").alias("creditCents"),
        F.sum("debit").cast("bigint").alias("debitCents"),
        F.sum("total").cast("bigint").alias("netCents"),
    )


def gold_frames(base: DataFrame) -> dict[str, DataFrame]:
    return {SPEND: spend_by_account(base), VOLUME: volume_by_type(base), NET_FLOW: net_flow_by_account(base)}


def control_totals(silver: DataFrame, spend: DataFrame, volume: DataFrame, net_flow: DataFrame) -> DataFrame:
    """Per silver day: row count and each gold table's day sums, side by side."""
    rows = silver.groupBy(partition_date(F.col("year"), F.col("month"), F.col("day")).alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count")
    )
    nf = net_flow.groupBy("day").agg(
        F.sum("creditCents").alias("credit_cents"),
        F.sum("debitCents").alias("debit_cents"),
        F.sum("netCents").alias("net_cents"),
    )
    sp = spend.groupBy("day").agg(F.sum("totalCents").alias("spend_cents"))
    vo = volume.groupBy("day").agg(F.sum("totalCents").alias("volume_cents"))
    return (
        rows.join(nf, "day", "left")
        .join(sp, "day", "left")
        .join(vo, "day", "left")
        .select(
            "day",
            F.col("tx_count").cast("bigint").alias("tx_count"),
            *[F.col(c).cast("bigint").alias(c) for c in ("credit_cents", "debit_cents", "net_cents", "spend_cents", "volume_cents")],
        )
    )

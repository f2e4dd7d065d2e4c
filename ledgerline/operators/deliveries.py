"""Operators over typed transaction deliveries: id gate, per-id selection,
and the rows a delivery contributes to silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import event_day
from ledgerline.operators.pseudonymize import pseudonymize_typed
from ledgerline.operators.rules import RuleSet
from ledgerline.schemas import BRONZE_FIELD_NAMES, PARTITION_COLUMNS, TRANSACTION_FIELD_NAMES

ARRIVAL_ORDER = ["received_at", "delivery_id"]


def has_usable_id(col: str = "transactionId") -> Column:
    """The id gate: a transaction id must be present and not empty."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def earliest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row that is smallest in ``order``.

    An aggregate rather than a window: partial aggregation keeps one row per
    key and task before the shuffle, so a hot key never piles up in one task.
    """
    cols = [c for c in df.columns if c != key]
    picked = F.min_by(F.struct(*cols), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(picked.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row that is largest in ``order``."""
    cols = [c for c in df.columns if c != key]
    picked = F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(picked.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def with_event_day(df: DataFrame, occurred_at: str = "occurredAt", prefix: str = "") -> DataFrame:
    parts = event_day(F.col(occurred_at))
    return df.select(
        "*",
        parts["valid"].alias(f"{prefix}valid"),
        parts["year"].alias(f"{prefix}year"),
        parts["month"].alias(f"{prefix}month"),
        parts["day"].alias(f"{prefix}day"),
        parts["day_date"].alias(f"{prefix}day_date"),
    )


def pseudonymized_deliveries(deliveries: DataFrame, rules: RuleSet, key: str, keep: list[str] | None = None) -> DataFrame:
    """Gate ids, pseudonymize, and derive the event day.

    Keeps ``delivery_id`` and ``received_at``; adds ``failed_field``,
    ``valid`` (the day is usable) and the ``year``/``month``/``day`` strings.
    """
    gated = deliveries.where(has_usable_id()).select("delivery_id", "received_at", *TRANSACTION_FIELD_NAMES, *(keep or []))
    masked = pseudonymize_typed(gated, rules, key)
    return with_event_day(masked)


def silver_candidates(deliveries: DataFrame, rules: RuleSet, key: str) -> DataFrame:
    """Rows eligible for silver: usable id, passing the rules, a real event day.

    Returns the 16 bronze fields, the partition strings and the arrival order
    columns ``received_at`` and ``delivery_id``.
    """
    rows = pseudonymized_deliveries(deliveries, rules, key)
    kept = [c for c in BRONZE_FIELD_NAMES if c in rows.columns]
    return rows.where(F.col("failed_field").isNull() & F.col("valid")).select(
        *kept, *PARTITION_COLUMNS, *ARRIVAL_ORDER
    )

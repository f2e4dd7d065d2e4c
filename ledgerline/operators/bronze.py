"""Bronze lines: one pseudonymized event per JSON line, routed by event day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import event_day
from ledgerline.functions.jsontext import json_string
from ledgerline.operators.deliveries import pseudonymized_deliveries
from ledgerline.operators.ingest import transaction_json
from ledgerline.operators.rules import RuleSet
from ledgerline.schemas import TRANSACTION_FIELD_NAMES


def typed_line(df: DataFrame, rules: RuleSet) -> Column:
    """JSON text of a pseudonymized typed row.

    Kept fields are written even when null; hashed fields that are null are
    left out, as a null hashed value loses its key.
    """
    present = [c for c in TRANSACTION_FIELD_NAMES if c in df.columns]
    hashed = [c for c in present if c in rules.hashed_fields]
    kept = [c for c in present if c not in hashed]
    kept_json = F.to_json(F.struct(*[F.col(c) for c in kept]), {"ignoreNullFields": "false"})
    if not hashed:
        return kept_json
    hashed_json = F.to_json(F.struct(*[F.col(c) for c in hashed]))
    return F.when(hashed_json == "{}", kept_json).otherwise(
        F.concat(F.regexp_replace(kept_json, r"\}$", ""), F.lit(","), F.substr(hashed_json, F.lit(2)))
    )


def delivery_routes(deliveries: DataFrame, rules: RuleSet, key: str) -> DataFrame:
    """Route each gated delivery to bronze or quarantine.

    Returns ``delivery_id``, ``received_at``, ``route`` (bronze or
    quarantine), ``stage`` and ``reason`` for quarantined rows, ``line`` for
    bronze rows, ``data`` (the original event) for quarantined rows, the
    partition strings, and the pseudonymized fields.
    """
    originals = deliveries.select(
        "delivery_id", "received_at", *TRANSACTION_FIELD_NAMES, transaction_json(deliveries).alias("_original")
    )
    rows = pseudonymized_deliveries(originals, rules, key, keep=["_original"])
    good = F.col("failed_field").isNull() & F.col("valid")
    stage = F.when(F.col("failed_field").isNotNull(), F.lit("transform")).when(~F.col("valid"), F.lit("partition"))
    reason = F.when(
        F.col("failed_field").isNotNull(), F.concat(F.lit("required field absent or null: "), F.col("failed_field"))
    ).when(~F.col("valid"), F.lit("occurredAt does not start with a valid yyyy-MM-dd date"))
    fields = [c for c in TRANSACTION_FIELD_NAMES if c in rows.columns]
    return rows.select(
        "delivery_id",
        "received_at",
        F.when(good, F.lit("bronze")).otherwise(F.lit("quarantine")).alias("route"),
        stage.alias("stage"),
        reason.alias("reason"),
        F.when(good, typed_line(rows.select(*fields), rules)).alias("line"),
        F.when(~good, F.col("_original")).alias("data"),
        "year",
        "month",
        "day",
        *fields,
    )


def record_routes(transformed: DataFrame) -> DataFrame:
    """Route transformed JSON records (see ``transport.transform``) by event day.

    An Ok record also goes to quarantine when its ``occurredAt`` is not text
    starting with a valid date.
    """
    occurred = json_string(F.try_element_at(F.col("msg"), F.lit("occurredAt")))
    parts = event_day(occurred)
    ok = F.col("result") == "Ok"
    good = ok & parts["valid"]
    reason = F.when(~ok, F.col("reason")).when(~parts["valid"], F.lit("occurredAt does not start with a valid yyyy-MM-dd date"))
    return transformed.select(
        "*",
        F.when(good, F.lit("bronze")).otherwise(F.lit("quarantine")).alias("route"),
        F.when(~ok, F.lit("transform")).when(~parts["valid"], F.lit("partition")).alias("stage"),
        reason.alias("route_reason"),
        F.when(good, F.col("record")).alias("line"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
    )

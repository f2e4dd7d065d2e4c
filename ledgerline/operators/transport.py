"""Transport records: base64 envelopes handed to the bronze delivery stream.

Each record is decoded and unwrapped in three steps (base64, envelope,
message); the first failing step is recorded.  The transform returns one
result per record with the same id: ``Ok`` with base64 of the
pseudonymized event plus a newline, or ``ProcessingFailed`` with the
original data.  Failures are isolated per record and never fail the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.jsontext import json_integer, json_string, strict_json_object
from ledgerline.operators.pseudonymize import failed_required_field, pseudonymize_object
from ledgerline.operators.rules import RuleSet
from ledgerline.schemas import TRANSACTION_FIELD_NAMES

# Standard base64 alphabet, padded to a multiple of four.
_BASE64 = r"^[A-Za-z0-9+/]*={0,2}$"


def decode_base64_text(data: Column) -> Column:
    """UTF-8 text of strictly padded standard base64, else null."""
    strict = data.rlike(_BASE64) & (F.length(data) % 4 == 0)
    raw = F.when(strict, F.try_to_binary(data, F.lit("base64")))
    return F.make_valid_utf8(raw.cast("string"))


def unwrap(records: DataFrame, data: str = "data") -> DataFrame:
    """Add ``stage_failed`` and ``msg`` (the Message object) to transport records."""
    text = decode_base64_text(F.col(data))
    out = records.withColumn("_text", text).withColumn("_env", strict_json_object(F.col("_text")))
    message = F.try_element_at(F.col("_env"), F.lit("Message"))
    out = out.withColumn("_message_text", json_string(message))
    out = out.withColumn("msg", strict_json_object(F.col("_message_text")))
    stage = (
        F.when(F.col("_text").isNull(), F.lit("base64"))
        .when(F.col("_env").isNull() | F.col("_message_text").isNull(), F.lit("envelope"))
        .when(F.col("msg").isNull(), F.lit("message"))
    )
    return out.withColumn("stage_failed", stage).withColumn(
        "msg", F.when(F.col("stage_failed").isNull(), F.col("msg"))
    )


def unwrapped_fields(unwrapped: DataFrame) -> DataFrame:
    """Identifying fields of each unwrapped record, null where it failed."""
    known = F.array(*[F.lit(c) for c in TRANSACTION_FIELD_NAMES])
    msg = F.col("msg")
    return unwrapped.select(
        "recordId",
        "stage_failed",
        json_string(F.try_element_at(F.col("_env"), F.lit("MessageId"))).alias("message_id"),
        json_string(F.try_element_at(msg, F.lit("transactionId"))).alias("transaction_id"),
        json_string(F.try_element_at(msg, F.lit("occurredAt"))).alias("occurred_at"),
        json_integer(F.try_element_at(msg, F.lit("amountCents"))).alias("amount_cents"),
        F.when(
            msg.isNotNull(), F.array_sort(F.filter(F.map_keys(msg), lambda k: ~F.array_contains(known, k)))
        ).alias("extra_keys"),
    ).withColumn("message_id", F.when(F.col("stage_failed").isNull(), F.col("message_id")))


def transform(records: DataFrame, rules: RuleSet, key: str) -> DataFrame:
    """Unwrap and pseudonymize; add ``result``, ``reason``, ``record`` (JSON text)."""
    unwrapped = unwrap(records)
    failed_field = failed_required_field(F.col("msg"), rules)
    ok = F.col("stage_failed").isNull() & failed_field.isNull()
    reason = F.when(F.col("stage_failed").isNotNull(), F.concat(F.lit("unreadable "), F.col("stage_failed"))).when(
        ~ok, F.concat(F.lit("required field absent or null: "), failed_field)
    )
    return unwrapped.withColumn("result", F.when(ok, F.lit("Ok")).otherwise(F.lit("ProcessingFailed"))).withColumn(
        "reason", reason
    ).withColumn("record", F.when(ok, F.to_json(pseudonymize_object(F.col("msg"), rules, key))))


def encode_line(record: Column) -> Column:
    """Base64 of the record plus a newline, on one line."""
    return F.replace(F.base64(F.encode(F.concat(record, F.lit("\n")), "UTF-8")), F.lit("\r\n"), F.lit(""))


def transport_results(transformed: DataFrame) -> DataFrame:
    return transformed.select(
        "recordId",
        "result",
        F.when(F.col("result") == "Ok", encode_line(F.col("record"))).otherwise(F.col("data")).alias("data"),
    )

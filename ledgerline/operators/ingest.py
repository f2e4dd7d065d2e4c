"""Ingest: request bodies, the id gate, and topic envelopes.

The ingest endpoint accepts a body that is exactly one JSON object whose
``transactionId`` is truthy in the JavaScript sense; nothing else is
checked.  Accepted events are published wrapped in a topic envelope whose
``Message`` is the event as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import iso_utc_millis
from ledgerline.functions.jsontext import is_truthy, json_string, strict_json_object
from ledgerline.schemas import TRANSACTION_FIELD_NAMES


def parse_bodies(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Add ``obj`` (the body as ``map<string,variant>``, or null) and ``parsed``."""
    obj = strict_json_object(F.col(body))
    return payloads.withColumn("obj", obj).withColumn("parsed", F.col("obj").isNotNull())


def id_value(obj: Column) -> Column:
    return F.try_element_at(obj, F.lit("transactionId"))


def with_validation(parsed: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` (null, invalid_json or missing_id)."""
    accepted = F.col("parsed") & is_truthy(id_value(F.col("obj")))
    reason = F.when(~F.col("parsed"), F.lit("invalid_json")).when(~accepted, F.lit("missing_id"))
    return parsed.withColumn("accepted", accepted).withColumn("reason", reason)


def landed_requests(parsed: DataFrame) -> DataFrame:
    """Request rows as landed: body unchanged, JSON validity and a string id."""
    return parsed.select(
        "request_id",
        "received_at",
        "body",
        "parsed",
        json_string(id_value(F.col("obj"))).alias("transaction_id"),
    )


def accepted_messages(validated: DataFrame) -> DataFrame:
    """Accepted requests with the id's text form and the event as JSON text."""
    return validated.where("accepted").select(
        "request_id",
        "received_at",
        id_value(F.col("obj")).cast("string").alias("transaction_id"),
        F.to_json(F.col("obj")).alias("message"),
    )


def envelope(message: Column, message_id: Column, topic_arn: str, timestamp: Column) -> Column:
    """JSON text of a topic envelope around ``message`` (JSON text)."""
    return F.to_json(
        F.struct(
            F.lit("Notification").alias("Type"),
            message_id.alias("MessageId"),
            F.lit(topic_arn).alias("TopicArn"),
            message.alias("Message"),
            iso_utc_millis(timestamp).alias("Timestamp"),
        )
    )


def opened_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``event``, the JSON text that each ``envelope`` carries, and its ``transaction_id`` in text form.

    Both are null where the envelope can't be opened or its event has no id.
    """
    message = F.from_json("envelope", "Message string")["Message"]
    transaction_id = id_value(F.try_variant_get(F.try_parse_json("event"), "$", "map<string,variant>")).cast("string")
    return envelopes.withColumn("event", message).withColumn("transaction_id", transaction_id)


def message_id_for(*parts: Column) -> Column:
    """A stable UUID-shaped message id derived from identifying columns."""
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def transaction_json(df: DataFrame) -> Column:
    """The 19 transaction fields as JSON text, nulls present as null."""
    return F.to_json(F.struct(*[F.col(c) for c in TRANSACTION_FIELD_NAMES]), {"ignoreNullFields": "false"})


def wrap_deliveries(deliveries: DataFrame, topic_arn: str) -> DataFrame:
    """One envelope per distinct delivery with a usable transaction id."""
    usable = deliveries.where(F.col("transactionId").isNotNull() & (F.col("transactionId") != ""))
    once = usable.dropDuplicates(["delivery_id"])
    return once.select(
        "delivery_id",
        envelope(
            transaction_json(once),
            message_id_for(F.lit(topic_arn), F.col("delivery_id")),
            topic_arn,
            F.col("received_at"),
        ).alias("envelope"),
    )

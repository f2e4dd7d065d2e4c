"""Schemas and field lists of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 transaction fields, in event order, with their Spark types.
TRANSACTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("transactionId", T.StringType()),
    ("accountId", T.StringType()),
    ("customerId", T.StringType()),
    ("occurredAt", T.StringType()),
    ("settledAt", T.StringType()),
    ("amountCents", T.LongType()),
    ("currency", T.StringType()),
    ("balanceAfterCents", T.LongType()),
    ("balanceCurrency", T.StringType()),
    ("description", T.StringType()),
    ("transactionType", T.StringType()),
    ("status", T.StringType()),
    ("accountBic", T.StringType()),
    ("counterpartyName", T.StringType()),
    ("counterpartyIban", T.StringType()),
    ("counterpartyBic", T.StringType()),
    ("bankReference", T.StringType()),
    ("eventId", T.StringType()),
    ("isInternal", T.BooleanType()),
]
TRANSACTION_FIELD_NAMES: list[str] = [name for name, _ in TRANSACTION_FIELDS]

# Fields the deployed rules remove before bronze.
DROPPED_FIELDS: list[str] = ["description", "counterpartyName", "bankReference"]

# The 16 fields bronze and silver carry, in event order.
BRONZE_FIELD_NAMES: list[str] = [n for n in TRANSACTION_FIELD_NAMES if n not in DROPPED_FIELDS]

PARTITION_COLUMNS: list[str] = ["year", "month", "day"]


def struct_of(names: list[str], extra: list[tuple[str, T.DataType]] | None = None) -> T.StructType:
    types = dict(TRANSACTION_FIELDS)
    fields = [T.StructField(n, types[n], True) for n in names]
    for name, dtype in extra or []:
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


TRANSACTION_SCHEMA = struct_of(TRANSACTION_FIELD_NAMES)

# Bronze lines read through the fixed 16-column schema plus string partitions.
BRONZE_SCHEMA = struct_of(
    BRONZE_FIELD_NAMES, [(c, T.StringType()) for c in PARTITION_COLUMNS]
)

# Silver: the same 19 columns as bronze, stored as Parquet partitioned by day.
SILVER_SCHEMA = BRONZE_SCHEMA

DELIVERY_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType(), True), T.StructField("received_at", T.TimestampType(), True)]
    + list(TRANSACTION_SCHEMA.fields)
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

TRANSPORT_SCHEMA = T.StructType(
    [
        T.StructField("recordId", T.StringType(), True),
        T.StructField("approximateArrivalTimestamp", T.LongType(), True),
        T.StructField("data", T.StringType(), True),
    ]
)

NOTIFICATION_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

CPU_SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.StringType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("cpu_percent", T.DoubleType(), True),
    ]
)

FIELD_RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_set", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("selector", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
    ]
)

# Topic envelope around a transaction; Message holds the event as JSON text.
ENVELOPE_FIELDS: list[str] = ["Type", "MessageId", "TopicArn", "Message", "Timestamp"]

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType(), True),
        T.StructField("source_id", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("data", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

GOLD_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("accountId", T.StringType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("totalCents", T.LongType(), True),
        T.StructField("txCount", T.LongType(), True),
    ]
)
GOLD_VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("transactionType", T.StringType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("txCount", T.LongType(), True),
        T.StructField("totalCents", T.LongType(), True),
    ]
)
GOLD_NET_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("accountId", T.StringType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("creditCents", T.LongType(), True),
        T.StructField("debitCents", T.LongType(), True),
        T.StructField("netCents", T.LongType(), True),
    ]
)

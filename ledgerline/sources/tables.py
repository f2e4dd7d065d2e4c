"""Readers for the pipeline's input tables, each with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas

_SCHEMAS = {
    "bank_events": schemas.DELIVERY_SCHEMA,
    "event_payloads": schemas.PAYLOAD_SCHEMA,
    "transport_records": schemas.TRANSPORT_SCHEMA,
    "file_notifications": schemas.NOTIFICATION_SCHEMA,
    "cpu_samples": schemas.CPU_SAMPLE_SCHEMA,
    "field_rules": schemas.FIELD_RULE_SCHEMA,
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` through its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "bank_events")


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "event_payloads")


def transport_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "transport_records")


def notifications(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "file_notifications")


def cpu_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "cpu_samples")


def field_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "field_rules")

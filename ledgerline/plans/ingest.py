"""Batch jobs over request bodies, transport records and storage notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date
from ledgerline.functions.jsontext import is_json_null, json_integer, json_string, json_type_name
from ledgerline.operators import ingest, transport
from ledgerline.operators.bronze import record_routes
from ledgerline.operators.notifications import changed_days, notification_keys
from ledgerline.operators.pseudonymize import failed_required_field, pseudonymize_object, pseudonymize_typed
from ledgerline.operators.rules import load_rule_set, rule_set_validity
from ledgerline.plans.config import hmac_key, rule_set, topic_arn
from ledgerline.schemas import BRONZE_FIELD_NAMES, PARTITION_COLUMNS, TRANSACTION_FIELD_NAMES
from ledgerline.sources import tables
from ledgerline.sources.bronze import BronzeStore
from ledgerline.sources.lake import Lake
from ledgerline.sources.quarantine import QuarantineStore, quarantine_rows

DEFAULT_RETENTION_NOW = "2025-07-01T00:00:00Z"


def _parsed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_bodies(tables.payloads(spark, folder))


def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landed request bodies as a typed table, the body kept as text."""
    return ingest.landed_requests(_parsed_payloads(spark, folder))


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted or rejected, by JSON validity and a truthy transactionId."""
    return ingest.with_validation(_parsed_payloads(spark, folder)).select("request_id", "accepted", "reason")


def ingest_webhook_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Accept request bodies, quarantine rejects, publish envelopes to the topic folder."""
    return publish_envelopes(Lake.create(spark, "ingest_webhook_batch"), folder)


def publish_envelopes(lake: Lake, folder: str) -> DataFrame:
    """Publish the accepted requests of ``folder`` as envelopes; return their events."""
    spark = lake.spark
    validated = ingest.with_validation(_parsed_payloads(spark, folder))
    QuarantineStore(lake).append(
        quarantine_rows(validated.where(~F.col("accepted")), F.lit("validate"), "request_id", "reason", "body", "received_at")
    )
    accepted = ingest.accepted_messages(validated)
    arn = topic_arn(spark)
    topic = lake.landing("topic")
    accepted.select(
        "request_id",
        "received_at",
        ingest.envelope(
            F.col("message"), ingest.message_id_for(F.lit(arn), F.col("request_id")), arn, F.col("received_at")
        ).alias("envelope"),
    ).write.mode("append").parquet(topic)
    return accepted


def envelope_wrap(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.wrap_deliveries(tables.deliveries(spark, folder), topic_arn(spark))


def envelope_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    return transport.unwrapped_fields(transport.unwrap(tables.transport_records(spark, folder)))


def _transformed(spark: SparkSession, folder: str) -> DataFrame:
    return transport.transform(tables.transport_records(spark, folder), rule_set(spark, folder), hmac_key(spark))


def transport_transform(spark: SparkSession, folder: str) -> DataFrame:
    return transport.transport_results(_transformed(spark, folder))


def deliver_transport(lake: Lake, records: DataFrame, rules, key, source: str | None = None) -> None:
    """Transform transport records and deliver them: Ok lines to bronze by
    event day, everything else to quarantine with the original data.  Records
    of a named ``source`` are delivered once, however often it is tried."""
    routed = record_routes(transport.transform(records, rules, key))
    routed = routed.withColumn("transaction_id", ingest.id_value(F.col("msg")).cast("string")).persist()
    try:
        BronzeStore(lake).append(routed.where(F.col("route") == "bronze"), ["approximateArrivalTimestamp", "recordId"], "transaction_id", source)
        arrived = F.timestamp_millis(F.col("approximateArrivalTimestamp"))
        bad = quarantine_rows(routed.where(F.col("route") == "quarantine"), "stage", "recordId", "route_reason", "data", arrived)
        QuarantineStore(lake).append(bad, source)
    finally:
        routed.unpersist()


def bronze_day_summary(lake: Lake) -> DataFrame:
    """Per bronze day folder: lines, and the sum of integer amountCents."""
    lines = BronzeStore(lake).texts()
    amount = json_integer(F.try_element_at(F.try_variant_get(F.try_parse_json("value"), "$", "map<string,variant>"), F.lit("amountCents")))
    return lines.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum(amount).cast("bigint").alias("amount_cents")
    )


def bronze_from_transport(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake.create(spark, "bronze_from_transport")
    deliver_transport(lake, tables.transport_records(spark, folder), rule_set(spark, folder), hmac_key(spark))
    return bronze_day_summary(lake)


def accepted_json_bronze(lake: Lake, validated: DataFrame, rules, key, source: str | None = None) -> None:
    """Pseudonymize accepted bodies as open JSON and write them to bronze by
    the day of their occurredAt; quarantine rejects and undatable bodies.
    Bodies of a named ``source`` are written once, however often it is tried."""
    from ledgerline.functions.dates import event_day

    accepted = validated.where("accepted")
    failed = failed_required_field(F.col("obj"), rules)
    occurred = json_string(F.try_element_at(F.col("obj"), F.lit("occurredAt")))
    parts = event_day(occurred)
    rows = accepted.select(
        "request_id",
        "received_at",
        "body",
        ingest.id_value(F.col("obj")).cast("string").alias("transaction_id"),
        failed.alias("failed_field"),
        parts["valid"].alias("valid"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        F.to_json(pseudonymize_object(F.col("obj"), rules, key)).alias("line"),
    )
    good = F.col("failed_field").isNull() & F.col("valid")
    BronzeStore(lake).append(rows.where(good), ["received_at", "request_id"], "transaction_id", source)
    rejected = quarantine_rows(validated.where(~F.col("accepted")), F.lit("validate"), "request_id", "reason", "body", "received_at")
    reason = F.when(F.col("failed_field").isNotNull(), F.concat(F.lit("required field absent or null: "), F.col("failed_field"))).otherwise(
        F.lit("occurredAt does not start with a valid yyyy-MM-dd date")
    )
    stage = F.when(F.col("failed_field").isNotNull(), F.lit("transform")).otherwise(F.lit("partition"))
    failed = quarantine_rows(rows.where(~good), stage, "request_id", reason, "body", "received_at")
    QuarantineStore(lake).append(rejected.unionByName(failed), source)


def bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze written from request bodies, read through the fixed schema."""
    lake = Lake.create(spark, "bronze_scan")
    validated = ingest.with_validation(_parsed_payloads(spark, folder))
    accepted_json_bronze(lake, validated, rule_set(spark, folder), hmac_key(spark))
    return BronzeStore(lake).read()


# Field rules.


def pseudonymize_typed_events(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.deliveries(spark, folder).select("delivery_id", *TRANSACTION_FIELD_NAMES)
    return pseudonymize_typed(rows, rule_set(spark, folder), hmac_key(spark))


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed_payloads(spark, folder).where("parsed")


def pseudonymize_json(spark: SparkSession, folder: str) -> DataFrame:
    rules = rule_set(spark, folder)
    key = hmac_key(spark)
    objs = _objects(spark, folder)
    ok = failed_required_field(F.col("obj"), rules).isNull()
    return objs.select(
        "request_id", ok.alias("ok"), F.when(ok, F.to_json(pseudonymize_object(F.col("obj"), rules, key))).alias("record")
    )


def rule_hash(spark: SparkSession, folder: str) -> DataFrame:
    rules = rule_set(spark, folder, "hash_only")
    rows = tables.deliveries(spark, folder).select("delivery_id", *TRANSACTION_FIELD_NAMES)
    out = pseudonymize_typed(rows, rules, hmac_key(spark))
    return out.select("delivery_id", *[c for c in TRANSACTION_FIELD_NAMES if c in rules.hashed_fields])


def rule_drop(spark: SparkSession, folder: str) -> DataFrame:
    rules = rule_set(spark, folder)
    dropped = F.array(*[F.lit(f) for f in rules.dropped_fields])
    return _objects(spark, folder).select(
        "request_id", F.array_sort(F.filter(F.map_keys("obj"), lambda k: ~F.array_contains(dropped, k))).alias("remaining_keys")
    )


def rule_keep(spark: SparkSession, folder: str) -> DataFrame:
    rules = rule_set(spark, folder)
    removed = F.array(*[F.lit(f) for f in rules.hashed_fields + rules.dropped_fields])
    occurred = F.try_element_at(F.col("obj"), F.lit("occurredAt"))
    objs = _objects(spark, folder).where(occurred.isNotNull() & ~is_json_null(occurred))
    return objs.select(
        "request_id", F.to_json(F.map_filter("obj", lambda k, v: ~F.array_contains(removed, k))).alias("kept")
    )


def rule_partition_key(spark: SparkSession, folder: str) -> DataFrame:
    rules = rule_set(spark, folder, "strict")
    return _objects(spark, folder).select("request_id", failed_required_field(F.col("obj"), rules).alias("failed_field"))


def parse_field_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rule_set_validity(tables.field_rules(spark, folder))


def rule_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rule of each valid rule set finds its field in real bodies.

    Bodies are reduced to their top-level key states first (one row per body
    and key), then joined to the rules on the field name, so the work is one
    aggregate per key, not one pass per rule.
    """
    rules_df = tables.field_rules(spark, folder).select("rule_set", "position", "selector", "action").distinct()
    valid = rule_set_validity(tables.field_rules(spark, folder)).where("valid").select("rule_set")
    rules_df = rules_df.join(valid, "rule_set", "left_semi").withColumn("field", F.expr("substring(selector, 3)"))
    objs = _objects(spark, folder)
    total = objs.count()
    states = objs.select(F.explode(F.map_entries("obj")).alias("e")).select(
        F.col("e.key").alias("field"), is_json_null(F.col("e.value")).alias("is_null")
    )
    per_field = states.groupBy("field").agg(
        F.sum((~F.col("is_null")).cast("bigint")).alias("present"), F.sum(F.col("is_null").cast("bigint")).alias("nulls")
    )
    joined = rules_df.join(per_field, "field", "left")
    return joined.select(
        "rule_set",
        F.col("position").cast("int"),
        "selector",
        "action",
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        (F.lit(total) - F.coalesce("present", F.lit(0)) - F.coalesce("nulls", F.lit(0))).cast("bigint").alias("absent"),
    )


def unknown_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    known = F.array(*[F.lit(c) for c in TRANSACTION_FIELD_NAMES])
    entries = _objects(spark, folder).select("received_at", F.explode(F.map_entries("obj")).alias("e"))
    extra = entries.where(~F.array_contains(known, F.col("e.key")))
    return extra.groupBy(F.col("e.key").alias("field_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("bodies"),
        F.array_sort(F.collect_set(json_type_name(F.col("e.value")))).alias("json_types"),
        F.min("received_at").alias("first_seen"),
    )


def derive_partitions(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.operators.deliveries import has_usable_id, with_event_day

    rows = tables.deliveries(spark, folder).where(has_usable_id()).select("delivery_id", "occurredAt").dropDuplicates(["delivery_id"])
    return with_event_day(rows).select("delivery_id", "year", "month", "day", "day_date", "valid")


# Notifications and dead letters.


def changed_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return changed_days(notification_keys(tables.notifications(spark, folder)))


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects of every stage, one row per failure, with arrival instants."""
    validated = ingest.with_validation(_parsed_payloads(spark, folder))
    v = quarantine_rows(validated.where(~F.col("accepted")), F.lit("validate"), "request_id", "reason", "body", "received_at")
    t = _transformed(spark, folder).where(F.col("result") == "ProcessingFailed")
    t = quarantine_rows(t, F.lit("transform"), "recordId", "reason", "data", F.timestamp_millis(F.col("approximateArrivalTimestamp")))
    keys = notification_keys(tables.notifications(spark, folder)).where(~F.col("dated"))
    n = quarantine_rows(keys, F.lit("notification"), "message_id", F.lit("object key names no date"), "key", "sent_at")
    return v.unionByName(t).unionByName(n)


def dead_letter_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route every stage's rejects into one quarantine table and read it back."""
    lake = Lake.create(spark, "dead_letter_routing")
    store = QuarantineStore(lake)
    store.append(dead_letters(spark, folder))
    return store.read().select("stage", "source_id", "reason", "data")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake.create(spark, "quarantine_summary")
    store = QuarantineStore(lake)
    store.append(dead_letters(spark, folder))
    return store.read().groupBy("stage", utc_date(F.col("arrived_at")).alias("arrival_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    )


def quarantine_retention(spark: SparkSession, folder: str, now: str = DEFAULT_RETENTION_NOW) -> DataFrame:
    lake = Lake.create(spark, "quarantine_retention")
    store = QuarantineStore(lake)
    store.append(dead_letters(spark, folder))
    store.expire(now)
    # The store as it is at ``now``, without what arrives later.
    return store.read().where(F.col("arrived_at") < F.lit(now).cast("timestamp")).select("stage", "source_id", "data", "arrived_at")

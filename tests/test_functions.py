"""Column functions and operators on small rows built here."""

import hmac as py_hmac
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import event_day, iso_utc_millis, utc_date
from ledgerline.functions.hmac import hmac_sha256_hex
from ledgerline.functions.jsontext import is_truthy, strict_json_object
from ledgerline.operators.pseudonymize import failed_required_field, pseudonymize_object, pseudonymize_typed
from ledgerline.operators.rules import RuleError, parse_rules_json
from ledgerline.operators.transport import decode_base64_text

DEPLOYED = parse_rules_json(
    json.dumps(
        {
            "$.occurredAt": "partition-key",
            "$.accountId": "hash",
            "$.customerId": "hash",
            "$.counterpartyIban": "hash",
            "$.description": "drop",
            "$.counterpartyName": "drop",
            "$.bankReference": "drop",
        }
    ),
    "deployed",
)

VECTORS = [
    ("Jefe", "what do ya want for nothing?", "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"),
    ("test-key", "acc_0001", "abfd80fadce3283af50c26aea4c07e167bee4ff057926efa7861c2fae1fb5360"),
    ("test-key", "cus_0001", "46459be6f0efad9c6744e58e95dd3c80edba707c78e3c65b3be0c6b6e2547226"),
    ("test-key", "", "2711cc23e9ab1b8a9bc0fe991238da92671624a9ebdaf1c1abec06e7e9a14f9b"),
    ("test-key", "Zoë€", "a0cc0a4d4155b0deeb5acf55c8632cbe5cf401cc5528b29787038319c81b031c"),
    ("k" * 100, "long key", py_hmac.new(b"k" * 100, b"long key", hashlib.sha256).hexdigest()),
]


@pytest.mark.parametrize("key,msg,digest", VECTORS)
def test_hmac_vectors(spark, key, msg, digest):
    df = spark.createDataFrame([(msg,)], "m string")
    assert df.select(hmac_sha256_hex(F.col("m"), key).alias("h")).first().h == digest


def test_hmac_null_stays_null_and_key_required(spark):
    df = spark.createDataFrame([(None,)], "m string")
    assert df.select(hmac_sha256_hex(F.col("m"), "k").alias("h")).first().h is None
    with pytest.raises(ValueError):
        hmac_sha256_hex(F.col("m"), "")


STRICT = [
    ('{"a":1}', True),
    (' {"a": {"b": [1, 2]}, "n": null} ', True),
    ("{}", True),
    ('{"a":1} x', False),
    ('{"a":1}]', False),
    ('{"a":1}}', False),
    ('{"a":1}, {"b":2}', False),
    ('{"a":1} {"b":2}', False),
    ("{'a':1}", False),
    ('﻿{"a":1}', False),
    ('{"a":1,"a":2}', False),
    ('{"a":', False),
    ("", False),
    ("[1]", False),
    ("3", False),
    ('"text"', False),
    (None, False),
]


def test_strict_json_object(spark):
    df = spark.createDataFrame(STRICT, "body string, want boolean")
    got = df.select("want", strict_json_object(F.col("body")).isNotNull().alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


TRUTHY = [
    ('{"t":"x"}', True),
    ('{"t":true}', True),
    ('{"t":7}', True),
    ('{"t":-0.5}', True),
    ('{"t":{}}', True),
    ('{"t":[]}', True),
    ('{"t":""}', False),
    ('{"t":0}', False),
    ('{"t":0.0}', False),
    ('{"t":false}', False),
    ('{"t":null}', False),
    ("{}", False),
]


def test_truthiness(spark):
    df = spark.createDataFrame(TRUTHY, "body string, want boolean")
    value = F.try_element_at(strict_json_object(F.col("body")), F.lit("t"))
    got = df.select("want", is_truthy(value).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_event_day(spark):
    rows = [
        ("2025-03-15T23:30:00-05:00", True, "03", "15"),
        ("2024-02-29T00:00:00Z", True, "02", "29"),
        ("2025-02-30T00:00:00Z", False, None, None),
        ("2025-13-01T00:00:00Z", False, None, None),
        ("2025-3-15T00:00:00Z", False, None, None),
        ("", False, None, None),
        (None, False, None, None),
        ("15/03/2025", False, None, None),
    ]
    df = spark.createDataFrame(rows, "o string, valid boolean, month string, day string")
    parts = event_day(F.col("o"))
    got = df.select(parts["valid"].alias("v"), parts["month"].alias("m"), parts["day"].alias("d")).collect()
    assert [(r.v, r.m, r.d) for r in got] == [(r[1], r[2], r[3]) for r in rows]


def test_utc_formatting_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2025-01-01 23:59:59.123' AS ts")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1735775999123,)], "ms long").select(F.timestamp_millis("ms").alias("ts"))
        row = df.select(iso_utc_millis(F.col("ts")).alias("iso"), utc_date(F.col("ts")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.iso == "2025-01-01T23:59:59.123Z"
    assert str(row.d) == "2025-01-01"


def test_base64_is_strict(spark):
    rows = [("eyJhIjoxfQ==", '{"a":1}'), ("eyJhIjoxfQ", None), ("eyJh*=", None), ("%%%%", None), ("eyJhIjox\nfQ==", None)]
    df = spark.createDataFrame(rows, "d string, want string")
    got = df.select("want", decode_base64_text(F.col("d")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_rule_errors_raise_before_reading():
    with pytest.raises(RuleError):
        parse_rules_json('{"$.a": "mask"}')
    with pytest.raises(RuleError):
        parse_rules_json('{"$.a.b": "drop"}')
    with pytest.raises(RuleError):
        parse_rules_json("{not json")


def test_pseudonymize_object_null_against_absent(spark):
    # Made-up events for the test.
    bodies = [
        '{"transactionId":"t1","accountId":"acc_0001","customerId":null,"occurredAt":"2024-03-15T10:30:00Z",'
        '"settledAt":null,"description":"x","extra":{"k":[1,2]}}',
        '{"transactionId":"t2","accountId":42,"occurredAt":null}',
        '{"transactionId":"t3","accountId":true}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("obj", strict_json_object(F.col("body")))
    out = df.select(
        F.to_json(pseudonymize_object(F.col("obj"), DEPLOYED, "test-key")).alias("rec"),
        failed_required_field(F.col("obj"), DEPLOYED).alias("failed"),
    ).collect()
    first = json.loads(out[0].rec)
    assert first["accountId"] == VECTORS[1][2]
    assert "customerId" not in first and "description" not in first
    assert first["settledAt"] is None and first["extra"] == {"k": [1, 2]}
    assert out[0].failed is None
    assert json.loads(out[1].rec)["accountId"] == py_hmac.new(b"test-key", b"42", hashlib.sha256).hexdigest()
    assert out[1].failed == "occurredAt" and out[2].failed == "occurredAt"
    assert json.loads(out[2].rec)["accountId"] == py_hmac.new(b"test-key", b"true", hashlib.sha256).hexdigest()


def test_pseudonymize_typed(spark):
    df = spark.createDataFrame(
        [("acc_0001", None, "2024-03-15T10:30:00Z", "d"), ("acc_0001", "cus_0001", None, "d")],
        "accountId string, customerId string, occurredAt string, description string",
    )
    out = pseudonymize_typed(df, DEPLOYED, "test-key")
    assert out.columns == ["accountId", "customerId", "occurredAt", "failed_field"]
    rows = out.collect()
    assert rows[0].accountId == VECTORS[1][2] and rows[0].customerId is None and rows[0].failed_field is None
    assert rows[1].customerId == VECTORS[2][2] and rows[1].failed_field == "occurredAt"


def test_bronze_scan_schema_on_read(spark):
    from ledgerline.sources.bronze import BronzeStore
    from ledgerline.sources.lake import Lake

    # Made-up bronze lines for the test: a mistyped amount, a key in the wrong case, a number in a text field.
    lines = [
        ('{"transactionId":"t1","amountCents":"12","AccountId":"x","currency":5,"extra":{"a":1}}', "2025", "03", "07"),
        ('{"transactionId":"t2","amountCents":-3,"isInternal":true}', "2025", "03", "08"),
    ]
    store = BronzeStore(Lake.create(spark, "schema_on_read"))
    store.append(spark.createDataFrame(lines, "line string, year string, month string, day string").selectExpr("*", "day as n"), ["n"], "year")
    rows = {r.transactionId: r for r in store.read().collect()}
    assert rows["t1"].amountCents is None and rows["t1"].accountId is None and rows["t1"].currency == "5"
    assert rows["t1"].month == "03" and rows["t2"].amountCents == -3 and rows["t2"].isInternal is True

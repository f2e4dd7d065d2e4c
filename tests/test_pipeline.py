"""Pipeline properties on the sample tables."""

import json

from pyspark.sql import functions as F

from ledgerline.operators import gold
from ledgerline.plans import ingest, medallion
from ledgerline.plans.medallion import Pipeline


def test_flagship_control_totals(spark, small_dir, data_dir):
    nf = medallion.gold_daily_net_flow_by_account(spark, data_dir)
    tot = nf.agg(F.sum("creditCents"), F.sum("debitCents"), F.sum("netCents")).first()
    assert tot[0] - tot[1] == tot[2]
    assert nf.where("creditCents - debitCents != netCents").count() == 0


def test_merge_is_idempotent_and_batch_order_free(spark, data_dir):
    p = Pipeline.open(spark, data_dir, "merge_props")
    d = p.deliveries()
    cut = F.lit("2025-07-01T00:00:00Z").cast("timestamp")
    first = p.merge(d.where(F.col("received_at") < cut))
    second = p.merge(d.where(F.col("received_at") >= cut))
    assert first > 0 and second > 0
    assert p.merge(d) == 0
    one = Pipeline.open(spark, data_dir, "merge_once")
    one.merge(d)
    cols = [c for c in p.silver.read().columns]
    a = p.silver.read().select(cols).exceptAll(one.silver.read().select(cols)).count()
    b = one.silver.read().select(cols).exceptAll(p.silver.read().select(cols)).count()
    assert a == b == 0
    assert p.silver.read().groupBy("transactionId").count().where("count > 1").count() == 0


def test_day_refresh_equals_full_refresh(spark, data_dir):
    got = medallion.gold_refresh_days(spark, data_dir)
    want = medallion.gold_daily_net_flow_by_account(spark, data_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_gold_refresh_twice_same_tables(spark, small_dir):
    p = Pipeline.open(spark, small_dir, "refresh_twice")
    p.merge()
    p.refresh_gold()
    before = p.gold.read(gold.SPEND).collect()
    old, live = p.gold.read(gold.SPEND), p.gold.log.live(gold.SPEND)
    p.refresh_gold()
    assert not set(live) & set(p.gold.log.live(gold.SPEND))
    assert sorted(before, key=repr) == sorted(p.gold.read(gold.SPEND).collect(), key=repr)
    # The previous version stays readable while the new one is published.
    assert old.count() == len(before)


def test_validation_partitions_input(spark, data_dir):
    v = ingest.validate_events(spark, data_dir)
    total = v.count()
    acc = v.where("accepted").count()
    rej = v.where("not accepted and reason in ('invalid_json', 'missing_id')").count()
    assert acc + rej == total


def test_transform_round_trip(spark, data_dir):
    import base64

    rows = ingest.transport_transform(spark, data_dir).where("result = 'Ok'").limit(50).collect()
    assert rows
    for r in rows:
        text = base64.b64decode(r.data, validate=True).decode("utf-8")
        assert text.endswith("\n")
        rec = json.loads(text)
        assert "description" not in rec and "counterpartyName" not in rec
        if "accountId" in rec:
            assert len(rec["accountId"]) == 64


def test_bronze_day_filter_prunes_partitions(spark, small_dir):
    df = medallion.bronze_partition_filter(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day#" in plan
    assert df.where("NOT (year = '2025' AND month = '06' AND day = '15')").count() == 0


def test_bronze_write_keeps_leading_zeros(spark, small_dir):
    out = medallion.bronze_write(spark, small_dir).collect()
    assert out and all(len(r.month) == 2 and len(r.day) == 2 for r in out)

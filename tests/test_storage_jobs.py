"""The promises of the jobs that keep the stores in order, on the sample tables."""

from compare import assert_same
from ledgerline.operators import gold
from ledgerline.operators.history import transaction_versions
from ledgerline.plans import medallion, reports
from ledgerline.plans import reference_sql as R
from ledgerline.plans.medallion import Pipeline


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_gold_days_switch_together_or_not_at_all(spark, small_dir):
    p = Pipeline.open(spark, small_dir, "atomic_days")
    early, late = medallion.split_arrivals(p.deliveries(), "2025-10-01T00:00:00Z")
    p.merge(early)
    p.refresh_gold()
    before = {t: rows(p.gold.read(t)) for t in gold.GOLD_TABLES}
    p.merge(late)
    days = [tuple(r) for r in p.candidates(late).select("year", "month", "day").distinct().collect()]
    p.gold.prepare(p.silver.read(), days)  # fails before the switch
    assert {t: rows(p.gold.read(t)) for t in gold.GOLD_TABLES} == before
    p.refresh_gold_days(late)
    after = {t: rows(p.gold.read(t)) for t in gold.GOLD_TABLES}
    p.refresh_gold()
    assert after != before and {t: rows(p.gold.read(t)) for t in gold.GOLD_TABLES} == after


def test_compaction_keeps_rows_and_happens_once(spark, small_dir):
    p = Pipeline.open(spark, small_dir, "compaction")
    for part in medallion.split_arrivals(p.deliveries(), "2025-07-01T00:00:00Z"):
        p.merge(part)
    before, files = rows(p.silver.read()), p.silver.files().count()
    packed = p.silver.compact()
    assert packed and p.silver.files().count() < files and rows(p.silver.read()) == before
    assert p.silver.files().groupBy("part").count().where("count > 1").isEmpty()
    assert p.silver.compact() == [] and p.merge() == 0
    small = p.silver.files().agg({"length": "max"}).first()[0] // 3
    assert p.silver.compact(small) == []


def test_history_matches_reference_sql(spark, data_dir):
    assert_same(reports.transaction_history(spark, data_dir), R.TRANSACTION_HISTORY_SQL, data_dir, ["bank_events"])


def test_backlog_matches_reference_sql(spark, data_dir):
    assert_same(reports.settlement_backlog(spark, data_dir), R.SETTLEMENT_BACKLOG_SQL, data_dir, ["bank_events"])


def test_history_of_hand_written_deliveries(spark):
    steps = [("01 08:00", 1, "booked"), ("01 09:00", 2, "booked"), ("01 09:00", 3, "settled"), ("02 07:00", 4, "settled"), ("04 07:00", 5, "booked"), ("04 07:00", 5, "booked"), ("05 07:00", 6, None)]
    made = spark.createDataFrame([("t", f"2025-03-{at}", n, status) for at, n, status in steps], "transactionId string, at string, delivery_id long, status string")
    made = made.selectExpr("transactionId", "cast(at as timestamp) as received_at", "delivery_id", "status", "1L as amountCents", "'x' as occurredAt", "cast(null as string) as settledAt")
    found = [(r.version, f"{r.valid_from:%d %H}", r.valid_to and f"{r.valid_to:%d %H}", r.status) for r in transaction_versions(made).orderBy("version").collect()]
    assert found == [(1, "01 08", "01 09", "booked"), (2, "01 09", "04 07", "settled"), (3, "04 07", "05 07", "booked"), (4, "05 07", None, None)]

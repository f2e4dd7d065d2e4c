"""Storage rules on a few hand-written rows."""

import datetime
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import types as T

from ledgerline.operators.dashboard import write_csv
from ledgerline.schemas import QUARANTINE_SCHEMA
from ledgerline.sources.bronze import BronzeStore
from ledgerline.sources.lake import Lake
from ledgerline.sources.quarantine import QuarantineStore
from ledgerline.sources.versions import VersionedTable, VersionLog, read_if_written


def test_retention_removes_only_old_rows(spark):
    store = QuarantineStore(Lake.create(spark, "retention"))
    arrivals = {"old": "2025-06-16 23:59:59", "edge": "2025-06-17 00:00:00", "recent": "2025-06-30 12:00:00", "later": "2025-07-02 00:00:00", "unknown": None}
    rows = [("validate", k, "missing_id", "{}", v and datetime.datetime.fromisoformat(v + "+00:00")) for k, v in arrivals.items()]
    store.append(spark.createDataFrame(rows, QUARANTINE_SCHEMA))
    store.expire("2025-07-01T00:00:00Z")
    assert {r.source_id for r in store.read().collect()} == {"edge", "recent", "later", "unknown"}


def test_csv_keeps_white_space_and_nulls(spark, tmp_path):
    card = spark.createDataFrame([(2, " PAYMENT ", None), (1, "PAYMENT", "a,b")], "rank int, kind string, note string")
    write_csv(card, f"{tmp_path}/card")
    lines = [r.value for r in spark.read.text(f"{tmp_path}/card").collect()]
    assert lines == ["rank,kind,note", '1,PAYMENT,"a,b"', "2, PAYMENT ,"]


def lines(spark, rows):
    """Bronze lines from (id, day, arrival)."""
    made = [(f'{{"transactionId":"{i}","amountCents":{n}}}', i, "2025", "03", f"{d:02d}", n) for i, d, n in rows]
    return spark.createDataFrame(made, "line string, id string, year string, month string, day string, n int")


def amounts(frame):
    return sorted(r.amountCents for r in frame.collect())


def test_ordered_scan_reads_only_named_days(spark):
    store = BronzeStore(Lake.create(spark, "named_days"))
    store.append(lines(spark, [("a", 1, 0), ("b", 2, 1), ("c", 2, 2), ("d", 3, 3)]), ["n"], "id")
    found = store.read_in_order([("2025", "03", "02"), ("2025", "02", "30")])
    assert [r.transactionId for r in found.orderBy("line_order").collect()] == ["b", "c"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "DataFilters: []" in plan and ") Filter" not in plan  # both conditions prune folders
    store.register(store.lake, ["2025-03-02"])
    assert [tuple(r) for r in store.catalog_days().collect()] == [("2025", "03", "02")]
    store.register(store.lake)
    assert store.catalog_days().count() == 3 and spark.table(store.lake.table("bronze_transactions")).count() == 4


def test_append_survives_a_crash_before_its_commit(spark):
    store = BronzeStore(Lake.create(spark, "append_crash"))
    store.append(lines(spark, [("a", 1, 0)]), ["n"], "id", "first")
    batch = lines(spark, [("a", 1, 1), ("b", 2, 2)])
    store.write_lines(batch, ["n"], "id")  # stops before the commit
    assert amounts(store.read()) == [0]
    assert store.append(batch, ["n"], "id", "second")
    assert not store.append(batch, ["n"], "id", "second")
    assert amounts(store.read()) == [0, 1, 2]
    assert [(r.append_no, r.source, r.amountCents) for r in store.appended().orderBy("amountCents").collect()] == [(1, "first", 0), (2, "second", 1), (2, "second", 2)]


def test_first_arrival_is_known_across_days_and_appends(spark):
    store = BronzeStore(Lake.create(spark, "arrival_order"))
    # One id comes fifty times, each time with another day, latest days first.
    store.append(lines(spark, [("busy", 1 + (49 - n) % 28, n) for n in range(50)]), ["n"], "id")
    store.append(lines(spark, [("busy", 1, 50), ("new", 1, 51)]), ["n"], "id")
    found = store.read_in_order().orderBy("line_order").collect()
    first = {}
    for r in found:
        first.setdefault(r.transactionId, r.amountCents)
    assert len(found) == 52 and first == {"busy": 0, "new": 51}


def test_log_tells_a_missing_folder_from_a_fault(spark, tmp_path):
    log = VersionLog(spark, f"{tmp_path}/log-{uuid.uuid4().hex}")
    assert not log.holds("batch/1")
    log.commit(log.new_entry(), {"t": ["all"]}, "batch/1")
    assert log.holds("batch/1") and not log.holds("batch/2")
    with pytest.raises(Py4JJavaError):
        read_if_written(spark, "nosuchstore://x/log", "a int")


def test_replaced_parts_vanish_at_once(spark):
    lake = Lake.create(spark, "replace")
    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("day", T.StringType())])
    log = VersionLog(spark, lake.root + "/log")
    one, two = (VersionedTable(log, name, f"{lake.root}/{name}", schema, ["day"]) for name in ("one", "two"))

    def put(rows, parts, replaces):
        entry = log.new_entry()
        for table in (one, two):
            table.write(spark.createDataFrame(rows, schema), entry)
        before = [sorted(tuple(r) for r in t.read().collect()) for t in (one, two)]
        log.commit(entry, {t.name: parts for t in (one, two)}, replaces=replaces)
        return before, [sorted(tuple(r) for r in t.read().collect()) for t in (one, two)]

    assert put([(1, "01"), (2, "02")], ["01", "02"], False) == ([[], []], [[(1, "01"), (2, "02")]] * 2)
    put([(3, "01")], ["01"], False)
    snapshot = one.read()
    # Day 02 is replaced by nothing.
    assert put([(4, "01")], ["01", "02"], True)[1] == [[(4, "01")]] * 2
    assert sorted(r.v for r in snapshot.collect()) == [1, 2, 3]
    one.register(lake)
    assert [r.v for r in spark.table(lake.table("one")).collect()] == [4]

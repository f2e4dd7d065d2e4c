"""Batch jobs against their reference SQL, run by DuckDB on the same tables."""

import pytest
from compare import assert_same

from ledgerline.plans import ingest, medallion, reports
from ledgerline.plans import reference_sql as R

CASES = [
    ("silver_merge", medallion.silver_merge, R.SILVER_TRANSACTIONS_SQL),
    ("silver_dedup", medallion.silver_dedup, R.SILVER_DEDUP_SQL),
    ("silver_scan", medallion.silver_scan, R.SILVER_SCAN_MARCH_2025_SQL),
    ("spend", medallion.gold_daily_spend_by_account, R.DAILY_SPEND_BY_ACCOUNT_SQL),
    ("volume", medallion.gold_daily_volume_by_type, R.DAILY_VOLUME_BY_TYPE_SQL),
    ("net_flow", medallion.gold_daily_net_flow_by_account, R.DAILY_NET_FLOW_BY_ACCOUNT_SQL),
    ("control_totals", medallion.gold_control_totals, R.GOLD_CONTROL_TOTALS_SQL),
    ("card_spend", medallion.dashboard_daily_spend, R.DASHBOARD_DAILY_SPEND_SQL),
    ("card_volume", medallion.dashboard_daily_volume, R.DASHBOARD_DAILY_VOLUME_SQL),
    ("card_net_flow", medallion.dashboard_daily_net_flow, R.DASHBOARD_DAILY_NET_FLOW_SQL),
    ("refresh_days", medallion.gold_refresh_days, R.DAILY_NET_FLOW_BY_ACCOUNT_SQL),
    ("crash_rerun", medallion.crash_recovery_rerun, R.DAILY_SPEND_BY_ACCOUNT_SQL),
    ("reconciliation", medallion.bronze_silver_reconciliation, R.BRONZE_SILVER_RECONCILIATION_SQL),
    ("derive_partitions", ingest.derive_partitions, R.DERIVE_PARTITIONS_SQL),
    ("rule_hash", ingest.rule_hash, R.HASH_ONLY_RULES_SQL),
    ("parse_rules", ingest.parse_field_rules, R.PARSE_FIELD_RULES_SQL),
    ("duplicates", reports.duplicate_delivery_report, R.DUPLICATE_DELIVERY_REPORT_SQL),
    ("lateness", reports.late_arrival_profile, R.LATE_ARRIVAL_PROFILE_SQL),
    ("raw_store", reports.raw_store_build, R.RAW_STORE_LATEST_SQL),
    ("divergence", reports.raw_silver_divergence, R.RAW_SILVER_DIVERGENCE_SQL),
    ("idle_alert", reports.idle_alert, R.IDLE_ALERT_SQL),
]

TABLES = ["bank_events", "cpu_samples", "field_rules"]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir, TABLES)


@pytest.mark.parametrize("name,job,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_job_matches_reference_sql_on_odd_rows(spark, name, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), sql, odd, TABLES)

"""Each job against the reference SQL that states its result (DuckDB)."""

import pytest

from compare import diff, duck_views
from txnrisk import jobs
from txnrisk.plans import layers

ORDERED = {"gold_detail_ranked", "preview_rows", "top_risk_category_months", "top_fraud_accounts"}

# Jobs whose results depend most on NULLs, repeated rows and repeated keys;
# they are also compared on the table copy that is full of them.
ODD_CASES = [
    "merchant_master_audit",
    "features_at_arrival",
    "rule_threshold_backtest",
    "dedup_transactions",
    "normalize_types",
    "clean_transactions",
    "rejected_rows",
    "account_detail",
    "merchant_risk_profile",
    "rolling_account_stats",
    "score_transactions",
    "fraud_summary",
    "null_counts",
    "late_arrivals",
    "merchant_daily_activity",
    "common_compromise_merchants",
    "fraud_review_cases",
    "rolling_window_alerts",
    "bronze_load_report",
    "stream_bronze_ingest",
]


@pytest.fixture(scope="module")
def small_views(small_dir):
    return duck_views(small_dir)


@pytest.fixture(scope="module")
def odd_views(data_root):
    return duck_views(f"{data_root}/odd")


def test_incremental_load_matches_first_arrivals(spark, small_dir):
    got = jobs.bronze_upsert_incremental(spark, small_dir)
    assert diff(got, duck_views(small_dir), layers.BRONZE_FIRST_ARRIVAL_SQL) is None

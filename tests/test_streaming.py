import datetime as dt

from pyspark.sql import functions as F

from txnrisk.operators.cleaning import dedup_transactions
from txnrisk.plans.layers import bronze_rows
from txnrisk.sources import tables
from txnrisk.sources.schemas import BRONZE_COLUMNS
from txnrisk.streaming import ingest


def _landing(spark, small_dir, folder):
    """Raw rows split into arrival-ordered files, one per arrival week."""
    import os

    raw = tables.read_txn_raw(spark, small_dir)
    weeks = sorted(r[0] for r in raw.select(F.date_trunc("week", "received_at")).distinct().collect())
    for i, week in enumerate(weeks):
        part = raw.where(F.date_trunc("week", "received_at") == F.lit(week))
        part.coalesce(1).write.parquet(f"{folder}/tmp_{i:03d}")
        (name,) = [f for f in os.listdir(f"{folder}/tmp_{i:03d}") if f.endswith(".parquet")]
        target = f"{folder}/land/{i:03d}.parquet"
        os.makedirs(f"{folder}/land", exist_ok=True)
        os.rename(f"{folder}/tmp_{i:03d}/{name}", target)
        stamp = dt.datetime(2024, 1, 1).timestamp() + i * 60
        os.utime(target, (stamp, stamp))
    return f"{folder}/land", raw


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_results_do_not_depend_on_batch_sizes_or_restarts(spark, small_dir, scratch_dir):
    land, raw = _landing(spark, small_dir, scratch_dir)
    expected = bronze_rows(dedup_transactions(raw.where("transaction_id IS NOT NULL"))).select(*BRONZE_COLUMNS)
    one_go = ingest.stream_bronze_ingest(spark, land, f"{scratch_dir}/a")
    assert _same(one_go, expected)
    small = f"{scratch_dir}/b"
    ingest.stream_bronze_ingest(spark, land, small, max_files_per_trigger=2, max_batches=3)
    partial = ingest.stream_bronze_ingest(spark, land, small, max_files_per_trigger=2, max_batches=0)
    assert partial.count() < expected.count()
    resumed = ingest.stream_bronze_ingest(spark, land, small, max_files_per_trigger=3)
    assert _same(resumed, expected)


def test_stream_summary_and_alerts_survive_restart(spark, small_dir, scratch_dir):
    land, raw = _landing(spark, small_dir, scratch_dir)
    merchants = tables.read_merchants(spark, small_dir)
    whole = ingest.stream_fraud_summary(spark, land, f"{scratch_dir}/s1")
    root = f"{scratch_dir}/s2"
    ingest.stream_fraud_summary(spark, land, root, max_files_per_trigger=1, max_batches=2)
    assert _same(ingest.stream_fraud_summary(spark, land, root, max_files_per_trigger=1), whole)
    alerts = ingest.stream_rule_alerts(spark, land, merchants, f"{scratch_dir}/a1", amount_threshold=200)
    root = f"{scratch_dir}/a2"
    ingest.stream_rule_alerts(
        spark, land, merchants, root, amount_threshold=200, max_files_per_trigger=2, max_batches=2
    )
    again = ingest.stream_rule_alerts(spark, land, merchants, root, amount_threshold=200, max_files_per_trigger=2)
    assert _same(again, alerts)

import datetime as dt
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rows import DEFAULTS, raw_frame
from txnrisk.plans import history, incremental, layers
from txnrisk.sources import files, storage, tables
from txnrisk.sources import layers as stored_layers
from txnrisk.sources.ledger import BatchLedger
from txnrisk.sources.schemas import RAW_COLUMNS, RAW_TEXT_COLUMNS, SILVER_COLUMNS


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_text_exactly(spark, scratch_dir):
    # made-up awkward text for the test
    df = raw_frame(
        spark,
        [
            {"transaction_id": "a", "merchant_category": "a,b", "channel": None, "country": ""},
            {"transaction_id": "b", "merchant_category": 'say "hi"', "channel": "x\ny", "country": " pad "},
            {"transaction_id": "c", "amount": "1,234.56", "transaction_timestamp": ""},
        ],
    )
    files.csv_sink(df, f"{scratch_dir}/csv")
    files.csv_sink(df, f"{scratch_dir}/csv")
    assert _same(files.read_raw_csv(spark, f"{scratch_dir}/csv"), df)
    typed = files.csv_scan(spark, f"{scratch_dir}/csv")
    assert typed.columns == RAW_TEXT_COLUMNS
    amounts = {r["transaction_id"]: r["amount"] for r in typed.collect()}
    assert amounts == {"a": 10.0, "b": 10.0, "c": None}


def test_parquet_sink_replaces_contents_and_scan_checks_types(spark, scratch_dir, small_dir):
    raw = tables.read_txn_raw(spark, small_dir)
    files.parquet_sink(raw.limit(5), f"{scratch_dir}/p")
    files.parquet_sink(raw, f"{scratch_dir}/p")
    back = tables.parquet_scan(spark, f"{scratch_dir}/p")
    assert back.columns == RAW_COLUMNS and _same(back, raw)
    raw.withColumn("amount", F.lit(1.5)).write.parquet(f"{scratch_dir}/bad")
    with pytest.raises(ValueError, match="amount"):
        tables.parquet_scan(spark, f"{scratch_dir}/bad")


def test_layers_prune_partitions_and_keep_null_partitions(spark, scratch_dir, small_dir):
    raw = tables.read_txn_raw(spark, small_dir)
    silver = layers.silver_rows(raw, tables.read_merchants(spark, small_dir))
    stored_layers.silver_write(silver, f"{scratch_dir}/silver")
    back = stored_layers.layer_scan(spark, f"{scratch_dir}/silver")
    assert back.columns == SILVER_COLUMNS and _same(back, silver)
    march = stored_layers.layer_scan(spark, f"{scratch_dir}/silver", year=2024, month=3)
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert _same(march, back.where("year = 2024 AND month = 3"))
    lookup = back.where(F.col("account_id") == "ACC_00000001")
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,ACC_00000001)]" in (
        lookup._jdf.queryExecution().executedPlan().toString()
    )


def test_incremental_load_resumes_and_replays_safely(spark, scratch_dir):
    base = dt.datetime(2024, 3, 1, 9)
    # made-up arrivals for the test: a resend with another amount, copies, a NULL id
    rows = [
        {"transaction_id": "A", "amount": "1.00", "received_at": base},
        {"transaction_id": "A", "amount": "2.00", "received_at": base + dt.timedelta(days=1)},
        {"transaction_id": "B", "amount": "3.00", "received_at": base + dt.timedelta(days=1)},
        {"transaction_id": "B", "amount": "4.00", "received_at": base + dt.timedelta(days=1, hours=1)},
        {"transaction_id": None, "received_at": base + dt.timedelta(days=2)},
        {"transaction_id": "C", "received_at": base + dt.timedelta(days=2)},
    ]
    raw = raw_frame(spark, rows)
    root = f"{scratch_dir}/inc"
    incremental.bronze_upsert_incremental(spark, raw, root, max_batches=1)
    done = incremental.bronze_upsert_incremental(spark, raw, root)
    replay = incremental.bronze_upsert_incremental(spark, raw, root)
    got = sorted((r["transaction_id"], r["amount"]) for r in done.collect())
    assert got == [("A", "1.00"), ("B", "3.00"), ("C", "10.00")]
    assert sorted((r["transaction_id"], r["amount"]) for r in replay.collect()) == got
    from txnrisk.sources.ledger import BatchLedger

    entries = BatchLedger(spark, root).entries()
    assert [entries[k]["null_id_rows"] for k in sorted(entries)] == [0, 0, 1]


def test_incremental_load_runs_no_job_per_date(spark, scratch_dir):
    # made-up rows for the test: each id arrives on two following dates, and one date brings nothing new
    day = dt.timedelta(days=1)
    rows = [
        {"transaction_id": f"T{i}", "amount": str(k + 1), "received_at": DEFAULTS["received_at"] + (i + k) * day}
        for i in range(30)
        for k in (0, 1)
    ]

    def jobs_for(days: int) -> int:
        group = f"load-{days}"
        spark.sparkContext.setJobGroup(group, group)
        part = raw_frame(spark, rows[: 2 * days])
        got = incremental.bronze_upsert_incremental(spark, part, f"{scratch_dir}/{days}").collect()
        assert sorted((r["transaction_id"], r["amount"]) for r in got) == sorted((f"T{i}", "1") for i in range(days))
        assert len(BatchLedger(spark, f"{scratch_dir}/{days}").entries()) == days + 1
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    few = jobs_for(3)
    assert jobs_for(30) <= few + 3


def test_bucketed_silver_records_its_layout(spark, scratch_dir, small_dir):
    raw = tables.read_txn_raw(spark, small_dir)
    silver = layers.silver_rows(raw, tables.read_merchants(spark, small_dir))
    back = stored_layers.bucket_by_account(spark, silver, "silver_buckets_test", f"{scratch_dir}/b")
    assert _same(back, silver)
    detail = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED silver_buckets_test").collect()}
    assert detail.get("Num Buckets") == "64" and "account_id" in detail.get("Bucket Columns", "")


def test_views_answer_sql(spark, small_dir):
    raw = tables.read_txn_raw(spark, small_dir)
    silver = layers.silver_rows(raw, tables.read_merchants(spark, small_dir))
    gold = layers.gold_rows(silver)
    counts = {r["view_name"]: r["row_count"] for r in stored_layers.register_views(silver, gold).collect()}
    assert counts == {"transactions": silver.count(), "fraud_metrics": gold.count()}
    assert spark.sql("SELECT count(*) FROM fraud_metrics").first()[0] == gold.count()


def test_gate_sees_the_columns_that_files_have(spark, scratch_dir, small_dir):
    from txnrisk import jobs

    lacking = tables.read_txn_raw(spark, small_dir).drop("merchant_category")
    lacking.write.parquet(f"{scratch_dir}/txn_raw.parquet")
    present = {r.column_name: r.present for r in jobs.required_columns(spark, scratch_dir).collect()}
    assert not present["merchant_category"] and present["merchant_id"]
    for job in (jobs.bronze_ingest, jobs.parquet_scan):
        with pytest.raises(ValueError, match="merchant_category"):
            job(spark, scratch_dir)


def test_a_large_month_is_spread_over_files(spark, scratch_dir):
    rows = raw_frame(spark, [{"transaction_id": f"t{i}"} for i in range(100)])
    bronze = layers.bronze_rows(rows)
    stored_layers.bronze_write(bronze, f"{scratch_dir}/bronze", max_records_per_file=30)
    back = stored_layers.bronze_scan(spark, f"{scratch_dir}/bronze", row_id="place")
    assert len(back.inputFiles()) >= 4 and all("year=2024/month=3" in f for f in back.inputFiles())
    assert _same(back.drop("place"), bronze) and back.select("place").distinct().count() == 100


def test_csv_files_hold_a_bounded_number_of_rows(spark, scratch_dir):
    import glob

    rows = raw_frame(spark, [{"transaction_id": f"T{i}", "country": "two\nlines"} for i in range(25)])
    files.csv_sink(rows.coalesce(1), f"{scratch_dir}/csv", rows_per_file=10)
    assert len(glob.glob(f"{scratch_dir}/csv/*.csv")) == 3
    assert files.read_raw_csv(spark, f"{scratch_dir}/csv").exceptAll(rows).isEmpty()
    assert files.read_raw_csv(spark, f"{scratch_dir}/csv").count() == 25


def test_shuffle_files_go_when_a_write_ends(spark):
    local = Path(spark.sparkContext.getConf().get("spark.local.dir"))
    before = set(local.rglob("shuffle_*.data"))
    numbers = storage.cut_lineage(spark.range(1000).repartition(3, "id"), "numbers")
    for _ in range(50):
        left = set(local.rglob("shuffle_*.data")) - before
        if not left:
            break
        time.sleep(0.2)
    assert not left and numbers.count() == 1000
    assert spark.conf.get(storage.SHUFFLE_CLEANUP) == "false"


def test_silver_written_in_parts_is_whole(spark, scratch_dir, small_dir, monkeypatch):
    clean = layers.clean_rows(tables.read_txn_raw(spark, small_dir))
    silver = layers.featured_rows(clean, tables.read_merchants(spark, small_dir))
    rows = clean.count()
    monkeypatch.setattr(stored_layers, "ROWS_PER_PART", rows // 2)
    parts = list(stored_layers.account_parts(silver, rows))
    assert len(parts) > 1
    # A part shuffles its own accounts alone: they are chosen before the account windows.
    plan = parts[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("pmod(xxhash64(account_id") > plan.rindex("Window [")
    stored_layers.silver_write(silver, f"{scratch_dir}/s", rows)
    assert _same(stored_layers.layer_scan(spark, f"{scratch_dir}/s"), silver)
    bucketed = stored_layers.bucket_by_account(spark, silver, "parts_test", f"{scratch_dir}/b", 8, rows)
    assert _same(bucketed, silver)
    assert len(bucketed.inputFiles()) <= 8


def test_gold_at_past_times_equals_gold_of_the_rows_until_then(spark):
    merchants = spark.createDataFrame(
        [("MER_00000001", "A", "US", "high"), ("MER_00000001", "B", "US", "low"), ("m2", "C", None, "high")],
        "merchant_id string, merchant_name string, merchant_country string, merchant_risk_level string",
    )
    rows = [
        {
            "transaction_id": f"t{i}",
            "account_id": f"a{i % 3 % 2}",
            "merchant_id": ["MER_00000001", "m2", "m3", None][i % 4],
            "amount": "9000" if i % 29 == 0 else str(10 + i % 7),
            "transaction_date": None if i % 31 == 0 else "2024-03-15",
            "received_at": dt.datetime(2024, 3, 15 + i // 10),
        }
        for i in range(90)
    ]
    clean = layers.clean_rows(raw_frame(spark, rows))
    times = [dt.datetime(2024, 3, d) for d in (16, 18, 21, 30)]
    found = history.gold_at(clean, merchants, times)
    for k, time in enumerate(times):
        until = clean.where(clean["received_at"] < time)
        expected = layers.gold_rows(layers.scoring_features(until, merchants))
        assert _same(found.where(f"version = {k}").drop("version"), expected)


def test_gold_at_joins_only_merchants_that_change_a_figure(spark):
    levels = [("m1", "high"), ("m2", "low"), ("m3", "low"), ("m3", "low"), ("m4", None), ("m5", "High"), (None, "low")]
    merchants = spark.createDataFrame(
        [(m, "A", "US", level) for m, level in levels],
        "merchant_id string, merchant_name string, merchant_country string, merchant_risk_level string",
    )
    assert sorted(r.merchant_id for r in history.relevant_merchants(merchants).collect()) == ["m1", "m3", "m3"]
    rows = [
        {"transaction_id": f"t{i}", "account_id": f"a{i % 2}", "merchant_id": ["m1", "m2", "m3", "m4", "m5", None][i % 6]}
        for i in range(66)
    ]
    clean = layers.clean_rows(raw_frame(spark, rows))
    found = history.gold_at(clean, merchants, [dt.datetime(2024, 4, 1)]).drop("version")
    assert _same(found, layers.gold_rows(layers.scoring_features(clean, merchants)))
    assert found.first().total_transactions == 77

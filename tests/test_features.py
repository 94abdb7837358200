import pytest
import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rows import raw_frame
from txnrisk.operators import cleaning, features

BASE = dt.datetime(2024, 3, 1, 12, 0, 0)


def _ts(seconds: int) -> str:
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _clean(spark, rows):
    return cleaning.clean_transactions(raw_frame(spark, rows))


def test_rolling_frame_edges_and_peers(spark):
    rows = [
        {"transaction_id": "a", "transaction_timestamp": _ts(0), "amount": "10.00"},
        {"transaction_id": "b", "transaction_timestamp": _ts(604_800), "amount": "20.00"},
        {"transaction_id": "c", "transaction_timestamp": _ts(604_801 + 10), "amount": "30.00"},
        {"transaction_id": "d", "transaction_timestamp": _ts(604_801 + 10), "amount": "40.00"},
        {"transaction_id": "e", "account_id": "ACC_2", "amount": "7.00"},
        {"transaction_id": "f", "transaction_timestamp": None, "amount": "1.00"},
        {"transaction_id": "g", "transaction_timestamp": "bad", "amount": "3.00"},
    ]
    out = {r["transaction_id"]: r for r in features.rolling_account_stats(_clean(spark, rows)).collect()}
    assert out["b"]["rolling_count"] == 2 and out["b"]["rolling_avg_amount"] == 15.0
    assert out["c"]["rolling_count"] == 3 and out["d"]["rolling_count"] == 3
    assert out["c"]["rolling_max_amount"] == 40.0
    assert out["e"]["rolling_count"] == 1 and out["e"]["rolling_std_amount"] is None
    assert out["f"]["rolling_count"] == 2 and out["f"]["rolling_avg_amount"] == 2.0
    assert out["f"]["rolling_max_amount"] == 3.0


def test_rolling_matches_a_plain_range_window(spark):
    # made-up rows for the test: one hot account, repeated seconds, NULL times
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        acct = "ACC_HOT" if i % 3 else f"ACC_{i % 17}"
        sec = rng.randrange(0, 40 * 86_400)
        if i % 50 == 0:
            sec = (i // 50) * 604_800
        ts = None if i % 97 == 0 else _ts(sec - sec % 7)
        amount = f"{rng.uniform(1, 500):.2f}" if i % 11 else "100.00"
        rows.append({"transaction_id": f"T{i:05d}", "account_id": acct, "transaction_timestamp": ts, "amount": amount})
    clean = _clean(spark, rows)
    days = 7
    got = features.rolling_account_stats(clean, days)
    t = F.unix_seconds("transaction_timestamp")
    w = Window.partitionBy("account_id", F.col("transaction_timestamp").isNull()).orderBy(t).rangeBetween(
        -days * 86_400, 0
    )
    brute = clean.select(
        "transaction_id",
        F.count(F.lit(1)).over(w).alias("n"),
        F.sum(F.col("amount").cast("decimal(20,6)")).over(w).alias("s"),
        F.max("amount").over(w).alias("mx"),
        F.stddev_samp("amount").over(w).alias("sd"),
    )
    joined = got.join(brute, "transaction_id").collect()
    assert len(joined) == clean.count()
    for r in joined:
        assert r["rolling_count"] == r["n"]
        assert r["rolling_max_amount"] == r["mx"]
        exact = float((r["s"] / r["n"]).quantize(__import__("decimal").Decimal("0.01"), "ROUND_HALF_UP"))
        assert r["rolling_avg_amount"] == exact
        if r["n"] == 1:
            assert r["rolling_std_amount"] is None
        else:
            assert r["rolling_std_amount"] == pytest.approx(round(r["sd"], 2), abs=1e-9)


def test_zscore_examples(spark):
    rows = [{"transaction_id": f"x{i}", "account_id": "A", "amount": a} for i, a in enumerate(["10", "20", "30"])]
    rows += [{"transaction_id": f"y{i}", "account_id": "B", "amount": "10"} for i in range(10)]
    rows += [{"transaction_id": "y_out", "account_id": "B", "amount": "1000"}]
    rows += [{"transaction_id": "z", "account_id": "C", "amount": "5"}]
    rows += [{"transaction_id": f"e{i}", "account_id": "", "amount": "4"} for i in range(2)]
    out = {r["transaction_id"]: r["amount_zscore"] for r in features.amount_zscore(_clean(spark, rows)).collect()}
    assert [out["x0"], out["x1"], out["x2"]] == [-1.0, 0.0, 1.0]
    assert out["y_out"] == 3.0151
    assert abs(out["y_out"]) <= (11 - 1) / math.sqrt(11)
    assert out["z"] == 0.0 and out["e0"] == 0.0


def test_merchant_enrich_copies_and_unknowns(spark):
    clean = _clean(
        spark,
        [
            {"transaction_id": "t1", "merchant_id": "M1", "merchant_category": "grocery"},
            {"transaction_id": "t2", "merchant_id": "M9"},
            {"transaction_id": "t3", "merchant_id": None},
        ],
    )
    merchants = spark.createDataFrame(
        [("M1", "Shop", "travel", "US", "high"), ("M1", "Shop 2", "travel", "US", "low")],
        "merchant_id string, merchant_name string, merchant_category string, "
        "merchant_country string, merchant_risk_level string",
    )
    out = features.merchant_enrich(clean, merchants).collect()
    assert sorted(r["transaction_id"] for r in out) == ["t1", "t1", "t2", "t3"]
    assert {r["merchant_category"] for r in out if r["transaction_id"] == "t1"} == {"grocery"}
    assert [r["merchant_name"] for r in out if r["transaction_id"] == "t2"] == [None]


def test_merchant_join_is_broadcast_when_small(spark, small_dir):
    from txnrisk.sources import tables

    clean = cleaning.clean_transactions(tables.read_txn_raw(spark, small_dir))
    enriched = features.merchant_enrich(clean, tables.read_merchants(spark, small_dir))
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_dealt_joins_keep_every_row_once(spark):
    from txnrisk.operators.joins import join_dimension, join_per_key

    # made-up rows for the test: one key holding most rows, and null keys
    rows = spark.createDataFrame(
        [(f"t{i}", "HOT" if i % 4 else None, i % 3) for i in range(600)],
        "transaction_id string, account_id string, k long",
    )
    per_key = rows.groupBy("account_id", "k").agg(F.count("*").alias("n"), F.max("k").alias("m"))
    dealt = join_per_key(rows, per_key, ["account_id", "k"], "n", "transaction_id", rows_per_task=7)
    assert sorted(map(tuple, dealt.select("transaction_id", "m").collect())) == sorted(
        (r.transaction_id, r.k) for r in rows.collect()
    )
    twice = spark.createDataFrame([("HOT", 1), ("HOT", 2), (None, 3)], "account_id string, v int")
    joined = join_dimension(rows, twice, "account_id", "transaction_id", rows_per_task=7)
    counts = {(r.account_id, r.v): r["count"] for r in joined.groupBy("account_id", "v").count().collect()}
    assert counts == {("HOT", 1): 450, ("HOT", 2): 450, (None, None): 150}


def test_equal_amounts_have_zscore_zero(spark):
    # made-up: equal amounts whose partial variances merge to a hair above zero
    rows = spark.range(3000).repartition(16).select(
        F.col("id").cast("string").alias("transaction_id"),
        (F.col("id") % 20).cast("string").alias("account_id"),
        (F.col("id") % 20 * 7.13 + 0.1).alias("amount"),
    )
    assert features.amount_zscore(rows).where("amount_zscore != 0").count() == 0
    assert features.account_amount_stats(rows).where("account_std_amount != 0").count() == 0


def test_equal_amounts_have_rolling_deviation_zero(spark):
    # made-up: large equal amounts, and large amounts that differ by a cent
    rows = [{"transaction_id": f"e{i}", "account_id": "E", "amount": "999999.99"} for i in range(700)]
    rows += [
        {"transaction_id": f"c{i}", "account_id": "C", "amount": ["999999.98", "999999.99"][i % 2]}
        for i in range(4)
    ]
    out = features.rolling_account_stats(_clean(spark, rows)).select("account_id", "rolling_std_amount")
    assert sorted(map(tuple, out.distinct().collect())) == [("C", 0.01), ("E", 0.0)]


def test_calm_and_busy_accounts_get_the_same_statistics(spark, small_dir, monkeypatch):
    from txnrisk.sources import tables
    from txnrisk.sources.storage import cut_lineage

    clean = cut_lineage(cleaning.clean_transactions(tables.read_txn_raw(spark, small_dir)))
    columns = ["transaction_id", *features.ROLLING_COLUMNS, "amount_zscore"]
    found = []
    for rows in (0, 50, 10**9):  # all accounts busy, some, none
        monkeypatch.setattr(features, "CALM_ROWS", rows)
        found.append({r[0]: tuple(r)[1:] for r in features.with_account_features(clean).select(columns).collect()})
    assert len(found[0]) == clean.count()
    assert found[0] == found[1] == found[2]


def test_busy_accounts_are_searched_for_only_once(spark, small_dir, monkeypatch):
    from txnrisk.sources import tables
    from txnrisk.sources.storage import cut_lineage

    monkeypatch.setattr(features, "CALM_ROWS", 50)
    clean = cut_lineage(cleaning.clean_transactions(tables.read_txn_raw(spark, small_dir)), "clean")
    featured = features.with_account_features(clean)
    leaves = featured._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i).relation().location().rootPaths().mkString() for i in range(leaves.size())]
    # Only the calm accounts still come from all rows; the busy ones have been stored apart.
    assert sum("/clean-" in path for path in read) == 1
    assert sum("/busy_rows-" in path for path in read) == 1
    assert featured.count() == clean.count()


def test_silver_computes_no_statistics_twice(spark, small_dir):
    from txnrisk.plans import layers
    from txnrisk.sources import tables

    raw, merchants = tables.read_txn_raw(spark, small_dir), tables.read_merchants(spark, small_dir)
    plan = layers.silver_rows(raw, merchants)._jdf.queryExecution().optimizedPlan().toString()
    # Each stored intermediate is read once or twice; computing a join's input again doubles that.
    assert plan.count("Relation [") <= 14


def test_history_at_arrival_is_the_same_for_calm_and_busy_accounts(spark, small_dir, monkeypatch):
    from txnrisk.operators import arrival
    from txnrisk.sources import tables
    from txnrisk.sources.storage import cut_lineage

    clean = cut_lineage(cleaning.clean_transactions(tables.read_txn_raw(spark, small_dir)))
    found = []
    for rows in (0, 10**9):
        monkeypatch.setattr(features, "CALM_ROWS", rows)
        history = arrival.features_at_arrival(clean).collect()
        found.append({r["transaction_id"]: r for r in history})
    assert found[0] == found[1] and len(found[0]) == clean.count()


def test_a_small_merchant_master_moves_no_transactions(spark, small_dir):
    from txnrisk.sources import tables

    clean = cleaning.clean_transactions(tables.read_txn_raw(spark, small_dir)).localCheckpoint()
    enriched = features.merchant_enrich(clean, tables.read_merchants(spark, small_dir))
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan
    assert enriched.count() >= clean.count()

import datetime as dt

from pyspark.sql import functions as F

from rows import raw_frame
from txnrisk.operators import cleaning, rules

SCHEMA = (
    "transaction_id string, account_id string, amount double, amount_zscore double, is_fraud int, "
    "is_night int, merchant_risk_level string, transaction_date string"
)
ROWS = [
    ("TXN_001", "ACC_001", 150.50, 0.5, 0, 0, "low", "2024-03-15"),
    ("TXN_002", "ACC_001", 8500.00, 4.2, 1, 1, "high", "2024-03-15"),
    ("TXN_003", "ACC_002", 45.99, -0.3, 0, 0, "low", "2024-03-16"),
    ("TXN_004", "ACC_002", 6000.00, 3.5, 0, 1, "medium", "2024-03-16"),
]


def _flags(df, rule):
    return {r["transaction_id"]: r[rule.name] for r in df.select("transaction_id", rule.flag().alias(rule.name)).collect()}


def test_amount_zscore_night_rules(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _flags(df, rules.high_amount_rule()) == {"TXN_001": 0, "TXN_002": 1, "TXN_003": 0, "TXN_004": 1}
    assert sum(_flags(df, rules.high_amount_rule(100)).values()) == 3
    assert _flags(df, rules.high_zscore_rule()) == {"TXN_001": 0, "TXN_002": 1, "TXN_003": 0, "TXN_004": 1}
    assert _flags(df, rules.night_rule()) == {"TXN_001": 0, "TXN_002": 1, "TXN_003": 0, "TXN_004": 1}


def test_thresholds_are_strict_and_nulls_give_zero(spark):
    df = spark.createDataFrame(
        [("a", 5000.0, 3.0, None), ("b", None, -3.1, "HIGH "), ("c", 5000.01, None, "high")],
        "transaction_id string, amount double, amount_zscore double, merchant_risk_level string",
    )
    assert _flags(df, rules.high_amount_rule()) == {"a": 0, "b": 0, "c": 1}
    assert _flags(df, rules.high_zscore_rule()) == {"a": 0, "b": 1, "c": 0}
    assert _flags(df, rules.risky_merchant_rule()) == {"a": 0, "b": 0, "c": 1}


def test_score_is_exact_weighted_sum(spark):
    flags = ["flag_high_amount", "flag_high_zscore", "flag_high_frequency", "flag_night_txn", "flag_high_risk_merchant"]
    df = spark.createDataFrame([(0, 0, 0, 0, 0), (1, 1, 1, 1, 1), (0, 1, 0, 1, 0)], ", ".join(f"{f} int" for f in flags))
    got = [r[0] for r in df.select(rules.score_expr(rules.default_rules())).collect()]
    assert got == [0.0, 1.0, 0.4]


def test_high_frequency_counts_calendar_days(spark):
    day = [{"transaction_id": f"a{i}", "account_id": "A", "transaction_date": "2024-03-15"} for i in range(20)]
    busy = [{"transaction_id": f"b{i}", "account_id": "B", "transaction_date": "2024-03-15"} for i in range(21)]
    undated = [{"transaction_id": f"c{i}", "account_id": "C", "transaction_date": None} for i in range(21)]
    clean = cleaning.clean_transactions(raw_frame(spark, day + busy + undated))
    rule = rules.high_frequency_rule()
    out = rules.with_daily_counts(clean).select("account_id", "daily_txn_count", rule.flag().alias("f")).collect()
    by_acct = {}
    for r in out:
        by_acct.setdefault(r["account_id"], set()).add((r["daily_txn_count"], r["f"]))
    assert by_acct == {"A": {(20, 0)}, "B": {(21, 1)}, "C": {(None, 0)}}
    assert [r["account_id"] for r in rules.busy_account_days(clean).collect()] == ["B"]


def test_travel_velocity_matches_pairwise_definition(spark):
    import random

    rng = random.Random(3)
    base = dt.datetime(2024, 3, 1)
    # made-up purchases for the test
    rows = []
    for i in range(400):
        acct = "HOT" if i % 2 else f"A{i % 7}"
        ts = base + dt.timedelta(seconds=rng.randrange(0, 3 * 86_400) // 600 * 600 + (3600 if i % 13 == 0 else 0))
        rows.append(
            {
                "transaction_id": f"T{i:04d}",
                "account_id": acct,
                "transaction_timestamp": ts.strftime("%Y-%m-%d %H:%M:%S"),
                "country": rng.choice(["US", "UK", "us", None]),
                "transaction_type": rng.choice(["purchase", "purchase", "refund"]),
            }
        )
    clean = cleaning.clean_transactions(raw_frame(spark, rows))
    got = {r["transaction_id"]: r["flag_travel_velocity"] for r in rules.rule_travel_velocity(clean).collect()}
    local = [r.asDict() for r in clean.collect()]
    part = [r for r in local if r["transaction_type"] == "purchase" and r["transaction_timestamp"] and r["country"]]
    expected = {r["transaction_id"]: 0 for r in local}
    for a in part:
        for b in part:
            if (
                a is not b
                and a["account_id"] == b["account_id"]
                and a["country"] != b["country"]
                and abs((a["transaction_timestamp"] - b["transaction_timestamp"]).total_seconds()) < 3600
            ):
                expected[a["transaction_id"]] = 1
    assert got == expected
    assert sum(expected.values()) > 0


def test_foreign_country_is_case_and_space_blind(spark):
    clean = cleaning.clean_transactions(
        raw_frame(
            spark,
            [
                {"transaction_id": "a", "account_id": "A", "country": "us"},
                {"transaction_id": "b", "account_id": "A", "country": "UK"},
                {"transaction_id": "c", "account_id": "Z", "country": "UK"},
            ],
        )
    )
    accounts = spark.createDataFrame([("A", " US")], "account_id string, home_country string")
    out = {r["transaction_id"]: r["flag_foreign_country"] for r in rules.rule_foreign_country(clean, accounts).collect()}
    assert out == {"a": 0, "b": 1, "c": 0}


def test_extra_rules_join_the_score(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("transaction_date", F.to_date("transaction_date"))
    extra = rules.Rule("flag_label_check", F.col("is_fraud") == 1, 0.0)
    scored = rules.score_transactions(df, extra_rules=[extra])
    assert "flag_label_check" in scored.columns and scored.count() == 4


def test_dealt_daily_counts_equal_plain_join(spark, small_dir, monkeypatch):
    from txnrisk.plans import layers
    from txnrisk.sources import tables

    silver = layers.silver_rows(tables.read_txn_raw(spark, small_dir), tables.read_merchants(spark, small_dir))
    monkeypatch.setattr("txnrisk.operators.joins.ROWS_PER_TASK", 2)
    every_key_hot = rules.with_daily_counts(silver)
    plain = silver.join(
        silver.groupBy("account_id", "transaction_date").agg(F.count(F.lit(1)).alias("daily_txn_count")),
        ["account_id", "transaction_date"],
        "left",
    ).withColumn(
        "daily_txn_count", F.when(F.col("transaction_date").isNotNull(), F.col("daily_txn_count"))
    )
    cols = silver.columns + ["daily_txn_count"]
    a, b = every_key_hot.select(*cols), plain.select(*cols)
    assert every_key_hot.count() == silver.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scoring_joins_only_account_days_beyond_the_limit(spark, monkeypatch):
    days = []
    join = rules.join_per_key
    monkeypatch.setattr(rules, "join_per_key", lambda df, counts, *a, **k: days.append(counts) or join(df, counts, *a, **k))
    scored = rules.score_transactions(spark.createDataFrame(ROWS + ROWS[:1], SCHEMA), max_daily_txns=2)
    flags = {(r["account_id"], r["flag_high_frequency"]) for r in scored.collect()}
    assert flags == {("ACC_001", 1), ("ACC_002", 0)}
    assert [r["account_id"] for r in days[0].collect()] == ["ACC_001"]

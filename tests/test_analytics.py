import math

from pyspark.sql import functions as F

from txnrisk.operators import cleaning, models, network, sketches
from txnrisk.plans import layers
from txnrisk.operators.rules import score_transactions
from txnrisk.sources import synth, tables


def test_sketches_stay_within_bounds(spark, mid_dir):
    clean = cleaning.clean_transactions(tables.read_txn_raw(spark, mid_dir))
    est = {
        (r[0], r[1], r[2]): r[3] for r in sketches.approx_distinct_accounts(clean).collect()
    }
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in clean.groupBy("merchant_category", "year", "month").agg(F.countDistinct("account_id")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n)
    for r in sketches.approx_amount_quantiles(clean).collect():
        values = sorted(
            x[0] for x in clean.where(F.col("merchant_category").eqNullSafe(r["merchant_category"])).select("amount").collect()
        )
        n = len(values)
        assert r["n_rows"] == n
        for q, got in [(0.5, r["p50_amount"]), (0.9, r["p90_amount"]), (0.99, r["p99_amount"])]:
            exact_q = values[max(0, math.ceil(q * n) - 1)]
            rank_gap = abs(values.index(got) - values.index(exact_q))
            assert got in values and (abs(got - exact_q) <= 0.05 * exact_q or rank_gap <= 0.01 * n)
    top = {r["merchant_id"]: r["est_count"] for r in sketches.approx_top_merchants(clean).collect()}
    known = clean.where("merchant_id IS NOT NULL")
    total = known.count()
    counts = {r[0]: r[1] for r in known.groupBy("merchant_id").count().collect()}
    assert set(top) == {m for m, c in counts.items() if c >= 0.01 * total}


def test_components_match_union_find(spark, mid_dir):
    clean = cleaning.clean_transactions(tables.read_txn_raw(spark, mid_dir))
    got = {r["node_id"]: (r["component_id"], r["component_size"]) for r in network.fraud_network_components(clean).collect()}
    edges = [tuple(r) for r in network.fraud_edges(clean).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    assert got == expected


def test_classifier_beats_chance_on_held_out_rows(spark, mid_dir):
    silver = layers.silver_rows(tables.read_txn_raw(spark, mid_dir), tables.read_merchants(spark, mid_dir))
    scored = models.fraud_classifier(silver)
    assert scored.count() == silver.count()
    assert models.holdout_auc(scored) > 0.75


def test_rule_weights_are_a_distribution(spark, mid_dir):
    silver = layers.silver_rows(tables.read_txn_raw(spark, mid_dir), tables.read_merchants(spark, mid_dir))
    fitted = models.rule_weight_fit(score_transactions(silver, amount_threshold=200, max_daily_txns=5)).collect()
    weights = [r["fitted_weight"] for r in fitted]
    assert len(weights) == 5 and all(w >= 0 for w in weights) and abs(sum(weights) - 1) < 1e-9


def test_generator_is_deterministic_and_seeded(spark):
    a = synth.generate_transactions(spark, 5000, num_accounts=50, num_merchants=20, num_partitions=3)
    b = synth.generate_transactions(spark, 5000, num_accounts=50, num_merchants=20, num_partitions=7)
    c = synth.generate_transactions(spark, 5000, num_accounts=50, num_merchants=20, seed=7)
    assert a.exceptAll(b).count() == 0 and a.exceptAll(c).count() > 0
    clean = cleaning.clean_transactions(a.drop("year", "month", "hour", "day_of_week"))
    assert clean.count() == 5000
    rate = clean.where("is_fraud = 1").count() / 5000
    assert 0.001 < rate < 0.1
    assert clean.agg(F.min("amount")).first()[0] > 0

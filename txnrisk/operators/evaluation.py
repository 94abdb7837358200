"""How well the rules and the score find labelled fraud.

Counts come from one aggregation over the scored rows; only the small
per-rule or per-score tables are reshaped afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.rounding import exact_decimal, round_decimal_half_up
from txnrisk.operators.reports import FRAUD_SUMMARY_SQL
from txnrisk.operators.rules import (
    SCORED_SQL,
    high_amount_rule,
    high_frequency_rule,
    high_zscore_rule,
    night_rule,
    risky_merchant_rule,
    score_expr,
    with_daily_counts,
)
from txnrisk.operators.features import SILVER_SQL

RULE_FLAGS = [
    "flag_high_amount",
    "flag_high_zscore",
    "flag_high_frequency",
    "flag_night_txn",
    "flag_high_risk_merchant",
]
SCORE_ALERT = "score_above_0_5"


def _labelled(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("is_fraud").isin(0, 1))


def rule_precision_recall(scored: DataFrame, alert_score: float = 0.5) -> DataFrame:
    """Per rule (and score above ``alert_score``): flagged rows, caught frauds,
    precision and recall against the label."""
    labelled = _labelled(scored).withColumn(
        SCORE_ALERT, F.when(F.col("fraud_score") > F.lit(alert_score), 1).otherwise(0)
    )
    names = RULE_FLAGS + [SCORE_ALERT]
    sums = labelled.agg(
        F.count_if(F.col("is_fraud") == 1).alias("total_fraud"),
        *[F.count_if(F.col(n) == 1).alias(f"{n}__flagged") for n in names],
        *[
            F.count_if((F.col(n) == 1) & (F.col("is_fraud") == 1)).alias(f"{n}__caught")
            for n in names
        ],
    )
    cells = [
        F.struct(
            F.lit(n).alias("rule"),
            F.col(f"{n}__flagged").alias("flagged"),
            F.col(f"{n}__caught").alias("flagged_fraud"),
        )
        for n in names
    ]
    rows = sums.select(F.explode(F.array(*cells)).alias("r"), "total_fraud").select(
        "r.*", "total_fraud"
    )
    return rows.select(
        "rule",
        "flagged",
        "flagged_fraud",
        "total_fraud",
        F.try_divide(F.col("flagged_fraud").cast("double"), F.col("flagged")).alias("precision"),
        F.try_divide(F.col("flagged_fraud").cast("double"), F.col("total_fraud")).alias("recall"),
    )


def _crossed(value: Column, limits: Sequence[float]) -> Column:
    """How many of the ascending ``limits`` a value exceeds; none for a null."""
    return reduce(add, [F.when(value > limit, 1).otherwise(0) for limit in limits], F.lit(0))


def rule_threshold_backtest(
    silver: DataFrame,
    amount_thresholds: Sequence[float] = (500.0, 1000.0, 2000.0, 5000.0),
    zscore_thresholds: Sequence[float] = (2.0, 2.5, 3.0, 4.0),
    daily_limits: Sequence[int] = (5, 10, 20, 50),
    alert_score: float = 0.5,
) -> DataFrame:
    """Alerts and caught frauds under every combination of the three thresholds.

    Rows are read once: they are first counted by how many thresholds of each
    list they exceed, and the combinations are scored on that small table.
    """
    limits = {
        "amount": sorted({float(t) for t in amount_thresholds}),
        "zscore": sorted({float(t) for t in zscore_thresholds}),
        "daily": sorted({int(t) for t in daily_limits}),
    }
    measures = {
        "amount": F.col("amount"),
        "zscore": F.abs(F.col("amount_zscore")),
        "daily": F.col("daily_txn_count"),
    }
    fraud = F.col("is_fraud") == 1
    others = [night_rule(), risky_merchant_rule()]
    cells = (
        _labelled(with_daily_counts(silver))
        .groupBy(
            *[_crossed(measures[k], limits[k]).alias(k) for k in limits],
            *[rule.flag().alias(rule.name) for rule in others],
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(fraud).alias("frauds"),
            F.sum(F.when(fraud, exact_decimal("amount"))).alias("fraud_amount"),
        )
    )
    weighed = [high_amount_rule(), high_zscore_rule(), high_frequency_rule()]
    for name, rule in zip(limits, weighed):
        tried = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(t).alias("t")) for i, t in enumerate(limits[name])])
        cells = cells.withColumn("_try", F.explode(tried)).withColumns(
            {f"{name}_limit": F.col("_try.t"), rule.name: F.when(F.col(name) > F.col("_try.i"), 1).otherwise(0)}
        )
    alert = score_expr([*weighed, *others]) > alert_score
    none = F.lit(0).cast("long")
    found = cells.groupBy(
        F.col("amount_limit").alias("amount_threshold"),
        F.col("zscore_limit").alias("zscore_threshold"),
        F.col("daily_limit").cast("int").alias("max_daily_txns"),
    ).agg(
        F.coalesce(F.sum(F.when(alert, F.col("rows"))), none).alias("alerts"),
        F.coalesce(F.sum(F.when(alert, F.col("frauds"))), none).alias("caught"),
        F.coalesce(F.sum(F.when(alert, F.col("fraud_amount"))), F.lit(0)).alias("_amount"),
        F.sum("frauds").alias("_frauds"),
    )
    return found.select(
        "amount_threshold",
        "zscore_threshold",
        "max_daily_txns",
        "alerts",
        "caught",
        round_decimal_half_up("_amount", 2).alias("caught_amount"),
        F.try_divide(F.col("caught").cast("double"), F.col("alerts")).alias("precision"),
        F.try_divide(F.col("caught").cast("double"), F.col("_frauds")).alias("recall"),
    )


def score_threshold_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall when alerting at each distinct score value.

    Scores take at most one value per combination of rule flags, so the
    per-score table is tiny and its running sums are cheap.
    """
    per_score = (
        _labelled(scored)
        .where(F.col("fraud_score").isNotNull())
        .groupBy(F.col("fraud_score").alias("score"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("is_fraud") == 1).alias("_frauds"),
        )
    )
    down = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    curve = per_score.select(
        "score",
        F.sum("_rows").over(down).alias("rows_at_or_above"),
        F.sum("_frauds").over(down).alias("fraud_at_or_above"),
        F.sum("_frauds").over(everything).alias("_all_frauds"),
    )
    return curve.select(
        "score",
        "rows_at_or_above",
        "fraud_at_or_above",
        (F.col("fraud_at_or_above") / F.col("rows_at_or_above")).alias("precision"),
        F.try_divide(F.col("fraud_at_or_above").cast("double"), F.col("_all_frauds")).alias(
            "recall"
        ),
    ).orderBy("score")


def gold_silver_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Check that Gold totals equal Silver totals (rows, frauds, fraud amount)."""
    zero = F.lit(0)
    s = silver.select(
        F.lit(1).alias("_silver_rows"),
        F.col("is_fraud").cast("long").alias("_silver_fraud"),
        F.when(F.col("is_fraud") == 1, exact_decimal("amount")).alias("_silver_amount"),
        zero.alias("_gold_rows"),
        zero.cast("long").alias("_gold_txns"),
        zero.cast("long").alias("_gold_fraud"),
        F.lit(None).cast("decimal(38,6)").alias("_gold_amount"),
    )
    g = gold.select(
        zero.alias("_silver_rows"),
        F.lit(None).cast("long").alias("_silver_fraud"),
        F.lit(None).cast("decimal(38,6)").alias("_silver_amount"),
        F.lit(1).alias("_gold_rows"),
        F.col("total_transactions").alias("_gold_txns"),
        F.col("total_fraud").alias("_gold_fraud"),
        exact_decimal("fraud_amount").alias("_gold_amount"),
    )
    t = s.unionByName(g).agg(
        F.sum("_silver_rows").cast("long").alias("silver_rows"),
        F.coalesce(F.sum("_gold_txns"), zero).cast("long").alias("gold_transactions"),
        F.coalesce(F.sum("_silver_fraud"), zero).cast("long").alias("silver_fraud"),
        F.coalesce(F.sum("_gold_fraud"), zero).cast("long").alias("gold_fraud"),
        round_decimal_half_up(F.coalesce(F.sum("_silver_amount"), zero), 2).alias(
            "silver_fraud_amount"
        ),
        round_decimal_half_up(F.coalesce(F.sum("_gold_amount"), zero), 2).alias(
            "gold_fraud_amount"
        ),
        F.sum("_gold_rows").alias("_gold_row_count"),
    )
    matches = (
        (F.col("silver_rows") == F.col("gold_transactions"))
        & (F.col("silver_fraud") == F.col("gold_fraud"))
        & (
            F.abs(F.col("silver_fraud_amount") - F.col("gold_fraud_amount"))
            <= F.col("_gold_row_count") * 0.01 + 1e-9
        )
    )
    return t.select(
        "silver_rows",
        "gold_transactions",
        "silver_fraud",
        "gold_fraud",
        "silver_fraud_amount",
        "gold_fraud_amount",
        matches.alias("matches"),
    )


# Reference SQL (DuckDB, over views txn_raw and merchants).
RULE_PRECISION_RECALL_SQL = f"""
WITH s AS (SELECT * FROM ({SCORED_SQL}) WHERE is_fraud IN (0, 1)),
u AS (
  SELECT 'flag_high_amount' AS rule, flag_high_amount AS f, is_fraud FROM s UNION ALL
  SELECT 'flag_high_zscore', flag_high_zscore, is_fraud FROM s UNION ALL
  SELECT 'flag_high_frequency', flag_high_frequency, is_fraud FROM s UNION ALL
  SELECT 'flag_night_txn', flag_night_txn, is_fraud FROM s UNION ALL
  SELECT 'flag_high_risk_merchant', flag_high_risk_merchant, is_fraud FROM s UNION ALL
  SELECT 'score_above_0_5', CASE WHEN score_bp > 5000 THEN 1 ELSE 0 END, is_fraud FROM s),
c AS (SELECT rule, count(*) FILTER (WHERE f = 1) AS flagged, count(*) FILTER (WHERE f = 1 AND is_fraud = 1) AS flagged_fraud,
        count(*) FILTER (WHERE is_fraud = 1) AS total_fraud FROM u GROUP BY 1)
SELECT rule, flagged, flagged_fraud, total_fraud,
  CASE WHEN flagged > 0 THEN flagged_fraud / flagged END AS precision,
  CASE WHEN total_fraud > 0 THEN flagged_fraud / total_fraud END AS recall
FROM c
"""

SCORE_THRESHOLD_CURVE_SQL = f"""
WITH s AS (SELECT * FROM ({SCORED_SQL}) WHERE is_fraud IN (0, 1) AND fraud_score IS NOT NULL),
v AS (SELECT DISTINCT fraud_score AS score FROM s),
c AS (SELECT v.score, count(*) AS rows_at_or_above,
        count(*) FILTER (WHERE s.is_fraud = 1) AS fraud_at_or_above
      FROM v JOIN s ON s.fraud_score >= v.score GROUP BY 1)
SELECT score, rows_at_or_above, fraud_at_or_above,
  fraud_at_or_above / rows_at_or_above AS precision,
  CASE WHEN (SELECT count(*) FILTER (WHERE is_fraud = 1) FROM s) > 0
       THEN fraud_at_or_above / (SELECT count(*) FILTER (WHERE is_fraud = 1) FROM s) END AS recall
FROM c ORDER BY score
"""

GOLD_SILVER_RECONCILIATION_SQL = f"""
WITH silver AS ({SILVER_SQL}), gold AS ({FRAUD_SUMMARY_SQL}),
a AS (SELECT count(*) AS silver_rows, CAST(coalesce(sum(is_fraud), 0) AS BIGINT) AS silver_fraud,
        (coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(round(amount * 1000000) AS HUGEINT) END),
                  0) + 5000) // 10000 AS sc
      FROM silver),
b AS (SELECT CAST(coalesce(sum(total_transactions), 0) AS BIGINT) AS gold_transactions,
        CAST(coalesce(sum(total_fraud), 0) AS BIGINT) AS gold_fraud,
        coalesce(sum(CAST(round(fraud_amount * 100) AS HUGEINT)), 0) AS gc, count(*) AS gr
      FROM gold)
SELECT silver_rows, gold_transactions, silver_fraud, gold_fraud,
  CAST(sc AS DOUBLE) / 100 AS silver_fraud_amount, CAST(gc AS DOUBLE) / 100 AS gold_fraud_amount,
  silver_rows = gold_transactions AND silver_fraud = gold_fraud AND abs(sc - gc) <= gr AS matches
FROM a, b
"""

_SCORE_SQL = """round((2500 * (CASE WHEN amount > a THEN 1 ELSE 0 END)
  + 3000 * (CASE WHEN abs(amount_zscore) > z THEN 1 ELSE 0 END)
  + 1500 * (CASE WHEN n > d THEN 1 ELSE 0 END) + 1000 * is_night
  + 2000 * (CASE WHEN merchant_risk_level = 'high' THEN 1 ELSE 0 END)) / 10000.0, 4)"""
RULE_THRESHOLD_BACKTEST_SQL = f"""
WITH s AS (SELECT *, CASE WHEN transaction_date IS NOT NULL THEN
    count(*) OVER (PARTITION BY account_id, transaction_date) END AS n FROM ({SILVER_SQL})),
tried AS (SELECT * FROM unnest([500.0, 1000.0, 2000.0, 5000.0]) a(a), unnest([2.0, 2.5, 3.0, 4.0]) z(z),
  unnest([5, 10, 20, 50]) d(d)),
scored AS (SELECT a, z, d, is_fraud, amount, {_SCORE_SQL} > 0.5 AS alert FROM s, tried WHERE is_fraud IN (0, 1))
SELECT CAST(a AS DOUBLE) AS amount_threshold, CAST(z AS DOUBLE) AS zscore_threshold, d AS max_daily_txns,
  count(*) FILTER (alert) AS alerts, count(*) FILTER (alert AND is_fraud = 1) AS caught,
  CAST(round(coalesce(sum(CAST(amount AS DECIMAL(18, 6))) FILTER (alert AND is_fraud = 1), 0), 2) AS DOUBLE)
    AS caught_amount,
  count(*) FILTER (alert AND is_fraud = 1) / nullif(count(*) FILTER (alert), 0) AS precision,
  count(*) FILTER (alert AND is_fraud = 1) / nullif(count(*) FILTER (is_fraud = 1), 0) AS recall
FROM scored GROUP BY a, z, d
"""

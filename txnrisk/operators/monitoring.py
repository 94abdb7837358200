"""Tables that fraud and merchant monitoring works from day by day.

All are grouped aggregations that combine partial results before the shuffle.
A hot account or merchant is first reduced to its days, customers or
transactions, so no task receives all of its rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.parsing import parse_label_text
from txnrisk.functions.rounding import exact_decimal, round_decimal_half_up
from txnrisk.operators.cleaning import CLEAN_TRANSACTIONS_SQL, NORMALIZE_TYPES_SQL
from txnrisk.operators.rules import SCORED_SQL, default_rules

REVIEW_SCORE = 0.3
SPIKE_MULTIPLE = 3
SPIKE_WEIGHT = 0.30


def merchant_daily_activity(clean: DataFrame) -> DataFrame:
    """Per merchant id (null is one group) and event date: rows, amount, frauds and accounts."""
    return (
        clean.where(F.col("transaction_date").isNotNull())
        .groupBy("merchant_id", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            round_decimal_half_up(F.sum(exact_decimal("amount")), 2).alias("total_amount"),
            F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
            F.countDistinct("account_id").alias("distinct_accounts"),
        )
    )


def common_compromise_merchants(clean: DataFrame) -> DataFrame:
    """Per merchant: its customers, and how many had their first fraud after buying there.

    Only genuine purchases (label 0) make a customer.  A high ``share`` points
    to a place where card data may have been stolen.
    """
    timed = clean.where(F.col("transaction_timestamp").isNotNull())
    first_frauds = (
        timed.where(F.col("is_fraud") == 1)
        .groupBy("account_id")
        .agg(F.min("transaction_timestamp").alias("first_fraud"))
    )
    customers = (
        timed.where((F.col("is_fraud") == 0) & F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", "account_id")
        .agg(F.min("transaction_timestamp").alias("first_visit"))
    )
    return (
        customers.join(first_frauds, "account_id", "left")
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(F.col("first_visit") < F.col("first_fraud")).alias("later_defrauded"),
        )
        .withColumn("share", F.col("later_defrauded") / F.col("accounts"))
    )


def fraud_review_cases(
    scored: DataFrame, accounts: DataFrame, review_score: float = REVIEW_SCORE
) -> DataFrame:
    """One case per account and date with a transaction scored above ``review_score``.

    A case tells which rules fired on the suspicious transactions and what else
    the account did that day.  Rows of one transaction, as a repeated merchant
    entry makes them, count once.
    """
    flags = [rule.name for rule in default_rules()]
    suspicious = F.col("fraud_score") > review_score
    transactions = scored.groupBy("account_id", "transaction_date", "transaction_id").agg(
        F.max(suspicious).alias("suspicious"),
        F.max("fraud_score").alias("top_score"),
        *[F.max(F.when(suspicious, F.col(f)).otherwise(0)).alias(f) for f in flags],
        F.max("amount").alias("amount"),
    )
    cases = (
        transactions.groupBy("account_id", "transaction_date")
        .agg(
            F.count_if("suspicious").alias("review_txns"),
            F.max("top_score").alias("top_score"),
            *[F.max(f).alias(f) for f in flags],
            F.count(F.lit(1)).alias("day_txns"),
            round_decimal_half_up(F.sum(exact_decimal("amount")), 2).alias("day_amount"),
        )
        .where("review_txns > 0")
    )
    return cases.join(accounts.select("account_id", "status"), "account_id", "left").select(
        "account_id",
        "transaction_date",
        "status",
        "review_txns",
        "top_score",
        *flags,
        "day_txns",
        "day_amount",
    )


def rolling_window_alerts(
    scored: DataFrame, multiple: float = SPIKE_MULTIPLE, weight: float = SPIKE_WEIGHT
) -> DataFrame:
    """Scored Silver rows whose amount is over ``multiple`` times the account's rolling average.

    ``alert_score`` adds ``weight`` to the fraud score.  Amounts are compared as
    decimal numbers, so three times 0.30 is not below 0.90.
    """
    money = lambda c: F.col(c).try_cast("decimal(16,6)")
    limit = money("rolling_avg_amount") * F.lit(Decimal(str(multiple)))
    alert = exact_decimal("fraud_score") + F.lit(Decimal(str(weight)))
    return scored.where(money("amount") > limit).select(
        "transaction_id",
        "account_id",
        "merchant_id",
        "transaction_timestamp",
        "amount",
        "rolling_avg_amount",
        "rolling_count",
        "fraud_score",
        round_decimal_half_up(alert, 4).alias("alert_score"),
    )


def arrival_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per arrival date: landed rows, missing values, labels, and rows that cleaning kept."""
    day = F.to_date("received_at").alias("arrival_date")
    label = parse_label_text("is_fraud")
    counts = {
        "row_count": F.lit(True),
        "null_transaction_ids": F.col("transaction_id").isNull(),
        "null_account_ids": F.col("account_id").isNull(),
        "null_amounts": F.col("amount").isNull(),
        "fraud_rows": label == 1,
        "legit_rows": label == 0,
        "other_label_rows": ~F.coalesce(label.isin(0, 1), F.lit(False)),
    }
    landed = raw.groupBy(day).agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    kept = clean.groupBy(day.alias("_kept_date")).agg(F.count(F.lit(1)).alias("kept_rows"))
    same_day = F.col("arrival_date").eqNullSafe(F.col("_kept_date"))
    return landed.join(kept, same_day, "left").drop("_kept_date").fillna(0, ["kept_rows"])


def merchant_master_audit(clean: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchant ids that are registered several times or not at all, and what that does to Silver.

    An id with k entries turns each of its transactions into k Silver rows.
    Both tables are first reduced to one row per id.
    """
    entry, risk = F.struct(*sorted(merchants.columns)), F.struct("merchant_risk_level")
    master = (
        merchants.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("master_rows"),
            (F.min(entry) != F.max(entry)).alias("_conflict"),
            (F.min(risk) != F.max(risk)).alias("risk_differs"),
        )
    )
    fraud_amount = F.when(F.col("is_fraud") == 1, exact_decimal("amount"))
    bought = (
        clean.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count("*").alias("txn_count"), F.sum(fraud_amount).alias("_fraud_amount"))
    )
    zero = F.lit(0).cast("long")
    rows = F.coalesce("master_rows", zero)
    extra = F.greatest(rows - 1, zero)
    problem = F.when(rows == 0, "unknown").when(F.col("_conflict"), "conflicting").otherwise("repeated")
    return (
        master.join(bought, "merchant_id", "full")
        .where(rows != 1)
        .select(
            "merchant_id",
            problem.alias("problem"),
            rows.alias("master_rows"),
            F.coalesce("risk_differs", F.lit(False)).alias("risk_differs"),
            F.coalesce("txn_count", zero).alias("txn_count"),
            (F.coalesce("txn_count", zero) * extra).alias("extra_rows"),
            round_decimal_half_up(
                F.coalesce("_fraud_amount", F.lit(0)) * extra.cast("decimal(10,0)"), 2
            ).alias("extra_fraud_amount"),
        )
    )


# Reference SQL (DuckDB, over views txn_raw, merchants and accounts).
_CLEAN_EXACT_SQL = f"""
SELECT *, CAST(round(amount * 1000000) AS HUGEINT) AS a6 FROM ({CLEAN_TRANSACTIONS_SQL})
"""

MERCHANT_DAILY_ACTIVITY_SQL = f"""
SELECT merchant_id, transaction_date, count(*) AS txn_count,
  CAST((sum(a6) + 5000) // 10000 AS DOUBLE) / 100 AS total_amount,
  count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns,
  count(DISTINCT account_id) AS distinct_accounts
FROM ({_CLEAN_EXACT_SQL}) WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

COMMON_COMPROMISE_MERCHANTS_SQL = f"""
WITH clean AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE transaction_timestamp IS NOT NULL),
fraud AS (SELECT account_id, min(transaction_timestamp) AS t FROM clean WHERE is_fraud = 1 GROUP BY 1),
found AS (
  SELECT merchant_id, count(DISTINCT c.account_id) AS accounts,
    count(DISTINCT CASE WHEN c.transaction_timestamp < f.t THEN c.account_id END) AS later_defrauded
  FROM clean c LEFT JOIN fraud f ON c.account_id = f.account_id
  WHERE is_fraud = 0 AND merchant_id IS NOT NULL GROUP BY 1)
SELECT *, later_defrauded / accounts AS share FROM found
"""

_FLAGS_SQL = """flag_high_amount flag_high_zscore flag_high_frequency flag_night_txn
flag_high_risk_merchant""".split()

FRAUD_REVIEW_CASES_SQL = f"""
WITH scored AS MATERIALIZED ({SCORED_SQL}),
days AS (
  SELECT account_id, transaction_date, count(*) AS day_txns,
    CAST((sum(a6) + 5000) // 10000 AS DOUBLE) / 100 AS day_amount
  FROM ({_CLEAN_EXACT_SQL}) GROUP BY 1, 2),
cases AS (
  SELECT account_id, transaction_date, count(DISTINCT transaction_id) AS review_txns,
    max(fraud_score) AS top_score, {", ".join(f"max({f}) AS {f}" for f in _FLAGS_SQL)}
  FROM scored WHERE fraud_score > 0.3 GROUP BY 1, 2)
SELECT c.account_id, c.transaction_date, a.status, review_txns, top_score,
  {", ".join(_FLAGS_SQL)}, day_txns, day_amount
FROM cases c JOIN days d ON c.account_id = d.account_id
  AND c.transaction_date IS NOT DISTINCT FROM d.transaction_date
LEFT JOIN accounts a ON c.account_id = a.account_id
"""

ROLLING_WINDOW_ALERTS_SQL = f"""
SELECT transaction_id, account_id, merchant_id, transaction_timestamp, amount, rolling_avg_amount,
  rolling_count, fraud_score, round(fraud_score + 0.30, 4) AS alert_score
FROM ({SCORED_SQL})
WHERE CAST(round(amount * 1000000) AS HUGEINT) > 3 * CAST(round(rolling_avg_amount * 1000000) AS HUGEINT)
"""

ARRIVAL_REPORT_SQL = f"""
WITH typed AS ({NORMALIZE_TYPES_SQL}),
raw AS (
  SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS row_count,
    count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_ids,
    count(*) FILTER (WHERE account_id IS NULL) AS null_account_ids,
    count(*) FILTER (WHERE amount IS NULL) AS null_amounts
  FROM txn_raw GROUP BY 1),
labels AS (
  SELECT CAST(received_at AS DATE) AS arrival_date, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
    count(*) FILTER (WHERE is_fraud = 0) AS legit_rows,
    count(*) FILTER (WHERE is_fraud IS NULL OR is_fraud NOT IN (0, 1)) AS other_label_rows
  FROM typed GROUP BY 1),
kept AS (
  SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS kept_rows
  FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY 1)
SELECT raw.*, fraud_rows, legit_rows, other_label_rows, coalesce(kept_rows, 0) AS kept_rows
FROM raw JOIN labels USING (arrival_date) LEFT JOIN kept USING (arrival_date)
"""

MERCHANT_MASTER_AUDIT_SQL = f"""
WITH m AS (SELECT merchant_id, count(*) AS master_rows, count(DISTINCT merchants) AS entries,
    count(DISTINCT coalesce('=' || merchant_risk_level, '')) > 1 AS risk_differs
  FROM merchants WHERE merchant_id IS NOT NULL GROUP BY 1),
t AS (SELECT merchant_id, count(*) AS n, coalesce(sum(a6) FILTER (WHERE is_fraud = 1), 0) AS f6
  FROM ({_CLEAN_EXACT_SQL}) WHERE merchant_id IS NOT NULL GROUP BY 1),
j AS (SELECT merchant_id, coalesce(master_rows, 0) AS k, entries, coalesce(risk_differs, false) AS differs,
    coalesce(n, 0) AS n, coalesce(f6, 0) AS f6 FROM m FULL JOIN t USING (merchant_id))
SELECT merchant_id,
  CASE WHEN k = 0 THEN 'unknown' WHEN entries = 1 THEN 'repeated' ELSE 'conflicting' END AS problem,
  k AS master_rows, differs AS risk_differs, n AS txn_count, n * greatest(k - 1, 0) AS extra_rows,
  CAST((f6 * greatest(k - 1, 0) + 5000) // 10000 AS DOUBLE) / 100 AS extra_fraud_amount
FROM j WHERE k != 1
"""

"""Per-account, per-merchant and per-day activity profiles, and late arrivals.

All are grouped aggregations with map-side partial aggregation; distinct
counts are planned by Spark on (group, value) pairs first, so a hot account
or merchant is spread over its distinct values rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.calendar import ntz_epoch_micros
from txnrisk.functions.parsing import parse_timestamp_text
from txnrisk.functions.rounding import exact_decimal, half_up_ratio, round_decimal_half_up
from txnrisk.operators.cleaning import CLEAN_TRANSACTIONS_SQL

DEFAULT_LATE_SECONDS = 86_400


def account_detail(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """One profile row per account seen in clean transactions, with its master data."""
    activity = clean.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
        round_decimal_half_up(F.sum(exact_decimal("amount")), 2).alias("total_amount"),
        F.min("transaction_timestamp").alias("first_txn_at"),
        F.max("transaction_timestamp").alias("last_txn_at"),
        F.countDistinct("merchant_id").alias("distinct_merchants"),
        F.countDistinct("country").alias("distinct_countries"),
    )
    master = accounts.select("account_id", "account_type", "home_country", "status").where(
        F.col("account_id").isNotNull()
    )
    joined = activity.join(master, "account_id", "left")
    return joined.select(
        "account_id",
        "account_type",
        "home_country",
        "status",
        "txn_count",
        "fraud_txns",
        "total_amount",
        "first_txn_at",
        "last_txn_at",
        "distinct_merchants",
        "distinct_countries",
    )


def merchant_risk_profile(clean: DataFrame, merchants: DataFrame) -> DataFrame:
    """Volume, fraud rate, amount and customers per merchant id, and whether
    the merchant is registered (repeated merchant rows count once)."""
    activity = clean.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
        F.sum(exact_decimal("amount")).alias("_amount"),
        F.countDistinct("account_id").alias("distinct_accounts"),
    )
    registered = (
        merchants.select("merchant_id")
        .where(F.col("merchant_id").isNotNull())
        .distinct()
        .withColumn("_registered", F.lit(True))
    )
    joined = activity.join(registered, "merchant_id", "left")
    return joined.select(
        "merchant_id",
        "txn_count",
        "fraud_txns",
        half_up_ratio("fraud_txns", "txn_count", 6).alias("fraud_rate"),
        round_decimal_half_up("_amount", 2).alias("total_amount"),
        "distinct_accounts",
        F.coalesce(F.col("_registered"), F.lit(False)).alias("registered"),
    )


def account_daily_activity(clean: DataFrame) -> DataFrame:
    """Per account and event date: rows, total and largest amount, merchants."""
    return (
        clean.where(F.col("transaction_date").isNotNull())
        .groupBy("account_id", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            round_decimal_half_up(F.sum(exact_decimal("amount")), 2).alias("total_amount"),
            F.max("amount").alias("max_amount"),
            F.countDistinct("merchant_id").alias("distinct_merchants"),
        )
    )


def late_arrivals(raw: DataFrame, delay_seconds: int = DEFAULT_LATE_SECONDS) -> DataFrame:
    """Raw rows that landed more than ``delay_seconds`` after their event time."""
    event = parse_timestamp_text("transaction_timestamp")
    timed = raw.select(
        "transaction_id",
        "account_id",
        event.alias("event_time"),
        "received_at",
    ).where(F.col("event_time").isNotNull())
    lag_micros = ntz_epoch_micros("received_at") - F.unix_micros("event_time")
    return timed.where(lag_micros > F.lit(delay_seconds * 1_000_000)).select(
        "transaction_id",
        "account_id",
        "event_time",
        "received_at",
        F.call_function("div", lag_micros, F.lit(1_000_000)).alias("delay_seconds"),
    )


# Reference SQL (DuckDB, over views txn_raw, merchants and accounts).
ACCOUNT_DETAIL_SQL = f"""
WITH clean AS (SELECT *, CAST(round(amount * 1000000) AS HUGEINT) AS a6
               FROM ({CLEAN_TRANSACTIONS_SQL})),
a AS (SELECT account_id, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns,
        CAST((sum(a6) + 5000) // 10000 AS DOUBLE) / 100 AS total_amount,
        min(transaction_timestamp) AS first_txn_at, max(transaction_timestamp) AS last_txn_at,
        count(DISTINCT merchant_id) AS distinct_merchants,
        count(DISTINCT country) AS distinct_countries
      FROM clean GROUP BY 1)
SELECT a.account_id, m.account_type, m.home_country, m.status, a.txn_count, a.fraud_txns,
       a.total_amount, a.first_txn_at, a.last_txn_at, a.distinct_merchants, a.distinct_countries
FROM a LEFT JOIN accounts m ON a.account_id = m.account_id
"""

MERCHANT_RISK_PROFILE_SQL = f"""
WITH clean AS (SELECT *, CAST(round(amount * 1000000) AS HUGEINT) AS a6
               FROM ({CLEAN_TRANSACTIONS_SQL})),
a AS (SELECT merchant_id, count(*) AS txn_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns,
        sum(a6) AS s6, count(DISTINCT account_id) AS distinct_accounts
      FROM clean GROUP BY 1)
SELECT merchant_id, txn_count, fraud_txns,
  CAST((2 * CAST(fraud_txns AS HUGEINT) * 1000000 + txn_count) // (2 * txn_count) AS DOUBLE)
    / 1000000 AS fraud_rate,
  CAST((s6 + 5000) // 10000 AS DOUBLE) / 100 AS total_amount, distinct_accounts,
  coalesce(merchant_id IN (SELECT merchant_id FROM merchants), false) AS registered
FROM a
"""

ACCOUNT_DAILY_ACTIVITY_SQL = f"""
WITH clean AS (SELECT *, CAST(round(amount * 1000000) AS HUGEINT) AS a6
               FROM ({CLEAN_TRANSACTIONS_SQL}))
SELECT account_id, transaction_date, count(*) AS txn_count,
  CAST((sum(a6) + 5000) // 10000 AS DOUBLE) / 100 AS total_amount,
  max(amount) AS max_amount, count(DISTINCT merchant_id) AS distinct_merchants
FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = r"""
WITH t AS (
  SELECT transaction_id, account_id, received_at,
    CASE WHEN regexp_matches(transaction_timestamp,
           '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM txn_raw)
SELECT transaction_id, account_id, event_time, received_at,
  CAST(trunc(date_diff('microsecond', event_time, received_at) / 1000000) AS BIGINT)
    AS delay_seconds
FROM t
WHERE event_time IS NOT NULL AND date_diff('microsecond', event_time, received_at) > 86400000000
"""

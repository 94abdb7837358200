"""In-memory plans of the three layers; the stored variants build on these.

Silver = clean transactions + rolling account statistics + account z-score,
then merchant attributes.  Statistics are computed before the merchant join,
so join copies never change them.  Gold = the rule-scored Silver rows
summarised per merchant category and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.calendar import utc_day_of_week, utc_hour, utc_month, utc_year
from txnrisk.functions.parsing import parse_timestamp_text
from txnrisk.operators.cleaning import clean_transactions, dated
from txnrisk.operators.features import (
    DEFAULT_WINDOW_DAYS,
    merchant_enrich,
    with_account_features,
    with_amount_zscore,
)
from txnrisk.operators.reports import fraud_summary
from txnrisk.operators.rules import (
    DEFAULT_AMOUNT_THRESHOLD,
    DEFAULT_MAX_DAILY_TXNS,
    DEFAULT_ZSCORE_THRESHOLD,
    score_transactions,
)
from txnrisk.sources.schemas import BRONZE_COLUMNS, GOLD_COLUMNS, RAW_COLUMNS, SILVER_COLUMNS
from txnrisk.sources.storage import cut_lineage



def bronze_rows(raw: DataFrame) -> DataFrame:
    """Raw rows unchanged plus ``year``, ``month``, ``hour`` and ``day_of_week``
    of the event time (NULL when the text does not parse)."""
    ts = (
        parse_timestamp_text("transaction_timestamp")
        if "transaction_timestamp" in raw.columns
        else F.lit(None).cast("timestamp")
    )
    calendar = ["year", "month", "hour", "day_of_week"]
    with_parts = raw.withColumn("_ts", ts).select(
        *[c for c in raw.columns if c not in calendar],
        utc_year("_ts").alias("year"),
        utc_month("_ts").alias("month"),
        utc_hour("_ts").alias("hour"),
        utc_day_of_week("_ts").alias("day_of_week"),
    )
    ordered = [c for c in BRONZE_COLUMNS if c in with_parts.columns]
    return with_parts.select(*ordered, *[c for c in with_parts.columns if c not in ordered])


def clean_rows(raw: DataFrame) -> DataFrame:
    """Clean rows, stored once because several steps read them."""
    raw_cols = [c for c in raw.columns if c not in ("year", "month", "hour", "day_of_week")]
    return cut_lineage(clean_transactions(raw.select(*raw_cols)), "clean")


def silver_rows(
    raw: DataFrame, merchants: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Silver rows from raw (or Bronze) transactions and the merchant table."""
    return featured_rows(clean_rows(raw), merchants, window_days)


def featured_rows(
    clean: DataFrame, merchants: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Silver rows from stored clean rows, which several steps read.

    What follows from the event time is derived again after the rows have moved.
    """
    featured = dated(with_account_features(clean.select(*RAW_COLUMNS), window_days))
    return merchant_enrich(featured, merchants, counted=clean).select(*SILVER_COLUMNS)


def merchant_rows(raw: DataFrame, merchants: DataFrame) -> DataFrame:
    """Silver without its account statistics, for reports that read none."""
    return merchant_enrich(clean_rows(raw), merchants)


def scoring_rows(raw: DataFrame, merchants: DataFrame) -> DataFrame:
    """Silver without its rolling statistics: what the fraud rules read."""
    return scoring_features(clean_rows(raw), merchants)


def scoring_features(clean: DataFrame, merchants: DataFrame) -> DataFrame:
    """What the fraud rules read, from stored clean rows."""
    return merchant_enrich(with_amount_zscore(clean), merchants, counted=clean)


def gold_rows(
    silver: DataFrame,
    amount_threshold: float = DEFAULT_AMOUNT_THRESHOLD,
    zscore_threshold: float = DEFAULT_ZSCORE_THRESHOLD,
    max_daily_txns: int = DEFAULT_MAX_DAILY_TXNS,
) -> DataFrame:
    """Gold rows: the fraud summary of rule-scored Silver rows."""
    scored = score_transactions(silver, amount_threshold, zscore_threshold, max_daily_txns)
    return fraud_summary(scored).select(*GOLD_COLUMNS)


BRONZE_FIRST_ARRIVAL_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at NULLS LAST, account_id NULLS LAST, merchant_id NULLS LAST,
             amount NULLS LAST, is_fraud NULLS LAST, risk_score NULLS LAST,
             transaction_timestamp NULLS LAST, transaction_date NULLS LAST,
             merchant_category NULLS LAST, transaction_type NULLS LAST,
             channel NULLS LAST, country NULLS LAST) AS rn
  FROM txn_raw WHERE transaction_id IS NOT NULL),
first AS (SELECT * EXCLUDE (rn),
  CASE WHEN regexp_matches(transaction_timestamp,
         '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
       THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM ranked WHERE rn = 1)
SELECT transaction_id, account_id, merchant_id, amount, is_fraud, risk_score,
  transaction_timestamp, transaction_date, merchant_category, transaction_type, channel,
  country, received_at, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week
FROM first
"""

BRONZE_ROWS_SQL = r"""
WITH t AS (SELECT *,
  CASE WHEN regexp_matches(transaction_timestamp,
         '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
       THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM txn_raw)
SELECT transaction_id, account_id, merchant_id, amount, is_fraud, risk_score,
  transaction_timestamp, transaction_date, merchant_category, transaction_type, channel,
  country, received_at, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week
FROM t
"""

PARTITION_COUNTS_SQL = f"""
SELECT year, month, count(*) AS count FROM ({BRONZE_ROWS_SQL})
GROUP BY 1, 2 ORDER BY year NULLS FIRST, month NULLS FIRST
"""

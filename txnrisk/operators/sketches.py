"""Approximate aggregates with bounded memory per group.

* Distinct accounts use HyperLogLog++ (``approx_count_distinct``); a group's
  sketch has a fixed size whatever the group's row count, and partial
  sketches merge on the map side.
* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``)
  with a rank error of at most ``1 / accuracy``.
* Heavy-hitter merchants are counted exactly per merchant (the merchant
  dimension is bounded and the count is pre-aggregated), then kept when
  they reach the support threshold; exact counts are within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import CLEAN_TRANSACTIONS_SQL

DEFAULT_RSD = 0.01
DEFAULT_QUANTILE_ACCURACY = 10_000
DEFAULT_SUPPORT = 0.01
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_accounts(clean: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct accounts per category, year and month."""
    return clean.groupBy("merchant_category", "year", "month").agg(
        F.approx_count_distinct("account_id", rsd).alias("distinct_accounts")
    )


def approx_amount_quantiles(
    clean: DataFrame, accuracy: int = DEFAULT_QUANTILE_ACCURACY
) -> DataFrame:
    """Exact row count and approximate median, p90 and p99 of amount per category."""
    q = F.percentile_approx("amount", list(QUANTILES), accuracy)
    return (
        clean.groupBy("merchant_category")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select(
            "merchant_category",
            "n_rows",
            F.col("_q")[0].alias("p50_amount"),
            F.col("_q")[1].alias("p90_amount"),
            F.col("_q")[2].alias("p99_amount"),
        )
    )


def approx_top_merchants(clean: DataFrame, support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Merchants taking at least ``support`` of the rows with a merchant id."""
    known = clean.where(F.col("merchant_id").isNotNull())
    counts = known.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = known.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return counts.where(F.col("est_count") >= F.lit(support * total)).orderBy(
        F.col("est_count").desc(), "merchant_id"
    )


# Reference SQL (DuckDB, over txn_raw): the exact figures the estimates approximate.
EXACT_DISTINCT_ACCOUNTS_SQL = f"""
SELECT merchant_category, year, month, count(DISTINCT account_id) AS distinct_accounts
FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY ALL
"""

EXACT_TOP_MERCHANTS_SQL = f"""
WITH c AS (SELECT merchant_id FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE merchant_id IS NOT NULL)
SELECT merchant_id, count(*) AS est_count FROM c GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM c)
ORDER BY est_count DESC, merchant_id
"""

"""Summaries and reports over scored Silver rows and the Gold table.

Gold is one row per merchant category and month, so it stays small however
large the transaction table grows; reports over Gold are cheap.  Reports
over Silver are grouped aggregations that Spark pre-aggregates on the map
side.  Money sums are exact decimals and every stated rounding is half up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.rounding import exact_decimal, half_up_ratio, round_decimal_half_up
from txnrisk.operators.rules import SCORED_SQL
from txnrisk.operators.features import SILVER_SQL
from txnrisk.sources.schemas import GOLD_COLUMNS

HIGH_RISK_SCORE = 0.5
GOLD_KEYS = ["merchant_category", "year", "month"]


def _fraud_amount_sum():
    return F.sum(F.when(F.col("is_fraud") == 1, exact_decimal("amount")))


def fraud_summary(
    scored: DataFrame, high_risk_score: float = HIGH_RISK_SCORE, by: Sequence[str] = ()
) -> DataFrame:
    """Gold: volumes, labelled fraud, score and fraud amount per category and month.

    Fraud counts, amounts and rates use the label ``is_fraud``; only
    ``avg_fraud_score`` and ``high_risk_count`` use the rule score.  ``by`` names
    further columns, each value of which gets a summary of its own.
    """
    grouped = scored.groupBy(*by, *GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_fraud").cast("long").alias("total_fraud"),
        F.sum(exact_decimal("amount")).alias("_amount_sum"),
        F.count("amount").alias("_amount_n"),
        F.sum(exact_decimal("fraud_score")).alias("_score_sum"),
        F.count("fraud_score").alias("_score_n"),
        F.count_if(F.col("fraud_score") > F.lit(high_risk_score)).alias("high_risk_count"),
        _fraud_amount_sum().alias("_fraud_amount"),
    )
    return grouped.select(
        *by,
        *GOLD_KEYS,
        "total_transactions",
        "total_fraud",
        half_up_ratio("_amount_sum", "_amount_n", 2).alias("avg_amount"),
        half_up_ratio("_score_sum", "_score_n", 4).alias("avg_fraud_score"),
        "high_risk_count",
        round_decimal_half_up(F.coalesce(F.col("_fraud_amount"), F.lit(0)), 2).alias(
            "fraud_amount"
        ),
        half_up_ratio("total_fraud", "total_transactions", 6).alias("fraud_rate"),
    ).orderBy(*by, "year", "month", "merchant_category")


# --------------------------------------------------------------------------
# Dashboard roll-ups over Gold
# --------------------------------------------------------------------------


def overview_kpis(gold: DataFrame) -> DataFrame:
    """One row: transactions, frauds, weighted fraud % and fraud amount."""
    sums = gold.agg(
        F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce(F.sum("total_fraud"), F.lit(0)).cast("long").alias("total_fraud"),
        F.coalesce(F.sum(exact_decimal("fraud_amount")), F.lit(0)).alias("_fraud_amount"),
    )
    return sums.select(
        "total_transactions",
        "total_fraud",
        half_up_ratio(F.col("total_fraud") * 100, "total_transactions", 2).alias("fraud_rate_pct"),
        round_decimal_half_up("_fraud_amount", 2).alias("fraud_amount"),
    )


def category_volume(gold: DataFrame) -> DataFrame:
    """Total transactions per category, smallest first."""
    return (
        gold.where(F.col("merchant_category").isNotNull())
        .groupBy("merchant_category")
        .agg(F.sum("total_transactions").cast("long").alias("total"))
        .orderBy("total", "merchant_category")
    )


def monthly_fraud_trend(gold: DataFrame) -> DataFrame:
    """Frauds and transactions per calendar month with a 'YYYY-MM' label."""
    return (
        gold.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.sum("total_fraud").cast("long").alias("fraud"),
            F.sum("total_transactions").cast("long").alias("total"),
        )
        .select(
            "year",
            "month",
            F.format_string("%d-%02d", "year", "month").alias("period"),
            "fraud",
            "total",
        )
        .orderBy("year", "month")
    )


def fraud_rate_pivot(gold: DataFrame, months: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """Category x month matrix of the unweighted mean fraud rate, gaps 0.0.

    The same month of different years is merged.  Written as one
    conditional aggregation per month, so no pivot-value discovery job runs.
    """
    cells = [
        F.coalesce(
            F.avg(F.when(F.col("month") == F.lit(m), F.col("fraud_rate"))), F.lit(0.0)
        ).alias(f"m{m:02d}")
        for m in months
    ]
    return (
        gold.where(F.col("merchant_category").isNotNull())
        .groupBy("merchant_category")
        .agg(*cells)
        .orderBy("merchant_category")
    )


def category_fraud_amount(gold: DataFrame) -> DataFrame:
    """Fraud amount and unweighted mean Gold score per category, largest first."""
    return (
        gold.where(F.col("merchant_category").isNotNull())
        .groupBy("merchant_category")
        .agg(
            round_decimal_half_up(F.sum(exact_decimal("fraud_amount")), 2).alias("fraud_amount"),
            F.avg("avg_fraud_score").alias("avg_score"),
        )
        .orderBy(F.col("fraud_amount").desc(), "merchant_category")
    )


def distinct_categories(gold: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL categories (code point order)."""
    return (
        gold.where(F.col("merchant_category").isNotNull())
        .select("merchant_category")
        .distinct()
        .orderBy("merchant_category")
    )


def category_filter(gold: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Gold rows of the listed categories (exact text); default all non-NULL ones."""
    if categories is None:
        return gold.where(F.col("merchant_category").isNotNull())
    if len(categories) == 0:
        return gold.where(F.lit(False))
    return gold.where(F.col("merchant_category").isin(list(categories)))


def gold_detail_ranked(gold: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Selected Gold rows with their position by fraud rate (highest first).

    Gold holds one row per category and month, so numbering it in a single
    ordered window is bounded work.
    """
    order = Window.orderBy(
        F.col("fraud_rate").desc_nulls_last(), "merchant_category", "year", "month"
    )
    chosen = category_filter(gold, categories)
    return chosen.select(*GOLD_COLUMNS, F.row_number().over(order).alias("position")).orderBy(
        "position"
    )


def top_risk_category_months(gold: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` category-months with the highest fraud rate."""
    return (
        gold.orderBy(F.col("fraud_rate").desc_nulls_last(), "merchant_category", "year", "month")
        .limit(k)
        .select(
            "merchant_category",
            "year",
            "month",
            "total_transactions",
            "total_fraud",
            round_decimal_half_up(exact_decimal("fraud_rate") * 100, 4).alias("fraud_rate_pct"),
            "avg_fraud_score",
            "fraud_amount",
            "high_risk_count",
        )
    )


# --------------------------------------------------------------------------
# Reports over Silver and scored rows
# --------------------------------------------------------------------------


def top_fraud_accounts(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest labelled fraud amount."""
    per_account = silver.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_txns"),
        _fraud_amount_sum().alias("_fraud_amount"),
        F.sum(exact_decimal("amount")).alias("_amount_sum"),
        F.count("amount").alias("_amount_n"),
        F.sum(exact_decimal("risk_score")).alias("_risk_sum"),
        F.count("risk_score").alias("_risk_n"),
    )
    return (
        per_account.where(F.col("fraud_txns") > 0)
        .select(
            "account_id",
            "total_txns",
            "fraud_txns",
            round_decimal_half_up("_fraud_amount", 2).alias("fraud_amount"),
            half_up_ratio("_amount_sum", "_amount_n", 2).alias("avg_amount"),
            half_up_ratio("_risk_sum", "_risk_n", 4).alias("avg_risk_score"),
        )
        .orderBy(F.col("fraud_amount").desc(), "account_id")
        .limit(k)
    )


def hourly_fraud(silver: DataFrame) -> DataFrame:
    """Transactions, labelled frauds and fraud % per hour of day."""
    return (
        silver.groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            F.sum("is_fraud").cast("long").alias("fraud_txns"),
        )
        .select(
            "hour",
            "total_txns",
            "fraud_txns",
            half_up_ratio(F.col("fraud_txns") * 100, "total_txns", 2).alias("fraud_rate_pct"),
        )
        .orderBy("hour")
    )


def channel_weekend_fraud(silver: DataFrame) -> DataFrame:
    """Fraud volume, mean amount and fraud % per channel and weekend flag."""
    return (
        silver.groupBy("channel", "is_weekend")
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            F.sum("is_fraud").cast("long").alias("fraud_txns"),
            F.sum(exact_decimal("amount")).alias("_amount_sum"),
            F.count("amount").alias("_amount_n"),
        )
        .select(
            "channel",
            "is_weekend",
            "total_txns",
            "fraud_txns",
            half_up_ratio("_amount_sum", "_amount_n", 2).alias("avg_amount"),
            half_up_ratio(F.col("fraud_txns") * 100, "total_txns", 4).alias("fraud_rate_pct"),
        )
        .orderBy(F.col("fraud_rate_pct").desc(), "channel", "is_weekend")
    )


def risk_band(score_col: str = "fraud_score"):
    """'none' (0), 'low' (<= 0.3), 'medium' (<= 0.6), 'high' (above, or NULL)."""
    s = F.col(score_col)
    return (
        F.when(s == 0, "none")
        .when(s <= 0.3, "low")
        .when(s <= 0.6, "medium")
        .otherwise("high")
    )


def risk_band_distribution(scored: DataFrame) -> DataFrame:
    """Rows per fraud-score band."""
    return (
        scored.groupBy(risk_band().alias("risk_bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("risk_bucket")
    )


def label_distribution(bronze: DataFrame) -> DataFrame:
    """Rows per raw label text, NULL first."""
    return (
        bronze.groupBy("is_fraud")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("is_fraud").asc_nulls_first())
    )


def partition_counts(bronze: DataFrame) -> DataFrame:
    """Rows per (year, month), NULLs first."""
    return (
        bronze.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def zscore_outliers(silver: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Silver rows whose account z-score magnitude exceeds ``threshold``."""
    return silver.where(F.abs(F.col("amount_zscore")) > F.lit(threshold)).select(
        "transaction_id", "account_id", "amount", "amount_zscore"
    )


def account_lookup(silver: DataFrame, account_id: str = "ACC_00000001") -> DataFrame:
    """Number of Silver rows of one account (exact text match); 0 if none.

    The equality filter reaches the Parquet scan as a pushed filter, so row
    groups whose account range excludes the id are skipped.
    """
    return (
        silver.where(F.col("account_id") == F.lit(account_id))
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .select(F.lit(account_id).alias("account_id"), "txn_count")
    )


def value_histogram(
    silver: DataFrame, nbins: int = 50, group_col: str | None = None, value_col: str = "amount"
) -> DataFrame:
    """Equal-width histogram of a column, optionally per group.

    Edges span the global minimum and maximum; bin b holds
    ``lo + (b-1) * width <= v < lo + b * width`` and the maximum falls in the
    last bin.  A constant column gets one bin.  The two edges are computed
    first as one small aggregate.
    """
    if nbins < 1:
        raise ValueError("nbins must be at least 1")
    values = silver.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    edges = values.agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi")).first()
    grp = F.col(group_col).cast("string") if group_col else F.lit(None).cast("string")
    if edges is None or edges["lo"] is None:
        return values.select(
            grp.alias("grp"),
            F.lit(None).cast("int").alias("bin"),
            F.lit(None).cast("double").alias("bin_start"),
            F.lit(None).cast("double").alias("bin_end"),
            F.lit(None).cast("long").alias("count"),
        ).where(F.lit(False))
    lo, hi = float(edges["lo"]), float(edges["hi"])
    v = F.col(value_col)
    if lo == hi:
        binned = values.select(grp.alias("grp"), F.lit(1).alias("bin"))
        starts = (F.lit(lo), F.lit(hi))
    else:
        width = (hi - lo) / nbins
        guess = (F.floor((v - F.lit(lo)) / F.lit(width)) + 1).cast("int")
        lower_edge = F.lit(lo) + (guess - 1) * F.lit(width)
        upper_edge = F.lit(lo) + guess * F.lit(width)
        fixed = (
            F.when(v < lower_edge, guess - 1).when(v >= upper_edge, guess + 1).otherwise(guess)
        )
        clamped = F.least(F.greatest(fixed, F.lit(1)), F.lit(nbins))
        binned = values.select(grp.alias("grp"), clamped.alias("bin"))
        starts = (
            F.lit(lo) + (F.col("bin") - 1) * F.lit(width),
            F.lit(lo) + F.col("bin") * F.lit(width),
        )
    counted = binned.groupBy("grp", "bin").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        "grp",
        "bin",
        starts[0].cast("double").alias("bin_start"),
        starts[1].cast("double").alias("bin_end"),
        "count",
    ).orderBy(F.col("grp").asc_nulls_first(), "bin")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over views txn_raw and merchants) stating what the
# report jobs return; tests compare the Spark jobs with it.  Exact half-up
# rounding is written with integer arithmetic on amounts in millionths.
# --------------------------------------------------------------------------

FRAUD_SUMMARY_SQL = f"""
WITH scored AS (
  SELECT *, CAST(round(amount * 1000000) AS HUGEINT) AS a6 FROM ({SCORED_SQL})),
g AS (
  SELECT merchant_category, year, month, count(*) AS n,
    CAST(sum(is_fraud) AS BIGINT) AS total_fraud,
    sum(a6) AS s6, count(amount) AS na, sum(score_bp) AS sbp,
    count(*) FILTER (WHERE score_bp > 5000) AS high_risk_count,
    coalesce(sum(CASE WHEN is_fraud = 1 THEN a6 END), 0) AS f6
  FROM scored GROUP BY ALL)
SELECT merchant_category, year, month, n AS total_transactions, total_fraud,
  CAST((2 * s6 + na * 10000) // (2 * na * 10000) AS DOUBLE) / 100 AS avg_amount,
  CAST((2 * sbp + n) // (2 * n) AS DOUBLE) / 10000 AS avg_fraud_score,
  high_risk_count,
  CAST((f6 + 5000) // 10000 AS DOUBLE) / 100 AS fraud_amount,
  CAST((2 * CAST(total_fraud AS HUGEINT) * 1000000 + n) // (2 * n) AS DOUBLE) / 1000000
    AS fraud_rate
FROM g ORDER BY year, month, merchant_category
"""

_GOLD = f"gold AS ({FRAUD_SUMMARY_SQL})"

OVERVIEW_KPIS_SQL = f"""
WITH {_GOLD},
t AS (SELECT coalesce(sum(total_transactions), 0) AS n, coalesce(sum(total_fraud), 0) AS f,
             coalesce(sum(CAST(round(fraud_amount * 100) AS HUGEINT)), 0) AS c FROM gold)
SELECT CAST(n AS BIGINT) AS total_transactions, CAST(f AS BIGINT) AS total_fraud,
  CASE WHEN n > 0 THEN CAST((2 * f * 10000 + n) // (2 * n) AS DOUBLE) / 100 END AS fraud_rate_pct,
  CAST(c AS DOUBLE) / 100 AS fraud_amount
FROM t
"""

CATEGORY_VOLUME_SQL = f"""
WITH {_GOLD}
SELECT merchant_category, CAST(sum(total_transactions) AS BIGINT) AS total
FROM gold WHERE merchant_category IS NOT NULL GROUP BY 1 ORDER BY total, merchant_category
"""

MONTHLY_FRAUD_TREND_SQL = f"""
WITH {_GOLD}
SELECT year, month, printf('%d-%02d', year, month) AS period,
  CAST(sum(total_fraud) AS BIGINT) AS fraud, CAST(sum(total_transactions) AS BIGINT) AS total
FROM gold WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

FRAUD_RATE_PIVOT_SQL = f"""
WITH {_GOLD}
SELECT merchant_category,
  coalesce(avg(CASE WHEN month = 1 THEN fraud_rate END), 0.0) AS m01,
  coalesce(avg(CASE WHEN month = 2 THEN fraud_rate END), 0.0) AS m02,
  coalesce(avg(CASE WHEN month = 3 THEN fraud_rate END), 0.0) AS m03,
  coalesce(avg(CASE WHEN month = 4 THEN fraud_rate END), 0.0) AS m04,
  coalesce(avg(CASE WHEN month = 5 THEN fraud_rate END), 0.0) AS m05,
  coalesce(avg(CASE WHEN month = 6 THEN fraud_rate END), 0.0) AS m06,
  coalesce(avg(CASE WHEN month = 7 THEN fraud_rate END), 0.0) AS m07,
  coalesce(avg(CASE WHEN month = 8 THEN fraud_rate END), 0.0) AS m08,
  coalesce(avg(CASE WHEN month = 9 THEN fraud_rate END), 0.0) AS m09,
  coalesce(avg(CASE WHEN month = 10 THEN fraud_rate END), 0.0) AS m10,
  coalesce(avg(CASE WHEN month = 11 THEN fraud_rate END), 0.0) AS m11,
  coalesce(avg(CASE WHEN month = 12 THEN fraud_rate END), 0.0) AS m12
FROM gold WHERE merchant_category IS NOT NULL GROUP BY 1 ORDER BY 1
"""

CATEGORY_FRAUD_AMOUNT_SQL = f"""
WITH {_GOLD}
SELECT merchant_category,
  CAST(sum(CAST(round(fraud_amount * 100) AS HUGEINT)) AS DOUBLE) / 100 AS fraud_amount,
  avg(avg_fraud_score) AS avg_score
FROM gold WHERE merchant_category IS NOT NULL GROUP BY 1
ORDER BY fraud_amount DESC, merchant_category
"""

DISTINCT_CATEGORIES_SQL = f"""
WITH {_GOLD}
SELECT DISTINCT merchant_category FROM gold WHERE merchant_category IS NOT NULL ORDER BY 1
"""

CATEGORY_FILTER_SQL = f"""
WITH {_GOLD}
SELECT * FROM gold WHERE merchant_category IS NOT NULL
"""

GOLD_DETAIL_RANKED_SQL = f"""
WITH {_GOLD}
SELECT *, CAST(row_number() OVER (ORDER BY fraud_rate DESC NULLS LAST,
    merchant_category NULLS FIRST, year NULLS FIRST, month NULLS FIRST) AS INTEGER) AS position
FROM gold WHERE merchant_category IS NOT NULL ORDER BY position
"""

TOP_RISK_CATEGORY_MONTHS_SQL = f"""
WITH {_GOLD}
SELECT merchant_category, year, month, total_transactions, total_fraud,
  round(fraud_rate * 100, 4) AS fraud_rate_pct, avg_fraud_score, fraud_amount, high_risk_count
FROM gold ORDER BY fraud_rate DESC NULLS LAST, merchant_category NULLS FIRST,
  year NULLS FIRST, month NULLS FIRST LIMIT 15
"""

_SILVER = f"silver AS (SELECT *, CAST(round(amount * 1000000) AS HUGEINT) AS a6 FROM ({SILVER_SQL}))"

TOP_FRAUD_ACCOUNTS_SQL = f"""
WITH {_SILVER},
a AS (SELECT account_id, count(*) AS total_txns, count(*) FILTER (WHERE is_fraud = 1) AS fraud_txns,
        coalesce(sum(CASE WHEN is_fraud = 1 THEN a6 END), 0) AS f6, sum(a6) AS s6,
        count(amount) AS na,
        sum(CAST(round(risk_score * 10000) AS HUGEINT)) AS r4, count(risk_score) AS nr
      FROM silver GROUP BY 1)
SELECT account_id, total_txns, fraud_txns,
  CAST((f6 + 5000) // 10000 AS DOUBLE) / 100 AS fraud_amount,
  CAST((2 * s6 + na * 10000) // (2 * na * 10000) AS DOUBLE) / 100 AS avg_amount,
  CASE WHEN nr > 0 THEN CAST((2 * r4 + nr) // (2 * nr) AS DOUBLE) / 10000 END AS avg_risk_score
FROM a WHERE fraud_txns > 0 ORDER BY fraud_amount DESC, account_id LIMIT 10
"""

HOURLY_FRAUD_SQL = f"""
WITH {_SILVER}
SELECT hour, count(*) AS total_txns, CAST(sum(is_fraud) AS BIGINT) AS fraud_txns,
  CAST((2 * CAST(sum(is_fraud) AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100
    AS fraud_rate_pct
FROM silver GROUP BY 1 ORDER BY 1
"""

CHANNEL_WEEKEND_FRAUD_SQL = f"""
WITH {_SILVER}
SELECT channel, is_weekend, count(*) AS total_txns, CAST(sum(is_fraud) AS BIGINT) AS fraud_txns,
  CAST((2 * sum(a6) + count(amount) * 10000) // (2 * count(amount) * 10000) AS DOUBLE) / 100
    AS avg_amount,
  CAST((2 * CAST(sum(is_fraud) AS HUGEINT) * 1000000 + count(*)) // (2 * count(*)) AS DOUBLE)
    / 10000 AS fraud_rate_pct
FROM silver GROUP BY 1, 2 ORDER BY fraud_rate_pct DESC, channel, is_weekend
"""

RISK_BAND_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN score_bp = 0 THEN 'none' WHEN score_bp <= 3000 THEN 'low'
            WHEN score_bp <= 6000 THEN 'medium' ELSE 'high' END AS risk_bucket,
       count(*) AS count
FROM ({SCORED_SQL}) GROUP BY 1 ORDER BY 1
"""

LABEL_DISTRIBUTION_SQL = """
SELECT is_fraud, count(*) AS count FROM txn_raw GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

ZSCORE_OUTLIERS_SQL = f"""
SELECT transaction_id, account_id, amount, amount_zscore
FROM ({SILVER_SQL}) WHERE abs(amount_zscore) > 2
"""


def preview_rows(
    raw: DataFrame, n: int = 1000, columns: Sequence[str] | None = None
) -> DataFrame:
    """The first ``n`` raw rows by transaction id (NULL last), then arrival time,
    then the remaining columns as text.  Planned as a top-k: each task keeps
    only its best ``n`` rows before anything is shuffled."""
    rest = [c for c in raw.columns if c not in ("transaction_id", "received_at")]
    order = [F.col("transaction_id").asc_nulls_last(), F.col("received_at").asc_nulls_last()]
    order += [F.col(c).cast("string").asc_nulls_last() for c in rest]
    chosen = list(columns) if columns is not None else raw.columns
    return raw.orderBy(*order).limit(n).select(*chosen)


PREVIEW_ROWS_SQL = """
SELECT * FROM txn_raw
ORDER BY transaction_id NULLS LAST, received_at NULLS LAST, account_id NULLS LAST,
  merchant_id NULLS LAST, amount NULLS LAST, is_fraud NULLS LAST, risk_score NULLS LAST,
  transaction_timestamp NULLS LAST, transaction_date NULLS LAST, merchant_category NULLS LAST,
  transaction_type NULLS LAST, channel NULLS LAST, country NULLS LAST
LIMIT 1000
"""

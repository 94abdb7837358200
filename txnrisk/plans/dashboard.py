"""All dashboard figures from the stored Gold table, kept as one stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import reports
from txnrisk.sources import snapshots

FIGURE_SCHEMA = """
    figure string, merchant_category string, year int, month int, period string, position int,
    total_transactions bigint, total_fraud bigint, high_risk_count bigint, avg_amount double,
    avg_fraud_score double, fraud_amount double, fraud_rate double, fraud_rate_pct double
"""
NAMES = {"total": "total_transactions", "fraud": "total_fraud", "avg_score": "avg_fraud_score"}


def _monthly_rates(gold: DataFrame) -> DataFrame:
    """The category by month matrix with one row for each of its cells."""
    matrix = reports.fraud_rate_pivot(gold)
    months = [c for c in matrix.columns if c != "merchant_category"]
    cells = [F.struct(F.lit(int(c[1:])).alias("month"), F.col(c).alias("fraud_rate")) for c in months]
    return matrix.select("merchant_category", F.inline(F.array(*cells)))


def figure_rows(gold: DataFrame) -> DataFrame:
    """Every dashboard figure as one table; columns that a figure lacks are null."""
    found = {
        "overview_kpis": reports.overview_kpis(gold),
        "category_volume": reports.category_volume(gold),
        "monthly_fraud_trend": reports.monthly_fraud_trend(gold),
        "fraud_rate_pivot": _monthly_rates(gold),
        "category_fraud_amount": reports.category_fraud_amount(gold),
        "gold_detail_ranked": reports.gold_detail_ranked(gold),
    }
    columns = [c.split() for c in FIGURE_SCHEMA.split(",")]
    named = [df.withColumnsRenamed(NAMES).withColumn("figure", F.lit(name)) for name, df in found.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def dashboard_refresh(spark: SparkSession, gold_table: str, figures_table: str) -> DataFrame:
    """Store all figures of the latest Gold version as the next version of ``figures_table``.

    Readers of the latest version never see old and new figures mixed.  Returns
    the stored figures read back.
    """
    figures = figure_rows(snapshots.latest(spark, gold_table))
    # Gold has a row per category and month, so its figures fit one small file.
    snapshots.publish(figures.coalesce(1), figures_table)
    return snapshots.latest(spark, figures_table)


# Reference SQL (DuckDB): each figure's own query, brought to the common columns.
FIGURES_SQL = f"""
WITH monthly AS (UNPIVOT ({reports.FRAUD_RATE_PIVOT_SQL}) ON COLUMNS(* EXCLUDE merchant_category)
                 INTO NAME cell VALUE fraud_rate)
SELECT 'overview_kpis' AS figure, NULL AS merchant_category, NULL AS year, NULL AS month, NULL AS period,
  NULL AS position, total_transactions, total_fraud, NULL AS high_risk_count, NULL AS avg_amount,
  NULL AS avg_fraud_score, fraud_amount, NULL AS fraud_rate, fraud_rate_pct FROM ({reports.OVERVIEW_KPIS_SQL})
UNION ALL SELECT 'category_volume', merchant_category, NULL, NULL, NULL, NULL, total, NULL, NULL, NULL, NULL,
  NULL, NULL, NULL FROM ({reports.CATEGORY_VOLUME_SQL})
UNION ALL SELECT 'monthly_fraud_trend', NULL, year, month, period, NULL, total, fraud, NULL, NULL, NULL, NULL,
  NULL, NULL FROM ({reports.MONTHLY_FRAUD_TREND_SQL})
UNION ALL SELECT 'fraud_rate_pivot', merchant_category, NULL, CAST(cell[2:] AS INTEGER), NULL, NULL, NULL, NULL,
  NULL, NULL, NULL, NULL, fraud_rate, NULL FROM monthly
UNION ALL SELECT 'category_fraud_amount', merchant_category, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  avg_score, fraud_amount, NULL, NULL FROM ({reports.CATEGORY_FRAUD_AMOUNT_SQL})
UNION ALL SELECT 'gold_detail_ranked', merchant_category, year, month, NULL, position, total_transactions,
  total_fraud, high_risk_count, avg_amount, avg_fraud_score, fraud_amount, fraud_rate, NULL
  FROM ({reports.GOLD_DETAIL_RANKED_SQL})
"""

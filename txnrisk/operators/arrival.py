"""What was known of an account when each of its transactions arrived.

Training data for fraud models must not hold facts from after the moment of
decision, so a transaction's history is every row of the account that arrived
strictly before it, whatever their event times.

The rows of an account of ordinary size are gathered once, and windows over them
give its whole history.  A busy account may hold a large share of all rows: its
running totals are taken within one minute of arrivals, and the totals of the
minutes before are added from a table with one row per account and minute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.calendar import ntz_epoch_micros
from txnrisk.functions.rounding import exact_decimal
from txnrisk.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from txnrisk.operators.features import by_activity, millionths, sample_deviation
from txnrisk.operators.joins import join_per_key
from txnrisk.sources.storage import cut_lineage

SLICE_MICROS = 60_000_000
# Rows without an arrival time count as the last to arrive.
NEVER = 1 << 62


def _with_earlier_sums(
    rows: DataFrame, keys: Sequence[str], order: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Add the sum of each expression over the rows with equal ``keys`` and a smaller ``order``.

    Null keys match each other.  The sums are 0 for the first row.
    """
    part = F.floor(F.col(order) / F.lit(SLICE_MICROS)).alias("_slice")
    sliced = rows.select("*", part)
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(order)
    before = in_slice.rangeBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, "_slice").agg(
        *[F.sum(c).alias(name) for name, c in sums.items()], F.count("*").alias("_rows")
    )
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        *keys, "_slice", "_rows", *[F.sum(name).over(earlier).alias(f"_{name}") for name in sums]
    )
    running = sliced.withColumns({name: F.sum(c).over(before) for name, c in sums.items()})
    joined = join_per_key(running, slices, [*keys, "_slice"], "_rows", spread_by="transaction_id")
    total = {
        name: F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"_{name}"), F.lit(0)) for name in sums
    }
    return joined.withColumns(total).drop("_slice", *[f"_{name}" for name in sums])


def _with_first_seen(rows: DataFrame, column: str, order: str) -> DataFrame:
    """Add ``new_<column>``: 1 if the account has no earlier row with this value, 0 for a null."""
    first = (
        rows.where(F.col(column).isNotNull())
        .groupBy("account_id", column)
        .agg(F.min(order).alias("_first"), F.count("*").alias("_rows"))
    )
    joined = join_per_key(rows, first, ["account_id", column], "_rows", spread_by="transaction_id")
    new = F.when(F.col("_first") == F.col(order), 1).otherwise(0)
    return joined.withColumn(f"new_{column}", new).drop("_first")


def _busy_history(rows: DataFrame, sums: Mapping[str, Column]) -> DataFrame:
    rows = cut_lineage(_with_earlier_sums(rows, ["account_id"], "_at", sums), "account_history")
    dated = _with_earlier_sums(rows, ["account_id", "transaction_date"], "_at", {"same_day": F.lit(1)})
    dated = _with_first_seen(dated, "merchant_id", "_at")
    return _with_first_seen(dated, "country", "_at")


def _calm_history(rows: DataFrame, sums: Mapping[str, Column]) -> DataFrame:
    """The columns of :func:`_busy_history`, from one shuffle by account."""

    def earlier(value: Column, *keys: str) -> Column:
        before = Window.partitionBy("account_id", *keys).orderBy("_at")
        return F.coalesce(F.sum(value).over(before.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def new(column: str) -> Column:
        first = F.min("_at").over(Window.partitionBy("account_id", column))
        return F.when(F.col(column).isNotNull() & (first == F.col("_at")), 1).otherwise(0)

    return rows.select(
        "*",
        *[earlier(value).alias(name) for name, value in sums.items()],
        earlier(F.lit(1), "transaction_date").alias("same_day"),
        *[new(column).alias(f"new_{column}") for column in ("merchant_id", "country")],
    )


def features_at_arrival(clean: DataFrame) -> DataFrame:
    """Each clean transaction beside its account's history at its arrival.

    Counts, mean and sample deviation of earlier amounts (unrounded; exactly 0
    for equal ones), the amount's distance from them, and whether merchant and
    country are new to the account.  ``prior_day_count`` counts earlier arrivals
    with the same event date.
    """
    rows = clean.select(
        "transaction_id",
        "account_id",
        "merchant_id",
        "country",
        "transaction_date",
        "received_at",
        "amount",
        "is_fraud",
        F.coalesce(ntz_epoch_micros("received_at"), F.lit(NEVER)).alias("_at"),
    )
    units = millionths(exact_decimal("amount"), 13)
    sums = {"n": F.lit(1), "s": exact_decimal("amount"), "q": units * units}
    calm, busy = by_activity(rows)
    dated = _calm_history(calm, sums).unionByName(_busy_history(busy, sums))
    n, mean, deviation = F.col("n"), F.col("prior_avg_amount"), F.col("prior_std_amount")
    described = dated.withColumns(
        {
            "prior_avg_amount": F.when(n > 0, F.col("s").cast("double") / n),
            "prior_std_amount": F.when(n > 1, sample_deviation(n, F.col("s"), F.col("q"))),
        }
    )
    return described.select(
        "transaction_id",
        "account_id",
        "received_at",
        "amount",
        n.cast("long").alias("prior_count"),
        F.when(F.col("transaction_date").isNotNull(), F.col("same_day"))
        .otherwise(0)
        .cast("long")
        .alias("prior_day_count"),
        "prior_avg_amount",
        "prior_std_amount",
        F.when(deviation > 0, F.round((F.col("amount") - mean) / deviation, 4))
        .otherwise(0.0)
        .alias("prior_zscore"),
        F.col("new_merchant_id").alias("new_merchant"),
        "new_country",
        "is_fraud",
    )


# Reference SQL (DuckDB, over txn_raw).
FEATURES_AT_ARRIVAL_SQL = f"""
WITH c AS (SELECT *, epoch_us(received_at) AS us FROM ({CLEAN_TRANSACTIONS_SQL})),
h AS (SELECT *,
    count(*) OVER past AS n, avg(amount) OVER past AS mean, stddev_samp(amount) OVER past AS sd,
    min(amount) OVER past AS lo, max(amount) OVER past AS hi,
    count(*) OVER (PARTITION BY account_id, transaction_date ORDER BY us
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS same_day,
    min(us) OVER (PARTITION BY account_id, merchant_id) AS merchant_us,
    min(us) OVER (PARTITION BY account_id, country) AS country_us
  FROM c WINDOW past AS (PARTITION BY account_id ORDER BY us
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
d AS (SELECT *, CASE WHEN n > 1 THEN CASE WHEN lo = hi THEN 0.0 ELSE sd END END AS dev FROM h)
SELECT transaction_id, account_id, received_at, amount, n AS prior_count,
  CASE WHEN transaction_date IS NULL THEN 0 ELSE same_day END AS prior_day_count,
  mean AS prior_avg_amount, dev AS prior_std_amount,
  CASE WHEN dev > 0 THEN round((amount - mean) / dev, 4) ELSE 0.0 END AS prior_zscore,
  CASE WHEN merchant_id IS NOT NULL AND merchant_us = us THEN 1 ELSE 0 END AS new_merchant,
  CASE WHEN country IS NOT NULL AND country_us = us THEN 1 ELSE 0 END AS new_country, is_fraud
FROM d
"""

"""Deterministic synthetic transactions of any size, for load tests.

Every column is a function of the seed and the row index, computed with
Spark expressions over ``spark.range``: no shuffle, no driver-side data, and
the same rows whatever the number of partitions.  Rows come out in the
landed Bronze layout (text business columns, typed arrival time and
calendar columns), so they can feed the whole pipeline.

Distributions: accounts and merchants uniform over their id ranges; event
time uniform to the second over [start, end); category, type, channel and
country uniform; amount log-uniform, exp(1 + 4u), with labelled fraud 3.5
times larger; about ``fraud_ratio`` of rows labelled fraud; the upstream
risk score 0.70-1.00 on fraud and 0.05-0.65 otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.schemas import BRONZE_COLUMNS

# Enumerations the generator draws from.
CATEGORIES = [
    "grocery",
    "gas_station",
    "restaurant",
    "online_shopping",
    "electronics",
    "travel",
    "entertainment",
    "healthcare",
    "education",
    "utilities",
    "clothing",
    "home_improvement",
    "automotive",
    "insurance",
    "subscription",
]
TRANSACTION_TYPES = ["purchase", "withdrawal", "transfer", "payment", "refund"]
COUNTRIES = ["US", "UK", "CA", "MX", "BR", "DE", "FR", "ES", "JP", "AU", "IN", "CN"]
CHANNELS = ["pos", "online", "atm", "mobile", "branch"]

_TWO_53 = float(2**53)


def _uniform(seed: int, salt: int) -> Column:
    """A uniform [0, 1) draw per row, from a 64-bit hash of (seed, row, salt)."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(salt))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def _pick(values: list[str], u: Column) -> Column:
    index = (F.floor(u * F.lit(len(values))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def _padded(prefix: str, n: Column, width: int) -> Column:
    return F.concat(F.lit(prefix), F.lpad(n.cast("string"), width, "0"))


def generate_transactions(
    spark: SparkSession,
    num_records: int,
    num_accounts: int = 500_000,
    num_merchants: int = 50_000,
    start_date: str = "2024-01-01",
    end_date: str = "2024-06-30",
    fraud_ratio: float = 0.012,
    seed: int = 42,
    num_partitions: int | None = None,
) -> DataFrame:
    """``num_records`` Bronze rows; ``end_date`` is excluded."""
    if num_records < 0 or num_accounts < 1 or num_merchants < 1:
        raise ValueError("sizes must be positive")
    start = dt.date.fromisoformat(start_date)
    span = (dt.date.fromisoformat(end_date) - start).days * 86_400
    if span <= 0:
        raise ValueError("end_date must be after start_date")
    parts = num_partitions or max(1, num_records // 1_000_000)
    base = spark.range(0, num_records, numPartitions=parts)

    second = F.floor(_uniform(seed, 3) * F.lit(span)).cast("long")
    epoch_day = (start - dt.date(1970, 1, 1)).days
    day = F.date_from_unix_date((F.lit(epoch_day) + F.floor(second / 86_400)).cast("int"))
    in_day = F.pmod(second, F.lit(86_400))
    fraud = _uniform(seed, 5) < F.lit(fraud_ratio)
    base_amount = F.round(F.exp(F.lit(1.0) + F.lit(4.0) * _uniform(seed, 6)), 2)
    risk = F.when(fraud, F.lit(0.70) + _uniform(seed, 7) * F.lit(0.30)).otherwise(
        F.lit(0.05) + _uniform(seed, 7) * F.lit(0.60)
    )
    drawn = base.select(
        "id",
        second.alias("_second"),
        day.alias("_day"),
        in_day.alias("_in_day"),
        fraud.alias("_fraud"),
        base_amount.alias("_amount"),
        risk.alias("_risk"),
    )
    ts_text = F.format_string(
        "%s %02d:%02d:%02d",
        F.col("_day").cast("string"),
        F.floor(F.col("_in_day") / 3600),
        F.floor(F.pmod(F.col("_in_day"), F.lit(3600)) / 60),
        F.pmod(F.col("_in_day"), F.lit(60)),
    )
    delay = F.make_dt_interval(secs=F.floor(_uniform(seed, 8) * F.lit(600)).cast("int"))
    rows = drawn.select(
        _padded("TXN_", F.col("id") + 1, 12).alias("transaction_id"),
        _padded("ACC_", F.floor(_uniform(seed, 1) * num_accounts) + 1, 8).alias("account_id"),
        _padded("MER_", F.floor(_uniform(seed, 2) * num_merchants) + 1, 8).alias("merchant_id"),
        F.when(F.col("_fraud"), F.format_string("%.3f", F.col("_amount") * 3.5))
        .otherwise(F.format_string("%.2f", F.col("_amount")))
        .alias("amount"),
        F.when(F.col("_fraud"), F.lit("1")).otherwise(F.lit("0")).alias("is_fraud"),
        F.format_string("%.4f", F.col("_risk")).alias("risk_score"),
        ts_text.alias("transaction_timestamp"),
        F.col("_day").cast("string").alias("transaction_date"),
        _pick(CATEGORIES, _uniform(seed, 9)).alias("merchant_category"),
        _pick(TRANSACTION_TYPES, _uniform(seed, 10)).alias("transaction_type"),
        _pick(CHANNELS, _uniform(seed, 11)).alias("channel"),
        _pick(COUNTRIES, _uniform(seed, 12)).alias("country"),
        (F.to_timestamp_ntz(ts_text, F.lit("yyyy-MM-dd HH:mm:ss")) + delay).alias("received_at"),
        F.year("_day").alias("year"),
        F.month("_day").alias("month"),
        F.floor(F.col("_in_day") / 3600).cast("int").alias("hour"),
        F.dayofweek("_day").alias("day_of_week"),
    )
    return rows.select(*BRONZE_COLUMNS)

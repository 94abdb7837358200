"""Declared schemas and column orders of every stored table.

Raw files are read with these schemas rather than inferred ones, so a
changed upstream type fails loudly instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve business columns of a landed transaction, all text.
RAW_TEXT_COLUMNS = [
    "transaction_id",
    "account_id",
    "merchant_id",
    "amount",
    "is_fraud",
    "risk_score",
    "transaction_timestamp",
    "transaction_date",
    "merchant_category",
    "transaction_type",
    "channel",
    "country",
]
RAW_COLUMNS = RAW_TEXT_COLUMNS + ["received_at"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("received_at", T.TimestampNTZType(), True)]
)

MERCHANT_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType(), True),
        T.StructField("merchant_name", T.StringType(), True),
        T.StructField("merchant_category", T.StringType(), True),
        T.StructField("merchant_country", T.StringType(), True),
        T.StructField("merchant_risk_level", T.StringType(), True),
    ]
)

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType(), True),
        T.StructField("account_type", T.StringType(), True),
        T.StructField("home_country", T.StringType(), True),
        T.StructField("opened_date", T.DateType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("credit_limit", T.DoubleType(), True),
    ]
)

# Typed transaction columns (after normalize_types), in stored order.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("account_id", T.StringType(), True),
        T.StructField("merchant_id", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("is_fraud", T.IntegerType(), True),
        T.StructField("risk_score", T.DoubleType(), True),
        T.StructField("transaction_timestamp", T.TimestampType(), True),
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("merchant_category", T.StringType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)
TYPED_COLUMNS = [f.name for f in TYPED_SCHEMA.fields]

# Calendar columns added to Bronze, derived from the event time text.
CALENDAR_FIELDS = [
    T.StructField("year", T.IntegerType(), True),
    T.StructField("month", T.IntegerType(), True),
    T.StructField("hour", T.IntegerType(), True),
    T.StructField("day_of_week", T.IntegerType(), True),
]
BRONZE_SCHEMA = T.StructType(RAW_SCHEMA.fields + CALENDAR_FIELDS)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

CLEAN_SCHEMA = T.StructType(
    TYPED_SCHEMA.fields
    + CALENDAR_FIELDS
    + [
        T.StructField("is_weekend", T.IntegerType(), True),
        T.StructField("is_night", T.IntegerType(), True),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

ROLLING_FIELDS = [
    T.StructField("rolling_avg_amount", T.DoubleType(), True),
    T.StructField("rolling_count", T.LongType(), True),
    T.StructField("rolling_max_amount", T.DoubleType(), True),
    T.StructField("rolling_std_amount", T.DoubleType(), True),
]
SILVER_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields
    + ROLLING_FIELDS
    + [
        T.StructField("amount_zscore", T.DoubleType(), True),
        T.StructField("merchant_name", T.StringType(), True),
        T.StructField("merchant_country", T.StringType(), True),
        T.StructField("merchant_risk_level", T.StringType(), True),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_PARTITION_COLUMNS = ["year", "month", "is_fraud"]
BRONZE_PARTITION_COLUMNS = ["year", "month"]

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("merchant_category", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("total_transactions", T.LongType(), True),
        T.StructField("total_fraud", T.LongType(), True),
        T.StructField("avg_amount", T.DoubleType(), True),
        T.StructField("avg_fraud_score", T.DoubleType(), True),
        T.StructField("high_risk_count", T.LongType(), True),
        T.StructField("fraud_amount", T.DoubleType(), True),
        T.StructField("fraud_rate", T.DoubleType(), True),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# Columns an ingested table must carry before it is landed as Bronze.
REQUIRED_COLUMNS = [
    "transaction_id",
    "account_id",
    "merchant_id",
    "amount",
    "is_fraud",
    "transaction_timestamp",
    "transaction_date",
    "year",
    "month",
    "merchant_category",
]

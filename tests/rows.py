"""Builders of small raw-transaction frames for tests."""

from __future__ import annotations

import datetime as dt

from txnrisk.sources.schemas import RAW_SCHEMA

DEFAULTS = {
    "transaction_id": "TXN_000000000001",
    "account_id": "ACC_00000001",
    "merchant_id": "MER_00000001",
    "amount": "10.00",
    "is_fraud": "0",
    "risk_score": "0.1000",
    "transaction_timestamp": "2024-03-15 10:30:00",
    "transaction_date": "2024-03-15",
    "merchant_category": "grocery",
    "transaction_type": "purchase",
    "channel": "pos",
    "country": "US",
    "received_at": dt.datetime(2024, 3, 15, 10, 31, 0),
}


def raw_frame(spark, rows: list[dict]):
    """Raw rows; unspecified columns take the defaults above."""
    full = [tuple({**DEFAULTS, **r}[f.name] for f in RAW_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)

"""Readers for the landed tables, with declared schemas.

``data_dir`` is a folder holding ``txn_raw.parquet``, ``merchants.parquet``
and ``accounts.parquet`` (files or folders of Parquet parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnrisk.sources.schemas import ACCOUNT_SCHEMA, MERCHANT_SCHEMA, RAW_SCHEMA

TXN_RAW = "txn_raw"
MERCHANTS = "merchants"
ACCOUNTS = "accounts"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_schema(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """The fields of ``schema`` that the files have, from their footers alone.

    Fails, naming the column, when one is stored with another type.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schema.fields:
        found = stored.get(field.name)
        if found is not None and found != field.dataType:
            raise ValueError(
                f"column {field.name!r} is stored as {found.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return T.StructType([f for f in schema.fields if f.name in stored])


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; a missing column is an error."""
    found = stored_schema(spark, path, schema)
    missing = [name for name in schema.fieldNames() if name not in found.fieldNames()]
    if missing:
        raise ValueError(f"missing columns in {path}: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions with just the columns that the files have, for the ingestion gate."""
    path = table_path(data_dir, TXN_RAW)
    return spark.read.schema(stored_schema(spark, path, RAW_SCHEMA)).parquet(path)


def read_txn_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed transactions: twelve text columns and ``received_at``."""
    return read_declared(spark, table_path(data_dir, TXN_RAW), RAW_SCHEMA)


def read_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, MERCHANTS), MERCHANT_SCHEMA)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, ACCOUNTS), ACCOUNT_SCHEMA)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read a raw transaction table with its declared schema."""
    return read_declared(spark, path, schema)

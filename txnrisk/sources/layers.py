"""Stored Bronze, Silver and Gold layers.

Bronze is partitioned by event year and month, Silver by year, month and
fraud label; rows whose partition value is NULL are stored in Spark's
default-partition folder and read back as NULL.  Writes ask Spark to
rebalance rows by the partition columns, which adaptive execution splits
when a partition is large, so a busy month is spread over several files
instead of one task writing it alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources.schemas import (
    BRONZE_PARTITION_COLUMNS,
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    SILVER_COLUMNS,
    SILVER_PARTITION_COLUMNS,
    SILVER_SCHEMA,
)
from txnrisk.sources.snapshots import versions
from txnrisk.sources.storage import release_shuffles, rename_path

DEFAULT_MAX_RECORDS_PER_FILE = 2_000_000
DEFAULT_ROWS_PER_CLUSTER_FILE = 1_000_000
# Silver is built account by account, so a large table is written in parts: the shuffle files
# of one part are gone before the next begins.  Each part reads the clean rows again, so
# there are at most MAX_PARTS, a divisor of the usual numbers of buckets.
ROWS_PER_PART = 1_000_000
MAX_PARTS = 8


def account_parts(df: DataFrame, rows: int, hashed: Callable[..., Column] = F.xxhash64) -> Iterator[DataFrame]:
    """Split a table of about ``rows`` rows into parts that each hold whole accounts.

    Spark computes only the part's accounts where the plan below keeps accounts apart.
    """
    parts = 1
    while parts < MAX_PARTS and parts * ROWS_PER_PART < rows:
        parts *= 2
    for k in range(parts):
        yield df if parts == 1 else df.where(F.pmod(hashed("account_id"), F.lit(parts)) == k)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: list[str],
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    compression: str = "zstd",
    mode: str = "overwrite",
) -> None:
    """Replace ``path`` with ``df`` partitioned by ``partition_columns``, or add to it."""
    with release_shuffles(df.sparkSession):
        (
            df.hint("rebalance", *partition_columns)
            .write.mode(mode)
            .option("compression", compression)
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(*partition_columns)
            .parquet(path)
        )


def bronze_write(
    df: DataFrame, path: str, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE
) -> None:
    """Store Bronze rows partitioned by ``year`` and ``month``."""
    write_partitioned(df, path, BRONZE_PARTITION_COLUMNS, max_records_per_file)


def bronze_scan(spark: SparkSession, path: str, row_id: str | None = None) -> DataFrame:
    """Stored Bronze with the declared schema (partition columns as int).

    ``row_id`` names an extra column with each row's place in the stored files,
    which is the same at every read.
    """
    place = F.struct(F.xxhash64("_metadata.file_path"), "_metadata.row_index")
    extra = [] if row_id is None else [place.alias(row_id)]
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_SCHEMA.fieldNames(), *extra)


def silver_write(df: DataFrame, path: str, rows: int = 0) -> None:
    """Store Silver rows partitioned by ``year``, ``month`` and ``is_fraud``.

    With their approximate number in ``rows``, many rows are written in parts
    (see :func:`account_parts`).
    """
    for k, part in enumerate(account_parts(df.select(*SILVER_COLUMNS), rows)):
        write_partitioned(part, path, SILVER_PARTITION_COLUMNS, mode="append" if k else "overwrite")


def layer_scan(
    spark: SparkSession, path: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """Stored Silver with the declared schema; ``year``/``month`` prune partitions."""
    df = spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    if month is not None:
        df = df.where(F.col("month") == F.lit(month))
    return df


def layer_overwrite(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Replace an unpartitioned layer (Gold, or a naive Bronze copy) in one write."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def gold_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GOLD_SCHEMA).parquet(path)


def cluster_by_account(
    spark: SparkSession, table_path: str, rows_per_file: int = DEFAULT_ROWS_PER_CLUSTER_FILE
) -> DataFrame:
    """Publish Silver's next version with each account's rows together, contents unchanged.

    ``table_path`` holds Silver in folders ``version=0``, ``version=1`` and so
    on; readers take the last (:func:`latest_layer`).  Rows are
    range-partitioned on (partition columns, account_id, transaction_id) and
    sorted within files, so within every year/month/label folder the files
    cover consecutive account ranges and Parquet min/max statistics let a
    one-account lookup skip most files.  Including the transaction id in the
    range key lets a very large account span several files.
    """
    silver = latest_layer(spark, table_path)
    keys = SILVER_PARTITION_COLUMNS + ["account_id", "transaction_id"]
    files = max(1, -(-silver.count() // rows_per_file))
    staged = f"{table_path}/_staging/{uuid.uuid4().hex}"
    with release_shuffles(spark):
        (
            silver.repartitionByRange(files, *keys)
            .sortWithinPartitions(*keys)
            .write.option("compression", "zstd")
            .partitionBy(*SILVER_PARTITION_COLUMNS)
            .parquet(staged)
        )
    rename_path(spark, staged, f"{table_path}/version={versions(spark, table_path)[-1] + 1}")
    return latest_layer(spark, table_path)


def latest_layer(spark: SparkSession, table_path: str) -> DataFrame:
    """The last published version of a versioned Silver table."""
    return layer_scan(spark, f"{table_path}/version={versions(spark, table_path)[-1]}")


def bucket_by_account(
    spark: SparkSession, silver: DataFrame, table: str, path: str, buckets: int = 64, rows: int = 0
) -> DataFrame:
    """Store Silver as a catalog table in ``buckets`` buckets by ``account_id``.

    The bucket layout is recorded with the table, so joins and aggregations
    on ``account_id`` between tables bucketed the same way need no shuffle.
    ``rows`` is as in :func:`silver_write`.
    """
    # Buckets go by the same hash, so each lies in one part if their number is a multiple of the parts'.
    for k, part in enumerate(account_parts(silver.select(*SILVER_COLUMNS), rows, F.hash)):
        with release_shuffles(spark):
            (
                # One task per bucket, so that each bucket is one file.
                part.repartition(buckets, "account_id")
                .write.mode("append" if k else "overwrite")
                .option("path", path)
                .bucketBy(buckets, "account_id")
                .sortBy("account_id")
                .saveAsTable(table)
            )
    return spark.table(table).select(*SILVER_COLUMNS)


def register_views(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Expose Silver as view ``transactions`` and Gold as ``fraud_metrics``;
    return each view's row count as seen through SQL."""
    silver.createOrReplaceTempView("transactions")
    gold.createOrReplaceTempView("fraud_metrics")
    return silver.sparkSession.sql(
        "SELECT 'transactions' AS view_name, count(*) AS row_count FROM transactions "
        "UNION ALL "
        "SELECT 'fraud_metrics' AS view_name, count(*) AS row_count FROM fraud_metrics"
    )

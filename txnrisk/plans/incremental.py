"""Incremental Bronze load in daily arrival batches, keyed by transaction id.

Rows arrive grouped by the calendar date of ``received_at`` and are applied
in date order.  Each batch merges into the stored table: an id not yet
stored is inserted with its earliest arrival in the batch; an id already
stored is left as it is, even if the new copy differs; rows without an id
are counted and never stored.  Progress is kept in a batch ledger, so a
stopped load resumes after the last applied date and replaying an applied
date changes nothing.

An id belongs to the first date on which it arrives, so the new ids of all
waiting dates are found in one pass and set aside by date.  Each date is then
merged on its own, by moving its rows into the table and recording it; many
small dates cost no more than a few large ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import dedup_transactions
from txnrisk.plans.layers import bronze_rows
from txnrisk.sources.layers import write_partitioned
from txnrisk.sources.ledger import BatchLedger
from txnrisk.sources.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, RAW_COLUMNS
from txnrisk.sources.storage import list_children, rename_path

UNDATED = "none"  # key of the rows without an arrival time


def merge_new_rows(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """The batch's earliest copy of each id that is not stored yet, as Bronze rows."""
    candidates = dedup_transactions(batch.where(F.col("transaction_id").isNotNull()))
    fresh = candidates.join(stored_keys, "transaction_id", "left_anti")
    return bronze_rows(fresh.select(*RAW_COLUMNS)).select(*BRONZE_COLUMNS)


def _merge_dates(ledger: BatchLedger, raw: DataFrame, null_id_rows: dict[str, int]) -> None:
    """Merge the dates of ``null_id_rows`` in their order; rows without an arrival time need a call of their own."""
    spark = ledger.spark
    date = F.coalesce(F.to_date("received_at").cast("string"), F.lit(UNDATED))
    stored_keys = ledger.read(BRONZE_SCHEMA).select("transaction_id")
    fresh = merge_new_rows(raw.where(date.isin(list(null_id_rows))), stored_keys)
    staged = f"{ledger.root}/_staging/{uuid.uuid4().hex}"
    write_partitioned(fresh.withColumn("arrival", date), staged, ["arrival"])
    found = set(list_children(spark, staged))
    for key, null_ids in null_id_rows.items():
        attempt = ledger.new_attempt(key)
        if f"arrival={key}" in found:
            rename_path(spark, f"{staged}/arrival={key}", attempt)
        else:
            spark.createDataFrame([], BRONZE_SCHEMA).write.parquet(attempt)
        ledger.record(key, attempt, null_id_rows=null_ids)


def bronze_upsert_incremental(
    spark: SparkSession,
    raw: DataFrame,
    bronze_root: str,
    max_batches: int | None = None,
) -> DataFrame:
    """Apply every arrival date not yet applied, then return the stored table.

    ``max_batches`` stops after that many newly applied dates (a planned
    pause); calling again resumes.
    """
    ledger = BatchLedger(spark, bronze_root)
    per_date = (
        raw.groupBy(F.to_date("received_at").alias("arrival_date"))
        .agg(F.count_if(F.col("transaction_id").isNull()).alias("null_id_rows"))
        .orderBy("arrival_date")
        .collect()
    )
    applied = ledger.entries()
    found = {r["arrival_date"].isoformat() if r["arrival_date"] else UNDATED: r["null_id_rows"] for r in per_date}
    waiting = dict([(key, n) for key, n in found.items() if key not in applied][:max_batches])
    undated = {key: waiting.pop(key) for key in [UNDATED] if key in waiting}
    for dates in (undated, waiting):
        if dates:
            _merge_dates(ledger, raw, dates)
    return ledger.read(BRONZE_SCHEMA).select(*BRONZE_COLUMNS)

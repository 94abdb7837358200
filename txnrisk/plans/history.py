"""Gold as it was known at several past times, from one pass over the transactions.

A figure of Gold depends on every transaction received until then, through the
account's mean and deviation and through its daily counts.  These are kept for all
times together, one row per account and one per busy account-day, so each
transaction moves once however many times are asked for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.features import deviation, merchant_enrich, zscore_expr
from txnrisk.operators.joins import by_repetition, join_per_key
from txnrisk.operators.reports import fraud_summary
from txnrisk.operators.rules import DEFAULT_MAX_DAILY_TXNS, apply_rules, default_rules, risky_merchant_rule
from txnrisk.sources.schemas import GOLD_COLUMNS
from txnrisk.sources.storage import cut_lineage


def relevant_merchants(merchants: DataFrame) -> DataFrame:
    """The merchants that change a figure of Gold: risky ones, and all entries of a repeated id.

    A repeated id multiplies its transactions.  The other merchants change no figure, and
    without them Spark can more often broadcast the table instead of shuffling the transactions.
    """
    once, repeated = by_repetition(merchants, "merchant_id")
    return once.where(risky_merchant_rule().condition).unionByName(repeated)


def gold_at(clean: DataFrame, merchants: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """Gold of the transactions received before each of ``times``.

    ``version`` is the place of the time in the list, from 0.  ``clean`` holds stored
    clean rows, which several steps read.
    """
    received = [F.col("received_at") < F.lit(t).cast("timestamp_ntz") for t in times]
    amounts = [F.when(r, F.col("amount")) for r in received]
    stats = clean.groupBy("account_id").agg(
        F.array(*[F.avg(a) for a in amounts]).alias("_means"),
        F.array(*[deviation(a) for a in amounts]).alias("_deviations"),
        F.count(F.lit(1)).alias("_rows"),
    )
    stats = cut_lineage(stats, "account_stats")

    rows = merchant_enrich(clean, relevant_merchants(merchants), counted=clean)
    day = ["account_id", "transaction_date"]
    counts = rows.where(F.col("transaction_date").isNotNull()).groupBy(*day)
    counts = counts.agg(
        F.array(*[F.count_if(r) for r in received]).alias("_counts"), F.count(F.lit(1)).alias("_rows")
    )
    # A day within the limit now was so at any time before.
    counts = cut_lineage(counts.where(F.col("_rows") > DEFAULT_MAX_DAILY_TXNS), "daily_counts")

    rows = join_per_key(rows, stats, ["account_id"], "_rows", spread_by="transaction_id")
    rows = join_per_key(rows, counts, day, "_rows", spread_by="transaction_id")
    known = [
        F.when(
            r,
            F.struct(
                F.lit(k).alias("version"),
                zscore_expr(F.col("amount"), F.col("_means")[k], F.col("_deviations")[k]).alias("amount_zscore"),
                F.col("_counts")[k].alias("daily_txn_count"),
            ),
        )
        for k, r in enumerate(received)
    ]
    rows = rows.withColumn("_known", F.explode(F.array_compact(F.array(*known)))).select("*", "_known.*")
    return fraud_summary(apply_rules(rows, default_rules()), by=["version"]).select("version", *GOLD_COLUMNS)

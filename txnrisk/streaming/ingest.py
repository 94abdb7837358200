"""Structured Streaming over landed transaction files.

The source is a folder that receives raw transaction Parquet files in
arrival order (``received_at``).  Every micro-batch is handled in
``foreachBatch``:

1. the batch's rows without an id are dropped, and the earliest copy of
   each id in the batch is kept (same survivor rule as the batch dedup);
2. ids already stored by earlier micro-batches are dropped with an
   anti-join against the stored keys, however late the copy arrives;
3. the new rows are written into a fresh attempt folder and recorded in a
   batch ledger under the micro-batch id.

Spark's checkpoint records which files each micro-batch read; the ledger
records which micro-batches were applied.  After a stop, Spark replays the
unfinished micro-batch with the same id and the same files, and the ledger
makes the replay write nothing twice, so the sink ends up exactly-once and
independent of micro-batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import clean_first_arrivals
from txnrisk.operators.features import merchant_enrich
from txnrisk.operators.rules import (
    DEFAULT_AMOUNT_THRESHOLD,
    DEFAULT_MAX_DAILY_TXNS,
    WEIGHT_HIGH_FREQUENCY,
    high_amount_rule,
    night_rule,
    risky_merchant_rule,
)
from txnrisk.functions.rounding import exact_decimal, round_decimal_half_up
from txnrisk.plans.incremental import merge_new_rows
from txnrisk.sources.ledger import BatchLedger
from txnrisk.sources.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from txnrisk.sources.storage import new_run_dir

BatchHandler = Callable[[DataFrame, str], None]


def _key(batch_id: int) -> str:
    return f"{batch_id:012d}"


class FirstArrivalSink:
    """Bronze rows of ids seen for the first time, stored per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.ledger = BatchLedger(spark, root)

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's new rows (once) and return them as stored."""
        key = _key(batch_id)
        entry = self.ledger.entries().get(key)
        if entry is None:
            others = {k: e for k, e in self.ledger.entries().items() if k != key}
            stored_keys = _read_attempts(self.spark, self.ledger, others).select("transaction_id")
            fresh = merge_new_rows(batch.select(*RAW_COLUMNS), stored_keys)
            attempt = self.ledger.new_attempt(key)
            fresh.write.option("compression", "zstd").parquet(attempt)
            self.ledger.record(key, attempt)
            entry = self.ledger.entries()[key]
        return self.spark.read.schema(BRONZE_SCHEMA).parquet(entry["attempt"])

    def table(self) -> DataFrame:
        return self.ledger.read(BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def _read_attempts(spark: SparkSession, ledger: BatchLedger, entries: dict) -> DataFrame:
    if not entries:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    view = BatchLedger(spark, ledger.root)
    view._known = entries
    return view.read(BRONZE_SCHEMA)


class DerivedBatchSink:
    """Per-micro-batch results derived from the new rows, stored once each."""

    def __init__(self, spark: SparkSession, root: str, derive: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.ledger = BatchLedger(spark, root)
        self.derive = derive
        self.schema = None

    def apply(self, new_rows: DataFrame, batch_id: int) -> None:
        key = _key(batch_id)
        if key in self.ledger.entries():
            return
        attempt = self.ledger.new_attempt(key)
        self.derive(new_rows).write.option("compression", "zstd").parquet(attempt)
        self.ledger.record(key, attempt)

    def table(self, schema) -> DataFrame:
        return self.ledger.read(schema)


class PlannedStop(Exception):
    """Raised inside a micro-batch to end a stream early without committing it."""


def run_stream(
    spark: SparkSession,
    source_path: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Read raw Parquet files from the folder ``source_path`` (optionally only
    file names matching ``file_glob``) as a stream until all available files
    are processed.

    ``max_batches`` ends the run after that many micro-batches (a planned
    stop): the next micro-batch fails before doing anything, so Spark does
    not commit it and a later run with the same checkpoint resumes there.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(source_path)
    ran: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and len(ran) >= max_batches:
            raise PlannedStop(f"stopped before micro-batch {batch_id}")
        on_batch(batch, batch_id)
        ran.append(batch_id)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as exc:
        if max_batches is None or "PlannedStop" not in str(exc):
            raise


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def stream_bronze_ingest(
    spark: SparkSession,
    source_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Keep a deduplicated Bronze table current from a stream of raw files.

    ``root`` holds the sink and the stream's progress; calling again with
    the same ``root`` resumes where the last call stopped.
    """
    sink = FirstArrivalSink(spark, f"{root}/bronze")
    run_stream(
        spark,
        source_path,
        f"{root}/_checkpoint",
        sink.apply,
        max_files_per_trigger,
        max_batches,
        file_glob,
    )
    return sink.table()


SUMMARY_SCHEMA = (
    "merchant_category string, year int, month int, total_transactions bigint, "
    "total_fraud bigint, fraud_amount decimal(38,6)"
)


def _summary_partial(new_rows: DataFrame) -> DataFrame:
    clean = clean_first_arrivals(new_rows.select(*RAW_COLUMNS))
    return clean.groupBy("merchant_category", "year", "month").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud") == 1).alias("total_fraud"),
        F.coalesce(
            F.sum(F.when(F.col("is_fraud") == 1, exact_decimal("amount"))),
            F.lit(0).cast("decimal(38,6)"),
        )
        .cast("decimal(38,6)")
        .alias("fraud_amount"),
    )


def stream_fraud_summary(
    spark: SparkSession,
    source_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Per-category, per-month transactions, frauds and fraud amount, kept
    current as transactions stream in (each id counted once, at its first
    arrival, cleaned as in the batch job; late rows count in their event
    month).  Each micro-batch adds a small partial aggregate; the current
    state is their sum."""
    rows = FirstArrivalSink(spark, f"{root}/bronze")
    partials = DerivedBatchSink(spark, f"{root}/summary", _summary_partial)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        partials.apply(rows.apply(batch, batch_id), batch_id)

    run_stream(
        spark,
        source_path,
        f"{root}/_checkpoint",
        on_batch,
        max_files_per_trigger,
        max_batches,
        file_glob,
    )
    state = partials.table(_schema(spark, SUMMARY_SCHEMA))
    return state.groupBy("merchant_category", "year", "month").agg(
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        F.sum("total_fraud").cast("long").alias("total_fraud"),
        round_decimal_half_up(F.sum("fraud_amount"), 2).alias("fraud_amount"),
    )


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


CANDIDATE_SCHEMA = (
    "transaction_id string, account_id string, merchant_id string, transaction_date date, "
    "amount double, static_bp int"
)
DAY_COUNT_SCHEMA = "account_id string, transaction_date date, n bigint"


def stream_rule_alerts(
    spark: SparkSession,
    source_path: str,
    merchants: DataFrame,
    root: str,
    amount_threshold: float = DEFAULT_AMOUNT_THRESHOLD,
    max_daily_txns: int = DEFAULT_MAX_DAILY_TXNS,
    alert_score: float = 0.5,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Fraud alerts from the rules that need no account history.

    Each id is taken once (first arrival), cleaned and joined to merchants.
    Per micro-batch the job stores (a) rows whose amount, night and merchant
    flags alone could reach the alert score once the daily-frequency flag
    is added, and (b) partial row counts per account and day.  The alert
    set uses each account-day's count over everything streamed so far; the
    z-score flag is 0 because a stream has no whole-history statistics.
    """
    static_rules = [high_amount_rule(amount_threshold), night_rule(), risky_merchant_rule()]
    rows = FirstArrivalSink(spark, f"{root}/bronze")

    def enriched(new_rows: DataFrame) -> DataFrame:
        clean = clean_first_arrivals(new_rows.select(*RAW_COLUMNS))
        return merchant_enrich(clean, merchants)

    def candidates(new_rows: DataFrame) -> DataFrame:
        flagged = enriched(new_rows).withColumns({r.name: r.flag() for r in static_rules})
        static_bp = F.lit(0)
        for r in static_rules:
            static_bp = static_bp + F.col(r.name) * F.lit(_bp(r.weight))
        scored = flagged.withColumn("static_bp", static_bp)
        reachable = F.col("static_bp") + F.lit(_bp(WEIGHT_HIGH_FREQUENCY)) > F.lit(_bp(alert_score))
        return scored.where(reachable).select(
            "transaction_id", "account_id", "merchant_id", "transaction_date", "amount", "static_bp"
        )

    def day_counts(new_rows: DataFrame) -> DataFrame:
        return (
            enriched(new_rows)
            .where(F.col("transaction_date").isNotNull())
            .groupBy("account_id", "transaction_date")
            .agg(F.count(F.lit(1)).alias("n"))
        )

    cand_sink = DerivedBatchSink(spark, f"{root}/candidates", candidates)
    count_sink = DerivedBatchSink(spark, f"{root}/day_counts", day_counts)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = rows.apply(batch, batch_id)
        cand_sink.apply(fresh, batch_id)
        count_sink.apply(fresh, batch_id)

    run_stream(
        spark,
        source_path,
        f"{root}/_checkpoint",
        on_batch,
        max_files_per_trigger,
        max_batches,
        file_glob,
    )
    counts = (
        count_sink.table(_schema(spark, DAY_COUNT_SCHEMA))
        .groupBy("account_id", "transaction_date")
        .agg(F.sum("n").alias("daily_txn_count"))
    )
    cands = cand_sink.table(_schema(spark, CANDIDATE_SCHEMA))
    joined = cands.join(counts, ["account_id", "transaction_date"], "left")
    busy = F.when(F.col("daily_txn_count") > F.lit(max_daily_txns), F.lit(_bp(WEIGHT_HIGH_FREQUENCY)))
    score = (F.col("static_bp") + F.coalesce(busy, F.lit(0))).cast("double") / F.lit(10_000.0)
    return (
        joined.select(
            "transaction_id",
            "account_id",
            "merchant_id",
            "transaction_date",
            "amount",
            score.alias("alert_score"),
        ).where(F.col("alert_score") > F.lit(alert_score))
    )


def _bp(weight: float) -> int:
    """A weight or score in whole basis points."""
    return int(round(weight * 10_000))


def fresh_root(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


# Reference SQL (DuckDB, over views txn_raw and merchants) of the final states.
def _reference_sql():
    from txnrisk.operators.cleaning import CLEAN_TRANSACTIONS_SQL

    summary = f"""
WITH c AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}))
SELECT merchant_category, year, month, count(*) AS total_transactions,
  count(*) FILTER (WHERE is_fraud = 1) AS total_fraud,
  CAST((coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(round(amount * 1000000) AS HUGEINT) END), 0)
        + 5000) // 10000 AS DOUBLE) / 100 AS fraud_amount
FROM c GROUP BY ALL
"""
    alerts = f"""
WITH c AS (SELECT * FROM ({CLEAN_TRANSACTIONS_SQL})),
e AS (SELECT c.*, m.merchant_risk_level FROM c LEFT JOIN merchants m
        ON c.merchant_id = m.merchant_id),
d AS (SELECT account_id, transaction_date, count(*) AS n FROM e
      WHERE transaction_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT e.*, (CASE WHEN amount > 5000 THEN 2500 ELSE 0 END
                 + CASE WHEN is_night = 1 THEN 1000 ELSE 0 END
                 + CASE WHEN merchant_risk_level = 'high' THEN 2000 ELSE 0 END
                 + CASE WHEN d.n > 20 THEN 1500 ELSE 0 END) AS bp
      FROM e LEFT JOIN d ON e.account_id = d.account_id
        AND e.transaction_date = d.transaction_date)
SELECT transaction_id, account_id, merchant_id, transaction_date, amount, bp / 10000.0 AS alert_score
FROM s WHERE bp > 5000
"""
    return summary, alerts


STREAM_FRAUD_SUMMARY_SQL, STREAM_RULE_ALERTS_SQL = _reference_sql()

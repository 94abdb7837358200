"""From landed text to clean, typed, one-row-per-transaction data.

Order matters and follows the business rule: deduplicate first (the earliest
arrival of a transaction wins, even if it later proves invalid), then type
the text, then drop invalid rows, then add calendar and time features.

Most transactions arrive once, so only the ids are compared over all rows, as
8-byte hashes; whole rows move only where an id repeats.  These are deduplicated
by an aggregation, not a window: ``min`` over a struct that orders rows by
arrival time and then by every other column.  Spark pre-aggregates it on the map
side, so a transaction id that repeats very often (or the NULL id, which counts
as one value) never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.calendar import (
    utc_date,
    utc_day_of_week,
    utc_hour,
    utc_month,
    utc_year,
)
from txnrisk.functions.parsing import (
    parse_amount_text,
    parse_date_text,
    parse_label_text,
    parse_timestamp_text,
)
from txnrisk.operators.joins import by_repetition, join_per_key
from txnrisk.sources.schemas import CLEAN_COLUMNS, RAW_COLUMNS, RAW_TEXT_COLUMNS
from txnrisk.sources.storage import cut_lineage

DEFAULT_MIN_AMOUNT = 0.0
DEFAULT_MAX_AMOUNT = 1_000_000.0

# Reasons a landed row is left out of the clean table, in the order checked.
REJECT_REASONS = ["null_transaction_id", "duplicate", "null_account_id", "bad_amount"]


def _survivor_order(row_id: str | None = None) -> Column:
    """Struct whose minimum is the surviving copy of a transaction.

    Earliest ``received_at`` first, then the other columns left to right as
    text; NULL sorts after any value (each value is preceded by its
    is-NULL flag).  With ``row_id`` the struct also ends with that column so
    identical copies resolve to one physical row.
    """
    fields = [F.col("received_at").isNull().alias("received_at__null"), F.col("received_at")]
    for c in RAW_TEXT_COLUMNS:
        if c == "transaction_id":
            continue
        fields.append(F.col(c).isNull().alias(f"{c}__null"))
        fields.append(F.col(c))
    if row_id is not None:
        fields.append(F.col(row_id))
    return F.struct(*fields)


def dedup_transactions(raw: DataFrame) -> DataFrame:
    """One row per ``transaction_id`` (all NULL ids together form one group).

    The survivor is the earliest arrival; ties are broken by the remaining
    columns compared as text, NULL last.  Survivors are returned unchanged.
    """
    once, repeated = by_repetition(raw, "transaction_id")
    best = repeated.groupBy("transaction_id").agg(F.min(_survivor_order()).alias("best"))
    return once.select(*RAW_COLUMNS).unionByName(best.select("transaction_id", "best.*").select(*RAW_COLUMNS))


def normalize_types(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Give the text columns their real types; a failed parse is NULL, never an error.

    ``keep`` names further columns to return unchanged.
    """
    typed = {
        "amount": parse_amount_text("amount"),
        "is_fraud": parse_label_text("is_fraud"),
        "risk_score": parse_amount_text("risk_score"),
        "transaction_timestamp": parse_timestamp_text("transaction_timestamp"),
        "transaction_date": parse_date_text("transaction_date"),
    }
    return raw.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in RAW_COLUMNS], *keep)


def valid_amount(
    amount: Column, lower: float = DEFAULT_MIN_AMOUNT, upper: float = DEFAULT_MAX_AMOUNT
) -> Column:
    """True when the amount is a number strictly between the bounds."""
    return amount.isNotNull() & ~F.isnan(amount) & (amount > F.lit(lower)) & (amount < F.lit(upper))


def valid_transactions(
    typed: DataFrame, lower: float = DEFAULT_MIN_AMOUNT, upper: float = DEFAULT_MAX_AMOUNT
) -> DataFrame:
    """Keep rows with a valid amount and non-NULL transaction and account ids."""
    return typed.where(
        valid_amount(F.col("amount"), lower, upper)
        & F.col("transaction_id").isNotNull()
        & F.col("account_id").isNotNull()
    )


def time_features(typed: DataFrame) -> DataFrame:
    """Add ``hour`` (of the event time), ``day_of_week`` (of the event date),
    ``is_weekend`` (Sunday or Saturday) and ``is_night`` (22:00:00-05:59:59).

    The flags are 0, never NULL, when their source is missing.
    """
    with_parts = typed.withColumns(
        {
            "hour": utc_hour("transaction_timestamp"),
            "day_of_week": F.dayofweek("transaction_date"),
        }
    )
    return with_parts.withColumns(
        {
            "is_weekend": F.when(F.col("day_of_week").isin(1, 7), 1).otherwise(0),
            "is_night": F.when((F.col("hour") >= 22) | (F.col("hour") <= 5), 1).otherwise(0),
        }
    )


def calendar_columns(raw: DataFrame) -> DataFrame:
    """Event time parsed from text, with its date, year, month, hour and weekday.

    Only 'YYYY-MM-DD HH:MM:SS' parses; every derived column is NULL otherwise.
    The separate date text is not used.
    """
    parsed = raw.select(
        "transaction_id",
        "received_at",
        parse_timestamp_text("transaction_timestamp").alias("transaction_timestamp"),
    )
    return parsed.select(
        "transaction_id",
        "received_at",
        "transaction_timestamp",
        utc_date("transaction_timestamp").alias("event_date"),
        utc_year("transaction_timestamp").alias("year"),
        utc_month("transaction_timestamp").alias("month"),
        utc_hour("transaction_timestamp").alias("hour"),
        utc_day_of_week("transaction_timestamp").alias("day_of_week"),
    )


def clean_transactions(
    raw: DataFrame, lower: float = DEFAULT_MIN_AMOUNT, upper: float = DEFAULT_MAX_AMOUNT
) -> DataFrame:
    """Deduplicate, type, validate, then add calendar and time features.

    Output has one row per surviving ``transaction_id`` with the clean
    columns: the typed raw columns, ``year``/``month`` of the event time,
    ``hour``, ``day_of_week``, ``is_weekend`` and ``is_night``.
    """
    return clean_first_arrivals(dedup_transactions(raw), lower, upper)


def clean_first_arrivals(
    rows: DataFrame, lower: float = DEFAULT_MIN_AMOUNT, upper: float = DEFAULT_MAX_AMOUNT
) -> DataFrame:
    """:func:`clean_transactions` for raw rows that hold each ``transaction_id`` only once."""
    return dated(valid_transactions(normalize_types(rows), lower, upper)).select(*CLEAN_COLUMNS)


def dated(typed: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` of the event time and the time features."""
    parts = {"year": utc_year("transaction_timestamp"), "month": utc_month("transaction_timestamp")}
    return time_features(typed.withColumns(parts))


def sort_out(
    raw: DataFrame,
    row_id: str | None = None,
    lower: float = DEFAULT_MIN_AMOUNT,
    upper: float = DEFAULT_MAX_AMOUNT,
) -> tuple[DataFrame, DataFrame]:
    """Clean rows, and every other landed row with the first reason that applies.

    Reasons, in order: ``null_transaction_id``, ``duplicate`` (not the
    surviving copy of its id), ``null_account_id``, ``bad_amount``.  Kept plus
    rejected rows equal the input rows, which are deduplicated once for both.

    ``row_id`` names a column that tells identical copies apart and stays the
    same whenever ``raw`` is read; without one, a numbered copy is stored.  Only rows
    that share their id are matched with its survivor, which comes from one
    pre-aggregated ``min``; an id with very many copies is dealt over several tasks.
    """
    if row_id is None:
        row_id = "_row_id"
        raw = cut_lineage(raw.withColumn(row_id, F.monotonically_increasing_id()), "numbered")
    once, repeated = by_repetition(raw, "transaction_id")
    best = (
        repeated.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min(_survivor_order(row_id)).alias("best"), F.count(F.lit(1)).alias("_copies"))
        .select("transaction_id", "best.*", "_copies")
        .withColumnRenamed(row_id, "_survivor")
    )
    notes = ["_survivor", "_copies"]
    first = once.where(F.col("transaction_id").isNotNull()).select(*RAW_COLUMNS)
    first = first.unionByName(best.select(*RAW_COLUMNS, *notes), allowMissingColumns=True)

    def invalid(amount: Column) -> Column:
        bad_amount = F.when(~valid_amount(amount, lower, upper), "bad_amount")
        return F.when(F.col("account_id").isNull(), "null_account_id").otherwise(bad_amount)

    survivors = dated(normalize_types(first, notes)).withColumn("_reason", invalid(F.col("amount")))
    survivors = cut_lineage(survivors.select(*CLEAN_COLUMNS, *notes, "_reason"), "survivors")
    clean = survivors.where("_reason IS NULL").select(*CLEAN_COLUMNS)

    landed = ["transaction_id", "account_id", "amount", "received_at"]
    no_id = F.when(F.col("transaction_id").isNull(), "null_transaction_id")
    single = once.select(*landed, F.coalesce(no_id, invalid(parse_amount_text("amount"))).alias("reason"))
    known = survivors.where("_copies IS NOT NULL").select("transaction_id", *notes, "_reason")
    matched = join_per_key(
        repeated.select(*landed, row_id), known, ["transaction_id"], "_copies", spread_by=row_id
    )
    lost = no_id.when(F.col(row_id) != F.col("_survivor"), "duplicate")
    copies = matched.select(*landed, F.coalesce(lost, "_reason").alias("reason"))
    return clean, single.unionByName(copies).where("reason IS NOT NULL")


def rejected_rows(
    raw: DataFrame, lower: float = DEFAULT_MIN_AMOUNT, upper: float = DEFAULT_MAX_AMOUNT
) -> DataFrame:
    """Every landed row that cleaning leaves out, with its reason (see :func:`sort_out`)."""
    return sort_out(raw, None, lower, upper)[1]


def cleaning_reconciliation(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: input rows, rows kept by cleaning and rows removed."""
    counted = raw.select(F.lit(1).alias("_in"), F.lit(0).alias("_kept")).unionByName(
        clean.select(F.lit(0).alias("_in"), F.lit(1).alias("_kept"))
    )
    totals = counted.agg(
        F.coalesce(F.sum("_in"), F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce(F.sum("_kept"), F.lit(0)).cast("long").alias("kept_rows"),
    )
    return totals.withColumn("removed_rows", F.col("input_rows") - F.col("kept_rows"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named txn_raw) stating what the cleaning
# jobs return; tests compare the Spark jobs with it.
# --------------------------------------------------------------------------

_DECIMAL_RE = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"
_NAN_RE = r"^\s*NaN\s*$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _sql_number(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{_DECIMAL_RE}') "
        f"THEN CAST(regexp_extract({c}, '{_DECIMAL_RE}', 1) AS DOUBLE) "
        f"WHEN regexp_matches({c}, '{_NAN_RE}') THEN CAST('NaN' AS DOUBLE) END"
    )


DEDUP_TRANSACTIONS_SQL = """
SELECT transaction_id, account_id, merchant_id, amount, is_fraud, risk_score,
       transaction_timestamp, transaction_date, merchant_category, transaction_type,
       channel, country, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at NULLS LAST, account_id NULLS LAST, merchant_id NULLS LAST,
             amount NULLS LAST, is_fraud NULLS LAST, risk_score NULLS LAST,
             transaction_timestamp NULLS LAST, transaction_date NULLS LAST,
             merchant_category NULLS LAST, transaction_type NULLS LAST,
             channel NULLS LAST, country NULLS LAST) AS rn
  FROM txn_raw)
WHERE rn = 1
"""

NORMALIZE_TYPES_SQL = f"""
SELECT transaction_id, account_id, merchant_id,
  {_sql_number("amount")} AS amount,
  CAST(trunc({_sql_number("is_fraud")}) AS INTEGER) AS is_fraud,
  {_sql_number("risk_score")} AS risk_score,
  CASE WHEN regexp_matches(transaction_timestamp, '{_TS_RE}')
       THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END AS transaction_timestamp,
  CASE WHEN regexp_matches(transaction_date, '{_DATE_RE}')
       THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END AS transaction_date,
  merchant_category, transaction_type, channel, country, received_at
FROM txn_raw
"""

_VALID_WHERE = """
WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount > 0 AND amount < 1000000
  AND transaction_id IS NOT NULL AND account_id IS NOT NULL
"""

VALID_TRANSACTIONS_SQL = f"SELECT * FROM ({NORMALIZE_TYPES_SQL}) {_VALID_WHERE}"

CLEAN_TRANSACTIONS_SQL = f"""
WITH deduped AS ({DEDUP_TRANSACTIONS_SQL}),
typed AS ({NORMALIZE_TYPES_SQL.replace("FROM txn_raw", "FROM deduped")}),
valid AS (SELECT * FROM typed {_VALID_WHERE})
SELECT transaction_id, account_id, merchant_id, amount, is_fraud, risk_score,
  transaction_timestamp, transaction_date, merchant_category, transaction_type,
  channel, country, received_at,
  CAST(year(transaction_timestamp) AS INTEGER) AS year,
  CAST(month(transaction_timestamp) AS INTEGER) AS month,
  CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
  CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
  CASE WHEN dayofweek(transaction_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour(transaction_timestamp) >= 22 OR hour(transaction_timestamp) <= 5
       THEN 1 ELSE 0 END AS is_night
FROM valid
"""

CALENDAR_COLUMNS_SQL = f"""
WITH typed AS ({NORMALIZE_TYPES_SQL})
SELECT transaction_id, received_at, transaction_timestamp,
  CAST(transaction_timestamp AS DATE) AS event_date,
  CAST(year(transaction_timestamp) AS INTEGER) AS year,
  CAST(month(transaction_timestamp) AS INTEGER) AS month,
  CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
  CAST(dayofweek(transaction_timestamp) + 1 AS INTEGER) AS day_of_week
FROM typed
"""

TIME_FEATURES_SQL = f"""
WITH typed AS ({NORMALIZE_TYPES_SQL})
SELECT transaction_id, received_at, transaction_timestamp, transaction_date,
  CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
  CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
  CASE WHEN dayofweek(transaction_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour(transaction_timestamp) >= 22 OR hour(transaction_timestamp) <= 5
       THEN 1 ELSE 0 END AS is_night
FROM typed
"""

REJECTED_ROWS_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS row_id FROM txn_raw),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at NULLS LAST, account_id NULLS LAST, merchant_id NULLS LAST,
             amount NULLS LAST, is_fraud NULLS LAST, risk_score NULLS LAST,
             transaction_timestamp NULLS LAST, transaction_date NULLS LAST,
             merchant_category NULLS LAST, transaction_type NULLS LAST,
             channel NULLS LAST, country NULLS LAST, row_id) AS rn
  FROM numbered),
reasoned AS (
  SELECT transaction_id, account_id, amount, received_at,
    CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
         WHEN rn > 1 THEN 'duplicate'
         WHEN account_id IS NULL THEN 'null_account_id'
         WHEN NOT coalesce(({_sql_number("amount")}) > 0 AND ({_sql_number("amount")}) < 1000000
                           AND NOT isnan({_sql_number("amount")}), false) THEN 'bad_amount'
    END AS reason
  FROM ranked)
SELECT * FROM reasoned WHERE reason IS NOT NULL
"""

CLEANING_RECONCILIATION_SQL = f"""
SELECT (SELECT count(*) FROM txn_raw) AS input_rows,
       (SELECT count(*) FROM ({CLEAN_TRANSACTIONS_SQL})) AS kept_rows,
       (SELECT count(*) FROM txn_raw) - (SELECT count(*) FROM ({CLEAN_TRANSACTIONS_SQL})) AS removed_rows
"""

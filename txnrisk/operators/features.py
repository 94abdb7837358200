"""Per-account statistics and merchant attributes for clean transactions.

Scale notes
-----------
A single settlement account can hold a large share of all rows, so only
accounts of at most ``CALM_ROWS`` rows are gathered in one task each.  There all
statistics come from windows over the same partitions, so the rows move once.
The rows of busier accounts are never gathered:

* Account-wide mean and deviation are plain aggregations (map-side
  partial aggregation splits any hot account), joined back with the account's
  rows dealt over several tasks.
* Rolling statistics first collapse rows to one row per account and event
  second, so an account-day holds at most 86,400 rows however busy it is.
  Trailing sums are differences of running sums: each second has a second
  "probe" row where its frame starts, which carries the sum before it.  The
  trailing maximum is the largest of three parts: the current day up to the
  row, whole days in between, and the first day from the probe on.  Every
  window is partitioned by (account, day) or runs over the small per-day table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.calendar import SECONDS_PER_DAY, epoch_seconds
from txnrisk.functions.rounding import exact_decimal, half_up_ratio
from txnrisk.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from txnrisk.operators.joins import join_dimension, join_per_key
from txnrisk.sources.storage import cut_lineage

DEFAULT_WINDOW_DAYS = 7
# Rows of an account that one task takes whole.  A trailing frame is summed anew for
# each row, so the work of such an account is at most this number squared; and at most
# (all rows / CALM_ROWS) accounts lie above it, so their list stays small.
CALM_ROWS = 1_000

ROLLING_COLUMNS = [
    "rolling_avg_amount",
    "rolling_count",
    "rolling_max_amount",
    "rolling_std_amount",
]


def by_activity(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of accounts with at most ``CALM_ROWS`` rows, and those of all others."""
    counts = clean.groupBy("account_id").agg(F.count(F.lit(1)).alias("_n"))
    busy = cut_lineage(counts.where(F.col("_n") > CALM_ROWS).select("account_id"), "busy_accounts")
    busy = F.broadcast(busy)
    return clean.join(busy, "account_id", "left_anti"), clean.join(busy, "account_id", "left_semi")


# --------------------------------------------------------------------------
# Whole-history account statistics and z-scores
# --------------------------------------------------------------------------


def deviation(amount: Column) -> Column:
    """Sample deviation as an aggregate: exactly 0 when all amounts are equal, NULL for one row."""
    # Merged partial variances of equal amounts can end a hair above zero.
    equal = (F.count(amount) > 1) & (F.min(amount) == F.max(amount))
    return F.when(equal, 0.0).otherwise(F.stddev_samp(amount))


def account_amount_stats(clean: DataFrame) -> DataFrame:
    """Mean, sample standard deviation (see :func:`deviation`) and row count of amount per account."""
    return clean.groupBy("account_id").agg(
        F.avg("amount").alias("account_avg_amount"),
        deviation(F.col("amount")).alias("account_std_amount"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def zscore_expr(amount: Column, mean: Column, std: Column) -> Column:
    """(amount - mean) / std to 4 decimals; exactly 0.0 without a positive std."""
    return F.when(std > 0, F.round((amount - mean) / std, 4)).otherwise(F.lit(0.0))


def _calm_zscore(clean: DataFrame) -> DataFrame:
    account = Window.partitionBy("account_id")
    equal = F.min("amount").over(account) == F.max("amount").over(account)
    std = F.when(equal, 0.0).otherwise(F.stddev_samp("amount").over(account))
    score = zscore_expr(F.col("amount"), F.avg("amount").over(account), std)
    return clean.withColumn("amount_zscore", score)


def _busy_zscore(clean: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """``measured`` names stored rows with the same accounts and amounts, if ``clean`` is costly to compute."""
    stats = cut_lineage(account_amount_stats(clean if measured is None else measured), "account_stats")
    joined = join_per_key(clean, stats, ["account_id"], "txn_count", spread_by="transaction_id")
    score = zscore_expr(
        F.col("amount"), F.col("account_avg_amount"), F.col("account_std_amount")
    )
    return joined.select(*clean.columns, score.alias("amount_zscore"))


def with_amount_zscore(clean: DataFrame) -> DataFrame:
    """Add ``amount_zscore``, over the account's whole history."""
    calm, busy = by_activity(clean)
    return _calm_zscore(calm).unionByName(_busy_zscore(busy))


def amount_zscore(clean: DataFrame) -> DataFrame:
    """Distance of each amount from its account's whole-history mean, in deviations."""
    scored = with_amount_zscore(clean)
    return scored.select("transaction_id", "account_id", "amount", "amount_zscore")


# --------------------------------------------------------------------------
# Rolling statistics over a trailing window of days
# --------------------------------------------------------------------------


def millionths(amount: Column, digits: int) -> Column:
    """An exact amount as a whole number of millionths."""
    return (amount.cast(f"decimal({digits + 1},6)") * F.lit(1_000_000)).cast(f"decimal({digits},0)")


def sample_deviation(n: Column, s: Column, q: Column) -> Column:
    """Sample deviation from a count, a sum and a sum of squares in millionths.

    Squares are taken about the whole number next to the mean before anything
    is rounded, so equal amounts of any size give exactly 0.
    """
    total, count = millionths(s, 25), n.cast("decimal(14,0)")
    middle = F.call_function("div", total, count).cast("decimal(13,0)")
    rest = (total - middle * count).cast("double")
    about = (q - (total + total - middle * count) * middle).cast("double")
    return F.sqrt(F.greatest(about - rest * rest / n, F.lit(0.0)) / (n - 1)) / F.lit(1e6)


def _per_second(clean: DataFrame) -> DataFrame:
    """Row count, exact sum of amounts, exact sum of their squares in millionths, and
    maximum per account and event second (NULL second is its own group)."""
    units = millionths(exact_decimal("amount"), 13)
    return (
        clean.select(
            "account_id", epoch_seconds("transaction_timestamp").alias("t"), "amount"
        )
        .groupBy("account_id", "t")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(exact_decimal("amount")).alias("s"),
            F.sum(units * units).alias("q"),
            F.max("amount").alias("mx"),
        )
    )


def _frame_sums(seconds: DataFrame, window_seconds: int, days: int) -> DataFrame:
    """Trailing-frame count, sums and maximum of every (account, second).

    The frame of second t is [t - window_seconds, t], closed at both ends.
    """
    start = F.col("t") - F.lit(window_seconds)
    sums = ["n", "s", "q"]
    events = seconds.select("account_id", "t", F.lit(False).alias("probe"), *sums, "mx").unionByName(
        seconds.select(
            "account_id",
            start.alias("t"),
            F.lit(True).alias("probe"),
            *[F.lit(0).cast(seconds.schema[c].dataType).alias(c) for c in sums],
            F.lit(None).cast("double").alias("mx"),
        )
    )
    events = events.withColumn("day", F.floor(F.col("t") / F.lit(SECONDS_PER_DAY)))
    in_day = Window.partitionBy("account_id", "day")
    upto = in_day.orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_day.orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    onward = in_day.orderBy(F.col("t").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    zero = F.lit(0)
    scanned = events.select(
        "account_id",
        "t",
        "day",
        "probe",
        *sums,
        "mx",
        *[
            F.when(F.col("probe"), F.coalesce(F.sum(c).over(before), zero))
            .otherwise(F.sum(c).over(upto))
            .alias(f"run_{c}")
            for c in sums
        ],
        F.when(F.col("probe"), F.max("mx").over(onward))
        .otherwise(F.max("mx").over(upto))
        .alias("run_max"),
    )
    scanned = cut_lineage(scanned, "account_seconds")

    per_day = scanned.groupBy("account_id", "day").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("mx").alias("mx")
    )
    days_before = Window.partitionBy("account_id").orderBy("day")
    earlier = days_before.rowsBetween(Window.unboundedPreceding, -1)
    between = days_before.rangeBetween(-(days - 1), -1) if days > 1 else None
    offsets = per_day.select(
        "account_id",
        "day",
        *[F.coalesce(F.sum(c).over(earlier), zero).alias(f"day_{c}") for c in sums],
        (F.max("mx").over(between) if between else F.lit(None).cast("double")).alias("mid_max"),
    )
    placed = scanned.join(offsets, ["account_id", "day"]).select(
        "account_id",
        "t",
        "probe",
        "mid_max",
        "run_max",
        F.col("n").alias("rows"),
        *[(F.col(f"day_{c}") + F.col(f"run_{c}")).alias(c) for c in sums],
    )
    starts = placed.where("probe").select(
        "account_id",
        (F.col("t") + F.lit(window_seconds)).alias("t"),
        F.col("run_max").alias("first_max"),
        *[F.col(c).alias(f"start_{c}") for c in sums],
    )
    return placed.where(~F.col("probe")).join(starts, ["account_id", "t"]).select(
        "account_id",
        "t",
        "rows",
        *[(F.col(c) - F.col(f"start_{c}")).alias(c) for c in sums],
        F.greatest("run_max", "mid_max", "first_max").alias("mx"),
    )


def _rolling_columns(n: Column, s: Column, q: Column, mx: Column) -> dict[str, Column]:
    """The rolling statistics from a frame's count, exact sums (see ``_per_second``) and maximum."""
    return {
        "rolling_avg_amount": half_up_ratio(s, n, 2),
        "rolling_count": n,
        "rolling_max_amount": mx,
        "rolling_std_amount": F.when(n > 1, F.round(sample_deviation(n, s, q), 2)),
    }


def _calm_rolling(clean: DataFrame, window_days: int) -> DataFrame:
    frame = Window.partitionBy("account_id").orderBy("_t").rangeBetween(-window_days * SECONDS_PER_DAY, 0)
    units = millionths(exact_decimal("amount"), 13)
    framed = clean.withColumn("_t", epoch_seconds("transaction_timestamp")).select(
        *clean.columns,
        F.count(F.lit(1)).over(frame).alias("_n"),
        F.sum(exact_decimal("amount")).over(frame).alias("_s"),
        F.sum(units * units).over(frame).alias("_q"),
        F.max("amount").over(frame).alias("_mx"),
    )
    stats = _rolling_columns(F.col("_n"), F.col("_s"), F.col("_q"), F.col("_mx"))
    return framed.select(*clean.columns, *[c.alias(name) for name, c in stats.items()])


def _busy_rolling(clean: DataFrame, window_days: int) -> DataFrame:
    seconds = cut_lineage(_per_second(clean), "amounts_per_second")
    seconds = seconds.withColumn("rows", F.col("n"))
    frames = seconds
    if window_days:
        timed = seconds.where(F.col("t").isNotNull())
        framed = _frame_sums(timed, window_days * SECONDS_PER_DAY, window_days)
        frames = framed.unionByName(seconds.where(F.col("t").isNull()))
    columns = _rolling_columns(F.col("n"), F.col("s"), F.col("q"), F.col("mx"))
    stats = frames.select(
        "account_id",
        F.col("t").alias("_t"),
        *[c.alias(name) for name, c in columns.items()],
        F.col("rows").alias("_rows"),
    )
    # Stored, as the join reads it twice.
    stats = cut_lineage(stats, "rolling_stats")
    rows = clean.withColumn("_t", epoch_seconds("transaction_timestamp"))
    joined = join_per_key(rows, stats, ["account_id", "_t"], "_rows", spread_by="transaction_id")
    return joined.select(*clean.columns, *ROLLING_COLUMNS)


def _check_window(window_days: int) -> None:
    if window_days < 0:
        raise ValueError("window_days must not be negative")


def with_rolling_stats(clean: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Add statistics of the account's amounts over the trailing ``window_days`` days.

    The frame is closed at both ends, in whole seconds: ``rolling_avg_amount``
    (exact mean, half up, 2 decimals), ``rolling_count``, ``rolling_max_amount``
    and ``rolling_std_amount`` (sample deviation, 2 decimals, NULL for one
    row).  Rows without an event time form one frame per account.
    """
    _check_window(window_days)
    calm, busy = by_activity(clean)
    return _calm_rolling(calm, window_days).unionByName(_busy_rolling(busy, window_days))


def with_account_features(clean: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Add the rolling statistics and ``amount_zscore``, moving most rows only once for both."""
    _check_window(window_days)
    calm, busy = by_activity(clean)
    calm = _calm_zscore(_calm_rolling(calm, window_days))
    # Stored, as each of the statistics and every part of a write would search all rows for them.
    busy = cut_lineage(busy, "busy_rows")
    return calm.unionByName(_busy_zscore(_busy_rolling(busy, window_days), measured=busy))


def rolling_account_stats(clean: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Trailing ``window_days`` statistics of each account's amounts, per transaction."""
    return with_rolling_stats(clean, window_days).select(
        "transaction_id", "account_id", "transaction_timestamp", "amount", *ROLLING_COLUMNS
    )


# --------------------------------------------------------------------------
# Dimension joins
# --------------------------------------------------------------------------


def merchant_enrich(
    clean: DataFrame, merchants: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Attach merchant name, country and risk level on exact ``merchant_id``.

    A transaction matching k merchant rows appears k times; one without a
    match appears once with NULL attributes.  Columns the transaction already
    has (such as ``merchant_category``) are kept from the transaction.
    ``counted`` is for :func:`join_dimension`.
    """
    keep = [c for c in merchants.columns if c == "merchant_id" or c not in clean.columns]
    return join_dimension(
        clean, merchants.select(*keep), "merchant_id", spread_by="transaction_id", counted=counted
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over views txn_raw and merchants) stating what the
# feature jobs return; tests compare the Spark jobs with it.
# --------------------------------------------------------------------------

ACCOUNT_AMOUNT_STATS_SQL = f"""
SELECT account_id, avg(amount) AS account_avg_amount,
       stddev_samp(amount) AS account_std_amount, count(*) AS txn_count
FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY account_id
"""

AMOUNT_ZSCORE_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
stats AS (SELECT account_id, avg(amount) AS mu, stddev_samp(amount) AS sd
          FROM clean GROUP BY account_id)
SELECT c.transaction_id, c.account_id, c.amount,
  CASE WHEN s.sd > 0 THEN round((c.amount - s.mu) / s.sd, 4) ELSE 0.0 END AS amount_zscore
FROM clean c LEFT JOIN stats s ON c.account_id = s.account_id
"""

ROLLING_ACCOUNT_STATS_SQL = f"""
WITH clean AS (
  SELECT *, CAST(round(amount * 1000000) AS HUGEINT) AS a6,
         CAST(epoch(transaction_timestamp) AS BIGINT) AS es
  FROM ({CLEAN_TRANSACTIONS_SQL})),
timed AS (
  SELECT transaction_id, account_id, transaction_timestamp, amount,
    sum(a6) OVER w AS s6, count(*) OVER w AS n, max(amount) OVER w AS mx,
    stddev_samp(amount) OVER w AS sd
  FROM clean WHERE es IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY es
               RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW)),
untimed AS (
  SELECT transaction_id, account_id, transaction_timestamp, amount,
    sum(a6) OVER w AS s6, count(*) OVER w AS n, max(amount) OVER w AS mx,
    stddev_samp(amount) OVER w AS sd
  FROM clean WHERE es IS NULL
  WINDOW w AS (PARTITION BY account_id)),
framed AS (SELECT * FROM timed UNION ALL SELECT * FROM untimed)
SELECT transaction_id, account_id, transaction_timestamp, amount,
  CAST((2 * s6 + n * 10000) // (2 * n * 10000) AS DOUBLE) / 100 AS rolling_avg_amount,
  n AS rolling_count, mx AS rolling_max_amount, round(sd, 2) AS rolling_std_amount
FROM framed
"""

MERCHANT_ENRICH_SQL = f"""
SELECT c.transaction_id, c.merchant_id, c.merchant_category, m.merchant_name,
       m.merchant_country, m.merchant_risk_level
FROM ({CLEAN_TRANSACTIONS_SQL}) c LEFT JOIN merchants m ON c.merchant_id = m.merchant_id
"""

SILVER_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
z AS ({AMOUNT_ZSCORE_SQL}),
r AS ({ROLLING_ACCOUNT_STATS_SQL})
SELECT c.*, r.rolling_avg_amount, r.rolling_count, r.rolling_max_amount,
       r.rolling_std_amount, z.amount_zscore, m.merchant_name, m.merchant_country,
       m.merchant_risk_level
FROM clean c
JOIN z ON c.transaction_id = z.transaction_id
JOIN r ON c.transaction_id = r.transaction_id
LEFT JOIN merchants m ON c.merchant_id = m.merchant_id
"""

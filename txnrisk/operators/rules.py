"""Fraud rules and the weighted fraud score.

A rule is a value: an output flag name, a boolean condition and a weight.
Flags are 0/1 integers and never NULL (a NULL condition gives 0).  The score
is the weighted sum of the flags; weights are applied as whole basis points
and divided once, so e.g. night plus z-score is exactly 0.40.

Default weights: high amount 0.25, high z-score 0.30, high daily frequency
0.15, night 0.10, high-risk merchant 0.20.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from txnrisk.operators.features import AMOUNT_ZSCORE_SQL, MERCHANT_ENRICH_SQL, SILVER_SQL
from txnrisk.operators.joins import join_dimension, join_per_key
from txnrisk.sources.storage import cut_lineage

DEFAULT_AMOUNT_THRESHOLD = 5000.0
DEFAULT_ZSCORE_THRESHOLD = 3.0
DEFAULT_MAX_DAILY_TXNS = 20
DEFAULT_TRAVEL_GAP_SECONDS = 3600

# Default rule weights, in the order the rules are listed above.
WEIGHT_HIGH_AMOUNT = 0.25
WEIGHT_HIGH_ZSCORE = 0.30
WEIGHT_HIGH_FREQUENCY = 0.15
WEIGHT_NIGHT = 0.10
WEIGHT_HIGH_RISK_MERCHANT = 0.20

HIGH_RISK_LEVEL = "high"


@dataclass(frozen=True)
class Rule:
    """A named 0/1 flag with its weight in the fraud score."""

    name: str
    condition: Column
    weight: float

    def flag(self) -> Column:
        return F.when(self.condition, F.lit(1)).otherwise(F.lit(0))


def high_amount_rule(threshold: float = DEFAULT_AMOUNT_THRESHOLD) -> Rule:
    return Rule("flag_high_amount", F.col("amount") > F.lit(threshold), WEIGHT_HIGH_AMOUNT)


def high_zscore_rule(threshold: float = DEFAULT_ZSCORE_THRESHOLD) -> Rule:
    return Rule(
        "flag_high_zscore", F.abs(F.col("amount_zscore")) > F.lit(threshold), WEIGHT_HIGH_ZSCORE
    )


def high_frequency_rule(max_daily_txns: int = DEFAULT_MAX_DAILY_TXNS) -> Rule:
    """Needs ``daily_txn_count`` (see :func:`with_daily_counts`)."""
    return Rule(
        "flag_high_frequency",
        F.col("daily_txn_count") > F.lit(max_daily_txns),
        WEIGHT_HIGH_FREQUENCY,
    )


def night_rule() -> Rule:
    return Rule("flag_night_txn", F.col("is_night") == 1, WEIGHT_NIGHT)


def risky_merchant_rule() -> Rule:
    return Rule(
        "flag_high_risk_merchant",
        F.col("merchant_risk_level") == F.lit(HIGH_RISK_LEVEL),
        WEIGHT_HIGH_RISK_MERCHANT,
    )


def default_rules(
    amount_threshold: float = DEFAULT_AMOUNT_THRESHOLD,
    zscore_threshold: float = DEFAULT_ZSCORE_THRESHOLD,
    max_daily_txns: int = DEFAULT_MAX_DAILY_TXNS,
) -> list[Rule]:
    return [
        high_amount_rule(amount_threshold),
        high_zscore_rule(zscore_threshold),
        high_frequency_rule(max_daily_txns),
        night_rule(),
        risky_merchant_rule(),
    ]


def score_expr(rules: Sequence[Rule]) -> Column:
    """Weighted sum of the rules' flags, to 4 decimals."""
    total = F.lit(0)
    for rule in rules:
        total = total + F.col(rule.name) * F.lit(int(round(rule.weight * 10_000)))
    return F.round(total.cast("double") / F.lit(10_000.0), 4)


def apply_rules(df: DataFrame, rules: Sequence[Rule], score_column: str = "fraud_score") -> DataFrame:
    """Add one flag column per rule and the weighted score, in one projection."""
    flagged = df.withColumns({rule.name: rule.flag() for rule in rules})
    return flagged.withColumn(score_column, score_expr(rules))


def with_daily_counts(
    df: DataFrame, keys: Sequence[str] = ("account_id", "transaction_date"), above: int = 0
) -> DataFrame:
    """Add ``daily_txn_count``: rows sharing the account and calendar date.

    Rows with a NULL key get a NULL count, and so do account-days of at most ``above``
    rows: a daily limit needs only the few account-days beyond it.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > F.lit(above))
    known = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
    counts = counts.withColumn("daily_txn_count", F.when(known, F.col("_rows")))
    counts = cut_lineage(counts, "daily_counts")
    return join_per_key(df, counts, keys, "_rows", spread_by="transaction_id")


def busy_account_days(clean: DataFrame, max_daily_txns: int = DEFAULT_MAX_DAILY_TXNS) -> DataFrame:
    """Account-days with more rows than the daily limit."""
    return (
        clean.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("account_id", "transaction_date")
        .agg(F.count(F.lit(1)).alias("daily_txn_count"))
        .where(F.col("daily_txn_count") > F.lit(max_daily_txns))
    )


def score_transactions(
    silver: DataFrame,
    amount_threshold: float = DEFAULT_AMOUNT_THRESHOLD,
    zscore_threshold: float = DEFAULT_ZSCORE_THRESHOLD,
    max_daily_txns: int = DEFAULT_MAX_DAILY_TXNS,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Apply the five default rules (plus any extra ones) and ``fraud_score``.

    The daily count runs over the rows given, so merchant-join copies count.
    """
    rules = default_rules(amount_threshold, zscore_threshold, max_daily_txns) + list(extra_rules)
    counted = with_daily_counts(silver, above=max_daily_txns)
    return apply_rules(counted, rules).drop("daily_txn_count")


# --------------------------------------------------------------------------
# Rules that need more context than one row
# --------------------------------------------------------------------------


def rule_foreign_country(clean: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag rows made outside the account's home country (trimmed, case-blind)."""
    homes = accounts.select("account_id", "home_country").where(F.col("account_id").isNotNull())
    joined = join_dimension(clean, homes, "account_id", spread_by="transaction_id")
    differs = F.upper(F.trim(F.col("country"))) != F.upper(F.trim(F.col("home_country")))
    return joined.select(
        "transaction_id",
        "account_id",
        "country",
        "home_country",
        F.when(differs, 1).otherwise(0).alias("flag_foreign_country"),
    )


def rule_travel_velocity(
    clean: DataFrame, gap_seconds: int = DEFAULT_TRAVEL_GAP_SECONDS
) -> DataFrame:
    """Flag purchases with another purchase of the account, in another
    country, less than ``gap_seconds`` before or after.

    Scales without pairing rows: purchases collapse to one row per account
    and second (with the smallest and largest country text), time is cut
    into ``gap_seconds`` buckets, and each bucket's partition also holds its
    two neighbours.  Within a partition, runs of seconds with one and the
    same country are found with running windows; a second is flagged when
    it has two countries itself or when the nearest second outside its run
    lies less than ``gap_seconds`` away.
    """
    from pyspark.sql import Window

    from txnrisk.functions.calendar import epoch_seconds

    part = F.col("transaction_type") == "purchase"
    part = part & F.col("transaction_timestamp").isNotNull() & F.col("country").isNotNull()
    taking = clean.where(part).select(
        "account_id", epoch_seconds("transaction_timestamp").alias("t"), "country"
    )
    seconds = taking.groupBy("account_id", "t").agg(
        F.min("country").alias("lo"), F.max("country").alias("hi")
    )
    bucket = F.floor(F.col("t") / F.lit(gap_seconds))
    spread = seconds.select(
        "*",
        bucket.alias("home"),
        F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket"),
    )
    single = F.when(F.col("lo") == F.col("hi"), F.col("lo"))
    forward = Window.partitionBy("account_id", "bucket").orderBy("t")
    backward = Window.partitionBy("account_id", "bucket").orderBy(F.col("t").desc())
    marked = spread.withColumn("single", single).select(
        "*",
        F.lag("t").over(forward).alias("prev_t"),
        F.lag("single").over(forward).alias("prev_single"),
        F.lag("t").over(backward).alias("next_t"),
        F.lag("single").over(backward).alias("next_single"),
    )
    same_as_prev = F.col("single").isNotNull() & (F.col("single") == F.col("prev_single"))
    same_as_next = F.col("single").isNotNull() & (F.col("single") == F.col("next_single"))
    running_prev = forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_next = backward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounded = marked.select(
        "account_id",
        "t",
        "home",
        "bucket",
        "single",
        F.max(F.when(~F.coalesce(same_as_prev, F.lit(False)), F.col("prev_t")))
        .over(running_prev)
        .alias("before_t"),
        F.min(F.when(~F.coalesce(same_as_next, F.lit(False)), F.col("next_t")))
        .over(running_next)
        .alias("after_t"),
    )
    near = (
        F.col("single").isNull()
        | ((F.col("t") - F.col("before_t")) < F.lit(gap_seconds))
        | ((F.col("after_t") - F.col("t")) < F.lit(gap_seconds))
    )
    flags = bounded.where(F.col("bucket") == F.col("home")).select(
        "account_id", "t", F.when(near, 1).otherwise(0).alias("_flag")
    )
    columns = ["transaction_id", "account_id", "transaction_timestamp", "country"]
    # Only purchases can be flagged; the other rows need no join.
    counts = taking.groupBy("account_id", "t").agg(F.count("*").alias("_rows"))
    flags = cut_lineage(flags.join(counts, ["account_id", "t"]), "travel_flags")
    rows = clean.where(part).withColumn("t", epoch_seconds("transaction_timestamp"))
    rows = rows.select(*columns, "t")
    joined = join_per_key(rows, flags, ["account_id", "t"], "_rows", spread_by="transaction_id")
    others = clean.where(~F.coalesce(part, F.lit(False))).select(
        *columns, F.lit(0).alias("flag_travel_velocity")
    )
    return joined.select(
        *columns, F.coalesce("_flag", F.lit(0)).alias("flag_travel_velocity")
    ).unionByName(others)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over views txn_raw, merchants, accounts) stating what
# the rule jobs return; tests compare the Spark jobs with it.
# --------------------------------------------------------------------------

RULE_HIGH_AMOUNT_SQL = f"""
SELECT transaction_id, amount, CASE WHEN amount > 5000 THEN 1 ELSE 0 END AS flag_high_amount
FROM ({CLEAN_TRANSACTIONS_SQL})
"""

RULE_HIGH_ZSCORE_SQL = f"""
SELECT transaction_id, amount_zscore,
       CASE WHEN abs(amount_zscore) > 3.0 THEN 1 ELSE 0 END AS flag_high_zscore
FROM ({AMOUNT_ZSCORE_SQL})
"""

RULE_HIGH_FREQUENCY_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
days AS (SELECT account_id, transaction_date, count(*) AS daily_txn_count
         FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT c.transaction_id, c.account_id, c.transaction_date, d.daily_txn_count,
       CASE WHEN d.daily_txn_count > 20 THEN 1 ELSE 0 END AS flag_high_frequency
FROM clean c LEFT JOIN days d
  ON c.account_id = d.account_id AND c.transaction_date = d.transaction_date
"""

RULE_NIGHT_SQL = f"""
SELECT transaction_id, hour, CASE WHEN is_night = 1 THEN 1 ELSE 0 END AS flag_night_txn
FROM ({CLEAN_TRANSACTIONS_SQL})
"""

RULE_RISKY_MERCHANT_SQL = f"""
SELECT transaction_id, merchant_id, merchant_risk_level,
       CASE WHEN merchant_risk_level = 'high' THEN 1 ELSE 0 END AS flag_high_risk_merchant
FROM ({MERCHANT_ENRICH_SQL})
"""

BUSY_ACCOUNT_DAYS_SQL = f"""
SELECT account_id, transaction_date, count(*) AS daily_txn_count
FROM ({CLEAN_TRANSACTIONS_SQL})
WHERE transaction_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 20
"""

SCORED_SQL = f"""
WITH silver AS ({SILVER_SQL}),
days AS (SELECT account_id, transaction_date, count(*) AS daily_txn_count
         FROM silver WHERE transaction_date IS NOT NULL GROUP BY 1, 2),
flagged AS (
  SELECT s.*,
    CASE WHEN s.amount > 5000 THEN 1 ELSE 0 END AS flag_high_amount,
    CASE WHEN abs(s.amount_zscore) > 3.0 THEN 1 ELSE 0 END AS flag_high_zscore,
    CASE WHEN d.daily_txn_count > 20 THEN 1 ELSE 0 END AS flag_high_frequency,
    CASE WHEN s.is_night = 1 THEN 1 ELSE 0 END AS flag_night_txn,
    CASE WHEN s.merchant_risk_level = 'high' THEN 1 ELSE 0 END AS flag_high_risk_merchant
  FROM silver s LEFT JOIN days d
    ON s.account_id = d.account_id AND s.transaction_date = d.transaction_date)
SELECT *, (2500 * flag_high_amount + 3000 * flag_high_zscore + 1500 * flag_high_frequency
           + 1000 * flag_night_txn + 2000 * flag_high_risk_merchant) AS score_bp,
       (2500 * flag_high_amount + 3000 * flag_high_zscore + 1500 * flag_high_frequency
           + 1000 * flag_night_txn + 2000 * flag_high_risk_merchant) / 10000.0 AS fraud_score
FROM flagged
"""

SCORE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id, merchant_id, transaction_date, amount, amount_zscore,
       is_night, merchant_risk_level, is_fraud, flag_high_amount, flag_high_zscore,
       flag_high_frequency, flag_night_txn, flag_high_risk_merchant, fraud_score
FROM ({SCORED_SQL})
"""

RULE_FOREIGN_COUNTRY_SQL = f"""
SELECT c.transaction_id, c.account_id, c.country, a.home_country,
  CASE WHEN upper(trim(c.country)) <> upper(trim(a.home_country)) THEN 1 ELSE 0 END
    AS flag_foreign_country
FROM ({CLEAN_TRANSACTIONS_SQL}) c LEFT JOIN accounts a ON c.account_id = a.account_id
"""

RULE_TRAVEL_VELOCITY_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
taking AS (SELECT transaction_id, account_id, epoch(transaction_timestamp) AS es, country
           FROM clean WHERE transaction_type = 'purchase'
             AND transaction_timestamp IS NOT NULL AND country IS NOT NULL),
hits AS (SELECT DISTINCT a.transaction_id FROM taking a JOIN taking b
           ON a.account_id = b.account_id AND a.country <> b.country
          AND abs(a.es - b.es) < 3600)
SELECT c.transaction_id, c.account_id, c.transaction_timestamp, c.country,
  CASE WHEN c.transaction_type = 'purchase' AND c.transaction_timestamp IS NOT NULL
        AND c.country IS NOT NULL
        AND c.transaction_id IN (SELECT transaction_id FROM hits) THEN 1 ELSE 0 END
    AS flag_travel_velocity
FROM clean c
"""

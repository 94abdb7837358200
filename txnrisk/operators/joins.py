"""Joins that stay balanced when a few keys hold many of the rows.

A key with more rows than one task should read is dealt over several tasks: its
rows by a hash of another column, its partners as one copy per part.  Whether a
side is broadcast is Spark's decision, from the size it measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.storage import cut_lineage

# Rows of one key that a single task may read.  At most
# (all rows / ROWS_PER_TASK) keys lie above it, so their list stays small.
ROWS_PER_TASK = 200_000
# Repeated keys that every executor may hold as a list.
MAX_REPEATED_KEYS = 4_000_000


def by_repetition(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` no other row has, and all others; null counts as one value.

    Only 8-byte hashes of the keys are shuffled.  Through them a few single rows may
    stand among the others, but never a repeated one among the single.  Where more than
    ``MAX_REPEATED_KEYS`` keys repeat, all rows are among the others.
    """
    keyed = rows.withColumn("_hash", F.xxhash64(key))
    counts = keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = cut_lineage(counts.where("_n > 1").select("_hash"), "repeated_keys")
    if repeated.count() > MAX_REPEATED_KEYS:
        return rows.where(F.lit(False)), rows
    repeated = F.broadcast(repeated)
    once, others = keyed.join(repeated, "_hash", "left_anti"), keyed.join(repeated, "_hash", "left_semi")
    return once.drop("_hash"), others.drop("_hash")


def _parts(count: Column, rows_per_task: int) -> Column:
    return F.ceil(count / F.lit(rows_per_task)).cast("int")


def _join_dealt(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], hot: DataFrame, spread_by: str
) -> DataFrame:
    """Left-join ``table`` to ``rows``; ``hot`` has the keys in several ``_parts``.

    In ``table`` and ``hot`` the keys are named ``_key0``, ``_key1`` and so on.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(keys, names)]
    part = F.pmod(F.xxhash64(F.col(spread_by)), F.coalesce("_parts", F.lit(1)))
    dealt = rows.join(F.broadcast(hot), same, "left").withColumn("_part", part.cast("int"))
    dealt = dealt.drop(*names, "_parts")
    copies = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    joined = dealt.join(copies.drop("_parts"), [*same, F.col("_part") == F.col("_copy")], "left")
    return joined.drop(*names, "_part", "_copy")


def join_per_key(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    count_col: str,
    spread_by: str,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Left-join a table with one row per key, which says in ``count_col`` how many rows it has.

    Null keys match each other.  ``count_col`` is not returned.
    """
    keyed = table.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        *[c for c in table.columns if c not in {*keys, count_col}],
        _parts(F.col(count_col), rows_per_task or ROWS_PER_TASK).alias("_parts"),
    )
    names = [f"_key{i}" for i in range(len(keys))]
    return _join_dealt(rows, keyed, keys, keyed.where("_parts > 1").select(*names, "_parts"), spread_by)


def join_dimension(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    rows_per_task: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left-join a dimension on ``key``; a key with several entries multiplies its rows.

    Keys are counted first, as any may be hot, the null one included.  A null
    key has no partner.  If ``rows`` is costly to compute, ``counted`` names a stored
    table that holds each key as often; it is then counted instead.  The dimension
    is stored with its parts, so that Spark knows its size before it moves any row.
    """
    hot = (rows if counted is None else counted).groupBy(F.col(key).alias("_key0")).agg(F.count("*").alias("_n"))
    hot = hot.select("_key0", _parts(F.col("_n"), rows_per_task or ROWS_PER_TASK).alias("_parts"))
    hot = cut_lineage(hot.where("_parts > 1"), "frequent_keys")
    known = table.where(F.col(key).isNotNull()).withColumnRenamed(key, "_key0")
    keyed = cut_lineage(known.join(F.broadcast(hot), "_key0", "left").fillna(1, ["_parts"]), "dimension")
    return _join_dealt(rows, keyed, [key], hot, spread_by)

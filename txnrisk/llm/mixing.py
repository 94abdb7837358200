"""Mix a corpus to target shares of tokens by source, language and topic.

Iterative proportional fitting (raking) scales the token weight of every
(source, language, topic) cell until the totals of each source, language and
topic match their targets.  A cell's weight over its tokens is its sampling
rate.  No text is drawn twice: a value with fewer tokens than its target is kept
whole and the others share the rest, and so are cells while raking.  A document
is drawn by a hash of its id and text, so a repeated run draws the same ones.

Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.joins import join_per_key
from txnrisk.sources.storage import cut_lineage

# Share targets are the natural shares raised to this power and scaled to one:
# 1 keeps the mix, 0 makes all values of a dimension equal.
POWERS = {"source": 0.7, "language": 0.7, "topic": 1.0}
DIMENSIONS = tuple(POWERS)
# Share of all tokens to draw.
KEPT_SHARE = 0.8
ROUNDS = 10


def token_count(text: Column) -> Column:
    """Blank-separated tokens, estimated by the blanks; 0 for a null or empty text."""
    blanks = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(F.length(text) > 0, blanks + 1).otherwise(0).cast("long")


def text_form(text: Column) -> Column:
    """The topic of a corpus that names none: what kind of writing a text is."""
    per_line = F.length(text) / F.size(F.split(text, "\n"))
    return (
        F.when(F.coalesce(F.length(text), F.lit(0)) < 200, "note")
        .when(text.contains(" | "), "table")
        .when(per_line < 80, "list")
        .otherwise("article")
    )


def token_targets(
    cells: DataFrame,
    powers: Mapping[str, float] = POWERS,
    kept_share: float = KEPT_SHARE,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Tokens to draw (``target``) of each ``value`` of each ``dimension``.

    Natural shares are flattened by the powers or replaced by ``targets``.  A
    value that has too few tokens is drawn whole, and the others share the rest
    in proportion, so the targets of every dimension have the same sum.
    """
    named = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in powers]
    values = cells.select(F.inline(F.array(*named)), "tokens")
    values = values.groupBy("dimension", "value").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    whole = cells.agg(F.sum("tokens")).first()[0] or 0
    power = F.create_map(*[F.lit(x) for item in powers.items() for x in item])[F.col("dimension")]
    share = F.pow(F.col("tokens") / F.lit(float(max(whole, 1))), power)
    if targets is not None:
        own = targets.select("dimension", "value", F.col("share").alias("own"))
        values, share = values.join(own, ["dimension", "value"], "left"), F.coalesce("own", share)
    values = cut_lineage(values.select("dimension", "value", "tokens", "n", share.alias("share")), "token_shares")
    supply = values.where("share > 0").groupBy("dimension").agg(F.sum("tokens")).collect()
    wanted = min([kept_share * whole, *(tokens for _, tokens in supply)])
    level = dict.fromkeys(powers, 0.0)  # tokens to draw per unit of share
    while True:
        per_share = F.create_map(*[F.lit(x) for item in level.items() for x in item])[F.col("dimension")]
        scarce = F.col("tokens") <= per_share * F.col("share")
        sums = values.groupBy("dimension").agg(
            F.sum(F.when(scarce, F.col("tokens")).otherwise(0)), F.sum(F.when(~scarce, F.col("share")).otherwise(0.0))
        )
        raised = {d: (wanted - drawn) / rest if rest > 0 else level[d] for d, drawn, rest in sums.collect()}
        if all(new <= level[d] * (1 + 1e-9) for d, new in raised.items()):
            target = F.least(F.col("tokens"), per_share * F.col("share"))
            return values.select("dimension", "value", "n", target.alias("target"))
        level |= raised


def rake(cells: DataFrame, dimensions: Sequence[str], rounds: int = ROUNDS) -> DataFrame:
    """Add ``weight``: ``tokens`` scaled down so that each dimension's totals match its targets.

    ``cells`` has one row per combination of ``dimensions``, with ``tokens``
    and, for each dimension, the total wanted for its value in
    ``<dimension>_target``.  A value whose target is null gets none of the mix.
    No weight exceeds its tokens: what a full cell lacks, the others of its value
    make up.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    total, full, target = F.col("_total"), F.col("_full"), F.col("_target")
    factor = (
        F.when(target < total, target / total)
        .when(total > full, (target - full) / (total - full))
        .when(target.isNotNull(), 1.0)
        .otherwise(0.0)
    )
    for _ in range(rounds):
        for dimension in dimensions:
            sums = fitted.groupBy(dimension).agg(
                F.sum("weight").alias("_total"),
                F.sum(F.when(F.col("weight") >= F.col("tokens"), F.col("weight")).otherwise(0.0)).alias("_full"),
                F.max(f"{dimension}_target").alias("_target"),
                F.count("*").alias("_n"),
            )
            factors = sums.select(dimension, factor.alias("_factor"), "_n")
            spread_by = next((d for d in dimensions if d != dimension), dimension)
            scaled = join_per_key(fitted, factors, [dimension], "_n", spread_by)
            weight = F.least(F.col("weight") * F.col("_factor"), F.col("tokens").cast("double"))
            fitted = cut_lineage(scaled.withColumn("weight", weight).drop("_factor"), "raked_cells")
    return fitted


def cell_rates(
    cells: DataFrame,
    powers: Mapping[str, float] = POWERS,
    kept_share: float = KEPT_SHARE,
    targets: DataFrame | None = None,
) -> DataFrame:
    """``cells`` with the ``rate`` at which each is drawn and its values' targets in tokens."""
    wanted = token_targets(cells, powers, kept_share, targets)
    for dimension in powers:
        own = wanted.where(F.col("dimension") == dimension).select(
            F.col("value").alias(dimension), F.col("n").alias("_n"), F.col("target").alias(f"{dimension}_target")
        )
        spread_by = next((d for d in powers if d != dimension), dimension)
        cells = join_per_key(cells, own, [dimension], "_n", spread_by)
    fitted = rake(cut_lineage(cells, "cell_targets"), list(powers))
    rate = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    return fitted.withColumn("rate", rate).drop("weight")


def reached_shares(rates: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Per dimension and value: its share of the targets and of the tokens that the rates draw."""
    named = [
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), F.col(f"{d}_target").alias("target"))
        for d in dimensions
    ]
    drawn = rates.select(F.inline(F.array(*named)), (F.col("tokens") * F.col("rate")).alias("drawn"))
    values = drawn.groupBy("dimension", "value").agg(F.max("target").alias("target"), F.sum("drawn").alias("drawn"))
    sums = values.groupBy("dimension").agg(F.sum("target").alias("_target"), F.sum("drawn").alias("_drawn"))
    return values.join(F.broadcast(sums), "dimension").select(
        "dimension",
        "value",
        (F.col("target") / F.col("_target")).alias("target_share"),
        (F.col("drawn") / F.col("_drawn")).alias("reached_share"),
    )


def mix_sources(
    docs: DataFrame,
    source: Column,
    language: Column,
    topic: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    powers: Mapping[str, float] = POWERS,
    kept_share: float = KEPT_SHARE,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``rate`` and ``selected``.

    Also gives ``source``, ``language``, ``topic`` and ``tokens``.  ``rate`` is
    the share of its cell's documents that the mix keeps, and ``selected`` says
    whether this one is drawn.  Null values of a dimension count as a value.
    Documents without tokens belong to no mix and are never selected.
    ``targets`` may give each ``dimension`` and ``value`` its own ``share``;
    values that it leaves out keep the tempered share.
    """
    blank = lambda c: F.coalesce(c, F.lit(""))
    rows = docs.select(
        F.struct("*").alias("doc"),
        blank(source).alias("source"),
        blank(language).alias("language"),
        blank(topic).alias("topic"),
        token_count(F.col(text_col)).alias("tokens"),
        draw(F.col(id_col), F.col(text_col)).alias("drawn"),
    )
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    rates = cell_rates(cut_lineage(cells, "token_cells"), powers, kept_share, targets)
    rates = rates.select(*DIMENSIONS, "n", "rate")
    return join_per_key(rows, rates, DIMENSIONS, "n", spread_by="drawn").select(
        "doc",
        *DIMENSIONS,
        "tokens",
        "rate",
        ((F.col("tokens") > 0) & (F.col("drawn") < F.col("rate"))).alias("selected"),
    )


def draw(doc_id: Column, text: Column) -> Column:
    """A number from 0 up to 1 that depends on the document alone."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document: its cell, tokens, sampling rate and whether it is drawn."""
    mixed = mix_sources(docs, F.col("source"), F.col("lang"), text_form(F.col("text")))
    return mixed.select(
        F.col("doc.doc_id").alias("doc_id"), *DIMENSIONS, "tokens", "rate", "selected"
    )


def sampled_mixture(docs: DataFrame) -> DataFrame:
    """The documents drawn for the mix, unchanged."""
    mixed = mix_sources(docs, F.col("source"), F.col("lang"), text_form(F.col("text")))
    return mixed.where("selected").select("doc.*")

"""Document quality from the text and from where it was published.

A logistic regression on simple text measures gives each document its own
evidence.  Sites and their sections then add theirs by hierarchical empirical
Bayes: a section's rate of good documents starts from its site's rate, a site's
from the whole corpus, and each moves away only as far as its number of
documents supports.  How much sites differ at all is estimated from the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.joins import join_per_key
from txnrisk.sources.storage import cut_lineage

KEEP_PROBABILITY = 0.5
# Documents' worth of trust in a parent's rate when sites seem not to differ.
MOST_PRIOR_ROWS = 1_000.0


def _bytes_in(members: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(members.encode(), np.uint8))


CLASSES = [
    _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _bytes_in("0123456789"),
    _bytes_in(".,;:'\"()-"),
    _bytes_in("!?"),
    _bytes_in("#$%&*+/<=>@\\^_`{|}~[]"),
    _bytes_in(" \t\r"),
    _bytes_in("\n"),
]


def text_measures(text: str | None) -> list[float]:
    """Shares of character classes, word length, repetition and size of a text."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, int(counts.sum()))
    words = text.split()
    n = max(1, len(words))
    return [
        *[float(np.sqrt(counts[c].sum() / size)) for c in CLASSES],
        len(set(words)) / n**0.9,
        float(np.log1p(size / n)),
        float(np.log1p(len(words))),
    ]


def measures_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series([text_measures(t) for t in texts], dtype=object)

    return measures(text)


def _logit(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def prior_rows(groups: DataFrame, mean: Column) -> float:
    """How many documents a parent's rate is worth, from how far its groups' rates spread.

    ``groups`` has ``n`` and ``good`` (sum of document probabilities), and
    ``mean`` is the rate of the parent of each.
    """
    rate, n = F.col("good") / F.col("n"), F.col("n")
    spread, noise, within, count = (
        groups.where("n > 1")
        .agg(
            F.sum(n * (rate - mean) ** 2) / F.sum("n"),
            F.sum(n * rate * (1 - rate) / n) / F.sum("n"),
            F.sum(n * mean * (1 - mean)) / F.sum("n"),
            F.count("*"),
        )
        .first()
    )
    between = (spread or 0.0) - (noise or 0.0)
    if count < 2 or between <= 0:
        return MOST_PRIOR_ROWS
    return float(min(MOST_PRIOR_ROWS, max(1.0, within / between - 1)))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    site: Column,
    section: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Per document: ``text_probability``, ``section_rate``, ``probability`` and ``keep``.

    ``labels`` names good (1) and poor (0) documents by id; rows without a
    label value are left out.  If it holds one class or none, the texts give no
    evidence and all documents get the share of good labels, or one half.
    Null texts count as empty; null sites and sections are groups of their own.
    Repeated rows stay repeated.
    """
    measured = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(site, F.lit("")).alias("site"),
            F.coalesce(section, F.lit("")).alias("section"),
            measures_column(F.col(text_col)).alias("measures"),
        ),
        "text_measures",
    )
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    train = measured.join(known, "id").select("label", array_to_vector("measures").alias("features"))
    good, total = train.agg(F.sum("label"), F.count("*")).first()
    if good and good < total:
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(train)
        scored = model.transform(measured.withColumn("features", array_to_vector("measures")))
        own = F.get(vector_to_array("probability"), F.lit(1))
    else:
        scored, own = measured, F.lit(good / total if total else 0.5)
    scored = cut_lineage(
        scored.select("id", "site", "section", own.alias("text_probability")), "text_quality"
    )
    sections = cut_lineage(
        scored.groupBy("site", "section").agg(
            F.count("*").alias("n"), F.sum("text_probability").alias("good")
        ),
        "section_quality",
    )
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, total_good = sites.agg(F.sum("n"), F.sum("good")).first()
    mean = total_good / n if n else 0.5
    site_trust = prior_rows(sites, F.lit(mean))
    site_rates = sites.select(
        "site", ((F.col("good") + site_trust * mean) / (F.col("n") + site_trust)).alias("site_rate")
    )
    sections = sections.join(site_rates, "site")
    section_trust = prior_rows(sections, F.col("site_rate"))
    rate = (F.col("good") + section_trust * F.col("site_rate")) / (F.col("n") + section_trust)
    rates = sections.select(
        "site", "section", "n", "site_rate", rate.alias("section_rate")
    )
    joined = join_per_key(scored, rates, ["site", "section"], "n", spread_by="id")
    odds = (
        _logit(F.col("text_probability")) + _logit(F.col("section_rate")) - _logit(F.lit(mean))
    )
    return joined.select(
        F.col("id").alias(id_col),
        "site",
        "section",
        "text_probability",
        "site_rate",
        "section_rate",
        (1 / (1 + F.exp(-odds))).alias("probability"),
    ).withColumn("keep", F.col("probability") >= KEEP_PROBABILITY)

"""Language of texts from several kinds of evidence, combined by Bayes' rule.

* The text: likelihood of its letter trigrams under each language, learnt from
  the corpus's own declared languages.
* The declared language: how often texts of each language carry that label.
* The address: language shares of its suffix (``.de``) and, below it, of the
  host.  A host's share starts from its suffix's, which starts from the whole
  corpus, so a host with few pages says little.

Shares and label counts are grouped aggregations over text-only posteriors.
A uniform background model stands for every other language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.joins import join_per_key
from txnrisk.sources.storage import cut_lineage

LANGUAGES = ("en", "de", "fr", "es")
OTHER = "other"
BUCKETS = 4096
BACKGROUND, UNSEEN = 0.1, 1e-12
# Neighbouring trigrams repeat each other's evidence: a text counts as one
# independent trigram in four, and as no more than this many.
TRIGRAM_SHARE, MOST_TRIGRAMS = 0.25, 60
# Pages' worth of trust in a parent's language shares, and in label counts.
PRIOR_ROWS = 20.0
# A text is refused only if it is this unlikely to be in any known language.
MIN_KNOWN_PROBABILITY = 0.1


def trigram_buckets(text: str | None) -> np.ndarray:
    """Hashed trigrams of letters and blanks (as bytes) of the lower-cased text.

    Numbers, addresses and symbols say nothing about the language.  A text
    without letters has none.
    """
    text = text or ""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 3 or not any(map(str.isalpha, text)):
        return np.zeros(0, np.int64)
    letter = (data >= 97) & (data <= 122) | (data == 32) | (data >= 128)
    mixed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    spoken = letter[:-2] & letter[1:-1] & letter[2:]
    return (mixed[spoken] >> np.uint32(20)).astype(np.int64)


def trigram_model(texts: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """Log probability of each bucket (row) under each language and the background (last).

    ``texts`` has ``declared`` and ``text``; every text declared as one of
    ``languages`` counts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for declared, text in zip(batch["declared"], batch["text"]):
                buckets = trigram_buckets(text)
                totals[languages.index(declared)] += np.bincount(buckets, minlength=BUCKETS)
        language, bucket = np.nonzero(totals)
        yield pd.DataFrame({"language": language, "bucket": bucket, "n": totals[totals > 0]})

    declared = texts.where(F.col("declared").isin(*languages)).select("declared", "text")
    counted = declared.mapInPandas(count, "language long, bucket long, n long")
    sums = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros((BUCKETS, len(languages) + 1))
    for language, bucket, n in sums.collect():  # at most one row per language and bucket
        counts[bucket, language] += n
    # A share of the background keeps single odd trigrams from deciding.  A
    # language that no text is declared as is never found.
    shares = counts / np.maximum(counts.sum(axis=0), 1)
    mixed = (1 - BACKGROUND) * shares + BACKGROUND / BUCKETS
    mixed[:, counts.sum(axis=0) == 0] = UNSEEN
    mixed[:, -1] = 1 / BUCKETS
    return np.log(mixed)


def _text_evidence(model: np.ndarray, text: Column) -> Column:
    """Log likelihood of the text per language; null for a text without letters."""

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> list[float] | None:
            buckets = trigram_buckets(text)
            if not len(buckets):
                return None
            weight = min(len(buckets) * TRIGRAM_SHARE, MOST_TRIGRAMS)
            return (model[buckets].mean(axis=0) * weight).tolist()

        return pd.Series([one(t) for t in texts], dtype=object)

    return evidence(text)


def _probabilities(logs: Column) -> Column:
    """Log weights scaled to probabilities."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    return F.transform(weights, lambda w: w / total)


def identify_languages(
    rows: DataFrame,
    languages: Sequence[str] = LANGUAGES,
    min_known_probability: float = MIN_KNOWN_PROBABILITY,
) -> DataFrame:
    """Language of each row of ``key``, ``text``, ``declared``, ``suffix`` and ``host``.

    Returns all columns but ``text``, with ``language``, its ``probability``,
    ``text_language`` (by the text alone) and ``accepted``: ``languages``
    together hold at least ``min_known_probability``.  A null text or one
    without letters has no language and is not accepted.  Null labels,
    suffixes and hosts count as values of their own.
    """
    names = [*languages, OTHER]
    label = F.when(F.col("declared").isin(*languages), F.col("declared")).otherwise(OTHER)
    model = trigram_model(rows, languages)
    scored = rows.select(
        "key",
        "declared",
        F.coalesce("suffix", F.lit("")).alias("suffix"),
        F.coalesce("host", F.lit("")).alias("host"),
        label.alias("label"),
        _text_evidence(model, F.col("text")).alias("logs"),
    )
    scored = cut_lineage(
        scored.withColumn("shares", _probabilities(F.col("logs"))), "text_evidence"
    )
    parts = [f"p{i}" for i in range(len(names))]
    alone = [F.coalesce(F.get("shares", F.lit(i)), F.lit(0.0)).alias(p) for i, p in enumerate(parts)]
    by_host = cut_lineage(
        scored.select("suffix", "host", "label", *alone)
        .groupBy("suffix", "host", "label")
        .agg(*[F.sum(p).alias(p) for p in parts], F.count("*").alias("n")),
        "host_languages",
    )
    sums = [F.sum(p).alias(p) for p in parts]

    # A few labels by a few languages.
    labels = {r["label"]: r for r in by_host.groupBy("label").agg(*sums).collect()}
    totals = [sum(r[p] for r in labels.values()) for p in parts]
    rows_seen = sum(totals) or 1.0
    shares = {a: sum(r[p] for p in parts) / rows_seen for a, r in labels.items()}
    label_logs = F.array(*[F.lit(0.0) for _ in parts])
    for a, r in labels.items():
        said = [
            (r[p] + PRIOR_ROWS * shares[a] + 1e-3) / (total + PRIOR_ROWS)
            for p, total in zip(parts, totals)
        ]
        known = F.array(*[F.lit(float(np.log(x))) for x in said])
        label_logs = F.when(F.col("label") == a, known).otherwise(label_logs)

    def smoothed(prefix: str, parent: Sequence[Column]) -> list[Column]:
        whole = sum((F.col(prefix + p) for p in parts[1:]), F.col(prefix + parts[0]))
        return [
            (F.col(prefix + p) + PRIOR_ROWS * q) / (whole + PRIOR_ROWS)
            for p, q in zip(parts, parent)
        ]

    corpus = [F.lit((t + 1.0) / (rows_seen + len(names))) for t in totals]
    suffixes = by_host.groupBy("suffix").agg(*[F.sum(p).alias(f"s_{p}") for p in parts])
    hosts = by_host.groupBy("suffix", "host").agg(*sums, F.sum("n").alias("n"))
    priors = hosts.join(suffixes, "suffix").select(
        "suffix", "host", "n", F.array(*smoothed("", smoothed("s_", corpus))).alias("prior")
    )
    joined = join_per_key(scored, priors, ["suffix", "host"], "n", spread_by="key")

    add = lambda x, y: x + y
    logs = F.zip_with("logs", F.transform("prior", lambda q: F.log(q)), add)
    fused = joined.withColumn("fused", _probabilities(F.zip_with(logs, label_logs, add)))

    def best(shares: str) -> Column:
        place = F.array_position(shares, F.array_max(shares)).cast("int") - 1
        return F.get(F.array(*map(F.lit, names)), place)

    found = fused.select(
        "*",
        best("fused").alias("language"),
        F.array_max("fused").alias("probability"),
        best("shares").alias("text_language"),
    )
    known = F.get("fused", F.lit(len(languages))) <= 1 - min_known_probability
    return found.select(
        "key",
        "declared",
        "suffix",
        "host",
        "language",
        "probability",
        "text_language",
        F.coalesce(known, F.lit(False)).alias("accepted"),
    )


# Scripts, styles, comments and tags.  What is never closed runs to the end of the page, so
# that no part of it is searched twice.
MARKUP = r"(?is)<(script|style)\b(?:.*?</\1\s*>|.*+)|<!--(?:.*?-->|.*+)|<[^<>]*+>"


def page_languages(pages: DataFrame) -> DataFrame:
    """Language of each web page from its text, ``lang`` attribute and address.

    A null page has no text and is judged by its address alone.  Repeated rows
    stay repeated; other columns are ignored.
    """
    html = F.col("html")
    text = F.regexp_replace(html, MARKUP, " ")
    host = F.lower(F.regexp_extract("url", r"^[^:]*://([^/?#:]*)", 1))
    rows = pages.select(
        F.struct("page_id", "url").alias("key"),
        text.alias("text"),
        F.lower(F.regexp_extract(html, r"(?i)<html\b[^<>]*?\blang=[\"']?([a-z]{2})", 1)).alias(
            "declared"
        ),
        F.substring_index(host, ".", -1).alias("suffix"),
        host.alias("host"),
    )
    found = identify_languages(rows)
    return found.select("key.*", *[c for c in found.columns if c != "key"])


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is accepted, unchanged.

    ``lang`` is the declared language and ``source`` the host.
    """
    # Rows that agree in all of these get the same decision.
    key = F.xxhash64("doc_id", "text", "lang", "source")
    rows = docs.select(
        key.alias("key"),
        "text",
        F.lower("lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"),
        F.col("source").alias("host"),
    )
    refused = identify_languages(rows).where(~F.col("accepted")).select("key").distinct()
    refused = cut_lineage(refused, "refused_languages")
    keyed = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    return keyed.join(refused, "key", "left_anti").select("doc.*")

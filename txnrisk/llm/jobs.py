"""Runnable corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (
    decontamination,
    html_content,
    importance,
    infilling,
    language,
    lines,
    mixing,
    personal_data,
    piecewise_hash,
    quality,
    quality_rules,
    simhash,
    url_filter,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate of every document for a mix by source, language and topic."""
    return mixing.mixture_report(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def widespread_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat across sites."""
    return lines.line_dedup_report(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise fingerprint of every document, of an edited copy, and their likeness."""
    return piecewise_hash.edit_likeness(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items whose passages each document holds."""
    return decontamination.contamination_report(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its text, markup and address."""
    return language.page_languages(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its site and the site's language section."""
    return quality.classify_quality(
        _table(spark, data_dir, "documents"),
        _table(spark, data_dir, "labels"),
        F.col("source"),
        F.col("lang"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_content.extract_main_text(_table(spark, data_dir, "pages"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by host rules or by the trained model."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), url_filter.seed_table(spark))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_report(_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether fixed rules and its language's usual make-up keep it."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for a corpus like the benchmark, and the rank of those drawn."""
    return importance.importance_sample(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle example of every document, as form, part lengths and digests."""
    return infilling.infilling_report(_table(spark, data_dir, "documents"))

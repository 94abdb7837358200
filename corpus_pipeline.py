"""Clean, deduplicate and mix a document corpus for language-model training.

``STAGES`` run in order.  Each takes the documents its predecessor kept and
returns documents with the same columns; every result is stored as Parquet in
the shared folder before the next stage reads it, so a stage that is lost starts
again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm import decontamination, language, lines, mixing, simhash
from txnrisk.sources.storage import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a known language."""
    return language.in_known_languages(docs)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat across many sources."""
    return lines.without_widespread_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.first_of_groups(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark, decontamination.SHINGLE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mixing.sampled_mixture(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_boilerplate_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

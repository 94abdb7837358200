"""Parquet and CSV readers and writers for transaction tables.

CSV conventions (both directions): a header line per file; NULL is an empty
unquoted field and the empty string is two quotes; fields holding a comma,
quote or line break are quoted with inner quotes doubled; white space is
kept exactly; ``received_at`` is written as 'YYYY-MM-DD HH:MM:SS.ffffff'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators.cleaning import normalize_types
from txnrisk.sources.schemas import RAW_SCHEMA, RAW_TEXT_COLUMNS

NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Reading: a field never equal to this text, so only truly empty
# (unquoted) fields become NULL while "" stays the empty string.
_NO_NULL_TEXT = "\u0000"
# A quoted field may hold line breaks, so one task reads a CSV file whole.
ROWS_PER_CSV_FILE = 500_000


def parquet_sink(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Replace the folder's contents with ``df`` as Parquet."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def csv_sink(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_CSV_FILE) -> None:
    """Replace the folder's contents with ``df`` as CSV text with a header.

    No file has more than ``rows_per_file`` rows, whatever the size of the table.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written with the conventions above, columns typed by ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TEXT)
        .option("emptyValue", "")
        .option("timestampNTZFormat", NTZ_FORMAT)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw transactions from CSV: text columns as written, ``received_at`` typed."""
    return read_csv_text(spark, path, RAW_SCHEMA)


CSV_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS])


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Transaction CSV (the twelve business columns) with declared types.

    Numbers and times parse as in :func:`normalize_types`; text that does not
    parse becomes NULL and the row is kept.
    """
    text = read_csv_text(spark, path, CSV_TEXT_SCHEMA)
    typed = normalize_types(text.withColumn("received_at", F.lit(None).cast("timestamp_ntz")))
    return typed.select(*RAW_TEXT_COLUMNS)

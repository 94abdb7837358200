"""An append-only record of committed batches, for restartable loads.

A batch first writes its rows into a brand-new attempt folder, then records
``<key> -> attempt folder`` as one small marker file.  Readers take only
recorded folders, so an attempt cut short by a stop is invisible and the
batch is simply redone into another folder; a batch that was recorded is
skipped when it is offered again.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnrisk.sources.storage import list_children, read_marker, write_marker


class BatchLedger:
    """Committed batches of one stored table, rooted at ``root``.

    Attempts are stored as ``root/data/batch=<key>/attempt=<id>/``; readers
    list ``root/data`` once and keep only recorded attempts by partition
    filter, so uncommitted folders are pruned without being read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, dict] | None = None

    @property
    def _entries(self) -> str:
        return f"{self.root}/_ledger"

    def new_attempt(self, key: str) -> str:
        return f"{self.root}/data/batch={key}/attempt={uuid.uuid4().hex[:12]}"

    def record(self, key: str, attempt: str, **info) -> None:
        entry = {"key": key, "attempt": attempt, **info}
        write_marker(self.spark, f"{self._entries}/{key}.json", json.dumps(entry, sort_keys=True))
        self.entries()[key] = entry

    def entries(self) -> dict[str, dict]:
        """Recorded batches; read from storage once, then kept up to date."""
        if self._known is not None:
            return self._known
        found = {}
        for name in list_children(self.spark, self._entries):
            if name.endswith(".json"):
                text = read_marker(self.spark, f"{self._entries}/{name}")
                if text:
                    entry = json.loads(text)
                    found[entry["key"]] = entry
        self._known = found
        return found

    def committed_paths(self) -> list[str]:
        return [e["attempt"] for _, e in sorted(self.entries().items())]

    def read(self, schema: T.StructType) -> DataFrame:
        """All committed rows (an empty frame when nothing is committed yet)."""
        from pyspark.sql import functions as F

        attempts = [e["attempt"].rsplit("attempt=", 1)[1] for e in self.entries().values()]
        if not attempts:
            return self.spark.createDataFrame([], schema)
        with_parts = T.StructType(
            schema.fields
            + [T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())]
        )
        stored = self.spark.read.schema(with_parts).parquet(f"{self.root}/data")
        return stored.where(F.col("attempt").isin(attempts)).select(*schema.fieldNames())

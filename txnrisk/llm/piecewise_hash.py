"""Context-triggered piecewise fingerprints of documents and their likeness.

A rolling hash over the last bytes cuts a text into chunks wherever its value
meets a block size, so an edit only moves the cuts around it.  Each chunk is
hashed to two characters; their sequence is the signature.  A fingerprint holds
the signatures at a block size and at its double, so that texts whose lengths
differ up to fourfold still share one.  Likeness compares signatures of the same
block size by edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLLING_BYTES = 7
SMALLEST_BLOCK = 4
# Chunks that a text is cut into on average lie between half of this and this.
CHUNKS = 64
LONGEST_CHUNK = 8  # blocks
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/"
# Documents in one run of neighbours, each read by one task as a stream.
RUN_ROWS = 20_000


def _rolling(data: np.ndarray) -> np.ndarray:
    """A well-mixed 32-bit hash of the last ROLLING_BYTES bytes at every place."""
    value = np.zeros(len(data), np.uint32)
    for back in range(min(ROLLING_BYTES, len(data))):
        factor = np.uint32(pow(0x01000193, back + 1, 1 << 32))
        value[back:] += (data[: len(data) - back].astype(np.uint32) + np.uint32(1)) * factor
    value ^= value >> np.uint32(15)
    value *= np.uint32(0x85EBCA6B)
    return value ^ (value >> np.uint32(13))


def _signature(data: bytes, cuts: np.ndarray, longest: int) -> str:
    """Two characters for each chunk; repetitive stretches without cuts are split at ``longest``."""
    signs, start = [], 0
    for cut in [*cuts.tolist(), len(data)]:
        for end in [*range(start + longest, cut, longest), cut] if cut > start else ():
            h = xxhash.xxh32_intdigest(data[start:end])
            signs.append(DIGITS[h & 63] + DIGITS[h >> 6 & 63])
        start = cut
    return "".join(signs)


def fingerprint(text: str) -> str:
    """``block:signature:signature at the double block``; ``4::`` for an empty text."""
    data = text.encode("utf-8", "replace")
    block = SMALLEST_BLOCK
    while block * CHUNKS < len(data):
        block *= 2
    rolling = _rolling(np.frombuffer(data, np.uint8))
    signs = [
        _signature(data, np.flatnonzero(rolling % np.uint32(b) == b - 1) + 1, LONGEST_CHUNK * b)
        for b in (block, 2 * block)
    ]
    return ":".join([str(block), *signs])


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, a bit for each chunk of ``a``."""
    places: dict[str, int] = {}
    for i, sign in enumerate(a):
        places[sign] = places.get(sign, 0) | 1 << i
    whole = (1 << len(a)) - 1
    open_places = whole
    for sign in b:
        met = open_places & places.get(sign, 0)
        open_places = (open_places + met | open_places - met) & whole
    return len(a) - open_places.bit_count()


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, 0 for nothing in common.

    One less the edit distance (insertions and deletions) over the summed
    lengths, at the best block size that both have; 0 if they share none.
    """
    if a == b:
        return 1.0
    signs = []
    for mark in (a, b):
        block, *found = mark.split(":")
        signs.append({int(block) * (k + 1): found[k] for k in range(2)})
    best = 0.0
    for block in signs[0].keys() & signs[1].keys():
        x, y = ([s[block][i : i + 2] for i in range(0, len(s[block]), 2)] for s in signs)
        if x and y:
            best = max(best, 2 * _common(x, y) / (len(x) + len(y)))
    return best


def _neighbour_runs(docs: DataFrame, id_col: str, text_col: str, run_rows: int) -> DataFrame:
    """Documents dealt into runs of ascending ids, each closed by the next run's first document.

    Columns ``run``, ``closing`` (true for that extra copy), ``at`` (place by
    id), ``id`` and ``text``.  The last run is closed by the very first document.
    """
    keyed = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("at"),
    ).withColumn("number", F.col("at").cast("double"))
    total = keyed.count()
    shares = [k * run_rows / total for k in range(1, -(-total // run_rows))] if total else []
    edges = keyed.approxQuantile("number", shares, 0.2 * run_rows / total) if shares else []
    splits = [-float("inf"), *sorted(set(edges or [0.0])), float("inf")]
    keyed = Bucketizer(splits=splits, inputCol="number", outputCol="run").transform(keyed)
    # One row per run, so it stays small: the smallest id opens the run and closes the one before.
    opening = keyed.groupBy("run").agg(F.min("at").alias("first"))
    in_order = Window.orderBy("run")
    last = opening.agg(F.max("run").alias("last_run"))
    opening = opening.crossJoin(F.broadcast(last)).select(
        "first", F.coalesce(F.lag("run").over(in_order), "last_run").alias("before")
    )
    own = F.struct(F.col("run"), F.lit(False).alias("closing"))
    closer = F.struct(F.col("before").alias("run"), F.lit(True).alias("closing"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, closer))
    return keyed.join(F.broadcast(opening), F.col("at") == F.col("first"), "left").select(
        F.inline(places), "at", "id", "text"
    )


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint each document and its edited text, given rows sorted into runs."""
    run, held = None, None
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.run != run:
                run, held = row.run, None
            elif held is None:
                continue  # a run is closed once
            mark = fingerprint(row.text)
            if held is not None:
                doc_id, text, own = held
                moved = len(text) // 4
                edited = text[: len(text) - moved] + row.text[:moved]
                changed = fingerprint(edited)
                digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                near = likeness(own, changed), likeness(own, mark)
                out.append((doc_id, len(text), digest, own, changed, *near))
            held = None if row.closing else (row.id, row.text, mark)
        found = pd.DataFrame(out, columns=[c.split()[0] for c in REPORT.split(", ")])
        found["doc_id"] = found["doc_id"].astype("Int64")
        yield found


REPORT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def edit_likeness(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_rows: int = RUN_ROWS
) -> DataFrame:
    """How much of a fingerprint survives an edit, beside its likeness to another text.

    The edited text has its last quarter replaced by the start of the next
    document by id (after the last comes the first).  A null text counts as
    empty.  Documents with equal ids follow each other by text; those without
    an id come last.  Other columns are ignored.
    """
    runs = _neighbour_runs(docs, id_col, text_col, run_rows)
    in_runs = runs.repartition("run").sortWithinPartitions("run", "closing", "at", "text")
    return in_runs.mapInPandas(_compared, REPORT)

"""Draw the documents that look most like a target collection.

Texts are reduced to hashed word runs.  How much more often a bucket occurs in
the target than in the corpus gives its gain; a document's weight is the sum of
gains over its features.  Gumbel noise from a hash of the id is added to the
weight and the highest scores are drawn, which samples without replacement by
importance and repeats exactly with the same seed.

A feature's bucket is its CRC-32.  The checksum is linear: each byte adds a
value that depends only on the byte and its distance from the end, so with a
table of these values the checksums of all features in a batch are one look-up
and one XOR over each feature's span.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.sources.storage import cut_lineage

BUCKETS = 10_000
BLOCK = 64  # bytes of a feature covered by the position table
PIECE_BYTES = 1 << 20  # text handled at once; a longer text is one piece
ROWS_PER_TASK = 1_000_000
FULL = np.uint32(0xFFFFFFFF)

_CODES = np.arange(256)
LOWERED = np.where((_CODES >= ord("A")) & (_CODES <= ord("Z")), _CODES + 32, _CODES).astype(np.uint8)
# Letters and digits of ASCII, and every byte of a character beyond ASCII.
IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=1)
def _position_table() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds at each distance from the end, and the checksum of each length's zeros."""
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
    last = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ zeros[1]
    rows = [last]
    for _ in range(BLOCK - 1):
        rows.append((rows[-1] >> np.uint32(8)) ^ last[rows[-1] & np.uint32(255)])
    return np.stack(rows), zeros


def checksums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``; spans are not empty and may overlap."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    table, zeros = _position_table()
    # Blocks are full but for a span's first one.
    blocks = (sizes + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    lengths = np.full(blocks.sum(), BLOCK)
    lengths[first] = sizes - (blocks - 1) * BLOCK
    ends = np.cumsum(lengths)
    offset = np.repeat(starts - (ends - lengths)[first], sizes)
    place = np.arange(ends[-1])
    distance = np.repeat(ends, lengths) - 1 - place
    added = table[distance, data[place + offset]]
    folded = np.bitwise_xor.reduceat(added, ends - lengths)
    found = folded[first] ^ zeros[lengths[first]]
    long = np.flatnonzero(blocks > 1)
    step = 1
    while len(long):
        state = found[long] ^ FULL
        for k in range(4):  # the state so far acts on the next block's first four bytes
            folded[first[long] + step] ^= table[BLOCK - 1 - k, (state >> np.uint32(8 * k)) & np.uint32(255)]
        found[long] = folded[first[long] + step] ^ FULL
        step += 1
        long = long[blocks[long] > step]
    return found


def _pieces(texts: list[bytes]) -> Iterator[list[bytes]]:
    piece, size = [], 0
    for text in texts:
        if piece and size + len(text) > PIECE_BYTES:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    if piece:
        yield piece


def _features(piece: list[bytes], longest_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text, and text number and checksum of every feature."""
    data = np.frombuffer(b"\n".join(piece) + b"\n", np.uint8)
    inside = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    text_ends = np.cumsum([len(t) + 1 for t in piece])
    owner = np.searchsorted(text_ends, starts, side="right")
    # Words side by side with one space after each, so a run of words is one span.
    packed_ends = np.cumsum(sizes + 1)
    packed = np.full(packed_ends[-1] if len(starts) else 0, ord(" "), np.uint8)
    kept = np.ones(len(packed), bool)
    kept[packed_ends - 1] = False
    packed[kept] = LOWERED[data[inside]]
    packed_starts = packed_ends - sizes - 1
    owners, sums = [], []
    for run in range(1, min(longest_run, len(starts)) + 1):
        last = np.arange(run - 1, len(starts))
        whole = owner[last] == owner[last - run + 1]
        last = last[whole]
        begin = packed_starts[last - run + 1]
        owners.append(owner[last])
        sums.append(checksums(packed, begin, packed_ends[last] - 1 - begin))
    none = [np.zeros(0, np.int64)]
    return np.bincount(owner, minlength=len(piece)), np.concatenate(owners or none), np.concatenate(sums or none)


def _encoded(texts: pd.Series) -> list[bytes]:
    return [b"" if t is None else t.encode("utf-8", "replace") for t in texts]


def bucket_counts(texts: DataFrame, text_col: str, longest_run: int, buckets: int) -> DataFrame:
    """How many features of all texts fall into each ``bucket``; empty ones are left out."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in _pieces(_encoded(batch["text"])):
                sums = _features(piece, longest_run)[2]
                total += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    partial = texts.select(F.col(text_col).alias("text")).mapInPandas(counted, "bucket long, n long")
    return partial.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> DataFrame:
    """Gain of every bucket in thousandths: log of its smoothed share in the target over that in the corpus."""
    counts = (
        corpus.sparkSession.range(buckets)
        .withColumnRenamed("id", "bucket")
        .join(corpus.withColumnRenamed("n", "s"), "bucket", "left")
        .join(target.withColumnRenamed("n", "t"), "bucket", "left")
        .fillna(0, ["s", "t"])
    )
    totals = counts.agg(F.sum("s").cast("double").alias("S"), F.sum("t").cast("double").alias("T")).first()
    s, t = F.col("s").cast("double"), F.col("t").cast("double")
    ratio = (t + 1) * F.lit(totals.S + buckets) / ((s + 1) * F.lit(totals.T + buckets))
    return counts.select("bucket", F.floor(1000 * F.log(ratio)).cast("long").alias("gain"))


def _weighed(docs: DataFrame, id_col: str, text_col: str, gains: np.ndarray, longest_run: int) -> DataFrame:
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = []
        for piece in _pieces(_encoded(texts)):
            words, owner, sums = _features(piece, longest_run)
            gain = np.bincount(owner, gains[sums % len(gains)], len(piece))
            found.append(np.stack([words, np.bincount(owner, minlength=len(piece)), gain.astype(np.int64)]))
        return pd.DataFrame(np.concatenate(found, axis=1).T if found else [], columns=["n_words", "n_features", "weight"])

    return docs.select(F.col(id_col), weigh(F.col(text_col)).alias("found")).select(id_col, "found.*")


def _with_places(rows: DataFrame, order: list, rows_per_task: int) -> DataFrame:
    """Add ``place`` (1, 2, 3...) in the given order, without one task sorting everything.

    Rows are cut into ranges, sorted and numbered within each; the sizes of the
    ranges before are then added.
    """
    parts = 1 + rows.count() // rows_per_task
    numbered = cut_lineage(
        rows.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id()),
        "ordered",
    ).select("*", F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_at"))
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_skipped"))
    placed = numbered.join(F.broadcast(skipped), "_part")  # one row per range
    return placed.withColumn("place", F.col("_skipped") + F.col("_at") + 1).drop(
        "_id", "_part", "_at", "_skipped"
    )


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    longest_run: int = 1,
    buckets: int = BUCKETS,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` or more, the likest to ``target`` first.

    Returns every row's id, ``n_features``, ``weight``, ``score`` and ``rank``
    (from 1; null for those not drawn).  Features are all runs of one to
    ``longest_run`` words.  A null or wordless text has none and weighs 0; a
    null id counts as an empty one.  Ties go to the smaller id.  Other columns
    are ignored, and repeated rows are drawn one by one.
    """
    gains = bucket_gains(
        bucket_counts(docs, text_col, longest_run, buckets),
        bucket_counts(target, target_text_col, longest_run, buckets),
        buckets,
    )
    by_bucket = np.zeros(buckets)
    for row in gains.toLocalIterator():  # as many rows as there are buckets
        by_bucket[row.bucket] = row.gain
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    weighed = _weighed(docs, id_col, text_col, by_bucket, longest_run)
    scored = cut_lineage(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "importance")
    fit = F.col("n_words") >= min_words
    drawn = scored.where(fit).count() * percent // 100
    placed = _with_places(scored, [fit.desc(), F.col("score").desc(), F.col(id_col)], rows_per_task)
    return placed.select(
        id_col,
        "n_features",
        "weight",
        "score",
        F.when(F.col("place") <= drawn, F.col("place")).alias("rank"),
    )

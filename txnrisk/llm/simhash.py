"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when more than half of the text's word
shingles have it set in their XXH64.  Two documents are linked when their
fingerprints differ in few bits, and a group is everything reachable over
links.

Links are found exactly with vantage points.  The bits are cut into disjoint
blocks, one per tree level; at each level a fingerprint lies inside or outside
a ball around that level's vantage point, measured on the level's own block.
The path through the levels names its shard.  By the triangle inequality a
fingerprint can only have a partner across a ball's surface if it lies within
the allowed distance of it, and as the blocks are disjoint, the gaps of all
crossed surfaces add up: a fingerprint visits just those shards whose gaps sum
to the allowed distance or less.  Inside a shard the same idea continues as a
local vantage-point tree.  A dense group gives one link per fingerprint, never
all its pairs.

Equal fingerprints are one row before the search, so copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.joins import join_per_key
from txnrisk.operators.network import connected_components
from txnrisk.sources.storage import cut_lineage

HASH_SEED = 42
# Fingerprints in one shard on average; a shard is searched by one task.
SHARD_ROWS = 20_000
# Levels of the distributed tree; 2^20 shards hold 2 * 10^10 different fingerprints.
MAX_LEVELS = 20
# Fingerprints that the vantage balls are fitted on; they steer balance, not results.
SAMPLE_ROWS = 4_096
# Below this size a local tree node compares all its fingerprints.
LEAF_ROWS = 256
TEXT_BLOCK_BYTES = 1 << 20


def _word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text in blocks, so that a very long text needs little memory."""
    start = 0
    while start < len(data):
        end = start + TEXT_BLOCK_BYTES
        while end < len(data) and not data[end : end + 1].isspace():
            end += 1
        yield data[start:end].split()
        start = end


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words or a null."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for block in _word_blocks((text or "").encode("utf-8", "replace").lower()):
        words = tail + block
        if len(words) < shingle_words:
            tail = words
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        hashes = [
            xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
            for a, b in zip(starts, ends[shingle_words - 1 :].tolist())
        ]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[len(words) - shingle_words + 1 :]
    if not total:
        if not tail:
            return 0
        return xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


def fingerprint_hex(fingerprint: Column) -> Column:
    """A signed long as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _union(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of linked items; every label ends as its tree's smallest index."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while (labels != labels[labels]).any():
            labels = labels[labels]


def linked_labels(points: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """Group fingerprints (unsigned) by links in which at least one end is at home here.

    Returns for each fingerprint the position of its group's first member.
    A node of the tree holds the home members of one ball and every
    fingerprint that may have a partner among them.
    """
    labels = np.arange(len(points))
    nodes = [(np.flatnonzero(home), labels.copy())]
    while nodes:
        members, seekers = nodes.pop()
        if not len(members) or not len(seekers):
            continue
        if len(members) > LEAF_ROWS:
            vantage = points[members[len(members) // 2]]
            distance = np.bitwise_count(points[members] ^ vantage).astype(np.int16)
            radius = int(np.median(distance))
            if radius == distance.max():
                radius -= 1
            inside = distance <= radius
            if inside.any():
                reach = np.bitwise_count(points[seekers] ^ vantage).astype(np.int16)
                nodes.append((members[inside], seekers[reach <= radius + max_bits]))
                nodes.append((members[~inside], seekers[reach > radius - max_bits]))
                continue
        step = max(1, (1 << 20) // len(members))
        for k in range(0, len(seekers), step):
            part = seekers[k : k + step]
            near = np.bitwise_count(points[part][:, None] ^ points[members][None, :]) <= max_bits
            i, j = np.nonzero(near)
            labels = _union(labels, part[i], members[j])
    return labels


def _shards(prints: DataFrame, max_bits: int, shard_rows: int) -> DataFrame:
    """Each fingerprint in its own shard and, as a visitor, in those it may have partners in.

    Of two shards only the lower one's fingerprints visit the other.
    """
    levels = math.ceil(math.log2(max(1, prints.count() / shard_rows)))
    levels = min(levels, MAX_LEVELS)
    home = F.lit(0).cast("long")
    if not levels:
        return prints.select("fingerprint", home.alias("shard"), F.lit(True).alias("home"))
    sample = prints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE_ROWS)
    points = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    steps = []
    for level in range(levels):
        block = sum(1 << bit for bit in range(level, 64, levels))
        vantage = int(points[level % len(points)])
        distances = np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(block))
        radius = int(np.median(distances)) - int(np.median(distances) == distances.max())
        signed = [int(np.uint64(x).view(np.int64)) for x in (vantage, block)]
        distance = F.bit_count(
            F.col("fingerprint").bitwiseXOR(F.lit(signed[0])).bitwiseAND(F.lit(signed[1]))
        )
        outside = distance > radius
        bit = F.lit(1 << level).cast("long")
        home = home + F.when(outside, bit).otherwise(F.lit(0).cast("long"))
        gap = F.when(outside, distance - radius).otherwise(radius + 1 - distance)
        steps.append(F.struct(bit.alias("bit"), gap.cast("int").alias("gap")))

    def crossed(reached: Column, step: Column) -> Column:
        across = F.transform(
            reached,
            lambda r: F.struct(
                r["shard"].bitwiseXOR(step["bit"]).alias("shard"),
                (r["spent"] + step["gap"]).alias("spent"),
            ),
        )
        return F.concat(reached, F.filter(across, lambda r: r["spent"] <= max_bits))

    own = prints.select("fingerprint", home.alias("own"), F.array(*steps).alias("steps"))
    start = F.array(F.struct(F.col("own").alias("shard"), F.lit(0).alias("spent")))
    return (
        own.select("fingerprint", "own", F.aggregate("steps", start, crossed).alias("reached"))
        .select("fingerprint", "own", F.explode("reached.shard").alias("shard"))
        .where(F.col("shard") >= F.col("own"))
        .select("fingerprint", "shard", (F.col("shard") == F.col("own")).alias("home"))
    )


def fingerprint_links(
    prints: DataFrame, max_bits: int = 2, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """``a``, ``b``: links that connect the same fingerprints as all close pairs do."""

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["fingerprint"].to_numpy(np.int64)
        labels = linked_labels(points.view(np.uint64), shard["home"].to_numpy(bool), max_bits)
        linked = labels != np.arange(len(labels))
        return pd.DataFrame({"a": points[linked], "b": points[labels[linked]]})

    shards = _shards(prints, max_bits, shard_rows)
    return shards.groupBy("shard").applyInPandas(links, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id of the document's group.  A null or
    wordless text has fingerprint 0 and is linked like any other.  A row with a
    null id takes part and gets its group's id, which is null only if no member
    has one.  Repeated rows stay repeated.  Other columns are ignored.
    """
    prints = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    groups = cut_lineage(
        prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("n")),
        "fingerprint_groups",
    )
    links = cut_lineage(fingerprint_links(groups.select("fingerprint"), max_bits), "links")
    parts = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    rooted = groups.join(parts, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    firsts = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(firsts, "component").select("fingerprint", "component_id", "n")
    joined = join_per_key(prints, found, ["fingerprint"], "n", spread_by="id")
    return joined.select(
        F.col("id").alias(id_col),
        fingerprint_hex(F.col("fingerprint")).alias("fingerprint"),
        "component_id",
    )


def first_of_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each near-duplicate group, unchanged: the one with the smallest id.

    Equal ids are told apart by their texts; of fully repeated rows one stays.
    A row without an id counts as the smallest.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), text_col), "key", text_col)
    firsts = groups.where(F.col("key") == F.col("component_id"))
    firsts = firsts.select(F.xxhash64("key").alias("hashed")).distinct()
    keyed = docs.select(F.xxhash64(key).alias("hashed"), F.struct("*").alias("doc"))
    kept = keyed.join(firsts, "hashed", "left_semi")
    return kept.dropDuplicates(["hashed"]).select("doc.*")

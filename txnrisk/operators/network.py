"""Connected networks of accounts and merchants linked by labelled fraud.

Nodes are account ids and merchant ids; each clean fraud transaction with
both ids present is an edge.  Links are written to the shared folder every
round, so the lineage stays short and a lost executor only costs the current
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.storage import cut_lineage


def fraud_edges(clean: DataFrame) -> DataFrame:
    """Distinct (account, merchant) pairs of labelled fraud transactions."""
    usable = (
        (F.col("is_fraud") == 1)
        & F.col("account_id").isNotNull()
        & (F.col("account_id") != "")
        & F.col("merchant_id").isNotNull()
        & (F.col("merchant_id") != "")
    )
    return clean.where(usable).select("account_id", "merchant_id").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node``, ``component`` (smallest node id of its component).

    Works on one row per link, written as (larger id, smaller id).  Each round
    first ties every larger neighbour of a node to the smallest id around it,
    then every smaller one, which roughly halves all distances, so long chains
    need few rounds.  At the end each node is tied straight to its component.
    Self-links and links with a NULL end are ignored.
    """
    a, b = F.col(src), F.col(dst)
    pairs = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    pairs = cut_lineage(pairs.distinct(), "graph_pairs")
    state = _pairs_state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        outer = pairs.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(lowest, "a")
        outer = cut_lineage(
            outer.select(F.col("larger").alias("a"), F.col("low").alias("b")).distinct(),
            "graph_pairs",
        )
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), "low")
        pairs = cut_lineage(
            inner.unionByName(lowest).withColumnRenamed("low", "b").distinct(), "graph_pairs"
        )
        last, state = state, _pairs_state(pairs)
        if state == last:
            break
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _pairs_state(pairs: DataFrame) -> tuple:
    """Number of pairs and a checksum; equal between rounds once nothing moves."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def fraud_network_components(clean: DataFrame) -> DataFrame:
    """One row per node with an edge: id, type, component id and size."""
    edges = fraud_edges(clean)
    comps = connected_components(edges, "account_id", "merchant_id")
    kinds = (
        edges.select(F.col("account_id").alias("node"), F.lit("account").alias("node_type"))
        .unionByName(
            edges.select(F.col("merchant_id").alias("node"), F.lit("merchant").alias("node_type"))
        )
        .distinct()
    )
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        comps.join(kinds, "node")
        .join(sizes, "component")
        .select(
            F.col("node").alias("node_id"),
            "node_type",
            F.col("component").alias("component_id"),
            "component_size",
        )
    )

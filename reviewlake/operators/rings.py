"""Rings of throwaway-looking accounts: connected components of the graph in
which two accounts are linked when both left a high ghost-score review at
the same suspicious business.

Accounts and businesses are the nodes of one graph, so a business with very
many accounts adds one edge per account, never pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.components import connected_components
from reviewlake.session import stored


def ring_edges(scores: DataFrame, min_score: int = 4) -> DataFrame:
    return scores.filter(F.col("ghost_score") >= min_score).select("user_id", "business_id").distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """(user_id, ring_id) with ring_id the smallest user_id of the component."""
    marked = edges.select(F.concat(F.lit("u"), "user_id").alias("a"), F.concat(F.lit("b"), "business_id").alias("b"))
    groups = stored(connected_components(marked), "ring_nodes")
    users = groups.filter(F.col("node").startswith("u")).select(F.expr("substring(node, 2)").alias("user_id"), "component")
    names = users.groupBy("component").agg(F.min("user_id").alias("ring_id"))
    return users.join(names, "component").select("user_id", "ring_id")


def ghost_user_rings(scores: DataFrame, min_score: int = 4) -> DataFrame:
    edges = stored(ring_edges(scores, min_score), "ring_edges")
    labels = stored(connected_labels(edges), "ring_labels")
    sizes = labels.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size"))
    businesses = (
        edges.join(labels, "user_id")
        .groupBy("ring_id")
        .agg(F.count_distinct("business_id").alias("ring_businesses"))
    )
    return labels.join(sizes, "ring_id").join(businesses, "ring_id").select(
        "user_id", "ring_id", "ring_size", "ring_businesses"
    )

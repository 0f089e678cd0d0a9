"""Connected components of an edge list, for graphs that fit no single machine.

Alternates two steps until the edges settle: every node links its larger
neighbours to its smallest one, then every node links its smaller neighbours
and itself to the smallest of them. Each round roughly halves the distance to
the component's smallest node, so the number of rounds grows with the
logarithm of the longest path and needs no limit. Minima are combined before
the shuffle, and the joins back are plain joins whose busy keys adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import stored


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u", F.lit(1)))
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``edges``.

    Repeated edges, both directions of one edge and loops are allowed; edges
    with a null end are ignored. Nodes that only have loops get no row.
    """
    u, v = F.col(a), F.col(b)
    links = stored(
        edges.filter(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(), "links"
    )
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
            .filter("u != v")
            .distinct()
        )
        links = stored(small, "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    labels = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return labels.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()

"""A Merkle manifest of a corpus: one digest for all documents, and a proof for each.

Every source has a tree over its documents in the order of their ids, and one
more tree stands over the sources. Three neighbours share a parent, whose digest
is that of their digests. A document with its proof, the digests beside its way
up, gives the root again only if nothing in it has changed.

Trees are worked through in the order of node labels (level, place). A queue
ordered by label hands each digest on to the parent, so a node is done when its
label comes up. A task has a whole number of subtrees of bounded height; what
leaves them is written to the shared folder and sorted by Spark for the next
levels. A second sweep goes back down and hands each node its parent's proof.

Null fields differ from empty ones. Rows that repeat an id are documents of their
own, ordered by digest. Sources are ordered bytewise, with null first. Without
documents there is no row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import stored

FAN = 3
#: Levels that one task climbs at a time; it holds at most FAN ** LEVELS nodes of a tree.
LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes, so that no two rows are written alike."""
    written = [
        F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
        for f in fields
    ]
    return F.sha2(F.concat(*written), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda d, level: F.sha2(F.concat(level["before"], d, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def climbed(n: int) -> int:
    """Levels to climb in one go from n neighbouring nodes of a tree."""
    levels = 0
    while n > 1 and levels < LEVELS:
        n, levels = -(-n // FAN), levels + 1
    return levels


def sweep(digests: list[str], levels: int) -> Iterator[tuple[tuple[int, int], list[str]]]:
    """Every node above the given ones, as its label and the digests below it, in the order of labels."""
    queue = [((1, place // FAN), place, digest) for place, digest in enumerate(digests)] if levels else []
    while queue:
        label, run = queue[0][0], []
        while queue and queue[0][0] == label:
            run.append(heapq.heappop(queue)[2])
        yield label, run
        level, place = label
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FAN), place, sha256("".join(run).encode()).hexdigest()))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's ``place`` in its ``tree`` (from 0) and the tree's number of rows ``n``.

    Rows are range-partitioned, so a large tree is spread over tasks, which only need to know how many came before."""
    dealt = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "manifest_nodes")
    counts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("here"))
    parts = Window.partitionBy("tree").orderBy("part")
    earlier = F.coalesce(F.sum("here").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "part", earlier.alias("earlier"), F.sum("here").over(Window.partitionBy("tree")).alias("n"))
    here = Window.partitionBy("tree", "part").orderBy(*order)
    placed = dealt.withColumn("place", F.row_number().over(here) - 1).join(counts, ["tree", "part"])
    return placed.withColumn("place", F.col("place") + F.col("earlier")).drop("part", "earlier")


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes (tree, place, n, digest, ...), from the given ones up to the roots."""

    def top(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        n = group["n"][0].as_py()
        digest = group["digest"][0].as_py()
        for _, run in sweep(group["digest"].to_pylist(), climbed(n)):
            digest = sha256("".join(run).encode()).hexdigest()
        row = {"tree": key[0].as_py(), "place": key[1].as_py(), "n": -(-n // FAN**LEVELS), "digest": digest}
        return pa.Table.from_pylist([row])

    tables = [nodes]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        groups = tables[-1].select("tree", "place", "n", "digest").groupBy("tree", subtree().alias("above"))
        tables.append(stored(groups.applyInArrow(top, "tree string, place long, n long, digest string"), "manifest_nodes"))
        most = -(-most // FAN**LEVELS)
    return tables


def subtree() -> Column:
    return F.floor(F.col("place") / FAN**LEVELS)


def descend(tables: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The lowest of the tables with the ``proof`` of every node, given those of the roots (tree, place, proof, ...).
    Other columns of the roots' proofs are handed down with them."""
    given = [f for f in proofs.schema.fields if f.name not in ("tree", "place", "proof")]

    def hand_down(group: pa.Table, above: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        levels = climbed(group["n"][0].as_py())
        runs = dict(sweep(group["digest"].to_pylist(), levels))
        known = {(levels, 0): above["proof"][0].as_py()}
        for label in reversed(runs):
            level, place = label
            run, proof = runs[label], known.pop(label)
            for i in range(len(run)):
                step = {"before": "".join(run[:i]), "after": "".join(run[i + 1 :])}
                known[level - 1, place * FAN + i] = [step, *proof]
        proofs = pa.array([known[0, i] for i in range(group.num_rows)], above.schema.field("proof").type)
        group = group.append_column("proof", proofs)
        for f in given:
            group = group.append_column(f.name, pa.array([above[f.name][0].as_py()] * group.num_rows, above[f.name].type))
        return group

    extra = "".join(f", {f.name} {f.dataType.simpleString()}" for f in given)
    for below in reversed(tables[:-1]):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in below.schema.fields)
        proofs = (
            below.groupBy("tree", subtree().alias("above"))
            .cogroup(proofs.groupBy("tree", F.col("place").alias("above")))
            .applyInArrow(hand_down, f"{fields}, proof {PROOF}{extra}")
        )
        if below is not tables[0]:
            proofs = proofs.select("tree", "place", "proof", *[f.name for f in given])
    return proofs


def proven(leaves: DataFrame) -> DataFrame:
    """The given rows (doc_id, source, leaf, ...) with ``subroot``, ``root`` and ``proof``."""
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    rows = leaves.withColumn("digest", F.col("leaf")).select(tree, *leaves.columns, "digest")
    documents = climb(stored(numbered(rows, "doc_id", "digest"), "manifest_leaves"))
    subroots = documents[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    sources = climb(stored(numbered(subroots, "source_tree"), "manifest_sources"))
    whole = sources[-1].select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
    if len(sources) > 1:
        roots = descend(sources, whole)
    else:
        roots = sources[0].join(whole.drop("place"), "tree")
    roots = stored(
        roots.select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root"),
        "manifest_proofs",
    )
    if len(documents) > 1:
        found = descend(documents, roots)
    else:
        found = documents[0].join(roots.drop("place"), "tree")
    return found.select(*leaves.columns, "subroot", "root", "proof")


def manifest(docs: DataFrame) -> DataFrame:
    """(doc_id, source, leaf, subroot, root, proof) of every document."""
    return proven(docs.select("doc_id", "source", leaf_digest(*map(F.col, FIELDS)).alias("leaf")))

"""Near-duplicate vectors by cosine similarity, found exactly.

Spherical k-means parts the space into cells. Every vector lives in the cell of
its nearest centroid, and a cell's vectors are packed into blocks of a bounded
size. Two blocks are compared unless the triangle inequality rules out links
between their cells: the angle between the centroids is larger than both radii
and the angle of a link together. Vectors without clusters leave little to rule
out; then nearly all blocks are compared, since no link may be lost.

Each pair of blocks is compared once, and returns counts and groups, never pairs.

Equal vectors are one node with a weight. Vectors that are null, zero or have a
component that is null or not finite link with nothing, and vectors only link
with others of their length. The smallest id of a group of linked vectors names
it, and that vector is kept. Rows that repeat an id share their links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.components import connected_components
from reviewlake.session import stored

LEAST_COSINE = 0.9
#: Centroids are fitted to at most this many vectors, chosen by a hash of their id.
SAMPLE = 20_000
#: Cells have about this many vectors, and blocks at most about as many.
BLOCK = 2000
MAX_CELLS = 4096
ROUNDS = 8


def unit_rows(values: np.ndarray, n: int) -> np.ndarray:
    """The components of n vectors of one length as double-precision unit rows."""
    x = values.astype(float).reshape(n, -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def fit_centroids(x: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means: unit centroids that maximise the cosine with their members."""
    rng = np.random.default_rng(0)
    c = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(ROUNDS):
        nearest = (x @ c.T).argmax(axis=1)
        total = np.zeros_like(c)
        np.add.at(total, nearest, x)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        c = np.where(size > 0, total / np.maximum(size, 1e-300), c)
    return c


def homes(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The vectors (id, n, embedding) with the cell of the nearest centroid and the angle to it."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
                cosine = unit_rows(values, batch.num_rows) @ shared.value.T
                angle = np.arccos(np.clip(cosine.max(axis=1), -1, 1))
                columns = [*batch.columns, pa.array(cosine.argmax(axis=1)), pa.array(angle)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cell", "angle"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    fields = f"id long, n long, embedding {kind}, cell long, angle double"
    return vectors.select("id", "n", "embedding").mapInArrow(run, fields)


def within_reach(centroids: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Whether vectors of two cells could link, for all pairs of cells. A cell without vectors has a radius of -inf."""
    apart = np.arccos(np.clip(centroids @ centroids.T, -1, 1))
    # The margin is far above the rounding errors of the angles.
    return apart <= radius[:, None] + radius + math.acos(LEAST_COSINE) + 1e-6


def compare(u: dict[str, np.ndarray], v: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Ids, numbers of links and smallest linked ids of the vectors in two blocks, or in one that is given twice."""
    # Single precision finds the few rows that may have links; double precision decides.
    rough = u["x"].astype(np.float32) @ v["x"].astype(np.float32).T >= LEAST_COSINE - 1e-4
    if u is v:
        np.fill_diagonal(rough, False)
    some_u, some_v = rough.any(axis=1), rough.any(axis=0)
    once = u is not v
    u, v = {k: a[some_u] for k, a in u.items()}, {k: a[some_v] for k, a in v.items()}
    linked = (u["x"] @ v["x"].T >= LEAST_COSINE) & (u["id"][:, None] != v["id"])
    n_u, n_v = linked @ v["n"], u["n"] @ linked * once
    low_u, low_v = u["id"].copy(), v["id"].copy()
    far = np.iinfo(np.int64).max
    while linked.any():
        new_u = np.minimum(low_u, np.where(linked, low_v, far).min(axis=1))
        new_v = np.minimum(low_v, np.where(linked, new_u[:, None], far).min(axis=0))
        if (new_u == low_u).all() and (new_v == low_v).all():
            break
        low_u, low_v = new_u, new_v
    ids, n, low = np.concatenate((u["id"], v["id"])), np.concatenate((n_u, n_v)), np.concatenate((low_u, low_v))
    some = (n > 0) | (low != ids)
    return ids[some], n[some], low[some]


def links(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """(id, n_links, low) from vectors (id, n, embedding) of one length: weights of links and smaller linked ids."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toArrow()["embedding"]
    sample = unit_rows(sample.combine_chunks().flatten().to_numpy(zero_copy_only=False), len(sample))
    centroids = fit_centroids(sample, min(MAX_CELLS, 1 + vectors.count() // block))
    placed = stored(homes(vectors, centroids), "vector_homes")
    cells = placed.groupBy("cell").agg(F.max("angle").alias("radius"), F.ceil(F.count("*") / block).alias("parts")).collect()
    radius = np.full(len(centroids), -np.inf)
    radius[[r["cell"] for r in cells]] = [r["radius"] for r in cells]
    reach = within_reach(centroids, radius).astype(np.uint8)
    known = [(r["cell"], r["parts"], bytearray(reach[r["cell"]].tobytes())) for r in cells]
    known = vectors.sparkSession.createDataFrame(known, "cell long, parts long, reach binary")
    number = np.float32 if "float" in vectors.schema["embedding"].dataType.simpleString() else np.float64

    def pack(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        x = group["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(number)
        row = {"cell": group["cell"][0].as_py(), "part": group["part"][0].as_py()}
        row |= {"id": group["id"].to_numpy().tobytes(), "n": group["n"].to_numpy().tobytes(), "x": x.tobytes()}
        return pa.Table.from_pylist([row])

    part = F.pmod(F.xxhash64("id", F.lit("block")), F.col("parts")).alias("part")
    dealt = placed.join(F.broadcast(known), "cell").select("cell", part, "id", "n", "embedding")
    packed = dealt.groupBy("cell", "part").applyInArrow(pack, "cell long, part long, id binary, n binary, x binary")
    # As many tasks compare blocks as there are blocks, and each reads only about the root of their number.
    share = math.isqrt(sum(r["parts"] for r in cells)) + 1
    blocks = stored(packed.repartition(share), "vector_blocks")
    a = blocks.join(F.broadcast(known.drop("parts")), "cell").select(*[F.col(c).alias(f"{c}_a") for c in (*blocks.columns, "reach")])
    b = blocks.select(*[F.col(c).alias(f"{c}_b") for c in blocks.columns])
    ordered = F.struct("cell_a", "part_a") <= F.struct("cell_b", "part_b")
    near = F.expr("substring(reach_a, cast(cell_b as int) + 1, 1) = X'01'")
    pairs = a.join(b, ordered & near).select("cell_a", "part_a", "id_a", "n_a", "x_a", "cell_b", "part_b", "id_b", "n_b", "x_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def side(row: dict, name: str) -> dict[str, np.ndarray]:
            ids, n = (np.frombuffer(row[f"{c}_{name}"], np.int64) for c in ("id", "n"))
            return {"id": ids, "n": n, "x": unit_rows(np.frombuffer(row[f"x_{name}"], number), len(ids))}

        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                u = side(row, "a")
                v = u if (row["cell_a"], row["part_a"]) == (row["cell_b"], row["part_b"]) else side(row, "b")
                yield pa.RecordBatch.from_arrays(list(map(pa.array, compare(u, v))), ["id", "n_links", "low"])

    return pairs.mapInArrow(run, "id long, n_links long, low long")


def near_duplicates(embeddings: DataFrame, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    fine = F.coalesce(fine & F.exists("embedding", lambda v: v != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    keyed = rows.withColumn(
        "key", F.when(fine, F.struct(F.size("embedding").alias("size"), F.xxhash64("embedding"), F.hash("embedding")))
    )
    nodes = stored(
        keyed.filter("key is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("embedding").alias("embedding")),
        "distinct_vectors",
    )
    lengths = [r[0] for r in nodes.select("key.size").distinct().collect()]
    found = None
    for size in lengths:
        part = links(nodes.filter(F.col("key.size") == size).select("id", "n", "embedding"), block)
        found = part if found is None else found.unionByName(part)
    if found is None:
        own = F.col("vec_id")
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), own.alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector_links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    node = (
        nodes.select("key", "id", "n")
        .join(found.groupBy("id").agg(F.sum("n_links").alias("others")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "key",
            (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        keyed.select("vec_id", "key")
        .join(node, "key", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )

"""Whiten embedding vectors: uncorrelated components of equal variance.

Entries are put on a fixed grid of 64 steps a unit, so equal vectors are found
exactly and sums don't depend on the order of rows. Each different vector is one
node with a multiplicity. The covariance is fitted to the nodes, weighted by one
or by multiplicity, from blocks of centred vectors. Each node is whitened once,
and its rows get the result by a join.

Rows go if their vector is null or empty, or holds an entry that is null, not
finite or beyond ``LARGEST``. Vectors of different lengths can't share a
covariance: each length is fitted by itself. Components without variance can't be
scaled and are left out, so equal vectors alone give no row. Rows that repeat an
id are rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.session import stored

STEPS = 64
OFFSET = 1_000_000
LARGEST = 2.0**40
COMPONENTS = 16
#: Partial sums are added up in this many groups before they are brought together.
GROUPS = 64
#: A vector with more than this part of all rows is copied that often, and its rows are dealt to the copies.
SPREAD = 256
#: Variance below this part of the largest is rounding.
LEAST_VARIANCE = 1e-12


def on_grid(vector: str) -> Column:
    """The vector's entries as whole numbers of steps, or null if it can't be used."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LARGEST)) & (F.size(vector) > 0)
    return F.when(fine, F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS) + OFFSET))


def by_size(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The sizes in a batch, each with its row numbers and the matrix of their vectors."""
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        part = batch.column(column).take(pa.array(rows)).flatten()
        yield int(size), rows, part.to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def added_up(vectors: DataFrame, column: str, weigh: Callable, kind: type) -> dict[int, tuple[int, np.ndarray]]:
    """By size: the weight of all vectors, and the total of ``weigh(size, vectors, weights)`` over blocks of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            for size, rows, x in by_size(batch, column):
                n, total = found.get(size, (0, 0))
                found[size] = n + int(weights[rows].sum()), total + weigh(size, x, weights[rows])
        for size, (n, total) in found.items():
            yield pa.RecordBatch.from_pylist([{"size": size, "weight": n, "total": total.tobytes()}])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(t, kind) for t in group["total"].to_pylist())
        return pa.Table.from_pylist(
            [{"size": group["size"][0].as_py(), "weight": sum(group["weight"].to_pylist()), "total": total.tobytes()}]
        )

    schema = "size long, weight long, total binary"
    parts = vectors.select("size", "weight", column).mapInArrow(run, schema)
    some = parts.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(GROUPS))).groupBy("size", "part")
    whole = some.applyInArrow(add, schema).groupBy("size").applyInArrow(add, schema)
    return {r["size"]: (r["weight"], np.frombuffer(r["total"], kind)) for r in whole.collect()}


def means(vectors: DataFrame, column: str, kind: type = np.float64) -> dict[int, tuple[int, np.ndarray]]:
    """By size: the weight of all vectors and their weighted sum."""
    return added_up(vectors, column, lambda size, x, w: w.astype(kind) @ x, kind)


def covariances(vectors: DataFrame, column: str, fitted: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """By size: the weighted covariance, from products of centred vectors."""

    def product(size: int, x: np.ndarray, w: np.ndarray) -> np.ndarray:
        n, total = fitted[size]
        x = x - total / n
        return (x * w[:, None]).T @ x

    products = added_up(vectors, column, product, np.float64)
    return {size: v.reshape(len(fitted[size][1]), -1) / n for size, (n, v) in products.items()}


def components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled components as columns, and the part of the variance that each explains, largest first."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    some = values > max(values[0], 0) * LEAST_VARIANCE
    return vectors[:, some] / np.sqrt(values[some]), values[some] / np.trace(covariance)


def whitened(embeddings: DataFrame, by_count: bool = False, most: int = COMPONENTS) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) of every usable row, the last but one lists with a
    value for each component.

    ``n`` is the weight of all fitted vectors and ``deviation`` the squared distance of the grid vector from their
    mean, times n squared; it is null where a long can't hold it. ``identity_error`` is the largest difference between
    the whitened vectors' covariance and the identity. ``by_count`` weighs vectors by how many rows have them."""
    rows = embeddings.select("vec_id", on_grid("embedding").alias("x")).filter("x is not null")
    # 128 bits stand for the vector, so that the join back moves no vectors.
    rows = rows.withColumn("key", F.struct(*[F.xxhash64(F.lit(i), "x").alias(f"h{i}") for i in (0, 1)]))
    nodes = stored(
        rows.groupBy("key").agg(F.first("x").alias("x"), F.count(F.lit(1)).alias("count")), "grid_vectors"
    )
    nodes = nodes.withColumn("size", F.size("x").cast("long")).withColumn("weight", F.col("count") if by_count else F.lit(1).cast("long"))

    fitted = means(nodes, "x", np.int64)
    models = {size: components(v, most) for size, v in covariances(nodes, "x", fitted).items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in by_size(batch, "x"):
                n, total = fitted[size]
                # Whole numbers wrap around, so the sum is right whenever a long can hold it.
                apart = n * x - total
                squares = (apart * apart).sum(axis=1)
                centred = x - total / n
                beyond = (centred**2).sum(axis=1) * float(n) ** 2 > 0.999 * 2.0**63
                z = centred @ models[size][0]
                lists = pa.ListArray.from_arrays(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1], z.ravel())
                part = batch.select(["key", "count", "weight", "size"]).take(pa.array(rows))
                columns = [*part.columns, pa.array(squares, mask=beyond), lists]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "deviation", "whitened"])

    schema = "key struct<h0: long, h1: long>, count long, weight long, size long, deviation long, whitened array<double>"
    done = stored(nodes.mapInArrow(run, schema), "whitened_vectors")
    scaled = done.filter(F.size("whitened") > 0)
    errors = {
        size: float(np.abs(v - np.eye(len(v))).max())
        for size, v in covariances(scaled, "whitened", means(scaled, "whitened")).items()
    }
    facts = embeddings.sparkSession.createDataFrame(
        [(size, fitted[size][0], explained.tolist(), errors.get(size)) for size, (_, explained) in models.items()],
        "size long, n long, explained array<double>, identity_error double",
    )

    total = done.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") * SPREAD > total
    copies = done.withColumn("copy", F.explode(F.when(often, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))))
    # Fewer than SPREAD vectors are that frequent.
    frequent = F.broadcast(done.filter(often).select("key", F.lit(SPREAD).alias("copies")))
    dealt = rows.select("vec_id", "key").join(frequent, "key", "left")
    dealt = dealt.withColumn("copy", F.pmod(F.xxhash64("vec_id"), F.coalesce("copies", F.lit(1))).cast("int"))
    return (
        dealt.join(copies, ["key", "copy"])
        .join(F.broadcast(facts), "size")
        .select("vec_id", "n", "deviation", "whitened", "explained", "identity_error")
    )

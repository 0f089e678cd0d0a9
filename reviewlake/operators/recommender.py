"""Recommend businesses by reviewers' tastes, learned from their ratings.

A rating is predicted as the mean rating, plus how much better or worse the
business is rated, plus how much kinder or stricter the user is, plus how the
user's taste meets the business: the product of factors learned by alternating
least squares from what the first three leave open. Users or businesses without
a training review have no offset and no taste, which leaves the other parts.

Recommendations score whole blocks of a city's users and businesses as matrices
and keep the best of each block, so no pair of user and business becomes a row.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.columns import in_sample
from reviewlake.session import stored

# Python workers get this module's functions with the job, so it needs no installation on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets are drawn to 0 as if by this many reviews at the mean.
BUSINESS_PRIOR, USER_PRIOR = 3, 8
RANK = 8
REGULARISATION = 0.4
#: A block has about this many users or businesses of a city.
BLOCK = 2048


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """(key, number): a number for each distinct key, from 0 without gaps. They must fit into an int."""
    dealt = stored(rows.select(key).distinct().withColumn("part", F.spark_partition_id()), f"{key}_numbers")
    parts = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("part").orderBy(key)) - 1
    return dealt.withColumn("here", here).join(parts, "part").select(key, (F.col("here") + F.col("before")).cast("int").alias("number"))


def offsets(ratings: DataFrame, key: str, prior: int) -> DataFrame:
    """(key, offset): mean of ``rest`` per key, drawn to 0."""
    return ratings.groupBy(key).agg((F.sum("rest") / (F.count(F.lit(1)) + prior)).alias("offset"))


def with_factors(keys: DataFrame, offset: DataFrame, key: str, factors: DataFrame) -> DataFrame:
    """(key, offset, factors)"""
    found = factors.select(F.col("id").alias("number"), F.col("features").alias("factors"))
    return keys.join(offset, key).join(found, "number", "left").select(key, "offset", "factors")


def learned(train: DataFrame, seed: int) -> tuple[float, DataFrame, DataFrame]:
    """The mean rating, and the offset and factors of every user and business of the training reviews. Without
    training reviews the mean is the middle of the scale, and nobody has a taste."""
    mean = train.agg(F.avg("stars")).first()[0]
    if mean is None:
        nobody = [train.sparkSession.createDataFrame([], f"{k} string, offset double, factors array<float>") for k in ("user_id", "business_id")]
        return 3.0, *nobody
    rated = train.select("user_id", "business_id", (F.col("stars") - F.lit(mean)).alias("rest"))
    business_offset = stored(offsets(rated, "business_id", BUSINESS_PRIOR), "business_offsets")
    rated = rated.join(business_offset, "business_id").withColumn("rest", F.col("rest") - F.col("offset")).drop("offset")
    user_offset = stored(offsets(rated, "user_id", USER_PRIOR), "user_offsets")
    rated = rated.join(user_offset, "user_id").withColumn("rest", F.col("rest") - F.col("offset"))
    users, businesses = stored(numbered(train, "user_id"), "users"), stored(numbered(train, "business_id"), "businesses")
    ratings = (
        rated.join(users.withColumnRenamed("number", "user"), "user_id")
        .join(businesses.withColumnRenamed("number", "item"), "business_id")
        .groupBy("user", "item")
        .agg(F.avg("rest").cast("float").alias("rating"))
    )
    model = ALS(rank=RANK, maxIter=8, regParam=REGULARISATION, seed=seed).fit(stored(ratings, "ratings"))
    return (
        mean,
        stored(with_factors(users, user_offset, "user_id", model.userFactors), "user_tastes"),
        stored(with_factors(businesses, business_offset, "business_id", model.itemFactors), "business_tastes"),
    )


def within_stars(c: Column) -> Column:
    return F.greatest(F.lit(1.0), F.least(F.lit(5.0), c))


def predicted(pairs: DataFrame, mean: float, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Adds ``predicted_stars`` to rows with user_id and business_id."""
    rows = pairs.join(users.withColumnsRenamed({"offset": "u", "factors": "uf"}), "user_id", "left")
    rows = rows.join(businesses.withColumnsRenamed({"offset": "b", "factors": "bf"}), "business_id", "left")
    taste = F.aggregate(F.zip_with("uf", "bf", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, v: s + v)
    stars = F.lit(mean) + sum(F.coalesce(c, F.lit(0.0)) for c in (F.col("u"), F.col("b"), taste))
    return rows.select(*pairs.columns, within_stars(stars).alias("predicted_stars"))


def matrix(table: pa.Table) -> np.ndarray:
    """Factors as rows, zero where there are none."""
    return np.array([f or [0.0] * RANK for f in table["factors"].to_pylist()], float).reshape(-1, RANK)


def best_of_block(n: int):
    """Scores a block of users (user_id, offset, factors, seen) with one of businesses: the ``n`` best unseen for each."""

    def score(users: pa.Table, businesses: pa.Table) -> pa.Table:
        businesses = businesses.sort_by("business_id")
        ids = np.array(businesses["business_id"].to_pylist(), object)
        place = {b: i for i, b in enumerate(ids)}
        stars = matrix(users) @ matrix(businesses).T + businesses["offset"].to_numpy()
        rows = {"user_id": [], "business_id": [], "score": []}
        own = users["offset"].to_numpy() if users.num_rows else []
        for user, seen, offset, row in zip(users["user_id"].to_pylist(), users["seen"].to_pylist(), own, stars):
            row[[place[b] for b in seen if b in place]] = -np.inf
            least = np.partition(row, -n)[-n] if len(row) > n else -np.inf
            best = np.flatnonzero((row >= least) & (row > -np.inf))
            best = best[np.argsort(-row[best], kind="stable")][:n]
            rows["user_id"] += [user] * len(best)
            rows["business_id"] += ids[best].tolist()
            rows["score"] += (row[best] + offset).tolist()
        return pa.table(rows, pa.schema({"user_id": pa.string(), "business_id": pa.string(), "score": pa.float64()}))

    return score


def recommendations(
    reviews: DataFrame, b: DataFrame, mean: float, users: DataFrame, businesses: DataFrame, n: int = 10
) -> DataFrame:
    """(user_id, business_id, predicted_stars): the ``n`` best open businesses that each user has not reviewed, in the
    cities where the user has."""
    city = ["city", "state"]
    seen = reviews.select("user_id", "business_id").distinct().join(b.select("business_id", *city), "business_id")
    seen = seen.groupBy("user_id", *city).agg(F.collect_list("business_id").alias("seen")).join(users, "user_id")
    on_offer = b.filter("is_open = 1").select("business_id", *city).join(businesses, "business_id", "left").fillna(0.0, ["offset"])
    seen, on_offer = stored(seen, "users_by_city"), stored(on_offer, "businesses_by_city")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*city).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))

    counts = blocks(seen, "user_blocks").join(blocks(on_offer, "business_blocks"), city)

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Puts each row into a block of its own side, once for every block of the other side."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))
        rows = rows.join(counts, city).withColumn(f"{own}_block", F.pmod(F.xxhash64(key), F.col(f"{own}_blocks")))
        return rows.withColumn(f"{other}_block", every).drop("user_blocks", "business_blocks")

    groups = [*city, "user_block", "business_block"]
    best = (
        dealt(seen, "user_id", "user", "business").groupBy(*groups)
        .cogroup(dealt(on_offer, "business_id", "business", "user").groupBy(*groups))
        .applyInArrow(best_of_block(n), "user_id string, business_id string, score double")
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "business_id")
    best = best.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= n)
    return best.select("user_id", "business_id", within_stars(F.col("score") + F.lit(mean)).alias("predicted_stars"))


def split(reviews: DataFrame, fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Training and held-out reviews, by a hash of their ids."""
    chosen = in_sample("review_id", fraction, seed)
    return reviews.filter(chosen), reviews.filter(~chosen)

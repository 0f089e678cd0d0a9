"""The nearest open competitors of every open restaurant.

Places are points on a sphere, put in a grid of cubes, so poles and the date line
need no special care. The grid comes in levels, each with cubes half as wide. A
restaurant is searched around at the finest level where the cubes next to it are
sure to hold enough rivals: where its own cube, one level below, has more than
``k`` restaurants of one of its categories. In a dense city it meets a few
neighbours, not the whole city, and in the country all within reach.

Of restaurants at the same point with the same category, only the first ``k + 1``
can be among anyone's nearest, so a crowded address costs no more than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Cubes of the finest level are a 4096th of the search distance wide, some metres.
LEVELS = 12


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two points given in degrees."""
    north = F.sin(F.radians(F.col(lat2) - F.col(lat1)) / 2)
    east = F.sin(F.radians(F.col(lon2) - F.col(lon1)) / 2)
    part = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def restaurants(b: DataFrame) -> DataFrame:
    """Open restaurants with coordinates, as points (x, y, z) in km, one row per category they can share."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    found = b.filter(
        (F.col("is_open") == 1)
        & F.lower("categories_text").contains("restaurant")
        & F.col("latitude").between(-90, 90)
        & F.col("longitude").between(-180, 180)
    )
    shared = F.explode(F.array_remove("categories", "Restaurants")).alias("category")
    point = F.transform(axes, lambda v: v * EARTH_KM).alias("point")
    return found.select("business_id", "stars", "latitude", "longitude", point, shared)


def nearest_rivals(b: DataFrame, k: int = 5, max_km: float = 10) -> DataFrame:
    """The first ``k`` rivals of every restaurant by distance, within ``max_km``; ``b`` needs coordinates."""
    places = restaurants(b)
    # A straight line through the sphere, slightly long, so that rounding never hides a rival.
    reach = F.lit(2 * EARTH_KM * (1 + 1e-9)) * F.sin(F.lit(min(max_km / EARTH_KM, 3.141592653589793) / 2)) + 1e-6

    def width(level: Column) -> Column:
        return reach / F.pow(F.lit(2.0), level)

    same_point = Window.partitionBy("latitude", "longitude", "category").orderBy("business_id")
    known = places.withColumn("nth", F.row_number().over(same_point)).filter(F.col("nth") <= k + 1).drop("nth")
    cube = F.transform("point", lambda v: F.floor(v / width(F.col("level"))))
    known = known.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumn("cube", cube)

    crowded = known.groupBy("level", "cube", "category").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > k)
    own = places.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS)))).withColumn("cube", cube)
    finest = own.join(crowded, ["level", "cube", "category"]).groupBy("business_id").agg(F.max("level").alias("finest"))

    # Two points of a cube are at most the root of 3 apart in widths, less than a cube of the next coarser level.
    level = F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0))
    radius = F.when(F.col("finest") > 0, F.least(reach, width(F.col("finest")) * 1.7320509)).otherwise(reach)
    seekers = places.join(finest, "business_id", "left").withColumn("radius", radius).withColumn("level", level)
    for i, axis in enumerate("xyz"):
        at = F.get("point", F.lit(i))
        first, last = (F.floor(side / width(F.col("level"))) for side in (at - F.col("radius"), at + F.col("radius")))
        seekers = seekers.withColumn(axis, F.explode(F.sequence(first, last)))
    seekers = seekers.select(
        "business_id", "stars", "latitude", "longitude", "category", "level", F.array("x", "y", "z").alias("cube")
    )
    rivals = known.select(
        "level", "cube", "category", F.col("business_id").alias("rival_id"), F.col("stars").alias("rival_stars"),
        F.col("latitude").alias("rival_lat"), F.col("longitude").alias("rival_lon"),
    )
    nearest = Window.partitionBy("business_id").orderBy("distance_km", "rival_id")
    return (
        seekers.join(rivals, ["level", "cube", "category"])
        .filter("business_id != rival_id")
        .withColumn("distance_km", distance_km("latitude", "longitude", "rival_lat", "rival_lon"))
        .filter(F.col("distance_km") <= max_km)
        .select("business_id", "rival_id", "distance_km", (F.col("stars") - F.col("rival_stars")).alias("star_gap"))
        .distinct()
        .withColumn("rival_rank", F.row_number().over(nearest))
        .filter(F.col("rival_rank") <= k)
        .select("business_id", "rival_rank", "rival_id", "distance_km", "star_gap")
    )


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------

NEAREST_RIVALS_SQL = """
WITH places AS (
    SELECT business_id, stars, radians(latitude) AS lat, radians(longitude) AS lon,
        list_filter(list_transform(string_split(categories, ','), lambda c: trim(c)), lambda c: c NOT IN ('', 'Restaurants')) AS shared
    FROM business
    WHERE is_open = 1 AND lower(categories) LIKE '%restaurant%'
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT a.business_id, b.business_id AS rival_id, a.stars - b.stars AS star_gap,
        2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
            + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
    FROM places a JOIN places b ON a.business_id <> b.business_id AND list_has_any(a.shared, b.shared)
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY distance_km, rival_id) AS INTEGER) AS rival_rank
    FROM pairs WHERE distance_km <= 10
)
SELECT business_id, rival_rank, rival_id, distance_km, star_gap FROM ranked WHERE rival_rank <= 5"""

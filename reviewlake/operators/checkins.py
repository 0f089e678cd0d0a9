"""Check-in analyses.

``c`` is the raw check-in table (one packed string of visit times per row)
and ``visits`` its exploded form (``ingest.checkin_visits``). Counts per
business are taken from the size of each row's parsed array, then summed,
so a business with thousands of visits costs a handful of rows, not one
row per visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.columns import exact_timestamp, half_up
from reviewlake.session import stored
from reviewlake.sources.ingest import rounded as _r
from reviewlake.sources.ingest import with_clean
from reviewlake.operators.common import top


def visit_times(c: DataFrame) -> DataFrame:
    """(business_id, times) with each row's valid visit times as an array."""
    times = F.filter(
        F.transform(F.split("date", ","), lambda x: exact_timestamp(F.trim(x))), lambda t: t.isNotNull()
    )
    return c.select("business_id", F.coalesce(times, F.array().cast("array<timestamp_ntz>")).alias("times"))


def visits_per_business(c: DataFrame) -> DataFrame:
    """Visits of each business that has any."""
    return (
        visit_times(c)
        .groupBy("business_id")
        .agg(F.sum(F.size("times")).cast("bigint").alias("total_checkins"))
        .filter("total_checkins > 0")
    )


def checkins_per_year(visits: DataFrame) -> DataFrame:
    return visits.groupBy("year").agg(F.count(F.lit(1)).alias("checkin_count"))


def total_checkins(c: DataFrame) -> DataFrame:
    return visit_times(c).agg(F.coalesce(F.sum(F.size("times")), F.lit(0)).cast("bigint").alias("total_checkins"))



def checkin_hour_profile(visits: DataFrame) -> DataFrame:
    """Visits per business, weekday (1 is Sunday) and hour, with the business's
    total on each of its rows, of which there are at most 168."""
    cells = visits.groupBy("business_id", F.dayofweek("checkin_ts").alias("weekday"), "hour").agg(
        F.count(F.lit(1)).alias("visits")
    )
    return cells.withColumn("total_visits", F.sum("visits").over(Window.partitionBy("business_id")))


def top_businesses_by_checkins(c: DataFrame, b: DataFrame, n: int = 50) -> DataFrame:
    joined = visits_per_business(c).join(b.select("business_id", "name", "city", "state"), "business_id")
    ranked = top(joined, n, F.desc("total_checkins"), F.asc("business_id"))
    return ranked.select("business_id", "name", "city", "state", "total_checkins")


def top_cities_by_checkins(c: DataFrame, b: DataFrame, n: int = 10) -> DataFrame:
    cities = b.filter(F.col("city").isNotNull() & (F.trim("city") != "")).select("business_id", "city")
    per_city = (
        visits_per_business(c).join(cities, "business_id")
        .groupBy("city")
        .agg(F.sum("total_checkins").cast("bigint").alias("total_checkins"))
    )
    return top(per_city, n, F.desc("total_checkins"), F.asc("city"))


def monthly_checkin_growth(c: DataFrame, visits: DataFrame, n: int = 50) -> DataFrame:
    """Month-over-month growth of the ``n`` most visited businesses; the
    previous month is the previous month that has visits."""
    leaders = top(visits_per_business(c), n, F.desc("total_checkins"), F.asc("business_id")).select("business_id")
    monthly = (
        visits.join(F.broadcast(leaders), "business_id", "left_semi")
        .groupBy("business_id", F.date_format("checkin_ts", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("checkin_count"))
    )
    prev = F.lag("checkin_count").over(Window.partitionBy("business_id").orderBy("month"))
    return monthly.withColumn("prev_count", prev).withColumn(
        "growth_pct",
        half_up((F.col("checkin_count") - F.col("prev_count")) * 100 / F.col("prev_count"), 2),
    )


def review_conversion(c: DataFrame, r: DataFrame, min_checkins: int = 50, n: int = 20) -> DataFrame:
    checks = visits_per_business(c).filter(F.col("total_checkins") >= min_checkins)
    reviews = r.groupBy("business_id").agg(F.count(F.lit(1)).alias("total_reviews"))
    joined = checks.join(reviews, "business_id").withColumn(
        "rate", F.col("total_reviews") / F.col("total_checkins")
    )
    ranked = top(joined, n, F.desc("rate"), F.asc("business_id"))
    return ranked.select(
        "business_id", "total_checkins", "total_reviews", half_up("rate", 4).alias("review_conversion_rate")
    )


def _with_percent_ranks(df: DataFrame, *values: str) -> DataFrame:
    """Adds ``<value>_rank`` for each value: the share of a city's other businesses with a smaller one, 0 for an only
    business. The values are ranked together as rows. Only the distinct ones of a city are put in order, with how often
    each occurs, so no window holds a city's businesses."""
    each = F.explode(F.array(*[F.struct(F.lit(v).alias("kind"), F.col(v).cast("double").alias("value")) for v in values]))
    rows = df.withColumn("of", each)
    counts = rows.groupBy("city", "of").agg(F.count(F.lit(1)).alias("n"))
    city = Window.partitionBy("city", "of.kind")
    below = F.sum("n").over(city.orderBy("of.value").rowsBetween(Window.unboundedPreceding, -1))
    others = F.sum("n").over(city) - 1
    ranks = counts.select(
        F.col("city").alias("_city"), F.col("of").alias("_of"),
        F.when(others > 0, F.coalesce(below, F.lit(0)) / others).otherwise(0.0).alias("rank"),
    )
    same = F.col("city").eqNullSafe(F.col("_city")) & (F.col("of") == F.col("_of"))
    own = [F.max(F.when(F.col("of.kind") == v, F.col("rank"))).alias(f"{v}_rank") for v in values]
    return rows.join(ranks, same).groupBy(*df.columns).agg(*own)


def city_leaderboard(b: DataFrame, r: DataFrame, c: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` businesses per exact city text by the mean of three percent
    ranks (review volume, mean rating, visits). Reviews and visits are
    reduced to one row per business before the left joins, and these rows are
    stored once for the three ranks."""
    reviews = r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rc"), half_up(F.avg("stars"), 3).alias("ar")
    )
    base = (
        b.select("business_id", "name", "city", "state")
        .join(reviews, "business_id", "left")
        .join(visits_per_business(c), "business_id", "left")
        .select(
            "business_id", "name", "city", "state",
            F.coalesce("rc", F.lit(0)).cast("bigint").alias("review_count"),
            F.coalesce("ar", F.lit(0.0)).alias("avg_rating"),
            F.coalesce("total_checkins", F.lit(0)).cast("bigint").alias("checkin_count"),
        )
    )
    scored = _with_percent_ranks(stored(base, "business_activity"), "review_count", "avg_rating", "checkin_count")
    score = (F.col("review_count_rank") + F.col("avg_rating_rank") + F.col("checkin_count_rank")) / 3
    scored = scored.withColumn("score", half_up(score, 4))
    best_first = Window.partitionBy("city").orderBy(F.desc("score"), F.asc("business_id"))
    ranked = scored.withColumn("city_rank", F.row_number().over(best_first)).filter(F.col("city_rank") <= k)
    return ranked.select(
        "city", "state", F.col("city_rank").cast("int").alias("city_rank"), "business_id", "name",
        "review_count", "avg_rating", "checkin_count", "score",
    )


def checkin_dropoff(c: DataFrame, r: DataFrame) -> DataFrame:
    """Visits before a business's first review against the rest. The first
    review time is joined to packed check-in rows and both sides are
    counted inside each row's array, then summed per business."""
    first = r.groupBy("business_id").agg(F.min("review_ts").alias("first_review_ts"))
    rows = visit_times(c).join(first, "business_id")
    before = F.size(F.filter("times", lambda t: t < F.col("first_review_ts")))
    per_business = (
        rows.groupBy("business_id", "first_review_ts")
        .agg(F.sum(before).cast("bigint").alias("before_checkins"), F.sum(F.size("times")).cast("bigint").alias("n"))
        .filter(F.col("n") > 0)
    )
    return per_business.select(
        "business_id", "first_review_ts", "before_checkins",
        (F.col("n") - F.col("before_checkins")).alias("after_checkins"),
        half_up(
            (F.col("before_checkins") - (F.col("n") - F.col("before_checkins"))) * 100 / (F.col("before_checkins") + 1), 2
        ).alias("dropoff_pct"),
    )


def checkin_dropoff_summary(c: DataFrame, r: DataFrame) -> DataFrame:
    d = checkin_dropoff(c, r).withColumn(
        "raw_pct", (F.col("before_checkins") - F.col("after_checkins")) / (F.col("before_checkins") + 1) * 100
    )
    return d.agg(
        F.count(F.lit(1)).alias("business_count"),
        F.avg("raw_pct").alias("avg_dropoff_pct"),
        F.avg("before_checkins").alias("avg_before"),
        F.avg("after_checkins").alias("avg_after"),
    )


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------

CHECKINS_PER_YEAR_SQL = with_clean("visits") + "SELECT year, count(*) AS checkin_count FROM visits GROUP BY year"

TOTAL_CHECKINS_SQL = with_clean("visits") + "SELECT count(*) AS total_checkins FROM visits"

TOP_BUSINESSES_BY_CHECKINS_SQL = with_clean("visits", "clean_businesses") + """
SELECT business_id, b.name, b.city, b.state, count(*) AS total_checkins
FROM visits JOIN clean_businesses b USING (business_id) GROUP BY business_id, b.name, b.city, b.state
ORDER BY total_checkins DESC, business_id LIMIT 50"""

TOP_CITIES_BY_CHECKINS_SQL = with_clean("visits", "clean_businesses") + """
SELECT b.city, count(*) AS total_checkins FROM visits JOIN clean_businesses b USING (business_id)
WHERE b.city IS NOT NULL AND trim(b.city) <> '' GROUP BY b.city ORDER BY total_checkins DESC, b.city LIMIT 10"""

MONTHLY_CHECKIN_GROWTH_SQL = with_clean("visits") + f"""
, lead_ AS (SELECT business_id FROM visits GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 50)
, m AS (SELECT business_id, strftime(checkin_ts, '%Y-%m') AS month, count(*) AS checkin_count
        FROM visits WHERE business_id IN (SELECT business_id FROM lead_) GROUP BY 1, 2)
SELECT business_id, month, checkin_count, prev_count,
       {_r("(checkin_count - prev_count) * 100 / prev_count", 2)} AS growth_pct
FROM (SELECT *, lag(checkin_count) OVER (PARTITION BY business_id ORDER BY month) AS prev_count FROM m)"""

REVIEW_CONVERSION_SQL = with_clean("visits", "clean_reviews") + f"""
, c AS (SELECT business_id, count(*) AS total_checkins FROM visits GROUP BY 1 HAVING count(*) >= 50)
, r AS (SELECT business_id, count(*) AS total_reviews FROM clean_reviews GROUP BY 1)
SELECT business_id, total_checkins, total_reviews, {_r("total_reviews / total_checkins", 4)} AS review_conversion_rate
FROM c JOIN r USING (business_id) ORDER BY total_reviews / total_checkins DESC, business_id LIMIT 20"""

CITY_LEADERBOARD_SQL = with_clean("clean_businesses", "clean_reviews", "visits") + f"""
, r AS (SELECT business_id, count(*) AS rc, {_r("avg(stars)", 3)} AS ar FROM clean_reviews GROUP BY 1)
, c AS (SELECT business_id, count(*) AS cc FROM visits GROUP BY 1)
, base AS (SELECT b.business_id, b.name, b.city, b.state, coalesce(r.rc, 0) AS review_count,
                  coalesce(r.ar, 0.0) AS avg_rating, coalesce(c.cc, 0) AS checkin_count
           FROM clean_businesses b LEFT JOIN r USING (business_id) LEFT JOIN c USING (business_id))
, s AS (SELECT *, {_r('''(percent_rank() OVER (PARTITION BY city ORDER BY review_count)
                  + percent_rank() OVER (PARTITION BY city ORDER BY avg_rating)
                  + percent_rank() OVER (PARTITION BY city ORDER BY checkin_count)) / 3''', 4)} AS score FROM base)
, k AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY score DESC, business_id) AS city_rank FROM s)
SELECT city, state, CAST(city_rank AS INTEGER) AS city_rank, business_id, name, review_count, avg_rating,
       checkin_count, score FROM k WHERE city_rank <= 5"""

_DROPOFF = with_clean("visits", "clean_reviews") + """
, f AS (SELECT business_id, min(review_ts) AS first_review_ts FROM clean_reviews GROUP BY 1)
, d AS (SELECT business_id, first_review_ts, count(*) FILTER (WHERE checkin_ts < first_review_ts) AS before_checkins,
               count(*) FILTER (WHERE checkin_ts >= first_review_ts) AS after_checkins
        FROM visits JOIN f USING (business_id) GROUP BY 1, 2)
"""

CHECKIN_DROPOFF_SQL = _DROPOFF + f"""SELECT business_id, first_review_ts, before_checkins, after_checkins,
       {_r("(before_checkins - after_checkins) * 100 / (before_checkins + 1)", 2)} AS dropoff_pct FROM d"""

CHECKIN_DROPOFF_SUMMARY_SQL = _DROPOFF + """SELECT count(*) AS business_count,
       avg((before_checkins - after_checkins) / (before_checkins + 1) * 100) AS avg_dropoff_pct,
       avg(before_checkins) AS avg_before, avg(after_checkins) AS avg_after FROM d"""

STREAM_DAILY_CHECKINS_SQL = with_clean("visits") + """
SELECT business_id, checkin_date, count(*) AS visits FROM visits GROUP BY 1, 2"""

"""Weather study: one city's restaurant reviews and visits of one year
against that year's daily weather at one station.

The labelled weather is one station-year, at most 366 rows, so it is the
one side that is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import lexicons
from reviewlake.functions.columns import contains_any, exact_mean, half_up
from reviewlake.sources.ingest import rounded as _r
from reviewlake.sources.ingest import with_clean
from reviewlake.operators.checkins import visit_times
from reviewlake.operators.common import pearson, spread_join


def scope_businesses(b: DataFrame, city: str = "Philadelphia", state: str = "PA") -> DataFrame:
    return b.filter(
        (F.col("city") == city) & (F.col("state") == state)
        & F.coalesce(F.lower("categories_text").contains("restaurant"), F.lit(False))
    )


def city_year_scope(b: DataFrame, r: DataFrame, c: DataFrame, city: str = "Philadelphia", state: str = "PA",
                    year: int = 2017) -> DataFrame:
    """Reviews (kind ``review``) and visits (kind ``checkin``) of one city's
    restaurants in one year. Packed check-in rows are narrowed to the scope
    businesses before they are exploded, and the reviews of a busy business
    are dealt over many tasks."""
    ids = scope_businesses(b, city, state).select("business_id")
    lo, hi = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    reviews = spread_join(r.filter(F.col("review_date").between(lo, hi)), ids.distinct(), "business_id", "review_id").select(
        F.lit("review").alias("kind"), "business_id", "review_id", "stars", F.col("review_date").alias("event_date")
    )
    visits = (
        visit_times(c.join(ids, "business_id", "left_semi"))
        .select("business_id", F.explode("times").alias("ts"))
        .select("business_id", F.to_date("ts").alias("event_date"))
        .filter(F.col("event_date").between(lo, hi))
        .select(
            F.lit("checkin").alias("kind"), "business_id", F.lit(None).cast("string").alias("review_id"),
            F.lit(None).cast("int").alias("stars"), "event_date",
        )
    )
    return reviews.unionByName(visits)


def label_weather(obs: DataFrame, station: str = "ST-PHL-01", year: int = 2017, heavy_rain_mm: float = 10.0,
                  heat_c: float = 35.0, cold_c: float = -5.0, wind: float = 10.0) -> DataFrame:
    """Metric units and one label per day: the first true of Heavy Rain,
    Extreme Heat, Extreme Cold, Strong Wind, else Normal."""
    lo, hi = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    days = obs.filter((F.col("station") == station) & F.col("obs_date").between(lo, hi)).select(
        F.col("obs_date").alias("weather_date"),
        half_up((F.col("tmax_f") - 32) * 5 / 9, 1).alias("temp_max_c"),
        half_up((F.col("tmin_f") - 32) * 5 / 9, 1).alias("temp_min_c"),
        half_up(F.col("prcp_in") * 25.4, 2).alias("precip_mm"),
        F.col("awnd").alias("wind_speed"),
    )
    label = (
        F.when(F.col("precip_mm") >= heavy_rain_mm, F.lit("Heavy Rain"))
        .when(F.col("temp_max_c") >= heat_c, F.lit("Extreme Heat"))
        .when(F.col("temp_min_c") <= cold_c, F.lit("Extreme Cold"))
        .when(F.col("wind_speed") >= wind, F.lit("Strong Wind"))
        .otherwise(F.lit("Normal"))
    )
    return days.withColumn("weather_label", label)


def weather_label_counts(w: DataFrame) -> DataFrame:
    return w.groupBy("weather_label").agg(F.count(F.lit(1)).alias("days"))


def daily_reviews_weather(scope: DataFrame, w: DataFrame) -> DataFrame:
    daily = scope.filter(F.col("kind") == "review").groupBy(F.col("event_date").alias("review_date")).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        half_up(F.avg("stars"), 3).alias("avg_stars"),
        F.count_if(F.col("stars") == 1).alias("one_star_count"),
        F.count_if(F.col("stars") == 5).alias("five_star_count"),
    ).withColumn("one_star_pct", half_up(F.col("one_star_count") * 100 / F.col("total_reviews"), 2))
    weather = F.broadcast(w.select(F.col("weather_date").alias("review_date"), "weather_label", "temp_max_c",
                                   "precip_mm", "wind_speed"))
    return daily.join(weather, "review_date").select(
        "review_date", "weather_label", "temp_max_c", "precip_mm", "wind_speed", "total_reviews", "avg_stars",
        "one_star_count", "five_star_count", "one_star_pct",
    )


def ratings_by_weather(daily: DataFrame) -> DataFrame:
    """Per label, unweighted means over days; means of rounded daily values
    are summed as decimals."""
    return daily.groupBy("weather_label").agg(
        F.count(F.lit(1)).alias("days"),
        half_up(F.avg("total_reviews"), 1).alias("avg_daily_reviews"),
        half_up(exact_mean("avg_stars", 3), 3).alias("avg_rating"),
        half_up(exact_mean("one_star_pct", 2), 2).alias("avg_1star_pct"),
    )


def daily_checkins(scope: DataFrame, w: DataFrame) -> DataFrame:
    daily = scope.filter(F.col("kind") == "checkin").groupBy(F.col("event_date").alias("weather_date")).agg(
        F.count(F.lit(1)).alias("daily_checkins")
    )
    return daily.join(F.broadcast(w), "weather_date")


def checkins_by_weather(scope: DataFrame, w: DataFrame) -> DataFrame:
    return daily_checkins(scope, w).groupBy("weather_label").agg(
        F.count(F.lit(1)).alias("days"),
        half_up(F.avg("daily_checkins"), 1).alias("avg_daily_checkins"),
        half_up(F.stddev_samp("daily_checkins"), 1).alias("stddev_checkins"),
    )


def category_checkins_by_weather(scope: DataFrame, b: DataFrame, w: DataFrame, groups=None) -> DataFrame:
    """Mean daily visits at warm, comfort and outdoor food places per label.
    Groups are case-insensitive substrings of the categories and overlap."""
    groups = groups or lexicons.WEATHER_FOOD_GROUPS
    flags = b.select(
        "business_id",
        *[contains_any("categories_text", words, ignore_case=True).cast("int").alias(g) for g, words in groups.items()],
    )
    # Visits are counted per business and day first, so a busy business brings one row a day to the join.
    visits = scope.filter(F.col("kind") == "checkin").groupBy("business_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    per_day = visits.join(flags, "business_id").groupBy(F.col("event_date").alias("weather_date")).agg(
        *[F.sum(F.col(g) * F.col("n")).alias(g) for g in groups]
    )
    names = {"warm": "avg_warm_food", "comfort": "avg_comfort_food", "outdoor": "avg_outdoor_food"}
    return per_day.join(F.broadcast(w), "weather_date").groupBy("weather_label").agg(
        *[half_up(F.avg(g), 1).alias(names.get(g, f"avg_{g}")) for g in groups]
    )


def weather_correlations(daily_reviews: DataFrame, daily_visits: DataFrame) -> DataFrame:
    """Five Pearson values; days with a null on either side drop out."""
    ratings = daily_reviews.agg(
        half_up(pearson("avg_stars", "temp_max_c"), 4).alias("t"),
        half_up(pearson("avg_stars", "precip_mm"), 4).alias("p"),
        half_up(pearson("avg_stars", "wind_speed"), 4).alias("w"),
    )
    visits = daily_visits.agg(
        half_up(pearson("daily_checkins", "temp_max_c"), 4).alias("ct"),
        half_up(pearson("daily_checkins", "precip_mm"), 4).alias("cp"),
    )
    def rows(df, pairs):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.lit(v).alias("weather_var"), F.col(c).alias("correlation"))
            for m, v, c in pairs
        ])).alias("s")).select("s.*")

    return rows(ratings, [("avg_stars", "temp_max_c", "t"), ("avg_stars", "precip_mm", "p"),
                          ("avg_stars", "wind_speed", "w")]).unionByName(
        rows(visits, [("daily_checkins", "temp_max_c", "ct"), ("daily_checkins", "precip_mm", "cp")])
    )


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------

_WEATHER = with_clean("clean_businesses", "clean_reviews", "visits", "observations") + f"""
, scope_b AS (SELECT business_id FROM clean_businesses WHERE city = 'Philadelphia' AND state = 'PA'
              AND contains(lower(categories_text), 'restaurant'))
, scope AS (SELECT 'review' AS kind, business_id, review_id, stars, review_date AS event_date FROM clean_reviews
            WHERE business_id IN (SELECT business_id FROM scope_b) AND year(review_date) = 2017
            UNION ALL
            SELECT 'checkin', business_id, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), checkin_date FROM visits
            WHERE business_id IN (SELECT business_id FROM scope_b) AND year(checkin_date) = 2017)
, w0 AS (SELECT obs_date AS weather_date, {_r("(tmax_f - 32) * 5 / 9", 1)} AS temp_max_c,
                {_r("(tmin_f - 32) * 5 / 9", 1)} AS temp_min_c, {_r("prcp_in * 25.4", 2)} AS precip_mm,
                awnd AS wind_speed FROM observations WHERE station = 'ST-PHL-01' AND year(obs_date) = 2017)
, w AS (SELECT *, CASE WHEN precip_mm >= 10 THEN 'Heavy Rain' WHEN temp_max_c >= 35 THEN 'Extreme Heat'
                       WHEN temp_min_c <= -5 THEN 'Extreme Cold' WHEN wind_speed >= 10 THEN 'Strong Wind'
                       ELSE 'Normal' END AS weather_label FROM w0)
, daily AS (SELECT d.review_date, w.weather_label, w.temp_max_c, w.precip_mm, w.wind_speed, d.total_reviews,
                   d.avg_stars, d.one_star_count, d.five_star_count, d.one_star_pct
            FROM (SELECT event_date AS review_date, count(*) AS total_reviews, {_r("avg(stars)", 3)} AS avg_stars,
                         count(*) FILTER (WHERE stars = 1) AS one_star_count,
                         count(*) FILTER (WHERE stars = 5) AS five_star_count,
                         {_r("count(*) FILTER (WHERE stars = 1) * 100 / count(*)", 2)} AS one_star_pct
                  FROM scope WHERE kind = 'review' GROUP BY 1) d
            JOIN w ON w.weather_date = d.review_date)
, dc AS (SELECT w.*, c.daily_checkins FROM (SELECT event_date, count(*) AS daily_checkins FROM scope
          WHERE kind = 'checkin' GROUP BY 1) c JOIN w ON w.weather_date = c.event_date)
"""

CITY_YEAR_SCOPE_SQL = _WEATHER + "SELECT * FROM scope"

LABEL_WEATHER_SQL = _WEATHER + """SELECT weather_date, temp_max_c, temp_min_c, precip_mm, wind_speed, weather_label
FROM w"""

WEATHER_LABEL_COUNTS_SQL = _WEATHER + "SELECT weather_label, count(*) AS days FROM w GROUP BY 1"

DAILY_REVIEWS_WEATHER_SQL = _WEATHER + "SELECT * FROM daily"

RATINGS_BY_WEATHER_SQL = _WEATHER + f"""
SELECT weather_label, count(*) AS days, {_r("avg(total_reviews)", 1)} AS avg_daily_reviews,
       {_r("avg(CAST(avg_stars AS DECIMAL(20, 3)))", 3)} AS avg_rating,
       {_r("avg(CAST(one_star_pct AS DECIMAL(20, 2)))", 2)} AS avg_1star_pct FROM daily GROUP BY 1"""

WEATHER_MOOD_STUDY_SQL = RATINGS_BY_WEATHER_SQL

CHECKINS_BY_WEATHER_SQL = _WEATHER + f"""
SELECT weather_label, count(*) AS days, {_r("avg(daily_checkins)", 1)} AS avg_daily_checkins,
       {_r("stddev_samp(daily_checkins)", 1)} AS stddev_checkins FROM dc GROUP BY 1"""

_GROUP = "(contains(lower(categories_text), '{}') OR contains(lower(categories_text), '{}') OR " \
         "contains(lower(categories_text), '{}') OR contains(lower(categories_text), '{}'))"

CATEGORY_CHECKINS_BY_WEATHER_SQL = _WEATHER + f"""
, g AS (SELECT business_id, CASE WHEN {_GROUP.format('soup', 'hot pot', 'ramen', 'pho')} THEN 1 ELSE 0 END AS warm,
               CASE WHEN {_GROUP.format('pizza', 'burgers', 'fast food', 'sandwiches')} THEN 1 ELSE 0 END AS comfort,
               CASE WHEN {_GROUP.format('ice cream', 'food trucks', 'salad', 'juice bars')} THEN 1 ELSE 0 END AS outdoor
        FROM clean_businesses)
, perday AS (SELECT s.event_date, sum(warm) AS warm, sum(comfort) AS comfort, sum(outdoor) AS outdoor
             FROM scope s JOIN g USING (business_id) WHERE s.kind = 'checkin' GROUP BY 1)
SELECT w.weather_label, {_r("avg(warm)", 1)} AS avg_warm_food, {_r("avg(comfort)", 1)} AS avg_comfort_food,
       {_r("avg(outdoor)", 1)} AS avg_outdoor_food
FROM perday JOIN w ON w.weather_date = perday.event_date GROUP BY 1"""


def _corr(y: str, x: str, src: str) -> str:
    c = (f"(SELECT CASE WHEN regr_sxx({y}, {x}) = 0 OR regr_syy({y}, {x}) = 0 THEN NULL "
         f"ELSE regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END FROM {src})")
    return _r(c, 4)


WEATHER_CORRELATIONS_SQL = _WEATHER + f"""
SELECT 'avg_stars' AS measure, 'temp_max_c' AS weather_var, {_corr("avg_stars", "temp_max_c", "daily")} AS correlation
UNION ALL SELECT 'avg_stars', 'precip_mm', {_corr("avg_stars", "precip_mm", "daily")}
UNION ALL SELECT 'avg_stars', 'wind_speed', {_corr("avg_stars", "wind_speed", "daily")}
UNION ALL SELECT 'daily_checkins', 'temp_max_c', {_corr("daily_checkins", "temp_max_c", "dc")}
UNION ALL SELECT 'daily_checkins', 'precip_mm', {_corr("daily_checkins", "precip_mm", "dc")}"""

"""Neighbourhood-income study: businesses matched to census median income
by ZIP code. ZIP incomes are bounded by the number of US ZIP areas (about
33,000), so Spark broadcasts that side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.columns import half_up
from reviewlake.sources.ingest import rounded as _r
from reviewlake.sources.ingest import with_clean
from reviewlake.operators.common import top

LEVELS = ("Low Income", "Middle Income", "High Income", "Very High Income")


def income_level(income, bounds=(40000, 75000, 120000)):
    lo, mid, hi = bounds
    return (
        F.when(income < lo, F.lit(LEVELS[0]))
        .when(income < mid, F.lit(LEVELS[1]))
        .when(income < hi, F.lit(LEVELS[2]))
        .otherwise(F.lit(LEVELS[3]))
    )


def business_income(b: DataFrame, incomes: DataFrame, bounds=(40000, 75000, 120000)) -> DataFrame:
    zipped = b.filter(F.col("postal_code").isNotNull()).withColumn("zip_code", F.substring("postal_code", 1, 5))
    joined = zipped.join(incomes.select("zip_code", "median_income"), "zip_code")
    return joined.select(
        "business_id", "name", "city", "state", "zip_code", "median_income",
        income_level(F.col("median_income"), bounds).alias("income_level"), "stars", "review_count", "is_open",
        F.col("categories_text").alias("categories"),
    )


def income_level_counts(bi: DataFrame) -> DataFrame:
    return bi.groupBy("income_level").agg(F.count(F.lit(1)).alias("business_count"))


def top_income_zips(incomes: DataFrame, n: int = 10) -> DataFrame:
    return top(incomes.select("zip_code", "median_income"), n, F.desc("median_income"), F.asc("zip_code"))


def survival_by_income(bi: DataFrame, category: str | None = None) -> DataFrame:
    if category is not None:
        bi = bi.filter(F.col("categories").contains(category))
    return bi.groupBy("income_level").agg(
        F.count(F.lit(1)).alias("total_businesses"),
        F.count_if(F.col("is_open") == 1).alias("open_businesses"),
        F.count_if(F.col("is_open") == 0).alias("closed_businesses"),
        half_up(F.avg("stars"), 2).alias("avg_stars"),
        half_up(F.avg("review_count"), 2).alias("avg_reviews"),
    ).withColumn(
        "survival_rate_pct", half_up(F.col("open_businesses") * 100 / F.col("total_businesses"), 2)
    )


def ratings_by_income(bi: DataFrame, category: str = "Restaurant") -> DataFrame:
    return bi.filter(F.col("categories").contains(category)).groupBy("income_level").agg(
        F.count(F.lit(1)).alias("restaurant_count"),
        half_up(F.avg("stars"), 2).alias("avg_stars"),
        half_up(F.avg("review_count"), 2).alias("avg_review_count"),
        half_up(F.avg("median_income"), 0).alias("avg_zip_income"),
    )


def _yearly_by_level(r: DataFrame, bi: DataFrame, from_year: int) -> DataFrame:
    """Reviews reduced to (business, year) sums before meeting the matched
    businesses, then rolled up per year and level."""
    per = r.filter(F.col("review_date") >= F.lit(f"{from_year}-01-01").cast("date")).groupBy(
        "business_id", F.year("review_date").alias("year")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    return per.join(bi.select("business_id", "income_level"), "business_id").groupBy("year", "income_level").agg(
        F.sum("n").cast("bigint").alias("review_count"), F.sum("s").alias("s")
    )


def review_volume_by_income(r: DataFrame, bi: DataFrame, from_year: int = 2015) -> DataFrame:
    return _yearly_by_level(r, bi, from_year).select(
        "year", "income_level", "review_count", half_up(F.col("s") / F.col("review_count"), 2).alias("avg_rating")
    )


def review_volume_matrix(r: DataFrame, bi: DataFrame, from_year: int = 2015) -> DataFrame:
    names = ["low_income", "middle_income", "high_income", "very_high_income"]
    wide = _yearly_by_level(r, bi, from_year).groupBy("year").pivot("income_level", list(LEVELS)).agg(
        F.sum("review_count")
    )
    return wide.select(
        "year", *[F.coalesce(F.col(f"`{lvl}`"), F.lit(0)).cast("bigint").alias(nm) for lvl, nm in zip(LEVELS, names)]
    )


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------

_INCOME = with_clean("clean_businesses", "zip_incomes", "clean_reviews") + """
, bi AS (SELECT b.business_id, b.name, b.city, b.state, z.zip_code, z.median_income,
                CASE WHEN z.median_income < 40000 THEN 'Low Income' WHEN z.median_income < 75000 THEN 'Middle Income'
                     WHEN z.median_income < 120000 THEN 'High Income' ELSE 'Very High Income' END AS income_level,
                b.stars, b.review_count, b.is_open, b.categories_text AS categories
         FROM clean_businesses b JOIN zip_incomes z ON substr(b.postal_code, 1, 5) = z.zip_code
         WHERE b.postal_code IS NOT NULL)
, vol AS (SELECT CAST(year(r.review_date) AS INTEGER) AS year, bi.income_level, count(*) AS review_count,
                 avg(r.stars) AS a FROM clean_reviews r JOIN bi USING (business_id)
          WHERE year(r.review_date) >= 2015 GROUP BY 1, 2)
"""

BUSINESS_INCOME_SQL = _INCOME + "SELECT * FROM bi"

INCOME_LEVEL_COUNTS_SQL = _INCOME + "SELECT income_level, count(*) AS business_count FROM bi GROUP BY 1"

TOP_INCOME_ZIPS_SQL = _INCOME + "SELECT zip_code, median_income FROM zip_incomes ORDER BY median_income DESC, zip_code LIMIT 10"

SURVIVAL_BY_INCOME_SQL = _INCOME + f"""
SELECT income_level, count(*) AS total_businesses, count(*) FILTER (WHERE is_open = 1) AS open_businesses,
       count(*) FILTER (WHERE is_open = 0) AS closed_businesses, {_r("avg(stars)", 2)} AS avg_stars,
       {_r("avg(review_count)", 2)} AS avg_reviews,
       {_r("count(*) FILTER (WHERE is_open = 1) * 100 / count(*)", 2)} AS survival_rate_pct FROM bi GROUP BY 1"""

INCOME_SURVIVAL_STUDY_SQL = SURVIVAL_BY_INCOME_SQL

RATINGS_BY_INCOME_SQL = _INCOME + f"""
SELECT income_level, count(*) AS restaurant_count, {_r("avg(stars)", 2)} AS avg_stars,
       {_r("avg(review_count)", 2)} AS avg_review_count, {_r("avg(median_income)", 0)} AS avg_zip_income
FROM bi WHERE contains(categories, 'Restaurant') GROUP BY 1"""

REVIEW_VOLUME_BY_INCOME_SQL = _INCOME + f"""
SELECT year, income_level, review_count, {_r("a", 2)} AS avg_rating FROM vol"""

REVIEW_VOLUME_MATRIX_SQL = _INCOME + """
SELECT year, CAST(coalesce(sum(review_count) FILTER (WHERE income_level = 'Low Income'), 0) AS BIGINT) AS low_income,
       CAST(coalesce(sum(review_count) FILTER (WHERE income_level = 'Middle Income'), 0) AS BIGINT) AS middle_income,
       CAST(coalesce(sum(review_count) FILTER (WHERE income_level = 'High Income'), 0) AS BIGINT) AS high_income,
       CAST(coalesce(sum(review_count) FILTER (WHERE income_level = 'Very High Income'), 0) AS BIGINT) AS very_high_income
FROM vol GROUP BY year"""

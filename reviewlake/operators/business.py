"""Business, rating and review-activity analyses.

``b`` is the clean business table of ``ReviewTables.businesses`` (it keeps
the raw ``categories_text`` beside the parsed ``categories`` list) and ``r``
the clean reviews. Reviews are always aggregated down to one row per
business (or business and day) before they meet the business table, so the
join input is small and a hot business is reduced map-side first.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.columns import half_up
from reviewlake.sources.ingest import rounded as _r
from reviewlake.sources.ingest import with_clean
from reviewlake.operators.common import (
    AMERICAN,
    CHINESE,
    MEXICAN,
    cuisine_all,
    cuisine_first_broad,
    cuisine_first_strict,
    pearson,
    stack_counts,
    strict_american,
    top,
)


def business_categories(b: DataFrame) -> DataFrame:
    """One row per business and distinct trimmed category."""
    return b.select("business_id", F.explode("categories").alias("category"))


def top_cities(b: DataFrame, n: int = 10, keys: tuple[str, ...] = ("city", "state")) -> DataFrame:
    """Businesses per exact city and state text."""
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("merchant_count"))
    return top(counts, n, F.desc("merchant_count"), *[F.asc_nulls_last(k) for k in keys])


def top_states(b: DataFrame, n: int = 5) -> DataFrame:
    counts = b.groupBy("state").agg(F.count(F.lit(1)).alias("merchant_count"))
    return top(counts, n, F.desc("merchant_count"), F.asc_nulls_last("state"))


def top_chains(b: DataFrame, n: int = 20) -> DataFrame:
    """Locations per exact business name."""
    counts = b.groupBy("name").agg(F.count(F.lit(1)).alias("location_count"))
    return top(counts, n, F.desc("location_count"), F.asc_nulls_last("name"))


def top_chains_rated(b: DataFrame, n: int = 20) -> DataFrame:
    named = b.filter(F.col("name").isNotNull() & (F.trim("name") != "") & F.col("state").isNotNull())
    agg = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("merchant_count"), half_up(F.avg("stars"), 2).alias("average_rating")
    )
    return top(agg, n, F.desc("merchant_count"), F.desc("average_rating"), F.asc("name"))


def top_five_star_businesses(r: DataFrame, b: DataFrame, n: int = 20) -> DataFrame:
    counts = r.filter(F.col("stars") == 5).groupBy("business_id").agg(F.count(F.lit(1)).alias("five_star_count"))
    joined = counts.join(b.select("business_id", "name", "city", "state"), "business_id")
    ranked = top(joined, n, F.desc("five_star_count"), F.asc("business_id"))
    return ranked.select("business_id", "name", "city", "state", "five_star_count")


def category_frequency(b: DataFrame, n: int = 10) -> DataFrame:
    counts = business_categories(b).groupBy("category").agg(F.count(F.lit(1)).alias("category_count"))
    return top(counts, n, F.desc("category_count"), F.asc("category"))


def distinct_category_count(b: DataFrame) -> DataFrame:
    return business_categories(b).agg(F.count_distinct("category").alias("distinct_categories"))


def category_pairs(b: DataFrame, n: int = 10) -> DataFrame:
    """Unordered category pairs formed inside each business's own list (no
    self-join): sort the distinct list, pair each item with the later ones."""
    cats = F.array_sort("categories")
    pairs = F.flatten(
        F.transform(
            cats,
            lambda x, i: F.transform(F.slice(cats, i + 2, F.size(cats)), lambda y: F.struct(x.alias("c1"), y.alias("c2"))),
        )
    )
    exploded = b.filter(F.size("categories") > 1).select(F.explode(pairs).alias("p"))
    counts = exploded.groupBy(F.col("p.c1").alias("category_1"), F.col("p.c2").alias("category_2")).agg(
        F.count(F.lit(1)).alias("co_occurrence_count")
    )
    return top(counts, n, F.desc("co_occurrence_count"), F.asc("category_1"), F.asc("category_2"))


def cuisine_tags(b: DataFrame) -> DataFrame:
    """Chinese, Mexican or American tags under the three rule sets, in one scan."""
    text = F.col("categories_text")
    tags = F.concat(
        F.array(
            F.struct(F.lit("first_broad").alias("rule_set"), cuisine_first_broad(text).alias("cuisine")),
            F.struct(F.lit("first_strict").alias("rule_set"), cuisine_first_strict(text).alias("cuisine")),
        ),
        F.transform(F.coalesce(cuisine_all(text), F.array().cast("array<string>")),
                    lambda c: F.struct(F.lit("all").alias("rule_set"), c.alias("cuisine"))),
    )
    return (
        b.select("business_id", F.explode(tags).alias("t"))
        .select("business_id", "t.rule_set", "t.cuisine")
        .filter(F.col("cuisine").isNotNull())
    )


def _cuisine_flags(b: DataFrame):
    text = F.coalesce(F.col("categories_text"), F.lit(""))
    return text.contains(CHINESE), text.contains(MEXICAN), strict_american(text)


def category_bundles(b: DataFrame, min_share: float = 0.005, min_size: int = 3) -> DataFrame:
    """Sets of categories that at least two businesses, and ``min_share`` of all, carry together.

    Categories too rare for a bundle are dropped first, and businesses are then dealt by their rarest categories, so a
    bundle is counted without forming all sets of a business's categories."""
    n = b.count()
    if not n:
        return b.sparkSession.createDataFrame([], "bundle string, size int, business_count bigint, share double")
    # Slightly below the smallest count allowed, so that rounding loses no bundle.
    least = max(2.0, min_share * n) - 0.001
    found = FPGrowth(itemsCol="categories", minSupport=least / n).fit(b.select("categories")).freqItemsets
    share = F.col("freq") / F.lit(n)
    return found.filter((F.size("items") >= min_size) & (share >= min_share)).select(
        F.array_join(F.array_sort("items"), ", ").alias("bundle"), F.size("items").alias("size"),
        F.col("freq").alias("business_count"), share.alias("share"),
    )


def cuisine_business_counts(b: DataFrame) -> DataFrame:
    """Exactly three rows; groups overlap."""
    ch, mx, am = _cuisine_flags(b)
    wide = b.agg(F.count_if(ch).alias("c"), F.count_if(mx).alias("m"), F.count_if(am).alias("a"))
    return stack_counts(wide, "cuisine", "business_count", [(CHINESE, "c"), (MEXICAN, "m"), (AMERICAN, "a")])


def cuisine_review_totals(b: DataFrame) -> DataFrame:
    """Sum of stored review counts of each overlapping group."""
    ch, mx, am = _cuisine_flags(b)

    def total(flag):
        return F.coalesce(F.sum(F.when(flag, F.col("review_count"))), F.lit(0)).cast("bigint")

    wide = b.agg(total(ch).alias("c"), total(mx).alias("m"), total(am).alias("a"))
    return stack_counts(wide, "cuisine", "total_reviews", [(CHINESE, "c"), (MEXICAN, "m"), (AMERICAN, "a")])


def cuisine_star_distribution(b: DataFrame) -> DataFrame:
    tagged = b.select(cuisine_first_broad(F.col("categories_text")).alias("cuisine"), "stars")
    return (
        tagged.filter(F.col("cuisine").isNotNull())
        .groupBy("cuisine", "stars")
        .agg(F.count(F.lit(1)).alias("business_count"))
    )


def polarizing_businesses(r: DataFrame, b: DataFrame, min_reviews: int = 100, n: int = 20) -> DataFrame:
    stats = (
        r.groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("stars").alias("s"), F.sum(F.col("stars") * F.col("stars")).alias("s2"))
        .filter(F.col("review_count") >= min_reviews)
        # From whole-number sums, so that equal spreads are equal numbers.
        .withColumn("avg", F.col("s") / F.col("review_count"))
        .withColumn(
            "sd",
            F.when(F.col("review_count") > 1, F.sqrt(
                (F.col("review_count") * F.col("s2") - F.col("s") * F.col("s"))
                / (F.col("review_count") * (F.col("review_count") - 1))
            )),
        )
    )
    joined = stats.join(b.select("business_id", "name", "city", "state"), "business_id")
    ranked = top(joined, n, F.desc_nulls_last("sd"), F.asc("business_id"))
    return ranked.select(
        "business_id", "name", "city", "state", "review_count",
        half_up("avg", 2).alias("avg_stars"), half_up("sd", 3).alias("rating_stddev"),
    )


def turnaround_businesses(r: DataFrame, b: DataFrame, as_of=None, days: int = 365, min_gain: float = 1.0,
                          min_recent: int = 5) -> DataFrame:
    """Businesses whose last ``days`` beat their all-time mean by ``min_gain``.
    ``as_of`` defaults to the latest review date, planned as a scalar
    subquery so no value travels through the Python driver."""
    as_of_col = F.lit(as_of).cast("date") if as_of is not None else r.select(F.max("review_date")).scalar()
    dated = r.filter(F.col("review_date") <= as_of_col)
    recent = F.datediff(as_of_col, F.col("review_date")) <= days
    stats = dated.groupBy("business_id").agg(
        F.sum("stars").alias("s"), F.count("stars").alias("n"),
        F.sum(F.when(recent, F.col("stars"))).alias("recent_s"),
        F.count(F.when(recent, F.lit(1))).alias("recent_count"),
    )
    # The gain over a common denominator, in whole numbers: a gain of exactly min_gain counts.
    base = F.col("n") * F.col("recent_count")
    gain = F.col("recent_s") * F.col("n") - F.col("s") * F.col("recent_count")
    stats = stats.filter((F.col("recent_count") >= min_recent) & (gain >= min_gain * base)).select(
        "business_id", "recent_count", (F.col("s") / F.col("n")).alias("h"),
        (F.col("recent_s") / F.col("recent_count")).alias("rc"), (gain / base).alias("gain"),
    )
    joined = stats.join(b.select("business_id", "name", "city", "state"), "business_id")
    return joined.select(
        "business_id", "name", "city", "state",
        half_up("h", 2).alias("historical_avg"), half_up("rc", 2).alias("recent_avg"),
        half_up("gain", 2).alias("improvement"), "recent_count",
    )


def search_businesses(b: DataFrame, category: str | None = "mexican", city: str | None = "philadelphia",
                      reviews_over: int | None = 500, open_only: bool = False, n: int = 5,
                      order_by: str = "rating") -> DataFrame:
    """Case-insensitive business search. ``order_by="rating"`` sorts by stars
    then review count; ``"reviews"`` by review count alone."""
    cond = F.lit(True)
    if category is not None:
        cond = cond & F.coalesce(F.lower("categories_text").contains(category.lower()), F.lit(False))
    if city is not None:
        cond = cond & (F.lower("city") == city.lower())
    if reviews_over is not None:
        cond = cond & (F.col("review_count") > reviews_over)
    if open_only:
        cond = cond & (F.col("is_open") == 1)
    order = [F.desc("stars"), F.desc("review_count")] if order_by == "rating" else [F.desc("review_count")]
    hits = b.filter(cond).select("business_id", "name", "city", "stars", "review_count")
    return top(hits, n, *order, F.asc("business_id"))


# --- ratings -----------------------------------------------------------------


def top_rated_cities(b: DataFrame, min_businesses: int = 10, n: int = 10) -> DataFrame:
    named = b.filter(F.col("city").isNotNull() & (F.trim("city") != ""))
    agg = named.groupBy("city").agg(
        half_up(F.avg("stars"), 2).alias("avg_rating"), F.count(F.lit(1)).alias("business_count")
    ).filter(F.col("business_count") >= min_businesses)
    return top(agg, n, F.desc("avg_rating"), F.desc("business_count"), F.asc("city"))


def weekend_vs_weekday(r: DataFrame, b: DataFrame, category: str = "Nightlife") -> DataFrame:
    scope = b.filter(F.col("categories_text").contains(category)).select("business_id")
    day_type = F.when(F.dayofweek("review_date").isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    # Reviews are counted per business first, so a busy one brings two rows to the join.
    per_business = r.groupBy("business_id", day_type.alias("day_type")).agg(
        F.sum("stars").alias("stars"), F.count(F.lit(1)).alias("n")
    )
    return (
        per_business.join(scope, "business_id", "left_semi")
        .groupBy("day_type")
        .agg(half_up(F.sum("stars") / F.sum("n"), 2).alias("average_rating"), F.sum("n").alias("review_count"))
    )


def _peer_differentials(b: DataFrame) -> DataFrame:
    """Business stars against the mean of its exact (city, category) group.
    Group means come from an aggregate joined back on the group key rather
    than a window, so a huge city-category group is reduced map-side."""
    rows = b.filter(F.col("city").isNotNull()).select(
        "business_id", "name", "city", "stars", F.explode("categories").alias("category")
    )
    means = rows.groupBy("city", "category").agg(half_up(F.avg("stars"), 2).alias("category_avg_stars"))
    return rows.join(means, ["city", "category"]).select(
        "business_id", "name", "city", "category", "stars", "category_avg_stars",
        half_up(F.col("stars") - F.col("category_avg_stars"), 2).alias("rating_differential"),
    )


def above_peer_rating(b: DataFrame, n: int = 20) -> DataFrame:
    d = _peer_differentials(b).filter(F.col("rating_differential") > 0)
    return top(d, n, F.desc("rating_differential"), F.asc("business_id"), F.asc("category"))


def below_peer_rating(b: DataFrame, n: int = 20) -> DataFrame:
    d = _peer_differentials(b).filter(F.col("rating_differential") < 0)
    return top(d, n, F.asc("rating_differential"), F.asc("business_id"), F.asc("category"))


def star_distribution(r: DataFrame) -> DataFrame:
    return r.groupBy("stars").agg(F.count(F.lit(1)).alias("review_count"))


def length_rating_correlation(r: DataFrame) -> DataFrame:
    used = r.filter(F.col("text").isNotNull())
    return used.agg(
        half_up(pearson(F.length("text").cast("double"), F.col("stars").cast("double")), 4).alias("correlation"),
        F.count(F.lit(1)).alias("review_count"),
    )


# --- review activity ---------------------------------------------------------


def reviews_per_year(r: DataFrame) -> DataFrame:
    return r.groupBy(F.year("review_date").alias("year")).agg(F.count(F.lit(1)).alias("review_count"))


def top_reviewers_per_year(r: DataFrame, u: DataFrame, k: int = 10) -> DataFrame:
    """Dense rank of yearly review counts; the ``rank <= k`` filter lets
    Spark cut each partition to its top ranks before the shuffle by year."""
    from pyspark.sql import Window

    yearly = r.groupBy(F.year("review_date").alias("year"), "user_id").agg(F.count(F.lit(1)).alias("yearly_count"))
    w = Window.partitionBy("year").orderBy(F.desc("yearly_count"))
    ranked = yearly.withColumn("rank", F.dense_rank().over(w)).filter(F.col("rank") <= k)
    names = u.select("user_id", F.col("name").alias("user_name"))
    return ranked.join(names, "user_id", "left").select(
        "year", "user_id", "user_name", "yearly_count", F.col("rank").cast("int").alias("rank")
    )


def review_vote_counts(r: DataFrame) -> DataFrame:
    return r.agg(
        F.count_if(F.coalesce(F.col("useful") > 0, F.lit(False))).alias("useful_reviews"),
        F.count_if(F.coalesce(F.col("funny") > 0, F.lit(False))).alias("funny_reviews"),
        F.count_if(F.coalesce(F.col("cool") > 0, F.lit(False))).alias("cool_reviews"),
        F.count(F.lit(1)).alias("total_reviews"),
    )


def cuisine_seasonality(r: DataFrame, b: DataFrame) -> DataFrame:
    """Reviews per cuisine and calendar month, counted per business and
    month first so the join sees one row per business-month."""
    tagged = b.select("business_id", cuisine_first_strict(F.col("categories_text")).alias("cuisine")).filter(
        F.col("cuisine").isNotNull()
    )
    monthly = r.groupBy("business_id", F.month("review_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    return (
        monthly.join(tagged, "business_id")
        .groupBy("cuisine", "month")
        .agg(F.sum("n").cast("bigint").alias("review_count"))
    )


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------


TOP_CITIES_SQL = with_clean("clean_businesses") + """
SELECT city, state, count(*) AS merchant_count FROM clean_businesses GROUP BY city, state
ORDER BY merchant_count DESC, city ASC NULLS LAST, state ASC NULLS LAST LIMIT 10"""

TOP_STATES_SQL = with_clean("clean_businesses") + """
SELECT state, count(*) AS merchant_count FROM clean_businesses GROUP BY state
ORDER BY merchant_count DESC, state ASC NULLS LAST LIMIT 5"""

TOP_CHAINS_SQL = with_clean("clean_businesses") + """
SELECT name, count(*) AS location_count FROM clean_businesses GROUP BY name
ORDER BY location_count DESC, name ASC NULLS LAST LIMIT 20"""

TOP_CHAINS_RATED_SQL = with_clean("clean_businesses") + f"""
SELECT name, count(*) AS merchant_count, {_r("avg(stars)", 2)} AS average_rating FROM clean_businesses
WHERE name IS NOT NULL AND trim(name) <> '' AND state IS NOT NULL GROUP BY name
ORDER BY merchant_count DESC, average_rating DESC, name LIMIT 20"""

TOP_FIVE_STAR_BUSINESSES_SQL = with_clean("clean_reviews", "clean_businesses") + """
SELECT business_id, b.name, b.city, b.state, count(*) AS five_star_count
FROM clean_reviews r JOIN clean_businesses b USING (business_id) WHERE r.stars = 5
GROUP BY business_id, b.name, b.city, b.state ORDER BY five_star_count DESC, business_id LIMIT 20"""

BUSINESS_CATEGORIES_SQL = with_clean("business_categories") + "SELECT * FROM business_categories"

CATEGORY_FREQUENCY_SQL = with_clean("business_categories") + """
SELECT category, count(*) AS category_count FROM business_categories GROUP BY category
ORDER BY category_count DESC, category LIMIT 10"""

DISTINCT_CATEGORY_COUNT_SQL = with_clean("business_categories") + """
SELECT count(DISTINCT category) AS distinct_categories FROM business_categories"""

CATEGORY_PAIRS_SQL = with_clean("business_categories") + """
SELECT a.category AS category_1, b.category AS category_2, count(*) AS co_occurrence_count
FROM business_categories a JOIN business_categories b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10"""

_STRICT_AM = "(contains(categories_text, 'American (Traditional)') OR contains(categories_text, 'American (New)'))"

CUISINE_TAGS_SQL = with_clean("clean_businesses") + f"""
SELECT business_id, rule_set, cuisine FROM (
  SELECT business_id, 'first_broad' AS rule_set, CASE WHEN contains(categories_text, 'Chinese') THEN 'Chinese'
    WHEN contains(categories_text, 'American') THEN 'American' WHEN contains(categories_text, 'Mexican') THEN 'Mexican' END AS cuisine
  FROM clean_businesses
  UNION ALL
  SELECT business_id, 'first_strict', CASE WHEN contains(categories_text, 'Chinese') THEN 'Chinese'
    WHEN contains(categories_text, 'Mexican') THEN 'Mexican' WHEN {_STRICT_AM} THEN 'American' END FROM clean_businesses
  UNION ALL SELECT business_id, 'all', 'Chinese' FROM clean_businesses WHERE contains(categories_text, 'Chinese')
  UNION ALL SELECT business_id, 'all', 'Mexican' FROM clean_businesses WHERE contains(categories_text, 'Mexican')
  UNION ALL SELECT business_id, 'all', 'American' FROM clean_businesses WHERE {_STRICT_AM}
) WHERE cuisine IS NOT NULL"""

CUISINE_BUSINESS_COUNTS_SQL = with_clean("clean_businesses") + f"""
SELECT 'Chinese' AS cuisine, count(*) FILTER (WHERE contains(categories_text, 'Chinese')) AS business_count FROM clean_businesses
UNION ALL SELECT 'Mexican', count(*) FILTER (WHERE contains(categories_text, 'Mexican')) FROM clean_businesses
UNION ALL SELECT 'American', count(*) FILTER (WHERE {_STRICT_AM}) FROM clean_businesses"""

CUISINE_REVIEW_TOTALS_SQL = with_clean("clean_businesses") + f"""
SELECT 'Chinese' AS cuisine, CAST(coalesce(sum(review_count) FILTER (WHERE contains(categories_text, 'Chinese')), 0) AS BIGINT)
  AS total_reviews FROM clean_businesses
UNION ALL SELECT 'Mexican', CAST(coalesce(sum(review_count) FILTER (WHERE contains(categories_text, 'Mexican')), 0) AS BIGINT)
  FROM clean_businesses
UNION ALL SELECT 'American', CAST(coalesce(sum(review_count) FILTER (WHERE {_STRICT_AM}), 0) AS BIGINT) FROM clean_businesses"""

CUISINE_STAR_DISTRIBUTION_SQL = with_clean("clean_businesses") + """
SELECT cuisine, stars, count(*) AS business_count FROM (
  SELECT CASE WHEN contains(categories_text, 'Chinese') THEN 'Chinese' WHEN contains(categories_text, 'American') THEN 'American'
    WHEN contains(categories_text, 'Mexican') THEN 'Mexican' END AS cuisine, stars FROM clean_businesses)
WHERE cuisine IS NOT NULL GROUP BY cuisine, stars"""

POLARIZING_BUSINESSES_SQL = with_clean("clean_reviews", "clean_businesses") + f"""
SELECT business_id, b.name, b.city, b.state, s.review_count, {_r("s.a", 2)} AS avg_stars, {_r("s.sd", 3)} AS rating_stddev
FROM (SELECT business_id, count(*) AS review_count, avg(stars) AS a, stddev_samp(stars) AS sd
      FROM clean_reviews GROUP BY business_id HAVING count(*) >= 100) s
JOIN clean_businesses b USING (business_id) ORDER BY s.sd DESC NULLS LAST, business_id LIMIT 20"""

TURNAROUND_BUSINESSES_SQL = with_clean("clean_reviews", "clean_businesses") + f"""
, latest AS (SELECT max(review_date) AS d FROM clean_reviews)
, s AS (SELECT business_id, avg(stars) AS h, avg(stars) FILTER (WHERE latest.d - review_date <= 365) AS rc,
               count(*) FILTER (WHERE latest.d - review_date <= 365) AS recent_count
        FROM clean_reviews, latest WHERE review_date <= latest.d GROUP BY business_id)
SELECT business_id, b.name, b.city, b.state, {_r("h", 2)} AS historical_avg, {_r("rc", 2)} AS recent_avg,
       {_r("rc - h", 2)} AS improvement, recent_count
FROM s JOIN clean_businesses b USING (business_id) WHERE recent_count >= 5 AND rc - h >= 1.0"""

SEARCH_BUSINESSES_SQL = with_clean("clean_businesses") + """
SELECT business_id, name, city, stars, review_count FROM clean_businesses
WHERE contains(lower(categories_text), 'mexican') AND lower(city) = 'philadelphia' AND review_count > 500
ORDER BY stars DESC, review_count DESC, business_id LIMIT 5"""

TOP_RATED_CITIES_SQL = with_clean("clean_businesses") + f"""
SELECT city, {_r("avg(stars)", 2)} AS avg_rating, count(*) AS business_count FROM clean_businesses
WHERE city IS NOT NULL AND trim(city) <> '' GROUP BY city HAVING count(*) >= 10
ORDER BY avg_rating DESC, business_count DESC, city LIMIT 10"""

WEEKEND_VS_WEEKDAY_SQL = with_clean("clean_reviews", "clean_businesses") + f"""
SELECT CASE WHEN dayofweek(review_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       {_r("avg(stars)", 2)} AS average_rating, count(*) AS review_count
FROM clean_reviews WHERE business_id IN (SELECT business_id FROM clean_businesses WHERE contains(categories_text, 'Nightlife'))
GROUP BY 1"""

_PEER = with_clean("clean_businesses", "business_categories") + f"""
, rows_ AS (SELECT b.business_id, b.name, b.city, c.category, b.stars
            FROM clean_businesses b JOIN business_categories c USING (business_id) WHERE b.city IS NOT NULL)
, means AS (SELECT city, category, {_r("avg(stars)", 2)} AS category_avg_stars FROM rows_ GROUP BY city, category)
, d AS (SELECT business_id, name, city, category, stars, category_avg_stars,
               {_r("stars - category_avg_stars", 2)} AS rating_differential FROM rows_ JOIN means USING (city, category))
"""

ABOVE_PEER_RATING_SQL = _PEER + """SELECT * FROM d WHERE rating_differential > 0
ORDER BY rating_differential DESC, business_id, category LIMIT 20"""

BELOW_PEER_RATING_SQL = _PEER + """SELECT * FROM d WHERE rating_differential < 0
ORDER BY rating_differential ASC, business_id, category LIMIT 20"""

STAR_DISTRIBUTION_SQL = with_clean("clean_reviews") + """
SELECT stars, count(*) AS review_count FROM clean_reviews GROUP BY stars"""

LENGTH_RATING_CORRELATION_SQL = with_clean("clean_reviews") + f"""
SELECT {_r("CASE WHEN isnan(corr(length(text), stars)) THEN NULL ELSE corr(length(text), stars) END", 4)} AS correlation,
       count(*) AS review_count FROM clean_reviews WHERE text IS NOT NULL"""

REVIEWS_PER_YEAR_SQL = with_clean("clean_reviews") + """
SELECT CAST(year(review_date) AS INTEGER) AS year, count(*) AS review_count FROM clean_reviews GROUP BY 1"""

TOP_REVIEWERS_PER_YEAR_SQL = with_clean("clean_reviews", "clean_reviewers") + """
SELECT y.year, y.user_id, u.name AS user_name, y.yearly_count, CAST(y.rnk AS INTEGER) AS rank
FROM (SELECT year, user_id, yearly_count, dense_rank() OVER (PARTITION BY year ORDER BY yearly_count DESC) AS rnk
      FROM (SELECT CAST(year(review_date) AS INTEGER) AS year, user_id, count(*) AS yearly_count
            FROM clean_reviews GROUP BY 1, 2)) y
LEFT JOIN clean_reviewers u USING (user_id) WHERE y.rnk <= 10"""

REVIEW_VOTE_COUNTS_SQL = with_clean("clean_reviews") + """
SELECT count(*) FILTER (WHERE useful > 0) AS useful_reviews, count(*) FILTER (WHERE funny > 0) AS funny_reviews,
       count(*) FILTER (WHERE cool > 0) AS cool_reviews, count(*) AS total_reviews FROM clean_reviews"""

CUISINE_SEASONALITY_SQL = with_clean("clean_reviews", "clean_businesses") + f"""
SELECT cuisine, CAST(month(review_date) AS INTEGER) AS month, count(*) AS review_count
FROM clean_reviews JOIN (
  SELECT business_id, CASE WHEN contains(categories_text, 'Chinese') THEN 'Chinese'
    WHEN contains(categories_text, 'Mexican') THEN 'Mexican' WHEN {_STRICT_AM} THEN 'American' END AS cuisine
  FROM clean_businesses) t USING (business_id)
WHERE cuisine IS NOT NULL GROUP BY 1, 2"""

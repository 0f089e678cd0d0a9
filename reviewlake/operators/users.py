"""User analyses over clean reviewers ``u`` (see ``ingest.clean_reviewers``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.columns import friend_ids, half_up
from reviewlake.sources.ingest import rounded as _r
from reviewlake.sources.ingest import with_clean
from reviewlake.operators.common import spread_join, top


def new_users_per_year(u: DataFrame) -> DataFrame:
    return (
        u.filter(F.col("joined_date").isNotNull())
        .groupBy(F.year("joined_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def top_reviewers(u: DataFrame, n: int = 20) -> DataFrame:
    return top(u.select("user_id", "name", "review_count"), n, F.desc_nulls_last("review_count"), F.asc("user_id"))


def top_users_by_fans(u: DataFrame, n: int = 20) -> DataFrame:
    return top(u.select("user_id", "name", "fans", "review_count"), n, F.desc_nulls_last("fans"), F.asc("user_id"))


def reviewer_elite_years(u: DataFrame) -> DataFrame:
    return u.select("user_id", F.explode("elite_years").alias("elite_year"))


def elite_users_per_year(u: DataFrame) -> DataFrame:
    """Users are unique and their year lists distinct, so rows count users."""
    return reviewer_elite_years(u).groupBy(F.col("elite_year").alias("year")).agg(
        F.count(F.lit(1)).alias("elite_users")
    )


def elite_ratio_per_year(u: DataFrame, base: str = "cumulative") -> DataFrame:
    """Elite users against all users who had joined by (``cumulative``) or in
    (``joined``) each elite year. Both sides are per-year aggregates, a few
    dozen rows, so the running total over years is a tiny single-partition
    window."""
    elite = elite_users_per_year(u).withColumnRenamed("elite_users", "elite_count")
    joiners = new_users_per_year(u)
    years = elite.join(joiners, "year", "full")
    running = F.sum(F.coalesce("new_users", F.lit(0))).over(
        Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    base_col = running if base == "cumulative" else F.coalesce("new_users", F.lit(0))
    out = years.withColumn("base_users", base_col.cast("bigint")).filter(
        F.col("elite_count").isNotNull() & (F.col("base_users") > 0)
    )
    return out.select(
        "year", "elite_count", (F.col("base_users") - F.col("elite_count")).alias("regular_count"), "base_users",
        half_up(F.col("elite_count") * 100 / F.col("base_users"), 2).alias("elite_ratio_pct"),
    )


def silent_users_per_year(u: DataFrame) -> DataFrame:
    return (
        u.filter(F.col("joined_date").isNotNull())
        .groupBy(F.year("joined_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("total_users"), F.count_if(F.col("review_count") == 0).alias("silent_users"))
        .withColumn("silent_proportion_pct", half_up(F.col("silent_users") * 100 / F.col("total_users"), 2))
    )


def tips_per_year(t: DataFrame) -> DataFrame:
    return (
        t.filter(F.col("tip_date").isNotNull())
        .groupBy(F.year("tip_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("tips"))
    )


def yearly_activity(u: DataFrame, r: DataFrame, t: DataFrame, visits: DataFrame) -> DataFrame:
    """Five yearly measures side by side, zero-filled, from one union and
    one pivot with explicit values."""
    measures = ["new_users", "reviews", "elite_users", "tips", "checkins"]
    parts = [
        u.filter(F.col("joined_date").isNotNull()).select(F.year("joined_date").alias("year"), F.lit("new_users").alias("m")),
        r.select(F.year("review_date").alias("year"), F.lit("reviews").alias("m")),
        reviewer_elite_years(u).select(F.col("elite_year").alias("year"), F.lit("elite_users").alias("m")),
        t.filter(F.col("tip_date").isNotNull()).select(F.year("tip_date").alias("year"), F.lit("tips").alias("m")),
        visits.select("year", F.lit("checkins").alias("m")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    wide = union.groupBy("year").pivot("m", measures).agg(F.count(F.lit(1)))
    return wide.select("year", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def review_count_quantile(u: DataFrame, quantile: float = 0.75) -> DataFrame:
    """Exact discrete quantile of stored review counts: the smallest v with
    at least ``quantile`` of users at or below it. Computed over the
    distinct values (a bounded set), not over users."""
    counts = u.filter(F.col("review_count").isNotNull()).groupBy("review_count").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("review_count").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy())
    cum = counts.select("review_count", (F.sum("n").over(w) / total).alias("cdf"))
    return cum.filter(F.col("cdf") >= quantile).agg(F.min("review_count").alias("threshold"))


def _early_users(u: DataFrame, threshold, joined_by: int) -> DataFrame:
    year = F.year("joined_date")
    return u.filter(F.col("joined_date").isNotNull() & (year <= joined_by) & (F.col("review_count") >= threshold)).select(
        "user_id", "name", year.alias("join_year"), "review_count", "fans", "average_stars"
    )


def early_adopters(u: DataFrame, joined_by: int = 2006, quantile: float = 0.75) -> DataFrame:
    threshold = review_count_quantile(u, quantile).scalar()
    return _early_users(u, threshold, joined_by)


def early_adopters_approx(u: DataFrame, joined_by: int = 2006, quantile: float = 0.75, accuracy: int = 100) -> DataFrame:
    """As ``early_adopters`` with Spark's approximate quantile (relative error
    1/accuracy), which needs only one bounded sketch per partition."""
    threshold = u.agg(F.percentile_approx("review_count", quantile, accuracy)).scalar()
    return _early_users(u, threshold, joined_by)


def _user_category_stats(r: DataFrame, b: DataFrame) -> DataFrame:
    """Per user: distinct categories over reviewed businesses and reviews of
    categorised businesses. The reviews of a busy business are dealt over many
    tasks. A user's categories are few at any number of reviews, so they are
    collected as a set in one shuffle by user."""
    # The join drops null ids anyway. Without them here, its count of reviews per business
    # has the same filter as the join and reuses the shuffle that removes repeated reviews.
    known = r.filter(F.col("business_id").isNotNull())
    cats = b.filter(F.size("categories") > 0).select("business_id", "categories")
    joined = spread_join(known, cats, "business_id", "review_id").select(
        "user_id", F.posexplode("categories").alias("pos", "category")
    )
    return joined.groupBy("user_id").agg(
        F.size(F.collect_set("category")).cast("bigint").alias("distinct_categories"),
        F.count_if(F.col("pos") == 0).alias("total_reviews"),
    )


def _segment(bounds):
    low, mid = bounds
    d = F.col("distinct_categories")
    return F.when(d <= low, F.lit("Low")).when(d <= mid, F.lit("Medium")).otherwise(F.lit("High"))


def user_diversity(r: DataFrame, b: DataFrame, bounds=(5, 15), n: int = 20) -> DataFrame:
    stats = _user_category_stats(r, b).withColumn("segment", _segment(bounds))
    return top(stats, n, F.desc("distinct_categories"), F.asc("user_id"))


def diversity_segments(r: DataFrame, b: DataFrame, bounds=(5, 15)) -> DataFrame:
    return (
        _user_category_stats(r, b)
        .groupBy(_segment(bounds).alias("segment"))
        .agg(F.count(F.lit(1)).alias("user_count"))
    )



def _with_rank(df: DataFrame, value: str, rank: str) -> DataFrame:
    """Adds 1 plus the number of rows with a larger value. Only the distinct
    values are put in order, with how often each occurs."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias(rank))
    return df.join(ranks, value)


def user_friend_reach(raw_users: DataFrame, r: DataFrame) -> DataFrame:
    """Per user: listed friends, the reviews these wrote, and the user's rank by both."""
    users = raw_users.select("user_id", friend_ids("friends", "user_id").alias("friend_ids"))
    written = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("written")).withColumnRenamed("user_id", "friend")
    reach = (
        users.select("user_id", F.explode("friend_ids").alias("friend"))
        .join(written, "friend")
        .groupBy("user_id")
        .agg(F.sum("written").alias("friend_reviews"))
    )
    each = users.select("user_id", F.size("friend_ids").cast("bigint").alias("friends"))
    each = each.join(reach, "user_id", "left").fillna(0, ["friend_reviews"])
    ranked = _with_rank(_with_rank(each, "friends", "friend_rank"), "friend_reviews", "review_rank")
    return ranked.select("user_id", "friends", "friend_reviews", "friend_rank", "review_rank")


def elite_impact(u: DataFrame) -> DataFrame:
    status = F.when(F.size("elite_years") > 0, F.lit("elite")).otherwise(F.lit("regular"))
    return u.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.avg("review_count").alias("avg_review_count"),
        F.avg("average_stars").alias("avg_stars"),
        F.avg("fans").alias("avg_fans"),
        F.avg("useful").alias("avg_useful"),
    )


def rating_evolution(r: DataFrame, offset: int = 2) -> DataFrame:
    """Mean stars in each user's first reviewing year against ``offset``
    years later. Reviews are reduced to (user, year) means first; the window
    over a user then sees at most one row per year."""
    yearly = r.groupBy("user_id", F.year("review_date").alias("year")).agg(F.avg("stars").alias("a"))
    first = F.min("year").over(Window.partitionBy("user_id"))
    marked = yearly.withColumn("first_year", first)
    per_user = marked.groupBy("user_id").agg(
        F.max(F.when(F.col("year") == F.col("first_year"), F.col("a"))).alias("f"),
        F.max(F.when(F.col("year") == F.col("first_year") + offset, F.col("a"))).alias("l"),
    ).filter(F.col("f").isNotNull() & F.col("l").isNotNull())
    return per_user.agg(
        F.count(F.lit(1)).alias("users_with_both_years"),
        half_up(F.avg("f"), 2).alias("avg_first_year_rating"),
        half_up(F.avg("l"), 2).alias("avg_later_year_rating"),
    )


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------

NEW_USERS_PER_YEAR_SQL = with_clean("clean_reviewers") + """
SELECT CAST(year(joined_date) AS INTEGER) AS year, count(*) AS new_users FROM clean_reviewers
WHERE joined_date IS NOT NULL GROUP BY 1"""

TOP_REVIEWERS_SQL = with_clean("clean_reviewers") + """
SELECT user_id, name, review_count FROM clean_reviewers ORDER BY review_count DESC NULLS LAST, user_id LIMIT 20"""

TOP_USERS_BY_FANS_SQL = with_clean("clean_reviewers") + """
SELECT user_id, name, fans, review_count FROM clean_reviewers ORDER BY fans DESC NULLS LAST, user_id LIMIT 20"""

REVIEWER_ELITE_YEARS_SQL = with_clean("reviewer_elite_years") + "SELECT * FROM reviewer_elite_years"

ELITE_USERS_PER_YEAR_SQL = with_clean("reviewer_elite_years") + """
SELECT elite_year AS year, count(DISTINCT user_id) AS elite_users FROM reviewer_elite_years GROUP BY 1"""

ELITE_RATIO_PER_YEAR_SQL = with_clean("reviewer_elite_years", "clean_reviewers") + f"""
, e AS (SELECT elite_year AS year, count(DISTINCT user_id) AS elite_count FROM reviewer_elite_years GROUP BY 1)
, b AS (SELECT e.year, e.elite_count, (SELECT count(*) FROM clean_reviewers
          WHERE joined_date IS NOT NULL AND year(joined_date) <= e.year) AS base_users FROM e)
SELECT year, elite_count, base_users - elite_count AS regular_count, base_users,
       {_r("elite_count * 100 / base_users", 2)} AS elite_ratio_pct FROM b WHERE base_users > 0"""

SILENT_USERS_PER_YEAR_SQL = with_clean("clean_reviewers") + f"""
SELECT CAST(year(joined_date) AS INTEGER) AS year, count(*) AS total_users,
       count(*) FILTER (WHERE review_count = 0) AS silent_users,
       {_r("count(*) FILTER (WHERE review_count = 0) * 100 / count(*)", 2)} AS silent_proportion_pct
FROM clean_reviewers WHERE joined_date IS NOT NULL GROUP BY 1"""

TIPS_PER_YEAR_SQL = with_clean("clean_tips") + """
SELECT CAST(year(tip_date) AS INTEGER) AS year, count(*) AS tips FROM clean_tips WHERE tip_date IS NOT NULL GROUP BY 1"""

YEARLY_ACTIVITY_SQL = with_clean("clean_reviewers", "clean_reviews", "reviewer_elite_years", "clean_tips", "visits") + """
, u AS (SELECT CAST(year(joined_date) AS INTEGER) AS year, 'new_users' AS m FROM clean_reviewers WHERE joined_date IS NOT NULL
        UNION ALL SELECT CAST(year(review_date) AS INTEGER), 'reviews' FROM clean_reviews
        UNION ALL SELECT elite_year, 'elite_users' FROM reviewer_elite_years
        UNION ALL SELECT CAST(year(tip_date) AS INTEGER), 'tips' FROM clean_tips WHERE tip_date IS NOT NULL
        UNION ALL SELECT year, 'checkins' FROM visits)
SELECT year, count(*) FILTER (WHERE m = 'new_users') AS new_users, count(*) FILTER (WHERE m = 'reviews') AS reviews,
       count(*) FILTER (WHERE m = 'elite_users') AS elite_users, count(*) FILTER (WHERE m = 'tips') AS tips,
       count(*) FILTER (WHERE m = 'checkins') AS checkins
FROM u GROUP BY year"""

EARLY_ADOPTERS_SQL = with_clean("clean_reviewers") + """
, q AS (SELECT min(review_count) AS threshold FROM (
          SELECT review_count, cume_dist() OVER (ORDER BY review_count) AS cd FROM clean_reviewers
          WHERE review_count IS NOT NULL) WHERE cd >= 0.75)
SELECT user_id, name, CAST(year(joined_date) AS INTEGER) AS join_year, review_count, fans, average_stars
FROM clean_reviewers, q WHERE joined_date IS NOT NULL AND year(joined_date) <= 2006 AND review_count >= q.threshold"""

_DIVERSITY = with_clean("clean_reviews", "business_categories") + """
, per AS (SELECT r.user_id, count(DISTINCT c.category) AS distinct_categories,
                 count(DISTINCT r.review_id) AS total_reviews
          FROM clean_reviews r JOIN business_categories c USING (business_id) GROUP BY r.user_id)
, seg AS (SELECT *, CASE WHEN distinct_categories <= 5 THEN 'Low' WHEN distinct_categories <= 15 THEN 'Medium'
                         ELSE 'High' END AS segment FROM per)
"""

USER_DIVERSITY_SQL = _DIVERSITY + """SELECT user_id, distinct_categories, total_reviews, segment FROM seg
ORDER BY distinct_categories DESC, user_id LIMIT 20"""

DIVERSITY_SEGMENTS_SQL = _DIVERSITY + "SELECT segment, count(*) AS user_count FROM seg GROUP BY segment"

ELITE_IMPACT_SQL = with_clean("clean_reviewers", "reviewer_elite_years") + """
SELECT CASE WHEN user_id IN (SELECT user_id FROM reviewer_elite_years) THEN 'elite' ELSE 'regular' END AS status,
       count(*) AS user_count, avg(review_count) AS avg_review_count, avg(average_stars) AS avg_stars,
       avg(fans) AS avg_fans, avg(useful) AS avg_useful
FROM clean_reviewers GROUP BY 1"""

RATING_EVOLUTION_SQL = with_clean("clean_reviews") + f"""
, y AS (SELECT user_id, year(review_date) AS yr, avg(stars) AS a FROM clean_reviews GROUP BY 1, 2)
, f AS (SELECT user_id, min(yr) AS fy FROM y GROUP BY 1)
, p AS (SELECT f.user_id, y1.a AS fa, y2.a AS la FROM f JOIN y y1 ON y1.user_id = f.user_id AND y1.yr = f.fy
        JOIN y y2 ON y2.user_id = f.user_id AND y2.yr = f.fy + 2)
SELECT count(*) AS users_with_both_years, {_r("avg(fa)", 2)} AS avg_first_year_rating,
       {_r("avg(la)", 2)} AS avg_later_year_rating FROM p"""

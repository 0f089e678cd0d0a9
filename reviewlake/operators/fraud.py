"""Review-fraud study: five-star bursts, throwaway-account scores and what
happened to ratings after a burst.

Bursts are found from daily 5-star counts per business with a range frame
over the day number, instead of joining reviews to themselves; a business
contributes at most one row per calendar day to the window, however many
reviews it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.columns import exact_mean, half_up
from reviewlake.sources.ingest import rounded as _r
from reviewlake.sources.ingest import with_clean
from reviewlake.operators.common import top


def five_star_spikes(r: DataFrame, days: int = 30, min_count: int = 10, pair_count: bool = False) -> DataFrame:
    """Per business and 5-star review date ``d``: 5-star reviews dated ``d``
    to ``d + days``. ``pair_count=True`` multiplies by the reviews on ``d``,
    reproducing a self-join that counts pairs."""
    daily = (
        r.filter(F.col("stars") == 5)
        .groupBy("business_id", F.col("review_date").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return spike_windows(daily, days, min_count, pair_count)


def daily_reviews(r: DataFrame) -> DataFrame:
    """Per business and day with reviews: their number ``n``, the sum ``s`` of their stars, and how many
    gave five stars or one. The study's bursts and what followed them are both found from this table."""
    return r.groupBy("business_id", "review_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"),
        F.count_if(F.col("stars") == 5).alias("fives"), F.count_if(F.col("stars") == 1).alias("ones"),
    )


def spikes_of_days(daily: DataFrame, days: int = 30, min_count: int = 10) -> DataFrame:
    """``five_star_spikes`` from the table of ``daily_reviews``."""
    fives = daily.filter(F.col("fives") > 0)
    return spike_windows(fives.select("business_id", F.col("review_date").alias("window_start"), F.col("fives").alias("n")), days, min_count)


def _following(count: str, day: str, days: int) -> Column:
    """Sum of a business's ``count`` over a day and the ``days`` after it."""
    return F.sum(count).over(Window.partitionBy("business_id").orderBy(F.unix_date(day)).rangeBetween(0, days))


def spike_windows(daily: DataFrame, days: int = 30, min_count: int = 10, pair_count: bool = False) -> DataFrame:
    """Range-frame sums over daily counts ``(business_id, window_start, n)``."""
    in_window = _following("n", "window_start", days)
    if pair_count:
        in_window = in_window * F.col("n")
    return (
        daily.withColumn("reviews_in_window", in_window.cast("bigint"))
        .filter(F.col("reviews_in_window") >= min_count)
        .select("business_id", "window_start", "reviews_in_window")
    )


def suspicious_businesses(spikes: DataFrame, b: DataFrame, n: int = 50) -> DataFrame:
    per = spikes.groupBy("business_id").agg(
        F.max("reviews_in_window").alias("max_spike_count"), F.count(F.lit(1)).alias("spike_periods")
    )
    joined = per.join(
        b.select("business_id", "name", "city", "state", "stars", "review_count", F.col("categories_text").alias("categories")),
        "business_id",
    )
    ranked = top(joined, n, F.desc("max_spike_count"), F.asc("business_id"))
    return ranked.select(
        "business_id", "name", "city", "state", "stars", "review_count", "categories", "max_spike_count", "spike_periods"
    )


def _top_ids(suspicious: DataFrame, n: int | None) -> DataFrame:
    if n is None:
        return suspicious.select("business_id")
    return top(suspicious, n, F.desc("max_spike_count"), F.asc("business_id")).select("business_id")


def suspicious_daily_pattern(r: DataFrame, suspicious: DataFrame, n: int = 10) -> DataFrame:
    """Day-by-day reviews of the first ``n`` suspicious businesses; the id set
    is bounded by ``n``, so it is broadcast into a semi join."""
    ids = F.broadcast(_top_ids(suspicious, n))
    daily = r.join(ids, "business_id", "left_semi").groupBy("business_id", "review_date").agg(
        F.count(F.lit(1)).alias("daily_reviews"),
        F.count_if(F.col("stars") == 5).alias("daily_5star"),
        half_up(F.avg("stars"), 2).alias("daily_avg_stars"),
    )
    return daily.withColumn(
        "five_star_pct", half_up(F.col("daily_5star") * 100 / F.col("daily_reviews"), 1)
    )


def ghost_scores(r: DataFrame, u: DataFrame, suspicious: DataFrame) -> DataFrame:
    """Five throwaway-account flags per review of a suspicious business."""
    ids = suspicious.select("business_id")
    reviews = r.join(ids, "business_id", "left_semi").select("review_id", "business_id", "user_id", "stars", "review_date")
    users = u.select("user_id", "joined_date", F.col("review_count").alias("stored_count"), "elite_years", "fans")
    joined = reviews.join(users, "user_id")
    age = F.datediff("review_date", "joined_date")

    def flag(cond):
        return F.when(cond, 1).otherwise(0)

    score = (
        flag(age < 30)
        + flag(F.col("stored_count") <= 3)
        + flag(F.col("stars") == 5)
        + flag(F.size("elite_years") == 0)
        + flag(F.col("fans") == 0)
    )
    return joined.select(
        "review_id", "business_id", "user_id", "stars", age.cast("int").alias("account_age_days"),
        score.cast("int").alias("ghost_score"),
    )


def ghost_score_distribution(scores: DataFrame) -> DataFrame:
    return scores.groupBy("ghost_score").agg(F.count(F.lit(1)).alias("review_count"))


def top_ghost_businesses(scores: DataFrame, b: DataFrame, min_score: int = 4, n: int = 20) -> DataFrame:
    per = scores.filter(F.col("ghost_score") >= min_score).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("ghost_review_count"), F.count_distinct("user_id").alias("ghost_user_count")
    )
    joined = per.join(b.select("business_id", "name", "city", "state"), "business_id")
    ranked = top(joined, n, F.desc("ghost_review_count"), F.asc("business_id"))
    return ranked.select("business_id", "name", "city", "state", "ghost_review_count", "ghost_user_count")


def coordinated_users(scores: DataFrame, u: DataFrame, min_score: int = 4, min_businesses: int = 2) -> DataFrame:
    per = (
        scores.filter(F.col("ghost_score") >= min_score)
        .groupBy("user_id")
        .agg(
            F.count_distinct("business_id").alias("suspicious_biz_reviewed"),
            F.count(F.lit(1)).alias("total_ghost_reviews"),
            half_up(F.avg("stars"), 2).alias("avg_stars_given"),
        )
        .filter(F.col("suspicious_biz_reviewed") >= min_businesses)
    )
    names = u.select("user_id", F.col("name").alias("user_name"))
    return per.join(names, "user_id", "left").select(
        "user_id", "user_name", "suspicious_biz_reviewed", "total_ghost_reviews", "avg_stars_given"
    )


def with_spike_date(daily: DataFrame, anchor: str = "latest", window: int = 30, min_count: int = 10) -> DataFrame:
    """The days of businesses that had a burst, with its date: the latest start of a burst, or with
    ``anchor="peak"`` the start of the largest one, earliest on ties."""
    marked = daily.withColumn("burst", F.when(F.col("fives") > 0, _following("fives", "review_date", window)))
    is_start = F.col("burst") >= min_count
    if anchor == "latest":
        date = F.max(F.when(is_start, F.col("review_date")))
    else:
        date = F.min_by("review_date", F.when(is_start, F.struct(-F.col("burst"), F.col("review_date"))))
    return marked.withColumn("spike_date", date.over(Window.partitionBy("business_id"))).filter("spike_date IS NOT NULL")


def _around_spike(daily: DataFrame, days: int, anchor: str) -> DataFrame:
    """Per business: stars sums, review counts and 1-star counts on the
    ``days`` before and after its spike date. Bursts and sides come from the
    same daily rows, which are dealt out by business once."""
    joined = with_spike_date(daily, anchor)
    off = F.datediff("review_date", "spike_date")
    before = off.between(-days, -1)
    after = off.between(1, days)

    def total(cond, c):
        return F.sum(F.when(cond, F.col(c)))

    return joined.groupBy("business_id").agg(
        total(before, "s").alias("s_before"), total(before, "n").alias("reviews_before"),
        total(before, "ones").alias("ones_before"),
        total(after, "s").alias("s_after"), total(after, "n").alias("reviews_after"),
        total(after, "ones").alias("ones_after"),
    ).filter((F.col("reviews_before") > 0) & (F.col("reviews_after") > 0))


def spike_rating_change(daily: DataFrame, b: DataFrame, days: int = 180, anchor: str = "latest") -> DataFrame:
    sides = _around_spike(daily, days, anchor)
    avg_b = half_up(F.col("s_before") / F.col("reviews_before"), 3)
    avg_a = half_up(F.col("s_after") / F.col("reviews_after"), 3)
    out = sides.select(
        "business_id", avg_b.alias("avg_before"), avg_a.alias("avg_after"),
        F.col("reviews_before").cast("bigint").alias("reviews_before"),
        F.col("reviews_after").cast("bigint").alias("reviews_after"),
    )
    out = out.withColumn("rating_change", half_up(F.col("avg_after") - F.col("avg_before"), 3)).withColumn(
        "review_volume_change", F.col("reviews_after") - F.col("reviews_before")
    )
    return out.join(b.select("business_id", "name", "city", "state"), "business_id").select(
        "business_id", "name", "city", "state", "avg_before", "avg_after", "rating_change",
        "reviews_before", "reviews_after", "review_volume_change",
    )


def spike_backlash_summary(changes: DataFrame) -> DataFrame:
    return changes.agg(
        half_up(exact_mean("rating_change", 3), 3).alias("avg_rating_change"),
        F.count_if(F.col("rating_change") < 0).alias("businesses_with_backlash"),
        F.count_if(F.col("rating_change") > 0).alias("businesses_improved"),
        half_up(exact_mean("review_volume_change", 0), 1).alias("avg_volume_change"),
    )


def spike_one_star_backlash(daily: DataFrame, b: DataFrame, days: int = 180, n: int = 20,
                            anchor: str = "latest") -> DataFrame:
    sides = _around_spike(daily, days, anchor)
    pb = half_up(F.col("ones_before") * 100 / F.col("reviews_before"), 2)
    pa = half_up(F.col("ones_after") * 100 / F.col("reviews_after"), 2)
    out = sides.select("business_id", pb.alias("one_star_pct_before"), pa.alias("one_star_pct_after")).withColumn(
        "one_star_increase", half_up(F.col("one_star_pct_after") - F.col("one_star_pct_before"), 2)
    )
    joined = out.join(b.select("business_id", "name", "city"), "business_id")
    ranked = top(joined, n, F.desc("one_star_increase"), F.asc("business_id"))
    return ranked.select(
        "business_id", "name", "city", "one_star_pct_before", "one_star_pct_after", "one_star_increase"
    )


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------
# Bursts are stated here as the range self-join the window replaces.

_SPIKES = with_clean("clean_reviews", "clean_businesses", "clean_reviewers", "reviewer_elite_years") + """
, five AS (SELECT business_id, review_date FROM clean_reviews WHERE stars = 5)
, spikes AS (SELECT s.business_id, s.review_date AS window_start, count(*) AS reviews_in_window
             FROM (SELECT DISTINCT business_id, review_date FROM five) s
             JOIN five f ON f.business_id = s.business_id AND f.review_date BETWEEN s.review_date AND s.review_date + 30
             GROUP BY 1, 2 HAVING count(*) >= 10)
, suspicious AS (SELECT business_id, b.name, b.city, b.state, b.stars, b.review_count, b.categories_text AS categories,
                        max(reviews_in_window) AS max_spike_count, count(*) AS spike_periods
                 FROM spikes JOIN clean_businesses b USING (business_id)
                 GROUP BY business_id, b.name, b.city, b.state, b.stars, b.review_count, b.categories_text
                 ORDER BY max_spike_count DESC, business_id LIMIT 50)
, ghost AS (SELECT r.review_id, r.business_id, r.user_id, r.stars,
                   CAST(r.review_date - u.joined_date AS INTEGER) AS account_age_days,
                   CAST((CASE WHEN r.review_date - u.joined_date < 30 THEN 1 ELSE 0 END)
                      + (CASE WHEN u.review_count <= 3 THEN 1 ELSE 0 END) + (CASE WHEN r.stars = 5 THEN 1 ELSE 0 END)
                      + (CASE WHEN u.user_id NOT IN (SELECT user_id FROM reviewer_elite_years) THEN 1 ELSE 0 END)
                      + (CASE WHEN u.fans = 0 THEN 1 ELSE 0 END) AS INTEGER) AS ghost_score
            FROM clean_reviews r JOIN clean_reviewers u USING (user_id)
            WHERE r.business_id IN (SELECT business_id FROM suspicious))
, anchors AS (SELECT business_id, max(window_start) AS spike_date FROM spikes GROUP BY 1)
, sides AS (SELECT r.business_id,
                   avg(stars) FILTER (WHERE r.review_date - a.spike_date BETWEEN -180 AND -1) AS ab,
                   count(*) FILTER (WHERE r.review_date - a.spike_date BETWEEN -180 AND -1) AS reviews_before,
                   count(*) FILTER (WHERE r.review_date - a.spike_date BETWEEN -180 AND -1 AND stars = 1) AS ones_before,
                   avg(stars) FILTER (WHERE r.review_date - a.spike_date BETWEEN 1 AND 180) AS aa,
                   count(*) FILTER (WHERE r.review_date - a.spike_date BETWEEN 1 AND 180) AS reviews_after,
                   count(*) FILTER (WHERE r.review_date - a.spike_date BETWEEN 1 AND 180 AND stars = 1) AS ones_after
            FROM clean_reviews r JOIN anchors a USING (business_id) GROUP BY 1
            HAVING reviews_before > 0 AND reviews_after > 0)
"""

FIVE_STAR_SPIKES_SQL = _SPIKES + "SELECT * FROM spikes"

STREAM_FIVE_STAR_SPIKES_SQL = FIVE_STAR_SPIKES_SQL

SUSPICIOUS_BUSINESSES_SQL = _SPIKES + "SELECT * FROM suspicious"

SUSPICIOUS_DAILY_PATTERN_SQL = _SPIKES + f"""
SELECT business_id, review_date, count(*) AS daily_reviews, count(*) FILTER (WHERE stars = 5) AS daily_5star,
       {_r("avg(stars)", 2)} AS daily_avg_stars,
       {_r("count(*) FILTER (WHERE stars = 5) * 100 / count(*)", 1)} AS five_star_pct
FROM clean_reviews WHERE business_id IN (SELECT business_id FROM suspicious ORDER BY max_spike_count DESC, business_id LIMIT 10)
GROUP BY 1, 2"""

GHOST_SCORES_SQL = _SPIKES + "SELECT * FROM ghost"

GHOST_SCORE_DISTRIBUTION_SQL = _SPIKES + "SELECT ghost_score, count(*) AS review_count FROM ghost GROUP BY 1"

TOP_GHOST_BUSINESSES_SQL = _SPIKES + """
SELECT business_id, b.name, b.city, b.state, count(*) AS ghost_review_count, count(DISTINCT user_id) AS ghost_user_count
FROM ghost JOIN clean_businesses b USING (business_id) WHERE ghost_score >= 4
GROUP BY business_id, b.name, b.city, b.state ORDER BY ghost_review_count DESC, business_id LIMIT 20"""

COORDINATED_USERS_SQL = _SPIKES + f"""
SELECT g.user_id, u.name AS user_name, count(DISTINCT g.business_id) AS suspicious_biz_reviewed,
       count(*) AS total_ghost_reviews, {_r("avg(g.stars)", 2)} AS avg_stars_given
FROM ghost g LEFT JOIN clean_reviewers u USING (user_id) WHERE g.ghost_score >= 4
GROUP BY g.user_id, u.name HAVING count(DISTINCT g.business_id) >= 2"""

_CHANGE = f""", change AS (
SELECT business_id, b.name, b.city, b.state, {_r("ab", 3)} AS avg_before, {_r("aa", 3)} AS avg_after,
       {_r(f"{_r('aa', 3)} - {_r('ab', 3)}", 3)} AS rating_change, reviews_before, reviews_after,
       reviews_after - reviews_before AS review_volume_change
FROM sides JOIN clean_businesses b USING (business_id))
"""

SPIKE_RATING_CHANGE_SQL = _SPIKES + _CHANGE + "SELECT * FROM change"

SPIKE_BACKLASH_SUMMARY_SQL = _SPIKES + _CHANGE + f"""
SELECT {_r("avg(CAST(rating_change AS DECIMAL(20, 3)))", 3)} AS avg_rating_change,
       count(*) FILTER (WHERE rating_change < 0) AS businesses_with_backlash,
       count(*) FILTER (WHERE rating_change > 0) AS businesses_improved,
       {_r("avg(CAST(review_volume_change AS DECIMAL(20, 0)))", 1)} AS avg_volume_change FROM change"""

SPIKE_ONE_STAR_BACKLASH_SQL = _SPIKES + f"""
, o AS (SELECT business_id, {_r("ones_before * 100 / reviews_before", 2)} AS one_star_pct_before,
               {_r("ones_after * 100 / reviews_after", 2)} AS one_star_pct_after FROM sides)
SELECT business_id, b.name, b.city, one_star_pct_before, one_star_pct_after,
       {_r("one_star_pct_after - one_star_pct_before", 2)} AS one_star_increase
FROM o JOIN clean_businesses b USING (business_id) ORDER BY one_star_increase DESC, business_id LIMIT 20"""

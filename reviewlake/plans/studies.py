"""Whole studies as single jobs. Each writes its clean inputs once into its
run folder, builds every sub-table from those written inputs (so lineage is
cut and nothing is recomputed per table), writes each sub-table and returns
the headline table read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import chatlog as A
from reviewlake.operators import fraud as Fr
from reviewlake.operators import income as I
from reviewlake.operators import sites as L
from reviewlake.operators import topics as T
from reviewlake.operators import weather as W
from reviewlake.plans.warehouse import write_table
from reviewlake.session import new_run_dir
from reviewlake.sources.tables import ReviewTables


class _Run:
    def __init__(self, spark: SparkSession, job: str, out_dir: str | None):
        self.path = new_run_dir(spark, job, out_dir)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{self.path}/{name}")


def review_fraud_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    run = _Run(spark, "review_fraud_study", out_dir)
    reviews = run.save("reviews", t.reviews_with("user_id", "business_id", "stars", "review_date"))
    users = run.save("reviewers", t.reviewers)
    businesses = run.save("businesses", t.businesses)
    daily = run.save("daily_reviews", Fr.daily_reviews(reviews))
    spikes = run.save("five_star_spikes", Fr.spikes_of_days(daily))
    suspicious = run.save("suspicious_businesses", Fr.suspicious_businesses(spikes, businesses))
    run.save("suspicious_daily_pattern", Fr.suspicious_daily_pattern(reviews, suspicious))
    scores = run.save("ghost_scores", Fr.ghost_scores(reviews, users, suspicious))
    run.save("ghost_score_distribution", Fr.ghost_score_distribution(scores))
    run.save("top_ghost_businesses", Fr.top_ghost_businesses(scores, businesses))
    run.save("coordinated_users", Fr.coordinated_users(scores, users))
    changes = run.save("spike_rating_change", Fr.spike_rating_change(daily, businesses))
    run.save("spike_backlash_summary", Fr.spike_backlash_summary(changes))
    run.save("spike_one_star_backlash", Fr.spike_one_star_backlash(daily, businesses))
    return suspicious


def weather_mood_study(spark: SparkSession, data_dir: str, city: str = "Philadelphia", state: str = "PA",
                       year: int = 2017, station: str = "ST-PHL-01", out_dir: str | None = None) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    run = _Run(spark, "weather_mood_study", out_dir)
    businesses = run.save("businesses", t.businesses)
    scope = run.save("city_year_scope", W.city_year_scope(
        businesses, t.reviews_with("business_id", "stars", "review_date"), t.raw("checkin"), city, state, year
    ))
    days = run.save("label_weather", W.label_weather(t.observations, station, year))
    run.save("weather_label_counts", W.weather_label_counts(days))
    daily = run.save("daily_reviews_weather", W.daily_reviews_weather(scope, days))
    visits = W.daily_checkins(scope, days)
    run.save("checkins_by_weather", W.checkins_by_weather(scope, days))
    run.save("category_checkins_by_weather", W.category_checkins_by_weather(scope, businesses, days))
    run.save("weather_correlations", W.weather_correlations(daily, visits))
    return run.save("ratings_by_weather", W.ratings_by_weather(daily))


def income_survival_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    run = _Run(spark, "income_survival_study", out_dir)
    incomes = run.save("zip_incomes", t.zip_incomes)
    bi = run.save("business_income", I.business_income(t.businesses, incomes))
    run.save("income_level_counts", I.income_level_counts(bi))
    run.save("top_income_zips", I.top_income_zips(incomes))
    run.save("ratings_by_income", I.ratings_by_income(bi))
    reviews = t.reviews_with("business_id", "stars", "review_date")
    run.save("review_volume_by_income", I.review_volume_by_income(reviews, bi))
    run.save("review_volume_matrix", I.review_volume_matrix(reviews, bi))
    return run.save("survival_by_income", I.survival_by_income(bi))


def storefront_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    run = _Run(spark, "storefront_study", out_dir)
    sites = run.save("restaurant_sites", L.restaurant_sites(t.businesses))
    cursed = run.save("cursed_storefronts", L.cursed_storefronts(sites))
    golden = run.save("golden_locations", L.golden_locations(sites))
    run.save("site_attribute_comparison", L.site_attribute_comparison(sites))
    reviews = t.reviews_with("business_id", "stars", "text", "review_ts", "review_date")
    run.save("site_low_star_reviews", L.site_low_star_reviews(sites, reviews))
    run.save("site_complaint_keywords", L.site_complaint_keywords(sites, reviews))
    run.save("annotate_sites", L.annotate_sites(cursed, golden, t.site_notes))
    return run.save("site_type_summary", L.site_type_summary(sites))


def chat_log_audit(spark: SparkSession, data_dir: str, default_limit: int = 50, out_dir: str | None = None) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    run = _Run(spark, "chat_log_audit", out_dir)
    return run.save("chat_log_audit", A.chat_log_audit(t.chat_log, default_limit))


def complaint_topics(spark: SparkSession, data_dir: str, topics: int = 10, out_dir: str | None = None) -> DataFrame:
    """Write what low-star reviews complain about, as weighted words per topic, and each complaint's topic shares."""
    run = _Run(spark, "complaint_topics", out_dir)
    reviews = ReviewTables(spark, data_dir).reviews_with("stars", "text")
    words, shares = T.complaint_topics(reviews, topics)
    run.save("complaint_shares", shares)
    return run.save("complaint_topics", words)

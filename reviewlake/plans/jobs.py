"""Runnable analyses: each function takes a session and the folder holding
the raw exports, builds the clean tables lazily and returns the analysis as
a lazy DataFrame. Nothing is collected; the caller decides the action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.columns import category_list
from reviewlake.operators import business as B
from reviewlake.operators import chatlog as A
from reviewlake.operators import checkins as C
from reviewlake.operators import fraud as Fr
from reviewlake.operators import income as I
from reviewlake.operators import sites as L
from reviewlake.operators import text as T
from reviewlake.operators import users as U
from reviewlake.operators import weather as W
from reviewlake.schemas import ENTITY_TABLES
from reviewlake.session import new_run_dir, stored
from reviewlake.sources import adhoc
from reviewlake.sources.tables import ReviewTables


def _t(spark: SparkSession, data_dir: str) -> ReviewTables:
    return ReviewTables(spark, data_dir)


# --- sources -------------------------------------------------------------------


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return adhoc.table_profile({name: t.raw(name) for name in ENTITY_TABLES})


def clean_views(t: ReviewTables) -> dict[str, DataFrame]:
    return {
        "businesses": t.businesses, "reviews": t.reviews, "reviewers": t.reviewers, "visits": t.visits,
        "tips": t.tips, "observations": t.observations, "zip_incomes": t.zip_incomes,
    }


def run_adhoc_sql(spark: SparkSession, data_dir: str,
                  sql: str = "SELECT city, count(*) AS businesses FROM businesses GROUP BY city ORDER BY businesses DESC, city",
                  default_limit: int = 50) -> DataFrame:
    """A caller's SQL over the clean tables, registered as temporary views."""
    return adhoc.run_sql(spark, sql, clean_views(_t(spark, data_dir)), default_limit)


def export_result(spark: SparkSession, data_dir: str, fmt: str = "csv", out_dir: str | None = None) -> DataFrame:
    """Export the city leaderboard and return what was written, read back."""
    path = f"{new_run_dir(spark, 'export', out_dir)}/city_leaderboard.{fmt}"
    adhoc.export_result(city_leaderboard_result(spark, data_dir), path, fmt)
    reader = spark.read.option("header", "true").csv if fmt == "csv" else spark.read.json
    return reader(path)


# --- shared preparation --------------------------------------------------------


def business_categories(spark, data_dir):
    return B.business_categories(_t(spark, data_dir).businesses)


def reviewer_elite_years(spark, data_dir):
    return U.reviewer_elite_years(_t(spark, data_dir).reviewers)


def review_tokens(spark, data_dir):
    return T.review_tokens(_t(spark, data_dir).reviews_with("text"))


def cuisine_tags(spark, data_dir):
    return B.cuisine_tags(_t(spark, data_dir).businesses)


def sample_reviews(spark, data_dir, fraction: float = 0.1, seed: int = 42):
    return T.sample_reviews(_t(spark, data_dir).reviews, fraction, seed)


# --- businesses and ratings ----------------------------------------------------


def top_cities(spark, data_dir, n: int = 10, keys: tuple[str, ...] = ("city", "state")):
    return B.top_cities(_t(spark, data_dir).businesses, n, keys)


def top_states(spark, data_dir, n: int = 5):
    return B.top_states(_t(spark, data_dir).businesses, n)


def top_chains(spark, data_dir, n: int = 20):
    return B.top_chains(_t(spark, data_dir).businesses, n)


def top_chains_rated(spark, data_dir, n: int = 20):
    return B.top_chains_rated(_t(spark, data_dir).businesses, n)


def top_five_star_businesses(spark, data_dir, n: int = 20):
    t = _t(spark, data_dir)
    return B.top_five_star_businesses(t.reviews_with("business_id", "stars"), t.businesses, n)


def category_frequency(spark, data_dir, n: int = 10):
    return B.category_frequency(_t(spark, data_dir).businesses, n)


def distinct_category_count(spark, data_dir):
    return B.distinct_category_count(_t(spark, data_dir).businesses)


def category_pairs(spark, data_dir, n: int = 10):
    return B.category_pairs(_t(spark, data_dir).businesses, n)


def cuisine_business_counts(spark, data_dir):
    return B.cuisine_business_counts(_t(spark, data_dir).businesses)


def cuisine_review_totals(spark, data_dir):
    return B.cuisine_review_totals(_t(spark, data_dir).businesses)


def cuisine_star_distribution(spark, data_dir):
    return B.cuisine_star_distribution(_t(spark, data_dir).businesses)


def polarizing_businesses(spark, data_dir, min_reviews: int = 100, n: int = 20):
    t = _t(spark, data_dir)
    return B.polarizing_businesses(t.reviews_with("business_id", "stars"), t.businesses, min_reviews, n)


def turnaround_businesses(spark, data_dir, as_of=None, days: int = 365, min_gain: float = 1.0, min_recent: int = 5):
    t = _t(spark, data_dir)
    return B.turnaround_businesses(t.reviews_with("business_id", "stars", "review_date"), t.businesses, as_of, days, min_gain, min_recent)


def search_businesses(spark, data_dir, category="mexican", city="philadelphia", reviews_over=500,
                      open_only=False, n=5, order_by="rating"):
    return B.search_businesses(
        _t(spark, data_dir).businesses, category, city, reviews_over, open_only, n, order_by
    )


def top_rated_cities(spark, data_dir, min_businesses: int = 10, n: int = 10):
    return B.top_rated_cities(_t(spark, data_dir).businesses, min_businesses, n)


def weekend_vs_weekday(spark, data_dir, category: str = "Nightlife"):
    t = _t(spark, data_dir)
    return B.weekend_vs_weekday(t.reviews_with("business_id", "stars", "review_date"), t.businesses, category)


def above_peer_rating(spark, data_dir, n: int = 20):
    return B.above_peer_rating(_t(spark, data_dir).businesses, n)


def below_peer_rating(spark, data_dir, n: int = 20):
    return B.below_peer_rating(_t(spark, data_dir).businesses, n)


def star_distribution(spark, data_dir):
    return B.star_distribution(_t(spark, data_dir).reviews_with("stars"))


def length_rating_correlation(spark, data_dir):
    return B.length_rating_correlation(_t(spark, data_dir).reviews_with("stars", "text"))


def reviews_per_year(spark, data_dir):
    return B.reviews_per_year(_t(spark, data_dir).reviews_with("review_date"))


def top_reviewers_per_year(spark, data_dir, k: int = 10):
    t = _t(spark, data_dir)
    return B.top_reviewers_per_year(t.reviews_with("user_id", "review_date"), t.reviewers, k)


def review_vote_counts(spark, data_dir):
    return B.review_vote_counts(_t(spark, data_dir).reviews_with("useful", "funny", "cool"))


def cuisine_seasonality(spark, data_dir):
    t = _t(spark, data_dir)
    return B.cuisine_seasonality(t.reviews_with("business_id", "review_date"), t.businesses)


# --- text ------------------------------------------------------------------------


def top_words(spark, data_dir, n: int = 20, stopwords=None):
    return T.top_words(_t(spark, data_dir).reviews_with("text"), n=n, stopwords=stopwords)


def top_words_by_sentiment(spark, data_dir, n: int = 10, stopwords=None):
    return T.top_words_by_sentiment(_t(spark, data_dir).reviews_with("stars", "text"), n=n, stopwords=stopwords)


def top_bigrams(spark, data_dir, k: int = 15, stars=(1, 2), stopwords=None):
    return T.top_bigrams(_t(spark, data_dir).reviews_with("stars", "text"), stopwords=stopwords, stars=stars, k=k)


def lexicon_frequency(spark, data_dir, fraction: float = 0.1, seed: int = 42, n: int = 30, lexicon=None):
    return T.lexicon_frequency(_t(spark, data_dir).reviews_with("text"), fraction=fraction, seed=seed, n=n, lexicon=lexicon)


def word_associations(spark, data_dir, fraction: float = 0.02, seed: int = 42, n: int = 20, keywords=None):
    return T.word_associations(_t(spark, data_dir).reviews_with("text"), fraction=fraction, seed=seed, n=n, keywords=keywords)


def mixed_signal_reviews(spark, data_dir):
    return T.mixed_signal_reviews(_t(spark, data_dir).reviews_with("stars", "text"))


def mixed_signal_counts(spark, data_dir):
    return T.mixed_signal_counts(_t(spark, data_dir).reviews_with("stars", "text"))


def top_cuisine_businesses(spark, data_dir, cuisine: str = "Chinese", n: int = 20):
    return T.top_cuisine_businesses(_t(spark, data_dir).businesses, cuisine, n)


def menu_mentions(spark, data_dir, n: int = 20, phrases: bool = True, items=None):
    t = _t(spark, data_dir)
    return T.menu_mentions(t.reviews_with("business_id", "text"), t.businesses, n=n, phrases=phrases, items=items)


# --- users -------------------------------------------------------------------------


def new_users_per_year(spark, data_dir):
    return U.new_users_per_year(_t(spark, data_dir).reviewers)


def top_reviewers(spark, data_dir, n: int = 20):
    return U.top_reviewers(_t(spark, data_dir).reviewers, n)


def top_users_by_fans(spark, data_dir, n: int = 20):
    return U.top_users_by_fans(_t(spark, data_dir).reviewers, n)


def elite_users_per_year(spark, data_dir):
    return U.elite_users_per_year(_t(spark, data_dir).reviewers)


def elite_ratio_per_year(spark, data_dir, base: str = "cumulative"):
    return U.elite_ratio_per_year(_t(spark, data_dir).reviewers, base)


def silent_users_per_year(spark, data_dir):
    return U.silent_users_per_year(_t(spark, data_dir).reviewers)


def tips_per_year(spark, data_dir):
    return U.tips_per_year(_t(spark, data_dir).tips)


def yearly_activity(spark, data_dir):
    t = _t(spark, data_dir)
    return U.yearly_activity(t.reviewers, t.reviews_with("review_date"), t.tips, t.visits)


def early_adopters(spark, data_dir, joined_by: int = 2006, quantile: float = 0.75):
    return U.early_adopters(_t(spark, data_dir).reviewers, joined_by, quantile)


def early_adopters_approx(spark, data_dir, joined_by: int = 2006, quantile: float = 0.75):
    return U.early_adopters_approx(_t(spark, data_dir).reviewers, joined_by, quantile)


def user_diversity(spark, data_dir, n: int = 20, bounds=(5, 15)):
    t = _t(spark, data_dir)
    return U.user_diversity(t.reviews_with("user_id", "business_id"), t.businesses, bounds=bounds, n=n)


def diversity_segments(spark, data_dir, bounds=(5, 15)):
    t = _t(spark, data_dir)
    return U.diversity_segments(t.reviews_with("user_id", "business_id"), t.businesses, bounds)


def elite_impact(spark, data_dir):
    return U.elite_impact(_t(spark, data_dir).reviewers)


def rating_evolution(spark, data_dir, offset: int = 2):
    return U.rating_evolution(_t(spark, data_dir).reviews_with("user_id", "stars", "review_date"), offset)


# --- check-ins ---------------------------------------------------------------------


def checkins_per_year(spark, data_dir):
    return C.checkins_per_year(_t(spark, data_dir).visits)


def total_checkins(spark, data_dir):
    return C.total_checkins(_t(spark, data_dir).raw("checkin"))


def top_businesses_by_checkins(spark, data_dir, n: int = 50):
    t = _t(spark, data_dir)
    return C.top_businesses_by_checkins(t.raw("checkin"), t.businesses, n)


def top_cities_by_checkins(spark, data_dir, n: int = 10):
    t = _t(spark, data_dir)
    return C.top_cities_by_checkins(t.raw("checkin"), t.businesses, n)


def monthly_checkin_growth(spark, data_dir, n: int = 50):
    t = _t(spark, data_dir)
    return C.monthly_checkin_growth(t.raw("checkin"), t.visits, n)


def review_conversion(spark, data_dir, min_checkins: int = 50, n: int = 20):
    t = _t(spark, data_dir)
    return C.review_conversion(t.raw("checkin"), t.reviews_with("business_id"), min_checkins, n)


def city_leaderboard_result(spark, data_dir, k: int = 5):
    t = _t(spark, data_dir)
    return C.city_leaderboard(t.businesses, t.reviews_with("business_id", "stars"), t.raw("checkin"), k)


def city_leaderboard(spark, data_dir, k: int = 5, out_dir: str | None = None):
    """The leaderboard, written as a table and returned from what was written."""
    from reviewlake.plans.warehouse import write_table

    run = new_run_dir(spark, "city_leaderboard", out_dir)
    return write_table(city_leaderboard_result(spark, data_dir, k), f"{run}/city_leaderboard")


def checkin_dropoff(spark, data_dir):
    t = _t(spark, data_dir)
    return C.checkin_dropoff(t.raw("checkin"), t.reviews_with("business_id", "review_ts"))


def checkin_dropoff_summary(spark, data_dir):
    t = _t(spark, data_dir)
    return C.checkin_dropoff_summary(t.raw("checkin"), t.reviews_with("business_id", "review_ts"))


# --- fraud -------------------------------------------------------------------------


def five_star_spikes(spark, data_dir, days: int = 30, min_count: int = 10):
    return Fr.five_star_spikes(_t(spark, data_dir).reviews_with("business_id", "stars", "review_date"), days, min_count)


def _suspicious(t: ReviewTables, n: int = 50):
    return Fr.suspicious_businesses(Fr.five_star_spikes(t.reviews_with("business_id", "stars", "review_date")), t.businesses, n)


def suspicious_businesses(spark, data_dir, n: int = 50):
    return _suspicious(_t(spark, data_dir), n)


def suspicious_daily_pattern(spark, data_dir, n: int = 10):
    t = _t(spark, data_dir)
    return Fr.suspicious_daily_pattern(t.reviews_with("business_id", "stars", "review_date"), _suspicious(t), n)


def _ghost(t: ReviewTables):
    return Fr.ghost_scores(t.reviews_with("user_id", "business_id", "stars", "review_date"), t.reviewers, _suspicious(t))


def ghost_scores(spark, data_dir):
    return _ghost(_t(spark, data_dir))


def ghost_score_distribution(spark, data_dir):
    return Fr.ghost_score_distribution(_ghost(_t(spark, data_dir)))


def top_ghost_businesses(spark, data_dir, min_score: int = 4, n: int = 20):
    t = _t(spark, data_dir)
    return Fr.top_ghost_businesses(_ghost(t), t.businesses, min_score, n)


def coordinated_users(spark, data_dir, min_score: int = 4, min_businesses: int = 2):
    t = _t(spark, data_dir)
    return Fr.coordinated_users(_ghost(t), t.reviewers, min_score, min_businesses)


def spike_rating_change(spark, data_dir, days: int = 180, anchor: str = "latest"):
    t = _t(spark, data_dir)
    return Fr.spike_rating_change(Fr.daily_reviews(t.reviews_with("business_id", "stars", "review_date")), t.businesses, days, anchor)


def spike_backlash_summary(spark, data_dir):
    return Fr.spike_backlash_summary(spike_rating_change(spark, data_dir))


def spike_one_star_backlash(spark, data_dir, days: int = 180, n: int = 20):
    t = _t(spark, data_dir)
    return Fr.spike_one_star_backlash(Fr.daily_reviews(t.reviews_with("business_id", "stars", "review_date")), t.businesses, days, n)


# --- weather -------------------------------------------------------------------------


def _scope(t: ReviewTables, city="Philadelphia", state="PA", year=2017):
    return W.city_year_scope(t.businesses, t.reviews_with("business_id", "stars", "review_date"), t.raw("checkin"), city, state, year)


def city_year_scope(spark, data_dir, city: str = "Philadelphia", state: str = "PA", year: int = 2017):
    return _scope(_t(spark, data_dir), city, state, year)


def label_weather(spark, data_dir, station: str = "ST-PHL-01", year: int = 2017):
    return W.label_weather(_t(spark, data_dir).observations, station, year)


def weather_label_counts(spark, data_dir):
    return W.weather_label_counts(label_weather(spark, data_dir))


def daily_reviews_weather(spark, data_dir):
    t = _t(spark, data_dir)
    return W.daily_reviews_weather(_scope(t), W.label_weather(t.observations))


def ratings_by_weather(spark, data_dir):
    return W.ratings_by_weather(daily_reviews_weather(spark, data_dir))


def checkins_by_weather(spark, data_dir):
    t = _t(spark, data_dir)
    return W.checkins_by_weather(_scope(t), W.label_weather(t.observations))


def category_checkins_by_weather(spark, data_dir):
    t = _t(spark, data_dir)
    return W.category_checkins_by_weather(_scope(t), t.businesses, W.label_weather(t.observations))


def weather_correlations(spark, data_dir):
    t = _t(spark, data_dir)
    scope, w = _scope(t), W.label_weather(t.observations)
    return W.weather_correlations(W.daily_reviews_weather(scope, w), W.daily_checkins(scope, w))


# --- income ----------------------------------------------------------------------------


def _bi(t: ReviewTables):
    return I.business_income(t.businesses, t.zip_incomes)


def business_income(spark, data_dir):
    return _bi(_t(spark, data_dir))


def income_level_counts(spark, data_dir):
    return I.income_level_counts(_bi(_t(spark, data_dir)))


def top_income_zips(spark, data_dir, n: int = 10):
    return I.top_income_zips(_t(spark, data_dir).zip_incomes, n)


def survival_by_income(spark, data_dir, category: str | None = None):
    return I.survival_by_income(_bi(_t(spark, data_dir)), category)


def ratings_by_income(spark, data_dir, category: str = "Restaurant"):
    return I.ratings_by_income(_bi(_t(spark, data_dir)), category)


def review_volume_by_income(spark, data_dir, from_year: int = 2015):
    t = _t(spark, data_dir)
    return I.review_volume_by_income(t.reviews_with("business_id", "stars", "review_date"), _bi(t), from_year)


def review_volume_matrix(spark, data_dir, from_year: int = 2015):
    t = _t(spark, data_dir)
    return I.review_volume_matrix(t.reviews_with("business_id", "stars", "review_date"), _bi(t), from_year)


# --- storefronts ----------------------------------------------------------------------------


def _sites(t: ReviewTables):
    return L.restaurant_sites(t.businesses)


def restaurant_sites(spark, data_dir):
    return _sites(_t(spark, data_dir))


def cursed_storefronts(spark, data_dir, min_closed: int = 2, n: int = 10):
    return L.cursed_storefronts(_sites(_t(spark, data_dir)), min_closed, n)


def golden_locations(spark, data_dir, min_open: int = 2, n: int = 10):
    return L.golden_locations(_sites(_t(spark, data_dir)), min_open, n)


def site_attribute_comparison(spark, data_dir, n: int = 3):
    return L.site_attribute_comparison(_sites(_t(spark, data_dir)), n)


def site_low_star_reviews(spark, data_dir, address: str | None = None, max_stars: int = 2, n: int = 20):
    t = _t(spark, data_dir)
    return L.site_low_star_reviews(_sites(t), t.reviews_with("business_id", "stars", "text", "review_ts", "review_date"), address, max_stars, n)


def site_complaint_keywords(spark, data_dir, address: str | None = None, n: int = 20, stopwords=None):
    t = _t(spark, data_dir)
    return L.site_complaint_keywords(_sites(t), t.reviews_with("business_id", "stars", "text"), address, n, stopwords=stopwords)


def annotate_sites(spark, data_dir):
    t = _t(spark, data_dir)
    sites = _sites(t)
    return L.annotate_sites(L.cursed_storefronts(sites), L.golden_locations(sites), t.site_notes)


def site_type_summary(spark, data_dir, n: int = 10):
    return L.site_type_summary(_sites(_t(spark, data_dir)), n)


# --- chat logs ------------------------------------------------------------------------------


def extract_logged_sql(spark, data_dir):
    return A.extract_logged_sql(_t(spark, data_dir).chat_log)


def audit_logged_sql(spark, data_dir, default_limit: int = 50):
    return A.audit_logged_sql(_t(spark, data_dir).chat_log, default_limit)


def classify_questions(spark, data_dir):
    return A.classify_questions(_t(spark, data_dir).chat_log)


def conversation_context(spark, data_dir, turns: int = 5):
    return A.conversation_context(_t(spark, data_dir).chat_log, turns)


# --- rings and the polarity model --------------------------------------------------------


def ghost_user_rings(spark, data_dir, min_score: int = 4):
    from reviewlake.operators.rings import ghost_user_rings as rings

    return rings(_ghost(_t(spark, data_dir)), min_score)


def review_polarity_model(spark, data_dir, seed: int = 42):
    from reviewlake.operators.polarity import review_polarity_model as model

    return model(_t(spark, data_dir).reviews_with("stars", "text"), seed)


def checkin_hour_profile(spark, data_dir):
    return C.checkin_hour_profile(_t(spark, data_dir).visits)


def tip_sentiment_by_business(spark, data_dir, positive=None, negative=None):
    t = _t(spark, data_dir)
    return T.tip_sentiment_by_business(t.tips, t.reviews_with("business_id", "stars"), positive, negative)


def user_friend_reach(spark, data_dir):
    t = _t(spark, data_dir)
    return U.user_friend_reach(t.raw("reviewer"), t.reviews_with("user_id"))


# --- copies, rivals and word of mouth -----------------------------------------------------


def copied_reviews(spark, data_dir, min_words: int = 15, min_similarity: float = 0.7):
    from reviewlake.operators.copies import copied_reviews as copies

    reviews = _t(spark, data_dir).reviews_with("user_id", "review_ts", "text")
    return copies(reviews, min_words, min_similarity)


def nearest_rivals(spark, data_dir, k: int = 5, max_km: float = 10):
    from reviewlake.operators.rivals import nearest_rivals as rivals

    businesses = _t(spark, data_dir).raw("business")
    categories = {"categories_text": F.col("categories"), "categories": category_list("categories")}
    return rivals(businesses.withColumns(categories), k, max_km)


def word_of_mouth(spark, data_dir):
    from reviewlake.operators.friends import word_of_mouth as led

    t = _t(spark, data_dir)
    return led(t.reviews_with("user_id", "business_id", "review_ts"), t.raw("reviewer"))


def business_recommender(spark, data_dir, seed: int = 42, out_dir: str | None = None):
    """Write recommendations for every user and return the held-out reviews with their predicted stars."""
    from reviewlake.operators import recommender

    t = _t(spark, data_dir)
    reviews = stored(t.reviews_with("user_id", "business_id", "stars"), "ratings")
    train, held_out = recommender.split(reviews, seed=seed)
    model = recommender.learned(train, seed)
    best = recommender.recommendations(reviews, t.businesses, *model)
    best.write.parquet(f"{new_run_dir(spark, 'recommender', out_dir)}/recommendations")
    return recommender.predicted(held_out, *model).select("review_id", "user_id", "business_id", "stars", "predicted_stars")


def friend_influence(spark, data_dir, damping: float = 0.85):
    from reviewlake.operators.friends import friend_influence as influence

    return influence(_t(spark, data_dir).raw("reviewer"), damping)


def storefront_aliases(spark, data_dir, max_edits: int = 1):
    from reviewlake.operators.addresses import storefront_aliases as aliases

    return aliases(_t(spark, data_dir).businesses, max_edits)


def category_bundles(spark, data_dir, min_share: float = 0.005, min_size: int = 3):
    return B.category_bundles(_t(spark, data_dir).businesses, min_share, min_size)

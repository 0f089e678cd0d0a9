"""Storefront study: street addresses where restaurants keep closing
(cursed) or thrive together (golden), their tenants' service attributes and
the complaints at the worst address.

Address rankings are top-k results, so the labelled address sets carried
into later joins are bounded by ``n`` and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import lexicons
from reviewlake.functions.columns import exact_mean, half_up, tokens_delete
from reviewlake.sources.ingest import rounded as _r
from reviewlake.sources.ingest import with_clean
from reviewlake.operators.common import top

CURSED, GOLDEN = "Cursed", "Golden"


ADDRESS_PARTS = ["address", "city", "state", "postal_code"]


def addressed_restaurants(b: DataFrame) -> DataFrame:
    """Restaurants with a whole address, and that address as one text."""
    keep = (
        F.coalesce(F.lower("categories_text").contains("restaurant"), F.lit(False))
        & (F.trim("address") != "")
    )
    for p in ADDRESS_PARTS:
        keep = keep & F.col(p).isNotNull()
    return b.filter(keep).withColumn("full_address", F.concat_ws(", ", *ADDRESS_PARTS))


def restaurant_sites(b: DataFrame) -> DataFrame:
    return addressed_restaurants(b).select(
        "business_id", "name", "full_address", "is_open", "stars", "review_count", "attributes",
    )


def address_stats(sites: DataFrame) -> DataFrame:
    return sites.groupBy("full_address").agg(
        F.count(F.lit(1)).alias("total_businesses"),
        F.count_if(F.col("is_open") == 0).alias("closed_businesses"),
        F.count_if(F.col("is_open") == 1).alias("open_businesses"),
        half_up(F.avg("stars"), 2).alias("avg_stars"),
        half_up(F.avg("review_count"), 2).alias("avg_review_count"),
    )


def _cursed_all(sites: DataFrame, min_closed: int) -> DataFrame:
    return address_stats(sites).filter(F.col("closed_businesses") >= min_closed).withColumn(
        "closure_ratio", half_up(F.col("closed_businesses") / F.col("total_businesses"), 2)
    )


def _golden_all(sites: DataFrame, min_open: int) -> DataFrame:
    return address_stats(sites).filter(F.col("open_businesses") >= min_open).withColumn(
        "survival_ratio", half_up(F.col("open_businesses") / F.col("total_businesses"), 2)
    )


def cursed_storefronts(sites: DataFrame, min_closed: int = 2, n: int = 10) -> DataFrame:
    ranked = top(
        _cursed_all(sites, min_closed), n, F.desc("closed_businesses"), F.desc("closure_ratio"),
        F.desc("total_businesses"), F.asc("avg_stars"), F.asc("full_address"),
    )
    return ranked.select(
        "full_address", "closed_businesses", "total_businesses", "open_businesses", "closure_ratio", "avg_stars",
        "avg_review_count",
    )


def golden_locations(sites: DataFrame, min_open: int = 2, n: int = 10) -> DataFrame:
    ranked = top(
        _golden_all(sites, min_open), n, F.desc("open_businesses"), F.desc("survival_ratio"), F.desc("avg_stars"),
        F.desc("avg_review_count"), F.asc("full_address"),
    )
    return ranked.select(
        "full_address", "open_businesses", "total_businesses", "closed_businesses", "survival_ratio", "avg_stars",
        "avg_review_count",
    )


def _short_cursed(sites: DataFrame, n: int, min_closed: int = 2) -> DataFrame:
    """Cursed addresses ranked by closed, ratio, total, then address."""
    return top(
        _cursed_all(sites, min_closed), n, F.desc("closed_businesses"), F.desc("closure_ratio"),
        F.desc("total_businesses"), F.asc("full_address"),
    )


def _short_golden(sites: DataFrame, n: int, min_open: int = 2) -> DataFrame:
    return top(
        _golden_all(sites, min_open), n, F.desc("open_businesses"), F.desc("survival_ratio"),
        F.desc("total_businesses"), F.asc("full_address"),
    )


def attribute_value(key: str):
    """An attribute's value lower-cased with a leading ``u`` and quotes removed."""
    v = F.lower(F.try_element_at("attributes", F.lit(key)))
    return F.regexp_replace(F.regexp_replace(v, "^u(?=['\"])", ""), "['\"]", "")


def site_attribute_comparison(sites: DataFrame, n: int = 3) -> DataFrame:
    cursed = _short_cursed(sites, n).select("full_address", F.lit(CURSED).alias("location_type"))
    golden = _short_golden(sites, n).select("full_address", F.lit(GOLDEN).alias("location_type"))
    golden_only = golden.join(cursed.select("full_address"), "full_address", "left_anti")
    labels = F.broadcast(cursed.unionByName(golden_only))
    tenants = sites.join(labels, "full_address")

    def is_(key, value):
        return F.count_if(attribute_value(key) == value)

    return tenants.groupBy("location_type").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(F.col("is_open") == 1).alias("open_count"),
        F.count_if(F.col("is_open") == 0).alias("closed_count"),
        half_up(F.avg("stars"), 2).alias("avg_stars"),
        half_up(F.avg("review_count"), 2).alias("avg_review_count"),
        is_("RestaurantsDelivery", "true").alias("delivery_true"),
        is_("RestaurantsTakeOut", "true").alias("takeout_true"),
        is_("RestaurantsReservations", "true").alias("reservations_true"),
        is_("OutdoorSeating", "true").alias("outdoor_true"),
        is_("WiFi", "no").alias("wifi_no"),
        is_("Alcohol", "none").alias("alcohol_none"),
        F.count_if(F.coalesce(F.map_contains_key("attributes", F.lit("BusinessParking")), F.lit(False))).alias(
            "parking_info_present"
        ),
    )


def worst_address(sites: DataFrame):
    """The first address of ``cursed_storefronts`` as a scalar subquery."""
    return cursed_storefronts(sites, n=1).select("full_address").scalar()


def _closed_low_star_reviews(sites: DataFrame, r: DataFrame, address, max_stars: int) -> DataFrame:
    addr = worst_address(sites) if address is None else F.lit(address)
    tenants = sites.filter((F.col("full_address") == addr) & (F.col("is_open") == 0)).select(
        "business_id", "name", "full_address"
    )
    return r.filter(F.col("stars") <= max_stars).join(tenants, "business_id")


def site_low_star_reviews(sites: DataFrame, r: DataFrame, address: str | None = None, max_stars: int = 2,
                          n: int = 20) -> DataFrame:
    rows = _closed_low_star_reviews(sites, r, address, max_stars)
    ranked = top(rows, n, F.desc("review_ts"), F.asc("review_id"))
    return ranked.select(
        "full_address", "name", "business_id", "review_id", "stars", "review_date",
        F.substring("text", 1, 250).alias("review_text_preview"),
    )


def site_complaint_keywords(sites: DataFrame, r: DataFrame, address: str | None = None, n: int = 20,
                            stopwords=None, max_stars: int = 2) -> DataFrame:
    stop = list(stopwords if stopwords is not None else lexicons.COMPLAINT_STOPWORDS)
    rows = _closed_low_star_reviews(sites, r, address, max_stars)
    kept = F.filter(tokens_delete("text"), lambda w: (F.length(w) >= 4) & ~w.isin(stop))
    counts = rows.select(F.explode(kept).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    return top(counts, n, F.desc("freq"), F.asc("word"))


def annotate_sites(cursed: DataFrame, golden: DataFrame, notes: DataFrame) -> DataFrame:
    """Cursed and golden addresses with any hand-written notes about them."""
    listed = cursed.select(F.lit(CURSED).alias("list_type"), "full_address").unionByName(
        golden.select(F.lit(GOLDEN).alias("list_type"), "full_address")
    )
    return listed.join(notes, "full_address", "left").select(
        "list_type", "full_address", "location_type", "external_context", "access_signal", "business_interpretation"
    )


def site_type_summary(sites: DataFrame, n: int = 10) -> DataFrame:
    """Two rows: means over the top ``n`` cursed and golden addresses of their
    rounded per-address figures (summed as decimals), rounded to 2 places."""
    def summary(df, label, ratio):
        return df.agg(
            F.lit(label).alias("location_type"),
            F.count(F.lit(1)).alias("addresses"),
            half_up(exact_mean("total_businesses", 0), 2).alias("avg_total_businesses"),
            half_up(exact_mean("closed_businesses", 0), 2).alias("avg_closed_businesses"),
            half_up(exact_mean("open_businesses", 0), 2).alias("avg_open_businesses"),
            half_up(exact_mean(ratio, 2), 2).alias("avg_extreme_ratio"),
            half_up(exact_mean("avg_stars", 2), 2).alias("avg_stars"),
            half_up(exact_mean("avg_review_count", 2), 2).alias("avg_review_count"),
        )

    return summary(_short_cursed(sites, n), CURSED, "closure_ratio").unionByName(
        summary(golden_locations(sites, n=n), GOLDEN, "survival_ratio")
    )


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------

_SITES = with_clean("clean_businesses", "clean_reviews") + f"""
, sites AS (SELECT business_id, name, address || ', ' || city || ', ' || state || ', ' || postal_code AS full_address,
                   is_open, stars, review_count, attributes FROM clean_businesses
            WHERE contains(lower(categories_text), 'restaurant') AND trim(address) <> '' AND address IS NOT NULL
              AND city IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL)
, stats AS (SELECT full_address, count(*) AS total_businesses, count(*) FILTER (WHERE is_open = 0) AS closed_businesses,
                   count(*) FILTER (WHERE is_open = 1) AS open_businesses, {_r("avg(stars)", 2)} AS avg_stars,
                   {_r("avg(review_count)", 2)} AS avg_review_count FROM sites GROUP BY 1)
, cursed AS (SELECT full_address, closed_businesses, total_businesses, open_businesses,
                    {_r("closed_businesses / total_businesses", 2)} AS closure_ratio, avg_stars, avg_review_count
             FROM stats WHERE closed_businesses >= 2)
, golden AS (SELECT full_address, open_businesses, total_businesses, closed_businesses,
                    {_r("open_businesses / total_businesses", 2)} AS survival_ratio, avg_stars, avg_review_count
             FROM stats WHERE open_businesses >= 2)
, worst AS (SELECT full_address FROM cursed ORDER BY closed_businesses DESC, closure_ratio DESC, total_businesses DESC,
                   avg_stars ASC, full_address LIMIT 1)
, low AS (SELECT s.full_address, s.name, s.business_id, r.review_id, r.stars, r.review_date, r.review_ts, r.text
          FROM sites s JOIN clean_reviews r USING (business_id)
          WHERE s.full_address = (SELECT full_address FROM worst) AND s.is_open = 0 AND r.stars <= 2)
"""

RESTAURANT_SITES_SQL = _SITES + "SELECT * FROM sites"

CURSED_STOREFRONTS_SQL = _SITES + """SELECT * FROM cursed ORDER BY closed_businesses DESC, closure_ratio DESC,
total_businesses DESC, avg_stars ASC, full_address LIMIT 10"""

GOLDEN_LOCATIONS_SQL = _SITES + """SELECT * FROM golden ORDER BY open_businesses DESC, survival_ratio DESC,
avg_stars DESC, avg_review_count DESC, full_address LIMIT 10"""

SITE_LOW_STAR_REVIEWS_SQL = _SITES + """SELECT full_address, name, business_id, review_id, stars, review_date,
substr(text, 1, 250) AS review_text_preview FROM low ORDER BY review_ts DESC, review_id LIMIT 20"""

_STOP = ", ".join(f"'{w}'" for w in lexicons.COMPLAINT_STOPWORDS)

SITE_COMPLAINT_KEYWORDS_SQL = _SITES + f"""SELECT word, count(*) AS freq FROM (
  SELECT unnest(string_split(regexp_replace(lower(text), '[^a-z ]', '', 'g'), ' ')) AS word FROM low)
WHERE length(word) >= 4 AND word NOT IN ({_STOP}) GROUP BY word ORDER BY freq DESC, word LIMIT 20"""

SITE_TYPE_SUMMARY_SQL = _SITES + f"""
, c10 AS (SELECT * FROM cursed ORDER BY closed_businesses DESC, closure_ratio DESC, total_businesses DESC, full_address LIMIT 10)
, g10 AS (SELECT * FROM golden ORDER BY open_businesses DESC, survival_ratio DESC, avg_stars DESC, avg_review_count DESC,
          full_address LIMIT 10)
SELECT 'Cursed' AS location_type, count(*) AS addresses,
       {_r("avg(total_businesses)", 2)} AS avg_total_businesses, {_r("avg(closed_businesses)", 2)} AS avg_closed_businesses,
       {_r("avg(open_businesses)", 2)} AS avg_open_businesses,
       {_r("avg(CAST(closure_ratio AS DECIMAL(20, 2)))", 2)} AS avg_extreme_ratio,
       {_r("avg(CAST(avg_stars AS DECIMAL(20, 2)))", 2)} AS avg_stars,
       {_r("avg(CAST(avg_review_count AS DECIMAL(20, 2)))", 2)} AS avg_review_count FROM c10
UNION ALL
SELECT 'Golden', count(*), {_r("avg(total_businesses)", 2)}, {_r("avg(closed_businesses)", 2)},
       {_r("avg(open_businesses)", 2)}, {_r("avg(CAST(survival_ratio AS DECIMAL(20, 2)))", 2)},
       {_r("avg(CAST(avg_stars AS DECIMAL(20, 2)))", 2)}, {_r("avg(CAST(avg_review_count AS DECIMAL(20, 2)))", 2)} FROM g10"""

STOREFRONT_STUDY_SQL = SITE_TYPE_SUMMARY_SQL

"""Small hand-made inputs with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import business as B
from reviewlake.operators import checkins as C
from reviewlake.operators import fraud, sites
from reviewlake.operators import text as T
from reviewlake.operators import users as U
from reviewlake.operators.common import spread_join
from reviewlake.operators.components import connected_components
from reviewlake.plans import jobs, warehouse
from reviewlake.session import shared_dir
from reviewlake.sources import adhoc, ingest
from reviewlake.streaming import jobs as streams

NAMES = "business_id string, name string, city string, state string"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_components_of_paths_rings_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200)]
    edges += [(300, i) for i in range(301, 340)]
    found = dict(rows(connected_components(spark.createDataFrame(edges, "a long, b long")), "node"))
    assert found == {
        **{i: 0 for i in range(41)}, **{i: 100 for i in (100, 101, 102)}, **{i: 300 for i in range(300, 340)}
    }


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shared_folder_is_needed_on_a_cluster():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            @staticmethod
            def get(key, default):
                return default

    with pytest.raises(ValueError):
        shared_dir(Session())


def test_star_distribution_reads_three_columns(spark, sf001):
    plan = jobs.star_distribution(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<review_id:string,stars:double,date:string>" in plan


def test_diversity_shuffles_reviews_to_a_user_once(spark, sf001):
    plan = jobs.user_diversity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(user_id#", plan)) == 1


def test_diversity_counts_each_joined_review_once(spark):
    made = [("r1", "u", "a"), ("r2", "u", "a"), ("r3", "u", "b"), ("r4", "u", None), ("r5", "u", "gone"), ("r6", "u", "none")]
    made += [("r7", None, "b"), ("r8", "v", "twice"), ("r9", "w", "none")]
    r = spark.createDataFrame(made, "review_id string, user_id string, business_id string")
    lists = [("a", ["x", "y"]), ("b", ["y", "z"]), ("none", []), ("none", None), (None, ["q"]), ("twice", ["x"]), ("twice", ["x"])]
    b = spark.createDataFrame(lists, "business_id string, categories array<string>")
    found = {tuple(row) for row in U.user_diversity(r, b, bounds=(1, 2)).collect()}
    assert found == {("u", 3, 3, "High"), (None, 2, 1, "Medium"), ("v", 1, 2, "Low")}


def test_gain_of_exactly_the_minimum_counts(spark):
    # Five recent reviews with mean 4.6 and ten in all with mean 3.6.
    recent, old = [5, 5, 5, 4, 4], [3, 3, 3, 2, 2]
    data = [("b", s, dt.date(2021, 1, 1)) for s in recent] + [("b", s, dt.date(2015, 1, 1)) for s in old]
    r = spark.createDataFrame(data, "business_id string, stars int, review_date date")
    b = spark.createDataFrame([("b", "n", "c", "s")], NAMES)
    assert rows(B.turnaround_businesses(r, b), "business_id") == [("b", "n", "c", "s", 3.6, 4.6, 1.0, 5)]


def test_equal_spreads_rank_by_id(spark):
    r = spark.createDataFrame([(b, s) for b in "zax" for s in (1, 5, 5, 2)], "business_id string, stars int")
    b = spark.createDataFrame([(i, "n", "c", "s") for i in "zax"], NAMES)
    assert [x["business_id"] for x in B.polarizing_businesses(r, b, 4, 2).collect()] == ["a", "x"]


def test_means_are_rounded_once(spark):
    changes = spark.range(2001).select(
        F.lit(0.0).alias("rating_change"), F.when(F.col("id") < 100, 1).otherwise(0).alias("review_volume_change")
    )
    assert fraud.spike_backlash_summary(changes).first()["avg_volume_change"] == 0.0


def test_businesses_without_visits_are_no_leaders(spark):
    c = spark.createDataFrame([("a", "2020-01-01 10:00:00"), ("b", "N/A"), ("c", None)], "business_id string, date string")
    b = spark.createDataFrame([(i, "n", f"city {i}", "s") for i in "abc"], NAMES)
    assert [r["business_id"] for r in C.top_businesses_by_checkins(c, b).collect()] == ["a"]
    assert [r["city"] for r in C.top_cities_by_checkins(c, b).collect()] == ["city a"]


def test_halfway_percentages_round_up(spark):
    u = spark.createDataFrame(
        [(str(i), 0 if i < 23 else 1, dt.date(2010, 1, 1)) for i in range(160)],
        "user_id string, review_count long, joined_date date",
    )
    assert U.silent_users_per_year(u).first()["silent_proportion_pct"] == 14.38


def test_table_with_dates_only_keeps_its_reviews(spark):
    raw = spark.createDataFrame(
        [("r", "u", "b", 5.0, 0, 0, 0, "t", dt.date(2020, 2, 3))],
        "rev_id string, rev_user_id string, rev_business_id string, rev_stars double, rev_useful long, "
        "rev_funny long, rev_cool long, rev_text string, rev_date date",
    )
    clean = ingest.clean_reviews(ingest.conform(raw, "review")).first()
    assert clean["review_ts"] == dt.datetime(2020, 2, 3)
    both = raw.withColumn("rev_timestamp", F.lit("2020-02-03 10:11:12"))
    assert ingest.clean_reviews(ingest.conform(both, "review")).first()["review_ts"].hour == 10
    with pytest.raises(ValueError):
        ingest.conform(raw.drop("rev_date"), "review")


def test_json_with_another_name_for_the_join_date(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    spark.createDataFrame([("u", "2012-05-06 00:00:00")], "user_id string, since string").write.json(f"{folder}/users")
    users = ingest.read_entity_json(spark, f"{folder}/users", "reviewer", {"since": "member_since"})
    assert ingest.clean_reviewers(users).first()["joined_date"] == dt.date(2012, 5, 6)


def test_weather_columns_go_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    spark.createDataFrame(
        [("S", "N", "2017-01-02", "5.5", "0.10", "40", "30")],
        "STATION string, NAME string, DATE string, AWND string, PRCP string, TMAX string, TMIN string",
    ).write.option("header", "true").csv(f"{folder}/w")
    seen = ingest.read_weather_csv(spark, f"{folder}/w").first()
    assert (seen["tmax_f"], seen["tmin_f"], seen["prcp_in"], seen["awnd"]) == (40.0, 30.0, 0.1, 5.5)


def test_streams_read_folders_and_go_on(spark, sf001):
    data, out = tempfile.mkdtemp(prefix="folder-"), tempfile.mkdtemp(prefix="out-")
    reviews, visits = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("review", "checkin"))
    first, second = reviews.randomSplit([0.5, 0.5], 1)
    first.repartition(3).write.parquet(f"{data}/review.parquet")
    visits.repartition(2).write.parquet(f"{data}/checkin.parquet")
    half = streams.stream_review_ingest(spark, data, out).count()
    assert half == ingest.clean_reviews(first, "stars").count()
    second.repartition(2).write.mode("append").parquet(f"{data}/review.parquet")
    assert streams.stream_review_ingest(spark, data, out).count() == ingest.clean_reviews(reviews, "stars").count()
    spikes = streams.stream_five_star_spikes(spark, data, out)
    assert sorted(map(tuple, spikes.collect())) == sorted(map(tuple, jobs.five_star_spikes(spark, sf001).collect()))
    assert streams.stream_daily_checkins(spark, data, out).agg(F.sum("visits")).first()[0] == (
        jobs.total_checkins(spark, sf001).first()[0]
    )


def test_hour_profile(spark):
    c = spark.createDataFrame(
        [("a", "2019-07-07 23:59:59, 2019-07-07 23:00:00"), ("a", "2019-07-08 01:00:00"), ("b", "N/A")],
        "business_id string, date string",
    )
    assert rows(C.checkin_hour_profile(ingest.checkin_visits(c)), "weekday") == [("a", 1, 23, 2, 3), ("a", 2, 1, 1, 3)]


def test_tip_sentiment(spark):
    tips = spark.createDataFrame([("a", "Great tacos"), ("a", "Great but dirty"), ("a", None)], "business_id string, text string")
    r = spark.createDataFrame([("x", 4)], "business_id string, stars int")
    found = T.tip_sentiment_by_business(tips, r).first()
    assert tuple(found) == ("a", 3, 2 / 3, 1 / 3, 0, None)


def test_friend_reach(spark):
    users = spark.createDataFrame([("a", "b, b, c, a"), ("b", "None"), ("d", "c")], "user_id string, friends string")
    r = spark.createDataFrame([("b",)] * 3, "user_id string")
    assert rows(U.user_friend_reach(users, r), "user_id") == [("a", 2, 3, 1, 1), ("b", 0, 0, 3, 2), ("d", 1, 0, 2, 2)]


def test_top_words(spark):
    r = spark.createDataFrame([("r", 5, "Tacos tacos, salsa"), ("s", 1, "salsa tacos soggy")], "review_id string, stars int, text string")
    assert [tuple(x)[:2] for x in T.top_words(r, stopwords=["salsa"]).collect()] == [("tacos", 3), ("soggy", 1)]
    found = {(x["polarity"], x["word"], x["word_count"]) for x in T.top_words_by_sentiment(r, stopwords=[]).collect()}
    assert found == {
        ("positive", "tacos", 2), ("positive", "salsa", 1), ("negative", "salsa", 1), ("negative", "tacos", 1),
        ("negative", "soggy", 1),
    }


def test_table_profile(spark):
    found = adhoc.table_profile({"t": spark.createDataFrame([(1, "x"), (2, None)], "a int, b string")}).first()
    assert found[0] == "t" and 2 in tuple(found)


def test_approximate_early_adopters(spark):
    u = spark.createDataFrame(
        [(str(i), "n", i, dt.date(2005, 1, 1)) for i in range(1, 101)],
        "user_id string, name string, review_count long, joined_date date",
    )
    kept = {int(r["user_id"]) for r in U.early_adopters_approx(u.withColumn("fans", F.lit(0)).withColumn("average_stars", F.lit(4.0))).collect()}
    assert set(range(77, 101)) <= kept <= set(range(74, 101))


def test_site_attributes_by_hand(spark):
    """Two closed tenants make an address cursed, two open ones golden."""
    values = [
        ("a", "1 Elm St", 0, 2.0, 10, {"WiFi": "u'no'", "RestaurantsTakeOut": "True"}),
        ("b", "1 Elm St", 0, 3.0, 20, {"WiFi": "'free'", "BusinessParking": "{'lot': False}"}),
        ("c", "1 Elm St", 1, 4.0, 30, None),
        ("d", "2 Oak St", 1, 5.0, 7, {"Alcohol": "u'none'", "OutdoorSeating": "True", "RestaurantsDelivery": "False"}),
        ("e", "2 Oak St", 1, 4.0, 8, {"RestaurantsReservations": "True", "RestaurantsDelivery": "True"}),
        ("f", "3 Ash St", 1, 1.0, 9, {"WiFi": "no"}),
    ]
    s = spark.createDataFrame(
        values, "business_id string, full_address string, is_open int, stars double, review_count int, attributes map<string, string>"
    )
    assert rows(sites.site_attribute_comparison(s), "location_type") == [
        (sites.CURSED, 3, 1, 2, 3.0, 20.0, 0, 1, 0, 0, 1, 0, 1),
        (sites.GOLDEN, 2, 2, 0, 4.5, 7.5, 1, 0, 1, 1, 0, 1, 0),
    ]


def test_site_notes_by_hand(spark):
    listed = [spark.createDataFrame([(a,) for a in x], "full_address string") for x in (["1 Elm St", "2 Oak St"], ["2 Oak St"])]
    notes = spark.createDataFrame(
        [("2 Oak St", "corner", "near a station", "good", "busy"), ("9 Fir St", "corner", "none", "bad", "quiet")],
        "full_address string, location_type string, external_context string, access_signal string, business_interpretation string",
    )
    noted = ("2 Oak St", "corner", "near a station", "good", "busy")
    assert rows(sites.annotate_sites(*listed, notes), "list_type", "full_address") == sorted(
        [(sites.CURSED, "1 Elm St", None, None, None, None), (sites.CURSED, *noted), (sites.GOLDEN, *noted)], key=lambda x: x[:2]
    )


def test_join_with_busy_keys(spark):
    """Most rows share a key; null and unmatched keys drop out, and repeated dimension rows all match."""
    keys = ["busy"] * 900 + ["b", "b", "c", None] + [f"k{i}" for i in range(300)]
    facts = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    dim = [("busy", 1), ("busy", 2), ("b", 3), ("k7", 4), ("other", 5), (None, 6)]
    expected = sorted((k, i, v) for i, k in enumerate(keys) for d, v in dim if k is not None and k == d)
    for parts in (1, 10, 1000):
        found = spread_join(facts, spark.createDataFrame(dim, "key string, value int"), "key", "id", parts)
        assert sorted(map(tuple, found.select("key", "id", "value").collect())) == expected
    empty = spread_join(facts.limit(0), spark.createDataFrame(dim, "key string, value int"), "key", "id")
    assert empty.count() == 0


def test_spike_date_is_latest_start_or_peak(spark):
    day = dt.date(2020, 1, 1)
    counts = {0: 12, 100: 30, 200: 11, 210: 1, 300: 5}
    daily = spark.createDataFrame(
        [("a", day + dt.timedelta(d), n) for d, n in counts.items()] + [("quiet", day, 3)],
        "business_id string, review_date date, fives long",
    )
    for anchor, expected in (("latest", 200), ("peak", 100)):
        found = fraud.with_spike_date(daily, anchor).select("business_id", "spike_date").distinct().collect()
        assert [tuple(x) for x in found] == [("a", day + dt.timedelta(expected))]


def test_a_stopped_load_is_replaced(spark, odd, monkeypatch):
    out = tempfile.mkdtemp(prefix="reviewlake-load-")
    expected = dict(map(tuple, warehouse.load_review_warehouse(spark, odd, out).collect()))
    first = warehouse.finished_warehouse(spark, out)
    assert {name: t.count() for name, t in first.items()} == expected and len(expected) == 7

    write = warehouse.write_table

    def stops(df, path):
        if path.endswith("/visits"):
            raise RuntimeError("stopped")
        return write(df, path)

    with monkeypatch.context() as m:
        m.setattr(warehouse, "write_table", stops)
        with pytest.raises(RuntimeError):
            warehouse.load_review_warehouse(spark, odd, out)
    assert warehouse.finished_warehouse(spark, out)["tips"].inputFiles() == first["tips"].inputFiles()
    warehouse.load_review_warehouse(spark, odd, out)
    again = warehouse.finished_warehouse(spark, out)
    assert again["tips"].inputFiles() != first["tips"].inputFiles()
    assert {name: t.count() for name, t in again.items()} == expected

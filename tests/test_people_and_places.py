"""Copied reviews, rivals, word of mouth, recommendations and table checks against plain versions.
All reviews, users and places written out here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.operators import friends, recommender, rivals
from reviewlake.plans import integrity, jobs
from reviewlake.sources.tables import ReviewTables

START = dt.datetime(2020, 1, 1)


# --- copied reviews ---------------------------------------------------------


def older_sources(rows, min_words, least):
    """{review: {source: similarity}} from comparing all reviews (id, user, time, words) with a common run."""
    runs = {r[0]: frozenset(zip(r[3], r[3][1:], r[3][2:])) for r in rows if len(r[3]) >= min_words}
    posts = {r[0]: (r[2], r[0], r[1]) for r in rows}
    same, having = defaultdict(list), defaultdict(set)
    for i, s in runs.items():
        same[s].append(i)
    for s in same:
        for run in s:
            having[run].add(s)
    found = defaultdict(dict)
    for s in same:
        shared = Counter(other for run in s for other in having[run])
        for other, n in shared.items():
            similarity = n / (len(s) + len(other) - n)
            if similarity >= least:
                for a, b in itertools.product(same[s], same[other]):
                    if posts[b][:2] < posts[a][:2] and posts[a][2] != posts[b][2]:
                        found[a][b] = similarity
    return found


def check_copies(found, want):
    assert len(found) == len({r["review_id"] for r in found})
    for r in found:
        assert want[r["review_id"]][r["source_id"]] == r["similarity"]
    assert len(want) - len(found) <= math.ceil(len(want) * 0.05)


def test_copies_in_all_reviews(spark, sf001):
    rows = jobs.review_tokens(spark, sf001).select("review_id", "tokens_space").join(
        ReviewTables(spark, sf001).reviews_with("user_id", "review_ts"), "review_id"
    ).select("review_id", "user_id", "review_ts", "tokens_space").collect()
    want = older_sources(rows, 15, 0.7)
    assert want
    check_copies(jobs.copied_reviews(spark, sf001).collect(), want)


# --- rivals -----------------------------------------------------------------


def places(rng):
    """A crowded address, a dense town, both poles, the date line and lone places."""
    points = [(40.0, -75.0)] * 40 + [(40 + rng.gauss(0, 0.01), -75 + rng.gauss(0, 0.01)) for _ in range(150)]
    points += [(s * (90 - abs(rng.gauss(0, 0.03))), rng.uniform(-180, 180)) for s in (1, -1) for _ in range(30)]
    points += [(rng.gauss(0, 0.03), s * (180 - abs(rng.gauss(0, 0.03)))) for s in (1, -1) for _ in range(20)]
    points += [(90.0, 12.0), (90.0, -170.0), (0.0, 180.0), (0.0, -180.0), (10.0, 10.0), (None, 1.0), (91.0, 0.0), (1.0, 181.0)]
    kinds = ["Pizza", "Thai", "Bars", "pizza"]
    for i, (lat, lon) in enumerate(points):
        shared = rng.sample(kinds, rng.choice([0, 1, 1, 2]))
        yield f"b{i:03}", lat, lon, rng.choice([2.0, 3.5, 5.0]), int(rng.random() < 0.95), ["Restaurants", *shared]


@pytest.mark.parametrize(("k", "max_km"), [(5, 10), (1, 2), (3, 30_000)])
def test_rivals_match_all_distances(spark, k, max_km):
    made = list(places(random.Random(7)))
    table = spark.createDataFrame(made, "business_id string, latitude double, longitude double, stars double, is_open long, categories array<string>")
    table = table.withColumn("categories_text", F.array_join("categories", ", "))
    usable = [p for p in made if p[4] and p[1] is not None and abs(p[1]) <= 90 and abs(p[2]) <= 180]

    def apart(a, b):
        north, east = (math.sin(math.radians(b[i] - a[i]) / 2) for i in (1, 2))
        part = north**2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * east**2
        return 2 * 6371 * math.asin(math.sqrt(min(1, part)))

    want = {}
    for a in usable:
        near = [(apart(a, b), b) for b in usable if a != b and set(a[5]) & set(b[5]) - {"Restaurants"}]
        near = sorted((round(d, 7), b[0], a[3] - b[3]) for d, b in near if d <= max_km)[:k]
        want |= {(a[0], rank): n for rank, n in enumerate(near, 1)}
    found = rivals.nearest_rivals(table, k, max_km).collect()
    assert {(r[0], r[1]): (round(r["distance_km"], 7), r["rival_id"], r["star_gap"]) for r in found} == want
    assert len(found) == len(want) > 50


# --- word of mouth ------------------------------------------------------------


def test_word_of_mouth_takes_either_way(spark):
    """Busy authors with few friends, and authors of one review with busy friends."""
    rng = random.Random(9)
    users = [f"u{i}" for i in range(30)]
    listed = {u: rng.sample(users, rng.choice([0, 1, 4, 25])) for u in users}
    rows = [(rng.choice(users[:3] * 20 + users), f"b{rng.choice([0, 0, rng.randrange(40)])}", START + dt.timedelta(hours=rng.randrange(50))) for _ in range(900)]
    rows.append(("stranger", "b99", START))
    reviews = spark.createDataFrame([(f"r{i}", *r) for i, r in enumerate(rows)], "review_id string, user_id string, business_id string, review_ts timestamp_ntz")
    raw = spark.createDataFrame([(u, ", ".join(f) or "None") for u, f in listed.items()], "user_id string, friends string")
    want = defaultdict(lambda: [0, 0])
    for user, business, at in rows:
        led = any(b == business and t < at and u != user and u in listed.get(user, []) for u, b, t in rows)
        want[business][0] += 1
        want[business][1] += led
    found = friends.word_of_mouth(reviews, raw).collect()
    assert {r["business_id"]: [r["review_count"], r["friend_led_reviews"]] for r in found} == want
    assert all(r["friend_led_share"] == r["friend_led_reviews"] / r["review_count"] for r in found)


# --- recommendations ----------------------------------------------------------


def test_recommender(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(recommender, "BLOCK", 50)
    t = ReviewTables(spark, sf001)
    found = jobs.business_recommender(spark, sf001, out_dir=str(tmp_path)).toPandas()
    reviews = t.reviews_with("user_id", "business_id", "stars")
    train, held_out = recommender.split(reviews)
    assert sorted(found["review_id"]) == sorted(r[0] for r in held_out.select("review_id").collect())
    assert found["predicted_stars"].between(1, 5).all()
    mean = train.agg(F.avg("stars")).first()[0]

    def error(guess):
        return np.sqrt(((found["stars"] - guess) ** 2).mean())

    assert error(found["predicted_stars"]) <= 0.95 * error(mean)

    best = spark.read.parquet(str(next(tmp_path.glob("recommender/*/recommendations")))).collect()
    home = {b["business_id"]: (b["city"], b["state"], b["is_open"]) for b in t.businesses.collect()}
    seen = defaultdict(set)
    for r in reviews.collect():
        seen[r["user_id"]].add(r["business_id"])
    got = defaultdict(list)
    for r in best:
        got[r["user_id"]].append(r["business_id"])
    for user in {r["user_id"] for r in train.select("user_id").collect()}:
        cities = {home[b][:2] for b in seen[user] if b in home}
        offered = {b for b, (*city, is_open) in home.items() if is_open == 1 and tuple(city) in cities} - seen[user]
        assert len(got[user]) == len(set(got[user])) == min(10, len(offered))
        assert set(got.pop(user, ())) <= offered
    assert not got


def test_recommendations_are_the_best_of_all(spark, monkeypatch):
    monkeypatch.setattr(recommender, "BLOCK", 7)
    rng = np.random.default_rng(3)
    tastes = [
        spark.createDataFrame([(f"{k[0]}{i}", float(rng.normal() / 9), (rng.normal(size=8) / 3).tolist()) for i in range(30)], f"{k} string, offset double, factors array<float>")
        for k in ("user_id", "business_id")
    ]
    businesses = spark.createDataFrame([(f"b{i}", f"c{i % 2}", "PA", int(i % 5 > 0)) for i in range(40)], "business_id string, city string, state string, is_open long")
    reviews = spark.createDataFrame([(f"u{i}", f"b{j}") for i in range(30) for j in range(i % 7, 40, 9)], "user_id string, business_id string")
    best = recommender.recommendations(reviews, businesses, 3.0, *tastes, n=4).collect()
    cities = reviews.join(businesses, "business_id").select("user_id", "city").distinct()
    pairs = cities.join(businesses.filter("is_open = 1"), "city").join(reviews, ["user_id", "business_id"], "left_anti")
    scored = defaultdict(list)
    for r in recommender.predicted(pairs.select("user_id", "business_id"), 3.0, *tastes).collect():
        scored[r["user_id"]].append(round(r["predicted_stars"], 5))
    got = defaultdict(list)
    for r in best:
        got[r["user_id"]].append(round(r["predicted_stars"], 5))
    assert {u: sorted(s) for u, s in got.items()} == {u: sorted(s)[-4:] for u, s in scored.items()}


def test_recommender_without_training(spark):
    reviews = spark.createDataFrame([("r", "u", "b", 4)], "review_id string, user_id string, business_id string, stars int")
    model = recommender.learned(reviews.limit(0), 1)
    assert recommender.predicted(reviews, *model).first()["predicted_stars"] == 3.0


# --- table checks ---------------------------------------------------------------


def test_failing_rows_are_written(spark, sf001, tmp_path):
    counts = {r["check_name"]: r["rows_failed"] for r in integrity.check_clean_tables(spark, sf001, str(tmp_path)).collect()}
    assert set(counts) == set(integrity.CHECKS)
    rows = spark.read.parquet(str(next(tmp_path.glob("checks/*/failing_rows")))).collect()
    assert Counter(r["check_name"] for r in rows) == {c: n for c, n in counts.items() if n}
    users = {r[0] for r in ReviewTables(spark, sf001).reviewers.select("user_id").collect()}
    strange = [json.loads(r["row"]) for r in rows if r["check_name"] == "review_user"]
    assert strange and all(r["user_id"] not in users and r["text"] for r in strange)

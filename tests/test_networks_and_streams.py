"""Category bundles, friend influence, address spellings and visits after reviews against plain versions.
All users and addresses written out here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.operators import addresses, business, friends
from reviewlake.sources.tables import ReviewTables
from reviewlake.streaming import jobs as streams


@pytest.mark.parametrize(("share", "size"), [(0.005, 3), (0.1, 2), (0.25, 3)])
def test_bundles_match_all_sets(spark, share, size):
    rng = random.Random(2)
    made = [rng.sample("ABCDEFGH", rng.choice([0, 1, 3, 4, 6])) for _ in range(40)] + [["é", "a, b", "A"]] * 10
    counts = defaultdict(int)
    for row in made:
        for k in range(size, len(row) + 1):
            for bundle in itertools.combinations(sorted(row), k):
                counts[bundle] += 1
    want = {(", ".join(b), len(b), n, n / 50) for b, n in counts.items() if n >= 2 and n / 50 >= share}
    table = spark.createDataFrame([(c,) for c in made], "categories array<string>")
    assert {tuple(r) for r in business.category_bundles(table, share, size).collect()} == want
    assert business.category_bundles(table.limit(0)).count() == 0


def exact_influence(listed, damping=0.85):
    users = sorted(listed)
    n, place = len(users), {u: i for i, u in enumerate(users)}
    step = np.zeros((n, n))
    for u, f in listed.items():
        known = {v for v in f if v in place and v != u}
        for v in known or users:
            step[place[v], place[u]] = 1 / len(known or users)
    scores = np.linalg.solve(np.eye(n) - damping * step, np.full(n, (1 - damping) / n))
    return dict(zip(users, scores))


def test_influence_solves_its_equations(spark):
    rng = random.Random(5)
    users = [f"u{i}" for i in range(120)]
    listed = {u: rng.choices([*users[:5] * 9, *users, "gone", u], k=rng.choice([0, 0, 1, 3, 30])) for u in users}
    # A long chain and a closed ring settle slowly.
    listed |= {f"c{i}": [f"c{i + 1}"] for i in range(30)} | {"c30": []} | {f"r{i}": [f"r{(i + 1) % 3}"] for i in range(3)}
    for graph in (listed, {"a": ["b"], "b": []}, {"a": [], "b": ["gone"]}):
        raw = spark.createDataFrame([(u, ", ".join(f) or "None") for u, f in graph.items()], "user_id string, friends string")
        found = {r["user_id"]: r["influence"] for r in friends.friend_influence(raw).collect()}
        want = exact_influence(graph)
        assert found.keys() == want.keys()
        assert all(abs(found[u] / want[u] - 1) < 1e-6 for u in want)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def alike(a, b, most):
    def free(w):
        return len(w) >= 5 and not re.search(r"\d", w)

    return a == b or (free(a) and free(b) and edits(a, b) <= most)


@pytest.mark.parametrize("most", [1, 2])
def test_aliases_match_all_pairs(spark, sf001, most):
    columns = ["address", "city", "state", "postal_code", "is_open", "categories_text"]
    rows = [tuple(r) for r in ReviewTables(spark, sf001).businesses.select(*columns).collect()]
    rng = random.Random(8)
    for _ in range(150):
        street = rng.choice(["12 Walnut Ave", "12 Main St", "Central Market Plaza", "12-14 Côte Street", "7 Walnut Ave"])
        at = rng.randrange(len(street) + 1)
        street = rng.choice([street, street.upper() + ".", street[:at] + rng.choice("aeX") + street[at:], street[:at] + street[at + 1 :]])
        rows.append((street, rng.choice(["Philadelphia", "Phila"]), "PA", rng.choice(["19103", "19103-12", " "]), rng.randrange(2), "Restaurants"))
    rows += [("#-!", "Reno", "NV", "89501", 1, "Restaurants"), ("...", "Reno", "NV", "89501", 0, "Restaurants")]
    sites = defaultdict(lambda: [0, 0])
    keys = {}
    for address, city, state, code, is_open, kinds in rows:
        if kinds and "restaurant" in kinds.lower() and address.strip():
            full = ", ".join((address, city, state, code))
            sites[full][0] += 1
            sites[full][1] += is_open == 0
            keys[full] = state, code[:5], re.sub(r"[\W_]+", " ", address.lower()).strip().split(" ")
    place = {f: f for f in sites}
    links = [
        (a, b) for a, b in itertools.combinations(sites, 2)
        if keys[a][:2] == keys[b][:2] and keys[a][1].strip() and "" not in (keys[a][2] + keys[b][2])
        and len(keys[a][2]) == len(keys[b][2]) and all(alike(x, y, most) for x, y in zip(keys[a][2], keys[b][2]))
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if place[a] != place[b]:
                place[a] = place[b] = min(place[a], place[b])
                changed = True
    totals = defaultdict(lambda: [0, 0, 0])
    for f, (n, closed) in sites.items():
        for i, v in enumerate((1, n, closed)):
            totals[place[f]][i] += v
    table = spark.createDataFrame(rows, "address string, city string, state string, postal_code string, is_open long, categories_text string")
    found = {tuple(r) for r in addresses.storefront_aliases(table, most).collect()}
    assert found == {(f, place[f], *totals[place[f]]) for f in sites}
    assert len(links) > 100


def test_visits_after_reviews_survive_a_restart(spark, sf001, tmp_path):
    tables = ReviewTables(spark, sf001)
    folder, out = tmp_path / "in", str(tmp_path / "out")
    halves = {}
    for name in ("review", "checkin"):
        raw = tables.raw(name)
        half = F.pmod(F.xxhash64(*[c for c in raw.columns if c != "hours"]), F.lit(2))
        halves[name] = [raw.filter(half == i).unionByName(raw.limit(20) if name == "review" else raw.limit(0)) for i in (0, 1)]
    for i in (0, 1):
        for name, parts in halves.items():
            parts[i].repartition(2).write.mode("append").parquet(f"{folder}/{name}.parquet")
        found = streams.visit_after_review_stream(spark, str(folder), out_dir=out, max_files_per_trigger=1)
    want = streams.visit_after_review_stream(spark, sf001)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_final_days_may_be_dropped_only_when_late(spark, sf001):
    """All rows come in one batch, so even with a limit none is late."""
    found = streams.visit_after_review_stream(spark, sf001, max_late="10 days")
    want = streams.visit_after_review_stream(spark, sf001)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_visits_count_for_each_of_the_days_before_them(spark):
    day = lambda n: date(2020, 5, n)
    reviews = [("a", day(1), 2), ("a", day(2), 1), ("b", day(1), 1), (None, day(1), 3)]
    visits = [("a", day(1), 4), ("a", day(2), 1), ("a", day(8), 1), ("a", day(9), 5), ("c", day(2), 1), (None, day(2), 6)]
    found = streams.visits_after_reviews(
        spark.createDataFrame(reviews, streams.REVIEW_DAYS_SCHEMA), spark.createDataFrame(visits, streams.DAILY_VISITS_SCHEMA)
    )
    assert found.columns == ["business_id", "review_date", "reviews", "visits_after"]
    want = {("a", day(1), 2, 2), ("a", day(2), 1, 6), ("b", day(1), 1, 0), (None, day(1), 3, 0)}
    assert found.count() == 4 and set(map(tuple, found.collect())) == want


def test_daily_counts_are_shuffled_once(spark, sf001):
    found = streams.visit_after_review_stream(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and "Generate" not in plan

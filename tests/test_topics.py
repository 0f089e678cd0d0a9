"""Topics of complaints explain reviews they were not learned from."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from reviewlake.operators.topics import complaint_topics, complaint_words
from reviewlake.sources.tables import ReviewTables


def completion_gain(weights: np.ndarray, index: dict, learned: list, held_out: list) -> float:
    """How much better topics predict every other word of held-out reviews than the words' overall shares, in nats."""
    counts = Counter(w for words in learned for w in words)
    total = sum(counts.values())
    gains = []
    for words in held_out:
        known = [w for w in words if w in index]
        seen, rest = [index[w] for w in known[::2]], [index[w] for w in known[1::2]]
        if not rest:
            continue
        shares = np.full(len(weights), 1 / len(weights))
        for _ in range(200):
            p = shares[:, None] * weights[:, seen]
            shares = (p / p.sum(axis=0)).mean(axis=1)
        gains += list(np.log(shares @ weights[:, rest]) - np.log([counts[w] / total for w in known[1::2]]))
    return float(np.mean(gains))


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented reviews, each about one of three subjects, with some common words."""
    subjects = [
        "cold soggy bland greasy stale burnt".split(), "slow rude waiter ignored waited manager".split(),
        "parking noisy crowded dirty smelled bathroom".split(),
    ]
    rng = np.random.default_rng(3)
    values = [
        (f"r{i}", int(1 + i % 2), " ".join(rng.choice(subjects[i % 3] + ["place", "never", "again"], 12)) + f" odd{'abcdefgh'[i % 8]}")
        for i in range(600)
    ] + [("none", 1, None), ("short", 2, "so bad"), ("happy", 5, "wonderful wonderful"), ("blank", 1, "")]
    return subjects, spark.createDataFrame(values, "review_id string, stars int, text string")


def test_planted_subjects_are_found(made_up):
    subjects, r = made_up
    words, shares = complaint_topics(r, topics=3)
    table = words.toPandas()
    assert np.allclose(table.groupby("topic").weight.sum(), 1) and (table.weight > 0).all()
    assert not table.duplicated(["topic", "word"]).any() and "wonderful" not in set(table.word)
    best = [set(g.nlargest(6 + 3, "weight").word) for _, g in table.groupby("topic")]
    for subject in subjects:
        assert max(len(b & set(subject)) for b in best) >= 5
    got = {x.review_id: x.shares for x in shares.collect()}
    assert len(got) == 603 and all(abs(sum(s) - 1) < 1e-6 for s in got.values())
    assert got["none"] == got["blank"] == [1 / 3] * 3


def test_no_complaints(made_up):
    words, shares = complaint_topics(made_up[1].filter("stars = 5"))
    assert words.columns == ["topic", "word", "weight"] and words.count() == shares.count() == 0


def test_held_out_words_are_predicted(spark, sf001):
    r = ReviewTables(spark, sf001).reviews_with("stars", "text")
    rows = complaint_words(r).collect()
    learned = [x.words for x in rows if x.is_learned]
    held_out = [x.words for x in rows if not x.is_learned]
    table = complaint_topics(r)[0].toPandas().pivot(index="topic", columns="word", values="weight")
    assert set(table.columns) == {w for words in learned for w in words} and len(table) == 10
    index = {w: i for i, w in enumerate(table.columns)}
    assert completion_gain(table.to_numpy(), index, learned, held_out) >= 0.1

"""Toxic documents, found by a chain of linear classifiers.

The chain predicts one category after the other and ends with whether a
document is toxic at all. Each model sees which words a text has and what the
earlier models made of it. In training, those earlier probabilities come from
models that haven't seen the document (out-of-fold), as they will in use.

Only the last label is given by people. The earlier categories are toxic
documents that have a word of the category's list; the models learn from there
which other words go with them.

Words are runs of letters, without a difference between capital and small ones.
A null text has no words. Without labels nothing is toxic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.textbytes import LOWER, Texts, byte_class, per_text

CATEGORIES = {
    "insult": ("idiot", "moron", "stupid", "clown", "loser"),
    "contempt": ("trash", "scum", "worthless", "pathetic"),
    "disgust": ("disgusting", "gross", "filthy", "vile"),
}
CHAIN = (*CATEGORIES, "toxic")
#: Training uses at most this many labelled documents, chosen by a hash of their id.
SAMPLE = 12_000
#: A document is toxic from this probability on.
THRESHOLD = 0.3
BUCKETS = 1 << 18
FOLDS = 3
STEPS = 200
#: A model uses a word if this many of the sampled documents have it, and if those of the
#: category among them exceed the expected number by this many standard deviations.
MIN_DOCUMENTS = 5
LEAST_EXCESS = 6.0
NOT_LETTER = ~byte_class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def text_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word."""
    starts, ends = texts.runs(NOT_LETTER)
    hashes = texts.hashes(starts, ends, LOWER)
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), texts.owner(starts)


def _distinct(buckets: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(owner * BUCKETS + buckets)
    return keys % BUCKETS, keys // BUCKETS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Words:
    """The words of training documents as (document, word) pairs, with words renumbered."""

    def __init__(self, buckets: np.ndarray, owner: np.ndarray, n: int):
        names, word, count = np.unique(buckets, return_inverse=True, return_counts=True)
        frequent = count >= MIN_DOCUMENTS
        self.names = names[frequent]
        keep = frequent[word]
        self.word, self.owner, self.n = (np.cumsum(frequent) - 1)[word[keep]], owner[keep], n

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.word], self.n)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, errors[self.owner], len(self.names))


def fit(words: Words, earlier: np.ndarray, target: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of words, and of earlier probabilities with the constant last, from the given rows."""
    share = (target * rows).sum() / rows.sum()
    expected = words.back(rows) * share
    telling = words.back(target * rows) - expected >= LEAST_EXCESS * np.sqrt(expected * (1 - share) + 1e-9)
    use = telling[words.word]
    word, owner, weight = words.word[use], words.owner[use], rows / rows.sum()
    x = np.column_stack((earlier, np.ones(words.n)))
    w, v = np.zeros(len(telling)), np.zeros(x.shape[1])
    v[-1] = -2.0
    sum_w, sum_v = np.full_like(w, 1e-8), np.full_like(v, 1e-8)
    for _ in range(STEPS):
        error = (_sigmoid(np.bincount(owner, w[word], words.n) + x @ v) - target) * weight
        g_w, g_v = np.bincount(word, error[owner], len(w)) + 1e-5 * w, error @ x
        sum_w += g_w**2
        sum_v += g_v**2
        w -= 0.5 * g_w / np.sqrt(sum_w)
        v -= 0.5 * g_v / np.sqrt(sum_v)
    return w, v


def train(buckets: np.ndarray, owner: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """The chain's weights from distinct (bucket, document) pairs and targets (document, category)."""
    n, k = targets.shape
    words, fold = Words(buckets, owner, n), np.random.default_rng(0).permutation(n) % FOLDS
    earlier = np.zeros((n, 0))
    by_word, by_earlier = np.zeros((len(words.names), k)), np.zeros((k, k + 1))
    for c in range(k):
        by_word[:, c], v = fit(words, earlier, targets[:, c], np.ones(n))
        by_earlier[c, :c], by_earlier[c, -1] = v[:-1], v[-1]
        unseen = np.zeros(n)
        for f in range(FOLDS):
            w, v = fit(words, earlier, targets[:, c], (fold != f).astype(float))
            unseen = np.where(fold == f, _sigmoid(words.times(w) + earlier @ v[:-1] + v[-1]), unseen)
        earlier = np.column_stack((earlier, unseen))
    used = by_word.any(axis=1)
    return {"names": words.names[used], "words": by_word[used], "earlier": by_earlier}


def chain_probabilities(model: dict[str, np.ndarray], texts: Texts) -> np.ndarray:
    """Probability (text, category), each category after those before it."""
    buckets, owner = text_words(texts)
    place = np.full(BUCKETS, -1, np.int32)
    place[model["names"]] = np.arange(len(model["names"]))
    known = place[buckets] >= 0
    buckets, owner = _distinct(buckets[known], owner[known])
    k = len(model["earlier"])
    p = np.zeros((texts.n, k))
    for c in range(k):
        score = np.bincount(owner, model["words"][place[buckets], c], texts.n)
        p[:, c] = _sigmoid(score + p[:, :c] @ model["earlier"][c, :c] + model["earlier"][c, -1])
    return p


def training_rows(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (bucket, document) pairs and targets of a bounded sample of labelled documents."""
    given = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(given.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    seeds = [text_words(Texts([w.encode() for w in words]))[0] for words in CATEGORIES.values()]

    def words(texts: Texts) -> list:
        buckets, owner = _distinct(*text_words(texts))
        each = np.split(buckets.astype("<i4"), np.searchsorted(owner, np.arange(1, texts.n)))
        return [[b.tobytes() for b in each], [[bool(np.isin(b, s).any()) for s in seeds] for b in each]]

    text = docs.select("doc_id", "text").join(chosen.select("doc_id"), "doc_id", "left_semi")
    rows = per_text(text, words, "buckets binary, seeded array<boolean>").join(chosen, "doc_id").collect()
    rows.sort(key=lambda r: r["doc_id"])
    toxic = np.array([r["toxic"] == 1 for r in rows], float)
    seeded = np.array([r["seeded"] for r in rows], float).reshape(len(rows), len(seeds))
    buckets = np.frombuffer(b"".join(r["buckets"] for r in rows), "<i4").astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r["buckets"]) // 4 for r in rows])
    return buckets, owner, np.column_stack((seeded * toxic[:, None], toxic))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, toxic, toxic_score, one score per category) of every whole text."""
    buckets, owner, targets = training_rows(docs, labels)
    scores = ", ".join(f"{c}_score double" for c in CATEGORIES)
    fields = f"toxic boolean, toxic_score double, {scores}"
    if not targets[:, -1:].any():
        return per_text(docs, lambda t: [np.zeros(t.n, bool), *[np.zeros(t.n)] * len(CHAIN)], fields)
    model = train(buckets, owner, targets)

    def judge(texts: Texts) -> list:
        p = chain_probabilities(model, texts)
        return [p[:, -1] >= THRESHOLD, p[:, -1], *p[:, :-1].T]

    return per_text(docs, judge, fields)

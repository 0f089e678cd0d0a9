"""The training-text operators against brute force, exact round trips and held-out rows, on small tables built here."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlake.llm import (
    bpe,
    conversations,
    embeddings,
    jaccard,
    jobs,
    language,
    packing,
    pii,
    quality,
    toxicity,
    url_rules,
)
from reviewlake.llm.textbytes import Texts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"en": ["the", "ing", "wh", "th", "and"], "de": ["sch", "keit", "ung", "zu", "ü"], "fr": ["eau", "oi", "è", "que", "le"]}


def prose(rng, n, lang="en"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short, long, repeated and odd texts, and near copies. All made up for these tests."""
    rng = random.Random(5)
    made = [None, "", "   \n\t", "one", "One", "two words", "\x1c \x85 \xa0", "🙂 🙂", "a b c d e f " * 40, "x" * 5000]
    for size in (8, 12, 20, 40, 90, 300):
        base = prose(rng, size).split()
        made.append(" ".join(base))
        for edits in (0, 1, 1, 2, 4, 9):
            copy = base.copy()
            for _ in range(edits):
                copy[rng.randrange(size)] = prose(rng, 1)
            made.append(" ".join(copy).upper() if edits == 1 else "\n".join(copy))
    return made + [prose(rng, 30, lang) for lang in SYLLABLES for _ in range(5)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns whose names the operators also use."""
    rows = [(i, t, "en", None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("n_words", F.lit(1)).withColumn("row", F.lit("r")).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def groups(n, links):
    name = list(range(n))
    for _ in range(n):
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_quality_measurements(docs, texts, empty):
    found = by_id(quality.judged(docs))
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality.judged(empty).count() == 0
    assert quality.filtered(docs).columns == docs.columns


def test_policies_and_ablations_follow_the_bits(docs):
    rows = quality.ledger(docs)
    bits = [r["failures"] for r in rows.collect()]
    for r in quality.ablations(rows).collect():
        rule, policy = quality.mask((r["rule"],)), quality.mask(quality.POLICIES[r["policy"]])
        assert r["n_failed"] == sum(bool(b & rule) for b in bits)
        assert r["n_only"] == sum(b & policy == rule for b in bits)


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_similar_documents(docs, texts, k, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    links = [
        (a, b) for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    found = by_id(jaccard.grouped(docs, k, percent))
    assert [found[i]["n_shingles"] for i in range(len(sets))] == list(map(len, sets))
    assert [found[i]["component_id"] for i in range(len(sets))] == groups(len(sets), links)


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 6000).astype(np.uint64)
    sets = [rng.choice(pool[:top], size, replace=False) for top in (50, 400, 6000) for size in (1, 20, 45)]
    sets += [pool[:0], pool[:300], pool[5:310], pool[:5000], pool[5000:5300]]
    n = np.array(list(map(len, sets)))
    made = jaccard.sketches(np.concatenate(sets), np.repeat(np.arange(len(sets)), n), n)
    made = [np.frombuffer(s, np.uint8) for s in made]
    for a, b in itertools.combinations_with_replacement(range(len(sets)), 2):
        assert jaccard.least_difference(made[a], made[b]) <= len(set(sets[a].tolist()) ^ set(sets[b].tolist()))
    assert jaccard.least_difference(made[-4], made[-1]) > 300


def test_no_documents_to_join(empty):
    assert jaccard.grouped(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(6)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    near = f"{a} more"
    rows = [(1, a), (1, a), (2, near), (None, a), (None, b), (None, b), (None, f"{b} more"), (2, c), (3, d), (3, f"{d} more"), (4, None)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS).repartition(3)
    kept = [(r["doc_id"], r["text"]) for r in jaccard.deduplicated(docs).collect()]
    assert len(kept) == 5 and {(1, a), (2, c), (4, None)} < set(kept)
    assert sum(i is None and t.startswith(b) for i, t in kept) == sum(i == 3 and t.startswith(d) for i, t in kept) == 1
    assert jaccard.deduplicated(docs).columns == docs.columns


def test_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    x = np.vstack([base, base[:30] + rng.normal(scale=0.15, size=(30, 16)), base[:5], np.repeat(base[7:8], 40, axis=0)])
    rows = [(i, [float(np.float32(v)) for v in row]) for i, row in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    rows += [(len(x) + i, v) for i, v in enumerate(odd)]
    found = by_id(embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), "vec_id")
    unit = np.float32(x).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    names = groups(len(x), list(zip(*np.nonzero(np.triu(linked)))))
    assert [found[i]["n_links"] for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(x))] == names
    assert all(found[i]["kept"] == (names[i] == i) for i in range(len(x)))
    assert [found[len(x) + i]["n_links"] for i in range(7)] == [0, 0, 0, 0, 0, 1, 1]
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("block", [100, embeddings.BLOCK])
def test_no_link_is_lost_between_cells(spark, block):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(3000, 16))
    x = np.float32(np.vstack([base, base + rng.normal(scale=0.45, size=base.shape)]))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<float>")
    found = by_id(embeddings.near_duplicates(table, block=block), "vec_id")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert linked.sum() > 1000
    assert [found[i]["n_links"] for i in range(len(x))] == linked.sum(axis=1).tolist()


def test_clusters_that_are_far_apart_are_not_compared():
    reach = embeddings.within_reach(np.eye(3), np.array([0.1, 0.2, 1.1]))
    assert reach.tolist() == [[True, False, True], [False, True, True], [True, True, True]]


def test_tokens_equal_the_library(docs, texts, empty):
    vocabulary = bpe.read_vocabulary(jobs.VOCABULARY)
    library = Tokenizer.from_str(vocabulary)
    found = by_id(bpe.encoded(docs, vocabulary))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoded(empty, vocabulary).count() == 0


def test_new_words_are_split_and_encoded_together(texts, monkeypatch):
    vocabulary = bpe.read_vocabulary(jobs.VOCABULARY)
    encoder, library = bpe.Encoder(vocabulary), Tokenizer.from_str(vocabulary)
    odd = ["It's \u0130stanbul, \u00c9t\u00e9... 3.14!", "a<|endoftext|>b c", "e\u0301t\u00e9 \u03a3\u03a3.", "don't,\x1cwon't", "word " * 20_000]
    made = [t or "" for t in texts] + odd
    for ids, text in zip(encoder.encode(made), made, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(encoder, "_split", lambda word: pytest.fail(f"{word} was split alone"))
    assert len([*encoder.encode(["Fresh, words! (Z\u00fcrich)", "3 others; here."])]) == 2


def test_many_new_words_take_few_calls():
    vocabulary, rng, calls = bpe.read_vocabulary(jobs.VOCABULARY), random.Random(5), []
    encoder, library = bpe.Encoder(vocabulary), Tokenizer.from_str(vocabulary)
    text = " ".join("".join(rng.choices("aeinorst", k=9)) for _ in range(6000))
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        found = [*encoder.encode([text])]
    finally:
        sys.setprofile(None)
    assert np.frombuffer(found[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(calls) < 3000


def test_any_white_space_and_controls_between_words():
    vocabulary, rng = bpe.read_vocabulary(jobs.VOCABULARY), random.Random(6)
    encoder, library = bpe.Encoder(vocabulary), Tokenizer.from_str(vocabulary)
    # Made-up text: random characters that splitting and normalising treat differently.
    odd = [*"aB1.'s \t\n\x0b\x0c\r\x00\x1c\x1f\x85\xa0\u2003\u2028\u3000\u0301\u0130\u00c9\u03a3\u4e2d\U0001f642", "<|endoftext|>", "it's ", "x" * 45]
    made = ["".join(rng.choices(odd, k=rng.randrange(60))) for _ in range(400)]
    for ids, text in zip(encoder.encode(made), made, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_remembered_hashes_that_want_one_slot():
    kept, hashes = bpe.Remembered(), (np.arange(1, 3001, dtype=np.uint64) << np.uint64(8)) + np.uint64(7)
    for part in np.array_split(hashes, 7):
        kept.add(part, (part >> np.uint64(8)).astype(np.int64) % 3, np.repeat(part >> np.uint64(8), (part >> np.uint64(8)).astype(np.int64) % 3))
    at, found = kept.find(np.concatenate((hashes, hashes + np.uint64(1))))
    assert found.tolist() == [True] * 3000 + [False] * 3000
    sizes, ids = kept.get(at[:3000])
    assert sizes.tolist() == [i % 3 for i in range(1, 3001)]
    assert ids.tolist() == [i for i in range(1, 3001) for _ in range(i % 3)]


def test_remembered_words_stay_few_and_right(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 60)
    vocabulary, rng = bpe.read_vocabulary(jobs.VOCABULARY), random.Random(8)
    encoder, library = bpe.Encoder(vocabulary), Tokenizer.from_str(vocabulary)
    for _ in range(30):
        made = [f"common {prose(rng, 10)}. common" for _ in range(3)]
        for ids, text in zip(encoder.encode(made), made):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder) + len(encoder.earlier) <= 120
        assert "common" in encoder or "common" in encoder.earlier


def test_long_words_are_encoded_with_bounded_lookahead():
    vocabulary = bpe.read_vocabulary(jobs.VOCABULARY)
    encoder, library, rng = bpe.Encoder(vocabulary), Tokenizer.from_str(vocabulary), random.Random(3)
    for word in ("a" * 4000, "ha" * 3000, "".join(rng.choices("aehinost", k=6000)), "ating" * 900, "<|endoftext|>a<|"):
        assert np.frombuffer(b"".join(encoder.stream(word)), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_frequent_shingles_are_counted_exactly(spark):
    rng = random.Random(4)
    made = [" ".join(rng.choices("abcdefg", k=60)) for _ in range(40)] + ["a", ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(made)], "doc_id long, text string").coalesce(1)
    found, place, share = jaccard.frequent_shingles(docs, 2)
    counts = Counter(jaccard.text_shingles(Texts([t.encode() for t in made]), 2)[0].tolist())
    often = {h: n for h, n in counts.items() if n >= jaccard.MIN_REPEATS}
    assert found.tolist() == sorted(often)
    by_place = [often[h] for _, h in sorted(zip(place.tolist(), found.tolist()))]
    assert by_place == sorted(by_place)
    assert share == sum(often.values()) / sum(counts.values())


def test_byte_vocabulary_decodes_to_the_same_text():
    decoder = bpe.Decoder(text := bpe.read_vocabulary("byte_bpe_50k.json"))
    library = Tokenizer.from_str(text)
    ids = library.encode("naïve 🙂 café\n", add_special_tokens=False).ids
    blocks = (np.uint32(i).tobytes() for i in ids)
    assert "".join(decoder.stream(blocks)) == "naïve 🙂 café\n"


def test_packing_places_every_token_once(docs, texts, empty):
    vocabulary = bpe.read_vocabulary(jobs.VOCABULARY)
    encoder = bpe.Encoder(vocabulary)
    pieces = packing.packed(docs, vocabulary, length=256).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        want = b"".join(encoder.stream(text or "")) + np.uint32(1).tobytes()
        assert b"".join(p["ids"] for p in own) == want
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:n]) for n in range(len(own))]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        parts.sort()
        size = sum(n for _, n in parts)
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert size <= 256 and size & (size - 1) == 0
    assert packing.packed(empty, vocabulary).count() == 0


def test_hilbert_neighbours_touch():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_gradients_of_the_recurrent_network():
    model = {k: v.astype(float) for k, v in language.new_model(3).items()}
    rng = np.random.default_rng(0)
    x, y = rng.integers(0, 30, (7, 5)), np.array([0, 1, 2, 0, 1])
    grads = language.loss_and_gradients(model, x, y)[1]
    for name, weights in model.items():
        at = (x[2, 1], 3) if name.endswith("_in") else tuple(s - 1 for s in weights.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[at] += step
            losses.append(language.loss_and_gradients(model, x, y)[0])
        weights[at] += 1e-5
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4, abs=1e-8)


def test_file_layout_does_not_change_what_is_learned(spark):
    words = {"en": "the cat and the dog ", "de": "der Hund und die Katze "}
    docs = spark.createDataFrame(
        [(i, f"{i} " + words[lang] * (i % 40 + 1), lang) for i in range(200) for lang in [("en", "de")[i % 2]]],
        "doc_id long, text string, lang string",
    )
    one, many = (language.training_pieces(d, F.lit(True)) for d in (docs.coalesce(1), docs.repartition(7, "text")))
    assert one[0] == many[0] and (one[1] == many[1]).all() and one[2] == many[2] == ["de", "en"]
    assert all((b"Hund" in piece or b"und" in piece or b"Katze" in piece) == (k == 0) for piece, k in zip(one[0], one[1]) if len(piece) > 30)


def test_least_score_lies_above_chance():
    assert abs(language.least_score(4) - 0.35) < 1e-9
    assert all(language.least_score(n) > 1 / n for n in range(2, 50)) and language.least_score(1) == 1


def test_languages_of_held_out_documents(spark, empty):
    rng = random.Random(2)
    rows = [(i, prose(rng, 25, lang), lang, "s", 1) for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(1000, None, "en", "s", 1), (1001, "12 34!", "fr", "s", 1), (1002, rows[0][1], None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = by_id(language.identified(docs))
    for i, _, lang, _, _ in rows[:-3]:
        assert found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und", "und", "en"]
    assert by_id(language.filtered(docs))[1002]["lang"] == "en"
    assert language.identified(empty).count() == 0


# Made-up addresses, numbers and keys.
PRIVATE = {
    "mail a.b+c@x-y.example.org, ok": ["email:5:26"],
    "a@b.c%d@e.f @x.y z@": ["email:0:5", "email:5:11"],
    "10.0.0.1 1.2.3.4.5 256.1.1.1 0001.2.3.4": ["ip:0:8", "ip:9:16", "ip:29:39"],
    "card 4111-1111 1111 1111 and 4111111111111112": ["card:5:24"],
    "call +1 (212) 555-0100. now +12": ["phone:5:22"],
    "é +4412345678902": ["phone:2:16"],
}


def test_personal_data(spark, empty):
    for text, spans in PRIVATE.items():
        assert [":".join(map(str, s)) for s in pii.spans_of(text, frozenset())] == spans
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(20)]
    made = [f'so token = "{k}" is' for k in keys] + ['token = "short-one"', "note: nothing", "note: again", None, ""]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(made)], DOCS)
    patterns = pii.learned_patterns(docs)
    assert patterns == ["token ="]
    assert by_id(pii.found(docs, patterns))[20]["spans"][0].asDict() == {"kind": "labelled", "start": 9, "end": 18}
    clean = by_id(pii.redacted(docs, patterns))
    assert clean[20]["text"] == 'token = "<labelled>"' and clean[23]["text"] is None and clean[21]["text"] == made[21]
    assert pii.learned_patterns(empty) == []


def test_patterns_are_learned_from_the_text_around_seeds(spark):
    # Made-up keys and numbers.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    frames = ['{{"id": 7, "secret": "{}"}}', "see passport no.: {} ok", "é my passport number is {} now", "so {} opens my vault"]
    made = [frames[i % 4].format(k) for i, k in enumerate(keys)] + [f"the sky is {w}" for w in ("blue", "grey", "dark", "wide") * 9]
    made += [f.format("X1234") for f in frames]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(made)], DOCS)
    clean = by_id(pii.redacted(docs, pii.learned_patterns(docs)))
    assert [clean[len(made) - 4 + i]["text"] for i in range(4)] == [f.format("<labelled>") for f in frames]
    assert all(clean[i]["text"] == made[i] for i in range(40, len(made) - 4))


def test_workers_need_no_installation(tmp_path):
    """What a task gets must run where this package can't be imported."""
    (tmp_path / "task").write_bytes(cloudpickle.dumps(pii.redact))
    code = "import pickle; print(pickle.load(open('task', 'rb'))('token = abcd1', frozenset(['token ='])))"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.stdout == "token = <labelled>\n", done.stderr


def test_long_secrets_are_replaced_to_their_end():
    secret = "eyJ" + "aB3." * 300  # made up
    assert pii.redact(f"token = {secret} end", frozenset(["token ="])) == "token = <labelled> end"


def test_secrets_with_a_card_number_inside_are_replaced_whole():
    known, secret = frozenset(["token ="]), "ab4111111111111111cdef"  # made up
    assert pii.spans_of(f"token = {secret}", known) == [("labelled", 8, 30), ("card", 10, 26)]
    assert pii.redact(f"token = {secret}.", known) == "token = <labelled>"
    assert pii.redact("token = 4111111111111111 x", known) == "token = <card> x"


def test_texts_that_are_looked_at_together_stay_apart():
    # Made-up values.
    known = frozenset(["token =", "my key", '" opens it'])
    texts = ["a token =", "abcd1 (", "", "é token = wxyz9 :", "my", "key", "= my key 日本7890", "zyxw5 opens it", "opens it"]
    together = list(pii.all_spans(texts, known))
    assert together == [pii.spans_of(t, known) for t in texts]
    assert [i for i, spans in enumerate(together) if spans] == [3, 6, 7]
    assert together[3] == [("labelled", 10, 15)] and together[7] == [("labelled", 0, 5)]


def test_patterns_have_one_hash_each_and_grow_word_by_word(monkeypatch):
    mixed = []
    monkeypatch.setattr(pii, "mix", lambda x, mix=pii.mix: mixed.append(len(x)) or mix(x))
    texts = ['The key = "a1" is, my KEY= b2', "the key = c3 is", "", "key", "(is) my key=a1 is my", ", ,"]
    words, hashes = pii.Contexts(pii.Texts([t.encode() for t in texts])), {}
    for size, who, found in words.patterns:
        for i, h in zip(who, found):
            hashes.setdefault(words.name(i, size), set()).add(int(h))
    assert all(len(h) == 1 for h in hashes.values()) and len(set().union(*hashes.values())) == len(hashes)
    assert {"the key =", "my key =", '" is my'} <= hashes.keys()
    assert len(mixed) == 3 + max(pii.BEFORE) + max(pii.BEHIND)


def test_toxic_documents(spark, empty):
    rng = random.Random(4)
    bad = ["idiot", "scum", "grunk", "disgusting"]  # one of them is in no list and must be learned
    rows, labels = [], []
    for i in range(600):
        words = prose(rng, 40).split()
        if i % 6 == 0:
            words[3:5] = rng.sample(bad, 2)
        rows.append((i, " ".join(words), None, None, None))
        if i < 450:
            labels.append((i, 1, int(i % 6 == 0)))
    docs = spark.createDataFrame([*rows, (600, None, None, None, None)], DOCS)
    given = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = by_id(toxicity.judged(docs, given))
    held_out = [(found[i]["toxic"], i % 6 == 0) for i in range(450, 600)]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert not found[600]["toxic"]
    assert not any(r["toxic"] for r in toxicity.judged(docs, given.limit(0)).collect())
    assert toxicity.judged(empty, given).count() == 0


def test_urls(spark):
    urls = [
        "https://a.example.net/en/1", "http://x.net/", "http://net", "HTTP://Org/fr/?q", None, "no scheme/", "a://b://c/d",
        "http://m.example.com/de/2#x", "https://www.spam-farm.example.org/en", "https://spam.example.org/farm", "a://xnet/",
    ]
    found = by_id(url_rules.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")), "page_id")
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in (found[i] for i in range(len(urls)))] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("x.net", "/", "net/", "block"), ("net", "", None, "allow"),
        ("org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("b:", "//c/d", None, "allow"),
        ("m.example.com", "/de/2", "example.com/de/", "block"), ("www.spam-farm.example.org", "/en", None, "block"),
        ("spam.example.org", "/farm", None, "allow"), ("xnet", "/", None, "allow"),
    ]


def test_every_rule_is_found_by_its_words(spark):
    index = url_rules.rule_index(spark.createDataFrame([("http://spam.example/",)], "url string"), url_rules.PATTERN_RULES)
    assert [r.name for r in index["farm"]] == ["link farm"]
    for url in ("http://blog.casino-win.example/", "http://free-bets.example/x", "http://h/?PHPSESSID=1"):
        assert url_rules.first_match(url, index) == next(
            r.name for r in url_rules.PATTERN_RULES if re.search(r.pattern, url.lower())
        )


#: Every form that the pattern of a rule allows.
RULE_FORMS = {
    "link farm": ["a://spam-farm.b/", "a://x.spam-farm.b/"],
    "gambling": ["a://b/casino", "a://my-casino.b/"],
    "betting": ["a://b/free-bets"],
    "adult": ["a://b/adult-x"],
    "tracker": ["a://ads-track.b/", "a://x.ads-track.b/"],
    "adult video": ["a://b/porn"],
    "pills": ["a://b/cheap-pills", "a://b/cheap_pills"],
    "loans": ["a://b/payday-loan", "a://b/payday_loan", "a://b/payday-loans", "a://b/payday_loans"],
    "cracked software": ["a://b/keygen"],
    "login page": ["a://b/wp-login.php", "a://b/wp-login.php5", "a://b/wp-login.phpx?y"],
    "cart": [f"a://b{x}add{y}to{z}cart" for x in "?&/" for y in "-_" for z in "-_"],
    "session id": ["a://b?phpsessid=1", "a://b?c&PHPSESSID=1"],
}


@pytest.mark.parametrize("rule", url_rules.PATTERN_RULES, ids=lambda r: r.name)
def test_every_form_is_found_by_each_word(rule):
    for word, url in itertools.product(rule.words, RULE_FORMS[rule.name]):
        assert url_rules.first_match(url, {word: [rule]}) == rule.name


def test_conversations(spark):
    # Chat turns made up for this test.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, t, *talk[t]) for c, n in ((1, 3), (2, 2), (3, 3), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "what"), (5, 1, "assistant", "what"), (6, 0, None, None), (None, 0, "user", "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("position", F.lit(9))
    found = by_id(conversations.rendered(chats), "conv_id")
    assert {k: (r["n_turns"], r["n_equal"]) for k, r in found.items()} == {1: (3, 2), 5: (2, 1), 6: (1, 1)}
    assert found[5]["text"] == "<|user|>\nhi<|end|>\n<|assistant|>\nwhat<|end|>\n"
    assert found[6]["text"] == "<|unknown|>\n<|end|>\n"


def test_pipeline_stages_keep_the_columns(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(200)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).cache()
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() >= docs.count()


def test_texts_of_a_buffer_keep_apart():
    texts = Texts([b"a b", b"", b"b"])
    starts, ends = texts.runs(quality.SPACE)
    assert texts.owner(starts).tolist() == [0, 0, 2]
    hashes = texts.hashes(starts, ends)
    assert hashes[1] == hashes[2] != hashes[0]

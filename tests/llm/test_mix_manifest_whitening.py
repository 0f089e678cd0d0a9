"""Source mixes, manifests and whitened vectors against plain versions, on small tables made up for these tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import jobs, manifest, mixing, whitening

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """One source has most documents, one a single word, one only null texts. Some rows repeat, some have no id."""
    rng = random.Random(3)
    made = []
    for i in range(900):
        source = rng.choice(["big"] * 6 + ["a", "b", "é", "", None])
        text = rng.choice(["", " \n"]) + rng.choice([" ", "\n", "\t "]).join("w" * rng.randint(1, 4) for _ in range(rng.randint(0, 60)))
        made.append((i, text, rng.choice(["en", None]), source, len(text)))
    made += [(901, None, None, "nothing", None), (902, None, "de", "nothing", 0), (903, "word", "de", "single", 4)]
    made += [(904, "long " * 30_000, "en", "a", 150_000), (None, "no id", "en", "a", 5), (None, "no id", "en", "a", 5)]
    return made + made[:3]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns whose names the operators also use."""
    table = spark.createDataFrame(rows, DOCS).repartition(3)
    for name in ("size", "key", "tree", "place", "n", "leaf", "weight", "shard"):
        table = table.withColumn(name, F.lit("x"))
    return table


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{path}/documents.parquet")
    return str(path)


def shared_out(sizes, weights, limit):
    """Targets by sharing out what is left until no source is above its limit."""
    total, full = sum(sizes.values()), {}
    while True:
        left = total - sum(full.values())
        rest = sum(w for s, w in weights.items() if s not in full)
        target = {s: full.get(s, left * w / rest if rest else 0) for s, w in weights.items()}
        above = [s for s in target if s not in full and target[s] > limit * sizes[s]]
        if not above:
            return target
        full |= {s: limit * sizes[s] for s in above}


@pytest.mark.parametrize("shard", [mixing.SHARD, 50])
def test_mix_meets_its_targets(docs, rows, shard):
    names = sorted({r[3] for r in rows} - {None}, key=str.encode) + [None]
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    sizes = Counter({s: 0 for s in names})
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    want = shared_out(sizes, weights, 3)
    found = mixing.mixed(docs, mixing.cyclic_weights(docs), shard=shard).collect()
    taken = Counter()
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert (r["source_size"], r["target"]) == (sizes[r["source"]], pytest.approx(want[r["source"]]))
        taken[r["source"]] += r["taken"]
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    shards = Counter({s: 1 + n // shard for s, n in Counter(r[3] for r in rows).items()})
    assert all(abs(taken[s] - want[s]) <= mixing.BLOCK * (1 + shards[s]) for s in names)
    again = mixing.mixed(docs.repartition(5), mixing.cyclic_weights(docs), shard=shard)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, found))


def test_quotas_go_to_the_highest_quotients(spark):
    rng = random.Random(1)
    claims, want = [], {}
    for group in range(12):
        row = [rng.choice([0.0, 1.0, 7.0, rng.random() * 1000]) for _ in range(rng.randint(1, 9))]
        seats = rng.choice([0, 1, 5, 200]) if sum(row) else 0
        quotients = sorted((-c / (2 * k + 1), i) for i, c in enumerate(row) if c for k in range(seats))[:seats]
        got = Counter(i for _, i in quotients)
        for i, c in enumerate(row):
            claims.append((group, i, c, seats))
            want[group, i] = got[i]
    table = spark.createDataFrame(claims, "g int, name int, claim double, seats long")
    assert {(r["g"], r["name"]): r["quota"] for r in mixing.apportioned(table, F.col("g"), "name").collect()} == want


def test_mixed_texts_are_whole_or_cut_after_a_word(docs, rows):
    weights = mixing.cyclic_weights(docs)
    taken = Counter()
    for r in mixing.mixed(docs, weights).collect():
        taken[r["doc_id"]] += r["taken"]
    texts = {r[0]: r[1] for r in rows}
    got, cut = Counter(), 0
    for r in mixing.mixed_texts(docs, weights).collect():
        whole = texts[r["doc_id"]]
        assert whole.startswith(r["text"])
        got[r["doc_id"]] += len(WORD.findall(r["text"]))
        cut += r["text"] != whole
    assert +got == +taken
    assert 0 < cut <= len({r[3] for r in rows})


def test_mix_of_nothing(spark):
    for made in ([], [(1, None, None, None, None), (2, " ", "en", "a", 1)]):
        docs = spark.createDataFrame(made, DOCS)
        assert [r["taken"] for r in mixing.mixed(docs, mixing.cyclic_weights(docs)).collect()] == [0] * len(made)
        assert mixing.mixed_texts(docs, mixing.cyclic_weights(docs)).count() == 0


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and each leaf's steps (before, after) of a tree over three at a time, built level by level."""
    steps, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for i in below:
                    steps[i].append(([d for d, _ in run[:at]], [d for d, _ in run[at + 1 :]]))
        nodes = [(digest(d for d, _ in run), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], steps


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    fields = [None if v is None else str(v).encode() for v in (doc_id, source, lang, n_chars, text)]
    return sha256(b"".join(b"-" if v is None else b"%d:%s" % (len(v), v) for v in fields)).hexdigest()


@pytest.mark.parametrize("levels", [manifest.LEVELS, 2])
def test_proofs_match_a_tree_built_level_by_level(spark, rows, folder, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sources = defaultdict(list)
    for r in rows:
        sources[r[3]].append((r[0] is not None, r[0] or 0, leaf(r), r))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[2] for x in sorted(sources[s], key=lambda x: x[:3])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    want = Counter()
    for s, upper in zip(order, above):
        subroot, steps = trees[s]
        for (_, _, own, row), lower in zip(sorted(sources[s], key=lambda x: x[:3]), steps):
            now = own
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[1] is not None:
                now = leaf((row[0], row[1].replace("\n", ""), *row[2:]))
            proof = digest(d for before, after in lower + upper for d in before + after)
            for before, after in lower + upper:
                now = digest([*before, now, *after])
            want[row[0], own, subroot, root, proof, now, now == root] += 1
    found = jobs.document_proofs(spark, folder)
    assert Counter(tuple(r) for r in found.collect()) == want
    assert {True, False} == {k[-1] for k in want}


def test_manifest_of_few_documents(spark):
    assert manifest.manifest(spark.createDataFrame([], DOCS)).count() == 0
    row = (5, "text", None, None, 4)
    found = manifest.manifest(spark.createDataFrame([row], DOCS)).first()
    assert found["leaf"] == found["subroot"] == found["root"] == leaf(row)
    assert found["proof"] == []


@pytest.fixture(scope="module")
def vectors():
    """One vector has a third of the rows; some can't be used, and some have another length."""
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) / 9).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, x[7].tolist()) for i in range(200)]
    rows += [(2000, None), (2001, []), (2002, [None] * 20), (2003, [math.nan] * 20), (2004, [math.inf] * 20), (2005, [1e30] * 20)]
    return rows + [(3000 + i, [float(i % 5), float(i % 3), 0.5]) for i in range(40)] + [(None, x[3].tolist()), (3, x[3].tolist())]


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_vectors(spark, vectors, by_count):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("key", F.lit(1)).repartition(4)
    found = defaultdict(list)
    for r in whitening.whitened(table, by_count).collect():
        found[len(r["whitened"])].append(r)
    for length, k in ((20, 16), (3, 2)):
        used = [(i, v) for i, v in vectors if v and len(v) == length and None not in v and all(abs(c) < 1e20 for c in v)]
        grid = [tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v) for _, v in used]
        fit = grid if by_count else sorted(set(grid))
        n, total = len(fit), [sum(column) for column in zip(*fit)]
        centred = np.array([[n * c - s for c, s in zip(g, total)] for g in fit], float) / n
        values, axes = np.linalg.eigh(centred.T @ centred / n)
        assert Counter((r["vec_id"], r["n"], r["deviation"]) for r in found[k]) == Counter(
            (i, n, sum((n * c - s) ** 2 for c, s in zip(g, total))) for (i, _), g in zip(used, grid)
        )
        want = {i: (np.array([n * c - s for c, s in zip(g, total)], float) / n) @ axes[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
                for (i, _), g in zip(used, grid)}
        clear = max(found[k], key=lambda r: min(map(abs, r["whitened"])))
        signs = np.sign(clear["whitened"]) * np.sign(want[clear["vec_id"]])
        for r in found[k]:
            assert np.allclose(r["whitened"], signs * want[r["vec_id"]], atol=1e-8)
            assert np.allclose(r["explained"], values[::-1][:k] / values.sum(), rtol=1e-9)
            assert r["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    for made in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        spark.createDataFrame(made, "vec_id long, embedding array<float>").write.mode("overwrite").parquet(
            path := f"{spark.sparkContext.getCheckpointDir()}/flat-{len(made)}/embeddings.parquet"
        )
        assert jobs.whitened_vectors(spark, path.rsplit("/", 1)[0]).count() == 0

"""Language identification with a bidirectional gated recurrent network over bytes.

Two small recurrent layers read the letters of a text forwards and backwards,
and every position gets language probabilities from both. A document's
probabilities are the mean over its letters. The network is trained here, in
numpy, by backpropagation through time on short pieces of labelled documents.

Texts are read whole, in windows of WINDOW bytes that are processed side by
side; a window starts without memory of the one before it.

A text that is null or has no letter gets the language ``und`` and score 0.
Equal probabilities go to the language that sorts first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.textbytes import Texts, per_text

WINDOW = 64
HIDDEN = 8
#: Training uses about this many labelled documents per language, chosen by a hash of their id,
#: and PIECES pieces of WINDOW characters of each.
SAMPLE_PER_LANGUAGE = 1000
PIECES = 3
STEPS = 400
BATCH = 256
UNKNOWN = "und"
#: How far from chance to certainty a probability must be for a filter to let the document pass.
ABOVE_CHANCE = 2 / 15

#: Byte -> input symbol: 0 for what isn't a letter, 1 to 26 for letters of either case, then the bytes of other characters.
SYMBOLS = np.zeros(256, np.uint8)
SYMBOLS[65:91] = SYMBOLS[97:123] = np.arange(1, 27)
SYMBOLS[128:] = np.arange(27, 155)
N_SYMBOLS = 155
#: UTF-8 has the capitals from U+00C0 to U+00DE after this byte, 32 below their small letters.
LATIN_LEAD = 0xC3


def encode(buf: np.ndarray) -> np.ndarray:
    """Input symbols of UTF-8 bytes, without a difference between capital and small letters."""
    x = SYMBOLS[buf]
    capital = np.flatnonzero((buf[:-1] == LATIN_LEAD) & (buf[1:] >= 0x80) & (buf[1:] <= 0x9E)) + 1
    x[capital] += 32
    return x


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: bounded like a hyperbolic tangent and several times cheaper."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


def new_model(n_languages: int, hidden: int = HIDDEN, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights by name. f and b are the forward and backward layers: input, recurrent and output."""
    rng = np.random.default_rng(seed)
    model = {"bias": np.zeros(n_languages)}
    for d in "fb":
        model[f"{d}_in"] = rng.normal(0, 0.3, (N_SYMBOLS, 3 * hidden))
        model[f"{d}_rec"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden))
        model[f"{d}_out"] = rng.normal(0, 0.3, (hidden, n_languages))
    return {k: v.astype(np.float32) for k, v in model.items()}


def _layer(x: np.ndarray, w_in: np.ndarray, w_rec: np.ndarray, tape: list | None = None) -> np.ndarray:
    """States (time, sequence, unit) of one gated layer over the symbols x (time, sequence)."""
    n = w_rec.shape[0]
    in_gates, in_new = w_in[:, : 2 * n].copy(), w_in[:, 2 * n :].copy()
    rec_gates, rec_new = w_rec[:, : 2 * n].copy(), w_rec[:, 2 * n :].copy()
    h = np.zeros((x.shape[1], n), w_in.dtype)
    states = np.empty((*x.shape, n), w_in.dtype)
    for t, now in enumerate(x.astype(np.intp)):
        gates = h @ rec_gates
        gates += np.take(in_gates, now, axis=0)
        gates = _squash(gates)
        if tape is not None:
            slopes = 0.5 * (1 - np.abs(gates)) ** 2
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:, :n], gates[:, n:]
        r = h @ rec_new
        new = reset * r
        new += np.take(in_new, now, axis=0)
        new = _squash(new)
        if tape is not None:
            tape.append((h, keep, reset, new, r, slopes))
        h = np.subtract(h, new, out=states[t])
        h *= keep
        h += new
    return states


def _layer_gradients(
    x: np.ndarray, d_states: np.ndarray, w_rec: np.ndarray, tape: list
) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a layer's input and recurrent weights, from those of its states, back through time."""
    n = w_rec.shape[0]
    d_rec, d_a = np.zeros_like(w_rec), np.empty((*x.shape, 3 * n), w_rec.dtype)
    d_h = np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        h, keep, reset, new, r, slopes = tape[t]
        d_h = d_h + d_states[t]
        d_new = d_h * (1 - keep) * (1 - np.abs(new)) ** 2
        d_gates = np.hstack((d_h * (h - new), d_new * r)) * slopes
        d_a[t] = np.hstack((d_gates, d_new))
        d_r = np.hstack((d_gates, d_new * reset))
        d_rec += h.T @ d_r
        d_h = d_h * keep + d_r @ w_rec.T
    one_hot = np.zeros((x.size, N_SYMBOLS), w_rec.dtype)
    one_hot[np.arange(x.size), x.ravel()] = 1
    return one_hot.T @ d_a.reshape(x.size, -1), d_rec


def position_probabilities(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Language probabilities (time, sequence, language) at every position of x (time, sequence)."""
    scores = _layer(x, model["f_in"], model["f_rec"]) @ model["f_out"]
    scores += _layer(x[::-1], model["b_in"], model["b_rec"])[::-1] @ model["b_out"]
    scores += model["bias"]
    np.exp(scores, out=scores)
    scores /= scores @ np.ones((scores.shape[2],) * 2, scores.dtype)
    return scores


def loss_and_gradients(
    model: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all letters of x (time, sequence) with languages y, and its gradients."""
    tapes = {"f": [], "b": []}
    states = {
        "f": _layer(x, model["f_in"], model["f_rec"], tapes["f"]),
        "b": _layer(x[::-1], model["b_in"], model["b_rec"], tapes["b"])[::-1],
    }
    p = np.exp(states["f"] @ model["f_out"] + states["b"] @ model["b_out"] + model["bias"])
    p /= p.sum(axis=2, keepdims=True)
    weight = (x > 0) / max(1, np.count_nonzero(x))
    right = p[:, np.arange(len(y)), y]
    loss = float(-(np.log(right + 1e-9) * weight).sum())
    p[:, np.arange(len(y)), y] -= 1
    d = p * weight[..., None].astype(p.dtype)
    grads = {"bias": d.sum(axis=(0, 1))}
    for k, step in (("f", 1), ("b", -1)):
        grads[f"{k}_out"] = np.tensordot(states[k], d, ((0, 1), (0, 1)))
        d_states = (d @ model[f"{k}_out"].T)[::step]
        grads[f"{k}_in"], grads[f"{k}_rec"] = _layer_gradients(x[::step], d_states, model[f"{k}_rec"], tapes[k])
    return loss, grads


def train(pieces: list[bytes], languages: np.ndarray, n_languages: int, steps: int = STEPS) -> dict[str, np.ndarray]:
    """Fit a model to pieces of text, each with the index of its language. Languages are drawn equally often."""
    x = np.zeros((len(pieces), WINDOW), np.uint8)
    for i, piece in enumerate(pieces):
        s = encode(np.frombuffer(piece[:WINDOW], np.uint8))
        x[i, : len(s)] = s
    model, rng = new_model(n_languages), np.random.default_rng(1)
    chance = 1 / np.bincount(languages, minlength=n_languages)[languages]
    chance /= chance.sum()
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = rng.choice(len(x), BATCH, p=chance)
        _, grads = loss_and_gradients(model, x[rows].T, languages[rows])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            g = np.clip(g, -1, 1)
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            model[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    return {k: v.astype(np.float32) for k, v in model.items()}


def training_pieces(docs: DataFrame, usable: Column) -> tuple[list[bytes], np.ndarray, list[str]]:
    """A bounded sample of text pieces of the ``usable`` rows that have a language and a text."""
    rows = docs.filter(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    if not sizes:
        return [], np.empty(0, np.int64), []
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    starts = [
        F.lit(1) + F.pmod(F.xxhash64("doc_id", F.lit(i)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int")
        for i in range(PIECES)
    ]
    pieces = (
        rows.filter(draw < share[F.col("lang")])
        .select("lang", F.explode(F.array(*[F.substring("text", s, F.lit(WINDOW)) for s in starts])).alias("piece"))
        .collect()
    )
    pieces.sort()  # rows come in the order of the files, which must not change what is learned
    names = sorted(sizes)
    index = np.array([names.index(r["lang"]) for r in pieces], np.int64)
    return [r["piece"].encode() for r in pieces], index, names


def _document_scores(model: dict[str, np.ndarray], texts: Texts) -> np.ndarray:
    """Mean language probabilities over the letters of each text."""
    lengths = texts.ends - texts.starts
    per_doc = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(texts.n), per_doc)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    begin = texts.starts[owner] + nth * WINDOW
    symbols = np.concatenate((encode(texts.buf), np.zeros(WINDOW, np.uint8)))
    total = np.zeros((texts.n, len(model["bias"])))
    steps = np.arange(WINDOW)
    for i in range(0, len(owner), 1024):
        at, who = begin[i : i + 1024], owner[i : i + 1024]
        x = symbols[at + steps[:, None]]
        x[at + steps[:, None] >= texts.ends[who]] = 0
        p = position_probabilities(model, x)
        p *= (x > 0)[..., None]
        first = np.flatnonzero(np.diff(who, prepend=-1))
        total[who[first]] += np.add.reduceat(p.sum(axis=0), first, axis=0)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def predict(docs: DataFrame, model: dict[str, np.ndarray], names: list[str], whole_rows: bool = False) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; with ``whole_rows``, the row instead of the id."""

    def judge(texts: Texts) -> list:
        p = _document_scores(model, texts)
        best = p.argmax(axis=1)
        ascii_letters = texts.count(((SYMBOLS > 0) & (np.arange(256) < 128))[texts.buf])
        known = ascii_letters > 0
        for i in np.flatnonzero(~known):
            text = texts.buf[texts.starts[i] : texts.ends[i]].tobytes().decode()
            known[i] = any(map(str.isalpha, text))
        score = np.where(known, np.minimum(p[np.arange(len(p)), best], 1.0), 0.0)
        return [[names[b] if k else UNKNOWN for b, k in zip(best, known)], score]

    return per_text(docs, judge, "lang_pred string, score double", whole_rows)


def held_out() -> Column:
    """The third of the documents that training never sees, by checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def identified(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out third and predict the language of all.

    Without any labelled document there is nothing to learn, and every text gets ``und``."""
    pieces, index, names = training_pieces(docs, ~held_out())
    if names:
        found = predict(docs, train(pieces, index, len(names)), names)
    else:
        found = docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def least_score(languages: int) -> float:
    """The probability a text needs to be kept, above what chance gives with this many languages."""
    return 1 / languages + ABOVE_CHANCE * (1 - 1 / languages)


def filtered(docs: DataFrame) -> DataFrame:
    """The documents in one of the languages learned from all labelled ones, with all their
    columns; a missing ``lang`` is filled in. Without labels all documents pass."""
    pieces, index, names = training_pieces(docs, F.lit(True))
    if not names:
        return docs
    found = predict(docs, train(pieces, index, len(names)), names, whole_rows=True)
    kept = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score(len(names))))
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return kept.select(*[lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])

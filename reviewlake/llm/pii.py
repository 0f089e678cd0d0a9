"""Find personal data in text, and learn from it where more of it stands.

Four kinds have a fixed shape: email and IP addresses, payment cards and phone
numbers. Together with long random keys they are the seeds. The one to three
words in front of a seed are patterns, such as ``token =`` or ``passport number
is``, and so are the two or three words behind it; one word behind says too
little. Punctuation counts, but quotes and white space don't, so that ``"token":
"x"`` and ``token: x`` share a pattern. A word with a colon or an equals sign is
a pattern also where no seed follows.

Patterns and values form a graph that Spark scores in rounds: a pattern is worth
the share of its values that are trusted, a value is trusted as far as its best
patterns are. Values beside patterns that score high are found in all texts,
whatever they look like.

Spans are in characters, with the end exclusive. A null text has none.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.textbytes import LOWER, SPACES, Texts, byte_class, mix, slices, text_slices
from reviewlake.session import stored

KINDS = ("email", "ip", "card", "phone")
#: The kind of what only a learned pattern finds.
LEARNED = "labelled"
ROUNDS = 3
MIN_SCORE = 0.8
#: A pattern needs this many different trusted values.
MIN_SUPPORT = 3
#: How many words in front of a value and behind it make a pattern.
BEFORE, BEHIND = (1, 2, 3), (2, 3)
LEAST_LENGTH = 4
#: Seeds must be this part of all that stands beside a pattern, unless it is a word with a colon or an equals sign.
FIRST_SHARE = 0.5
#: Bits of the tables that tell tasks which patterns count.
BITS = 1 << 26

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
MARKS = b"<>(),;:="
MARK, OUTSIDE = byte_class(MARKS), byte_class(MARKS + SPACES + b"\"'")
PARTS = re.compile(rb"""[<>(),;:=]|[^<>(),;:=\s"']+""")
VALUE = re.compile(r"""[^\s"'<>(),;:=]{4,}""")
KEY = re.compile(r"(?=[^\s]*[0-9])(?=[^\s]*[A-Za-z])[A-Za-z0-9+/_-]{20,}")
Span = tuple[str, int, int]
#: The hashes of the patterns that were used last.
KNOWN: dict[frozenset[str], np.ndarray] = {}


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """The check-sum of payment card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Found from each @ outwards, so that a long run of letters is looked at once."""
    free, at = 0, text.find("@")
    while at >= 0:
        left = text[free:at]
        size = len(left) - len(left.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if size else None
        if domain:
            yield "email", at - size, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """All spans of the four kinds, each kind from the left and without overlaps."""
    spans = list(emails(text))
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
                spans.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            if 12 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            if 9 <= len(_digits(m.group())) <= 15:
                spans.append(("phone", *m.span()))
    return spans


class Contexts:
    """The words of some texts, and a hash of each pattern that they stand beside."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self.starts, self.ends = texts.runs(OUTSIDE)
        self.owner = texts.owner(self.starts)
        n = len(self.starts)
        words = texts.hashes(self.starts, self.ends, LOWER)
        at = np.flatnonzero(MARK[texts.buf])
        follows = np.searchsorted(self.starts, at)
        first = np.flatnonzero(np.diff(follows, prepend=-1))
        rank = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
        self.marks = np.zeros(n + 1, np.uint64)
        if len(at):
            codes = mix(texts.buf[at].astype(np.uint64) + (rank.astype(np.uint64) << np.uint64(8)))
            self.marks[follows[first]] = np.add.reduceat(codes, first)
        #: (words in front, or minus those behind; which words have so many; the hash of the pattern)
        self.patterns = []
        front, behind = mix(words + np.uint64(1)) + self.marks[1:], mix(words + np.uint64(2)) + self.marks[:-1]
        for sign, lengths, links in ((1, BEFORE, front), (-1, BEHIND, behind)):
            # A pattern is hashed from the one that is a word shorter and the word next to it.
            total = np.zeros(n, np.uint64)
            for size in range(1, max(lengths) + 1):
                pairs = max(0, n - size)
                total = mix(total[1:] + links[:pairs] if sign > 0 else total[:pairs] + links[size:])
                if size in lengths:
                    same = self.owner[size:] == self.owner[:pairs]
                    self.patterns.append((sign * size, np.flatnonzero(same) + (size if sign > 0 else 0), total[same]))

    def name(self, i: int, size: int) -> str:
        """The pattern beside word i in lower case. A quote in front stands for a value that comes first."""
        a, b = (self.starts[i - size], self.starts[i]) if size > 0 else (self.ends[i], self.ends[i - size])
        parts = PARTS.findall(self.texts.buf[a:b].tobytes().lower())
        return b" ".join(parts if size > 0 else [b'"', *parts]).decode()

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Which words a seed starts in, and which one ends in."""
        begins = np.zeros(len(self.starts), bool)
        for i in np.flatnonzero(self.ends - self.starts >= 20):
            begins[i] = bool(KEY.fullmatch(self.texts.buf[self.starts[i] : self.ends[i]].tobytes().decode()))
        stops = begins.copy()
        number = np.cumsum((self.texts.buf & 0xC0) != 0x80) - 1
        words = number[self.starts]
        for a, b in zip(self.texts.starts, self.texts.ends):
            for _, start, end in base_spans(self.texts.buf[a:b].tobytes().decode()):
                begins[np.searchsorted(words, number[a] + start, "right") - 1] = True
                stops[np.searchsorted(words, number[a] + end - 1, "right") - 1] = True
        return begins, stops


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def bitmap(patterns: DataFrame) -> np.ndarray:
    """A bit for each pattern, by its hash. However many patterns there are, it stays within BITS; two patterns may share
    a bit, so what it lets through still has to be joined with the patterns."""
    bit = F.pmod("pattern", F.lit(BITS))
    words = patterns.groupBy(F.floor(bit / 32).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(pattern, {BITS}) % 32))")).alias("bits"))
    found, out = words.toArrow(), np.zeros(BITS // 32, np.uint32)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def has_bit(patterns: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which patterns have a bit."""
    at = patterns.view(np.int64) % BITS
    return (bits[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)


def beside_words(docs: DataFrame, columns: str, choose: Callable[[Contexts], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``choose`` returns for the words of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                yield from choose(Contexts(texts))

    return docs.select("text").mapInArrow(run, columns)


#: A label is one word with a colon or an equals sign.
SIGHTING = "pattern long, value long, label boolean, name string, n long"
LABELS = mix(np.frombuffer(b":=", np.uint8).astype(np.uint64))


def sighted(words: Contexts, size: int, who: np.ndarray, pattern: np.ndarray) -> pa.RecordBatch:
    """The patterns of so many words beside some words, with the values there. The first row of each has its name."""
    names = np.full(len(who), None, object)
    for i in np.unique(pattern, return_index=True)[1]:
        names[i] = words.name(who[i], size)
    values = words.texts.hashes(words.starts[who], words.ends[who])
    label = np.isin(words.marks[who], LABELS) & (size == 1)
    columns = [pattern.view(np.int64), values.view(np.int64), label, pa.array(names, pa.string()), np.ones(len(who), np.int64)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["pattern", "value", "label", "name", "n"])


def added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("pattern", "value", "label").agg(F.max("name").alias("name"), F.sum("n").alias("n"))


def seed_sightings(docs: DataFrame) -> DataFrame:
    """(pattern, value, label, name, n): how often each seed stands beside each pattern."""

    def choose(words: Contexts) -> Iterator[pa.RecordBatch]:
        begins, stops = words.seeds()
        for size, who, pattern in words.patterns:
            seed = (begins if size > 0 else stops)[who]
            yield sighted(words, size, who[seed], pattern[seed])

    return added_up(beside_words(docs, SIGHTING, choose))


def promising(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """(pattern) of the patterns with enough different seeds that are a large enough part of all that stands there."""
    often = seeds.groupBy("pattern").agg(F.count("*").alias("values"), F.sum("n").alias("seeds"))
    often = stored(often.filter(F.col("values") >= MIN_SUPPORT), "seed_patterns")
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(often))

    def choose(words: Contexts) -> Iterator[pa.RecordBatch]:
        found = np.concatenate([p[has_bit(p, shared.value)] for _, _, p in words.patterns])
        each, n = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(each.view(np.int64)), pa.array(n)], ["pattern", "n"])

    everywhere = beside_words(docs, "pattern long, n long", choose).groupBy("pattern").agg(F.sum("n").alias("all"))
    return everywhere.join(often, "pattern").filter(F.col("seeds") >= FIRST_SHARE * F.col("all")).select("pattern")


def sightings(docs: DataFrame) -> DataFrame:
    """(pattern, value, seed, name, n): the different values beside each pattern that may be worth trust, whether each
    value is a seed there, and how often it stands there."""
    seeds = stored(seed_sightings(docs), "seed_sightings")
    wanted = stored(promising(docs, seeds), "promising_patterns")
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(wanted))

    def choose(words: Contexts) -> Iterator[pa.RecordBatch]:
        long_enough = words.ends - words.starts >= LEAST_LENGTH
        for size, who, pattern in words.patterns:
            some = has_bit(pattern, shared.value)
            if size == 1:
                some |= np.isin(words.marks[who], LABELS)
            some &= long_enough[who]
            yield sighted(words, size, who[some], pattern[some])

    found = added_up(beside_words(docs, SIGHTING, choose)).withColumn("seed", F.lit(False))
    rows = found.unionByName(seeds.withColumn("seed", F.lit(True)))
    rows = rows.join(wanted.withColumn("wanted", F.lit(True)), "pattern", "left").filter("label or wanted")
    # Most seeds are in both parts, and the first has all times that they stand there.
    return rows.groupBy("pattern", "value").agg(
        F.max("seed").alias("seed"), F.max("name").alias("name"), F.max("n").alias("n")
    )


def learned_patterns(docs: DataFrame, rounds: int = ROUNDS) -> list[str]:
    """The patterns whose values are trusted, after scoring the graph of patterns and values."""
    edges = stored(sightings(docs), "pattern_values")
    trust = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("trust"))
    # A colon or an equals sign shows that a value follows. Mere words must earn their own trust before they lend any.
    label = F.max("name").rlike("[:=]$")
    enough = F.when(F.col("name").rlike("[:=]$"), 0.5).otherwise(MIN_SCORE)
    # Few different words but many different numbers may follow a word like "the", so there all sightings count.
    share = F.when(label, F.avg("trust")).otherwise(F.least(F.avg("trust"), F.sum(F.col("trust") * F.col("n")) / F.sum("n")))
    for _ in range(rounds):
        scores = (
            edges.join(trust, "value")
            .groupBy("pattern")
            .agg(share.alias("score"), F.sum("trust").alias("support"), F.max("name").alias("name"))
            .filter(F.col("support") >= MIN_SUPPORT)
        )
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.coalesce("score", F.lit(0.0)), F.lit(1e-9)))))
        trust = (
            edges.join(scores.filter(F.col("score") >= enough).select("pattern", "score"), "pattern", "left")
            .groupBy("value")
            .agg(F.greatest(F.max(F.col("seed").cast("double")), F.coalesce(1 - doubt, F.lit(0.0))).alias("trust"))
        )
    return shortest({r["name"] for r in scores.filter(F.col("score") >= MIN_SCORE).select("name").collect()})


def shortest(names: set[str]) -> list[str]:
    """The patterns without those that hold a shorter one, which finds the same values and more."""

    def holds_other(name: str) -> bool:
        parts = name.split(" ")
        cuts = range(1, len(parts))
        return any(" ".join(parts[:-i] if parts[0] == '"' else parts[i:]) in names for i in cuts)

    return sorted(n for n in names if not holds_other(n))


def pattern_hashes(patterns: frozenset[str]) -> np.ndarray:
    """Sorted hashes of patterns given by name."""
    if patterns in KNOWN:
        return KNOWN[patterns]
    found = []
    for name in patterns:
        behind = name.startswith('"')
        words = Contexts(Texts([(f"x {name[1:]}" if behind else f"{name} x").encode()]))
        size = len(words.starts) - 1
        found += [h[0] for n, _, h in words.patterns if n == (-size if behind else size)]
    KNOWN.clear()
    KNOWN[patterns] = np.sort(np.array(found, np.uint64))
    return KNOWN[patterns]


def labelled_values(texts: list[str], patterns: frozenset[str]) -> list[list[tuple[int, int]]]:
    """Start and end of each value beside one of the patterns, for every text."""
    words, known = Contexts(Texts([t.encode() for t in texts])), pattern_hashes(patterns)
    found = np.unique(np.concatenate([who[among(h, known)] for _, who, h in words.patterns]))
    values = [[] for _ in texts]
    if len(found):
        number, owner = np.cumsum((words.texts.buf & 0xC0) != 0x80), words.owner[found]
        starts = number[words.starts[found]] - number[words.texts.starts[owner]]
        for i, start in zip(owner.tolist(), starts.tolist()):
            if value := VALUE.match(texts[i], start):
                values[i].append(value.span())
    return values


def all_spans(texts: list[str], patterns: frozenset[str]) -> Iterator[list[Span]]:
    """For every text, base spans and those beside learned patterns that none of them covers wholly, by start and kind.
    The words of all texts are looked at together, as most texts are too short for array operations of their own."""
    order = {k: i for i, k in enumerate((*KINDS, LEARNED))}
    for text, values in zip(texts, labelled_values(texts, patterns) if patterns else [[]] * len(texts)):
        spans = base_spans(text)
        taken = sorted((a, b) for _, a, b in spans)
        starts = np.array([a for a, _ in taken])
        reach = np.maximum.accumulate([b for _, b in taken]) if taken else starts
        for start, end in values:
            before = int(np.searchsorted(starts, start, "right"))
            if not (before and reach[before - 1] >= end):
                spans.append((LEARNED, start, end))
        yield sorted(spans, key=lambda s: (s[1], order[s[0]]))


def spans_of(text: str, patterns: frozenset[str]) -> list[Span]:
    """The spans of a single text."""
    return next(all_spans([text], patterns))


def found(docs: DataFrame, patterns: list[str]) -> DataFrame:
    """(doc_id, spans): kind, start and end of all personal data in every text."""
    source, known = docs.select("doc_id", "text"), frozenset(patterns)
    kind = source.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, texts in text_slices(batch.column(1)):
                spans = [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in all_spans(texts, known)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(spans, pa.list_(span))], ["doc_id", "spans"]
                )

    return source.mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def redact(text: str, patterns: frozenset[str]) -> str:
    """Replace each stretch of personal data by the name of its first kind."""
    return replaced(text, spans_of(text, patterns))


def replaced(text: str, spans: list[Span]) -> str:
    """The text with the name of a kind in place of each stretch of spans, which are in order."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += text[done:start], f"<{kind}>"
        done = max(done, end)
    return "".join((*out, text[done:]))


def redacted(docs: DataFrame, patterns: list[str]) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced."""
    known, at = frozenset(patterns), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, texts in text_slices(batch.column(at)):
                part = batch.slice(i, j - i)
                valid = part.column(at).is_valid().to_pylist()
                clean = [replaced(t, s) if v else None for t, s, v in zip(texts, all_spans(texts, known), valid)]
                clean = pa.array(clean, part.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:at], clean, *part.columns[at + 1 :]], part.schema.names
                )

    return docs.mapInArrow(run, docs.schema)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

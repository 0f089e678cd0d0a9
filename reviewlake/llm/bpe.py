"""Byte-pair encoding and decoding as streams, with memory that doesn't grow with the text.

The encoder is a transducer with bounded lookahead. Text that comes later can
change a merge near the end of what has been read, but only through a chain of
ever later merge rules, each reaching one token further left. The merge list
fixes how far the longest such chain reaches. Tokens that end further back are
final, so they are emitted and forgotten.

The decoder turns token ids into bytes and bytes into text, and holds back the
bytes of a character that isn't complete yet.

Vocabularies are JSON files of the tokenizers library with a BPE model over
byte symbols. A null text counts as empty and has no tokens. Strings of special
tokens in a text become those tokens.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import sys
import types
import unicodedata
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reviewlake.llm.textbytes import SPACE, Texts, text_slices

#: Up to twice as many words are remembered with their ids, and half as many parts of words.
#: A worker process keeps them while it does other work, about 100 bytes each.
REMEMBERED_WORDS = 400_000
#: Longer words, in bytes, are encoded each time.
REMEMBERED_LENGTH = 40
BLOCK_CHARS = 65_536
#: Later characters than these are split into words by the tokenizers library, whose
#: tables decide which of them are letters, digits or unassigned.
COMMON = re.compile("[\\x00-\u017f]*")
#: The first byte of such later characters in UTF-8.
UNCOMMON_BYTE = 0xC6
NO_RULE = np.iinfo(np.int32).max
#: Words of up to so many bytes are merged together.
SHORT_WORD = 16


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a vocabulary file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary: itself
    where it is printable in Latin-1, else the next free one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """How many symbols before the end of the known text a token must end to be final.

    A rule (y, x) can move a token boundary left over y only if x starts with a
    token whose own boundary an earlier rule has moved. The longest chain of
    such rules is found in one pass over the list."""
    reach: dict[str, int] = {}
    first_part: dict[str, str] = {}
    longest = 0
    for y, x in merges:
        before, token = 0, x
        while token:
            before = max(before, reach.get(token, 0))
            token = first_part.get(token)
        size = len(y.removesuffix(suffix) if suffix else y) + before
        reach[y] = max(reach.get(y, 0), size)
        first_part.setdefault(y + x, y)
        longest = max(longest, size)
    return longest


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Remembered:
    """Token ids of many words in a few arrays, found for a whole batch at once by the words' 64-bit hashes.

    A hash stands in the first free slot from the one that its last bits name. Two
    different words share a hash with a probability of about 2**-64."""

    def __init__(self):
        self.hashes, self.starts, self.sizes = (np.zeros(1024, t) for t in (np.uint64, np.int64, np.int32))
        self.ids, self.n_ids, self.n = np.zeros(1024, np.uint32), 0, 0

    def __len__(self) -> int:
        return self.n

    def __contains__(self, word: str) -> bool:
        text = Texts([word.encode()])
        return bool(self.find(word_hashes(text, text.starts, text.ends))[1][0])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each hash, and whether it is there."""
        last = len(self.hashes) - 1
        at = (hashes & np.uint64(last)).astype(np.int64)
        there = self.hashes[at]
        found = there == hashes
        left = np.flatnonzero(~found & (there != 0))
        while len(left):
            at[left] = (at[left] + 1) & last
            there = self.hashes[at[left]]
            found[left] = there == hashes[left]
            left = left[~found[left] & (there != 0)]
        return at, found

    def add(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Remember different new hashes, whose ids follow each other."""
        self.n += len(hashes)
        if 2 * self.n > len(self.hashes):
            kept = np.flatnonzero(self.hashes)
            old = self.hashes[kept], self.starts[kept], self.sizes[kept]
            slots = 1 << (2 * self.n).bit_length()
            self.hashes, self.starts, self.sizes = (np.zeros(slots, x.dtype) for x in old)
            self._place(*old)
        end = self.n_ids + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate((self.ids[: self.n_ids], np.zeros(end + end // 2 - self.n_ids, np.uint32)))
        self.ids[self.n_ids : end] = ids
        self._place(hashes, self.n_ids + np.cumsum(sizes) - sizes, sizes)
        self.n_ids = end

    def _place(self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        last, left = len(self.hashes) - 1, np.arange(len(hashes))
        at = (hashes & np.uint64(last)).astype(np.int64)
        while len(left):
            free = left[self.hashes[at[left]] == 0]
            self.hashes[at[free]] = hashes[free]
            # Of several that want a slot, one has got it.
            left = left[self.hashes[at[left]] != hashes[left]]
            at[left] = (at[left] + 1) & last
        self.starts[at], self.sizes[at] = starts, sizes

    def get(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids the words in some slots have, and all these ids."""
        sizes = self.sizes[at]
        return sizes, self.ids[ranges(self.starts[at], sizes)]


def first_of_each(hashes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each different hash stands first, in the order of the hashes."""
    places = np.flatnonzero(among)
    return places[np.unique(hashes[places], return_index=True)[1]]


def laid_out(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each of some words has, and all these ids."""
    return np.fromiter(map(len, found), np.int64, len(found)) // 4, np.frombuffer(b"".join(found), "<u4")


def word_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges. None is 0, which marks a free slot."""
    return np.maximum(texts.hashes(starts, ends), np.uint64(1))


class Encoder:
    """Text to token ids. It remembers the ids of words and of the parts that they are split into."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ", 1)) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank, self.merged = {}, []
        for i, (a, b) in enumerate(merges):
            self.rank[ids[a], ids[b]] = i
            self.merged.append(ids[a + b])
        pairs = np.array([(a << 32) + b for a, b in self.rank])
        order = np.argsort(pairs)
        self.pairs, self.pair_places = pairs[order], np.array(list(self.rank.values()), np.int32)[order]
        self.inner = [ids.get(c) for c in byte_symbols()]
        self.final = [ids.get(c + suffix) for c in byte_symbols()]
        self.size = {i: len(token.removesuffix(suffix) if suffix else token) for token, i in ids.items()}
        self.lookahead = sufficient_lookahead(merges, suffix)
        normal = json.dumps(spec["normalizer"] or {})
        self.compose, self.lower = '"NFC"' in normal, '"Lowercase"' in normal
        self.pattern = regex.compile(next(self._patterns(spec["pre_tokenizer"])))
        self.splitter = Tokenizer.from_str(vocabulary)
        self.latest, self.earlier, self.parts = Remembered(), Remembered(), Remembered()
        self.words: dict[bytes, bytes] = {}
        self.byte_of = {c: b for b, c in enumerate(byte_symbols())}
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # With most vocabularies, words on lines of their own can be split in one go.
        self.line_pattern = regex.compile(f"{self.pattern.pattern}|\n")
        words = ["a.", ".", "1", "a"]
        self.lines = "(?" not in self.pattern.pattern and self._lines("\n".join([*words, ""])) == [p for w in words for p in (*self._split(w), b"\n")]

    def __len__(self) -> int:
        return len(self.latest)

    def __contains__(self, word: str) -> bool:
        return word in self.latest

    @classmethod
    def _patterns(cls, step: dict) -> Iterator[str]:
        for part in step.get("pretokenizers", [step]):
            if part["type"] == "Split":
                yield part["pattern"]["Regex"]

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merge rules to a list of ids, the earliest rule first and from the left."""
        rank = self.rank.get
        ranks = [rank(pair, NO_RULE) for pair in zip(tokens, tokens[1:])]
        while ranks:
            best = min(ranks)
            if best == NO_RULE:
                break
            i, new = ranks.index(best), self.merged[best]
            tokens[i] = new
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], new), NO_RULE)
            if i < len(ranks):
                ranks[i] = rank((new, tokens[i + 1]), NO_RULE)
        return tokens

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Places of the merge rules for pairs of tokens in their list, NO_RULE where there is none."""
        pairs = (first.astype(np.int64) << 32) + second
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_places[at], NO_RULE)

    def merge_all(self, text: np.ndarray, starts: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each of many byte ranges has, and all these ids: ``merge`` for all at once, one rule a range in each round.

        Ranges have 1 to SHORT_WORD bytes."""
        size = size.astype(np.int32)
        inside = np.arange(SHORT_WORD) < size[:, None]
        tokens = np.zeros(inside.shape, np.int32)
        tokens[inside] = np.array(self.inner)[text[ranges(starts, size)]]
        tokens[np.arange(len(size)), size - 1] = np.array(self.final)[text[starts + size - 1]]
        rules = np.full(inside.shape, NO_RULE, np.int32)
        pair = inside[:, 1:]
        rules[:, :-1][pair] = self.places(tokens[:, :-1][pair], tokens[:, 1:][pair])
        merged, out, of = np.array(self.merged, np.int32), tokens.copy(), np.arange(len(size))
        while len(of):
            at, column = rules.argmin(axis=1), np.arange(tokens.shape[1])
            goes_on = rules[np.arange(len(of)), at] != NO_RULE
            out[of[~goes_on], : len(column)] = tokens[~goes_on]
            tokens, rules, of, at = tokens[goes_on], rules[goes_on], of[goes_on], at[goes_on]
            row, size[of] = np.arange(len(of)), size[of] - 1
            new = merged[rules[row, at]]
            # Every word that goes on loses one token.
            tokens = tokens[column != at[:, None] + 1].reshape(len(of), len(column) - 1)
            rules = rules[column != at[:, None]].reshape(len(of), len(column) - 1)
            tokens[row, at] = new
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < size[of] - 1)
            rules[left, at[left] - 1] = self.places(tokens[left, at[left] - 1], new[left])
            rules[right, at[right]] = self.places(new[right], tokens[right, at[right] + 1])
        return size, out[np.arange(SHORT_WORD) < size[:, None]]

    def recall(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each of some words has, and all these ids. New words are learned together.

        When there are too many, the latest become the earlier ones, and those that come again are kept."""
        hashes = word_hashes(texts, starts, ends)
        at, found = self.latest.find(hashes)
        if not found.all():
            first = first_of_each(hashes, ~found)
            if len(self.latest) + len(first) > REMEMBERED_WORDS:
                self.earlier, self.latest = self.latest, Remembered()
                first = first_of_each(hashes, np.ones_like(found))
            at, old = self.earlier.find(hashes[first])
            self.latest.add(hashes[first[old]], *self.earlier.get(at[old]))
            new = first[~old]
            if len(new):
                self._learn(texts, hashes[new], starts[new], ends[new])
            at, _ = self.latest.find(hashes)
        return self.latest.get(at)

    def _learn(self, texts: Texts, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        # White space follows each word.
        sizes = ends - starts + 1
        lines, last = texts.buf[ranges(starts, sizes)], np.cumsum(sizes) - 1
        lines[last] = ord("\n")
        alone = np.maximum.reduceat(lines, last + 1 - sizes) >= UNCOMMON_BYTE if self.lines else np.ones(len(sizes), bool)
        special = np.zeros(len(sizes), bool)
        if self.special_pattern and self.special_pattern.search(text := lines.tobytes().decode()):
            special[:] = [bool(self.special_pattern.search(w)) for w in text.split("\n")[:-1]]
            whole = [self._parts(texts.buf[a:b].tobytes().decode()) for a, b in zip(starts[special], ends[special])]
            self.latest.add(hashes[special], *laid_out(whole))
        together, alone = ~alone & ~special, alone & ~special
        parts = self._lines(lines[np.repeat(together, sizes)].tobytes().decode())
        for a, b in zip(starts[alone], ends[alone]):
            parts += [*self._split(texts.buf[a:b].tobytes().decode()), b"\n"]
        if parts:
            n_parts, n_ids, ids = self._part_ids(parts)
            before, until = np.concatenate(([0], np.cumsum(n_ids))), np.cumsum(n_parts)
            self.latest.add(
                np.concatenate((hashes[together], hashes[alone])), before[until] - before[until - n_parts], ids
            )

    def _part_ids(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many parts each word has, how many ids each part, and all these ids. A line feed ends each word."""
        texts, sizes = Texts([b"".join(parts)]), np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(sizes)
        word_ends = texts.buf[ends - sizes] == ord("\n")
        n_parts = np.diff(np.flatnonzero(word_ends), prepend=-1) - 1
        sizes, ends = sizes[~word_ends], ends[~word_ends]
        starts = ends - sizes
        hashes = word_hashes(texts, starts, ends)
        at, found = self.parts.find(hashes)
        if not found.all():
            new = first_of_each(hashes, ~found)
            if len(self.parts) + len(new) > REMEMBERED_WORDS // 2:
                self.parts, new = Remembered(), first_of_each(hashes, np.ones_like(found))
            short, long = new[sizes[new] <= SHORT_WORD], new[sizes[new] > SHORT_WORD]
            self.parts.add(hashes[short], *self.merge_all(texts.buf, starts[short], sizes[short]))
            found = [self._word(texts.buf[a:b].tobytes()) for a, b in zip(starts[long], ends[long])]
            self.parts.add(hashes[long], *laid_out(found))
            at, _ = self.parts.find(hashes)
        return n_parts, *self.parts.get(at)

    def transduce(self, word: bytes) -> Iterator[int]:
        """The ids of one word, each as soon as no later byte can change it."""
        step, held = 2 * self.lookahead + 1, []
        for at in range(0, len(word), step):
            part = word[at : at + step]
            if at + step < len(word):
                held += [self.inner[b] for b in part]
                done = 0
                for token in self.merge(held.copy()):
                    if done + self.size[token] > len(held) - self.lookahead:
                        break
                    done += self.size[token]
                    yield token
                held = held[done:]
            else:
                held += [self.inner[b] for b in part[:-1]]
                held.append(self.final[part[-1]])
        yield from self.merge(held)

    def _split(self, text: str) -> Iterator[bytes]:
        if COMMON.fullmatch(text):
            if self.compose and not text.isascii():
                text = unicodedata.normalize("NFC", text)
            return map(str.encode, self.pattern.findall(text.lower() if self.lower else text))
        if self.splitter.normalizer:
            text = self.splitter.normalizer.normalize_str(text)
        return (bytes(map(self.byte_of.get, w)) for w, _ in self.splitter.pre_tokenizer.pre_tokenize_str(text))

    def _lines(self, text: str) -> list[bytes]:
        """The parts of words that stand on lines of their own and have only COMMON characters, with a line feed after each word."""
        if self.compose and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        return [*map(str.encode, self.line_pattern.findall(text.lower() if self.lower else text))]

    def _plain(self, text: str) -> bytes:
        out = []
        for word in self._split(text):
            ids = self.words.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(self.words) >= REMEMBERED_WORDS // 8:
                        self.words.clear()
                    self.words[word] = ids
            out.append(ids)
        return b"".join(out)

    def _word(self, word: bytes) -> bytes:
        if len(word) > self.lookahead:
            return np.fromiter(self.transduce(word), "<u4").tobytes()
        # The whole word is known, so there is nothing to hold back.
        ids = self.merge([*map(self.inner.__getitem__, word[:-1]), self.final[word[-1]]])
        return pack(f"<{len(ids)}I", *ids)

    def _parts(self, text: str) -> bytes:
        if self.special_pattern and self.special_pattern.search(text):
            return b"".join(self.special.get(p) or self._plain(p) for p in self.special_pattern.split(text))
        return self._plain(text)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each of some texts, as ``stream`` gives them. All but long texts are encoded together."""
        found = self._together([t if len(t) <= BLOCK_CHARS else "" for t in texts])
        for text, ids in zip(texts, found):
            yield ids if len(text) <= BLOCK_CHARS else b"".join(self.stream(text))

    def _together(self, texts: list[str]) -> list[bytes]:
        made = Texts([*map(str.encode, texts)])
        starts, ends = made.runs(SPACE)
        short = ends - starts <= REMEMBERED_LENGTH
        sizes, ids = self.recall(made, starts[short], ends[short])
        if not short.all():
            long = [self._parts(made.buf[a:b].tobytes().decode()) for a, b in zip(starts[~short], ends[~short])]
            all_sizes, (long_sizes, long_ids) = np.empty(len(starts), np.int64), laid_out(long)
            all_sizes[short], all_sizes[~short] = sizes, long_sizes
            of_short, all_ids = np.repeat(short, all_sizes), np.empty(len(ids) + len(long_ids), np.uint32)
            all_ids[of_short], all_ids[~of_short] = ids, long_ids
            sizes, ids = all_sizes, all_ids
        before, flat = np.concatenate(([0], np.cumsum(sizes))), ids.astype("<u4").tobytes()
        cuts = (4 * before[np.searchsorted(starts, made.ends)]).tolist()
        return [flat[a:b] for a, b in zip([0, *cuts], cuts)]

    def stream(self, text: str) -> Iterator[bytes]:
        """Token ids of a text as little-endian unsigned 32-bit integers, block by block.

        Blocks end at white space, over which no token reaches."""
        at = 0
        while at < len(text):
            end = at + BLOCK_CHARS
            if end < len(text):
                space = re.compile(r"[ \t\n\r]").search(text, end)
                end = space.start() if space else len(text)
            yield from self._together([text[at:end]])
            at = end


class Decoder:
    """Token ids to text, block by block. Without a decoder in the vocabulary, tokens are joined by spaces."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.between = b"" if spec["decoder"] else b" "
        if spec["decoder"]:
            value = {c: b for b, c in enumerate(byte_symbols())}
            plain = {t["id"] for t in spec["added_tokens"]}
            self.bytes = {
                i: t.encode() if i in plain or not set(t) <= set(value) else bytes(map(value.get, t))
                for i, t in tokens.items()
            }
        else:
            self.bytes = {i: t.encode() for i, t in tokens.items()}

    def stream(self, blocks: Iterator[bytes]) -> Iterator[str]:
        text, begun = codecs.getincrementaldecoder("utf-8")("replace"), False
        for block in blocks:
            if block:
                ids = np.frombuffer(block, "<u4").tolist()
                yield text.decode((self.between if begun else b"") + self.between.join(map(self.bytes.__getitem__, ids)))
                begun = True
        yield text.decode(b"", final=True)


def coders(vocabulary: str) -> tuple[Encoder, Decoder]:
    """The encoder and decoder of a vocabulary. A worker process serves many
    tasks, so they are kept in a module of their own, with the remembered words."""
    kept = sys.modules.setdefault("reviewlake_coders", types.ModuleType("reviewlake_coders")).__dict__
    if vocabulary not in kept:
        kept[vocabulary] = Encoder(vocabulary), Decoder(vocabulary)
    return kept[vocabulary]


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, decoded) of every whole text: token ids as little-endian
    unsigned 32-bit integers, and the text that decoding them gives."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    source = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = coders(shared.value)
        for batch in batches:
            for i, j, texts in text_slices(batch.column(1)):
                ids = [*encoder.encode(texts)]
                back = ["".join(decoder.stream(iter((x,)))) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(ids, pa.binary()), pa.array(back, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")

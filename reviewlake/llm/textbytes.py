"""Words and shingles of many texts at once, as arrays over their UTF-8 bytes.

Texts of an Arrow batch are joined into one byte buffer with line feeds
between them, so that words, lines and hashes come from a few numpy passes
instead of a Python loop over words. White space is the six ASCII characters
space, tab, line feed, vertical tab, form feed and carriage return.

Hashes are 64 bits wide and equal on every machine. Two different words or
shingles share one with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 2_000_000
BATCH_CHARS = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_class(members: bytes) -> np.ndarray:
    """A table of 256 booleans that are true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE = byte_class(SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


class Texts:
    """Some texts of a batch in one buffer. ``starts[i]`` to ``ends[i]`` is text i."""

    def __init__(self, texts: list[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.n = len(texts)
        self.buf = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Which text each byte position belongs to."""
        return np.searchsorted(self.ends, positions, "left")

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.ends] - total[self.starts]

    def runs(self, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of bytes that aren't in the class ``outside``."""
        inside = np.concatenate(([False], ~outside[self.buf], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
        """A hash of each byte range, after mapping bytes through ``table``. Ranges are sorted and disjoint."""
        out, i = np.empty(len(starts), np.uint64), 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES // 2, "right")))
            part = self.buf[starts[i] : ends[j - 1]]
            up, down = _powers(len(part) + 1)
            values = (part if table is None else table[part]).astype(np.uint64) + np.uint64(1)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(part)], dtype=np.uint64)))
            a, b = starts[i:j] - starts[i], ends[i:j] - starts[i]
            out[i:j] = mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))
            i = j
        return out


def shingles(words: np.ndarray, owner: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of each run of k words inside one text."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, owner.dtype), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * np.uint64(_BASE) + words[i : n + i]
    first = np.flatnonzero(owner[:n] == owner[k - 1 :])
    return mix(total[first]), owner[first], first


def slices(column: pa.Array) -> Iterator[tuple[int, int, Texts]]:
    """Row range and texts of consecutive parts of a string column, each of about
    SLICE_BYTES, so that memory doesn't grow with the batch. Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False) + 1)
    begin = 0
    while begin < len(column):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield begin, end, Texts(column.slice(begin, end - begin).to_pylist())
        begin = end


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, list[str]]]:
    """Row range and texts of parts of a batch, of about BATCH_CHARS characters each."""
    begin, size, texts = 0, 0, []
    for i, value in enumerate(column):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= BATCH_CHARS:
            yield begin, i + 1, texts
            begin, size, texts = i + 1, 0, []
    if texts:
        yield begin, len(column), texts


def per_text(docs: DataFrame, measure: Callable[[Texts], list], fields: str, whole_rows: bool = False) -> DataFrame:
    """What ``measure`` returns for each text, with one value per text for each of ``fields``.

    It stands beside the ``doc_id``, and no other column is read; or, with
    ``whole_rows``, beside the whole row in a column ``row``, so that names can't clash."""
    if whole_rows:
        source = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    else:
        source = docs.select("doc_id", "text")
    schema = T.StructType([source.schema.fields[0], *T._parse_datatype_string(fields).fields])
    types = [f.type for f in to_arrow_schema(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, texts in slices(batch.column(0).field("text") if whole_rows else batch.column(1)):
                values = [pa.array(v, t) for v, t in zip(measure(texts), types[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), *values], schema.names)

    return source.mapInArrow(run, schema)

"""Pack tokenised documents into training sequences along a space-filling curve.

Each document's words are hashed and projected to a few dimensions. The
position on a Hilbert curve through these dimensions is its sort key, so
documents with similar words are neighbours. A range sort deals the curve out
to tasks, and each task fills sequences from its stretch, cutting documents
where a sequence is full. The end of a stretch is cut into sequences whose
lengths are powers of two, so nothing needs padding.

A null text counts as empty: its only token is the end mark. Documents with
equal keys are ordered by a hash of their id, so that a text repeated very often
still spreads over many tasks. Repeated rows are packed like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.bpe import coders
from reviewlake.llm.textbytes import LOWER, SPACE, Texts, per_text, text_slices
from reviewlake.session import stored

LENGTH = 2048
END_ID = 1
DIMENSIONS = 4
BITS = 10


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points (row, dimension) with whole coordinates below 2**bits."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for d in range(n):
            turned = (x[d] & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ x[d]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[d] ^= swap
    for d in range(1, n):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(n):
            key = (key << 1) | ((x[d] >> level) & 1)
    return key


def curve_keys(texts: Texts) -> list[np.ndarray]:
    """The Hilbert key of each text: every word adds 1 or -1 to each dimension, by its hash."""
    starts, ends = texts.runs(SPACE)
    owner, words = texts.owner(starts), texts.hashes(starts, ends, LOWER)
    n = np.maximum(np.bincount(owner, minlength=texts.n), 1)
    mean = np.stack(
        [np.bincount(owner, (words >> np.uint64(d)) & np.uint64(1), texts.n) / n for d in range(DIMENSIONS)], axis=1
    )
    return [hilbert_key(np.minimum(mean * 2**BITS, 2**BITS - 1))]


class Packer:
    """Fills sequences with pieces of documents, in the order they come."""

    def __init__(self, first_sequence: int, length: int):
        self.sequence, self.length = first_sequence, length
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        """Take a document's ids and give the pieces of each sequence that is now full."""
        total, start = len(ids) // 4, 0
        while start < total:
            n = min(total - start, self.length - self.filled)
            self.open.append((doc_id, start, n, total, ids[4 * start : 4 * (start + n)]))
            self.filled += n
            start += n
            if self.filled == self.length:
                yield from self._close(self.length)

    def finish(self) -> Iterator[tuple]:
        while self.filled:
            yield from self._close(1 << (self.filled.bit_length() - 1))

    def _close(self, length: int) -> Iterator[tuple]:
        """Emit the first ``length`` open tokens as one sequence."""
        offset, rest = 0, []
        for doc_id, start, n, total, ids in self.open:
            now = min(n, length - offset)
            if now:
                yield doc_id, start, now, total, self.sequence, offset, ids[: 4 * now]
                offset += now
            if now < n:
                rest.append((doc_id, start + now, n - now, total, ids[4 * now :]))
        self.open, self.filled = rest, self.filled - length
        self.sequence += 1


def packed(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: doc_id, start (tokens before it in the
    document), length, doc_tokens, sequence_id, offset (place in the sequence)
    and ids (little-endian unsigned 32-bit integers)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    keys = ordered(docs)
    kind = keys.schema["doc_id"].dataType.simpleString()
    fields = (
        f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = coders(shared.value)
        packer = Packer(TaskContext.get().partitionId() << 40, length)
        end = np.uint32(end_id).tobytes()
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

        def rows(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for i, j, texts in text_slices(batch.column(1)):
                doc_ids = batch.column(0).slice(i, j - i).to_pylist()
                pieces = [
                    piece
                    for doc_id, ids in zip(doc_ids, encoder.encode(texts))
                    for piece in packer.add(doc_id, ids + end)
                ]
                if pieces:
                    yield rows(pieces, id_type)
        if pieces := list(packer.finish()):
            yield rows(pieces, id_type)

    return keys.mapInArrow(run, fields)


def ordered(docs: DataFrame) -> DataFrame:
    """(doc_id, text) range-partitioned and sorted along the curve.

    The keys are written first, as dealing out ranges reads them twice."""
    keyed = per_text(docs.select("doc_id", "text"), curve_keys, "curve_key long", whole_rows=True)
    keyed = stored(keyed.select("row.*", "curve_key", F.xxhash64("row.doc_id", F.lit("tie")).alias("tie")), "curve_keys")
    return (
        keyed.repartitionByRange("curve_key", "tie")
        .sortWithinPartitions("curve_key", "tie")
        .select("doc_id", "text")
    )

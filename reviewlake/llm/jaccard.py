"""Join documents whose sets of word shingles are similar, by Jaccard similarity.

Sets are compared exactly, but only where they could be similar. Shingles get
one order for all sets, with frequent ones last. Two similar sets must share a
shingle among their first few, and a pair of shingles among one more.

* Light sets list every pair of shingles among their first ones, a key that few
  other sets have.
* Heavy sets would have too many such pairs. They scan the inverted lists of
  their first single shingles.

The size that parts light from heavy is where listing pairs starts to cost more
rows than scanning lists. Sets near it do both, so no link across it is lost.

Equal sets are one node. In each list, all sets are first compared with the one
that has the fewest shingles of its own, usually the text that the others were
copied from. Only sets that this leaves in different groups are compared with
each other, so a large group of copies costs about as many comparisons as it
has members. Links within a group aren't listed one by one.

Before two sets are compared, their sketches are: a few bits per shingle that
show how much the sets differ at least. Most pairs that only share a passage
end there, and their shingles are never read or moved.

Words are separated by ASCII white space, A to Z count as small letters. A text
with fewer words than a shingle is one shingle; without words, or null, its set
is empty and it stays alone. Rows that repeat an id are one document each, and
the smallest id of a group names it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.textbytes import LOWER, SPACE, Texts, mix, per_text, shingles, slices
from reviewlake.operators.components import connected_components
from reviewlake.session import stored

WORDS = 4
PERCENT = 85
#: Shingles are counted over stretches of this many; those seen less often in one don't count as frequent.
STRETCH = 4_000_000
MIN_REPEATS = 4
#: At most this many frequent shingles are ordered by frequency, 8 MB. The others come first, in the order
#: of their hashes. The order decides how many sets are compared, never which are linked.
FREQUENT = 1_000_000
LAST = np.uint64(1 << 63)
#: Up to this many document ids, 8 MB, are sent to all tasks; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


PAIR = "set_id_a as a", "set_id_b as b"


def _can_be_similar(percent: int) -> Column:
    """False for pairs of sets that meet at a key which similar sets of their sizes needn't share:
    what they must have in common leaves room for so many other shingles before it."""
    n, m = F.col("n_a"), F.col("n_b")
    common = F.ceil(percent * (n + m) / (100 + percent))
    return (F.col("place_a") <= n - common) & (F.col("place_b") <= m - common)


def text_shingles(texts: Texts, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of all shingles; repeated ones are still in."""
    starts, ends = texts.runs(SPACE)
    owner, words = texts.owner(starts), texts.hashes(starts, ends, LOWER)
    found, found_owner, _ = shingles(words, owner, k)
    counts = np.bincount(owner, minlength=texts.n)
    for size in range(1, k):
        whole, whole_owner, _ = shingles(words, owner, size)
        short = counts[whole_owner] == size
        found = np.concatenate((found, mix(whole[short] + np.uint64(size))))
        found_owner = np.concatenate((found_owner, whole_owner[short]))
    return found, found_owner


def frequent_shingles(docs: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The most frequent shingles in order of their hashes, the place of each by frequency,
    and the share of all shingles that are among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
            # Sorted in place, and counts are made only for frequent ones: other work shares the memory.
            found = np.concatenate(parts)
            parts.clear()
            found.sort()
            first = np.flatnonzero(found[MIN_REPEATS - 1 :] == found[: 1 - MIN_REPEATS])
            first = first[(first == 0) | (found[first - 1] != found[first])]
            often = found[first]
            n = np.searchsorted(found, often, "right") - first
            columns = [np.append(often, np.uint64(0)).view(np.int64), np.append(n, len(found) - n.sum())]
            return pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(np.arange(len(columns[0])) == len(often))], ["shingle", "n", "rest"]
            )

        held, size = [], 0
        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                held.append(text_shingles(texts, k)[0])
                size += len(held[-1])
                if size >= STRETCH:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    counted = docs.select("text").mapInArrow(run, "shingle long, n long, rest boolean")
    counted = stored(counted.groupBy("rest", "shingle").agg(F.sum("n").alias("n")), "shingle_counts")
    total = counted.groupBy("rest").agg(F.sum("n")).collect()
    rest, often = (sum(n for r, n in total if r is flag) for flag in (True, False))
    top = counted.filter("not rest").orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    found = top.column(0).to_numpy().view(np.uint64)[::-1]
    order = np.argsort(found)
    return found[order], order.astype(np.int32), often / max(1, often + rest)


def light_size(repeated: float, percent: int) -> int:
    """The largest size for which pairs of first shingles cost no more rows than single ones.

    A list costs its own row and those of the other sets in it. Frequent
    shingles come last, so a list has fewer than MIN_REPEATS others, and only
    where the shingle is repeated at all."""
    size = 1
    while True:
        single = size + 1 - -(-percent * (size + 1) // 100) + 1
        if single * (single + 1) / 2 > single * (1 + repeated * MIN_REPEATS):
            return size
        size += 1


def sketches(found: np.ndarray, owner: np.ndarray, n: np.ndarray) -> list[bytes]:
    """A bit per bucket of hashes for each set: whether it has an odd number of shingles there.

    The number of buckets is a power of two, from 64 and at least twice the set's size."""
    buckets = 1 << np.ceil(np.log2(np.maximum(2 * n, 64))).astype(np.int64)
    cuts = np.concatenate(([0], np.cumsum(buckets)))
    at = cuts[owner] + (found & (buckets[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(at, minlength=cuts[-1]) & 1).astype(bool)).tobytes()
    return [odd[a:b] for a, b in zip(cuts // 8, cuts[1:] // 8)]


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """How many shingles at least are in only one of two sets, by their sketches as bytes.

    The longer sketch is folded to the size of the other one."""
    x, y = sorted((x, y), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def signatures(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, own, sketch, keys, places): the set's size and hash, how many of its
    first shingles aren't frequent, its sketch, and its keys with the place of each key's last shingle in the order."""
    frequent, rank, repeated = frequent_shingles(docs, k)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, rank))
    light = light_size(repeated, percent)
    both = -(-percent * (light + 1) // 100)

    def run(texts: Texts) -> list:
        frequent, rank = shared.value
        found, owner = text_shingles(texts, k)
        order = found >> np.uint64(1)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
            order = np.where(frequent[at] == found, LAST + rank[at].astype(np.uint64), order)
        by = np.lexsort((found, order, owner))
        found, order, owner = found[by], order[by], owner[by]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        found, order, owner = found[new], order[new], owner[new]
        n = np.bincount(owner, minlength=texts.n)
        first = np.cumsum(n) - n
        place = np.arange(len(found)) - first[owner]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found ^ LAST), dtype=np.uint64)))
        set_id = set_hash(total[first + n] - total[first], n)
        own = np.bincount(owner, order < LAST, texts.n).astype(np.int64)

        single = n - -(-percent * n // 100) + 1
        pick = (place < single[owner]) & (n[owner] >= both)
        keys, places, of = [mix(found[pick])], [place[pick]], [owner[pick]]
        for j in range(1, light - percent * light // 100 + 2):
            for i in range(j):
                sets = np.flatnonzero((n <= light) & (j < np.minimum(single + 1, n)))
                keys.append(mix(mix(found[first[sets] + i]) + found[first[sets] + j]))
                places.append(np.full(len(sets), j - 1))
                of.append(sets)
        keys, places, of = map(np.concatenate, (keys, places, of))
        by = np.argsort(of, kind="stable")
        cuts = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=texts.n)))).astype(np.int32)
        lists = [pa.ListArray.from_arrays(cuts, v) for v in (keys[by].view(np.int64), places[by].astype(np.int32))]
        return [n, set_id.view(np.int64), own, sketches(found, owner, n), *lists]

    fields = "n_shingles long, set_id long, own long, sketch binary, keys array<long>, places array<int>"
    return per_text(docs, run, fields)


def plausible(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids without those whose sketches rule out that they are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.add(*(batch.column(c).to_numpy() for c in ("n", "m")))
            x, y = ([np.frombuffer(v.as_buffer(), np.uint8) for v in batch.column(c)] for c in ("x", "y"))
            least = np.fromiter(map(least_difference, x, y), np.int64, len(sizes))
            keep = (100 + percent) * least <= (100 - percent) * sizes
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    known = rows.select("set_id", "n_shingles", "sketch").join(ids, "set_id", "left_semi").dropDuplicates(["set_id"])
    left = known.toDF("a", "n", "x")
    right = known.toDF("b", "m", "y")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a long, b long")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set ids whose sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((x, y)), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col("items").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("items").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def set_hash(parts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A set's hash from the sum of its shingles' hashes and their number."""
    return mix(parts + n.astype(np.uint64))


def sets_of(docs: DataFrame, rows: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """(set_id, items): the sorted shingles of the sets in ``pairs``, read from one document each."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = rows.select("doc_id", "set_id").join(ids, "set_id", "left_semi").groupBy("set_id")
    wanted = stored(wanted.agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "documents_to_compare")
    few = wanted.count() <= MOST_BROADCAST

    def run(texts: Texts) -> list:
        found, owner = text_shingles(texts, k)
        by = np.lexsort((found, owner))
        parts = [np.unique(p) for p in np.split(found[by], np.searchsorted(owner[by], np.arange(1, texts.n)))]
        total = np.array([mix(p ^ LAST).sum(dtype=np.uint64) for p in parts], np.uint64)
        return [set_hash(total, np.array(list(map(len, parts)))).view(np.int64), [p.tobytes() for p in parts]]

    chosen = docs.join(F.broadcast(wanted) if few else wanted, "doc_id", "left_semi")
    sets = per_text(chosen, run, "set_id long, items binary").select("set_id", "items")
    # A set that repeated ids bring in twice only repeats its links.
    return stored(sets, "shingle_sets")


def linked_sets(docs: DataFrame, rows: DataFrame, k: int, percent: int) -> DataFrame:
    """(node, component) of all sets that are similar to another one."""
    posts = rows.select(
        "set_id", "own", F.col("n_shingles").alias("n"), F.explode(F.arrays_zip("keys", "places")).alias("p")
    ).select("set_id", "own", "n", F.col("p.keys").alias("key"), F.col("p.places").alias("place"))
    lists = (
        posts.groupBy("key")
        .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
        .filter("low != high")
        .select("key")
    )
    met = stored(posts.join(lists, "key").distinct(), "shared_keys")
    hubs = met.groupBy("key").agg(F.min(F.struct("own", "set_id", "n", "place")).alias("hub"))
    hubs = hubs.select("key", *[F.col("hub")[c].alias(f"{c}_b") for c in ("set_id", "n", "place")])
    named = met.select("key", *[F.col(c).alias(f"{c}_a") for c in ("set_id", "n", "place")])
    first = named.join(hubs, "key").filter("set_id_a != set_id_b").filter(_can_be_similar(percent)).selectExpr(*PAIR).distinct()

    first = stored(plausible(stored(first, "pairs_with_hubs"), rows, percent), "plausible_pairs")
    labels = stored(connected_components(similar(first, sets_of(docs, rows, first, k), percent)), "set_groups")

    grouped = met.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "set_id", "n", "place", F.coalesce("component", "set_id").alias("g")
    )
    open_lists = grouped.groupBy("key").agg(F.min("g").alias("low"), F.max("g").alias("high")).filter("low != high")
    left = stored(grouped.join(open_lists.select("key"), "key", "left_semi"), "open_lists")
    a = left.select("key", *[F.col(c).alias(f"{c}_a") for c in ("set_id", "n", "place", "g")])
    b = left.select("key", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "n", "place", "g")])
    rest = (
        a.join(b, "key")
        .filter((F.col("set_id_a") < F.col("set_id_b")) & (F.col("g_a") != F.col("g_b")) & _can_be_similar(percent))
        .selectExpr(*PAIR)
        .distinct()
    )
    rest = stored(plausible(stored(rest, "pairs_across_groups"), rows, percent), "plausible_pairs")
    more = stored(similar(rest, sets_of(docs, rows, rest, k), percent), "late_links")
    if more.isEmpty():
        return labels
    return connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def grouped(docs: DataFrame, k: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document: the size of its set, and the smallest
    id that can be reached over documents whose sets have at least ``percent`` of their union in common."""
    docs = docs.select("doc_id", "text")
    rows = stored(signatures(docs, k, percent), "signatures")
    labels = linked_sets(docs, rows, k, percent).withColumnRenamed("node", "set_id")
    member = rows.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
    member = member.withColumn("g", F.coalesce("component", "set_id"))
    names = member.filter("n_shingles > 0").groupBy("g").agg(F.min("doc_id").alias("component_id"))
    return member.join(names, "g", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def deduplicated(docs: DataFrame, k: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of each group, the one with the smallest id, with all its columns.

    Rows with equal or null ids are told apart by their other columns, and rows
    that are equal in all columns count as one."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    found = stored(grouped(docs.select(row.alias("doc_id"), "text"), k, percent), "row_groups")
    found = found.select(F.col("doc_id").alias("row"), (F.col("doc_id") != F.col("component_id")).alias("extra"))
    # Most rows stay where they are; only those that were delivered repeatedly are brought together.
    odd = stored(
        found.groupBy("row").agg(F.max("extra").alias("extra"), F.count("*").alias("n")).filter("extra or n > 1"), "odd_rows"
    )
    named = docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc"))
    single = named.join(odd.select("row"), "row", "left_anti")
    repeated = named.join(odd.filter("not extra").select("row"), "row", "left_semi").groupBy("row").agg(F.first("doc").alias("doc"))
    return single.unionByName(repeated).select("doc.*")

"""Mix sources of text so that each contributes words by its weight.

A source may give at most ``limit`` times its own words; what it can't give is
shared by the others in proportion to their weights. The mix is counted in
blocks of equally many words. Blocks are dealt to the sources, and then to the
shards of each source, by the highest quotients (Sainte-Laguë), which gives
whole quotas that sum up exactly.

The documents of a shard stand in an order drawn by the seed, and the shard is
read from its start, again from there at its end, until its quota is filled. So
the chosen blocks follow each other, few documents are cut, and a document is
never taken more than ``limit`` times. A shard has a bounded number of
documents, however large its source is.

Null texts have no words. A null source is a source of its own. Rows that repeat
a document are documents of their own. Without words nothing is taken. One row
per source is ordered in one task; documents never are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block. Sources come within about a block of their targets.
BLOCK = 16
#: Shards have about this many documents.
SHARD = 5_000


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): sources by code point, null last, weigh the numbers of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select("source").distinct().select("source", F.get(weights, place % len(cycle)).alias("weight"))


def with_targets(sources: DataFrame, limit: int) -> DataFrame:
    """Adds ``target``: the share of all words by ``weight``, but at most ``limit`` times the source's ``source_size``.

    With sources in the order in which they reach their limits, the common factor of the weights that spends all
    words is the largest of those that would do so if exactly the sources before one were at their limits."""
    everything = Window.partitionBy(F.lit(0))
    most = F.col("source_size") * limit
    order = everything.orderBy(F.try_divide(most, F.col("weight")), "src")
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    factors = sources.filter("weight > 0").withColumn("total", total).withColumn("factor", (F.col("total") - before) / others)
    factor = F.max("factor").over(everything)
    return factors.withColumn("target", F.least(most.cast("double"), factor * F.col("weight"))).drop("factor")


def apportioned(claims: DataFrame, group: Column, name: str) -> DataFrame:
    """Adds ``quota``: how many of its group's ``seats`` each row gets for its ``claim``, by the highest quotients
    claim / 1, claim / 3, claim / 5 and so on; at equal quotients the smaller ``name`` wins.

    Rounding a slightly too small and a slightly too large number of seats in proportion gives bounds for each quota.
    Only quotients between them, about two a row, need an order."""
    within = Window.partitionBy(group)
    claim, seats = F.col("claim").cast("double"), F.col("seats")
    half = F.count(F.lit(1)).over(within) / 2 + 1

    def rounded(n: Column) -> Column:
        share = F.try_divide(claim, F.sum(claim).over(within)) * F.greatest(n, F.lit(0))
        return F.floor(F.coalesce(share, F.lit(0.0)) + 0.5)

    bounds = claims.withColumn("low", rounded(seats - half)).withColumn("high", rounded(seats + half))
    bounds = bounds.withColumn("open", seats - F.sum("low").over(within))
    seat = F.explode_outer(F.when(F.col("high") > F.col("low"), F.sequence(F.col("low") + 1, F.col("high"))))
    best = within.orderBy(F.desc_nulls_last(claim / (2 * F.col("seat") - 1)), name)
    won = F.col("seat").isNotNull() & (F.col("place") <= F.col("open"))
    return (
        bounds.withColumn("seat", seat)
        .withColumn("place", F.row_number().over(best))
        .groupBy(*claims.columns, "low")
        .agg(F.count_if(won).alias("won"))
        .withColumn("quota", F.col("low") + F.col("won"))
        .drop("low", "won")
    )


def row_key(seed: int) -> Column:
    """128 bits that put documents in an order drawn by the seed. Equal documents share them."""
    return F.struct(*[F.xxhash64(F.lit(seed), F.lit(i), "doc_id", "text").alias(f"h{i}") for i in (0, 1)])


def mixed(
    docs: DataFrame, weights: DataFrame, limit: int = 3, block: int = BLOCK, seed: int = 0, shard: int = SHARD
) -> DataFrame:
    """(doc_id, key, source, size, source_size, target, taken) of every document: ``taken`` of its words are in the mix,
    which has as many words as all documents. Sources without a positive weight give nothing."""
    src = F.struct("source").alias("src")  # equal also for null sources
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    sizes = stored(docs.select("doc_id", src, size, row_key(seed).alias("key")), "document_sizes")
    totals = sizes.groupBy("src").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    weighted = with_targets(totals.join(weights.select(src, "weight"), "src"), limit)
    claims = weighted.withColumn("claim", F.col("target")).withColumn("seats", F.round(F.col("total") / block).cast("long"))
    quotas = apportioned(claims, F.lit(0), "src").select("src", "target", F.col("quota").alias("seats"))
    sources = stored(totals.join(quotas, "src", "left").fillna(0, ["target", "seats"]), "source_quotas")

    dealt = sizes.join(sources, "src").withColumn("shard", F.pmod("key.h1", F.floor(F.col("n_docs") / shard) + 1))
    shards = apportioned(dealt.groupBy("src", "shard", "seats").agg(F.sum("size").alias("claim")), F.col("src"), "shard")
    words = F.least(F.col("quota") * block, F.col("claim") * limit)
    shards = shards.select(
        "src", "shard", F.coalesce(F.try_divide(words, F.col("claim")).cast("long"), F.lit(0)).alias("rounds"),
        F.coalesce(F.try_mod(words, F.col("claim")), F.lit(0)).alias("rest"),
    )
    row = Window.partitionBy("src", "shard").orderBy("key", "size")
    end = F.sum("size").over(row.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_round = F.greatest(F.least("end", "rest") - F.col("end") + F.col("size"), F.lit(0))
    return (
        dealt.withColumn("end", end)
        .join(shards, ["src", "shard"])
        .select(
            "doc_id", "key", "src.source", "size", "source_size", "target",
            (F.col("rounds") * F.col("size") + last_round).alias("taken"),
        )
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to its n-th word; it must have more words than n."""
    pieces = n + 1 + text.rlike(rf"\A{SPACE}").cast("int")
    rest = F.element_at(F.split(text, SPACE, pieces.cast("int")), -1)
    return F.substring(text, F.lit(1), F.length(text) - F.length(rest))


def mixed_texts(docs: DataFrame, weights: DataFrame, limit: int = 3, seed: int = 0) -> DataFrame:
    """(doc_id, copy, text): the mix itself. Each document comes as often as it is taken; its last copy may be cut."""
    taken = mixed(docs, weights, limit, seed=seed).filter("taken > 0")
    taken = taken.groupBy("key").agg(F.sum("taken").alias("taken"), F.first("size").alias("size"))
    texts = docs.select("doc_id", "text", row_key(seed).alias("key")).dropDuplicates(["key"])
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("long"))
    whole = F.col("copy") * F.col("size") <= F.col("taken")
    cut = first_words(F.col("text"), F.col("taken") % F.col("size"))
    return (
        texts.join(taken, "key")
        .withColumn("copy", F.explode(copies))
        .select("doc_id", "copy", F.when(whole, F.col("text")).otherwise(cut).alias("text"))
    )

"""Text mining over review text.

Each review is tokenised once per analysis with built-in regex and array
functions; token arrays are filtered before they are exploded, and counts
are combined map-side, so the shuffle carries (word, partial count) rows
rather than raw tokens. Whole texts are processed, never prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import lexicons
from reviewlake.functions.columns import (
    adjacent_pairs,
    contains_any,
    in_sample,
    tokens_delete,
    tokens_space,
    tokens_unicode,
)
from reviewlake.operators.common import stack_counts, top
from reviewlake.sources.ingest import with_clean

HIGH_NEGATIVE = "High Stars + Negative Words"
LOW_POSITIVE = "Low Stars + Positive Words"


def review_tokens(r: DataFrame) -> DataFrame:
    """The three tokenisations the analyses use, one row per review."""
    return r.select(
        "review_id",
        tokens_delete("text").alias("tokens_delete"),
        tokens_space("text").alias("tokens_space"),
        tokens_unicode("text").alias("tokens_unicode"),
    )


def sample_reviews(r: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable sample keyed on review_id alone (md5 of seed and id)."""
    return r.filter(in_sample("review_id", fraction, seed))


def _ranked_within(df: DataFrame, group: str, count_col: str, key: str, n: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc(count_col), F.asc(key))
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_words(r: DataFrame, stopwords=None, n: int = 20) -> DataFrame:
    stop = list(stopwords if stopwords is not None else lexicons.TOP_WORDS_STOPWORDS)
    kept = F.filter(tokens_unicode("text"), lambda w: (F.length(w) > 2) & ~w.isin(stop))
    counts = r.select(F.explode(kept).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    return top(counts, n, F.desc("word_count"), F.asc("word"))


def top_words_by_sentiment(r: DataFrame, stopwords=None, n: int = 10) -> DataFrame:
    """Most frequent words of positive (4-5 star) and negative (1-2 star)
    reviews, from one scan grouped by polarity."""
    stop = list(stopwords if stopwords is not None else lexicons.SENTIMENT_STOPWORDS)
    polarity = F.when(F.col("stars") >= 4, F.lit("positive")).when(F.col("stars") <= 2, F.lit("negative"))
    kept = F.filter(tokens_delete("text"), lambda w: ~w.isin(stop))
    counts = (
        r.filter(F.col("stars") != 3)
        .select(polarity.alias("polarity"), F.explode(kept).alias("word"))
        .groupBy("polarity", "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )
    return _ranked_within(counts, "polarity", "word_count", "word", n)


def top_bigrams(r: DataFrame, stopwords=None, stars=(1, 2), k: int = 15) -> DataFrame:
    """Neighbouring pairs of kept tokens, paired after stop words go."""
    stop = list(stopwords if stopwords is not None else lexicons.BIGRAM_STOPWORDS)
    kept = F.filter(tokens_space("text"), lambda w: (F.length(w) > 2) & ~w.isin(stop))
    counts = (
        r.filter(F.col("stars").isin(*stars) & F.col("text").isNotNull())
        .select("stars", F.explode(adjacent_pairs(kept)).alias("bigram"))
        .groupBy("stars", "bigram")
        .agg(F.count(F.lit(1)).alias("bigram_count"))
    )
    return _ranked_within(counts, "stars", "bigram_count", "bigram", k)


def lexicon_frequency(r: DataFrame, lexicon=None, fraction: float = 0.1, seed: int = 42, n: int = 30) -> DataFrame:
    words = list(lexicon if lexicon is not None else lexicons.CLOUD_LEXICON)
    hits = F.filter(tokens_delete("text"), lambda w: w.isin(words))
    counts = (
        sample_reviews(r, fraction, seed)
        .select(F.explode(hits).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return top(counts, n, F.desc("frequency"), F.asc("word"))


def word_associations(r: DataFrame, keywords=None, fraction: float = 0.02, seed: int = 42, n: int = 20) -> DataFrame:
    """Weighted keyword pairs: each review adds count(w1) x count(w2) for every
    pair of keywords it contains. Pairs are formed inside the row from the
    review's own distinct keywords, so nothing is joined to itself."""
    kws = list(keywords if keywords is not None else lexicons.ASSOCIATION_KEYWORDS)
    toks = F.filter(tokens_delete("text"), lambda w: w.isin(kws))
    present = F.array_sort(F.array_distinct(toks))

    def occurrences(w):
        return F.size(F.filter(toks, lambda t: t == w))

    pairs = F.flatten(
        F.transform(
            present,
            lambda a, i: F.transform(
                F.slice(present, i + 2, F.size(present)),
                lambda c: F.struct(
                    a.alias("word1"), c.alias("word2"), (occurrences(a) * occurrences(c)).cast("bigint").alias("w")
                ),
            ),
        )
    )
    counts = (
        sample_reviews(r, fraction, seed)
        .select(F.explode(pairs).alias("p"))
        .groupBy("p.word1", "p.word2")
        .agg(F.sum("p.w").cast("bigint").alias("association_count"))
    )
    return top(counts, n, F.desc("association_count"), F.asc("word1"), F.asc("word2"))


def mixed_signal_reviews(r: DataFrame, positive=None, negative=None) -> DataFrame:
    """Reviews whose words contradict their stars (case-sensitive substrings)."""
    pos = list(positive if positive is not None else lexicons.MIXED_POSITIVE_WORDS)
    neg = list(negative if negative is not None else lexicons.MIXED_NEGATIVE_WORDS)
    signal = (
        F.when((F.col("stars") >= 4) & contains_any("text", neg), F.lit(HIGH_NEGATIVE))
        .when((F.col("stars") <= 2) & contains_any("text", pos), F.lit(LOW_POSITIVE))
    )
    return r.select("review_id", "stars", signal.alias("signal_type"), "text").filter(
        F.col("signal_type").isNotNull()
    )


def mixed_signal_counts(r: DataFrame, positive=None, negative=None) -> DataFrame:
    """Exactly two rows, one per signal type, zero when absent."""
    m = mixed_signal_reviews(r, positive, negative)
    wide = m.agg(
        F.count_if(F.col("signal_type") == HIGH_NEGATIVE).alias("h"),
        F.count_if(F.col("signal_type") == LOW_POSITIVE).alias("l"),
    )
    return stack_counts(wide, "signal_type", "review_count", [(HIGH_NEGATIVE, "h"), (LOW_POSITIVE, "l")])


def top_cuisine_businesses(b: DataFrame, cuisine: str = "Chinese", n: int = 20) -> DataFrame:
    hits = b.filter(F.col("categories_text").contains(cuisine)).select(
        "business_id", "name", "city", "state", "review_count", "stars"
    )
    return top(hits, n, F.desc_nulls_last("review_count"), F.asc("business_id"))



def tip_sentiment_by_business(tips: DataFrame, r: DataFrame, positive=None, negative=None) -> DataFrame:
    """Shares of a business's tips with positive and negative words, beside its
    reviews. Tips and reviews are counted per business before they are joined."""
    words = tokens_space("text")

    def share(lexicon):
        return F.count_if(F.arrays_overlap(words, F.array(*map(F.lit, lexicon)))) / F.count(F.lit(1))

    per_business = tips.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"),
        share(positive or lexicons.MIXED_POSITIVE_WORDS).alias("positive_share"),
        share(negative or lexicons.MIXED_NEGATIVE_WORDS).alias("negative_share"),
    )
    ratings = r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"), (F.sum("stars") / F.count("stars")).alias("avg_stars")
    )
    return per_business.join(ratings, "business_id", "left").fillna(0, ["review_count"])


def menu_mentions(r: DataFrame, b: DataFrame, items=None, cuisine: str = "Chinese", n: int = 20,
                  top_businesses: int = 20, phrases: bool = True) -> DataFrame:
    """Dish mentions in reviews of the top businesses of a cuisine. The
    business set has at most ``top_businesses`` rows, so it is broadcast."""
    dishes = list(items if items is not None else lexicons.CHINESE_MENU_ITEMS)
    ids = top_cuisine_businesses(b, cuisine, top_businesses).select("business_id")
    toks = tokens_delete("text")
    grams = F.concat(toks, adjacent_pairs(toks)) if phrases else toks
    hits = F.filter(grams, lambda g: g.isin(dishes))
    counts = (
        r.join(F.broadcast(ids), "business_id", "left_semi")
        .select(F.explode(hits).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("mention_count"))
    )
    return top(counts, n, F.desc("mention_count"), F.asc("item"))


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------

_IN_SAMPLE = "CAST('0x' || substr(md5('42' || review_id), 1, 8) AS UBIGINT) < {f} * 4294967296.0"
_NEG = " OR ".join(f"contains(text, '{w}')" for w in lexicons.MIXED_NEGATIVE_WORDS)
_POS = " OR ".join(f"contains(text, '{w}')" for w in lexicons.MIXED_POSITIVE_WORDS)

TOP_CUISINE_BUSINESSES_SQL = with_clean("clean_businesses") + """
SELECT business_id, name, city, state, review_count, stars FROM clean_businesses
WHERE contains(categories_text, 'Chinese') ORDER BY review_count DESC NULLS LAST, business_id LIMIT 20"""

_MIXED = with_clean("clean_reviews") + f"""
, m AS (SELECT review_id, stars, CASE WHEN stars >= 4 AND ({_NEG}) THEN '{HIGH_NEGATIVE}'
                                      WHEN stars <= 2 AND ({_POS}) THEN '{LOW_POSITIVE}' END AS signal_type, text
        FROM clean_reviews)
"""

MIXED_SIGNAL_REVIEWS_SQL = _MIXED + "SELECT * FROM m WHERE signal_type IS NOT NULL"

MIXED_SIGNAL_COUNTS_SQL = _MIXED + f"""
SELECT '{HIGH_NEGATIVE}' AS signal_type, count(*) FILTER (WHERE signal_type = '{HIGH_NEGATIVE}') AS review_count FROM m
UNION ALL SELECT '{LOW_POSITIVE}', count(*) FILTER (WHERE signal_type = '{LOW_POSITIVE}') FROM m"""

SAMPLE_REVIEWS_SQL = with_clean("clean_reviews") + f"""
SELECT * FROM clean_reviews WHERE {_IN_SAMPLE.format(f=0.1)}"""

_LEXICON = ", ".join(f"'{w}'" for w in lexicons.CLOUD_LEXICON)

LEXICON_FREQUENCY_SQL = with_clean("clean_reviews") + f"""
SELECT word, count(*) AS frequency FROM (
  SELECT unnest(string_split(regexp_replace(lower(text), '[^a-z ]', '', 'g'), ' ')) AS word
  FROM clean_reviews WHERE {_IN_SAMPLE.format(f=0.1)})
WHERE word IN ({_LEXICON}) GROUP BY word ORDER BY frequency DESC, word LIMIT 30"""

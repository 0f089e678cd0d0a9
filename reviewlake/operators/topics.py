"""What low-star reviews complain about: words that belong together, and how much each review is about them.

Topics are found on a bounded number of reviews and their more frequent words.
The weights of all words are then counted over all learning reviews, each
occurrence shared out between the topics that explain it. So a rare word has its
place too, and neither the vocabulary nor the reviews pass through one machine.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.columns import in_sample, tokens_space
from reviewlake.session import stored

#: Topics are found on about this many reviews, drawn by their id.
FIT_REVIEWS = 200_000
#: The most frequent words, which topics are first found from.
FIT_WORDS = 1 << 16
#: Reviews looked at in one step of the fit, and the number of steps.
STEP_REVIEWS = 500
STEPS = 25
#: What each word has in every topic before anything is counted.
PRIOR = 0.01


def complaint_words(r: DataFrame, learn_fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """(review_id, is_learned, words) of reviews with one or two stars; words have at least four letters."""
    return r.filter(F.col("stars") <= 2).select(
        "review_id", in_sample("review_id", learn_fraction, seed).alias("is_learned"),
        F.filter(tokens_space("text"), lambda w: F.length(w) >= 4).alias("words"),
    )


def fit_topics(learned: DataFrame, topics: int, seed: int = 42) -> tuple[CountVectorizerModel, LDAModel]:
    n = learned.count()
    sample = learned.filter(in_sample("review_id", min(1.0, FIT_REVIEWS / n), seed + 1)) if n > FIT_REVIEWS else learned
    counter = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=FIT_WORDS).fit(sample)
    lda = LDA(
        k=topics, featuresCol="counts", seed=seed, maxIter=STEPS, subsamplingRate=min(1.0, STEP_REVIEWS / min(n, FIT_REVIEWS)),
        learningOffset=10.0, optimizeDocConcentration=True,
    )
    return counter, lda.fit(stored(_counted(sample, counter).select("counts"), "topic_counts"))


def _counted(complaints: DataFrame, counter: CountVectorizerModel) -> DataFrame:
    """Adds word ``counts``, without the description of every word that the counter leaves in the schema."""
    return counter.transform(complaints).withMetadata("counts", {})


def topic_shares(complaints: DataFrame, counter: CountVectorizerModel, lda: LDAModel) -> DataFrame:
    """Adds ``shares``, one per topic with sum 1. A review without a known word is about all topics alike."""
    k = lda.getK()
    found = lda.transform(_counted(complaints, counter)).withColumn("shares", vector_to_array("topicDistribution"))
    alike = F.array_repeat(F.lit(1.0 / k), k)
    shares = F.when(_total("shares") > 0, F.col("shares")).otherwise(alike)
    return found.select(*complaints.columns, shares.alias("shares"))


def _total(values: str | Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _first_weights(counter: CountVectorizerModel, lda: LDAModel, like: DataFrame) -> DataFrame:
    """(word, first): a weight per topic for each of the bounded number of words that topics were found from."""
    terms = lda.describeTopics(len(counter.vocabulary)).select(
        "topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("t")
    )
    per_word = terms.groupBy(F.col("t.termIndices").alias("i")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("topic", "t.termWeights"))), lambda x: x["termWeights"]).alias("first")
    )
    names = like.sparkSession.createDataFrame(list(enumerate(counter.vocabulary)), "i int, word string")
    return per_word.join(names, "i").select("word", "first")


def topic_words(shared: DataFrame, first: DataFrame, topics: int) -> DataFrame:
    """(topic, word, weight) of every word in ``shared``, reviews with their ``words`` and topic ``shares``."""
    each = shared.select("shares", F.explode("words").alias("word")).join(F.broadcast(first), "word", "left")
    part = F.when(F.col("first").isNull(), F.col("shares")).otherwise(F.zip_with("shares", "first", lambda a, b: a * b))
    each = each.select("word", part.alias("part")).withColumn("total", _total("part"))
    counts = each.groupBy("word").agg(*[F.sum(F.get("part", F.lit(i)) / F.col("total")).alias(f"n{i}") for i in range(topics)])
    counts = stored(counts, "topic_words")
    sums = counts.agg(F.count(F.lit(1)).alias("words"), *[F.sum(f"n{i}").alias(f"n{i}") for i in range(topics)]).first()
    weights = [
        F.struct(F.lit(i + 1).alias("topic"), ((F.col(f"n{i}") + PRIOR) / (sums[f"n{i}"] + PRIOR * sums["words"])).alias("weight"))
        for i in range(topics)
    ]
    return counts.select("word", F.explode(F.array(*weights)).alias("w")).select("w.topic", "word", "w.weight")


def complaint_topics(r: DataFrame, topics: int = 10, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Topics as (topic, word, weight), and (review_id, is_learned, shares) of every complaint.

    Held-out reviews teach nothing. Without a word to learn from there are no topics, and shares are null."""
    complaints = stored(complaint_words(r, seed=seed), "complaints")
    learned = complaints.filter("is_learned AND size(words) > 0")
    if learned.isEmpty():
        nothing = complaints.select(F.lit(1).alias("topic"), F.lit("").alias("word"), F.lit(0.0).alias("weight")).limit(0)
        return nothing, complaints.select("review_id", "is_learned", F.lit(None).cast("array<double>").alias("shares"))
    counter, lda = fit_topics(learned, topics, seed)
    shared = stored(topic_shares(complaints, counter, lda), "complaint_shares")
    words = topic_words(shared.filter("is_learned"), _first_weights(counter, lda, r), topics)
    return words, shared.select("review_id", "is_learned", "shares")

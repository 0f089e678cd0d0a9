"""Review polarity model: tell positive (4-5 star) from negative (1-2 star)
reviews by their text alone.

A Spark ML pipeline of hashed unigram and bigram counts, IDF weights and a
class-weighted logistic regression. Hashing keeps the feature space fixed
(no vocabulary pass over the data), and training is a distributed
tree-aggregated optimisation, so it scales with the number of reviews.
Train and held-out rows are split by the same repeatable md5 score as the
review sample, so the split is a function of review_id alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.columns import sample_score
from reviewlake.session import stored


def labelled_reviews(r: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    label = F.when(F.col("stars") >= 4, 1).when(F.col("stars") <= 2, 0)
    return r.select(
        "review_id", F.coalesce("text", F.lit("")).alias("doc"), label.alias("label"),
        (sample_score("review_id", seed) < F.lit(train_fraction * 4294967296.0)).alias("is_train"),
    ).filter(F.col("label").isNotNull())


def text_features(num_features: int = 1 << 17) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="doc", outputCol="words", pattern="[^\\p{L}']+", toLowercase=True, minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        # One hashed space for both: joining two vectors would describe each of their buckets in the schema.
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
    ])


def review_polarity_model(r: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """Held-out labelled reviews with the probability of label 1 and the
    prediction (1 exactly when the probability is at least 0.5)."""
    # Texts are tokenised and hashed once; the passes of the fit read the stored vectors.
    texts = labelled_reviews(r, seed, train_fraction)
    data = stored(text_features().fit(texts).transform(texts).select("review_id", "label", "is_train", "tf"), "polarity")
    train = data.filter("is_train")
    # Class weights balance positives and negatives: total / (2 x class size).
    sizes = {row["label"]: row["count"] for row in train.groupBy("label").count().collect()}
    weight = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, sum(sizes.values()) / (2.0 * n))])
    fitted = Pipeline(stages=[
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.02,
                           standardization=False, elasticNetParam=0.0, maxIter=20),
    ]).fit(train.withColumn("weight", weight[F.col("label")]))
    scored = fitted.transform(data.filter(~F.col("is_train")))
    p = vector_to_array("probability")[1]
    return scored.select(
        "review_id", F.col("label").cast("int").alias("label"), p.alias("probability"),
        (p >= 0.5).cast("int").alias("predicted"),
    )

"""Turn raw documents into packed training sequences.

Each stage reads what the one before has written, so a stage that is run again
after a failure starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import bpe, jaccard, language, packing, pii, quality
from reviewlake.llm.jobs import VOCABULARY, table
from reviewlake.session import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the others go."""
    return language.filtered(docs)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the others go."""
    return quality.filtered(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its shingles of five words."""
    return jaccard.deduplicated(docs, k=5, percent=80)


def no_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with names of kinds in place of personal data, and their new length."""
    clean = pii.redacted(docs, pii.learned_patterns(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, packed into training sequences."""
    return packing.packed(docs, bpe.read_vocabulary(VOCABULARY))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", no_near_copies),
    ("personal data", no_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs

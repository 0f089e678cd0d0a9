"""Jobs over a folder of corpus tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    bpe,
    conversations,
    embeddings,
    jaccard,
    language,
    manifest,
    mixing,
    packing,
    pii,
    quality,
    toxicity,
    url_rules,
    whitening,
)
from reviewlake.session import join_path

#: The vocabulary that token counts and packing use, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts of the fixed kinds, a digest of their places, and all places."""
    docs = table(spark, data_dir, "documents")
    rows = pii.found(docs, pii.learned_patterns(docs))
    base = F.filter("spans", lambda s: s["kind"] != pii.LEARNED)
    kinds = F.col("spans.kind")
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in pii.KINDS]
    counts = [n.cast("long").alias(f"n_{k}") for n, k in zip(counts, pii.KINDS)]
    return rows.select(
        "doc_id", *counts, F.sha2(pii.written(base), 256).alias("base_sha256"), pii.written(F.col("spans")).alias("spans")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    return language.identified(table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_rules.judged(table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failures"]
    return quality.judged(table(spark, data_dir, "documents")).select("doc_id", *columns)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors: links, group and whether each vector is its group's kept one."""
    return embeddings.near_duplicates(table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of each piece's token ids."""
    pieces = packing.packed(table(spark, data_dir, "documents"), bpe.read_vocabulary(VOCABULARY))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations as training text, without snapshots of longer ones."""
    return conversations.rendered(table(spark, data_dir, "conversations"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.judged(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard.grouped(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    rows = bpe.encoded(table(spark, data_dir, "documents"), bpe.read_vocabulary(VOCABULARY))
    return rows.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    docs = table(spark, data_dir, "documents")
    mix = mixing.mixed(docs, mixing.cyclic_weights(docs))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether its proof still holds after a trial change.

    The trial takes the line breaks out of about half of the documents; those that have any must fail."""
    fields = {f: F.col(f) for f in manifest.FIELDS}
    leaf = manifest.leaf_digest(*fields.values())
    changed = manifest.leaf_digest(*(fields | {"text": F.replace("text", F.lit("\n"), F.lit(""))}).values())
    chosen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    docs = table(spark, data_dir, "documents")
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(chosen, changed).otherwise(leaf).alias("now"))
    found = manifest.proven(leaves).withColumn("folded_root", manifest.folded(F.col("now"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened embeddings, one row per vector and component."""
    rows = whitening.whitened(table(spark, data_dir, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return rows.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"
    )

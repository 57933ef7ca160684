"""Corpus jobs over the tables of one folder: documents, embeddings, pages and labels.

Each function takes the session and the folder, runs an operator of this package
over a whole table, and returns one row per document, vector pair, piece or
record as its docstring says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import (
    exact_copies,
    fingerprints,
    language_mixture,
    mixing,
    nearest_vectors,
    packing,
    passages,
    product_search,
    token_lengths,
    toxicity,
    web_archive,
)
from tripwire.llm.tokens import tokenizer_path

TOXICITY_CATEGORIES = ["low_quality", "toxic"]
TOXIC_FROM = 0.5
DOMAIN_WEIGHTS = {"prose": 0.9, "junk": 0.1}
CRAWL_DATE = "2026-01-01T00:00:00Z"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one: query_id, rank, vec_id, score (distance)."""
    return nearest_vectors.nearest_vectors(table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0", 10)


def best_matching_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector in 1/64 steps: query_id, rank, vec_id, score."""
    return product_search.top_products(table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", 20)


def toxicity_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, p_low_quality, p_toxic and the verdict toxic."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = toxicity_labels(table(spark, tables_dir, "labels"))
    scored = toxicity.toxicity(docs, labels, TOXICITY_CATEGORIES)
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= TOXIC_FROM).alias("toxic"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them.

    held_out marks the documents that were not learned from.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = language_mixture.learn_languages(docs.where(~held_out))
    found = language_mixture.document_languages(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in sequences of 2,048 tokens, with a checksum of their ids."""
    pieces = packing.token_pieces(docs, tokenizer_path())
    return packing.pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return packed_pieces(table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document keeps once passages of 20 words that occurred before are gone.

    Returns doc_id, n_words, n_removed and kept_sha256, the digest of the kept text.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = passages.remove_repeats(docs, window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_derivatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text conversion records of every stored page."""
    responses = web_archive.page_responses(table(spark, tables_dir, "pages"), CRAWL_DATE)
    return web_archive.derivatives(responses)


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per exact token length, with what is left beyond and kept up to each length."""
    docs = table(spark, tables_dir, "documents")
    return token_lengths.length_histogram(token_lengths.token_lengths(docs, tokenizer_path()))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate component of every document."""
    found = fingerprints.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, radius=2)
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def domain_labels(labels: DataFrame) -> DataFrame:
    domain = F.when(F.col("quality") == 1, "prose").when(F.col("quality") == 0, "junk")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that prose makes up 90% of the tokens."""
    docs = table(spark, tables_dir, "documents")
    return mixing.mix(docs, domain_labels(table(spark, tables_dir, "labels")), DOMAIN_WEIGHTS)


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of identical texts of every document: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_copies.exact_copies(table(spark, tables_dir, "documents"))

"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables.  ``run`` writes every stage's result and reads it
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import fingerprints, jobs, mixing, passages, toxicity
from tripwire.workspace import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    labels = jobs.toxicity_labels(jobs.table(spark, tables_dir, "labels"))
    scored = toxicity.toxicity(docs, labels, jobs.TOXICITY_CATEGORIES)
    return scored.where(F.col("p_toxic") < jobs.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group with close fingerprints.

    Repeated rows count once.  Documents without doc_id cannot be told apart by
    it, so only their exact copies go.
    """
    found = fingerprints.near_duplicates(docs, shingle=3, radius=2)
    later = found.groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("component_id")).alias("later")).where("later")
    kept = docs.join(later.select("doc_id"), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that occurred before; emptied ones go.

    What stays keeps its line breaks and indentation.
    """
    kept = passages.remove_repeats(docs, window=20, layout=True)
    left = kept.where((F.col("n_removed") < F.col("n_words")) | (F.col("n_words") == 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, and as often as the wanted mix of domains asks for.

    Documents without doc_id occur as often as they do in ``docs``.
    """
    labelled = jobs.domain_labels(jobs.table(spark, tables_dir, "labels"))
    mixed = mixing.mix(docs, labelled, jobs.DOMAIN_WEIGHTS, least=1)
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    times = F.array_repeat(F.lit(0), F.coalesce("__copies", F.lit(1)))
    repeated = docs.join(copies, "doc_id", "left").select(*docs.columns, F.explode(times).alias("__copy"))
    return repeated.drop("__copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2,048 tokens."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("domain_mix", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the packed pieces."""
    folder = table_path(spark, "corpus", uuid.uuid4().hex)
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

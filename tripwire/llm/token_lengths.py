"""Exact token-length histogram of a corpus and what any context limit keeps of it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.tokens import word_encoder
from tripwire.workspace import cut_lineage

LENGTHS_PER_BAND = 1024


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens of each whole text, as ``length``; null and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            lengths = [len(encoder.encode(text.as_py())) // 4 for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``length``, with suffix sums over all longer documents.

    Columns: length, documents, tokens; longer_documents and longer_tokens (of
    documents longer than this length); truncated_tokens (what the whole corpus
    keeps if each document is cut at this length); share_up_to (share of
    documents of at most this length, so the q-quantile is the first length with
    share_up_to >= q).  An empty table gives no rows.

    Lengths are summed in bands, then within each band, so that no task holds
    all distinct lengths.
    """
    counted = (
        cut_lineage(lengths.groupBy("length").agg(F.count("*").alias("documents")))  # read twice below
        .withColumn("tokens", F.col("length") * F.col("documents"))
        .withColumn("__band", F.floor(F.col("length") / LENGTHS_PER_BAND))
    )
    bands = counted.groupBy("__band").agg(
        F.sum("documents").alias("__documents"), F.sum("tokens").alias("__tokens")
    )
    later_bands = Window.orderBy(F.desc("__band")).rowsBetween(Window.unboundedPreceding, -1)
    all_bands = Window.orderBy(F.desc("__band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = bands.select(
        "__band",
        F.coalesce(F.sum("__documents").over(later_bands), F.lit(0)).alias("__later_documents"),
        F.coalesce(F.sum("__tokens").over(later_bands), F.lit(0)).alias("__later_tokens"),
        F.sum("__documents").over(all_bands).alias("__all_documents"),
        F.sum("__tokens").over(all_bands).alias("__all_tokens"),
    )
    later = Window.partitionBy("__band").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer_documents = F.coalesce(F.sum("documents").over(later), F.lit(0)) + F.col("__later_documents")
    longer_tokens = F.coalesce(F.sum("tokens").over(later), F.lit(0)) + F.col("__later_tokens")
    return (
        counted.join(bands, "__band")
        .withColumns({"longer_documents": longer_documents, "longer_tokens": longer_tokens})
        .select(
            "length",
            "documents",
            "tokens",
            "longer_documents",
            "longer_tokens",
            (F.col("__all_tokens") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")).alias(
                "truncated_tokens"
            ),
            (1 - F.col("longer_documents") / F.col("__all_documents")).alias("share_up_to"),
        )
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Documents and tokens that each context limit keeps whole, cuts, and keeps in all.

    One row per limit: context_limit, whole_documents, cut_documents, kept_tokens.
    Limits need not occur as lengths.  With no documents the counts are 0.
    """
    sums = []
    for limit in limits:
        fits = F.col("length") <= limit
        kept = F.when(fits, F.col("tokens")).otherwise(limit * F.col("documents"))
        values = [F.when(fits, F.col("documents")), F.when(~fits, F.col("documents")), kept]
        sums.append(F.struct(F.lit(limit).cast("long"), *(F.coalesce(F.sum(v), F.lit(0)) for v in values)))
    return histogram.agg(F.array(*sums).alias("rows")).select(F.inline("rows")).toDF(
        "context_limit", "whole_documents", "cut_documents", "kept_tokens"
    )

"""Scores turned into probabilities by the best never-decreasing fit to the labels."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.search import block_size, coarse_edges, count_below

BLOCKS = "scorer string, score double, positives double, n double"


def pooled(blocks: Iterator[tuple]) -> list[list]:
    """Merge neighbours (scorer, score, positives, n) until no share of positives falls as the score rises."""
    kept: list[list] = []
    for scorer, score, positives, n in blocks:
        kept.append([scorer, score, positives, n])
        while len(kept) > 1 and kept[-2][0] == scorer and kept[-2][2] * kept[-1][3] >= kept[-1][2] * kept[-2][3]:
            _, _, positives_above, n_above = kept.pop()
            kept[-1][2] += positives_above
            kept[-1][3] += n_above
    return kept


def fit_calibration(labelled: DataFrame) -> DataFrame:
    """``scorer, from_score, to_score, probability``: each scorer's calibration as ranges of scores.

    ``labelled`` holds scorer, score (a number) and a 0/1 label.  Ranges are
    merged within partitions of neighbouring scores first, which leaves few of
    them, whatever the number of rows, and does not change the result.  A
    range ends where the next begins; the last one has no end.
    """
    cells = labelled.groupBy("scorer", (F.col("score") + 0.0).alias("score")).agg(F.sum("label").alias("positives"), F.count("*").cast("double").alias("n"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pooled(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        if rows:
            types = [pa.string(), *[pa.float64()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["scorer", "score", "positives", "n"])

    local = cells.repartitionByRange("scorer", "score").sortWithinPartitions("scorer", "score").mapInArrow(merge, BLOCKS)
    whole = local.repartition("scorer").sortWithinPartitions("scorer", "score").mapInArrow(merge, BLOCKS)
    following = F.lead("score").over(Window.partitionBy("scorer").orderBy("score"))
    return whole.select("scorer", F.col("score").alias("from_score"), following.alias("to_score"), (F.col("positives") / F.col("n")).alias("probability"))


def calibrated(scores: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``probability`` to ``scores``: that of the range a score falls in, of the lowest one below all ranges.

    Null for a scorer without ranges.
    """
    ordered = F.sort_array(F.collect_list(F.struct("from_score", "probability")))
    tables = ranges.groupBy("scorer").agg(ordered.alias("r")).select("scorer", F.col("r.from_score").alias("edges"), F.col("r.probability").alias("shares"))
    longest = tables.agg(F.max(F.size("edges"))).first()[0] or 1
    block = block_size(longest)
    tables = tables.withColumn("coarse", coarse_edges(F.col("edges"), block))
    at = count_below(F.col("edges"), F.col("coarse"), block, F.col("score"), inclusive=True)
    joined = scores.join(tables, "scorer", "left")
    return joined.withColumn("probability", F.get("shares", F.greatest(at, F.lit(1)) - 1)).drop("edges", "shares", "coarse")

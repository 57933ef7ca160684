"""Packing documents into training sequences by exact complements.

Documents become pieces of at most one sequence.  How to fill sequences depends
only on how many pieces there are of each length, so the plan is made from that
histogram: the lengths still available are indexed by their single, pair and
triple sums, and whatever closes a gap exactly is used as often as its lengths
last.  Gaps that no such sum closes take the longest piece that fits.  Pieces
then look up their places by their rank among pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.tokens import word_encoder
from tripwire.workspace import cut_lineage

DOCUMENTS = 1_000  # whose ids are handed over at a time
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document, with ``end_id`` after them, in pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut.  A null or empty text is
    the end id alone.  ``ids`` holds little-endian unsigned 32-bit integers.
    Reads ``doc_id`` and ``text``; a repeated row gives its pieces again.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in (b.slice(at, DOCUMENTS) for b in batches for at in range(0, b.num_rows, DOCUMENTS)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES_SCHEMA)


def closing_pair(left: np.ndarray, total: int) -> list[int]:
    """Two available lengths that sum to ``total``, the longer one as long as possible."""
    longer = np.flatnonzero(left[:total])[::-1]
    shorter = total - longer
    found = np.flatnonzero(left[shorter] > (shorter == longer))
    return [int(longer[found[0]]), int(shorter[found[0]])] if len(found) else []


def closing_lengths(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that sum to ``gap`` exactly, or none.

    ``left[n]`` counts the pieces of length ``n`` and so serves as the index of
    sums: a length closes what remains if its complement is still available.
    """
    if left[gap]:
        return [gap]
    if two := closing_pair(left, gap):
        return two
    for third in np.flatnonzero(left[:gap])[::-1].tolist():
        if 3 * third < gap:  # the longest of three is at least a third of the gap
            break
        left[third] -= 1
        two = closing_pair(left, gap - third)
        left[third] += 1
        if two:
            return [third, *two]
    return []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Sequence fillings as (piece lengths in order, how many sequences are filled so).

    Uses every counted piece once.  Each filling is repeated until one of its
    lengths runs out, so the plan stays short however many pieces there are.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            before, filling, gap = left.copy(), [longest], capacity - longest
            left[longest] -= 1
            while gap:
                lengths = closing_lengths(left, gap)
                if not lengths:
                    fitting = np.flatnonzero(left[: gap + 1])
                    lengths = [int(fitting[-1])] if len(fitting) else []
                if not lengths:
                    break
                for length in lengths:
                    left[length] -= 1
                filling += lengths
                gap -= sum(lengths)
            used = before - left
            times = int((before[used > 0] // used[used > 0]).min())
            left = before - times * used
            plan.append((filling, times))
    return plan


def place_table(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, first sequence, offset) in order of rank."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            rank = taken.get(length, 0)
            places.setdefault(length, []).append((rank, sequence, offset))
            taken[length] = rank + times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` needs a ``length`` of 1 to ``capacity``; its other columns are
    kept, unless they have the names of the two new ones.  Rows of equal length are interchangeable, so they are ranked within
    the partitions they lie in, and partition totals shift these ranks: a length
    that a third of all rows share is never gathered in one task.  The driver
    sees one count per length.
    """
    pieces = pieces.drop("sequence_id", "offset")
    stored = cut_lineage(pieces.withColumn("__part", F.spark_partition_id()))
    totals = stored.groupBy("length", "__part").agg(F.count("*").alias("__n"))
    counts = {r["length"]: r["n"] for r in totals.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    places = place_table(plan_sequences(counts, capacity))

    earlier = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(
        "length", "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__shift")
    )
    within = Window.partitionBy("length", "__part").orderBy(F.lit(0))
    ranked = (
        stored.withColumn("__rank", F.row_number().over(within) - 1)
        .join(shifts, ["length", "__part"])
        .withColumn("__rank", F.col("__rank") + F.col("__shift"))
        .drop("__part", "__shift")
    )
    kept = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "__rank"))
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths):
                rows, at = places[int(length)], lengths == length
                found = rows[np.searchsorted(rows[:, 0], ranks[at], "right") - 1]
                sequence[at], offset[at] = found[:, 1] + ranks[at] - found[:, 0], found[:, 2]
            arrays = [batch[c] for c in kept] + [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*kept, "__rank").mapInArrow(place, schema)

"""Removing passages that occurred before, found by doubling the window length.

A window of words can only repeat if the windows inside it repeat.  The search
therefore starts with short windows, asks which of them occur more than once in
the corpus, and extends only those to twice the length, up to the full window.
At the shorter lengths one window speaks for each full window around it (the one
with the smallest hash, which equal full windows share), so few are asked about.

Documents are handled in chunks of bounded text.  A chunk sends each distinct
window hash once, so a passage that a third of all documents share costs one
entry per chunk.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 32 << 20
LAST = np.iinfo(np.int64).max  # where documents without doc_id come in the order


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` words, put together from halves."""
    if length == 1:
        return hashes
    half = length // 2
    halves = window_hashes(hashes, half)
    whole = _mix(halves[: max(0, len(halves) - half)], halves[half:])
    if length % 2:
        whole = _mix(whole[: max(0, len(whole) - 1)], hashes[length - 1 :])
    return whole


def sliding(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each run of ``span`` neighbours."""
    picked, reach = values, 1
    while reach < span:
        step = min(reach, span - reach)
        picked = pick(picked[: max(0, len(picked) - step)], picked[step:])
        reach += step
    return picked


def window_lengths(window: int, shortest: int) -> list[int]:
    """Lengths that double up to ``window`` from the first one of at least ``shortest``."""
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= shortest:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def speakers(hashes: np.ndarray, window: int, length: int) -> np.ndarray:
    """For each full window, the smallest hash of the windows of ``length`` words inside it."""
    return sliding(np.minimum, window_hashes(hashes, length), window - length + 1)


def speaking(hashes: np.ndarray, window: int, length: int, candidates: np.ndarray) -> np.ndarray:
    """Hashes of the short windows that speak for some candidate, once per position."""
    span = window - length + 1
    chosen = np.where(candidates, speakers(hashes, window, length), np.uint64(0))
    around = sliding(np.maximum, np.pad(chosen, span - 1), span)
    short = window_hashes(hashes, length)
    return short[short == around]


def texts_in_order(chunk: pa.Table) -> pa.Table:
    """The chunk's rows by doc_id; equal ids, which only repeated rows have, by text."""
    return chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def words_of(text: pa.StringScalar) -> list[bytes]:
    return (text.as_py() or "").encode("utf-8", "replace").split()


def candidates(hashes: np.ndarray, window: int, length: int, repeated: np.ndarray | None) -> np.ndarray:
    """Full windows whose speaker of ``length`` words is among ``repeated``; all if that is None."""
    if repeated is None:
        return np.ones(max(0, len(hashes) - window + 1), bool)
    return is_in(speakers(hashes, window, length), repeated)


def unpacked(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(packed, kind) for packed in column.to_pylist()]


def joined(arrays: list[np.ndarray], kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def by_bucket(chunk: int, buckets: int, hashes: np.ndarray, *others: np.ndarray) -> pa.Table:
    """One row per bucket with the packed hashes that belong there, in their order."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    edges = np.append(starts, len(order))

    def packed(column: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((edges * column.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(column[order])])

    columns = [pa.array(bucket[order][starts]), pa.array(np.full(len(starts), chunk)), *map(packed, (hashes, *others))]
    return pa.table(columns, ["bucket", "chunk", "hashes", "checks", "docs"][: len(columns)])


def second_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """32 more bits for each full window, so that equal hashes mean equal words at any corpus size."""
    return (window_hashes(hashes ^ np.uint64(0x5851F42D4C957F2D), window) >> np.uint64(32)).astype("<u4")


def first_rows(*keys: np.ndarray) -> np.ndarray:
    """Whether each row is the first with its key."""
    order = np.lexsort(keys)  # stable, so rows of one key stay in their order
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    return first


def full_windows(chunk: pa.Table, window: int, length: int, repeated: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Candidate windows of a chunk: row of the document, start, hash and second hash."""
    found = []
    for row, text in enumerate(chunk["text"]):
        hashes = word_hashes(words_of(text))
        if len(hashes) >= window:
            starts = np.flatnonzero(candidates(hashes, window, length, repeated))
            whole, second = window_hashes(hashes, window), second_hashes(hashes, window)
            found.append((np.full(len(starts), row), starts, whole[starts], second[starts]))
    kinds = ("<i8", "<i8", "<u8", "<u4")
    return tuple(joined([f[i] for f in found], kind) for i, kind in enumerate(kinds))


def ask_short(chunk: pa.Table, answers: pa.Table | None, window: int, length: int, buckets: int) -> pa.Table:
    """Ask which windows of ``length`` words repeat, where those of half the length did."""
    repeated = None if answers is None else np.sort(joined(unpacked(answers["hashes"], "<u8"), "<u8"))
    asked = []
    for text in chunk["text"]:
        hashes = word_hashes(words_of(text))
        if len(hashes) >= window:
            asked.append(speaking(hashes, window, length, candidates(hashes, window, length // 2, repeated)))
    hashes, counts = np.unique(joined(asked, "<u8"), return_counts=True)
    # What repeats within the chunk is sent twice, which tells its bucket so.
    return by_bucket(chunk["chunk"][0].as_py(), buckets, np.repeat(hashes, np.minimum(counts, 2)))


def answer_short(bucket: pa.Table) -> pa.Table:
    """Send each chunk those of its hashes that occur more than once."""
    asked = unpacked(bucket["hashes"], "<u8")
    hashes, counts = np.unique(joined(asked, "<u8"), return_counts=True)
    repeated = hashes[counts > 1]
    known = [np.unique(a[is_in(a, repeated)]).tobytes() for a in asked]
    return pa.table({"chunk": bucket["chunk"], "hashes": pa.array(known, pa.binary())})


def ask_full(chunk: pa.Table, answers: pa.Table | None, window: int, buckets: int) -> pa.Table:
    """Ask which full windows occur earlier in another chunk, each with its first document here."""
    repeated = None if answers is None else np.sort(joined(unpacked(answers["hashes"], "<u8"), "<u8"))
    number, chunk = chunk["chunk"][0].as_py(), texts_in_order(chunk)
    rows, _, hashes, checks = full_windows(chunk, window, window // 2, repeated)
    first = first_rows(hashes, checks)
    docs = pc.fill_null(chunk["doc_id"], LAST).to_numpy()
    return by_bucket(number, buckets, hashes[first], checks[first], docs[rows[first]])


def answer_full(bucket: pa.Table) -> pa.Table:
    """Send each chunk those of its windows that an earlier document of another chunk has.

    Chunks decide between documents without doc_id.
    """
    bucket = bucket.sort_by("chunk")
    asked = [unpacked(bucket[name], kind) for name, kind in (("hashes", "<u8"), ("checks", "<u4"), ("docs", "<i8"))]
    hashes, checks, docs = (np.concatenate(column) for column in asked)
    order = np.argsort(docs, kind="stable")
    later = np.empty(len(order), bool)
    later[order] = ~first_rows(hashes[order], checks[order])
    later = np.split(later, np.cumsum([len(a) for a in asked[0]])[:-1])
    known = [[a[at].tobytes() for a, at in zip(column, later)] for column in asked[:2]]
    return pa.table(
        {"chunk": bucket["chunk"], "hashes": pa.array(known[0], pa.binary()), "checks": pa.array(known[1], pa.binary())}
    )


def repeats_in_chunk(hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Windows that occur earlier in the same chunk, whose windows are given in order."""
    ordered = np.sort(hashes)
    several = np.flatnonzero(is_in(hashes, ordered[1:][ordered[1:] == ordered[:-1]]))
    again = np.zeros(len(hashes), bool)
    again[several] = ~first_rows(hashes[several], checks[several])
    return again


def cut_out(text: bytes, kept: np.ndarray) -> bytes:
    """``text`` without the spans of words that are not kept; all white space around them stays."""
    words = [word.span() for word in re.finditer(rb"\S+", text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], kept, [True]]))).tolist()
    pieces, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        pieces.append(text[at : words[first][0]])
        at = words[after - 1][1]
    return b"".join([*pieces, text[at:]])


def drop_repeats(chunk: pa.Table, answers: pa.Table, window: int, layout: bool) -> pa.Table:
    """The chunk's documents without the words that repeated windows cover."""
    chunk = texts_in_order(chunk)
    rows, starts, hashes, checks = full_windows(chunk, window, window, None)
    known = joined(unpacked(answers["hashes"], "<u8"), "<u8")
    order = np.argsort(known)
    known, known_checks = known[order], joined(unpacked(answers["checks"], "<u4"), "<u4")[order]
    repeated = repeats_in_chunk(hashes, checks)
    if len(known):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        repeated |= (known[at] == hashes) & (known_checks[at] == checks)
    starts, bounds = starts[repeated], np.searchsorted(rows[repeated], np.arange(len(chunk) + 1))
    texts, n_words, n_removed = [], [], []
    for row, text in enumerate(chunk["text"]):
        words, own = words_of(text), starts[bounds[row] : bounds[row + 1]]
        whole = (text.as_py() or "").encode("utf-8", "replace") if layout else b""
        n_words.append(len(words))
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            change[own] += 1
            change[own + window] -= 1
            kept = np.cumsum(change)[:-1] == 0
            words = [word for word, keep in zip(words, kept.tolist()) if keep]
            whole = cut_out(whole, kept) if layout else b""
        n_removed.append(n_words[-1] - len(words))
        texts.append((whole if layout else b" ".join(words)).decode())
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "text": pa.array(texts, pa.string()),
            "rest": chunk["rest"],
            "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
        }
    )


def remove_repeats(docs: DataFrame, window: int = 20, shortest: int = 5, layout: bool = False) -> DataFrame:
    """Drop each word covered by a ``window``-word sequence that also starts earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document.
    Windows are judged on the input, not on what is left.  Words are separated
    by ASCII white space and compared unchanged.

    Returns the rows of ``docs`` with the kept words, joined by one space, as
    ``text`` (with ``layout``, the original text without the dropped passages,
    line breaks and indentation included), and with ``n_words`` (before) and ``n_removed``; input columns of
    these two names are replaced.  A null text has no words and becomes empty.
    Of repeated rows, the later ones lose what the first one keeps.  Documents
    without doc_id come after all others, in an order of their own.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    # Each step reads the same chunks, so Spark shuffles the texts once and reuses that.
    chunks = docs.select(
        F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(size // CHUNK_BYTES + 1)).alias("chunk"),
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct(F.lit(True).alias("__row"), *rest).alias("rest"),
    ).groupBy("chunk")

    def step(function, answers: DataFrame | None, schema: str, **settings) -> DataFrame:
        if answers is None:
            return chunks.applyInArrow(lambda chunk: function(chunk, None, **settings), schema)
        return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(
            lambda chunk, answer: function(chunk, answer, **settings), schema
        )

    answers, asked = None, "bucket long, chunk long, hashes binary"
    for length in window_lengths(window, shortest)[:-1]:
        questions = step(ask_short, answers, asked, window=window, length=length, buckets=buckets)
        answers = questions.groupBy("bucket").applyInArrow(answer_short, "chunk long, hashes binary")
    questions = step(ask_full, answers, asked + ", checks binary, docs binary", window=window, buckets=buckets)
    answers = questions.groupBy("bucket").applyInArrow(answer_full, "chunk long, hashes binary, checks binary")
    kept = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("rest", docs.select(F.struct(F.lit(True).alias("__row"), *rest)).schema[0].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
        ]
    )
    columns = ["doc_id", "text", *(F.col("rest")[c].alias(c) for c in rest)]
    return step(drop_repeats, answers, kept, window=window, layout=layout).select(*columns, "n_words", "n_removed")

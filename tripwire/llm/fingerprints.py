"""Near-duplicate documents by SimHash fingerprints compared bit plane by bit plane.

A fingerprint has 64 bits.  Two that differ in at most ``radius`` bits agree on
all but ``radius`` of any blocks the bits are cut into, so only fingerprints
that share the remaining blocks are compared.  Eight blocks leave 16 free bits
at radius 2, which bounds such a group by 65,536 different fingerprints at any
corpus size; copies share a fingerprint and count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.components import connected_components
from tripwire.workspace import cut_lineage

SEED = 42
BLOCKS = 8
PIECE = 1 << 20  # bytes of a text that are split into words at a time
SPACE = re.compile(rb"[ \t-\r]")
FEW = 32  # members up to which groups are compared together


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words, joined by blanks."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[: len(words) - width] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[width - 1 :].tolist())], "<u8")


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """In how many of ``hashes`` each bit is set."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """Bitwise majority of the hashes of a text's word shingles; 0 without words.

    A-Z are lower-cased, words are separated by ASCII white space, repeated
    shingles count each time, and a text of fewer words than ``shingle`` is one
    shingle.
    """
    text = (text or "").encode("utf-8", "replace").lower()
    words, ones, total, at = [], np.zeros(64, np.int64), 0, 0
    while at < len(text):
        space = SPACE.search(text, at + PIECE)
        end = space.start() if space else len(text)
        # The last words of the piece before begin the shingles that reach into this one.
        words, at = words[max(0, len(words) - shingle + 1) :] + text[at:end].split(), end
        if len(words) >= shingle:
            hashes = shingle_hashes(words, shingle)
            ones, total = ones + bit_counts(hashes), total + len(hashes)
    if words and not total:
        ones, total = bit_counts(shingle_hashes(words, len(words))), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(compute, "doc_id long, bits long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all ``values``, eight values to a byte."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T, axis=1)


def within_radius(planes: np.ndarray, probe: int, radius: int) -> np.ndarray:
    """Which values differ from ``probe`` in at most ``radius`` bits, as a boolean array.

    The distances of all values are counted at once, in vertical binary counters
    updated by carry-save addition: digit k of every distance is one row.  Values
    whose distance has passed the radius are marked, and the block is abandoned
    once all are.
    """
    digits = np.zeros((radius.bit_length(), planes.shape[1]), np.uint8)
    beyond = np.zeros(planes.shape[1], np.uint8)
    for b, plane in enumerate(planes):
        carry = ~plane if probe >> b & 1 else plane
        for digit in digits:
            digit[:], carry = digit ^ carry, digit & carry
        beyond |= carry
        if b % 8 == 7:
            over, equal = np.zeros_like(beyond), np.full_like(beyond, 255)
            for k in range(len(digits) - 1, -1, -1):  # compare the counters with the radius
                if radius >> k & 1:
                    equal &= digits[k]
                else:
                    over |= equal & digits[k]
                    equal &= ~digits[k]
            beyond |= over
            if beyond.min() == 255:
                break
    return np.unpackbits(~beyond).astype(bool)


def group_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all members within ``radius`` of each other, at most one per member."""
    planes, waiting, links = bit_planes(members), np.ones(len(members), bool), []
    for start in range(len(members)):
        if not waiting[start]:
            continue
        waiting[start] = False
        reached = [start]
        while reached:
            at = reached.pop()
            near = np.flatnonzero(within_radius(planes, int(members[at]), radius)[: len(members)] & waiting)
            waiting[near] = False
            reached += near.tolist()
            links += [(at, int(n)) for n in near]
    return links


def small_group_links(members: np.ndarray, sizes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within many small groups that lie one after the other in ``members``.

    The pairs at each distance in the order are laid out as one block of
    differences and counted together against a probe of zero.
    """
    ends = np.repeat(np.cumsum(sizes), sizes)
    links = []
    for step in range(1, int(sizes.max(initial=1))):
        left = np.flatnonzero(np.arange(len(members)) + step < ends)
        near = within_radius(bit_planes(members[left] ^ members[left + step]), 0, radius)[: len(left)]
        links += [(int(at), int(at) + step) for at in left[near]]
    return links


def close_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``radius`` bits.

    ``fingerprints`` holds distinct values in ``bits``.
    """
    width = 64 // BLOCKS
    masks = []
    for kept in combinations(range(BLOCKS), BLOCKS - radius):
        mask = sum(((1 << width) - 1) << (width * block) for block in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = fingerprints.select("bits", F.posexplode(F.array(*map(F.lit, masks))).alias("choice", "mask")).select(
        "choice", F.col("bits").bitwiseAND(F.col("mask")).alias("shared"), "bits"
    )
    grouped = keyed.repartition("choice", "shared").sortWithinPartitions("choice", "shared")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for choice, shared, bits in whole_groups(batches):
            edges = np.flatnonzero((np.diff(choice) != 0) | (np.diff(shared) != 0)) + 1
            starts = np.concatenate([[0], edges])
            sizes = np.diff(np.concatenate([starts, [len(bits)]]))
            few = (sizes > 1) & (sizes <= FEW)
            chosen = np.repeat(few, sizes)
            members = bits[chosen]
            pairs = [(members[a], members[b]) for a, b in small_group_links(members, sizes[few], radius)]
            for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
                members = bits[start : start + size]
                pairs += [(members[a], members[b]) for a, b in group_links(members, radius)]
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(side, pa.uint64()).view(pa.int64()) for side in zip(*pairs)], ["a", "b"]
                )

    return grouped.mapInArrow(compare, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted (choice, shared, bits) rows in runs that never end inside a group."""
    rest = None
    for batch in batches:
        rows = [batch[c].to_numpy(zero_copy_only=False) for c in ("choice", "shared", "bits")]
        rows[2] = rows[2].view(np.uint64)
        if rest is not None:
            rows = [np.concatenate(pair) for pair in zip(rest, rows)]
        if not len(rows[0]):
            continue
        last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
        cut = int(np.argmax(last))
        rest = [column[cut:] for column in rows]
        if cut:
            yield tuple(column[:cut] for column in rows)
    if rest is not None and len(rest[0]):
        yield tuple(rest)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and component of every document: doc_id, bits, component_id.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest doc_id reachable over such links,
    the document itself included.  Texts without words, null ones included,
    share the fingerprint 0.  Repeated rows stay repeated.  A component of
    documents without doc_id has a null component_id.
    """
    marked = cut_lineage(document_fingerprints(docs, shingle))
    firsts = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = connected_components(close_links(firsts, radius)).withColumnRenamed("node", "bits")
    joined = firsts.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    components = joined.join(smallest, "root").select("bits", "component_id")
    return marked.join(components, "bits").select("doc_id", "bits", "component_id")

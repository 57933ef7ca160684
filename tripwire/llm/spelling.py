"""Spelling variants: rare words grouped under the frequent word one edit away.

Comparing all words with each other is out of reach, and so is looking up every
string one edit away over a full alphabet.  Letters are therefore hashed to a
few symbols first.  The one-edit neighbourhoods of the reduced words are small
enough to generate in full, and a join with the reduced vocabulary leaves few
pairs to check on the original words.

Reduced strings are 64-bit hashes made of prefix sums, so each neighbour costs
the same however long its word is.  Equal hashes of different strings, like
letters that share a symbol, only bring more pairs to check.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.workspace import cut_lineage

LETTERS = "a-zÀ-ÿ"  # after A-Z are lower-cased
WORDS_HELD = 300_000  # distinct words a task counts before it passes them on
SYMBOLS = 8
FREQUENT = "etaoinsrhldcumfpgwybvkxjqz"  # from the most to the least frequent letter of European languages
CELLS = 1 << 18  # reduced neighbours made at a time
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)
SYMBOL_OF = np.arange(0x110000, dtype=np.uint32) % SYMBOLS
# Dealt out to and fro, so that each symbol stands for about as much of a text.
SYMBOL_OF[list(map(ord, FREQUENT))] = ([*range(SYMBOLS), *reversed(range(SYMBOLS))] * 2)[:26]
SYMBOL_VALUES = np.random.default_rng(5).integers(1, 1 << 63, SYMBOLS, np.uint64)


def word_counts(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``word, n``: runs of at least ``shortest`` letters of all texts, with A-Z lower-cased.

    Letters are A to Z and U+00C0 to U+00FF.  A null text has no words, and
    repeated rows count each time.
    """
    found = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def rows(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                # Bytes lower-case A-Z only.
                counts.update(found((text.as_py() or "").encode("utf-8", "replace").lower().decode()))
                if len(counts) > WORDS_HELD:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to ``n``, modulo 2^64."""
    steps = np.full(n + 1, BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(sums: np.ndarray, length: int) -> np.ndarray:
    """Keys of reduced strings of ``length`` symbols, given their sums."""
    keys = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(length)
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def reduced_words(words: list[str], length: int) -> np.ndarray:
    """Symbols of words that all have ``length`` letters, one row a word."""
    return SYMBOL_OF[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")].reshape(-1, length)


def neighbour_keys(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, key) of the strings one edit away from each row of ``symbols``, and of the row itself.

    Of two neighbours, one leads to the other: the longer by a deletion, of two
    equally long ones the one with the smaller symbol where they differ.
    """
    n_words, length = symbols.shape
    power = powers(length)
    sums = np.zeros((n_words, length + 1), np.uint64)
    np.cumsum(SYMBOL_VALUES[symbols] * power[:length], axis=1, out=sums[:, 1:])
    whole = sums[:, -1:]
    yield np.arange(n_words), mixed(whole[:, 0], length)
    width = max(1, CELLS // n_words)
    for start in range(0, length, width):
        at = slice(start, min(start + width, length))
        own = symbols[:, at]
        # Deleting any of several equal neighbours gives the same string, so the last one stands for all.
        last = np.ones(own.shape, bool)
        following = symbols[:, start + 1 : at.stop + 1]
        last[:, : following.shape[1]] = own[:, : following.shape[1]] != following
        shorter = sums[:, at] + (whole - sums[:, at.start + 1 : at.stop + 1]) * np.uint64(INVERSE)
        yield np.nonzero(last)[0], mixed(shorter[last], length - 1)
        for symbol in range(1, SYMBOLS):
            lower = own < symbol
            changed = whole + (SYMBOL_VALUES[symbol] - SYMBOL_VALUES[own]) * power[at]
            yield np.nonzero(lower)[0], mixed(changed[lower], length)


def reduced_keys(words: DataFrame, neighbours: bool) -> DataFrame:
    """``id, key`` of each word's reduced form, with those of its neighbours if wanted."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["id"].to_numpy(), batch["word"].to_pylist()
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            for length in np.unique(lengths).tolist():
                alike = np.flatnonzero(lengths == length)
                step = max(1, CELLS // length)
                for some in (alike[i : i + step] for i in range(0, len(alike), step)):
                    for row, keys in neighbour_keys(reduced_words([texts[i] for i in some], length)):
                        columns = [pa.array(ids[some][row]), pa.array(keys)]
                        yield pa.RecordBatch.from_arrays(columns, ["id", "key"])
                        if not neighbours:
                            break

    return words.select("id", "word").mapInArrow(make, "id long, key long")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all ordered pairs of different words one inserted, deleted or replaced letter apart.

    ``words`` holds distinct strings in ``word``, none of them empty, and their numbers in ``id``.
    """
    words = words.select("word", "id")
    known = reduced_keys(words, neighbours=False).withColumnRenamed("id", "near_id")
    # Neighbours outnumber the vocabulary, so the hash table is built of the vocabulary.
    pairs = reduced_keys(words, neighbours=True).join(known.hint("shuffle_hash"), "key").where("id <> near_id")
    # Words with equal reduced forms find each other twice.
    pairs = pairs.select(F.least("id", "near_id").alias("id"), F.greatest("id", "near_id").alias("near_id")).distinct()
    near = words.toDF("near", "near_id")
    checked = pairs.join(words, "id").join(near, "near_id").where(F.levenshtein("word", "near", 1) == 1)
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"))
    return checked.select(F.inline(F.array(F.struct("word", "near"), back)))


def follow(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word of ``forms`` (word, form), by following forms to the last one.

    Each pass doubles the steps taken.  Forms must not lead in a circle.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.toDF("root", "next")
        moved = cut_lineage(roots.join(further, "root", "left"))
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(counts: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group words under their most frequent near word: word, form, root, n, n_near, form_n.

    ``counts`` holds each word once with its frequency ``n``.  Words rarer than
    ``least`` are left out.  Two words are near if one edit leads from one to the
    other.  A word's ``form`` is its near word of largest n (of equals, the first
    in code-point order), if that is at least ``ratio`` (2 or more) times as frequent; else
    null.  ``root`` is where forms lead in the end, the word itself without one.
    ``n_near`` counts near words, and ``form_n`` is the form's frequency.  Null
    and empty words are left out.
    """
    if ratio < 2:
        raise ValueError("forms need at least twice the frequency, or they could lead in a circle")
    words = counts.select("word", "n").where((F.col("n") >= least) & (F.col("word") != ""))
    words = cut_lineage(words.withColumn("id", F.monotonically_increasing_id()))
    frequencies = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The order of a negated count and a word puts the wanted near word first.
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).join(frequencies, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.n") >= ratio * F.col("n")
    grouped = cut_lineage(
        words.join(near, "word", "left").select(
            "word",
            F.when(leads, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.n")).alias("form_n"),
        )
    )
    joined = grouped.join(follow(grouped.where("form is not null")), "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

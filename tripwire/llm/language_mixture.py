"""Languages of a document as a mixture, estimated from byte n-grams.

Each language is a distribution over three-byte sequences of lower-cased text.
For a document, expectation-maximisation finds the proportions in which the
languages explain its sequences.  A further language counts only if it raises
the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 15  # n-grams are counted by hash
MAX_LABELLED = 5_000  # training documents per language, about
ROUNDS = 12
OVERLAP = 3.0  # neighbouring n-grams share bytes, so they count as fewer independent ones
UNKNOWN = "und"


def gram_slots(text: str) -> np.ndarray:
    """Hashed three-byte sequences of a text; white space is one blank, ends included."""
    raw = np.frombuffer(b" " + b" ".join(text.lower().encode("utf-8", "replace").split()) + b" ", np.uint8)
    raw = raw.astype(np.uint32)
    mixed = (raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1]) * np.uint32(0x85EBCA6B) + raw[2:]
    return ((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(17)).astype(np.uint16)


class LanguageModels:
    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.1
        self.chances = np.ascontiguousarray((smoothed / smoothed.sum(axis=1, keepdims=True)).T)

    def fit(self, chances: np.ndarray, times: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions after a few rounds of expectation-maximisation, and their log-likelihood."""
        if len(shares) > 1:
            for _ in range(ROUNDS):
                shares = shares * ((times / (chances @ shares)) @ chances) / times.sum()
        return shares, float(times @ np.log(chances @ shares))

    def proportions(self, text: str | None) -> dict[str, float]:
        """Share of each language in the set with the best penalised likelihood.

        Empty for a text that is null or has no letter.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return {}
        slots = np.sort(gram_slots(text), kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], slots[1:] != slots[:-1]]))
        times = np.diff(np.append(starts, len(slots))) / OVERLAP
        chances = self.chances[slots[starts]]
        number = len(self.languages)
        shares, limit = self.fit(chances, times, np.full(number, 1 / number))
        order = np.argsort(-shares, kind="stable")
        best, kept = -np.inf, ((), ())
        for size in range(1, number + 1):
            penalty = (size - 1) * (0.5 * np.log(times.sum() + 1) + np.log(number))
            if limit - penalty <= best:  # no set of this size explains the text better than all languages
                break
            chosen = order[:size]
            start = shares[chosen] + 1e-6
            found, likelihood = self.fit(chances[:, chosen], times, start / start.sum())
            if likelihood - penalty <= best:
                break
            best, kept = likelihood - penalty, (chosen, found)
        return {self.languages[i]: float(p) for i, p in zip(*kept)}


def learn_languages(labelled: DataFrame) -> LanguageModels:
    """Learn a model per non-null ``lang`` from about ``MAX_LABELLED`` of its texts each.

    The sample depends on doc_id alone.  The driver gets one count per language
    and n-gram slot.
    """
    labelled = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    totals = labelled.groupBy("lang").agg(F.count("*").alias("total"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(F.broadcast(totals), "lang").where(draw * F.col("total") < MAX_LABELLED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                own = counts.setdefault(lang, np.zeros(SLOTS, np.int64))
                own += np.bincount(gram_slots(text.as_py()), minlength=SLOTS)
        for lang, own in counts.items():
            slots = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(own[slots])],
                ["lang", "slot", "times"],
            )

    grams = sample.select("lang", F.col("text").cast("string")).mapInArrow(count, "lang string, slot long, times long")
    summed = grams.groupBy("lang", "slot").agg(F.sum("times").alias("times")).toPandas()
    languages = sorted(summed["lang"].unique())
    counts = np.zeros((len(languages), SLOTS))
    counts[np.searchsorted(languages, summed["lang"]), summed["slot"]] = summed["times"]
    return LanguageModels(languages, counts)


def document_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Main language of every whole text: doc_id, lang_pred, score and languages.

    ``score`` is the main language's share and ``languages`` maps each language
    found to its share.  A text that is null or has no letter is ``und`` with
    score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)  # a fixed number of counts per language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.proportions(text.as_py()) for text in batch["text"]]
            main = [max(f, key=f.get) if f else UNKNOWN for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(main, pa.string()),
                    pa.array([min(1.0, f.get(m, 0.0)) for f, m in zip(found, main)], pa.float64()),
                    pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64())),
                ],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double, languages map<string,double>")

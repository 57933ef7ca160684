"""Toxicity categories predicted one after the other by a chain of linear models.

The first model sees a document's words and word beginnings.  Each later model
also sees the probabilities of the categories before it.  For training, these
come from models that did not see the document, so a later model learns how far
it can trust them.
"""

from __future__ import annotations

import pickle
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 10_000  # labelled documents the chain is fitted on
FOLDS = 3
STEMS = (4, 5)  # letters of word beginnings, which inflected words share
LEAST_DOCUMENTS = 6  # that a feature must occur in
TOKENS_KEPT = 200_000  # per task; beyond it the memory of tokens starts afresh
ASSOCIATION = 25.0  # least chi-square of a feature with a category
SYMBOLS = re.compile(r"[^\w\s]{2,}|[|<>{}]")
BREAKS = str.maketrans(dict.fromkeys(string.punctuation + string.digits, " "))


def token_features(token: str) -> list[str]:
    """Lower-case words of a token, their beginnings (marked by a star) and runs of symbols."""
    words = token.lower().translate(BREAKS).split()
    return [*words, *(w[:n] + "*" for w in words for n in STEMS if len(w) >= n), *SYMBOLS.findall(token)]


class FeatureReader:
    """Reads the distinct features of texts, all or only ``wanted`` ones, and remembers tokens."""

    def __init__(self, wanted: set[str] | None = None):
        self.wanted, self.known = wanted, {}

    def __call__(self, text: str | None) -> set[str]:
        tokens, features = set((text or "").split()), set()
        if len(self.known) > TOKENS_KEPT:
            self.known.clear()
        for token in tokens:
            found = self.known.get(token)
            if found is None:
                found = token_features(token)
                if self.wanted is not None:
                    found = [f for f in found if f in self.wanted]
                self.known[token] = found
            if found:
                features.update(found)
        return features


class LinearModel:
    """Logistic regression on a document's features and the probabilities of earlier categories."""

    def __init__(self, weights: dict[str, float], earlier: list[float], bias: float):
        self.weights, self.earlier, self.bias = weights, earlier, bias

    def probability(self, features: set[str], earlier: list[float]) -> float:
        margin = self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & features))
        margin += sum(w * p for w, p in zip(self.earlier, earlier))
        return float(sigmoid(margin))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


class Occurrences:
    """Which documents have which features, as pairs of numbers."""

    def __init__(self, document: np.ndarray, feature: np.ndarray, n_documents: int, n_features: int):
        self.document, self.feature = document, feature
        self.n_documents, self.n_features = n_documents, n_features

    def of(self, chosen: np.ndarray) -> Occurrences:
        """Those of the chosen documents, which are numbered anew."""
        inside = chosen[self.document]
        numbers = np.cumsum(chosen) - 1
        return Occurrences(numbers[self.document[inside]], self.feature[inside], int(chosen.sum()), self.n_features)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Sum of each document's feature weights."""
        return np.bincount(self.document, weights[self.feature], self.n_documents)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value of the documents that have each feature."""
        return np.bincount(self.feature, values[self.document], self.n_features)


def associated(found: Occurrences, labels: np.ndarray) -> np.ndarray:
    """Features whose chi-square with the labels is at least ``ASSOCIATION``."""
    rows, positive = found.n_documents, labels.sum()
    has, with_label = found.sums(np.ones(rows)), found.sums(labels)
    spread = has * (rows - has) * positive * (rows - positive)
    score = rows * (with_label * rows - has * positive) ** 2
    return (has >= LEAST_DOCUMENTS) & (spread > 0) & (score >= ASSOCIATION * spread)


def fit_linear(found: Occurrences, earlier: np.ndarray, labels: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all features, and of the earlier categories and the bias.

    Fitted by accelerated gradient descent with a small ridge penalty.  Features
    that are not associated with the label weigh nothing.
    """
    rows, used = found.n_documents, associated(found, labels)
    column = np.cumsum(used) - 1
    inside = used[found.feature]
    found = Occurrences(found.document[inside], column[found.feature[inside]], rows, int(used.sum()))
    others = np.column_stack([earlier, np.ones(rows)])

    def forward(weights: np.ndarray) -> np.ndarray:
        return found.margins(weights[: found.n_features]) + others @ weights[found.n_features :]

    def backward(values: np.ndarray) -> np.ndarray:
        return np.concatenate([found.sums(values), others.T @ values])

    vector = np.ones(found.n_features + others.shape[1])
    penalty = np.full(len(vector), 0.1 / rows)
    penalty[-1] = 0
    for _ in range(20):  # largest eigenvalue, for the step length
        vector = backward(forward(vector))
        largest = np.linalg.norm(vector)
        vector /= max(largest, 1e-9)
    step = 1 / (largest / (4 * rows) + penalty.max() + 1e-9)
    weights = ahead = np.zeros(len(vector))
    for turn in range(steps):
        new = ahead - step * (backward(sigmoid(forward(ahead)) - labels) / rows + penalty * ahead)
        ahead, weights = new + turn / (turn + 3) * (new - weights), new
    spread = np.zeros(len(used))
    spread[used] = weights[: found.n_features]
    return spread, weights[found.n_features :]


def fit_chain(names: list[str], found: Occurrences, labels: np.ndarray, seed: int = 7) -> list[LinearModel]:
    """One model per column of ``labels``, in that order; ``names`` are those of the features."""
    fold = np.random.default_rng(seed).integers(0, FOLDS, found.n_documents)
    earlier, chain = np.zeros((found.n_documents, 0)), []
    for category in range(labels.shape[1]):
        wanted = labels[:, category]
        weights, others = fit_linear(found, earlier, wanted)
        used = np.flatnonzero(weights)
        by_name = dict(zip([names[i] for i in used], weights[used].tolist()))
        chain.append(LinearModel(by_name, others[:-1].tolist(), float(others[-1])))
        if category + 1 < labels.shape[1]:
            unseen = np.zeros(found.n_documents)
            for inside in (fold != f for f in range(FOLDS)):
                if inside.all() or not inside.any():
                    continue
                weights, others = fit_linear(found.of(inside), earlier[inside], wanted[inside])
                margins = found.margins(weights) + earlier @ others[:-1] + others[-1]
                unseen[~inside] = sigmoid(margins[~inside])
            earlier = np.column_stack([earlier, unseen])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: list[str]) -> list[LinearModel]:
    """Fit the chain on at most ``MAX_LABELLED`` documents that have all ``categories`` as 0 or 1.

    The sample depends on doc_id alone.  It is fitted in one task; the driver
    gets the models only.
    """
    complete = labels.select(F.col("doc_id").cast("long"), *(F.col(c).cast("double") for c in categories)).where(
        " and ".join(f"`{c}` in (0, 1)" for c in categories)
    )
    sample = complete.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features_of = FeatureReader()
        for batch in batches:
            found = pa.array([sorted(features_of(t.as_py())) for t in batch["text"]], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], found, *(batch[c] for c in categories)], ["doc_id", "features", *categories]
            )

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        features = rows["features"].combine_chunks()
        named = features.flatten().dictionary_encode()
        document = np.repeat(np.arange(len(rows)), features.value_lengths().to_numpy())
        names = named.dictionary.to_pylist()
        found = Occurrences(document, named.indices.to_numpy(), len(rows), len(names))
        chain = fit_chain(names, found, np.column_stack([rows[c].to_numpy() for c in categories]))
        return pa.table({"chain": pa.array([pickle.dumps(chain)], pa.binary())})

    schema = "doc_id long, features array<string>, " + ", ".join(f"`{c}` double" for c in categories)
    fitted = texts.mapInArrow(extract, schema).groupBy().applyInArrow(fit, "chain binary").first()
    return pickle.loads(fitted["chain"]) if fitted else []


def score(docs: DataFrame, chain: list[LinearModel], categories: list[str]) -> DataFrame:
    """Add ``p_<category>`` to every document, read from its whole text.

    A null or empty text has the probabilities of a text without known words.
    Without a chain, because nothing was labelled, every probability is 0.
    """
    names = [f"p_{c}" for c in categories]
    kept = [c for c in docs.columns if c not in names]

    @F.arrow_udf("array<double>")
    def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features_of = FeatureReader({name for model in chain for name in model.weights})
        for texts in batches:
            rows = []
            for text in texts:
                features, found = features_of(text.as_py()), []
                for model in chain:
                    found.append(model.probability(features, found))
                rows.append(found or [0.0] * len(names))
            yield pa.array(rows, pa.list_(pa.float64()))

    found = probabilities(F.col("text").cast("string"))
    return docs.select(*kept, *(found[i].alias(name) for i, name in enumerate(names)))


def toxicity(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Train on the labelled documents and score all of them.

    Each row is scored by its own text, however long, so repeated rows get equal
    probabilities.
    """
    return score(docs, train(docs, labels, categories), categories)

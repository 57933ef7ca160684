"""Random forests grown from counts of binned rows.

A forest tells rows apart only by the bins of their features, so equal binned rows
are counted together first.  The bootstrap weight of ``n`` such rows is one Poisson
draw with mean ``n``, the sum of their own draws.  All trees then grow one level per
Spark job: each task adds up its share of the counts by tree, node, feature, bin and
label, and the driver picks the splits from the sums.  Their size, like the number of
binned rows, is bounded by bins and features, however many rows there are.

The result is an ordinary Spark ML forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_GAIN = 1e-9
TABLED_MEANS = 16  # Poisson draws with smaller means are looked up, which takes a tenth of the time


def fit_forest(learner: RandomForestClassifier, train: DataFrame, path: str) -> RandomForestClassificationModel:
    """Fit ``learner``'s forest on ``features array<double>, label 0/1`` rows and save it at ``path``.

    Takes the number of trees, depth, bins and seed from ``learner``; each node tries
    the square root of the number of features.
    """
    cuts = bin_limits(train, learner.getMaxBins())
    cells = binned_counts(train, cuts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = _Forest(learner, cuts)
        for level in range(learner.getMaxDepth()):
            forest.grow(level, _level_counts(cells, forest, level))
    finally:
        cells.unpersist()
    return _saved(train.sparkSession, learner, forest, path)


def bin_limits(train: DataFrame, max_bins: int) -> list[list[float]]:
    """For each feature, the upper limits of all bins but the last, at equal shares of the rows."""
    shares = [i / (max_bins - 1) for i in range(max_bins - 1)]
    n_features = train.select(F.size("features")).first()[0]
    limits = (F.percentile_approx(F.get("features", F.lit(j)), shares, 1_000) for j in range(n_features))
    return [sorted(set(found)) for found in train.agg(*limits).first()]


def binned_counts(train: DataFrame, cuts: list[list[float]]) -> DataFrame:
    """``b0 .., label, n``: rows by the bins of their features.  The order is fixed, as the bootstrap draws follow it."""
    values, bins = ([f"{name}{j}" for j in range(len(cuts))] for name in "xb")
    # Bucketizer counts a limit to the bin above it, a tree to the one below.
    splits = [[-math.inf, *np.nextafter(limits, math.inf).tolist(), math.inf] for limits in cuts]
    binned = Bucketizer(splitsArray=splits, inputCols=values, outputCols=bins, handleInvalid="keep").transform(
        train.select("label", *(F.get("features", F.lit(j)).alias(value) for j, value in enumerate(values)))
    )
    keys = [*bins, "label"]
    counted = binned.groupBy(*(F.col(key).cast("int").alias(key) for key in keys)).agg(F.count("*").alias("n"))
    return counted.repartition(train.sparkSession.sparkContext.defaultParallelism, *keys).sortWithinPartitions(*keys)


class _Forest:
    """All trees as arrays over (tree, node); the children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``."""

    def __init__(self, learner: RandomForestClassifier, cuts: list[list[float]]):
        self.limits = [[*limits, math.inf] for limits in cuts]
        self.n_bins = max(map(len, self.limits)) + 1  # the last one is for NaN
        self.n_trees, self.seed = learner.getNumTrees(), learner.getSeed()
        shape = (self.n_trees, 2 ** (learner.getMaxDepth() + 1) - 1)
        self.feature, self.bin = np.zeros(shape, np.int64), np.full(shape, self.n_bins)
        self.gain, self.counts = np.zeros(shape), np.zeros((*shape, 2))

    def grow(self, level: int, counts: np.ndarray) -> None:
        """Split the nodes of a level, given ``counts`` by tree, feature, node, bin and label."""
        first, n_features = 2**level - 1, len(self.limits)
        left = counts.transpose(0, 2, 1, 3, 4).cumsum(axis=3)
        whole = left[:, :, :, -1:]
        right = whole - left
        gain = _spread(whole) - _spread(left) - _spread(right)
        order = np.random.default_rng([self.seed, level]).random(gain.shape[:3]).argsort(axis=2).argsort(axis=2)
        gain[order >= math.ceil(math.sqrt(n_features))] = 0.0
        best = gain.reshape(*gain.shape[:2], -1).argmax(axis=2)
        if level == 0:
            self.counts[:, 0] = whole[:, 0, 0, 0]
        for tree, node in np.ndindex(best.shape):
            feature, place = divmod(int(best[tree, node]), self.n_bins)
            if gain[tree, node, feature, place] > LEAST_GAIN:
                at = first + node
                self.feature[tree, at], self.bin[tree, at] = feature, place
                self.gain[tree, at] = gain[tree, node, feature, place] / whole[tree, node, feature].sum()
                self.counts[tree, 2 * at + 1] = left[tree, node, feature, place]
                self.counts[tree, 2 * at + 2] = right[tree, node, feature, place]

    def node_rows(self, tree: int) -> list[tuple]:
        """A tree's nodes in preorder, as Spark stores them.  Sister leaves that predict the same are one leaf."""
        rows: list[tuple] = []

        def add(at: int) -> None:
            place, counts = len(rows), self.counts[tree, at]
            n, prediction = counts.sum(), float(counts.argmax())
            known = (place, prediction, float(_spread(counts) / max(n, 1.0)), counts.tolist(), int(n))
            leaf = (*known, -1.0, -1, -1, (-1, [], -1))
            rows.append(leaf)
            if not self.gain[tree, at]:
                return
            add(2 * at + 1)
            right = len(rows)
            add(2 * at + 2)
            if len(rows) == place + 3 and rows[-1][1] == rows[-2][1]:
                del rows[place + 1 :]
                return
            feature = int(self.feature[tree, at])
            split = (feature, [self.limits[feature][self.bin[tree, at]]], -1)
            rows[place] = (*known, float(self.gain[tree, at]), place + 1, right, split)

        add(0)
        return rows


def _spread(counts: np.ndarray) -> np.ndarray:
    """Gini impurity times the number of rows."""
    n = counts.sum(axis=-1)
    return n - (counts**2).sum(axis=-1) / np.maximum(n, 1.0)


def _poisson_table() -> np.ndarray:
    """For each mean below ``TABLED_MEANS``, the Poisson quantiles at 65,536 even steps."""
    steps, k = (np.arange(65_536) + 0.5) / 65_536, np.arange(64)
    logs = np.array([math.lgamma(i + 1) for i in k])
    shares = [np.exp(k * math.log(mean) - mean - logs).cumsum() for mean in range(1, TABLED_MEANS)]
    return np.concatenate([np.zeros(65_536), *(np.searchsorted(share, steps) for share in shares)]).astype(np.uint8)


def _bootstrap_weights(rng: np.random.Generator, n: np.ndarray, table: np.ndarray) -> Iterator[np.ndarray]:
    """Endless Poisson draws with means ``n``."""
    large = np.flatnonzero(n >= TABLED_MEANS)
    start = np.where(n < TABLED_MEANS, n, 0) * 65_536
    while True:
        weights = table.take(start + rng.integers(0, 65_536, len(n), dtype=np.uint16)).astype(np.float64)
        if large.size:
            weights[large] = rng.poisson(n[large])
        yield weights


def _level_counts(cells: DataFrame, forest: _Forest, level: int) -> np.ndarray:
    """Weighted rows by tree, feature, node of the level, bin and label."""
    feature, last_bin, n_trees, seed = forest.feature, forest.bin, forest.n_trees, forest.seed
    n_features, n_nodes, width = len(forest.limits), 2**level, 2 * forest.n_bins

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, table = TaskContext.get().partitionId(), _poisson_table()
        sums = np.zeros((n_trees, n_features, n_nodes * width))
        for number, batch in enumerate(batches):
            *bins, label, n = (column.to_numpy().astype(np.int64) for column in batch.columns)
            row, bins = np.arange(len(n)), np.stack(bins)
            places = 2 * bins + label
            draws = _bootstrap_weights(np.random.default_rng([seed, task, number]), n, table)
            for tree, weights in zip(range(n_trees), draws):
                node, line = np.zeros(len(n), np.int64), feature[tree] * len(n)
                for _ in range(level):
                    right = bins.take(line.take(node) + row) > last_bin[tree].take(node)
                    node = 2 * node + 1 + right
                start = (node - (n_nodes - 1)) * width
                for j in range(n_features):
                    sums[tree, j] += np.bincount(start + places[j], weights, n_nodes * width)
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "n"])

    added = cells.mapInArrow(add_up, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_trees * n_features * n_nodes * width)
    counts[added["place"].to_numpy()] = added["n"].to_numpy()
    return counts.reshape(n_trees, n_features, n_nodes, forest.n_bins, 2)


def _saved(
    spark: SparkSession, learner: RandomForestClassifier, forest: _Forest, path: str
) -> RandomForestClassificationModel:
    """The forest as a Spark model: one of the same settings is saved, then gets the grown trees as its nodes."""
    zeros = Vectors.dense([0.0] * len(forest.limits))
    rows = spark.createDataFrame([(zeros, 0.0), (zeros, 1.0)], [learner.getFeaturesCol(), learner.getLabelCol()])
    learner.fit(rows.coalesce(1)).write().overwrite().save(path)
    schema = spark.read.parquet(f"{path}/data").schema
    nodes = [(tree, row) for tree in range(forest.n_trees) for row in forest.node_rows(tree)]
    spark.createDataFrame(nodes, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)

"""Decision trees as tables and as JVM expressions.

Spark's tree learners (decision tree, random forest, gradient boosting) are
used as they are.  A fitted tree is read back as its node table, which Spark
writes as Parquet when the model is saved, and turned into:

* a node table (id, parent, depth, split, prediction, impurity, rows);
* a ``CASE WHEN`` column expression that routes a feature vector to its leaf
  or its predicted class.  A forest's majority vote is the sum of its trees'
  expressions: one codegen projection over the rows, no UDF and no per-tree
  pass.

A tree of depth at most D has at most 2^(D+1) - 1 nodes (63 at depth 5), so
reading node tables to the driver is bounded by the model, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Node:
    node_id: int
    prediction: float
    impurity: float
    n_rows: int
    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None


def _nodes_from_rows(rows) -> dict[int, Node]:
    out = {}
    for r in rows:
        leaf = r["leftChild"] < 0
        split = r["split"]
        out[r["id"]] = Node(
            node_id=r["id"],
            prediction=float(r["prediction"]),
            impurity=float(r["impurity"]),
            n_rows=int(r["rawCount"]),
            feature=None if leaf else int(split["featureIndex"]),
            threshold=None if leaf else float(split["leftCategoriesOrThreshold"][0]),
            left=None if leaf else int(r["leftChild"]),
            right=None if leaf else int(r["rightChild"]),
        )
    return out


def saved_tree_nodes(spark: SparkSession, model_path: str) -> dict[int, Node]:
    """Nodes of a saved single-tree model, keyed by node id (the root is 0)."""
    return _nodes_from_rows(spark.read.parquet(f"{model_path}/data").collect())


def saved_ensemble_nodes(spark: SparkSession, model_path: str) -> dict[int, dict[int, Node]]:
    """Nodes of every tree of a saved forest or boosted ensemble, by tree id."""
    data = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    trees: dict[int, list] = {}
    for r in data.collect():
        trees.setdefault(int(r["treeID"]), []).append(r)
    return {t: _nodes_from_rows(rows) for t, rows in sorted(trees.items())}


def root_id(nodes: dict[int, Node]) -> int:
    children = {c for n in nodes.values() for c in (n.left, n.right) if c is not None}
    return next(i for i in sorted(nodes) if i not in children)


def node_rows(nodes: dict[int, Node]) -> list[tuple]:
    """``(node_id, parent_id, depth, feature, threshold, is_left, prediction, impurity, n_rows)``."""
    out = []
    stack = [(root_id(nodes), None, 0, None)]
    while stack:
        nid, parent, depth, is_left = stack.pop()
        n = nodes[nid]
        out.append((nid, parent, depth, n.feature, n.threshold, is_left, n.prediction,
                    n.impurity, n.n_rows))
        if n.left is not None:
            stack.append((n.right, nid, depth + 1, False))
            stack.append((n.left, nid, depth + 1, True))
    return sorted(out)


def depth(nodes: dict[int, Node]) -> int:
    return max(r[2] for r in node_rows(nodes))


def leaf_rules(nodes: dict[int, Node]) -> list[tuple[int, str, float]]:
    """``(leaf_id, rule, prediction)``; a rule joins the path's tests with ' AND '."""
    out = []
    stack = [(root_id(nodes), [])]
    while stack:
        nid, tests = stack.pop()
        n = nodes[nid]
        if n.left is None:
            out.append((nid, " AND ".join(tests), n.prediction))
            continue
        stack.append((n.right, tests + [f"f{n.feature} > {n.threshold!r}"]))
        stack.append((n.left, tests + [f"f{n.feature} <= {n.threshold!r}"]))
    return sorted(out)


def _route(nodes: dict[int, Node], features: Column, value) -> Column:
    def walk(nid: int) -> Column:
        n = nodes[nid]
        if n.left is None:
            return F.lit(value(n))
        go_left = F.get(features, n.feature) <= F.lit(n.threshold)
        return F.when(go_left, walk(n.left)).otherwise(walk(n.right))

    return walk(root_id(nodes))


def leaf_expression(nodes: dict[int, Node], features: Column) -> Column:
    """Id of the leaf a feature vector reaches (continuous splits: ``<=`` goes left)."""
    return _route(nodes, features, lambda n: n.node_id)


def prediction_expression(nodes: dict[int, Node], features: Column) -> Column:
    """The tree's predicted value for a feature vector."""
    return _route(nodes, features, lambda n: n.prediction)


def leaf_predictions(nodes: dict[int, Node]) -> list[float]:
    """Predictions of a tree's leaves in preorder (node ids are preorder numbers)."""
    return [nodes[i].prediction for i in sorted(nodes) if nodes[i].left is None]


def leaf_predictions_at(nodes: dict[int, Node], depths: Sequence[int]) -> list[list[float]]:
    """For each depth, the predictions of the nodes at which leaves (in preorder) end if the tree is cut there."""
    found: list[list[float]] = [[] for _ in depths]
    stack = [[nodes[root_id(nodes)]]]
    while stack:
        path = stack.pop()
        if path[-1].left is None:
            for predictions, depth in zip(found, depths):
                predictions.append(path[: depth + 1][-1].prediction)
        else:
            stack += [[*path, nodes[path[-1].right]], [*path, nodes[path[-1].left]]]
    return found


def with_votes(
    df: DataFrame, forest_model, trees: dict[int, dict[int, Node]], features: str = "features"
) -> DataFrame:
    """Add ``votes_1`` (trees predicting class 1) and ``prediction`` (majority, ties to 0).

    The forest model routes each row through all trees in one JVM call and
    returns the leaf reached in every tree (its preorder position among the
    tree's leaves); each tree's vote is then a lookup in a small literal array.
    The soft-vote columns the model would add are switched off.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array

    model = forest_model.copy()
    model.setLeafCol("_leaves").setPredictionCol("").setProbabilityCol("").setRawPredictionCol("")
    model.setFeaturesCol("_fv")
    routed = model.transform(df.withColumn("_fv", array_to_vector(F.col(features))))
    tables = F.array(*[F.array(*[F.lit(int(p == 1.0)) for p in leaf_predictions(nodes)]) for nodes in trees.values()])
    # The leaves are named once: each mention would route the row and convert its leaves again.
    cast = F.zip_with(vector_to_array(F.col("_leaves")), tables, lambda leaf, table: F.get(table, leaf.cast("int")))
    votes = F.aggregate(cast, F.lit(0), lambda so_far, vote: so_far + vote)
    total = len(trees)
    return (
        routed.withColumn("votes_1", votes.cast("int"))
        .withColumn(
            "prediction",
            F.when(F.col("votes_1") * 2 > F.lit(total), F.lit(1.0)).otherwise(F.lit(0.0)),
        )
        .drop("_fv", "_leaves")
    )


def node_frame(spark: SparkSession, nodes: dict[int, Node]) -> DataFrame:
    return spark.createDataFrame(
        node_rows(nodes),
        "node_id int, parent_id int, depth int, feature int, threshold double, is_left boolean, "
        "prediction double, impurity double, n_rows bigint",
    )

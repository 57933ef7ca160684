"""Exact threshold curves (ROC, precision-recall) without binning.

Input: rows with a score and a 0/1 label, optionally in groups (a scorer, a
scorer and machine ...).  Every distinct score of a group is a threshold and a
row counts as predicted positive when ``score >= threshold``.

Plan
----
1. ``groupBy(groups, score)`` collapses ties into *cells* with ``p`` positives
   and ``n`` negatives (partial aggregation before the shuffle).  The cells are
   written to the checkpoint folder so the passes below do not recompute the
   scoring pipeline.
2. A cumulative sum by descending score would put a whole group into one task:
   a scorer can hold a third of all rows.  Instead the cells are partitioned by
   range of group and descending score, whatever their number.
3. Each partition is sorted and cut into parts of a fixed number of cells.  Running
   sums run inside each (group, part) window, which has to hold its rows; the totals
   of the parts give, by a small window, the counts of all higher parts, which are
   joined back as offsets.

The areas need no ordered pass at all: with the cumulative counts on each row,
the previous point of either curve is a function of the row itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.workspace import cut_lineage

_GROUP = "_one_group"
PART_BITS = 15  # a part has at most 2^15 cells, so parts spread evenly over tasks


def _groups(groups: Sequence[str]) -> list[str]:
    return list(groups) if groups else [_GROUP]


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when the denominator is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0)).cast("double")


def score_cells(
    scored: DataFrame, groups: Sequence[str] = (), score: str = "score", label: str = "label"
) -> DataFrame:
    """``groups, score, p, n``: label-1 and label-0 rows per group and distinct score."""
    g = _groups(groups)
    if not groups:
        scored = scored.withColumn(_GROUP, F.lit(0))
    return scored.groupBy(*g, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1.0).cast("long").alias("p"),
        F.count_if(F.col(label) == 0.0).cast("long").alias("n"),
    )


def threshold_counts(
    scored: DataFrame,
    groups: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Cumulative counts per group and threshold; see ``cumulative_counts``."""
    return cumulative_counts(score_cells(scored, groups, score, label), groups)


def cumulative_counts(cells: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Cumulative counts per group and threshold from one cell per group and score.

    Columns: groups, ``point_no`` (1 at the highest score), ``threshold``, ``p``,
    ``n``, ``tp``, ``fp`` and the group totals ``pos``, ``neg`` and ``k`` (number
    of thresholds).

    The cells are dealt out by range of (group, descending score), so a large
    group spreads over many partitions, each cut into parts of at most
    2^``PART_BITS`` cells.  Running sums within each part are shifted by the totals
    of the parts before.
    """
    g = _groups(groups)
    ranged = cells.repartitionByRange(*g, F.desc("score")).sortWithinPartitions(*g, F.desc("score"))
    placed = cut_lineage(ranged.withColumn("part", F.shiftright(F.monotonically_increasing_id(), PART_BITS)))
    in_part = Window.partitionBy(*g, "part").orderBy(F.desc("score"))
    running = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.select(
        *g, "part", "score", "p", "n",
        F.sum("p").over(running).alias("_tp"),
        F.sum("n").over(running).alias("_fp"),
        F.row_number().over(in_part).alias("_k"),
    )
    totals = placed.groupBy(*g, "part").agg(
        F.sum("p").alias("_bp"), F.sum("n").alias("_bn"), F.count(F.lit(1)).alias("_bk")
    )
    above = Window.partitionBy(*g).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = totals.select(
        *g, "part",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_tp0"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_fp0"),
        F.coalesce(F.sum("_bk").over(above), F.lit(0)).alias("_k0"),
        F.sum("_bp").over(whole).alias("pos"),
        F.sum("_bn").over(whole).alias("neg"),
        F.sum("_bk").over(whole).alias("k"),
    )
    out = local.join(offsets, on=[*g, "part"]).select(
        *g,
        (F.col("_k") + F.col("_k0")).cast("long").alias("point_no"),
        F.col("score").alias("threshold"),
        "p", "n",
        (F.col("_tp") + F.col("_tp0")).cast("long").alias("tp"),
        (F.col("_fp") + F.col("_fp0")).cast("long").alias("fp"),
        F.col("pos").cast("long").alias("pos"),
        F.col("neg").cast("long").alias("neg"),
        F.col("k").cast("long").alias("k"),
    )
    return out.drop(_GROUP) if not groups else out


def threshold_metrics(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and F2 at every threshold."""
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("pos"))
    base = counts.select(*groups, "point_no", "threshold", p.alias("precision"), r.alias("recall"))

    def fbeta(beta2: float) -> Column:
        den = F.lit(beta2) * F.col("precision") + F.col("recall")
        return _ratio(F.lit(1.0 + beta2) * F.col("precision") * F.col("recall"), den)

    return base.select("*", fbeta(1.0).alias("f1"), fbeta(4.0).alias("f2"))


def _group_heads(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """One row per group: totals and the precision at the highest threshold."""
    return counts.where(F.col("point_no") == 1).select(
        *groups, "pos", "neg", "k",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("first_precision"),
    )


def roc_curve(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``point_no, fpr, tpr`` from (0,0) through every threshold to a closing (1,1)."""
    g = list(groups)
    inner = counts.select(*g, "point_no",
                          _ratio(F.col("fp"), F.col("neg")).alias("fpr"),
                          _ratio(F.col("tp"), F.col("pos")).alias("tpr"))
    heads = _group_heads(counts, g)
    start = heads.select(*g, F.lit(0).cast("long").alias("point_no"),
                         F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    end = heads.select(*g, (F.col("k") + 1).cast("long").alias("point_no"),
                       F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return start.unionByName(inner).unionByName(end)


def pr_curve(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``point_no, recall, precision``: (0, first precision), then one point per threshold."""
    g = list(groups)
    inner = counts.select(*g, "point_no",
                          _ratio(F.col("tp"), F.col("pos")).alias("recall"),
                          _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))
    start = _group_heads(counts, g).select(
        *g, F.lit(0).cast("long").alias("point_no"), F.lit(0.0).alias("recall"),
        F.col("first_precision").alias("precision"),
    )
    return start.unionByName(inner)


def curve_areas(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Trapezoid areas under the ROC and PR curves per group, from one aggregate.

    For the row of threshold k, the previous point uses the counts minus this
    row's own cell (``tp - p``, ``fp - n``), so no ordering or ``lag`` is needed.
    """
    g = _groups(groups)
    if not groups:
        counts = counts.withColumn(_GROUP, F.lit(0))
    tp, fp, p, n = F.col("tp"), F.col("fp"), F.col("p"), F.col("n")
    pos, neg = F.col("pos"), F.col("neg")
    x, x0 = _ratio(fp, neg), _ratio(fp - n, neg)
    y, y0 = _ratio(tp, pos), _ratio(tp - p, pos)
    prec = _ratio(tp, tp + fp)
    prec0 = F.when((tp - p + fp - n) == 0, prec).otherwise(_ratio(tp - p, tp + fp - p - n))
    roc_seg = (x - x0) * (y + y0) / 2.0
    pr_seg = (y - y0) * (prec + prec0) / 2.0
    agg = counts.groupBy(*g).agg(
        F.sum(roc_seg).alias("_roc"),
        F.sum(pr_seg).alias("_pr"),
        F.first("pos").alias("pos"),
        F.first("neg").alias("neg"),
    )
    x_last = F.when(F.col("neg") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    y_last = F.when(F.col("pos") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    closing = (F.lit(1.0) - x_last) * (F.lit(1.0) + y_last) / 2.0
    out = agg.select(
        *g,
        (F.col("_roc") + closing).alias("area_under_roc"),
        F.col("_pr").alias("area_under_pr"),
        F.col("pos").alias("n_pos"),
        F.col("neg").alias("n_neg"),
    )
    return out.drop(_GROUP) if not groups else out


def best_f1(metrics: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The threshold with the largest F1 per group; the highest threshold on ties.

    A ``max`` over a struct ordered (f1, threshold) is an ordinary aggregate with
    partial aggregation, so no group is ever gathered into one task.
    """
    g = _groups(groups)
    if not groups:
        metrics = metrics.withColumn(_GROUP, F.lit(0))
    best = metrics.groupBy(*g).agg(
        F.max(F.struct("f1", "threshold", "precision", "recall")).alias("_b")
    )
    out = best.select(*g, F.col("_b.threshold").alias("threshold"),
                      F.col("_b.precision").alias("precision"),
                      F.col("_b.recall").alias("recall"), F.col("_b.f1").alias("f1"))
    return out.drop(_GROUP) if not groups else out

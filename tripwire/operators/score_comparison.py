"""Whether two scorers differ by more than chance, and how far chance moves a scorer's figures."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.digests import keyed_numbers
from tripwire.operators import class_metrics as cm
from tripwire.operators import threshold_curves as tc
from tripwire.workspace import cut_lineage


def compare_areas(scores: DataFrame) -> DataFrame:
    """Areas under the ROC curves of every two scorers on the readings both scored, and their difference in standard errors.

    ``scores`` holds one score and 0/1 label per scorer and reading.  A
    positive's placement is the share of negatives that score lower, a negative's
    the share of positives that score higher; ties count half.  An area is a mean
    placement, and its error follows from how placements vary.  They are read
    from cumulative counts per score, so no two readings are compared.
    """
    pair = ["scorer_a", "scorer_b"]
    a, b = (scores.select("reading_id", F.col("scorer").alias(f"scorer_{s}"), F.col("score").alias(f"score_{s}"), *more)
            for s, more in (("a", ["label"]), ("b", [])))
    both = cut_lineage(a.join(b, "reading_id").where("scorer_a < scorer_b").drop("reading_id"))
    sides = F.inline(F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab")))
    counts = tc.threshold_counts(both.select(*pair, "label", sides), [*pair, "side"])
    lower = (F.col("neg") - F.col("fp") + F.col("n") / 2) / F.col("neg")
    higher = (F.col("tp") - F.col("p") / 2) / F.col("pos")
    places = cut_lineage(counts.where("pos > 0 and neg > 0").select(*pair, "side", "threshold", lower.alias("v"), higher.alias("w")))
    placed = both
    for s in "ab":
        own = places.where(F.col("side") == s).select(*pair, F.col("threshold").alias(f"score_{s}"), *(F.col(c).alias(f"{c}_{s}") for c in "vw"))
        placed = placed.join(own, [*pair, f"score_{s}"], "left")
    positive, negative = F.col("label") == 1, F.col("label") == 0
    error = F.sqrt(F.col("var_v") / F.col("n_pos") + F.col("var_w") / F.col("n_neg"))
    several = (F.col("n_pos") > 1) & (F.col("n_neg") > 1)
    return (
        placed.groupBy(*pair)
        .agg(
            F.count_if(positive).alias("n_pos"),
            F.count_if(negative).alias("n_neg"),
            *(F.avg(F.when(positive, F.col(f"v_{s}"))).alias(f"area_{s}") for s in "ab"),
            F.var_samp(F.when(positive, F.col("v_a") - F.col("v_b"))).alias("var_v"),
            F.var_samp(F.when(negative, F.col("w_a") - F.col("w_b"))).alias("var_w"),
        )
        .withColumn("std_error", F.when(several, error))
        .withColumn("z", F.when(F.col("std_error") > 0, (F.col("area_a") - F.col("area_b")) / F.col("std_error")))
        .select(*pair, "n_pos", "n_neg", "area_a", "area_b", "std_error", "z")
    )


def poisson_weights(numbers: np.ndarray) -> np.ndarray:
    """Poisson numbers of mean 1 for uniform 32-bit numbers."""
    weights = np.zeros(len(numbers), np.uint8)
    for k in range(13):
        reached = math.ceil(sum(1 / math.factorial(i) for i in range(k + 1)) / math.e * 2**32)
        if reached < 2**32:
            weights += numbers >= np.uint32(reached)
    return weights


def _resampled_cells(resamples: int):
    """Per batch, one row for each cell of a scorer: its size, then its weight in every resample."""

    def sums(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.select(["scorer", "label", "prediction"])
            cell = keys.to_pandas().groupby(keys.schema.names, dropna=False).ngroup().to_numpy()
            first = np.unique(cell, return_index=True)[1]
            numbers = keyed_numbers(range(resamples), batch.column("reading_id").to_numpy())
            found = [np.bincount(cell), *(np.bincount(cell, poisson_weights(drawn)) for drawn in numbers)]
            sizes = pa.array(list(np.stack(found, axis=1).astype(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*keys.take(pa.array(first)).columns, sizes], [*keys.schema.names, "sizes"])

    return sums


def metric_intervals(pairs: DataFrame, resamples: int = 200) -> DataFrame:
    """Accuracy and per-class figures of each scorer, with 95% bootstrap intervals.

    ``pairs`` holds scorer, reading_id, label and prediction.  Each resample
    weights a reading by a Poisson number that depends on the reading and the
    resample alone, so all resamples are sums of one pass, and no order or
    partitioning of the rows changes them.  The sums are taken where the rows lie:
    no row is repeated for its resamples.
    """
    tried = F.col("resample")
    rows = pairs.select("scorer", F.col("reading_id").cast("long"), F.col("label").cast("double"), F.col("prediction").cast("double"))
    sums = rows.mapInArrow(_resampled_cells(resamples), "scorer string, label double, prediction double, sizes array<bigint>")
    sums = sums.select("scorer", "label", "prediction", F.posexplode("sizes").alias("resample", "n")).withColumn("resample", tried - 1)
    by = ["scorer", "resample"]
    cells = cut_lineage(sums.groupBy(*by, "label", "prediction").agg(F.sum("n").alias("n")))
    overall = cm.overall(cells, by).select(*by, F.lit("accuracy").alias("metric"), F.lit(None).cast("double").alias("label"),
                                           F.coalesce("accuracy", F.lit(0.0)).alias("value"))
    figures = F.inline(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("precision", "recall", "f1"))))
    classes = cm.per_class(cells, by).select(*by, "label", figures).select(*overall.columns)
    spread = F.sort_array(F.collect_list(F.when(tried >= 0, F.col("value"))))
    outside = max(1, resamples // 40)
    return (
        overall.union(classes)
        .groupBy("scorer", "metric", "label")
        .agg(F.max(F.when(tried < 0, F.col("value"))).alias("value"), spread.alias("spread"))
        .select("scorer", "metric", "label", "value",
                F.get("spread", F.lit(outside - 1)).alias("low"), F.get("spread", F.size("spread") - outside).alias("high"))
    )

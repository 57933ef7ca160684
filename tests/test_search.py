"""Two-level search against a plain count."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripwire.functions.search import block_size, coarse_edges, count_below


def test_count_below_matches_plain_count(spark):
    rnd = random.Random(1)
    for n_edges in [1, 2, 3, 7, 50, 333]:
        edges = sorted(rnd.choice([rnd.randint(0, 40), rnd.random() * 40]) for _ in range(n_edges))
        values = [rnd.random() * 44 - 2 for _ in range(60)] + edges[:5]
        block = block_size(n_edges)
        df = spark.createDataFrame([(float(v),) for v in values], "v double").withColumn(
            "e", F.array(*[F.lit(float(e)) for e in edges])
        ).withColumn("c", coarse_edges(F.col("e"), block))
        got = df.select(
            "v",
            count_below(F.col("e"), F.col("c"), block, F.col("v")).alias("lt"),
            count_below(F.col("e"), F.col("c"), block, F.col("v"), inclusive=True).alias("le"),
        ).collect()
        for r in got:
            assert r["lt"] == sum(e < r["v"] for e in edges), (n_edges, r)
            assert r["le"] == sum(e <= r["v"] for e in edges), (n_edges, r)

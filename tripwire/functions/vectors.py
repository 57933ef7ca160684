"""Small vector algebra on ``array<double>`` columns, kept inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(features: Column, i: int) -> Column:
    return F.get(features, i)


def dot_literal(features: Column, weights: Sequence[float]) -> Column:
    """``dot(weights, features)`` with the weights inlined as literals.

    Written as a plain sum of products so whole-stage codegen compiles it; a null
    element gives null and a NaN element gives NaN, as ordinary arithmetic does.
    """
    total: Column | None = None
    for i, w in enumerate(weights):
        term = F.get(features, i) * F.lit(float(w))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)

"""LIBSVM text lines (``label index:value ...``) to dense labeled examples.

Parsing is one expression of higher-order array functions (``transform``,
``forall``, ``aggregate``) over the split tokens, evaluated inside the JVM;
nothing is collected and no UDF is involved.  Intermediate arrays are bound
once (see :func:`tripwire.sources.export_lines._let`), so a filter on the
outcome pushed towards the scan does not repeat the parse.  Indices are
1-based; absent indices become 0.0.  Blank and ``#`` comment lines are skipped;
other lines that break a rule go to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.functions.numbers import java_double
from tripwire.sources.export_lines import _let

BAD_LABEL = "label is not a number"
BAD_PAIR = "token is not index:value"
BAD_INDEX = "index is not a whole number from 1 to {d}"
NOT_ASCENDING = "indices are not strictly ascending"
BAD_VALUE = "value is not a number"


def checked_libsvm(trimmed: Column, n_features: int = 5) -> Column:
    """``struct(features, label, reason)`` of one trimmed, non-blank LIBSVM line."""

    def with_tokens(tokens: Column) -> Column:
        pairs = F.transform(F.slice(tokens, 2, F.size(tokens)), lambda t: F.split(t, ":", -1))

        def with_pairs(ps: Column) -> Column:
            parsed = F.transform(ps, lambda p: F.struct(
                F.when(F.get(p, 0).rlike(r"^[0-9]+$"), F.get(p, 0).try_cast("int")).alias("i"),
                java_double(F.get(p, 1)).alias("v"),
                (F.size(p) == 2).alias("ok"),
            ))

            def outcome(iv: Column) -> Column:
                label = java_double(F.get(tokens, 0))
                in_range = F.forall(
                    iv, lambda e: e["i"].isNotNull() & (e["i"] >= 1) & (e["i"] <= n_features)
                )
                ascending = F.forall(
                    F.sequence(F.lit(1), F.greatest(F.size(iv) - 1, F.lit(1))),
                    lambda k: (F.size(iv) <= 1) | (F.get(iv, k)["i"] > F.get(iv, k - 1)["i"]),
                )
                reason = (
                    F.when(label.isNull(), F.lit(BAD_LABEL))
                    .when(~F.forall(iv, lambda e: e["ok"]), F.lit(BAD_PAIR))
                    .when(~in_range, F.lit(BAD_INDEX.format(d=n_features)))
                    .when(~ascending, F.lit(NOT_ASCENDING))
                    .when(~F.forall(iv, lambda e: e["v"].isNotNull()), F.lit(BAD_VALUE))
                )
                dense = F.transform(
                    F.sequence(F.lit(1), F.lit(n_features)),
                    lambda k: F.aggregate(
                        iv, F.lit(0.0), lambda acc, e: F.when(e["i"] == k, e["v"]).otherwise(acc)
                    ),
                )
                return F.struct(
                    F.when(reason.isNull(), dense).alias("features"),
                    F.when(reason.isNull(), label).alias("label"),
                    reason.alias("reason"),
                )

            return _let(parsed, outcome)

        return _let(pairs, with_pairs)

    return _let(F.split(trimmed, " +"), with_tokens)


def parsed_libsvm(lines: DataFrame, n_features: int = 5, value_col: str = "value") -> DataFrame:
    """Non-blank, non-comment lines with ``features``, ``label`` and ``reason``."""
    trimmed = F.regexp_replace(F.col(value_col), r"^\s+|\s+$", "")
    kept = lines.withColumn("_t", trimmed).where((F.col("_t") != "") & ~F.col("_t").startswith("#"))
    out = kept.withColumn("_chk", checked_libsvm(F.col("_t"), n_features))
    return out.select(*lines.columns, "_chk.features", "_chk.label", "_chk.reason")

"""Headerless comma-separated export lines to labeled examples.

An export line is ``f0,f1,f2,f3,f4,label`` with nothing else implied: no header,
no quoting (a quote is an ordinary character), and fields past the sixth are
ignored.  Parsing is one JVM expression over the ``value`` column (``split``,
``try_cast`` and array functions), so it streams through the scan without any
shuffle or Python.

Every line gets a ``reason``: null when it loads, otherwise the first rule it
breaks.  Callers route null-reason rows to the examples table and the others to
the quarantine, usually in one pass (see :func:`write_outcomes`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.functions.numbers import is_finite, java_double
from tripwire.workspace import write_and_read

N_FEATURES = 5
N_FIELDS = N_FEATURES + 1

# Quarantine reasons, from the first rule a line breaks.
FEW_FIELDS = "fewer than six fields"
NOT_A_NUMBER = "field {i} is not a number"
BAD_LABEL = "label is not 0 or 1"
NOT_FINITE = "feature is NaN or infinite"
NEGATIVE = "feature is negative"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A higher-order function over a one-element array binds the value like a
    ``let``.  However often ``body`` refers to it, and however far the optimizer
    pushes a filter on the result towards the scan, the value is computed once
    per evaluation instead of once per reference (work inside ``CASE``
    branches is never shared otherwise).
    """
    return F.get(F.transform(F.array(value), body), 0)


def _any(columns: list[Column]) -> Column:
    out = columns[0]
    for c in columns[1:]:
        out = out | c
    return out


def checked_line(
    value: Column, *, labels: bool = True, finite: bool = False, non_negative: bool = False
) -> Column:
    """``struct(features, label, parse_error, reason)`` of one export line.

    ``parse_error`` is null when the line has six numeric fields; ``reason`` is
    null when it also passes validation: a 0/1 label (``labels``), finite
    features (``finite``), non-negative features (``non_negative``).
    """

    def with_fields(fs: Column) -> Column:
        parsed = F.transform(
            F.sequence(F.lit(0), F.lit(N_FIELDS - 1)), lambda i: java_double(F.get(fs, i))
        )

        def outcome(xs: Column) -> Column:
            feats = [F.get(xs, i) for i in range(N_FEATURES)]
            label = F.get(xs, N_FEATURES)
            parse_error = F.when(F.size(fs) < N_FIELDS, F.lit(FEW_FIELDS))
            for i in range(N_FIELDS):
                parse_error = parse_error.when(
                    F.get(xs, i).isNull(), F.lit(NOT_A_NUMBER.format(i=i))
                )
            reason = F.when(parse_error.isNotNull(), parse_error)
            if labels:
                reason = reason.when(~label.isin(0.0, 1.0), F.lit(BAD_LABEL))
            if finite:
                reason = reason.when(_any([~is_finite(x) for x in feats]), F.lit(NOT_FINITE))
            if non_negative:
                reason = reason.when(_any([x < F.lit(0.0) for x in feats]), F.lit(NEGATIVE))
            return F.struct(
                F.slice(xs, 1, N_FEATURES).alias("features"),
                label.alias("label"),
                parse_error.alias("parse_error"),
                reason.alias("reason"),
            )

        return _let(parsed, outcome)

    return _let(F.split(value, ",", -1), with_fields)


def _with_outcome(lines: DataFrame, checked: Column) -> DataFrame:
    """Add the fields of ``checked`` as columns.

    ``inline`` makes them the output of a generator, which filters are not pushed
    through, so a filter on the outcome never repeats the parse.
    """
    return lines.select(*lines.columns, F.inline(F.array(checked)))


def parsed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``features``, ``label`` and ``parse_error`` (null when all six fields are numbers)."""
    return _with_outcome(lines, checked_line(F.col(value_col), labels=False)).drop("reason")


def validated_lines(
    lines: DataFrame,
    *,
    file_prefix: str | None = None,
    finite: bool = False,
    non_negative: bool = False,
) -> DataFrame:
    """Parsed and validated lines of one file group, one row per input line.

    Columns: the input columns, ``features``, ``label`` and ``reason`` (null when
    the line loads: six numbers, label 0 or 1, and optionally finite or
    non-negative features).  Lines of other file groups are filtered out before
    parsing, and that filter reaches the Parquet scan.
    """
    if file_prefix is not None:
        lines = lines.where(F.col("file_name").startswith(file_prefix))
    chk = checked_line(F.col("value"), finite=finite, non_negative=non_negative)
    return _with_outcome(lines, chk).drop("parse_error")


def loaded(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).drop("reason")


def quarantined(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    cols = keep or ["line_id", "file_name", "value"]
    return validated.where(F.col("reason").isNotNull()).select(*cols, "reason")


def strict_examples(lines: DataFrame) -> DataFrame:
    """Examples of ``lines``, where any unparsable line fails the job.

    The check is a filter, so it runs for every line whatever the caller selects
    from the result, a mere count included.
    """
    parsed = parsed_lines(lines)
    message = F.concat(
        F.lit("unparsable export line "), F.col("line_id").cast("string"), F.lit(": "), F.col("parse_error")
    )
    parses = F.when(F.col("parse_error").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return parsed.where(parses).select("line_id", "features", "label")


def write_outcomes(validated: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write loaded and quarantined lines in one pass and return the loaded ones.

    The table at ``path`` is partitioned by ``outcome`` (loaded or quarantined).
    A rerun replaces it.
    """
    out = validated.select(
        *columns,
        "reason",
        F.when(F.col("reason").isNull(), F.lit("loaded"))
        .otherwise(F.lit("quarantined"))
        .alias("outcome"),
    )
    return write_and_read(out, path, ["outcome"]).where(F.col("outcome") == "loaded")

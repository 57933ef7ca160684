"""Number parsing for exported text fields, as JVM-side column expressions.

Two dialects are needed:

* The export loader follows Java's ``Double.parseDouble``: the field may be padded
  with any character up to U+0020 (spaces, tabs, carriage returns ...), carries an
  optional sign, digits with an optional point and exponent, and an optional
  ``d``/``D``/``f``/``F`` suffix; ``NaN`` and ``Infinity`` count, with case
  mattering.
* The CSV preparation step follows a forgiving cast: white space is trimmed and
  ``NaN``, ``Inf`` and ``Infinity`` are accepted in any letter case.

Both validate with one regular expression and convert with ``try_cast``, so a
bad field becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal literal: digits with an optional point, or a point and digits, then an
# optional exponent and an optional Java float/double suffix.
_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?"

# Java parseDouble: padding is any character up to U+0020.
JAVA_NUMBER_PATTERN = r"^[\x00-\x20]*([+-]?(?:NaN|Infinity|" + _DECIMAL + r"))[\x00-\x20]*$"

# Forgiving cast: white space padding, special values in any case.
CSV_NUMBER_PATTERN = r"^\s*([+-]?(?:(?i:nan|inf|infinity)|" + _DECIMAL + r"))\s*$"


def _parse(field: Column, pattern: str) -> Column:
    """``try_cast`` with the dialect's grammar enforced where the cast is looser.

    Spark's string-to-double cast runs Java's parser (padding up to U+0020
    trimmed, d/f suffixes accepted) and then also takes ``inf`` / ``nan`` in any
    case; Java also reads hexadecimal floats.  So a finite result without an
    ``x`` is always a decimal literal, and only the rare non-finite results need
    the full pattern.  The common path is one cast and a character search, with
    no regular expression.
    """
    x = field.try_cast("double")
    decimal = ~(field.contains("x") | field.contains("X"))
    ok = (is_finite(x) & decimal) | field.rlike(pattern)
    return F.when(x.isNotNull() & ok, x)


def java_double(field: Column) -> Column:
    """Double value of a text field under Java's parsing rules, else null."""
    return _parse(field, JAVA_NUMBER_PATTERN)


def csv_double(field: Column) -> Column:
    """Double value of a CSV string field under the forgiving cast, else null."""
    return _parse(field, CSV_NUMBER_PATTERN)


def parse_columns(df, sources: dict[str, Column], pattern: str = JAVA_NUMBER_PATTERN):
    """Add one double column per entry of ``sources`` (name -> text expression)."""
    return df.select("*", *[_parse(src, pattern).alias(name) for name, src in sources.items()])


def is_finite(x: Column) -> Column:
    """True when ``x`` is neither NaN nor infinite (Spark orders NaN above +inf)."""
    return F.abs(x) < F.lit(float("inf"))

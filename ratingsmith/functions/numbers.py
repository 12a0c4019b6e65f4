"""Number parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as dumps write it: optional sign, digits with an
# optional point and fraction (or a point and fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits (range is checked separately).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def is_decimal_text(text: Column) -> Column:
    return text.isNotNull() & text.rlike(DECIMAL_PATTERN)


def is_integer_text(text: Column) -> Column:
    """Digits that also fit a signed 64-bit integer."""
    return text.isNotNull() & text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def round_half_even(x: Column, digits: int) -> Column:
    """Rounds a double to `digits` places, ties of its exact binary value going to even.

    `format_number` rounds the exact binary value half-to-even, like Python's round();
    Spark's `round` and `bround` round the shortest decimal form instead, which differs for
    values such as 4.35. The grouping commas are removed before casting back.
    """
    text = F.regexp_replace(F.format_number(x, digits), ",", "")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(text.try_cast("double"))


def rating_label(mean: Column) -> Column:
    """`x.x/5` for a mean rating, or `N/A` when it is null or 0."""
    text = F.regexp_replace(F.format_number(mean, 1), ",", "")
    return F.when(mean.isNull() | (mean == 0), F.lit("N/A")).otherwise(F.concat(text, F.lit("/5")))

"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""
from ratingsmith.functions.numbers import (
    is_decimal_text,
    is_integer_text,
    rating_label,
    round_half_even,
)
from ratingsmith.functions.text import picker_label, regex_is_valid, strip_blank

__all__ = [
    "is_decimal_text",
    "is_integer_text",
    "rating_label",
    "round_half_even",
    "picker_label",
    "regex_is_valid",
    "strip_blank",
]

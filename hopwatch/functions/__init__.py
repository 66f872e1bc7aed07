"""Column expressions shared by the operators."""

from hopwatch.functions.floats import float32_mean, flag_unhealthy
from hopwatch.functions.text import (
    DECIMAL_TEXT, INTEGER_TEXT, WHITESPACE, field, float_text, is_decimal_text,
    is_integer_text, join_fields, split_keep_empty, strip_ws)

__all__ = [
    "DECIMAL_TEXT", "INTEGER_TEXT", "WHITESPACE", "field", "float_text", "float32_mean",
    "flag_unhealthy", "is_decimal_text", "is_integer_text", "join_fields",
    "split_keep_empty", "strip_ws",
]

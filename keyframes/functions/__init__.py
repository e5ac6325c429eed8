"""Column expressions shared by the operators."""

from keyframes.functions.strings import (
    contains_text,
    genre_tokens,
    is_decimal_text,
    is_integer_text,
    normalise_text,
    parse_decimal,
    parse_integer,
    split_fields,
    strip_carriage_return,
)

__all__ = [
    "contains_text",
    "genre_tokens",
    "is_decimal_text",
    "is_integer_text",
    "normalise_text",
    "parse_decimal",
    "parse_integer",
    "split_fields",
    "strip_carriage_return",
]

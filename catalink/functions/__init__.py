"""Column expressions shared by the operators."""

from catalink.functions.numeric import parse_double, parse_long, parse_number, positive_log10
from catalink.functions.text import (
    WHITESPACE,
    contains_all,
    family_token,
    is_blank,
    matching_form,
    query_tokens,
    starts_with_any,
    utrim,
)

__all__ = [
    "WHITESPACE",
    "contains_all",
    "family_token",
    "is_blank",
    "matching_form",
    "parse_double",
    "parse_long",
    "parse_number",
    "positive_log10",
    "query_tokens",
    "starts_with_any",
    "utrim",
]

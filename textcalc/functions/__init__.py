"""Column expressions shared by the operators."""

from textcalc.functions.numbers import (
    first_bad_token,
    int_tokens_or_fail,
    is_int_line,
    is_int_token,
    line_max,
    line_values,
    parse_int_token,
)
from textcalc.functions.postings import postings_string, render_postings
from textcalc.functions.text import (
    DELIMITER_CLASS,
    collection_of,
    file_doc_id,
    lowercase,
    tokens,
)

__all__ = [
    "DELIMITER_CLASS",
    "collection_of",
    "file_doc_id",
    "first_bad_token",
    "int_tokens_or_fail",
    "is_int_line",
    "is_int_token",
    "line_max",
    "line_values",
    "lowercase",
    "parse_int_token",
    "postings_string",
    "render_postings",
    "tokens",
]

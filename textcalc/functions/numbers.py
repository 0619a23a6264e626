"""Strict base-10 32-bit integer parsing of whitespace-separated tokens.

A valid token is an optional ``+`` or ``-`` followed by ASCII digits, leading
zeros allowed, whose value fits a signed 32-bit integer. Fractions, exponents,
hex, underscores, non-ASCII digits and out-of-range values are invalid. A bare
cast is too loose for this (it truncates ``1.5``), so patterns guard it.

Whole lines are checked with code-generated expressions only: one regular
expression for the token syntax, and a cast of the token array to ``bigint``
whose minimum and maximum give the range check. Lambda functions, which Spark
interprets row by row, are used only to name the first bad token of a line
already known to be invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textcalc.functions.text import _col, tokens

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# One token: optional sign, ASCII digits. \A and \z anchor the whole token;
# '$' would also match before a final line terminator such as U+2028.
INT_TOKEN_PATTERN = r"\A[+-]?[0-9]+\z"

# A whole line of such tokens between delimiter runs (blank lines match).
# Possessive quantifiers keep matching linear on very long lines.
INT_LINE_PATTERN = r"\A[ \t\n\r\f]*+(?:[+-]?[0-9]++(?:[ \t\n\r\f]++[+-]?[0-9]++)*+)?[ \t\n\r\f]*+\z"

# A token with 19 or more significant digits: beyond bigint, hence beyond int.
HUGE_TOKEN_PATTERN = r"(?:\A|[ \t\n\r\f])[+-]?0*+[1-9][0-9]{18}"


def parse_int_token(token: Column | str) -> Column:
    """The token's int value, or null when it is not a valid 32-bit integer."""
    t = _col(token)
    return F.when(t.rlike(INT_TOKEN_PATTERN), t.try_cast("int"))


def is_int_token(token: Column | str) -> Column:
    return parse_int_token(token).isNotNull()


def is_int_line(line: Column | str) -> Column:
    """True when the line is not null and all its tokens are valid integers."""
    text = _col(line)
    wide = tokens(text).try_cast("array<bigint>")
    in_range = F.coalesce(
        (F.array_max(wide) <= F.lit(INT_MAX)) & (F.array_min(wide) >= F.lit(INT_MIN)), F.lit(True)
    )
    return (
        text.isNotNull()
        & text.rlike(INT_LINE_PATTERN)
        & ~text.rlike(HUGE_TOKEN_PATTERN)
        & in_range
    )


def line_values(line: Column | str) -> Column:
    """Array of the parsed values of a line that ``is_int_line`` accepts."""
    return tokens(_col(line)).try_cast("array<int>")


def first_bad_token(line: Column | str) -> Column:
    """First token of the line that is not a valid integer, else null."""
    bad = F.filter(tokens(line), lambda t: ~is_int_token(t))
    return F.get(bad, 0)


def line_max(values: Column) -> Column:
    """Largest value of a parsed line, starting from 0 (blank lines give 0)."""
    return F.greatest(F.lit(0), F.array_max(values))


def int_tokens_or_fail(token: Column | str) -> Column:
    """Parse a token, failing the whole job on a malformed one."""
    t = _col(token)
    return F.coalesce(
        parse_int_token(t),
        F.raise_error(F.concat(F.lit("malformed integer token: "), t)).cast("int"),
    )

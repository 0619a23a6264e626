"""Integer jobs over lines of whitespace-separated numbers.

Two policies for malformed tokens:

* strict (``*_strict``): one malformed token anywhere fails the job, like the
  classic batch jobs these mirror;
* quarantine: ``split_valid_lines`` keeps lines whose tokens are all valid and
  sets the others aside with their first offending token.

Per-line work uses array functions on the line itself, so reducing a line to
its maximum needs no shuffle; only the final aggregate shuffles, after a
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcalc.functions.numbers import (
    first_bad_token,
    int_tokens_or_fail,
    is_int_line,
    line_max,
    line_values,
)
from textcalc.functions.text import tokens
from textcalc.operators.positions import rank_int_values


def _fail_on(bad):
    return F.raise_error(F.concat(F.lit("malformed integer token: "), bad))


def parse_integers_strict(df: DataFrame, line: str = "line", id_col: str = "line_id") -> DataFrame:
    """(id, pos, value) for every token; a malformed token fails the job."""
    exploded = df.select(F.col(id_col), F.posexplode(tokens(F.col(line))).alias("pos", "token"))
    return exploded.select(
        id_col, (F.col("pos") + 1).alias("pos"), int_tokens_or_fail("token").alias("value")
    )


def strict_values(df: DataFrame, line: str = "line") -> DataFrame:
    """(value) for every token of non-null lines; a malformed token fails the job."""
    toks = df.select(F.explode(tokens(F.col(line))).alias("token"))
    return toks.select(int_tokens_or_fail("token").alias("value"))


def strict_line_max(df: DataFrame, line: str = "line") -> DataFrame:
    """(line_max) per non-null line, from 0; a malformed token fails the job."""
    lines = df.where(F.col(line).isNotNull())
    bad = F.coalesce(first_bad_token(F.col(line)), F.lit(""))
    checked = F.when(is_int_line(line), line_max(line_values(line))).otherwise(_fail_on(bad).cast("int"))
    return lines.select(checked.alias("line_max"))


def split_valid_lines(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, invalid rows plus ``bad_token``).

    A row is valid when its line is not null and every token is a valid 32-bit
    integer; blank lines are valid. A null line is invalid with a null
    ``bad_token``. Every input row lands in exactly one of the two outputs.
    """
    ok = is_int_line(line)
    valid = df.where(ok)
    invalid = df.where(~ok).withColumn("bad_token", first_bad_token(F.col(line)))
    return valid, invalid


def valid_values(valid: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """(keep..., value) for every token of already validated lines."""
    return valid.select(*(keep or []), F.explode(line_values(line)).alias("value"))


def line_maxima(valid: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """(keep..., max_value): per-line maximum from 0 of validated lines."""
    return valid.select(*(keep or []), line_max(line_values(line)).alias("max_value"))


def global_max(line_max_df: DataFrame, value: str = "max_value", label: str = "max") -> DataFrame:
    """(label, max_value): one row under a constant key, floored at 0.

    Grouping by the literal (rather than a global ``agg``) gives no row at all
    for empty input, as a reducer that is never called writes nothing.
    """
    return line_max_df.groupBy(F.lit(label).alias("label")).agg(
        F.greatest(F.lit(0), F.max(value)).cast("int").alias("max_value")
    )


def distinct_values(values: DataFrame, value: str = "value") -> DataFrame:
    return values.select(value).distinct()


def rank_distinct(values: DataFrame, value: str = "value") -> DataFrame:
    """(rank, value): distinct values ascending, numbered 1..N without gaps."""
    return rank_int_values(distinct_values(values, value), value)


def sorted_ranks(values: DataFrame, value: str = "value") -> DataFrame:
    """``rank_distinct`` with rows in ascending rank."""
    return rank_distinct(values, value).orderBy("rank")


def number_frequencies(values: DataFrame, value: str = "value") -> DataFrame:
    return values.groupBy(value).agg(F.count(F.lit(1)).alias("n"))


def max_per_file(valid: DataFrame, file_col: str = "file_path", line: str = "line") -> DataFrame:
    """(file, max_value, lines) over validated lines, maximum floored at 0."""
    return (
        line_maxima(valid, line, keep=[file_col])
        .groupBy(file_col)
        .agg(
            F.greatest(F.lit(0), F.max("max_value")).cast("int").alias("max_value"),
            F.count(F.lit(1)).alias("lines"),
        )
    )

"""Jobs over the ``number_lines`` table (lines of integer files).

Strict jobs fail on the first malformed token anywhere, as the classic batch
jobs do. Validating jobs first split the table into valid rows and a
quarantine (``validate_number_lines``) and compute over the valid rows only.
A valid row has a non-null line whose tokens are all optional-sign ASCII
digit runs within the signed 32-bit range; a blank line is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcalc.operators import numeric, ranges, sketches
from textcalc.operators.positions import rank_int_values_by
from textcalc.plans.file_jobs import check_integer_lines
from textcalc.sources import sinks
from textcalc.sources.tables import read_table
from textcalc.sources.workspace import new_job_folder


def _numbers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "number_lines")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = numeric.split_valid_lines(_numbers(spark, folder))
    return valid


# --- strict jobs: a malformed token fails them -------------------------------------


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    """The number lines, or an error if any token is malformed, whatever is then read of them."""
    lines = _numbers(spark, folder)
    check_integer_lines(lines)
    return lines


def parse_integers(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pos, value) for every token; fails on a malformed token."""
    return numeric.parse_integers_strict(_checked(spark, folder))


def max_number(spark: SparkSession, folder: str) -> DataFrame:
    """('max', largest line value floored at 0); fails on a malformed token."""
    return numeric.global_max(numeric.strict_line_max(_checked(spark, folder)), "line_max")


def sort_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """(rank, value) of distinct values in ascending order; fails on a malformed token."""
    return numeric.sorted_ranks(numeric.strict_values(_checked(spark, folder)))


# --- validating jobs ------------------------------------------------------------------


def write_quarantine(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the invalid rows with their first bad token to ``output``; return the valid rows.

    These are read from the table again where they are used, not copied.
    """
    valid, invalid = numeric.split_valid_lines(_numbers(spark, folder))
    invalid.write.parquet(output)
    return valid


def validate_number_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the valid rows, unchanged, and the quarantine; return the quarantine.

    Every row of the table is in exactly one of ``output/valid`` and
    ``output/quarantined``. Columns: (line_id, file_path, line_no, line, bad_token).
    """
    output = (output or new_job_folder(spark, "validated-number-lines")).rstrip("/")
    write_quarantine(spark, folder, f"{output}/quarantined").write.parquet(f"{output}/valid")
    quarantine = spark.read.parquet(f"{output}/quarantined")
    return quarantine.select("line_id", "file_path", "line_no", "line", "bad_token")


def line_max(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, max_value) for every valid row, floored at 0."""
    return numeric.line_maxima(_valid(spark, folder), keep=["line_id"])


def global_max(spark: SparkSession, folder: str) -> DataFrame:
    """('max', max_value) over the valid rows; no row without valid rows."""
    return numeric.global_max(numeric.line_maxima(_valid(spark, folder)))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return numeric.distinct_values(numeric.valid_values(_valid(spark, folder)))


def rank_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """(rank, value): distinct valid values numbered 1..N ascending."""
    return numeric.rank_distinct(numeric.valid_values(_valid(spark, folder)))


def sort_numbers_valid(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine invalid rows, then write ranked distinct values as ordered
    ``rank<TAB>value`` lines; return them read back in ascending rank."""
    output = (output or new_job_folder(spark, "sort-numbers-valid")).rstrip("/")
    valid = write_quarantine(spark, folder, f"{output}/quarantined")
    ranked = numeric.rank_distinct(numeric.valid_values(valid))
    sinks.write_sorted_pairs(ranked, "rank", "value", f"{output}/ranks")
    pairs = sinks.read_pairs(spark, f"{output}/ranks", "rank", "value")
    return pairs.select(F.col("rank").cast("bigint").alias("rank"), F.col("value").cast("int").alias("value")).orderBy("rank")


def max_number_valid(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Quarantine invalid rows, then write ``max<TAB>value`` over the valid ones."""
    output = (output or new_job_folder(spark, "max-number-valid")).rstrip("/")
    valid = write_quarantine(spark, folder, f"{output}/quarantined")
    result = numeric.global_max(numeric.line_maxima(valid))
    sinks.write_pairs(result, "label", "max_value", f"{output}/max")
    pairs = sinks.read_pairs(spark, f"{output}/max", "label", "max_value")
    return pairs.select("label", F.col("max_value").cast("int").alias("max_value"))


def sort_numbers_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, rank, value): distinct valid values of each file, ranked from 1 within it."""
    values = numeric.valid_values(_valid(spark, folder), keep=["file_path"]).distinct()
    return rank_int_values_by(values, "file_path")


def number_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """(value, n): occurrences of each value over valid rows."""
    return numeric.number_frequencies(numeric.valid_values(_valid(spark, folder)))


def max_number_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, max_value, lines) for every file with a valid row."""
    return numeric.max_per_file(_valid(spark, folder))


QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_distinct_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """One row: estimated number of distinct values over valid rows (HyperLogLog)."""
    values = numeric.valid_values(_valid(spark, folder))
    return sketches.approx_distinct(values, "value", "distinct_values")


def approx_number_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """(p, value) for fixed probabilities, within 0.01% rank error."""
    values = numeric.valid_values(_valid(spark, folder))
    return sketches.approx_quantiles(values, "value", QUANTILE_PROBABILITIES)


# Token and validity rules in DuckDB: tokens as in the text jobs; a token is
# valid when it is a signed ASCII digit run whose value fits 32 bits.
_TOKENS_SQL = "regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')"
_VALID_TOKEN_SQL = (
    "(regexp_full_match(t, '[+-]?[0-9]+') AND "
    "TRY_CAST(t AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"
)
VALID_ROWS_SQL = f"""
SELECT * FROM number_lines
WHERE line IS NOT NULL AND len(list_filter({_TOKENS_SQL}, lambda t: NOT {_VALID_TOKEN_SQL})) = 0
"""
VALID_VALUES_SQL = f"SELECT CAST(unnest({_TOKENS_SQL}) AS INTEGER) AS value FROM ({VALID_ROWS_SQL})"

VALIDATE_NUMBER_LINES_SQL = f"""
SELECT line_id, file_path, line_no, line,
       list_filter({_TOKENS_SQL}, lambda t: NOT {_VALID_TOKEN_SQL})[1] AS bad_token
FROM number_lines
WHERE line IS NULL OR len(list_filter({_TOKENS_SQL}, lambda t: NOT {_VALID_TOKEN_SQL})) > 0
"""

LINE_MAX_SQL = f"""
SELECT line_id, CAST(greatest(0, coalesce(list_max(list_transform({_TOKENS_SQL}, lambda t: CAST(t AS INTEGER))), 0)) AS INTEGER) AS max_value
FROM ({VALID_ROWS_SQL})
"""

GLOBAL_MAX_SQL = f"""
SELECT 'max' AS label, CAST(max(max_value) AS INTEGER) AS max_value FROM ({LINE_MAX_SQL}) HAVING count(*) > 0
"""

DISTINCT_VALUES_SQL = f"SELECT DISTINCT value FROM ({VALID_VALUES_SQL})"

RANK_DISTINCT_SQL = f"""
SELECT row_number() OVER (ORDER BY value) AS rank, value FROM ({DISTINCT_VALUES_SQL})
"""

NUMBER_FREQUENCIES_SQL = f"SELECT value, count(*) AS n FROM ({VALID_VALUES_SQL}) GROUP BY value"

MAX_NUMBER_PER_FILE_SQL = f"""
SELECT file_path,
       CAST(greatest(0, max(coalesce(list_max(list_transform({_TOKENS_SQL}, lambda t: CAST(t AS INTEGER))), 0))) AS INTEGER) AS max_value,
       count(*) AS lines
FROM ({VALID_ROWS_SQL}) GROUP BY file_path
"""

SORT_NUMBERS_PER_FILE_SQL = f"""
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY value) AS rank, value
FROM (SELECT DISTINCT file_path, CAST(unnest({_TOKENS_SQL}) AS INTEGER) AS value FROM ({VALID_ROWS_SQL}))
"""


def number_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """(percentile, value, up_to): exact cut points of all valid values into 100 equal parts."""
    return ranges.percentiles(numeric.valid_values(_valid(spark, folder)))


NUMBER_PERCENTILES_SQL = f"""
SELECT CAST(p AS INTEGER) AS percentile, value, up_to
FROM (SELECT value, row_number() OVER (ORDER BY value) AS place, count(*) OVER () AS total, count(*) OVER (ORDER BY value) AS up_to
      FROM ({VALID_VALUES_SQL})), range(1, 101) r(p)
WHERE place = (p * total + 99) // 100
"""


def range_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, low, high, overlaps): how many other valid lines have an overlapping range of values."""
    return ranges.range_overlaps(_valid(spark, folder))


RANGE_OVERLAPS_SQL = f"""
WITH ranges AS (
  SELECT line_id, list_min(vals) AS low, list_max(vals) AS high
  FROM (SELECT line_id, list_transform({_TOKENS_SQL}, lambda t: CAST(t AS INTEGER)) AS vals FROM ({VALID_ROWS_SQL}))
  WHERE len(vals) > 0)
SELECT a.line_id, a.low, a.high, count(*) - 1 AS overlaps
FROM ranges a JOIN ranges b ON a.low <= b.high AND b.low <= a.high
GROUP BY ALL
"""

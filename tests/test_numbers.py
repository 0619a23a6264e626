"""Integer parsing, validation, maxima and ranks."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from textcalc.operators import numeric
from textcalc.plans import number_jobs


def lines_df(spark, lines):
    return spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")


def strict_max(spark, lines):
    return [tuple(r) for r in numeric.global_max(numeric.strict_line_max(lines_df(spark, lines)), "line_max").collect()]


@pytest.mark.parametrize(
    "lines, expected",
    [
        (["3 +12 007", "9"], [("max", 12)]),
        (["-5 -2"], [("max", 0)]),
        ([""], [("max", 0)]),
        ([], []),
        ([None], []),
        (["-0 00 +0"], [("max", 0)]),
        (["2147483647 -2147483648"], [("max", 2147483647)]),
    ],
)
def test_max_number_golden(spark, lines, expected):
    assert strict_max(spark, lines) == expected


@pytest.mark.parametrize("bad", ["4 1.5", "2147483648", "1e3", "0x1F", "1_000", "\u22127", "\uff17", "\u0667", "+", "NaN"])
def test_strict_jobs_fail_on_malformed_tokens(spark, bad):
    with pytest.raises(PySparkException):
        strict_max(spark, ["1 2", bad])
    with pytest.raises(PySparkException):
        numeric.parse_integers_strict(lines_df(spark, [bad])).collect()
    with pytest.raises(PySparkException):
        numeric.sorted_ranks(numeric.strict_values(lines_df(spark, ["5", bad]))).collect()


@pytest.mark.parametrize(
    "lines, expected",
    [
        (["10 9 -3", "9 +9 09"], [(1, -3), (2, 9), (3, 10)]),
        (["2147483647 65536 65535 0 -1 -2147483648"],
         [(1, -2147483648), (2, -1), (3, 0), (4, 65535), (5, 65536), (6, 2147483647)]),
        ([""], []),
    ],
)
def test_sort_numbers_golden(spark, lines, expected):
    got = [tuple(r) for r in numeric.sorted_ranks(numeric.strict_values(lines_df(spark, lines))).collect()]
    assert got == expected


def test_rank_buckets_match_plain_ranking(spark):
    import random

    rnd = random.Random(7)
    values = sorted({rnd.randint(-2**31, 2**31 - 1) for _ in range(3000)} | set(range(-70000, -60000, 7)) | {0, 1, 65535, 65536})
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(11)
    got = [tuple(r) for r in numeric.sorted_ranks(df).collect()]
    assert got == [(i + 1, v) for i, v in enumerate(values)]


def test_validation_splits_every_row_once(spark):
    lines = ["1 2 3", "", "  ", None, "4 x 5 y", "9 99999999999", "+7 -0 007", "1\u00a02"]
    df = lines_df(spark, lines)
    valid, invalid = numeric.split_valid_lines(df)
    v = {r.line_id for r in valid.collect()}
    bad = {r.line_id: r.bad_token for r in invalid.collect()}
    assert v == {0, 1, 2, 6}
    assert bad == {3: None, 4: "x", 5: "99999999999", 7: "1\u00a02"}
    maxima = {r.line_id: r.max_value for r in numeric.line_maxima(valid, keep=["line_id"]).collect()}
    assert maxima == {0: 3, 1: 0, 2: 0, 6: 7}
    values = sorted(r.value for r in numeric.distinct_values(numeric.valid_values(valid)).collect())
    assert values == [0, 1, 2, 3, 7]


def test_max_per_file_and_frequencies(spark):
    df = spark.createDataFrame(
        [("f", "1 5"), ("f", "-3"), ("g", "-1 -2"), ("g", "x")], "file_path string, line string"
    )
    valid, _ = numeric.split_valid_lines(df)
    got = {r.file_path: (r.max_value, r.lines) for r in numeric.max_per_file(valid).collect()}
    assert got == {"f": (5, 2), "g": (0, 1)}
    freq = {r.value: r.n for r in numeric.number_frequencies(numeric.valid_values(valid)).collect()}
    assert freq == {1: 1, 5: 1, -3: 1, -1: 1, -2: 1}
    assert numeric.global_max(numeric.line_maxima(valid.where(F.lit(False)))).count() == 0


def test_validated_tables_hold_every_row_once(spark, scratch):
    import os

    from textcalc.plans import number_jobs

    rows = [(1, "f", 1, "1 2"), (2, "f", 2, None), (3, "g", 1, "x 3"), (4, "g", 2, ""), (5, "g", 3, "-4")]
    df = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, line string")
    df.write.parquet(os.path.join(scratch, "tables", "number_lines.parquet"))
    out = os.path.join(scratch, "validated")
    quarantine = number_jobs.validate_number_lines(spark, os.path.join(scratch, "tables"), out)
    assert sorted((r.line_id, r.bad_token) for r in quarantine.collect()) == [(2, None), (3, "x")]
    valid = spark.read.parquet(os.path.join(out, "valid"))
    assert valid.columns == df.columns
    assert sorted(r.line_id for r in valid.collect()) == [1, 4, 5]
    result = number_jobs.max_number_valid(spark, os.path.join(scratch, "tables"), os.path.join(scratch, "max"))
    assert [tuple(r) for r in result.collect()] == [("max", 2)]
    assert [r.value for r in spark.read.text(os.path.join(scratch, "max", "max")).collect()] == ["max\t2"]
    ranks = number_jobs.sort_numbers_valid(spark, os.path.join(scratch, "tables"), os.path.join(scratch, "sort"))
    assert [tuple(r) for r in ranks.collect()] == [(1, -4), (2, 1), (3, 2)]


def _python_line_valid(line):
    import re

    if line is None:
        return False
    for t in re.findall(r"[^ \t\n\r\f]+", line):
        if not re.fullmatch(r"[+-]?[0-9]+", t) or not (-(2**31) <= int(t) <= 2**31 - 1):
            return False
    return True


def test_line_check_agrees_with_token_rule(spark):
    import random

    from textcalc.functions.numbers import is_int_line

    pieces = ["0", "-0", "+7", "007", "2147483647", "2147483648", "-2147483648", "-2147483649",
              "0000000000002147483647", "99999999999999999999", "9223372036854775808", "1.5", "1e3",
              "0x1F", "1_000", "−7", "７", "+", "-", "NaN", "12a", "\x0b5", "5 "]
    seps = [" ", "\t", "  ", "\f", "\r\n", "\x0b"]
    rnd = random.Random(11)
    lines = [None, "", "   "]
    for _ in range(400):
        parts = [rnd.choice(pieces) for _ in range(rnd.randint(1, 5))]
        lines.append(rnd.choice(["", " "]) + "".join(p + rnd.choice(seps) for p in parts))
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i long, line string")
    got = {r.i: r.ok for r in df.select("i", is_int_line("line").alias("ok")).collect()}
    assert got == {i: _python_line_valid(x) for i, x in enumerate(lines)}


def test_strict_jobs_fail_whatever_is_read_of_them(spark, scratch):
    spark.createDataFrame([(1, "1 2"), (2, "12a")], "line_id long, line string").write.parquet(f"{scratch}/number_lines.parquet")
    for job in (number_jobs.parse_integers, number_jobs.max_number):
        for read in (lambda df: df.count(), lambda df: df.limit(1).collect(), lambda df: df.select(df.columns[0]).collect()):
            with pytest.raises(Exception, match="malformed integer token"):
                read(job(spark, scratch))

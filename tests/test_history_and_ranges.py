"""Sessions, trends, past searches, ranges and wildcards on small rows, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest

from textcalc.operators import history, ranges, wildcards

START = dt.datetime(2024, 3, 30, 23, 50)
LINES = "doc_path string, line_no long, line_id long, line string, written_at timestamp_ntz, ingested_at timestamp_ntz"


def minutes(n: float) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def test_a_session_goes_on_over_hours_until_a_pause_of_half_an_hour(spark):
    rnd = random.Random(4)
    times = {"steady": [29 * i for i in range(12)], "exact": [0, 30, 59.99, 89.98, 119.98], "one": [5], "same": [7, 7, 7]}
    times["random"] = [rnd.randint(0, 3000) for _ in range(150)]
    rows = [(doc, i % 5, i, None, None, minutes(t)) for doc, ts in times.items() for i, t in enumerate(ts)]
    rnd.shuffle(rows)
    expected = set()
    for doc in times:
        session: list = []
        for row in [*sorted((r for r in rows if r[0] == doc), key=lambda r: r[5]), None]:
            if session and (row is None or row[5] - session[-1][5] >= dt.timedelta(minutes=30)):
                expected.add((doc, session[0][5], session[-1][5], len(session), len({r[1] for r in session})))
                session = []
            session.append(row)
    got = history.delivery_sessions(spark.createDataFrame(rows, LINES)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_a_word_trends_against_its_last_168_hours_only(spark):
    def said(hour: int, text: str):
        return ("d", 1, 1, text, START.replace(minute=0) + dt.timedelta(hours=hour), START)

    rows = [said(0, "old " * 84), said(168, "OLD " * 5), said(169, "old " * 5), said(3, "new new"), said(4, "new " * 4), ("d", 1, 1, "null " * 9, None, START), said(5, None)]
    got = {(r.hour_start, r.word, r.n, r.earlier) for r in history.trending_words(spark.createDataFrame(rows, LINES)).collect()}
    first = START.replace(minute=0)
    assert got == {(first, "old", 84, 0), (first + dt.timedelta(hours=168), "old", 5, 84), (first + dt.timedelta(hours=169), "old", 5, 5)}


@pytest.mark.parametrize("values", [[7], [3, 3, 3, 9], [-(2**31), 2**31 - 1, 0, -1, 65535, 65536], None])
def test_percentiles_match_a_full_sort(spark, values):
    rnd = random.Random(1)
    values = values or [rnd.choice([5, rnd.randint(-(2**31), 2**31 - 1), rnd.randint(0, 99)]) for _ in range(1234)]
    ordered = sorted(values)
    expected = []
    for p in range(1, 101):
        value = ordered[math.ceil(p * len(ordered) / 100) - 1]
        expected.append((p, value, sum(v <= value for v in values)))
    got = ranges.percentiles(spark.createDataFrame([(v,) for v in values], "value int")).collect()
    assert sorted(tuple(r) for r in got) == expected


def test_range_overlaps_match_all_pairs(spark):
    rnd = random.Random(3)
    lines = [(i, " ".join(str(rnd.choice([0, rnd.randint(-9, 9), rnd.randint(-(2**31), 2**31 - 1)])) for _ in range(rnd.randint(0, 3)))) for i in range(200)]
    spans = {i: (min(v), max(v)) for i, text in lines if (v := [int(t) for t in text.split()])}
    expected = {(i, a, b, sum(c <= b and a <= d for j, (c, d) in spans.items() if j != i)) for i, (a, b) in spans.items()}
    got = ranges.range_overlaps(spark.createDataFrame(lines, "line_id long, line string")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_wildcards_match_a_comparison_with_every_term(spark):
    terms = ["abbc", "abc", "ab%bc", "a_c", "a\\c", "a.c", "a*c", "é😀xé", "😀", "interval", "internal", "b", "x" * 50_000 + "yz"]
    patterns = ["ab*bc", "a*c", "a%*", "a_*", "a\\*", "a.c", "*", "**", "é😀*é", "*😀*", "inter*al", "*nterv*", "b", "b*b", "xx*yz", "zz*", "", None, "a*c"]
    lines = [("d1", " ".join(terms)), ("d2", "abc\tabc interval"), ("d3", None)]
    expected = set()
    for pattern in {p for p in patterns if p is not None}:
        fits = re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)
        expected |= {(pattern, t, 1 + (t in ("abc", "interval"))) for t in terms if fits.fullmatch(t)}
    got = wildcards.wildcard_terms(spark.createDataFrame([(p,) for p in patterns], "pattern string"), spark.createDataFrame(lines, "doc_path string, line string")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)

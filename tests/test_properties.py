"""Property checks against plain-Python brute force on generated text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textcalc.operators import counting, index

TOKEN = re.compile(r"[^ \t\n\r\f]+")
ALPHABET = ["a", "B", "é", "É", "ß", "Σ", "д", "Д", "中", "1", ":", ",", "é",
            " ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "　", "😀"]

texts = st.lists(st.one_of(st.none(), st.lists(st.sampled_from(ALPHABET), max_size=25).map("".join)), max_size=12)
docs = st.lists(st.sampled_from(["d1", "d/2", "d:3", "D4"]), min_size=12, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=texts, owners=docs)
def test_counts_and_index_match_brute_force(spark, lines, owners):
    rows = list(zip(owners, lines))
    df = spark.createDataFrame(rows, "doc_path string, line string")

    words = Counter(w for _, x in rows if x is not None for w in TOKEN.findall(x.lower()))
    assert {r.word: r.n for r in counting.word_count(df).collect()} == dict(words)

    tf = defaultdict(Counter)
    for d, x in rows:
        for t in TOKEN.findall(x or ""):
            tf[t][d] += 1
    expected = {t: "".join(f"{d}:{c};" for d, c in sorted(per.items(), key=lambda kv: kv[0].encode())) for t, per in tf.items()}
    assert {r.term: r.postings for r in index.inverted_index(df).collect()} == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=texts)
def test_tokenize_positions(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = sorted((r.line_id, r.pos, r.token) for r in counting.tokenize(df).collect())
    expected = sorted((i, p + 1, t) for i, x in enumerate(lines) for p, t in enumerate(TOKEN.findall(x or "")))
    assert got == expected


def test_cross_job_laws_on_tables(spark):
    from pyspark.sql import functions as F

    from tests.conftest import data_dir
    from textcalc.plans import number_jobs, text_jobs

    folder = data_dir("sf0.01")
    tokens = text_jobs.tokenize(spark, folder).count()
    assert text_jobs.word_count(spark, folder).agg(F.sum("n")).first()[0] == tokens
    assert text_jobs.term_frequencies(spark, folder).agg(F.sum("tf")).first()[0] == tokens
    df = text_jobs.document_frequency(spark, folder)
    assert df.where((F.col("df") < 1) | (F.col("df") > F.col("n"))).count() == 0
    ranks = [r.rank for r in number_jobs.rank_distinct(spark, folder).collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    last = number_jobs.rank_distinct(spark, folder).orderBy(F.col("rank").desc()).first()["value"]
    assert number_jobs.global_max(spark, folder).first()["max_value"] == max(0, last)


def test_results_do_not_depend_on_partitioning(spark):
    from tests.conftest import data_dir
    from textcalc.plans import text_jobs

    folder = data_dir("sf0.01")
    before = {tuple(r) for r in text_jobs.order_by_count_desc(spark, folder).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = {tuple(r) for r in text_jobs.order_by_count_desc(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after

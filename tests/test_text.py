"""Golden cases for tokens, case folding, word counts and the inverted index."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from textcalc.operators import counting, index, ordering


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def docs_df(spark, rows):
    return spark.createDataFrame(rows, "doc_path string, line string")


def counts(df):
    return sorted((r[0], r[1]) for r in df.collect())


@pytest.mark.parametrize(
    "lines, expected",
    [
        (["Red fox red", "FOX, red"], [("fox", 1), ("fox,", 1), ("red", 3)]),
        (["  x\ty\fx  ", "", None], [("x", 2), ("y", 1)]),
        (["x\x0by x\xa0y x\u3000y"], [("x\x0by", 1), ("x\xa0y", 1), ("x\u3000y", 1)]),
        (["Été ÉTÉ ДОМ дом"], [("été", 2), ("дом", 2)]),
        (["a\r\nb\rc\nd"], [("a", 1), ("b", 1), ("c", 1), ("d", 1)]),
        ([], []),
    ],
)
def test_word_count_golden(spark, lines, expected):
    assert counts(counting.word_count(lines_df(spark, lines))) == expected


def test_decomposed_accent_is_its_own_word(spark):
    composed, decomposed = "\u00e9t\u00e9", "e\u0301te\u0301"
    got = counts(counting.word_count(lines_df(spark, [composed, decomposed])))
    assert got == sorted([(composed, 1), (decomposed, 1)])


def test_tokenize_positions_skip_leading_delimiters(spark):
    df = spark.createDataFrame([(1, "  a b\t\tc "), (2, None), (3, "   "), (4, "")], "line_id long, line string")
    got = [tuple(r) for r in counting.tokenize(df).orderBy("line_id", "pos").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")]


def test_sum_of_counts_is_token_count(spark):
    lines = ["one two two", "Three three THREE", "", None, "a\x0bb c"]
    df = lines_df(spark, lines)
    wc = counting.word_count(df)
    total = wc.agg(F.sum("n")).first()[0]
    assert total == sum(len(re.findall(r"[^ \t\n\r\f]+", x)) for x in lines if x)


def test_merged_partial_counts_equal_word_count(spark):
    df = docs_df(spark, [("h://x/data/corpus/a/1", "x y"), ("h://x/data/corpus/b/2", "Y z"), ("h://x/data/corpus/a/3", "x")])
    assert counts(counting.merged_word_count(df)) == counts(counting.word_count(df))


def test_inverted_index_keeps_case_and_orders_postings(spark):
    df = docs_df(spark, [("b", "oak"), ("a", "oak Oak"), ("a", "oak")])
    got = sorted(tuple(r) for r in index.inverted_index(df).collect())
    assert got == [("Oak", "a:1;"), ("oak", "a:2;b:1;")]


def test_inverted_index_colons_and_punctuation(spark):
    df = docs_df(spark, [("a", "12:30 12"), ("a", "elm, elm"), ("b", "elm, elm")])
    got = dict(tuple(r) for r in index.inverted_index(df).collect())
    assert got == {"12": "a:1;", "12:30": "a:1;", "elm": "a:1;b:1;", "elm,": "a:1;b:1;"}


def test_postings_order_by_document_id_not_rendered_entry(spark):
    # "x/y" sorts after "x" as an id, although "x/y:" sorts before "x:" as text.
    df = docs_df(spark, [("x/y", "t"), ("x", "t")])
    assert index.inverted_index(df).first()["postings"] == "x:1;x/y:1;"


def test_posting_lists_are_ordered_arrays(spark):
    df = docs_df(spark, [("b", "t"), ("a", "t t"), ("c", "u")])
    tf = counting.term_frequencies(df)
    got = {r["term"]: [(p["doc_id"], p["tf"]) for p in r["postings"]] for r in index.posting_lists(tf).collect()}
    assert got == {"t": [("a", 2), ("b", 1)], "u": [("c", 1)]}


def test_document_stats(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    rows = [("d", "a b a", t0), ("d", None, t0 + dt.timedelta(hours=1)), ("e", "", t0)]
    df = spark.createDataFrame(rows, "doc_path string, line string, ingested_at timestamp_ntz")
    got = {r["doc_path"]: tuple(r)[1:5] for r in counting.document_stats(df).collect()}
    assert got == {"d": (2, 1, 3, 2), "e": (1, 0, 0, 0)}


def test_ordering_and_ranks(spark):
    wc = spark.createDataFrame([("b", 2), ("a", 2), ("é", 1), ("1", 5), ("c", 1)], "word string, n long")
    by_key = [(r.pos, r.word) for r in ordering.order_by_key(wc).orderBy("pos").collect()]
    assert by_key == [(1, "1"), (2, "a"), (3, "b"), (4, "c"), (5, "é")]
    by_count = [(r.pos, r.word) for r in ordering.order_by_count_desc(wc).orderBy("pos").collect()]
    assert by_count == [(1, "1"), (2, "a"), (3, "b"), (4, "c"), (5, "é")]
    top = [(r.pos, r.word) for r in ordering.top_by_count(wc, 2).collect()]
    assert top == [(1, "1"), (2, "a")]
    ranks = {r.word: r.rank for r in ordering.rank_by_count(wc).collect()}
    assert ranks == {"1": 1, "a": 2, "b": 2, "c": 3, "é": 3}


def test_file_doc_id_decodes_uris(spark):
    from textcalc.functions.text import collection_of, file_doc_id

    uris = [
        ("file:/tmp/a%20b+c%2520%C3%A9.txt", "/tmp/a b+c%20é.txt"),
        ("file:///tmp/c%202/z.gz", "/tmp/c 2/z.gz"),
        ("hdfs://nn1:8020/data/corpus/x%20y", "/data/corpus/x y"),
    ]
    df = spark.createDataFrame([(u,) for u, _ in uris], "uri string")
    assert [r.d for r in df.select(file_doc_id("uri").alias("d")).collect()] == [p for _, p in uris]
    paths = spark.createDataFrame(
        [("hdfs://nn/data/corpus/news/2026-01/a.txt",), ("/data/corpus/ops/gateway.log",), ("/elsewhere/x",)], "p string"
    )
    assert [r.c for r in paths.select(collection_of("p").alias("c")).collect()] == ["news", "ops", ""]

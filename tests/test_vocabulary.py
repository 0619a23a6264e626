"""Phrases, close spellings, keywords and followers on small rows, against brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

from textcalc.functions.text import lowercase
from textcalc.operators import spread, vocabulary
from textcalc.plans import text_jobs


def one_change_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_suggestions_match_brute_force(spark):
    rnd = random.Random(2)
    words = ["".join(w) for n in (1, 2, 3, 4) for w in itertools.product("abBé😀", repeat=n)]
    held = rnd.sample(words, 60) + ["Straße", "x" * 3000]
    rows = [(f"doc{rnd.randint(0, 9)}", " ".join(rnd.choices(held, k=5))) for _ in range(80)] + [("doc0", " ".join(held)), ("doc0", None), ("doc1", "")]
    queries = [(i, " ".join(rnd.choices(words, k=3))) for i in range(60)] + [(90, None), (91, "  "), (92, "straße zz zz"), (93, "x" * 2999)]
    documents: dict[str, set] = {}
    for doc, line in rows:
        for term in (line or "").split():
            documents.setdefault(term, set()).add(doc)
    expected = {}
    for term in {t for _, q in queries for t in (q or "").split()} - set(documents):
        near = [(c.lower() != term.lower(), -len(documents[c]), c.encode()) for c in documents if one_change_apart(c.lower(), term.lower())]
        _, df, best = min(near, default=(None, None, None))
        expected[term] = (sum(term in (q or "").split() for _, q in queries), best and best.decode(), df and -df)
    lines = spark.createDataFrame(rows, "doc_path string, line string")
    got = vocabulary.suggest_terms(spark.createDataFrame(queries, "query_id long, query_text string"), lines).collect()
    assert {r.term: (r.queries, r.suggestion, r.df) for r in got} == expected and len(got) == len(expected)


def test_keywords_come_from_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    rows = [("long", i, f"all w{i} w{i % 7}") for i in range(20_000)] + [(f"d{i % 50}", i, f"all w{i % 90}") for i in range(1000)]
    rows += [("long", 5, "all w5 w5"), ("d1", None, "all odd"), ("d1", 2, None), ("none", 1, " ")]
    spark.createDataFrame(rows, "doc_path string, line_no long, line string").coalesce(1).write.parquet(f"{tmp_path}/text_lines.parquet")
    monkeypatch.setattr(spread, "LINES_PER_TASK", 500)
    monkeypatch.setattr(vocabulary, "TERMS_PER_TASK", 500)
    counted = []
    frequencies = vocabulary.term_frequencies
    monkeypatch.setattr(vocabulary, "term_frequencies", lambda lines, **names: counted.append(lines) or frequencies(lines, **names))
    keywords = text_jobs.document_keywords(spark, str(tmp_path))

    assert max(counted[0].rdd.glom().map(len).collect()) < len(rows) / 3
    tf = Counter((doc, term) for doc, _, line in rows for term in (line or "").split())
    df = Counter(term for _, term in tf)
    documents = {doc for doc, _ in tf}
    plan = keywords._jdf.queryExecution().executedPlan().toString()
    assert f", {math.ceil(len(tf) / 500)}), REPARTITION_BY_NUM" in plan
    expected = set()
    for doc in documents:
        scored = sorted((-round(n * math.log(len(documents) / df[term]), 6), term, n) for (d, term), n in tf.items() if d == doc)
        expected |= {(doc, rank, term, n, df[term], -score) for rank, (score, term, n) in enumerate(scored[:10], 1)}
    assert {tuple(r) for r in keywords.collect()} == expected


def test_lower_case_ignores_the_locale_of_the_jvm(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    icu = spark.sparkContext._jvm.com.ibm.icu.util.ULocale
    icu_before = icu.getDefault()
    try:
        locale.setDefault(locale.forLanguageTag("tr-TR"))
        icu.setDefault(icu.forLanguageTag("tr-TR"))
        row = spark.createDataFrame([("ÉTI",)], "word string").select(lowercase("word").alias("word"))
        assert row.first()["word"] == "éti"
        assert row.schema["word"].dataType.simpleString() == "string"
    finally:
        locale.setDefault(before)
        icu.setDefault(icu_before)

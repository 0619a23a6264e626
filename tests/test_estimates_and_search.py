"""Estimates against exact counts, and search against a brute-force scorer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from textcalc.operators import sketches


def test_heavy_hitters_error_bound(spark):
    rnd = random.Random(3)
    words = [f"w{int(rnd.paretovariate(1.1))}" for _ in range(60000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(9)
    got = sketches.heavy_hitters(df, "word", 20, counters=800).collect()
    exact = Counter(words)
    total = len(words)
    assert len({r.word for r in got}) == len(got) == 20
    for r in got:
        assert 0 <= r.n_est - exact[r.word] <= total / 201
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {w for w, n in exact.items() if n > twentieth + 2 * total / 201}
    assert must <= {r.word for r in got}


def test_distinct_estimates(spark):
    df = spark.range(0, 50000).select((F.col("id") % 20011).alias("v"))
    est = sketches.approx_distinct(df, "v", "d").first()["d"]
    assert abs(est - 20011) <= 0.02 * 20011
    per = spark.range(0, 30000).select((F.col("id") % 3).alias("k"), (F.col("id") % 7000).alias("v"))
    got = {r.k: r.d for r in sketches.approx_distinct_by(per, "k", "v", "d").collect()}
    for k in range(3):
        assert abs(got[k] - 7000) <= 0.05 * 7000


def test_quantiles_rank_error(spark):
    values = list(range(-500, 9500))
    df = spark.createDataFrame([(v,) for v in values], "value int")
    probs = [0.01, 0.5, 0.99]
    got = {r.p: r.value for r in sketches.approx_quantiles(df, "value", probs).collect()}
    n = len(values)
    for p in probs:
        rank = values.index(got[p]) + 1
        assert abs(rank - p * n) <= 0.01 * n
    empty = spark.createDataFrame([], "value int")
    assert sketches.approx_quantiles(empty, "value", probs).count() == 0


def brute_search(queries, lines, need_all):
    tf = defaultdict(Counter)
    for doc, line in lines:
        if line:
            for t in line.replace("\t", " ").split(" "):
                if t:
                    tf[doc][t] += 1
    out = {}
    for qid, text in queries:
        terms = set(t for t in (text or "").split(" ") if t)
        if not terms:
            continue
        scored = []
        for doc, counts in tf.items():
            held = [t for t in terms if counts[t] > 0]
            if (need_all and len(held) == len(terms)) or (not need_all and held):
                score = sum(counts[t] for t in held)
                scored.append((-len(held), -score, doc) if not need_all else (-score, doc))
        scored.sort(key=lambda s: (s[:-1], s[-1].encode()))
        out[qid] = [s[-1] for s in scored[:10]]
    return out

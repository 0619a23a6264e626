"""Estimates on the real tables, held to their stated error bounds."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import duckdb_rows
from textcalc.plans import number_jobs as nj
from textcalc.plans import text_jobs as tj


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_words_within_5_percent(spark, folder):
    exact = duckdb_rows(folder, f"SELECT count(*) FROM ({tj.WORD_COUNT_SQL})")[1][0][0]
    est = tj.approx_distinct_words(spark, folder).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_numbers_within_2_percent(spark, folder):
    exact = duckdb_rows(folder, f"SELECT count(*) FROM ({nj.DISTINCT_VALUES_SQL})")[1][0][0]
    est = nj.approx_distinct_numbers(spark, folder).first()["distinct_values"]
    assert abs(est - exact) <= 0.02 * exact


def test_top_words_bounds(spark, folder):
    counts = dict(duckdb_rows(folder, tj.WORD_COUNT_SQL)[1])
    total = sum(counts.values())
    got = tj.approx_top_words(spark, folder).collect()
    assert len(got) == 20 and len({r.word for r in got}) == 20
    for r in got:
        assert abs(r.n_est - counts[r.word]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    must = {w for w, n in counts.items() if n > twentieth + 0.002 * total}
    assert must <= {r.word for r in got}


def test_document_frequency_estimates(spark, folder):
    exact = {t: df for t, df, _ in duckdb_rows(folder, tj.DOCUMENT_FREQUENCY_SQL)[1]}
    est = {r.term: r.df_est for r in tj.approx_document_frequency(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - d) <= max(0.05 * d, 2) for t, d in exact.items())


def test_quantiles_rank_error(spark, folder):
    values = sorted(v for (v,) in duckdb_rows(folder, nj.VALID_VALUES_SQL)[1])
    n = len(values)
    got = {r.p: r.value for r in nj.approx_number_quantiles(spark, folder).collect()}
    assert set(got) == set(nj.QUANTILE_PROBABILITIES)
    import bisect

    for p, v in got.items():
        lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
        assert lo <= hi, "value not present in the data"
        # Some rank held by v lies within 0.01 N of p N.
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n

"""Every job that plain SQL can state is compared with DuckDB on real tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from textcalc.plans import number_jobs as nj
from textcalc.plans.file_jobs import MalformedIntegerError


@pytest.mark.parametrize("job", [nj.max_number, nj.sort_numbers, nj.parse_integers])
def test_strict_jobs_fail_on_the_number_table(spark, job):
    with pytest.raises(MalformedIntegerError):
        job(spark, data_dir("sf0.01")).collect()

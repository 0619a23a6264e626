"""Plan shape: pruned scans, no Python in the hot path, bounded single-task steps."""

from __future__ import annotations

import re

from tests.conftest import data_dir
from textcalc.plans import number_jobs, text_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_one_column_and_aggregates_partially(spark):
    plan = plan_text(text_jobs.word_count(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_number_jobs_stay_in_the_jvm(spark):
    for job in (number_jobs.max_number_valid, number_jobs.rank_distinct, number_jobs.line_max):
        plan = plan_text(job(spark, data_dir("sf0.01")))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_rank_window_is_partitioned_by_bucket(spark):
    plan = plan_text(number_jobs.rank_distinct(spark, data_dir("sf0.01")))
    # The only unpartitioned window is over the per-bucket counts.
    assert "_bucket" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 1].strip() for i, ln in enumerate(lines) if "Exchange SinglePartition" in ln]


def test_single_partition_steps_only_on_small_tables(spark):
    # Integer ranks: only the per-bucket counts (at most 65,536 rows) meet in one task.
    rank_inputs = _single_partition_inputs(_final_plan(number_jobs.rank_distinct(spark, data_dir("sf0.01"))))
    assert len(rank_inputs) == 1 and rank_inputs[0].startswith("+- HashAggregate(keys=[_bucket")
    # Global positions: only one count per sorted partition meets in one task.
    pos_plan = _final_plan(text_jobs.order_by_key(spark, data_dir("sf0.01")))
    pos_inputs = _single_partition_inputs(pos_plan)
    assert len(pos_inputs) == 1 and "output=[_part" in pos_inputs[0]


def test_line_level_expressions_run_below_the_explode(spark):
    # Above a Generate an expression runs once per token; on long lines
    # re-tokenizing per token is quadratic.
    for job in (text_jobs.document_stats, text_jobs.word_count_per_collection, text_jobs.format_postings):
        lines = plan_text(job(spark, data_dir("sf0.01"))).splitlines()
        first_generate = next(i for i, ln in enumerate(lines) if "Generate" in ln)
        above = "\n".join(lines[:first_generate])
        assert "regexp_extract" not in above, job.__name__

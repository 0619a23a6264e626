"""Stored tables, incremental merges and streams with stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from textcalc.operators import spread
from textcalc.plans import stored_jobs
from textcalc.sources.stored import BatchLog
from textcalc.streaming.runner import run_stream
from textcalc.streaming import jobs as stream_jobs

T0 = dt.datetime(2026, 3, 30)
SCHEMA = "line_id long, doc_path string, line_no long, line string, written_at timestamp_ntz, ingested_at timestamp_ntz"


def line_rows():
    rows = []
    for i in range(60):
        when = T0 + dt.timedelta(hours=i)
        text = None if i % 17 == 0 else f"Word w{i % 5} w{i % 3} shared"
        rows.append((i, f"h://n/data/corpus/c{i % 2}/d{i % 4}", i % 7, text, when - dt.timedelta(days=i % 3), when))
    rows.append(rows[5])  # an exact re-delivery
    rows.append((1000, rows[6][1], rows[6][2], "revised text", rows[6][4], rows[6][5]))  # same ingest time, higher id
    return rows


def write_table_files(spark, folder, name, rows, files):
    df = spark.createDataFrame(rows, SCHEMA).repartitionByRange(files, "ingested_at")
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def expected_word_counts(rows):
    c = Counter()
    for r in rows:
        if r[3] is not None:
            c.update(w.lower() for w in r[3].split(" "))
    return dict(c)


def test_stored_table_skips_committed_runs(spark, scratch):
    table = BatchLog(spark, os.path.join(scratch, "t"))
    df = spark.createDataFrame([("a", 1)], "word string, n long")
    assert table.commit(df, "run-1")
    assert not table.commit(df, "run-1")
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_any_text_names_a_run(spark, scratch):
    table = BatchLog(spark, os.path.join(scratch, "t"))
    df = spark.createDataFrame([("a", 1)], "word string, n long")
    runs = ["load//01", "day/1", "day 1", "day__1", "é", "!compaction", "x" * 400, "x" * 401]
    assert [table.commit(df, r) for r in runs + runs] == [True] * 8 + [False] * 8
    assert table.read().count() == 8


def test_two_writers_of_one_run_count_once(spark, scratch):
    first, second = (BatchLog(spark, os.path.join(scratch, "t")) for _ in range(2))
    df = spark.createDataFrame([("a", 2)], "word string, n long")
    # Both have looked for the run before either commits it.
    first._store(df, "run")
    second._store(df, "run")
    assert [r.n for r in first.read().collect()] == [2]


def test_commits_made_during_compactions_survive(spark, scratch):
    log, other = (BatchLog(spark, os.path.join(scratch, "t")) for _ in range(2))
    one = lambda n: spark.createDataFrame([(n,)], "n long")
    log.commit(one(1), "a")
    log.commit(one(1), "b")
    merged, again = log.read().groupBy().sum("n").toDF("n"), other.read().groupBy().sum("n").toDF("n")
    other.commit(one(5), "c")
    log.compact(merged)
    other.compact(again)
    assert sorted(r.n for r in log.read().collect()) == [2, 5]
    assert not log.commit(one(1), "a")


def test_newer_deliveries_reach_an_existing_table(spark, scratch):
    table = os.path.join(scratch, "latest")
    for text, day in (("old", 1), ("new", 2)):
        folder = os.path.join(scratch, text)
        at = dt.datetime(2026, 1, day)
        spark.createDataFrame([(day, "d", 1, text, at, at)], "line_id long, doc_path string, line_no long, line string, written_at timestamp_ntz, ingested_at timestamp_ntz").write.parquet(f"{folder}/text_lines.parquet")
        got = stored_jobs.latest_document_lines(spark, folder, table)
    assert [r.line for r in got.collect()] == ["new"]


def test_failed_batches_raise(spark, scratch):
    folder = os.path.join(scratch, "in")
    spark.createDataFrame([("a",)], "line string").write.parquet(folder)

    def fail(df, batch):
        raise ValueError("no")

    for batches in (None, 1):
        with pytest.raises(Exception, match="no"):
            run_stream(spark.readStream.schema("line string").parquet(folder), os.path.join(scratch, f"c{batches}"), fail, batches)


def test_incremental_word_count_equals_batch_and_is_idempotent(spark, scratch):
    rows = line_rows()
    write_table_files(spark, scratch, "text_lines", rows, 1)
    table = os.path.join(scratch, "wc")
    cutoff = T0 + dt.timedelta(hours=30)
    stored_jobs.incremental_word_count(spark, scratch, table, cutoff)
    again = stored_jobs.incremental_word_count(spark, scratch, table, cutoff)
    assert {r.word: r.n for r in again.collect()} == expected_word_counts(rows)
    assert len(BatchLog(spark, table).commits()) == 2


def test_latest_lines_upsert_is_idempotent(spark, scratch):
    rows = line_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    table = os.path.join(scratch, "latest")
    first = {tuple(r) for r in stored_jobs.upsert_latest_lines(spark, table, df, "a").collect()}
    second = {tuple(r) for r in stored_jobs.upsert_latest_lines(spark, table, df, "b").collect()}
    assert first == second
    by_key = {}
    for r in rows:
        key = (r[1], r[2])
        if key not in by_key or (r[5], r[0]) > (by_key[key][5], by_key[key][0]):
            by_key[key] = r
    assert {(r[0], r[1], r[2], r[3]) for r in first} == {(k[0], k[1], v[0], v[3]) for k, v in by_key.items()}


def test_stream_word_count_with_restarts_counts_each_row_once(spark, scratch):
    rows = line_rows()
    write_table_files(spark, scratch, "text_lines", rows, 6)
    work = os.path.join(scratch, "work")
    result = stream_jobs.restart_streaming_word_count(spark, scratch, work, max_files_per_trigger=1, restarts=3)
    assert {r.word: r.n for r in result.collect()} == expected_word_counts(rows)
    log = BatchLog(spark, os.path.join(work, "table"))
    runs = [c.run for c in log.commits()]
    assert len(runs) == len(set(runs))


def test_streaming_jobs_match_batch_jobs(spark, scratch):
    from textcalc.plans import text_jobs

    write_table_files(spark, scratch, "text_lines", line_rows(), 4)
    tf_stream = {tuple(r) for r in stream_jobs.streaming_term_frequencies(spark, scratch, max_files_per_trigger=1).collect()}
    tf_batch = {tuple(r) for r in text_jobs.term_frequencies(spark, scratch).collect()}
    assert tf_stream == tf_batch
    up_stream = {tuple(r) for r in stream_jobs.streaming_document_upsert(spark, scratch, max_files_per_trigger=1).collect()}
    up_batch = {tuple(r) for r in stored_jobs.latest_document_lines(spark, scratch, os.path.join(scratch, "l")).collect()}
    assert up_stream == up_batch
    hourly = stream_jobs.streaming_windowed_word_count(spark, scratch, max_files_per_trigger=2).collect()
    expected = Counter()
    for r in line_rows():
        if r[3] is not None and r[4] is not None:
            hour = r[4].replace(minute=0, second=0, microsecond=0)
            expected.update((hour, w.lower()) for w in r[3].split(" "))
    assert {(r.window_start, r.word): r.n for r in hourly} == dict(expected)


def test_streaming_numbers_quarantine_and_rank(spark, scratch):
    rows = [(i, f"f{i % 3}", i, line, T0 + dt.timedelta(minutes=i))
            for i, line in enumerate(["1 2", "x", None, "-7 +9", "", "2147483648", "9 09"])]
    df = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, line string, ingested_at timestamp_ntz")
    df.repartitionByRange(3, "ingested_at").write.parquet(os.path.join(scratch, "number_lines.parquet"))
    work = os.path.join(scratch, "w")
    assert [tuple(r) for r in stream_jobs.streaming_max_number(spark, scratch, work, 1).collect()] == [("max", 9)]
    quarantined = sorted(r.line_id for r in stream_jobs.quarantined_lines(spark, work).collect())
    assert quarantined == [1, 2, 5]
    ranks = [tuple(r) for r in stream_jobs.streaming_sort_numbers(spark, scratch, max_files_per_trigger=1).collect()]
    assert ranks == [(1, -7), (2, 1), (3, 2), (4, 9)]


def test_merge_counts_compacts_and_keeps_totals(spark, scratch):
    table = os.path.join(scratch, "counts")
    expected = Counter()
    for run in range(7):
        rows = [(f"w{(run + i) % 4}", i + 1) for i in range(3)]
        expected.update({w: n for w, n in rows})
        delta = spark.createDataFrame(rows, "word string, n long").groupBy("word").sum("n").withColumnRenamed("sum(n)", "n")
        result = stored_jobs.merge_counts(spark, table, delta, ["word"], "n", f"run-{run}", compact_every=2)
    assert {r.word: r.n for r in result.collect()} == dict(expected)
    log = BatchLog(spark, table)
    assert len(log.live_commits()) <= 3
    # Re-running a committed run changes nothing.
    again = stored_jobs.merge_counts(spark, table, delta, ["word"], "n", "run-6", compact_every=2)
    assert {r.word: r.n for r in again.collect()} == dict(expected)


def test_windowed_counts_with_watermark_match_when_lateness_is_covered(spark, scratch):
    write_table_files(spark, scratch, "text_lines", line_rows(), 4)
    exact = {tuple(r) for r in stream_jobs.streaming_windowed_word_count(spark, scratch, max_files_per_trigger=1).collect()}
    bounded = stream_jobs.streaming_windowed_word_count(
        spark, scratch, os.path.join(scratch, "wm"), max_files_per_trigger=1, allowed_lateness="3650 days"
    )
    assert {tuple(r) for r in bounded.collect()} == exact


def test_watermarked_windows_ignore_the_session_time_zone(spark, scratch):
    write_table_files(spark, scratch, "text_lines", line_rows(), 2)
    exact = {tuple(r) for r in stream_jobs.streaming_windowed_word_count(spark, scratch).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        bounded = stream_jobs.streaming_windowed_word_count(spark, scratch, allowed_lateness="3650 days").collect()
        got = {tuple(r) for r in bounded}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == exact


def test_folder_stream_reads_late_files_with_old_timestamps(spark, scratch):
    import time

    src = os.path.join(scratch, "arriving")
    os.makedirs(os.path.join(src, "c"))
    work = os.path.join(scratch, "work")
    with open(os.path.join(src, "c", "new.txt"), "w") as fh:
        fh.write("fresh words\n")
    stream_jobs.stream_folder_word_count(spark, src, work)
    old = os.path.join(src, "c", "old.txt")
    with open(old, "w") as fh:
        fh.write("old words\n")
    month_ago = time.time() - 30 * 86400
    os.utime(old, (month_ago, month_ago))
    result = stream_jobs.stream_folder_word_count(spark, src, work)
    assert {r.word: r.n for r in result.collect()} == {"fresh": 1, "old": 1, "words": 2}


def test_files_of_a_batch_are_looked_up_by_few_tasks(spark, scratch):
    for i in range(100):
        with open(os.path.join(scratch, f"{i}.txt"), "w") as fh:
            fh.write("word\n")
    groups, setting = [], spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    note_group = lambda batch, i: groups.append((spark.sparkContext.getLocalProperty("spark.jobGroup.id"), batch.count()))
    with tempfile.TemporaryDirectory() as checkpoint:
        run_stream(spark.readStream.text(scratch), checkpoint, note_group)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(groups[0][0]) for s in tracker.getJobInfo(job).stageIds]
    assert groups[0][1] == 100 and len(stages) > 1
    assert max(tracker.getStageInfo(s).numTasks for s in stages) < 50
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == setting


def test_stored_counts_merge_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(stored_jobs, "COUNTS_PER_TASK", 100)
    counts = spark.range(2000).selectExpr("CAST(id AS string) AS term", "'d' AS doc_id", "id AS tf")
    for run in ("first", "second"):
        merged = stored_jobs.merge_counts(spark, os.path.join(scratch, "t"), counts, ["term", "doc_id"], "tf", run)
    assert {(r.term, r.tf) for r in merged.collect()} == {(str(i), 2 * i) for i in range(2000)}
    assert merged.rdd.getNumPartitions() == 40


def long_documents(spark, scratch):
    """Writes lines of one long and several short documents to one file; returns the count of each (term, document)."""
    rows = [(i, "long", i, f"all w{i % 9000}", T0, T0) for i in range(20_000)] + [(i, f"d{i % 7}", i % 50, f"all w{i % 5}", T0, T0) for i in range(700)]
    rows += [rows[0], (1, None, 1, "all odd odd", T0, T0), (2, "d1", None, "all", T0, T0), (3, "d1", 3, None, T0, T0), (4, "none", 4, " ", T0, T0)]
    write_table_files(spark, scratch, "text_lines", rows, 1)
    return Counter((term, r[1]) for r in rows for term in (r[3] or "").split())


def test_streamed_lines_are_counted_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(spread, "LINES_PER_TASK", 500)
    expected = long_documents(spark, scratch)
    got = stream_jobs.streaming_term_frequencies(spark, scratch, os.path.join(scratch, "work")).collect()
    assert {(r.term, r.doc_id): r.tf for r in got} == expected and len(got) == len(expected)
    stored = BatchLog(spark, os.path.join(scratch, "work", "table")).read()
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert max(sizes) < sum(sizes) / 3


def test_streamed_postings_are_shuffled_once(spark, scratch):
    expected = {}
    for (term, doc), n in long_documents(spark, scratch).items():
        expected.setdefault(term, {})[doc] = n
    index = stream_jobs.streaming_inverted_index(spark, scratch)
    assert index._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = {r.term: r.postings for r in index.collect()}
    # A document without a name adds nothing to the postings string.
    assert got == {term: "".join(f"{doc}:{docs[doc]};" for doc in sorted(d for d in docs if d)) for term, docs in expected.items()}

"""Jobs that keep results in stored tables or write text output from tables.

Stored tables (see ``textcalc.sources.stored``) take one commit per run; a
run id that is already committed is skipped, so repeating a finished run
changes nothing. Merged tables are delta logs: a run writes only its own
delta, readers merge the live deltas (summing counts, or keeping the latest
delivery of a line), and once more than ``COMPACT_EVERY`` deltas are live
the merged result is committed as a compaction. A run therefore costs the
size of its input, not of the whole table. When no location is given, a job
uses a new folder in the cluster's shared work area.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcalc.operators import counting, dedup
from textcalc.operators.spread import in_small_tasks, lines_in_small_tasks
from textcalc.sources import sinks
from textcalc.sources.stored import BatchLog
from textcalc.sources.tables import read_table
from textcalc.sources.workspace import new_job_folder

#: UTC, as the arrival times are.
INCREMENT_CUTOFF = dt.datetime(2026, 4, 1)
COMPACT_EVERY = 8
#: About so many stored counts are merged in one task.
COUNTS_PER_TASK = 250_000


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


# --- text output of word counts ----------------------------------------------------------


def write_pairs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write word counts as ``word<TAB>n`` lines to a new folder; return its lines."""
    output = output or new_job_folder(spark, "word-pairs")
    sinks.write_pairs(counting.word_count(_lines(spark, folder)), "word", "n", output)
    return spark.read.text(output).withColumnRenamed("value", "line")


def replace_output(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Replace the result folder ``output`` with new ``word<TAB>n`` lines; return them."""
    sinks.write_pairs(counting.word_count(_lines(spark, folder)), "word", "n", output, replace=True)
    return spark.read.text(output).withColumnRenamed("value", "line")


def write_sorted_pairs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write word counts in ascending word order; return (pos, line) as read back."""
    output = output or new_job_folder(spark, "sorted-pairs")
    sinks.write_sorted_pairs(counting.word_count(_lines(spark, folder)), "word", "n", output)
    return sinks.read_lines_in_file_order(spark, output)


# --- upserts and incremental merges ------------------------------------------------------------


def read_latest_lines(log: BatchLog) -> DataFrame | None:
    rows = log.read()
    return None if rows is None else dedup.latest_lines(rows)


def read_summed(log: BatchLog, keys: list[str], value: str, together: list[str] | None = None) -> DataFrame | None:
    """Totals per key; rows that agree in ``together``, some or all of the keys, come in one task."""
    rows = log.read()
    if rows is None:
        return None
    # A key comes about once per delta, so there is little to add up before the shuffle.
    return counting.sum_by_key(in_small_tasks(rows, COUNTS_PER_TASK, *(together or keys)), keys, value, value)


def _maybe_compact(log: BatchLog, merged: Callable[[], DataFrame], compact_every: int) -> None:
    if len(log.live_commits()) > compact_every:
        log.compact(merged())


def upsert_latest_lines(spark: SparkSession, table: str, rows: DataFrame, run: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Merge delivered lines into the keyed table: the latest delivery of each line wins.

    The run commits its own winners per (doc_path, line_no); reading keeps
    the latest over all runs, so merging the same rows again changes nothing.
    """
    log = BatchLog(spark, table)
    log.commit(dedup.latest_lines(rows.select(*dedup.LINE_COLUMNS)), run)
    _maybe_compact(log, lambda: read_latest_lines(log), compact_every)
    return read_latest_lines(log)


def latest_document_lines(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert ``text_lines`` into a table keyed by (doc_path, line_no).

    Every call is a run of its own, since merging the same rows again is safe
    and newer ones must not be missed.
    """
    table = table or new_job_folder(spark, "latest-lines")
    return upsert_latest_lines(spark, table, _lines(spark, folder), run=f"text_lines-{uuid.uuid4().hex}")


def merge_counts(
    spark: SparkSession,
    table: str,
    delta: DataFrame,
    keys: list[str],
    value: str,
    run: str,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Add ``delta`` counts into the stored table: existing keys add up, new keys insert."""
    log = BatchLog(spark, table)
    log.commit(delta, run)
    _maybe_compact(log, lambda: read_summed(log, keys, value), compact_every)
    return read_summed(log, keys, value)


def _increments(lines: DataFrame, cutoff: dt.datetime) -> list[tuple[str, DataFrame]]:
    older = F.col("ingested_at").cast("timestamp_ntz") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    stamp = cutoff.strftime("%Y%m%dT%H%M%S")
    return [(f"ingested-before-{stamp}", lines.where(older)), (f"ingested-from-{stamp}", lines.where(~older))]


def incremental_word_count(spark: SparkSession, folder: str, table: str | None = None, cutoff: dt.datetime = INCREMENT_CUTOFF) -> DataFrame:
    """Word counts kept in a stored table: older rows first, later rows merged in.

    Both increments are committed once. Add deliveries that arrive after that
    with ``merge_counts``, under a run id of their own.
    """
    table = table or new_job_folder(spark, "word-counts")
    result = None
    for run, rows in _increments(_lines(spark, folder), cutoff):
        result = merge_counts(spark, table, counting.word_count(rows), ["word"], "n", run)
    return result


def incremental_inverted_index(spark: SparkSession, folder: str, table: str | None = None, cutoff: dt.datetime = INCREMENT_CUTOFF) -> DataFrame:
    """Per-document term counts kept in a stored table and merged run by run."""
    table = table or new_job_folder(spark, "term-counts")
    lines = lines_in_small_tasks(_lines(spark, folder))
    result = None
    for run, rows in _increments(lines, cutoff):
        result = merge_counts(spark, table, counting.term_frequencies(rows), ["term", "doc_id"], "tf", run)
    return result

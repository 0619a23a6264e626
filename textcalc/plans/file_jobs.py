"""Jobs over folders of text files and jobs that write text output.

Input paths may be folders (read recursively) or globs. Output folders are
new by default: a job fails before writing if its output exists and leaves
it untouched. ``replace=True`` puts the new result in the place of an earlier,
possibly half-written, one, which is renamed and not deleted. Each job returns its written output read back, parsed into columns.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcalc.functions.numbers import first_bad_token, is_int_line, line_max, line_values
from textcalc.functions.text import tokens
from textcalc.operators import counting, index, numeric
from textcalc.operators.spread import join_spread
from textcalc.sources import files, sinks
from textcalc.sources.stored import BatchLog
from textcalc.sources.workspace import path_exists

REPLACEMENT_CHAR = "�"


class MalformedIntegerError(ValueError):
    """A number file holds a token that is not a 32-bit base-10 integer."""


def _check_output(spark: SparkSession, path: str, output: str, replace: bool) -> None:
    """Refuse an existing output folder unless it is to be replaced, and one that holds the input or lies in it."""
    given, out = (p.rstrip("/") + "/" for p in (path, output))
    if given.startswith(out) or out.startswith(given):
        raise ValueError(f"input and output overlap: {path}, {output}")
    if not replace and path_exists(spark, output):
        raise FileExistsError(f"output folder already exists: {output}")


def check_integer_lines(lines: DataFrame, line: str = "line") -> None:
    """Fail, before anything is written, if any token is malformed.

    Only the first offending token is fetched, so this is one scan with an
    early stop, not a collection of the data.
    """
    text = F.col(line)
    bad = lines.where(text.isNotNull() & ~is_int_line(text)).select(first_bad_token(text).alias("bad")).first()
    if bad is not None:
        raise MalformedIntegerError(f"malformed integer token: {bad['bad']!r}")


# --- reading -------------------------------------------------------------------------


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line) for every line of the text files below ``path``."""
    return files.read_lines(spark, path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, line) with the full plain path of each line's file."""
    return files.read_corpus(spark, path)


def file_line_counts(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, lines, tokens) per file read, empty files included with zeros."""
    counts = files.read_corpus(spark, path).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size(tokens(F.col("line")))).cast("bigint").alias("tokens"),
    )
    listed = files.list_files(spark, path).select("doc_id")
    zero = F.lit(0).cast("bigint")
    return listed.join(counts, "doc_id", "left").select(
        "doc_id",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("tokens", zero).alias("tokens"),
    )


def decode_report(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, bad_bytes) for files whose decoded text holds U+FFFD characters."""
    line = F.col("line")
    bad = F.length(line) - F.length(F.replace(line, F.lit(REPLACEMENT_CHAR), F.lit("")))
    return (
        files.read_corpus(spark, path)
        .where(line.contains(REPLACEMENT_CHAR))
        .groupBy("doc_id")
        .agg(F.sum(bad).cast("bigint").alias("bad_bytes"))
    )


def load_corpus_table(spark: SparkSession, path: str, table: str, compact_every: int = 8) -> DataFrame:
    """Load files into the stored table ``table`` of (doc_id, line_no, line).

    Each load commits only its own rows, stamped with the load time; the
    current table keeps, for every document, the rows of its latest load. So
    loading the same folder again replaces those documents' rows and leaves
    each line there once, and a load costs the size of what it reads, not of
    the whole table. Every file also leaves a row without a line number, which
    replaces the lines of a file that is empty now.
    """
    seen = files.list_files(spark, path).select("doc_id", F.lit(None).cast("bigint"), F.lit(None).cast("string"))
    log = BatchLog(spark, table)
    _commit_load(log, files.read_numbered_lines(spark, path).union(seen))
    return _latest_load(log, "line_no", compact_every).where("line_no IS NOT NULL").select("doc_id", "line_no", "line")


def _commit_load(log: BatchLog, rows: DataFrame) -> None:
    log.commit(rows.withColumn("_loaded_at", F.lit(time.time_ns())), run=f"load-{uuid.uuid4().hex}")


def _latest_load(log: BatchLog, by: str, compact_every: int) -> DataFrame:
    """The rows of each document's latest load; ``by`` differs among a document's rows.

    The latest load time per document is a small aggregate, joined back with a
    large document's rows spread over tasks, so no document is ever gathered.
    """
    def current() -> DataFrame:
        rows = log.read()
        latest = rows.groupBy("doc_id").agg(F.max("_loaded_at").alias("_latest"))
        return join_spread(rows, latest, "doc_id", by).where("_loaded_at = _latest").select(rows.columns)

    if len(log.live_commits()) > compact_every:
        log.compact(current())
    return current()


_INDEX_SCHEMA = "doc_id string, term string, tf bigint, size bigint, modified timestamp, _loaded_at bigint"


def refresh_index(spark: SparkSession, path: str, table: str, compact_every: int = 8) -> DataFrame:
    """Bring the stored index ``table`` up to date with a folder; return its (term, doc_id, tf).

    Only files that are new, or whose size or modification time changed, are
    read. Beside its terms the index stores one row per file with these two; a
    removed file gets such a row without them, which replaces its entries. The
    names of the files to read pass through the driver, as the reader's own
    file list does.
    """
    log = BatchLog(spark, table)
    stored = _latest_load(log, "term", compact_every) if log.live_commits() else spark.createDataFrame([], _INDEX_SCHEMA)
    known = stored.where("term IS NULL AND size IS NOT NULL").select("doc_id", "size", "modified")
    found = files.file_versions(spark, path)
    changed = found.join(known, ["doc_id", "size", "modified"], "left_anti").checkpoint()
    removed = known.join(found, "doc_id", "left_anti").checkpoint()
    if changed.isEmpty() and removed.isEmpty():
        return stored.where("term IS NOT NULL").select("term", "doc_id", "tf")
    rows = changed.select("doc_id", "size", "modified").unionByName(removed.select("doc_id"), allowMissingColumns=True)
    rows = rows.select("doc_id", F.lit(None).cast("string").alias("term"), F.lit(None).cast("bigint").alias("tf"), "size", "modified")
    paths = [files.literal_path(row["path"]) for row in changed.select("path").toLocalIterator()]
    if paths:
        terms = counting.term_frequencies(files.read_corpus(spark, paths), doc="doc_id")
        rows = rows.unionByName(terms, allowMissingColumns=True)
    _commit_load(log, rows)
    return _latest_load(log, "term", compact_every).where("term IS NOT NULL").select("term", "doc_id", "tf")


# --- jobs that write key<TAB>value lines ----------------------------------------------


def word_count_files(spark: SparkSession, path: str, output: str, replace: bool = False) -> DataFrame:
    """Word counts of a folder of text files, written as ``word<TAB>n`` lines.

    With ``replace=True`` the output folder may already hold an earlier or
    interrupted result; afterwards it holds only the new one.
    """
    _check_output(spark, path, output, replace)
    counts = counting.word_count(files.read_lines(spark, path))
    sinks.write_pairs(counts, "word", "n", output, replace=replace)
    return read_word_counts(spark, output)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    pairs = sinks.read_pairs(spark, output, "word", "n")
    return pairs.select("word", F.col("n").cast("bigint").alias("n"))


def inverted_index_files(spark: SparkSession, path: str, output: str, replace: bool = False) -> DataFrame:
    """Case-kept index of a folder of text files, written as ``term<TAB>postings``.

    With ``replace=True`` the output folder may already hold an earlier or
    interrupted result; afterwards it holds only the new one.
    """
    _check_output(spark, path, output, replace)
    corpus = files.read_corpus(spark, path)
    tf = counting.term_frequencies(corpus, text="line", doc="doc_id")
    sinks.write_pairs(index.format_postings(tf), "term", "postings", output, replace=replace)
    return sinks.read_pairs(spark, output, "term", "postings")


def max_number_files(spark: SparkSession, path: str, output: str, replace: bool = False) -> DataFrame:
    """Largest integer of a folder of number files, floored at 0: ``max<TAB>value``.

    A malformed token anywhere fails the job before anything is written. With
    ``replace=True`` the result takes the place of an earlier one.
    """
    _check_output(spark, path, output, replace)
    lines = files.read_lines(spark, path)
    check_integer_lines(lines)
    result = numeric.global_max(lines.select(line_max(line_values("line")).alias("max_value")))
    sinks.write_pairs(result, "label", "max_value", output, replace=replace)
    pairs = sinks.read_pairs(spark, output, "label", "max_value")
    return pairs.select("label", F.col("max_value").cast("int").alias("max_value"))


def sort_numbers_files(spark: SparkSession, path: str, output: str, replace: bool = False) -> DataFrame:
    """Distinct integers of a folder of number files as ordered ``rank<TAB>value`` lines.

    A malformed token fails the job before anything is written. With
    ``replace=True`` the result takes the place of an earlier one.
    """
    _check_output(spark, path, output, replace)
    lines = files.read_lines(spark, path)
    check_integer_lines(lines)
    ranked = numeric.rank_distinct(numeric.valid_values(lines))
    sinks.write_sorted_pairs(ranked, "rank", "value", output, replace=replace)
    return read_ranks(spark, output)


def read_ranks(spark: SparkSession, output: str) -> DataFrame:
    pairs = sinks.read_pairs(spark, output, "rank", "value")
    return pairs.select(F.col("rank").cast("bigint").alias("rank"), F.col("value").cast("int").alias("value"))

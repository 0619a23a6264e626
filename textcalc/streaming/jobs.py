"""Streaming jobs over the line tables and over folders of arriving files.

Every job reads its input as a stream, keeps a checkpoint, and commits each
micro-batch's partial result into a stored delta log (see ``runner``). The
final result merges the deltas: counts add up, maxima take the maximum,
distinct values union, and document lines keep their latest delivery. That
result does not depend on how the stream was cut into batches, or on stops
and restarts. Once more than ``COMPACT_EVERY`` deltas are live, the merged
result is committed as a compaction so reads stay cheap.

``folder`` is where the tables live; ``work`` is a folder for the job's
checkpoint and stored tables (a new one in the shared work area by default),
and running again with the same ``work`` resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcalc.functions.numbers import line_max, line_values
from textcalc.functions.text import lowercase, tokens
from textcalc.operators import counting, dedup, index, numeric, spread
from textcalc.plans.stored_jobs import COMPACT_EVERY, read_latest_lines, read_summed
from textcalc.sources.stored import BatchLog
from textcalc.sources.tables import NO_FILE_AGE_LIMIT, read_table_stream
from textcalc.sources.workspace import new_job_folder
from textcalc.streaming.runner import run_stream


def _work(spark: SparkSession, work: str | None, job: str) -> str:
    return (work or new_job_folder(spark, job)).rstrip("/")


def _delta_sink(log: BatchLog, partial: "callable") -> "callable":
    def handle(batch: DataFrame, batch_id: int) -> None:
        log.commit(partial(batch), f"batch-{batch_id}")

    return handle


def _counts_job(
    spark: SparkSession,
    stream: DataFrame,
    work: str,
    partial,
    keys: list[str],
    value: str,
    stop_after_batches: int | None = None,
    together: list[str] | None = None,
) -> DataFrame:
    log = BatchLog(spark, f"{work}/table")
    run_stream(stream, f"{work}/checkpoint", _delta_sink(log, partial), stop_after_batches)
    merged = read_summed(log, keys, value, together)
    if merged is not None and len(log.live_commits()) > COMPACT_EVERY:
        log.compact(merged)
        merged = read_summed(log, keys, value, together)
    return merged


def _text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_table_stream(spark, folder, "text_lines", max_files_per_trigger)


def streaming_word_count(
    spark: SparkSession,
    folder: str,
    work: str | None = None,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """(word, n) over ``text_lines`` read as a stream."""
    work = _work(spark, work, "stream-word-count")
    stream = _text_stream(spark, folder, max_files_per_trigger)
    return _counts_job(spark, stream, work, counting.word_count, ["word"], "n", stop_after_batches)


def restart_streaming_word_count(
    spark: SparkSession,
    folder: str,
    work: str | None = None,
    max_files_per_trigger: int | None = 1,
    restarts: int = 2,
) -> DataFrame:
    """Streaming word count stopped after each batch and restarted from its checkpoint.

    Each of the first ``restarts`` runs is stopped once a batch has run
    (possibly in the middle of the next one); the last run finishes the
    stream. The counts equal a single uninterrupted run.
    """
    work = _work(spark, work, "restart-word-count")
    for _ in range(restarts):
        streaming_word_count(spark, folder, work, max_files_per_trigger, stop_after_batches=1)
    return streaming_word_count(spark, folder, work, max_files_per_trigger)


def _windowed_partial(batch: DataFrame) -> DataFrame:
    rows = batch.where(F.col("written_at").isNotNull() & F.col("line").isNotNull())
    # The window is computed per line before the explode, not per token.
    hours = rows.select(F.window("written_at", "1 hour").start.alias("window_start"), "line")
    words = hours.select("window_start", F.explode(tokens(lowercase("line"))).alias("word"))
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))


def streaming_windowed_word_count(
    spark: SparkSession,
    folder: str,
    work: str | None = None,
    max_files_per_trigger: int | None = None,
    allowed_lateness: str | None = None,
) -> DataFrame:
    """(window_start, word, n) per hour of writing time.

    Windows are tumbling hours of ``written_at``. By default every row counts,
    however late: each batch's window counts are committed as deltas, so a row
    arriving days late simply adds to its old window.

    With ``allowed_lateness`` (for example ``"30 days"``) the job instead uses
    Spark's event-time watermark and stateful window aggregation. State for
    windows older than the watermark is dropped, which bounds state on an
    endless stream, and rows arriving later than that are not counted.
    """
    work = _work(spark, work, "stream-windowed")
    stream = _text_stream(spark, folder, max_files_per_trigger)
    if allowed_lateness is None:
        return _counts_job(spark, stream, work, _windowed_partial, ["window_start", "word"], "n")

    # Watermarks need instants: read the stored UTC wall time as the instant it
    # names, whatever the session time zone, and turn window starts back.
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = stream.where(F.col("written_at").isNotNull() & F.col("line").isNotNull()).withColumn(
        "_event_time", F.from_utc_timestamp(F.col("written_at").cast("timestamp"), zone)
    )
    hours = rows.withWatermark("_event_time", allowed_lateness).select(
        F.window("_event_time", "1 hour").alias("window"), "line"
    )
    words = hours.select("window", F.explode(tokens(lowercase("line"))).alias("word"))
    totals = words.groupBy("window", "word").agg(F.count(F.lit(1)).alias("n"))
    log = BatchLog(spark, f"{work}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Update mode emits the running total of every (window, word) that changed.
        start = F.to_utc_timestamp(F.col("window.start"), zone).cast("timestamp_ntz")
        updates = batch.select(start.alias("window_start"), "word", "n", F.lit(batch_id).alias("_batch"))
        log.commit(updates, f"batch-{batch_id}")

    run_stream(totals, f"{work}/checkpoint", handle, output_mode="update")
    updates = log.read()
    if updates is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, word string, n bigint")
    return updates.groupBy("window_start", "word").agg(F.max_by("n", "_batch").alias("n"))


def _term_counts(batch: DataFrame) -> DataFrame:
    """(term, doc_id, tf) of a batch, a thousand lines of a document at a time.

    Readers add up what is stored, so the counts of a document's parts need no
    merging here: only the lines are shuffled, and each task counts few of them.
    """
    part = F.struct("doc_path", F.floor(F.col("line_no") / 1000).alias("thousand"))
    lines = spread.in_small_tasks(batch.select(part.alias("part"), "line"), spread.LINES_PER_TASK, "part")
    return counting.term_frequencies(lines, doc="part").withColumn("doc_id", F.col("doc_id.doc_path"))


def streaming_term_frequencies(
    spark: SparkSession,
    folder: str,
    work: str | None = None,
    max_files_per_trigger: int | None = None,
    together: list[str] | None = None,
) -> DataFrame:
    """(term, doc_id, tf): each batch's counts added into a stored table.

    Rows that agree in the columns ``together`` come in one task.
    """
    work = _work(spark, work, "stream-tf")
    stream = _text_stream(spark, folder, max_files_per_trigger)
    return _counts_job(spark, stream, work, _term_counts, ["term", "doc_id"], "tf", together=together)


def streaming_inverted_index(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """(term, postings) kept current over ``text_lines`` read as a stream."""
    # Counts of a term are added up where its postings are gathered, so they are shuffled once.
    tf = streaming_term_frequencies(spark, folder, work, max_files_per_trigger, together=["term"])
    return index.format_postings(tf)


def streaming_document_upsert(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current document lines, keyed by (doc_path, line_no), from the line stream.

    Each batch commits its own winners; reading keeps the latest delivery of
    every key over all batches, which is the same as merging batch by batch.
    """
    work = _work(spark, work, "stream-upsert")
    log = BatchLog(spark, f"{work}/table")
    stream = _text_stream(spark, folder, max_files_per_trigger)
    run_stream(stream, f"{work}/checkpoint", _delta_sink(log, dedup.latest_lines))
    current = read_latest_lines(log)
    if current is None:
        return spark.createDataFrame([], stream.select(*dedup.LINE_COLUMNS).schema)
    if len(log.live_commits()) > COMPACT_EVERY:
        log.compact(current)
        current = read_latest_lines(log)
    return current


def _number_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_table_stream(spark, folder, "number_lines", max_files_per_trigger)


def _validating_sink(quarantine: BatchLog, results: BatchLog, partial) -> "callable":
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each output reads the batch's files for itself: a first batch may be the whole table.
        valid, invalid = numeric.split_valid_lines(batch)
        run = f"batch-{batch_id}"
        quarantine.commit(invalid, run)
        results.commit(partial(valid), run)

    return handle


def _batch_max(valid: DataFrame) -> DataFrame:
    return valid.select(line_max(line_values("line")).alias("max_value")).agg(
        F.max("max_value").alias("max_value")
    ).where(F.col("max_value").isNotNull())


def streaming_max_number(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """('max', max_value) over valid number lines; invalid lines are quarantined."""
    work = _work(spark, work, "stream-max")
    quarantine, results = BatchLog(spark, f"{work}/quarantine"), BatchLog(spark, f"{work}/table")
    stream = _number_stream(spark, folder, max_files_per_trigger)
    run_stream(stream, f"{work}/checkpoint", _validating_sink(quarantine, results, _batch_max))
    rows = results.read()
    if rows is None:
        return spark.createDataFrame([], "label string, max_value int")
    return numeric.global_max(rows)


def streaming_sort_numbers(
    spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """(rank, value) over all distinct valid values seen; invalid lines quarantined."""
    work = _work(spark, work, "stream-sort")
    quarantine, results = BatchLog(spark, f"{work}/quarantine"), BatchLog(spark, f"{work}/table")
    stream = _number_stream(spark, folder, max_files_per_trigger)

    def distinct_batch_values(valid: DataFrame) -> DataFrame:
        return numeric.distinct_values(numeric.valid_values(valid))

    run_stream(stream, f"{work}/checkpoint", _validating_sink(quarantine, results, distinct_batch_values))
    rows = results.read()
    if rows is None:
        return spark.createDataFrame([], "rank bigint, value int")
    if len(results.live_commits()) > COMPACT_EVERY:
        results.compact(numeric.distinct_values(rows))
        rows = results.read()
    return numeric.sorted_ranks(rows)


def quarantined_lines(spark: SparkSession, work: str) -> DataFrame | None:
    """The quarantine of a validating stream job run with ``work``."""
    return BatchLog(spark, f"{work.rstrip('/')}/quarantine").read()


def stream_folder_word_count(
    spark: SparkSession,
    source: str,
    work: str | None = None,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """(word, n) over text files arriving in ``source``, each file read once."""
    work = _work(spark, work, "folder-word-count")
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NO_FILE_AGE_LIMIT)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    shown = ~F.col("_metadata.file_name").rlike("^[_.]")
    stream = reader.load(source).where(shown).select(F.make_valid_utf8("value").alias("line"))
    return _counts_job(spark, stream, work, counting.word_count, ["word"], "n", stop_after_batches)

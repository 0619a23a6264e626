"""Run a stream through ``foreachBatch`` into a delta log, exactly once.

Each micro-batch's partial result is committed to a ``BatchLog`` under the
id of its batch. Spark's checkpoint replays an unfinished batch with the same
input after a stop or failure, and a batch id that is already committed is
skipped, so every input row lands in the result exactly once. Readers merge
the deltas; the merged result is committed back as a compaction once enough
deltas pile up, so reads stay cheap however many batches there were.

No per-key state is held by Spark itself: the deltas are the state. Late rows
therefore never need to be dropped, and no watermark bounds what is counted.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BatchHandler = Callable[[DataFrame, int], None]
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def files_listed_together(spark: SparkSession) -> Iterator[None]:
    """Spark looks up the files of each batch with a few tasks per core.

    By default every file of a batch gets a task of its own, which takes
    longer than counting the words of small files.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), 2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: BatchHandler,
    stop_after_batches: int | None = None,
    timeout_s: float | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything available now, or stop once ``stop_after_batches`` ran.

    Stopping may interrupt a batch part way; starting again from the same
    checkpoint resumes from the last completed batch. ``timeout_s`` limits the
    run if given; a batch that fails raises its error in any case.
    """
    with files_listed_together(stream.sparkSession):
        _run(stream, checkpoint, handle_batch, stop_after_batches, timeout_s, output_mode)


def _run(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: BatchHandler,
    stop_after_batches: int | None,
    timeout_s: float | None,
    output_mode: str,
) -> None:
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if stop_after_batches is None:
        query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        if query.isActive:
            query.stop()
            raise TimeoutError(f"stream did not finish within {timeout_s}s")
        if query.exception() is not None:
            raise query.exception()
        return
    deadline = time.monotonic() + (timeout_s or float("inf"))
    while query.isActive and len(query.recentProgress) < stop_after_batches:
        if time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"stream did not reach {stop_after_batches} batches within {timeout_s}s")
        time.sleep(0.05)
    failure = query.exception()
    query.stop()
    if failure is not None:
        raise failure

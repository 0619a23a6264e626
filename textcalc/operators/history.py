"""What the times of document lines tell: sessions of deliveries and words that suddenly spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textcalc.functions.text import lowercase, tokens


def delivery_sessions(lines: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """(doc_path, started_at, ended_at, deliveries, lines): runs of deliveries without a pause of ``pause_minutes`` or more.

    A document may hold a large part of all rows, so each hour of a document is
    ordered by itself. A second, short pass over its hours tells where the
    session that an hour opens with has begun.
    """
    pause = F.expr(f"INTERVAL {int(pause_minutes)} MINUTES")
    rows = lines.select("doc_path", "line_no", "ingested_at", F.window("ingested_at", "1 hour").start.alias("_hour"))
    in_hour = Window.partitionBy("doc_path", "_hour").orderBy("ingested_at")
    starts = F.when(F.col("ingested_at") - F.lag("ingested_at").over(in_hour) >= pause, F.col("ingested_at"))
    marked = (
        rows.withColumn("_start", starts)
        .withColumn("_start", F.last("_start", ignorenulls=True).over(in_hour))
        .checkpoint()
    )
    hours = marked.groupBy("doc_path", "_hour").agg(
        F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"), F.max("_start").alias("_latest")
    )
    by_hour = Window.partitionBy("doc_path").orderBy("_hour")
    before = F.lag("_last").over(by_hour)
    opened = F.when(before.isNull() | (F.col("_first") - before >= pause), F.col("_first"))
    carried = (
        hours.withColumn("_opened", opened)
        .withColumn("_known", F.last(F.coalesce("_latest", "_opened"), ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)))
        .select("doc_path", "_hour", F.coalesce("_opened", "_known").alias("_carried"))
    )
    return (
        marked.join(carried, ["doc_path", "_hour"])
        .groupBy("doc_path", F.coalesce("_start", "_carried").alias("started_at"))
        .agg(F.max("ingested_at").alias("ended_at"), F.count(F.lit(1)).alias("deliveries"), F.count_distinct("line_no").alias("lines"))
    )


def trending_words(lines: DataFrame, hours: int = 168, times: int = 10, least: int = 5) -> DataFrame:
    """(hour_start, word, n, earlier): hours in which a word is ``times`` as frequent as in the mean of the ``hours`` before.

    ``n`` is at least ``least``. Rows without a time or text add nothing. Words
    are counted per hour first, so the window over a word's hours has at most
    one row for each hour of the table's time.
    """
    timed = lines.select(F.window("written_at", "1 hour").start.alias("hour_start"), tokens(lowercase("line")).alias("_words"))
    counts = (
        timed.select("hour_start", F.explode("_words").alias("word"))
        .groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_hour", F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', hour_start)"))
    )
    before = Window.partitionBy("word").orderBy("_hour").rangeBetween(-hours, -1)
    return (
        counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .where((F.col("n") >= least) & (F.col("n") * hours >= F.col("earlier") * times))
        .select("hour_start", "word", "n", "earlier")
    )

"""Exact percentiles and overlaps of 32-bit integers, without sorting them all.

The top 16 bits of a value name one of at most 65,536 buckets. The sizes of the
buckets tell how many values lie before each, so what is left to order is the
inside of a bucket, which has at most 65,536 different values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textcalc.functions.numbers import line_values
from textcalc.operators.spread import join_dealt


def _bucket(value: str) -> Column:
    return F.shiftright(F.col(value), 16)


def percentiles(values: DataFrame, value: str = "value", parts: int = 100) -> DataFrame:
    """(percentile, value, up_to): the values that cut all ``values`` into ``parts`` equally filled ranges.

    The value of percentile p is the one at place ceil(p * N / parts) of the N
    sorted values, and ``up_to`` counts the values up to it. The first pass
    counts per bucket, which shows the at most ``parts`` buckets that hold the
    wanted places. The second pass counts the single values of these only.
    """
    sizes = values.groupBy(_bucket(value).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    # At most 65,536 rows, so windows over all of them are fine.
    placed = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.orderBy("_bucket")).alias("_end"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    low, high = F.expr(f"_before * {parts} div _total + 1"), F.expr(f"_end * {parts} div _total")
    wanted = (
        placed.where(low <= high)
        .select("_bucket", "_before", "_total", F.explode(F.sequence(low, high)).alias("percentile"))
        .withColumn("_place", F.expr(f"(percentile * _total + {parts - 1}) div {parts}"))
        .checkpoint()
    )
    buckets = wanted.select("_bucket", "_before").distinct()
    counts = (
        values.select(F.col(value).alias("value"), _bucket(value).alias("_bucket"))
        .join(F.broadcast(buckets), "_bucket")
        .groupBy("_bucket", "_before", "value").agg(F.count(F.lit(1)).alias("_n"))
    )
    within = Window.partitionBy("_bucket").orderBy("value")
    summed = counts.select("_bucket", "value", "_n", (F.col("_before") + F.sum("_n").over(within)).alias("up_to"))
    return (
        summed.join(F.broadcast(wanted.select("_bucket", "percentile", "_place")), "_bucket")
        .where((F.col("_place") <= F.col("up_to")) & (F.col("_place") > F.col("up_to") - F.col("_n")))
        .select(F.col("percentile").cast("int").alias("percentile"), "value", "up_to")
    )


def range_overlaps(valid: DataFrame, line: str = "line", line_id: str = "line_id") -> DataFrame:
    """(line_id, low, high, overlaps): each line's range of values, and how many other lines' ranges meet it.

    A range misses another if it begins after the other's end or ends before
    its beginning. So the count needs no pairs: it is the number of ranges that
    begin up to ``high``, less those that end before ``low``, less the line
    itself. Lines without values are left out.
    """
    values = line_values(line)
    ranges = (
        valid.select(F.col(line_id).alias("line_id"), F.array_min(values).alias("low"), F.array_max(values).alias("high"))
        .where(F.col("low").isNotNull())
        .checkpoint()
    )
    ends = ranges.select(F.explode(F.array(
        F.struct(F.col("low").alias("value"), F.lit(1).alias("begins"), F.lit(0).alias("ends")),
        F.struct(F.col("high").alias("value"), F.lit(0).alias("begins"), F.lit(1).alias("ends")),
    )).alias("_end")).select("_end.*")
    counts = (
        ends.groupBy("value").agg(F.sum("begins").alias("begins"), F.sum("ends").alias("ends"))
        .withColumn("_bucket", _bucket("value"))
        .checkpoint()
    )
    sizes = counts.groupBy("_bucket").agg(F.sum("begins").alias("_begins"), F.sum("ends").alias("_ends"))
    earlier = Window.orderBy("_bucket")
    offsets = sizes.select(
        "_bucket",
        (F.sum("_begins").over(earlier) - F.col("_begins")).alias("_begins"),
        (F.sum("_ends").over(earlier) - F.col("_ends")).alias("_ends"),
    )
    within = Window.partitionBy("_bucket").orderBy("value")
    totals = counts.join(F.broadcast(offsets), "_bucket").select(
        "value",
        (F.col("_begins") + F.sum("begins").over(within)).alias("_begun"),
        (F.col("_ends") + F.sum("ends").over(within) - F.col("ends")).alias("_ended"),
    ).checkpoint()
    with_begun = join_dealt(ranges, totals.select(F.col("value").alias("high"), "_begun"), ["high"], ["line_id"])
    with_both = join_dealt(with_begun, totals.select(F.col("value").alias("low"), "_ended"), ["low"], ["line_id"])
    return with_both.select("line_id", "low", "high", (F.col("_begun") - F.col("_ended") - 1).alias("overlaps"))

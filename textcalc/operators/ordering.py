"""Ordered and ranked views of word counts.

Spark compares strings by their UTF-8 bytes, which is also code point order,
so plain ``orderBy`` gives the byte order the text outputs promise. Global
positions come from a range-partitioned sort plus per-partition offsets
rather than a window without ``partitionBy`` (which would move every row into
one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textcalc.operators.positions import dense_rank_values, global_positions
from textcalc.operators.spread import join_spread


def order_by_key(counts: DataFrame, key: str = "word") -> DataFrame:
    """(pos, word, n) in ascending key order, pos from 1."""
    return global_positions(counts, [F.col(key).asc()]).select("pos", key, *[c for c in counts.columns if c != key])


def order_by_count_desc(counts: DataFrame, key: str = "word", count: str = "n") -> DataFrame:
    """(pos, word, n): most frequent first, ties by key ascending."""
    return global_positions(counts, [F.col(count).desc(), F.col(key).asc()]).select("pos", key, count)


def top_by_count(counts: DataFrame, k: int, key: str = "word", count: str = "n") -> DataFrame:
    """The first ``k`` rows by count descending, key ascending, with pos 1..k.

    ``limit`` after ``orderBy`` plans as a single top-k (TakeOrderedAndProject):
    each task keeps its own k best rows and only those are merged.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(count).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("pos"), key, count)


def rank_by_count(counts: DataFrame, key: str = "word", count: str = "n") -> DataFrame:
    """(word, n, rank): dense rank of n descending, equal counts share a rank.

    The distinct counts are far fewer than the words, so they are ranked on
    their own and joined back instead of ranking every word in one window.
    Most words share a few small counts, so the join spreads each count over
    several tasks.
    """
    # Both the ranking and the final join read the counts: materialize them
    # once rather than recounting the whole corpus for each branch.
    counts = counts.checkpoint(eager=True)
    ranks = dense_rank_values(counts.select(F.col(count).alias("v")).distinct(), "v", descending=True)
    return join_spread(counts, ranks.withColumnRenamed("v", count), count, key).select(key, count, "rank")


def top_by_count_per_group(counts: DataFrame, group: str, k: int, key: str = "word", count: str = "n") -> DataFrame:
    """(group, pos, word, n): the ``k`` most frequent keys of every group.

    The row-number filter becomes a per-partition top-k before the shuffle
    (Spark's window group limit), so a group with very many keys never sends
    more than ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.col(count).desc(), F.col(key).asc())
    ranked = counts.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return ranked.select(group, F.col("pos").cast("int").alias("pos"), key, count)

"""Connected components of a graph of links, however large a component grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcalc.llm.common import stored
from textcalc.operators.spread import join_group_values


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``, a table of pairs a, b; the smallest node of a component is its root.

    Each pass hangs the larger neighbours of every node on the smallest
    neighbour, then does the same for the smaller ones, until every node hangs
    directly on its root. The number of passes grows with the logarithm of the
    longest chain. It starts from a stored table: a checkpoint would keep
    Spark's size estimate, which every join multiplies, and numbers of millions
    of digits would slow the planning of later passes.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = F.least("a", "least")
        large = (
            join_group_values(both, ["a"], ["b"], F.min("b").alias("least"))
            .where("b > a").select(F.col("b").alias("a"), least.alias("b"))
            .where("a != b").distinct()
        )
        small = join_group_values(large, ["a"], ["b"], F.min("b").alias("least"))
        hung = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stored(hung.where("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

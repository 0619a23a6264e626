"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

* Distinct counts use DataSketches HLL (``hll_sketch_agg``), globally or per
  group; its sparse modes keep rare groups tiny and nearly exact while
  frequent ones use a fixed-size sketch.
* Heavy hitters use ``approx_top_k``, which keeps a bounded number of counters
  in every task and merges them.
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, out: str, lg_k: int = 16) -> DataFrame:
    """One row: a DataSketches HLL estimate of the distinct values of ``column``.

    ``lg_k = 16`` gives a relative standard error of about 0.4%. The sketch is
    one binary buffer per task; Spark's built-in ``approx_count_distinct`` at
    that precision keeps thousands of separate buffer fields, which makes its
    generated code very large and slow.
    """
    sketch = F.hll_sketch_agg(F.col(column), lg_k)
    return df.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(out))


def approx_distinct_by(df: DataFrame, key: str, column: str, out: str, lg_k: int = 14) -> DataFrame:
    """(key, out): a DataSketches HLL estimate of distinct ``column`` values per key.

    With ``lg_k = 14`` the relative standard error is about 0.8%; small
    groups stay in the sketch's list or set mode, which is nearly exact.
    """
    sketch = F.hll_sketch_agg(F.col(column), lg_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(out))


def heavy_hitters(items: DataFrame, item: str, k: int, counters: int = 8000) -> DataFrame:
    """(item, n_est) for the ``k`` items with the largest estimated counts.

    ``items`` has one row per occurrence. Every task keeps at most about
    ``counters`` counters, whatever the skew. No count is underestimated, and
    none is too large by more than ``3.5 / counters`` of all occurrences.
    """
    top = items.agg(F.expr(f"approx_top_k({item}, {k}, {counters})").alias("_top"))
    return (
        top.select(F.explode("_top").alias("_top"))
        .select(F.col("_top.item").alias(item), F.col("_top.count").alias("n_est"))
        .orderBy(F.col("n_est").desc(), F.col(item).asc())
    )


def approx_quantiles(values: DataFrame, column: str, probabilities: list[float], accuracy: int = 10000) -> DataFrame:
    """(p, value): values whose rank is within about ``1/accuracy`` of ``p`` N.

    No rows when there are no values.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    est = values.agg(F.percentile_approx(column, probs, accuracy).alias("_q"))
    pairs = est.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("_q").alias("value"))).alias("_pv"))
    return pairs.select(F.col("_pv.p").alias("p"), F.col("_pv.value").cast("int").alias("value")).where(
        F.col("value").isNotNull()
    )

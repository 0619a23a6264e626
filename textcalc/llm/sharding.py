"""Balanced shards: documents with equal texts stay together, and shards end up near equal in bytes."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard are numbered in this many runs, each by its own task.
RUNS = 1024
RESULT = {"doc_id", "size", "text_crc32", "shard", "slot"}


def longest_first(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """Deal parts to shards, largest first, each to the shard with the least so far."""
    loads = [(0, shard) for shard in range(shards)]
    dealt = {}
    for part, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        dealt[part] = shard
        heapq.heappush(loads, (load + size, shard))
    return dealt


def assign_shards(docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text", parts_per_shard: int = 1000, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) and the columns ``carry`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as empty.
    Equal texts form a group, and a group is never split. ``slot`` numbers the
    rows of a shard from 0 without gaps. An empty table gives no rows, and
    repeated rows each take a slot of their own. Columns to carry that bear the
    name of a result column are left out.

    Shards are filled longest first. A group larger than one
    ``parts_per_shard``-th of a shard is dealt by itself; smaller ones are
    dealt in hashed bundles of about that size. That leaves at most
    ``2 * shards * parts_per_shard`` parts, whatever the number of documents,
    for the heap and for the broadcast that follows.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    more = [c for c in carry if c.lower() not in RESULT]
    measured = docs.select(
        *more,
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(whole) + 8).cast("bigint").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.md5(whole).alias("_group"),
    )
    rows = measured.drop(*more).checkpoint()

    bundles = shards * parts_per_shard
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("_group"), F.lit(bundles)).cast("string")
    groups = rows.groupBy("_group").agg(F.sum("size").alias("_bytes"))
    alone = F.col("_bytes") * bundles > total
    parts = groups.groupBy(F.when(alone, F.col("_group")).otherwise(bundle).alias("_part")).agg(F.sum("_bytes").alias("_bytes"))
    dealt = longest_first({p["_part"]: p["_bytes"] for p in parts.collect()}, shards)
    places = spark.createDataFrame(list(dealt.items()), "_part string, shard int")

    large = F.broadcast(places.withColumnsRenamed({"_part": "_group", "shard": "_alone"}))

    def place(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_part", bundle)
            .join(large, "_group", "left")
            .join(F.broadcast(places), "_part", "left")
            .withColumn("shard", F.coalesce("_alone", "shard"))
            .withColumn("_run", F.pmod(F.xxhash64("doc_id", "_group"), F.lit(RUNS)).cast("int"))
        )

    before = Window.partitionBy("shard").orderBy("_run")
    runs = place(rows).groupBy("shard", "_run").agg(F.count(F.lit(1)).alias("_rows"))
    starts = runs.select("shard", "_run", (F.sum("_rows").over(before) - F.col("_rows")).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("doc_id", "_group"))
    return place(measured if more else rows).join(F.broadcast(starts), ["shard", "_run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_start") + within - 1).alias("slot"), *more
    )

"""From raw documents to training shards, in stages that each write their result.

Every stage is a function of (spark, docs, folder) that gets what the stage
before kept; ``folder`` holds the tables of labels and benchmark items. ``run``
stores each result in the cluster's shared work area before the next stage
reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcalc.llm.common import document_key, stored
from textcalc.llm.contamination import contamination
from textcalc.llm.jobs import held_out
from textcalc.llm.mixing import mix_sources
from textcalc.llm.near_copies import near_copies
from textcalc.llm.sharding import assign_shards
from textcalc.llm.toxicity import toxicity
from textcalc.sources.tables import table_path

KEY = "_document_key"


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ``key`` is in ``rejected``."""
    keyed = docs.withColumn(KEY, document_key(F.col("doc_id"), F.col("text")))
    return keyed.join(rejected.select(F.col("key").alias(KEY)), KEY, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents go if they are more likely toxic than not."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return _without(docs, toxicity(docs, labels, held_out(5)).where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies stays."""
    return _without(docs, near_copies(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents go if benchmark passages make up a twentieth of their words or more."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return _without(docs, contamination(docs, benchmark).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents appear as often as the mix of their source takes them: never, once or twice."""
    times = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_time")
    copies = mix_sources(docs).where("copies > 0").select(F.col("_key").alias(KEY), "copies").distinct().select(KEY, times)
    keyed = docs.withColumn(KEY, document_key(F.col("doc_id"), F.col("text")))
    return keyed.join(copies, KEY).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return assign_shards(docs, carry=docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Jobs of this package over tables in one folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcalc.llm.byte_pairs import decode_ids, encode_texts
from textcalc.llm.contamination import contamination
from textcalc.llm.exact_copies import exact_copies
from textcalc.llm.language_model import score_texts
from textcalc.llm.licenses import licenses
from textcalc.llm.main_text import main_text
from textcalc.llm.mixing import mix_sources
from textcalc.llm.near_copies import near_copies
from textcalc.llm.repeated_passages import cut_repeated_passages
from textcalc.llm.sharding import assign_shards
from textcalc.llm.toxicity import toxicity
from textcalc.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out(one_in: int) -> Column:
    """Marks one document in so many, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % one_in == 0


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and where those were."""
    return cut_repeated_passages(_table(spark, folder, "documents"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with set source weights takes."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licenses(_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model and under token shares."""
    return score_texts(_table(spark, folder, "documents"), held_out(10))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic."""
    return toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out(5)).drop("key")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of near equal bytes, and a place in it, for every document."""
    shards = assign_shards(_table(spark, folder, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document is in; the latest document stays."""
    return exact_copies(_table(spark, folder, "documents"), keep="largest")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document benchmark items cover, and which items."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_items = F.size("items").cast("bigint").alias("n_items")
    return found.select("doc_id", "n_words", "n_hit", n_items, F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    text = F.col("main_text").alias("text")
    return main_text(_table(spark, folder, "pages")).select("page_id", "url", text, F.char_length("main_text").cast("bigint").alias("n_chars"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document is in."""
    return near_copies(_table(spark, folder, "documents")).drop("key")


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``tokenizer`` is a byte-level tokenizer's file, by default the English one in ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = decode_ids(encode_texts(_table(spark, folder, "documents"), path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )

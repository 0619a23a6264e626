"""Passages that recur across documents: every line stays only where it comes first."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from textcalc.llm.common import document_key, slices, stored
from textcalc.operators.spread import join_group_values


def line_digests(docs: DataFrame, min_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, key, line, start, end, digest) of every line with at least ``min_words`` words.

    ``line`` counts from 0; ``start`` and ``end`` are character offsets in the
    text. The digest is 128 bits of the line in lower case with single spaces.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), document_key(F.col(doc_id), F.col(text)).alias("key"), F.col(text).alias("text"))
    schema = StructType([
        rows.schema["doc_id"], StructField("key", StringType()), StructField("line", IntegerType()),
        StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("digest", BinaryType()),
    ])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, line, start, end, digest = [], [], [], [], []
            for i, whole in enumerate(part.column("text").to_pylist()):
                at = 0
                for n, unit in enumerate((whole or "").split("\n")):
                    words = unit.lower().split()
                    if len(words) >= min_words:
                        row.append(i)
                        line.append(n)
                        start.append(at)
                        end.append(at + len(unit))
                        digest.append(hashlib.md5(" ".join(words).encode()).digest())
                    at += len(unit) + 1
            ids = part.select(["doc_id", "key"]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(line, pa.int32()), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(digest, pa.binary())],
                names=schema.names,
            )

    return rows.mapInArrow(digests, schema)


def repeated_lines(docs: DataFrame, min_words: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, key, line, start, end, first_doc_id, first_start) of every line that repeats an earlier one.

    Lines rank by document id and offset, ids that are null first; the first
    of equal lines is not returned. Lines under ``min_words`` words are left
    alone: headings, greetings and licence notes recur by custom. Rows equal
    in id and text count as one document.
    """
    lines = stored(line_digests(docs, min_words, doc_id, text), "lines")
    place = F.struct("doc_id", "start", "key")
    grouped = join_group_values(
        lines, ["digest"], ["key", "start"], F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), where=F.col("n") > 1
    )
    return grouped.where(~place.eqNullSafe(F.col("first"))).select(
        "doc_id", "key", "line", "start", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")
    )


def cut_repeated_lines(docs: DataFrame, min_words: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, removed) for every row of ``docs``: the text without its repeated lines.

    ``removed`` lists them in order with their offsets in the original text
    and the place of the occurrence that stays. Texts without repeats, null
    and empty ones included, come back as they were.
    """
    span = F.struct("start", "end", "line", "first_doc_id", "first_start")
    removed = repeated_lines(docs, min_words, doc_id, text).groupBy("key").agg(F.array_sort(F.collect_set(span)).alias("removed"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), document_key(F.col(doc_id), F.col(text)).alias("key"))
    rest = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(F.col("removed.line"), i))
    return rows.join(removed, "key", "left").select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
        F.coalesce("removed", F.array().cast(removed.schema["removed"].dataType)).alias("removed"),
    )

"""Text files as line tables.

Spark's text reader already behaves as the corpus jobs need: it ends lines at
LF, CR or CRLF (a final line end adds no empty line), drops a leading UTF-8
byte-order mark, gunzips ``.gz`` files and skips names starting with ``_`` or
``.``. Two things are added here: invalid UTF-8 bytes become U+FFFD, and each
line is tagged with the plain full path of its file.

Reading is split by file blocks, so one huge file is still read by many
tasks; line numbers are recovered without funnelling a file into one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcalc.functions.text import file_doc_id


def _text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    # Spark itself reads a name such as "_a=b.txt", which looks like a partition.
    return spark.read.option("recursiveFileLookup", "true").text(paths).where(~F.col("_metadata.file_name").rlike("^[_.]"))


def _decoded() -> F.Column:
    return F.make_valid_utf8(F.col("value"))


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(line) for every line of every file below ``path`` (a folder or glob)."""
    return _text(spark, path).select(_decoded().alias("line"))


def read_corpus(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(doc_id, line): every line tagged with the full plain path of its file."""
    return _text(spark, path).select(
        file_doc_id(F.col("_metadata.file_path")).alias("doc_id"), _decoded().alias("line")
    )


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(doc_id) for every file the text reader reads, empty files included.

    The scan itself drops zero-length files, so the list comes from the
    reader's file index, which Spark builds on the driver for planning
    anyway; only the file names are turned into a DataFrame.
    """
    uris = _text(spark, path).inputFiles()
    listed = spark.createDataFrame([(u,) for u in uris if u.rsplit("/", 1)[-1][:1] not in ("_", ".")], "uri string")
    return listed.select(file_doc_id(F.col("uri")).alias("doc_id"))


def file_versions(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, path, size, modified) of every file with bytes in it, without reading these."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return listed.where(~F.col("_metadata.file_name").rlike("^[_.]")).select(
        file_doc_id(F.col("_metadata.file_path")).alias("doc_id"),
        "path",
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
    )


def literal_path(path: str) -> str:
    """The path of one file, written so that readers see no glob in it."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(doc_id, line_no, line): ``line_no`` is the 1-based position in the file.

    Each task reads whole file blocks in order, so within a block
    ``monotonically_increasing_id`` counts lines. Per block, the first id and
    the line count are gathered (one row per block) and a window over each
    file's blocks turns the counts into offsets.
    """
    raw = _text(spark, path).select(
        file_doc_id(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_tag"),
        _decoded().alias("line"),
    )
    blocks = raw.groupBy("doc_id", "_block").agg(
        F.min("_tag").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    per_file = Window.partitionBy("doc_id").orderBy("_block")
    offsets = blocks.select(
        "doc_id", "_block", "_first", (F.sum("_n").over(per_file) - F.col("_n")).alias("_offset")
    )
    line_no = (F.col("_offset") + (F.col("_tag") - F.col("_first")) + 1).cast("bigint")
    return raw.join(offsets, ["doc_id", "_block"]).select("doc_id", line_no.alias("line_no"), "line")

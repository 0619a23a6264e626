"""Key/value text output: unquoted ``key<TAB>value`` lines.

The CSV writer would quote keys holding quotes, so lines are built with
``concat`` and written with the plain text writer. Existing output is never
touched unless the caller asks to replace it, and is then renamed, not deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcalc.sources.files import read_numbered_lines
from textcalc.sources.workspace import set_aside


def pair_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.select(F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(value).cast("string")).alias("value"))


def write_pairs(df: DataFrame, key: str, value: str, path: str, replace: bool = False) -> None:
    """Write ``key<TAB>value`` lines to a new folder.

    By default the job fails if ``path`` exists and leaves it as it is. With
    ``replace=True`` an earlier result there, complete or half-written, is set
    aside under another name, so the folder holds only the new lines.
    """
    if replace:
        set_aside(df.sparkSession, path)
    pair_lines(df, key, value).write.text(path)


def write_sorted_pairs(
    df: DataFrame,
    key: str,
    value: str,
    path: str,
    order: list[F.Column] | None = None,
    replace: bool = False,
) -> None:
    """Write ``key<TAB>value`` lines that read in ``order`` (default: key ascending).

    A range-partitioned sort gives each task one contiguous key range; the
    writer names its files by task number, so taking the files in name order
    and each file's lines in order gives the global order.
    """
    order = order or [F.col(key).asc()]
    if replace:
        set_aside(df.sparkSession, path)
    pair_lines(df.orderBy(*order), key, value).write.text(path)


def read_pairs(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Split written lines at their first tab into (key, value) strings."""
    line = F.col("value")
    return spark.read.text(path).select(
        F.substring_index(line, "\t", 1).alias(key),
        F.expr("substr(value, instr(value, '\t') + 1)").alias(value),
    )


def read_lines_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """(pos, line): lines numbered in reading order, files taken by name.

    One row per file is gathered to order the files and offset their lines.
    """
    lines = read_numbered_lines(spark, path)
    sizes = lines.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "doc_id", (F.sum("_n").over(Window.orderBy("doc_id")) - F.col("_n")).alias("_offset")
    )
    return lines.join(offsets, "doc_id").select(
        (F.col("_offset") + F.col("line_no")).cast("bigint").alias("pos"), "line"
    )

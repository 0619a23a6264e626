"""Re-delivery and revision handling for line tables.

``distinct_deliveries`` removes exact re-deliveries (same delivery id, equal
in every column). ``latest_lines`` keeps one row per document line, the
greatest ``ingested_at`` winning and ties going to the greater ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ["doc_path", "line_no"]
LINE_COLUMNS = ["doc_path", "line_no", "line_id", "line", "written_at", "ingested_at"]


def distinct_deliveries(df: DataFrame, id_col: str = "line_id") -> DataFrame:
    """One row per delivery id; copies are equal, so any copy is the row."""
    return df.dropDuplicates([id_col])


def latest_lines(df: DataFrame, key: list[str] = LINE_KEY) -> DataFrame:
    """One row per ``key``: the greatest (ingested_at, line_id) wins, kept whole.

    A window partitioned by the document line key keeps the winner; a line
    key has few revisions, so no window partition grows large, and unlike a
    ``max(struct)`` aggregate the whole winning row is kept without packing.
    """
    w = Window.partitionBy(*key).orderBy(F.col("ingested_at").desc(), F.col("line_id").desc())
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*LINE_COLUMNS)
    )

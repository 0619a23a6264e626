"""Exact duplicates: one document stays of all that hold the same text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcalc.llm.common import ascii_lower
from textcalc.operators.spread import per_slot, slot_of, slots_used


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they agree after lower-casing A to Z; a null text
    counts as empty. ``keep`` says whether the "smallest" or the "largest" id
    of a group stays. Rows that repeat that id with an equal text are all
    marked as kept. A row without an id stays only if its whole group has none.

    Texts are grouped by a 128-bit hash together with their bytes, so texts
    whose hashes collide never share a group. Copies combine before the
    shuffle, and rows then meet their group on hashes alone, without texts.
    """
    normal = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = (
        docs.select(F.col(doc_id).alias("doc_id"), normal.alias("_text"))
        .select("doc_id", "_text", F.unhex(F.md5("_text")).alias("_hash"), slot_of("doc_id"))
    )
    best = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    groups = (
        rows.groupBy("_hash", "_text")
        .agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"), slots_used())
        .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size", "_slots")
    )
    hashes = rows.select("doc_id", "_hash", "_slot", F.sha2("_text", 256).alias("text_sha256"))
    return hashes.join(per_slot(groups), ["_hash", "text_sha256", "_slot"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )

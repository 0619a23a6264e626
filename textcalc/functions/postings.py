"""Posting list rendering: ``doc:count;`` entries concatenated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_postings(postings: Column) -> Column:
    """Render an ordered ``array<struct<doc_id, tf>>`` as ``doc:tf;doc:tf;``."""
    return F.array_join(
        F.transform(
            postings,
            lambda p: F.concat(p["doc_id"], F.lit(":"), p["tf"].cast("string"), F.lit(";")),
        ),
        "",
    )


def postings_string(doc_id: str, tf: str) -> Column:
    """Aggregate (doc_id, tf) rows into one string, ordered by document id and rendered once."""
    postings = F.collect_list(F.struct(F.col(doc_id).alias("doc_id"), F.col(tf).alias("tf")))
    return render_postings(F.sort_array(postings))

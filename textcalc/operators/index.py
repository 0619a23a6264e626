"""Inverted index: posting lists per term, as arrays or as rendered strings.

The long (term, doc_id, tf) table from ``term_frequencies`` is the form to keep
for large corpora; a term's whole list lives in one row, so the list forms are
built from it only when asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textcalc.functions.postings import postings_string
from textcalc.operators.counting import term_frequencies


def posting_lists(tf: DataFrame, doc: str = "doc_id") -> DataFrame:
    """(term, postings): ``array<struct<doc_id, tf>>`` ordered by document id."""
    return tf.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct(F.col(doc).alias("doc_id"), F.col("tf")))).alias("postings")
    )


def format_postings(tf: DataFrame, doc: str = "doc_id") -> DataFrame:
    """(term, postings): ``doc:tf;`` entries concatenated in document id order."""
    return tf.groupBy("term").agg(postings_string(doc, "tf").alias("postings"))


def inverted_index(df: DataFrame, text: str = "line", doc: str = "doc_path") -> DataFrame:
    """Case-kept inverted index of a table of lines: (term, postings string)."""
    return format_postings(term_frequencies(df, text, doc, "doc_id"))

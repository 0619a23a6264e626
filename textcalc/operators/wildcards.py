"""Wildcard search over the terms of a collection, through an index of three-character pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textcalc.operators.counting import document_frequency, term_frequencies
from textcalc.operators.spread import join_spread


def _pieces(text: Column) -> Column:
    """Every run of three characters, overlapping ones included."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))"), F.lit(1)))


def _framed(text: str) -> Column:
    """The text between spaces, which no term contains: they mark its start and end."""
    return F.concat(F.lit(" "), F.col(text), F.lit(" "))


def wildcard_terms(patterns: DataFrame, lines: DataFrame) -> DataFrame:
    """(pattern, term, df) for every indexed term that fits a pattern; ``df`` counts its documents.

    A ``*`` stands for any run of characters, also an empty one, and all others
    stand for themselves. A term that fits holds every three-character piece of
    the pattern's fixed parts, so only the terms of its rarest piece are
    compared. A pattern without such a piece is compared with all terms.
    Equal patterns count once, and null ones not at all.
    """
    asked = patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
    fixed = F.flatten(F.transform(F.split(_framed("pattern"), "[*]"), _pieces))
    asked = asked.withColumn("_fixed", fixed).select(
        "pattern", F.explode(F.when(F.size("_fixed") > 0, F.array_distinct("_fixed")).otherwise(F.array(F.lit("")))).alias("piece")
    ).checkpoint()
    # Pieces carry a hash of their term, as a long term has many. Terms that share one are told apart by the comparison.
    terms = document_frequency(term_frequencies(lines)).select("term", "df", F.xxhash64("term").alias("_id")).checkpoint()
    pieces = terms.select("_id", F.explode(F.concat(F.array(F.lit("")), _pieces(_framed("term")))).alias("piece"))
    held = join_spread(pieces, asked.select("piece").distinct(), "piece", "_id", "left_semi").checkpoint()
    counts = held.groupBy("piece").agg(F.count(F.lit(1)).alias("_n"))
    rarest = (
        asked.join(counts, "piece", "left")
        .groupBy("pattern").agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "piece")).alias("_rarest"))
        .where("_rarest.n > 0")
        .select("pattern", "_rarest.piece")
    )
    like = F.col("pattern")
    for plain, meant in (("\\", "\\\\"), ("%", "\\%"), ("_", "\\_"), ("*", "%")):
        like = F.replace(like, F.lit(plain), F.lit(meant))
    candidates = join_spread(held, rarest, "piece", "_id").select("pattern", "_id").distinct()
    return candidates.join(terms, "_id").where(F.like(F.col("term"), like, F.lit("\\"))).select("pattern", "term", "df")

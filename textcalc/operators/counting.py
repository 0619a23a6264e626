"""Token counting: word counts, per-document term frequencies and profiles.

All counts are ``bigint``. Aggregations are plain ``groupBy``s, which Spark
runs as a map-side partial aggregation followed by one shuffle on the key, so
a very frequent word or a very long document never ships its raw tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textcalc.functions.text import collection_of, lowercase, tokens


def explode_tokens(df: DataFrame, text: str = "line", out: str = "token", keep: list[str] | None = None, lower: bool = False) -> DataFrame:
    """One row per token occurrence of ``text``, with the ``keep`` columns."""
    src: Column = F.col(text)
    if lower:
        src = lowercase(src)
    cols = [F.col(c) for c in (keep or [])]
    return df.select(*cols, F.explode(tokens(src)).alias(out))


def tokenize(df: DataFrame, text: str = "line", id_col: str = "line_id") -> DataFrame:
    """(id, pos, token) for every token; ``pos`` is 1-based within its line."""
    return df.select(
        F.col(id_col), F.posexplode(tokens(F.col(text))).alias("pos", "token")
    ).select(id_col, (F.col("pos") + 1).alias("pos"), "token")


def sum_by_key(df: DataFrame, keys: list[str] | str, value: str, out: str = "n") -> DataFrame:
    """Total of ``value`` per key; partial sums merge, so inputs may be partial counts."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(out))


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """(word, n): occurrences of each lower-cased token."""
    words = explode_tokens(df, text, out="word", lower=True)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(df: DataFrame, group: Column, group_name: str, text: str = "line") -> DataFrame:
    """(group, word, n): lower-cased token counts within each group.

    The group is computed in its own projection first; next to the explode it
    would be evaluated once per token instead of once per line.
    """
    grouped = df.select(group.alias(group_name), F.col(text))
    words = grouped.select(group_name, F.explode(tokens(lowercase(F.col(text)))).alias("word"))
    return words.groupBy(group_name, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_per_collection(df: DataFrame, text: str = "line", doc: str = "doc_path") -> DataFrame:
    return word_count_by(df, collection_of(doc), "collection", text)


def merged_word_count(df: DataFrame, text: str = "line", doc: str = "doc_path") -> DataFrame:
    """Word counts made per collection, then merged into one total per word."""
    partial = word_count_per_collection(df, text, doc)
    return sum_by_key(partial, "word", "n")


def term_frequencies(df: DataFrame, text: str = "line", doc: str = "doc_path", doc_out: str = "doc_id") -> DataFrame:
    """(term, doc_id, tf): case-kept occurrences of each term in each document."""
    terms = df.select(F.col(doc).alias(doc_out), F.explode(tokens(F.col(text))).alias("term"))
    return terms.groupBy("term", doc_out).agg(F.count(F.lit(1)).alias("tf")).select("term", doc_out, "tf")


def document_frequency(tf: DataFrame, doc: str = "doc_id") -> DataFrame:
    """(term, df, n) from a term-frequency table: documents holding it, total count."""
    return tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("n")
    )


def document_stats(df: DataFrame, text: str = "line", doc: str = "doc_path", arrived: str = "ingested_at") -> DataFrame:
    """Per document: rows, null lines, tokens, distinct case-kept terms, arrival range.

    One pass: each line becomes one row per token (or one row with a null
    term when it has none), and the line's own measures ride on its first
    row only. A (document, term) aggregation, partial on the map side,
    collapses repeats; a per-document aggregation then counts the terms and
    adds up the line measures. A very large document therefore reaches the
    second step as at most one row per distinct term, never as raw lines.
    """
    line = F.col(text)
    # Line-level values are computed before the explode: next to a generator
    # they would be evaluated once per output token instead of once per line.
    per_line = df.select(
        F.col(doc),
        F.col(arrived),
        line.isNull().alias("_null"),
        tokens(line).alias("_toks"),
    ).withColumn("_tokens", F.coalesce(F.size("_toks"), F.lit(0)))
    exploded = per_line.select(
        doc, arrived, "_null", "_tokens", F.posexplode_outer("_toks").alias("_pos", "term")
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    per_term = exploded.groupBy(doc, "term").agg(
        F.count_if(first).alias("_rows"),
        F.count_if(first & F.col("_null")).alias("_nulls"),
        F.sum(F.when(first, F.col("_tokens")).otherwise(0)).alias("_tokens"),
        F.min(arrived).alias("_first"),
        F.max(arrived).alias("_last"),
    )
    return per_term.groupBy(doc).agg(
        F.sum("_rows").cast("bigint").alias("rows_total"),
        F.sum("_nulls").cast("bigint").alias("null_lines"),
        F.sum("_tokens").cast("bigint").alias("tokens"),
        F.count("term").alias("terms"),
        F.min("_first").alias("first_ingested"),
        F.max("_last").alias("last_ingested"),
    )

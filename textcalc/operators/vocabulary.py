"""What the terms of a collection tell: keywords, followers and close spellings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textcalc.functions.text import lowercase, tokens
from textcalc.operators.counting import document_frequency, term_frequencies
from textcalc.operators.search import query_terms
from textcalc.operators.spread import join_group_values

#: About so many terms of documents are scored in one task.
TERMS_PER_TASK = 1_000_000


def document_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """(doc_path, rank, term, tf, df, score): the terms that characterise each document best.

    The score is ``tf * ln(N / df)`` over the N documents that hold any token,
    rounded to 6 decimals; ties go by term.
    """
    tf = term_frequencies(lines, doc_out="doc_path").checkpoint()
    documents, terms = tf.groupBy("doc_path").agg(F.count(F.lit(1)).alias("_terms")).agg(F.count(F.lit(1)), F.coalesce(F.sum("_terms"), F.lit(0))).first()
    tasks = max(1, math.ceil(terms / TERMS_PER_TASK))
    score = F.round(F.col("tf") * F.log(F.lit(documents) / F.col("df")), 6)
    scored = join_group_values(tf, ["term"], ["doc_path"], F.count(F.lit(1)).alias("df"), tasks=tasks).withColumn("score", score)
    best = Window.partitionBy("doc_path").orderBy(F.col("score").desc(), F.col("term").asc())
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("doc_path", "rank", "term", "tf", "df", "score")


def next_words(lines: DataFrame, text: str = "line") -> DataFrame:
    """(word, next_word, n, share): how often, and how likely, a word follows another in a line."""
    words = lines.select(tokens(lowercase(text)).alias("_words")).where(F.size("_words") > 1)
    pairs = words.select(
        F.explode(F.arrays_zip(F.expr("slice(_words, 1, size(_words) - 1)").alias("word"), F.expr("slice(_words, 2, size(_words) - 1)").alias("next_word"))).alias("_pair")
    )
    counts = pairs.groupBy("_pair.word", "_pair.next_word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    return join_group_values(counts, ["word"], ["next_word"], F.sum("n").alias("_total")).select("word", "next_word", "n", (F.col("n") / F.col("_total")).alias("share"))


def _key(kind: str, *parts: Column) -> Column:
    return F.md5(F.concat_ws("\0", F.lit(kind), *parts).cast("binary"))


def _without_each(word: str, key) -> Column:
    """``key(place, rest)`` for the word without the character at each place."""
    chars = F.sequence(F.lit(1), F.length(word))
    return F.transform(chars, lambda i: key(i.cast("string"), F.concat(F.substring(F.col(word), F.lit(1), i - 1), F.substring(F.col(word), i + 1, F.length(word)))))


def suggest_terms(queries: DataFrame, lines: DataFrame) -> DataFrame:
    """(term, queries, suggestion, df) for every searched term that no line holds.

    The suggestion is an indexed term that equals the searched one but for case,
    or else one that also differs by one inserted, deleted or replaced
    character; then the one in most documents (``df``), then the first in order.

    Two words are one change apart exactly if they agree without the character
    at the same place, or if one without a character is the other. Each of
    these gives a key to join on, and only the best indexed term of each key
    is kept before the join, so frequent keys cost no more than others.
    A word gives as many keys as it has characters, so indexed terms whose
    length is not within one of a missing term's are left out first.
    """
    asked = query_terms(queries).groupBy("term").agg(F.count(F.lit(1)).alias("queries"))
    indexed = document_frequency(term_frequencies(lines)).select("term", "df").checkpoint()
    missing = asked.join(indexed, "term", "left_anti").withColumn("_word", lowercase("term")).checkpoint()

    def same(word: Column) -> Column:
        return _key("same", word)

    def replaced(place: Column, rest: Column) -> Column:
        return _key("replaced", place, rest)

    def shorter(_: Column, rest: Column) -> Column:
        return _key("shorter", rest)

    word = F.col("_word")
    # Terms of k different lengths fill at least k * k / 2 characters of search text, so the lengths are few.
    lengths = missing.select(F.explode(F.sequence(F.length("_word") - 1, F.length("_word") + 1)).alias("_length")).distinct()
    near = indexed.withColumn("_word", lowercase("term")).withColumn("_length", F.length("_word"))
    held = near.join(F.broadcast(lengths), "_length", "left_semi").select(
        F.struct((-F.col("df")).alias("_order"), "term").alias("_best"),
        F.explode(F.concat(F.array(same(word)), _without_each("_word", replaced), _without_each("_word", shorter))).alias("_key"),
    )
    wanted = missing.select("term", F.lit(0).alias("_change"), same(word).alias("_key")).union(
        missing.select(
            "term",
            F.lit(1),
            F.explode(F.concat(F.array(shorter(F.lit(""), word)), _without_each("_word", replaced), _without_each("_word", lambda _, rest: same(rest)))),
        )
    )
    best = held.groupBy("_key").agg(F.min("_best").alias("_best"))
    found = wanted.join(best, "_key").groupBy("term").agg(F.min(F.struct("_change", "_best")).alias("_found"))
    return missing.join(found, "term", "left").select(
        "term", "queries", F.col("_found._best.term").alias("suggestion"), (-F.col("_found._best._order")).alias("df")
    )

"""Benchmark passages in training documents, found through a positional index of words.

The index holds a posting for every place where a searched word stands in a
document. An item is looked up from its rarest words: each posting, moved back
by the word's offset in the item, gives the place where the item would start,
and only places that the rarest words agree on go further. The postings carry
the words around them, so the index itself confirms the whole phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textcalc.llm.common import ascii_lower, document_key, stored

#: Everything in ASCII but digits and letters separates words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Items are searched in blocks of about this many words, which bounds every broadcast.
BLOCK_WORDS = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased words (A to Z only); an empty array for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BREAKS), "")


def word_lists(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, key, words) for every document, stored because the index reads it more than once."""
    lists = docs.select(
        F.col(doc_id).alias("doc_id"), document_key(F.col(doc_id), F.col(text)).alias("key"), words(F.col(text)).alias("words")
    )
    return stored(lists, "words")


def postings(lists: DataFrame, terms: DataFrame, around: int) -> DataFrame:
    """(term, key, at, first, context) for each place of one of ``terms``, a table small enough to broadcast.

    ``context`` holds the words up to ``around`` places away, from place ``first`` on.
    """
    places = lists.select("key", "words", F.posexplode_outer("words").alias("at", "term"))
    first = F.greatest(F.col("at") - around, F.lit(0))
    return places.join(F.broadcast(terms), "term").select(
        "term", "key", "at", first.alias("first"), F.slice("words", first + 1, F.col("at") - first + around + 1).alias("context")
    )


def item_windows(items: DataFrame, lists: DataFrame, size: int, rarest: int = 2) -> DataFrame:
    """(item, item_id, start, window, anchors): every window of every item with its rarest words.

    An item of fewer than ``size`` words is one window. ``anchors`` are the
    (frequency, place) pairs of the window's ``rarest`` words in all documents.
    Windows with a word that no document has are left out: they occur nowhere.
    """
    placed = items.select("item", "item_id", F.posexplode("words").alias("at", "term"))
    vocabulary = placed.select("term").distinct()
    found = lists.select(F.explode_outer("words").alias("term")).join(F.broadcast(vocabulary), "term")
    counts = found.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ranked = (
        placed.join(counts, "term", "left")
        .groupBy("item", "item_id")
        .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("places"))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("places") - size, F.lit(0)))
    window = ranked.select("item", "item_id", F.explode(starts).alias("start"), "places").select(
        "item", "item_id", "start", F.slice("places", F.col("start") + 1, size).alias("places")
    )
    rare = F.slice(F.array_sort(F.transform("places", lambda p: F.struct(p["n"], p["at"], p["term"]))), 1, rarest)
    return (
        window.select("item", "item_id", "start", F.col("places.term").alias("window"), rare.alias("anchors"))
        .where(F.col("anchors")[0]["n"] > 0)
    )


def phrase_matches(lists: DataFrame, items: DataFrame, size: int = 13) -> DataFrame:
    """(key, item_id, covered): document places that windows of an item cover.

    One row per document, item and alignment of the two; ``items`` has item,
    item_id and words.
    """
    windows = item_windows(items, lists, size).checkpoint()
    anchors = windows.select("item", F.explode("anchors").alias("a")).select("item", F.col("a.at").alias("offset"), F.col("a.term").alias("term")).distinct()
    index = postings(lists, anchors.select("term").distinct(), size - 1)
    # Places where the item would start, and the anchors that agree on each.
    aligned = (
        index.join(F.broadcast(anchors), "term")
        .groupBy("key", "item", (F.col("at") - F.col("offset")).alias("begin"))
        .agg(F.collect_set(F.struct("offset", "first", "context")).alias("hits"))
    )
    searched = windows.groupBy("item", "item_id").agg(F.collect_list(F.struct("start", "window", F.col("anchors.at").alias("offsets"))).alias("windows"))

    def confirmed(w: Column) -> Column:
        """All rarest words of the window are there, and so is every other word."""
        rarest = F.filter("hits", lambda h: h["offset"] == w["offsets"][0])[0]
        there = F.slice(rarest["context"], F.greatest(F.col("begin") + w["start"] - rarest["first"] + 1, F.lit(1)), F.size(w["window"]))
        agree = F.size(F.array_except(w["offsets"], F.col("hits.offset"))) == 0
        return agree & (F.col("begin") + w["start"] >= 0) & (there == w["window"])

    covered = F.flatten(F.transform(
        F.filter("windows", confirmed),
        lambda w: F.sequence(F.col("begin") + w["start"], F.col("begin") + w["start"] + F.size(w["window"]) - 1),
    ))
    return (
        aligned.join(F.broadcast(searched), "item")
        .select("key", "item_id", F.array_distinct(covered).alias("covered"))
        .where(F.size("covered") > 0)
    )


def proximity_matches(lists: DataFrame, items: DataFrame, size: int = 13, within: int = 30) -> DataFrame:
    """(key, item_id): documents that hold the two rarest words of one of an item's windows at most ``within`` words apart, in any order."""
    pairs = (
        item_windows(items, lists, size)
        .where(F.size("anchors") == 2)
        .select("item_id", F.col("anchors")[0]["term"].alias("term"), F.col("anchors")[1]["term"].alias("other"))
        .distinct()
        .checkpoint()
    )
    near = postings(lists, pairs.select("term").distinct(), within).join(F.broadcast(pairs), "term")
    return near.where(F.array_contains("context", F.col("other"))).select("key", "item_id").distinct()


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 13,
    one_in: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(doc_id, key, n_words, n_hit, items, contaminated) for every row of ``docs``.

    A document word is hit if it lies in any occurrence of a window of
    ``size`` consecutive words of an item; shorter items must occur whole.
    ``items`` lists the ids of the items found, as sorted text. A document is
    contaminated if words are hit and at least one word ``one_in`` so many is. Null texts and
    items have no words. An item without an id goes by the empty id.
    """
    lists = word_lists(docs, doc_id, text)
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item_id"), words(F.col(item_text)).alias("words")
    ).where(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words")).checkpoint()
    blocks = 1 + (items.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS
    found = None
    for block in range(blocks):
        matches = phrase_matches(lists, items.where(F.pmod(F.col("item"), F.lit(blocks)) == block), size)
        found = matches if found is None else found.unionByName(matches)
    hits = found.groupBy("key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).cast("bigint").alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    n_words = F.size("words").cast("bigint")
    return (
        lists.select("doc_id", "key", n_words.alias("n_words"))
        .join(hits, "key", "left")
        .select(
            "doc_id", "key", "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
    )

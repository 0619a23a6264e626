"""Passages that recur across documents, wherever they lie in a line: each stays only where it comes first.

The words themselves choose where units start and end: a place counts if the
hash of the two words there is the least among its neighbours. So a passage is
cut in the same places whatever surrounds it. A unit reaches from one such
place to the first that is ``least`` words away or more, and units overlap. If
the digest of a unit occurs elsewhere, all of its words do, in that order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from textcalc.llm.common import slices
from textcalc.llm.near_copies import mix
from textcalc.operators.spread import join_group_values

#: Words are runs between white space; Chinese and Japanese characters count one by one.
WORD = re.compile(r"[぀-ヿ㐀-鿿豈-﫿]|[^\s぀-ヿ㐀-鿿豈-﫿]+")
#: What each character is; those above the table are letters.
LETTER, SPACE, SINGLE = 0, 1, 2
KINDS = np.array([SPACE if chr(i).isspace() else SINGLE if WORD.match(chr(i) + "a").end() == 1 else LETTER for i in range(1 << 16)], np.uint8)
#: Among any so many neighbours one place is chosen, so a common run of 51 words always holds a whole unit of 25.
NEIGHBOURS = 13
POWER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lower-cased word, start, end, text) of all words; offsets are characters of the word's own text."""
    joined = "\n".join(text or "" for text in texts)
    begins = np.cumsum([0, *(len(text or "") + 1 for text in texts[:-1])])
    kinds = KINDS[np.minimum(np.frombuffer(joined.encode("utf-32-le"), np.uint32), len(KINDS) - 1)]
    around = np.r_[np.uint8(SPACE), kinds, np.uint8(SPACE)]
    starts = np.flatnonzero((kinds == SINGLE) | (kinds == LETTER) & (around[:-2] != LETTER))
    ends = np.flatnonzero((kinds == SINGLE) | (kinds == LETTER) & (around[2:] != LETTER)) + 1
    if "Σ" in joined or "İ" in joined:
        # The lower case of these depends on the end of the word, or is longer.
        words = [joined[a:b].lower() for a, b in zip(starts.tolist(), ends.tolist())]
    else:
        words = WORD.findall(joined.lower()) if (kinds == SINGLE).any() else joined.lower().split()
    owner = np.searchsorted(begins, starts, side="right") - 1
    return np.array(words, dtype=object), starts - begins[owner], ends - begins[owner], owner


def units(words: np.ndarray, owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, last word, digest) of the units of some texts, from the hashes of their words and the text of each."""
    n = len(words)
    begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    ends = np.r_[begins[1:], n]
    chosen = np.zeros(n + 1, bool)
    chosen[begins] = True
    pairs = mix(words[:-1] + mix(words[1:]))
    if len(pairs) >= NEIGHBOURS:
        near = np.lib.stride_tricks.sliding_window_view(pairs[::-1], NEIGHBOURS).argmin(axis=1)[::-1]
        at = np.arange(len(near)) + NEIGHBOURS - 1 - near
        inside = owner[: len(near)] == owner[NEIGHBOURS : NEIGHBOURS + len(near)]
        chosen[at[inside]] = True
    starts = np.flatnonzero(chosen[:n])
    text_end = ends[np.searchsorted(begins, starts, side="right") - 1]
    long = starts + least <= text_end
    starts, text_end = starts[long], text_end[long]
    places = np.r_[np.flatnonzero(chosen[:n]), n]
    stops = np.minimum(places[np.searchsorted(places, starts + least)], text_end)
    # Sums of words times powers of one odd number; dividing by the power at the start makes them the same at every place.
    power = np.cumprod(np.r_[np.uint64(1), np.full(n, POWER)])
    back = np.cumprod(np.r_[np.uint64(1), np.full(n, np.uint64(pow(int(POWER), -1, 1 << 64)))])
    sums = np.r_[np.uint64(0), np.cumsum(mix(words) * power[:n])]
    return starts, stops - 1, mix((sums[stops] - sums[starts]) * back[starts] + (stops - starts).astype(np.uint64))


def unit_digests(docs: DataFrame, least: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, start, end, digest, again) of every unit.

    ``start`` and ``end`` are character offsets; ``again`` marks units that came before in the same text.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.hash(text).alias("text_hash"), F.col(text).alias("text"))
    schema = StructType([
        rows.schema["doc_id"], StructField("text_hash", IntegerType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("digest", LongType()),
        StructField("again", BooleanType()),
    ])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, starts, ends, owner = split_words(part.column("text").to_pylist())
            if not len(words):
                continue
            with np.errstate(over="ignore"):
                first, last, digest = units(pd.util.hash_array(words, categorize=False), owner, least)
            text_of = owner[first]
            again = pd.DataFrame({"text": text_of, "digest": digest}).duplicated().to_numpy()
            ids = part.select(["doc_id", "text_hash"]).take(pa.array(text_of))
            offsets = pa.array(starts[first], pa.int32()), pa.array(ends[last], pa.int32())
            yield pa.RecordBatch.from_arrays([*ids.columns, *offsets, pa.array(digest.view(np.int64)), pa.array(again)], names=schema.names)

    return rows.mapInArrow(digests, schema)


def repeated_passages(docs: DataFrame, least: int = 25, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, start, end, first_doc_id) of every passage that came before.

    Occurrences rank by document id and offset, ids that are null last; the
    first is not returned. A passage of ``least`` words is found if it fills
    both texts or has about ``2 * NEIGHBOURS`` words more around it in common.
    Units that touch or overlap make one passage, and ``first_doc_id`` is the
    document that its beginning came first in. Rows that share an id rank the
    same, so what only they have in common stays in all of them.
    """
    found = unit_digests(docs, least, doc_id, text)
    # The units are cut twice rather than stored: they take more room than time.
    grouped = join_group_values(found, ["digest"], ["text_hash", "start"], F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("n"), where=F.col("n") > 1)
    later = grouped.where(F.col("again") | F.coalesce(F.col("doc_id") > F.col("first_doc_id"), F.col("first_doc_id").isNotNull()))
    first = F.when(F.col("again"), F.col("doc_id")).otherwise(F.col("first_doc_id"))
    repeats = later.select("doc_id", "text_hash", "start", "end", first.alias("first_doc_id"))
    # Runs of units within a document.
    order = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = repeats.withColumn("opens", F.when(F.col("start") <= before, 0).otherwise(1))
    runs = opened.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = runs.groupBy("doc_id", "text_hash", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first_doc_id", "start").alias("first_doc_id"))
    return merged.drop("run")


def cut_repeated_passages(docs: DataFrame, least: int = 25, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, removed) for every row of ``docs``: the text without the passages that came before.

    ``removed`` lists them in order with their offsets in the original text and
    the document where each came first. Texts without any, null and empty ones
    included, come back as they were.
    """
    span = F.struct("start", "end", "first_doc_id")
    removed = repeated_passages(docs, least, doc_id, text).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(span)).alias("removed"))
    removed = removed.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "removed")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    none = F.array().cast(removed.schema["removed"].dataType)
    joined = rows.join(removed, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.hash("text") == F.col("_hash")), "left")
    # The text between the end of each removed passage and the start of the next.
    froms = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    tos = F.concat(F.col("removed.start"), F.array(F.char_length("text")))
    rest = F.transform(F.arrays_zip(froms.alias("a"), tos.alias("b")), lambda x: F.substring(F.col("text"), x["a"] + 1, x["b"] - x["a"]))
    return joined.select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "")).alias("text"), F.coalesce("removed", none).alias("removed")
    )

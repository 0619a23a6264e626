"""Near duplicates by ProbMinHash sketches of weighted shingles.

Every distinct run of five words is an element that arrives again and again by
a Poisson process whose rate is its count in the text. Each arrival falls on
one of the sketch's components, and a component keeps the element that came
first. Two texts agree on a component with their probability Jaccard
similarity. Once every component of a text is taken, elements whose next
arrival comes later than all of them stop. Texts that repeat a shingle get a
second sketch with all rates 1, which agrees with the similarity of the sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from textcalc.llm.common import document_key, slices, stored
from textcalc.llm.components import components
from textcalc.operators.spread import join_group_values, per_slot, slot_of, slots_used

SHINGLE = 5
BANDS, ROWS = 20, 4
#: Up to this many 8-byte keys are broadcast; more are joined by a shuffle.
MAX_BROADCAST_KEYS = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hash, count) of the distinct shingles of each text, in order.

    A text of fewer than five words is one shingle; one without words has none.
    """
    padded = [w + [""] * (SHINGLE - len(w)) if w else w for w in texts]
    owner = np.repeat(np.arange(len(texts)), [len(w) for w in padded])
    if not len(owner):
        return owner, np.zeros(0, np.uint64), owner
    words = pd.util.hash_array(np.array([x for w in padded for x in w], dtype=object))
    n = len(words) - SHINGLE + 1
    runs = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        runs = mix(runs + words[i : i + n] + np.uint64(1))
    inside = owner[:n] == owner[SHINGLE - 1 :]
    owner, runs = owner[:n][inside], runs[inside]
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (runs[1:] != runs[:-1])])
    return owner[first], runs[first], np.diff(np.r_[first, len(runs)])


def sketch(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """ProbMinHash sketches, one row of ``size`` elements for each text; zeros for texts without elements."""
    first = np.full(texts * size, np.inf)
    kept = np.zeros(texts * size, np.uint64)
    time, arrival = np.zeros(len(element)), np.uint64(0)
    while len(element):
        arrival += np.uint64(0x9E3779B97F4A7C15)
        draw = mix(element + arrival)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weight
        place = owner * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = time == first[place]
        kept[place[won]] = element[won]
        latest = first.reshape(texts, size).max(axis=1)
        on = time < latest[owner]
        owner, element, weight, time = owner[on], element[on], weight[on], time[on]
    return kept.reshape(texts, size)


def banded(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every band of some sketches, and those of each band with the one before it."""
    kept = kept.reshape(len(kept), BANDS, ROWS)
    band = np.arange(BANDS, dtype=np.uint64)[None, :]
    for i in range(ROWS):
        band = mix(band + kept[:, :, i])
    return band, mix(band + mix(np.roll(band, 1, axis=1)))


def sketches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, key, row, node, shingles, bands, wide): ``row`` is unique, ``node`` a hash of the text's words, null without words.

    ``bands`` are hashes of 4 sketch components each, ``wide`` of 8 that start at the same place.
    Without repeated shingles the weighted and the plain sketch are the same, and a text has the bands of one.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), document_key(F.col(doc_id), F.col(text)).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    schema = StructType([
        rows.schema["doc_id"], rows.schema["key"], rows.schema["row"], StructField("node", BinaryType()), StructField("shingles", ArrayType(IntegerType())),
        StructField("bands", ArrayType(LongType())), StructField("wide", ArrayType(LongType())),
    ])

    def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for part in slices(batches, "text"):
                texts = [(t or "").lower().split() for t in part.column("text").to_pylist()]
                nodes = [hashlib.md5(" ".join(w).encode()).digest() if w else None for w in texts]
                owner, element, count = shingles(texts)
                weighted, wide_weighted = banded(sketch(owner, element, count, len(texts), BANDS * ROWS))
                repeats = np.bincount(owner[count > 1], minlength=len(texts)) > 0
                again = repeats[owner]
                plain, wide_plain = banded(sketch(owner[again], element[again], np.ones(again.sum()), len(texts), BANDS * ROWS))
                new = np.hstack([np.ones_like(plain, bool), repeats[:, None] & (plain != weighted)])
                band, wide = np.hstack([weighted, plain])[new], np.hstack([wide_weighted, wide_plain])[new]
                every = np.cumsum(new.sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("key"), part.column("row"), pa.array(nodes, pa.binary()),
                        lists(element.astype(np.uint32).view(np.int32), np.cumsum(np.bincount(owner, minlength=len(texts)))),
                        lists(band.view(np.int64), every), lists(wide.view(np.int64), every),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(hashed, schema)


def shingle_sets(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked``, a checkpointed table with distinct ids, with the shingles of each; few ids pick their rows before any are shuffled."""
    sets = rows.select(F.col("row").alias("id"), "shingles")
    return sets.join(F.broadcast(asked) if asked.count() <= MAX_BROADCAST_KEYS else asked.hint("merge"), "id")


def shared_bands(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """(id, band, wide, company) for every band that more than one text has; ``company`` counts the texts in all bands of a text."""
    bands = rows.select(F.col("row").alias("id"), F.arrays_zip("bands", "wide").alias("b")).join(copies.select("id").hint("merge"), "id")
    members = bands.select("id", F.explode("b").alias("b")).select("id", F.col("b.bands").alias("band"), F.col("b.wide").alias("wide"))
    shared = join_group_values(members, ["band"], ["id"], F.count(F.lit(1)).alias("n"), where=F.col("n") > 1).checkpoint()
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    return shared.drop("n").join(company.hint("merge"), "id").checkpoint()


def candidates(shared: DataFrame) -> DataFrame:
    """(a, b): each text with the centres of its buckets.

    A bucket holds the texts that share a band. Its centre is the text with
    the most company in all its buckets, since the source of many edited
    copies is closer to each than they are to each other. The narrower buckets
    of ``wide`` add a centre each. So pairs grow with the number of texts and
    not with the square of a bucket.
    """
    buckets = shared.select("id", "company", F.explode(F.array("band", "wide")).alias("bucket"))
    centred = join_group_values(buckets, ["bucket"], ["id"], F.max(F.struct("company", "id")).alias("centre")).select("id", F.col("centre.id").alias("centre"))
    return centred.where("id != centre").select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct()


def remaining_pairs(shared: DataFrame, roots: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """(a, b): all pairs that may be similar among the texts of buckets that hold more than one class.

    ``roots`` names the classes found so far. The shingles of a text are put
    in one order for all texts: first those that a single class holds, then
    the others from rare to frequent. Texts x and y with a similarity of t
    share t / (1 + t) * (|x| + |y|) shingles or more, so the first one they
    share leaves that many places after it in both. Only pairs that meet at
    such a shingle are returned, and no similar pair of two classes is left
    out. What all texts of a template share comes late and joins nothing.
    """
    classed = shared.select("id", "band").join(roots.hint("merge"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    classes = F.min("root").alias("low"), F.max("root").alias("high")
    several = F.col("low") != F.col("high")
    open_ = join_group_values(classed, ["band"], ["id"], *classes, where=several).select("id", "root").distinct().checkpoint()
    sets = shingle_sets(rows, open_).withColumn("shingles", F.array_distinct("shingles"))
    sets = sets.select("id", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    held = join_group_values(sets, ["shingle"], ["id"], *classes, F.count(F.lit(1)).alias("n"), where=several)
    held = held.groupBy("id", "root", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("held"))
    placed = held.select("id", "root", "size", (F.col("size") - F.size("held")).alias("before"), F.posexplode("held"))
    placed = placed.select("id", "root", "size", (F.col("before") + F.col("pos")).alias("place"), "col.shingle")
    # The slack covers rounding.
    placed = placed.where(F.col("place") <= (1 - least) * F.col("size") + 1e-6).checkpoint()

    longer = placed.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("id", "root", "size", "place")), slot_of("id"))
    shorter = placed.where(F.col("place") * (1 + least) <= (1 - least) * F.col("size") + 1e-6)
    shorter = shorter.join(per_slot(longer.groupBy("shingle").agg(slots_used())).hint("merge"), "shingle")
    common = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    return (
        shorter.join(longer.hint("merge"), ["shingle", "_slot"])
        .where((F.col("root") != F.col("root_b")) & (F.struct("size", "id") < F.struct("size_b", "id_b")))
        .where(common * (1 + least) >= least * (F.col("size") + F.col("size_b")) - 1e-6)
        .select(F.greatest("id", "id_b").alias("a"), F.least("id", "id_b").alias("b")).distinct()
    )


def joined_classes(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots``, a table of id and root, after the pairs a, b of ``links`` have joined some classes."""
    of = roots.select("id", F.col("root").alias("_root"))
    for end in ("a", "b"):
        links = links.join(of.withColumnRenamed("id", end).hint("merge"), end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
    merged = components(links).withColumnRenamed("node", "id").checkpoint()
    moved = roots.join(merged.select(F.col("id").alias("root"), F.col("root").alias("_new")).hint("merge"), "root", "left")
    return moved.select("id", F.coalesce("_new", "root").alias("root")).unionByName(merged.join(roots.hint("merge"), "id", "left_anti"))


def similar_pairs(pairs: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b), a checkpointed table, whose shingle sets have a Jaccard similarity of ``least`` or more."""
    sets = shingle_sets(rows, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()).checkpoint()
    # A centre's set goes to each of the slots that its pairs are dealt over.
    dealt = pairs
    for end, other in (("b", "a"), ("a", "b")):
        dealt = dealt.withColumn("_slot", slot_of(other))
        used = per_slot(pairs.withColumn("_slot", slot_of(other)).groupBy(end).agg(slots_used()))
        of = used.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"of_{end}")).hint("merge"), end)
        dealt = dealt.join(of.hint("merge"), [end, "_slot"]).drop("_slot")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return dealt.where(both >= least * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def near_copies(docs: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, key, class_id, class_size, kept) for every row of ``docs``.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of ``least`` or more; linked documents and exact copies form a
    class, named by its smallest id. ``kept`` marks that document, and of rows
    that repeat an id, all. Words are lower-cased and split at white space.
    Null and empty texts are in no class but their own.
    """
    rows = stored(sketches(docs, doc_id, text), "sketches")
    dealt = rows.select("doc_id", "key", "node", "row", slot_of("doc_id"))
    # Of equal texts, the one in the first row stands for all.
    first = F.min("row").alias("id"), F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    copies = dealt.where(F.col("node").isNotNull()).groupBy("node").agg(*first, slots_used()).checkpoint()
    shared = shared_bands(rows, copies)
    roots = components(similar_pairs(candidates(shared).checkpoint(), rows, least)).withColumnRenamed("node", "id").checkpoint()
    more = similar_pairs(remaining_pairs(shared, roots, rows, least).checkpoint(), rows, least).checkpoint()
    if not more.isEmpty():
        roots = joined_classes(roots, more).checkpoint()

    classed = copies.join(roots.hint("merge"), "id", "left").select(
        "id", F.col("node").alias("_node"), F.coalesce("root", "id").alias("_root"), "_first", "_n", F.col("_slots").alias("_used")
    )
    named = join_group_values(classed, ["_root"], ["id"], F.min("_first").alias("class_id"), F.sum("_n").alias("class_size"))
    named = per_slot(named.select(F.col("_node").alias("node"), "class_id", "class_size", F.col("_used").alias("_slots")))
    return dealt.join(named.hint("merge"), ["node", "_slot"], "left").select(
        "doc_id",
        "key",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("bigint").alias("class_size"),
        F.coalesce("class_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )

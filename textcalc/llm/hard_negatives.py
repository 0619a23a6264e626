"""Hard negatives: rows of another label that score close to, but safely below, an anchor's positives.

Vectors are packed into the leaves of an R-tree by sorting and tiling. The
smallest box around a leaf gives, coordinate by coordinate, the least and the
greatest inner product that any of its vectors can have with an anchor. Leaves
wait in a queue by that greatest product. One is passed over for every anchor
whose score window it lies outside of, or whose last kept score it can't reach.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textcalc.llm.common import stored

#: Vectors in a leaf, and those that one task packs.
LEAF, PACKED = 256, 8192
#: Anchors that are sent to all tasks at a time.
BLOCK = 20_000
LEAVES = "label long, ids array<long>, vectors array<long>"
FOUND = "query long, id long, score long"


class Queries(NamedTuple):
    """Anchors, and for each query the number of its anchor and its window of scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def tiles(vectors: np.ndarray, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Cut rows into tiles of up to ``size``: slabs along the coordinate that varies most, then the same in each slab."""
    if len(rows) <= size:
        yield rows
        return
    axis = vectors[rows].var(axis=0).argmax()
    leaves = -(-len(rows) // size)
    slabs = max(2, int(np.ceil(leaves**0.5)))
    for slab in np.array_split(rows[np.argsort(vectors[rows, axis], kind="stable")], slabs):
        yield from tiles(vectors, slab, size)


def pack(rows: DataFrame, count: int) -> DataFrame:
    """The leaves of the tree; each holds vectors of one label."""
    dealt = rows.repartitionByRange(max(1, -(-count // PACKED)), "label", F.get("vector", F.lit(0)), "id")

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pylist([], schema)]).combine_chunks()
        if not held.num_rows:
            return
        ids, labels = (held.column(c).to_numpy() for c in ("id", "label"))
        vectors = held.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        for label in np.unique(labels):
            found = list(tiles(vectors, np.flatnonzero(labels == label), LEAF))
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(found), pa.int64()), pa.array([ids[t] for t in found]), pa.array([vectors[t].ravel() for t in found])],
                names=["label", "ids", "vectors"],
            )

    schema = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64()))])
    return stored(dealt.mapInArrow(leaves, LEAVES), "leaves")


def search(leaves: list[tuple[int, np.ndarray, np.ndarray]], queries: Queries, same_label: bool, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of the ``most`` best rows of each query among some leaves; equal scores go by id.

    A row is no match for an anchor with its own id.
    """
    n = len(queries.anchor)
    kept = np.zeros((0,), np.int64), np.zeros((0,), np.int64), np.zeros((0,), np.int64)
    if not n:
        return kept
    least = np.full(n, -np.inf)
    up, down = np.maximum(queries.vectors, 0), np.minimum(queries.vectors, 0)
    fits, reach, queue = [], [], []
    for i, (label, _, vectors) in enumerate(leaves):
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        top, bottom = (up @ high + down @ low)[queries.anchor], (up @ low + down @ high)[queries.anchor]
        fits.append(((queries.labels == label) == same_label)[queries.anchor] & (top >= queries.low) & (bottom <= queries.high))
        reach.append(top)
        if fits[i].any():
            heapq.heappush(queue, (-top[fits[i]].max(), i))
    while queue:
        _, i = heapq.heappop(queue)
        asked = np.flatnonzero(fits[i] & (reach[i] >= least))
        if not len(asked):
            continue
        _, ids, vectors = leaves[i]
        anchors, of = np.unique(queries.anchor[asked], return_inverse=True)
        scores = (queries.vectors[anchors] @ vectors.T)[of]
        good = (scores >= np.maximum(queries.low, least)[asked, None]) & (scores <= queries.high[asked, None])
        good &= ids[None, :] != queries.ids[queries.anchor[asked], None]
        query, row = np.nonzero(good)
        query, id_, score = (np.r_[old, new] for old, new in zip(kept, (asked[query], ids[row], scores[query, row].astype(np.int64))))
        order = np.lexsort((id_, -score, query))
        query, id_, score = query[order], id_[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = tuple(x[rank < most] for x in (query, id_, score))
        last = query[rank == most - 1]
        least[last] = score[rank == most - 1]
    return kept


def best(leaves: DataFrame, queries: Queries, same_label: bool, most: int) -> DataFrame:
    """(query, id, score, rank) over all leaves."""
    sent = leaves.sparkSession.sparkContext.broadcast(queries)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [(label, np.array(ids.values), np.array(vectors.values, dtype=float).reshape(len(ids), -1)) for label, ids, vectors in zip(batch.column("label").to_pylist(), batch.column("ids"), batch.column("vectors"))]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in search(held, sent.value, same_label, most)], names=["query", "id", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return leaves.mapInArrow(find, FOUND).withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    vec_id: str = "vec_id", vector: str = "vector", label: str = "label", block: int = BLOCK,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` marks.

    Scores are inner products of integer vectors; equal ones go by the smaller
    id. An anchor's positives are the best other rows of its label. For each,
    the best rows of other labels count whose score lies between the two
    percentages of ``window`` of the positive's. Products must stay below 2^53.

    Rows with a null id, label, vector or component take no part, nor do
    empty vectors and those shorter than the longest one. A row is no partner of rows with its
    own id. Repeated rows count as they come; an empty table gives no rows.

    Anchors are a share of the table, so they are sent to all tasks in blocks
    of about ``block``, each of which passes over the whole tree.
    """
    spark = rows.sparkSession
    usable = rows.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull()) & F.col(label).isNotNull() & F.col(vec_id).isNotNull())
    named = F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("vector")
    usable = usable.select(*named, is_anchor.alias("asks"))
    count, longest = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    usable = usable.where(F.size("vector") == F.lit(longest))
    leaves = pack(usable.drop("asks"), count)
    anchors = stored(usable.where("asks").drop("asks").dropDuplicates(["id"]), "anchors")
    blocks = max(1, -(-anchors.count() // block))
    parts = []
    for i in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).orderBy("id").toArrow()
        if not part.num_rows:
            continue
        ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
        vectors = part.column("vector").combine_chunks().flatten().to_numpy().astype(float).reshape(len(ids), -1)
        every = np.arange(len(ids))
        no_limit = np.full(len(ids), np.inf)
        near = best(leaves, Queries(ids, labels, vectors, every, -no_limit, no_limit), True, positives).toArrow()
        anchor, positive, score = (near.column(c).to_numpy() for c in ("query", "id", "score"))
        low, high = -(-window[0] * score // 100), window[1] * score // 100
        found = best(leaves, Queries(ids, labels, vectors, anchor, low, high), False, negatives)
        asked = spark.createDataFrame(pa.table({"query": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
        parts.append(stored(found.join(F.broadcast(asked), "query").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ), "negatives"))
    if not parts:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result

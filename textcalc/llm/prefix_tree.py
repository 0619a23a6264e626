"""The tree of conversation beginnings, and what sharing them saves.

Conversations that start with the same turns share a path from the root. An
Euler tour enters every node once and leaves it once after its whole subtree,
so the values of a subtree are the difference of two running sums along the
tour. The tour is a linked list: tasks first follow the links among their own
arcs, then only the arcs that links from elsewhere lead to are left to rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textcalc.llm.common import stored
from textcalc.operators.spread import join_dealt

#: Arcs that one task follows at a time, about 64 bytes each.
PER_TASK = 500_000
NODE = ["depth", "one", "two"]
ARCS = "conv long, place long, next_conv long, next_place long, leaves long, saved long"


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, one, two, up_one, up_two, chars) for every beginning of every conversation, the empty one included.

    ``one`` and ``two`` are 128 bits that name the turns so far: the exclusive
    or of hashes that hold each turn with its place. ``up_*`` name the
    beginning that is a turn shorter.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("depth", F.row_number().over(order))
    hashed = placed.select(
        "conv_id", "turn", "role", "text", "depth", F.char_length("text").cast("long").alias("chars"),
        F.xxhash64("depth", "role", "text").alias("own_one"), F.xxhash64(F.lit("second"), "depth", "role", "text").alias("own_two"),
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hashed.withColumn("one", F.bit_xor("own_one").over(so_far)).withColumn("two", F.bit_xor("own_two").over(so_far))
    up = F.col("one").bitwiseXOR(F.col("own_one")).alias("up_one"), F.col("two").bitwiseXOR(F.col("own_two")).alias("up_two")
    none, nothing = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("depth"), none.alias("one"), none.alias("two"), nothing.alias("up_one"), nothing.alias("up_two"), none.alias("chars")
    )
    return roots.unionByName(running.select("conv_id", "depth", "one", "two", *up, "chars"))


def end_digests(beginnings: DataFrame) -> DataFrame:
    """(depth, one, two, ends_sha256): the digest of the ids of all conversations that end at a node.

    Ids stream through the digest in order, so a node where a third of all
    conversations end takes one task's time but no memory.
    """
    last = F.max(F.struct("depth", "one", "two")).alias("last")
    ends = beginnings.groupBy("conv_id").agg(last).select("last.*", "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, conv in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id"))):
                if key == node:
                    digest.update(f",{conv}".encode())
                else:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(str(conv).encode())
            if done:
                yield rows(done)
        if node is not None:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=[*NODE, "ends_sha256"])

    return ends.mapInArrow(digest, "depth int, one long, two long, ends_sha256 string")


def tree_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, parent_conv_id, n_convs, n_children, chars, ends_sha256) for every node, named by its smallest member and depth."""
    beginnings = prefixes(turns, conversations).checkpoint()
    shared = F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    nodes = beginnings.groupBy(*NODE, "up_one", "up_two", "chars").agg(*shared).checkpoint()
    above = (F.col("depth") - 1).alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two")
    below = nodes.where("depth > 0").select(*above, F.col("conv_id").alias("child"))
    children = below.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    parents = join_dealt(below, nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id")), NODE, ["child"])
    parents = parents.select(F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), "parent_conv_id")
    return (
        nodes.join(children.hint("merge"), NODE, "left").join(end_digests(beginnings).hint("merge"), NODE, "left")
        .join(parents.hint("merge"), ["conv_id", "depth"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "chars", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    )


def tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as arcs with links and values: ``place`` is twice the depth on the way in, and one more on the way out.

    Children are visited in 64 runs of ids, so that no task has to sort all
    children of one node.
    """
    family = ["parent_conv_id", "depth"]
    members = nodes.where("depth > 0").select(*family, "conv_id", F.pmod(F.floor(F.col("conv_id") / 4096), F.lit(64)).alias("run"))
    following = members.select("conv_id", "depth", F.lead("conv_id").over(Window.partitionBy(*family, "run").orderBy("conv_id")).alias("next")).where("next IS NOT NULL")
    runs = members.groupBy(*family, "run").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
    between = runs.select(F.col("last").alias("conv_id"), "depth", F.lead("first").over(Window.partitionBy(*family).orderBy("run")).alias("next")).where("next IS NOT NULL")
    eldest = runs.groupBy(*family).agg(F.min(F.struct("run", "first")).alias("eldest"))
    eldest = eldest.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), F.col("eldest.first").alias("child"))
    linked = nodes.join(following.unionByName(between).hint("merge"), ["conv_id", "depth"], "left").join(eldest.hint("merge"), ["conv_id", "depth"], "left")
    in_, out = F.col("depth").cast("long") * 2, F.col("depth").cast("long") * 2 + 1
    zero = F.lit(0).cast("long")
    leaf = F.when(F.col("child").isNull(), 1).otherwise(0).cast("long")
    enter = F.struct(
        in_.alias("place"), F.coalesce("child", "conv_id").alias("next_conv"), F.when(F.col("child").isNull(), out).otherwise(in_ + 2).alias("next_place"),
        leaf.alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    leave = F.struct(
        out.alias("place"), F.coalesce("next", "parent_conv_id").alias("next_conv"),
        F.when(F.col("next").isNotNull(), in_).when(F.col("depth") > 0, out - 2).alias("next_place"), zero.alias("leaves"), zero.alias("saved"),
    )
    return linked.select(F.col("conv_id").alias("conv"), F.explode(F.array(enter, leave)).alias("arc")).select("conv", "arc.*")


def followed(arcs: pd.DataFrame) -> pd.DataFrame:
    """Arcs with the values from each to the last one that links among them reach, and the link that leads on from there.

    ``entry`` marks the arcs that none of the others leads to.
    """
    ids = pd.MultiIndex.from_arrays([arcs["conv"], arcs["place"]])
    outside = pd.MultiIndex.from_arrays([arcs["next_conv"].fillna(0).astype("int64"), arcs["next_place"].fillna(-1).astype("int64")])
    after = ids.get_indexer(outside)
    entry = np.ones(len(arcs), bool)
    entry[after[after >= 0]] = False
    last, leaves, saved = np.arange(len(arcs)), arcs["leaves"].to_numpy().copy(), arcs["saved"].to_numpy().copy()
    on = np.flatnonzero(after >= 0)
    while len(on):
        to = after[on]
        last[on], leaves[on], saved[on], after[on] = last[to], leaves[on] + leaves[to], saved[on] + saved[to], after[to]
        on = on[after[on] >= 0]
    onward = arcs[["next_conv", "next_place"]].iloc[last].reset_index(drop=True)
    return pd.DataFrame({"conv": arcs["conv"], "place": arcs["place"], **onward, "leaves": leaves, "saved": saved, "entry": entry})


def sums_to_end(arcs: DataFrame, per_task: int = PER_TASK) -> DataFrame:
    """``arcs``, a stored linked list, with the sums of ``leaves`` and ``saved`` from each arc to the end of the list."""
    count = arcs.count()
    tasks = max(1, -(-count // per_task))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            kinds = {pa.int64(): pd.Int64Dtype()}
            found = followed(pa.Table.from_batches(held).to_pandas(types_mapper=kinds.get).astype({c: "int64" for c in ("conv", "place", "leaves", "saved")}))
            yield from pa.Table.from_pandas(found, preserve_index=False).to_batches(max_chunksize=100_000)

    dealt = arcs.repartitionByRange(tasks, "conv", "place") if tasks > 1 else arcs.coalesce(1)
    jumped = stored(dealt.mapInArrow(follow, ARCS + ", entry boolean"), "tour")
    if tasks == 1:
        return jumped.drop("entry")
    entries = stored(jumped.where("entry").drop("entry"), "tour")
    if 2 * entries.count() <= count:
        ranked = sums_to_end(entries, per_task)
    else:
        ranked = doubled(entries)
    ahead = ranked.select(F.col("conv").alias("next_conv"), F.col("place").alias("next_place"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    done = jumped.where("next_place IS NULL").drop("entry")
    rest = join_dealt(jumped.where("next_place IS NOT NULL").drop("entry"), ahead, ["next_conv", "next_place"], ["conv", "place"])
    nothing = F.lit(None).cast("long")
    return done.unionByName(rest.select(
        "conv", "place", nothing.alias("next_conv"), nothing.alias("next_place"),
        (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved"),
    ))


def doubled(arcs: DataFrame) -> DataFrame:
    """The same sums by joins alone, for links that mostly lead from task to task; each pass doubles how far an arc sees."""
    while not arcs.where("next_place IS NOT NULL").isEmpty():
        ahead = arcs.select(
            F.col("conv").alias("next_conv"), F.col("place").alias("next_place"), F.col("next_conv").alias("then_conv"), F.col("next_place").alias("then_place"),
            F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"),
        )
        arcs = stored(arcs.join(ahead.hint("merge"), ["next_conv", "next_place"], "left").select(
            "conv", "place", F.col("then_conv").alias("next_conv"), F.col("then_place").alias("next_place"),
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
        ), "tour")
    return arcs


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, per_task: int = PER_TASK) -> DataFrame:
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_chars, ends_sha256) for every shared or single beginning.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    count in the order of ``turn``, null first, then of role and text, and
    repeated rows are turns of their own. Null roles and texts are empty.
    ``conversations`` lists the conv_ids to count, so that those without turns
    end at the root; by default, those of ``turns``. Rows without a conv_id are
    left out, and an empty table gives no rows.

    A node is named by its smallest member and its depth. ``saved_chars`` sums
    over its subtree the characters of each last turn times the members but one.
    """
    turns = turns.where("conv_id IS NOT NULL")
    conversations = turns if conversations is None else conversations.where("conv_id IS NOT NULL")
    nodes = stored(tree_nodes(turns, conversations), "nodes")
    sums = sums_to_end(stored(tour(nodes), "tour"), per_task)
    sign = F.when(F.col("place") % 2 == 0, 1).otherwise(-1)
    inside = sums.groupBy(F.col("conv").alias("conv_id"), F.floor(F.col("place") / 2).cast("int").alias("depth")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_chars")
    )
    return nodes.join(inside.hint("merge"), ["conv_id", "depth"]).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"
    )

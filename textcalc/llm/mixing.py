"""Mixing sources to target weights by Pareto order sampling of whole documents."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcalc.llm.common import document_key

#: Sources are a catalogue that the driver holds; a longer one raises an error.
MAX_SOURCES = 100_000
#: Documents of a source are ordered in this many steps, each by its own task.
STEPS = 4096
#: Documents may stop entering once a source misses no more than this share of its target.
CLOSE = 0.001
#: So many documents on each side of a source's limit are chosen anew in the end.
SETTLED = 6
#: Words are runs of anything but ASCII white space.
GAPS = r"[\x20\x09-\x0D]+"


def weighted_targets(sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, take the ``weights`` in turn and
    together get ``share`` times all words. A target stops at ``most`` times
    its source's size, and the others share the excess by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_ = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets = share * sum(sizes.values()), dict.fromkeys(order, 0.0)
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if w * unit >= most * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in open_.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            del open_[s]
    return targets


def mix_sources(
    docs: DataFrame,
    targets: Callable[[dict[str | None, int]], dict[str | None, float]] = weighted_targets,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: str = "mix",
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken, _key) for every row of ``docs``.

    ``size`` counts the words of a text (0 for null). Each source first gives
    as many whole copies of every document as its target holds. For the rest,
    every document has a chance of inclusion that grows with its size. Documents
    enter in the order of their random odds divided by the odds of that chance,
    and one that is larger than what is still missing is passed over. At last,
    the ``SETTLED`` that entered last and as many that come next are chosen
    anew, so that the source comes as close to its target as they allow.

    Draws come from a hash of the id, the text and ``seed``, so reruns agree.
    Rows equal in id and text are taken together. A source without words
    gives nothing.
    """
    spark = docs.sparkSession
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\v\f\r"))
    words = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, GAPS)))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        words.cast("bigint").alias("size"),
        document_key(F.col(doc_id), F.col(text)).alias("_key"),
    ).checkpoint()

    counts = rows.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("docs")).limit(MAX_SOURCES + 1).collect()
    if len(counts) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    wanted = targets({r["source"]: r["n"] for r in counts})
    plan, missing = [], {}
    for name, n, held in counts:
        whole = int(wanted[name] // n) if n else 0
        missing[name] = float(wanted[name] - whole * n) if n else 0.0
        odds = missing[name] / (n - missing[name]) if missing[name] else 1.0
        plan.append((name, n, float(wanted[name]), whole, odds, n / held))
    plans = spark.createDataFrame(plan, "_source string, source_size bigint, target double, _whole bigint, _chance double, _mean double")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "_key"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    by_size = F.col("_chance") * 2 * F.col("size") / (F.col("size") + F.col("_mean"))
    ranked = (
        rows.join(F.broadcast(plans), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_odds", F.when(F.col("size") > 0, draw / (1 - draw) / by_size))
        .withColumn("_step", F.floor(F.col("_odds") / (1 + F.col("_odds")) * STEPS).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "_whole", "_odds", "_step", "_key", F.lit(False).alias("_in"))
    )
    while True:
        ranked, taken = _entered(ranked, missing)
        missing = {s: gap - taken.get(s, 0) for s, gap in missing.items()}
        if not taken or all(missing[s] <= CLOSE * wanted[s] for s in taken):
            break
    settled = _settled(ranked, missing).select("_key", F.col("source").alias("_source"), F.col("_now"))
    same = (ranked["_key"] == settled["_key"]) & ranked["source"].eqNullSafe(settled["_source"])
    copies = F.col("_whole") + F.coalesce("_now", "_in").cast("int")
    return ranked.join(settled.hint("merge"), same, "left").select(
        "doc_id", "source", "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"), ranked["_key"],
    )


def _by_source(spark: SparkSession, values: dict[str | None, float]) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(s, float(v)) for s, v in values.items()], "_of string, _missing double"))


def _entered(ranked: DataFrame, missing: dict[str | None, float]) -> tuple[DataFrame, dict[str | None, int]]:
    """``ranked`` after documents that fit entered in order, up to the first that overshoots, and the words they brought."""
    open_ = ranked.join(_by_source(ranked.sparkSession, missing), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    open_ = open_.withColumn("_fits", F.when(~F.col("_in") & (F.col("size") <= F.col("_missing")), F.col("size")).otherwise(0))
    # Words before each step, then an exact running sum inside the steps.
    steps = open_.groupBy("source", "_step").agg(F.sum("_fits").alias("_words"))
    up_to = F.sum("_words").over(Window.partitionBy("source").orderBy("_step"))
    steps = steps.select(F.col("source").alias("_of"), F.col("_step").alias("_at"), (up_to - F.col("_words")).alias("_before"))
    same_step = F.col("source").eqNullSafe(F.col("_of")) & F.col("_step").eqNullSafe(F.col("_at"))
    running = F.sum("_fits").over(Window.partitionBy("source", "_step").orderBy("_odds", "_key"))
    enters = (F.col("_fits") > 0) & (F.col("_before") + running <= F.col("_missing"))
    entered = open_.join(steps, same_step).withColumn("_new", enters).drop("_of", "_at", "_before", "_fits", "_missing").checkpoint()
    taken = {s: n for s, n in entered.where("_new").groupBy("source").agg(F.sum("size")).collect()}
    return entered.withColumn("_in", F.col("_in") | F.col("_new")).drop("_new"), taken


def _settled(ranked: DataFrame, missing: dict[str | None, float]) -> DataFrame:
    """(source, _key, _now) for the documents on both sides of each source's limit: whether they are in after all."""
    border = ranked.where("size > 0").select("source", "_key", "size", "_in", "_odds")
    last = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("_odds"), "_key"))
    first = F.row_number().over(Window.partitionBy("source").orderBy("_odds", "_key"))
    sides = [border.where(side).withColumn("_n", n).where(F.col("_n") <= SETTLED) for side, n in (("_in", last), ("NOT _in", first))]
    near = sides[0].unionByName(sides[1]).join(_by_source(ranked.sparkSession, missing), F.col("source").eqNullSafe(F.col("_of")))

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_odds", "_key"])
        sizes, was = group["size"].to_numpy(), group["_in"].to_numpy(bool)
        choices = np.array(list(itertools.product([False, True], repeat=len(sizes))))
        off = np.abs(choices @ sizes - (sizes[was].sum() + group["_missing"].iloc[0]))
        best = np.lexsort(((choices != was).sum(axis=1), off))[0]
        return group[["source", "_key"]].assign(_now=choices[best])

    return near.where("_missing > 0").groupBy("source").applyInPandas(settle, "source string, _key string, _now boolean")

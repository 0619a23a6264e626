"""Equi-joins whose left side has very frequent keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 32


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``lookup`` on ``key``, each key spread over ``PARTS`` tasks.

    The rows of one key go to different tasks by a hash of their ``by`` column,
    and every row of ``lookup`` goes to all of them. So ``lookup`` should be a
    small side, such as the terms of search queries, and ``by`` should differ
    among the rows of a frequent key. For a lookup as large as a vocabulary,
    ``join_group_values`` and ``join_dealt`` copy each key only where it is used.
    """
    left = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    right = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return left.join(right, [key, "_part"], how).drop("_part")


def dealt_out(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` over as many tasks as the session gives to a shuffle, by a hash of ``by``.

    Adaptive execution merges partitions that are small when compressed. Use
    this for rows that a later join multiplies, so that many tasks share them.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *by)


def in_small_tasks(rows: DataFrame, most: int, *keys: str | Column) -> DataFrame:
    """``rows`` over so many tasks that each gets about ``most`` of them, equal ``keys`` in one task.

    An aggregation holds the groups of a task in memory, so this bounds it
    however large the table and its files are. The rows are counted first,
    which for a stored table takes only the footers of its files.
    """
    return rows.repartition(max(1, math.ceil(rows.count() / most)), *keys)


#: About so many lines are counted in one task.
LINES_PER_TASK = 25_000


def lines_in_small_tasks(lines: DataFrame) -> DataFrame:
    """Lines of documents over tasks of bounded size, for counting terms per document.

    Neighbouring lines stay together, as they share terms, but not all of a long document.
    """
    return in_small_tasks(lines, LINES_PER_TASK, "doc_path", F.floor(F.col("line_no") / 1000))


#: The rows of a frequent key are dealt over this many slots.
SLOTS = 64


def slot_of(*identity: str) -> Column:
    """The slot of a row, from columns that differ between the rows of a group."""
    return F.pmod(F.xxhash64(*identity), F.lit(SLOTS)).cast("int").alias("_slot")


def slots_used() -> Column:
    """Aggregate: a bit mask of the slots that the rows of a group use."""
    return F.bit_or(F.expr("shiftleft(1L, _slot)")).alias("_slots")


def per_slot(groups: DataFrame) -> DataFrame:
    """One copy of each group's row for every slot in its mask, so a rare key has few."""
    used = F.expr(f"filter(sequence(0, {SLOTS - 1}), i -> (shiftright(_slots, i) & 1L) = 1L)")
    return groups.withColumn("_slot", F.explode(used)).drop("_slots")


def join_group_values(rows: DataFrame, keys: list[str], identity: list[str], *values: Column, where: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Join to each row the aggregates ``values`` of its group; groups that fail ``where`` go.

    Aggregates combine on the map side, and the rows of a group meet them
    under up to ``SLOTS`` join keys, so a group that holds a third of all rows
    is handled by many tasks. Rows with a null key are not joined. Groups are
    merged, not broadcast: jobs with many such joins would otherwise pile up
    broadcasts on the driver.

    ``tasks``, in proportion to the number of rows, is how many tasks join them
    at least, which bounds what each holds. They look the groups up in a hash
    table rather than sort their rows; as groups are copied only where they are
    used, the table never has more entries than the task has rows.
    """
    dealt = rows.withColumn("_slot", slot_of(*identity))
    groups = dealt.groupBy(*keys).agg(*values, slots_used())
    if where is not None:
        groups = groups.where(where)
    if tasks:
        return dealt.repartition(tasks, *keys, "_slot").join(per_slot(groups).hint("shuffle_hash"), [*keys, "_slot"]).drop("_slot")
    return dealt.join(per_slot(groups).hint("merge"), [*keys, "_slot"]).drop("_slot")


def join_dealt(rows: DataFrame, lookup: DataFrame, keys: list[str], identity: list[str]) -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row for each key; the rows of a frequent key meet it in up to ``SLOTS`` tasks."""
    dealt = rows.withColumn("_slot", slot_of(*identity))
    used = dealt.groupBy(*keys).agg(slots_used())
    return dealt.join(per_slot(lookup.join(used.hint("merge"), keys)).hint("merge"), [*keys, "_slot"]).drop("_slot")

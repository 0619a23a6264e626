"""Hard negatives against all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from textcalc.llm import hard_negatives as mining


def brute_force(rows):
    found = set()
    for a, x, label in rows:
        if a % 5:
            continue
        scored = [(-sum(p * q for p, q in zip(x, y)), b, other) for b, y, other in rows if b != a]
        for positive, p, _ in sorted(r for r in scored if r[2] == label)[:5]:
            fitting = sorted(r for r in scored if r[2] != label and 50 * -positive <= 100 * -r[0] <= 95 * -positive)
            found |= {(a, p, i + 1, n, -positive, -score) for i, (score, n, _) in enumerate(fitting[:3])}
    return found


@pytest.mark.parametrize("block", [mining.BLOCK, 20])
def test_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "LEAF", 8)
    monkeypatch.setattr(mining, "PACKED", 100)
    rng = random.Random(4)
    centres = [[rng.randint(-40, 40) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.randint(-20, 20) for c in centres[i % 5]], rng.choice([0, 0, 0, 1, 2])) for i in range(300)]
    rows += [(i, centres[0], i % 2) for i in range(300, 340)]
    odd = [(1000, None, 1), (1005, [1, 2, None, 4, 5, 6], 1), (1010, [1, 2, 3, 4, 5, 6], None), (None, [1] * 6, 1), (1015, [1, 2], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<int>, label int, rank string")
    got = mining.hard_negatives(table, F.col("vec_id") % 5 == 0, block=block).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(rows)


def test_tables_without_rows_or_anchors(spark):
    table = spark.createDataFrame([(1, [1, 2], 0)], "vec_id long, vector array<int>, label int")
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mining.hard_negatives(table, F.lit(False)).count() == 0
    assert mining.hard_negatives(table, F.lit(True)).count() == 0

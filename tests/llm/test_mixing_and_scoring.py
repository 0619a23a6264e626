"""Source mixing, shards and the language model on small rows."""

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textcalc.llm import language_model as lm
from textcalc.llm.mixing import mix_sources, weighted_targets
from textcalc.llm.sharding import assign_shards


def test_targets_share_out_the_excess():
    targets = weighted_targets({"b": 100, "a": 100, None: 1000})
    assert targets == {"a": 200.0, "b": 200.0, None: 1400.0}


def test_mix_meets_its_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (i % 50), ["a", "b", None][i % 3], "x") for i in range(900)] + [(1, None, "a", "x"), (2, "  \t", "none", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix_sources(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs).collect()))
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.taken == r.copies * r.size <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_meets_targets_with_few_and_uneven_texts(spark):
    rows = [(f"long{k}", "w " * n) for k in range(8) for n in [1000] + [10] * 100]
    rows += [(f"odd{k}", "w " * n) for k in range(8) for n in (900, 400, 350, 220, 130, 90, 70, 45, 31, 17, 11, 5)]
    docs = spark.createDataFrame([(i, t, s, "x") for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string, copies string")
    got = mix_sources(docs, targets=lambda sizes: {s: n / 2 for s, n in sizes.items()}).collect()
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)


def test_long_texts_have_the_better_chances(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('w ', IF(id % 2 = 0, 30, 10)) AS text", "'s' AS source")
    got = mix_sources(docs, targets=lambda sizes: {s: n / 4 for s, n in sizes.items()}).where("copies = 1").groupBy("size").count().collect()
    count = {r["size"]: r["count"] for r in got}
    # Odds of 1 to 3 and sizes of 3 to 1 around the mean of 20.
    assert 1.3 < count[30] / count[10] < 2.2


def test_shards_keep_equal_texts_together(spark):
    rows = [(i, "t" * (i * 7 % 101)) for i in range(1000)] + [(1, None), (1, None), (None, "x")]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=5).collect()
    slots, sizes, places = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        places[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(got) == len(rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1100 and all(len(p) == 1 for p in places.values())
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("stretch", [256, 3])
def test_likelihood_equals_the_sum_over_all_state_paths(monkeypatch, stretch):
    monkeypatch.setattr(lm, "STRETCH", stretch)
    rng = np.random.default_rng(1)
    model = lm.HiddenMarkov(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(5), 3).T)
    texts = [rng.integers(0, 5, n).astype(np.int32) for n in (1, 4, 7, 2)]

    def every_path(text):
        total = 0
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]]
            for i, state in enumerate(path):
                p *= model.emit[text[i], state] * (model.move[path[i - 1], state] if i else 1)
            total += p
        return np.log10(total)

    assert np.allclose(lm.log_likelihood(model, pa.array(texts, pa.list_(pa.int32()))), [every_path(t) for t in texts])


def test_model_beats_token_shares_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    kinds = [[f"{k}{i}" for i in range(20)] for k in "ab"]
    rows = [(i, " ".join(rng.choice(kinds[i % 2], 60))) for i in range(400)] + [(400, None), (401, ""), (410, "Unseen words")]
    got = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 == 0).collect()
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert len(got) == 403 and sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    unseen = next(r for r in got if r.doc_id == 410)
    assert (unseen.n_tokens, unseen.n_known) == (3, 1)

"""The whole way from raw documents to shards, and contamination against brute force."""

import random
import re

import corpus_pipeline
from textcalc.llm.contamination import contamination

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "lu", "te") for b in ("ran", "sol", "vek", "dim", "pur", "nag")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, scratch):
    rng = random.Random(4)
    # Made-up texts: the insults are common ones, the rest is filler.
    toxic = {i: f"you are such a stupid idiot, you {prose(rng, 20)}" for i in range(0, 300, 3)}
    clean = {i: f"what a calm morning {prose(rng, 60)}" for i in range(300) if i % 3}
    passage = prose(rng, 20)
    copies = {i: clean[1] + f" edit{i}" for i in range(400, 420)}
    quoting = {500: passage + " " + prose(rng, 40)}
    odd = {600: None, 601: ""}
    texts = toxic | clean | copies | quoting | odd
    rows = [(i, t, None if i % 7 == 0 else "en", ["web", "books", None][i % 2 if i < 600 else 2], None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == set(texts) - set(toxic)
    family = {1, *copies}
    assert left[1] - family - set(odd) == set(clean) - {1} | {500} and len(left[1] & family) == 1
    assert left[2] == left[1] - {500}

    shards = corpus_pipeline.run(spark, scratch).collect()
    times = [r.doc_id for r in shards]
    assert set(times) <= left[2] and max(map(times.count, set(times))) <= 2
    for shard in {r.shard for r in shards}:
        slots = sorted(r.slot for r in shards if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)
    few = ["a", "B", "c1", "é", "dd"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(few, k=rng.randrange(60)))) for i in range(150)]
    items = [(i, " ".join(rng.choices(few, k=rng.choice([0, 1, 2, 3, 5, 6, 9])))) for i in range(25)]

    def cut(text):
        return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]

    expected = {}
    for doc, text in docs:
        words, hit, found = cut(text), set(), set()
        for item, passage in items:
            asked = cut(passage)
            n = min(len(asked), 5)
            windows = [asked[s : s + n] for s in range(len(asked) - n + 1)] if n else []
            for at in range(len(words)):
                if any(words[at : at + n] == w for w in windows):
                    hit |= set(range(at, at + n))
                    found.add(str(item))
        expected[doc] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), size=5)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == expected

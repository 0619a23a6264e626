"""Toxicity scores from boosted trees over dense features of a text, with isotonic calibration.

Labelled documents are dealt into folds by a hash of their id: two teach the
lexicon, one the trees and one the calibration, so that each step sees how the
one before does on texts that it has not learned from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from textcalc.llm.common import document_key, slices

#: Common insults of English, German, French and Spanish; training adds to them.
INSULTS = (
    "asshole bastard clown disgusting dumb fool idiot loser moron pathetic scum stupid trash worthless "
    "abschaum arschloch blödmann depp dumm dummkopf idiotisch trottel versager "
    "abruti connard crétin débile imbécile minable ordure raté salaud "
    "basura cretino estúpido imbécil inútil patético tonto tarado"
).split()
#: Second-person words of the same languages.
YOU = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre usted ustedes ti tus".split()
#: Digits and signs that stand in for letters.
DISGUISES = bytes.maketrans(b"013457@$!", b"oieastasi")
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BLANKS = bytes.maketrans(MARKS, b" " * len(MARKS))
STEM = 4
NEAR = 5


def terms(words: set[bytes]) -> set[bytes]:
    """Whole words and, marked by a hyphen, the first bytes of longer ones."""
    return words | {w[:STEM] + b"-" for w in words if len(w) > STEM}


def features(text: str | None, lexicon: dict[bytes, float]) -> list[float]:
    """Ten figures on a whole text; all 0 for an empty one."""
    raw = (text or "").encode()
    words = raw.decode().lower().encode().translate(BLANKS).split()
    if not words:
        return [0.0] * 10
    found = [(i, max(lexicon.get(w, 0.0), lexicon.get(w[:STEM] + b"-", 0.0) if len(w) > STEM else 0.0)) for i, w in enumerate(words)]
    hits = [(i, weight) for i, weight in found if weight]
    you = {j for i, w in enumerate(words) if w in _YOU for j in range(i - NEAR, i + NEAR + 1)} if hits else set()
    plain = raw.lower()
    disguised = sum(w in lexicon for w in plain.translate(DISGUISES, b"*.-_").split()) if plain.translate(None, b"013457@$!*_") != plain else 0
    capitals = sum(map(raw.count, _CAPITALS))
    marks = len(raw) - len(raw.translate(None, MARKS))
    return [
        sum(weight for _, weight in hits) / (len(words) + 20),
        math.log1p(sum(weight for _, weight in hits)),
        max((weight for _, weight in hits), default=0.0),
        float(len({words[i] for i, _ in hits})),
        sum(i in you for i, _ in hits) / (len(hits) + 1),
        capitals / len(raw),
        marks / len(raw),
        raw.count(b"!") / len(words),
        max(disguised - len(hits), 0) / len(words),
        math.log1p(len(words)),
    ]


_YOU = {w.encode() for w in YOU}
_CAPITALS = [bytes([c]) for c in range(65, 91)]


def learn_lexicon(labelled: DataFrame, size: int) -> dict[bytes, float]:
    """Terms that mark toxic texts, weighted by the log odds of holding them.

    Takes the ``size`` terms with most evidence among those in at least three
    toxic texts; common insults weigh 3 at least.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            every: Counter = Counter()
            toxic: Counter = Counter()
            for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                own = terms(set((text or "").lower().encode().translate(BLANKS).split()))
                every.update(own)
                if label:
                    toxic.update(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(every.keys(), pa.binary()), pa.array([toxic[t] for t in every], pa.int64()), pa.array(every.values(), pa.int64())], names=["term", "toxic", "n"]
            )

    n_toxic, n = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    counts = labelled.select("text", "label").mapInArrow(counted, "term binary, toxic bigint, n bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (n - n_toxic + 1))
    best = counts.where("toxic >= 3").withColumn("odds", odds).where("odds > 1.5").orderBy(F.desc(F.col("toxic") * F.col("odds")), "term").limit(size)
    learned = {bytes(r["term"]): r["odds"] for r in best.collect()}
    return learned | {w.encode(): max(3.0, learned.get(w.encode(), 0.0)) for w in INSULTS}


def with_features(rows: DataFrame, lexicon: dict[bytes, float]) -> DataFrame:
    """Replace the column ``text`` by a vector ``features``."""
    schema = rows.drop("text").schema.add("figures", ArrayType(DoubleType()))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            figures = pa.array([features(t, lexicon) for t in part.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*part.drop_columns(["text"]).columns, figures], names=schema.names)

    return rows.mapInArrow(measured, schema).withColumn("features", array_to_vector("figures")).drop("figures")


def toxicity(
    docs: DataFrame, labels: DataFrame, held_out: Column, max_training_rows: int = 20_000, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """(doc_id, key, held_out, score, predicted) for every row of ``docs``.

    ``score`` is the chance from 0 to 1 that the text is toxic, and
    ``predicted`` is 1 from 0.5 on. Only the text counts. The model learns from
    ``labels`` (doc_id and 0 or 1) of documents that are not ``held_out``, and
    from at most about ``max_training_rows`` of them, chosen by a hash; rows
    without a label are ignored, and an id with several labels takes the
    highest. If a fold lacks toxic or clean texts, every text gets the share of
    toxic ones. Null texts count as empty.
    """
    key = document_key(F.col(doc_id), F.col(text)).alias("key")
    rows = docs.select(F.col(doc_id).alias("doc_id"), key, F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    judged = labels.groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(F.col(label).cast("int")).alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    share = max_training_rows / max(judged.count(), 1)
    draw = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(1_000_000))
    chosen = F.broadcast(judged.where(draw < min(share, 1.0) * 1_000_000))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    taught = rows.where(~F.col("held_out")).join(chosen, "doc_id").select("text", F.col("label").cast("double").alias("label"), fold.alias("fold")).checkpoint()

    seen = {(r["fold"] if r["fold"] > 1 else 0, r["label"]): r["n"] for r in taught.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(seen) < 6:
        toxic, every = sum(n for (_, y), n in seen.items() if y), sum(seen.values())
        scored = rows.drop("text").withColumn("score", F.lit(toxic / every if every else 0.0))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    lexicon = learn_lexicon(taught.where("fold < 2"), size=2000)
    measured = with_features(taught.where("fold >= 2"), lexicon).checkpoint()
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7, subsamplingRate=0.8).fit(measured.where("fold = 2"))

    def chance(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("chance", vector_to_array("probability")[1])

    # Most clean texts get the same chance; each chance counts once, weighted by its texts.
    judgements = chance(measured.where("fold = 3")).groupBy("chance").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("texts"))
    curve = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score", weightCol="texts").fit(judgements)
    scored = curve.transform(chance(with_features(rows, lexicon)).select("doc_id", "key", "held_out", "chance"))
    return scored.select("doc_id", "key", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

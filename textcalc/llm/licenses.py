"""Licence notices in documents: a trained paragraph classifier, confirmed by comparison with known notices.

Everything runs on DataFrame expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textcalc.llm.license_notices import NOTICES, OTHER

FAMILIES = sorted(NOTICES)
#: Classes of the model are places in FAMILIES; the one after them means "no licence".
NONE = len(FAMILIES)


def words(paragraph: Column) -> Column:
    return F.array_remove(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), "")


def paragraphs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, line, paragraph): the lines of every text, counted from 0."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("line", "paragraph"))


def train(ordinary: DataFrame, most: int) -> tuple[PipelineModel, float]:
    """(model, least probability) from the known notices and ``ordinary``, the (doc_id, line, paragraph) without notices.

    Notices are learned whole and by halves, ordinary language from ``most``
    paragraphs at most, which a hash picks from the whole table. The least
    probability for a family is the one that 99 in 100 of all other ordinary
    paragraphs stay below, and 0.5 at least. One in three is never learned,
    so that small tables have others too.
    """
    spark = ordinary.sparkSession
    known = []
    for label, notices in enumerate([*(NOTICES[f] for f in FAMILIES), OTHER]):
        for notice in notices:
            w = notice.split()
            known += [(float(label), " ".join(part)) for part in (w, w[: len(w) * 2 // 3], w[len(w) // 3 :])]
    notices = spark.createDataFrame(known, "label double, paragraph string").withColumn("words", words(F.col("paragraph")))
    kept_back = F.pmod(F.xxhash64("paragraph"), F.lit(3)) == 0
    learned = ordinary.where(~kept_back).orderBy(F.xxhash64("doc_id", "line", "paragraph")).limit(most).select("paragraph").checkpoint()
    others = ordinary.select("paragraph").join(F.broadcast(learned.distinct()), "paragraph", "left_anti")
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    counts = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(pairs.transform(notices))
    rows = notices.unionByName(learned.select(F.lit(float(NONE)).alias("label"), "paragraph", words(F.col("paragraph")).alias("words")))
    fitted = LogisticRegression(regParam=0.002, elasticNetParam=0.5, maxIter=60).fit(counts.transform(pairs.transform(rows)))
    model = PipelineModel([pairs, counts, fitted])
    best = F.array_max(F.slice(vector_to_array("probability"), 1, NONE))
    level = model.transform(others.select(words(F.col("paragraph")).alias("words"))).agg(F.percentile_approx(best, 0.99)).first()[0]
    return model, max(0.5, level or 0.0)


def licenses(docs: DataFrame, ordinary_paragraphs: int = 2000, least_overlap: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, line, family, probability, overlap, paragraph) of every licence notice in ``docs``.

    A paragraph is a line. ``family`` is the model's if its ``probability`` is
    high enough and the paragraph shares at least ``least_overlap`` of its word
    pairs, or of those of a known notice of that family. A paragraph that fails
    only the comparison counts as "unknown". Texts without notices, null and
    empty ones included, give no rows; repeated rows give theirs again.

    The model learns ordinary language from at most ``ordinary_paragraphs``
    lines of the documents that hold no word of licensing.
    """
    every = paragraphs(docs, doc_id, text)
    ordinary = every.where(~F.col("paragraph").rlike(r"(?i)licen[cs]|copyright|\bcc\b|\bgpl\b|rights reserved|public domain"))
    model, level = train(ordinary, ordinary_paragraphs)

    chances = F.slice(vector_to_array("probability"), 1, NONE)
    scored = model.transform(every.withColumn("words", words(F.col("paragraph")))).select("doc_id", "line", "paragraph", "pairs", chances.alias("chances"))
    found = scored.withColumn("probability", F.array_max("chances")).where(F.col("probability") >= level)
    notices = docs.sparkSession.createDataFrame([(i, n) for i, f in enumerate(FAMILIES) for n in NOTICES[f]], "class int, notice string")
    pairs = NGram(n=2, inputCol="words", outputCol="known").transform(notices.withColumn("words", words(F.col("notice"))))
    templates = pairs.groupBy("class").agg(F.collect_list("known").alias("templates"))

    def overlap(template: Column) -> Column:
        least = F.greatest(F.least(F.size(F.array_distinct("pairs")), F.size(F.array_distinct(template))), F.lit(1))
        return F.size(F.array_intersect("pairs", template)) / least

    compared = found.withColumn("class", F.array_position("chances", F.col("probability")).cast("int") - 1).join(F.broadcast(templates), "class")
    names = F.array(*(F.lit(f) for f in FAMILIES))
    return compared.withColumn("overlap", F.array_max(F.transform("templates", overlap))).select(
        "doc_id", "line", F.when(F.col("overlap") >= least_overlap, names[F.col("class")]).otherwise("unknown").alias("family"), "probability", "overlap", "paragraph"
    )

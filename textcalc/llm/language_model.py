"""A hidden Markov language model of whole texts.

Latent states stand for kinds of text, such as languages or registers. Each
frequent token has an emission of its own; the rest share classes by their
ending, and within a class a token keeps its smoothed share of the corpus. So
the model covers every token, while its size has a bound.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from textcalc.llm.common import slices, stored

#: The end of a text counts as a token; no word holds a space.
END = b" "
#: Tokens above one part in 2**17 of the corpus go to every task, at most 2**17 of them.
TABLE = 1 << 17
#: Tokens above one part in 2**15 have an emission of their own.
OWN = 1 << 15
ENDINGS = 1024
SMOOTHING = 0.1
#: Texts are worked through in stretches of this many tokens, many at a time.
STRETCH = 256
#: Texts are worked through together up to this many tokens, which bounds a task's memory whatever their lengths.
TOKENS_AT_ONCE = 300_000


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A to Z lower-cased, then the end."""
    return [*(text or "").encode().lower().split(), END]


def ending(token: bytes) -> int:
    return zlib.crc32(token[-3:]) % ENDINGS


def count_tokens(docs: DataFrame) -> DataFrame:
    """(token, n) over the column ``text``; tasks sum up before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                counts.update(tokens(text))
            if len(counts) > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["token", "n"])
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["token", "n"])

    return docs.select("text").mapInArrow(counted, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The frequent tokens and the token classes; ``log`` values have base 10."""

    index: dict[bytes, int]  # frequent tokens
    log_share: np.ndarray  # of each frequent token
    code: np.ndarray  # its class
    log_mass: np.ndarray  # of each class
    scale: float  # what smoothed counts are divided by
    total: int  # training tokens


def vocabulary(counts: DataFrame) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scale = total + SMOOTHING * (distinct + 1)
    frequent = sorted((-r["n"], bytes(r["token"])) for r in counts.where(F.col("n") * TABLE > total).collect())
    n = np.array([-c for c, _ in frequent], dtype=float)
    share = (n + SMOOTHING) / scale
    own = int((n * OWN > total).sum())
    code = np.array([i if i < own else own + ending(t) for i, (_, t) in enumerate(frequent)], dtype=np.int32)
    # Every class of endings has room for one token that was never seen.
    mass = np.r_[share[:own], np.full(ENDINGS, SMOOTHING / scale)]
    by_ending = F.pmod(F.crc32(F.expr("substring(token, -3)")), F.lit(ENDINGS)).cast("int")
    rest = counts.where(F.col("n") * OWN <= total).groupBy(by_ending.alias("e")).agg(F.sum(F.col("n") + SMOOTHING).alias("n"))
    for r in rest.collect():
        mass[own + r["e"]] += r["n"] / scale
    return Vocabulary({t: i for i, (_, t) in enumerate(frequent)}, np.log10(share), code, np.log10(mass), scale, total)


def encode(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """``docs`` (row, doc_id, held_out, text) with its tokens as classes.

    ``base`` and ``n_known`` cover the frequent tokens, ``within`` is the log
    share of all tokens within their classes as far as it is known here, and
    ``rare`` lists the tokens whose counts must be looked up.
    """
    schema = StructType([
        *docs.drop("text").schema.fields, StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base", DoubleType()),
        StructField("within", DoubleType()), StructField("codes", ArrayType(IntegerType())), StructField("rare", ArrayType(BinaryType())),
    ])
    own = len(known.log_mass) - ENDINGS

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within = known.log_share - known.log_mass[known.code]
        for part in slices(batches, "text"):
            columns: list[list] = [[] for _ in range(6)]
            for text in part.column("text").to_pylist():
                words = tokens(text)
                at = np.array([known.index.get(w, -1) for w in words])
                seen = at[at >= 0]
                rare = [words[i] for i in np.flatnonzero(at < 0)]
                codes = np.empty(len(at), np.int32)
                codes[at >= 0] = known.code[seen]
                codes[at < 0] = [own + ending(w) for w in rare]
                inside = within[seen].sum() - known.log_mass[codes[at < 0]].sum()
                for column, value in zip(columns, (len(words), len(seen), float(known.log_share[seen].sum()), float(inside), codes, rare)):
                    column.append(value)
            made = [pa.array(c, field.type) for c, field in zip(columns, pa.schema([("", pa.int64()), ("", pa.int64()), ("", pa.float64()), ("", pa.float64()), ("", pa.list_(pa.int32())), ("", pa.list_(pa.binary()))]))]
            yield pa.RecordBatch.from_arrays([*part.drop_columns(["text"]).columns, *made], names=schema.names)

    return docs.mapInArrow(encoded, schema)


@dataclass
class HiddenMarkov:
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # classes x states

    @staticmethod
    def initial(mass: np.ndarray, states: int) -> HiddenMarkov:
        """States that differ at random from the corpus and tend to stay."""
        emit = mass[:, None] * np.exp(np.random.default_rng(7).normal(0, 0.5, (len(mass), states)))
        move = np.full((states, states), 0.02 / max(states - 1, 1))
        np.fill_diagonal(move, 0.98)
        return HiddenMarkov(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(0))


@dataclass
class Stretches:
    """Stretches of texts, longest first, with their tokens ordered by place: all first tokens, all second ones and so on."""

    codes: np.ndarray
    bounds: np.ndarray  # tokens of place t lie between bounds[t] and bounds[t + 1]
    text: np.ndarray  # the text of each stretch
    nth: np.ndarray  # its number within the text
    texts: int

    @staticmethod
    def of(lists: pa.ListArray) -> Stretches:
        codes, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        pieces = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), pieces)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = (np.cumsum(sizes) - sizes)[text] + nth * STRETCH
        length = np.minimum(STRETCH, sizes[text] - nth * STRETCH)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        active = np.searchsorted(-length, -np.arange(length[0]), side="left")
        at = np.concatenate([start[:n] + t for t, n in enumerate(active)])
        return Stretches(codes[at], np.r_[0, np.cumsum(active)], text[order], nth[order], len(sizes))


def expected_counts(model: HiddenMarkov, lists: pa.ListArray) -> np.ndarray:
    """Baum-Welch counts of emissions, moves and starts, stacked by rows.

    For training, a stretch starts like a text of its own.
    """
    of = Stretches.of(lists)
    states, b = len(model.start), of.bounds
    emit = model.emit[of.codes]
    forward, scale = np.empty_like(emit), np.empty((len(emit), 1))
    one = np.ones((states, 1))
    now = np.broadcast_to(model.start, (b[1], states))
    for t in range(len(b) - 1):
        here = slice(b[t], b[t + 1])
        now = np.multiply(now[: b[t + 1] - b[t]] @ model.move if t else now, emit[here], out=forward[here])
        np.matmul(now, one, out=scale[here])
        now /= scale[here]
    emit /= scale
    moves = np.zeros((states, states))
    after = np.ones((b[1], states))
    for t in range(len(b) - 2, -1, -1):
        here, n = slice(b[t], b[t + 1]), b[t + 1] - b[t]
        forward[here] *= after[:n]
        if t:
            coming = np.multiply(emit[here], after[:n], out=emit[here])
            # What lies before is still free of what comes after it.
            moves += forward[b[t - 1] : b[t - 1] + n].T @ coming
            np.matmul(coming, model.move.T, out=after[:n])
    emitted = np.stack([np.bincount(of.codes, forward[:, k], len(model.emit)) for k in range(states)], axis=1)
    return np.vstack([emitted, moves * model.move, forward[: b[1]].sum(0)])


def log_likelihood(model: HiddenMarkov, lists: pa.ListArray) -> np.ndarray:
    """The exact log10 probability of each list of classes, by the scaled forward recursion.

    The recursion is a product of matrices, so the stretches of long texts are
    multiplied side by side and then joined.
    """
    of = Stretches.of(lists)
    states, b = len(model.start), of.bounds
    emit = model.emit[of.codes]
    product = np.broadcast_to(np.eye(states), (b[1], states, states)).copy()
    logs = np.zeros(b[1])
    for t in range(len(b) - 1):
        n = b[t + 1] - b[t]
        moved = (product[:n].reshape(-1, states) @ model.move).reshape(n, states, states)
        if t == 0:
            moved[of.nth == 0] = np.eye(states)
        moved *= emit[b[t] : b[t + 1], None, :]
        if t % 8 == 7 or t == len(b) - 2:
            scale = moved.sum((1, 2))
            moved /= scale[:, None, None]
            logs[:n] += np.log10(scale)
        product[:n] = moved
    result = np.bincount(of.text, logs, of.texts)
    state = np.broadcast_to(model.start, (of.texts, states)).copy()
    for i in range(of.nth.max() + 1):
        part = np.flatnonzero(of.nth == i)
        joined = (state[of.text[part]][:, None, :] @ product[part])[:, 0]
        total = joined.sum(1)
        state[of.text[part]] = joined / total[:, None]
        result[of.text[part]] += np.log10(total)
    return result


def train(encoded: DataFrame, mass: np.ndarray, states: int, passes: int) -> HiddenMarkov:
    """Fit by ``passes`` rounds of Baum-Welch over all rows; tasks add up their counts before the shuffle."""
    model = HiddenMarkov.initial(mass, states)
    names = [f"s{k}" for k in range(states)]
    for _ in range(passes):

        def counted(batches: Iterator[pa.RecordBatch], model: HiddenMarkov = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(model.emit) + states + 1, states))
            for part in slices(batches, "codes", TOKENS_AT_ONCE):
                total += expected_counts(model, part.column("codes"))
            rows = np.flatnonzero(total.sum(1))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), *(pa.array(total[rows, k], pa.float32()) for k in range(states))], names=["at", *names])

        summed = encoded.select("codes").mapInArrow(counted, "at int, " + ", ".join(f"{s} float" for s in names))
        counts = np.zeros((len(mass) + states + 1, states))
        for r in summed.groupBy("at").agg(*(F.sum(s) for s in names)).collect():
            counts[r[0]] = r[1:]
        emit = counts[: len(mass)] + mass[:, None]
        move = counts[len(mass) : -1] + 1e-3
        start = counts[-1] + 1e-3
        model = HiddenMarkov(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def score_texts(docs: DataFrame, held_out: Column, states: int = 4, passes: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from the rows that are not ``held_out``. ``n_known``
    counts the tokens that training rows hold. ``base_score`` is the log10
    probability of a text under smoothed token shares alone, ``score`` that
    under the model. A null text counts as empty: it has one token, its end.
    Without training rows every token is unseen.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"),
    )
    counts = stored(count_tokens(rows.where(~F.col("held_out"))), "tokens")
    known = vocabulary(counts)
    encoded = stored(encode(rows, known), "encoded")
    model = train(encoded.where(~F.col("held_out")), 10.0**known.log_mass, states, passes)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "codes", TOKENS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([*part.drop_columns(["codes"]).columns, pa.array(log_likelihood(model, part.column("codes")))], names=names.names)

    plain = encoded.drop("rare", "codes")
    names = StructType([*plain.schema.fields, StructField("classes", DoubleType())])
    scores = encoded.select(*plain.columns, "codes").mapInArrow(scored, names)
    share = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / known.scale)
    looked_up = (
        encoded.select("row", F.explode("rare").alias("token"))
        .join(counts, "token", "left")
        .groupBy("row").agg(F.sum(share).alias("rare_base"), F.count("n").alias("rare_known"))
    )
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    return scores.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("bigint").alias("train_tokens"),
        (F.col("base") + rare_base).alias("base_score"),
        (F.col("classes") + F.col("within") + rare_base).alias("score"),
    )

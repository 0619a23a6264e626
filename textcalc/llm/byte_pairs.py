"""Byte-pair encoding of texts of any length, and decoding.

A text is cut into pieces that many tasks encode at once. Most cuts fall where
the tokenizer starts a new word anyway, and the encodings just follow each
other. A run without such a place (letters without spaces, a million blanks)
is cut inside a word. There the encodings meet in a tree: two neighbours are
joined by encoding a window of tokens around the cut anew, and the window grows
until its first and last tokens are the ones that both sides had. Two tokens
that may follow each other once may do so anywhere, so the result is the
encoding of the whole.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from textcalc.llm.common import slices

#: Code points of a piece; longer texts are shared by several tasks.
PIECE = 16_384
#: Bytes of pieces encoded at once. For pieces cut inside a word the tokenizer keeps words, places and masks of each token, far more than its id.
AT_ONCE = 500_000
#: How byte-level tokenizers part a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word always ends between these two characters, whatever surrounds them.
WORD_END = regex.compile(
    r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}])(?=\p{N})|(?<=\s)(?=\s\S)"
)


class Part(NamedTuple):
    """The ids of a stretch of text, and how many of them its first and last word take."""

    ids: list[int] | np.ndarray
    head: int
    tail: int


@lru_cache(2)
def load(path: str) -> Tokenizer:
    """The byte-level tokenizer in a file, with one thread for each task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 for itself, the rest in order from U+0100 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(2)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of every token id; ids that the vocabulary lacks have none."""
    tokenizer, byte = load(path), byte_of_character()
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    learned = {i: bytes(map(byte.__getitem__, token)) for token, i in tokenizer.get_vocab().items() if i not in added}
    return defaultdict(bytes, learned | added)


@lru_cache(2)
def encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the same vocabulary that returns nothing but ids, in about a quarter of the time.

    It merges the pair with the smallest id first, so ids must follow the order of the merges.
    """
    tokenizer = load(path)
    parts, named = json.loads(tokenizer.to_str()), tokenizer.get_added_tokens_decoder()
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in parts["model"]["merges"]]
    words = parts["pre_tokenizer"] or {}
    if (
        parts["normalizer"]
        or (words.get("type"), words.get("use_regex"), words.get("add_prefix_space")) != ("ByteLevel", True, False)
        or any(t.lstrip or t.rstrip or t.single_word for t in named.values())
        or (np.diff([parts["model"]["vocab"][token] for token in merged]) <= 0).any()
    ):
        raise ValueError(f"{path} is no plain byte-level tokenizer")
    ranks = {token: i for i, token in token_bytes(path).items() if i not in named}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={t.content: i for i, t in named.items()})


def encode_whole(path: str, texts: list[str]) -> list[np.ndarray]:
    """The ids of texts that neither start nor end inside a word."""
    encode = encoder(path).encode_to_numpy
    return [encode(text, allowed_special="all").astype(np.int32) for text in texts]


def cuts(text: str, size: int, special: list[str]) -> list[tuple[int, bool]]:
    """(start, joined) of the pieces of a text; ``joined`` marks pieces that start inside a word.

    Tokens that the vocabulary names in full, such as the end of a text, are never cut.
    """
    found, start = [(0, False)], 0
    named = regex.compile("|".join(map(regex.escape, special))) if special else None
    longest = max(map(len, special), default=0)
    while len(text) - start > size:
        at, inside = start + size, True
        reach = 16
        # Word ends are near the limit as a rule; only runs without any are searched up to half a piece back.
        while inside and reach < size:
            reach *= 2
            for m in WORD_END.finditer(text, start + size - min(reach, size) // 2, start + size + 2):
                # A blank before a named token ends no word.
                if m.start() <= start + size and not (text[m.start()].isspace() and text[m.start() - 1].isspace() and text.startswith(tuple(special), m.start() + 1)):
                    at, inside = m.start(), False
        # An apostrophe that starts a piece would take the letters behind it as in "it's".
        if inside and (text[at] == "'" or not _same_kind(text[at - 1], text[at])):
            at -= 1
        for m in named.finditer(text, max(at - longest, 0), at + longest) if named else ():
            if m.start() < at < m.end():
                at, inside = m.start(), False
        found.append((at, inside))
        start = at
    return found


def _same_kind(a: str, b: str) -> bool:
    return all(bool(regex.match(kind, a)) == bool(regex.match(kind, b)) for kind in (r"\s", r"\p{L}", r"\p{N}"))


def encode_pieces(tokenizer: Tokenizer, texts: list[str]) -> list[Part]:
    """The parts of texts that may start or end inside a word."""
    parts = []
    for encoded in tokenizer.encode_batch(texts, add_special_tokens=False):
        ids, words = encoded.ids, encoded.word_ids
        head = next((i for i, w in enumerate(words) if w != words[0]), len(ids))
        tail = next((i for i, w in enumerate(reversed(words)) if w != words[-1]), len(ids))
        parts.append(Part(ids, head, tail))
    return parts


def join(tokenizer: Tokenizer, left: Part, right: Part) -> Part:
    """Two neighbours whose cut lies inside a word; the window around it doubles until both sides agree."""
    a, b = left.ids[len(left.ids) - left.tail :], right.ids[: right.head]
    reach = 4
    while True:
        before, after = a[-reach:], b[:reach]
        window = [t.id for t in tokenizer.model.tokenize("".join(map(tokenizer.id_to_token, before + after)))]
        if (len(before) == len(a) or window[0] == before[0]) and (len(after) == len(b) or window[-1] == after[-1]):
            break
        reach *= 2
    middle = a[: len(a) - len(before)] + window + b[len(after) :]
    return Part(
        left.ids[: len(left.ids) - left.tail] + middle + right.ids[right.head :],
        len(middle) if left.tail == len(left.ids) else left.head,
        len(middle) if right.head == len(right.ids) else right.tail,
    )


def concatenate(tokenizer: Tokenizer, parts: list[tuple[Part, bool]]) -> list[int]:
    """The ids of a whole text from its pieces in order, each with whether it starts inside a word."""
    runs: list[list[Part]] = []
    for part, joined in parts:
        if joined:
            runs[-1].append(part)
        else:
            runs.append([part])
    ids: list[int] = []
    for run in runs:
        while len(run) > 1:
            run = [join(tokenizer, *run[i : i + 2]) if i + 1 < len(run) else run[i] for i in range(0, len(run), 2)]
        ids += run[0].ids
    return ids


def encode_texts(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", piece: int = PIECE) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: the token ids of its whole text, none for null and empty texts.

    ``path`` names the file of a byte-level tokenizer, which every task reads;
    other kinds are refused.
    Texts over ``piece`` code points are encoded in pieces by different tasks,
    and one task then puts the ids of a text together. Repeated rows come back
    as often as they are there.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ids, doc = ArrayType(IntegerType()), rows.schema["doc_id"]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = encode_whole(path, part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    short = rows.where(F.char_length("text") <= piece).mapInArrow(whole, StructType([doc, StructField("ids", ids)]))

    named = StructType([doc, StructField("key", StringType()), StructField("n", IntegerType()), StructField("joined", BooleanType()), StructField("torn", BooleanType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = [t.content for t in load(path).get_added_tokens_decoder().values()]
        for part in slices(batches, "text"):
            row, n, joined, torn, texts = [], [], [], [], []
            for i, t in enumerate(part.column("text").to_pylist()):
                starts = cuts(t, piece, special)
                row += [i] * len(starts)
                n += range(len(starts))
                starts_inside = [inside for _, inside in starts]
                joined += starts_inside
                torn += [a or b for a, b in zip(starts_inside, starts_inside[1:] + [False])]
                texts += [t[a:b] for (a, _), b in zip(starts, [at for at, _ in starts[1:]] + [len(t)])]
            of = part.select(["doc_id", "key"]).take(pa.array(row, pa.int64()))
            pieces = pa.RecordBatch.from_arrays([*of.columns, pa.array(n, pa.int32()), pa.array(joined, pa.bool_()), pa.array(torn, pa.bool_()), pa.array(texts, pa.string())], names=[*named.names, "text"])
            yield from slices(iter([pieces]), "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(path)
        for part in slices(batches, "text", AT_ONCE):
            texts, torn = part.column("text").to_pylist(), part.column("torn").to_pylist()
            # Only pieces that share a word with a neighbour must tell how far it reaches.
            shared = iter(encode_pieces(tokenizer, [text for text, t in zip(texts, torn) if t]))
            others = iter(encode_whole(path, [text for text, t in zip(texts, torn) if not t]))
            parts = [next(shared) if t else Part(next(others), 0, 0) for t in torn]
            ends = [pa.array([getattr(p, c) for p in parts], pa.int32()) for c in ("head", "tail")]
            columns = [part.column(c) for c in (*named.names, "copies")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([p.ids for p in parts], pa.list_(pa.int32())), *ends], names=encoded.names)

    def put_together(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("n")
        parts = [(Part(list(i), h, t), j) for i, h, t, j in zip(pieces["ids"], pieces["head"], pieces["tail"], pieces["joined"])]
        return pieces[["doc_id", "copies"]].head(1).assign(ids=[concatenate(load(path), parts)])

    # Only rows equal in id and text share a key, so their pieces are equal too.
    key = F.concat_ws("/", F.col("doc_id").cast("string"), F.sha2("text", 256)).alias("key")
    pieces = rows.where(F.char_length("text") > piece).select("doc_id", key, "text").mapInArrow(split, StructType([*named, StructField("text", StringType())]))
    pieces = pieces.groupBy(*named.names, "text").agg(F.count(F.lit(1)).alias("copies"))
    counts = [StructField(c, IntegerType()) for c in ("head", "tail")]
    encoded = StructType([*named, StructField("copies", LongType()), StructField("ids", ids), *counts])
    joined = pieces.mapInArrow(encode, encoded).groupBy("key").applyInPandas(put_together, StructType([doc, encoded["copies"], encoded["ids"]]))
    again = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    return short.unionByName(joined.select("doc_id", "ids", again).drop("_copy"))


def decode_ids(encoded: DataFrame, path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the text of each row's token ids in a column ``decoded``; no ids give an empty text, null gives null.

    Bytes that are no valid UTF-8 become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        known = token_bytes(path)
        # One row's ids at a time: as Python numbers they take eight times the room.
        return pa.array([b"".join(map(known.__getitem__, i.values.to_pylist())).decode(errors="replace") if i.is_valid else None for i in column], pa.string())

    return encoded.withColumn("decoded", decode(ids))

"""Encoding in pieces equals the encoding of whole texts."""

import os
import random

import pytest

from textcalc.llm.byte_pairs import concatenate, cuts, decode_ids, encode_pieces, encode_texts, encode_whole, load

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
END = "<|endoftext|>"


def whole(text):
    return load(PATH).encode(text, add_special_tokens=False).ids


def in_pieces(text, size):
    starts = cuts(text, size, [END])
    ends = [at for at, _ in starts[1:]] + [len(text)]
    assert all(b - a <= size for (a, _), b in zip(starts, ends))
    parts = encode_pieces(load(PATH), [text[a:b] for (a, _), b in zip(starts, ends)])
    return concatenate(load(PATH), list(zip(parts, [inside for _, inside in starts])))


@pytest.mark.parametrize("size", [32, 100])
def test_pieces_of_odd_texts_join_exactly(size):
    rng = random.Random(size)
    runs = ["a", "abcab", "the", "7", "!", "'", "'s", " ", "  ", "\n", "\t ", "é", "漢字", "😀", "e\u0301", END, " " + END, "\u00a0", "don't", "_x", "١"]
    for _ in range(1500):
        text = "".join(rng.choice(runs) * rng.choice([1, 1, 2, 3, 40, 90]) for _ in range(rng.randint(1, 9)))
        assert in_pieces(text, size) == whole(text), repr(text)


def test_long_random_letters_join_exactly():
    rng = random.Random(1)
    for letters in ("ab", "etaoinshr", "漢字仮名交"):
        text = "".join(rng.choices(letters, k=20_000))
        assert in_pieces(text, 300) == whole(text)


def test_whole_texts_around_every_kind_of_character():
    texts = [f"a{c}b 1{c}2 !{c}{END} {c}{c} 's{c}" for c in map(chr, [*range(0x3100), *range(0xFB00, 0xFFFF, 3), *range(0x10000, 0x1FFFF, 41)])]
    texts += [" " * 16_384, " " * 16_383 + "x", "x" * 16_384, "\n" * 16_383 + "é", "漢" * 16_384]
    assert [ids.tolist() for ids in encode_whole(PATH, texts)] == [e.ids for e in load(PATH).encode_batch(texts, add_special_tokens=False)]


def test_any_ids_decode_as_the_tokenizer_does(spark):
    rng = random.Random(3)
    rows = [(i, rng.choices([*range(256), 50_256, *rng.sample(range(50_256), 40)], k=30)) for i in range(300)] + [(300, []), (301, None), (302, [60_000, 64])]
    got = decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), PATH).collect()
    assert {r.doc_id: r.decoded for r in got} == {i: None if ids is None else load(PATH).decode(ids, skip_special_tokens=False) for i, ids in rows}


def test_texts_come_back_from_their_ids(spark):
    texts = [None, "", "A text.", "word " * 300, "x" * 5000, " " * 700 + "end", f"one{END}two " * 90, "漢字" * 900]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x" * 5000, "clash"), (4, "x" * 5000, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_ids(encode_texts(docs, PATH, piece=256), PATH).collect()
    expected = [(i, whole(t or ""), t or "") for i, t, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert encode_texts(docs.limit(0), PATH).count() == 0

"""Passages within lines, against a search for common runs of words."""

import random

from textcalc.llm.repeated_passages import WORD, cut_repeated_passages, repeated_passages, split_words

SCHEMA = "doc_id bigint, text string, removed string, digest string"


def cut(spark, rows):
    return {r.doc_id: r for r in cut_repeated_passages(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()}


def test_passages_inside_lines_go_and_all_else_stays(spark):
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passages = [fresh(rng.choice([51, 60, 200])) for _ in range(20)]
    rows, held = [], {}
    for i in range(120):
        words, held[i] = fresh(rng.randint(0, 80)), []
        if i % 2 == 0:
            passage = rng.choice(passages)
            held[i] = passage
            words += passage + fresh(rng.randint(0, 80))
        rows.append((i, "".join(w.upper() + rng.choice([" ", "\n", "  "]) for w in words)))
    got, seen = cut(spark, rows), set()
    for i, text in rows:
        words = text.lower().split()
        gone = {w for span in got[i].removed for w in text[span.start : span.end].lower().split()}
        assert got[i].text.lower().split() == [w for w in words if w not in gone]
        if held[i] and held[i][0] in seen:
            assert gone <= set(held[i]) and len(gone) >= len(held[i]) - 28
            span = got[i].removed[0]
            first = " ".join(dict(rows)[span.first_doc_id].lower().split())
            assert " ".join(text[span.start : span.end].lower().split()) in first
        else:
            assert not gone
        seen |= set(held[i][:1])


def test_common_phrases_do_not_add_up_to_a_passage(spark):
    # Every phrase of six words recurs, but never the same two in a row.
    phrases = [" ".join(f"p{i}x{j}" for j in range(6)) for i in range(40)]
    rng = random.Random(6)
    rows = [(i, " ".join(rng.sample(phrases, 20))) for i in range(30)]
    assert all(not r.removed for r in cut(spark, rows).values())


def test_copies_odd_texts_and_text_without_spaces(spark):
    copy = " ".join(f"c{i}" for i in range(30))
    signs = "".join(chr(0x4E00 + i * 7) for i in range(90))
    rows = [(1, copy), (2, copy), (3, None), (4, ""), (5, f"前文{signs}後"), (6, f"{signs}。"), (7, "la " * 30_000), (8, "short one")]
    got = cut(spark, rows)
    assert {i: got[i].text for i in (1, 2, 3, 4, 5, 8)} == {1: copy, 2: "", 3: None, 4: "", 5: rows[4][1], 8: "short one"}
    assert len(got[6].text) <= 30 and len(got[7].text) < 300
    assert cut_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_and_offsets_are_those_of_the_pattern():
    rng = random.Random(7)
    for letters in ("aBé \n\t\u3000漢ぁA\U0001f600.", "aΑΣς İé\n漢", "aB .\n"):
        for _ in range(300):
            texts = [rng.choice([None, "".join(rng.choices(letters, k=rng.randint(0, 12)))]) for _ in range(rng.randint(1, 4))]
            found = [(i, m) for i, text in enumerate(texts) for m in WORD.finditer(text or "")]
            assert list(zip(*(x.tolist() for x in split_words(texts)))) == [(m.group().lower(), m.start(), m.end(), i) for i, m in found]


def test_texts_are_cut_into_units_twice_only(spark):
    plan = repeated_passages(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2

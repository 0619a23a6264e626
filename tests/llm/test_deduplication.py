"""Exact copies, near copies and repeated lines against brute force on small rows."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from textcalc.llm.components import components
from textcalc.llm.exact_copies import exact_copies
from textcalc.llm.near_copies import near_copies
from textcalc.llm.repeated_lines import cut_repeated_lines

SCHEMA = "doc_id bigint, text string, kept string, size string"
PROSE = " ".join(f"word{i}" for i in range(200))
LINE = "this line has more than a dozen words and so it counts as a passage of its own"


def docs(spark, rows):
    """Rows with extra columns that bear the names of results."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def test_exact_copies_cover_odd_rows(spark):
    rows = [(1, "Same TEXT"), (2, "same text"), (3, "ÉTÉ"), (4, "été"), (5, None), (6, ""), (None, "alone"), (7, "x" * 100_000), (2, "same text")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(docs(spark, rows), keep="largest").collect()}
    assert got == {
        (1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 4, 1, True),
        (5, 6, 2, False), (6, 6, 2, True), (None, None, 1, True), (7, 7, 1, True),
    }
    first = exact_copies(docs(spark, rows)).where("doc_id = 1").first()
    assert first.kept and first.text_sha256 == hashlib.sha256(b"same text").hexdigest()
    assert exact_copies(docs(spark, [])).count() == 0


def test_near_copies_link_edited_texts_only(spark):
    edited = PROSE.replace("word100", "other")
    half = " ".join(PROSE.split()[:100] + [f"new{i}" for i in range(100)])
    rows = [(1, PROSE), (2, edited), (3, PROSE.upper()), (4, half), (5, None), (6, ""), (7, "short text"), (8, "Short  text"), (None, "no id")]
    got = {r.doc_id: (r.class_id, r.class_size, r.kept) for r in near_copies(docs(spark, rows)).collect()}
    assert got == {
        1: (1, 3, True), 2: (1, 3, False), 3: (1, 3, False), 4: (4, 1, True), 5: (5, 1, True), 6: (6, 1, True),
        7: (7, 2, True), 8: (7, 2, False), None: (None, 1, True),
    }
    assert near_copies(docs(spark, [])).count() == 0


def test_near_copies_inside_a_template_family_equal_brute_force(spark):
    # Texts of one template are 0.79 alike; every tenth has a partner that is 0.84 alike.
    rng = random.Random(1)
    template = [f"part{i}" for i in range(400)]
    rows = []
    for i in range(300):
        own = [f"own{i}x{j}" for j in range(52)]
        rows.append((2 * i, " ".join(template + own)))
        if i % 10 == 0:
            rows.append((2 * i + 1, " ".join(template + own[:12] + [f"new{i}x{j}" for j in range(40)])))
    rng.shuffle(rows)
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    expected = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
            expected[b] = expected[a]
    assert sum(i != c for i, c in expected.items()) == 30
    assert {r.doc_id: r.class_id for r in near_copies(docs(spark, rows)).collect()} == expected


def test_near_copies_may_repeat_a_line_any_number_of_times(spark):
    rows = []
    for i in range(20):
        line, rest = " ".join(f"line{i}x{j}" for j in range(10)), " ".join(f"rest{i}x{j}" for j in range(190))
        rows += [(2 * i, f"{line} {line} {rest}"), (2 * i + 1, " ".join([line] * 100 + [rest]))]
    assert {r.doc_id: r.class_id for r in near_copies(docs(spark, rows)).collect()} == {i: i - i % 2 for i, _ in rows}


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (200, 200)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_repeated_lines_stay_where_they_come_first(spark):
    rows = [(2, f"b\n{LINE.upper()}\nend"), (1, f"a\n{LINE}"), (3, f"{LINE}\n  {LINE}"), (4, "short\nshort"), (5, None), (6, "")]
    got = {r.doc_id: r for r in cut_repeated_lines(docs(spark, rows)).collect()}
    assert {i: r.text for i, r in got.items()} == {1: f"a\n{LINE}", 2: "b\nend", 3: "", 4: "short\nshort", 5: None, 6: ""}
    span = got[2].removed[0]
    assert rows[0][1][span.start : span.end] == LINE.upper() and (span.first_doc_id, span.first_start) == (1, 2)
    assert len(got[3].removed) == 2 and not got[1].removed


def test_copies_of_a_frequent_text_meet_in_many_tasks(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    assert exact_copies(rows).where("group_size = 5000 AND keep_id = 0").count() == 5000

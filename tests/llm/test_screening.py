"""Contamination, licences, toxicity and page text on small rows."""

from pyspark.sql import functions as F

from textcalc.llm.contamination import contamination, proximity_matches, word_lists, words
from textcalc.llm.licenses import licenses
from textcalc.llm.main_text import article, main_text
from textcalc.llm.toxicity import toxicity

ITEM = [f"term{i}" for i in range(20)]


def test_contamination_finds_windows_and_short_items(spark):
    passage = " ".join(ITEM[:13])
    docs = spark.createDataFrame([
        (1, "lead in, " + passage.upper() + "! and out"), (2, " ".join(ITEM[:12])), (3, "what is, Ünder the sun"), (4, None), (5, ""),
        (6, " ".join(ITEM) + " filler" * 400), (1, "lead in, " + passage.upper() + "! and out"),
    ], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(ITEM)), ("b", "what is"), ("c", None), ("b", "the sun"), ("d", "not there")], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(docs, items).collect()}
    assert got == {
        1: (17, 13, ["a"], True), 2: (12, 0, [], False), 3: (5, 4, ["b"], True), 4: (0, 0, [], False), 5: (0, 0, [], False), 6: (420, 20, ["a"], False),
    }
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_proximity_ignores_order(spark):
    docs = spark.createDataFrame([(1, "zebra and then quagga"), (2, "zebra" + " x" * 50 + " quagga")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "i", "quagga zebra")], "item long, item_id string, t string").select("item", "item_id", words(F.col("t")).alias("words"))
    lists = word_lists(docs)
    found = proximity_matches(lists, items, within=10).join(lists, "key")
    assert [r.doc_id for r in found.collect()] == [1]


def test_licenses_are_told_from_talk_about_them(spark):
    rows = [
        (1, "Some prose.\nReleased under the MIT License."), (2, "Licensed under the Apache License, Version 2.0."), (3, "She renewed her driving licence on Monday."),
        (4, None), (5, ""), (6, "This work is licensed under the GNU General Public License, version 3."),
    ] + [(i, f"The {i}th day was warm and the river ran low between the hills.") for i in range(10, 60)]
    got = {(r.doc_id, r.line, r.family) for r in licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 1, "MIT"), (2, 0, "Apache-2.0"), (6, 0, "GPL")}


def test_licenses_do_not_depend_on_the_order_of_documents(spark):
    prose = [(i, f"The {i}th day was warm and the river ran low between the hills.") for i in range(2500)]
    signs = [(i, f"Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files for garden {i}.") for i in range(2500, 5000)]
    notice = [(5000, "Released under the MIT License.")]
    found = [
        {(r.doc_id, r.family) for r in licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
        for rows in (prose + signs + notice, signs + prose + notice)
    ]
    assert found == [{(5000, "MIT")}] * 2


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts: the insults are common ones, the rest is filler.
    rows = [(i, f"you are such a stupid idiot number{i}" if i % 3 == 0 else f"what a calm and pleasant morning number{i}") for i in range(300)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(5, None)], "doc_id long, toxic int")
    got = toxicity(docs, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in got if r.doc_id < 300)
    assert {r.score for r in toxicity(docs, labels.limit(0), F.lit(False)).collect()} == {0.0}


def test_article_leaves_out_what_surrounds_it():
    page = """<html><body class="has-sidebar"><header>Site</header><nav><a href="/">Home</a></nav><div class="ad">Buy, now!</div>
    <div><div><h1>A title</h1><p>First &amp; foremost, a <b>bo</b>ld   claim. It goes on, and on.<p>Unclosed, but fine.<br>Next.</div>
    <ul><li><a href="a">more, of this</a></li><li><a href="b">and that</a></li></ul></div>
    <section id="comments"><p>Nice text, really. I like it.</p></section><script>var t = "</p>";</script><footer>(c)</footer></body>"""
    assert article(page) == "A title First & foremost, a bold claim. It goes on, and on. Unclosed, but fine. Next."
    assert article(None) == article("") == article("<nav>Menu</nav>") == ""
    assert article("plain text") == "plain text"


def test_article_keeps_small_sections_and_pages_in_named_frames():
    long, short = "A long part, with much to say. " * 17, "A short part, with less to say. " * 3
    for frame in ("has-sidebar", "no-sidebar", "page"):
        page = f"""<body><div class="{frame}"><article><section><p>{long}</p></section><section><h2>More</h2><p>{short}</p></section></article>
        <div class="sidebar"><p>Weather, today: mild.</p></div></div></body>"""
        assert article(page) == f"{long}More {short}".strip()


def test_article_leaves_long_adverts_and_comments_and_keeps_the_rest():
    # Made-up pages whose adverts and comments are longer than the article.
    advert, comments = "Buy it, now. Buy two, then. " * 60, "<p>I think so, too. Really, I do.</p>" * 60
    page = f"""<body class="page"><div class="ad">{advert}</div><div class="has-sidebar"><article class="post"><h1>News</h1><p>It rained, again.</p>
    <p class="share-price">Shares fell, by a lot.</p><ul><li><a href="a">a source</a></li><li><a href="b">and one more</a></li></ul></article>
    <section id="comments"><article class="comment">{comments}</article></section></div></body>"""
    assert article(page) == "News It rained, again. Shares fell, by a lot. a source and one more"
    plain = f"""<div class="banner">{advert}</div><div class="no-sidebar"><h1>News</h1><p>{"It rained, again. " * 200}</p></div>"""
    assert article(plain) == ("News " + "It rained, again. " * 200).strip()


def test_pages_on_a_table(spark):
    rows = [(1, "<article><p>Text, here.</p></article>", "x"), (1, "<article><p>Text, here.</p></article>", "x"), (2, None, "x"), (3, "", None), (4, "<p>" + "Long, text. " * 50_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    assert sorted((r.page_id, len(r.main_text)) for r in main_text(pages).collect()) == [(1, 11), (1, 11), (2, 0), (3, 0), (4, 599_999)]
    assert main_text(pages.limit(0)).count() == 0

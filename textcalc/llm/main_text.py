"""The article text of web pages, found by tag-path ratios.

Every block of a page has a path of tags from the root. Article paragraphs
share a path that holds much text and much punctuation per block; menus and
teasers sit on paths with little of either. Paths above a page's own threshold
mark the content. The article is that and what shares an element with it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, or a tag whose quoted attributes may hold ">".
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*?)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is not markup, up to their own end tag.
RAW = set("script style textarea title noscript iframe xmp".split())
#: Elements that are never part of an article.
OUTSIDE = RAW | set("head nav header footer aside form button select menu dialog template svg canvas object audio video".split())
#: The same, told by a word of an element's class, id or role, unless the element wraps the article.
OUTSIDE_NAMES = set(
    "ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription teaser toolbar widget".split()
)
#: Page frames carry names such as "has-sidebar" that tell about their content.
FRAMES = {"html", "body", "main"}
#: Elements that pages use for comments as well; only a name that begins like this speaks against them.
COMMENTS = set("comment comments replies reply respond".split())
#: What they hold is often named after its subject, as in "share-price", so only a whole name speaks against them.
WORDED = set("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption".split()) | set(INLINE)
#: An opening tag ends these elements if they are open and not wrapped in one of the second set.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NESTS = {"ul", "ol", "dl", "table"}
#: Elements that can hold an article; paragraphs and lists cannot.
HOLDERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
MARKS = re.compile(r"[.,;:!?…、。]")


class Block(NamedTuple):
    """A piece of text that may be content, and the elements around it by number.

    ``holders`` can hold an article, ``articles`` claim to be one, the names of
    ``doubtful`` speak against them, and ``frames`` are those of them that have
    an article or a main heading between them and the text.
    """

    holders: tuple[int, ...]
    articles: tuple[int, ...]
    path: str
    text: str
    linked: int
    doubtful: tuple[int, ...]
    frames: tuple[int, ...]
    titled: bool


def _named_outside(tag: str, attributes: str) -> bool:
    if not attributes or tag in FRAMES:
        return False
    names = " ".join(a or b or c for _, a, b, c in NAMES.findall(attributes)).lower().split()
    if tag == "article":
        return any(n in OUTSIDE_NAMES or re.split(r"[^a-z]+", n)[0] in COMMENTS for n in names)
    if tag in WORDED:
        return any(n in OUTSIDE_NAMES for n in names)
    return any(w in OUTSIDE_NAMES for n in names for w in re.split(r"[^a-z]+", n))


def blocks(page: str) -> Iterator[Block]:
    """The blocks of a page in order, without those in elements that never belong to an article."""
    stack: list[tuple[str, bool, int, bool]] = []  # tag, outside, number, doubtful
    parts: list[str] = []
    linked = at = number = 0

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            numbers = tuple(n for tag, _, n, _ in stack if tag in HOLDERS)
            claims = [i for i, (tag, _, _, doubtful) in enumerate(stack) if tag in ("article", "main") and not doubtful]
            heading = next((i for i, (tag, *_) in enumerate(stack) if tag == "h1"), None)
            within = claims[0] if claims else heading or 0
            yield Block(
                numbers, tuple(stack[i][2] for i in claims), "/".join(tag for tag, *_ in stack if tag not in INLINE), text, min(linked, len(text)),
                tuple(n for _, _, n, doubtful in stack if doubtful), tuple(n for _, _, n, doubtful in stack[:within] if doubtful), heading is not None,
            )

    while at < len(page):
        m = TAG.search(page, at)
        raw = page[at : m.start() if m else len(page)]
        if raw and not any(out for _, out, *_ in stack):
            parts.append(raw)
            if any(tag == "a" for tag, *_ in stack):
                linked += len(raw)
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            yield from block()
            linked = 0
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        ended = ENDED_BY.get(tag, set()) | (set() if tag in INLINE else {"p"})
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in ended:
                del stack[i:]
            elif stack[i][0] in NESTS or stack[i][0] in HOLDERS:
                break
        number += 1
        named = _named_outside(tag, m[3])
        stack.append((tag, tag in OUTSIDE or named and tag in INLINE, number, named and tag not in INLINE))
    yield from block()


def _smooth(values: list[float], reach: int = 2) -> list[float]:
    """The mean of each value and its neighbours up to ``reach`` places away."""
    sums = [0.0, *accumulate(values)]
    return [
        (sums[min(i + reach + 1, len(values))] - sums[max(i - reach, 0)]) / (min(i + reach + 1, len(values)) - max(i - reach, 0))
        for i in range(len(values))
    ]


def _undoubted(every: list[Block]) -> list[Block]:
    """The blocks outside of elements that are named after something else than an article, unless they wrap one."""
    first = next((b for b in every if b.articles), None)
    if first:
        wraps = set(first.frames)
    else:
        # Without any article element, the one that holds most of the text and the page's heading, if it has one, does.
        held: dict[int, int] = defaultdict(int)
        for b in every:
            for n in b.doubtful:
                held[n] += len(b.text)
        half, headed = sum(len(b.text) for b in every) / 2, {n for b in every if b.titled for n in b.frames}
        wraps = {n for n, size in held.items() if size > half and (n in headed or not any(b.titled for b in every))}
    return [b for b in every if wraps.issuperset(b.doubtful)]


def article(page: str | None) -> str:
    """The article of one page; empty if it has none."""
    every = _undoubted(list(blocks(page or "")))
    found = [(b.holders, b.path, b.text, b.linked) for b in every]
    totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for _, path, text, linked in found:
        for i, n in enumerate((1, len(text), len(MARKS.findall(text)), linked)):
            totals[path][i] += n
    # Blocks on paths of links are menus and teasers, unless an article holds them.
    found = [b for b in found if 2 * totals[b[1]][3] <= totals[b[1]][1]]
    if not found:
        return ""
    of_path = [totals[path] for _, path, _, _ in found]
    text_ratio = _smooth([chars / n for n, chars, _, _ in of_path])
    mark_ratio = _smooth([(1 + marks) / n for n, _, marks, _ in of_path])
    scores = [t * m for t, m in zip(text_ratio, mark_ratio)]
    least = sum(scores) / len(scores) / 2
    best: dict[str, float] = defaultdict(float)
    for (_, path, _, _), score in zip(found, scores):
        best[path] = max(best[path], score)
    content = [b for b in found if best[b[1]] >= least]

    weight: dict[int, int] = defaultdict(int)
    for around, _, text, _ in content:
        for n in around:
            weight[n] += len(text)
    # An element that claims to be the article is it, with all that it holds, if it has most of the content.
    claimed = max((n for b in every for n in b.articles), key=lambda n: (weight[n], n), default=None)
    if claimed is not None and weight[claimed]:
        return " ".join(b.text for b in every if claimed in b.articles)
    size = sum(len(text) for _, _, text, _ in content)
    # Elements are numbered in page order, so the last large one is the innermost.
    main = max((n for n, w in weight.items() if 5 * w >= 4 * size), default=None)
    # Content elsewhere brings what stands beside it, such as its headings.
    direct = {around[-1:] for around, _, _, _ in content}
    return " ".join(text for around, _, text, _ in found if main in around or around[-1:] in direct)


def main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with the article of each page in a column ``main_text``.

    Text comes in page order with character references decoded, blocks joined
    by one space and white space inside a block turned into one. Null and
    empty pages and pages without an article give an empty text. A column that
    is called ``main_text`` already is replaced.
    """

    @F.pandas_udf("string")
    def articles(column: pd.Series) -> pd.Series:
        return column.fillna("").map(article)

    return pages.withColumn("main_text", articles(page))

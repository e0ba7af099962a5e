"""The main text of web pages.

A page is cut into a flat list of text blocks. A decision tree then tells
article text from everything around it by each block's number of words and
share of linked words, those of its neighbours, and where the markup places it.
The tree is grown from the labelled blocks in ``EXAMPLES``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.llm.words import text_chunks

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|title|textarea|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
    |<(/?)([a-z][a-z0-9:-]*+)((?:[^<>"']|"[^"]*+"|'[^']*+'|["'])*+)>
    |<[!?][^>]*+>""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and words of class names, ids and roles that mark what surrounds an article.
_AROUND_TAGS = set("nav footer aside form button select dialog menu head".split())
_AROUND_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo "
                    "cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter notice "
                    "popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored "
                    "subscribe toolbar widget".split())
#: Words that names of parts of a page's layout are made of, besides those above. Inside an article, a name with
#: any other word, such as "related-work", is a heading of the article's own.
_LAYOUT_NAMES = set("area bar block body bottom box button buttons column container content group icon icons inner item items left link "
                    "links list main middle module outer page panel post posts right row section site slot thread top unit wrap wrapper".split())
#: Class names that tell what an element holds or lacks, and those of an article's own header.
_NOT_AROUND = re.compile(r"(?<![\w-])(?:[a-z]+[-_]+)*?(?:has|with|no|without)[-_][\w-]+"
                         r"|(?<![a-z])(?:article|content|entry|post|story)[-_]+header(?![a-z])")
_ARTICLE_TAGS = {"article", "main"}
#: Words outside links from which a block counts as running text.
_PROSE = 20

FEATURES = ("words", "linked", "words before", "linked before", "words after", "linked after", "around", "article")
#: Labelled blocks: the features above, then 1 for article text. ``linked`` is a share of the words;
#: ``around`` is 1 inside markup that surrounds articles and doesn't hold the page's main part; ``article`` is 1 inside an article element, -1
#: outside the one that the page has, 0 where the page has none.
EXAMPLES = [
    # pages with an article element: its title, paragraphs, short lines and lists of links
    (8, 0, 6, 1, 40, 0, 0, 1, 1), (60, 0, 8, 0, 45, 0, 0, 1, 1), (1, 0, 50, 0, 30, 0, 0, 1, 1), (12, 1, 30, 0, 25, 0, 0, 1, 1),
    (3, 0, 2, 1, 0, 0, 0, 1, 1), (120, 0.1, 60, 0, 9, 0.5, 0, 1, 1), (5, 0.6, 12, 1, 4, 1, 0, 1, 1), (25, 0, 0, 0, 0, 0, 0, 1, 1),
    # inside it, but adverts, sharing bars and reader comments
    (14, 0, 60, 0, 50, 0, 1, 1, 0), (4, 1, 80, 0, 3, 1, 1, 1, 0), (45, 0, 5, 0, 38, 0, 1, 1, 0), (70, 0.1, 30, 0, 0, 0, 1, 1, 0),
    # outside it: menus, footers, notices, stray lines
    (1, 1, 1, 1, 1, 1, 1, -1, 0), (12, 0, 1, 1, 8, 0, 1, -1, 0), (9, 0, 40, 0, 0, 0, 1, -1, 0), (30, 0, 1, 1, 50, 0, 1, -1, 0),
    (6, 0, 2, 1, 10, 0, 0, -1, 0), (35, 0, 2, 1, 8, 0, 0, -1, 0), (2, 1, 2, 1, 2, 1, 0, -1, 0), (18, 0.2, 60, 0, 0, 0, 0, -1, 0),
    # pages without one: paragraphs and their short neighbours against menus and link lists
    (55, 0, 40, 0, 60, 0, 0, 0, 1), (30, 0.1, 2, 1, 45, 0, 0, 0, 1), (18, 0, 50, 0, 35, 0, 0, 0, 1), (7, 0, 4, 1, 60, 0, 0, 0, 1),
    (5, 0, 45, 0, 50, 0, 0, 0, 1), (90, 0.2, 5, 0, 3, 1, 0, 0, 1), (22, 0, 0, 0, 0, 0, 0, 0, 1), (9, 0, 70, 0, 0, 0, 0, 0, 1),
    (1, 1, 1, 1, 1, 1, 0, 0, 0), (3, 1, 0, 0, 2, 1, 0, 0, 0), (8, 0.9, 40, 0, 6, 1, 0, 0, 0), (25, 0.8, 3, 1, 20, 0.7, 0, 0, 0),
    (2, 0, 2, 1, 3, 1, 0, 0, 0), (4, 0, 3, 1, 2, 1, 0, 0, 0), (40, 0, 30, 0, 50, 0, 1, 0, 0), (6, 0, 1, 1, 1, 1, 1, 0, 0),
]


@dataclass
class _Block:
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    mark: int = 0
    article: bool = False


@dataclass
class _Mark:
    """An element whose markup says that it surrounds an article; the first one stands for the whole page."""
    outer: int = 0
    titled: bool = False
    words: int = 0


def _marks(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds what surrounds an article; an article's own header holds its title."""
    if tag in _AROUND_TAGS or tag == "header" and not in_article:
        return True
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
    names = _NOT_AROUND.sub(" ", names.lower())
    if in_article:
        parts = [{word for word in re.split(r"[^a-z]+", name) if len(word) > 1} for name in names.split()]
        return any(not _AROUND_NAMES.isdisjoint(p - {"header"}) and p <= _AROUND_NAMES | _LAYOUT_NAMES for p in parts)
    return tag not in ("html", "body") and not _AROUND_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


def _blocks(html: str) -> tuple[list[_Block], list[_Mark]]:
    """Text between block-level tags, in page order, and the marked elements it lies in. End tags without
    a start are ignored, and an end tag also ends everything left open inside its element."""
    blocks, open_tags, depth, at = [_Block()], [], {}, 0
    marks, mark, articles, links = [_Mark()], 0, 0, 0

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            if links:
                blocks[-1].linked.append(text)

    for m in _MARKUP.finditer(html):
        add(unescape(html[at:m.start()]))
        at = m.end()
        closing, tag, attributes = m[2], (m[3] or m[1] or "").lower(), m[4]
        if not m[3]:
            continue
        if tag == "br":
            add(" ")
        elif closing and depth.get(tag):
            while True:
                name, mark, was_article, was_link = open_tags.pop()
                depth[name] -= 1
                articles, links = articles - was_article, links - was_link
                if name == tag:
                    break
        elif not closing and tag not in _EMPTY:
            entry = (tag, mark, tag in _ARTICLE_TAGS, tag == "a")
            if _marks(tag, attributes, articles > 0):
                marks.append(_Mark(mark))
                mark = len(marks) - 1
            marks[mark].titled |= tag == "h1"
            open_tags.append(entry)
            depth[tag] = depth.get(tag, 0) + 1
            articles, links = articles + entry[2], links + entry[3]
        if tag not in _INLINE and tag != "br":
            blocks.append(_Block())
        if not blocks[-1].parts:
            blocks[-1].mark, blocks[-1].article = mark, articles > 0
    add(unescape(html[at:]))
    return blocks, marks


def _around(marks: list[_Mark], found: list[tuple[int, int]]) -> list[bool]:
    """Whether each marked element surrounds the article, given (mark, words outside links) of all blocks.

    One that holds most of the page's words is a wrapper of the article if the
    page's title is in it too, or if there is no running text but in elements
    that surround. So long reader comments below a short article are left out.
    """
    for mark, words in found:
        marks[mark].words += words
    for one in reversed(marks[1:]):
        marks[one.outer].words += one.words
        marks[one.outer].titled |= one.titled
    around = [False]
    for one in marks[1:]:
        wraps = not around[one.outer] and 2 * one.words > marks[0].words and (one.titled or not any(
            words >= _PROSE and mark < len(around) and not around[mark] for mark, words in found))
        around.append(not wraps)
    return around


def _grow(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree as (feature, limit, tree up to the limit, tree above it), split by least Gini impurity."""
    if len(set(labels.tolist())) < 2:
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for feature, values in enumerate(rows.T):
        steps = np.unique(values)
        for limit in ((steps[1:] + steps[:-1]) / 2).tolist():
            sides = labels[values <= limit], labels[values > limit]
            best = min(best, (sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), feature, limit))
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return feature, limit, _grow(rows[low], labels[low]), _grow(rows[~low], labels[~low])


def train(examples: list[tuple] = EXAMPLES) -> tuple | bool:
    """The decision tree for labelled blocks; no two of them may differ in the label alone."""
    table = np.array(examples, dtype=float)
    return _grow(table[:, :-1], table[:, -1])


def _is_content(tree: tuple | bool, features: tuple) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree


def main_text(html: str, tree: tuple | bool) -> str:
    """The article text of a page: its blocks joined by line feeds, white space in each made one space."""
    found = []
    blocks, marks = _blocks(html)
    for block in blocks:
        words = "".join(block.parts).split()
        if words:
            found.append((" ".join(words), len(words), len("".join(block.linked).split()) / len(words), block))
    around = _around(marks, [(b.mark, round(words * (1 - linked))) for _, words, linked, b in found])
    has_article = any(b.article for *_, b in found)
    sizes = [(0, 0.0), *((words, linked) for _, words, linked, _ in found), (0, 0.0)]
    return "\n".join(text for i, (text, words, linked, block) in enumerate(found) if _is_content(tree, (
        words, linked, *sizes[i], *sizes[i + 2], around[block.mark], (1 if block.article else -1) if has_article else 0)))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    Null and empty pages, and pages without article text, give an empty text.
    """
    tree = train()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pages_html in text_chunks(batches, "html"):
            texts = [main_text(h.decode(errors="replace"), tree) for h in pages_html]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(apply, f"page_id {id_type}, url string, text string, n_chars bigint")

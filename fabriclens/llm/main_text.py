"""Extracting a web page's main text by tag-path ratios.

Blocks of text that share their path of tags from the root, such as
``html/body/article/p``, tend to be of one kind. For every path the text length
and the punctuation of its blocks are averaged. Both series are smoothed in
page order, so that a heading next to long paragraphs gains from them, and then
multiplied. Paths far below the best one are not main text by themselves.

The other paths show where the article is: every block inside the element around
them is kept, so short list items, table cells and headings stay. Elements that
say what they are, such as menus, footers, adverts and comment sections, never
take part. A name may say so in one of its words, as in ``related-posts``; names of
elements around the article, as in ``content-sidebar-wrap``, are told apart by what
they hold. Sections inside the article that consist of links are left out too.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of the best path's score that a path needs.
LEAST_SHARE = 0.05

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
    "sub sup time tt u var br wbr img".split())
RAW_TAGS = frozenset("script style textarea title noscript template iframe svg".split())
#: Elements that hold no main text, by tag and by class, id or role.
SIDE_TAGS = frozenset("nav footer aside header form button select dialog menu head".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo cookie cookies cookie-banner consent notice "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar side-bar footer header comment comments "
    "comment-list disqus_thread share social related newsletter subscribe popup modal pagination "
    "contentinfo complementary search".split())
#: Words that tell the same as part of a longer name. A header may be the article's own.
SIDE_WORDS = SIDE_NAMES - {"header"} | {"widget", "widgets", "disqus", "outbrain", "taboola"}
#: An element with such a name is no side element if it has a top heading or this share of the text.
MOST_SHARE = 0.9
#: Share of link text from which a section is a list of links to elsewhere.
LINK_SHARE = 0.8
SECTION_TAGS = frozenset("div section".split())
#: Elements that can hold a whole article, and those of them that always do.
HOLDING_TAGS = frozenset("html body main article div".split())
ARTICLE_TAGS = frozenset("main article".split())
#: Elements whose names describe the page or article as a whole.
WHOLE_TAGS = frozenset("html body main article".split())
#: An opening tag ends open elements of these kinds, as their end tags may be left out.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: The open elements around a block from the root on, each as its tag and its place in the page.
Elements = tuple[tuple[str, int], ...]

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)"""
    r"""|<[a-zA-Z][^>]*(?:>|\Z)|[^<]+|<""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")


class Block(NamedTuple):
    """A block of text, the elements around it, and how much of the text stands in links."""

    elements: Elements
    text: str
    linked: int


def text_blocks(html: str) -> list[Block]:
    """The page's blocks in order, without elements that hold no main text."""
    blocks: list[Block] = []
    stack: list[tuple[str, bool, int]] = []
    parts: list[str] = []
    linked = 0
    doubtful: set[int] = set()

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(tuple((tag, at) for tag, _, at in stack if tag not in INLINE_TAGS), text, linked))
        parts.clear()
        linked = 0

    def close(at: int) -> None:
        flush()
        del stack[at:]

    skip_to = 0
    for token in _TOKEN.finditer(html):
        if token.start() < skip_to:
            continue
        if not token[2]:
            if html[token.start()] != "<" or token[0] == "<":
                if not (stack and stack[-1][1]):
                    parts.append(token[0])
                    if any(tag == "a" for tag, *_ in stack):
                        linked += len(token[0].strip())
            continue
        tag = token[2].lower()
        if token[1]:
            at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if at is not None:
                if tag in INLINE_TAGS:
                    if all(t in INLINE_TAGS for t, *_ in stack[at:]):
                        del stack[at:]
                else:
                    close(at)
            continue
        if tag in RAW_TAGS:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, token.end())
            skip_to = end.end() if end else len(html)
            continue
        if tag in INLINE_TAGS:
            if tag == "br":
                parts.append(" ")
            elif tag not in VOID_TAGS:
                stack.append((tag, bool(stack and stack[-1][1]) or _is_side(tag, token[3], stack), token.start()))
            continue
        flush()
        ends = ENDS_BEFORE.get(tag, ())
        for at in range(len(stack) - 1, -1, -1):
            if stack[at][0] == "p" or stack[at][0] in ends:
                close(at)
                break
            if stack[at][0] not in INLINE_TAGS:
                break
        if tag not in VOID_TAGS:
            stack.append((tag, bool(stack and stack[-1][1]) or _is_side(tag, token[3], stack), token.start()))
            if token[3] and tag not in WHOLE_TAGS and _names_side(token[3]):
                doubtful.add(token.start())
    flush()
    return _without_sides(blocks, doubtful) if doubtful else blocks


def _without_sides(blocks: list[Block], doubtful: set[int]) -> list[Block]:
    """Leave out blocks in elements whose names have a side word, unless the article is in there too."""
    size: dict[int, int] = defaultdict(int)
    for block in blocks:
        for _, at in block.elements:
            if at in doubtful:
                size[at] += len(block.text)
                if block.elements[-1][0] == "h1":
                    size[at] = sys.maxsize // 2
    most = MOST_SHARE * sum(len(block.text) for block in blocks)
    sides = {at for at, chars in size.items() if chars <= most}
    return [block for block in blocks if not any(at in sides for _, at in block.elements)]


def _is_side(tag: str, attributes: str, stack: list[tuple[str, bool, int]]) -> bool:
    if tag in SIDE_TAGS:
        return tag != "header" or all(t != "article" for t, *_ in stack)
    if not attributes or tag in WHOLE_TAGS:
        return False
    return any(name.lower() in SIDE_NAMES for name in _names(attributes))


def _names(attributes: str) -> list[str]:
    return [name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]


def _names_side(attributes: str) -> bool:
    return any(word.lower() in SIDE_WORDS for name in _names(attributes) for word in _WORDS.findall(name))


def _smooth(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [0.25 * a + 0.5 * b + 0.25 * c for a, b, c in zip(padded, padded[1:], padded[2:])]


def _article(blocks: list[Elements]) -> Elements:
    """The innermost element around all ``blocks`` that can hold an article, with those around it.

    A block's own element doesn't count. Inside a ``main`` or ``article`` element, it is that one.
    """
    first, last = min(blocks)[:-1], max(blocks)[:-1]
    common = first[:next((k for k, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))]
    for kind in (ARTICLE_TAGS, HOLDING_TAGS):
        at = next((k for k in range(len(common), 0, -1) if common[k - 1][0] in kind), 0)
        if at:
            return common[:at]
    return ()


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty for null and for pages without any."""
    found = text_blocks(html or "")
    if not found:
        return ""
    blocks = [("/".join(tag for tag, _ in elements), text) for elements, text, _ in found]
    sums: dict[str, list[float]] = defaultdict(lambda: [0, 0, 0])
    for path, text in blocks:
        total = sums[path]
        total[0] += 1
        total[1] += len(text)
        total[2] += 1 + len(_PUNCTUATION.findall(text))
    lengths = _smooth([sums[path][1] / sums[path][0] for path, _ in blocks])
    marks = _smooth([sums[path][2] / sums[path][0] for path, _ in blocks])
    best: dict[str, float] = defaultdict(float)
    for (path, _), length, mark in zip(blocks, lengths, marks):
        best[path] = max(best[path], length * mark)
    least = LEAST_SHARE * max(best.values())
    own = {path: length * mark / count ** 2 for path, (count, length, mark) in sums.items()}
    enough = LEAST_SHARE * max(own.values())
    article = _article([block.elements for block, (path, _) in zip(found, blocks) if own[path] >= enough])
    kept = [block for block, (path, _) in zip(found, blocks)
            if best[path] >= least or block.elements[:len(article)] == article]
    return "\n".join(block.text for block in _without_link_sections(kept, len(article)))


def _without_link_sections(blocks: list[Block], depth: int) -> list[Block]:
    """Leave out sections right below the article's element whose text stands in links."""
    chars: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0])
    for block in blocks:
        for section in block.elements[depth:depth + 1]:
            chars[section][0] += len(block.text)
            chars[section][1] += block.linked
    links = {section for section, (size, linked) in chars.items()
             if section[0] in SECTION_TAGS and linked >= LINK_SHARE * size}
    return [block for block in blocks if not links.intersection(block.elements[depth:depth + 1])]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``; needs ``page_id, url, html``."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])
    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in characters."""
    return (extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
            .withColumn("n_chars", F.length("text").cast("long")))

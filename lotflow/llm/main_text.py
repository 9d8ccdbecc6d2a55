"""Main text of web pages by tag path.

Text belongs to the path of block elements from the root down to it. Parts of
a page that are made of the same path (paragraphs, menu entries) are judged
together: long, punctuated text outside links marks a content path, short text
in links a menu. Elements that say what they are (navigation, footers,
scripts, adverts, comments) are left out before that, unless they hold the page.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TITLED = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is not markup, up to their own closing tag.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
#: Elements that never hold main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "noscript", "template", "svg", "head", "dialog", "menu", "object", "canvas", "audio", "video"}
#: Elements inside a line of text; all others begin a new block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Punctuation of running text.
_MARKS = ".,;:!?"
#: Words in a class, id or role that name a part beside the article.
BESIDE = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notification", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "reply", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget",
}
#: Elements that a new one of the same group closes.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _is_named_beside(name: str, attributes: str) -> bool:
    if "=" not in attributes or name in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    given = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes))
    if name == "p" or name in HEADINGS:  # often named for their subject: "search-terms" are terms, a "cookie-notice" is a notice
        return any(words and words[-1].lower() in BESIDE for words in map(_TITLED.findall, given.split()))
    return any(word.lower() in BESIDE for word in _TITLED.findall(given))


@dataclass
class Tree:
    """Tag paths as a tree: each has a number above that of its parent; 0 is the path of the page itself."""

    parents: list[int] = field(default_factory=lambda: [0])
    names: list[str] = field(default_factory=lambda: [""])
    _known: dict[tuple[int, str], int] = field(default_factory=dict)

    def child(self, parent: int, name: str) -> int:
        path = self._known.setdefault((parent, name), len(self.names))
        if path == len(self.names):
            self.parents.append(parent)
            self.names.append(name)
        return path


def _summed_up(values: list[int], parents: list[int]) -> list[int]:
    """For each node of a tree the sum over it and all below it."""
    sums = values[:]
    for node in range(len(sums) - 1, 0, -1):
        sums[parents[node]] += sums[node]
    return sums


def text_blocks(page: str) -> tuple[Tree, list[tuple[int, str, int]]]:
    """The page's tag paths, and its blocks of text in page order: path, text and how many of its characters are in links."""
    tree = Tree()
    blocks: list[tuple[int, str, int]] = []
    around: list[int] = []  # for each block, the innermost element around it that is named as standing beside the article
    outer = [0]  # for each such element, the next one around it; 0 is none
    open_: list[tuple[str, int, int]] = []  # elements: name, path and innermost named element
    count: Counter[str] = Counter()  # open elements by name
    hidden = 0  # open elements that stand beside the article by their tag
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = "" if hidden else " ".join(html.unescape("".join(parts)).split())
        if text:
            _, path, named = open_[-1] if open_ else ("", 0, 0)
            blocks.append((path, text, min(linked, len(text))))
            around.append(named)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.strip()) * in_link

    def close() -> str:
        nonlocal hidden
        name = open_.pop()[0]
        count[name] -= 1
        hidden -= name in ASIDE
        return name

    while tag := _TAG.search(page, at):
        add(page[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name in RAW and not closing:
            found = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = found.end() if found else len(page)
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not closing
        if name in RAW or name in VOID or name in INLINE and not (not closing and _is_named_beside(name, attributes)):
            if name in INLINE and closing and count[name]:  # only named ones are ever open
                end_block()
                while close() != name:
                    pass
            elif name == "hr":
                end_block()
            continue
        end_block()
        if closing:
            while count[name] and close() != name:
                pass
            continue
        if open_ and (open_[-1][0] == "p" or open_[-1][0] in _ENDS.get(name, ())):
            close()
        if not attributes.rstrip().endswith("/") or name not in ("path", "use"):
            _, path, named = open_[-1] if open_ else ("", 0, 0)
            if name not in ASIDE and _is_named_beside(name, attributes):
                outer.append(named)
                named = len(outer) - 1
            open_.append((name, tree.child(path, name), named))
            count[name] += 1
            hidden += name in ASIDE
    add(page[at:])
    end_block()
    wraps = _wrappers(blocks, around, outer)
    return tree, [block for block, named in zip(blocks, around, strict=True) if named in wraps]


def _wrappers(blocks: list[tuple[int, str, int]], around: list[int], outer: list[int]) -> set[int]:
    """The named elements that hold the page itself, such as one of class "page no-sidebar", and 0 for none.

    They hold most of the punctuated text outside links, and at least four times
    as much as stands in no named element but other wrappers: long comments
    below an article are none.
    """
    own = [0] * len(outer)
    for (_, text, linked), named in zip(blocks, around, strict=True):
        own[named] += (len(text) - linked) * any(mark in text for mark in _MARKS)
    held = _summed_up(own, outer)
    wraps, free = {0}, own[0]
    # Elements that hold over half of the text lie within each other, outer ones first.
    for element in range(1, len(outer)):
        if 2 * held[element] > held[0]:
            if 4 * free > held[element]:
                break
            wraps.add(element)
            free += own[element]
    return wraps


def main_text(page: str | None, least: float = 0.25) -> str:
    """The article of a page; empty for null, for pages without text and where all text stands beside the article.

    Per path, text length and punctuation per block are aggregated; both ratios
    are smoothed over neighbouring blocks and fused into one score. Paths whose
    mean score is at least ``least`` times the length-weighted mean, and that are
    not made of links, hold content. An article or main element with nine
    tenths of their text is kept whole, but for paths made of links. Without
    one, every block on a content path is kept, wherever it stands, and headings
    in the elements around them, which are too short to score.

    Elements that are never closed nest to any depth; time grows with the
    length of the page alone.
    """
    tree, blocks = text_blocks(page or "")
    if not blocks:
        return ""
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, text, linked in blocks:
        for k, n in enumerate((1, len(text), sum(map(text.count, _MARKS)), linked)):
            totals[path][k] += n
    ratio = {p: math.log1p(max(0, chars - links) / n) * (1 + math.log1p(marks / n)) for p, (n, chars, marks, links) in totals.items()}
    own = [ratio[path] for path, _, _ in blocks]
    smooth = [(2 * own[k] + own[max(k - 1, 0)] + own[min(k + 1, len(own) - 1)]) / 4 for k in range(len(own))]
    score: dict[int, float] = defaultdict(float)
    for (path, _, _), s in zip(blocks, smooth, strict=True):
        score[path] += s / totals[path][0]
    mean = sum(score[p] * totals[p][1] for p in totals) / sum(t[1] for t in totals.values())
    plain = {p for p in totals if 2 * totals[p][3] <= totals[p][1]}
    chosen = {p for p in plain if score[p] >= least * mean}
    if not chosen:
        return ""
    held = _summed_up([totals[p][1] if p in chosen else 0 for p in range(len(tree.names))], tree.parents)
    place = next((p for p, name in enumerate(tree.names) if name in ("article", "main") and held[p] >= 0.9 * held[0]), None)
    if place is None:
        # Elements with chosen paths below them, which may have headings.
        inside = {tree.parents[p] for p in range(1, len(held)) if held[p]}
        kept = chosen | {p for p in plain if tree.names[p] in HEADINGS and tree.parents[p] in inside}
    else:
        within = {place}
        for p in range(place + 1, len(held)):
            if tree.parents[p] in within:
                within.add(p)
        kept = plain & within
    return " ".join(text for path, text, _ in blocks if path in kept)


def extract(pages: DataFrame, into: str = "text") -> DataFrame:
    """``pages`` (page_id, url, html) with the main text in column ``into`` in place of the html."""
    kept = [c for c in pages.columns if c not in ("html", into)]

    def run(batches):
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], names=[*kept, into])

    return pages.select(*kept, "html").mapInArrow(run, pages.select(*kept).schema.add(into, "string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages``, and its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).selectExpr("page_id", "url", "text", "cast(char_length(text) as long) as n_chars")

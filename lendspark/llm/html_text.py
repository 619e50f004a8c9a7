"""Main text of web pages by composite text density.

A page becomes a tree of elements.  Text density is the number of characters
per tag below an element, lowered where much of the text is links.  The element
whose children have the largest sum of densities holds the article; other parts
beside the path to it count too if they are at least as dense as the thinnest
element on that path.  Where no tag marks the article, it may be split over
several elements.  Then the parent holds the article if its other children have
enough text of their own, and all of it is kept but for lists of links.

Elements that never hold an article, such as menus, are left out by their tag.
Forms, adverts or reader comments, told by tag, role, class or id, are left out
unless they wrap the article or most of the text.
"""

from __future__ import annotations

import math
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody"
    " td tfoot th thead tr ul".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NEVER_TEXT = frozenset(
    "aside button canvas footer head iframe menu nav noscript object script select style svg template"
    " textarea title".split())
_SIDE_ROLES = frozenset("banner navigation complementary contentinfo search form dialog alert".split())
_SIDE_CLASSES = frozenset(
    "ad ads advert advertisement adverts ad-banner ad-container ad-slot ad-unit ad-wrapper google-ad sponsor sponsored"
    " promo promotion banner sidebar sidebar-left sidebar-right left-sidebar right-sidebar widget-area footer-widgets"
    " nav navbar navigation menu main-nav main-menu main-navigation nav-menu site-navigation post-navigation"
    " breadcrumb breadcrumbs footer site-footer page-footer newsletter newsletter-signup subscribe signup login"
    " share sharing share-buttons social social-share social-links related related-posts related-articles"
    " recommended pagination".split())
_LONG_SIDE_CLASSES = frozenset(
    "comment comments comments-area comment-list comment-section comment-form disqus disqus-thread respond"
    " cookie cookies cookie-banner cookie-consent cookie-notice consent notice popup modal".split())
_MOST = {"side": 0.5, "long": 0.9}
"""Share of the text above which an element must be a wrapper; comments and notices are often longer than an article."""
_CONTAINERS = frozenset("article body center div form html main section table tbody td tr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = frozenset("blockquote dl figure ol p pre table ul".split())
_SPLIT_SHARE = {"html": 0.5, "body": 0.5}
_SPLIT_SHARE_BELOW = 0.1
"""How long the other children of an element must be, compared with the densest part, for an article to be split over
them.  Directly below the body more of them surround the article."""
_ENDS_PARAGRAPH = _BLOCKS - {"html", "body"}
_SAME_LEVEL = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"tr", "table"}, "th": {"tr", "table"},
               "tr": {"table", "tbody", "thead", "tfoot"}}


class _Element:
    __slots__ = ("tag", "parent", "children", "dropped", "chars", "link_chars", "tags", "link_tags", "density",
                 "has_blocks", "kind", "own", "held")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[_Element | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0
        self.has_blocks = False
        self.kind: str | None = None
        self.own = self.held = 0


def _never_text(tag: str, attributes: list[tuple[str, str | None]], inside_article: bool) -> bool:
    if tag in _NEVER_TEXT or tag == "header" and not inside_article:
        return True
    return tag not in ("html", "body", "article", "main") and any(name == "hidden" for name, _ in attributes)


def _side_kind(tag: str, attributes: list[tuple[str, str | None]]) -> str | None:
    """``side`` for elements that by their name stand beside an article, ``long`` if they often exceed it."""
    if tag in ("html", "body", "article", "main"):
        return None
    kind = "side" if tag == "form" else None
    for name, value in attributes:
        if name in ("class", "id") and value:
            names = value.lower().replace("_", "-").split()
            if not _LONG_SIDE_CLASSES.isdisjoint(names):
                return "long"
            if not _SIDE_CLASSES.isdisjoint(names):
                kind = "side"
        elif name == "role" and (value or "").lower() in _SIDE_ROLES:
            kind = "side"
    return kind


class _TreeBuilder(HTMLParser):
    """Builds the element tree and closes what pages leave open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("html", None, False)
        self.elements = [self.root]
        self.open = {"html": 1}

    def _close(self, element: _Element) -> None:
        while self.at is not element.parent and self.at.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _nearest(self, tag: str, stop: frozenset | set = frozenset()) -> _Element | None:
        if not self.open.get(tag):
            return None
        element = self.at
        while element.parent and element.tag != tag and element.tag not in stop:
            element = element.parent
        return element if element.tag == tag and element.parent else None

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag == "body" and (head := self._nearest("head")):
            self._close(head)
        if tag in _ENDS_PARAGRAPH and (paragraph := self._nearest("p", _CONTAINERS)):
            self._close(paragraph)
        if tag in _SAME_LEVEL and (last := self._nearest(tag, _SAME_LEVEL[tag])):
            self._close(last)
        inside = bool(self.open.get("article") or self.open.get("main"))
        element = _Element(tag, self.at, self.at.dropped or _never_text(tag, attributes, inside))
        element.kind = _side_kind(tag, attributes)
        self.at.children.append(element)
        self.elements.append(element)
        if tag not in _EMPTY:
            self.at = element
            self.open[tag] = self.open.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        inline = tag not in _BLOCKS
        if element := self._nearest(tag, _CONTAINERS - {tag} if inline or tag == "p" else frozenset()):
            self._close(element)

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.children.append(data)


def _count_plain(elements: list[_Element]) -> None:
    """Fill in the characters outside links that each element holds."""
    for element in elements:
        element.held = 0 if element.dropped else element.own
    for element in reversed(elements):
        if element.parent and element.tag != "a" and not element.dropped:
            element.parent.held += element.held


def _leave_out(elements: list[_Element]) -> None:
    """Drop what stands beside the article by its name, but no element that wraps the article.

    The article is in the longest main element or else the longest article
    element, as comments may hold article elements too; without either, it is
    anywhere in the page.
    """
    for element in elements:
        element.own = sum(sum(map(len, c.split())) for c in element.children if isinstance(c, str))
    _count_plain(elements)
    article, within = elements[0], {id(e) for e in elements}
    for tag in ("main", "article"):
        marked = [e for e in elements if e.tag == tag and not e.dropped and id(e) in within]
        if marked:
            longest = above = max(marked, key=lambda e: e.held)
            while above:
                above.kind = None
                above = above.parent
            if article is elements[0]:
                article, within = longest, {id(longest)}
                for element in elements:
                    if id(element.parent) in within:
                        within.add(id(element))
    for kind in ("long", "side"):
        if any(e.kind == kind for e in elements):
            for element in elements:
                if element.parent and element.parent.dropped or element.kind == kind and (
                        id(element) not in within or element.held <= _MOST[kind] * article.held):
                    element.dropped = True
            _count_plain(elements)


def _measure(elements: list[_Element]) -> None:
    """Fill in sizes and link-adjusted densities, children before parents."""
    for element in reversed(elements):
        if element.dropped:
            continue
        element.chars += element.own
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if element.parent:
            above = element.parent
            above.chars += element.chars
            above.link_chars += element.link_chars
            above.tags += element.tags + 1
            above.link_tags += element.link_tags
            above.has_blocks |= element.has_blocks or element.tag in _BLOCKS
    body = elements[0]
    linked = body.link_chars / max(1, body.chars)
    for element in elements:
        if element.chars and not element.dropped:
            chars, tags = element.chars, max(1, element.tags)
            links, link_tags = max(1, element.link_chars), max(1, element.link_tags)
            base = math.log(chars / max(1, chars - links) * links + linked * chars + math.e)
            ratio = chars / links * tags / link_tags
            element.density = chars / tags * max(0.0, math.log(max(ratio, 1.0)) / math.log(max(base, 1.01)))


def _parts(element: _Element) -> list[_Element]:
    return [c for c in element.children if isinstance(c, _Element) and not c.dropped]


def _joined_parts(element: _Element) -> list[_Element]:
    """Parts of an element, after its loose text between blocks is put into paragraphs."""
    children: list[_Element | str] = []
    loose = None
    for child in element.children:
        text = isinstance(child, str)
        if not text and not child.dropped and (child.has_blocks or child.tag in _BLOCKS):
            children.append(child)
            loose = None
            continue
        if loose is None:
            loose = _Element("p", element, False)
            loose.kind = "loose"
            children.append(loose)
        loose.children.append(child)
        if text:
            loose.chars += sum(map(len, child.split()))
        elif not child.dropped:
            loose.chars += child.chars
            loose.link_chars += child.link_chars
    element.children = children
    return _parts(element)


def _plain(element: _Element) -> int:
    return element.chars - element.link_chars


def _without_link_lists(element: _Element) -> set[int]:
    """Ids of the parts that hold all text below an element but for lists of links."""
    kept, stack = set(), [element]
    while stack:
        part = stack.pop()
        if part.link_chars and part.has_blocks and part.tag not in _PARAGRAPHS:
            stack += _joined_parts(part)
        elif part.link_chars <= _plain(part) or part.kind != "loose" and (part.tag == "p" or part.tag in _HEADINGS):
            kept.add(id(part))
    return kept


def _unmarked_article(path: list[_Element]) -> set[int]:
    """Ids of the parts of an article that no tag marks; ``path`` leads from its densest part to the root.

    Paragraphs directly beside the article, and headings right before it, belong to it.
    """
    top = 0
    for k, (part, above) in enumerate(zip(path, path[1:], strict=False)):
        others = sum(_plain(c) for c in _joined_parts(above) if c is not part)
        if others >= _SPLIT_SHARE.get(above.tag, _SPLIT_SHARE_BELOW) * _plain(path[top]):
            top = k + 1
        elif any(c.tag not in _PARAGRAPHS | _HEADINGS and _plain(c) for c in _parts(above) if c is not part):
            break
    kept = _without_link_lists(path[top])
    for part, above in zip(path[top:], path[top + 1:], strict=False):
        beside = _joined_parts(above)
        at = beside.index(part)
        first = at
        while first and beside[first - 1].tag in _HEADINGS:
            first -= 1
        kept |= {id(c) for k, c in enumerate(beside) if c.link_chars <= _plain(c) and (
            c.tag in _PARAGRAPHS or c.tag == "h1" or first <= k < at)}
    return kept


def _chosen(root: _Element, elements: list[_Element]) -> set[int]:
    """Ids of the elements whose whole text is kept."""
    containers = [e for e in elements if e.tag in _CONTAINERS and not e.dropped and e.chars]
    if not containers:
        return {id(root)}
    best = max(containers, key=lambda e: sum(c.density for c in _parts(e)))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
        if path[-2].tag in ("article", "main"):
            best = path[-2]
    path = path[path.index(best):]
    least = min(e.density for e in path)
    if best.tag not in ("article", "main"):
        return _unmarked_article(path)
    kept = {id(best)}
    for below, element in zip(path, path[1:], strict=False):
        kept |= {id(c) for c in _parts(element)
                 if c is not below and (c.density >= least > 0 or c.tag == "h1")}
    return kept


def _blocks(root: _Element, kept: set[int]) -> list[str]:
    """Text of the kept elements, cut where block elements begin and end."""
    blocks: list[list[str]] = [[]]
    stack: list[tuple[_Element, bool, int]] = [(root, id(root) in kept, 0)]
    while stack:
        element, inside, k = stack.pop()
        if k == 0 and element.tag in _BLOCKS:
            blocks.append([])
        while k < len(element.children):
            child = element.children[k]
            k += 1
            if isinstance(child, str):
                if inside:
                    blocks[-1].append(child)
            elif child.tag == "br":
                blocks[-1].append(" ")
            elif not child.dropped:
                stack += [(element, inside, k), (child, inside or id(child) in kept, 0)]
                break
        else:
            if element.tag in _BLOCKS:
                blocks.append([])
    return [text for parts in blocks if (text := " ".join("".join(parts).split()))]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, with an empty line between them.

    Character references are decoded and white space inside a block becomes one
    space.  The text is empty for a null or empty page and one without content.
    """
    if not html:
        return ""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _leave_out(builder.elements)
    _measure(builder.elements)
    return "\n\n".join(_blocks(builder.root, _chosen(builder.root, builder.elements)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages(page_id, url, html)``.

    Pages of any length are read whole.  Rows that repeat stay as often as they
    are, ids and urls may be null, and other columns are ignored.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select("page_id", "url", text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))

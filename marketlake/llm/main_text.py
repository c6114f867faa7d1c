"""Main text of web pages by composite text density.

A page becomes a tree. Menus, adverts, forms and the like go by their element
or class name, unless they hold the page's article. For every node left, the
characters per tag, adjusted for links, say how text-heavy it is. The subtree whose children's densities sum to
the most is the main text; only nodes at least as dense as the sparsest one on
the way from the densest node up to the body can be chosen.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_FROM_READERS = re.compile(r"comment|disqus|replies|respond", re.I)
_SPACE = re.compile(r"\s+")

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that never belong to the main text.
DROPPED = RAW | {"nav", "footer", "aside", "form", "head", "svg", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video"}
# Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
CELLS = {"td", "th", "br"}  # part words, not blocks
# An opening tag also closes these, if one is open nearer than the elements in the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
# Class, id and role names that mark what surrounds an article, alone or joined as in cookie-notice.
SURROUNDINGS = {
    "ad", "ads", "adbox", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "side", "aside", "footer", "complementary",
    "contentinfo", "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "overlay", "newsletter", "subscribe", "signup",
    "login", "share", "sharing", "social", "related", "recommended", "comment", "comments", "disqus", "replies", "respond", "search",
    "pagination", "pager", "widget", "toolbar", "masthead", "topbar",
}


def _surrounds(attributes: str) -> bool:
    """Whether an element is hidden or named as surroundings; has-sidebar and overflow-hidden name a layout."""
    for found in _ATTRIBUTE.finditer(attributes or ""):
        name, value = found[1].lower(), (found[2] or found[3] or found[4] or "").lower()
        if name == "hidden" or (name == "aria-hidden" and value.strip() == "true") or (name == "style" and _NOT_SHOWN.search(value)):
            return True
        if name in ("class", "id", "role") and any(SURROUNDINGS.issuperset(filter(None, re.split(r"[-_]+", n))) for n in value.split() if n.strip("-_")):
            return True
    return False


class _Page:
    """The page's tree in document order: node n's subtree is n up to ``last[n]``."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.last = ["html"], [-1], [0]
        self.texts: list[tuple[int, str | None]] = []  # (node, text), or None where a block begins or ends
        self.text_from, self.text_to = [0], [0]
        self.chars, self.elements, self.link_chars, self.links = [0], [0], [0], [0]
        self.doubtful: list[int] = []  # surroundings by their name
        self.from_readers: set[int] = set()  # those of them that hold comments
        self._build(source)
        self._leave_out()

    def _open(self, tag: str, parent: int) -> int:
        node = len(self.tags)
        for column, value in ((self.tags, tag), (self.parents, parent), (self.last, node), (self.text_from, len(self.texts)),
                              (self.text_to, 0), (self.chars, 0), (self.elements, 1), (self.link_chars, 0), (self.links, int(tag == "a"))):
            column.append(value)
        return node

    def _build(self, source: str) -> None:
        stack, in_link, at = [0], 0, 0
        inside = [0]  # depths of the open doubtful elements: tags in one do not close what is around it

        def close() -> None:
            nonlocal in_link
            node = stack.pop()
            if len(stack) == inside[-1]:
                inside.pop()
                self.texts.append((node, None))
            elif self.tags[node] in BLOCKS:
                self.texts.append((node, None))
            in_link -= self.tags[node] == "a"
            self.text_to[node], self.last[node] = len(self.texts), len(self.tags) - 1

        def put(raw: str) -> None:
            if raw:
                text = html.unescape(raw)
                self.texts.append((stack[-1], text))
                n = len(_SPACE.sub("", text))
                self.chars[stack[-1]] += n
                if in_link:
                    self.link_chars[stack[-1]] += n

        while found := _MARKUP.search(source, at):
            put(source[at:found.start()])
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            closing = found[1] == "/"
            if closing:
                if any(self.tags[n] == tag for n in stack[max(1, inside[-1]):]):
                    while self.tags[stack[-1]] != tag:
                        close()
                    close()
                continue
            if tag in RAW:
                at = self._after_raw(source, at, tag)
                continue
            if tag in BLOCKS and any(self.tags[n] == "p" for n in stack[inside[-1]:]):
                while self.tags[stack[-1]] != "p":  # a block ends an open paragraph
                    close()
                close()
            for_tags, within = CLOSES.get(tag, (set(), set()))
            for depth in range(len(stack) - 1, inside[-1], -1):
                if for_tags and self.tags[stack[depth]] in for_tags:
                    while len(stack) > depth:
                        close()
                    break
                if not for_tags or self.tags[stack[depth]] in within:
                    break
            page_header = tag == "header" and not any(self.tags[n] in ("article", "main") for n in stack)
            doubtful = tag not in ("html", "body", "article", "main") and (tag in DROPPED or page_header or _surrounds(found[3]))
            if doubtful and tag in VOID:
                self.texts.append((stack[-1], None))
                continue
            if tag in CELLS:
                self.texts.append((stack[-1], " "))
            if tag in VOID:
                if tag == "hr":
                    self.texts.append((stack[-1], None))
                continue
            node = self._open(tag, stack[-1])
            if doubtful:
                self.doubtful.append(node)
                if _FROM_READERS.search(found[3] or ""):
                    self.from_readers.add(node)
                inside.append(len(stack))
            if doubtful or tag in BLOCKS:
                self.texts.append((node, None))
            in_link += tag == "a"
            stack.append(node)
        put(source[at:])
        while stack:
            close()

    def _leave_out(self) -> None:
        """Empty the doubtful elements, whatever their size.

        Those around the longest article stay. On a page that names no article
        and would be left without text, the one with most text of its own and
        those around it stay.
        """
        if not self.doubtful:
            return
        before, doubtful = [0, *accumulate(self.chars)], set(self.doubtful)
        nearest, own = [0] * len(self.tags), [0] * len(self.tags)  # each node's closest doubtful element, and the text that has it as such
        for n, above in enumerate(self.parents):
            nearest[n] = n if n in doubtful else nearest[above] if n else 0
            own[nearest[n]] += self.chars[n]

        def size(n: int) -> int:
            return before[self.last[n] + 1] - before[n]

        def from_readers(n: int) -> bool:
            while n := nearest[n]:
                if n in self.from_readers:
                    return True
                n = self.parents[n]
            return False

        # Comments may be articles by their tag. One outside all surroundings comes first.
        articles = [n for n, tag in enumerate(self.tags) if tag in ("article", "main") and size(n) and not (own[0] and from_readers(n))]
        inner = max((n for n in articles if not nearest[n]), key=size, default=0) or max(articles, key=size, default=0)
        if not inner and not own[0]:
            inner = max((n for n in self.doubtful if self.tags[n] == "form" or self.tags[n] not in DROPPED), key=own.__getitem__, default=0)
        gone = -1  # last node left out so far
        for n in self.doubtful:
            if n <= gone or n <= inner <= self.last[n]:
                continue
            gone = self.last[n]
            for column in (self.chars, self.elements, self.link_chars, self.links):
                column[n:gone + 1] = [0] * (gone + 1 - n)
            for at in range(self.text_from[n], self.text_to[n]):
                self.texts[at] = (n, None)

    @staticmethod
    def _after_raw(source: str, at: int, tag: str) -> int:
        end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, at)
        return end.end() if end else len(source)

    def main_node(self) -> int:
        """The node of the main text."""
        count = len(self.tags)
        for n in range(count - 1, 0, -1):
            above = self.parents[n]
            for column in (self.chars, self.elements, self.link_chars, self.links):
                column[above] += column[n]
        body = next((n for n in range(count) if self.tags[n] == "body"), 0)
        if not self.chars[body]:
            return 0
        link_share = self.link_chars[body] / self.chars[body]

        def density(n: int) -> float:
            chars, tags = self.chars[n], max(1, self.elements[n])
            if not chars:
                return 0.0
            linked, links = max(1, self.link_chars[n]), max(1, self.links[n])
            other = max(1, chars - self.link_chars[n])
            base = math.log(chars / other * self.link_chars[n] + link_share * chars + math.e)
            return chars / tags * max(0.0, math.log(chars / linked * tags / links)) / math.log(base + 1)

        densities = [density(n) for n in range(count)]
        sums = [0.0] * count
        for n in range(count - 1, 0, -1):
            sums[self.parents[n]] += densities[n]
        node = max(range(body, self.last[body] + 1), key=densities.__getitem__)
        threshold = densities[node]
        while node > body:
            threshold = min(threshold, densities[node])
            node = self.parents[node]
        best = max((n for n in range(body, self.last[body] + 1) if densities[n] >= threshold or n == body), key=lambda n: (sums[n], -n))
        if not sums[best]:
            return body
        # A named article is the unit of publication: take it whole if the densest text lies in it.
        node = best
        while node > 0:
            if self.tags[node] in ("article", "main"):
                return node
            node = self.parents[node]
        return best

    def text(self, node: int) -> str:
        blocks, parts = [], []
        for _, part in [*self.texts[self.text_from[node]:self.text_to[node]], (node, None)]:
            if part is not None:
                parts.append(part)
            elif parts:
                if block := _SPACE.sub(" ", "".join(parts)).strip():
                    blocks.append(block)
                parts = []
        return "\n\n".join(blocks)


def extract(source: str) -> str:
    """The page's main text: blocks parted by two line breaks, white space inside a block made single."""
    page = _Page(source)
    return page.text(page.main_node())


@F.pandas_udf(StringType())
def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Main text of whole pages; null, empty and text-free pages give an empty text."""
    for pages in batches:
        yield pd.Series([extract(p or "") for p in pages], dtype=object)

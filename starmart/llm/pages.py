"""The main text of web pages, by composite text density.

Every element of a page gets a density: its characters per tag, lowered the
more of them stand in links.  Articles are runs of dense siblings, so the
element whose children's densities have the largest sum holds the article.
The lowest density on the way from the body to it is the threshold: elements
that reach it elsewhere on the page hold parts of the article too.

Menus, adverts, comments and the like are left out first, by tag, role or
name.  Names mislead: a layout called "has-sidebar" or a form around the whole
page may hold the article, so elements that hold most of the page stay in.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DEEPEST = 500  # elements nested deeper count as siblings, as in browsers
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that are parts of an article, never a whole one.
_PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr td th hr".split())
#: Elements that never hold text of an article.
_NO_TEXT = set("head script style noscript template button select textarea input iframe object svg canvas audio video".split())
#: Elements that stand beside an article, unless they hold the page's main part.
_ASIDE = set("nav footer aside dialog menu".split())
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
_COMMENTS = r"comments?|disqus|respond"
_OTHERS = (
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|cookies?|consent|notices?|"
    r"popup|modal|share|sharing|social|related|newsletter|subscribe|widget"
)
_COMMENT_NAMES = re.compile(rf"(?:^|[\s_-])(?:{_COMMENTS})(?:$|[\s_-])", re.I)
_ASIDE_NAMES = re.compile(rf"(?:^|[\s_-])(?:{_COMMENTS}|{_OTHERS})(?:$|[\s_-])", re.I)
_WHOLE_NAMES = re.compile(rf"(?:^|\s)(?:{_OTHERS})(?:$|\s)", re.I)
#: What an element that seems to stand beside the article must hold to be looked at again; nothing for ``_ANY``.
_ANY: tuple[str, ...] = ()
_MAIN, _TITLE, _ARTICLE = ("main",), ("main", "h1"), ("main", "h1", "article")
#: What an opening tag closes if it is still open, up to the nearest of the elements after it.
_CLOSES = (
    {t: ({"p"}, {"td", "th", "button", "object", "caption"}) for t in (
        "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul"
    ).split()}
    | {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
    | {"tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
    | {"option": ({"option"}, {"select"})}
)


class _Page(HTMLParser):
    """A page as lists over its elements in page order; an element's subtree is the run of elements up to its end."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ends = ["#page"], [-1], [0]
        self.inside, self.linked = [False], [False]
        self.doubts: dict[int, tuple[str, ...]] = {}
        self.texts: list[tuple[int, str]] = []
        self.open = [0]
        self.feed(html)
        self.close()
        self._leave(0)
        self.aside = self._beside()
        self.texts = [(node, text) for node, text in self.texts if text == " " or not self.aside[node]]

    def _leave(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.ends[node] = len(self.tags)
        del self.open[depth:]

    def _close(self, names: set[str], borders: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                return self._leave(depth)
            if tag in borders:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        up, node = self.open[-1], len(self.tags)
        doubt = self._doubt(tag, attrs, self.inside[up])
        if doubt is not None:
            self.doubts[node] = doubt
        self.tags.append(tag)
        self.parents.append(up)
        self.ends.append(node + 1)
        self.inside.append(self.inside[up] or tag in ("article", "main"))
        self.linked.append(self.linked[up] or tag == "a")
        if tag not in _INLINE:
            self.texts.append((up, " "))
        if tag not in _VOID and len(self.open) < _DEEPEST:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # in HTML the slash closes nothing

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set())
        if tag not in _INLINE:
            self.texts.append((self.open[-1], " "))

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] not in _NO_TEXT:
            self.texts.append((self.open[-1], data))

    @staticmethod
    def _doubt(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> tuple[str, ...] | None:
        """None for an element that may hold the article; otherwise what it must hold for that."""
        if tag in _ASIDE or tag == "header" and not in_article:
            return _MAIN
        if tag in ("html", "body", "article", "main"):
            return None
        found = _ANY if tag == "form" else None
        for name, value in attrs:
            if name == "hidden" or name == "role" and value in _ASIDE_ROLES:
                return _MAIN
            if name in ("class", "id") and value and _ASIDE_NAMES.search(value):
                own = _TITLE if _COMMENT_NAMES.search(value) else _ARTICLE if _WHOLE_NAMES.search(value) else _ANY
                found = own if found is None or own == _TITLE else found or own
        return found

    def _beside(self) -> list[bool]:
        """Whether each element stands beside the article, by itself or with one around it.

        An element in doubt is kept if it holds more than half of the page's
        text outside links, and four times as much as would be left without it.
        """
        n = len(self.tags)
        places: dict[str, list[int]] = {t: [] for t in _ARTICLE}
        for node, tag in enumerate(self.tags):
            if tag in places:
                places[tag].append(node)
        sizes = [0] * n
        for node, text in self.texts:
            if not self.linked[node]:
                sizes[node] += len(text.strip())

        def holds(node: int, tag: str) -> bool:
            return bisect(places[tag], node) < bisect(places[tag], self.ends[node] - 1)

        def under(marked: set[int]) -> list[bool]:
            out = [False] * n
            for node in range(1, n):
                out[node] = out[self.parents[node]] or node in marked or self.tags[node] in _NO_TEXT
            return out

        def text_up_to(left_out: list[bool]) -> list[int]:
            return [0, *accumulate(0 if out else size for size, out in zip(sizes, left_out))]

        open_ = [x for x, tags in self.doubts.items() if not tags or any(holds(x, t) for t in tags)]
        if open_:
            text = text_up_to(under(self.doubts.keys() - set(open_)))
            open_ = [x for x in open_ if 2 * (text[self.ends[x]] - text[x]) > text[n]]  # each holds the next one
        beside = under(self.doubts.keys() - set(open_))
        if open_:
            text = text_up_to(beside)
            for node in open_:
                own = text[self.ends[node]] - text[node]
                if 4 * (text[n] - own) > own:
                    return under(self.doubts.keys() - set(open_[: open_.index(node)]))
        return beside

    def densities(self) -> list[float]:
        """Composite text density of every element."""
        n = len(self.tags)
        chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
        for node, text in self.texts:
            size = len(text.strip())
            chars[node] += size
            link_chars[node] += size * self.linked[node]
        for node in range(n - 1, 0, -1):
            if not self.aside[node]:
                up = self.parents[node]
                chars[up] += chars[node]
                link_chars[up] += link_chars[node]
                tags[up] += tags[node] + 1
                link_tags[up] += link_tags[node] + (self.tags[node] == "a")
        share = link_chars[0] / max(1, chars[0])
        out = []
        for c, lc, t, lt in zip(chars, link_chars, tags, link_tags):
            if not c:
                out.append(0.0)
                continue
            t, lt = max(1, t), max(1, lt)
            base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
            out.append(c / t * max(0.0, math.log(max(1.0, c / max(1, lc) * t / lt)) / math.log(base) if base > 1.0001 else math.log(c * t + 1)))
        return out

    def article(self) -> list[tuple[int, int]]:
        """The runs of elements that hold the article."""
        density = self.densities()
        sums = [0.0] * len(density)
        for node, text in self.texts:  # text that stands beside child elements counts as a child of its own
            sums[node] += len(text.strip())
        for node in range(1, len(density)):
            sums[self.parents[node]] += density[node]
        body = self.tags.index("body") if "body" in self.tags else 0
        holders = (x for x in range(body, self.ends[body]) if self.tags[x] not in _INLINE and self.tags[x] not in _PARAGRAPHS)
        best = max(holders, key=lambda x: (sums[x], -x))
        threshold, node = density[best], best
        while node > body:
            node = self.parents[node]
            threshold = min(threshold, density[node])
        runs, node = [], body
        while node < self.ends[body]:
            if node <= best < self.ends[node] and node != best:
                node += 1  # on the way to the article
            elif node == best or density[node] >= threshold > 0 and self.tags[node] not in _INLINE and not self.aside[node]:
                runs.append((node, self.ends[node]))
                node = self.ends[node]
            else:
                node = self.ends[node]
        return runs


def main_text(html: str | None) -> str:
    """The article of a page as plain text: blocks in page order, joined by single spaces; empty if there is none."""
    if not html:
        return ""
    page = _Page(html)
    runs = page.article()
    return " ".join("".join(t for node, t in page.texts if any(a <= node < b for a, b in runs)).split())


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the column ``html`` replaced by the main text; NULL and empty pages have an empty text."""
    kept = [c for c in pages.columns if c not in (html, name)]
    unused = "_" * (1 + max(map(len, pages.columns)))  # a struct needs a field even if no column is kept
    nested = pages.select(F.struct(F.lit(0).alias(unused), *[F.col(f"`{c}`") for c in kept]).alias("page"), F.col(html).alias("html"))
    kind = nested.schema["page"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["page", "text"])

    return nested.mapInArrow(rows, f"page {kind}, text string").select(*[f"page.`{c}`" for c in kept], F.col("text").alias(name))

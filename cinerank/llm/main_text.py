"""The main text of web pages, found by composite text density.

A page becomes a tree. Parts that tags, roles or class names mark as furniture (menus,
footers, comments and so on) are left out. Every other element gets a density: its
characters per tag, lowered where much of its text stands in links. The element whose
children's densities add up to most is the core of the article. The lowest density on the
path from there to the body is the threshold: neighbours along that path belong to the
article if they reach it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cinerank.llm import arrow_text as at_

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text is never part of an article.
UNREAD = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noembed noframes noscript object script search "
    "select style svg template textarea title video".split()
)
#: Words in class names, ids and roles that mark furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies copyright footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promotion recommended related search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar widget".split()
)
COMMENTS = frozenset("comment comments commentlist discussion disqus replies reply respond".split())
#: First words of names that speak about a part elsewhere, as in has-sidebar.
ABOUT = frozenset("has is no with without".split())
#: An open element of the key ends where one of its values starts, unless a list or table lies between.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("dl menu ol select table ul".split())

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNFINISHED = re.compile(r"<[a-z/!?]", re.I)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def named(attributes: dict[str, str | None], words: frozenset[str]) -> bool:
    """Whether a class, id or role begins or ends with one of ``words``."""
    for name in " ".join(attributes.get(k) or "" for k in ("class", "id", "role")).split():
        parts = [p.lower() for p in _NAME.findall(name)]
        if parts and parts[0] not in ABOUT and (parts[0] in words or parts[-1] in words):
            return True
    return False


class Page(HTMLParser):
    """A page as lists: per element its tag, parent and marks; per piece of text its element
    and block. Missing end tags are supplied as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marks = ["#root"], [0], [""]
        self.pieces: list[tuple[int, int, str]] = []
        self.open, self.n_open, self.block = [0], Counter(), 0
        self.feed(html)
        if _UNFINISHED.match(self.rawdata):
            self.reset()
        self.close()

    def end(self, depth: int) -> None:
        """Close all elements from place ``depth`` of the open ones."""
        for node in self.open[depth:]:
            self.n_open[self.tags[node]] -= 1
        del self.open[depth:]

    def close_open(self, tags: tuple[str, ...], stop: frozenset[str]) -> None:
        if not any(self.n_open[t] for t in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self.end(depth)
                return
            if tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            self.close_open(("p",), BLOCKS - {"p"})
        if tag in SIBLINGS:
            self.close_open(SIBLINGS[tag], SCOPES)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        values = dict(attrs)
        mark = ""
        if tag not in ("html", "body"):
            hidden = "hidden" in values or _HIDDEN.search(values.get("style") or "")
            if tag in UNREAD or hidden or named(values, COMMENTS):
                mark = "never"
            elif tag in ("form", "header") or (tag not in ("article", "main") and named(values, FURNITURE)):
                mark = "unless article"
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.marks.append(mark)
        self.open.append(len(self.tags) - 1)
        self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        self.close_open((tag,), frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], self.block, data))


def left_out(page: Page) -> list[bool]:
    """Which elements are furniture or lie in it.

    A form, a header or an element named like furniture stays where it holds the article or
    main element, and within these a header stays for its headline.
    """
    n = len(page.tags)
    holds, inside = [False] * n, [False] * n
    for i in range(1, n):
        inside[i] = inside[page.parents[i]] or page.tags[i] in ("article", "main")
    out = [mark == "never" for mark in page.marks]
    for i in range(1, n):
        out[i] = out[i] or out[page.parents[i]]
    for i in range(n - 1, 0, -1):
        if not out[i] and (holds[i] or page.tags[i] in ("article", "main") or (page.tags[i] == "h1" and inside[i])):
            holds[page.parents[i]] = True
    for i in range(1, n):
        out[i] = out[i] or out[page.parents[i]] or (page.marks[i] == "unless article" and not holds[i])
    return out


def densities(page: Page, out: list[bool]) -> tuple[list[float], list[float], list[bool]]:
    """Each element's composite density, the sum over its children, and whether it is a list of links.

    Text that stands in an element itself counts as a child.
    """
    n = len(page.tags)
    chars, link_chars, tags, links, own = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[page.parents[i]] or page.tags[i] == "a"
    for node, _, text in page.pieces:
        if not out[node]:
            size = len("".join(text.split()))
            own[node] += size
            link_chars[node] += size if in_link[node] else 0
    for i in range(n - 1, -1, -1):
        chars[i] += own[i]
        if i and not out[i]:
            up = page.parents[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            links[up] += links[i] + (page.tags[i] == "a")
    link_share = link_chars[0] / max(chars[0], 1)

    def density(c: int, t: int, lc: int, lt: int) -> float:
        if c == 0:
            return 0.0
        base = math.log(c / max(c - lc, 1) * lc + link_share * c + math.e)
        return c / max(t, 1) * math.log(c * max(t, 1) / (max(lc, 1) * max(lt, 1)) + 1) / max(math.log(base), 1.0)

    found = [0.0 if out[i] else density(chars[i], tags[i], link_chars[i], links[i]) for i in range(n)]
    sums = [density(own[i], 1, own[i] if in_link[i] else 0, 1) for i in range(n)]
    for i in range(1, n):
        sums[page.parents[i]] += found[i]
    menus = [links[i] >= 3 and link_chars[i] >= 0.9 * chars[i] for i in range(n)]
    return found, sums, menus


def main_text(html: str | None) -> str:
    """The article's text, one line per block; empty if there is none."""
    if not html:
        return ""
    page = Page(html)
    n = len(page.tags)
    out = left_out(page)
    density, sums, menus = densities(page, out)
    core = max((i for i in range(n) if not out[i]), key=lambda i: (sums[i], -i))
    path, node = [core], core
    while node:
        node = page.parents[node]
        path.append(node)
    body = next((k for k, i in enumerate(path) if page.tags[i] == "body"), len(path) - 1)
    path = path[: body + 1]
    threshold = min(density[i] for i in path)
    whole = next((i for i in reversed(path) if page.tags[i] == "article"), next((i for i in path if page.tags[i] == "main"), core))
    above = set(path[path.index(whole) + 1 :]) if whole == core else set()
    taken = [False] * n
    taken[whole] = True
    for i in range(1, n):
        up = page.parents[i]
        beside = up in above and i not in above and (density[i] >= threshold or page.tags[i] in HEADINGS)
        taken[i] = not out[i] and not menus[i] and (taken[i] or taken[up] or beside)
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.pieces:
        if taken[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extracted_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url, text and its length n_chars.

    A null or empty page, and one that holds furniture only, gives an empty text. Repeated
    rows are read each on their own; other columns are not read. A task holds one page's
    tree at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in at_.slices(batches, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            columns = [part.column("id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, url_column, "text", "n_chars"])

    narrow = pages.select(pages[id_column].alias("id"), pages[url_column].alias("url"), pages[html_column].alias("html"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"`{id_column}` {kind}, `{url_column}` string, text string, n_chars long")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))

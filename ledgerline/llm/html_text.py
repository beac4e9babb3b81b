"""Main text of web pages by composite text density.

A page becomes a tree of elements.  Boilerplate that its own markup names as
such (navigation, adverts, forms, reader comments ...) is cut off first.  A form
or an element with such a name stays if it holds an article or most of the text:
layouts are often named after a part of them ("no-sidebar").  Every
remaining element gets a density: its characters per tag, lowered where links
make up much of them.  The subtree whose children's densities add up to the most
is the core of the article; it is widened towards the body as long as the
density stays at or above that of the whole body, and more than links is gained.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
SILENT_TAGS = frozenset("head script style noscript template iframe object svg canvas audio video".split())
CUT_TAGS = SILENT_TAGS | frozenset("nav footer aside button select textarea dialog menu".split())
# Words in class, id or role that name boilerplate.
CUT_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner cookie "
                      "cookies consent gdpr notice menu nav navigation navbar breadcrumb breadcrumbs sidebar related "
                      "recommended share sharing social comment comments disqus newsletter subscribe signup footer "
                      "masthead pagination pager popup modal toolbar widget complementary contentinfo".split())
# Reader comments are often marked up as articles and can outgrow the text that they are about.
COMMENTS = frozenset(("comment", "comments", "disqus"))
ARTICLE = frozenset(("article", "main"))
NEVER_CUT = ARTICLE | {"html", "body"}
CLOSES_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
                             "h6 header hr main menu nav ol p pre section table ul".split())
# An opening tag ends an open element of these, up to the given container.
SIBLINGS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
            "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}


class Node:
    __slots__ = ("tag", "parent", "children", "cut", "doubtful", "comments", "size", "articles", "chars", "tags",
                 "link_chars", "link_tags", "density", "depth")

    def __init__(self, tag: str, parent: Node | None, cut: bool, doubtful: bool = False, comments: bool = False) -> None:
        self.tag, self.parent, self.cut, self.doubtful, self.comments = tag, parent, cut, doubtful, comments
        self.children: list[Node | str] = []
        self.size = self.articles = 0
        self.depth = parent.depth + 1 if parent else 0


class TreeBuilder(HTMLParser):
    """Builds the tree; forgives missing and surplus end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes = [self.root]  # parents first
        self.open = defaultdict(list)  # open elements by tag, the innermost last

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        if tag == "body":
            self.end("head", ())
        if tag in CLOSES_PARAGRAPH:
            self.end("p", ("table", "td", "th", "button"))
        if tag in SIBLINGS:
            ends, within = SIBLINGS[tag]
            for end in ends:
                self.end(end, within)
        names = {w for key, value in attrs if value and key in ("class", "id", "role")
                 for w in re.split(r"[^a-z0-9]+", value.lower())}
        cut = tag in CUT_TAGS or tag not in NEVER_CUT and any(key == "hidden" for key, _ in attrs)
        node = Node(tag, self.at, self.at.cut or cut, self.is_doubtful(tag, names), bool(names & COMMENTS))
        self.at.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag].append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.end(tag, ())

    def handle_data(self, data: str) -> None:
        if self.at.tag not in SILENT_TAGS:
            self.at.size += len(data.strip())
        if not self.at.cut:
            self.at.children.append(data)

    def end(self, tag: str, within: tuple[str, ...]) -> None:
        """End the innermost open ``tag`` and all it holds, looking no further than ``within``."""
        if not self.open[tag]:
            return
        node = self.open[tag][-1]
        if any(self.open[barrier] and self.open[barrier][-1].depth > node.depth for barrier in within):
            return
        while self.at is not node.parent:
            self.open[self.at.tag].pop()
            self.at = self.at.parent

    def is_doubtful(self, tag: str, names: set[str]) -> bool:
        """Whether an element is boilerplate by its name, unless what it holds says otherwise."""
        if tag in NEVER_CUT:
            return False
        return tag == "form" or bool(names & CUT_NAMES) or (
            (tag == "header" or "header" in names) and not self.inside_article())

    def inside_article(self) -> bool:
        return any(self.open[tag] for tag in ARTICLE)

    def cut_doubtful(self) -> None:
        """Cut the doubtful elements without an article or most of the page's text."""
        for node in reversed(self.nodes[1:]):
            node.parent.size += node.size
            if not node.cut:
                node.parent.articles += node.articles or (node.tag in ARTICLE and not node.comments)
        for node in self.nodes:
            if node.doubtful and not node.articles:
                most = 0.9 if node.comments else 0.5
                node.cut = node.cut or node.size <= most * self.root.size


def in_order(root: Node) -> list[Node]:
    """All kept elements, parents first."""
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack += [c for c in reversed(node.children) if isinstance(c, Node) and not c.cut]
    return nodes


def measure(nodes: list[Node]) -> None:
    """Composite text density of every element (``nodes`` has parents first, the body at the front)."""
    for node in reversed(nodes):
        kept = [c for c in node.children if isinstance(c, Node) and not c.cut]
        node.chars = sum(len(c.strip()) for c in node.children if isinstance(c, str)) + sum(c.chars for c in kept)
        node.tags = len(kept) + sum(c.tags for c in kept)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in kept)
        node.link_tags = node.tags + 1 if link else sum(c.link_tags for c in kept)
    body = nodes[0]
    body_links = body.link_chars / max(body.chars, 1)
    for node in nodes:
        per_tag = node.chars / max(node.tags, 1)
        plain = max(node.chars - node.link_chars, 1)
        link_chars, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)  # one scale with and without links
        base = math.log(node.chars * link_chars / plain + body_links * node.chars + math.e)
        value = max(node.chars, 1) / link_chars * max(node.tags, 1) / link_tags
        node.density = per_tag * max(math.log(value), 0.0) / base


def main_element(root: Node) -> Node:
    """The subtree that holds the article."""
    body = next((c for c in root.children if isinstance(c, Node) and c.tag == "body"), root)
    nodes = in_order(body)
    measure(nodes)
    best = max(nodes, key=lambda n: sum(c.density for c in n.children if isinstance(c, Node) and not c.cut)
               + sum(len(c.strip()) for c in n.children if isinstance(c, str)))
    around, at = set(), best
    while at:
        around.add(at)
        at = at.parent
    core, densest = set(in_order(best)), {}
    for node in reversed(nodes):
        densest[node] = max([node.density, *(densest[c] for c in node.children if c in densest)])
        # Nothing in it is as dense as the page: a sidebar of teasers that are articles, too.
        if node.doubtful and densest[node] < body.density and node not in around and node not in core:
            node.cut = True
    at = best
    while at is not body and (at.parent.density >= body.density or at.tag in INLINE):
        at = at.parent
        # Around the article, an element that adds links alone (a skip link, a menu) is passed over.
        if best.tag in INLINE or at.tag in ARTICLE or at.chars - at.link_chars > best.chars - best.link_chars:
            best = at
    return best


def blocks(node: Node) -> list[str]:
    """Texts of the blocks in page order, white space squeezed, empty ones left out."""
    done, current, stack = [], [], [node]
    while stack:
        item = stack.pop()
        if item is None:
            done.append(" ".join("".join(current).split()))
            current = []
        elif isinstance(item, str):
            current.append(item)
        elif item.tag == "br":
            current.append(" ")
        elif not item.cut:
            edge = [] if item.tag in INLINE else [None]
            stack += [*edge, *reversed(item.children), *edge]
    return [b for b in [*done, " ".join("".join(current).split())] if b]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by blank lines; empty if there is none."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.cut_doubtful()
    return "\n\n".join(blocks(main_element(builder.root)))


def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(html) for html in batch["html"]]
        yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: id, url, the article's ``text`` and its length ``n_chars`` in code points.

    Null and empty pages, and pages of boilerplate alone, have an empty text.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(extract, f"id {kind}, url string, text string, n_chars long")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")

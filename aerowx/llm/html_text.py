"""The main text of web pages, by composite text density.

The page becomes a tree.  What is boilerplate by its element or its class
(menus, footers, forms, adverts, comments ...) is left out, unless it turns out
to hold the article.  Each remaining
node has a density: its characters for each tag, lowered by the share that
stands in links.  Article bodies are nodes whose children are dense, so the
subtree with the largest sum of child densities wins; neighbours of the same
kind that are as dense as the path from the winner up to the body belong to it.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z",
    re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is text up to their end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
#: An element of the key ends an open element of the value that has no end tag yet.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tbody": {"tr", "td", "th", "thead", "tbody"}, "body": {"head"},
}
#: Open elements that such an ending does not reach beyond.
HOLDS = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "body", "html", "blockquote"}

BOILERPLATE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "object", "canvas", "audio", "video"}
#: Words of a class, id or role that mark boilerplate.
BOILERPLATE_NAMES = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo", "promotion",
    "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Those of them that may well hold more text than the article.
THREAD_NAMES = {"comment", "comments", "disqus"}
#: Elements that hold the page or the article, whatever their names say.
WHOLE = {"html", "body", "main", "article"}


class Node:
    """An element: its place in the tree and what its subtree holds."""

    __slots__ = ("name", "kind", "parent", "children", "dropped", "chars", "tags", "link_chars", "link_tags", "density", "plain", "titled", "in_article")

    def __init__(self, name: str, kind: str, parent: Node | None, dropped: bool):
        self.name, self.kind, self.parent, self.dropped = name, kind, parent, dropped
        self.children: list[Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.plain, self.titled = 0, name in ("h1", "article", "main")
        self.in_article = name == "article" or parent is not None and parent.in_article


def _marks(names: str) -> set[str]:
    return BOILERPLATE_NAMES.intersection(re.split(r"[\W_]+", names.lower())) if names else set()


def _is_boilerplate(name: str, names: str, parent: Node) -> bool:
    if name in WHOLE:
        return False
    return name in BOILERPLATE or bool(_marks(names)) or name == "header" and not parent.in_article


def _restore(nodes: list[Node], texts: list[tuple[Node, int, str]]) -> None:
    """Take back what was dropped by its name or as a form but holds the article.

    Such a container has most of the page's text outside links, and the title or
    article element, or next to nothing is left without it.  An article element
    inside something dropped stays unless its own name marks boilerplate.
    """
    left, linked = 0, set()
    for node in nodes:
        if node.name == "a" or id(node.parent) in linked:
            linked.add(id(node))
    for node, _, text in texts:
        if id(node) not in linked:
            size = len(text.strip())
            node.plain += size
            left += 0 if node.dropped else size
    for node in reversed(nodes[1:]):
        if node.name != "head":
            node.parent.plain += node.plain
            node.parent.titled |= node.titled
    for node in nodes[1:]:
        if not node.dropped:
            continue
        marks = _marks(node.kind)
        if node.name in ("article", "main"):
            node.dropped = bool(marks)
        elif not _is_boilerplate(node.name, node.kind, node.parent):
            node.dropped = node.parent.dropped
        elif node.name == "form" or marks and node.name not in BOILERPLATE:
            alone = left == 0 if marks & THREAD_NAMES else 10 * left < node.plain
            holds = 2 * node.plain > nodes[0].plain and (node.titled or alone)
            node.dropped = node.parent.dropped or not holds


def _inside(node: Node | None, name: str) -> Node | None:
    while node is not None and node.name != name:
        node = node.parent
    return node


def parse(page: str) -> tuple[Node, list[Node], list[tuple[Node, int, str]]]:
    """The root, all nodes in page order, and the texts as (node, block, text)."""
    root = Node("", "", None, False)
    nodes, texts, block, at = [root], [], 0, 0
    # The open elements, and where those of each name and the last of ``HOLDS`` stand among them.
    path, places, holders = [root], defaultdict(list), [0]

    def close(names: set[str], beyond_holders: bool) -> None:
        """End the innermost open element with one of the names, and all inside it."""
        place = max((places[name][-1] for name in names if places[name]), default=0)
        if place and (beyond_holders or place >= holders[-1]):
            while len(path) > place:
                places[path.pop().name].pop()
            while holders[-1] >= place:
                holders.pop()

    while at <= len(page):
        found = MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            texts.append((path[-1], block, html.unescape(text) if "&" in text else text))
        if not found:
            break
        at = found.end()
        if not found["name"]:
            continue
        name = found["name"].lower()
        if name in RAW and not found["end"]:
            if name == "svg" and found["attributes"].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            texts.append((path[-1], block, " "))
        if name not in INLINE:
            block += 1
        if found["end"]:
            close({name}, name not in INLINE)
            continue
        if name not in INLINE:
            close({"p"}, False)
        if name in ENDS:
            close(ENDS[name], False)
        names = " ".join("".join(x) for x in NAMED.findall(found["attributes"])) if found["attributes"] else ""
        above = path[-1]
        node = Node(name, names, above, above.dropped or _is_boilerplate(name, names, above))
        above.children.append(node)
        nodes.append(node)
        if name not in VOID and not found["attributes"].endswith("/"):
            places[name].append(len(path))
            if name in HOLDS:
                holders.append(len(path))
            path.append(node)
    _restore(nodes, texts)
    return root, nodes, [t for t in texts if not t[0].dropped]


def _measure(nodes: list[Node], texts: list[tuple[Node, int, str]], body: Node) -> None:
    for node, _, text in texts:
        size = len(" ".join(text.split()))
        node.chars += size
        if node.name == "a":
            node.link_chars += size
    for node in reversed(nodes):
        above = node.parent
        if above is None or node.dropped:
            continue
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags
        above.chars += node.chars
        above.tags += node.tags + 1
        above.link_chars += node.link_chars
        above.link_tags += node.link_tags + (node.name == "a")
    in_links = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.dropped or not node.chars:
            continue
        chars, tags, links = node.chars, max(1, node.tags), max(1, node.link_chars)
        base = math.log(chars * links / max(1, chars - node.link_chars) + in_links * chars + math.e)
        share = chars / links * tags / max(1, node.link_tags)
        node.density = chars / tags * math.log(max(1.0, share)) / max(1e-9, math.log(max(base, 1 + 1e-9)))


def main_nodes(nodes: list[Node], body: Node) -> list[Node]:
    """The subtree with the largest sum of child densities, and its equals beside it."""
    best = max((n for n in nodes if not n.dropped and n.chars), key=lambda n: sum(c.density for c in n.children), default=body)
    if article := _inside(best, "article"):
        return [article]
    least, node = best.density, best
    while node is not None and node is not body:
        node = node.parent
        if node is not None:
            least = min(least, node.density)
    beside = best.parent.children if best.parent and best is not body else [best]
    return [n for n in beside if n is best or not n.dropped and (n.name, n.kind) == (best.name, best.kind) and n.density >= least]


def main_text(page: str | None) -> str:
    """The article's text, one line for each block; empty if there is none.

    Character references are decoded and white space inside a block becomes
    one space.
    """
    root, nodes, texts = parse(page or "")
    body = next((n for n in nodes if n.name == "body"), root)
    _measure(nodes, texts, body)
    chosen = {id(n) for n in main_nodes(nodes, body)}
    kept = {id(None): False}
    for node in nodes:
        kept[id(node)] = id(node) in chosen or kept[id(node.parent)]
    blocks: dict[int, list[str]] = {}
    for node, block, text in texts:
        if kept[id(node)]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, each page's main text, in place of its markup.

    A null or empty page, and one without an article, has an empty text.  A
    page that breaks off is read as far as it goes.  Other columns stay, but
    for one called ``text``.
    """

    @F.pandas_udf("string")
    def extracted(batch: pd.Series) -> pd.Series:
        return batch.map(main_text)

    others = [c for c in pages.columns if c not in (html_column, "text")]
    return pages.select(*others, extracted(F.col(html_column)).alias("text"))

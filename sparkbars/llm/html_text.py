"""Extract the main text of web pages by composite text density."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from sparkbars.llm.text_bytes import pieces

#: A comment, a declaration or a tag. A tag whose quotes aren't closed ends at the first ">".
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+(?=>|\Z)|[^>]*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'>/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++)))?")

#: Their content is text up to the end tag, not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold the article's text.
DROPPED = RAW | set(
    "aside audio button canvas datalist dialog embed footer form head input menu nav noscript object option select "
    "svg template video".split()
)
#: Words in class, id or role that mark parts beside the article.
BESIDE = set(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notification pagination popup promo promotion related replies respond share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that say nothing of a part's content.
LAYOUT = set(
    "area articles bar block body box button buttons container content icons inner item items links list outer posts section text thread "
    "top bottom left right wrap wrapper".split()
)
#: Start tags that end an open element of the same group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_KEEPS_OPEN = {"ul", "ol", "dl", "table"}


@dataclass(slots=True, eq=False)
class Node:
    """A block element; inline elements only count for the block they stand in."""

    name: str
    parent: Node | None
    dropped: bool = False
    in_article: bool = False
    parts: list[str | Node] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    total: float = 0.0


def _is_beside(marks: str, in_article: bool) -> bool:
    """Whether class, id or role mark a part beside the article.

    One telling word suffices outside an article. Inside, a name must have no other words than such: `social-history` is
    a chapter, `social-share` isn't.
    """
    for name in marks.lower().split():
        words = {word for word in re.split(r"[^a-z]+", name) if word}
        if not words.isdisjoint(BESIDE) and (not in_article or words <= BESIDE | LAYOUT):
            return True
    return False


class _OpenTags:
    """The open elements from the outermost to the innermost, and where those of each name stand among them."""

    def __init__(self, root: Node):
        self.tags = [("", root)]
        self.places: dict[str, list[int]] = {}
        self.blocks = [0]

    def open(self, name: str, node: Node) -> None:
        self.places.setdefault(name, []).append(len(self.tags))
        if name not in INLINE:
            self.blocks.append(len(self.tags))
        self.tags.append((name, node))

    def close(self, depth: int) -> None:
        """Close all elements from `depth` on."""
        while len(self.tags) > depth:
            name, _ = self.tags.pop()
            self.places[name].pop()
            if name not in INLINE:
                self.blocks.pop()

    def innermost(self, name: str) -> int | None:
        """Place of the element that an end tag closes. An inline end tag doesn't close blocks."""
        places = self.places.get(name)
        return places[-1] if places and (name not in INLINE or places[-1] > self.blocks[-1]) else None

    def ended_by(self, name: str) -> int:
        """Place of the outermost element that ends where a block called `name` starts; beyond the last one if none does."""
        border = max((self.places[x][-1] for x in _KEEPS_OPEN if self.places.get(x)), default=0)
        ended = (self.places.get(x, []) for x in ENDS.get(name, set()) | {"p"})
        return min((places[i] for places in ended if (i := bisect(places, border)) < len(places)), default=len(self.tags))


def parse(html: str) -> tuple[Node, list[Node]]:
    """The tree of block elements, and its nodes in page order. Unclosed and stray tags are allowed."""
    root = Node("", None)
    nodes, open_tags = [root], _OpenTags(root)
    node, at = root, 0

    def text(raw: str) -> None:
        if raw and not node.dropped:
            raw = unescape(raw) if "&" in raw else raw
            node.parts.append(raw)
            size = len(raw) - raw.count(" ")
            node.chars += size
            node.link_chars += size if open_tags.places.get("a") else 0

    while match := _TAG.search(html, at):
        text(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if match[1]:
            depth = open_tags.innermost(name)
            if depth is not None:
                open_tags.close(depth)
                node = open_tags.tags[-1][1]
            continue
        if name in INLINE or name in VOID:
            node.tags += 1
            node.link_tags += name == "a"
            if name in ("br", "hr"):
                text(" ")
            elif name not in VOID:
                open_tags.open(name, node)
            continue
        open_tags.close(open_tags.ended_by(name))
        node = open_tags.tags[-1][1]
        if name in ("html", "body"):
            continue
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(match[3])}
        marks = " ".join(attributes.get(x, "") for x in ("class", "id", "role"))
        hidden = "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", ""), re.I)
        is_article = name in ("article", "main")
        node = Node(
            name, node,
            node.dropped or name in DROPPED or name == "header" and not node.in_article or bool(hidden)
            or not is_article and _is_beside(marks, node.in_article),
            is_article or node.in_article,
        )
        node.parent.parts.append(node)
        nodes.append(node)
        open_tags.open(name, node)
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
    text(html[at:])
    return root, nodes


def _weigh(nodes: list[Node]) -> None:
    """Characters per tag of each node, lowered by its share of links, and the sum over its children."""
    for node in reversed(nodes):
        node.tags += 1
        if node.parent and not node.dropped:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    page = nodes[0]
    for node in reversed(nodes):
        if node.chars and not node.dropped:
            linked = max(node.link_chars, 1)
            plain = max(node.chars - node.link_chars, 1)
            base = log(node.chars / plain * linked + page.link_chars / max(page.chars, 1) * node.chars + e)
            ratio = node.chars / linked * node.tags / max(node.link_tags, 1)
            node.density = node.chars / node.tags * max(log(max(ratio, 1.0)) / max(log(base), 1.0), 0.0)
            node.total = node.total or node.density  # a leaf is its own sum
            if node.parent:
                node.parent.total += node.density


def _main_nodes(nodes: list[Node]) -> list[Node]:
    """The subtree with the largest sum, and others that are as dense as the path from it up to the body.

    If that subtree lies in an <article> or <main>, the innermost one is taken whole in its place. Its neighbours of the
    same kind belong to it if they hold no links, however short they are.
    """
    _weigh(nodes)
    best = max((x for x in nodes if not x.dropped), key=lambda x: x.total)
    if not best.chars:
        return []
    path = []
    node, marked = best, False
    while node:
        if not marked and node.name in ("article", "main"):
            best, path, marked = node, [], True
        path.append(node)
        node = node.parent
    # beside an <article> the whole page counts too: parts of a story can be far shorter than its longest one
    threshold = min((x.density for x in (path if marked else path[:-1])), default=best.density)
    chosen = []
    inside = {id(x) for x in path}
    taken: set[int] = set()
    for node in nodes:
        if id(node.parent) in taken:
            taken.add(id(node))
        elif node is best or id(node) not in inside and not node.dropped and (
            node.density >= threshold or node.parent is best.parent and node.name == best.name and node.chars and not node.link_tags
        ):
            chosen.append(node)
            taken.add(id(node))
    return chosen


def _blocks(node: Node) -> Iterator[str]:
    """The text of each block below a node, in page order."""
    todo: list[str | Node | None] = [node]
    text: list[str] = []
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            text.append(part)
            continue
        if block := " ".join("".join(text).split()):
            yield block
        text = []
        if part and not part.dropped:
            todo.append(None)
            todo.extend(reversed(part.parts))


def main_text(html: str | None) -> str:
    """The page's main text: its blocks, with white space turned into single spaces, joined by blank lines."""
    _, nodes = parse(html or "")
    return "\n\n".join(block for node in _main_nodes(nodes) for block in _blocks(node))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the column `text`, the main text of `html`, in place of `html` (and of any column `text`).

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are left out; character
    references are decoded. Null and empty pages, and pages without text, give an empty string.
    """
    keep = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "html"):
                texts = pa.array([main_text(html.as_py()) for html in part.column("html")], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), texts], [*keep, "text"])

    schema = StructType([*(pages.schema[c] for c in keep), StructField("text", StringType())])
    return pages.select(*keep, "html").mapInArrow(extract, schema)

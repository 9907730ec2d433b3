"""Main texts of web pages, by what a site's pages have in common.

The pages of a host are laid over one another: elements with the same tags and
classes from the top down are one node of the site's style tree. Page furniture
looks and reads alike on every page, an article doesn't. A node's importance is
therefore the entropy of its presentations over the pages, and of its texts: a
text on every page counts nothing, one on a single page fully. Nodes of low
importance are cut out of every page of the host.

What an element declares itself to be comes first: ``nav``, ``footer``, a class
such as ``sidebar`` or ``comments``. Where a page marks its article, the rest
of the page is left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forcelab.llm.stages import stored

#: Nodes below this importance are page furniture.
MIN_IMPORTANCE = 0.3
#: Weight of the texts; the rest is that of the presentation.
TEXT_WEIGHT = 0.9
#: Different pages that must have a node before it is measured.
MIN_PAGES = 10
#: A list of so many entries with so large a share of linked text is a menu, unless it is part of an article.
MENU_ENTRIES, MENU_SHARE = 3, 0.8

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p",
    "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: What a start tag ends, and the elements beyond which it ends nothing.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "option": ({"option"}, {"select"})}
#: Elements that are never part of an article's text.
FURNITURE = {
    "head", "nav", "aside", "footer", "form", "search", "menu", "dialog", "noscript", "template", "svg", "math", "canvas", "object", "audio", "video", "button",
    "select", "datalist",
}
ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search", "toolbar"}
#: Words in class names and ids of page furniture.
NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "banner", "breadcrumb", "breadcrumbs", "byline", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination",
    "popup", "promo", "promoted", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
#: Words that say what an element surrounds or lacks, not what it is.
MODIFIERS = {"has", "no", "with", "without"}
ARTICLE_NAMES = {"article", "content", "entry", "post", "story"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(slots=True)
class Element:
    tag: str
    node: int
    furniture: bool
    region: int
    linked: bool


@dataclass(slots=True)
class Block:
    """The text between two block-level tags: its node, surrounding node, inline tags, linked characters and region."""

    node: int
    parent: int
    text: str
    style: str
    linked: int
    region: int
    heading: bool


#: Where a text lies: anywhere in the page, in its main part, in an article.
PAGE, MAIN, ARTICLE = range(3)


#: Attributes that say what an element is.
_TELLING = re.compile(r"class|id|role|style|hidden", re.I)
#: Elements that end an open paragraph leave those around these alone.
_PARAGRAPH, _AROUND = frozenset({"p"}), frozenset({"table", "article", "section", "div", "td", "li", "blockquote"})
_NONE, _TABLE = frozenset(), frozenset({"table"})


@lru_cache(maxsize=1 << 12)
def _described(tag: str, inside: str, region: int) -> tuple[str, bool, int]:
    """Looks of an element for the style tree, whether it is declared furniture, and the region within it."""
    attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(inside)}
    within = ARTICLE if tag == "article" else max(region, MAIN) if tag == "main" or attributes.get("role") == "main" else region
    return _NUMBER.sub("0", f"{tag}.{attributes.get('class', '')}"), _declared(tag, attributes, region), within


def _declared(tag: str, attributes: dict[str, str], region: int) -> bool:
    """Whether an element says that it isn't part of an article."""
    if tag in FURNITURE or attributes.get("role", "").lower() in ROLES or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if _HIDDEN.search(attributes.get("style", "")):
        return True
    if tag in ("html", "body", "main"):
        return False
    # An article within an article is what readers or others add to it.
    if region == ARTICLE and tag == "article" or region != ARTICLE and tag == "header":
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {w.lower() for w in _WORD.findall(name)}
        if not words & MODIFIERS and (words & NAMES or "header" in words and region != ARTICLE and not words & ARTICLE_NAMES):
            return True
    return False


def page_blocks(html: str) -> list[Block]:
    """The texts of a page in order, without those in declared furniture. Unclosed and stray tags are put up with."""
    stack = [Element("", 0, False, PAGE, False)]
    blocks: list[Block] = []
    pieces: list[str] = []
    styles: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            inner = next(i for i in range(len(stack) - 1, -1, -1) if not i or stack[i].tag in BLOCKS)
            block = stack[inner]
            outer = next((e for e in reversed(stack[:inner]) if e.tag in BLOCKS and e.tag not in ("li", "p")), stack[0])
            blocks.append(Block(block.node, outer.node, text, " ".join(styles), linked, block.region, block.tag in HEADINGS))
        pieces.clear()
        styles.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1].furniture:
            text = unescape(raw) if "&" in raw else raw
            pieces.append(text)
            if stack[-1].linked:
                linked += len(text)

    def end(tags, beyond=_NONE) -> None:
        for i in range(len(stack) - 1, 0, -1):
            tag = stack[i].tag
            if tag in tags:
                del stack[i:]
                return
            if tag in beyond:
                return

    while match := _TAG.search(html, at):
        add(html[at:match.start()])
        at = match.end()
        closing, tag, inside = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            flush()
        if tag == "br":
            pieces.append(" ")
        elif closing:
            end((tag,), _NONE if tag in BLOCKS else _TABLE)
        elif tag in RAW:
            rest = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            at = rest.start() if rest else len(html)
        elif tag not in VOID:
            if tag in BLOCKS:
                end(_PARAGRAPH, _AROUND)
            if tag in ENDS:
                end(*ENDS[tag])
            above = stack[-1]
            looks, declared, region = _described(tag, inside if _TELLING.search(inside) else "", above.region)
            node = xxhash.xxh64_intdigest(looks, above.node & 0x7FFFFFFF) >> 1 if tag in BLOCKS else above.node
            stack.append(Element(tag, node, above.furniture or declared, region, above.linked or tag == "a"))
            if tag not in BLOCKS:
                styles.append(tag)
    add(html[at:])
    flush()
    return blocks


def candidates(html: str) -> list[Block]:
    """The blocks of a page that may belong to its article: those in the part that it marks as such, and no menus."""
    blocks = page_blocks(html)
    region = max((b.region for b in blocks), default=PAGE)
    blocks = [b for b in blocks if b.region == region]
    if region == ARTICLE:
        return blocks
    lists = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        entry = lists[b.parent]
        entry[0], entry[1], entry[2] = entry[0] + 1, entry[1] + b.linked, entry[2] + len(b.text)
    menus = {parent for parent, (n, linked, size) in lists.items() if n >= MENU_ENTRIES and linked >= MENU_SHARE * size}
    return [b for b in blocks if b.parent not in menus]


def _features(html: str) -> Iterator[tuple[int, bool, int, int]]:
    """Node, whether it is a text, hash of presentation or text, and hash of all the page's texts."""
    blocks = candidates(html)
    edition = xxhash.xxh64_intdigest(_NUMBER.sub("0", "\n".join(b.text for b in blocks))) >> 1
    styles = defaultdict(list)
    for b in blocks:
        if not (b.heading and b.region == ARTICLE):
            styles[b.node].append(b.style)
            yield b.node, True, xxhash.xxh64_intdigest(_NUMBER.sub("0", b.text)) >> 1, edition
    for node, parts in styles.items():
        yield node, False, xxhash.xxh64_intdigest("\n".join(parts)) >> 1, edition


def site_furniture(pages: DataFrame) -> DataFrame:
    """Per ``host``, the nodes of its style tree that carry little information: ``furniture``, an array.

    ``pages`` has ``host`` and ``html``. Pages with equal texts count once, so
    an article stored many times doesn't pass for furniture.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *f) for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for f in _features(html or "")]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "node", "is_text", "feature", "edition"])

    found = pages.select("host", "html").mapInArrow(run, "host string, node bigint, is_text boolean, feature bigint, edition bigint")
    spread = found.groupBy("host", "node", "is_text", "feature").agg(F.count_distinct("edition").alias("n"))
    n, text = F.col("n"), F.col("is_text")
    nodes = spread.groupBy("host", "node").agg(
        F.sum(F.when(~text, n)).alias("pages"), F.sum(F.when(~text, n * F.ln(n))).alias("alike"), F.avg(F.when(text, F.ln(n))).alias("repeated"))
    whole = F.ln("pages")
    importance = (1 - TEXT_WEIGHT) * (whole - F.col("alike") / F.col("pages")) / whole + TEXT_WEIGHT * (1 - F.col("repeated") / whole)
    return nodes.filter((F.col("pages") >= MIN_PAGES) & (importance < MIN_IMPORTANCE)).groupBy("host").agg(F.collect_list("node").alias("furniture"))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, in place of ``html``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one. A null or empty page, or one that is
    all furniture, has an empty text. Pages without ``url`` are measured
    together. A page that consists of repeated blocks alone keeps them. Repeated rows are treated alike; a column ``text`` is replaced.
    Spark sends the sites' furniture to all tasks where it is small, and
    otherwise joins by host, splitting hosts with many pages.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    kept = [c for c in pages.columns if c.lower() not in (html.lower(), "text")]
    numbered = pages.select(F.struct(*kept).alias("page"), host.alias("host"), F.col(html).alias("html"))
    furniture = stored(site_furniture(numbered), "site_furniture")
    joined = numbered.join(furniture, "host", "left").select("page", "html", "furniture")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, nodes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                low = set(nodes or ())
                blocks = candidates(source or "")
                telling = [b for b in blocks if b.node not in low or b.heading and b.region == ARTICLE]
                texts.append(" ".join(b.text for b in telling or blocks))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["page", "text"])

    found = joined.mapInArrow(run, f"page {numbered.schema['page'].dataType.simpleString()}, text string")
    return found.select("page.*", "text")

"""Main text of web pages, chosen by how much text and punctuation each tag path carries."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.session import ship_code_with_tasks

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^'"<>]|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)"""
                     r"""|<[a-zA-Z][^<>]*(?:>|(?=<)|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math object xmp noembed".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
th thead tr ul""".split())
# Elements that never hold article text.
BOILERPLATE = frozenset("head nav footer aside form button select menu dialog fieldset label audio video canvas".split())
# An opening tag that ends an open element of these names, up to the nearest element of the second group.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
# Words in class, id and role that name parts of a page around its article. They count against an element,
# but never against one that holds most of the page's running text.
_AROUND = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|adsense|sponsor(?:ed|s)?|promo(?:tion|ted)?|banner
|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|site-header|page-header|topbar|toolbar|comments?|disqus
|repl(?:y|ies)|discussion|respond|cookies?|consent|gdpr|notices?|notification|alert|popup|modal|overlay|newsletter
|subscri(?:be|ption)|signup|login|search|share|sharing|social|related|recommend(?:ed|ations?)?|more-stories|trending
|widget|pagination|pager|copyright|disclaimer|complementary|contentinfo|skip-link)(?=$|[\s_-])""".replace("\n", ""), re.I)


# Names of readers' comments, which may well be longer than the article.
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies)|discussion|respond)(?=$|[\s_-])", re.I)
_SENTENCE_END = re.compile(r"[.!?。！？…]")


@dataclass
class Node:
    """An element that is open or was; ``path`` numbers the distinct sequences of tags from the root."""

    tag: str
    path: int
    parent: Node | None
    around: str = ""  # "part" or "comments" if judged to stand around the article
    text: float = 0.0  # selected text below
    heads: int = 0  # top headings below
    children: list[Node] = field(default_factory=list)
    out: bool = False  # left out, with all that is below

    def __post_init__(self):
        above = self.parent
        self.block = self if above is None or self.tag in BLOCKS else above.block
        self.in_article = self.tag in ("article", "main") or bool(above and above.in_article)
        # The paragraph that the start of a block would end.
        self.paragraph = self if self.tag == "p" else None if above is None or self.tag in BLOCKS else above.paragraph
        self.run = (-1, None)  # the block that text right below continues, and the number of borders before it


@dataclass
class Block:
    """A run of text without a block border in it."""

    node: Node
    parts: list[str]
    text: str = ""


def _judged(tag: str, attributes: str, parent: Node) -> str:
    """Whether an element looks like a part of the page around its article: "part", "comments" or nothing."""
    if tag in BOILERPLATE or (tag == "header" and not parent.in_article):
        return "part"
    if tag in ("html", "body", "main", "article") or not attributes:
        return ""
    found = ""
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return "part"
        if name in ("class", "id", "role"):
            if _COMMENTS.search(value):
                return "comments"
            # Inside an article an id is the address of a section and names its subject.
            if not (name == "id" and parent.in_article) and _AROUND.search(value):
                found = "part"
    return found


def gather(nodes: list[Node], values: dict[int, float], name: str) -> None:
    """Add up values given for some nodes into the attribute ``name`` of these and of all nodes above them."""
    for node in nodes:
        setattr(node, name, values.get(id(node), 0))
    for node in reversed(nodes):  # nodes come after those above them
        if node.parent:
            setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))


def blocks_of(page: str) -> tuple[list[Node], list[Block]]:
    """The elements of a page in order, and its blocks of text outside scripts, styles and the parts around the article."""
    node = Node("", 0, None)
    nodes, paths, blocks, at, borders = [node], {}, [], 0, 0

    def add(text: str) -> None:
        before, block = node.block.run
        if before != borders:
            if not text or text.isspace():
                return
            block = Block(node.block, [])
            blocks.append(block)
            node.block.run = (borders, block)
        block.parts.append(text)

    while found := _MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            holder = node
            while holder and holder.tag != tag:
                holder = holder.parent
            if holder and holder.parent:
                node = holder.parent
            borders += tag in BLOCKS
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            borders += tag == "hr"
            if tag == "br":
                add(" ")
            continue
        if tag in ENDS:
            ends, within = ENDS[tag]
            holder = node
            while holder and holder.tag not in ends and holder.tag not in within:
                holder = holder.parent
            if holder and holder.tag in ends:
                node = holder.parent
        elif tag in BLOCKS and node.paragraph:
            node = node.paragraph.parent
        new = Node(tag, paths.setdefault((node.path, tag), len(paths) + 1), node, _judged(tag, found[3], node))
        node.children.append(new)
        nodes.append(new)
        node = new
        borders += tag in BLOCKS
        if new.around:  # text around the article is no part of the block it stands in
            new.block = new
    add(page[at:])
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    leave_out(nodes, blocks)
    return nodes, [b for b in blocks if b.text and not b.node.out]


def leave_out(nodes: list[Node], blocks: list[Block]) -> None:
    """Mark what stands around the article, but nothing that holds the article or nearly all of its running text."""
    running: dict[int, float] = {}
    for block in blocks:
        if len(block.text) >= 30 and _SENTENCE_END.search(block.text):
            running[id(block.node)] = running.get(id(block.node), 0) + len(block.text)
    gather(nodes, running, "text")
    gather(nodes, {id(n): 1 for n in nodes if n.tag == "h1"}, "heads")
    article = max((n for n in nodes if n.tag in ("article", "main")), key=lambda n: n.text, default=None)
    above, within = set(), set()
    holder = article
    while holder:
        above.add(id(holder))
        holder = holder.parent
    for one in nodes:
        if one is article or (one.parent and id(one.parent) in within):
            within.add(id(one))
        if one.around == "comments":
            holds = id(one) in above and one.heads > 0
        elif article is None:  # nothing marks the article
            holds = one.text > nodes[0].text / 2 and one.heads > 0
        elif id(one) in above:
            holds = one.heads > 0 or one.text > nodes[0].text / 2
        else:
            holds = id(one) in within and one.tag not in BOILERPLATE and one.text > 0.8 * article.text
        one.out = bool(one.parent and one.parent.out) or bool(one.around and not holds)


def path_ratios(blocks: list[Block]) -> dict[int, float]:
    """How much each tag path looks like running text.

    Two ratios per path, text per block and punctuation per block, are smoothed
    over the neighbouring blocks in page order and multiplied.
    """
    sums: dict[int, list[float]] = {}
    for block in blocks:
        own = sums.setdefault(block.node.path, [0, 0, 0])
        own[0] += 1
        own[1] += len(block.text)
        own[2] += len(re.findall(r"[.,;:!?…、。，！？]", block.text))
    kernel = [math.exp(-(i * i) / 2) for i in range(-2, 3)]
    smooth: dict[int, list[float]] = {}
    for i, block in enumerate(blocks):
        near = [(blocks[i + k - 2].node.path, w) for k, w in enumerate(kernel) if 0 <= i + k - 2 < len(blocks)]
        weight = sum(w for _, w in near)
        for_path = smooth.setdefault(block.node.path, [0, 0, 0])
        for_path[0] += 1
        for j in (1, 2):
            for_path[j] += sum(w * sums[p][j] / sums[p][0] for p, w in near) / weight
    return {path: (length / n) * (1 + marks / n) for path, (n, length, marks) in smooth.items()}


def main_text(page: str) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none.

    Paths whose ratio is at least half the text-weighted mean count as content.
    The article is the smallest element that holds nearly all content together
    with its heading, and all its own blocks are returned, however short.
    """
    nodes, blocks = blocks_of(page)
    if not blocks:
        return ""
    ratios = path_ratios(blocks)
    total = sum(len(b.text) for b in blocks)
    mean = sum(ratios[b.node.path] * len(b.text) for b in blocks) / total
    chosen: dict[int, float] = {}
    for block in blocks:
        if ratios[block.node.path] >= mean / 2:
            chosen[id(block.node)] = chosen.get(id(block.node), 0) + len(block.text)
    gather(nodes, chosen, "text")
    gather(nodes, {id(b.node): 1 for b in blocks if b.node.tag == "h1"}, "heads")
    article = _descend(nodes[0], 0.9)
    if article.tag not in ("article", "main"):  # nothing marks the article, so no content may stay outside
        article = _descend(nodes[0], 1)
    inside = {id(article)}
    for node in nodes:
        if node.parent and id(node.parent) in inside:
            inside.add(id(node))
    return "\n".join(b.text for b in blocks if id(b.node) in inside)


def _descend(article: Node, share: float) -> Node:
    """The smallest element that holds so large a share of the content at each level, and every heading."""
    while article.tag not in ("article", "main") or any(c.tag == "article" for c in article.children):
        inner = max(article.children, key=lambda c: c.text, default=None)
        if inner is None or inner.tag == "p" or inner.text < share * article.text or inner.heads < article.heads:
            break
        article = inner
    return article


def main_text_of(page: Column) -> Column:
    """The main text of a column of pages; null counts as an empty page."""
    ship_code_with_tasks(__name__)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p) for p in batch], dtype=object)

    return extracted(F.coalesce(page, F.lit("")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; repeated rows give repeated results."""
    return pages.select("page_id", "url", main_text_of(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))

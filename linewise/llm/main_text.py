"""The main text of web pages, found by a minimum cut between content and boilerplate.

A page becomes a row of text blocks.  What surrounds and fills a block gives
it a cost for calling it content and a cost for calling it boilerplate; blocks
that lie next to each other, and more so under the same parent, pay for being
labelled differently.  The cheapest labelling is a minimum cut, found by
max-flow on a graph with the costs as capacities.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.tables import read_table

#: A comment, a tag with its quoted attributes, a declaration, or text.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)|[^<]++|<""",
    re.S,
)
#: One attribute; all are read in order, so that no value is taken for a name.
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

#: Elements whose content is never read as markup or shown as text.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "wbr"}
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that the start of another of their kind ends.
ENDED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "label", "head"}
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|comments?|respond|replies|"
    r"disqus|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|nav|navbar|navigation|menu|breadcrumbs?|"
    r"sidebar|side|widget|footer|foot|header|masthead|topbar|toolbar|share|sharing|social|related|recommended|"
    r"newsletter|subscribe|signup|login|search|pagination|pager|copyright|legal|complementary|contentinfo|"
    r"hidden)(?:$|[\s_-]|\d)",
    re.I,
)
#: Names of places that hold articles of their own, or nothing to be seen.
LASTING_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|comments?|respond|replies|disqus|related|"
    r"recommended|hidden)(?:$|[\s_-]|\d)",
    re.I,
)
#: Names that tell how a page is laid out, not what an element holds; the second
#: kind does so only on an element that wraps others.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:has|with|no|without)[_-]\S+", re.I)
WRAPPED_LAYOUT_NAMES = re.compile(r"(?<!\S)(?:left|right|one|two|both)[_-]\S+", re.I)
WRAPPER_NAMES = re.compile(r"(?<!\S)(?:(?:page|site|main|content)[_-]?)?(?:wrap|wrapper|container|layout|page|site)(?!\S)", re.I)
#: The header of an article, which holds its headline; a plain header is one inside an article.
HEADLINE_NAMES = re.compile(r"(?<!\S)(?:entry|post|article|story)[_-]+header(?![a-z])\S*", re.I)
INNER_HEADLINE_NAMES = re.compile(r"(?<!\S)(?:content[_-]+)?header(?!\S)", re.I)
CONTENT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:article|content|post|story|entry|main|body|text)(?:$|[\s_-]|\d)", re.I
)

#: Costs of neighbours with different labels: next to each other, and also under one parent.
NEIGHBOUR_COST = 0.5
SIBLING_COST = 1.0
#: Capacity that counts as none.
TINY = 1e-9


@dataclass
class Block:
    """A run of text without a block element inside it, and what stands around it."""

    text: str
    parent: int
    lean: float
    linked: int


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = n_elements = links = 0
    #: Open elements: tag, number, how much they speak for content, and how much
    #: of that an article or main element inside takes back.
    open_tags: list[tuple[str, int, float, float]] = [("", 0, 0.0, 0.0)]

    def end_block() -> None:
        nonlocal linked
        if not parts:
            return
        text = " ".join(unescape("".join(parts)).split())
        if text:
            inner = [x for x in open_tags if x[0] in BLOCK or not x[0]]
            parent = inner[-2] if len(inner) > 1 else inner[-1]
            blocks.append(Block(text, parent[1], open_tags[-1][2], linked))
        parts.clear()
        linked = 0

    at, end = 0, len(html)
    while at < end:
        token = TOKEN.match(html, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            if html[token.start()] != "<" or at - token.start() == 1:
                parts.append(token[0])
                linked += len(token[0]) if links else 0
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if token[1] else 1
        if tag in BLOCK:
            end_block()
            links = 0
        elif tag == "br":
            parts.append(" ")
        if token[1]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                del open_tags[depth:]
        elif tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = close.end() if close else end
        elif tag not in VOID and not token[3].endswith("/"):
            if tag in BLOCK and open_tags[-1][0] not in BLOCK:
                # A block element ends inline elements that were left open.
                while open_tags[-1][0] and open_tags[-1][0] not in BLOCK:
                    open_tags.pop()
            if open_tags[-1][0] == "p" and tag in BLOCK or tag in ENDED_BY_NEXT and open_tags[-1][0] == tag:
                open_tags.pop()
            n_elements += 1
            around, named = open_tags[-1][2:]
            if tag in CONTENT_TAGS:
                around, named = around - named, 0.0
            own, by_name = _lean(tag, token[3], around)
            open_tags.append((tag, n_elements, around + own, named + (own if by_name else 0.0)))
    end_block()
    return blocks


def _lean(tag: str, attributes: str, around: float) -> tuple[float, bool]:
    """How much an element speaks for content (above 0) or boilerplate, and whether
    only a name says so that an article inside outweighs."""
    if tag in BOILERPLATE_TAGS or (tag == "header" and around <= 0):
        return -8.0, False
    lean = 4.0 if tag in CONTENT_TAGS and around >= 0 else 0.0
    named = False
    if attributes and not attributes.isspace():
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
                return -8.0, False
            if name not in ("class", "id", "role"):
                continue
            if tag not in ("html", "body"):
                kept = HEADLINE_NAMES.sub("", LAYOUT_NAMES.sub("", value))
                if around > 0:
                    kept = INNER_HEADLINE_NAMES.sub("", kept)
                if WRAPPER_NAMES.search(kept):
                    kept = WRAPPED_LAYOUT_NAMES.sub("", kept)
                if LASTING_NAMES.search(kept):
                    return -8.0, False
                named = named or bool(BOILERPLATE_NAMES.search(kept))
            if CONTENT_NAMES.search(value) and around >= 0:
                lean = max(lean, 2.0)
    return (-8.0, True) if named else (lean, False)


def lean_of(block: Block) -> float:
    """What the label costs say about a block: above 0 for content."""
    words = block.text.count(" ") + 1
    share = min(1.0, block.linked / len(block.text))
    return block.lean - 4.0 * share + min(words, 40) / 20 - 0.1 + (block.text[-1] in ".!?:\"”") * 0.5


def minimum_cut(leans: list[float], smooth: dict[tuple[int, int], float]) -> list[bool]:
    """Cheapest labelling of blocks as content (True) or boilerplate.

    ``leans`` are the terminal capacities, towards content if positive and
    boilerplate if negative; ``smooth`` holds the capacity between two blocks.
    Flow is pushed in turns.  Each one numbers the blocks by their distance from
    the content terminal and fills every path that leads away from it, so that
    long pages take few turns.  Blocks that the terminal still reaches when no
    path is left are content.
    """
    left = [abs(x) for x in leans]
    room: list[dict[int, float]] = [{} for _ in leans]
    for (i, j), capacity in smooth.items():
        room[i][j] = room[i].get(j, 0) + capacity
        room[j][i] = room[j].get(i, 0) + capacity
    near = [list(r) for r in room]
    while True:
        distance, open_sink = _distances(leans, left, room)
        if not open_sink:
            return [d >= 0 for d in distance]
        tried = [0] * len(leans)
        for source, lean in enumerate(leans):
            while lean > 0 and left[source] > TINY and (path := _path(source, leans, left, room, near, distance, tried)):
                steps = list(zip(path, path[1:], strict=False))
                flow = min(left[source], left[path[-1]], *(room[i][j] for i, j in steps))
                left[source] -= flow
                left[path[-1]] -= flow
                for i, j in steps:
                    room[i][j] -= flow
                    room[j][i] += flow


def _distances(leans: list[float], left: list[float], room: list[dict[int, float]]) -> tuple[list[int], bool]:
    """Steps from the content terminal to every block, -1 if out of reach; whether boilerplate is in reach."""
    queue = deque(i for i, x in enumerate(leans) if x > 0 and left[i] > TINY)
    distance, open_sink = [-1] * len(leans), False
    for i in queue:
        distance[i] = 0
    while queue:
        i = queue.popleft()
        open_sink = open_sink or (leans[i] < 0 and left[i] > TINY)
        for j, capacity in room[i].items():
            if capacity > TINY and distance[j] < 0:
                distance[j] = distance[i] + 1
                queue.append(j)
    return distance, open_sink


def _path(source: int, leans: list, left: list, room: list, near: list, distance: list, tried: list) -> list[int]:
    """Blocks from ``source`` to one that boilerplate still takes flow from, each a step further; empty if none.

    ``tried`` counts each block's neighbours that lead nowhere in this turn.
    """
    path = [source]
    while path:
        i = path[-1]
        if leans[i] < 0 and left[i] > TINY:
            return path
        while tried[i] < len(near[i]):
            j = near[i][tried[i]]
            if distance[j] == distance[i] + 1 and room[i][j] > TINY:
                path.append(j)
                break
            tried[i] += 1
        else:
            path.pop()
            if path:
                tried[path[-1]] += 1
    return path


def main_text(html: str | None) -> str:
    """The page's content blocks, one per line; empty for a null or textless page."""
    blocks = page_blocks(html or "")
    smooth: dict[tuple[int, int], float] = {}
    last_child: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            smooth[i - 1, i] = NEIGHBOUR_COST
        near = last_child.get(block.parent)
        if near is not None:
            smooth[near, i] = smooth.get((near, i), 0) + SIBLING_COST
        last_child[block.parent] = i
    labels = minimum_cut([lean_of(b) for b in blocks], smooth)
    return "\n".join(b.text for b, content in zip(blocks, labels, strict=True) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page of ``pages`` (page_id, url, html).

    Returns one row per input row: page_id, url, text and n_chars, its length
    in code points.  Null, empty and broken pages give the text they hold.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(html) for html in pages], dtype=object)

    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_main_text(read_table(spark, base_dir, "pages", ["page_id", "url", "html"]))

"""Main text of web pages by minimum cut.

A page becomes a row of text blocks. A linear classifier gives each block a
cost of calling it boilerplate and one of calling it content; these are the
capacities from the source and to the sink. Blocks that follow each other, and
blocks with the same parent element, are tied by edges that cost something to
cut. The maximum flow separates content from boilerplate at the least total
cost.

Class and id names are weak evidence: "has-sidebar" may name a sidebar or what
holds the whole page. They count against an element only as far as most of the
page's text lies elsewhere.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>|</?[a-zA-Z][^>]*>""", re.DOTALL
)
_CLUES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_SLASH_IN_VALUE = re.compile(r"""=\s*[^\s"']*/\Z""")
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements whose content is never shown as text.
UNSHOWN = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "object", "noframes", "xmp", "select"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "nobr", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements and words in class, id and role names that speak for and against content.
CONTENT_ELEMENTS = {"article", "main"}
BOILERPLATE_ELEMENTS = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "fieldset"}
CONTENT_WORDS = {"article", "main", "content", "post", "entry", "story", "body", "text"}
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "byline", "comment", "comments",
    "consent", "cookie", "cookies", "copyright", "disqus", "footer", "gdpr", "header", "legal", "login", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "recommended",
    "related", "replies", "reply", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}

# Weights of the classifier; above zero speaks for content.
INSIDE_CONTENT, INSIDE_BOILERPLATE = 4.0, -6.0
BIAS, PER_WORD, MOST_WORDS, SENTENCE, HEADING, LINKED = -1.0, 0.08, 25, 0.7, 0.5, -3.0
# What a character counts for when elements are compared by their text: in an
# article or main element, or under names that speak for or against content.
# A page's text counts for so much besides, so that a lone notice isn't most of it.
WORTH_IN_CONTENT, WORTH_IN_BOILERPLATE, WORTH_BESIDES = 4.0, 0.25, 50.0
# Costs of separating blocks that follow each other, and that share a parent.
NEXT_BLOCK, SAME_PARENT = 0.3, 0.7


@dataclass
class Element:
    around: int  # number of the element that holds it
    says: str  # what it says about its content: "never", "unlikely", "likely", "article", "main" or nothing
    worth: float  # of a character in it
    text: float = 0.0  # worth of all its text outside links
    inside: float = 0.0


@dataclass
class Block:
    text: str
    parent: int
    element: int
    heading: bool
    linked: int  # characters within links
    inside: float = 0.0


def _element(tag: str, attributes: str, number: int, around: Element) -> Element:
    """An element within ``around``, which has the given number."""
    if not around.worth or _HIDDEN.search(attributes):
        return Element(number, "never", 0.0)
    clues = " ".join(m[1] for m in _CLUES.finditer(attributes))
    words = {part.lower() for part in _PARTS.findall(clues)} if clues else set()
    if tag in CONTENT_ELEMENTS and not words & {"comment", "comments", "reply"}:
        return Element(number, tag, WORTH_IN_CONTENT)
    if tag == "header" and around.worth > 1:
        words.discard("header")  # an article's own header
    elif tag in BOILERPLATE_ELEMENTS:
        return Element(number, "never", 0.0)
    if tag not in ("body", "html"):
        if words & BOILERPLATE_WORDS:
            return Element(number, "unlikely", WORTH_IN_BOILERPLATE)
        if words & CONTENT_WORDS and around.worth >= 1:
            return Element(number, "likely", WORTH_IN_CONTENT)
    return Element(number, "", around.worth)


def _weigh(elements: list[Element], blocks: list[Block]) -> None:
    """Sets what the elements around a block say about it."""
    for block in blocks:
        held_by = elements[block.element]
        held_by.text += held_by.worth * max(0, len(block.text) - block.linked)
    for element in reversed(elements[1:]):
        elements[element.around].text += element.text
    whole = elements[0].text + WORTH_BESIDES
    for element in elements[1:]:
        around = elements[element.around].inside
        if element.says == "never":
            element.inside = INSIDE_BOILERPLATE
        elif element.says == "unlikely":
            elsewhere = max(0.0, 1 - 2 * element.text / whole)
            element.inside = around + elsewhere * min(0.0, INSIDE_BOILERPLATE - around)
        elif element.says == "main":
            element.inside = INSIDE_CONTENT
        elif element.says == "article":
            element.inside = min(around, 0.0) + INSIDE_CONTENT
        elif element.says == "likely" and around >= 0:
            element.inside = max(around, INSIDE_CONTENT / 2)
        else:
            element.inside = around
    for block in blocks:
        block.inside = elements[block.element].inside


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order, white space folded, references decoded."""
    blocks: list[Block] = []
    pieces: list[str] = []
    elements = [Element(0, "", 1.0)]
    stack: list[tuple[str, int]] = [("", 0)]  # open elements: tag and number
    open_tags: dict[str, int] = {}
    linked, at = 0, 0

    def close_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                holder = next((e for e in reversed(stack) if e[0] not in INLINE and e[0] != "p"), stack[0])
                heading = any(len(tag) == 2 and tag[0] == "h" and tag[1].isdigit() for tag, _ in stack[-3:])
                blocks.append(Block(text, holder[1], stack[-1][1], heading, linked))
            pieces.clear()
        linked = 0

    def close_element(tag: str) -> None:
        while stack[-1][0] != tag:
            open_tags[stack.pop()[0]] -= 1
        open_tags[stack.pop()[0]] -= 1

    # Behind the last ">" no tag ends, so none is looked for there.
    last = page.rfind(">") + 1
    comment = page.find("<!--", last)
    page = page[:comment] if comment >= 0 else page
    while True:
        found = _MARKUP.search(page, at, last) if at < last else None
        piece = page[at : found.start() if found else len(page)]
        if piece:
            pieces.append(piece)
            if open_tags.get("a"):
                linked += len(piece)
        if not found:
            break
        at = found.end()
        if not found[2]:
            if at == last and found[0].startswith("<!--") and not found[0].endswith("-->"):
                break  # a comment without an end
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if closing:
            if open_tags.get(tag):
                close_element(tag)
        elif tag == "svg" and found[3].endswith("/") and not _SLASH_IN_VALUE.search(found[3]):
            continue  # closes itself, as no element of HTML proper does
        elif tag in UNSHOWN:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag not in INLINE and open_tags.get("p"):
                close_element("p")
            if tag in ("li", "tr", "td", "th", "dt", "dd", "option") and stack[-1][0] == tag:
                close_element(tag)
            around = stack[-1][1]
            stack.append((tag, len(elements)))
            elements.append(_element(tag, found[3], around, elements[around]))
            open_tags[tag] = open_tags.get(tag, 0) + 1
    close_block()
    _weigh(elements, blocks)
    return blocks


def leaning(block: Block) -> float:
    """The classifier: how much a block speaks for being content."""
    words = min(block.text.count(" ") + 1, MOST_WORDS)
    score = BIAS + block.inside + PER_WORD * words + HEADING * block.heading
    score += SENTENCE * (block.text[-1] in ".!?…:;\"'”»")
    return score + LINKED * min(1.0, block.linked / len(block.text))


def source_side(capacities: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: which nodes stay with the source. A node's capacity comes
    from the source if it is above zero and goes to the sink otherwise."""
    source, sink = len(capacities), len(capacities) + 1
    edges: list[list[int]] = [[] for _ in range(sink + 1)]
    head: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, forth: float, back: float) -> None:
        edges[a].append(len(head))
        edges[b].append(len(head) + 1)
        head.extend((b, a))
        room.extend((forth, back))

    for node, capacity in enumerate(capacities):
        if capacity > 0:
            connect(source, node, capacity, 0.0)
        else:
            connect(node, sink, -capacity, 0.0)
    for a, b, weight in ties:
        connect(a, b, weight, weight)
    while True:
        level = [-1] * len(edges)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in edges[node]:
                if room[e] > 1e-9 and level[head[e]] < 0:
                    level[head[e]] = level[node] + 1
                    queue.append(head[e])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(len(capacities))]
        tried, path, node = [0] * len(edges), [], source
        while True:  # augment along shortest paths until none is left
            if node == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                cut = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                node = head[path[cut] ^ 1]
                del path[cut:]
                continue
            own = edges[node]
            while tried[node] < len(own):
                e = own[tried[node]]
                if room[e] > 1e-9 and level[head[e]] == level[node] + 1:
                    break
                tried[node] += 1
            if tried[node] < len(own):
                path.append(own[tried[node]])
                node = head[path[-1]]
            elif path:
                node = head[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def main_text(page: str | None) -> str:
    """The page's content blocks in order, an empty line between them; empty
    for a null page and a page without content."""
    blocks = blocks_of(page or "")
    ties, last = [], {}
    for n, block in enumerate(blocks):
        if n:
            ties.append((n - 1, n, NEXT_BLOCK))
        if block.parent in last:
            ties.append((last[block.parent], n, SAME_PARENT))
        last[block.parent] = n
    content = source_side([leaning(block) for block in blocks], ties)
    return "\n\n".join(block.text for block, kept in zip(blocks, content) if kept)


def extract_main_text(page: Column) -> Column:
    """The main text of a column of HTML pages."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return texts(page)

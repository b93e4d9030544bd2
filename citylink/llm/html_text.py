"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text at its block-level tags. Every block has a cost for calling it
content and one for calling it boilerplate, from its tags, class names and text. Blocks that
follow one another or sit close together in the page tree pull towards the same label. The
labelling of least total cost is a minimum cut between two terminals, found as a maximum flow. So a
paragraph that is all link stays between paragraphs of text, and goes between links. Where the page's
own names set a part off from the next, a change of label costs little: an advert next to a short
paragraph doesn't draw it along.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from citylink.llm.common import map_texts

#: Tags that never hold shown text, ones that start a new block, and ones without an end tag.
HIDDEN = frozenset("script style noscript template head title svg iframe object canvas select textarea button audio video map".split())
RAW = frozenset("script style textarea title noscript iframe annotation annotation-xml".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rb rp rt ruby s samp small span strike strong sub sup time tt u var wbr
    math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot
    mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Regions by tag, and words in class names, ids and roles, that speak for content or against it.
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog".split())
BOILERPLATE_WORDS = frozenset("""ad ads advert advertisement advertising advertorial sponsor sponsored promo promotion banner
    nav navigation navbar menu breadcrumb breadcrumbs pagination pager footer header masthead sidebar aside widget complementary
    contentinfo search cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login
    comment comments commentlist respond reply replies disqus discussion share sharing social related recommended recommendations
    toolbar copyright legal disclaimer tags skip""".split())
#: Words that have other meanings beside these, as in "share-price": they only count in names of such words alone.
AMBIGUOUS_WORDS = frozenset("share tags legal discussion recommended".split())
CONTENT_WORDS = frozenset("article main content body entry post story text page".split())
#: In a name such as "has-comments" or "page-with-sidebar", what follows these words tells of other parts of the page.
LAYOUT_WORDS = frozenset("has with no without".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSHOWN = re.compile(r"display\s*:\s*none", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    """An open element: its tag, parent, depth, and what it says about the text in it."""

    tag: str
    parent: Node | None
    depth: int
    hidden: bool = False
    #: Above zero for content, below for boilerplate; taken from the nearest element that says either.
    stance: float = 0.0
    article: bool = False
    #: Condemned only by class names of several words, which may tell of the page's layout instead.
    doubtful: bool = False
    #: Says that it is content, below a doubtful element.
    claims: bool = False


@dataclass
class Block:
    """Text between two block-level tags."""

    text: str
    node: Node
    linked: int


def _names(attributes: dict[str, str]) -> list[list[str]]:
    """Words of each class name, id and role of an element, without those about other parts of the page."""
    names = []
    for name in " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split():
        words = [w.lower() for w in _WORD.findall(name)]
        names.append(words[:next((i for i, w in enumerate(words) if w in LAYOUT_WORDS), len(words))])
    return names


def _open(tag: str, markup: str, parent: Node) -> Node:
    node = Node(tag, parent, parent.depth + 1, parent.hidden or tag in HIDDEN, parent.stance, parent.article, parent.doubtful, parent.claims)
    attributes: dict[str, str] = {}
    for m in _ATTRIBUTE.finditer(markup) if markup else ():
        attributes.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    if "hidden" in attributes or attributes.get("aria-hidden", "").strip().lower() == "true" or _UNSHOWN.search(attributes.get("style", "")):
        node.hidden = True
    names = _names(attributes) if attributes and tag not in ("html", "body") else []
    words = {w for name in names for w in name}
    if tag == "main":
        node.article, node.stance, node.doubtful, node.claims = True, 4.0, False, False
        return node
    if tag == "article":
        # An article among the comments or in a sidebar is no main text.
        node.article, node.stance = True, parent.stance if parent.stance < 0 or parent.claims else 4.0
    elif tag in BOILERPLATE_TAGS or (tag == "header" and not parent.article):
        node.stance, node.doubtful, node.claims = -8.0, False, False
    if node.article or "entry" in words:
        words.discard("header")  # an article's own head holds its title
    against = words & BOILERPLATE_WORDS
    firm = any(name and against.issuperset(name) for name in names)
    against = against if firm else against - AMBIGUOUS_WORDS
    plain = any(len(name) == 1 and name[0] in CONTENT_WORDS for name in names)
    content = (tag == "article" or bool(words & CONTENT_WORDS)) and not firm and (plain or not against)
    if against and not (tag == "article" or {"article", "main"} & words and parent.stance >= 0):
        node.doubtful = not firm and (node.stance >= 0 or node.doubtful)
        node.stance, node.claims = -8.0, node.doubtful and content
    elif node.doubtful and content and not node.claims:
        node.claims = True
        node.stance = 0.0 if tag == "article" else node.stance
    elif words & CONTENT_WORDS and parent.stance >= 0 and not node.claims:
        node.stance = max(node.stance, 3.0)
    return node


def blocks_of(page: str) -> list[Block]:
    """Shown text blocks of a page in their order; open, crossed and cut-off tags are tolerated."""
    node = Node("", None, 0)
    found: list[Block] = []
    parts: list[str] = []
    linked = links = 0
    at, end = 0, len(page)

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(Block(text, node, linked))
            parts.clear()
        linked = 0

    while at < end:
        tag = _MARKUP.search(page, at)
        text = page[at:tag.start() if tag else end]
        if text and not node.hidden:
            parts.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE and (name != "br" or not parts):
            close()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            if name == "a":
                links = max(0, links - 1)
            above = node
            while above is not None and above.tag != name:
                above = above.parent
            if above is not None and (name not in INLINE or above is node):
                node = above.parent
        elif name in VOID or tag[3].endswith("/") and (name not in RAW or name in INLINE):
            continue
        elif name in RAW:
            over = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = over.end() if over else at if name in INLINE else end
        elif name in INLINE:
            links += name == "a"
        else:
            if name in ("p", "li") and node.tag == name:
                node = node.parent
            node = _open(name, tag[3], node)
    close()
    return found


def settle(blocks: list[Block]) -> None:
    """Believe parts that claim to be content below a doubtful name, if they are most of the page.

    A page with an article elsewhere has its main text there.
    """
    claimed = [b for b in blocks if b.node.claims]
    others = [b for b in blocks if not b.node.claims and b.node.stance >= 0]
    if (sum(len(b.text) for b in claimed) > sum(len(b.text) for b in others)
            and not any(b.node.article and b.node.stance > 0 for b in others)):
        for block in claimed:
            block.node.stance = 4.0


def leaning(block: Block, elsewhere: bool) -> float:
    """How much a block looks like content (above zero) or boilerplate (below).

    ``elsewhere``: the page marks a part as its article; text outside of it then counts for less.
    """
    size = len(block.text)
    value = block.node.stance + min(size, 400) / 200 + (-2.5 if elsewhere and not block.node.stance else 0.2)
    value -= 3.0 * min(1.0, block.linked / size)
    if block.node.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"):
        value += 0.5
    return value


def kinship(a: Node, b: Node) -> float:
    """Pull between neighbouring blocks: strong within one element or between like siblings, weaker the further apart.

    It is faint where the page marks one of them as boilerplate or content and the other differently.
    """
    strength = 1.5 if (a.stance > 0) == (b.stance > 0) and (a.stance < 0) == (b.stance < 0) else 0.2
    if a.tag == b.tag and a.parent is b.parent:
        return strength
    steps = 0
    while a is not b and steps < 6:
        if a.depth >= b.depth and a.parent is not None:
            a = a.parent
        elif b.parent is not None:
            b = b.parent
        steps += 1
    return strength / (1 + steps)


def label(blocks: list[Block]) -> list[bool]:
    """True for blocks of content, by minimum cut."""
    n = len(blocks)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    last_in: dict[tuple[int, float], int] = {}

    def edge(a: int, b: int, there: float, back: float) -> None:
        room[a][b] = room[a].get(b, 0.0) + there
        room[b][a] = room[b].get(a, 0.0) + back

    marked = any(block.node.stance > 0 for block in blocks)
    for i, block in enumerate(blocks):
        value = leaning(block, marked)
        edge(source, i, max(value, 0.0), 0.0)
        edge(i, sink, max(-value, 0.0), 0.0)
        if i:
            pull = kinship(blocks[i - 1].node, block.node)
            edge(i - 1, i, pull, pull)
        parent = (id(block.node.parent), block.node.stance)
        if (before := last_in.get(parent, i - 1)) < i - 1:  # the last sibling of the same kind before, if another block lies between
            edge(before, i, 0.5, 0.5)
        last_in[parent] = i
    return _source_side(room, source, sink)[:n]


def _source_side(room: list[dict[int, float]], source: int, sink: int) -> list[bool]:
    """Whether each node lies on the source's side of a minimum cut.

    Flow is sent along shortest paths, many for each search, until no path is left; the nodes that
    the last search still reached are on the source's side.
    """
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(len(room))]
        untried = {a: iter(room[a].items()) for a in level}
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= flow
                    room[y][x] += flow
                path = [source]
                continue
            step = next((b for b, _ in untried[a] if room[a][b] > 1e-9 and level.get(b) == level[a] + 1), None)
            if step is None:
                path.pop()
            else:
                path.append(step)


def main_text(page: str) -> str:
    """Text of a page's content blocks, joined by spaces; empty if there are none."""
    blocks = blocks_of(page)
    settle(blocks)
    return " ".join(b.text for b, keep in zip(blocks, label(blocks)) if keep) if blocks else ""


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: Sequence[str] = ()) -> DataFrame:
    """``(page_id, text, n_chars)`` and the columns in ``keep`` for every page.

    A null or empty page gives an empty text.
    """
    def work():
        def each(ids, texts):
            found = [main_text(t) for t in texts]
            return {"page_id": ids, "text": found, "n_chars": [len(t) for t in found]}
        return each

    return map_texts(pages, id_col, html_col, "page_id long, text string, n_chars long", work, keep)

"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks.  A classifier scores each block by its container, tag,
length and links; the scores are the capacities of its edges to two terminals.  Neighbouring
blocks, and blocks of one container, are tied by smoothness edges.  The minimum cut then
labels all blocks together, so that a short line inside an article stays with it.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|title|noscript|iframe|textarea)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>", re.I | re.S)
#: Tags that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strong sub sup time tt u var wbr".split())
#: Tags that hold blocks, and those never closed.
CONTAINERS = frozenset("article aside blockquote body center details dialog div fieldset figure footer form header "
                       "button html main menu nav ol section select svg table tbody td template tr ul".split())
BOILERPLATE_TAGS = frozenset("nav footer aside dialog menu fieldset button select svg template".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|captcha|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|"
    r"login|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|"
    r"search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget|alert|reactions?|respond)(?:$|[\s\d_-])", re.I)
PAGE_HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s\d_-])", re.I)
#: Parts of a class name that say what a wrapper has or lacks, not what it is: has-sidebar, no-comments.
STATE_NAMES = re.compile(r"(?:^|[_-])(?:has|have|no|not|non|with|without|hides?|shows?|supports?|enabled?|disabled?)[_-]", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAMING = frozenset(("class", "id", "role", "aria-label"))
#: Log-odds of content by what surrounds a block.
IN_BOILERPLATE, IN_ARTICLE, IN_MAIN, ELSEWHERE = -12.0, 4.0, 2.0, -1.0
#: An article within something that is named like boilerplate: only long text without links is content.
IN_DOUBT = -3.0
NEXT_TO, SAME_CONTAINER = 1.0, 0.5
#: A wrapper with most of a page's text is no boilerplate if so many times less text stands outside of any.
OUTWEIGHS = 10


@dataclass
class Container:
    tag: str
    number: int
    outer: Container | None = None
    #: Boilerplate for certain, by its tag or because it is hidden; or only by its name.
    certain: bool = False
    named: bool = False
    header: bool = False
    in_article: bool = False
    score: float = ELSEWHERE


@dataclass
class Block:
    container: Container
    tag: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


@lru_cache(maxsize=8192)
def _named(attributes: str, by_id: bool = True) -> tuple[bool, bool, bool]:
    """Whether a tag's attributes hide it, name boilerplate, and name a header.

    Ids of headings and of an article's sections are link targets made from their titles, so
    they only count ``by_id``.
    """
    hidden, names = False, []
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in NAMING and (by_id or name != "id"):
            names += re.sub(r"([a-z])([A-Z])", r"\1-\2", value).split()
        hidden |= (name == "hidden" and value.lower() != "false" or name == "aria-hidden" and value.lower() == "true"
                   or name == "style" and re.search(r"display\s*:\s*none", value, re.I) is not None)
    names = [n for n in names if not STATE_NAMES.search(n)]
    return hidden, any(map(BOILERPLATE_NAMES.search, names)), any(map(PAGE_HEADER_NAMES.search, names))


def _inside(tag: str, attributes: str, number: int, outer: Container) -> Container:
    """A new container with what its tag and names say of it."""
    in_article = outer.in_article or outer.tag == "article"
    by_id = not (in_article and tag == "section")
    hidden, named, header = _named(attributes, by_id) if attributes and tag not in ("html", "body") else (False, False, False)
    return Container(tag, number, outer, hidden or tag in BOILERPLATE_TAGS, named or tag == "form",
                     (header or tag == "header") and tag != "article", in_article)


def _rate(containers: list[Container], sizes: list[int]) -> None:
    """Score all containers, outer ones first, from ``sizes``: the characters without links directly in each.

    What is in boilerplate stays so; an article's own header belongs to it.  Names can mislead:
    a wrapper with nearly all text is read as if it had none, and a nested main text or article
    is left to the cut.
    """
    whole, apart, owner, in_article = list(sizes), {}, [None] * len(containers), [False] * len(containers)
    for c in containers:
        if c.outer:
            owner[c.number], in_article[c.number] = owner[c.outer.number], in_article[c.outer.number]
        c.named |= c.header and not in_article[c.number]
        if c.named or c.certain:
            owner[c.number] = c.number
        in_article[c.number] |= c.tag == "article"
        apart[owner[c.number]] = apart.get(owner[c.number], 0) + sizes[c.number]
    for c in reversed(containers[1:]):
        whole[c.outer.number] += whole[c.number]
    outside = apart.get(None, 0)
    # Containers with more than half of the text lie in each other, so this goes from the outermost inwards.
    for c in containers:
        if 2 * whole[c.number] > whole[0] and (c.named or c.certain):
            if c.certain or outside * OUTWEIGHS > whole[c.number]:
                break
            c.named = False
            outside += apart[c.number]
    certain = [False] * len(containers)
    for c in containers[1:]:
        certain[c.number] = c.certain or certain[c.outer.number]
        if certain[c.number] or c.named:
            c.score = IN_BOILERPLATE
        elif c.outer.score in (IN_BOILERPLATE, IN_DOUBT):
            c.score = {"main": IN_MAIN, "article": IN_DOUBT}.get(c.tag, c.outer.score)
        else:
            c.score = {"article": IN_ARTICLE, "main": max(c.outer.score, IN_MAIN)}.get(c.tag, c.outer.score)


def blocks_of(page: str) -> list[tuple[Block, str]]:
    """The blocks of a page that have text, in order, each with its container, and their texts."""
    containers, blocks = [Container("", 0)], []
    stack = containers[:]
    block, links, at = Block(stack[0], ""), 0, 0

    def close(tag: str) -> None:
        nonlocal block
        if block.parts:
            blocks.append(block)
        block = Block(stack[-1], tag)

    for found in MARKUP.finditer(page):
        if found.start() > at:
            block.parts.append(page[at:found.start()])
            if links:
                block.linked += found.start() - at
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                block.parts.append(" ")
            elif tag == "a":
                links = 0 if found[2] else 1
            continue
        links = 0
        if tag in CONTAINERS:
            if not found[2]:
                stack.append(_inside(tag, found[4], len(containers), stack[-1]))
                containers.append(stack[-1])
            elif any(c.tag == tag for c in stack):
                while stack.pop().tag != tag:
                    pass
        close("" if found[2] else tag)
        if tag not in CONTAINERS and not found[2] and found[4] and any(_named(found[4], False)[:2]):
            block.container = Container(tag, stack[-1].number, score=IN_BOILERPLATE)
    if at < len(page):
        block.parts.append(page[at:])
    close("")
    kept, sizes = [], [0] * len(containers)
    for block in blocks:
        if text := block.text():
            kept.append((block, text))
            if block.container is containers[block.container.number]:
                sizes[block.container.number] += max(0, len(text) - block.linked)
    _rate(containers, sizes)
    return kept


def content_score(block: Block, text: str) -> float:
    """Log-odds that a block is content."""
    if block.container.score == IN_BOILERPLATE:
        return IN_BOILERPLATE
    kind = 1.0 if block.tag in ("p", "h1", "h2", "h3", "pre", "blockquote") else 0.0
    # Articles list links too; elsewhere such lists are menus.
    links = 2.0 if block.container.score == IN_ARTICLE else 5.0
    return block.container.score + kind + min(3.0, math.log1p(len(text) / 40)) - links * min(1.0, block.linked / len(text))


def minimum_cut(scores: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """True for the nodes on the content side of a minimum cut.

    A positive score is a node's capacity to the content terminal, a negative one to the other.
    Nodes whose score outweighs all their ties are settled first and pull on their neighbours,
    which keeps the cut; flow is pushed only among the rest.
    """
    score, near = list(scores), [{} for _ in scores]
    for (i, j), weight in ties.items():
        near[i][j] = near[i].get(j, 0.0) + weight
        near[j][i] = near[j].get(i, 0.0) + weight
    label: list[bool | None] = [None] * len(score)
    queue = deque(range(len(score)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(score[i]) >= sum(near[i].values()):
            label[i] = score[i] > 0
            for j, weight in near[i].items():
                score[j] += weight if label[i] else -weight
                del near[j][i]
                queue.append(j)
            near[i] = {}
    rest = [i for i, settled in enumerate(label) if settled is None]
    while rest:
        # Shortest path with capacity left from a node with content score to one with the opposite.
        came = {i: None for i in rest if score[i] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, capacity in near[i].items():
                if capacity > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
                    if score[j] < -1e-9:
                        end = j
                        break
        if end is None:
            for i in rest:
                label[i] = i in came
            break
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        flow = min(-score[end], score[path[-1]], *(near[i][j] for j, i in zip(path, path[1:])))
        score[end] += flow
        score[path[-1]] -= flow
        for j, i in zip(path, path[1:]):
            near[i][j] -= flow
            near[j][i] += flow
    return [bool(x) for x in label]


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by blank lines; NULL and pages without any give an empty text."""
    kept = blocks_of(page or "")
    scores, ties, groups = [content_score(b, t) for b, t in kept], {}, {}
    for i, (b, _) in enumerate(kept):
        if i:
            ties[i - 1, i] = NEXT_TO if kept[i - 1][0].container.number == b.container.number else NEXT_TO / 4
        hub = groups.setdefault(b.container.number, len(kept) + len(groups))
        ties[i, hub] = SAME_CONTAINER
    content = minimum_cut(scores + [0.0] * len(groups), ties)
    return "\n\n".join(t for (_, t), good in zip(kept, content) if good)


def extract(page: Column) -> Column:
    """Main text of a column of whole pages."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(page)
